"""Ingest round trip: a stored day serialised into API bodies and ingested again gives the same snapshot.

The bodies are built here from the stored tables: one playlist list, one
detail per playlist (its first song inline, every song in trackIds) and one
song detail per song. Songs reach a capture only through playlists, so songs
that no playlist holds are left out of the comparison.
"""

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from snapshift import schemas
from snapshift.plans import daily
from snapshift.sources.tables import captured_days, read_table


def serialise(spark, root, day):
    pl = read_table(spark, root, "playlist_snaps", day).dropDuplicates(["pid"])
    so = read_table(spark, root, "song_snaps", day).dropDuplicates(["sid"])
    me = read_table(spark, root, "member_snaps", day).select("sid", "pid").distinct()
    privilege = F.when(F.col("available").isNull(), F.array()).otherwise(
        F.array(F.struct(F.when(F.col("available"), F.lit(0)).otherwise(F.lit(-200)).alias("st"))))
    listing = pl.agg(F.to_json(F.struct(
        F.lit(200).alias("code"), F.lit(False).alias("more"),
        F.collect_list(F.struct(F.col("pid").alias("id"), "name", "subscribed",
                                F.col("track_count").alias("trackCount"),
                                F.col("cover_url").alias("coverImgUrl"))).alias("playlist")),
        {"ignoreNullFields": "false"}).alias("body")).withColumn("kind", F.lit("playlist_list"))
    ordered = me.join(so.select("sid", "name", "available"), "sid", "left").withColumn(
        "i", F.row_number().over(Window.partitionBy("pid").orderBy("sid")))
    first = ordered.where((F.col("i") == 1) & F.col("name").isNotNull())
    detail = (ordered.groupBy("pid").agg(F.array_sort(F.collect_list(F.struct("i", "sid"))).alias("ids"))
              .join(first.select("pid", F.struct(F.col("sid").alias("id"), "name").alias("t"),
                                 privilege.alias("p")), "pid", "left")
              .join(pl.select("pid", "name"), "pid")
              .select(F.to_json(F.struct(
                  F.lit(200).alias("code"),
                  F.struct(F.col("pid").alias("id"), "name",
                           F.when(F.col("t").isNull(), F.array()).otherwise(F.array("t")).alias("tracks"),
                           F.transform("ids", lambda x: F.struct(x["sid"].alias("id"))).alias("trackIds"))
                  .alias("playlist"),
                  F.coalesce(F.col("p"), F.array()).alias("privileges"))).alias("body"))
              .withColumn("kind", F.lit("playlist_detail")))
    songs = (so.join(me.select("sid").distinct(), "sid")
             .select(F.to_json(F.struct(F.lit(200).alias("code"),
                                        F.array(F.struct(F.col("sid").alias("id"), "name")).alias("songs"),
                                        privilege.alias("privileges"))).alias("body"))
             .withColumn("kind", F.lit("song_detail")))
    bodies = listing.unionByName(detail).unionByName(songs)
    ts = dt.datetime.combine(day, dt.time(23, 0))
    return bodies.select(F.monotonically_increasing_id().alias("request_id"),
                         F.monotonically_increasing_id().alias("seq"), F.lit(day).alias("snapshot_date"),
                         "kind", F.lit(ts).cast("timestamp_ntz").alias("fetched_at"), "body"
                         ).select(*schemas.API_RESPONSES.fieldNames())


def test_a_stored_day_survives_a_json_round_trip(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    day = captured_days(spark, root)[-1]
    cap = daily.capture(serialise(spark, root, day), day)
    assert cap.outcomes.where(F.col("outcome") != "accepted").count() == 0

    def rows(df, cols):
        return sorted(tuple(r) for r in df.select(*cols).distinct().collect())

    pcols = ["pid", "name", "subscribed", "track_count", "cover_url"]
    assert rows(cap.playlists, pcols) == rows(read_table(spark, root, "playlist_snaps", day), pcols)
    assert rows(cap.members, ["sid", "pid"]) == rows(read_table(spark, root, "member_snaps", day), ["sid", "pid"])
    held = read_table(spark, root, "member_snaps", day).select("sid").distinct()
    stored = read_table(spark, root, "song_snaps", day).join(held, "sid")
    assert rows(cap.songs, ["sid", "name", "available"]) == rows(stored, ["sid", "name", "available"])
