"""The full change report of every captured day, as it read on that day.

A served report looks up names, availability and subscriptions in today's tables, so it drifts
as later days arrive. Here every value comes from the day itself, or from the last day
before it that has one, and all days are built in one pass over stacked snapshots (see ``diff``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshift.operators import diff, feed, rollup

COLUMNS = ["change_date", "change_type", "pid", "old_name", "new_name", "songs_added", "songs_deleted", "subscribed",
           "bucket", "sid", "item_type", "item_old_name", "item_new_name", "item_old_available", "item_new_available"]


def songs_as_of(asked: DataFrame, songs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Name and availability of each asked (change_date, sid), as last seen up to that day.

    ``songs`` are all snapshot days; a song without a row up to the day takes its ``catalog``
    row, and one without either is left out. Days and requests of one song are sorted together,
    so a song has at most two rows per captured day, however many playlists ask for it.
    """
    asked = asked.select("change_date", "sid").distinct()
    seen = (songs.join(asked.select("sid").distinct(), "sid", "left_semi")
            .select("sid", F.col("snapshot_date").alias("day"), F.lit(0).alias("asks"), F.struct("name", "available").alias("song")))
    both = seen.unionByName(asked.select("sid", F.col("change_date").alias("day"), F.lit(1).alias("asks")), allowMissingColumns=True)
    so_far = Window.partitionBy("sid").orderBy("day", "asks").rowsBetween(Window.unboundedPreceding, 0)
    latest = both.withColumn("song", F.last("song", ignorenulls=True).over(so_far)).where("asks = 1")
    known = catalog.select("sid", F.struct("name", "available").alias("known"))
    return (latest.join(known, "sid", "left").withColumn("song", F.coalesce("song", "known")).where("song IS NOT NULL")
            .select(F.col("day").alias("change_date"), "sid", "song.name", "song.available"))


def report_archive(stacks: dict[str, DataFrame], songs: DataFrame, catalog: DataFrame,
                   song_log: DataFrame | None = None, member_log: DataFrame | None = None) -> DataFrame:
    """One row per changed playlist and item under it, for every change date of the ``stacks``.

    A playlist without items has one row without a song. A song's own change replaces its
    membership item in each playlist that holds it. ``songs`` are the unstacked song snapshots.
    Both logs are read several times, so pass them stored if there are many days.
    """
    song_log = diff.song_diff(stacks["song_snaps"]) if song_log is None else song_log
    member_log = diff.membership_diff(stacks["member_snaps"]) if member_log is None else member_log
    playlist_log = rollup.playlist_changes(stacks["playlist_snaps"], stacks["member_snaps"], song_log=song_log, member_log=member_log)
    playlists = feed.point_in_time(playlist_log, stacks["playlist_snaps"])
    memberships = member_log.join(songs_as_of(member_log, songs, catalog), ["change_date", "sid"])
    held = diff.current_side(stacks["member_snaps"]).where("pid IS NOT NULL")
    changed = song_log.where(F.col("change_type") == diff.CHG).join(held, ["change_date", "sid"]).distinct()
    items = feed.report_items(memberships, changed).select(
        "change_date", "pid", "sid", F.col("change_type").alias("item_type"),
        *[F.col(c).alias(f"item_{c}") for c in ("old_name", "new_name", "old_available", "new_available")])
    bucket = feed.report_bucket(F.col("change_type"), F.col("subscribed"))
    return playlists.withColumn("bucket", bucket).join(items, ["change_date", "pid"], "left").select(*COLUMNS)
