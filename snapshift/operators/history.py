"""Run log bookkeeping and checks over the stored history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapshift.operators.catalog import SONG_COLUMNS, rebuild_catalog
from snapshift.operators.diff import ADD, CUR, DEL, membership_diff
from snapshift.operators.periods import day_at, unbroken_runs
from snapshift.sources.tables import check_day


def runs_per_day(run_log: DataFrame, day: dt.date) -> DataFrame:
    """Runs already logged for ``day``: none means a new day, any means a re-run."""
    day = check_day(day)
    runs = run_log.where(F.col("grab_date") == F.lit(day)).agg(F.count(F.lit(1)).alias("runs"))
    return runs.select(
        F.lit(day).alias("grab_date"), F.col("runs").cast("bigint").alias("runs"),
        F.when(F.col("runs") == 0, F.lit("new_day")).otherwise(F.lit("rerun")).alias("action"))


def append_run(run_log: DataFrame, run_ts: dt.datetime, spark: SparkSession) -> DataFrame:
    """The run log with one run added at local time ``run_ts``; the log is a set."""
    if not isinstance(run_ts, dt.datetime):
        raise TypeError(f"expected a datetime.datetime, got {run_ts!r}")
    row = spark.createDataFrame([(run_ts.date(), run_ts.strftime("%H:%M:%S"))], run_log.schema)
    return run_log.unionByName(row).distinct()


def snapshot_pairs(run_log: DataFrame) -> DataFrame:
    """Each logged day with its baseline, the latest earlier logged day (NULL for the first).

    The window runs over distinct dates, one row per calendar day, so its
    single partition stays small however many runs are logged.
    """
    days = run_log.select(F.col("grab_date").alias("day")).distinct()
    return days.select("day", F.lag("day").over(Window.orderBy("day")).alias("baseline_day"))


def missed_capture_days(run_log: DataFrame, captured: list[dt.date], spark: SparkSession) -> DataFrame:
    """Calendar days between the first and last logged run without a stored snapshot.

    Each comes with the number of runs logged that day (0 if none).
    """
    bounds = run_log.agg(F.min("grab_date").alias("lo"), F.max("grab_date").alias("hi"))
    window = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    runs = run_log.groupBy(F.col("grab_date").alias("day")).agg(F.count(F.lit(1)).alias("runs"))
    missed = window.where(~F.col("day").isin(captured)) if captured else window
    return missed.join(runs, "day", "left").select(
        "day", F.coalesce(F.col("runs"), F.lit(0)).cast("bigint").alias("runs"))


def edge_log_replay(members: DataFrame, member_log: DataFrame | None = None) -> DataFrame:
    """Pairs where replaying a day's membership log on its baseline misses that day's set.

    ``members`` is stacked (every day against its baseline). For each day,
    replay = baseline set - DEL + ADD; rows report pairs only in the day's set
    (``missing``) or only in the replay (``extra``). A correct log gives no rows.
    Everything is one aggregate per (day, sid, pid) with a bit per source.
    """
    if member_log is None:
        member_log = membership_diff(members)
    key = ["change_date", "sid", "pid"]
    sets = members.select(*key, F.when(F.col("side") == CUR, F.lit(8)).otherwise(F.lit(1)).alias("w"))
    logged = member_log.select(*key, F.when(F.col("change_type") == DEL, F.lit(2))
                               .when(F.col("change_type") == ADD, F.lit(4)).otherwise(F.lit(0)).alias("w"))
    bits = sets.unionByName(logged).groupBy(*key).agg(F.bit_or("w").alias("bits"))
    b = F.col("bits")
    in_replay = (((b.bitwiseAND(1) != 0) & (b.bitwiseAND(2) == 0)) | (b.bitwiseAND(4) != 0))
    in_day = b.bitwiseAND(8) != 0
    return bits.where(in_replay != in_day).select(
        F.col("change_date").alias("day"), "sid", "pid",
        F.when(in_day, F.lit("missing")).otherwise(F.lit("extra")).alias("side"))


def playlist_churn(playlist_log: DataFrame) -> DataFrame:
    """Per playlist: days logged, adds, deletes, renames and the summed membership counters.

    One grouped aggregate over the log; a playlist's rows combine map-side, so
    a very active playlist costs one partial row per task.
    """
    ct = F.col("change_type")
    renamed = (ct == "CHG") & ~F.col("old_name").eqNullSafe(F.col("new_name"))
    return playlist_log.groupBy("pid").agg(
        F.count(F.lit(1)).alias("days_logged"),
        F.count_if(ct == "ADD").alias("times_added"),
        F.count_if(ct == "DEL").alias("times_deleted"),
        F.count_if(renamed).alias("renames"),
        F.sum("songs_added").cast("bigint").alias("songs_added"),
        F.sum("songs_deleted").cast("bigint").alias("songs_deleted"),
        F.min("change_date").alias("first_change"),
        F.max("change_date").alias("last_change"))


def song_churn(song_log: DataFrame, member_log: DataFrame) -> DataFrame:
    """Per song: days logged, adds, deletes, renames, availability flips, and memberships gained and lost.

    Both logs are aggregated per song first (map-side combined, so a song in
    many playlists costs one partial row per task), then joined one row to one.
    """
    ct = F.col("change_type")
    is_chg = ct == "CHG"
    songs = song_log.groupBy("sid").agg(
        F.count(F.lit(1)).alias("days_logged"),
        F.count_if(ct == "ADD").alias("times_added"),
        F.count_if(ct == "DEL").alias("times_deleted"),
        F.count_if(is_chg & ~F.col("old_name").eqNullSafe(F.col("new_name"))).alias("renames"),
        F.count_if(is_chg & ~F.col("old_available").eqNullSafe(F.col("new_available"))).alias("availability_flips"))
    edges = member_log.groupBy("sid").agg(
        F.count_if(ct == "ADD").alias("memberships_gained"),
        F.count_if(ct == "DEL").alias("memberships_lost"))
    counts = ["days_logged", "times_added", "times_deleted", "renames", "availability_flips",
              "memberships_gained", "memberships_lost"]
    return songs.join(edges, "sid", "full").select(
        "sid", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def membership_periods(members: DataFrame, days: list[dt.date]) -> DataFrame:
    """When each song joined and left each playlist: one row per unbroken run of captured ``days``.

    ``left_on`` is the captured day after the run, NULL while it lasts.
    """
    first, last = F.col("_first"), F.col("_last")
    return unbroken_runs(members.select("snapshot_date", "sid", "pid"), ["sid", "pid"], days).select(
        "sid", "pid", day_at(days, first).alias("joined"), day_at(days, last).alias("last_seen"),
        day_at(days, last + 1).alias("left_on"), (last - first + 1).cast("long").alias("captured_days"))


def unplayable_songs(playlists: DataFrame, songs: DataFrame, members: DataFrame, day: dt.date) -> DataFrame:
    """Songs in the playlists of ``day`` that can't be played then, and since when.

    A song's dates come from all its snapshot rows, days without one neither start nor end anything.
    """
    def on(df):
        return df.where(F.col("snapshot_date") == F.lit(day)).drop("snapshot_date")

    gone = on(songs).where(~F.coalesce("available", F.lit(False))).select("sid", "name").distinct()
    past = (songs.join(gone.select("sid"), "sid", "left_semi").groupBy("sid").agg(
        F.max(F.when(F.col("available"), F.col("snapshot_date"))).alias("last_available"),
        F.collect_set("snapshot_date").alias("_seen")))
    after = F.filter("_seen", lambda d: F.col("last_available").isNull() | (d > F.col("last_available")))
    dated = past.select("sid", "last_available", F.array_min(after).alias("unavailable_since"))
    names = on(playlists).select("pid", F.col("name").alias("playlist_name"), "subscribed").distinct()
    return (on(members).select("sid", "pid").distinct().join(gone, "sid").join(names, "pid").join(dated, "sid")
            .select("pid", "sid", "playlist_name", "subscribed", "name", "last_available", "unavailable_since"))


def lost_playlists(playlists: DataFrame, songs: DataFrame, members: DataFrame, known_songs: DataFrame, day: dt.date) -> DataFrame:
    """The songs of every playlist that is gone on ``day``, as last captured; one row without a song if it had none.

    Songs carry their last-known name and availability, and whether another playlist holds them on ``day``.
    """
    last = playlists.groupBy("pid").agg(F.max("snapshot_date").alias("last_seen"),
                                        F.max_by(F.struct("name", "subscribed"), "snapshot_date").alias("_last"))
    lost = last.where(F.col("last_seen") < F.lit(day)).select(
        "pid", "last_seen", F.col("_last.name").alias("playlist_name"), F.col("_last.subscribed").alias("subscribed"))
    held = members.select("pid", "sid", F.col("snapshot_date").alias("last_seen"))
    rows = lost.join(held.join(lost, ["pid", "last_seen"], "left_semi").distinct(), ["pid", "last_seen"], "left")
    wanted = rows.select("sid").distinct()
    names = rebuild_catalog(known_songs.join(wanted, "sid", "left_semi"), songs.join(wanted, "sid", "left_semi"), "sid", SONG_COLUMNS)
    current = members.where(F.col("snapshot_date") == F.lit(day)).select("sid").distinct().withColumn("_held", F.lit(True))
    return rows.join(names, "sid", "left").join(current, "sid", "left").select(
        "pid", "sid", "playlist_name", "subscribed", "last_seen", "name", "available",
        F.when(F.col("sid").isNotNull(), F.coalesce("_held", F.lit(False))).alias("held_elsewhere"))
