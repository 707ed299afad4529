"""Ready-to-run jobs over a folder of tables, one per query, each taking (spark, root).

``root`` holds the tables as ``<name>.parquet``. Parameters that the library
functions take explicitly get data-derived defaults here:

* two-day diffs compare the latest captured day with its baseline, the
  captured day before it;
* feeds and reports show the latest day of the stored change logs;
* ingest steps work on the next pending capture: the earliest day of raw
  responses later than the latest stored snapshot.

Jobs that write (stores, logs, catalogs, published copies) work in a fresh
store folder under the session's warehouse directory, seeded from ``root``,
and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.operators import archive, catalog, diff, feed, history, ingest, periods, rollup
from snapshift.plans import daily
from snapshift.plans.store import Store, new_store
from snapshift.sources.tables import captured_days, latest_pair, read_table


def latest_stacks(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The three snapshot tables stacked for diffing the latest captured day."""
    prev, cur = latest_pair(captured_days(spark, root))
    return {name: diff.pair_days(read_table(spark, root, name), prev, cur)
            for name in ("playlist_snaps", "song_snaps", "member_snaps")}


def all_day_stacks(spark: SparkSession, root: str, only=None) -> dict[str, DataFrame]:
    """The three snapshot tables stacked for diffing every captured day."""
    days = captured_days(spark, root)
    return {name: diff.chain_days(read_table(spark, root, name), days, only=only)
            for name in ("playlist_snaps", "song_snaps", "member_snaps")}


# Two-day diffs of the latest captured day.

def playlists_renamed(spark: SparkSession, root: str) -> DataFrame:
    log = diff.playlist_name_diff(latest_stacks(spark, root)["playlist_snaps"])
    return log.where("change_type = 'CHG'")


def playlists_added(spark: SparkSession, root: str) -> DataFrame:
    log = diff.playlist_name_diff(latest_stacks(spark, root)["playlist_snaps"])
    return log.where("change_type = 'ADD'")


def playlists_deleted(spark: SparkSession, root: str) -> DataFrame:
    log = diff.playlist_name_diff(latest_stacks(spark, root)["playlist_snaps"])
    return log.where("change_type = 'DEL'")


def playlist_diff(spark: SparkSession, root: str) -> DataFrame:
    return diff.playlist_name_diff(latest_stacks(spark, root)["playlist_snaps"])


def songs_changed(spark: SparkSession, root: str) -> DataFrame:
    return diff.song_diff(latest_stacks(spark, root)["song_snaps"]).where("change_type = 'CHG'")


def songs_added(spark: SparkSession, root: str) -> DataFrame:
    return diff.song_diff(latest_stacks(spark, root)["song_snaps"]).where("change_type = 'ADD'")


def songs_deleted(spark: SparkSession, root: str) -> DataFrame:
    return diff.song_diff(latest_stacks(spark, root)["song_snaps"]).where("change_type = 'DEL'")


def song_changes(spark: SparkSession, root: str) -> DataFrame:
    return diff.song_diff(latest_stacks(spark, root)["song_snaps"])


def memberships_added(spark: SparkSession, root: str) -> DataFrame:
    log = diff.membership_diff(latest_stacks(spark, root)["member_snaps"])
    return log.where("change_type = 'ADD'")


def memberships_deleted(spark: SparkSession, root: str) -> DataFrame:
    log = diff.membership_diff(latest_stacks(spark, root)["member_snaps"])
    return log.where("change_type = 'DEL'")


def membership_changes(spark: SparkSession, root: str) -> DataFrame:
    return diff.membership_diff(latest_stacks(spark, root)["member_snaps"])


def added_counts(spark: SparkSession, root: str) -> DataFrame:
    s = latest_stacks(spark, root)
    return rollup.added_counts(s["playlist_snaps"], diff.membership_diff(s["member_snaps"]))


def deleted_counts(spark: SparkSession, root: str) -> DataFrame:
    s = latest_stacks(spark, root)
    return rollup.deleted_counts(s["playlist_snaps"], diff.membership_diff(s["member_snaps"]))


def touched_playlists(spark: SparkSession, root: str) -> DataFrame:
    s = latest_stacks(spark, root)
    return rollup.touched_playlists(s["playlist_snaps"], s["member_snaps"],
                                    diff.song_diff(s["song_snaps"]))


def counted_playlist_changes(spark: SparkSession, root: str) -> DataFrame:
    s = latest_stacks(spark, root)
    return rollup.counted_playlist_changes(s["playlist_snaps"], s["member_snaps"])


def playlist_changes(spark: SparkSession, root: str) -> DataFrame:
    s = latest_stacks(spark, root)
    return rollup.playlist_changes(s["playlist_snaps"], s["member_snaps"], songs=s["song_snaps"])


# Defaults derived from the data.

PLAYLIST_REQUEST_URL = "https://music.example.com/api/v6/playlist/detail?id={id}"
PLAYLIST_PAGE_URL = "https://music.example.com/playlist?id={id}"
SONG_PAGE_URL = "https://music.example.com/song?id={id}"


def _one(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    return df.collect()[0][0]


def report_day(spark: SparkSession, root: str):
    """The latest day of the stored playlist change log: the report shown by default."""
    return _one(read_table(spark, root, "past_playlist_changes").agg(F.max("change_date")))


def pending_day(spark: SparkSession, root: str):
    """The next capture to ingest: the earliest response day after the latest stored snapshot."""
    days = captured_days(spark, root)
    responses = read_table(spark, root, "api_responses")
    if days:
        later = _one(responses.where(F.col("snapshot_date") > F.lit(days[-1])).agg(F.min("snapshot_date")))
        if later is not None:
            return later
    return _one(responses.agg(F.max("snapshot_date")))


def latest_member_day(spark: SparkSession, root: str):
    return _one(read_table(spark, root, "member_snaps").agg(F.max("snapshot_date")))




def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


# Catalogs and repairs.

def _pair_snapshot(spark: SparkSession, root: str, name: str):
    prev, cur = latest_pair(captured_days(spark, root))
    snaps = read_table(spark, root, name)

    def on(d):
        return snaps.where(F.col("snapshot_date") == F.lit(d)).drop("snapshot_date")

    return (on(prev) if prev is not None else None), on(cur)


def catalog_diff(spark: SparkSession, root: str) -> DataFrame:
    """What each day's upsert added to the two catalogs or changed in them, to audit their drift."""
    read = lambda table: read_table(spark, root, table)
    playlists = catalog.catalog_diff(read("known_playlists"), read("playlist_snaps"), "pid", catalog.PLAYLIST_COLUMNS)
    songs = catalog.catalog_diff(read("known_songs"), read("song_snaps"), "sid", catalog.SONG_COLUMNS)
    both = playlists.withColumn("table_name", F.lit("known_playlists")).unionByName(
        songs.withColumn("table_name", F.lit("known_songs")), allowMissingColumns=True)
    sides = [f"{side}_{c}" for c in ("name", "subscribed", "track_count", "cover_url", "available") for side in ("old", "new")]
    return both.select("change_date", "table_name", "id", "change_type", *sides)


def song_catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the song catalog with the latest captured day and its baseline; store the new version."""
    store = new_store(spark, root, "catalog")
    prev, cur = _pair_snapshot(spark, root, "song_snaps")
    store.write_version("known_songs", catalog.song_catalog(store.read("known_songs"), prev, cur))
    return store.read("known_songs")


def playlist_catalog_upsert(spark: SparkSession, root: str) -> DataFrame:
    store = new_store(spark, root, "catalog")
    prev, cur = _pair_snapshot(spark, root, "playlist_snaps")
    store.write_version("known_playlists", catalog.playlist_catalog(store.read("known_playlists"), prev, cur))
    return store.read("known_playlists")


def catalog_rebuild_playlists(spark: SparkSession, root: str) -> DataFrame:
    store = new_store(spark, root, "catalog")
    store.write_version("known_playlists", catalog.rebuild_catalog(
        store.read("known_playlists"), store.read("playlist_snaps"), "pid", catalog.PLAYLIST_COLUMNS))
    return store.read("known_playlists")


def catalog_rebuild_songs(spark: SparkSession, root: str) -> DataFrame:
    store = new_store(spark, root, "catalog")
    store.write_version("known_songs", catalog.rebuild_catalog(
        store.read("known_songs"), store.read("song_snaps"), "sid", catalog.SONG_COLUMNS))
    return store.read("known_songs")


def _replace_log(store: Store, name: str, df: DataFrame) -> DataFrame:
    """Replace every stored day of a log with ``df``, which may read that log."""
    days = [r[0] for r in store.read(name).select("change_date").distinct().collect()]
    store.replace_days(name, df, days)
    return store.read(name)


def repair_playlist_log(spark: SparkSession, root: str) -> DataFrame:
    store = new_store(spark, root, "repair")
    return _replace_log(store, "past_playlist_changes",
                        catalog.repair_playlist_log(store.read("past_playlist_changes")))


def repair_song_log(spark: SparkSession, root: str) -> DataFrame:
    store = new_store(spark, root, "repair")
    return _replace_log(store, "past_song_changes", catalog.repair_song_log(store.read("past_song_changes")))


def replace_day_logs(spark: SparkSession, root: str) -> DataFrame:
    """Rewrite the latest day of the legacy playlist log with its repaired rows."""
    store = new_store(spark, root, "logs")
    day = report_day(spark, root)
    rows = catalog.repair_playlist_log(store.read("past_playlist_changes", day))
    store.replace_day("past_playlist_changes", store.staged(rows), day)
    return store.read("past_playlist_changes")


# Change feed and report of the latest logged day.

def _q1(spark, root, day):
    return feed.playlist_feed(read_table(spark, root, "past_playlist_changes"),
                              read_table(spark, root, "known_playlists"), day)


def _q2(spark, root, day):
    return feed.membership_feed(read_table(spark, root, "past_member_changes"),
                                read_table(spark, root, "known_songs"), day)


def _q3(spark, root, day):
    return feed.song_feed(read_table(spark, root, "past_song_changes"), read_table(spark, root, "member_snaps"),
                          read_table(spark, root, "playlist_snaps"), day, latest_member_day(spark, root))


def playlist_feed(spark: SparkSession, root: str) -> DataFrame:
    return _q1(spark, root, report_day(spark, root))


def membership_feed(spark: SparkSession, root: str) -> DataFrame:
    return _q2(spark, root, report_day(spark, root))


def song_feed(spark: SparkSession, root: str) -> DataFrame:
    return _q3(spark, root, report_day(spark, root))


def _items(spark, root, day):
    return feed.report_items(_q2(spark, root, day), _q3(spark, root, day))


def report_items(spark: SparkSession, root: str) -> DataFrame:
    return _items(spark, root, report_day(spark, root))


def report_tree(spark: SparkSession, root: str) -> DataFrame:
    day = report_day(spark, root)
    return feed.report_tree(_q1(spark, root, day), _items(spark, root, day))


def report_order(spark: SparkSession, root: str) -> DataFrame:
    return feed.report_order(_q1(spark, root, report_day(spark, root)))


def playlist_labels(spark: SparkSession, root: str) -> DataFrame:
    return feed.playlist_labels(_q1(spark, root, report_day(spark, root)), PLAYLIST_PAGE_URL)


def song_labels(spark: SparkSession, root: str) -> DataFrame:
    return feed.song_labels(_items(spark, root, report_day(spark, root)), SONG_PAGE_URL)


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Totals for every calendar day from the first to the last day of the playlist log."""
    log = read_table(spark, root, "past_playlist_changes")
    first, last = log.agg(F.min("change_date"), F.max("change_date")).collect()[0]
    rows = feed.playlist_feed(log, read_table(spark, root, "known_playlists"), None)
    return feed.daily_summary(rows, feed.report_days(last, (last - first).days + 1, spark))


def day_feed_json(spark: SparkSession, root: str) -> DataFrame:
    """Write the latest day's feed as JSON lines, one folder per section, and read it back."""
    day = report_day(spark, root)
    lines = feed.feed_json({"playlists": _q1(spark, root, day), "memberships": _q2(spark, root, day),
                            "songs": _q3(spark, root, day)})
    store = new_store(spark, root, "feed")
    path = f"{store.root}/feed/day={day.isoformat()}"
    lines.write.mode("overwrite").partitionBy("section").text(path)
    back = spark.read.schema("line string, section string").text(path)
    return back.select("section", F.col("line"))


def day_report(spark: SparkSession, root: str) -> DataFrame:
    day = report_day(spark, root)
    q1 = _q1(spark, root, day)
    order = feed.report_order(q1)
    labels = feed.playlist_labels(q1, PLAYLIST_PAGE_URL)
    tree = feed.report_tree(q1, _items(spark, root, day)).select("change_date", "pid", "items")
    return (order.join(labels, ["change_date", "pid"]).join(tree, ["change_date", "pid"])
            .select("change_date", "pid", "position", "bucket", "label", "link", "items"))


# Run log and history.

def runs_per_day(spark: SparkSession, root: str) -> DataFrame:
    return history.runs_per_day(read_table(spark, root, "grab_runs"), pending_day(spark, root))


def run_started(spark: SparkSession, root: str, day):
    """Local start time of a capture run: its first response's fetch time."""
    return _one(read_table(spark, root, "api_responses", day).agg(F.min("fetched_at")))


def append_run(spark: SparkSession, root: str) -> DataFrame:
    store = new_store(spark, root, "runs")
    run_ts = run_started(spark, root, pending_day(spark, root))
    store.write_version("grab_runs", history.append_run(store.read("grab_runs"), run_ts, spark))
    return store.read("grab_runs")


def snapshot_pairs(spark: SparkSession, root: str) -> DataFrame:
    return history.snapshot_pairs(read_table(spark, root, "grab_runs"))


def missed_capture_days(spark: SparkSession, root: str) -> DataFrame:
    return history.missed_capture_days(read_table(spark, root, "grab_runs"), captured_days(spark, root), spark)


def edge_log_replay(spark: SparkSession, root: str) -> DataFrame:
    return history.edge_log_replay(all_day_stacks(spark, root)["member_snaps"])


# Backfills over every stored day.

def _backfill(spark: SparkSession, root: str, name: str) -> DataFrame:
    store = new_store(spark, root, "backfill")
    return daily.backfill_logs(store, names=(name,))[name]


def backfill_playlist_changes(spark: SparkSession, root: str) -> DataFrame:
    return _backfill(spark, root, "playlist_changes")


def backfill_song_changes(spark: SparkSession, root: str) -> DataFrame:
    return _backfill(spark, root, "song_changes")


def backfill_membership_changes(spark: SparkSession, root: str) -> DataFrame:
    return _backfill(spark, root, "membership_changes")


def _history(spark: SparkSession, root: str, log: str, legacy: DataFrame, keys: list[str]) -> DataFrame:
    """Legacy rows followed by the rebuilt log, a rebuilt row winning on the same keys; stored as one log."""
    store = new_store(spark, root, "history")
    rebuilt = daily.backfill_logs(store, names=(log,))[log]
    merged = catalog.merge_logs(legacy, rebuilt, keys)
    days = [r[0] for r in merged.select("change_date").distinct().collect()]
    store.replace_days(log, merged, days)
    return store.read(log)


def change_history_playlists(spark: SparkSession, root: str) -> DataFrame:
    """Repaired legacy rows followed by the rebuilt log; a rebuilt row wins on the same day and pid."""
    legacy = catalog.repair_playlist_log(read_table(spark, root, "past_playlist_changes"))
    return _history(spark, root, "playlist_changes", legacy, ["change_date", "pid"])


def change_history_songs(spark: SparkSession, root: str) -> DataFrame:
    """Repaired legacy song rows followed by the rebuilt song log; a rebuilt row wins on the same day and sid."""
    legacy = catalog.repair_song_log(read_table(spark, root, "past_song_changes"))
    return _history(spark, root, "song_changes", legacy, ["change_date", "sid"])


def change_history_memberships(spark: SparkSession, root: str) -> DataFrame:
    """Legacy membership rows followed by the rebuilt log; a rebuilt row wins on the same day and pair."""
    legacy = read_table(spark, root, "past_member_changes")
    return _history(spark, root, "membership_changes", legacy, ["change_date", "sid", "pid"])


def point_in_time_feed(spark: SparkSession, root: str) -> DataFrame:
    """The latest captured day's playlist log with ``subscribed`` as of that day."""
    days = captured_days(spark, root)
    s = latest_stacks(spark, root)
    log = rollup.playlist_changes(s["playlist_snaps"], s["member_snaps"], songs=s["song_snaps"])
    return feed.point_in_time(log, s["playlist_snaps"]) if days else log


# Ingest of the next pending capture day.

def _responses(spark, root):
    return read_table(spark, root, "api_responses")


def response_scan(spark: SparkSession, root: str) -> DataFrame:
    return ingest.response_scan(_responses(spark, root))


def response_status(spark: SparkSession, root: str) -> DataFrame:
    return ingest.response_status(_responses(spark, root))


def request_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return ingest.request_outcomes(_responses(spark, root))


def capture_health(spark: SparkSession, root: str) -> DataFrame:
    return ingest.capture_health(_responses(spark, root))


def privilege_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return ingest.payload_mismatches(_responses(spark, root))


def response_quarantine(spark: SparkSession, root: str) -> DataFrame:
    store = new_store(spark, root, "quarantine")
    rows = ingest.quarantine(_responses(spark, root))
    days = [r[0] for r in _responses(spark, root).select("snapshot_date").distinct().collect()]
    store.replace_days("response_quarantine", rows, days, reads_table=False)
    return store.read("response_quarantine")


def _bodies(spark, root, kind, day=None):
    day = pending_day(spark, root) if day is None else day
    return ingest.accepted_bodies(_responses(spark, root), kind, day)


def ingest_playlists(spark: SparkSession, root: str) -> DataFrame:
    return ingest.extract_playlists(_bodies(spark, root, "playlist_list"))


def playlist_request_plan(spark: SparkSession, root: str) -> DataFrame:
    return ingest.plan_playlist_requests(ingest_playlists(spark, root), PLAYLIST_REQUEST_URL)


def inline_songs(spark: SparkSession, root: str) -> DataFrame:
    return ingest.extract_inline_songs(_bodies(spark, root, "playlist_detail"))


def ingest_memberships(spark: SparkSession, root: str) -> DataFrame:
    return ingest.extract_memberships(_bodies(spark, root, "playlist_detail"))


def song_batch_plan(spark: SparkSession, root: str) -> DataFrame:
    return ingest.plan_song_batches(_bodies(spark, root, "playlist_detail"))


def detail_songs(spark: SparkSession, root: str) -> DataFrame:
    return ingest.extract_detail_songs(_bodies(spark, root, "song_detail"))


def ingest_songs(spark: SparkSession, root: str) -> DataFrame:
    day = pending_day(spark, root)
    return ingest.latest_songs(ingest.extract_inline_songs(_bodies(spark, root, "playlist_detail", day)),
                               ingest.extract_detail_songs(_bodies(spark, root, "song_detail", day)))


def snapshot_violations(spark: SparkSession, root: str) -> DataFrame:
    return ingest.snapshot_violations(read_table(spark, root, "playlist_snaps"),
                                      read_table(spark, root, "song_snaps"),
                                      read_table(spark, root, "member_snaps"))


CAPTURE_COUNTS = "table_name string, snapshot_date date, rows bigint"


def capture_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Validate and store the next pending capture; no rows when it fails."""
    store = new_store(spark, root, "capture")
    try:
        return daily.store_capture(store, _responses(spark, root), pending_day(spark, root))
    except daily.CaptureFailed:
        return _empty(spark, CAPTURE_COUNTS)


def replace_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Store the next pending capture's playlists as that day of the playlist snapshot."""
    store = new_store(spark, root, "snapshot")
    day = pending_day(spark, root)
    store.replace_day("playlist_snaps", ingest_playlists(spark, root), day)
    return store.read("playlist_snaps")


def snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    """The latest captured day of the playlist snapshot."""
    return read_table(spark, root, "playlist_snaps", captured_days(spark, root)[-1])


def publish_tables(spark: SparkSession, root: str) -> DataFrame:
    store = new_store(spark, root, "publish")
    return store.publish(("playlist_snaps", "song_snaps", "member_snaps", "grab_runs",
                          "known_playlists", "known_songs"))


def published_feed(spark: SparkSession, root: str) -> DataFrame:
    """Publish all stored tables as one version and serve the feed of every logged day from it alone."""
    store = new_store(spark, root, "reader")
    store.publish(("playlist_snaps", "song_snaps", "member_snaps", "grab_runs", "past_playlist_changes",
                   "past_song_changes", "past_member_changes", "known_playlists", "known_songs"), count=False)
    version = store.newest_published()
    read = lambda name: store.read_published(name, version)
    members = read("member_snaps")
    return feed.whole_feed(
        feed.playlist_feed(read("past_playlist_changes"), read("known_playlists"), None),
        feed.membership_feed(read("past_member_changes"), read("known_songs"), None),
        feed.song_feed(read("past_song_changes"), members, read("playlist_snaps"), None,
                       _one(members.agg(F.max("snapshot_date")))))


def capture_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Store, for every day of raw responses, the memberships whose song or playlist it did not deliver."""
    store = new_store(spark, root, "orphans")
    responses = _responses(spark, root)
    accepted = store.staged(ingest.accepted_attempts(responses, None))
    days = [r[0] for r in responses.select("snapshot_date").distinct().collect()]
    store.replace_days("capture_orphans", ingest.orphan_memberships(*daily.extract_snapshot(accepted)), days,
                       reads_table=False)
    return store.read("capture_orphans")


# Whole runs of capture days.

PLAYLIST_LOG = ("change_date date, change_type string, pid bigint, old_name string, new_name string,"
                " songs_added bigint, songs_deleted bigint")


def daily_change_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the next pending capture day end to end; no rows when its capture fails."""
    store = new_store(spark, root, "daily")
    day = pending_day(spark, root)
    try:
        return daily.run_day(store, _responses(spark, root), day, run_started(spark, root, day))
    except daily.CaptureFailed:
        return _empty(spark, PLAYLIST_LOG)


def rerun_day_idempotent(spark: SparkSession, root: str) -> DataFrame:
    """Run the next pending capture day twice; the stored rows are those of one run."""
    store = new_store(spark, root, "rerun")
    day = pending_day(spark, root)
    ts = run_started(spark, root, day)
    try:
        daily.run_day(store, _responses(spark, root), day, ts)
        daily.run_day(store, _responses(spark, root), day, ts + dt.timedelta(seconds=1))
    except daily.CaptureFailed:
        return _empty(spark, PLAYLIST_LOG)
    return store.read("playlist_changes", day)


def multi_day_catchup(spark: SparkSession, root: str) -> DataFrame:
    """Run every pending capture day in date order, skipping days that fail."""
    store = new_store(spark, root, "catchup")
    responses = _responses(spark, root)
    latest = captured_days(spark, root)[-1]
    pending = sorted(r[0] for r in responses.where(F.col("snapshot_date") > F.lit(latest))
                     .select("snapshot_date").distinct().collect())
    times = {d: run_started(spark, root, d) for d in pending}
    results = daily.run_days(store, responses, pending, times)
    stored = [d for d, outcome in results if outcome == "stored"]
    return store.read("playlist_changes").where(F.col("change_date").isin(stored))


def salvage_capture(spark: SparkSession, root: str) -> DataFrame:
    """Run every pending capture day, completing what failed requests left out from the day before."""
    store = new_store(spark, root, "salvage")
    responses = _responses(spark, root)
    latest = captured_days(spark, root)[-1]
    pending = responses.where(F.col("snapshot_date") > F.lit(latest)).groupBy("snapshot_date").agg(F.min("fetched_at")).collect()
    stored = []
    for day, started in sorted(pending):
        try:
            daily.salvage_day(store, responses, day, started)
            stored.append(day)
        except daily.CaptureFailed:  # nothing is written for such a day
            continue
    return store.read("playlist_changes").where(F.col("change_date").isin(stored))


def recapture_stored_day(spark: SparkSession, root: str) -> DataFrame:
    """Replace the latest recaptured day by its second capture; no rows when that fails."""
    store = new_store(spark, root, "recapture")
    responses = read_table(spark, root, "recapture_responses")
    day = _one(responses.agg(F.max("snapshot_date")))
    started = _one(responses.where(F.col("snapshot_date") == F.lit(day)).agg(F.min("fetched_at")))
    daily.rebuild_catalogs(store)
    try:
        return daily.recapture_day(store, responses, day, started)
    except daily.CaptureFailed:
        return _empty(spark, PLAYLIST_LOG)


def capture_resume_plan(spark: SparkSession, root: str) -> DataFrame:
    """The requests that every unfinished capture day still needs."""
    store = new_store(spark, root, "resume")
    responses = _responses(spark, root)
    outcomes = store.staged(ingest.request_outcomes(responses))
    return ingest.resume_plan(outcomes, store.staged(ingest.accepted_attempts(responses, None, outcomes)))


def report_archive(spark: SparkSession, root: str) -> DataFrame:
    """Store the full report of every captured day, as it read that day."""
    store = new_store(spark, root, "archive")
    days = captured_days(spark, root)
    stacks = all_day_stacks(spark, root)
    rows = archive.report_archive(stacks, read_table(spark, root, "song_snaps"), read_table(spark, root, "known_songs"),
                                  store.staged(diff.song_diff(stacks["song_snaps"])), store.staged(diff.membership_diff(stacks["member_snaps"])))
    store.replace_days("report_archive", rows, days, reads_table=False)
    return store.read("report_archive").select(*archive.COLUMNS)


# Longer views over the stored history.

LEGACY_LOGS = {"playlist_snaps": "past_playlist_changes", "song_snaps": "past_song_changes",
               "member_snaps": "past_member_changes"}


def membership_periods(spark: SparkSession, root: str) -> DataFrame:
    """When each song joined and left each playlist, over all captured days."""
    return history.membership_periods(read_table(spark, root, "member_snaps"), captured_days(spark, root))


def unplayable_songs(spark: SparkSession, root: str) -> DataFrame:
    """Songs in the latest captured playlists that can no longer be played, and since when."""
    read = lambda name: read_table(spark, root, name)
    return history.unplayable_songs(read("playlist_snaps"), read("song_snaps"), read("member_snaps"),
                                    captured_days(spark, root)[-1])


def lost_playlists(spark: SparkSession, root: str) -> DataFrame:
    """The songs of every playlist that has disappeared, so that it can be put together again."""
    read = lambda name: read_table(spark, root, name)
    return history.lost_playlists(read("playlist_snaps"), read("song_snaps"), read("member_snaps"), read("known_songs"),
                                  captured_days(spark, root)[-1])


def snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Store all daily snapshots once per change; every captured day can be read back from it."""
    return daily.store_history(new_store(spark, root, "history"))


def log_contradictions(spark: SparkSession, root: str) -> DataFrame:
    """Where the legacy change logs contradict themselves, so that changes in between must be missing."""
    return periods.log_contradictions({name: read_table(spark, root, name) for name in LEGACY_LOGS.values()})


def past_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Store the daily snapshots of the time before captures were kept, rebuilt from the legacy logs."""
    store = new_store(spark, root, "past")
    first = captured_days(spark, root)[0]
    store.write_version("past_snapshots", periods.past_snapshots(
        {name: read_table(spark, root, log) for name, log in LEGACY_LOGS.items()},
        {name: read_table(spark, root, name, first) for name in LEGACY_LOGS}))
    return store.read("past_snapshots")


def playlist_catalog_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The playlist catalog as it stood at the end of the captured day before the latest one.

    A past day's report joined to this catalog, instead of today's, no longer
    changes as later days arrive.
    """
    days = captured_days(spark, root)
    as_of = days[-2] if len(days) > 1 else days[-1]
    snaps = read_table(spark, root, "playlist_snaps").where(F.col("snapshot_date") <= F.lit(as_of))
    return catalog.rebuild_catalog(read_table(spark, root, "known_playlists"), snaps, "pid",
                                   catalog.PLAYLIST_COLUMNS)


def playlist_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per playlist over every stored day: how often it was added, deleted, renamed and changed."""
    s = all_day_stacks(spark, root)
    log = rollup.playlist_changes(s["playlist_snaps"], s["member_snaps"], songs=s["song_snaps"])
    return history.playlist_churn(log)


def song_catalog_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The song catalog as it stood at the end of the captured day before the latest one."""
    days = captured_days(spark, root)
    as_of = days[-2] if len(days) > 1 else days[-1]
    snaps = read_table(spark, root, "song_snaps").where(F.col("snapshot_date") <= F.lit(as_of))
    return catalog.rebuild_catalog(read_table(spark, root, "known_songs"), snaps, "sid", catalog.SONG_COLUMNS)


def song_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per song over every stored day: renames, availability flips, and memberships gained and lost."""
    s = all_day_stacks(spark, root)
    return history.song_churn(diff.song_diff(s["song_snaps"]), diff.membership_diff(s["member_snaps"]))
