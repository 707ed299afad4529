"""Store writes: day replacement, empty days, versions, publishing, re-runs and repairs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from snapshift import schemas
from snapshift.operators import catalog
from snapshift.plans import daily
from snapshift.plans.store import new_store

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


@pytest.fixture
def store(spark):
    return new_store(spark, None, "test")


def playlists(spark, rows):
    return spark.createDataFrame(rows, schemas.PLAYLIST_SNAPS)


def test_replace_day_keeps_other_days(spark, store):
    store.replace_day("playlist_snaps", playlists(spark, [(D1, 1, "a", False, 1, None)]), D1)
    store.replace_day("playlist_snaps", playlists(spark, [(D2, 2, "b", True, 2, "x")]), D2)
    store.replace_day("playlist_snaps", playlists(spark, [(D2, 3, "c", True, 2, "x")]), D2)
    got = sorted((r.snapshot_date, r.pid) for r in store.read("playlist_snaps").collect())
    assert got == [(D1, 1), (D2, 3)]


def test_empty_rows_clear_the_day(spark, store):
    store.replace_day("playlist_snaps", playlists(spark, [(D1, 1, "a", False, 1, None)]), D1)
    store.replace_day("playlist_snaps", playlists(spark, [(D2, 2, "b", True, 2, "x")]), D2)
    store.replace_day("playlist_snaps", playlists(spark, []), D2)
    assert store.read("playlist_snaps", D2).count() == 0
    assert store.read("playlist_snaps", D1).count() == 1


def test_replace_days_clears_days_without_rows(spark, store):
    rows = spark.createDataFrame([(D1, "ADD", 1, "a", "a", 0, 0), (D2, "ADD", 2, "b", "b", 0, 0)],
                                 schemas.PLAYLIST_CHANGES)
    store.replace_days("playlist_changes", rows, [D1, D2])
    store.replace_days("playlist_changes", rows.where(F.col("change_date") == D1), [D1, D2])
    assert sorted((r.change_date, r.pid) for r in store.read("playlist_changes").collect()) == [(D1, 1)]


def test_versions_never_overwrite_their_input(spark, store):
    songs = spark.createDataFrame([(1, "a", True)], schemas.KNOWN_SONGS)
    assert store.write_version("known_songs", songs) == 1
    newer = spark.createDataFrame([(1, "a2", None), (2, "b", False)], schemas.KNOWN_SONGS)
    v = store.write_version("known_songs", catalog.upsert([store.read("known_songs"), newer], "sid",
                                                          catalog.SONG_COLUMNS))
    assert v == 2
    assert sorted(tuple(r) for r in store.read("known_songs").collect()) == [(1, "a2", None), (2, "b", False)]


def test_publish_lists_every_copy(spark, store):
    store.write_version("grab_runs", spark.createDataFrame([(D1, "10:00:00")], schemas.RUN_LOG))
    store.replace_day("playlist_snaps", playlists(spark, [(D1, 1, "a", False, 1, None)]), D1)
    manifest = {r.table_name: r.rows for r in store.publish(["grab_runs", "playlist_snaps"], "v1").collect()}
    assert manifest == {"grab_runs": 1, "playlist_snaps": 1}
    copy = spark.read.parquet(f"{store.root}/_published/v1/playlist_snaps")
    assert copy.count() == 1


def test_rerun_of_a_day_is_idempotent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    responses = spark.read.schema(schemas.API_RESPONSES).parquet(f"{root}/api_responses.parquet")
    days = sorted(r[0] for r in responses.select("snapshot_date").distinct().collect())
    store = new_store(spark, root, "rerun")
    ts = dt.datetime.combine(days[0], dt.time(23, 0))
    try:
        once = sorted(daily.run_day(store, responses, days[0], ts, publish=False).collect())
    except daily.CaptureFailed:
        pytest.skip("the first pending capture of this folder is incomplete")
    twice = sorted(daily.run_day(store, responses, days[0], ts, publish=False).collect())
    assert once == twice
    runs = store.read("grab_runs").where(F.col("grab_date") == days[0]).count()
    assert runs >= 1
    baseline = daily.stored_days(store)
    assert days[0] in baseline and baseline[-1] == days[0]


def test_rerun_with_unchanged_snapshot_empties_the_day(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    store = new_store(spark, root, "same")
    days = daily.stored_days(store)
    prev, cur = days[-2], days[-1]
    # Store the baseline's rows again as the current day: nothing changed.
    for name in ("playlist_snaps", "song_snaps", "member_snaps"):
        same = store.staged(store.read(name, prev).withColumn("snapshot_date", F.lit(cur)))
        store.replace_day(name, same, cur)
    daily.write_logs(store, daily.diff_day(store, prev, cur), [cur])
    for name in daily.LOGS:
        assert store.read(name, cur).count() == 0


def test_repairs(spark):
    log = spark.createDataFrame([
        (D1, "DEL", 1, "x", None, 0, 1), (D1, "ADD", 2, None, "y", 1, 0), (D1, "CHG", 3, "p", "q", 0, 0)],
        schemas.PLAYLIST_CHANGES)
    fixed = {r.pid: (r.old_name, r.new_name) for r in catalog.repair_playlist_log(log).collect()}
    assert fixed == {1: ("x", "x"), 2: ("y", "y"), 3: ("p", "q")}
    twice = catalog.repair_playlist_log(catalog.repair_playlist_log(log))
    assert sorted(twice.collect()) == sorted(catalog.repair_playlist_log(log).collect())
    songs = spark.createDataFrame([
        (D1, "DEL", 1, True, None, "x", None), (D1, "ADD", 2, None, True, None, "y"),
        (D1, "CHG", 3, True, False, "p", "q")], schemas.SONG_CHANGES)
    plain = {r.sid: (r.old_name, r.new_name) for r in catalog.repair_song_log(songs).collect()}
    assert plain == {1: (None, None), 2: ("y", "y"), 3: ("p", "q")}
    sym = {r.sid: (r.old_name, r.new_name) for r in catalog.repair_song_log(songs, symmetric=True).collect()}
    assert sym == {1: ("x", "x"), 2: ("y", "y"), 3: ("p", "q")}


def test_readers_take_the_newest_published_version(spark, store):
    store.write_version("grab_runs", spark.createDataFrame([(D1, "10:00:00")], schemas.RUN_LOG))
    store.publish(["grab_runs"], "first")
    store.write_version("grab_runs", spark.createDataFrame([(D1, "10:00:00"), (D2, "11:00:00")], schemas.RUN_LOG))
    store.publish(["grab_runs"], "second", count=False)
    assert store.read_published("grab_runs").count() == 2
