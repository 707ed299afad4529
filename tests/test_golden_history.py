"""A small hand-worked history of three captured days, checked row by row.

Day 1 is 2024-01-01, day 2 2024-01-02 and day 3 2024-01-04 (a day is missed).
The playlists and songs are invented for the test; each case is listed with
the behaviour it pins down.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapshift import schemas
from snapshift.operators import catalog, diff, feed, history, rollup

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 1, 2), dt.date(2024, 1, 4)

# pid: (name, subscribed, songs) per day; None when absent that day.
PLAYLISTS = {
    1: [("Keep", False, [10]), ("Keep", True, [10]), ("Keep", True, [10, 11])],  # untracked change, then drift
    2: [("Old", False, [10]), ("New", False, [10, 14]), ("New", False, [10, 14])],  # renamed and grew
    3: [("Gone", True, [10, 13]), None, None],  # deleted
    4: [None, ("Fresh", False, [14, 15, 99]), ("Fresh", False, [14, 15, 99])],  # added; 99 is an orphan
    5: [("Churn", False, [10, 12]), ("Churn", False, [10, 11]), ("Churn", False, [10, 11])],
    6: [("Touch", True, [11, 12]), ("Touch", True, [11, 12]), ("Touch", True, [11, 12])],  # only songs change
    7: [("Shrink", False, [10, 15]), ("Shrink", False, [10]), ("Shrink", False, [10])],  # only loses a song
    8: [None, ("Empty", False, []), ("Empty", False, [])],  # added with no songs
}
# sid: (name, available) per day.
SONGS = {
    10: [("a", True), ("a", True), ("a", True)],
    11: [("b", True), ("b2", True), ("b2", True)],
    12: [("c", True), ("c", False), ("c", False)],
    13: [("d", True), None, None],
    14: [None, ("e", True), ("e2", True)],
    15: [("f", True), ("f", True), ("f", True)],
}


@pytest.fixture(scope="module")
def snaps(spark):
    days = [D1, D2, D3]
    pl, so, me = [], [], []
    for pid, per_day in PLAYLISTS.items():
        for day, cell in zip(days, per_day):
            if cell:
                name, sub, songs = cell
                pl.append((day, pid, name, sub, len(songs), None))
                me.extend((day, sid, pid) for sid in songs)
    for sid, per_day in SONGS.items():
        for day, cell in zip(days, per_day):
            if cell:
                so.append((day, sid, cell[0], cell[1]))
    return {
        "playlist_snaps": spark.createDataFrame(pl, schemas.PLAYLIST_SNAPS),
        "song_snaps": spark.createDataFrame(so, schemas.SONG_SNAPS),
        "member_snaps": spark.createDataFrame(me, schemas.MEMBER_SNAPS),
    }


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def day2(snaps):
    return {k: diff.pair_days(v, D1, D2) for k, v in snaps.items()}


def test_day2_playlist_log(snaps):
    s = day2(snaps)
    log = rollup.playlist_changes(s["playlist_snaps"], s["member_snaps"], songs=s["song_snaps"])
    assert rows(log, ["change_type", "pid", "old_name", "new_name", "songs_added", "songs_deleted"]) == sorted([
        ("CHG", 2, "Old", "New", 1, 0), ("DEL", 3, "Gone", "Gone", 0, 2), ("ADD", 4, "Fresh", "Fresh", 3, 0),
        ("CHG", 5, "Churn", "Churn", 1, 1), ("CHG", 6, "Touch", "Touch", 0, 0),
        ("CHG", 7, "Shrink", "Shrink", 0, 1), ("ADD", 8, "Empty", "Empty", 0, 0)])
    assert {r.change_date for r in log.collect()} == {D2}


def test_day2_song_log(snaps):
    log = diff.song_diff(day2(snaps)["song_snaps"])
    cols = ["change_type", "sid", "old_available", "new_available", "old_name", "new_name"]
    assert rows(log, cols) == sorted([
        ("CHG", 11, True, True, "b", "b2"), ("CHG", 12, True, False, "c", "c"),
        ("DEL", 13, True, None, "d", "d"), ("ADD", 14, None, True, "e", "e")])


def test_day2_membership_log(snaps):
    log = diff.membership_diff(day2(snaps)["member_snaps"])
    assert rows(log, ["change_type", "sid", "pid"]) == sorted([
        ("ADD", 11, 5), ("ADD", 14, 2), ("ADD", 14, 4), ("ADD", 15, 4), ("ADD", 99, 4),
        ("DEL", 10, 3), ("DEL", 12, 5), ("DEL", 13, 3), ("DEL", 15, 7)])


def test_untracked_change_gives_no_row(snaps):
    # Playlist 1 only gained a subscription on day 2: nothing is logged.
    log = diff.playlist_name_diff(day2(snaps)["playlist_snaps"])
    assert 1 not in {r.pid for r in log.collect()}


def test_day3_against_missed_day(snaps):
    s = {k: diff.pair_days(v, D2, D3) for k, v in snaps.items()}
    log = rollup.playlist_changes(s["playlist_snaps"], s["member_snaps"], songs=s["song_snaps"])
    got = rows(log, ["change_type", "pid", "songs_added", "songs_deleted"])
    assert got == [("CHG", 1, 1, 0), ("CHG", 2, 0, 0), ("CHG", 4, 0, 0)]


def test_backfill_equals_pairwise(snaps):
    days = [D1, D2, D3]
    chained = {k: diff.chain_days(v, days) for k, v in snaps.items()}
    log = rollup.playlist_changes(chained["playlist_snaps"], chained["member_snaps"], songs=chained["song_snaps"])
    first = [r for r in log.collect() if r.change_date == D1]
    assert {r.change_type for r in first} == {"ADD"} and len(first) == 6
    pair = {k: diff.pair_days(v, D1, D2) for k, v in snaps.items()}
    expected = rollup.playlist_changes(pair["playlist_snaps"], pair["member_snaps"], songs=pair["song_snaps"])
    assert sorted(log.where(F.col("change_date") == D2).collect()) == sorted(expected.collect())


def test_report_of_day2(spark, snaps):
    s = day2(snaps)
    song_log = diff.song_diff(s["song_snaps"])
    member_log = diff.membership_diff(s["member_snaps"])
    plog = rollup.playlist_changes(s["playlist_snaps"], s["member_snaps"], song_log=song_log)
    cat_p = catalog.playlist_catalog(spark.createDataFrame([], schemas.KNOWN_PLAYLISTS),
                                     snaps["playlist_snaps"].where(F.col("snapshot_date") == D1).drop("snapshot_date"),
                                     snaps["playlist_snaps"].where(F.col("snapshot_date") == D2).drop("snapshot_date"))
    cat_s = catalog.song_catalog(spark.createDataFrame([], schemas.KNOWN_SONGS),
                                 snaps["song_snaps"].where(F.col("snapshot_date") == D1).drop("snapshot_date"),
                                 snaps["song_snaps"].where(F.col("snapshot_date") == D2).drop("snapshot_date"))
    assert sorted(r.pid for r in cat_p.collect()) == list(range(1, 9))
    assert sorted(r.sid for r in cat_s.collect()) == [10, 11, 12, 13, 14, 15]
    q1 = feed.playlist_feed(plog, cat_p, D2)
    q2 = feed.membership_feed(member_log, cat_s, D2)
    q3 = feed.song_feed(song_log, snaps["member_snaps"], snaps["playlist_snaps"], D2, D2)
    items = feed.report_items(q2, q3)
    tree = {r.pid: [(i.change_type, i.sid) for i in r["items"]] for r in feed.report_tree(q1, items).collect()}
    order = sorted((r.position, r.pid, r.bucket) for r in feed.report_order(q1).collect())
    assert order == [(1, 4, 0), (2, 8, 0), (3, 2, 2), (4, 5, 2), (5, 7, 2), (6, 3, 4), (7, 6, 5)]
    assert tree == {4: [("ADD", 14), ("ADD", 15)], 8: [], 2: [("ADD", 14)], 5: [("DEL", 12), ("CHG", 11)],
                    7: [("DEL", 15)], 3: [("DEL", 10), ("DEL", 13)], 6: [("CHG", 11), ("CHG", 12)]}
    summary = feed.daily_summary(q1, feed.report_days(D3, 3, spark)).collect()
    by_day = {r.day: (r.playlists_added, r.playlists_deleted, r.songs_added, r.songs_deleted) for r in summary}
    assert by_day == {D2: (2, 1, 5, 4), dt.date(2024, 1, 3): (0, 0, 0, 0), D3: (0, 0, 0, 0)}
    assert [r.banner for r in summary if r.day == D2] == ["歌单+2-1/歌曲+5-4"]


def test_run_log_pairs_and_missed_days(spark):
    runs = spark.createDataFrame(
        [(D3, "10:00:00"), (D1, "23:59:58"), (D1, "08:00:00"), (D2, "09:30:00")], schemas.RUN_LOG)
    pairs = {r.day: r.baseline_day for r in history.snapshot_pairs(runs).collect()}
    assert pairs == {D1: None, D2: D1, D3: D2}
    missed = history.missed_capture_days(runs, [D1, D3], spark).collect()
    assert [(r.day, r.runs) for r in missed] == [(D2, 1), (dt.date(2024, 1, 3), 0)]
    assert history.runs_per_day(runs, D1).collect()[0].action == "rerun"
    assert history.runs_per_day(runs, dt.date(2024, 1, 3)).collect()[0].action == "new_day"
    appended = history.append_run(runs, dt.datetime(2024, 1, 5, 7, 3, 9), spark)
    assert (dt.date(2024, 1, 5), "07:03:09") in {(r.grab_date, r.grab_time) for r in appended.collect()}
    assert history.append_run(runs, dt.datetime(2024, 1, 1, 8, 0, 0), spark).count() == 4


def test_day_must_be_a_date(snaps):
    with pytest.raises(TypeError):
        diff.pair_days(snaps["playlist_snaps"], D1, "2024-01-02")
    with pytest.raises(ValueError):
        diff.pair_days(snaps["playlist_snaps"], D2, D1)


def test_replay_finds_a_broken_log(spark, snaps):
    days = [D1, D2, D3]
    members = diff.chain_days(snaps["member_snaps"], days)
    log = diff.membership_diff(members)
    assert history.edge_log_replay(members, log).count() == 0
    # Drop one real ADD, delete a pair that is still there, and add one that is not.
    broken = log.where(~((F.col("change_date") == D2) & (F.col("sid") == 11) & (F.col("pid") == 5))).unionByName(
        spark.createDataFrame([(D3, "DEL", 10, 2), (D3, "ADD", 13, 8)], schemas.MEMBER_CHANGES))
    got = {(r.day, r.sid, r.pid, r.side) for r in history.edge_log_replay(members, broken).collect()}
    assert got == {(D2, 11, 5, "missing"), (D3, 10, 2, "missing"), (D3, 13, 8, "extra")}


def test_staged_steps_equal_the_single_pass_on_real_tables(spark, data_dir):
    import os
    from snapshift.plans import jobs
    s = jobs.latest_stacks(spark, os.path.join(data_dir, "sf0.01"))
    one = rollup.playlist_changes(s["playlist_snaps"], s["member_snaps"], songs=s["song_snaps"])
    staged = rollup.staged_playlist_changes(s["playlist_snaps"], s["member_snaps"], s["song_snaps"])
    assert sorted(one.collect()) == sorted(staged.collect())


def test_day_table_without_broadcast_and_restricted_days(spark, snaps):
    days = [D1, D2, D3]
    members = snaps["member_snaps"]
    broadcast = sorted(diff.membership_diff(diff.chain_days(members, days)).collect())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = sorted(diff.membership_diff(diff.chain_days(members, days)).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert broadcast == shuffled
    only_d3 = sorted(diff.membership_diff(diff.chain_days(members, days, only=[D3])).collect())
    assert only_d3 == [r for r in broadcast if r.change_date == D3]
