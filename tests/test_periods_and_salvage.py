"""History as periods, lost playlists, contradicting logs, and captures that failed in part.

The API bodies are made up for the tests.
"""

import datetime as dt

import pytest

from snapshift import schemas
from snapshift.operators import history, periods
from snapshift.plans import daily
from snapshift.plans.store import Store
from tests.test_recapture_and_archive import D1, D2, D3, TS, detail, listing, responses, songs

A = [dt.date(2026, 4, d) for d in range(31)[1:]]


def table(spark, name, rows):
    return spark.createDataFrame(rows, schemas.TABLES[name])


def found(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def fill(store, spark, playlists, song_rows, members):
    for day in (D1, D2, D3):
        on = lambda rows: [r for r in rows if r[0] == day]
        daily.store_snapshot(store, day, {"playlist_snaps": table(spark, "playlist_snaps", on(playlists)), "song_snaps": table(spark, "song_snaps", on(song_rows)),
                                          "member_snaps": table(spark, "member_snaps", on(members))})


def test_history_has_one_row_per_change(spark, store):
    fill(store, spark, [(D1, 1, "a", False, 1, None), (D2, 1, "b", False, 1, None), (D3, 1, "a", False, 1, None)],
         [(D1, 10, "s", None), (D2, 10, "s", None), (D3, 10, "s", True)], [(D1, 10, 1), (D1, 10, 1), (D3, 10, 1)])
    got = {(r["table_name"], r["first_day"], r["last_day"], r["name"], r["available"]) for r in daily.store_history(store).collect()}
    assert got == {("playlist_snaps", D1, D1, "a", None), ("playlist_snaps", D2, D2, "b", None), ("playlist_snaps", D3, D3, "a", None),
                   ("song_snaps", D1, D2, "s", None), ("song_snaps", D3, D3, "s", True),
                   ("member_snaps", D1, D1, None, None), ("member_snaps", D3, D3, None, None)}


def test_no_task_gets_much_more_than_its_share_of_memberships(spark, monkeypatch):
    monkeypatch.setattr(periods, "TASK_ROWS", 100, raising=False)
    members = table(spark, "member_snaps", [(day, sid, 1) for sid in range(1000) for day in (D1, D3)])
    for runs in (history.membership_periods(members, [D1, D2, D3]), periods.snapshot_history({"member_snaps": members}, [D1, D2, D3])):
        sizes = [len(part) for part in runs.rdd.glom().collect()]
        assert sum(sizes) == 2000 and len(sizes) == 21 and max(sizes) < 200


def test_a_wrong_history_is_noticed(spark):
    snaps = {"member_snaps": table(spark, "member_snaps", [(D1, 10, 1), (D3, 10, 1), (D3, 11, 1)])}
    right = periods.snapshot_history(snaps, [D1, D2, D3])
    assert not periods.misread_rows(right, snaps, [D1, D2, D3]).count()
    bridged = right.selectExpr("pid", "sid", "DATE'2026-05-01' AS first_day", "last_day", "table_name").distinct()
    assert {r["snapshot_date"] for r in periods.misread_rows(bridged, snaps, [D1, D2, D3]).collect()} == {D1, D2}


def test_lost_playlists_keep_their_last_songs(spark):
    playlists = [(D1, 1, "old", False, 1, None), (D2, 1, "gone", True, 1, None), (D1, 2, "back", False, 1, None), (D3, 2, "back", False, 1, None), (D1, 3, "empty", False, 0, None)]
    members = [(D1, 9, 1), (D2, 10, 1), (D2, 10, 1), (D2, 11, 1), (D2, 12, 1), (D3, 10, 2)]
    got = history.lost_playlists(table(spark, "playlist_snaps", playlists), table(spark, "song_snaps", [(D1, 10, "x", True), (D3, 10, "y", None)]),
                                 table(spark, "member_snaps", members), table(spark, "known_songs", [(10, "z", True), (11, "known", False)]), D3)
    assert found(got) == sorted([(1, 10, "gone", True, D2, "y", None, True), (1, 11, "gone", True, D2, "known", False, False),
                                 (1, 12, "gone", True, D2, None, None, False), (3, None, "empty", False, D1, None, None, None)], key=str)


def test_contradictions_between_log_rows(spark):
    logs = {"past_playlist_changes": table(spark, "past_playlist_changes", [
                (A[0], "ADD", 1, None, "a", 0, 0), (A[2], "CHG", 1, "a", "b", 0, 0), (A[3], "DEL", 1, "b ", None, 0, 0), (A[5], "CHG", 1, "b", "c", 0, 0)]),
            "past_song_changes": table(spark, "past_song_changes", [
                (A[0], "CHG", 7, True, None, "s", "s"), (A[1], "CHG", 7, None, True, "s", "s"), (A[2], "DEL", 7, False, None, "s", None)]),
            "past_member_changes": table(spark, "past_member_changes", [(A[0], "ADD", 7, 1), (A[1], "ADD", 7, 1), (A[1], "DEL", 8, 1), (A[2], "ADD", 8, 1)])}
    assert found(periods.log_contradictions(logs)) == sorted([
        ("past_playlist_changes", A[3], 1, None, "DEL", A[2], "CHG", "values"), ("past_playlist_changes", A[5], 1, None, "CHG", A[3], "DEL", "presence"),
        ("past_song_changes", A[2], None, 7, "DEL", A[1], "CHG", "values"), ("past_member_changes", A[1], 1, 7, "ADD", A[0], "ADD", "presence")], key=str)


def test_snapshots_before_the_first_one(spark):
    logs = {"playlist_snaps": table(spark, "past_playlist_changes", [
                (A[1], "ADD", 1, None, "a", 0, 0), (A[4], "CHG", 1, "a", "b", 0, 0), (A[6], "CHG", 1, "b", "b", 2, 0), (A[9], "DEL", 2, "x", None, 0, 0)]),
            "song_snaps": table(spark, "past_song_changes", []),
            "member_snaps": table(spark, "past_member_changes", [(A[3], "DEL", 7, 1), (A[5], "ADD", 7, 1), (A[6], "ADD", 7, 1)])}
    first = {"playlist_snaps": table(spark, "playlist_snaps", [(D1, 1, "c", False, 1, None)]), "song_snaps": table(spark, "song_snaps", [(D1, 7, "s", None)]),
             "member_snaps": table(spark, "member_snaps", [(D1, 7, 1), (D1, 7, 1)])}
    assert found(periods.past_snapshots(logs, first)) == sorted([
        ("playlist_snaps", 1, None, A[1], A[3], "a", None), ("playlist_snaps", 1, None, A[4], A[5], "b", None), ("playlist_snaps", 1, None, A[6], A[9], "c", None),
        ("playlist_snaps", 2, None, A[0], A[8], "x", None), ("song_snaps", None, 7, A[0], A[9], "s", None),
        ("member_snaps", 1, 7, A[0], A[2], None, None), ("member_snaps", 1, 7, A[6], A[9], None, None)], key=str)


def test_failed_requests_delete_nothing(spark, store):
    first = [listing((1, "a"), (2, "b"), (3, "c")), detail(1, [10]), detail(2, [20, 21]), detail(3, [30])]
    daily.salvage_day(store, responses(spark, D1, first), D1, TS)
    # The second list page and playlist 2's songs never arrive, song 11 comes without its details.
    partly = [listing((1, "a"), (2, "new name")), ("playlist_list", None), detail(1, [], [10, 11]), ("playlist_detail", None), ("song_detail", None)]
    log = daily.salvage_day(store, responses(spark, D2, partly), D2, TS)
    assert found(log) == [(D2, "CHG", 1, "a", "a", 1, 0), (D2, "CHG", 2, "b", "new name", 0, 0)]
    assert {r["pid"] for r in store.read("playlist_snaps", D2).collect()} == {1, 2, 3}
    assert {r["sid"] for r in store.read("song_snaps", D2).collect()} == {10, 20, 21, 30}
    assert store.read("failed_requests", D2).count() == 3
    assert not store.read("song_changes", D2).count()
    with pytest.raises(daily.CaptureFailed):
        daily.salvage_day(store, responses(spark, D3, [listing((1, "a"), (1, "twice"))]), D3, TS)
    assert daily.stored_days(store) == [D1, D2]


def test_a_whole_capture_gives_the_same_rows(spark, tmp_path):
    days = {D1: [listing((1, "a"), (2, "b")), detail(1, [10], [11]), detail(2, [20]), songs(11)], D2: [listing((1, "z")), detail(1, [10, 20])]}
    logs = []
    for run in (daily.run_day, daily.salvage_day):
        store = Store(spark, str(tmp_path / run.__name__))
        logs.append([found(run(store, responses(spark, day, bodies), day, TS)) for day, bodies in days.items()])
    assert logs[0] == logs[1] and len(logs[0][1]) == 2
