"""Second captures of a stored day, completing a capture, and reports that don't drift.

The API bodies are made up for the tests.
"""

import datetime as dt
import json

import pytest

from snapshift import schemas
from snapshift.operators import archive, diff, feed, ingest, rollup
from snapshift.plans import daily
from snapshift.plans.store import Store

D1, D2, D3 = (dt.date(2026, 5, d) for d in (1, 2, 3))
TS = dt.datetime(2026, 5, 2, 22, 0)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def responses(spark, day, bodies):
    """One accepted attempt per (kind, body); a body of None is a request that failed five times."""
    rows = []
    for i, (kind, body) in enumerate(bodies):
        tries = ["<html>"] * 5 if body is None else [json.dumps({"code": 200, **body})]
        rows += [(i, 10 * i + k, day, kind, TS, b) for k, b in enumerate(tries)]
    return spark.createDataFrame(rows, schemas.API_RESPONSES)


def listing(*playlists):
    return "playlist_list", {"more": False, "playlist": [
        {"id": pid, "name": name, "subscribed": False, "trackCount": 1, "coverImgUrl": None} for pid, name in playlists]}


def detail(pid, tracks, more=()):
    return "playlist_detail", {"playlist": {"id": pid, "name": "x", "tracks": [{"id": s, "name": f"s{s}"} for s in tracks],
                                            "trackIds": [{"id": s} for s in (*tracks, *more)]}, "privileges": [{"st": 0} for _ in tracks]}


def songs(*sids):
    return "song_detail", {"songs": [{"id": s, "name": f"s{s}"} for s in sids], "privileges": [{"st": 0} for _ in sids]}


def state(store):
    names = ("playlist_snaps", "song_snaps", "member_snaps", *daily.LOGS, "known_playlists", "known_songs", "grab_runs")
    return {n: sorted(map(str, store.read(n).collect())) for n in names} | {"published": store.newest_published()}


def test_second_capture_replaces_the_first(spark, store):
    daily.run_day(store, responses(spark, D1, [listing((1, "a"), (2, "b")), detail(1, [10]), detail(2, [20])]), D1, TS)
    daily.run_day(store, responses(spark, D2, [listing((1, "renamed"), (2, "b"), (3, "short")), detail(1, [10]), detail(2, [20, 21]), detail(3, [30])]), D2, TS + dt.timedelta(hours=1))
    before = state(store)
    with pytest.raises(daily.CaptureFailed):
        daily.recapture_day(store, responses(spark, D2, [listing((1, "other")), detail(1, [10]), ("playlist_detail", None)]), D2, TS)
    with pytest.raises(daily.CaptureFailed):
        daily.recapture_day(store, responses(spark, D2, [listing((1, "other"), (1, "twice")), detail(1, [10])]), D2, TS)
    assert state(store) == before

    # Playlist 1 is back to its first name, playlist 3 was never there, and 2 gained another song.
    log = daily.recapture_day(store, responses(spark, D2, [listing((1, "a"), (2, "b")), detail(1, [10]), detail(2, [20, 22])]), D2, TS + dt.timedelta(hours=2))
    assert [(r["change_type"], r["pid"], r["songs_added"], r["songs_deleted"]) for r in log.collect()] == [("CHG", 2, 1, 0)]
    assert {r["pid"] for r in store.read("playlist_snaps", D2).collect()} == {1, 2}
    assert {r["sid"] for r in store.read("membership_changes", D2).collect()} == {22}
    assert {r["pid"]: r["name"] for r in store.read("known_playlists").collect()} == {1: "a", 2: "b", 3: "short"}
    assert store.read("grab_runs").count() == 3
    assert {r["sid"] for r in store.read_published("song_changes").where("change_date = '2026-05-02'").collect()} == {22}


def test_recapture_before_a_later_day_logs_both_anew(spark, store):
    for day, name in ((D1, "a"), (D2, "b"), (D3, "b")):
        daily.run_day(store, responses(spark, day, [listing((1, name)), detail(1, [10])]), day, TS, publish=False)
    daily.recapture_day(store, responses(spark, D2, [listing((1, "a")), detail(1, [10])]), D2, TS, publish=False)
    found = {(r["change_date"], r["old_name"], r["new_name"]) for r in store.read("playlist_changes").collect()}
    assert found == {(D1, "a", "a"), (D3, "a", "b")}
    assert store.read("known_playlists").first()["name"] == "b"
    with pytest.raises(ValueError):
        daily.recapture_day(store, responses(spark, D2, []), dt.date(2026, 6, 1), TS)


def planned(rows):
    outcomes = ingest.request_outcomes(rows)
    return [tuple(r)[1:] for r in ingest.resume_plan(outcomes, ingest.accepted_attempts(rows, None, outcomes)).collect()]


def test_planned_requests_complete_a_capture(spark):
    many = list(range(1000, 2203))
    bodies = [listing((1, "a"), (2, "b"), (None, "no id"), (2, "b")), ("playlist_list", None), detail(1, [10, None], [11, None, *many, 11]),
              detail(3, [11], [12]), songs(12), ("playlist_detail", None), ("song_detail", None)]
    expected = [("playlist_list", None, 0, None, 0), ("playlist_detail", 2, 0, "2", 1)]
    # Song 11 is listed inline in playlist 3, so it needs no request.
    expected += [("song_detail", 1, k, ",".join(map(str, many[500 * k : 500 * k + 500])), min(500, 1203 - 500 * k)) for k in range(3)]
    found = planned(responses(spark, D1, bodies))
    assert sorted(found, key=str) == sorted(expected, key=str)

    answers = {"playlist_list": lambda ids: listing((1, "a"), (2, "b")), "playlist_detail": lambda ids: detail(int(ids), [10]),
               "song_detail": lambda ids: songs(*map(int, ids.split(",")))}
    done = [b for b in bodies if b[1] is not None] + [answers[kind](ids) for kind, _, _, ids, _ in found]
    open_request = [("song_detail", None)]  # keeps the day unfinished, so that anything still missing would show
    assert not planned(responses(spark, D1, done + open_request))
    assert not planned(responses(spark, D1, bodies[:1]))  # a finished day needs nothing


def test_later_days_leave_old_reports_alone(spark):
    table = lambda name, rows: spark.createDataFrame(rows, schemas.TABLES[name])
    playlists = [(D1, 1, "a", False, 1, None), (D2, 1, "a", True, 1, None), (D2, 2, "new", False, 1, None), (D3, 1, "z", False, 1, None)]
    song_rows = [(D1, 10, "old", True), (D1, 11, "gone", True), (D2, 10, "old", False), (D3, 10, "later", True), (D3, 13, "late", True)]
    members = [(D1, 10, 1), (D1, 11, 1), (D2, 10, 1), (D2, 12, 1), (D2, 13, 1), (D2, 10, 2), (D3, 10, 1)]
    catalog = table("known_songs", [(12, "from the catalog", None)])

    def reports(days):
        snaps = {"playlist_snaps": playlists, "song_snaps": song_rows, "member_snaps": members}
        snaps = {n: table(n, [r for r in rows if r[0] in days]) for n, rows in snaps.items()}
        found = archive.report_archive({n: diff.chain_days(df, days) for n, df in snaps.items()}, snaps["song_snaps"], catalog)
        return {tuple(r) for r in found.collect()}

    day2 = {r for r in reports([D1, D2]) if r[0] == D2}
    assert day2 == {
        (D2, "CHG", 1, "a", "a", 2, 1, True, 5, 10, "CHG", "old", "old", True, False),
        (D2, "CHG", 1, "a", "a", 2, 1, True, 5, 11, "DEL", "gone", "gone", True, True),
        (D2, "CHG", 1, "a", "a", 2, 1, True, 5, 12, "ADD", "from the catalog", "from the catalog", None, None),
        (D2, "ADD", 2, "new", "new", 1, 0, False, 0, 10, "CHG", "old", "old", True, False)}
    every = reports([D1, D2, D3])
    assert {r for r in every if r[0] == D2} == day2
    assert (D3, "DEL", 2, "new", "new", 0, 1, False, 1) in {r[:9] for r in every}


def test_a_day_is_copied_once_for_all_published_versions(spark, store):
    row = lambda day, name: spark.createDataFrame([(day, 1, name, False, 1, None)], schemas.PLAYLIST_SNAPS)
    copies = lambda version: [c for c in store.fs.children(f"{store.root}/_published/{version}/playlist_snaps") if c.startswith("_day=")]
    store.replace_day("playlist_snaps", row(D1, "a"), D1)
    store.replace_day("playlist_snaps", row(D2, "b"), D2)
    store.publish(["playlist_snaps"], "first")
    store.replace_day("playlist_snaps", row(D2, "c"), D2)
    store.replace_day("playlist_snaps", row(D3, "d").limit(0), D3)
    store.publish(["playlist_snaps"], "second")
    assert len(copies("first")) == 2 and copies("second") == [f"_day={D2}"]
    names = lambda version: sorted(r["name"] for r in store.read_published("playlist_snaps", version).collect())
    assert names("first") == ["a", "b"] and names("second") == ["a", "c"]


def test_seeded_days_are_copied_once(spark, tmp_path):
    rows = spark.createDataFrame([(d, 1, "seed", False, 1, None) for d in (D1, D2)], schemas.PLAYLIST_SNAPS)
    rows.write.parquet(str(tmp_path / "seed" / "playlist_snaps.parquet"))
    store = Store(spark, str(tmp_path / "store"), seed=str(tmp_path / "seed"))
    store.publish(["playlist_snaps", "known_songs"], "first")
    store.replace_day("playlist_snaps", rows.limit(1).selectExpr("DATE'2026-05-02' AS snapshot_date", "pid", "'own' AS name", "subscribed", "track_count", "cover_url"), D2)
    manifest = {r["table_name"]: r["rows"] for r in store.publish(["playlist_snaps", "known_songs"], "second").collect()}
    assert manifest == {"playlist_snaps": 2, "known_songs": 0}
    assert sorted(r["name"] for r in store.read_published("playlist_snaps").collect()) == ["own", "seed"]


def test_scattered_ids_are_numbered_in_many_spans(spark):
    rows = spark.range(60_000).selectExpr("DATE'2026-05-01' AS change_date", "1 AS bucket", "xxhash64(id) AS pid")
    found = feed.positions(rows, ["bucket", "pid"]).orderBy("pid").select("position").toPandas()["position"]
    assert found.tolist() == list(range(1, 60_001))
    points = feed.split_points(rows, ["change_date", "bucket"], "pid").first()["_points"]
    assert 5 <= len(points) <= 40


def test_ready_logs_give_the_same_playlist_log(spark):
    table = lambda name, rows: diff.chain_days(spark.createDataFrame(rows, schemas.TABLES[name]), [D1, D2, D3])
    playlists = table("playlist_snaps", [(d, pid, "p", False, 1, None) for d, pid in ((D1, 1), (D1, 2), (D2, 1), (D2, 3), (D3, 1), (D3, 3))])
    members = table("member_snaps", [(D1, 10, 1), (D1, 11, 2), (D2, 10, 1), (D2, 10, 1), (D2, 12, 3), (D2, 13, 4), (D3, 10, 1), (D3, 11, 3)])
    song_log = diff.song_diff(table("song_snaps", [(D1, 10, "a", True), (D2, 10, "b", True), (D3, 10, "b", True)]))
    plain = rollup.playlist_changes(playlists, members, song_log=song_log).collect()
    ready = rollup.playlist_changes(playlists, members, song_log=song_log, member_log=diff.membership_diff(members)).collect()
    assert sorted(ready) == sorted(plain) and len(ready) == 6


def test_backfill_compares_memberships_once(spark, store, monkeypatch):
    frames = {"playlist_snaps": [(1, "p", False, 1, None)], "song_snaps": [(10, "s", True)], "member_snaps": [(10, 1)]}
    daily.store_snapshot(store, D1, {name: spark.createDataFrame([(D1, *r) for r in rows], schemas.TABLES[name]) for name, rows in frames.items()})
    monkeypatch.setattr(rollup, "membership_sides", None)  # the playlist log is built from the membership log
    logs = daily.backfill_logs(store)
    assert [(r["change_type"], r["pid"], r["songs_added"]) for r in logs["playlist_changes"].collect()] == [("ADD", 1, 1)]
    assert [tuple(r) for r in logs["membership_changes"].select("change_type", "sid", "pid").collect()] == [("ADD", 10, 1)]
