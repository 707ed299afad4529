"""The capture stream over a landing folder: day completion, restarts, and late rows.

The API bodies are made up for the test.
"""

import datetime as dt
import json
import os
import tempfile

from snapshift import schemas
from snapshift.plans.store import Store
from snapshift.streaming.capture_stream import capture_stream

D1, D2 = dt.date(2024, 2, 1), dt.date(2024, 2, 2)


def capture_rows(day, base_id, playlists):
    """One list response and one detail response per playlist; playlists: {pid: (name, [(sid, name)])}."""
    ts = dt.datetime.combine(day, dt.time(22, 0))
    listing = {"code": 200, "more": False, "playlist": [
        {"id": pid, "name": name, "subscribed": False, "trackCount": len(songs), "coverImgUrl": None}
        for pid, (name, songs) in playlists.items()]}
    rows = [(base_id, base_id, day, "playlist_list", ts, json.dumps(listing))]
    for i, (pid, (name, songs)) in enumerate(playlists.items(), start=1):
        detail = {"code": 200, "playlist": {"id": pid, "name": name,
                                            "tracks": [{"id": s, "name": n} for s, n in songs],
                                            "trackIds": [{"id": s} for s, _ in songs]},
                  "privileges": [{"st": 0} for _ in songs]}
        rows.append((base_id + i, base_id + i, day, "playlist_detail", ts, json.dumps(detail)))
    return rows


def test_days_run_in_order_and_restarts_do_not_repeat(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    store = Store(spark, os.path.join(root, "store"))
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")

    def arrive(rows):
        spark.createDataFrame(rows, schemas.API_RESPONSES).write.mode("append").parquet(landing)

    arrive(capture_rows(D1, 100, {1: ("a", [(10, "x"), (11, "y")])}))
    progress = capture_stream(spark, landing, store, checkpoint)
    assert progress[D1]["state"] == "waiting"  # no later day yet, so day 1 is not complete

    arrive(capture_rows(D2, 200, {1: ("a2", [(10, "x")]), 2: ("b", [(12, "z")])}))
    progress = capture_stream(spark, landing, store, checkpoint)
    assert progress[D1]["state"] == "done" and progress[D2]["state"] == "waiting"

    progress = capture_stream(spark, landing, store, checkpoint)  # restart, nothing new
    assert progress[D1]["state"] == "done" and not progress[D1]["dirty"]

    progress = capture_stream(spark, landing, store, checkpoint, final=True)
    assert progress[D2]["state"] == "done"
    log = {(r.change_date, r.change_type, r.pid, r.songs_added, r.songs_deleted)
           for r in store.read("playlist_changes").collect()}
    assert log == {(D1, "ADD", 1, 2, 0), (D2, "CHG", 1, 0, 1), (D2, "ADD", 2, 1, 0)}
    assert store.read("grab_runs").count() == 2


def test_failed_day_is_not_a_baseline(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    store = Store(spark, os.path.join(root, "store"))
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")
    good = capture_rows(D1, 100, {1: ("a", [(10, "x")])})
    # Day 2's only detail request keeps failing: five HTML error pages, so it is exhausted.
    broken = capture_rows(D2, 200, {1: ("a", [(10, "x"), (11, "y")])})[:1] + [
        (201, 201 + k, D2, "playlist_detail", dt.datetime(2024, 2, 2, 22, 0), "<html>error</html>")
        for k in range(5)]
    spark.createDataFrame(good + broken, schemas.API_RESPONSES).write.parquet(landing)
    progress = capture_stream(spark, landing, store, checkpoint, final=True)
    assert progress[D1]["state"] == "done" and progress[D2]["state"] == "failed"
    assert {r.change_date for r in store.read("playlist_changes").collect()} == {D1}
    assert store.read("playlist_snaps", D2).count() == 0


def test_late_rows_run_a_finished_day_again(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    store = Store(spark, os.path.join(root, "store"))
    landing, checkpoint = os.path.join(root, "landing"), os.path.join(root, "checkpoint")
    first = capture_rows(D1, 100, {1: ("a", [(10, "x")])}) + capture_rows(D2, 200, {1: ("a", [(10, "x")])})
    spark.createDataFrame(first, schemas.API_RESPONSES).write.parquet(landing)
    capture_stream(spark, landing, store, checkpoint, final=True)
    assert store.read("playlist_changes", D2).count() == 0

    # A second list for day 1 adds playlist 2, whose details never come; one more body is broken on purpose.
    listing = json.dumps({"code": 200, "more": False, "playlist": [
        {"id": 2, "name": "b", "subscribed": False, "trackCount": 0, "coverImgUrl": None}]})
    detail = json.dumps({"code": 200, "playlist": {"id": 3, "tracks": [{"id": 10, "name": "x"}], "trackIds": [{"id": 10}]},
                         "privileges": [{"st": 0}]})
    late = dt.datetime(2024, 2, 1, 23, 0)
    rows = [(150, 150, D1, "playlist_list", late, "<html>"), (150, 151, D1, "playlist_list", late, listing),
            (152, 152, D1, "playlist_detail", late, detail)]
    spark.createDataFrame(rows, schemas.API_RESPONSES).write.mode("append").parquet(landing)
    progress = capture_stream(spark, landing, store, checkpoint)
    assert progress[D1] == {"state": "done", "dirty": False}
    assert [(r.change_type, r.pid) for r in store.read("playlist_changes", D2).collect()] == [("DEL", 2)]
    assert [r.status for r in store.read("response_quarantine", D1).collect()] == ["malformed"]
    assert [(r.sid, r.pid, r.playlist_missing) for r in store.read("capture_orphans", D1).collect()] == [(10, 3, True)]
    assert store.read("grab_runs").count() == 3
    published = store.read_published("playlist_changes")
    assert sorted(published.collect()) == sorted(store.read("playlist_changes").collect())
