"""Ingest of raw responses: validation, the retry rule, positional pairing and batching.

All bodies below are made up for the test; some are deliberately broken
(HTML error pages, cut-off JSON, wrong codes) to exercise validation.
"""

import datetime as dt
import json
import time

import pytest

from snapshift import schemas
from snapshift.operators import ingest

DAY = dt.date(2024, 1, 1)
TS = dt.datetime(2024, 1, 1, 23, 0, 0)

LIST_OK = json.dumps({"code": 200, "more": False, "playlist": [
    {"id": 1, "name": "夜曲", "subscribed": False, "trackCount": 5, "coverImgUrl": None, "extra": 7}]})
DETAIL_OK = json.dumps({"code": 200, "playlist": {
    "id": 1, "name": "夜曲", "tracks": [{"id": 10, "name": "a"}, {"id": 11, "name": "b"}],
    "trackIds": [{"id": 10}, {"id": 11}, {"id": 12}, {"id": 13}, {"id": 14}]},
    "privileges": [{"st": 0}, {"st": -200}]})
SONGS_OK = json.dumps({"code": 200, "songs": [{"id": 12, "name": "c"}, {"id": 13, "name": "d"}],
                       "privileges": [{"st": 1}, {}]})
SONGS_EMPTY = json.dumps({"code": 200, "songs": [], "privileges": []})


def responses(spark, rows):
    """rows: (request_id, seq, kind, body)."""
    return spark.createDataFrame([(r, s, DAY, k, TS, b) for r, s, k, b in rows], schemas.API_RESPONSES)


@pytest.fixture(scope="module")
def capture(spark):
    return responses(spark, [(1, 0, "playlist_list", LIST_OK), (2, 1, "playlist_detail", DETAIL_OK),
                             (3, 2, "song_detail", SONGS_OK), (4, 3, "song_detail", SONGS_EMPTY),
                             (4, 3, "song_detail", SONGS_EMPTY)])  # a row delivered twice


def test_valid_capture(capture):
    lists = ingest.accepted_bodies(capture, "playlist_list", DAY)
    details = ingest.accepted_bodies(capture, "playlist_detail", DAY)
    songs = ingest.accepted_bodies(capture, "song_detail", DAY)
    pl = ingest.extract_playlists(lists).collect()
    assert [(r.pid, r.name, r.subscribed, r.track_count, r.cover_url) for r in pl] == [(1, "夜曲", False, 5, None)]
    edges = sorted(r.sid for r in ingest.extract_memberships(details).collect())
    assert edges == [10, 11, 12, 13, 14]
    batches = [(r.batch_no, r.ids, r.n_ids) for r in ingest.plan_song_batches(details, size=2).collect()]
    assert sorted(batches) == [(0, "12,13", 2), (1, "14", 1)]
    latest = {r.sid: r.available for r in ingest.latest_songs(
        ingest.extract_inline_songs(details), ingest.extract_detail_songs(songs)).collect()}
    assert latest == {10: True, 11: False, 12: True, 13: False}  # 14 is an orphan edge


@pytest.mark.parametrize("kind,body,status", [
    ("playlist_detail", "<html><body>502 Bad Gateway</body></html>", "malformed"),
    ("playlist_detail", "", "malformed"),
    ("playlist_detail", '{"code":200,"playlist":{"id":1', "malformed"),
    ("playlist_detail", "[1, 2]", "malformed"),
    ("playlist_detail", '{"code":301}', "bad_code"),
    ("song_detail", '{"songs":[]}', "bad_code"),
    ("song_detail", '{"code":null}', "bad_code"),
    ("song_detail", '{"code":-460}', "bad_code"),
    ("playlist_detail", '{"code":"200","playlist":{"id":1}}', "ok"),
    ("playlist_list", '{"code":200,"more":true,"playlist":[]}', "truncated"),
    ("playlist_list", '{"code":200,"playlist":[]}', "truncated"),
    ("playlist_list", '{"code":200,"more":"false","playlist":[]}', "truncated"),
    ("playlist_list", '{"code":200,"more":false,"playlist":[]}', "ok"),
    ("playlist_detail", '{"code":200,"more":true}', "ok"),
])
def test_status(spark, kind, body, status):
    got = ingest.response_status(responses(spark, [(1, 0, kind, body)])).collect()[0].status
    assert got == status


def test_retry_rule(spark):
    bad = "<html></html>"
    rows = ([(1, s, "song_detail", bad) for s in range(4)] + [(1, 4, "song_detail", SONGS_OK)]  # accepted on 5th
            + [(2, 10 + s, "song_detail", bad) for s in range(5)] + [(2, 15, "song_detail", SONGS_OK)]  # exhausted
            + [(3, 20, "song_detail", bad), (3, 20, "song_detail", bad), (3, 21, "song_detail", bad)])  # pending
    out = {r.request_id: (r.attempts, r.accepted_seq, r.outcome)
           for r in ingest.request_outcomes(responses(spark, rows)).collect()}
    assert out == {1: (5, 4, "accepted"), 2: (6, None, "exhausted"), 3: (2, None, "pending")}


def test_batches_of_tails(spark):
    def detail(n_tail):
        return json.dumps({"code": 200, "playlist": {"id": n_tail, "tracks": [{"id": 1, "name": "x"}],
                                                     "trackIds": [{"id": i} for i in range(1, n_tail + 2)]},
                           "privileges": [{"st": 0}]})
    df = responses(spark, [(n, n, "playlist_detail", detail(n)) for n in (0, 500, 501)])
    counts = {}
    for r in ingest.plan_song_batches(ingest.accepted_bodies(df, "playlist_detail", DAY)).collect():
        counts[r.pid] = counts.get(r.pid, 0) + 1
    assert counts == {500: 1, 501: 2}


def test_time_for_a_long_tail_grows_with_its_length(spark):
    n = 30_000
    body = json.dumps({"code": 200, "playlist": {"id": 7, "tracks": [{"id": 0, "name": "x"}], "trackIds": [{"id": i} for i in range(n + 1)]}})
    details = ingest.accepted_bodies(responses(spark, [(1, 0, "playlist_detail", body)]), "playlist_detail", DAY)
    start = time.monotonic()
    batches = sorted((r.batch_no, r.ids) for r in ingest.plan_song_batches(details).collect())
    assert time.monotonic() - start < 20  # the body is parsed a few times, not once per id
    assert batches == [(k, ",".join(map(str, range(k * 500 + 1, k * 500 + 501)))) for k in range(n // 500)]


def test_head_of_track_ids_is_ignored(spark):
    body = json.dumps({"code": 200, "playlist": {"id": 7, "tracks": [{"id": 10, "name": "a"}],
                                                 "trackIds": [{"id": 99}, {"id": 11}]}, "privileges": []})
    det = ingest.accepted_bodies(responses(spark, [(1, 0, "playlist_detail", body)]), "playlist_detail", DAY)
    assert sorted(r.sid for r in ingest.extract_memberships(det).collect()) == [10, 11]
    inline = ingest.extract_inline_songs(det).collect()
    assert [(r.sid, r.available) for r in inline] == [(10, None)]


def test_short_privileges_and_last_write(spark):
    short = json.dumps({"code": 200, "songs": [{"id": 1, "name": "x"}, {"id": 2, "name": "y"}],
                        "privileges": [{"st": 0}]})
    later = json.dumps({"code": 200, "songs": [{"id": 1, "name": "x2"}], "privileges": [{"st": -1}]})
    df = responses(spark, [(1, 0, "song_detail", short), (2, 5, "song_detail", later)])
    mism = [(r.request_id, r.n_songs, r.n_privileges) for r in ingest.payload_mismatches(df).collect()]
    assert mism == [(1, 2, 1)]
    songs = ingest.accepted_bodies(df, "song_detail", DAY)
    latest = {r.sid: (r.name, r.available) for r in ingest.latest_songs(
        ingest.extract_inline_songs(ingest.accepted_bodies(df, "playlist_detail", DAY)),
        ingest.extract_detail_songs(songs)).collect()}
    assert latest == {1: ("x2", False), 2: ("y", None)}


def test_duplicate_edge_is_a_violation(spark):
    body = json.dumps({"code": 200, "playlist": {"id": 7, "tracks": [{"id": 10, "name": "a"}, {"id": 10, "name": "a"}],
                                                 "trackIds": []}, "privileges": [{"st": 0}, {"st": 0}]})
    det = ingest.accepted_bodies(responses(spark, [(1, 0, "playlist_detail", body)]), "playlist_detail", DAY)
    members = ingest.extract_memberships(det)
    empty_p = spark.createDataFrame([], schemas.PLAYLIST_SNAPS)
    songs = spark.createDataFrame([(DAY, 10, "a", True)], schemas.SONG_SNAPS)
    v = {(r.violation, r.table_name, r.n) for r in ingest.snapshot_violations(empty_p, songs, members).collect()}
    assert ("duplicate_key", "member_snaps", 2) in v and ("orphan_playlist", "member_snaps", 1) in v
