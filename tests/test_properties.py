"""Random small snapshot pairs checked against a brute-force diff written in plain Python."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from snapshift import schemas
from snapshift.operators import diff, rollup

P, C = dt.date(2024, 3, 1), dt.date(2024, 3, 3)
NAMES = st.sampled_from(["x", "X", "x ", "y", "é", "é"])  # case, padding and both Unicode forms

day_state = st.fixed_dictionaries({
    "playlists": st.dictionaries(st.integers(1, 6), NAMES, max_size=6),
    "songs": st.dictionaries(st.integers(10, 16), st.tuples(NAMES, st.sampled_from([True, False, None])),
                             max_size=7),
    "members": st.lists(st.tuples(st.integers(10, 17), st.integers(1, 7)), max_size=14),
})


def frames(spark, prev, cur):
    pl, so, me = [], [], []
    for day, state in ((P, prev), (C, cur)):
        pl += [(day, pid, name, False, 0, None) for pid, name in state["playlists"].items()]
        so += [(day, sid, name, av) for sid, (name, av) in state["songs"].items()]
        me += [(day, sid, pid) for sid, pid in state["members"]]  # repeats allowed
    mk = spark.createDataFrame
    return {"playlist_snaps": diff.pair_days(mk(pl, schemas.PLAYLIST_SNAPS), P, C),
            "song_snaps": diff.pair_days(mk(so, schemas.SONG_SNAPS), P, C),
            "member_snaps": diff.pair_days(mk(me, schemas.MEMBER_SNAPS), P, C)}


def brute_force(prev, cur):
    pm, cm = set(prev["members"]), set(cur["members"])
    added, deleted = cm - pm, pm - cm
    changed = {s for s in cur["songs"] if s in prev["songs"] and cur["songs"][s] != prev["songs"][s]}
    touched = {pid for sid, pid in cm if sid in changed}
    out = set()
    for pid in set(prev["playlists"]) | set(cur["playlists"]):
        in_p, in_c = pid in prev["playlists"], pid in cur["playlists"]
        ctype = "ADD" if not in_p else "DEL" if not in_c else "CHG"
        old = prev["playlists"][pid] if in_p else cur["playlists"][pid]
        new = cur["playlists"][pid] if in_c else prev["playlists"][pid]
        a = sum(1 for _, p in added if p == pid) if in_c else 0
        d = sum(1 for _, p in deleted if p == pid) if in_p else 0
        if ctype != "CHG" or old != new or a or d or (in_c and pid in touched):
            out.add((ctype, pid, old, new, a, d))
    edges = {("ADD", s, p) for s, p in added} | {("DEL", s, p) for s, p in deleted}
    return out, edges, changed


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(prev=day_state, cur=day_state)
def test_playlist_log_matches_brute_force(spark, prev, cur):
    s = frames(spark, prev, cur)
    want_log, want_edges, want_changed = brute_force(prev, cur)
    song_log = diff.song_diff(s["song_snaps"])
    log = rollup.playlist_changes(s["playlist_snaps"], s["member_snaps"], song_log=song_log)
    got = {(r.change_type, r.pid, r.old_name, r.new_name, r.songs_added, r.songs_deleted) for r in log.collect()}
    assert got == want_log
    edges = {(r.change_type, r.sid, r.pid) for r in diff.membership_diff(s["member_snaps"]).collect()}
    assert edges == want_edges
    assert {r.sid for r in song_log.collect() if r.change_type == "CHG"} == want_changed
    # Applying the edge log to the previous set gives the current set.
    replay = (set(prev["members"]) - {(x, y) for t, x, y in edges if t == "DEL"}) | {
        (x, y) for t, x, y in edges if t == "ADD"}
    assert replay == set(cur["members"])


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(state=day_state, other=day_state)
def test_self_diff_is_empty_and_swap_swaps(spark, state, other):
    same = frames(spark, state, state)
    assert rollup.playlist_changes(same["playlist_snaps"], same["member_snaps"],
                                   songs=same["song_snaps"]).count() == 0
    assert diff.song_diff(same["song_snaps"]).count() == 0
    fwd, back = frames(spark, state, other), frames(spark, other, state)
    flip = {"ADD": "DEL", "DEL": "ADD", "CHG": "CHG"}
    a = {(flip[r.change_type], r.sid, r.pid) for r in diff.membership_diff(fwd["member_snaps"]).collect()}
    b = {(r.change_type, r.sid, r.pid) for r in diff.membership_diff(back["member_snaps"]).collect()}
    assert a == b
    a = {(flip[r.change_type], r.pid) for r in diff.playlist_name_diff(fwd["playlist_snaps"]).collect()}
    b = {(r.change_type, r.pid) for r in diff.playlist_name_diff(back["playlist_snaps"]).collect()}
    assert a == b


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(prev=day_state, cur=day_state)
def test_staged_steps_equal_the_single_pass(spark, prev, cur):
    s = frames(spark, prev, cur)
    one = rollup.playlist_changes(s["playlist_snaps"], s["member_snaps"], songs=s["song_snaps"])
    staged = rollup.staged_playlist_changes(s["playlist_snaps"], s["member_snaps"], s["song_snaps"])
    assert sorted(one.collect()) == sorted(staged.collect())
