"""Reports kept with a capture day, one published version for all tables, and bodies that stay out of shuffles."""

import datetime as dt
import os
import re

import pytest

from snapshift import schemas
from snapshift.operators import ingest
from snapshift.plans import jobs
from snapshift.plans.store import new_store
from tests.test_plans import plan_text

D1, D2 = dt.date(2026, 5, 1), dt.date(2026, 5, 2)


def table(spark, name, rows):
    return spark.createDataFrame(rows, schemas.TABLES[name])


def test_orphans_are_judged_by_their_own_day(spark):
    playlists = table(spark, "playlist_snaps", [(D1, 1, "a", False, 1, None), (D2, 2, "b", False, 1, None)])
    songs = table(spark, "song_snaps", [(D1, 10, "s", True), (D2, 11, "t", True)])
    members = table(spark, "member_snaps", [(D1, 10, 1), (D1, 11, 1), (D1, 11, 1), (D2, 11, 1), (D2, 12, 3), (D2, None, 2)])
    found = {tuple(r) for r in ingest.orphan_memberships(playlists, songs, members).collect()}
    assert found == {(D1, 11, 1, True, False), (D2, 11, 1, False, True), (D2, 12, 3, True, True), (D2, None, 2, True, False)}


def test_stored_orphans_are_those_of_the_ingested_day(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    day = jobs.pending_day(spark, root)
    expected = ingest.orphan_memberships(jobs.ingest_playlists(spark, root), jobs.ingest_songs(spark, root),
                                         jobs.ingest_memberships(spark, root)).collect()
    stored = jobs.capture_orphans(spark, root).where(f"snapshot_date = '{day}'").collect()
    assert sorted(map(str, stored)) == sorted(map(str, expected))


def test_tables_of_one_version_are_read_together(spark):
    store = new_store(spark, None, "test")
    with pytest.raises(LookupError):
        store.newest_published()
    store.write_version("grab_runs", table(spark, "grab_runs", [(D1, "10:00:00")]))
    store.publish(["grab_runs", "known_songs"], "first")
    version = store.newest_published()
    store.write_version("grab_runs", table(spark, "grab_runs", [(D1, "10:00:00"), (D2, "11:00:00")]))
    store.publish(["grab_runs"], "second")
    assert store.read_published("grab_runs", version).count() == 1
    assert store.read_published("grab_runs").count() == 2
    with pytest.raises(LookupError):  # never taken from an older version
        store.read_published("known_songs")


@pytest.mark.parametrize("name", ["response_status", "response_scan", "capture_health", "privilege_mismatches"])
def test_bodies_are_not_shuffled(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01")))
    exchanges = [b for b in text.split("\n\n") if re.match(r"\s*\(\d+\) Exchange", b)]
    assert exchanges
    assert not any(re.search(r"\bbody#", b) for b in exchanges)
