"""Physical plans: no nested-loop or cartesian joins, no Python UDFs, and date filters reach the scans."""

import contextlib
import io
import os

import pytest

from snapshift.plans import jobs

READ_ONLY = ["playlist_changes", "song_changes", "membership_changes", "touched_playlists", "playlist_diff",
             "added_counts", "deleted_counts", "edge_log_replay", "snapshot_violations", "request_outcomes",
             "capture_health", "ingest_songs", "ingest_memberships", "song_batch_plan", "report_tree",
             "report_order", "day_report", "daily_summary", "song_feed", "missed_capture_days",
             "point_in_time_feed", "privilege_mismatches", "response_scan"]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_slow_operators(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01")))
    for op in FORBIDDEN:
        assert op not in text, f"{name} plans {op}"


@pytest.mark.parametrize("name", ["playlist_changes", "song_changes", "membership_changes"])
def test_day_filter_reaches_the_scan(spark, data_dir, name):
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01")))
    scans = [block for block in text.split("\n\n") if block.lstrip().startswith("(") and "Scan parquet" in block]
    assert scans
    for block in scans:
        assert "PushedFilters: [In(snapshot_date" in block, block


@pytest.mark.parametrize("name,partial", [("membership_changes", "partial_bit_or"),
                                          ("added_counts", "partial_count"),
                                          ("ingest_songs", "partial_max_by")])
def test_hot_keys_are_combined_before_the_shuffle(spark, data_dir, name, partial):
    # A playlist or song holding a large share of the rows must be pre-aggregated map-side.
    text = plan_text(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.01")))
    assert partial in text
