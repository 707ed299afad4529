"""End-to-end runs over a store: ingest a capture day, diff it, write logs and catalogs.

``run_day`` follows the order that keeps a crash harmless: validate, check,
write the day's snapshots, diff against the baseline, write the day's logs,
upsert the catalogs, append the run log last, then publish a reader copy. A
day is always replaced whole, so running it again gives the same state.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshift import schemas
from snapshift.operators import catalog, diff, history, ingest, periods, rollup, salvage
from snapshift.plans.store import Store
from snapshift.sources.tables import SNAPSHOT_TABLES, baseline_of, captured_days, check_day

LOGS = ("playlist_changes", "song_changes", "membership_changes")
PUBLISHED = ("known_playlists", "known_songs", "grab_runs") + LOGS


class CaptureFailed(RuntimeError):
    """A capture day cannot be stored: a request is unfinished or the snapshot breaks a key."""


@dataclass
class Capture:
    day: dt.date
    playlists: DataFrame
    songs: DataFrame
    members: DataFrame
    outcomes: DataFrame
    quarantine: DataFrame
    accepted: DataFrame


def capture(responses: DataFrame, day: dt.date, outcomes: DataFrame | None = None,
            accepted: DataFrame | None = None) -> Capture:
    """Extract the snapshot of one capture day from its raw responses (lazily).

    ``outcomes`` and ``accepted`` may be given already computed (for example
    staged), so that several outputs do not each re-run the retry rule.
    """
    day = check_day(day)
    rows = ingest.on_day(responses, day)
    if outcomes is None:
        outcomes = ingest.request_outcomes(rows)
    if accepted is None:
        accepted = ingest.accepted_attempts(rows, day, outcomes)
    playlists, songs, members = extract_snapshot(accepted)
    return Capture(day=day, playlists=playlists, songs=songs, members=members, outcomes=outcomes,
                   quarantine=ingest.quarantine(rows), accepted=accepted)


def extract_snapshot(accepted: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Playlists, songs and memberships of accepted attempts, of one capture day or several."""
    details = ingest.parse_bodies(accepted, "playlist_detail")
    songs = ingest.latest_songs(ingest.extract_inline_songs(details),
                                ingest.extract_detail_songs(ingest.parse_bodies(accepted, "song_detail")))
    return (ingest.extract_playlists(ingest.parse_bodies(accepted, "playlist_list")), songs,
            ingest.extract_memberships(details))


def check_capture(cap: Capture) -> None:
    """Stop on an exhausted or pending request, a duplicate key or a NULL required value.

    Orphan memberships are allowed; ``store_reports`` keeps them with the day.
    """
    unfinished = cap.outcomes.where(F.col("outcome") != "accepted").limit(1).count()
    if unfinished:
        raise CaptureFailed(f"{cap.day}: a request is exhausted or still pending")
    check_snapshot(cap)


def check_snapshot(cap: Capture) -> None:
    """Stop on a duplicate key or a NULL required value."""
    errors = (ingest.snapshot_violations(cap.playlists, cap.songs, cap.members)
              .where(F.col("violation").isin("duplicate_key", "null_required")).limit(1).count())
    if errors:
        raise CaptureFailed(f"{cap.day}: the snapshot has duplicate keys or NULL required values")


def staged_capture(store: Store, responses: DataFrame, day: dt.date, partial: bool = False) -> Capture:
    """The day's capture with its outcomes, accepted attempts and snapshot tables staged.

    The retry rule runs once and each accepted body is parsed once per
    output, instead of again for the checks and for every write. An unfinished
    request stops the capture, unless it may be ``partial``.
    """
    rows = ingest.on_day(responses, check_day(day))
    outcomes = store.staged(ingest.request_outcomes(rows))
    if not partial and outcomes.where(F.col("outcome") != "accepted").limit(1).count():
        raise CaptureFailed(f"{day}: a request is exhausted or still pending")
    accepted = store.staged(ingest.accepted_attempts(rows, day, outcomes))
    cap = capture(responses, day, outcomes, accepted)
    return Capture(day=cap.day, playlists=store.staged(cap.playlists), songs=store.staged(cap.songs),
                   members=store.staged(cap.members), outcomes=outcomes, quarantine=cap.quarantine, accepted=accepted)


def store_capture(store: Store, responses: DataFrame, day: dt.date) -> DataFrame:
    """Validate and store one capture day; return one row per table written.

    Nothing reaches the stored tables unless every check passes.
    """
    cap = staged_capture(store, responses, day)
    check_capture(cap)
    store_reports(store, cap)
    counts = store_snapshot(store, cap.day, {"playlist_snaps": cap.playlists, "song_snaps": cap.songs,
                                             "member_snaps": cap.members})
    return store.spark.createDataFrame([(name, cap.day, n) for name, n in counts.items()],
                                       "table_name string, snapshot_date date, rows bigint")


def store_reports(store: Store, cap: Capture) -> None:
    """Store the day's rejected responses and orphan memberships, in place of earlier reports."""
    store.replace_day("response_quarantine", cap.quarantine, cap.day)
    store.replace_day("capture_orphans", ingest.orphan_memberships(cap.playlists, cap.songs, cap.members), cap.day)


def store_snapshot(store: Store, day: dt.date, frames: dict[str, DataFrame]) -> dict[str, int]:
    """Replace a day's snapshot tables and return their row counts.

    The day counts as stored only once all of them are written, so a run that stops
    halfway leaves no baseline; a day whose tables are all empty counts.
    """
    schema = schemas.TABLES["completed_captures"]
    store.replace_day("completed_captures", store.spark.createDataFrame([], schema), day)
    for name in SNAPSHOT_TABLES:
        store.replace_day(name, frames[name], day)
    counts = {name: store.read(name, day).count() for name in SNAPSHOT_TABLES}
    done = (day, counts["playlist_snaps"], counts["song_snaps"], counts["member_snaps"])
    store.replace_day("completed_captures", store.spark.createDataFrame([done], schema), day)
    return counts


def stored_days(store: Store) -> list[dt.date]:
    """Days whose snapshot is stored as a whole, in order.

    The store's own days are listed in a small table. Days it has only from its seed are
    those with rows there.
    """
    own = set(store.own_days("completed_captures"))
    done = {r[0] for r in store.read("completed_captures").select("snapshot_date").collect()}
    seeded = set(captured_days(store.spark, store.seed)) if store.seed else set()
    return sorted(done | (seeded - own))


def diff_day(store: Store, baseline: dt.date | None, day: dt.date) -> dict[str, DataFrame]:
    """The three logs of ``day`` against ``baseline``, read from the stored snapshots."""
    stacks = {name: diff.pair_days(store.read(name), baseline, day) for name in SNAPSHOT_TABLES}
    song_log = diff.song_diff(stacks["song_snaps"])
    member_log = diff.membership_diff(stacks["member_snaps"])
    playlist_log = rollup.playlist_changes(stacks["playlist_snaps"], stacks["member_snaps"],
                                           song_log=song_log)
    return {"playlist_changes": playlist_log, "song_changes": song_log, "membership_changes": member_log}


def upsert_catalogs(store: Store, baseline: dt.date | None, day: dt.date) -> None:
    """Upsert both catalogs with the baseline and the day; entities are never removed.

    Each run upserts, so entities seen only in a run later replaced the same
    day stay in the catalog.
    """
    def snap(name, d):
        return store.read(name, d).drop("snapshot_date") if d is not None else None

    songs = catalog.song_catalog(store.read("known_songs"), snap("song_snaps", baseline), snap("song_snaps", day))
    lists = catalog.playlist_catalog(store.read("known_playlists"), snap("playlist_snaps", baseline),
                                     snap("playlist_snaps", day))
    store.write_version("known_songs", songs)
    store.write_version("known_playlists", lists)


def log_run(store: Store, run_ts: dt.datetime) -> None:
    store.write_version("grab_runs", history.append_run(store.read("grab_runs"), run_ts, store.spark))


def run_day(store: Store, responses: DataFrame, day: dt.date, run_ts: dt.datetime,
            publish: bool = True) -> DataFrame:
    """Run one capture day end to end and return its stored playlist change rows.

    A failing capture writes nothing and raises ``CaptureFailed``. The
    baseline is the latest stored day before ``day``; a day earlier than the
    latest stored one is refused, as catalogs assume days arrive in order.
    """
    day = check_day(day)
    days = stored_days(store)
    if days and day < days[-1]:
        raise ValueError(f"{day} is earlier than the latest stored day {days[-1]}; recompute it instead")
    baseline = baseline_of(days, day)
    store_capture(store, responses, day)
    write_logs(store, diff_day(store, baseline, day), [day])
    upsert_catalogs(store, baseline, day)
    log_run(store, run_ts)
    if publish:
        publish_day(store, day)
    return store.read("playlist_changes", day)


def recapture_day(store: Store, responses: DataFrame, day: dt.date, run_ts: dt.datetime,
                  publish: bool = True) -> DataFrame:
    """Replace a stored capture day by a second capture of it; return the day's new playlist change rows.

    A failing capture raises ``CaptureFailed`` and leaves everything as it was. Otherwise the new
    snapshot takes the first one's place, and the day is logged anew against the stored day
    before it. If a later day is stored, it is logged anew too, as its baseline has changed.
    Catalogs are upserted, so entities that only the first capture saw keep their row.
    """
    day = check_day(day)
    days = stored_days(store)
    if day not in days:
        raise ValueError(f"{day} is not stored; run it instead")
    store_capture(store, responses, day)
    later = [d for d in days if d > day][:1]
    if later:
        backfill_logs(store, only=[day, *later])
        rebuild_catalogs(store)
    else:
        baseline = baseline_of(days, day)
        write_logs(store, diff_day(store, baseline, day), [day])
        upsert_catalogs(store, baseline, day)
    log_run(store, run_ts)
    if publish:
        publish_day(store, day)
    return store.read("playlist_changes", day)


def salvage_day(store: Store, responses: DataFrame, day: dt.date, run_ts: dt.datetime,
                publish: bool = True) -> DataFrame:
    """Run a capture day whose requests may have failed in part; return its playlist change rows.

    What wasn't fetched stays as it was on the stored day before, so it is never logged as
    deleted. The failed requests are kept with the day. Duplicate keys and NULL required values
    other than an availability still raise ``CaptureFailed``, and nothing is written.
    """
    day = check_day(day)
    days = stored_days(store)
    if days and day < days[-1]:
        raise ValueError(f"{day} is earlier than the latest stored day {days[-1]}")
    baseline = baseline_of(days, day)
    cap = staged_capture(store, responses, day, partial=True)
    check_snapshot(replace(cap, songs=cap.songs.fillna(False, ["available"])))
    before = {name: store.read(name, baseline) if baseline else store.read(name).limit(0) for name in SNAPSHOT_TABLES}
    lists = cap.outcomes.where(F.col("kind") == "playlist_list").agg(F.bool_and(F.col("outcome") == "accepted")).first()[0]
    now = salvage.completed_snapshot(cap.playlists, cap.songs, cap.members, before, day, lists_whole=bool(lists),
                                     details=ingest.parse_bodies(cap.accepted, "playlist_detail"))
    store.replace_day("failed_requests", cap.outcomes.where(F.col("outcome") != "accepted"), day)
    now = {name: store.staged(df) for name, df in now.items()}
    store_reports(store, replace(cap, playlists=now["playlist_snaps"], songs=now["song_snaps"], members=now["member_snaps"]))
    store_snapshot(store, day, now)
    write_logs(store, diff_day(store, baseline, day), [day])
    upsert_catalogs(store, baseline, day)
    log_run(store, run_ts)
    if publish:
        publish_day(store, day)
    return store.read("playlist_changes", day)


def store_history(store: Store) -> DataFrame:
    """Store all snapshots once per change, after checking that every captured day reads back exactly."""
    days = stored_days(store)
    snaps = {name: store.read(name) for name in SNAPSHOT_TABLES}
    rows = store.staged(periods.snapshot_history(snaps, days))
    wrong = periods.misread_rows(rows, snaps, days).first()
    if wrong:
        raise RuntimeError(f"{wrong['table_name']} of {wrong['snapshot_date']} doesn't read back from the history")
    store.write_version("snapshot_history", rows)
    return store.read("snapshot_history")


def write_logs(store: Store, logs: dict[str, DataFrame], days) -> None:
    """Replace the given days of each log; a single day is one static partition overwrite.

    The logs are computed from the snapshots, never from themselves, so a
    single day needs no staging.
    """
    days = list(days)
    for name, df in logs.items():
        if len(days) == 1:
            store.replace_day(name, df.where(F.col("change_date") == F.lit(days[0])), days[0])
        else:
            store.replace_days(name, df, days, reads_table=False)


def publish_day(store: Store, day: dt.date) -> DataFrame:
    """Publish the catalogs, run log and change logs as one reader version."""
    return store.publish(PUBLISHED, version=f"{check_day(day).isoformat()}-{_stamp()}", count=False)


def _stamp() -> str:
    return uuid.uuid4().hex[:8]


def run_days(store: Store, responses: DataFrame, days, run_times: dict) -> list[tuple[dt.date, str]]:
    """Run several capture days in ascending order; a failing day writes nothing and is skipped.

    Each stored day becomes the baseline of the next; lineage is cut between
    days because every day is read back from the store.
    """
    results = []
    for day in sorted(check_day(d) for d in days):
        try:
            run_day(store, responses, day, run_times[day])
            results.append((day, "stored"))
        except CaptureFailed as err:
            results.append((day, f"failed: {err}"))
    return results


def backfill_logs(store: Store, only=None, names=LOGS) -> dict[str, DataFrame]:
    """Rebuild the logs for every stored day (or the ``only`` days) in one job each.

    Every day is diffed against the stored day before it; the first against an
    empty snapshot. ``names`` picks which of the three logs are written.
    """
    days = stored_days(store)
    stacks = {name: diff.chain_days(store.read(name), days, only=only) for name in SNAPSHOT_TABLES}
    logs = {"song_changes": diff.song_diff(stacks["song_snaps"]), "membership_changes": diff.membership_diff(stacks["member_snaps"])}
    if "playlist_changes" in names:  # it reads both others, which are small next to the snapshots behind them
        logs = {name: store.staged(df) for name, df in logs.items()}
        logs["playlist_changes"] = rollup.playlist_changes(
            stacks["playlist_snaps"], stacks["member_snaps"], song_log=logs["song_changes"], member_log=logs["membership_changes"])
    write_logs(store, {n: logs[n] for n in names}, only if only is not None else days)
    return {name: store.read(name) for name in names}


def rebuild_catalogs(store: Store) -> None:
    """Bring both catalogs up to date over every stored snapshot day."""
    store.write_version("known_playlists", catalog.rebuild_catalog(
        store.read("known_playlists"), store.read("playlist_snaps"), "pid", catalog.PLAYLIST_COLUMNS))
    store.write_version("known_songs", catalog.rebuild_catalog(
        store.read("known_songs"), store.read("song_snaps"), "sid", catalog.SONG_COLUMNS))


def recompute_late_day(store: Store, late_day: dt.date, rows: dict[str, DataFrame]) -> list[dt.date]:
    """Absorb a snapshot that arrives after later days were diffed.

    Stores the late day, recomputes its logs and those of the next stored day
    (whose baseline it now is), and rebuilds the catalogs. Other days' rows are
    untouched. Returns the recomputed days.
    """
    late_day = check_day(late_day)
    store_snapshot(store, late_day, rows)
    days = stored_days(store)
    later = [d for d in days if d > late_day]
    affected = [late_day] + later[:1]
    backfill_logs(store, only=affected)
    rebuild_catalogs(store)
    return affected


