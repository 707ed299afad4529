"""Process raw captures as they arrive, with Structured Streaming.

Response files land in a folder; a file stream over it feeds ``foreachBatch``.
Each micro-batch is first landed into the store under its batch id (a replay
of the same batch overwrites the same folder, so landing is idempotent),
partitioned by capture day so a day's run reads only that day's files; then
capture days are run in date order once they are complete: a day is complete
when rows of a later day have arrived, or when the caller declares the input
finished. A day that receives rows after it was run is run again. A day that
fails its checks writes nothing and is not a baseline; it is retried if more
of its rows arrive.

Progress (which days are done, failed or waiting) is a small versioned table
in the store, and the stream's own checkpoint records which files were
consumed, so a restart neither skips nor repeats a day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift import schemas
from snapshift.plans import daily
from snapshift.plans.store import Store
from snapshift.sources.responses import stream_responses

PROGRESS = "stream_progress"


def landed(store: Store) -> DataFrame:
    """Every response landed so far, with the raw-response schema."""
    path = f"{store.root}/_landing"
    if not store.fs.exists(path):
        return store.spark.createDataFrame([], schemas.API_RESPONSES)
    return (store.spark.read.schema(schemas.API_RESPONSES).parquet(path)
            .select(*schemas.API_RESPONSES.fieldNames()))


def read_progress(store: Store) -> dict[dt.date, dict]:
    if not store.has_own(PROGRESS):
        return {}
    return {r.day: {"state": r.state, "dirty": r.dirty} for r in store.read(PROGRESS).collect()}


def write_progress(store: Store, progress: dict[dt.date, dict]) -> None:
    rows = [(d, p["state"], p["dirty"]) for d, p in sorted(progress.items())]
    store.write_version(PROGRESS, store.spark.createDataFrame(rows, schemas.TABLES[PROGRESS]))


def run_complete_days(store: Store, progress: dict[dt.date, dict], final: bool) -> None:
    """Run every complete day that has unprocessed rows, in ascending order.

    A run is logged with the fetch time of its newest response, so a day run again over late
    rows has one more entry.
    """
    if not progress:
        return
    newest = max(progress)
    responses = landed(store)
    for day in sorted(d for d, p in progress.items() if p["dirty"] and (final or d < newest)):
        started = responses.where(F.col("snapshot_date") == F.lit(day)).agg(F.max("fetched_at")).collect()[0][0]
        stored = daily.stored_days(store)
        try:
            if stored and day < stored[-1]:
                cap = daily.staged_capture(store, responses, day)
                daily.check_capture(cap)
                daily.store_reports(store, cap)
                daily.recompute_late_day(store, day, {"playlist_snaps": cap.playlists,
                                                      "song_snaps": cap.songs, "member_snaps": cap.members})
                daily.log_run(store, started)
                daily.publish_day(store, day)
            else:
                daily.run_day(store, responses, day, started)
            progress[day] = {"state": "done", "dirty": False}
        except daily.CaptureFailed:
            progress[day] = {"state": "failed", "dirty": False}


def process_batch(store: Store, batch: DataFrame, batch_id: int) -> None:
    """Land one micro-batch, mark its days as having new rows, and run the complete ones."""
    (batch.write.mode("overwrite").partitionBy("snapshot_date")
     .parquet(f"{store.root}/_landing/batch={batch_id}"))
    progress = read_progress(store)
    for r in batch.select("snapshot_date").distinct().collect():
        progress[r[0]] = {"state": progress.get(r[0], {}).get("state", "waiting"), "dirty": True}
    run_complete_days(store, progress, final=False)
    write_progress(store, progress)


def capture_stream(spark: SparkSession, landing_dir: str, store: Store, checkpoint_dir: str,
                   final: bool = False, fmt: str = "parquet") -> dict[dt.date, dict]:
    """Consume the files now in ``landing_dir`` and run the capture days they complete.

    With ``final=True`` the input is declared finished, so the last days are
    run too. Files are Parquet or JSON lines (``fmt``). Returns the progress
    of every day seen.
    """
    stream = stream_responses(spark, landing_dir, fmt)
    query = (stream.writeStream
             .foreachBatch(lambda df, batch_id: process_batch(store, df, batch_id))
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    progress = read_progress(store)
    if final:
        run_complete_days(store, progress, final=True)
        write_progress(store, progress)
    return progress


def checkpoint_location(spark: SparkSession, store: Store, name: str) -> str:
    """The stream's checkpoint: under the cluster's checkpoint folder if set, else in the store."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    return f"{base.rstrip('/')}/{name}" if base else f"{store.root}/_checkpoints/{name}"
