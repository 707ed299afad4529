"""History kept as periods: snapshots stored once per change, and the time before them rebuilt from change logs.

A period is an unbroken run of days on which an entity is present with the same values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshift.operators.diff import ADD, CHG, DEL

KEYS = {"playlist_snaps": ["pid"], "song_snaps": ["sid"], "member_snaps": ["sid", "pid"]}
ENTITY = ["table_name", "pid", "sid"]
TASK_ROWS = 1 << 20


def dealt(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """``df`` shuffled by ``keys`` into parts of at most about TASK_ROWS of its ``rows``, so that a task's memory doesn't grow with the table."""
    return df.repartition(max(rows // TASK_ROWS + 1, df.sparkSession.sparkContext.defaultParallelism), *keys)


def unbroken_runs(snaps: DataFrame, keys: list[str], days: list[dt.date]) -> DataFrame:
    """One row per run of captured ``days`` on which an entity's row stays the same: ``_first`` and ``_last`` number its days from 0.

    Days without a capture don't break a run, a captured day without the row does. The table is shuffled
    once, by entity, which has one row a day at most; copies of a row share their place in a run.
    """
    same = [c for c in snaps.columns if c != "snapshot_date"]
    numbers = ", ".join(f"(DATE'{d}', {i})" for i, d in enumerate(sorted(days))) or "(DATE'0001-01-01', 0)"
    calendar = snaps.sparkSession.sql(f"SELECT * FROM VALUES {numbers} AS days(snapshot_date, _at)")
    dated = dealt(snaps.join(F.broadcast(calendar), "snapshot_date").select(*same, "_at"), keys, snaps.count())
    run = F.col("_at") - F.dense_rank().over(Window.partitionBy(*same).orderBy("_at"))
    return dated.withColumn("_run", run).groupBy(*same, "_run").agg(F.min("_at").alias("_first"), F.max("_at").alias("_last")).drop("_run")


def day_at(days: list[dt.date], number: F.Column) -> F.Column:
    """The captured day with that number; NULL past the last one."""
    return F.get(F.array(*map(F.lit, sorted(days))).cast("array<date>"), number)


def snapshot_history(snaps: dict[str, DataFrame], days: list[dt.date]) -> DataFrame:
    """The rows of all captured ``days``, once per unbroken run of days on which they stay the same."""
    return _stacked([unbroken_runs(df, KEYS[name], days).select(
        "*", day_at(days, F.col("_first")).alias("first_day"), day_at(days, F.col("_last")).alias("last_day"), F.lit(name).alias("table_name"))
        .drop("_first", "_last") for name, df in snaps.items()])


def _stacked(parts: list[DataFrame]) -> DataFrame:
    """Frames below each other, with NULL where one lacks a column."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def snapshot_of(history: DataFrame, name: str, columns: list[str], days: list[dt.date]) -> DataFrame:
    """The snapshot rows that table ``name`` had on each of ``days``, read from the history."""
    held = F.filter(F.array(*map(F.lit, days)).cast("array<date>"), lambda d: d.between(F.col("first_day"), F.col("last_day")))
    return history.where(F.col("table_name") == name).withColumn("snapshot_date", F.explode(held)).select(*columns)


def misread_rows(history: DataFrame, snaps: dict[str, DataFrame], days: list[dt.date]) -> DataFrame:
    """Rows of the captured ``days`` that the history lacks or has in excess; none if it is right."""
    parts = []
    for name, df in snaps.items():
        own = df.where(F.col("snapshot_date").isNotNull()).withColumn("_side", F.lit(1))
        back = snapshot_of(history, name, df.columns, days).withColumn("_side", F.lit(2))
        sides = dealt(own.union(back), ["snapshot_date", *KEYS[name]], 2 * df.count()).groupBy(*df.columns).agg(F.bit_or("_side").alias("_side"))
        parts.append(sides.where("_side != 3").select(F.lit(name).alias("table_name"), "snapshot_date"))
    return _stacked(parts)


def _entity_log(logs: dict[str, DataFrame]) -> DataFrame:
    """Change logs in one shape: columns that a log lacks are NULL."""
    columns = {"pid": "bigint", "sid": "bigint", "old_name": "string", "new_name": "string",
               "old_available": "boolean", "new_available": "boolean"}
    return _stacked([df.select(F.lit(name).alias("table_name"), "change_date", "change_type", *[
        F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in columns.items()]) for name, df in logs.items()])


def log_contradictions(logs: dict[str, DataFrame]) -> DataFrame:
    """Log rows that can't follow the same entity's row before them, as changes in between were never logged.

    ``presence``: something is added that was there, or changed or deleted that was gone.
    ``values``: the old name or availability isn't what the row before left behind.
    """
    new = F.struct("change_date", "change_type", F.struct("new_name", "new_available").alias("values"))
    rows = _entity_log(logs).withColumn("_before", F.lag(new).over(Window.partitionBy(*ENTITY).orderBy("change_date")))
    before, adds = F.col("_before"), F.col("change_type") == ADD
    presence = F.when(adds, before["change_type"].isin(ADD, CHG)).otherwise(before["change_type"] == DEL)
    old = F.struct(F.col("old_name").alias("new_name"), F.col("old_available").alias("new_available"))
    fault = F.when(presence, "presence").when(~adds & ~old.eqNullSafe(before["values"]), "values")
    return rows.where(before.isNotNull()).withColumn("fault", fault).where("fault IS NOT NULL").select(
        "table_name", "change_date", "pid", "sid", "change_type", before["change_date"].alias("previous_date"),
        before["change_type"].alias("previous_type"), "fault")


def past_snapshots(logs: dict[str, DataFrame], snaps: dict[str, DataFrame]) -> DataFrame:
    """Periods of all playlists, songs and memberships over the days of the change logs.

    ``logs`` and ``snaps`` are keyed by snapshot table; ``snaps`` holds the first stored snapshot,
    taken as the state after the last logged day. Going back from there, the state on a day is
    what the entity's next log row says was there before it. This holds where rows contradict
    each other too. Days run from the one before the first log row to the last log row.
    """
    log = _entity_log(logs)
    first, last = log.agg(F.date_sub(F.min("change_date"), 1), F.max("change_date")).first()
    known = _entity_log({name: df.select(
        F.date_add(F.lit(last), 1).alias("change_date"), F.lit(DEL).alias("change_type"), *KEYS[name],
        *[F.col(c).alias(f"old_{c}") for c in ("name", "available") if c in df.columns]).distinct() for name, df in snaps.items()})
    in_order = Window.partitionBy(*ENTITY).orderBy("change_date")
    spans = log.unionByName(known).select(
        *ENTITY, "change_date", F.when(F.col("change_type") != ADD, F.struct(F.col("old_name").alias("name"), F.col("old_available").alias("available"))).alias("state"),
        F.coalesce(F.lag("change_date").over(in_order), F.lit(first)).alias("first_day"),
        F.date_sub("change_date", 1).alias("last_day")).where("first_day <= last_day")
    starts = (~F.col("state").eqNullSafe(F.lag("state").over(in_order))).cast("int")
    runs = spans.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(in_order)).where("state IS NOT NULL")
    return runs.groupBy(*ENTITY, "_run", "state").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day")).select(
        *ENTITY, "first_day", "last_day", "state.name", "state.available")
