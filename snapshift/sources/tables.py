"""Typed scans of the stored tables.

Every table lives at ``<root>/<name>.parquet``, either as one Parquet file or as
a directory of part files partitioned by its date column. Reads always apply
the declared schema, so column pruning and date filters reach the Parquet scan
and a table that does not exist yet reads as empty.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift import schemas

SNAPSHOT_TABLES = ("playlist_snaps", "song_snaps", "member_snaps")


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_day(day) -> dt.date:
    """Dates are calendar days; anything else is refused rather than matching nothing."""
    if isinstance(day, dt.datetime) or not isinstance(day, dt.date):
        raise TypeError(f"expected a datetime.date, got {day!r}")
    return day


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.TABLES[name])


def read_table(spark: SparkSession, root: str, name: str, day: dt.date | None = None) -> DataFrame:
    """Scan one table with its declared schema; a missing table or day reads as empty.

    With ``day`` the scan keeps only that value of the table's date column, which
    prunes partitions of a stored table and row groups of a single file.
    """
    schema = schemas.TABLES[name]
    try:
        df = spark.read.schema(schema).parquet(table_path(root, name))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        df = empty_table(spark, name)
    df = df.select(*schema.fieldNames())
    if day is not None:
        df = df.where(F.col(schemas.PARTITION_COLUMN[name]) == F.lit(check_day(day)))
    return df


def captured_days(spark: SparkSession, root: str) -> list[dt.date]:
    """Sorted distinct snapshot dates over the three snapshot tables.

    The result has one entry per captured calendar day, so it stays tiny at any
    data volume; callers turn it into literal filters that prune the scans.
    """
    dates = None
    for name in SNAPSHOT_TABLES:
        part = read_table(spark, root, name).select("snapshot_date").distinct()
        dates = part if dates is None else dates.union(part)
    rows = dates.distinct().where(F.col("snapshot_date").isNotNull()).collect()
    return sorted(r.snapshot_date for r in rows)


def latest_pair(days: list[dt.date]) -> tuple[dt.date | None, dt.date]:
    """The latest captured day and its baseline, the captured day before it."""
    if not days:
        raise ValueError("no captured snapshot day")
    return (days[-2] if len(days) > 1 else None), days[-1]


def baseline_of(days: list[dt.date], day: dt.date) -> dt.date | None:
    """Latest captured day strictly before ``day``; None when there is none."""
    earlier = [d for d in days if d < day]
    return earlier[-1] if earlier else None
