"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
SMALL_BATCH = 1 << 22  # bytes; for work that gives the same however rows are dealt over batches


def shared_folder(spark: SparkSession) -> str:
    """The cluster's `spark.checkpoint.dir`; the warehouse where that is unset."""
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    return folder or f"{spark.conf.get('spark.sql.warehouse.dir')}/_intermediate"


def stage(df: DataFrame, name: str, compression: str = "snappy", batch_bytes: int | None = None) -> DataFrame:
    """`df` written once and read back.

    What reads it repeats none of the work behind it, also after executors are lost. The shuffle
    files behind it are removed as soon as it is written. Python functions get batches of at most
    about `batch_bytes`, if given: executors and their Python processes hold several at once.
    """
    spark = df.sparkSession
    folder = f"{shared_folder(spark)}/{name}-{uuid4().hex}"
    settings = {CLEANUP: "true"} | ({BATCH_BYTES: str(batch_bytes)} if batch_bytes else {})
    before = {name: spark.conf.get(name) for name in settings}
    for setting in settings.items():
        spark.conf.set(*setting)
    try:
        df.write.option("compression", compression).parquet(folder)
    finally:
        for setting in before.items():
            spark.conf.set(*setting)
    return spark.read.schema(df.schema).parquet(folder)
