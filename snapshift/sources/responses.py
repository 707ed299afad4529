"""Raw API responses as landed by the capture client: Parquet or JSON lines, one attempt per row.

Either format is read with the declared schema, so nothing is inferred and a
JSON body stays the exact text that was received.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapshift import schemas

FORMATS = ("parquet", "json")
# Local fetch times in JSON lines keep their microseconds.
JSON_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"


def read_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan raw response attempts stored at ``path`` in ``fmt``."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported response format {fmt!r}; expected one of {FORMATS}")
    reader = spark.read.schema(schemas.API_RESPONSES)
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST").option("timestampNTZFormat", JSON_TIME_FORMAT)
    return reader.format(fmt).load(path).select(*schemas.API_RESPONSES.fieldNames())


def stream_responses(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """A file stream over a landing folder of raw response attempts in ``fmt``."""
    if fmt not in FORMATS:
        raise ValueError(f"unsupported response format {fmt!r}; expected one of {FORMATS}")
    reader = spark.readStream.schema(schemas.API_RESPONSES)
    if fmt == "json":
        reader = reader.option("mode", "FAILFAST").option("timestampNTZFormat", JSON_TIME_FORMAT)
    return reader.format(fmt).load(path)
