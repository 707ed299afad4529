"""Intermediate tables: how much Python functions behind them get at once."""

import pyarrow as pa

from snapshift.llm import scratch


def _sizes(batches):
    for batch in batches:
        yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})


def test_batches_are_as_small_as_asked(spark):
    before = spark.conf.get(scratch.BATCH_BYTES)
    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('word ', 400) AS text")
    found = [r["bytes"] for r in scratch.stage(texts.mapInArrow(_sizes, "bytes long"), "sizes", batch_bytes=1 << 20).collect()]
    assert sum(found) > 5_900_000
    assert max(found) < 1_200_000
    assert spark.conf.get(scratch.BATCH_BYTES) == before
