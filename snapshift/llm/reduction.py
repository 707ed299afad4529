"""Dropping rows before a join that can't find a partner."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24


def may_match(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose `key` is in the one column of `wanted`, and some others.

    The column is hashed into a bitmap of fixed size (2 MB), which all tasks get. With very many
    keys most rows pass, so this only saves work: a join has to follow.
    """
    slot = lambda c: F.pmod(F.xxhash64(c), F.lit(BITS))
    at = slot(F.col(f"`{wanted.columns[0]}`"))
    filled = (wanted.groupBy(F.floor(at / 64).cast("int").alias("word"))
              .agg(F.bit_or(F.expr(f"shiftleft(1L, int(pmod(pmod(xxhash64(`{wanted.columns[0]}`), {BITS}L), 64)))")).alias("bits"))
              .toArrow())
    bitmap = np.zeros(BITS // 64, np.int64)
    bitmap[filled["word"].to_numpy()] = filled["bits"].to_numpy()
    sent = rows.sparkSession.sparkContext.broadcast(bitmap)

    @F.arrow_udf("boolean")
    def known(slots: pa.Array) -> pa.Array:
        slots = slots.to_numpy()
        return pa.array((sent.value[slots // 64] >> (slots % 64)) & 1 == 1)

    return rows.where(known(slot(F.col(f"`{key}`"))))
