"""Packing tokenised documents into training sequences of a fixed capacity, by best fit.

Documents are encoded where they lie and cut into pieces of at most one sequence. Best
fit only depends on lengths, and those are bounded by the capacity, so pieces of one
length move as one class: in each superstep the longest unplaced class looks up the
smallest gaps it fits (its successor among the sorted gaps), its pieces take them in
order of rank, and the gaps shrink. What a superstep decides are ranges of ranks. Only
one count per length reaches the driver, however many documents there are; each piece
then finds its place from its own rank within its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshift.llm import bpe
from snapshift.llm.scratch import SMALL_BATCH, stage

CAPACITY = 1024
END_ID = 2
PIECES = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
          "block int, nth bigint, ids array<int>")
PLACES = "length bigint, first_rank bigint, last_rank bigint, first_sequence bigint, offset bigint"


def pack(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID,
         with_ids: bool = False) -> DataFrame:
    """Every document's pieces with their places in the packed sequences.

    `docs` needs doc_id and text; other columns are ignored. `vocabulary` is the content of a
    byte-level BPE vocabulary file. A document is its ids and then `end_id`, so a null or empty
    text has one id. Longer ones are cut into pieces of `capacity`, the first taking what is
    left over. Repeated rows are packed as often as they occur; an empty table gives none.

    Returns doc_id, piece (from 0), start (ids of the document before the piece), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), sequence_id and offset; with
    `with_ids` also the ids.
    """
    pieces = cut(docs, vocabulary, capacity, end_id)
    pieces = stage(pieces if with_ids else pieces.drop("ids"), "pieces", batch_bytes=SMALL_BATCH)
    per_block = pieces.groupBy("length", "block").agg(F.count("*").alias("pieces"))
    counts = {r["length"]: r["pieces"] for r in per_block.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    places = docs.sparkSession.createDataFrame(best_fit(counts, capacity), PLACES)
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (pieces.join(per_block.select("length", "block", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("before")),
                          ["length", "block"])
              .withColumn("rank", F.col("before") + F.col("nth")))
    inside = F.col("rank").between(F.col("p.first_rank"), F.col("p.last_rank"))
    # One row per step of the best fit: their number depends on the capacity alone.
    return ranked.alias("r").join(F.broadcast(places.alias("p")), (F.col("r.length") == F.col("p.length")) & inside).select(
        "doc_id", "piece", "start", "r.length", "ids_crc32",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset",
        *(["ids"] if with_ids else []))


def cut(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """The pieces of every document, numbered per length (nth) within their input partition (block)."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block = bpe.load(vocabulary), TaskContext.get().partitionId()
        met = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for first, ids, at in encoder.encode(batch.column("text")):
                yield _pieces(batch.column("doc_id").slice(first, len(at) - 1), ids, at, capacity, end_id, block, met)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)


def _pieces(doc_ids: pa.Array, ids: np.ndarray, at: np.ndarray, capacity: int, end_id: int, block: int,
            met: np.ndarray) -> pa.RecordBatch:
    ids = np.insert(ids, at[1:], end_id)
    at = at + np.arange(len(at))
    sizes = np.diff(at)
    per_doc = -(-sizes // capacity)
    docs = np.repeat(np.arange(len(sizes)), per_doc)
    piece = np.arange(len(docs)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
    short = (sizes - 1) % capacity + 1  # the first piece
    start = np.where(piece == 0, 0, short[docs] + (piece - 1) * capacity)
    length = np.where(piece == 0, short[docs], capacity)
    raw = memoryview(ids.astype("<u4").tobytes())
    bounds = np.append(at[docs] + start, at[-1])
    checks = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    order = np.argsort(length, kind="stable")
    sorted_length = length[order]
    nth = np.empty(len(length), np.int64)
    nth[order] = met[sorted_length] + np.arange(len(order)) - np.searchsorted(sorted_length, sorted_length)
    met += np.bincount(length, minlength=len(met))
    return pa.RecordBatch.from_arrays(
        [doc_ids.take(pa.array(docs)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
         pa.array(checks, pa.int64()), pa.array(np.full(len(docs), block), pa.int32()), pa.array(nth),
         pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))],
        ["doc_id", "piece", "start", "length", "ids_crc32", "block", "nth", "ids"])


def best_fit(counts: Mapping[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go, as (length, first rank, last rank, first sequence, offset).

    The piece with the first rank stands in the first sequence, the next one in the next sequence,
    and so on, all at the same offset.
    """
    gaps: list[tuple[int, int, int]] = []  # (gap, first sequence, sequences), smallest gap first
    out, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(gaps, (length, 0, 0))
            if at < len(gaps):
                gap, first, many = gaps.pop(at)
            else:
                gap, first, many = capacity, opened, -(-left // (capacity // length))
                opened += many
            each = gap // length
            full = min(many, left // each)
            part = left - full * each if full < many else 0  # pieces in one more sequence
            for k in range(each):
                taking = full + (k < part)
                if taking:
                    out.append((length, rank, rank + taking - 1, first, capacity - gap + k * length))
                    rank += taking
            left -= full * each + part
            for rest, start, number in ((gap - each * length, first, full), (gap - part * length, first + full, int(part > 0)),
                                        (gap, first + full + (part > 0), many - full - (part > 0))):
                if rest and number:
                    insort(gaps, (rest, start, number))
    return out
