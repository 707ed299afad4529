"""Cutting out long byte strings that an earlier document already has.

A text repeats an earlier one where 50 bytes agree, that is, where two suffixes share their first
50 bytes. Suffixes are sorted by these, one bucket of them at a time, and a difference cover
keeps the buckets small. Its places recur every 21 bytes, such that two suffixes, wherever
they begin, have a covered place at the same distance within their first 21 bytes. So they can
only agree if the 30 bytes from there on rank equal. The covered places are ranked first, a
quarter of all suffixes, and only those next to a rank that occurs twice are sorted at all.

Both sorts work alike: tasks fingerprint a block of texts, settle what repeats within it, and
send the suffixes of the earliest text alone to their bucket. A string that very many documents
share thus reaches its bucket once per block. Blocks and buckets grow with the root of the input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from snapshift.llm import words
from snapshift.llm.scratch import stage

LENGTH = 50  # bytes of a string that is cut out
PERIOD, COVER = 21, (0, 1, 4, 14, 16)  # each difference below 21 occurs between two of these, modulo 21
BLOCK_BYTES = 1 << 22  # of text fingerprinted together, at least
BUCKET_BYTES = 1 << 24  # of text behind one bucket, at least
SWEEPS = 3  # in which the buckets are sorted, so that only a third of them lies on disk at once
HASHED = 1 << 16  # bytes that are fingerprinted at a time, so that their sums stay in the CPU's cache
LAST_ID = 2**63 - 1  # documents without an id come after all others
RANKED = ("block bigint, bucket int, keys array<int>, low array<smallint>, high array<tinyint>, "
          "ids array<bigint>, texts array<bigint>, origins array<int>, covered array<int>, places array<int>")
MARKS = "id bigint, digest bigint, places array<int>"
SORTED = "block bigint, bucket int, ids array<bigint>, texts array<bigint>, entries array<int>, high array<smallint>, keys array<bigint>, low array<smallint>"
CUTS = ArrayType(StructType().add("start", IntegerType()).add("length", IntegerType()))
FOUND = "block bigint, ids array<bigint>, texts array<bigint>, entries array<int>, starts array<int>"
_HIGH = np.uint64(32)  # bits by which 32-bit numbers are shifted to be sorted by `words.order`


def fingerprints(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A hash of the `length` bytes from each of `starts` on, which are in order."""
    out = np.empty(len(starts), np.uint64)
    for first in range(0, len(data), HASHED):
        a, b = np.searchsorted(starts, (first, first + HASHED))
        own = starts[a:b] - first
        out[a:b] = words.span_hashes(data[first : first + HASHED + length], own, own + length)
    return out


def _changes(*sorted_by: np.ndarray) -> np.ndarray:
    """Where a new group of rows with equal values begins."""
    new = np.zeros(len(sorted_by[0]), bool)
    new[:1] = True
    for values in sorted_by:
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _list(bounds: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _batch(schema: str, rows: int, **columns: pa.Array) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "array<int>": pa.list_(pa.int32()), "array<bigint>": pa.list_(pa.int64()),
             "array<smallint>": pa.list_(pa.int16()), "array<tinyint>": pa.list_(pa.int8())}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([columns.get(name, pa.nulls(rows, kinds[kind])) for name, kind in fields], [name for name, _ in fields])


def _sections(offsets: np.ndarray, block: int) -> Iterator[tuple[int, int, int, int]]:
    """(first text, last text, first byte, last byte) of each block; a longer text is cut at multiples of the period."""
    step = block // PERIOD * PERIOD
    for first, last in words.ranges(offsets, block):
        begin, end = int(offsets[first]), int(offsets[last])
        if last > first + 1 or end - begin <= block:
            yield first, last, begin, end
        else:
            for a in range(begin, end, step):
                yield first, last, a, min(a + step, end)


def covered_places(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, place) of the difference cover in texts with that many suffixes."""
    counts = sizes // PERIOD * len(COVER) + np.searchsorted(COVER, sizes % PERIOD)
    docs = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(docs)) - np.repeat(np.cumsum(counts) - counts, counts)
    periods = nth // len(COVER)
    return docs, periods * PERIOD + np.array(COVER)[nth - periods * len(COVER)]


def _rank_cover(block_bytes: int, buckets: int):
    prefix = LENGTH - PERIOD + 1

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            offsets, data = words.text_buffers(batch.column("text"))
            for first, last, begin, end in _sections(offsets, block_bytes):
                starts, ends = np.maximum(offsets[first:last], begin), offsets[first + 1 : last + 1]
                sizes = np.clip(np.minimum(ends - prefix + 1, end) - starts, 0, None)
                docs, places = covered_places(sizes)
                keys = fingerprints(data[begin : end + prefix], starts[docs] + places - begin, prefix)
                order = words.order(keys)
                new = _changes(keys[order])
                times, owners = np.diff(np.append(new, len(keys))), docs[order]
                shared = owners != np.repeat(owners[new], times)
                many = np.repeat(np.logical_or.reduceat(shared, new), times) if len(keys) else shared
                many_once = many.copy()
                many_once[new] = False  # one text's suffixes are all sent, of those that several share only the first
                column = lambda c: _list(np.array([0, last - first]), batch.column(c)[first:last].to_numpy())
                one = lambda x: _list(np.array([0, len(x)]), x.astype(np.int32))
                yield _batch(RANKED, 1, block=pa.array([block]), bucket=pa.array([-1 - block % buckets], pa.int32()), ids=column("id"),
                             texts=column("digest"), origins=one(starts - offsets[first:last]), covered=one(sizes), places=one(order[many]))
                sent = np.sort(order[~many_once])
                bucket = keys[sent] % np.uint64(buckets)
                by_bucket = words.order(bucket << _HIGH)
                sent, bucket = sent[by_bucket], bucket[by_bucket]
                at = _changes(bucket)
                present, bounds = bucket[at].astype(np.int32), np.append(at, len(bucket))
                yield _batch(RANKED, len(present), block=pa.array(np.full(len(present), block)), bucket=pa.array(present),
                             keys=_list(bounds, (keys[sent] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                             low=_list(bounds, (sent & 0xFFFF).astype(np.uint16).view(np.int16)), high=_list(bounds, (sent >> 16).astype(np.uint8).view(np.int8)))
                block += 1

    return rank


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy()


def _bounds(table: pa.Table, column: str) -> np.ndarray:
    return np.append(0, np.cumsum(np.diff(table[column].combine_chunks().offsets.to_numpy())))


def _equal_ranks(rows: pa.Table) -> pa.Table:
    """Of one bucket, the covered places of each block whose rank another block has too."""
    if rows["bucket"][0].as_py() < 0:
        return rows.select(["block", "ids", "texts", "origins", "covered", "places"])
    keys, bounds = _flat(rows, "keys"), _bounds(rows, "keys")
    order = words.order(keys.view(np.uint32).astype(np.uint64) << _HIGH)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    places = _flat(rows, "low").view(np.uint16).astype(np.int32) | _flat(rows, "high").view(np.uint8).astype(np.int32) << 16
    found = _list(np.append(0, np.cumsum(twice))[bounds], places[twice])
    return pa.table([rows["block"], *(rows[c] for c in ("ids", "texts", "origins", "covered")), found], names=["block", "ids", "texts", "origins", "covered", "places"])


def _marked(rows: pa.Table) -> pa.Table:
    """The places of one block's texts where a rank occurs more than once."""
    head = next(row for row in rows.select(["ids", "texts", "origins", "covered"]).to_pylist() if row["ids"] is not None)
    docs, places = covered_places(np.array(head["covered"], np.int64))
    at = np.unique(_flat(rows, "places"))
    docs, places = docs[at], places[at] + np.array(head["origins"], np.int64)[docs[at]]
    present, first = np.unique(docs, return_index=True)
    of = lambda c: pa.array(np.array(head[c], np.int64)[present])
    return pa.table([of("ids"), of("texts"), _list(np.append(first, len(docs)), places.astype(np.int32))], names=["id", "digest", "places"])


def _candidates(sizes: np.ndarray, docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, start) of all strings that hold one of the places early enough, given the texts' bytes."""
    begin = np.append(0, np.cumsum(sizes))
    last = np.sort(begin[docs] + places)  # the last string that holds the place; it may reach too far
    docs = np.searchsorted(begin, last, "right") - 1
    first = np.maximum(last - PERIOD + 1, begin[docs])
    first[1:] = np.maximum(first[1:], last[:-1] + 1)  # those before hold an earlier place too
    counts = np.maximum(np.minimum(last, begin[docs + 1] - LENGTH) - first + 1, 0)
    starts = first - begin[docs] - np.cumsum(counts) + counts
    return np.repeat(docs, counts), np.repeat(starts, counts) + np.arange(counts.sum())


def _sort_suffixes(block_bytes: int, buckets: int, sweep: int):
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            batch = batch.take(pa.array(np.argsort(batch.column("id").to_numpy(), kind="stable")))
            offsets, data = words.text_buffers(batch.column("text"))
            marks = batch.column("places")
            for first, last in words.ranges(offsets, block_bytes):
                own = marks.slice(first, last - first)
                docs, starts = _candidates(np.diff(offsets[first : last + 1]), np.repeat(np.arange(last - first), np.diff(own.offsets.to_numpy())), own.flatten().to_numpy())
                begin = offsets[first : last + 1] - offsets[first]
                keys = fingerprints(data[offsets[first] : offsets[last]], begin[docs] + starts, LENGTH)
                own = np.flatnonzero((keys >> np.uint64(60)) % np.uint64(SWEEPS) == sweep)
                keys, docs, starts = keys[own], docs[own], starts[own]
                ids, texts = (batch.column(c)[first:last].to_numpy() for c in ("id", "digest"))
                order = words.order(keys)  # texts are in order of their ids
                new = _changes(keys[order])
                owners = ids[docs[order]]
                again = owners > np.repeat(owners[new], np.diff(np.append(new, len(keys))))
                repeats, sent = np.sort(order[again]), np.sort(order[~again])
                yield _rows(block, np.full(len(repeats), -1 - block % buckets), docs[repeats], starts[repeats], keys[:0].view(np.int64), ids, texts)
                yield _rows(block, (keys[sent] % np.uint64(buckets)).astype(np.int64), docs[sent], starts[sent], keys[sent].view(np.int64), ids, texts)
                block += 1

    return sort


def _rows(block: int, bucket: np.ndarray, docs: np.ndarray, starts: np.ndarray, keys: np.ndarray, ids: np.ndarray, texts: np.ndarray) -> pa.RecordBatch:
    """One row per bucket: its suffixes by text. Buckets below 0 hold those known to repeat an earlier text."""
    order = words.order(bucket.astype(np.uint64) << _HIGH)
    bucket, docs, starts = bucket[order], docs[order], starts[order]
    keys = keys[order] if len(keys) else keys
    text = _changes(bucket, docs, starts >> 16)
    at = _changes(bucket)
    present, bounds, text_bounds = bucket[at], np.append(at, len(bucket)), np.append(np.searchsorted(text, at), len(text))
    return _batch(SORTED, len(present), block=pa.array(np.full(len(present), block)), bucket=pa.array(present, pa.int32()), ids=_list(text_bounds, ids[docs[text]]), texts=_list(text_bounds, texts[docs[text]]),
                  entries=_list(text_bounds, np.diff(np.append(text, len(docs))).astype(np.int32)), high=_list(text_bounds, (starts[text] >> 16).astype(np.int16)), low=_list(bounds, (starts & 0xFFFF).astype(np.uint16).view(np.int16)),
                  keys=_list(bounds if len(keys) else np.zeros(len(present) + 1), keys))


def _repeats(rows: pa.Table) -> pa.Table:
    """Of one bucket, the suffixes of each block whose first bytes an earlier text has."""
    ids, texts, entries, high, low, keys = (_flat(rows, c) for c in ("ids", "texts", "entries", "high", "low", "keys"))
    owner = np.repeat(np.arange(len(ids)), entries)
    starts = low.view(np.uint16).astype(np.int32) | high[owner].astype(np.int32) << 16
    found = np.arange(len(starts))
    if len(keys):
        order = words.order(keys.view(np.uint64))
        new = _changes(keys[order])
        own = ids[owner[order]]
        found = np.sort(order[own > np.repeat(np.minimum.reduceat(own, new), np.diff(np.append(new, len(keys))))])
    present, first = np.unique(owner[found], return_index=True)
    by_text = np.searchsorted(present, _bounds(rows, "ids"))
    by_start = np.searchsorted(found, _bounds(rows, "low"))
    counts = np.diff(np.append(first, len(found))).astype(np.int32)
    return pa.table([rows["block"], _list(by_text, ids[present]), _list(by_text, texts[present]), _list(by_text, counts), _list(by_start, starts[found])],
                    names=["block", "ids", "texts", "entries", "starts"])


def _by_text(rows: pa.Table) -> pa.Table:
    """What all buckets found in the texts of one block."""
    ids, texts, entries, starts = (_flat(rows, c) for c in ("ids", "texts", "entries", "starts"))
    order = np.lexsort((texts, ids))
    first = _changes(ids[order], texts[order])
    number = np.empty(len(ids), np.int64)
    number[order] = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(ids))))
    both = np.sort(np.repeat(number, entries) << 32 | starts)
    bounds = np.searchsorted(both, np.arange(len(first) + 1) << 32)
    return pa.table([pa.array(ids[order[first]]), pa.array(texts[order[first]]), _list(bounds, both.astype(np.int32))], names=["id", "digest", "places"])


@F.arrow_udf(CUTS)
def _spans(starts: pa.Array) -> pa.Array:
    """The stretches that strings from `starts` on cover together."""
    found = []
    for own in starts:
        at = np.unique(own.values.flatten().to_numpy())
        new = np.flatnonzero(np.append(True, at[1:] > at[:-1] + LENGTH))
        last = np.append(new[1:], len(at)) - 1
        found.append([{"start": a, "length": b + LENGTH - a} for a, b in zip(at[new].tolist(), at[last].tolist(), strict=True)])
    return pa.array(found, pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())])))


@F.arrow_udf(BinaryType())
def _without(text: pa.Array, cuts: pa.Array) -> pa.Array:
    out = []
    for own, spans in zip(text, cuts, strict=True):
        raw, spans = own.as_py() or b"", spans.as_py() or []
        edges = [0, *(x for s in spans for x in (s["start"], s["start"] + s["length"])), len(raw)]
        out.append(b"".join(raw[a:b] for a, b in list(pairwise(edges))[::2]) if spans else raw)
    return pa.array(out, pa.binary())


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(id, digest of the text, cuts): what each text repeats; texts without repeats have no row. See `without_repeats`."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    root = math.isqrt(256 * size)  # at least some dozen suffixes then go from each block to each bucket
    block, buckets = min(max(BLOCK_BYTES, root), 1 << 26), 1 + size // max(BUCKET_BYTES, root)
    ranks = docs.mapInArrow(_rank_cover(block, buckets), RANKED).groupBy("bucket").applyInArrow(
        _equal_ranks, "block bigint, ids array<bigint>, texts array<bigint>, origins array<int>, covered array<int>, places array<int>")
    marks = ranks.where("ids IS NOT NULL OR size(places) > 0").groupBy("block").applyInArrow(_marked, MARKS)
    marks = stage(marks.groupBy("id", "digest").agg(F.flatten(F.collect_list("places")).alias("places")), "marks")
    near = stage(docs.join(marks, ["id", "digest"]).select("id", "digest", "text", "places"), "suffixes", "zstd")
    sweeps = [stage(near.mapInArrow(_sort_suffixes(block, buckets, k), SORTED).groupBy("bucket").applyInArrow(_repeats, FOUND)
                    .where("size(ids) > 0").groupBy("block").applyInArrow(_by_text, MARKS), "repeats") for k in range(SWEEPS)]
    found = reduce(DataFrame.union, sweeps)
    return found.groupBy("id", "digest").agg(F.collect_list("places").alias("places")).select("id", "digest", _spans("places").alias("cuts"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes that it repeats from documents with smaller ids.

    `docs` needs doc_id and text; other columns are ignored. Texts are UTF-8 bytes, null being empty.
    A byte goes if it lies in a string of 50 bytes that also begins in a document with a smaller
    doc_id, as both were before anything was cut. A null doc_id counts as larger than all others.
    Rows that share their id don't cut each other, and each keeps its row.

    Returns doc_id, n_bytes, cuts (start and length in bytes, in order, with kept bytes in
    between) and kept, the bytes that stay.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("digest", F.xxhash64("text"))
    cuts = stage(repeated_spans(docs), "cuts")
    return docs.join(cuts, ["id", "digest"], "left").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.coalesce("cuts", F.array().cast(CUTS)).alias("cuts"),
        _without(F.col("text").cast("binary"), "cuts").alias("kept"))
