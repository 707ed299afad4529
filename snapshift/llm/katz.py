"""Scoring texts with a Katz back-off model over their words, with histories of up to two words.

A word seen in training after the two before it has its Good-Turing discounted share there. What
the discounts leave goes to the words not seen there, in proportion to their probability after
one word, and that is made up in the same way from the probability without a history. Back-off
weights make each history's probabilities add up to exactly one.

The table of triples stays partitioned by their middle word. All that a triple's
probability takes is then in one part: counts of the triple, of the pair behind it and of
both histories. So a part builds its share of the model and scores with it at once. Texts aren't sent
there; tasks send the different triples of a block of documents with the documents they occur in,
and a part answers with one sum per document. The more parts there are, the more sums a document
has, up to one a word. So the parts take turns in a few sweeps over the texts, and only what one
sweep sends and answers lies on disk at once. Of the probabilities of words without a history,
those of the most frequent words, whose number is fixed, are sent to all tasks. Every other word's
goes to the parts that have triples ending in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshift.llm import words
from snapshift.llm.scratch import stage

DISCOUNTED = 5  # counts up to this one are discounted
FREQUENT = 1 << 20  # words whose probability without a history all tasks get
BLOCK_WORDS, BLOCK_DOCS = 1 << 20, 1 << 14
PART_BYTES = 1 << 23  # of text behind one part of the table
SWEEPS = 3  # in which the parts are built, each with every third part
MOST_WORDS = 1 << 19  # that a task counts before it passes them on
AT_ONCE = 1 << 16  # words looked up at once
END = 97  # the word that ends a text, and stands before it
NEIGHBOUR, FIRST = (1 << 40) - 1, (1 << 32) - 1  # bits kept of the words after and before a middle word
HEAD = "doc_ids array<bigint>, digests array<bigint>, held_out array<boolean>, n_tokens array<bigint>"
SENT = (f"part int, block bigint, {HEAD}, middle array<bigint>, before array<int>, after_low array<int>, "
        "after_high array<tinyint>, docs array<int>, owners array<smallint>, times array<int>")
SUMS = {"owners": pa.int16(), "score": pa.float64(), "base_score": pa.float64(), "n_known": pa.int64()}
ANSWER = f"block bigint, {HEAD}, owners array<smallint>, score array<double>, base_score array<double>, n_known array<bigint>"
SCORED = "doc_id bigint, digest bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
_U = np.uint64


class Unigrams(NamedTuple):
    """Probabilities of words without a history, and the training texts' size."""

    words: np.ndarray  # the frequent ones, as neighbours, in order
    probability: np.ndarray
    least: int  # how often a frequent word occurs at least
    tokens: int
    different: int

    @property
    def scale(self) -> float:
        return self.tokens + 0.5 * (self.different + 1)

    def frequent(self, neighbours: np.ndarray) -> np.ndarray:
        return _look_up(neighbours, self.words, np.ones(len(self.words)), 0) > 0

    def of(self, neighbours: np.ndarray, rare: pa.Table | None = None) -> np.ndarray:
        """`rare` has the other words that training knows among the neighbours. What is in neither is unseen."""
        found = np.full(len(neighbours), 0.5 / self.scale)
        if rare is not None:
            rare = rare.sort_by("word")
            found = _look_up(neighbours, rare["word"].to_numpy().astype(np.uint64), rare["probability"].to_numpy(), found)
        return _look_up(neighbours, self.words, self.probability, found)


def _look_up(wanted: np.ndarray, keys: np.ndarray, values: np.ndarray, otherwise: np.ndarray | float) -> np.ndarray:
    """The value of each wanted key; `keys` are in order."""
    if not len(keys):
        return np.broadcast_to(otherwise, len(wanted))
    out = np.array(np.broadcast_to(otherwise, len(wanted)), np.float64)
    for first in range(0, len(wanted), AT_ONCE):
        own = wanted[first : first + AT_ONCE]
        at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
        there = keys[at] == own
        out[first : first + AT_ONCE][there] = values[at[there]]
    return out


def _with_ends(part: words.Slice) -> tuple[np.ndarray, np.ndarray]:
    """(text, word) in order, each text beginning with the end word."""
    begins = np.searchsorted(part.docs, np.arange(part.texts))
    return np.insert(part.docs, begins, np.arange(part.texts)), np.insert(part.hashes, begins, _U(END))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word, and the end, occurs in the texts: word, times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            keys, which = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
            return keys, np.bincount(which, np.concatenate([t for _, t in found]), len(keys)).astype(np.int64)

        for batch in batches:
            for part in words.slices(batch.column("text"), fold_case=True):
                found.append(np.unique(_with_ends(part)[1], return_counts=True))
                waiting += len(found[-1][0])
                if waiting > MOST_WORDS:
                    keys, times = merged()
                    found, waiting = [(keys, times)], 0
                    if len(keys) > MOST_WORDS:
                        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], ["word", "times"])
                        found = [(keys[:0], times[:0])]
        keys, times = merged()
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(times)], ["word", "times"])

    return docs.select("text").mapInArrow(count, "word bigint, times bigint").groupBy("word").agg(F.sum("times").alias("times"))


def unigrams(counts: DataFrame, most: int = FREQUENT) -> Unigrams:
    """Smoothed frequencies of at most `most` words, the most frequent ones; `rare_words` has the others."""
    by_times = sorted((r["times"], r["count"]) for r in counts.groupBy("times").count().collect())  # one per different count
    tokens, different = sum(t * n for t, n in by_times), sum(n for _, n in by_times)
    least, kept = 1, different
    for times, n in by_times:
        if kept > most:
            least, kept = times + 1, kept - n
    rows = counts.where(F.col("times") >= least).toArrow()
    # Words that agree in the bits kept are one.
    near, which = np.unique(rows["word"].to_numpy().view(np.uint64) & _U(NEIGHBOUR), return_inverse=True)
    scale = tokens + 0.5 * (different + 1)
    probability = np.bincount(which, rows["times"].to_numpy() + 0.5, len(near)) / scale
    return Unigrams(near, probability, least, tokens, different)


def rare_words(counts: DataFrame, known: Unigrams) -> DataFrame:
    """Smoothed frequencies of the words that aren't among the frequent ones: word (as neighbour), probability."""
    return (counts.where(F.col("times") < known.least).groupBy(F.col("word").bitwiseAND(F.lit(NEIGHBOUR)).alias("word"))
            .agg((F.sum(F.col("times") + F.lit(0.5)) / F.lit(known.scale)).alias("probability")))


def rare_followers(docs: DataFrame, known: Broadcast[Unigrams], parts: int) -> DataFrame:
    """Which words outside the frequent ones end a triple of which part: word (as neighbour), part."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch.column("text"), fold_case=True):
                _, middle, _, after = _triples(part)
                rare = ~known.value.frequent(after)
                pairs = np.unique(after[rare] << _U(24) | middle[rare] % _U(parts))
                yield pa.RecordBatch.from_arrays([pa.array((pairs >> _U(24)).astype(np.int64)), pa.array((pairs & _U(0xFFFFFF)).astype(np.int32))], ["word", "part"])

    return docs.select("text").mapInArrow(follow, "word bigint, part int").distinct()


def discounts(counts_of_counts: dict[int, int], largest: int = DISCOUNTED) -> list[float]:
    """Good-Turing factors for counts 1 to `largest`; 1 where the counts allow none."""
    n = lambda r: counts_of_counts.get(r, 0)
    common = (largest + 1) * n(largest + 1) / n(1) if n(1) else 1.0
    out = []
    for r in range(1, largest + 1):
        factor = ((r + 1) * n(r + 1) / (r * n(r)) - common) / (1 - common) if n(r) and common < 1 else 1.0
        out.append(factor if 0 < factor < 1 else 1.0)
    return out


def _numbers(values: np.ndarray) -> np.ndarray:
    """The different values numbered from 0 in ascending order, row by row, in little memory."""
    order = np.argsort(values)
    ordered = values[order]
    new = ordered[1:] != ordered[:-1]
    del ordered
    number = np.zeros(len(values), np.int32)
    np.cumsum(new, out=number[1:])
    out = np.empty_like(number)
    out[order] = number
    return out


def back_off(history: np.ndarray, after: np.ndarray, times: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """The probability of each row's word after its history.

    Histories are numbered from 0 and `after` are neighbours. `times` is how often training has the
    row, and `shorter` the word's probability after the history without its first word. Rows with the
    same history and word count together. A history has one occurrence more than were counted,
    so some of it is always left for new words.
    """
    which = _numbers(history.astype(np.uint64) << _U(40) | after)
    example = np.empty(which.max(initial=-1) + 1, np.int32)
    example[which[::-1]] = np.arange(len(which) - 1, -1, -1, dtype=np.int32)  # the first row of each
    own, lower, count = history[example], shorter[example], np.bincount(which, times, len(example))
    seen = count > 0
    few = count[seen & (count <= DISCOUNTED + 1)].astype(np.int64)
    factor = np.array([1.0, *discounts(dict(enumerate(np.bincount(few, minlength=DISCOUNTED + 2).tolist()))), 1.0])
    del few, example
    share = factor[np.minimum(count, DISCOUNTED + 1).astype(np.int8)]
    share *= count
    share /= (np.bincount(own, count) + 1)[own]
    del count
    left, open_ = 1 - np.bincount(own, share), 1 - np.bincount(own, lower * seen)
    weight = left / np.maximum(open_, 1e-300)
    lower *= weight[own]
    np.copyto(lower, share, where=seen)
    del share, own, seen
    return lower[which]


def events(docs: DataFrame, parts: int, sweep: int, sweeps: int) -> DataFrame:
    """Which documents of a block have which triples, dealt to `parts` by their middle word.

    Only parts of this sweep get theirs. Negative parts hold the blocks' documents, in every sweep.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            first = 0
            sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)) // (6 * BLOCK_WORDS)
            while first < len(batch):
                last = min(int(np.searchsorted(sizes, sizes[first], "right")), first + BLOCK_DOCS)
                yield from _send(block, batch.slice(first, last - first), parts, sweep, sweeps)
                block, first = block + 1, last

    return docs.mapInArrow(send, SENT)


def _triples(part: words.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, middle word, word before, word after) of every word and end."""
    docs, middle = _with_ends(part)
    first, last = np.append(True, docs[1:] != docs[:-1]), np.append(docs[1:] != docs[:-1], True)
    before = np.where(first, _U(END), np.append(_U(END), middle[:-1]))
    after = np.where(last, _U(END), np.append(middle[1:], _U(END)))
    return docs, middle, before & _U(FIRST), after & _U(NEIGHBOUR)


def _send(block: int, batch: pa.RecordBatch, parts: int, sweep: int = 0, sweeps: int = 1) -> Iterator[pa.RecordBatch]:
    held = batch.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
    found = []
    for part in words.slices(batch.column("text"), fold_case=True):
        docs, middle, before, after = _triples(part)
        own = middle % _U(parts) % _U(sweeps) == sweep
        found.append([(docs[own] + part.first).astype(np.int32), middle[own], before[own].astype(np.uint32), after[own]])
    # Columns are put together and in order one at a time: a block's take much of a task's memory.
    docs, middle, before, after = (np.concatenate([columns.pop(0) for columns in found]) for _ in range(4))
    # Equal words stand next to each other and so compress well; documents stay in order within a triple.
    order = np.lexsort((before, after, middle, (middle % _U(parts)).astype(np.int32)))
    docs = docs[order]
    middle = middle[order]
    before = before[order]
    after = after[order]
    del order
    owner = (middle % _U(parts)).astype(np.int32)
    new_key = np.append(True, (before[1:] != before[:-1]) | (after[1:] != after[:-1]) | (middle[1:] != middle[:-1]))[: len(docs)]
    entry = np.flatnonzero(new_key | np.append(True, docs[1:] != docs[:-1]))
    times = np.diff(np.append(entry, len(docs)))
    key_at = np.flatnonzero(new_key[entry])  # the first entry of each triple
    at = entry[key_at]
    present = np.unique(owner)
    bounds = lambda numbers: pa.array(np.append(np.searchsorted(numbers, present), len(numbers)), pa.int32())
    by_key, by_entry = bounds(owner[at]), bounds(owner[entry])
    ragged = lambda where, values, kind: pa.ListArray.from_arrays(where, pa.array(values, kind))
    low = lambda x: ragged(by_key, (x & _U(FIRST)).astype(np.uint32).view(np.int32), pa.int32())
    owners = np.where(held[docs[entry]], -1 - docs[entry], docs[entry])  # below 0 for those held out
    yield _rows(len(present), part=pa.array(present), block=pa.array(np.full(len(present), block)), middle=ragged(by_key, middle[at].view(np.int64), pa.int64()),
                before=low(before[at]), after_low=low(after[at]), after_high=ragged(by_key, (after[at] >> _U(32)).astype(np.uint8).view(np.int8), pa.int8()),
                docs=ragged(by_key, np.diff(np.append(key_at, len(entry))), pa.int32()),
                owners=ragged(by_entry, owners, pa.int16()), times=ragged(by_entry, times, pa.int32()))
    one = lambda values, kind: pa.array([values], pa.list_(kind))
    yield _rows(1, part=pa.array([-1 - block % parts], pa.int32()), block=pa.array([block]), held_out=one(held, pa.bool_()),
                doc_ids=pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column("doc_id")),
                digests=pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), batch.column("digest")),
                n_tokens=one(np.bincount(docs, minlength=len(batch)), pa.int64()))


def _rows(rows: int, **columns: pa.Array) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "bigint": pa.int64(), "boolean": pa.bool_(), "smallint": pa.int16(), "tinyint": pa.int8()}
    fields = [f.split() for f in SENT.split(", ")]
    kind = lambda k: pa.list_(kinds[k[6:-1]]) if k.startswith("array") else kinds[k]
    return pa.RecordBatch.from_arrays([columns.get(name, pa.nulls(rows, kind(k))) for name, k in fields], [name for name, _ in fields])


def _answer(sent: pa.Table, known: Unigrams, rare: pa.Table | None = None) -> pa.Table:
    """Build one part of the model and, for each block, sum up what it says over the documents."""
    head = ["block", "doc_ids", "digests", "held_out", "n_tokens"]
    if sent["part"][0].as_py() < 0:
        return pa.table([*(sent[c] for c in head), *(pa.nulls(len(sent), pa.list_(kind)) for kind in SUMS.values())], names=[*head, *SUMS])
    flat = lambda c: sent[c].combine_chunks().flatten().to_numpy()
    key_bounds = np.append(0, np.cumsum(pc.list_value_length(sent["middle"]).to_numpy()))
    docs, owners, times = flat("docs"), flat("owners"), flat("times")
    trained = np.add.reduceat(np.where(owners < 0, 0, times), np.cumsum(docs) - docs).astype(np.int32)
    owners = np.where(owners < 0, -1 - owners, owners)
    wide = lambda c, kind: flat(c).view(kind).astype(np.uint64)
    middle = _numbers(flat("middle"))
    history = _numbers(middle.astype(np.uint64) << _U(32) | wide("before", np.uint32))
    after = wide("after_high", np.uint8)
    after <<= _U(32)
    after |= flat("after_low").view(np.uint32)
    count = np.bincount(middle, trained)
    base = np.log10((count + 0.5) / known.scale)
    probability = known.of(after, rare)
    for shorter_first in (middle, history):
        probability = back_off(shorter_first, after, trained, probability)
    del after, history, trained
    score = np.log10(probability, out=probability)
    entry_bounds = np.append(0, np.cumsum(docs))[key_bounds]
    out: dict[str, list[np.ndarray]] = {c: [] for c in SUMS}
    for first, last, a, b in zip(key_bounds[:-1], key_bounds[1:], entry_bounds[:-1], entry_bounds[1:], strict=True):
        own, t = owners[a:b], times[a:b]
        key = np.repeat(np.arange(first, last), docs[first:last])
        there = np.flatnonzero(np.bincount(own))
        out["owners"].append(there)
        for name, value in (("score", score[key]), ("base_score", base[middle[key]]), ("n_known", count[middle[key]] > 0)):
            out[name].append(np.bincount(own, value * t)[there])
    bounds = pa.array(np.cumsum([0, *map(len, out["owners"])]), pa.int32())
    sums = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(out[c])).cast(kind)) for c, kind in SUMS.items()]
    return pa.table([*(sent[c] for c in head), *sums], names=[*head, *SUMS])


def _documents(rows: pa.Table) -> pa.Table:
    """The documents of a block with their sums over all parts of a sweep."""
    head = next(i for i, x in enumerate(rows["doc_ids"]) if x.is_valid)
    doc_ids, digests, held, n_tokens = (rows[c][head].values for c in ("doc_ids", "digests", "held_out", "n_tokens"))
    flat = lambda c: rows[c].combine_chunks().flatten().to_numpy()
    known, base, score = (np.bincount(flat("owners"), flat(c), len(doc_ids)) for c in ("n_known", "base_score", "score"))
    return pa.table([doc_ids, digests, held, n_tokens, pa.array(known.astype(np.int64)), pa.array(base), pa.array(score)],
                    names=["doc_id", "digest", "held_out", "n_tokens", "n_known", "base_score", "score"])


def scores(docs: DataFrame) -> DataFrame:
    """The log10 probability of every whole text, learned from those that aren't held out.

    `docs` needs doc_id, text and held_out (true or false); other columns are ignored. Letters A to Z
    count in either case. Null and empty texts are just an end. Repeated rows count as often as they
    occur. All words that training lacks are one. Without training texts that is every word.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (of them in training texts),
    train_tokens, base_score (of the words by their own smoothed frequency) and score.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), "held_out")
    docs = docs.withColumn("digest", F.xxhash64("text"))
    counts = stage(word_counts(docs.where("NOT held_out")), "words")
    known = unigrams(counts)
    parts = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    sweeps = min(SWEEPS, parts)
    sent = docs.sparkSession.sparkContext.broadcast(known)
    rare = None
    if len(known.words) < known.different:
        rare = stage(rare_followers(docs, sent, parts).join(rare_words(counts, known), "word"), "followers")

    def sums(sweep: int) -> DataFrame:
        triples = events(docs, parts, sweep, sweeps).groupBy("part")
        if rare is None:
            answers = triples.applyInArrow(lambda rows: _answer(rows, sent.value), ANSWER)
        else:
            followers = rare.where(F.col("part") % sweeps == sweep).groupBy("part")
            answers = triples.cogroup(followers).applyInArrow(lambda rows, own: _answer(rows, sent.value, own), ANSWER)
        return stage(answers.groupBy("block").applyInArrow(_documents, SCORED), "sums")

    # Every sweep has a row for each document. Copies under one id score the same, so they are added up together and shared out.
    added = reduce(DataFrame.union, [sums(k) for k in range(sweeps)]).groupBy("doc_id", "digest", "held_out").agg(
        F.expr(f"count(*) div {sweeps}").alias("copies"), *(F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score")))
    return added.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(
        "doc_id", "held_out", F.expr("n_tokens div copies").alias("n_tokens"), F.expr("n_known div copies").alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"), (F.col("base_score") / F.col("copies")).alias("base_score"),
        (F.col("score") / F.col("copies")).alias("score"))
