"""Ranked search: the documents that match each query text best, by a BM25 score in whole numbers.

Queries are known beforehand, so documents are searched where they lie and no index of the
whole table is built. A task inverts a few thousand documents at a time, for the queries' terms
alone. For each query it first sums up the short posting lists, term at a time. What comes out
is one more list, with the largest sum as its bound. Together with the long lists it is then
worked off by document: only lists that could lift a document among the best without the
others are read, and the rest are skipped through for the documents that still have a chance.
The best of all tasks are merged in the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshift.llm import words
from snapshift.llm.scratch import stage

MOST = 50  # documents that a query gets
BLOCK_TERMS = 1 << 18  # of the queries that are searched in one pass over the documents
SEGMENT_DOCS, SEGMENT_TERMS = 1 << 13, 1 << 22  # inverted together
SHORT = 256  # postings up to which a list is summed up first
SLOTS = 1 << 20
MERGED = 64  # groups in which the best of all tasks are first merged
_BETWEEN = np.ones(256, bool)
_BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


class Queries(NamedTuple):
    """Some queries and the statistics behind their scores."""

    ids: list[int | None]
    terms: np.ndarray  # hashes of all their terms, in order
    own: list[np.ndarray]  # which of them each query has
    filled: np.ndarray  # slots of a small table that hold a term, to rule out most others
    weights: np.ndarray | None = None
    documents: int = 0
    words: int = 0


def term_slices(texts: pa.Array) -> Iterator[words.Slice]:
    """Terms of whole texts: runs of digits, letters and anything outside ASCII; A to Z in lower case."""
    return words.slices(texts, fold_case=True, space=_BETWEEN)


def query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """The queries in blocks of bounded size; rows with the same item_id are one query."""
    rows = (queries.select(F.col("item_id").cast("long"), F.col("text").cast("string")).groupBy("item_id")
            .agg(F.concat_ws(" ", F.sort_array(F.collect_set("text"))).alias("text")))
    ids, own, size = [], [], 0
    for row in rows.toLocalIterator():
        found = [part.hashes for part in term_slices(pa.array([row["text"]], pa.string()))]
        ids.append(row["item_id"])
        own.append(np.unique(np.concatenate([np.zeros(0, np.uint64), *found])))
        size += len(own[-1])
        if size >= BLOCK_TERMS:
            yield _block(ids, own)
            ids, own, size = [], [], 0
    if size:
        yield _block(ids, own)


def _block(ids: list[int | None], own: list[np.ndarray]) -> Queries:
    terms = np.unique(np.concatenate(own))
    filled = np.zeros(SLOTS, bool)
    filled[terms % np.uint64(SLOTS)] = True
    return Queries(ids, terms, [np.searchsorted(terms, x) for x in own], filled)


def _postings(part: words.Slice, queries: Queries) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(term, document of the slice, times) of the queries' terms, by term, then document."""
    likely = np.flatnonzero(queries.filled[part.hashes % np.uint64(SLOTS)])
    hashes = part.hashes[likely]
    at = np.minimum(np.searchsorted(queries.terms, hashes), len(queries.terms) - 1)
    hit = queries.terms[at] == hashes
    pairs, times = np.unique(at[hit] * part.texts + part.docs[likely[hit]], return_counts=True)
    return pairs // part.texts, pairs % part.texts, times


def with_statistics(docs: DataFrame, queries: Queries) -> Queries:
    """The queries with their terms' weights, and the numbers of documents and words, over all of `docs`."""
    sent = docs.sparkSession.sparkContext.broadcast(queries)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(sent.value.terms)
        total = np.zeros(size + 2, np.int64)  # documents that hold each term, all documents, all words
        for batch in batches:
            for part in term_slices(batch.column("text")):
                total[:size] += np.bincount(_postings(part, sent.value)[0], minlength=size)
                total[size:] += len(np.unique(part.docs)), len(part.docs)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "n"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n"))
    total = np.zeros(len(queries.terms) + 2, np.int64)
    for row in rows.collect():  # one per term of a block at most
        total[row["term"]] = row["n"]
    *holding, documents, all_words = total.tolist()
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding]
    return queries._replace(weights=np.array(weights, np.int64), documents=documents, words=all_words)


class _Best:
    """The best documents of each query so far."""

    def __init__(self, queries: int, most: int):
        self.most = most
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * queries
        self.limit = np.ones(queries, np.int64)  # a lower score has no chance

    def add(self, query: int, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        scores, doc_ids = (np.concatenate(x) for x in zip(self.found[query], (scores, doc_ids), strict=True))
        first = np.lexsort((doc_ids, -scores))[: self.most]
        self.found[query] = scores[first], doc_ids[first]
        if len(first) == self.most:
            self.limit[query] = scores[first[-1]]


def _summed(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Posting lists added up to one, in order of documents."""
    docs, which = np.unique(np.concatenate([d for d, _ in lists]), return_inverse=True)
    total = np.zeros(len(docs), np.int64)
    np.add.at(total, which, np.concatenate([s for _, s in lists]))
    return docs, total


def _candidates(lists: list[tuple[np.ndarray, np.ndarray]], limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents with a score of at least `limit`, from lists of (documents in order, scores)."""
    short = [x for x in lists if len(x[0]) <= SHORT]
    lists = [x for x in lists if len(x[0]) > SHORT] + ([_summed(short)] if short else [])
    bounds = np.array([scores.max() for _, scores in lists])
    order = np.argsort(-bounds, kind="stable")
    lists, bounds = [lists[i] for i in order], bounds[order]
    after = bounds[::-1].cumsum()[::-1]  # what this list and those behind it can add at most
    read = max(1, int((after >= limit).sum()))
    docs, total = _summed(lists[:read])
    for (own, scores), rest in zip(lists[read:], after[read:], strict=True):
        open_ = total + rest >= limit
        docs, total = docs[open_], total[open_]
        at = np.minimum(np.searchsorted(own, docs), len(own) - 1)
        total += np.where(own[at] == docs, scores[at], 0)
    return docs[total >= limit], total[total >= limit]


def _search(postings: list[tuple[np.ndarray, ...]], doc_ids: np.ndarray, sizes: np.ndarray, queries: Queries, best: _Best) -> None:
    """Look through one segment of documents for every query."""
    term, doc, times = (np.concatenate(x) for x in zip(*postings, strict=True))
    order = np.argsort(term, kind="stable")
    term, doc, times = term[order], doc[order], times[order]
    length = 50 + (50 * sizes * queries.documents) // queries.words
    scores = queries.weights[term] * ((1_000_000_000 * times) // (1000 * times + 20 * length[doc]))
    bounds = np.searchsorted(term, np.arange(len(queries.terms) + 1))
    for query, own in enumerate(queries.own):
        lists = [(doc[a:b], scores[a:b]) for a, b in zip(bounds[own], bounds[own + 1], strict=True) if b > a]
        if lists:
            docs, total = _candidates(lists, best.limit[query])
            best.add(query, total, doc_ids[docs])


def search(docs: DataFrame, queries: DataFrame, most: int = MOST) -> DataFrame:
    """The `most` documents that score highest for each query, with a score above 0.

    `docs` needs doc_id and text, `queries` item_id and text; other columns are ignored. A null or
    empty text has no terms: such a document is never found and such a query has no rows. Documents
    without an id count in the statistics but aren't listed; repeated rows are ranked one by one.
    Queries that share an id, null being one, are one query with the terms of all.

    Returns item_id, rank (from 1, equal scores by ascending doc_id), doc_id and score.
    """
    found = [stage(_ranked(docs, with_statistics(docs, block), most), "ranked") for block in query_blocks(queries)]
    out = docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for part in found:
        out = out.unionByName(part)
    return out


def _ranked(docs: DataFrame, queries: Queries, most: int) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(queries)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = sent.value
        best = _Best(len(queries.ids), most)
        postings, doc_ids, sizes, texts, terms = [], [], [], 0, 0
        for batch in batches:
            for part in term_slices(batch.column("text")):
                term, doc, times = _postings(part, queries)
                postings.append((term, doc + texts, times))
                doc_ids.append(batch.column("doc_id").slice(part.first, part.texts).to_numpy())
                sizes.append(np.bincount(part.docs, minlength=part.texts))
                texts, terms = texts + part.texts, terms + len(term)
                if texts >= SEGMENT_DOCS or terms >= SEGMENT_TERMS:
                    _search(postings, np.concatenate(doc_ids), np.concatenate(sizes), queries, best)
                    postings, doc_ids, sizes, texts, terms = [], [], [], 0, 0
        if texts:
            _search(postings, np.concatenate(doc_ids), np.concatenate(sizes), queries, best)
        counts = [len(scores) for scores, _ in best.found]
        ids = pa.array(queries.ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(counts)), counts)))
        yield pa.RecordBatch.from_arrays([ids, *(pa.array(np.concatenate([x[k] for x in best.found])) for k in (1, 0))],
                                         ["item_id", "doc_id", "score"])

    rows = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = rows.mapInArrow(look, "item_id bigint, doc_id bigint, score bigint") if queries.words else rows.selectExpr("doc_id AS item_id", "doc_id", "doc_id AS score").limit(0)
    found = found.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(MERGED)))
    for keys in (["item_id", "group"], ["item_id"]):
        best = Window.partitionBy(*keys).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return found.select("item_id", "rank", "doc_id", "score")
