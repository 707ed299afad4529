"""Nearest neighbours by inner product with multiprobe p-stable hashing.

Vectors get one more component that makes their norms equal; the largest inner product is
then the smallest Euclidean distance, which p-stable hashing keeps: each table cuts space
into buckets along random projections. A query visits its own bucket and, in the order in
which they are likely to hold neighbours, buckets across the nearest cuts. What the tables
find is ranked by exact inner products.

Vectors are hashed apart by length, in ranges of a factor of two, so that a few long ones
don't press all others together. A query that finds too few vectors goes on in wider buckets, cut
along half as many projections, until it has enough or has seen all vectors.

Buckets are dealt to groups of about equal size, a large one in parts, so one frequent
vector makes many tasks instead of a long one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshift.llm import words
from snapshift.llm.scratch import stage

TABLES = 2
DEPTHS = (8, 4, 2, 0)  # projections that cut the buckets, until a query has enough
WIDTH = 2.5  # of a bucket, in standard deviations of a unit vector's projection
PROBES = 800  # buckets that a query visits in each table and range of lengths
GROUP_ROWS = 16_384
FOUND = "query_id bigint, vec_id bigint, score double"


class Hashes(NamedTuple):
    """The random projections of all tables, and the longest norm of each range."""

    norms: dict[int, float]
    lines: np.ndarray  # tables x dimensions + 1 x projections
    shifts: np.ndarray

    def places(self, vectors: np.ndarray, table: int, norm: float | None = None) -> np.ndarray:
        """Where vectors of a range with this longest norm, or else queries, lie along the projections, in buckets."""
        scaled = vectors / (norm or np.linalg.norm(vectors, axis=1, keepdims=True))
        extra = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(1))) if norm else np.zeros(len(vectors))
        return (np.column_stack([scaled, extra]) @ self.lines[table]) / WIDTH + self.shifts[table]


def hashes(dimensions: int, norms: dict[int, float], seed: int = 11) -> Hashes:
    rng = np.random.default_rng(seed)
    return Hashes(norms, rng.normal(size=(TABLES, dimensions + 1, DEPTHS[0])), rng.uniform(size=(TABLES, DEPTHS[0])))


def probe_order(projections: int, probes: int) -> list[tuple[int, ...]]:
    """Which cuts to cross, most promising first.

    Cuts are numbered by their distance from the query, the two of one projection adding up to
    2 * projections - 1. Distances are their expected squares, so the order is the same for all.
    """
    k = projections
    if not k:
        return [()]
    near = [j * (j + 1) / (4 * (k + 1) * (k + 2)) for j in range(1, k + 1)]
    far = [1 - j / (k + 1) + j * (j + 1) / (4 * (k + 1) * (k + 2)) for j in range(k, 0, -1)]
    cost, out, waiting = near + far, [()], [(near[0], (0,))]
    while waiting and len(out) < probes:
        total, cuts = heapq.heappop(waiting)
        if all(2 * k - 1 - c not in cuts for c in cuts):
            out.append(cuts)
        if (last := cuts[-1]) + 1 < 2 * k:
            heapq.heappush(waiting, (total - cost[last] + cost[last + 1], (*cuts[:-1], last + 1)))
            heapq.heappush(waiting, (total + cost[last + 1], (*cuts, last + 1)))
    return out


def _bucket_ids(buckets: np.ndarray, table: int, span: int) -> np.ndarray:
    out = np.full(len(buckets), TABLES * span + table, np.int64).view(np.uint64)
    for column in buckets.T:
        out = words.mix(out + column.astype(np.int64).view(np.uint64))
    return out.view(np.int64)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()).reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector of doubles) of the rows that can take part.

    Left out: null and zero vectors, those with null or non-finite components, null ids, and
    vectors whose number of components isn't the most frequent one.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = "forall(vector, v -> v IS NOT NULL AND NOT isnan(v) AND abs(v) < double('inf')) AND exists(vector, v -> v != 0)"
    rows = rows.where(f"vec_id IS NOT NULL AND {finite}")
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").take(1)
    return rows.where(F.size("vector") == (sizes[0]["size"] if sizes else 0))


def nearest(vectors: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """Each query's `most` nearest among `vectors`, but for rows with its own id.

    Both come from `usable`. Returns query_id, rank (from 1), vec_id and score, the inner product in
    double precision; equal scores go to the smaller id. Vectors repeated with their id count once.
    A query has fewer rows only if there are fewer vectors.
    """
    norm = F.expr("sqrt(aggregate(vector, 0D, (s, v) -> s + v * v))")
    # The range of lengths: unit vectors are well inside theirs, so rounding doesn't part them.
    vectors = vectors.withColumn("span", F.coalesce(F.floor(F.log2(norm) + 0.5), F.lit(-2000)).cast("int"))
    about = vectors.groupBy("span").agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("size"), F.max(norm).alias("norm")).collect()
    if not about:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    planes = hashes(about[0]["size"], {r["span"]: r["norm"] for r in about})
    groups = max(1, TABLES * sum(r["rows"] for r in about) // GROUP_ROWS)
    queries = queries.select(F.col("vec_id").alias("query_id"), "vector").dropDuplicates(["query_id"])
    out = []
    for depth in DEPTHS:
        found = stage(_best_in_buckets(vectors, queries, planes, depth, groups, most), "nearest")
        full = found.where(F.col("rank") == most).select("query_id")
        out.append(found.join(full, "query_id", "left_semi") if depth else found)
        queries = queries.join(full, "query_id", "left_anti")
        if not depth or queries.isEmpty():
            return reduce(DataFrame.union, out)


def _best_in_buckets(vectors: DataFrame, queries: DataFrame, planes: Hashes, depth: int, groups: int, most: int) -> DataFrame:
    """The best of what each query finds in buckets that are cut along `depth` projections."""
    indexed = stage(vectors.mapInArrow(_index(planes, depth), "vec_id bigint, vector array<double>, bucket bigint"), "buckets")
    # At most one row per GROUP_ROWS indexed vectors.
    large = F.broadcast(indexed.groupBy("bucket").count().where(F.col("count") > GROUP_ROWS)
                        .select("bucket", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("parts")))
    parts = F.coalesce("parts", F.lit(1))
    group = F.pmod(F.xxhash64("bucket", "part"), F.lit(groups)).alias("group")
    points = (indexed.join(large, "bucket", "left").withColumn("part", F.pmod(F.xxhash64("vec_id"), parts).cast("int"))
              .select(group, "bucket", "vec_id", "vector"))
    visits = (queries.mapInArrow(_probe(planes, depth), "query_id bigint, bucket bigint").join(large, "bucket", "left")
              .withColumn("part", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int"))))
              .groupBy(group, "query_id").agg(F.collect_set("bucket").alias("buckets")))
    found = (points.groupBy("group").cogroup(visits.join(queries, "query_id").groupBy("group"))
             .applyInArrow(lambda p, q: _search(p, q, most), FOUND).distinct())
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
            .select("query_id", "rank", "vec_id", "score"))


def _index(planes: Hashes, depth: int):
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch.column("span").to_numpy()
            for span in np.unique(spans).tolist():
                own = batch.filter(pa.array(spans == span)).select(["vec_id", "vector"])
                matrix = _matrix(own.column("vector"))
                for table in range(TABLES if depth else 1):
                    cells = np.floor(planes.places(matrix, table, planes.norms[span])[:, :depth])
                    yield pa.RecordBatch.from_arrays([*own.columns, pa.array(_bucket_ids(cells, table, span))], ["vec_id", "vector", "bucket"])

    return index


def _probe(planes: Hashes, depth: int):
    order = probe_order(depth, PROBES)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for table in range((TABLES if depth else 1) if len(batch) else 0):
                places = planes.places(_matrix(batch.column("vector")), table)[:, :depth]
                own = np.floor(places)
                nearest_cuts = np.argsort(np.column_stack([places - own, own + 1 - places]), axis=1, kind="stable")
                for cuts in order:
                    buckets = own.copy()
                    for c in cuts:
                        side = nearest_cuts[:, c]
                        buckets[np.arange(len(own)), side % depth] += np.where(side < depth, -1, 1)
                    for span in planes.norms:
                        yield pa.RecordBatch.from_arrays([batch.column("query_id"), pa.array(_bucket_ids(buckets, table, span))], ["query_id", "bucket"])

    return probe


def _search(points: pa.Table, asked: pa.Table, most: int) -> pa.Table:
    """The best of one group's visited buckets for each query."""
    empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
    if not len(points) or not len(asked):
        return empty
    points = points.sort_by([("bucket", "ascending"), ("vec_id", "ascending")])
    bucket, vec_ids, vectors = points["bucket"].to_numpy(), points["vec_id"].to_numpy(), _matrix(points["vector"])
    query_ids, query_vectors = asked["query_id"].to_numpy(), _matrix(asked["vector"])
    lists = asked["buckets"].combine_chunks()
    who = np.repeat(np.arange(len(asked)), np.diff(lists.offsets.to_numpy()))
    wanted = lists.flatten().to_numpy()
    order = np.argsort(wanted, kind="stable")
    who, wanted = who[order], wanted[order]
    q, v, s = [], [], []
    for b in np.unique(bucket):
        first, last = np.searchsorted(bucket, [b, b + 1]) if b < 2**63 - 1 else (np.searchsorted(bucket, b), len(bucket))
        visitors = who[np.searchsorted(wanted, b) : np.searchsorted(wanted, b, "right")]
        for part in np.array_split(visitors, max(1, len(visitors) * (last - first) >> 22)):
            rough = query_vectors[part] @ vectors[first:last].T
            rough[query_ids[part][:, None] == vec_ids[first:last]] = -np.inf
            if last - first > most:
                # What rounding could place among the best stays, to be ranked exactly.
                limit = np.partition(rough, -most, axis=1)[:, -most]
                slack = 1e-9 * np.maximum(1e-300, np.abs(limit))
                i, j = np.nonzero((rough >= (limit - slack)[:, None]) & (rough > -np.inf))
            else:
                i, j = np.nonzero(rough > -np.inf)
            a, b_ids, c = _best(part[i], vec_ids[first + j], (query_vectors[part[i]] * vectors[first + j]).sum(1), most)
            q.append(a), v.append(b_ids), s.append(c)
    if not q:
        return empty
    q, v, s = _best(np.concatenate(q), np.concatenate(v), np.concatenate(s), most)
    return pa.table({"query_id": query_ids[q], "vec_id": v, "score": s})


def _best(q: np.ndarray, v: np.ndarray, s: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first `most` different rows of each query, by score, then id."""
    order = np.lexsort((v, -s, q))
    q, v, s = q[order], v[order], s[order]
    new = np.ones(len(q), bool)
    new[1:] = (q[1:] != q[:-1]) | (v[1:] != v[:-1]) | (s[1:] != s[:-1])
    q, v, s = q[new], v[new], s[new]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < most], v[rank < most], s[rank < most]
