"""Phrases whose words occur together more often than apart, per language.

Tasks count every word with the two that follow it in a HAT-trie: the upper levels branch by
word ids, and below them containers hold the rest. A container that grows too large bursts and
its phrases go one level down. When a task's trie is full, its subtrees are written out as
sorted runs, each phrase under its first two words. Runs of the same prefixes meet in one group,
sized by the text behind it, and are merged there. All that is left to join are the frequent
phrases.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshift.llm import words
from snapshift.llm.scratch import stage

LEAST = 10  # occurrences of a candidate
COVERED = 50  # percent of a phrase's occurrences that lie in one longer candidate, from which on it is dropped
MOST = 2000  # phrases of each language
ROOTS, BRANCHES = 64, 16  # of the trie's two levels above the containers
FRESH = 1 << 18  # words that are put into the trie together
BURST = 1 << 15  # phrases from which on a container is divided
FULL = 1 << 20  # phrases that a task holds
PART_BYTES = 1 << 23  # of text behind the runs that are merged in one group
NUMBER, NUMBERS = "bigint", "array<bigint>"
RUNS = (f"lang string, part int, ids {NUMBERS}, times {NUMBERS}, words array<string>, "
        f"first {NUMBERS}, second {NUMBERS}, pairs {NUMBERS}, followers array<int>, third {NUMBERS}, triples {NUMBERS}")
MERGED = f"lang string, size int, first {NUMBER}, second {NUMBER}, third {NUMBER}, times {NUMBER}, word string"
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(10, 14)]] = True
_BETWEEN = _BREAKS.copy()
_BETWEEN[[9, 32]] = True
_U = np.uint64
Rows = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]  # three word ids (0 past the end of a piece) and times


def _key(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    return words.mix(words.mix(words.mix(first) + second) + third)


def _merged(rows: list[Rows]) -> Rows:
    """Equal phrases added up."""
    *ids, times = (np.concatenate(x) for x in zip(*rows, strict=True))
    _, example, which = np.unique(_key(*ids), return_index=True, return_inverse=True)
    return *(x[example] for x in ids), np.bincount(which, times).astype(np.int64)


class Trie:
    """Counts the phrases of one language."""

    def __init__(self):
        self.fresh: list[Rows] = []
        self.waiting = 0
        self.containers: dict[int, list[Rows]] = {}
        self.held: dict[int, int] = {}
        self.divided = np.zeros(ROOTS, bool)
        self.known = np.zeros(0, np.uint64)
        self.ids: list[np.ndarray] = []
        self.spelled: list[str] = []

    def add(self, ids: np.ndarray, linked: np.ndarray) -> None:
        """Words in order of place; `linked` tells which are followed by the next one in their piece."""
        second = np.where(linked, np.append(ids[1:], _U(0)), _U(0))
        third = np.where(linked, np.append(second[1:], _U(0)), _U(0))
        self.fresh.append((ids, second, third, np.ones(len(ids), np.int64)))
        self.waiting += len(ids)
        if self.waiting >= FRESH:
            self.settle()

    def learn(self, part: words.Slice, at: np.ndarray) -> None:
        """Keep the spelling of words not met before."""
        ids, example = np.unique(part.hashes[at], return_index=True)
        place = np.searchsorted(self.known, ids)
        new = np.append(self.known, _U(0))[place] != ids
        example = at[example[new]]
        self.known = np.insert(self.known, place[new], ids[new])
        self.ids.append(ids[new])
        for a, b in zip(part.starts[example].tolist(), part.ends[example].tolist(), strict=True):
            self.spelled.append(words.fold_case(part.data[a:b]).tobytes().decode())

    def settle(self) -> None:
        if self.fresh:
            self._deal(_merged(self.fresh))
        self.fresh, self.waiting = [], 0

    def _deal(self, rows: Rows) -> None:
        root, branch = (rows[0] % _U(ROOTS)).astype(np.int64), (rows[1] % _U(BRANCHES)).astype(np.int64)
        number = np.where(self.divided[root], ROOTS + root * BRANCHES + branch, root)
        order = np.argsort(number, kind="stable")
        numbers, starts = np.unique(number[order], return_index=True)
        for n, own in zip(numbers.tolist(), np.split(order, starts[1:]), strict=True):
            self.containers.setdefault(n, []).append(tuple(x[own] for x in rows))
            self.held[n] = self.held.get(n, 0) + len(own)
            if self.held[n] > BURST and len(self.containers[n]) > 1:
                self._pack(n)

    def _pack(self, number: int) -> None:
        """Add up a container's equal phrases; if it stays too large, divide it by the second word."""
        rows = _merged(self.containers.pop(number))
        self.held[number] = len(rows[0])
        if len(rows[0]) > BURST and number < ROOTS:
            self.divided[number] = True
            del self.held[number]
            self._deal(rows)
        else:
            self.containers[number] = [rows]

    def size(self) -> int:
        return sum(self.held.values())

    def phrases(self) -> Rows:
        self.settle()
        return tuple(np.concatenate(x) for x in zip(*(_merged(rows) for rows in self.containers.values()), strict=True))


def _lists(bounds: np.ndarray, values: np.ndarray | list[str]) -> pa.Array:
    values = values.view(np.int64) if isinstance(values, np.ndarray) and values.dtype == np.uint64 else values
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def _runs(lang: str, trie: Trie, parts: int) -> pa.RecordBatch:
    """The trie's subtrees as sorted runs, one row for each group of prefixes."""
    first, second, third, times = trie.phrases()
    ids, which = np.unique(first, return_inverse=True)
    own = np.bincount(which, times).astype(np.int64)
    known = np.concatenate(trie.ids)
    spelling = np.argsort(known)  # every known word has been counted
    part = (words.mix(ids) % _U(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    at = spelling[order].tolist()
    more = second != 0
    first, second, third, times = first[more], second[more], third[more], times[more]
    pair_part = (_key(first, second, _U(0)) % _U(parts)).astype(np.int64)
    inner = np.lexsort((third, second, first, pair_part))
    first, second, third, times, pair_part = (x[inner] for x in (first, second, third, times, pair_part))
    node = np.flatnonzero(np.append(True, (first[1:] != first[:-1]) | (second[1:] != second[:-1]))) if len(first) else np.zeros(0, np.int64)
    leaf = third != 0
    before = np.append(0, np.cumsum(leaf))
    present = np.union1d(part, pair_part)
    per_part = lambda numbers: np.append(np.searchsorted(numbers, present), len(numbers))
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(present)), pa.array(present, pa.int32()), _lists(b := per_part(part[order]), ids[order]), _lists(b, own[order]),
         _lists(b, [trie.spelled[i] for i in at]), _lists(b := per_part(pair_part[node]), first[node]), _lists(b, second[node]),
         _lists(b, np.add.reduceat(times, node) if len(node) else node),
         _lists(b, np.diff(before[np.append(node, len(first))]).astype(np.int32)), _lists(b := per_part(pair_part[leaf]), third[leaf]), _lists(b, times[leaf])],
        [c.split()[0] for c in RUNS.split(", ")])


def phrase_runs(docs: DataFrame, parts: int) -> DataFrame:
    """Counts of words, pairs and triples of `docs` (lang, text), as sorted runs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tries: dict[str, Trie] = {}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            names, lang_of = langs.dictionary.to_pylist(), langs.indices.to_numpy()
            for part in words.slices(batch.column("text"), fold_case=True, space=_BETWEEN):
                broken = np.append(0, np.cumsum(_BREAKS[part.data]))
                linked = np.zeros(len(part.docs), bool)
                linked[:-1] = (part.docs[1:] == part.docs[:-1]) & (broken[part.starts[1:]] == broken[part.ends[:-1]])
                lang = lang_of[part.first + part.docs]
                for k in np.unique(lang).tolist():
                    at = np.flatnonzero(lang == k)
                    trie = tries.setdefault(names[k], Trie())
                    trie.learn(part, at)
                    trie.add(part.hashes[at], linked[at])
                if sum(trie.size() for trie in tries.values()) > FULL:
                    for name in list(tries):
                        yield _runs(name, tries.pop(name), parts)
        for name in list(tries):
            yield _runs(name, tries.pop(name), parts)

    return docs.mapInArrow(count, RUNS)


def _summed(keys: np.ndarray, times: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """An example and the total of each key that occurs often enough."""
    _, example, which = np.unique(keys, return_index=True, return_inverse=True)
    total = np.bincount(which, times, len(example)).astype(np.int64)
    return example[total >= least], total[total >= least]


def _merge(least: int):
    def merge(runs: pa.Table) -> pa.Table:
        """The frequent phrases of one group of prefixes, and how many words it has in all (size 0)."""
        flat = lambda c: runs[c].combine_chunks().flatten()
        number = lambda c: flat(c).to_numpy().view(np.uint64)
        ids, first, second, third = map(number, ("ids", "first", "second", "third"))
        times, pairs, triples = (flat(c).to_numpy() for c in ("times", "pairs", "triples"))
        node = np.repeat(np.arange(len(first)), flat("followers").to_numpy())
        w, n_w = _summed(ids, times, least)
        p, n_p = _summed(_key(first, second, _U(0)), pairs, least)
        t, n_t = _summed(_key(first[node], second[node], third), triples, least)
        zeros = lambda x: np.zeros(len(x), np.uint64)
        columns = [np.concatenate(x).view(np.int64) for x in (
            (zeros([0]), ids[w], first[p], first[node][t]), (zeros([0]), zeros(w), second[p], second[node][t]),
            (zeros([0]), zeros(w), zeros(p), third[t]), (np.array([times.sum()], np.int64), n_w, n_p, n_t))]
        spelled = pa.concat_arrays([pa.nulls(1, pa.string()), flat("words").take(pa.array(w)).cast(pa.string()), pa.nulls(len(p) + len(t), pa.string())])
        size = np.repeat([0, 1, 2, 3], [1, len(w), len(p), len(t)])
        return pa.table([pa.array([runs["lang"][0].as_py()] * len(size)), pa.array(size, pa.int32()), *map(pa.array, columns), spelled],
                        names=["lang", "size", "first", "second", "third", "times", "word"])

    return merge


def _score(a: str, left: str, right: str) -> str:
    exact = lambda c: f"CAST({c} AS DECIMAL(18, 0))"
    return f"(CAST(1000000 AS DECIMAL(7, 0)) * ({exact(a)} * {exact(a)})) div ({exact(left)} * {exact(right)})"


def collocations(docs: DataFrame, most: int = MOST, least: int = LEAST) -> DataFrame:
    """The `most` best phrases of two or three words of each language, in whole texts.

    `docs` needs text and lang; other columns are ignored. Null and empty texts have no words, a null
    lang counts as `und`, and rows count as often as they occur. Words are parted by spaces and tabs;
    phrases don't cross punctuation or line ends. A to Z count in lower case.

    A phrase has to occur `least` times, a. Cut in two, its parts occur l and r times, and it scores
    a * a / (l * r) in millionths, rounded down, at the cut where that is lowest. Phrases that stand
    inside a longer candidate half of the time or more are left out.

    Returns lang, rank (by score and a, largest first, then by phrase), phrase, a, l, r, n (words
    of the language) and score.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    runs = phrase_runs(docs, 1 + size // PART_BYTES)
    found = stage(runs.groupBy("lang", "part").applyInArrow(_merge(least), MERGED), "phrases")
    total = found.where("size = 0").groupBy("lang").agg(F.sum("times").alias("n"))
    word = found.where("size = 1").select("lang", F.col("first").alias("id"), F.col("times").alias("n_word"), "word")
    begins, ends = (word.select("lang", F.col("id").alias(c), F.col("n_word").alias(n), F.col("word").alias(w))
                    for c, n, w in (("first", "l", "begin"), ("last", "r", "end")))
    pairs = (found.where("size = 2").select("lang", "first", F.col("second").alias("last"), F.col("times").alias("a"))
             .join(begins, ["lang", "first"]).join(ends, ["lang", "last"])
             .select("lang", "first", "last", "a", "l", "r", F.concat_ws(" ", "begin", "end").alias("phrase"), F.expr(_score("a", "l", "r")).alias("score")))
    pairs = stage(pairs, "pairs")
    triples = found.where("size = 3").select("lang", "first", "second", F.col("third").alias("last"), F.col("times").alias("a"))
    front = pairs.select("lang", "first", F.col("last").alias("second"), F.col("a").alias("l2"), F.col("phrase").alias("front"))
    back = pairs.select("lang", F.col("first").alias("second"), "last", F.col("a").alias("r1"))
    cuts = F.expr(f"array_min(array(struct({_score('a', 'l1', 'r1')} AS score, 1 AS k, l1 AS l, r1 AS r), "
                  f"struct({_score('a', 'l2', 'r2')} AS score, 2 AS k, l2 AS l, r2 AS r)))")
    long = (triples.join(begins.withColumnRenamed("l", "l1"), ["lang", "first"]).join(ends.withColumnRenamed("r", "r2"), ["lang", "last"])
            .join(front, ["lang", "first", "second"]).join(back, ["lang", "second", "last"])
            .select("lang", F.concat_ws(" ", "front", "end").alias("phrase"), "a", cuts.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    around = triples.select("lang", "first", F.col("second").alias("last"), "a").union(triples.select("lang", "second", "last", "a"))
    around = around.groupBy("lang", "first", "last").agg(F.max("a").alias("longer"))
    short = (pairs.join(around, ["lang", "first", "last"], "left").where(f"longer IS NULL OR 100 * longer < {COVERED} * a")
             .select("lang", "phrase", "a", "l", "r", "score"))
    out = short.unionByName(long).withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for keys in (["lang", "group"], ["lang"]):  # so that no task ranks all phrases of a language
        best = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        out = out.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return out.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
