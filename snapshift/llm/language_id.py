"""Language identification from averaged hashed subword embeddings.

A text is the mean of one learned vector per run of two to four bytes, hashed to a fixed
table; a linear softmax on top gives the languages' probabilities. Training is plain
stochastic gradient descent on a bounded sample of labelled rows. Prediction reads whole
texts: since the top layer is linear, each run of bytes contributes one score per language.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshift.llm import words

BUCKETS = 1 << 16
DIMENSIONS = 16
RUNS = (2, 3, 4)
PER_LANGUAGE = 200  # labelled rows of each language to learn from, about
UNKNOWN = "und"
KEPT_SHARE = 0.999  # of right predictions on labelled rows that rejection lets through
FIRST_FACTOR = 0.5  # the lowest score to accept is at most this share of the calibrated one


class Model(NamedTuple):
    languages: list[str]
    table: np.ndarray  # a score per language for each bucket
    bias: np.ndarray
    temperature: float
    least_score: float


def subwords(data: np.ndarray) -> Iterator[np.ndarray]:
    """The bucket of each run of bytes, A to Z folded, for each length of run."""
    folded = words.fold_case(data).astype(np.uint32)
    for n in RUNS:
        code = np.zeros(max(0, len(data) - n + 1), np.uint32)
        for k in range(n):
            code = code * np.uint32(257) + folded[k : k + len(code)]
        code = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA6B)
        yield (code >> np.uint32(16)).astype(np.int64) % BUCKETS


def bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text the buckets that occur and their shares."""
    offsets, data = words.text_buffers(texts)
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        counts = sum(np.bincount(x, minlength=BUCKETS) for x in subwords(data[a:b]))
        at = np.flatnonzero(counts)
        yield at, counts[at] / max(1, counts.sum())


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE, epochs: int = 12, rate: float = 20.0, seed: int = 5) -> Model:
    """A model from rows (doc_id, text, lang) that have both a text and a language.

    It learns from about `per_language` rows of each language, chosen by a hash of their ids. A fifth
    of them is held back to calibrate scores (temperature) and the score below which to reject.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return Model([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, 0.0)
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(bags(batch.column("text")))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "lang": batch.column("lang"),
                "at": pa.array([a.astype(np.int32) for a, _ in found], pa.list_(pa.int32())),
                "share": pa.array([s.astype(np.float32) for _, s in found], pa.list_(pa.float32()))})

    sample = rows.where(chosen).select(F.col("doc_id").cast("long"), "lang", "text").mapInArrow(
        features, "doc_id bigint, lang string, at array<int>, share array<float>").toArrow().sort_by(
        [("doc_id", "ascending"), ("lang", "ascending")])
    languages = sorted(counts)
    y = np.array([languages.index(x) for x in sample["lang"].to_pylist()], np.int64)
    x = [(np.asarray(a.values), np.asarray(s.values)) for a, s in zip(sample["at"], sample["share"], strict=True)]
    return train(languages, x, y, epochs, rate, seed)


def train(languages: list[str], x: list[tuple[np.ndarray, np.ndarray]], y: np.ndarray, epochs: int, rate: float, seed: int) -> Model:
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    top, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    held = rng.permutation(len(x))[: len(x) // 5]
    learned = np.setdiff1d(np.arange(len(x)), held)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(learned):
            at, share = x[i]
            mean = share @ vectors[at]
            error = _softmax(mean @ top + bias)
            error[y[i]] -= 1
            back = top @ error
            top -= 0.05 * step * np.outer(mean, error)
            bias -= 0.001 * step * error
            vectors[at] -= step * share[:, None] * back
    table = vectors @ top
    logits = np.array([x[i][1] @ table[x[i][0]] + bias for i in held]).reshape(-1, len(languages))
    temperature = min((2.0**k for k in range(-3, 6)), key=lambda t: _loss(logits / t, y[held]))
    right = _softmax(logits / temperature)[np.arange(len(held)), y[held]]
    right = right[logits.argmax(1) == y[held]] if len(held) else right
    least = FIRST_FACTOR * float(np.quantile(right, 1 - KEPT_SHARE)) if len(right) else 0.0
    return Model(languages, table, bias, temperature, least)


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def _loss(logits: np.ndarray, y: np.ndarray) -> float:
    return float(-np.log(_softmax(logits)[np.arange(len(y)), y] + 1e-12).sum())


def scores(texts: pa.Array, model: Model) -> np.ndarray:
    """Each text's probability of each language."""
    offsets, data = words.text_buffers(texts)
    out = np.zeros((len(offsets) - 1, len(model.languages)))
    for first, last in words.ranges(offsets, words.SLICE_BYTES):
        own = offsets[first : last + 1] - offsets[first]
        runs = np.zeros(last - first)
        for n, buckets in zip(RUNS, subwords(data[offsets[first] : offsets[last]]), strict=True):
            ends = np.maximum(own[1:] - n + 1, own[:-1])  # runs stay within their text
            runs += ends - own[:-1]
            for c in range(len(model.languages)):
                sums = np.concatenate([[0.0], np.cumsum(model.table[:, c][buckets])])
                last_run = len(sums) - 1
                out[first:last, c] += sums[np.minimum(ends, last_run)] - sums[np.minimum(own[:-1], last_run)]
        out[first:last] /= np.maximum(runs, 1)[:, None]
    return _softmax((out + model.bias) / model.temperature) if len(model.languages) else out


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """`docs` with lang_pred, score (0 to 1) and accepted.

    Reads the column text alone. A null text or one without a letter is `und`, with score 0, and not
    accepted; so is every text if the model has learned no language. Others get the likeliest
    language, and are accepted unless its score is lower than the model has on texts it gets right.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # its size depends on the number of languages alone

    @F.arrow_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pa.Array) -> pa.Array:
        model = sent.value
        lettered = np.asarray(pc.match_substring_regex(texts, r"\p{L}").fill_null(False)) & bool(model.languages)
        found = scores(texts, model) if model.languages else np.zeros((len(texts), 1))
        names = np.array([*model.languages, UNKNOWN], object)[np.where(lettered, found.argmax(1), -1)]
        best = np.where(lettered, found.max(1), 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(best), pa.array(lettered & (best >= model.least_score))],
                                          ["lang_pred", "score", "accepted"])

    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score", "accepted")]
    return docs.select(*columns, predict(F.col("text").cast("string")).alias("found")).select(*columns, "found.*")
