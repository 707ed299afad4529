"""Quality rules from how a public tokenizer splits a text.

Text that a multilingual vocabulary knows takes few tokens; noise falls apart into short
pieces and single bytes, and repetition lowers the entropy of its tokens. What is usual
differs by language and length, so each class of documents sets its own bands. These lean on
the bands of its language, and those on its script's and all documents', the more the fewer
documents there are.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from snapshift.llm import words
from snapshift.llm.scratch import stage

SYMBOLS = b"#*$%&|<>"
WINDOW = 8  # words
LEAST_WORDS = 20
MOST_REPEATED = 30  # percent of words in repeated windows
WEIGHT = 100  # documents for which the next larger class counts in a class's bands
CLASSES = ((), ("script",), ("lang",), ("lang", "length_class"))
SPREADS = 6  # width of a band on each side of the median, in interquartile ranges
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
ROWS = ", ".join(["doc_id bigint", "lang string", "script string", *(f"{c} bigint" for c in (*COUNTS, "n_tokens")),
                  *(f"{m} double" for m in MEASURES)])


@lru_cache(maxsize=1)
def _tokenizer(model: bytes) -> tuple[SentencePieceProcessor, np.ndarray]:
    pieces = SentencePieceProcessor(model_proto=model)
    return pieces, np.array([pieces.is_byte(i) for i in range(pieces.get_piece_size())])


def measure(docs: DataFrame, model: bytes) -> DataFrame:
    """Counts and tokenizer measures of each whole text; `model` is a sentencepiece file's content."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch.column("text"), size=1 << 21):
                own = slice(part.first, part.first + part.texts)
                found = counts(part) | tokens(part, *_tokenizer(model))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[own], batch.column("lang")[own], pa.array(scripts(part), pa.string()), *map(pa.array, found.values())],
                    ["doc_id", "lang", "script", *found])

    columns = [F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string")]
    return docs.select(*columns).mapInArrow(rows, ROWS)


def scripts(part: words.Slice) -> list[str]:
    """The script that most letters of each text belong to, by their Unicode names; empty without letters."""
    points = np.frombuffer(part.data.tobytes().decode().encode("utf-32-le"), np.uint32)
    present = np.flatnonzero(np.bincount(points))
    own = [unicodedata.name(c, "").partition(" ")[0] if (c := chr(p)).isalpha() else "" for p in present.tolist()]
    names = sorted({"", *own})
    number = np.zeros(present.max(initial=0) + 1, np.int64)
    number[present] = [names.index(x) for x in own]
    texts = np.repeat(np.arange(part.texts), np.diff(words.characters(part.data)[part.offsets]))
    votes = np.bincount(texts * len(names) + number[points], minlength=part.texts * len(names)).reshape(-1, len(names))
    votes[:, 0] = 0
    return [names[k] for k in votes.argmax(axis=1)]


def counts(part: words.Slice) -> dict[str, np.ndarray]:
    texts = part.texts
    at = words.characters(part.data)
    docs, starts, ends = words.lines(part)
    filled = np.searchsorted(part.starts, ends) > np.searchsorted(part.starts, starts)
    docs = docs[filled]
    different, _ = words.distinct(docs, words.span_hashes(part.data, starts[filled], ends[filled]))
    symbols = np.flatnonzero(np.isin(part.data, np.frombuffer(SYMBOLS, np.uint8)))
    return {"n_words": np.bincount(part.docs, minlength=texts),
            "word_chars": np.bincount(part.docs, at[part.ends] - at[part.starts], texts).astype(np.int64),
            "n_symbols": np.diff(np.searchsorted(symbols, part.offsets)),
            "n_dup_lines": np.bincount(docs, minlength=texts) - np.bincount(different, minlength=texts),
            "n_repeat_words": np.bincount(part.docs[_repeated(part)], minlength=texts)}


def _repeated(part: words.Slice) -> np.ndarray:
    """Which words stand in a window that the text has more than once."""
    docs, hashes = words.shingles(part, WINDOW, short=False)
    covered = np.zeros(len(part.docs) + 1, np.int64)
    if len(docs):
        order = np.lexsort((hashes, docs))
        same = (docs[order][1:] == docs[order][:-1]) & (hashes[order][1:] == hashes[order][:-1])
        twice = np.zeros(len(docs), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        begins = np.searchsorted(part.docs, docs) + np.arange(len(docs)) - np.searchsorted(docs, docs)
        covered[: len(part.docs)] = np.bincount(begins[twice], minlength=len(part.docs))
        covered[WINDOW:] -= covered[:-WINDOW].copy()
    return np.cumsum(covered)[:-1] > 0


def tokens(part: words.Slice, pieces: SentencePieceProcessor, is_byte: np.ndarray) -> dict[str, np.ndarray]:
    """Tokens of each text's words, each different word encoded once; texts without words have zeros."""
    raw = part.data.tobytes()
    _, example, which = np.unique(part.hashes, return_index=True, return_inverse=True)
    spelled = [raw[a:b].decode() for a, b in zip(part.starts[example].tolist(), part.ends[example].tolist(), strict=True)]
    ids = pieces.encode(spelled, num_threads=1) if spelled else []
    sizes = np.array([len(x) for x in ids], np.int64)
    flat = np.array([i for x in ids for i in x], np.int64)
    begins, own = np.cumsum(sizes) - sizes, sizes[which]
    flat = flat[np.arange(own.sum()) + np.repeat(begins[which] - np.cumsum(own) + own, own)]
    docs = np.repeat(part.docs, own)
    total = np.bincount(docs, minlength=part.texts)
    pairs, times = np.unique(docs * len(is_byte) + flat, return_counts=True)
    inner = np.bincount(pairs // len(is_byte), times * np.log2(times), part.texts)
    some = np.maximum(total, 1)
    at = words.characters(part.data)
    chars = np.bincount(part.docs, at[part.ends] - at[part.starts], part.texts)
    return {"n_tokens": total, "chars_per_token": chars / some,
            "byte_share": np.bincount(docs, is_byte[flat], part.texts) / some,
            "token_entropy": np.maximum(np.log2(some) - inner / some, 0.0)}


def verdicts(docs: DataFrame, model: bytes) -> DataFrame:
    """Whether each document is kept, with the counts and measures behind it.

    `docs` needs doc_id, text and lang; other columns are ignored. Null and empty texts have zero
    counts and fail. A document fails outright with fewer than 20 words, or with over 30 percent of
    them in repeated 8-word windows. Of the rest, each class (language, null being one, and tokens by
    powers of two) sets bands around its medians; who leaves one is rejected. The quartiles of its language
    count in them like 100 more documents, as do those of its script there, and of all documents in
    turn. Repeated rows give repeated results.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    length_class = F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))).cast("int")
    rows = stage(measure(docs, model).withColumns({"base_failed": failed, "length_class": length_class}), "fertility")
    bands = _bands(rows.where("NOT base_failed"))
    inside = F.lit(True)
    for m in MEASURES:
        low, middle, high = (F.col("band")[m][k] for k in range(3))
        inside &= F.abs(F.col(m) - middle) <= SPREADS * F.greatest(high - low, F.lit(0.01))
    return rows.alias("r").join(bands.alias("b"), _same("lang", "script", "length_class"), "left").select(
        "doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & inside).alias("kept"), "n_tokens", *MEASURES)


def _same(*keys: str) -> Column:
    return reduce(lambda a, b: a & b, (F.col(f"r.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys), F.lit(True))


def _bands(rows: DataFrame) -> DataFrame:
    """The quartiles that judge each lang, script and length_class of `rows`, from all documents to the class itself."""
    quartiles = F.struct(*(F.percentile_approx(m, [0.25, 0.5, 0.75], 1000).alias(m) for m in MEASURES))
    found = rows.select("lang", "script", "length_class").distinct()
    for keys in CLASSES:
        own = rows.groupBy(*keys).agg(F.count("*").alias("documents"), quartiles.alias("own"))
        found = found.alias("r").join(own.alias("b"), _same(*keys), "left").select("r.*", "documents", "own")
        if keys:
            share = F.col("documents") / (F.col("documents") + WEIGHT)
            blend = lambda a, b: b + share * (a - b)
            found = found.withColumn("own", F.struct(*(F.zip_with(F.col("own")[m], F.col("band")[m], blend).alias(m) for m in MEASURES)))
        found = found.withColumn("band", F.col("own")).drop("own", "documents")
    return found
