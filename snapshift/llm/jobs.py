"""One job per corpus operator: (spark, root) to a DataFrame, with production parameters.

`root` is a folder holding <table>.parquet for each input table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.llm import (chat_format, collocations, fertility, jaccard_join, katz, language_id, line_dedup, mixing, nearest,
                           packing, ranked_search, secret_scan, substring_dedup)


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """Content of a public tokenizer's vocabulary file, from `folder` or else TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def held_out(folds: int) -> Column:
    """Whether a document is kept from training: one of `folds` parts by its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 1, F.lit(False))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every passage, of whole lines or parts of them, that earlier documents, or places, already have."""
    return line_dedup.repeated_passages(documents(spark, root))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts behind the verdicts."""
    return fertility.verdicts(documents(spark, root), vocabulary("piece_bpe_32k.model"))


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = documents(spark, root)
    model = language_id.fit(docs.where(~held_out(3)))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out(3).alias("held_out"), "lang_pred", "score", "accepted")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """What the formatted conversations say and train on, read back from their tokens."""
    ids = vocabulary("byte_bpe_50k.json").decode()
    return chat_format.read_back(chat_format.format_turns(turns, ids), ids)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all documents takes of each, sources weighing 5, 2, 1 in turn."""
    return mixing.mixed_sizes(documents(spark, root))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of at most 1024 tokens."""
    return packing.pack(documents(spark, root), vocabulary("byte_bpe_50k.json").decode())


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and a digest of known forms, and all findings."""
    found = secret_scan.scan(documents(spark, root).select("doc_id", "text")).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"] < 3)
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(secret_scan.written(base), 256).alias("base_sha256"), secret_scan.written(F.col("secrets")).alias("spans"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = nearest.usable(spark.read.parquet(f"{root}/embeddings.parquet"))
    return nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document's component of near copies, by 80 percent of five-word shingles."""
    return jaccard_join.near_copies(documents(spark, root))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every document, learned from four fifths of them."""
    docs = documents(spark, root).select("doc_id", "text", held_out(5).alias("held_out"))
    return katz.scores(docs)


def cut_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What every document has left without the 50-byte strings of documents before it."""
    found = substring_dedup.without_repeats(documents(spark, root))
    removed = F.aggregate("cuts", F.lit(0).cast("long"), lambda total, cut: total + cut["length"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("cuts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def frequent_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(documents(spark, root))


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_search.search(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
