"""From raw documents to packed training sequences, in five steps.

Each step works on all documents that the one before it kept, which are written as Parquet
and read again in between. Steps take (spark, docs, root), where docs has the columns of the
documents table, and all but the last return these columns. Columns of any other name come along unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshift.llm import jaccard_join, jobs, language_id, mixing, packing, secret_scan
from snapshift.llm.scratch import stage


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """`docs` with all but the `used` columns renamed, so that no column which a step adds can replace one."""
    return docs.toDF(*[c if c in used else f"own_{i}" for i, c in enumerate(docs.columns)])


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text is recognised as one of the labelled languages.

    Null texts and texts without a letter go. So does everything if no document has a language.
    """
    own = set_aside(docs, "doc_id", "text", "lang")
    found = language_id.identify(own, language_id.fit(own))
    return found.where("accepted").select(*own.columns).toDF(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id; rows repeated with it go too.

    Null and empty texts are no copies of each other and stay.
    """
    copies = jaccard_join.near_copies(docs).groupBy("doc_id").agg(F.min("component_id").alias("component_id"))
    kept = copies.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id"))
    own = set_aside(docs, "doc_id", "text").withColumn("kept_digest", F.xxhash64("text")).dropDuplicates(["doc_id", "kept_digest"]).drop("kept_digest")
    return own.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi").toDF(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark. Null texts stay null."""
    own = set_aside(docs, "text", "n_chars")
    found = secret_scan.scan(own)
    clean = found.withColumn("text", secret_scan.redact(F.col("text"), F.col("secrets")))
    return clean.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(*own.columns).toDF(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as often as the mix of their sources takes them."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens with their places in training sequences."""
    return packing.pack(docs, jobs.vocabulary("byte_bpe_50k.json").decode(), with_ids=True)


STAGES = [
    ("language identification", known_language),
    ("near copies", one_of_near_copies),
    ("secrets", without_secrets),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All steps over the documents table in `root`."""
    docs = jobs.documents(spark, root)
    for _, step in STAGES[:-1]:
        docs = stage(step(spark, docs, root), "documents")
    return STAGES[-1][1](spark, docs, root)
