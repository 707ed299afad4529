"""Each step of the corpus pipeline on odd rows, with columns named like those that the steps add.

All texts and credentials are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from snapshift.llm import secret_scan

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, accepted string, score string, secrets string, kept_digest string, row string"
OWN = ("a", "b", "c", "d", "e")
ENGLISH, GERMAN = "the house by the river was quiet that evening", "das haus am fluss war an diesem abend still"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"{ENGLISH if i % 2 else GERMAN} {i}", "en" if i % 2 else "de", "web", 50, *OWN) for i in range(40)]
    rows += [(50, None, "en", None, None, *OWN), (51, "", "en", "web", 0, *OWN), (52, "12 34", None, "web", 5, *OWN), (1, rows[1][1], "en", "web", 50, *OWN),
             (53, rows[1][1], "en", "books", 50, *OWN), (54, f"{ENGLISH} password = hunter22", "en", "web", 60, *OWN)]
    return spark.createDataFrame(rows, SCHEMA)


def run(step, docs):
    out = step(docs.sparkSession, docs, "")
    assert out.columns == docs.columns
    rows = out.collect()
    assert all(tuple(r)[5:] == OWN for r in rows)
    assert not step(docs.sparkSession, docs.limit(0), "").collect()
    return rows


def test_known_language(docs):
    kept = [r["doc_id"] for r in run(corpus_pipeline.known_language, docs)]
    assert not {50, 51, 52} & set(kept) and len(kept) >= 35


def test_one_of_near_copies(docs):
    kept = [r["doc_id"] for r in run(corpus_pipeline.one_of_near_copies, docs)]
    assert kept.count(1) == 1 and 53 not in kept and {50, 51, 52} <= set(kept)


def test_without_secrets(docs):
    rows = run(corpus_pipeline.without_secrets, docs)
    texts = {r["doc_id"]: (r["text"], r["n_chars"]) for r in rows}
    assert len(rows) == docs.count() and texts[50] == (None, None) and texts[51] == ("", 0)
    assert texts[54] == (f"{ENGLISH} [SECRET]", len(ENGLISH) + 9)


def test_mixed(docs):
    rows = run(corpus_pipeline.mixed, docs)
    assert {r["source"] for r in rows} >= {"web", "books"}


def test_many_findings_in_one_text(spark):
    parts, at, expected, clean = [], 0, [], []
    for i in range(1500):
        found = f"token={i:06d}x" if i % 3 else f"{i:04x}" * 7
        expected.append(("assign" if i % 3 else "hex", at, at + len(found)))
        parts.append(f"{found} é ")
        clean.append("[SECRET] é ")
        at += len(parts[-1])
    text = "".join(parts)
    row = secret_scan.scan(spark.createDataFrame([(text,)], "text string"), 200.0).select(
        secret_scan.written(F.col("secrets")).alias("found"), secret_scan.redact(F.col("text"), F.col("secrets")).alias("clean")).first()
    assert row["found"] == ",".join(f"{kind}:{a}:{b}" for kind, a, b in expected)
    assert row["clean"] == "".join(clean)
