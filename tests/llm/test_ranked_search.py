"""Ranked search against scores worked out one document at a time."""

import math
import random
import re
from collections import Counter

import pytest

from snapshift.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, queries, most):
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in docs]
    holding = Counter(t for _, own in counted for t in own)
    n_docs, n_terms = sum(bool(own) for _, own in counted), sum(sum(own.values()) for _, own in counted)
    out = {}
    for item_id in {i for i, _ in queries}:
        asked = {t for i, text in queries if i == item_id for t in _terms(text)}
        scored = []
        for doc_id, own in counted:
            m = 100 - 50 + (50 * sum(own.values()) * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * ((1000000000 * own[t]) // (1000 * own[t] + 20 * m))
                        for t in asked if t in own)
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        for rank, (score, doc_id) in enumerate(sorted(scored)[:most], 1):
            out[item_id, rank] = doc_id, -score
    return out


@pytest.mark.parametrize("segment, short", [(8192, 256), (16, 3), (40, 0)])
def test_best_documents_are_found_exactly(spark, monkeypatch, segment, short):
    monkeypatch.setattr(ranked_search, "SEGMENT_DOCS", segment)
    monkeypatch.setattr(ranked_search, "SHORT", short)
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 25)  # several passes
    draw = random.Random(segment)
    stock = [f"t{round(draw.paretovariate(0.7)) % 400}" for _ in range(800)] + ["É", "naïve", "UPPER", "upper", "x_y", "a-b"]
    text = lambda most: draw.choice([" ", ", ", "\n"]).join(draw.choices(stock, k=draw.randint(1, most)))
    docs = [(i, text(90)) for i in range(400)]
    docs += [(400 + i, docs[7][1]) for i in range(30)]  # ties
    docs += [(500, None), (501, ""), (502, "-- !"), (503, text(9000)), (None, docs[3][1]), docs[5]]
    queries = [(i, text(15)) for i in range(12)] + [(20, docs[7][1]), (21, None), (22, "?"), (23, "unseen"), (None, text(5)), (3, text(4)), (3, None)]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, rank string").repartition(3)
    asked = spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, score int")
    found = ranked_search.search(table, asked, 20).collect()
    assert {(r["item_id"], r["rank"]): (r["doc_id"], r["score"]) for r in found} == _expected(docs, queries, 20)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert not ranked_search.search(docs.limit(0), queries).collect()
    assert not ranked_search.search(docs, queries.limit(0)).collect()
    assert not ranked_search.search(docs.selectExpr("doc_id", "CAST(NULL AS STRING) AS text"), queries).collect()
