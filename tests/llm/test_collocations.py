"""Phrases against counts of every piece of every text."""

import random
import re
from collections import Counter, defaultdict

import pytest

from snapshift.llm import collocations


def _expected(docs, most, least):
    counts = defaultdict(Counter)
    for lang, text in docs:
        own = counts[lang or "und"]
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(w[i : i + k]) for k in (1, 2, 3) for i in range(len(w) - k + 1))
    out = set()
    for lang, own in counts.items():
        n = sum(v for p, v in own.items() if len(p) == 1)
        rows = []
        for phrase, a in own.items():
            if len(phrase) == 1 or a < least:
                continue
            inside = (v for p, v in own.items() if len(p) > len(phrase) and v >= least and phrase in (p[:2], p[1:]))
            if any(100 * v >= 50 * a for v in inside):
                continue
            score, _, left, right = min((1000000 * a * a // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]])
                                        for k in range(1, len(phrase)))
            rows.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:most], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return out


@pytest.mark.parametrize("small", [False, True])
def test_phrases_equal_plain_counts(spark, monkeypatch, small):
    if small:  # containers burst, tries are written out several times, and runs are merged
        for name, value in (("FRESH", 50), ("BURST", 20), ("FULL", 600), ("PART_BYTES", 4000)):
            monkeypatch.setattr(collocations, name, value)
    draw = random.Random(6)
    stock = ["New York City", "of the", "a priori", "é ü", "over"] + [f"w{i % 37}" for i in range(60)]
    text = lambda: "".join(draw.choice(stock) + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(draw.randint(1, 80)))
    docs = [(draw.choice(["en", "fr", None, "und"]), text()) for _ in range(300)]
    docs += [("en", None), ("xx", None), ("en", ""), ("de", "nur einmal"), (None, text() * 200), docs[0], ("fr", "\x01 \x01 " * 30)]
    table = spark.createDataFrame([(*d, 0) for d in docs], "lang string, text string, n int").repartition(3)
    found = {tuple(r) for r in collocations.collocations(table, 40, 10).collect()}
    assert found and found == _expected(docs, 40, 10)


def test_scores_past_64_bits_are_exact(spark):
    score = collocations._score("a", "l", "r")
    a, left, right = 10**12 + 7, 10**12 + 9, 3 * 10**12 + 1
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long").selectExpr(f"{score} AS s").first()
    assert row["s"] == 1000000 * a * a // (left * right)


def test_empty_table(spark):
    assert not collocations.collocations(spark.createDataFrame([], "lang string, text string")).collect()
