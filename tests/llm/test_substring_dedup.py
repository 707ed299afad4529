"""Cutting repeated byte strings against a search of every string in every text."""

import random

import pytest

from snapshift.llm import substring_dedup


def _expected(docs):
    first = {}
    for doc_id, raw in docs:
        for i in range(len(raw) - 49):
            own = raw[i : i + 50]
            first[own] = min(first.get(own, doc_id), doc_id)
    out = []
    for doc_id, raw in docs:
        gone = set()
        for i in range(len(raw) - 49):
            if first[raw[i : i + 50]] < doc_id:
                gone.update(range(i, i + 50))
        edges = sorted([i for i in gone if i - 1 not in gone] + [i + 1 for i in gone if i + 1 not in gone])
        cuts = tuple((a, b - a) for a, b in zip(edges[::2], edges[1::2], strict=True))
        out.append((doc_id, len(raw), cuts, bytes(b for i, b in enumerate(raw) if i not in gone)))
    return sorted(out)


def test_every_two_suffixes_share_a_covered_distance():
    cover, period = substring_dedup.COVER, substring_dedup.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("block", [1 << 22, 700])
def test_repeats_of_fifty_bytes_are_cut(spark, monkeypatch, block):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", block)
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 8 * block)
    monkeypatch.setattr(substring_dedup, "HASHED", block // 3)
    monkeypatch.setattr(substring_dedup.math, "isqrt", lambda n: 0)
    draw = random.Random(block)
    text = lambda n: "".join(draw.choice("abcdefghij é") for _ in range(n))
    shared = [text(n) for n in (48, 49, 50, 51, 60, 69, 70, 71, 200, 900)]
    texts = [text(draw.randint(0, 90)) + draw.choice(shared) + text(draw.randint(0, 60)) + draw.choice(shared)[: draw.randint(40, 80)] for _ in range(150)]
    texts += [texts[3], texts[3], texts[8] * 2, "a" * 300, "a" * 49, "b" + "a" * 50, None, "", text(5000) + texts[3], "é" * 25, "x" + "é" * 25]
    docs = [(i, t) for i, t in enumerate(texts)]
    draw.shuffle(docs)
    docs += [docs[0], (7, shared[-1]), (None, shared[-1]), (None, shared[-1])]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, id int").repartition(3)
    found = sorted((2**63 - 1 if r["doc_id"] is None else r["doc_id"], r["n_bytes"], tuple(map(tuple, r["cuts"])), bytes(r["kept"]))
                   for r in substring_dedup.without_repeats(table).collect())
    assert found == _expected([(2**63 - 1 if d is None else d, (t or "").encode()) for d, t in docs])


def test_empty_table(spark):
    assert not substring_dedup.without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect()
