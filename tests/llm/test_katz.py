"""The back-off model against a plain recursive one."""

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pytest

from snapshift.llm import katz

END = None


def _tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), END]


class Plain:
    def __init__(self, texts):
        self.counts = [Counter(), Counter(), Counter()]  # of words, pairs and triples
        for own in texts:
            padded = [END, END, *own]
            for i in range(2, len(padded)):
                for k in range(3):
                    self.counts[k][tuple(padded[i - k : i + 1])] += 1
        self.total, self.different = sum(self.counts[0].values()), len(self.counts[0])
        self.followers = defaultdict(dict)
        for k in (1, 2):
            for gram, times in self.counts[k].items():
                self.followers[gram[:-1]][gram[-1]] = times
        self.factors = [katz.discounts(Counter(c.values())) for c in self.counts]

    @lru_cache(maxsize=None)
    def probability(self, history, word):
        if not history:
            return (self.counts[0][(word,)] + 0.5) / (self.total + 0.5 * (self.different + 1))
        seen = self.followers.get(history)
        if not seen:
            return self.probability(history[1:], word)
        share = {w: (self.factors[len(history)][t - 1] if t <= 5 else 1) * t / (sum(seen.values()) + 1) for w, t in seen.items()}
        if word in share:
            return share[word]
        return (1 - sum(share.values())) / (1 - sum(self.probability(history[1:], w) for w in share)) * self.probability(history[1:], word)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    stock = [f"w{round(draw.paretovariate(0.8))}" for _ in range(150)] + ["É", "The", "the"]
    own = [" ".join(draw.choices(stock, k=draw.randint(1, 40))) for _ in range(120)]
    return [*own, own[0], None, "", " \n", "never seen words", own[1] * 30]


@pytest.mark.parametrize("frequent", [katz.FREQUENT, 5, 0])
def test_scores_equal_a_plain_recursive_model(spark, texts, monkeypatch, frequent):
    monkeypatch.setattr(katz, "BLOCK_DOCS", 17)
    monkeypatch.setattr(katz, "unigrams", partial(katz.unigrams, most=frequent))
    rows = [(i, t, i % 5 == 1 or i == 124, "x") for i, t in enumerate(texts)]
    plain = Plain([_tokens(t) for _, t, held, _ in rows if not held])
    known = {w for w, in plain.counts[0]}
    found = katz.scores(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean, score string").repartition(3)).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(len(rows)))
    for row in found:
        own = _tokens(texts[row["doc_id"]])
        padded = [END, END, *own]
        score = sum(math.log10(plain.probability((padded[i], padded[i + 1]), w)) for i, w in enumerate(own))
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in known for w in own), plain.total)
        assert row["base_score"] == pytest.approx(sum(math.log10(plain.probability((), w)) for w in own))
        assert row["score"] == pytest.approx(score)


@pytest.mark.parametrize("frequent", [katz.FREQUENT, 5])
def test_sweeps_and_repeated_rows_leave_scores_as_they_are(spark, texts, monkeypatch, frequent):
    monkeypatch.setattr(katz, "unigrams", partial(katz.unigrams, most=frequent))
    rows = [(i // 2 if i % 7 else None, t, i % 5 == 1) for i, t in enumerate(texts)]
    table = spark.createDataFrame([*rows, *rows[:9], rows[0]], "doc_id long, text string, held_out boolean").repartition(3)
    monkeypatch.setattr(katz, "PART_BYTES", 2000)
    found = []
    for sweeps in (1, 3):
        monkeypatch.setattr(katz, "SWEEPS", sweeps)
        found.append(sorted((tuple(r) for r in katz.scores(table).collect()), key=lambda r: (r[0] is None, r[0] or 0, *r[1:4], round(r[6], 6))))
    assert len(found[0]) == len(found[1]) == len(rows) + 10
    for one, other in zip(*found, strict=True):
        assert one[:5] == other[:5] and one[5:] == pytest.approx(other[5:])


def test_a_sweep_sends_only_its_own_parts():
    texts = [" ".join(f"w{i * j % 997}" for j in range(300)) for i in range(40)] + [""]
    batch = pa.record_batch({"doc_id": pa.array(range(41)), "digest": pa.array(range(41)), "text": pa.array(texts), "held_out": pa.array([False] * 41)})
    size = lambda sent: sum(len(x) for x in pa.Table.from_batches(sent)["middle"].drop_null().to_pylist())
    whole = size(katz._send(0, batch, 12))
    sweeps = [list(katz._send(0, batch, 12, k, katz.SWEEPS)) for k in range(katz.SWEEPS)]
    assert sum(map(size, sweeps)) == whole and max(map(size, sweeps)) < 0.45 * whole
    assert [sum(n) for n in zip(*(s[-1]["n_tokens"][0].as_py() for s in sweeps), strict=True)] == [301] * 40 + [1]


def test_probabilities_of_every_history_add_up_to_one(texts):
    plain = Plain([_tokens(t) for t in texts])
    words = [*(w for w, in plain.counts[0]), "unseen"]
    for history in [(), ("the",), ("unseen",), *list(plain.followers)[:60], ("unseen", "the")]:
        assert sum(plain.probability(history, w) for w in words) == pytest.approx(1)


def test_rare_words_share_what_frequent_ones_leave(spark):
    counts = spark.createDataFrame([(i, 10 if i < 5 else 1) for i in range(25)], "word long, times long")
    for most, kept in ((30, 25), (10, 5), (3, 0)):
        found = katz.unigrams(counts, most)
        rare = {r["word"]: r["probability"] for r in katz.rare_words(counts, found).collect()}
        assert len(found.words) == kept and found.probability.sum() + sum(rare.values()) + 0.5 / found.scale == pytest.approx(1)
        assert rare == pytest.approx({i: (10.5 if i < 5 else 1.5) / 83 for i in range(kept, 25)})


def test_without_training_texts(spark):
    table = spark.createDataFrame([(1, "a b", True), (None, None, True)], "doc_id long, text string, held_out boolean")
    assert {(r["doc_id"], r["n_known"], r["score"]) for r in katz.scores(table).collect()} == {(1, 0, 0.0), (None, 0, 0.0)}
    assert not katz.scores(table.limit(0)).collect()


def test_a_block_and_a_part_take_little_memory_a_word():
    draw = random.Random(1)
    texts = [" ".join(f"w{draw.randrange(10**5)}" for _ in range(500)) for _ in range(1500)]
    batch = pa.record_batch({"doc_id": pa.array(range(1500)), "text": pa.array(texts), "held_out": pa.array([False] * 1500)})
    known = katz.Unigrams(np.arange(10, dtype=np.uint64), np.full(10, 1e-7), 1, 10**8, 10**7)
    peaks = []
    tracemalloc.start()
    try:
        sent = pa.Table.from_batches([next(katz._send(0, batch, 1))])
        peaks.append(tracemalloc.get_traced_memory()[1])
        before = tracemalloc.get_traced_memory()[0]
        tracemalloc.reset_peak()
        katz._answer(sent, known)
        peaks.append(tracemalloc.get_traced_memory()[1] - before)
    finally:
        tracemalloc.stop()
    assert peaks[0] < 130 * 1500 * 501 and peaks[1] < 145 * 1500 * 501
