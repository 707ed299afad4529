"""The vectorised splitting and encoding of texts, against plain Python."""

import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from snapshift.llm import bpe, jaccard_join, jobs, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "  \n", "a", " a", "Ab  c\n", "x\ty\r\nz", "\n\nThe  end \n", "don't  stop\t\tnow", "é ü  b", "日本 語　全角",
         "hi <|endoftext|> there", "\U0001f600\U0001f600 ok", "1234 56  789", "a\x1c  b", "long" * 5000, "w " * 3000]


@pytest.mark.parametrize("size", [1, 50, 1 << 20])
def test_words_are_those_of_the_pattern(size):
    found = {}
    for part in words.slices(pa.array(TEXTS), size=size):
        for doc, a, b, h in zip(part.docs, part.starts, part.ends, part.hashes, strict=True):
            found.setdefault(part.first + doc, []).append((bytes(part.data[a:b]).decode(), h))
    for i, text in enumerate(TEXTS):
        assert [w for w, _ in found.get(i, [])] == WORD.findall(text or "")
    by_word = {}
    for word, h in (x for own in found.values() for x in own):
        assert by_word.setdefault(word, h) == h
    assert len(set(by_word.values())) == len(by_word)


def test_lines_and_counts():
    part = next(words.slices(pa.array(["a\n\nb", "", "\n"])))
    docs, starts, ends = words.lines(part)
    assert docs.tolist() == [0, 0, 0, 1, 2, 2]
    assert [bytes(part.data[a:b]) for a, b in zip(starts, ends, strict=True)] == [b"a", b"", b"b", b"", b"", b""]
    sizes, letters = words.word_counts(pa.array(["a 1", None, "ab"]))
    assert sizes.tolist() == [2, 0, 1] and np.allclose(letters, [0.5, 0, 1])


def test_encoding_equals_the_tokenizers():
    encoder = bpe.BytePairs(jobs.vocabulary("byte_bpe_50k.json").decode())
    texts = [*TEXTS, *TEXTS]  # the second half meets known chunks
    expected = [e.ids for e in encoder.whole.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    found = [ids[a:b].tolist() for _, ids, at in encoder.encode(pa.array(texts)) for a, b in zip(at[:-1], at[1:], strict=True)]
    assert found == expected


def test_sketches_differ_no_more_than_the_sets():
    rng = np.random.default_rng(5)
    sets = [np.unique(rng.integers(0, 600, n)).astype(np.uint64) for n in (1, 5, 80, 400, 400, 400)]
    docs = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    found = [np.array(x, np.int64).view(np.uint64) for x in jaccard_join.sketches(docs, np.concatenate(sets), len(sets)).to_pylist()]
    for a, x in zip(sets, found, strict=True):
        for b, y in zip(sets, found, strict=True):
            apart = sum(int(w).bit_count() for w in x ^ y)
            assert apart <= len(np.setxor1d(a, b))
            assert apart % 2 == len(np.setxor1d(a, b)) % 2


def test_encoding_takes_little_memory_at_a_time():
    texts = pa.array([" ".join(f"w{(i * 500 + k) % 99991}" for k in range(500)) for i in range(1500)])
    encoder = bpe.load(jobs.vocabulary("byte_bpe_50k.json").decode())
    tracemalloc.start()
    try:
        for _ in encoder.encode(texts):
            pass
        assert tracemalloc.get_traced_memory()[1] < 10 * texts.nbytes
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("most", [3, 2**20, 2**64 - 1])
def test_keys_are_ordered_as_by_a_stable_sort(most):
    draw = np.random.default_rng(most % 1000)
    for size in (0, 1, 2, 5000):
        keys = draw.integers(0, most, size, dtype=np.uint64, endpoint=True)
        close = keys[draw.integers(0, size, size)] ^ draw.integers(0, 4, size, dtype=np.uint64) if size else keys
        for own in (keys, close, keys << np.uint64(32)):
            assert words.order(own).tolist() == np.argsort(own, kind="stable").tolist()
