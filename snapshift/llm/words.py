"""Words, lines and shingles of whole texts as numpy arrays.

A word is a maximal run of bytes outside space and the control characters 9 to 13.
Each word gets a 64-bit hash: a polynomial over a random value per byte, read off
prefix sums, so that a slice of texts is hashed in a few vector operations and no
Python string is made. The tables are fixed, so hashes agree between tasks, runs and
machines.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18  # texts are hashed in slices that stay in the CPU's cache
_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.arange(256) >= 128
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_EXACT = np.random.default_rng(20).integers(1, 2**64, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _FOLDED[97:123]
_powers = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 2**64): np.ones(1, np.uint64)}


def is_space(data: np.ndarray) -> np.ndarray:
    return _SPACE[data]


def fold_case(data: np.ndarray) -> np.ndarray:
    """Bytes with A to Z in lower case."""
    return _LOWER[data]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers[base]
    while len(table) < size:
        table = np.concatenate([table, table * (table[-1:] * _U(base))])
    _powers[base] = table
    return table


def order(keys: np.ndarray) -> np.ndarray:
    """Where the unsigned 64-bit `keys` stand in ascending order, equal ones as they come.

    Their high bits are sorted together with their places, which is many times faster than sorting
    places by keys. Only where keys differ in the low bits alone is there anything left to sort.
    """
    low = _U(len(keys).bit_length())
    packed = (keys >> low << low) | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    places = (packed & ((_U(1) << low) - _U(1))).astype(np.int64)
    found = keys[places]
    return places[np.argsort(found, kind="stable")] if (found[1:] < found[:-1]).any() else places


class Slice(NamedTuple):
    """Some neighbouring texts: their bytes, and per word its place, hash and text number."""

    first: int  # number of the first text in the batch
    offsets: np.ndarray  # where each text begins in data, and the end
    data: np.ndarray  # UTF-8 bytes
    starts: np.ndarray
    ends: np.ndarray
    docs: np.ndarray  # number of the word's text within the slice
    hashes: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.offsets) - 1


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and bytes of a string column; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    if not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return offsets - offsets[0], data


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A hash of each byte range, equal for equal bytes wherever they stand."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold_case else _EXACT)[data] * _power_table(_BASE, len(data))[: len(data)], out=sums[1:])
    back = _power_table(pow(_BASE, -1, 2**64), len(data) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts])


def word_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its number of words and the share of their bytes that belong to letters.

    Every byte outside ASCII counts as a letter's.
    """
    offsets, data = text_buffers(texts)
    sizes, shares = np.zeros(len(offsets) - 1, np.int64), np.zeros(len(offsets) - 1)
    for first, last in ranges(offsets, SLICE_BYTES):
        own, part = offsets[first : last + 1] - offsets[first], data[offsets[first] : offsets[last]]
        solid = ~_SPACE[part]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        edges = own[:-1][own[:-1] < len(part)]
        begins[edges] = solid[edges]
        per_text = lambda marks: np.diff(np.searchsorted(np.flatnonzero(marks), own))
        sizes[first:last] = per_text(begins)
        shares[first:last] = per_text(_LETTER[part]) / np.maximum(per_text(solid), 1)
    return sizes, shares


def ranges(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Neighbouring texts of about `size` bytes together; a longer text stands alone."""
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield first, last
        first = last


def slices(texts: pa.Array, fold_case: bool = False, size: int = SLICE_BYTES, space: np.ndarray = _SPACE) -> Iterator[Slice]:
    """The words of every text, in slices of about `size` bytes; a longer text is one slice.

    `space` tells for each of the 256 byte values whether it lies between words.
    """
    offsets, data = text_buffers(texts)
    for first, last in ranges(offsets, size):
        own = offsets[first : last + 1] - offsets[first]
        part = data[offsets[first] : offsets[last]]
        solid = ~space[part]
        begins, finishes = solid.copy(), solid.copy()
        begins[1:] &= ~solid[:-1]
        finishes[:-1] &= ~solid[1:]
        edges = own[1:-1]  # words end where texts do
        begins[edges[edges < len(part)]] = solid[edges[edges < len(part)]]
        finishes[edges[edges > 0] - 1] = solid[edges[edges > 0] - 1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        docs = np.repeat(np.arange(last - first), np.diff(np.searchsorted(starts, own)))
        yield Slice(first, own, part, starts, ends, docs, span_hashes(part, starts, ends, fold_case))


def shingles(words: Slice, size: int, short: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every run of `size` words, in order of place.

    With `short`, a text of fewer words has one: all of its words.
    """
    hashes, docs = words.hashes, words.docs
    runs = max(0, len(hashes) - size + 1)
    out = np.zeros(runs, np.uint64)
    for k in range(size):
        out = mix(out + hashes[k : k + runs])
    whole = docs[:runs] == docs[size - 1 : size - 1 + runs]
    out, at = out[whole], docs[:runs][whole]
    if not short:
        return at, out
    counts = np.bincount(docs, minlength=words.texts)
    few = np.flatnonzero((counts > 0) & (counts < size))
    ends = np.cumsum(counts)
    rest = np.array([_chain(hashes[ends[d] - counts[d] : ends[d]]) for d in few], np.uint64)
    return np.concatenate([at, few]), np.concatenate([out, rest])


def _chain(hashes: np.ndarray) -> int:
    out = np.array([len(hashes)], np.uint64)
    for h in hashes:
        out = mix(out + h)
    return int(out[0])


def distinct(docs: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different (text number, hash) pairs, sorted by text, then hash."""
    order = np.lexsort((hashes, docs))
    docs, hashes = docs[order], hashes[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (hashes[1:] != hashes[:-1])
    return docs[new], hashes[new]


def lines(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, start, end) of every line, the parts of a text between newlines."""
    breaks = np.flatnonzero(part.data == 10)
    texts = np.searchsorted(part.offsets, breaks, "right") - 1
    order = np.argsort(np.concatenate([np.arange(part.texts), texts]), kind="stable")
    docs = np.concatenate([np.arange(part.texts), texts])[order]
    starts = np.concatenate([part.offsets[:-1], breaks + 1])[order]
    ends = np.empty(len(starts), np.int64)
    last = np.append(docs[1:] != docs[:-1], True) if len(docs) else np.zeros(0, bool)
    ends[last] = part.offsets[1:]
    ends[~last] = starts[1:][~last[:-1]] - 1
    return docs, starts, ends


def characters(data: np.ndarray) -> np.ndarray:
    """How many code points begin before each byte, and in all."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
