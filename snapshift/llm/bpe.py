"""Ids of a public byte-level BPE vocabulary for whole texts, a batch at a time.

The vocabulary's split pattern never joins text across the start of a white-space run,
so a text is the concatenation of chunks (white space, then a word) that can be encoded
apart. Each different chunk of a slice is encoded once; ids are then put together with
numpy. Texts for which that doesn't hold (white space outside ASCII, special tokens
written out) are encoded whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from snapshift.llm import words

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
OTHER_SPACE = "[\u001c-\u001f\u0085   -     　]"
SLICE_BYTES = (1 << 18) - 1  # keeps tables of powers at 2 ** 18 numbers
MOST_SEEN = 1 << 18  # chunks whose ids a process keeps


def _byte_letters() -> dict[str, int]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def load(vocabulary: str) -> BytePairs:
    """The encoder for a vocabulary file's content, kept for later tasks of the process."""
    return BytePairs(vocabulary)


class BytePairs:
    def __init__(self, vocabulary: str):
        self.whole = Tokenizer.from_str(vocabulary)
        letters = _byte_letters()
        spec = json.loads(vocabulary)
        self.special = [t["content"] for t in spec["added_tokens"]]
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in self.special}
        self.chunks = tiktoken.Encoding("chunks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self.sizes[i] = len(token)
        # Hashes of chunks met before, in order, with the place and number of their ids in the last array.
        self.seen = (np.zeros(1, np.uint64), np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(0, np.uint32))

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(number of the first text, ids, where each text's ids begin and the end), slice by slice."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        texts = texts.fill_null("")
        odd = pc.match_substring_regex(texts, OTHER_SPACE)
        for token in self.special:
            odd = pc.or_(odd, pc.match_substring(texts, token))
        odd = np.asarray(odd)
        for part in words.slices(texts, size=SLICE_BYTES):
            ids, counts = self._slice(part)
            at = np.flatnonzero(odd[part.first : part.first + part.texts])
            if len(at):
                pieces = np.split(ids, np.cumsum(counts)[:-1])
                for d in at:
                    text = texts[part.first + int(d)].as_py()
                    pieces[d] = np.array(self.whole.encode(text, add_special_tokens=False).ids, np.uint32)
                ids, counts = np.concatenate(pieces), np.array([len(p) for p in pieces])
            yield part.first, ids, np.concatenate([[0], np.cumsum(counts)])

    def _slice(self, part: words.Slice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a slice's texts and how many each has."""
        text_starts, text_ends = part.offsets[:-1], part.offsets[1:]
        starts = np.concatenate([[0], part.ends[:-1]]) if len(part.ends) else part.ends
        first = np.ones(len(starts), bool)
        first[1:] = part.docs[1:] != part.docs[:-1]
        starts = np.where(first, text_starts[part.docs], starts)
        last_end = text_starts.copy()
        last_end[part.docs] = part.ends  # the last of a text's words stays
        blank = np.flatnonzero(last_end < text_ends)  # texts that end in white space
        at = np.searchsorted(part.docs, blank, "right")
        starts = np.insert(starts, at, last_end[blank])
        ends = np.insert(part.ends, at, text_ends[blank])
        docs = np.insert(part.docs, at, blank)
        tails = np.insert(np.zeros(len(part.ends), bool), at, True)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(part.texts, np.int64)
        hashes, example, which = np.unique(words.span_hashes(part.data, starts, ends), return_index=True,
                                           return_inverse=True)
        flat, begins, sizes = self._ids(part, hashes, starts[example], ends[example], tails[example])
        ids, bounds = _in_order(flat, begins[which], sizes[which])
        return ids, np.diff(bounds[np.searchsorted(docs, np.arange(part.texts + 1))])

    def _ids(self, part: words.Slice, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray,
             tails: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids one after the other, and where each chunk's begin and how many they are."""
        known, begins, sizes, flat = self.seen
        at = np.searchsorted(known, hashes)
        new = known[np.minimum(at, len(known) - 1)] != hashes
        more, counts = self._encode_chunks(part, starts[new], ends[new], tails[new])
        own = len(flat) + np.cumsum(counts) - counts
        out_begins, out_sizes = np.empty(len(hashes), np.int64), np.empty(len(hashes), np.int64)
        out_begins[new], out_sizes[new] = own, counts
        out_begins[~new], out_sizes[~new] = begins[at[~new]], sizes[at[~new]]
        both = np.concatenate([flat, more])
        if len(known) < MOST_SEEN:
            self.seen = (np.insert(known, at[new], hashes[new]), np.insert(begins, at[new], own),
                         np.insert(sizes, at[new], counts), both)
        return both, out_begins, out_sizes

    def _encode_chunks(self, part: words.Slice, starts: np.ndarray, ends: np.ndarray,
                       tails: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the chunks one after the other, and how many each has. Chunks that begin with
        white space and end with a word can stand in a row; the others are encoded alone."""
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        alone = tails | ~words.is_space(part.data[starts])
        raw = part.data.tobytes()
        row = b"".join([raw[a:b] for a, b in zip(starts[~alone].tolist(), ends[~alone].tolist(), strict=True)])
        ids = np.asarray(self.chunks.encode_ordinary(row.decode()), np.uint32)
        reach = np.cumsum(self.sizes[ids])
        counts = np.zeros(len(starts), np.int64)
        counts[~alone] = np.diff(np.searchsorted(reach, np.cumsum(ends[~alone] - starts[~alone]), "right"), prepend=0)
        own = [self.chunks.encode_ordinary(raw[a:b].decode())
               for a, b in zip(starts[alone].tolist(), ends[alone].tolist(), strict=True)]
        counts[alone] = [len(x) for x in own]
        flat = np.concatenate([ids, np.array([i for x in own for i in x], np.uint32)])
        order = np.concatenate([np.flatnonzero(~alone), np.flatnonzero(alone)])  # of the chunks in flat
        begins = np.zeros(len(starts), np.int64)
        begins[order] = np.cumsum(counts[order]) - counts[order]
        return _in_order(flat, begins, counts)[0], counts


def _in_order(flat: np.ndarray, begins: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ragged rows laid out one after the other, and their bounds."""
    bounds = np.concatenate([[0], np.cumsum(counts)])
    places = np.arange(bounds[-1]) + np.repeat(begins - bounds[:-1], counts)
    return flat[places], bounds
