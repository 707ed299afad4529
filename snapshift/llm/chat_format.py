"""Conversations as token sequences with a loss mask.

Sequences are put together from ids, not from text: role and text of a turn are encoded
apart and ids that no text can produce are set between them. The loss mask is a prefix
sum over those marks. A sequence can also be written out as text, where the marks have
written forms; content that contains one of these is escaped before it is encoded, and
the escape can be undone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Written forms of the marks; their ids follow the vocabulary's.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Strings that steer chat models of several public templates, the marks included.
CONTROLS = (TURN, TEXT, END, "<|endoftext|>", "<|startoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>",
            "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
LEARNED = "assistant"

_control = re.compile("|".join(rf"({re.escape(c[0])})(\\*)({re.escape(c[1:])})" for c in CONTROLS))


def escape(text: str) -> str:
    r"""Every control string gets one more backslash after its first character: <\|end|>."""
    return _control.sub(lambda m: "\\".join(_halves(m)), text)


def unescape(text: str) -> str:
    return _control.sub(lambda m: _halves(m)[0] + _halves(m)[1].removeprefix("\\"), text)


def _halves(match: re.Match[str]) -> tuple[str, str]:
    first, slashes, rest = (g for g in match.groups() if g is not None)
    return first, slashes + rest


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True  # written out in a text, they are ordinary text
    return tokenizer


def format_turns(turns: DataFrame, vocabulary: str) -> DataFrame:
    """The part of its conversation's sequence that each turn makes, as ids and loss mask.

    `turns` needs conv_id, turn, role and text; other columns are ignored. Null roles and texts are
    empty. A conversation's sequence is its parts by turn; equal turns follow each other by role,
    then text, and repeated rows stay. The mask covers what the assistant says, without marks.
    `vocabulary` is the content of a byte-level BPE vocabulary file.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary)
        turn, text, end = range(tokenizer.get_vocab_size(), tokenizer.get_vocab_size() + 3)
        for batch in batches:
            roles, texts = (tokenizer.encode_batch_fast([escape(x) for x in batch.column(c).to_pylist()],
                                                        add_special_tokens=False) for c in ("role", "text"))
            ids = [np.array([turn, *r.ids, text, *t.ids, end], np.int32) for r, t in zip(roles, texts, strict=True)]
            learned = np.repeat(np.array([r == LEARNED for r in batch.column("role").to_pylist()], bool), [len(i) for i in ids])
            flat = np.concatenate(ids)
            opened, closed = learned & (flat == text), learned & (flat == end)
            mask = (np.cumsum(opened) - np.cumsum(closed) - opened).astype(np.int8)
            bounds = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("conv_id", "turn", "role", "text")),
                 pa.ListArray.from_arrays(bounds, pa.array(flat)), pa.ListArray.from_arrays(bounds, pa.array(mask))],
                ["conv_id", "turn", "role", "text", "ids", "loss_mask"])

    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role").alias("role"), text("text").alias("text"))
    return rows.mapInArrow(parts, "conv_id bigint, turn bigint, role string, text string, ids array<int>, loss_mask array<tinyint>")


def read_back(parts: DataFrame, vocabulary: str) -> DataFrame:
    """What each formatted conversation says, decoded from its ids.

    Parts are read in order as a stream, so that no conversation has to fit in memory. Returns
    conv_id, n_turns, turns_sha256 (of role, newline, text, newline per turn), loss_chars and
    loss_sha256 (of the text under the loss mask) and formatted_chars (of the written-out sequence).
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if reader is None or row["conv_id"] != reader.conv_id:
                    done += [reader.result()] if reader else []
                    reader = _Reader(row["conv_id"], _tokenizer(vocabulary))
                reader.add(np.array(row["ids"]), np.array(row["loss_mask"], bool))
            yield pa.RecordBatch.from_pylist(done, SUMMARY)
        if reader:
            yield pa.RecordBatch.from_pylist([reader.result()], SUMMARY)

    return (parts.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "ids", "loss_mask")
            .mapInArrow(digests, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                 "loss_sha256 string, formatted_chars bigint"))


SUMMARY = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


class _Reader:
    """Decodes one conversation, turn by turn."""

    def __init__(self, conv_id: int | None, tokenizer: Tokenizer):
        self.conv_id, self.tokenizer, self.marks = conv_id, tokenizer, tokenizer.get_vocab_size()
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, ids: np.ndarray, mask: np.ndarray) -> None:
        text_at = int(np.flatnonzero(ids == self.marks + 1)[0])
        role, text, learned = map(self._decode, (ids[1:text_at], ids[text_at + 1 : -1], ids[mask]))
        self.turns.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
        self.learned.update(unescape(learned).encode())
        self.n_turns += 1
        self.loss_chars += len(unescape(learned))
        self.formatted_chars += len(role) + len(text) + len(TURN + TEXT + END)

    def _decode(self, ids: np.ndarray) -> str:
        return self.tokenizer.decode(ids.tolist(), skip_special_tokens=False)

    def result(self) -> dict[str, object]:
        return {"conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(),
                "loss_chars": self.loss_chars, "loss_sha256": self.learned.hexdigest(),
                "formatted_chars": self.formatted_chars}
