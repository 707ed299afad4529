"""Passages that repeat inside other lines, against a plain search for repeated runs of words."""

import random
import re

from snapshift.llm import line_dedup

SIZE, NEAR = line_dedup.LEAST_WORDS, line_dedup.NEAR


def _repeated(texts, size):
    """Places of the words that are in a run of `size` words which an earlier place has."""
    seen, out = set(), {}
    for doc_id, text in texts:
        found = [(m[0].lower(), m.start(), m.end()) for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
        own = out[doc_id] = set()
        for i in range(len(found) - size + 1):
            run = tuple(w for w, _, _ in found[i : i + size])
            if run in seen:
                own.update(range(i, i + size))
            seen.add(run)
        out[doc_id] = {found[i][1:] for i in own}, found
    return out


def test_passages_inside_other_lines_are_found(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefghé", k=5))
    new = lambda n: [word() for _ in range(n)]
    passages = [new(n) for n in (12, SIZE + NEAR - 1, 55, 80)]
    texts = []
    for i in range(40):
        parts = [*new(draw.randint(0, 30)), *passages[i % 4], *new(draw.randint(0, 30))]
        texts.append((i, "".join(w + draw.choice("     \n") for w in parts)))
    texts.append((40, " ".join(new(300))))
    table = spark.createDataFrame([*texts, texts[7], (50, None), (51, "")], "doc_id long, text string").repartition(3)
    spans = {}
    for row in line_dedup.repeated_passages(table).collect():
        assert row["first_doc_id"] < row["doc_id"]
        spans.setdefault(row["doc_id"], []).append((row["start"], row["start"] + row["length"]))
    for doc_id, (repeated, found) in _repeated(texts, SIZE).items():
        removed = {(a, b) for _, a, b in found if any(s <= a and b <= e for s, e in spans.get(doc_id, []))}
        assert removed <= repeated
        if doc_id >= 4 and doc_id % 4 and doc_id < 40:
            assert len(removed) >= len(passages[doc_id % 4]) - 2 * (NEAR - 1)
            own = sorted(spans[doc_id])
            assert all(end <= start for (_, end), (start, _) in zip(own, own[1:], strict=False))
        else:
            assert not removed
    assert not line_dedup.repeated_passages(table.limit(0)).collect()


def test_whole_lines_keep_their_rows(spark):
    line = lambda k, n: " ".join(f"w{k}x{i}" for i in range(n))
    a, b, c = line(1, 30), line(2, 25), line(3, 40)
    table = spark.createDataFrame([(1, f"{a}\n{b}\n{c}"), (2, f"new {a}\n{b}\n{c} new")], "doc_id long, text string")
    lines = {tuple(r) for r in line_dedup.repeated_lines(table).collect()}
    found = {tuple(r) for r in line_dedup.repeated_passages(table).collect()}
    assert lines == {(2, len(a) + 5, len(b), 1, len(a) + 1)} and lines < found and len(found) == 3
