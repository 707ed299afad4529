"""Removing passages that repeat across or within documents, line by line.

Lines are compared by their words, letters A to Z in either case and white space aside.
Digests of all lines are grouped globally; the occurrence in the document with the
smallest id, and there the first, stays. The others go where enough of them follow each
other. They are reported by their place in the original text and can be cut out.

Passages also repeat inside other lines, or broken into other lines. So runs of a fixed number
of words are compared, too. Which runs depends only on the words around them, so that two
copies of a passage choose the same ones wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshift.llm import words
from snapshift.llm.scratch import stage

LEAST_WORDS = 20  # of a passage that is removed
NEAR = 8  # in as many places next to each other, one run of words at least is compared
LINES = "doc_id bigint, line bigint, start bigint, length bigint, words bigint, digest_a bigint, digest_b bigint"


def line_digests(docs: DataFrame) -> DataFrame:
    """Place (in code points) and 128-bit digest of each line that has words."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch.column("text"), fold_case=True):
                yield _digests(batch.column("doc_id"), part)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(digests, LINES)


def _digests(doc_ids: pa.Array, part: words.Slice) -> pa.RecordBatch:
    docs, starts, ends = words.lines(part)
    first, last = np.searchsorted(part.starts, starts), np.searchsorted(part.starts, ends)
    filled = last > first
    docs, starts, ends, first, last = (x[filled] for x in (docs, starts, ends, first, last))
    # A line's words as bytes: digests then are equal where the same words follow each other.
    sequence = part.hashes.view(np.uint8)
    a, b = (words.span_hashes(x.view(np.uint8), 8 * first, 8 * last).view(np.int64)
            for x in (sequence, words.mix(part.hashes + np.uint64(1))))
    at = words.characters(part.data)
    return pa.RecordBatch.from_arrays(
        [doc_ids.take(pa.array(part.first + docs)), pa.array(np.arange(len(docs)) - np.searchsorted(docs, docs)),
         pa.array(at[starts] - at[part.offsets[docs]]), pa.array(at[ends] - at[starts]), pa.array(last - first), pa.array(a), pa.array(b)],
        ["doc_id", "line", "start", "length", "words", "digest_a", "digest_b"])


def word_runs(docs: DataFrame, size: int = LEAST_WORDS) -> DataFrame:
    """Place (in code points) and digest of chosen runs of `size` words, across lines.

    Of every `NEAR` runs that begin next to each other in a text, the one whose first words have the
    smallest hash is among them.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch.column("text"), fold_case=True):
                if len(part.hashes) >= size + NEAR - 1:
                    yield _runs(batch.column("doc_id"), part, size)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        runs, "doc_id bigint, start bigint, length bigint, digest bigint")


def _runs(doc_ids: pa.Array, part: words.Slice, size: int) -> pa.RecordBatch:
    hashes, docs = part.hashes, part.docs
    rank = words.mix(hashes[:-2] + words.mix(hashes[1:-1] + words.mix(hashes[2:])))
    places = np.arange(len(hashes) - size - NEAR + 2)
    least = places + np.lib.stride_tricks.sliding_window_view(rank, NEAR)[: len(places)].argmin(1)
    chosen = np.unique(least[docs[places] == docs[places + size + NEAR - 2]])
    digest = words.span_hashes(hashes.view(np.uint8), 8 * chosen, 8 * (chosen + size))
    at = words.characters(part.data)
    start = at[part.starts[chosen]]
    return pa.RecordBatch.from_arrays(
        [doc_ids.take(pa.array(part.first + docs[chosen])), pa.array(start - at[part.offsets[docs[chosen]]]),
         pa.array(at[part.ends[chosen + size - 1]] - start), pa.array(digest.view(np.int64))], ["doc_id", "start", "length", "digest"])


def _later_copies(found: DataFrame, *digest: str) -> DataFrame:
    """The rows of `found` with an equal digest in an earlier place, and the first such place."""
    place = F.struct("doc_id", "start")
    # Written out, so that the join deals its rows anew and the most frequent ones can be split.
    firsts = stage(found.groupBy(*digest).agg(F.min(place).alias("first"), F.max(place).alias("last"))
                   .where("first != last").select(*digest, "first"), "firsts")
    return found.join(firsts, [*digest]).where(place != F.col("first")).drop(*digest).distinct()


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every passage to remove: what earlier places have, whether or not it fills lines.

    These are the lines of `repeated_lines`, and what lies around them in runs of `least_words` words that
    also stand in a document with a smaller id, or earlier in their own, however either is broken into
    lines. A passage of `least_words` + `NEAR` - 1 words or more is always found; fewer than `NEAR` words at
    either end of it can stay.

    Takes and returns the same columns as `repeated_lines`. For what isn't a whole line, the first place is
    that of the beginning of its passage. Rows of a document don't overlap.
    """
    lines = stage(repeated_lines(docs, least_words), "lines")
    runs = _later_copies(word_runs(docs, least_words), "digest").select(
        "doc_id", "start", "length", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"))
    in_order = Window.partitionBy("doc_id").orderBy("start", F.desc("length"))
    end = F.col("start") + F.col("length")
    reach = F.max(end).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.min_by(F.struct("first_doc_id", "first_start"), F.struct("start", -F.col("length")))
    whole = F.sort_array(F.collect_list(F.when(F.col("whole"), F.struct("start", end.alias("end")))))
    passages = (lines.withColumn("whole", F.lit(True)).unionByName(runs.withColumn("whole", F.lit(False)))
                .withColumn("begins", F.coalesce(F.col("start") >= reach, F.lit(True)).cast("long"))
                .withColumn("passage", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("doc_id", "passage").agg(F.min("start").alias("start"), F.max(end).alias("end"), first.alias("first"), whole.alias("whole")))
    # Between whole lines, without the newlines next to them.
    around = F.expr("zip_with(concat(array(start), transform(whole, l -> l.end + 1)), concat(transform(whole, l -> l.start - 1), array(end)), "
                    "(b, e) -> struct(b AS start, e - b AS length))")
    parts = passages.select("doc_id", F.explode(F.filter(around, lambda part: part["length"] > 0)).alias("part"), "first")
    return lines.unionByName(parts.select("doc_id", "part.*", "first.*"))


def repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every line to remove: one of a passage whose lines all stand in earlier places, too.

    A line repeats if an equal one stands in a document with a smaller id, or earlier in its own.
    Lines that follow each other and all repeat are a passage, lines without words aside, and
    are removed if they have `least_words` words together. So a short line that many documents
    share stays where the text around it is new.

    `docs` needs doc_id and text; other columns are ignored. Null and empty texts have no lines,
    an empty table gives no rows, and rows repeated with their id count as one document. A null id
    comes before all others. Returns doc_id, start and length in the original text (code points), and
    the place of the line that stays: first_doc_id, first_start.
    """
    repeats = _later_copies(line_digests(docs), "digest_a", "digest_b")
    in_order = Window.partitionBy("doc_id").orderBy("line")
    passages = repeats.withColumn("passage", F.col("line") - F.row_number().over(in_order))
    together = F.sum("words").over(Window.partitionBy("doc_id", "passage"))
    return (passages.withColumn("together", together).where(F.col("together") >= least_words)
            .select("doc_id", "start", "length", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start")))


def without_repeats(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """`docs` with `kept`: what stays of each text, in order, as (start in the original, text)."""
    spans = removed.distinct().groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "length"))).alias("cuts"))
    begins = "concat(array(0L), transform(cuts, c -> c.start + c.length))"
    finishes = "concat(transform(cuts, c -> c.start), array(cast(length(text) as bigint)))"
    kept = (f"filter(zip_with({begins}, {finishes}, (b, e) -> "
            "struct(b AS start, substring(text, int(b) + 1, int(e - b)) AS text)), k -> k.text != '')")
    return (docs.join(spans, "doc_id", "left").withColumn("cuts", F.expr("coalesce(cuts, array())"))
            .withColumn("kept", F.expr(kept)).drop("cuts"))
