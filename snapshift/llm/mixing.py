"""Mixing sources to target weights by weighted sampling without replacement.

Sources share the corpus's size by weight; none is repeated more often than a limit, and
what it can't take goes to the others by weight. A source is taken whole as often as its
target allows. The rest is a sample in which good documents come first more often
(Efraimidis and Spirakis): each document draws an exponential key divided by its quality
weight, and keys are taken in ascending order until their sizes add up to the budget.

Prefix sums run over a histogram of the keys, so no task sorts a whole source; only the
documents of the one key range in which a source's budget ends are put in order.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapshift.llm.scratch import stage
from snapshift.llm.words import word_counts

WEIGHTS = (5, 2, 1)
MOST_EPOCHS = 3
BINS = 4096


def measure(text: Column) -> Column:
    """A text's size in words and the share of its word characters that are letters."""

    @F.arrow_udf("size bigint, letters double")
    def counts(texts: pa.Array) -> pa.Array:
        sizes, letters = word_counts(texts)
        return pa.StructArray.from_arrays([pa.array(sizes), pa.array(letters)], ["size", "letters"])

    return counts(text.cast("string"))


def draws(doc_id: Column, weight: Column, seed: int = 17) -> Column:
    """Exponential keys with the documents' weights as rates; the same in every run."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 11) + 0.5) / 2.0**53
    return -F.log(uniform) / weight


def sized(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words and sampling key of each document.

    Quality is the share of letters in the text, and 0.1 at least, so that any document can come.
    """
    rows = docs.select("doc_id", "source", measure(F.col("text")).alias("m"))
    return rows.select("doc_id", "source", "m.size", draws(F.col("doc_id"), F.greatest("m.letters", F.lit(0.1))).alias("draw"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """Each source's size and target, from rows (source, source_size); one row per source.

    Weights repeat over the sources by code point, null last. Targets add up to all sizes; a
    target stops at `most` times its source's size, and the excess is shared out by weight again.
    """
    everything = Window.partitionBy()
    place = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights) + 1
    rows = sizes.select("source", "source_size", F.element_at(F.array(*map(F.lit, weights)), place).alias("weight"))
    # By the share of weight at which a source is full: those before it are full sooner.
    sooner = Window.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(
        Window.unboundedPreceding, -1)
    total, limit = F.sum("source_size").over(everything), most * F.col("source_size")
    rate = ((total - F.coalesce(F.sum(limit).over(sooner), F.lit(0)))
            / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(sooner), F.lit(0))))
    rows = rows.select("*", rate.alias("rate")).withColumn("full", F.col("rate") * F.col("weight") >= limit)
    shared = F.min(F.when(~F.col("full"), F.struct(F.col("source_size") / F.col("weight"), "rate"))).over(everything)["rate"]
    return rows.select("source", "source_size",
                       F.when(F.col("full"), limit).otherwise(shared * F.col("weight")).cast("double").alias("target"))


def plan(sized_docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_EPOCHS) -> DataFrame:
    """How often each source is taken whole, and the last key taken once more.

    `sized_docs` has source, size and draw, and is read several times. One row per source:
    source, source_size, target, epochs, last_draw (null: no document is taken once more).
    """
    bin_of = F.floor(F.col("draw") / (1 + F.col("draw")) * BINS).cast("int")
    bins = sized_docs.groupBy("source", bin_of.alias("bin")).agg(F.sum("size").alias("size"))
    targets = (source_targets(bins.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
               .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("int"))
               .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")))
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    before = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    summed = bins.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
    ending = (summed.alias("b").join(targets.alias("t"), same("b", "t"))
              .where("before <= budget AND budget < before + b.size")
              .select("b.source", "bin", F.col("budget") - F.col("before").alias("left")).toDF("source", "bin", "left"))
    here = Window.partitionBy("d.source").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("size").over(here), F.lit(0)) + F.col("size") / 2  # the document nearest the budget counts
    inside = (sized_docs.withColumn("bin", bin_of).alias("d").join(ending.alias("e"), same("d", "e") & F.expr("d.bin = e.bin"))
              .select("d.source", "draw", "left", middle.alias("middle")).where("middle <= left")
              .groupBy("source").agg(F.max("draw").alias("last_draw")))
    # Where no document of that range fits, all ranges before it are still taken.
    lower = ending.select("source", (F.col("bin") / BINS / (1 - F.col("bin") / BINS)).alias("low"))
    return (targets.alias("t").join(lower.alias("l"), same("t", "l"), "left").join(inside.alias("i"), same("t", "i"), "left")
            .select("t.source", "source_size", "target", "epochs",
                    F.greatest("last_draw", F.col("low") * (1 - 1e-12)).alias("last_draw")))


def mix(docs: DataFrame, source_plan: DataFrame) -> DataFrame:
    """`docs` (with source and draw) and, from their source's plan, how often the mix takes each."""
    extra = F.coalesce((F.col("d.draw") <= F.col("s.last_draw")).cast("int"), F.lit(0))
    return (docs.alias("d").join(source_plan.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
            .select("d.*", "s.source_size", "s.target", (F.col("s.epochs") + extra).alias("times")))


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """What the mix takes of every document, without the texts.

    `docs` needs doc_id, text and source. A null text has size 0 and a null source is a source.
    Rows repeated with their id share a key and are taken together. Returns doc_id, size,
    source_size, target (of the source) and taken, the words taken with repeats.
    """
    rows = stage(sized(docs), "sized")
    return mix(rows, stage(plan(rows), "source_plan")).select("doc_id", "size", "source_size", "target",
                                        (F.col("size") * F.col("times")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document's row as often as it is taken, columns unchanged."""
    source_plan = stage(plan(stage(sized(docs), "sized")), "source_plan")
    letters = F.greatest(measure(F.col("text"))["letters"], F.lit(0.1))
    row = docs.select("doc_id", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), letters.alias("letters"))
    keyed = row.select("source", "row", draws(F.col("doc_id"), F.col("letters")).alias("draw"))
    taken = mix(keyed, source_plan).where("times > 0").select("row", F.explode(F.expr("sequence(1, times)")).alias("copy"))
    return taken.select("row.*")
