"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshift.llm.scratch import stage


def components(links: DataFrame) -> DataFrame:
    """(id, comp) for every end of a link (a, b) but the smallest id of a component, which is comp.

    Each round links the neighbours of an id to the smallest one, first the larger neighbours and
    then the others, until every id is linked to its component's smallest alone. Rounds grow with
    the logarithm of the longest path; an id with very many neighbours is only ever aggregated.
    """
    edges = stage(links.where("a != b").select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("comp")).distinct(), "components")
    while not _done(edges):
        both = edges.union(edges.select("comp", "id"))
        smallest = both.groupBy("id").agg(F.min("comp").alias("low")).withColumn("low", F.least("low", "id"))
        large = both.join(smallest, "id").where("comp > id").select(F.col("comp").alias("id"), F.col("low").alias("comp"))
        large = large.where("id != comp").distinct()
        own = large.groupBy("id").agg(F.min("comp").alias("low"))
        small = (large.join(own, "id").select(F.col("comp").alias("id"), F.col("low").alias("comp")).where("id != comp")
                 .union(own.select("id", F.col("low").alias("comp"))).distinct())
        edges = stage(small, "components")
    return edges


def _done(edges: DataFrame) -> bool:
    """Whether every id has one link, to an id that has none."""
    several = edges.groupBy("id").count().where("count > 1").select("id")
    between = edges.select("comp").join(edges.select("id"), F.col("comp") == F.col("id"), "left_semi")
    return several.union(between).isEmpty()
