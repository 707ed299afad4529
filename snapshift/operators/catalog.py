"""Last-known catalogs and repair of legacy change-log rows.

A catalog keeps one row per entity ever seen; newer sources replace whole
rows and nothing is ever removed. The upsert is one ``groupBy(key)`` over the
union of the sources, picking the row of the highest-ranked source with
``max_by``, so it costs a single shuffle however many sources take part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLAYLIST_COLUMNS = ["pid", "name", "subscribed", "track_count", "cover_url"]
SONG_COLUMNS = ["sid", "name", "available"]


def upsert(sources: list[DataFrame], key: str, columns: list[str]) -> DataFrame:
    """Whole-row upsert: for each key the row of the last source in ``sources`` wins.

    Each source is ranked by its position; a source may also carry its own
    ``rank`` column (for example its snapshot date) to order rows inside it.
    A NULL on the winning row overwrites an older value.
    """
    ranked = None
    for i, src in enumerate(sources):
        inner = F.col("rank") if "rank" in src.columns else F.lit(0)
        part = src.select(*columns, F.struct(F.lit(i).alias("src"), inner.cast("bigint").alias("at")).alias("rank"))
        ranked = part if ranked is None else ranked.unionByName(part)
    values = [c for c in columns if c != key]
    best = ranked.groupBy(key).agg(F.max_by(F.struct(*values), "rank").alias("row"))
    return best.select(key, *[F.col("row")[c].alias(c) for c in values])


def song_catalog(catalog: DataFrame, prev: DataFrame | None, cur: DataFrame) -> DataFrame:
    """Upsert the song catalog with the previous, then the current snapshot."""
    sources = [catalog] + ([prev] if prev is not None else []) + [cur]
    return upsert(sources, "sid", SONG_COLUMNS)


def playlist_catalog(catalog: DataFrame, prev: DataFrame | None, cur: DataFrame) -> DataFrame:
    """Upsert the playlist catalog; a NULL cover on the newer row replaces the old cover."""
    sources = [catalog] + ([prev] if prev is not None else []) + [cur]
    return upsert(sources, "pid", PLAYLIST_COLUMNS)


def rebuild_catalog(catalog: DataFrame, snaps: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Bring a catalog up to date over every stored day: the latest day's row wins."""
    dated = snaps.withColumn("rank", F.unix_date("snapshot_date"))
    return upsert([catalog, dated], key, columns)


def catalog_diff(catalog: DataFrame, snaps: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The rows that each stored day's upsert added to a catalog or changed in it.

    Returns change_date, the key as ``id``, change_type (ADD or CHG) and the old and new
    value of every other column. Values are compared exactly, NULL equal only to NULL.
    Rows that were written again unchanged are left out.
    """
    values = [c for c in columns if c != key]
    row = F.struct(*values).alias("row")
    rows = catalog.select(F.lit(None).cast("date").alias("change_date"), F.col(key).alias("id"), row).unionByName(
        snaps.select(F.col("snapshot_date").alias("change_date"), F.col(key).alias("id"), row))
    before = F.lag("row").over(Window.partitionBy("id").orderBy(F.col("change_date").asc_nulls_first()))
    changed = rows.withColumn("old", before).where("change_date IS NOT NULL AND NOT row <=> old")
    sides = [F.col(side)[c].alias(f"{name}_{c}") for c in values for side, name in (("old", "old"), ("row", "new"))]
    return changed.select("change_date", "id", F.when(F.col("old").isNull(), "ADD").otherwise("CHG").alias("change_type"), *sides)


def repair_playlist_log(log: DataFrame) -> DataFrame:
    """Fill the missing name of legacy rows: DEL copies old to new, ADD new to old."""
    ct = F.col("change_type")
    return log.withColumns({
        "old_name": F.when(ct == "ADD", F.col("new_name")).otherwise(F.col("old_name")),
        "new_name": F.when(ct == "DEL", F.col("old_name")).otherwise(F.col("new_name")),
    })


def repair_song_log(log: DataFrame, symmetric: bool = False) -> DataFrame:
    """Fill the missing name of legacy song rows.

    ADD copies the new name to the old. DEL also copies new to old by default,
    which blanks the only name when the new one is NULL; ``symmetric=True``
    copies old to new instead, mirroring the playlist repair.
    """
    ct = F.col("change_type")
    if symmetric:
        return log.withColumns({
            "old_name": F.when(ct == "ADD", F.col("new_name")).otherwise(F.col("old_name")),
            "new_name": F.when(ct == "DEL", F.col("old_name")).otherwise(F.col("new_name")),
        })
    return log.withColumn(
        "old_name", F.when(ct.isin("ADD", "DEL"), F.col("new_name")).otherwise(F.col("old_name")))


def merge_logs(older: DataFrame, newer: DataFrame, keys: list[str]) -> DataFrame:
    """Union of two logs where a ``newer`` row replaces an ``older`` row with the same keys."""
    values = [c for c in older.columns if c not in keys]
    tagged = (older.select(*keys, F.struct(*values).alias("row"), F.lit(0).alias("src"))
              .unionByName(newer.select(*keys, F.struct(*values).alias("row"), F.lit(1).alias("src"))))
    best = tagged.groupBy(*keys).agg(F.max_by("row", "src").alias("row"))
    return best.select(*[F.col(c) if c in keys else F.col("row")[c].alias(c) for c in older.columns])
