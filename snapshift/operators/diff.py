"""Snapshot diff: turn two snapshots of an entity into ADD / DEL / CHG rows.

Rows of both days are stacked into one frame tagged with the day they are
diffed for (``change_date``) and their ``side`` (previous or current). One
``groupBy(change_date, key)`` then sees both versions of an entity together, so
a diff costs a single shuffle, with map-side combining, instead of a full outer
join. The same code diffs one pair of days or every captured day against the
one before it (a backfill), because the pairing lives only in the stacking.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshift.sources.tables import check_day

PREV, CUR = 0, 1
ADD, DEL, CHG = "ADD", "DEL", "CHG"


def pair_days(snaps: DataFrame, prev_day: dt.date | None, cur_day: dt.date,
              date_col: str = "snapshot_date") -> DataFrame:
    """Stack two days of a snapshot table for diffing ``cur_day`` against ``prev_day``.

    A ``prev_day`` of None is an empty baseline, so every current row is an ADD.
    The date filter is a literal IN list, which reaches the Parquet scan.
    """
    cur_day = check_day(cur_day)
    days = [cur_day] if prev_day is None else [check_day(prev_day), cur_day]
    if prev_day is not None and not prev_day < cur_day:
        raise ValueError(f"baseline {prev_day} must be earlier than {cur_day}")
    rows = snaps.where(F.col(date_col).isin(days))
    side = F.when(F.col(date_col) == F.lit(cur_day), F.lit(CUR)).otherwise(F.lit(PREV))
    rest = [c for c in snaps.columns if c != date_col]
    return rows.select(F.lit(cur_day).alias("change_date"), side.alias("side"), *rest)




def chain_days(snaps: DataFrame, days: list[dt.date], only: list[dt.date] | None = None,
               date_col: str = "snapshot_date") -> DataFrame:
    """Stack every captured day against the captured day before it.

    Each row is emitted as the current side of its own day and as the previous
    side of the next captured day. The next day comes from a table with one
    row per captured day. Its rows are part of the plan, so Spark knows their
    size and chooses the join, normally a broadcast. ``only``
    restricts the output to some change dates and prunes the scan to those
    days and their baselines.
    """
    days = sorted(check_day(d) for d in days)
    following = dict(zip(days, days[1:]))
    if only is not None:
        only = sorted(check_day(d) for d in only)
        wanted = set(only)
        needed = sorted(wanted | {p for p, n in following.items() if n in wanted})
        snaps = snaps.where(F.col(date_col).isin(needed))
    spark = snaps.sparkSession
    rows = ", ".join(f"(DATE'{d}', DATE'{n}')" for d, n in sorted(following.items())) or "(DATE'0001-01-01', NULL)"
    pairs = spark.sql(f"SELECT _day, CAST(_next AS DATE) AS _next FROM VALUES {rows} AS days(_day, _next)")
    with_next = snaps.join(pairs, F.col(date_col) == F.col("_day"), "left").drop("_day")
    roles = F.array(
        F.struct(F.col(date_col).alias("change_date"), F.lit(CUR).alias("side")),
        F.struct(F.col("_next").alias("change_date"), F.lit(PREV).alias("side")),
    )
    rest = [c for c in snaps.columns if c != date_col]
    stacked = with_next.select(F.inline(roles), *rest).where(F.col("change_date").isNotNull())
    if only is not None:
        stacked = stacked.where(F.col("change_date").isin(only))
    return stacked


def current_side(stacked: DataFrame) -> DataFrame:
    """The current snapshot rows of each change date."""
    return stacked.where(F.col("side") == CUR).drop("side")


def previous_side(stacked: DataFrame) -> DataFrame:
    """The baseline snapshot rows of each change date."""
    return stacked.where(F.col("side") == PREV).drop("side")


def versions(stacked: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per (change_date, key) with the ``old`` and ``new`` version as structs.

    A side that lacks the entity gives a NULL struct, so presence never depends
    on whether a value column happens to be NULL. Copies of a row on one day
    collapse into one version.
    """
    def side_version(side: int) -> Column:
        return F.max(F.when(F.col("side") == side, F.struct(*values)))

    return stacked.groupBy("change_date", *keys).agg(
        side_version(PREV).alias("old"), side_version(CUR).alias("new"))


def differs(a: Column, b: Column) -> Column:
    """Exact, NULL-safe inequality: case, padding and Unicode form all count."""
    return ~a.eqNullSafe(b)


def change_type(old: Column, new: Column) -> Column:
    return (F.when(old.isNull(), F.lit(ADD))
            .when(new.isNull(), F.lit(DEL))
            .otherwise(F.lit(CHG)))


def membership_sides(stacked: DataFrame) -> DataFrame:
    """Each distinct (change_date, sid, pid) with a bit per side it is on: 1 previous, 2 current.

    Repeated rows fold away in the map-side partial aggregate. Both the
    membership log and the current membership set are read off this one
    aggregate, so the table is scanned and shuffled once for both (a
    membership needs both ids; the explicit filter keeps both uses identical
    so Spark reuses the one exchange).
    """
    bit = F.when(F.col("side") == CUR, F.lit(2)).otherwise(F.lit(1))
    edges = stacked.where(F.col("sid").isNotNull() & F.col("pid").isNotNull())
    return edges.groupBy("change_date", "sid", "pid").agg(F.bit_or(bit).alias("sides"))


def current_pairs(stacked: DataFrame) -> DataFrame:
    """Distinct current memberships of each change date."""
    return (membership_sides(stacked).where(F.col("sides").bitwiseAND(2) != 0)
            .select("change_date", "sid", "pid"))


def membership_diff(stacked: DataFrame) -> DataFrame:
    """Symmetric difference of the two membership sets of each change date.

    Pairs on both sides give no row; there is no CHG, so a song moved between
    playlists is one DEL and one ADD.
    """
    sides = membership_sides(stacked).where(F.col("sides") != 3)
    return sides.select(
        "change_date",
        F.when(F.col("sides") == 2, F.lit(ADD)).otherwise(F.lit(DEL)).alias("change_type"),
        "sid", "pid")


def song_diff(stacked: DataFrame) -> DataFrame:
    """Song log: ADD, DEL, or one CHG when the name or availability differs.

    Availability compares NULL-safely, so NULL equals only NULL. ADD and DEL
    fill both names from the side that exists and leave the other side's
    availability NULL.
    """
    v = versions(stacked, ["sid"], ["name", "available"])
    old, new = F.col("old"), F.col("new")
    changed = old.isNull() | new.isNull() | differs(old["name"], new["name"]) | \
        differs(old["available"], new["available"])
    present = F.coalesce(new, old)
    return v.where(changed).select(
        "change_date",
        change_type(old, new).alias("change_type"),
        "sid",
        old["available"].alias("old_available"),
        new["available"].alias("new_available"),
        F.when(old.isNotNull() & new.isNotNull(), old["name"]).otherwise(present["name"]).alias("old_name"),
        present["name"].alias("new_name"),
    )


def playlist_versions(stacked: DataFrame, values: tuple[str, ...] = ("name",)) -> DataFrame:
    """Every playlist on either side with its old and new version."""
    return versions(stacked, ["pid"], list(values))


def playlist_name_diff(stacked: DataFrame) -> DataFrame:
    """Name-level playlist log: ADD, DEL and renames, counters 0.

    Only the name is tracked; a change of subscribed, track count or cover
    alone gives no row.
    """
    v = playlist_versions(stacked)
    old, new = F.col("old"), F.col("new")
    keep = old.isNull() | new.isNull() | differs(old["name"], new["name"])
    return v.where(keep).select(*playlist_log_columns(old, new, F.lit(0), F.lit(0)))


def playlist_log_columns(old: Column, new: Column, added: Column, deleted: Column) -> list[Column]:
    """Columns of a playlist change row from the two versions and the counters.

    The missing side's name is taken from the side that exists, so ADD and DEL
    rows carry the one name on both sides.
    """
    return [
        F.col("change_date"),
        change_type(old, new).alias("change_type"),
        F.col("pid"),
        F.when(old.isNotNull(), old["name"]).otherwise(new["name"]).alias("old_name"),
        F.when(new.isNotNull(), new["name"]).otherwise(old["name"]).alias("new_name"),
        added.cast("bigint").alias("songs_added"),
        deleted.cast("bigint").alias("songs_deleted"),
    ]
