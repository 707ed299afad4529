"""Roll membership and song changes up to the playlists that hold them.

All inputs are stacked snapshots (see ``diff``), so the same plans serve one
pair of days or a whole backfill. Per (change_date, pid), one aggregate over
the membership set yields the ADD and DEL counters and whether the playlist
now holds a changed song; it is joined once to the playlist versions. A
playlist holding a large share of all memberships is only ever counted, and
counting combines map-side, so it never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshift.operators.diff import (ADD, CHG, DEL, current_side, differs, membership_diff,
                                      membership_sides, playlist_log_columns, playlist_name_diff,
                                      playlist_versions, previous_side, song_diff)

KEY = ["change_date", "pid"]


def membership_counts(member_log: DataFrame) -> DataFrame:
    """ADD and DEL memberships per playlist and day: edges, not distinct songs."""
    return member_log.groupBy(*KEY).agg(
        F.count_if(F.col("change_type") == ADD).alias("added"),
        F.count_if(F.col("change_type") == DEL).alias("deleted"))


def added_counts(playlists: DataFrame, member_log: DataFrame) -> DataFrame:
    """Playlists gaining memberships, named from the current snapshot.

    Pairs whose playlist has no current row are not counted anywhere.
    """
    counts = membership_counts(member_log).where(F.col("added") > 0)
    cur = current_side(playlists).select(*KEY, "name").dropDuplicates(KEY)
    return counts.join(cur, KEY).select(*KEY, "name", F.col("added").alias("songs_added"))


def deleted_counts(playlists: DataFrame, member_log: DataFrame) -> DataFrame:
    """Playlists losing memberships, named from the previous snapshot."""
    counts = membership_counts(member_log).where(F.col("deleted") > 0)
    prev = previous_side(playlists).select(*KEY, "name").dropDuplicates(KEY)
    return counts.join(prev, KEY).select(*KEY, "name", F.col("deleted").alias("songs_deleted"))


def changed_song_playlists(members: DataFrame, song_log: DataFrame) -> DataFrame:
    """Distinct (change_date, pid) whose current memberships hold a CHG song.

    Only CHG songs are joined, and the join is a semi join on (change_date, sid),
    so a song in many playlists emits each playlist at most once per day;
    adaptive execution splits a song that fans out very widely. Copies of a
    membership need no shuffle of their own, as playlists are made distinct.
    """
    changed = song_log.where(F.col("change_type") == CHG).select("change_date", "sid")
    held = current_side(members)
    return held.join(changed, ["change_date", "sid"], "left_semi").select(*KEY).distinct()


def touched_playlists(playlists: DataFrame, members: DataFrame, song_log: DataFrame) -> DataFrame:
    """CHG rows, counters 0, for current playlists holding a changed song."""
    touched = changed_song_playlists(members, song_log)
    cur = current_side(playlists).select(*KEY, "name").dropDuplicates(KEY)
    return cur.join(touched, KEY, "left_semi").select(
        "change_date", F.lit(CHG).alias("change_type"), "pid",
        F.col("name").alias("old_name"), F.col("name").alias("new_name"),
        F.lit(0).cast("bigint").alias("songs_added"), F.lit(0).cast("bigint").alias("songs_deleted"))


def logged_playlist_facts(members: DataFrame, song_log: DataFrame, member_log: DataFrame) -> DataFrame:
    """What ``playlist_facts`` returns, from ready logs: memberships are only scanned for changed songs."""
    touched = changed_song_playlists(members.where("pid IS NOT NULL"), song_log).withColumn("touched", F.lit(True))
    return membership_counts(member_log).join(touched, KEY, "full")


def playlist_facts(members: DataFrame, song_log: DataFrame | None = None) -> DataFrame:
    """Per (change_date, pid): ADD and DEL memberships, and whether it now holds a CHG song.

    Everything comes from one pass over the membership aggregate: each
    distinct pair carries its side bits, CHG songs are attached to it by
    (change_date, sid) (a small side that adaptive execution broadcasts, or a
    skew-split join when it is not small), and one grouped aggregate per
    playlist yields all three facts, combining map-side first.
    """
    sides = membership_sides(members)
    bits = F.col("sides")
    if song_log is not None:
        changed = (song_log.where(F.col("change_type") == CHG)
                   .select("change_date", "sid", F.lit(True).alias("changed")))
        sides = sides.join(changed, ["change_date", "sid"], "left")
        touched = F.max(F.coalesce(F.col("changed"), F.lit(False)) & (bits.bitwiseAND(2) != 0))
    else:
        touched = F.lit(False)
    return sides.groupBy(*KEY).agg(
        F.count_if(bits == 2).alias("added"),
        F.count_if(bits == 1).alias("deleted"),
        touched.alias("touched"))


def counted_playlist_changes(playlists: DataFrame, members: DataFrame) -> DataFrame:
    """Playlist log with membership counters, without the song-change marks."""
    return playlist_changes(playlists, members)


def playlist_changes(playlists: DataFrame, members: DataFrame, songs: DataFrame | None = None,
                     song_log: DataFrame | None = None, member_log: DataFrame | None = None) -> DataFrame:
    """The final playlist change log.

    For every playlist on either side: ADD if only current, DEL if only
    previous, else CHG. Counters are its ADD edges if it is current and its DEL
    edges if it was previous. A row is kept if it is not CHG, was renamed, has
    a counter above zero, or (when song changes are given) currently holds a
    song with a CHG row. Pass ``songs`` (stacked) or a ready ``song_log`` to mark
    touched playlists; pass neither for the counted log alone. With a stored
    ``member_log`` beside the ``song_log``, memberships aren't compared again.
    """
    if song_log is None and songs is not None:
        song_log = song_diff(songs)
    ready = song_log is not None and member_log is not None
    facts = logged_playlist_facts(members, song_log, member_log) if ready else playlist_facts(members, song_log)
    rows = playlist_versions(playlists).join(facts, KEY, "left")
    old, new = F.col("old"), F.col("new")
    added = F.when(new.isNotNull(), F.coalesce(F.col("added"), F.lit(0))).otherwise(F.lit(0))
    deleted = F.when(old.isNotNull(), F.coalesce(F.col("deleted"), F.lit(0))).otherwise(F.lit(0))
    touched = new.isNotNull() & F.coalesce(F.col("touched"), F.lit(False))
    keep = old.isNull() | new.isNull() | differs(old["name"], new["name"]) | (added > 0) | (deleted > 0) | touched
    return rows.where(keep).select(*playlist_log_columns(old, new, added, deleted))


def apply_counts(changes: DataFrame, counts: DataFrame, column: str) -> DataFrame:
    """Set one counter on the log rows that have a count; type, names and other rows stay as they are.

    ``counts`` has (change_date, pid, ``column``); a left join keeps every log row.
    """
    fresh = counts.select(*KEY, F.col(column).alias("_fresh"))
    return (changes.join(fresh, KEY, "left")
            .withColumn(column, F.coalesce(F.col("_fresh"), F.col(column)).cast("bigint"))
            .drop("_fresh").select(*changes.columns))


def insert_missing(changes: DataFrame, rows: DataFrame, keys: list[str] = KEY) -> DataFrame:
    """Add the ``rows`` whose keys the log lacks; existing rows win and missing counters are 0."""
    new = rows.join(changes.select(*keys), keys, "left_anti")
    for counter in ("songs_added", "songs_deleted"):
        if counter not in new.columns:
            new = new.withColumn(counter, F.lit(0).cast("bigint"))
    return changes.unionByName(new.select(*changes.columns))


def staged_playlist_changes(playlists: DataFrame, members: DataFrame, songs: DataFrame) -> DataFrame:
    """The playlist log built step by step: name diff, added counts, deleted counts, touched playlists.

    Each step updates existing rows and inserts the missing ones, in that
    order. It gives the same rows as ``playlist_changes``, which does the
    same in one pass; this form spells the rule out and serves as its check.
    """
    member_log = membership_diff(members)
    log = playlist_name_diff(playlists)
    for counts, column in ((added_counts(playlists, member_log), "songs_added"),
                           (deleted_counts(playlists, member_log), "songs_deleted")):
        log = apply_counts(log, counts, column)
        log = insert_missing(log, counts.select(
            *KEY, F.lit(CHG).alias("change_type"), F.col("name").alias("old_name"),
            F.col("name").alias("new_name"), column))
    return insert_missing(log, touched_playlists(playlists, members, song_diff(songs)))
