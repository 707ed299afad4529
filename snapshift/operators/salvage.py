"""Snapshots of captures that failed in part, completed from the stored day before them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def completed_snapshot(playlists: DataFrame, songs: DataFrame, members: DataFrame, before: dict[str, DataFrame],
                       day: dt.date, lists_whole: bool, details: DataFrame) -> dict[str, DataFrame]:
    """The three snapshot tables of ``day``, with what the capture missed taken from ``before``.

    Unless all playlist lists arrived (``lists_whole``), playlists missing from them are still
    there. A playlist without a body in ``details`` keeps its memberships. A song without an
    availability takes its last one, and a song that is still in a playlist keeps its row.
    """
    old = {name: df.withColumn("snapshot_date", F.lit(day)) for name, df in before.items()}
    old_songs = old["song_snaps"].dropDuplicates(["sid"])
    if not lists_whole:
        missing = old["playlist_snaps"].dropDuplicates(["pid"]).join(playlists, "pid", "left_anti")
        playlists = playlists.unionByName(missing)
    unseen = playlists.select("pid").join(details.select(F.col("b.playlist.id").alias("pid")), "pid", "left_anti")
    members = members.unionByName(old["member_snaps"].distinct().join(unseen, "pid", "left_semi"))
    kept = old_songs.join(songs, "sid", "left_anti").join(members, "sid", "left_semi")
    filled = songs.join(old_songs.select("sid", F.col("available").alias("_old")), "sid", "left").withColumn(
        "available", F.coalesce("available", "_old")).drop("_old")
    return {"playlist_snaps": playlists, "song_snaps": filled.unionByName(kept), "member_snaps": members}
