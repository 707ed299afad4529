"""Declared schemas of every stored table and of the raw API response bodies.

Stored tables are read with these schemas instead of inferring them, so a scan
of a missing table can still return an empty, correctly typed DataFrame.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Stored snapshots: one row per entity per captured day.
PLAYLIST_SNAPS = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("pid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("subscribed", T.BooleanType()),
    T.StructField("track_count", T.LongType()),
    T.StructField("cover_url", T.StringType()),
])

SONG_SNAPS = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("sid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("available", T.BooleanType()),
])

MEMBER_SNAPS = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("sid", T.LongType()),
    T.StructField("pid", T.LongType()),
])

# Change logs: at most one row per entity per day.
PLAYLIST_CHANGES = T.StructType([
    T.StructField("change_date", T.DateType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("pid", T.LongType()),
    T.StructField("old_name", T.StringType()),
    T.StructField("new_name", T.StringType()),
    T.StructField("songs_added", T.LongType()),
    T.StructField("songs_deleted", T.LongType()),
])

SONG_CHANGES = T.StructType([
    T.StructField("change_date", T.DateType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("sid", T.LongType()),
    T.StructField("old_available", T.BooleanType()),
    T.StructField("new_available", T.BooleanType()),
    T.StructField("old_name", T.StringType()),
    T.StructField("new_name", T.StringType()),
])

MEMBER_CHANGES = T.StructType([
    T.StructField("change_date", T.DateType()),
    T.StructField("change_type", T.StringType()),
    T.StructField("sid", T.LongType()),
    T.StructField("pid", T.LongType()),
])

# Last-known catalogs: one row per entity ever seen.
KNOWN_PLAYLISTS = T.StructType([f for f in PLAYLIST_SNAPS.fields if f.name != "snapshot_date"])
KNOWN_SONGS = T.StructType([f for f in SONG_SNAPS.fields if f.name != "snapshot_date"])

RUN_LOG = T.StructType([
    T.StructField("grab_date", T.DateType()),
    T.StructField("grab_time", T.StringType()),
])

# Raw captures: one row per request attempt.
API_RESPONSES = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("kind", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

TABLES = {
    "playlist_snaps": PLAYLIST_SNAPS,
    "song_snaps": SONG_SNAPS,
    "member_snaps": MEMBER_SNAPS,
    "past_playlist_changes": PLAYLIST_CHANGES,
    "past_song_changes": SONG_CHANGES,
    "past_member_changes": MEMBER_CHANGES,
    "known_playlists": KNOWN_PLAYLISTS,
    "known_songs": KNOWN_SONGS,
    "grab_runs": RUN_LOG,
    "api_responses": API_RESPONSES,
    "recapture_responses": API_RESPONSES,
    # Logs written by the engine's own runs.
    "playlist_changes": PLAYLIST_CHANGES,
    "song_changes": SONG_CHANGES,
    "membership_changes": MEMBER_CHANGES,
    "response_quarantine": T.StructType(API_RESPONSES.fields[:5] + [
        T.StructField("status", T.StringType()), API_RESPONSES.fields[5]]),
    # Reports of all days, one row per playlist change and item under it.
    "report_archive": T.StructType(PLAYLIST_CHANGES.fields + [
        T.StructField("subscribed", T.BooleanType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField("sid", T.LongType()),
        T.StructField("item_type", T.StringType()),
        T.StructField("item_old_name", T.StringType()),
        T.StructField("item_new_name", T.StringType()),
        T.StructField("item_old_available", T.BooleanType()),
        T.StructField("item_new_available", T.BooleanType()),
    ]),
    # Memberships whose song or playlist the same capture did not deliver.
    "capture_orphans": T.StructType([
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("sid", T.LongType()),
        T.StructField("pid", T.LongType()),
        T.StructField("song_missing", T.BooleanType()),
        T.StructField("playlist_missing", T.BooleanType()),
    ]),
    # One row per capture day whose snapshot is stored as a whole, with its row counts.
    "completed_captures": T.StructType([
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("playlists", T.LongType()),
        T.StructField("songs", T.LongType()),
        T.StructField("members", T.LongType()),
    ]),
    # Requests that a salvaged capture day did without.
    "failed_requests": T.StructType([
        T.StructField("snapshot_date", T.DateType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("attempts", T.LongType()),
        T.StructField("outcome", T.StringType()),
    ]),
    # All snapshots, one row per run of captured days on which a row stays the same.
    "snapshot_history": T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("pid", T.LongType()),
        T.StructField("sid", T.LongType()),
        T.StructField("first_day", T.DateType()),
        T.StructField("last_day", T.DateType()),
        T.StructField("name", T.StringType()),
        T.StructField("subscribed", T.BooleanType()),
        T.StructField("track_count", T.LongType()),
        T.StructField("cover_url", T.StringType()),
        T.StructField("available", T.BooleanType()),
    ]),
    # The time before the first snapshot, rebuilt from the legacy logs.
    "past_snapshots": T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("pid", T.LongType()),
        T.StructField("sid", T.LongType()),
        T.StructField("first_day", T.DateType()),
        T.StructField("last_day", T.DateType()),
        T.StructField("name", T.StringType()),
        T.StructField("available", T.BooleanType()),
    ]),
    # Progress of the capture stream: one row per capture day seen.
    "stream_progress": T.StructType([
        T.StructField("day", T.DateType()),
        T.StructField("state", T.StringType()),
        T.StructField("dirty", T.BooleanType()),
    ]),
}

# The date column each table is partitioned by when the engine stores it.
PARTITION_COLUMN = {
    "playlist_snaps": "snapshot_date",
    "song_snaps": "snapshot_date",
    "member_snaps": "snapshot_date",
    "past_playlist_changes": "change_date",
    "past_song_changes": "change_date",
    "past_member_changes": "change_date",
    "api_responses": "snapshot_date",
    "recapture_responses": "snapshot_date",
    "report_archive": "change_date",
    "playlist_changes": "change_date",
    "song_changes": "change_date",
    "membership_changes": "change_date",
    "response_quarantine": "snapshot_date",
    "capture_orphans": "snapshot_date",
    "completed_captures": "snapshot_date",
    "failed_requests": "snapshot_date",
}

# Bodies as an array, with every field as text, so that no type mismatch can
# make a well-formed object look corrupt.
BODY_ENVELOPE = "ARRAY<STRUCT<code: STRING, more: STRING>>"

# `more` parsed as a JSON boolean: the string "false" does not count.
BODY_MORE = "more BOOLEAN"

PLAYLIST_LIST_BODY = (
    "playlist ARRAY<STRUCT<id: BIGINT, name: STRING, subscribed: BOOLEAN,"
    " trackCount: BIGINT, coverImgUrl: STRING>>"
)

PLAYLIST_DETAIL_BODY = (
    "playlist STRUCT<id: BIGINT, name: STRING,"
    " tracks: ARRAY<STRUCT<id: BIGINT, name: STRING>>,"
    " trackIds: ARRAY<STRUCT<id: BIGINT>>>,"
    " privileges ARRAY<STRUCT<st: BIGINT>>"
)

SONG_DETAIL_BODY = (
    "songs ARRAY<STRUCT<id: BIGINT, name: STRING>>,"
    " privileges ARRAY<STRUCT<st: BIGINT>>"
)
