"""Ingest: raw API responses to validated playlist, song and membership snapshots.

One row of ``responses`` is one request attempt. Validation runs as column
expressions in the scan stage; only small columns (request id, seq, status)
are shuffled to apply the retry rule, and bodies are shuffled once, after
they are narrowed to the accepted attempts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshift.functions import responses as R
from snapshift.functions.text import fill_template
from snapshift.operators.feed import positions
from snapshift.sources.tables import check_day

MAX_ATTEMPTS = 5
SONG_BATCH = 500


def on_day(responses: DataFrame, day: dt.date | None) -> DataFrame:
    return responses if day is None else responses.where(F.col("snapshot_date") == F.lit(check_day(day)))


def attempts(responses: DataFrame) -> DataFrame:
    """Distinct attempts: rows delivered twice with one (request_id, seq) count once."""
    return responses.dropDuplicates(["request_id", "seq"])


def with_envelope(responses: DataFrame) -> DataFrame:
    """Responses with the body's envelope parsed once, as column ``_env``."""
    return responses.withColumn("_env", R.envelope(F.col("body")))


def with_status(responses: DataFrame) -> DataFrame:
    parsed = with_envelope(responses)
    return parsed.withColumn("status", R.status(F.col("kind"), F.col("body"), F.col("_env"))).drop("_env")


def response_status(responses: DataFrame) -> DataFrame:
    """Status of every distinct attempt; bodies are checked in the scan and never shuffled."""
    return attempts(with_status(responses).select("request_id", "seq", "snapshot_date", "kind", "status"))


def response_scan(responses: DataFrame) -> DataFrame:
    """Typed scan: code as text, the JSON boolean ``more`` and the main array's length."""
    body, kind, env = F.col("body"), F.col("kind"), F.col("_env")
    return attempts(with_envelope(responses).select(
        "request_id", "seq", "snapshot_date", "kind", "fetched_at",
        R.code_text(env).alias("code"),
        F.when(~R.is_malformed(env), R.more_flag(body)).alias("more"),
        R.item_count(kind, body).alias("items")))


def quarantine(responses: DataFrame) -> DataFrame:
    """Every distinct attempt that is not ok, with its reason and the body as received."""
    return attempts(with_status(responses).where(F.col("status") != R.OK)
                    .select("request_id", "seq", "snapshot_date", "kind", "fetched_at", "status", "body"))


def request_outcomes(responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Apply the retry rule per request.

    Attempts are ranked by seq with ``dense_rank``, so copies share a rank and
    need no separate de-duplication shuffle. A request is accepted at its first
    ok attempt among the first ``max_attempts``; exhausted if it has that many
    attempts and none of them is ok; pending otherwise. Later attempts never
    make it accepted. Only ids, seq and status are shuffled.
    """
    small = with_status(responses).select("request_id", "seq", "snapshot_date", "kind",
                                          (F.col("status") == R.OK).alias("ok"))
    ranked = small.withColumn("try", F.dense_rank().over(Window.partitionBy("request_id").orderBy("seq")))
    early_ok = F.col("ok") & (F.col("try") <= max_attempts)
    per_request = ranked.groupBy("request_id").agg(
        F.min("snapshot_date").alias("snapshot_date"),
        F.min("kind").alias("kind"),
        F.max("try").cast("bigint").alias("attempts"),
        F.min(F.when(early_ok, F.col("seq"))).alias("accepted_seq"))
    outcome = (F.when(F.col("accepted_seq").isNotNull(), F.lit("accepted"))
               .when(F.col("attempts") >= max_attempts, F.lit("exhausted"))
               .otherwise(F.lit("pending")))
    return per_request.select("request_id", "snapshot_date", "kind", "attempts", "accepted_seq",
                              outcome.alias("outcome"))


def accepted_attempts(responses: DataFrame, day: dt.date | None,
                      outcomes: DataFrame | None = None) -> DataFrame:
    """The accepted attempt of every accepted request, once each, body still unparsed.

    The day filter reaches the scan; every attempt of a request carries the
    request's capture day, so the retry rule sees whole requests. The accepted
    keys (one per request) are joined back to the narrowed responses.
    """
    rows = on_day(responses, day)
    if outcomes is None:
        outcomes = request_outcomes(rows)
    keys = (outcomes.where(F.col("outcome") == "accepted")
            .select("request_id", F.col("accepted_seq").alias("seq")))
    return rows.join(keys, ["request_id", "seq"], "left_semi").dropDuplicates(["request_id", "seq"])


def parse_bodies(attempts: DataFrame, kind: str) -> DataFrame:
    """Attempts of one kind with the body parsed by the kind's declared schema."""
    return (attempts.where(F.col("kind") == kind)
            .select("snapshot_date", "request_id", "seq", R.parsed(kind, F.col("body")).alias("b")))


def accepted_bodies(responses: DataFrame, kind: str, day: dt.date | None,
                    outcomes: DataFrame | None = None) -> DataFrame:
    """Bodies of the accepted attempts of one kind, once each, parsed with the kind's schema."""
    rows = responses.where(F.col("kind") == kind)
    return parse_bodies(accepted_attempts(rows, day, outcomes), kind)


def extract_playlists(list_bodies: DataFrame) -> DataFrame:
    """One snapshot row per element of each accepted playlist list; names kept byte for byte."""
    p = F.col("p")
    return list_bodies.select("snapshot_date", F.explode("b.playlist").alias("p")).select(
        "snapshot_date", p["id"].alias("pid"), p["name"].alias("name"),
        p["subscribed"].alias("subscribed"), p["trackCount"].alias("track_count"),
        p["coverImgUrl"].alias("cover_url"))


def plan_playlist_requests(playlists: DataFrame, url_template: str) -> DataFrame:
    """One detail request per distinct captured playlist, with its URL."""
    return (playlists.select("snapshot_date", "pid").distinct()
            .select("snapshot_date", "pid", fill_template(url_template, F.col("pid")).alias("url")))


def extract_inline_songs(detail_bodies: DataFrame) -> DataFrame:
    """Songs listed inline in detail bodies, paired with privileges by position."""
    exploded = detail_bodies.select(
        "snapshot_date", "request_id", "seq", F.col("b.playlist.id").alias("pid"),
        F.col("b.privileges").alias("privs"), F.posexplode("b.playlist.tracks").alias("pos", "t"))
    return exploded.select(
        "snapshot_date", "request_id", "seq", "pid", F.col("pos").cast("int").alias("pos"),
        F.col("t.id").alias("sid"), F.col("t.name").alias("name"),
        R.availability(F.col("privs"), F.col("pos")).alias("available"))


def _ids(arr: F.Column) -> F.Column:
    """The ``id`` of each element; an absent array gives an empty one."""
    return F.coalesce(F.transform(arr, lambda x: x["id"]), F.array().cast("array<bigint>"))


def _tail_ids() -> F.Column:
    """trackIds from index size(tracks) on: the songs not listed inline.

    The array is cut once. A test per element would parse the whole body again for each id.
    """
    tracks, ids = F.col("b.playlist.tracks"), _ids(F.col("b.playlist.trackIds"))
    n = F.when(tracks.isNull(), F.lit(0)).otherwise(F.size(tracks))
    return F.slice(ids, n + 1, F.size(ids))


def extract_memberships(detail_bodies: DataFrame) -> DataFrame:
    """Edges of each accepted detail: every inline track, then the trackIds tail.

    The head of trackIds is ignored even where it differs from the tracks; an id
    listed twice gives two rows.
    """
    return detail_bodies.select(
        "snapshot_date", F.explode(F.concat(_ids(F.col("b.playlist.tracks")), _tail_ids())).alias("sid"),
        F.col("b.playlist.id").alias("pid"))


def plan_song_batches(detail_bodies: DataFrame, size: int = SONG_BATCH) -> DataFrame:
    """Cut each playlist's trackIds tail into ordered, comma-joined batches of ``size`` ids."""
    if size < 1:
        raise ValueError("batch size must be positive")
    starts = F.when(F.size("tail") > 0, F.sequence(F.lit(1), F.size("tail"), F.lit(size)))
    batches = F.transform(starts, lambda start: F.slice("tail", start, size))
    with_tail = detail_bodies.select("snapshot_date", F.col("b.playlist.id").alias("pid"), _tail_ids().alias("tail"))
    return (with_tail.select("snapshot_date", "pid", F.posexplode(batches).alias("batch_no", "ids"))
            .select("snapshot_date", "pid", F.col("batch_no").cast("int").alias("batch_no"),
                    F.array_join(F.transform("ids", lambda x: x.cast("string")), ",").alias("ids"),
                    F.size("ids").cast("int").alias("n_ids")))


def resume_plan(outcomes: DataFrame, accepted: DataFrame, size: int = SONG_BATCH) -> DataFrame:
    """The requests that complete each unfinished capture day; finished days need none.

    ``outcomes`` are those of all requests and ``accepted`` their accepted attempts. What a
    day still needs is what its accepted bodies name but don't deliver: the playlist list if
    a request for it isn't accepted, the detail of each listed playlist without one, and per
    playlist its songs without a row, in batches of ``size`` ids. NULL ids are never asked for.
    """
    open_requests = outcomes.where(F.col("outcome") != "accepted")
    bodies = accepted.join(open_requests.select("snapshot_date").distinct(), "snapshot_date", "left_semi")
    details = parse_bodies(bodies, "playlist_detail")
    lists = open_requests.where(F.col("kind") == "playlist_list").select("snapshot_date").distinct().select(
        "snapshot_date", F.lit("playlist_list").alias("kind"), F.lit(None).cast("bigint").alias("pid"), F.lit(0).alias("batch_no"),
        F.lit(None).cast("string").alias("ids"), F.lit(0).alias("n_ids"))
    delivered = details.select("snapshot_date", F.col("b.playlist.id").alias("pid"))
    playlists = (extract_playlists(parse_bodies(bodies, "playlist_list")).where("pid IS NOT NULL").select("snapshot_date", "pid").distinct()
                 .join(delivered, ["snapshot_date", "pid"], "left_anti")
                 .select("snapshot_date", F.lit("playlist_detail"), "pid", F.lit(0), F.col("pid").cast("string"), F.lit(1)))
    songs = (extract_inline_songs(details).select("snapshot_date", "sid")
             .union(extract_detail_songs(parse_bodies(bodies, "song_detail")).select("snapshot_date", "sid")))
    missing = (extract_memberships(details).where("sid IS NOT NULL AND pid IS NOT NULL").distinct()
               .join(songs, ["snapshot_date", "sid"], "left_anti"))
    batch = F.floor((F.col("position") - 1) / size).cast("int")
    batches = (positions(missing, ["sid"], ("snapshot_date", "pid")).groupBy("snapshot_date", "pid", batch.alias("batch_no"))
               .agg(F.sort_array(F.collect_list("sid")).alias("sids"))
               .select("snapshot_date", F.lit("song_detail"), "pid", "batch_no", F.array_join(F.transform("sids", lambda x: x.cast("string")), ","), F.size("sids")))
    return lists.union(playlists).union(batches)


def extract_detail_songs(song_bodies: DataFrame) -> DataFrame:
    """Songs of song detail bodies, paired with privileges by position."""
    exploded = song_bodies.select(
        "snapshot_date", "request_id", "seq", F.col("b.privileges").alias("privs"),
        F.posexplode("b.songs").alias("pos", "s"))
    return exploded.select(
        "snapshot_date", "request_id", "seq", F.col("pos").cast("int").alias("pos"),
        F.col("s.id").alias("sid"), F.col("s.name").alias("name"),
        R.availability(F.col("privs"), F.col("pos")).alias("available"))


def latest_songs(inline: DataFrame, detail: DataFrame) -> DataFrame:
    """One row per song per day: the candidate with the highest (seq, pos) wins.

    ``max_by`` combines map-side, so a song listed in many playlists costs one
    partial row per task before the shuffle.
    """
    cols = ["snapshot_date", "sid", "name", "available", "seq", "pos"]
    cands = inline.select(*cols).unionByName(detail.select(*cols))
    best = cands.groupBy("snapshot_date", "sid").agg(
        F.max_by(F.struct("name", "available"), F.struct("seq", "pos")).alias("s"))
    return best.select("snapshot_date", "sid", F.col("s.name").alias("name"),
                       F.col("s.available").alias("available"))


def payload_mismatches(responses: DataFrame) -> DataFrame:
    """Ok song detail attempts whose songs and privileges differ in length (missing counts as 0)."""
    rows = with_status(responses.where(F.col("kind") == "song_detail")).where(F.col("status") == R.OK)
    b = R.parsed("song_detail", F.col("body"))

    def n(arr):
        return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr)).cast("int")

    return attempts(rows.select("request_id", "seq", "snapshot_date",
                                n(b["songs"]).alias("n_songs"), n(b["privileges"]).alias("n_privileges"))
                    .where(F.col("n_songs") != F.col("n_privileges")))


def capture_health(responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per capture day and kind: requests by outcome, attempts by status, and readiness.

    A day is ready when none of its requests, of any kind, is exhausted or
    pending.
    """
    outcomes = request_outcomes(responses, max_attempts)
    by_req = outcomes.groupBy("snapshot_date", "kind").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("outcome") == "accepted").alias("accepted"),
        F.count_if(F.col("outcome") == "exhausted").alias("exhausted"),
        F.count_if(F.col("outcome") == "pending").alias("pending"))
    st = F.col("status")
    by_att = response_status(responses).groupBy("snapshot_date", "kind").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(st == R.MALFORMED).alias("malformed"),
        F.count_if(st == R.BAD_CODE).alias("bad_code"),
        F.count_if(st == R.TRUNCATED).alias("truncated"))
    out = by_req.join(by_att, ["snapshot_date", "kind"], "full")
    counts = ["requests", "accepted", "exhausted", "pending", "attempts", "malformed", "bad_code", "truncated"]
    out = out.select("snapshot_date", "kind", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                                 for c in counts])
    blocked = F.max((F.col("exhausted") + F.col("pending")) > 0).over(Window.partitionBy("snapshot_date"))
    return out.withColumn("ready", ~blocked)


def orphan_memberships(playlists: DataFrame, songs: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct memberships whose song or playlist their own day lacks, and which of the two; NULL ids match nothing."""
    def known(entity, key, mark):
        return entity.select("snapshot_date", key).distinct().withColumn(mark, F.lit(True))

    return (members.select("snapshot_date", "sid", "pid").distinct()
            .join(known(songs, "sid", "_song"), ["snapshot_date", "sid"], "left")
            .join(known(playlists, "pid", "_playlist"), ["snapshot_date", "pid"], "left")
            .select("snapshot_date", "sid", "pid", F.col("_song").isNull().alias("song_missing"),
                    F.col("_playlist").isNull().alias("playlist_missing"))
            .where(F.col("song_missing") | F.col("playlist_missing")))


def snapshot_violations(playlists: DataFrame, songs: DataFrame, members: DataFrame) -> DataFrame:
    """Duplicate keys and NULL required values (errors) and orphan memberships (warnings).

    Memberships are counted once per (day, sid, pid); that one aggregate gives
    both the duplicate keys and the distinct memberships, and every branch
    reuses its exchange. A membership with a NULL id is itself a NULL
    required value. Orphans are found on
    the distinct (day, pid) and (day, sid) first, which collapses a playlist
    holding a large share of all rows to one row per task before any join;
    only the orphan keys are joined back to the memberships.
    """
    nul = F.lit(None).cast("bigint")
    has_keys = F.col("snapshot_date").isNotNull() & F.col("sid").isNotNull() & F.col("pid").isNotNull()
    member_counts = (members.where(has_keys)
                     .groupBy("snapshot_date", "sid", "pid").agg(F.count(F.lit(1)).alias("n")))
    null_keys = members.where(~has_keys).select(
        "snapshot_date", F.lit("member_snaps").alias("table_name"), F.lit("null_required").alias("violation"),
        "sid", "pid", F.lit(1).cast("bigint").alias("n"))

    def dupes(df, table, keys, counted=None):
        if counted is None:
            counted = df.groupBy("snapshot_date", *keys).agg(F.count(F.lit(1)).alias("n"))
        counted = counted.where(F.col("n") > 1)
        sid = F.col("sid") if "sid" in keys else nul
        pid = F.col("pid") if "pid" in keys else nul
        return counted.select("snapshot_date", F.lit(table).alias("table_name"),
                              F.lit("duplicate_key").alias("violation"), sid.alias("sid"), pid.alias("pid"),
                              F.col("n").cast("bigint").alias("n"))

    def nulls(df, table, required, key):
        bad = None
        for c in required:
            bad = F.col(c).isNull() if bad is None else bad | F.col(c).isNull()
        sid = F.col("sid") if key == "sid" else nul
        pid = F.col("pid") if key == "pid" else nul
        return df.where(bad).select("snapshot_date", F.lit(table).alias("table_name"),
                                    F.lit("null_required").alias("violation"), sid.alias("sid"),
                                    pid.alias("pid"), F.lit(1).cast("bigint").alias("n"))

    edges = member_counts.select("snapshot_date", "sid", "pid")

    def orphans(key, entity, violation):
        known = entity.select("snapshot_date", key).distinct()
        missing = edges.select("snapshot_date", key).distinct().join(known, ["snapshot_date", key], "left_anti")
        rows = edges.join(missing, ["snapshot_date", key], "left_semi")
        return rows.select("snapshot_date", F.lit("member_snaps").alias("table_name"),
                           F.lit(violation).alias("violation"), "sid", "pid", F.lit(1).cast("bigint").alias("n"))

    return (dupes(playlists, "playlist_snaps", ["pid"])
            .unionByName(dupes(songs, "song_snaps", ["sid"]))
            .unionByName(dupes(members, "member_snaps", ["sid", "pid"], member_counts))
            .unionByName(nulls(playlists, "playlist_snaps", ["name", "subscribed", "track_count"], "pid"))
            .unionByName(nulls(songs, "song_snaps", ["name", "available"], "sid"))
            .unionByName(null_keys)
            .unionByName(orphans("sid", songs, "orphan_song"))
            .unionByName(orphans("pid", playlists, "orphan_playlist")))
