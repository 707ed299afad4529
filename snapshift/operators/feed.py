"""A day's change feed and the report built from it.

The feed joins a day's log rows to the catalogs and memberships as they are
now (so a past day's feed follows later changes, as the served reports do).
The report merges song rows into their playlists, orders playlists into six
buckets, and renders labels and links.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapshift.functions.text import fill_template
from snapshift.operators.diff import playlist_versions
from snapshift.sources.tables import check_day

ITEM_FIELDS = ["sid", "change_type", "old_name", "new_name", "old_available", "new_available"]
TYPE_ORDER = {"ADD": 0, "DEL": 1, "CHG": 2}

# Label texts of the report, as shown to its readers.
PLAYLIST_PREFIX = {"ADD": "新增歌单：", "DEL": "删除歌单：", "CHG": "歌单："}
SUBSCRIBED_PLAYLIST_PREFIX = {"ADD": "新增收藏歌单：", "DEL": "删除收藏歌单：", "CHG": "收藏歌单："}
SONG_PREFIX = {"ADD": "新增歌曲：", "DEL": "删除歌曲：", "CHG": "歌曲："}
RENAME_ARROW = "⇒\t"
SONGS_WORD = " 歌曲+"
BANNER_FORMAT = "歌单+%d-%d/歌曲+%d-%d"


def _on_day(log: DataFrame, day: dt.date | None) -> DataFrame:
    """A day's rows of a log; ``None`` keeps every day."""
    return log if day is None else log.where(F.col("change_date") == F.lit(check_day(day)))


def _by_type(mapping: dict[str, object], ct: Column) -> Column:
    out = None
    for k, v in mapping.items():
        out = (F.when(ct == k, F.lit(v)) if out is None else out.when(ct == k, F.lit(v)))
    return out


def playlist_feed(playlist_log: DataFrame, playlist_catalog: DataFrame, day: dt.date | None) -> DataFrame:
    """A day's playlist rows with the catalog's current ``subscribed``; unknown playlists drop out."""
    cat = playlist_catalog.select("pid", "subscribed")
    return _on_day(playlist_log, day).join(cat, "pid").select(
        "change_date", "change_type", "pid", "old_name", "new_name", "songs_added", "songs_deleted",
        "subscribed")


def membership_feed(member_log: DataFrame, song_catalog: DataFrame, day: dt.date) -> DataFrame:
    """A day's membership rows with the catalog's current song name and availability."""
    cat = song_catalog.select("sid", "name", "available")
    return _on_day(member_log, day).join(cat, "sid").select(
        "change_date", "change_type", "sid", "pid", "name", "available")


def song_feed(song_log: DataFrame, members: DataFrame, playlists: DataFrame, day: dt.date,
              latest: dt.date | None) -> DataFrame:
    """A day's song CHG rows, one per playlist holding the song on the ``latest`` snapshot day.

    Only playlists with a snapshot row on that day count. Both joins are semi
    joins on the changed songs, so a popular song yields each holder once.
    """
    changed = _on_day(song_log, day).where(F.col("change_type") == "CHG")
    if latest is None:
        return changed.select("change_date", "change_type", "sid", F.lit(None).cast("bigint").alias("pid"),
                              "old_available", "new_available", "old_name", "new_name").limit(0)
    latest = check_day(latest)
    held = (members.where(F.col("snapshot_date") == F.lit(latest)).select("sid", "pid")
            .join(playlists.where(F.col("snapshot_date") == F.lit(latest)).select("pid"), "pid", "left_semi")
            .join(changed.select("sid"), "sid", "left_semi")
            .distinct())
    return changed.join(held, "sid").select(
        "change_date", "change_type", "sid", "pid", "old_available", "new_available", "old_name", "new_name")


def whole_feed(playlist_rows: DataFrame, member_rows: DataFrame, song_rows: DataFrame) -> DataFrame:
    """The three sections of the change feed in one table; columns that a section lacks are NULL."""
    sections = {"playlists": playlist_rows, "memberships": member_rows, "songs": song_rows}
    parts = [rows.withColumn("section", F.lit(name)) for name, rows in sections.items()]
    both = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return both.select("section", "change_date", "change_type", "pid", "sid", "old_name", "new_name", "songs_added",
                       "songs_deleted", "subscribed", "name", "available", "old_available", "new_available")


def report_items(member_feed: DataFrame, song_rows: DataFrame) -> DataFrame:
    """One item per (pid, sid): a song CHG row replaces the membership row of the same pair.

    Membership items show the catalog name and availability on both sides.
    """
    from_members = member_feed.select(
        "change_date", "pid", "sid", "change_type",
        F.col("name").alias("old_name"), F.col("name").alias("new_name"),
        F.col("available").alias("old_available"), F.col("available").alias("new_available"),
        F.lit(0).alias("priority"))
    from_songs = song_rows.select(
        "change_date", "pid", "sid", "change_type", "old_name", "new_name",
        "old_available", "new_available", F.lit(1).alias("priority"))
    values = ["change_type", "old_name", "new_name", "old_available", "new_available"]
    best = (from_members.unionByName(from_songs)
            .groupBy("change_date", "pid", "sid")
            .agg(F.max_by(F.struct(*values), "priority").alias("item")))
    return best.select("change_date", "pid", "sid", *[F.col("item")[c].alias(c) for c in values])


def report_tree(playlist_rows: DataFrame, items: DataFrame) -> DataFrame:
    """Nest each playlist's items under its row: ADD, DEL, CHG, each by ascending sid.

    Items are nested per playlist and day, so one array holds at most one
    playlist's changes of one day. A playlist without items gets an empty
    array; items of playlists without a row are left out.
    """
    order = _by_type(TYPE_ORDER, F.col("change_type"))
    nested = (items.select("change_date", "pid",
                           F.struct(order.alias("o"), *ITEM_FIELDS).alias("item"))
              .groupBy("change_date", "pid")
              .agg(F.array_sort(F.collect_list("item")).alias("items")))
    nested = nested.select("change_date", "pid", F.transform(
        "items", lambda x: F.struct(*[x[c].alias(c) for c in ITEM_FIELDS])).alias("items"))
    empty = F.array().cast(nested.schema["items"].dataType)
    return (playlist_rows.join(nested, ["change_date", "pid"], "left")
            .select(*playlist_rows.columns, F.coalesce(F.col("items"), empty).alias("items")))


POSITION_SPAN = 4096  # rows numbered together, on average
MOST_SPANS = 1024  # that one group is cut into


def report_bucket(change_type: Column, subscribed: Column) -> Column:
    """Report bucket: own ADD, DEL, CHG as 0-2, subscribed ones as 3-5."""
    return (_by_type(TYPE_ORDER, change_type) + F.when(subscribed, F.lit(3)).otherwise(F.lit(0))).cast("int")


def split_points(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """For each group of ``keys``, values of its own rows that cut it into spans of similar size.

    A value is one if its hash says so, which cuts any distribution evenly and gives the
    same points in every plan. Small groups have none or few.
    """
    every = F.greatest(F.lit(POSITION_SPAN), F.ceil(F.count(F.lit(1)) / MOST_SPANS))
    rates = df.groupBy(*keys).agg(every.alias("_every"))
    chosen = df.select(*keys, value).join(rates, keys).where(F.pmod(F.xxhash64(value), F.col("_every")) == 0)
    return chosen.groupBy(*keys).agg(F.sort_array(F.collect_set(value)).alias("_points"))


def positions(df: DataFrame, order: list[str], group: tuple[str, ...] = ("change_date",)) -> DataFrame:
    """1-based ``position`` of each row within its ``group`` by ``order``, without one-task windows.

    The order is total. Rows are numbered within spans of its last column, between split
    points taken from the rows themselves, and shifted by the row counts of the spans
    before them; so a position doesn't depend on the plan.
    """
    outer = [*group, *order[:-1]]
    span = F.coalesce(F.size(F.filter("_points", lambda point: point <= F.col(order[-1]))), F.lit(0))
    keys = [*outer, "_span"]
    rows = df.join(split_points(df, outer, order[-1]), outer, "left").withColumn("_span", span).drop("_points")
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group).orderBy(*keys[len(group):])
    offsets = sizes.select(*keys, (F.sum("_size").over(before) - F.col("_size")).alias("_offset"))
    number = F.row_number().over(Window.partitionBy(*keys).orderBy(order[-1]))
    return (rows.withColumn("_n", number).join(offsets, keys)
            .select(*[F.col(c) for c in df.columns], (F.col("_offset") + F.col("_n")).cast("int").alias("position")))


def report_order(playlist_rows: DataFrame) -> DataFrame:
    """Bucket and 1-based position of each playlist row of a day: bucket, then ascending pid."""
    with_bucket = playlist_rows.select(
        "change_date", "pid", report_bucket(F.col("change_type"), F.col("subscribed")).alias("bucket"))
    return positions(with_bucket, ["bucket", "pid"]).select("change_date", "pid", "bucket", "position")


def playlist_labels(playlist_rows: DataFrame, url_template: str) -> DataFrame:
    """Label and link of each playlist row.

    The prefix depends on type and subscription; a real rename shows
    ``old ⇒ new``, anything else the new name; then the two counters.
    """
    ct = F.col("change_type")
    prefix = F.when(F.col("subscribed"), _by_type(SUBSCRIBED_PLAYLIST_PREFIX, ct)).otherwise(
        _by_type(PLAYLIST_PREFIX, ct))
    renamed = (ct == "CHG") & ~F.col("old_name").eqNullSafe(F.col("new_name"))
    names = F.when(renamed, F.concat(F.col("old_name"), F.lit(RENAME_ARROW), F.col("new_name"))).otherwise(
        F.col("new_name"))
    label = F.concat(prefix, names, F.lit(SONGS_WORD), F.col("songs_added").cast("string"), F.lit("-"),
                     F.col("songs_deleted").cast("string"), F.lit(" "))
    return playlist_rows.select("change_date", "pid", label.alias("label"),
                                fill_template(url_template, F.col("pid")).alias("link"))


def song_labels(items: DataFrame, url_template: str) -> DataFrame:
    """Label, availability flags and link of each song item.

    CHG always shows ``old ⇒ new`` with a flag per side; ADD and DEL show one
    name and use its flag for both sides. NULL availability counts as
    unavailable.
    """
    ct = F.col("change_type")
    def unavailable(c: str) -> Column:
        return ~F.coalesce(F.col(c), F.lit(False))

    is_chg = ct == "CHG"
    names = F.when(is_chg, F.concat(F.col("old_name"), F.lit(RENAME_ARROW), F.col("new_name"))).otherwise(
        F.col("new_name"))
    return items.select(
        "change_date", "pid", "sid",
        F.concat(_by_type(SONG_PREFIX, ct), names).alias("label"),
        F.when(is_chg, unavailable("old_available")).otherwise(unavailable("new_available")).alias("old_unavailable"),
        unavailable("new_available").alias("new_unavailable"),
        fill_template(url_template, F.col("sid")).alias("link"))


def report_days(end: dt.date, n: int, spark) -> DataFrame:
    """The ``n`` calendar days ending at ``end``, newest first, captured or not."""
    end = check_day(end)
    if n < 1:
        raise ValueError("n must be at least 1")
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(end), F.date_sub(F.lit(end), n - 1), F.expr("INTERVAL -1 DAY"))).alias("day"))


def daily_summary(playlist_rows: DataFrame, days: DataFrame) -> DataFrame:
    """Per day: playlists added and deleted, and the sums of both counters.

    The counters count memberships, not distinct songs. A day without rows
    gives zeros.
    """
    ct = F.col("change_type")
    totals = playlist_rows.groupBy(F.col("change_date").alias("day")).agg(
        F.count_if(ct == "ADD").alias("playlists_added"),
        F.count_if(ct == "DEL").alias("playlists_deleted"),
        F.sum("songs_added").alias("songs_added"),
        F.sum("songs_deleted").alias("songs_deleted"))
    cols = ["playlists_added", "playlists_deleted", "songs_added", "songs_deleted"]
    out = days.join(totals, "day", "left").select(
        "day", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])
    return out.withColumn("banner", F.format_string(BANNER_FORMAT, *[F.col(c) for c in cols]))


def feed_json(sections: dict[str, DataFrame]) -> DataFrame:
    """One JSON line per row, tagged with its section; NULLs are written, never omitted."""
    out = None
    for name, df in sections.items():
        part = df.select(F.lit(name).alias("section"),
                         F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("line"))
        out = part if out is None else out.unionByName(part)
    return out


def point_in_time(playlist_log: DataFrame, playlists: DataFrame) -> DataFrame:
    """Playlist log rows with ``subscribed`` as of their own day, from stacked snapshots.

    A DEL row takes it from the baseline day. Nothing depends on today's
    catalog, so the result never changes once the day is stored.
    """
    v = playlist_versions(playlists, ("name", "subscribed"))
    sub = F.when(F.col("new").isNotNull(), F.col("new.subscribed")).otherwise(F.col("old.subscribed"))
    joined = playlist_log.join(v.select("change_date", "pid", sub.alias("subscribed")),
                               ["change_date", "pid"], "left")
    return joined.select(*playlist_log.columns, "subscribed")
