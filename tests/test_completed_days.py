"""Baselines after empty and half-stored capture days, strict bodies and plan-independent positions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from snapshift import schemas
from snapshift.functions import responses
from snapshift.operators import feed
from snapshift.plans import daily
from snapshift.plans.store import Store

D1, D2, D3 = (dt.date(2026, 5, d) for d in (1, 2, 3))


def snapshot(spark, day, playlists):
    rows = {"playlist_snaps": [(day, p, f"p{p}", False, 1, None) for p in playlists],
            "song_snaps": [(day, 10, "song", True) for _ in playlists[:1]], "member_snaps": [(day, 10, p) for p in playlists]}
    return {name: spark.createDataFrame(r, schemas.TABLES[name]) for name, r in rows.items()}


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


def test_playlist_back_after_an_empty_day_is_added(spark, store):
    for day, playlists in ((D1, [1]), (D2, []), (D3, [1])):
        daily.store_snapshot(store, day, snapshot(spark, day, playlists))
    assert daily.stored_days(store) == [D1, D2, D3]
    log = daily.diff_day(store, D2, D3)["playlist_changes"].collect()
    assert [(r["change_type"], r["pid"]) for r in log] == [("ADD", 1)]


def test_half_stored_day_is_no_baseline(spark, store, monkeypatch):
    daily.store_snapshot(store, D1, snapshot(spark, D1, [1]))
    write = store.replace_day

    def stops(name, rows, day):
        if name == "song_snaps":
            raise OSError("stopped")
        write(name, rows, day)

    monkeypatch.setattr(store, "replace_day", stops)
    with pytest.raises(OSError):
        daily.store_snapshot(store, D2, snapshot(spark, D2, [1]))
    assert daily.stored_days(store) == [D1]


def test_only_one_json_object_is_a_body(spark):
    # Made-up bodies, most of them broken on purpose.
    bodies = {'{"code":200,"songs":[]}': False, ' {"code":"200"} ': False, "{}": False, '{"code":200,"songs":[]} trailing': True,
              "{'code':200}": True, '{"code":200}{"code":200}': True, '{"code":200},{"code":200}': True, '{"code":200': True,
              "": True, '{"code":200,"songs":[]}]': True, '{"code":200,"songs":[]}] x': True, "[]": True, "<html>": True, "null": True}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    found = rows.select("body", responses.is_malformed(responses.envelope(F.col("body"))).alias("bad")).collect()
    assert {r["body"]: r["bad"] for r in found} == bodies


def test_large_privilege_is_available(spark):
    row = spark.createDataFrame([('{"songs":[{"id":1}],"privileges":[{"st":3000000000}]}',)], "body string")
    privileges = responses.parsed("song_detail", F.col("body"))["privileges"]
    assert row.select(responses.availability(privileges, F.lit(0))).first()[0] is True


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_positions_do_not_depend_on_the_plan(spark, reuse):
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        rows = spark.range(200_000).select(F.lit(D1).alias("change_date"), (F.col("id") % 6).alias("bucket"),
                                           (F.col("id") * 7919 % 200_003).alias("pid"), F.lit("x").alias("extra"))
        found = feed.positions(rows, ["bucket", "pid"])
        low, high, different = found.agg(F.min("position"), F.max("position"), F.count_distinct("position")).first()
        assert (low, high, different) == (1, 200_000, 200_000)
        assert found.orderBy("position").select("bucket", "pid").take(50) == rows.orderBy("bucket", "pid").select("bucket", "pid").take(50)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
