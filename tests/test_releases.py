"""The release rule and the watermark control table, on small tables built here."""

import datetime as dt

import pytest

from skyforge.operators import watermarks as W

NOW = dt.datetime(2026, 6, 15, tzinfo=dt.timezone.utc)
STATE = "source_name string, version string, last_checked_at timestamp, last_ingested_at timestamp"
MANIFEST = "source_name string, version string, path string"


def _resolve(spark, available, watermark="v4.4", ingested=True):
    state = spark.createDataFrame([("f", watermark, NOW, NOW if ingested else None)], STATE)
    man = spark.createDataFrame([("f", v, f"/p/{v}") for v in available] or [("g", "v1.0", "/x")], MANIFEST)
    return W.resolve_release(state, man).first()


@pytest.mark.parametrize("available,expected", [
    ([], "v4.4"),
    (["v4.5", "v4.6"], "v4.6"),
    (["v4.5", "v4.7"], "v4.5"),
    (["v4.6"], "v4.4"),
    ([f"v4.{m}" for m in range(5, 21)], "v4.14"),
    (["v4.5", "v5.0"], "v4.5"),
    (["v5.0", "v5.1", "v5.3"], "v5.1"),
    ([f"v5.{m}" for m in range(0, 13)], "v5.9"),
    (["v6.0", "v7.0"], "v6.0"),
    (["v5.1"], "v4.4"),
    (["v8.0"], "v4.4"),
    (["v4.5-rc1", "v4.05x"], "v4.4"),
])
def test_release_rule(spark, available, expected):
    row = _resolve(spark, available)
    assert row.next_version == expected
    assert row.to_load is (expected != "v4.4")


def test_never_ingested_feed_loads_its_current_release(spark):
    row = _resolve(spark, [], ingested=False)
    assert row.next_version == "v4.4" and row.to_load is True


def test_null_or_malformed_watermark_keeps_current(spark):
    assert _resolve(spark, ["v1.1"], watermark=None).to_load is False
    assert _resolve(spark, ["v1.1"], watermark="draft").next_version == "draft"


def test_seed_is_idempotent_and_keeps_latest_state(spark):
    early = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    state = spark.createDataFrame([("a", "v1.0", early, None), ("a", "v1.0", NOW, None)], STATE)
    once = W.seed_watermarks(spark, state, [("a", "v9.9"), ("b", "v1.0")], NOW)
    twice = W.seed_watermarks(spark, once, [("a", "v9.9"), ("b", "v1.0")], NOW)
    rows = {r.source_name: r for r in twice.collect()}
    assert set(rows) == {"a", "b"} and twice.count() == 2
    assert rows["a"].version == "v1.0" and rows["b"].last_ingested_at is None


def test_advance_only_loaded_feeds(spark):
    state = spark.createDataFrame([("f", "v4.4", NOW, None), ("g", "v1.0", NOW, NOW)], STATE)
    man = spark.createDataFrame([("f", "v4.5", "/p"), ("g", "v1.1", "/q")], MANIFEST)
    resolved = W.resolve_release(state, man)
    later = NOW + dt.timedelta(days=1)
    rows = {r.source_name: r for r in W.advance_watermark(state, resolved, ["f"], later).collect()}
    assert rows["f"].version == "v4.5" and rows["f"].last_ingested_at is not None
    assert rows["g"].version == "v1.0" and rows["g"].last_checked_at.date() == later.date()


def test_feed_lag_orders_minors_as_integers(spark):
    state = spark.createDataFrame([("f", "v0.9", NOW, NOW), ("h", None, NOW, None)], STATE)
    man = spark.createDataFrame([("f", "v0.10", "/a"), ("f", "v0.11", "/b"), ("f", "v0.9", "/c"),
                                 ("f", "v1.0-rc1", "/d"), ("g", "v2.0", "/e")], MANIFEST)
    rows = {r.source_name: r for r in W.feed_lag(state, man).collect()}
    assert (rows["f"].newest_version, rows["f"].releases_behind) == ("v0.11", 2)
    assert rows["g"].watermark_version is None and rows["g"].releases_behind is None
    assert rows["h"].newest_version is None and rows["h"].releases_behind is None
