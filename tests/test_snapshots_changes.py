"""Snapshot store, change detection, upserts and redshift merge rules, on rows built here."""

import tempfile

import pytest
from pyspark.sql import functions as F

from skyforge.functions.redshift import best_available, filled_gap
from skyforge.operators.changes import diff_by_key, pair_changes, upsert_by_key
from skyforge.operators.enrich import build_gold, gap_keys
from skyforge.sources.snapshots import SnapshotNotFound, SnapshotStore


@pytest.fixture()
def store(spark):
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="snapshots-", dir="/tmp"))


def test_snapshots_keep_their_own_schema(spark, store):
    store.write(spark.createDataFrame([(1, "a")], "k int, v string"), "silver.t")
    store.write(spark.createDataFrame([(2,), (3,)], "k int"), "silver.t")
    assert store.read("silver.t").columns == ["k"] and store.read("silver.t").count() == 2
    assert store.read_as_of("silver.t", 0).collect()[0].v == "a"
    hist = store.table_history("silver.t").collect()
    assert [h.snapshot_id for h in hist] == [0, 1] and [h.row_count for h in hist] == [1, 2]
    assert hist[0].written_at <= hist[1].written_at and {h.table_name for h in hist} == {"silver.t"}
    with pytest.raises(SnapshotNotFound):
        store.read_as_of("silver.t", 7)
    with pytest.raises(SnapshotNotFound):
        store.read("silver.other")


def test_failed_write_leaves_latest_snapshot(spark, store):
    store.write(spark.createDataFrame([(1,)], "k int"), "t")
    failing = spark.range(3).select(F.assert_true(F.col("id") < 0).alias("k"))
    with pytest.raises(Exception):
        store.write(failing, "t")
    assert store.latest_snapshot_id("t") == 0 and store.read("t").collect()[0].k == 1


def test_append_only_segments(spark, store):
    store.append(spark.createDataFrame([(1,)], "k int"), "log")
    store.append(spark.createDataFrame([(2,)], "k int"), "log")
    assert sorted(r.k for r in store.read_appended("log").collect()) == [1, 2]
    assert store.read_appended("empty", "k int").count() == 0


@pytest.mark.parametrize("old,new,updated,gap", [
    (-99.0, 2.5, 2.5, True), (1.5, 2.5, 2.5, False), (0.0, 2.5, 2.5, False),
    (None, 2.5, 2.5, None), (1.5, -1.0, -1.0, False), (-99.0, None, -99.0, False),
])
def test_redshift_merge(spark, old, new, updated, gap):
    df = spark.createDataFrame([(old, new)], "zsp_best_avail double, zsp_dja_new double")
    row = df.select(best_available().alias("u"), filled_gap().alias("g")).first()
    assert row.u == updated and row.g is gap


def test_change_detection_across_runs(spark):
    """Sources without a redshift, of which other ones are matched to a spectrum in each run."""
    observations = spark.createDataFrame([(i, -1.0, "image") for i in "ABCN"], "id_new string, zsp_best_avail double, file string")
    schema = "id_new string, zgrade double, catalogue_version string, root string, file string, is_matched boolean"
    runs = [["A", "B"], ["A", "B"], ["B", "C"], ["A", "B", "C"]]
    expected = [{"A", "B"}, set(), {"C"}, {"A"}]
    previous = None
    for ids, want in zip(runs, expected):
        gold = build_gold(observations, spark.createDataFrame([(i, 2.0, "v1.0", "r", "f", True) for i in ids] + [("N", 2.0, "v1.0", "r", "f", False)], schema), previous)
        assert {r.id_new for r in gold.filter("is_newly_added_specz").collect()} == want
        previous = gap_keys(gold)


def test_upsert_is_idempotent(spark):
    schema = "objid double, v string"
    base = spark.createDataFrame([(1.0, "a"), (2.0, "b"), (None, "n")], schema)
    upd = spark.createDataFrame([(2.0, "B"), (None, "N"), (3.0, "c")], schema)
    once = upsert_by_key(base, upd, "objid")
    twice = upsert_by_key(once, upd, "objid")
    want = sorted([(1.0, "a"), (2.0, "B"), (None, "N"), (3.0, "c")], key=str)
    assert sorted(map(tuple, once.collect()), key=str) == want
    assert sorted(map(tuple, twice.collect()), key=str) == want


def test_diffs(spark):
    a = spark.createDataFrame([("f1", 1.0, float("nan")), ("f2", 2.0, None), ("f3", 3.0, 1.0)], "file string, o double, z double")
    b = spark.createDataFrame([("f1", 1.0, float("nan")), ("f2", 2.0, 5.0), ("f4", 4.0, 1.0)], "file string, o double, z double")
    got = {r.file: (r.change, r.o) for r in diff_by_key(a, b, "file", ["o", "z"], "o").collect()}
    assert got == {"f2": ("revised", 2.0), "f3": ("removed", 3.0), "f4": ("added", 4.0)}
    pa = spark.createDataFrame([(1.0, "x", 1.0), (None, "n", None)], "objid double, file string, zgrade double")
    pb = spark.createDataFrame([(1.0, "x", 2.0), (None, "n", None), (5.0, "y", 1.0)], "objid double, file string, zgrade double")
    got = {r.objid: (r.file_a, r.file_b, r.zgrade_a, r.zgrade_b) for r in pair_changes(pa, pb, "objid", ["file", "zgrade"]).collect()}
    assert got == {1.0: ("x", "x", 1.0, 2.0), 5.0: (None, "y", None, 1.0)}


def test_tables_are_compressed_with_zstandard(spark, store):
    store.write(spark.range(1, numPartitions=1), "t")
    assert all(f.endswith(".zstd.parquet") for f in store.read("t").inputFiles())
