"""Reports over editions that lack secure spectra or any rows, labels with leading zeros, and streams of
folder tables. The rows are made up for the tests or taken from the small tables."""

import datetime as dt

from pyspark.sql import functions as F

from skyforge.operators.enrich import build_gold
from skyforge.operators.watermarks import resolve_release
from skyforge.plans import observation_queries as OQ
from skyforge.plans import sky_queries as KQ
from skyforge.plans import spectra_queries as SQ
from skyforge.plans import stream_queries as TQ
from skyforge.sources.catalogue import CatalogueFolder
from skyforge.sources.snapshots import SnapshotStore
from skyforge.streaming.quality_counts import COUNTS_TABLE, observation_stream, run_quality_counts


def _copy(spark, small, folder, **changed):
    for name in ("radio_observations", "spectra_releases"):
        changed.get(name, lambda df: df)(spark.read.parquet(f"{small}/{name}.parquet")).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_edition_without_secure_spectra_keeps_its_row(spark, small, tmp_path):
    no_secure = lambda df: df.withColumn("grade", F.when(F.col("release") == "v4.3", 1.0).otherwise(F.col("grade")))
    folder = _copy(spark, small, tmp_path, spectra_releases=no_secure)
    rows = {r["release"]: r for r in KQ.match_rate_by_release(spark, folder).collect()}
    assert len(rows) == 7 and tuple(rows["v4.3"]) == ("v4.3", 0, 0, None)
    assert all(r["n_total"] > 0 for k, r in rows.items() if k != "v4.3")


def test_funnel_of_an_edition_without_rows(spark, small):
    assert [tuple(r) for r in SQ.spectra_funnel(spark, small, "v9.9").collect()] == [("v9.9", 0, 0, 0)]


def test_leading_zeros_make_no_release_label(spark):
    at = dt.datetime(2024, 1, 1)
    state = spark.createDataFrame([("feed", "v4.4", at, at)], "source_name string, version string, last_checked_at timestamp, last_ingested_at timestamp")
    files = spark.createDataFrame([("a", "feed", "v4.05", at)], "path string, source_name string, version string, published_at timestamp")
    assert resolve_release(state, files).first()["next_version"] == "v4.4"


def test_quality_counts_stream_from_a_folder_table(spark, small, tmp_path):
    folder = _copy(spark, small, tmp_path, radio_observations=lambda df: df.repartition(3))
    assert sorted(TQ.stream_quality_counts(spark, folder).collect(), key=str) == sorted(OQ.qc_failures_by_band(spark, small).collect(), key=str)


def test_previous_keys_are_marked_before_the_one_join_of_the_observations(spark):
    seen = spark.createDataFrame([("a", -99.0, "x"), ("b", -99.0, "x"), ("c", 1.0, "x"), (None, -99.0, "x")], "id_new string, zsp_best_avail double, file string")
    matches = spark.createDataFrame([("a", 2.0, True), ("b", 3.0, True), ("c", 1.1, True)], "id_new string, zgrade double, is_matched boolean").selectExpr(
        "*", "'v4.6' AS catalogue_version", "'r' AS root", "'f' AS file")
    gold = build_gold(seen, matches, spark.createDataFrame([("a",)], "id_new string"))
    assert {r["id_new"]: r["is_newly_added_specz"] for r in gold.collect()} == {"a": False, "b": True, "c": False, None: False}


def test_small_files_share_a_batch_of_the_quality_counts(spark, small, tmp_path):
    rows = CatalogueFolder(spark, small).observations
    rows.repartition(5).write.parquet(str(tmp_path / "rows"))
    store = SnapshotStore(spark, str(tmp_path / "tables"))
    run_quality_counts(spark, observation_stream(spark, str(tmp_path / "rows"), rows.schema), store, str(tmp_path / "checkpoint"))
    assert store.history(COUNTS_TABLE).count() == 1
    assert sorted(store.read(COUNTS_TABLE).collect(), key=str) == sorted(OQ.qc_failures_by_band(spark, small).collect(), key=str)
