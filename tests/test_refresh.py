"""Whole runs of the scheduled refresh on the smallest catalogue tables: release replay, the
gate stopping a run, restarts after a stop, and a run with no new release."""

import dataclasses
import datetime as dt
import glob
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from skyforge.operators.quality import QualityGateError
from skyforge.plans import gold_queries, sky_queries, spectra_queries
from skyforge.plans import medallion as M
from skyforge.plans import presets as P
from skyforge.sources.catalogue import CatalogueFolder
from skyforge.sources.files import TIMESTAMP_FORMAT
from skyforge.sources.snapshots import SnapshotStore

NOW = dt.datetime(2026, 6, 15, tzinfo=dt.timezone.utc)


def _inputs(spark, folder):
    cat = CatalogueFolder(spark, folder)
    return M.CatalogueInputs(cat.observations, cat.manifest, cat.load_release, cat.watermarks)


def _store(spark):
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="refresh-", dir="/tmp"))


def _bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_replay_loads_each_reachable_release_once(spark, small):
    store = _store(spark)
    runs = M.release_replay(store, _inputs(spark, small), NOW)
    assert [r["loaded_version"] for r in runs] == ["v4.6", "v5.1", None]
    assert runs[2]["newly_added_sources"] == 0
    assert [h.row_count for h in store.table_history(P.BRONZE_SPECTRA).collect()] == [
        CatalogueFolder(spark, small).edition(v).count() for v in ("v4.6", "v5.1")]
    wm = store.read(P.WATERMARKS).filter(F.col("source_name") == "jwst_spectra").collect()
    assert len(wm) == 1 and wm[0].version == "v5.1"


def test_first_refresh_equals_gold_of_loaded_edition(spark, small):
    store = _store(spark)
    M.catalogue_refresh(store, _inputs(spark, small), NOW)
    want = gold_queries.gold_frame(spark, small, "v4.6")
    assert _bag(store.read(P.GOLD)) == _bag(want)
    gold = store.read(P.GOLD)
    assert gold.filter(F.col("has_jwst_filled_gap") & ~F.col("is_newly_added_specz")).count() == 0


def test_gate_failure_stops_after_silver_observations(spark, small):
    store = _store(spark)
    with pytest.raises(QualityGateError):
        M.catalogue_refresh(store, _inputs(spark, small), NOW, threshold=0.999)
    assert store.exists(P.SILVER_OBSERVATIONS)
    assert not store.exists(P.SILVER_SPECTRA) and not store.exists(P.CROSSMATCH) and not store.exists(P.GOLD)


def test_corrected_observations_recover_from_a_gate_failure(spark, small):
    store, inputs = _store(spark), _inputs(spark, small)
    bad = dataclasses.replace(inputs, observations=inputs.observations.withColumn("noise", F.lit(-1.0)))
    with pytest.raises(QualityGateError):
        M.catalogue_refresh(store, bad, NOW)
    report = M.catalogue_refresh(store, inputs, NOW + dt.timedelta(hours=1))
    assert report.loaded_version == "v4.6"
    gold = gold_queries.gold_frame(spark, small, "v4.6").persist()
    assert _bag(store.read(P.GOLD)) == _bag(gold)
    # Both runs are on record, the failed one without the counts it did not reach.
    failed, done = M.run_reports(store).orderBy("run_number").collect()
    assert tuple(failed) == (1, "v4.6", 0.0, False) + (None,) * 8
    funnel, rate = spectra_queries.spectra_funnel(spark, small, "v4.6").first(), sky_queries.match_rate(spark, small, "v4.6").first()
    assert (done.run_number, done.edition, done.gate_passed) == (2, "v4.6", True) and 0.9 <= done.pass_rate < 1
    assert tuple(done)[4:] == (*funnel[1:], rate.n_matched, rate.pct_matched, *M.source_coverage(gold).first())


def _deliver(df, path):
    """Write ``df`` as one gzip CSV file."""
    folder = tempfile.mkdtemp(prefix="delivery-", dir="/tmp")
    df.coalesce(1).write.option("header", True).option("compression", "gzip").option("timestampFormat", TIMESTAMP_FORMAT).csv(f"{folder}/csv")
    part, = glob.glob(f"{folder}/csv/part-*.csv.gz")
    shutil.copy(part, path)


def test_refresh_from_delivered_files(spark, small, tmp_path):
    cat, store = CatalogueFolder(spark, small), _store(spark)
    cat.observations.write.option("header", True).csv(str(tmp_path / "observations.csv"))
    releases = tmp_path / "releases"
    releases.mkdir()
    _deliver(cat.edition("v4.5"), releases / "jwst_spectra_v4.5.csv.gz")
    (releases / "jwst_spectra_v4.6.csv.gz").write_bytes(b"not a gzip file")
    (releases / "jwst_spectra_v5.x.csv.gz").write_bytes(b"no release")
    inputs = M.delivered_files(spark, str(tmp_path / "observations.csv"), str(releases), cat.watermarks)
    with pytest.raises(Exception, match="v4.6.csv.gz"):
        M.catalogue_refresh(store, inputs, NOW)
    assert not store.exists(P.BRONZE_SPECTRA) and not store.exists(P.WATERMARKS)
    _deliver(cat.edition("v4.6"), releases / "jwst_spectra_v4.6.csv.gz")
    inputs = M.delivered_files(spark, str(tmp_path / "observations.csv"), str(releases), cat.watermarks)
    assert M.catalogue_refresh(store, inputs, NOW).loaded_version == "v4.6"
    assert _bag(store.read(P.GOLD)) == _bag(gold_queries.gold_frame(spark, small, "v4.6"))
    assert [r.edition for r in M.run_reports(store).orderBy("run_number").collect()] == [None, "v4.6"]


def test_run_without_new_release(spark, small):
    store = _store(spark)
    inputs = _inputs(spark, small)
    M.catalogue_refresh(store, inputs, NOW)
    M.catalogue_refresh(store, inputs, NOW + dt.timedelta(days=1))
    bronze_before = store.latest_snapshot_id(P.BRONZE_SPECTRA)
    later = NOW + dt.timedelta(days=2)
    report = M.catalogue_refresh(store, inputs, later)
    assert report.loaded_version is None
    assert store.latest_snapshot_id(P.BRONZE_SPECTRA) == bronze_before
    wm = store.read(P.WATERMARKS).filter(F.col("source_name") == "jwst_spectra").first()
    assert wm.version == "v5.1" and wm.last_checked_at.date() == later.date()
    assert store.read(P.GOLD).filter(F.col("is_newly_added_specz")).count() == 0
