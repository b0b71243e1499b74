"""Named jobs over the release watermarks and the bronze landing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyforge.operators import watermarks as W
from skyforge.plans import medallion as M
from skyforge.plans import presets as P
from skyforge.session import new_work_root
from skyforge.sources.catalogue import CatalogueFolder
from skyforge.sources.snapshots import SnapshotStore

RUN_TIME = dt.datetime(2026, 6, 15, tzinfo=dt.timezone.utc)
# Seeds of the control table: feed name and starting release.
SEEDS = [("jwst_spectra", "v4.4"), ("morphology_cat", "v1.0")]


def seed_watermarks(spark: SparkSession, sf_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    """Create the control table and add the absent seed feeds; a present feed keeps its state."""
    cat = CatalogueFolder(spark, sf_dir)
    store = SnapshotStore(spark, new_work_root(spark, "watermarks"))
    store.write(W.seed_watermarks(spark, cat.watermarks, SEEDS, now), P.WATERMARKS)
    return store.read(P.WATERMARKS)


def lookup_watermark(spark: SparkSession, sf_dir: str, feed: str = P.SPECTRA_FEED) -> DataFrame:
    """The feed's last ingested release label (no row when the feed is unknown)."""
    return W.lookup_watermark(CatalogueFolder(spark, sf_dir).watermarks, feed)


def resolve_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each feed's next release from its watermark and the manifest, by the unbroken-run rule."""
    cat = CatalogueFolder(spark, sf_dir)
    return W.resolve_release(cat.watermarks, cat.manifest).select(
        "source_name", "current_version", "next_version", "to_load")


def advance_watermark(spark: SparkSession, sf_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    """The control table after a check in which every due feed loaded: written as a new snapshot."""
    cat = CatalogueFolder(spark, sf_dir)
    store = SnapshotStore(spark, new_work_root(spark, "watermarks"))
    resolved = W.resolve_release(cat.watermarks, cat.manifest)
    due = [r["source_name"] for r in resolved.filter("to_load").select("source_name").collect()]
    store.write(W.advance_watermark(cat.watermarks, resolved, due, now), P.WATERMARKS)
    return store.read(P.WATERMARKS)


def feed_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per feed, how far its watermark lags the newest well-formed release in the manifest."""
    cat = CatalogueFolder(spark, sf_dir)
    return W.feed_lag(cat.watermarks, cat.manifest)


def ingest_if_newer(store: SnapshotStore, state: DataFrame, manifest: DataFrame, load_release,
                    feed: str, now: dt.datetime) -> dict:
    """Check one feed: load its next release only when it differs from the watermark or the
    feed was never ingested; write bronze and the advanced watermark; report what was loaded."""
    resolved = W.resolve_release(state, manifest)
    row = resolved.filter(F.col("source_name") == feed).first()
    loaded = bool(row and row["to_load"])
    rows_loaded = 0
    if loaded:
        sid = store.write(M.stamp_version(load_release(row["next_version"], None), row["next_version"]),
                          P.BRONZE_SPECTRA, {"release": row["next_version"]})
        rows_loaded = store.row_count(P.BRONZE_SPECTRA, sid)
    store.write(W.advance_watermark(state, resolved, [feed] if loaded else [], now), P.WATERMARKS)
    return {"watermark_version": row["current_version"] if row else None,
            "next_version": row["next_version"] if row else None, "loaded": loaded, "rows_loaded": rows_loaded}


BRONZE_INGEST_SQL = """
SELECT objid, ra, dec, file, root, valid, grade, zgrade, effexptm, grating, obs_time, release AS catalogue_version
FROM spectra_releases WHERE release = 'v4.6'
"""


def bronze_ingest(spark: SparkSession, sf_dir: str, now: dt.datetime = RUN_TIME) -> DataFrame:
    """Land the observations unchanged and the spectra release chosen from watermark and
    manifest, stamped with its version; then advance the watermark. Returns the landed edition
    (empty when nothing was due)."""
    cat = CatalogueFolder(spark, sf_dir)
    store = SnapshotStore(spark, new_work_root(spark, "bronze"))
    inputs = M.CatalogueInputs(cat.observations, cat.manifest, cat.load_release, cat.watermarks)
    report = M.land_bronze(store, inputs, now)
    if report.loaded_version is None:
        return cat.stamped_edition("").limit(0)
    return store.read(P.BRONZE_SPECTRA)


INGEST_COUNT_SQL = """
SELECT 'observations' AS dataset, count(*) AS n_rows FROM radio_observations
UNION ALL SELECT 'spectra', count(*) FROM spectra_releases WHERE release = 'v4.6'
"""


def ingest_count(spark: SparkSession, sf_dir: str, edition: str = "v4.6") -> DataFrame:
    """Rows landed in bronze: the observations and the loaded spectra edition, repeats counted."""
    cat = CatalogueFolder(spark, sf_dir)
    obs = cat.observations.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("observations").alias("dataset"), "n_rows")
    spec = cat.edition(edition).agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit("spectra").alias("dataset"), "n_rows")
    return obs.unionByName(spec)
