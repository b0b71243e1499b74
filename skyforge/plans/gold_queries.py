"""Named jobs over gold: enrichment with change flags, filled gaps, coverage, per-source
summaries and redshift changes between editions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyforge.operators.enrich import filled_gap_counts, matched_dimension, redshifts_per_source
from skyforge.operators.groups import top_per_key
from skyforge.operators.ranks import exact_medians
from skyforge.operators.reports import preview, sort_by_key
from skyforge.operators.skyjoin import crossmatch
from skyforge.plans import medallion as M
from skyforge.plans import presets as P
from skyforge.plans.spectra_queries import silver_spectra_all_editions
from skyforge.session import materialize, new_work_root
from skyforge.sources.catalogue import CatalogueFolder
from skyforge.sources.snapshots import SnapshotStore

CURRENT_EDITION = "v5.1"
PREVIOUS_EDITION = "v4.6"


def gold_frame(spark: SparkSession, sf_dir: str, edition: str, previous: str | None = None,
               one_per_source: bool = False) -> DataFrame:
    """Gold for one edition, with sources newly filled relative to the gold of ``previous``."""
    cat = CatalogueFolder(spark, sf_dir)
    silver_obs, priors = M.silver_observations(cat.observations), M.index_priors(M.type_observations(cat.observations))

    def xm_for(ed: str) -> DataFrame:
        return M.silver_crossmatch(M.silver_spectra(cat.stamped_edition(ed)), priors)

    prev_keys = None
    if previous is not None:
        prev_keys = filled_gap_counts(silver_obs, matched_dimension(xm_for(previous))).select("id_new")
    return M.gold(silver_obs, xm_for(edition), prev_keys, one_per_source)


def gold_enrich(spark: SparkSession, sf_dir: str, edition: str = CURRENT_EDITION,
                previous: str | None = PREVIOUS_EDITION) -> DataFrame:
    """Gold for ``edition`` written after the gold of ``previous``: every silver observation
    joined to its matched spectra, best redshift, filled-gap flag, and sources newly filled since
    the previous gold snapshot (read before the new write)."""
    cat = CatalogueFolder(spark, sf_dir)
    store = SnapshotStore(spark, new_work_root(spark, "gold"))
    store.write(M.silver_observations(cat.observations), P.SILVER_OBSERVATIONS)
    priors = M.index_priors(store.read(P.SILVER_OBSERVATIONS))  # both editions are matched against the same
    for ed in ([previous] if previous else []) + [edition]:
        store.write(M.silver_spectra(cat.stamped_edition(ed)), P.SILVER_SPECTRA)
        M.run_crossmatch(store, priors=priors)
        M.run_gold(store)
    return store.read(P.GOLD)


def gold_one_per_source(spark: SparkSession, sf_dir: str, edition: str = PREVIOUS_EDITION) -> DataFrame:
    """Gold with only each source's closest matched spectrum, so one row per observation."""
    return gold_frame(spark, sf_dir, edition, None, one_per_source=True)


def filled_gap_sources(spark: SparkSession, sf_dir: str, edition: str = PREVIOUS_EDITION) -> DataFrame:
    """Sources that gained a valid redshift they lacked, with their filled-gap gold rows (counted
    from per-source aggregates, without materializing gold)."""
    cat = CatalogueFolder(spark, sf_dir)
    typed_obs = M.type_observations(cat.observations)
    xm = M.silver_crossmatch(M.silver_spectra(cat.stamped_edition(edition)), typed_obs)
    return filled_gap_counts(typed_obs, matched_dimension(xm))


def redshift_coverage(spark: SparkSession, sf_dir: str, edition: str = CURRENT_EDITION, previous: str = PREVIOUS_EDITION) -> DataFrame:
    """Distinct sources (null as one) newly added, with a valid original, and with a valid updated redshift."""
    cat = CatalogueFolder(spark, sf_dir)
    observations = M.type_observations(cat.observations)
    priors = M.index_priors(observations)
    before, now = (matched_dimension(M.silver_crossmatch(M.silver_spectra(cat.stamped_edition(ed)), priors)) for ed in (previous, edition))
    held = filled_gap_counts(observations, before).select(F.col("id_new").alias("held"))
    sources = redshifts_per_source(observations, now).join(held, F.col("id_new") == F.col("held"), "left")
    return sources.agg(F.count_if(F.col("has_gap") & F.col("held").isNull()).alias("n_new"), F.count_if("has_original").alias("n_original"),
                       F.count_if("has_updated").alias("n_updated"))


def rows_per_source(spark: SparkSession, sf_dir: str, edition: str = CURRENT_EDITION) -> DataFrame:
    """Gold rows per source, ordered by source id (binary text order, null first)."""
    cat = CatalogueFolder(spark, sf_dir)
    observations = M.type_observations(cat.observations)
    xm = M.silver_crossmatch(M.silver_spectra(cat.stamped_edition(edition)), observations)
    return sort_by_key(redshifts_per_source(observations, matched_dimension(xm)).select("id_new", "n_rows"), "id_new")


PREVIEW_COLUMNS = ["id_new", "projectID", "band", "file", "zsp_dja_new", "zsp_best_avail", "zsp_best_avail_updated",
                   "dja_updated_version"]


def filled_gap_preview(spark: SparkSession, sf_dir: str, n: int = 15) -> DataFrame:
    """The first ``n`` filled-gap gold rows in a fixed order, for inspection."""
    g = gold_frame(spark, sf_dir, PREVIOUS_EDITION)
    return preview(g.select(*PREVIEW_COLUMNS, "has_jwst_filled_gap"), n, PREVIEW_COLUMNS,
                   where=F.col("has_jwst_filled_gap")).select(*PREVIEW_COLUMNS)


def source_summary(spark: SparkSession, sf_dir: str, edition: str = PREVIOUS_EDITION) -> DataFrame:
    """One row per source: observations, bands, matched spectra, largest original redshift,
    the closest matched spectrum's redshift, and whether a gap was filled."""
    cat = CatalogueFolder(spark, sf_dir)
    silver_obs = M.silver_observations(cat.observations)
    xm = M.silver_crossmatch(M.silver_spectra(cat.stamped_edition(edition)), silver_obs)
    obs = silver_obs.filter(F.col("id_new").isNotNull()).groupBy("id_new").agg(
        F.max("n_observations").alias("n_observations"), F.any_value("bands_observed").alias("bands_observed"),
        F.max("zsp_best_avail").alias("zsp_best_avail"))
    matched = xm.filter(F.col("is_matched") & F.col("id_new").isNotNull())
    closest = top_per_key(matched.select("id_new", "separation_arcsec", "file", "zgrade"), "id_new",
                          [("separation_arcsec", "asc"), ("file", "asc")])
    counts = matched.groupBy("id_new").agg(F.count(F.lit(1)).alias("n_matched_spectra"))
    gaps = filled_gap_counts(silver_obs, matched_dimension(xm)).select("id_new", F.lit(True).alias("has_filled_gap"))
    out = (obs.join(counts, "id_new", "left").join(closest.select("id_new", F.col("zgrade").alias("best_new_z")),
                                                   "id_new", "left").join(gaps, "id_new", "left"))
    return out.select("id_new", "n_observations", "bands_observed",
                      F.coalesce("n_matched_spectra", F.lit(0)).cast("bigint").alias("n_matched_spectra"),
                      "zsp_best_avail", "best_new_z", F.coalesce("has_filled_gap", F.lit(False)).alias("has_filled_gap"))


def redshift_changes_between_releases(spark: SparkSession, sf_dir: str, a: str = PREVIOUS_EDITION,
                                      b: str = CURRENT_EDITION) -> DataFrame:
    """Sources whose new spectroscopic redshift (largest over their gold rows) differs between
    the gold of two editions.

    A source's gold rows carry exactly its matched spectra's redshifts, so the largest one is
    taken from the matched cross-match rows directly, without building either gold table."""
    cat = CatalogueFolder(spark, sf_dir)
    silver_obs = M.type_observations(cat.observations)
    priors = M.index_priors(silver_obs)
    ids = silver_obs.filter(F.col("id_new").isNotNull()).select("id_new").distinct()

    def z(ed: str, name: str) -> DataFrame:
        xm = M.silver_crossmatch(M.silver_spectra(cat.stamped_edition(ed)), priors)
        return xm.filter(F.col("is_matched") & F.col("id_new").isNotNull()).groupBy("id_new").agg(
            F.max("zgrade").alias(name))

    j = ids.join(z(a, "z_a"), "id_new", "left").join(z(b, "z_b"), "id_new", "left")
    return j.filter(~F.col("z_a").eqNullSafe(F.col("z_b"))).select("id_new", "z_a", "z_b")


def remeasured_redshifts(spark: SparkSession, sf_dir: str, edition: str = PREVIOUS_EDITION) -> DataFrame:
    """Sources with a valid redshift that got a new one, by spectrum: the relative change, and whether the
    new value means none and so hides the valid one. Gold rows are counted as pairs of observations
    and spectra, from two aggregates, without building gold."""
    observations = M.type_observations(CatalogueFolder(spark, sf_dir).observations)
    spectra = M.silver_spectra(CatalogueFolder(spark, sf_dir).stamped_edition(edition))
    new = M.silver_crossmatch(spectra, observations).filter(F.col("is_matched") & F.col("zgrade").isNotNull()).groupBy(
        "id_new", "file", F.col("zgrade").alias("zsp_dja_new")).agg(F.count("*").alias("n_spectra"))
    old = observations.filter("zsp_best_avail > 0").groupBy("id_new", "zsp_best_avail").agg(F.count("*").alias("n_observations"))
    lost = F.col("zsp_dja_new") <= 0
    change = (F.col("zsp_dja_new") - F.col("zsp_best_avail")) / (1 + F.col("zsp_best_avail"))
    return old.join(new, "id_new").select(
        "id_new", "file", "zsp_best_avail", "zsp_dja_new", lost.alias("is_lost"), F.when(~lost, change).alias("relative_change"),
        (F.col("n_observations") * F.col("n_spectra")).alias("n_rows"))


def split_source_keys(spark: SparkSession, sf_dir: str, edition: str = PREVIOUS_EDITION) -> DataFrame:
    """Sources whose key is stored in several spellings (blanks at the ends, upper and lower case), and the
    rows that gold leaves without a spectrum because another spelling was matched."""
    observations = CatalogueFolder(spark, sf_dir).observations
    spectra = M.silver_spectra(CatalogueFolder(spark, sf_dir).stamped_edition(edition))
    matched = M.silver_crossmatch(spectra, M.type_observations(observations)).filter("is_matched").select("id_new").distinct()
    common = F.translate(F.trim("id_new"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    spellings = observations.filter(F.col("id_new").isNotNull()).groupBy("id_new").agg(F.count("*").alias("n")).join(
        matched.withColumn("matched", F.lit(True)), "id_new", "left")
    missed = F.sum(F.when(F.col("matched").isNull(), F.col("n")).otherwise(0))
    sources = spellings.groupBy(common.alias("source_key")).agg(
        F.sort_array(F.collect_list("id_new")).alias("spellings"), F.sum("n").alias("n_rows"),
        F.when(F.count("matched") > 0, missed).otherwise(0).alias("n_missed_rows"))
    return sources.filter(F.size("spellings") > 1)


def gold_history_diff(spark: SparkSession, sf_dir: str, a: str = PREVIOUS_EDITION, b: str = CURRENT_EDITION) -> DataFrame:
    """Pairs of observation and matched spectrum that were added, removed or revised between the gold of
    two editions.

    The observations are the same in both, so the matched spectra are compared first, by source and file,
    and only sources with a change meet their observations. Both editions are cross-matched in one pass."""
    observations = M.type_observations(CatalogueFolder(spark, sf_dir).observations)
    both = silver_spectra_all_editions(spark, sf_dir).filter(F.col("catalogue_version").isin(a, b)).select(
        F.struct("catalogue_version", "objid").alias("probe"), "catalogue_version", "ra", "dec", "file", "root", "zgrade")
    matched = crossmatch(both, M.unique_priors(observations), P.MATCH_TOLERANCE_ARCSEC, probe_key="probe").filter("is_matched")

    def held(edition: str) -> list:
        here = F.col("catalogue_version") == edition
        return [F.count_if(here), F.max(F.when(here, F.struct("zgrade", "root")))]

    (n_before, before), (n_after, after) = held(a), held(b)
    pairs = matched.groupBy("id_new", "file").agg(n_before.alias("n_before"), before.alias("before"), n_after.alias("n_after"), after.alias("after"))
    change = F.when(F.col("n_before") == 0, "added").when(F.col("n_after") == 0, "removed").otherwise("revised")
    changed = pairs.filter(~F.col("before").eqNullSafe(F.col("after"))).select(
        F.col("id_new").alias("source"), "file", change.alias("change"), F.when(F.col("n_after") > 0, F.col("n_after")).otherwise(F.col("n_before")).alias("n"),
        F.col("before.zgrade").alias("z_before"), F.col("after.zgrade").alias("z_after"),
        F.col("before.root").alias("root_before"), F.col("after.root").alias("root_after"))
    keys = [c for c in observations.columns if c != "file"]
    # Equal observations are counted before the join, which can then split a source with many of them.
    rows = observations.groupBy(*keys).agg(F.count("*").alias("n_copies")).join(changed, F.col("id_new") == F.col("source"))
    return rows.select(*keys, "file", "change", (F.col("n_copies") * F.col("n")).alias("n_rows"), "z_before", "z_after", "root_before", "root_after")


def photoz_accuracy(spark: SparkSession, sf_dir: str, edition: str = PREVIOUS_EDITION) -> DataFrame:
    """How well photometric redshifts agree with the new spectroscopic ones, for each whole number of redshift:
    the median relative error, its scatter (from the median distance to that median) and the share of gross errors.

    A source counts once for each spectrum and photometric value, however often it was observed."""
    cat = CatalogueFolder(spark, sf_dir)
    observations = M.type_observations(cat.observations)
    matched = matched_dimension(M.silver_crossmatch(M.silver_spectra(cat.stamped_edition(edition)), observations))
    is_number = (F.col("zsp_dja_new") > 0) & (F.col("zsp_dja_new") < float("inf"))
    spectra = matched.filter(is_number).drop("dja_updated_version", "root").distinct()
    photometric = observations.filter("z_phot_eazy > 0").select("id_new", "z_phot_eazy").distinct()
    errors = photometric.join(spectra, "id_new").select(
        F.floor("zsp_dja_new").cast("int").alias("z_from"), ((F.col("z_phot_eazy") - F.col("zsp_dja_new")) / (1 + F.col("zsp_dja_new"))).alias("dz"))
    errors, _ = materialize(errors, "redshift_errors")
    bias = exact_medians(errors, ["z_from"], "dz").withColumnRenamed("median", "bias")
    bias, _ = materialize(bias, "redshift_bias")  # one row for each whole redshift
    distances = errors.join(bias, "z_from").select("z_from", F.abs(F.col("dz") - F.col("bias")).alias("distance"))
    scatter = exact_medians(distances, ["z_from"], "distance").select("z_from", (1.4826 * F.col("median")).alias("scatter"))
    outliers = errors.groupBy("z_from").agg(F.avg((F.abs("dz") > 0.15).cast("double")).alias("outlier_fraction"))
    return bias.join(scatter, "z_from").join(outliers, "z_from").select("z_from", "n", "bias", "scatter", "outlier_fraction")
