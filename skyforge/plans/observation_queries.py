"""Named jobs over the radio observations: silver typing and flags, quality reports, gate,
profiles, duplicates and per-source summaries. Each job takes (spark, folder of tables).

The ``*_SQL`` constants state the same results in DuckDB SQL over the raw tables (registered as
views under their names); the tests compare each job with its statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyforge.functions.quality import observation_rules
from skyforge.functions import hull
from skyforge.operators import quality as Q
from skyforge.plans import medallion as M
from skyforge.plans import presets as P
from skyforge.session import new_work_root
from skyforge.sources.catalogue import CatalogueFolder
from skyforge.sources.snapshots import SnapshotStore

# DuckDB statement of silver observations: NaN to null, band as text, the quality flags, and
# the per-source multiplicity and sorted distinct bands.
SILVER_OBSERVATIONS_SQL = """
WITH typed AS (
  SELECT id_new, CAST(srcid AS DOUBLE) AS srcid,
    CASE WHEN CAST(RA_peak_alma AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE RA_peak_alma END AS RA_peak_alma,
    CASE WHEN CAST(DEC_peak_alma AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE DEC_peak_alma END AS DEC_peak_alma,
    CASE WHEN CAST(RA_parent AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE RA_parent END AS RA_parent,
    CASE WHEN CAST(DEC_parent AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE DEC_parent END AS DEC_parent,
    CAST(band AS VARCHAR) AS band, projectID,
    CASE WHEN CAST(frequency AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE frequency END AS frequency,
    CASE WHEN CAST(beam_maj AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE beam_maj END AS beam_maj,
    CASE WHEN CAST(separation_prior AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE separation_prior END AS separation_prior,
    CASE WHEN CAST(flux_peak AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE flux_peak END AS flux_peak,
    CASE WHEN CAST(noise AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE noise END AS noise,
    CASE WHEN CAST(sn AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE sn END AS sn,
    CASE WHEN CAST(flux_aper AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE flux_aper END AS flux_aper,
    CASE WHEN CAST(eflux_aper AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE eflux_aper END AS eflux_aper,
    CASE WHEN CAST(z_phot_eazy AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE z_phot_eazy END AS z_phot_eazy,
    CASE WHEN CAST(zsp_best_avail AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE zsp_best_avail END AS zsp_best_avail,
    file
  FROM radio_observations
), flagged AS (
  SELECT *,
    RA_peak_alma BETWEEN 0 AND 360 AND DEC_peak_alma BETWEEN -90 AND 90 AS qc_valid_coords,
    noise > 0 AS qc_positive_noise,
    CASE WHEN flux_peak > 0 THEN abs(flux_peak / nullif(noise, 0) - sn) < 0.5 ELSE noise > 0 END AS qc_sn_consistent,
    CASE WHEN beam_maj > 0.25 THEN separation_prior < beam_maj * 0.6 ELSE separation_prior < 0.2 END AS qc_separation
  FROM typed
), groups AS (
  SELECT id_new, count(*) AS n_observations,
    coalesce(list_sort(list_distinct(list(band) FILTER (WHERE band IS NOT NULL))), []::VARCHAR[]) AS bands_observed
  FROM typed GROUP BY id_new
)
SELECT f.id_new, srcid, RA_peak_alma, DEC_peak_alma, RA_parent, DEC_parent, band, projectID, frequency, beam_maj,
  separation_prior, flux_peak, noise, sn, flux_aper, eflux_aper, z_phot_eazy, zsp_best_avail, file,
  qc_valid_coords, qc_positive_noise, qc_sn_consistent, qc_separation,
  qc_valid_coords AND qc_positive_noise AND qc_sn_consistent AND qc_separation AS qc_all_pass,
  z_phot_eazy > 0 AS qc_eazypy_pass, zsp_best_avail > 0 AS qc_zspec,
  g.n_observations, g.n_observations > 1 AS has_multiple_observations, g.bands_observed
FROM flagged f JOIN groups g ON f.id_new IS NOT DISTINCT FROM g.id_new
"""


def silver_observations_frame(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver observations of the folder's table, without writing or gating."""
    return M.silver_observations(CatalogueFolder(spark, sf_dir).observations)


def _flagged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The silver rows and flags without the per-source columns, for flag-only reports."""
    return M.flag_observations(CatalogueFolder(spark, sf_dir).observations)




def silver_observations_job(spark: SparkSession, sf_dir: str, threshold: float = P.GATE_THRESHOLD) -> DataFrame:
    """Land the observations, write silver observations, then apply the quality gate (which
    raises after the write when it fails). Returns the committed silver table."""
    store = SnapshotStore(spark, new_work_root(spark, "silver_observations"))
    store.write(CatalogueFolder(spark, sf_dir).observations, P.BRONZE_OBSERVATIONS)
    M.run_silver_observations(store, threshold)
    return store.read(P.SILVER_OBSERVATIONS)


QC_SUMMARY_SQL = f"""
WITH silver AS ({SILVER_OBSERVATIONS_SQL}), c AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE qc_all_pass) AS passed FROM silver)
SELECT total, passed, total - passed AS failed,
  CASE WHEN total > 0 THEN 100.0 * passed / total END AS pct_passed,
  CASE WHEN total > 0 THEN 100.0 * (total - passed) / total END AS pct_failed
FROM c
"""


def qc_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Observations passing every gating rule, failures as the remainder, with percentages."""
    return Q.qc_summary(_flagged(spark, sf_dir))


QC_FAILURE_BREAKDOWN_SQL = f"""
WITH silver AS ({SILVER_OBSERVATIONS_SQL})
SELECT count(*) FILTER (WHERE NOT qc_valid_coords) AS fail_coords,
  count(*) FILTER (WHERE NOT qc_positive_noise) AS fail_noise,
  count(*) FILTER (WHERE NOT qc_sn_consistent) AS fail_sn_consistency,
  count(*) FILTER (WHERE NOT qc_separation) AS fail_separation,
  count(*) FILTER (WHERE NOT qc_eazypy_pass) AS fail_eazypy,
  count(*) FILTER (WHERE NOT qc_zspec) AS fail_zspec
FROM silver
"""


def qc_failure_breakdown(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per rule, observations whose verdict is false (null verdicts are not failures)."""
    return Q.qc_failure_breakdown(_flagged(spark, sf_dir), observation_rules())


def _failures_by_sql(key: str) -> str:
    return f"""
WITH silver AS ({SILVER_OBSERVATIONS_SQL})
SELECT {key}, count(*) AS n_rows, count(*) FILTER (WHERE qc_all_pass) AS n_passed,
  count(*) FILTER (WHERE NOT qc_valid_coords) AS fail_coords,
  count(*) FILTER (WHERE NOT qc_positive_noise) AS fail_noise,
  count(*) FILTER (WHERE NOT qc_sn_consistent) AS fail_sn_consistency,
  count(*) FILTER (WHERE NOT qc_separation) AS fail_separation,
  count(*) FILTER (WHERE NOT qc_eazypy_pass) AS fail_eazypy,
  count(*) FILTER (WHERE NOT qc_zspec) AS fail_zspec
FROM silver GROUP BY {key}
"""


QC_FAILURES_BY_PROJECT_SQL = _failures_by_sql("projectID")
QC_FAILURES_BY_BAND_SQL = _failures_by_sql("band")


def qc_failures_by_project(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts and per-rule failures per observing project, to find projects with bad data."""
    return Q.qc_failures_by(_flagged(spark, sf_dir), "projectID", observation_rules())


def qc_failures_by_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts and per-rule failures per receiver band."""
    return Q.qc_failures_by(_flagged(spark, sf_dir), "band", observation_rules())


QUALITY_GATE_SQL = f"""
WITH silver AS ({SILVER_OBSERVATIONS_SQL}), c AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE qc_all_pass) AS passed FROM silver)
SELECT total, CASE WHEN total > 0 THEN passed / total END AS pass_rate, 0.90 AS threshold,
  coalesce(CASE WHEN total > 0 THEN passed / total END >= 0.90, false) AS passed
FROM c
"""


def quality_gate(spark: SparkSession, sf_dir: str, threshold: float = P.GATE_THRESHOLD) -> DataFrame:
    """Write silver observations, then give the one-row verdict whether the all-pass rate reaches the
    threshold (0.90 by default); raises with the rate when it does not."""
    store = SnapshotStore(spark, new_work_root(spark, "gate"))
    store.write(CatalogueFolder(spark, sf_dir).observations, P.BRONZE_OBSERVATIONS)
    verdict = M.run_silver_observations(store, threshold)["gate"]
    return spark.createDataFrame([tuple(verdict[c] for c in ("total", "pass_rate", "threshold", "passed"))],
                                 "total bigint, pass_rate double, threshold double, passed boolean")


RECONCILE_COUNTS_SQL = f"""
WITH silver AS ({SILVER_OBSERVATIONS_SQL})
SELECT (SELECT count(*) FROM radio_observations) AS bronze_rows, (SELECT count(*) FROM silver) AS silver_rows,
  (SELECT count(*) FROM radio_observations) = (SELECT count(*) FROM silver) AS counts_match
"""


def reconcile_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bronze and silver observation row counts and whether they agree; never fails."""
    store = SnapshotStore(spark, new_work_root(spark, "counts"))
    store.write(CatalogueFolder(spark, sf_dir).observations, P.BRONZE_OBSERVATIONS)
    store.write(M.silver_observations(store.read(P.BRONZE_OBSERVATIONS)), P.SILVER_OBSERVATIONS)
    return Q.reconcile_counts(store.read(P.BRONZE_OBSERVATIONS), store.read(P.SILVER_OBSERVATIONS))


def _profile_sql() -> str:
    parts = [
        f"SELECT '{c}' AS column_name, count({c}) AS n, avg({c}) AS mean, stddev_samp({c}) AS stddev, "
        f"min({c}) AS min, max({c}) AS max FROM silver"
        for c in P.PROFILE_COLUMNS
    ]
    return f"WITH silver AS ({SILVER_OBSERVATIONS_SQL})\n" + "\nUNION ALL\n".join(parts)


PROFILE_OBSERVATIONS_SQL = _profile_sql()


def profile_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of every numeric observation column."""
    return Q.profile(_flagged(spark, sf_dir), P.PROFILE_COLUMNS)


MULTI_OBSERVED_COUNT_SQL = """
WITH g AS (SELECT id_new, count(*) AS n FROM radio_observations GROUP BY id_new)
SELECT count(*) AS n_sources, count(*) FILTER (WHERE n > 1) AS n_multi_observed FROM g
"""


def multi_observed_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct sources (null as one) and those observed more than once."""
    per_source = CatalogueFolder(spark, sf_dir).observations.groupBy("id_new").agg(F.count(F.lit(1)).alias("n"))
    return per_source.agg(F.count(F.lit(1)).alias("n_sources"), F.count_if(F.col("n") > 1).alias("n_multi_observed"))


UNIQUE_PRIORS_SQL = """
WITH t AS (
  SELECT id_new, CASE WHEN CAST(RA_parent AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE RA_parent END AS ra,
    CASE WHEN CAST(DEC_parent AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE DEC_parent END AS dec FROM radio_observations)
SELECT id_new, min({'a': ra, 'd': dec}) FILTER (WHERE ra IS NOT NULL AND dec IS NOT NULL).a AS RA_parent,
  min({'a': ra, 'd': dec}) FILTER (WHERE ra IS NOT NULL AND dec IS NOT NULL).d AS DEC_parent
FROM t GROUP BY id_new
"""


def unique_priors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One reference position per source (smallest RA, then Dec), whatever its quality flags."""
    return M.unique_priors(M.type_observations(CatalogueFolder(spark, sf_dir).observations))


DEDUP_SUMMARY_SQL = """
SELECT count(*) AS rows_before, (SELECT count(*) FROM (SELECT DISTINCT id_new FROM radio_observations)) AS rows_after
FROM radio_observations
"""


def dedup_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Observation rows before and after reducing to one prior per source."""
    typed = M.type_observations(CatalogueFolder(spark, sf_dir).observations)
    per_source = typed.groupBy("id_new").agg(F.count(F.lit(1)).alias("n"))
    return per_source.agg(F.sum("n").cast("bigint").alias("rows_before"), F.count(F.lit(1)).alias("rows_after")) \
        .select(F.coalesce("rows_before", F.lit(0)).cast("bigint").alias("rows_before"), "rows_after")


EXACT_DUPLICATE_OBSERVATIONS_SQL = """
SELECT id_new, srcid, RA_peak_alma, DEC_peak_alma, RA_parent, DEC_parent, band, projectID, frequency, beam_maj,
  separation_prior, flux_peak, noise, sn, flux_aper, eflux_aper, z_phot_eazy, zsp_best_avail, file, count(*) AS n_copies
FROM radio_observations
GROUP BY ALL HAVING count(*) >= 2
"""


def exact_duplicate_observations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Observation rows stored more than once, identical in every column (null = null, NaN = NaN)."""
    obs = CatalogueFolder(spark, sf_dir).observations
    return obs.groupBy(*obs.columns).agg(F.count(F.lit(1)).alias("n_copies")).filter(F.col("n_copies") >= 2)


APPROX_DISTINCT_SOURCES_SQL = """
SELECT projectID, count(*) AS n_rows, count(DISTINCT id_new) AS approx_sources
FROM radio_observations GROUP BY projectID
"""


def approx_distinct_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and an estimate of distinct sources (HyperLogLog++, about 1% relative error) per project."""
    obs = CatalogueFolder(spark, sf_dir).observations
    return obs.groupBy("projectID").agg(
        F.count(F.lit(1)).alias("n_rows"), F.approx_count_distinct("id_new", rsd=0.01).alias("approx_sources"))


BAND_COMBINATIONS_SQL = """
WITH g AS (
  SELECT id_new, coalesce(array_to_string(list_sort(list_distinct(list(CAST(band AS VARCHAR))
      FILTER (WHERE band IS NOT NULL))), ','), '') AS bands
  FROM radio_observations GROUP BY id_new)
SELECT bands, count(*) AS n_sources FROM g GROUP BY bands
"""


def band_combinations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many sources were observed in each combination of receiver bands."""
    obs = M.type_observations(CatalogueFolder(spark, sf_dir).observations)
    per_source = obs.groupBy("id_new").agg(F.sort_array(F.collect_set("band")).alias("b"))
    return per_source.groupBy(F.array_join("b", ",").alias("bands")).agg(F.count(F.lit(1)).alias("n_sources"))


COMBINED_BAND_FLUXES_SQL = f"""
WITH silver AS ({SILVER_OBSERVATIONS_SQL}), used AS (
  SELECT DISTINCT * FROM silver WHERE qc_all_pass AND id_new IS NOT NULL AND band IS NOT NULL AND flux_peak IS NOT NULL
), sums AS (
  SELECT id_new, band, count(*) AS n_measurements, sum(flux_peak / noise ** 2) / sum(1 / noise ** 2) AS flux,
    1 / sqrt(sum(1 / noise ** 2)) AS noise
  FROM used GROUP BY id_new, band)
SELECT *, flux / noise AS sn FROM sums
"""


def combined_band_fluxes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One flux per source and receiver band for spectral energy fits: the mean of its passing
    measurements weighted by 1 / noise^2. A row stored twice is one measurement."""
    used = _flagged(spark, sf_dir).filter(
        F.col("qc_all_pass") & F.col("id_new").isNotNull() & F.col("band").isNotNull() & F.col("flux_peak").isNotNull()).distinct()
    weight = 1 / (F.col("noise") * F.col("noise"))
    sums = used.groupBy("id_new", "band").agg(
        F.count("*").alias("n_measurements"), F.sum(weight).alias("weight"), F.sum(F.col("flux_peak") * weight).alias("weighted"),
        F.max("flux_peak").alias("single"), F.min("noise").alias("least"))
    # A single measurement stays exactly as it is, and rounding never lifts the noise above the smallest.
    flux = F.when(F.col("n_measurements") == 1, F.col("single")).otherwise(F.col("weighted") / F.col("weight"))
    noise = F.when(F.col("n_measurements") == 1, F.col("least")).otherwise(F.least("least", 1 / F.sqrt("weight")))
    return sums.select("id_new", "band", "n_measurements", flux.alias("flux"), noise.alias("noise")).withColumn("sn", F.col("flux") / F.col("noise"))


# --------------------------------------------------------------------- inconsistent priors

def inconsistent_priors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sources whose rows disagree on the prior position: number of distinct positions and the
    largest great-circle offset between any two of them.

    Positions are de-duplicated first (map-side), then each source's positions are split into
    salted shares so that no single task gathers a hot source; each share is reduced to its
    convex hull, and the diameter is taken over the union of the hulls (the farthest pair of a
    point set always lies on its hull)."""
    obs = CatalogueFolder(spark, sf_dir).observations
    pos = obs.select(
        "id_new", F.when(~F.isnan("RA_parent"), F.col("RA_parent")).alias("ra"),
        F.when(~F.isnan("DEC_parent"), F.col("DEC_parent")).alias("dec"),
    ).filter(F.col("id_new").isNotNull() & F.col("ra").isNotNull() & F.col("dec").isNotNull()).distinct()
    counts = pos.groupBy("id_new").agg(F.count(F.lit(1)).alias("k")).filter(F.col("k") >= 2)
    multi = pos.join(counts.select("id_new"), "id_new")
    salted = multi.withColumn("salt", F.pmod(F.hash("ra", "dec"), F.lit(hull.SALTS)))
    hulls = salted.groupBy("id_new", "salt").applyInPandas(hull.partial_hull, hull.PARTIAL_SCHEMA)
    return hulls.groupBy("id_new").applyInPandas(hull.diameter, hull.DIAMETER_SCHEMA)
