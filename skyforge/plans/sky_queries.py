"""Named jobs over the cross-match of primary spectra with source priors: the cross-match table,
radius searches, match rates per edition, separation distributions and shared priors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyforge.functions.sky import moved_position, offset_arcsec, valid_position
from skyforge.operators.components import connected_components
from skyforge.operators.ranks import exact_medians
from skyforge.operators.skyjoin import (SEPARATION, crossmatch, nearest_candidates, nearest_within_radius, pairs_within_radius,
                                        valid_reference_points)
from skyforge.plans import medallion as M
from skyforge.plans import presets as P
from skyforge.plans.spectra_queries import DEFAULT_EDITION, silver_spectra_all_editions
from skyforge.session import new_work_root
from skyforge.sources.catalogue import CatalogueFolder
from skyforge.sources.snapshots import SnapshotStore


def _inputs(spark: SparkSession, sf_dir: str, edition: str):
    """Primary spectra of an edition, and typed observations (the priors need nothing more)."""
    cat = CatalogueFolder(spark, sf_dir)
    typed_obs = M.type_observations(cat.observations)
    spectra = M.silver_spectra(cat.stamped_edition(edition))
    return spectra, typed_obs


def crossmatch_frame(spark: SparkSession, sf_dir: str, edition: str = DEFAULT_EDITION) -> DataFrame:
    spectra, silver_obs = _inputs(spark, sf_dir, edition)
    return M.silver_crossmatch(spectra, silver_obs)


def silver_crossmatch_job(spark: SparkSession, sf_dir: str, edition: str = DEFAULT_EDITION) -> DataFrame:
    """Write the cross-match table for one edition: every primary spectrum with its nearest valid
    prior however far, the separation in arcsec and the 0.5 arcsec match flag."""
    cat = CatalogueFolder(spark, sf_dir)
    store = SnapshotStore(spark, new_work_root(spark, "crossmatch"))
    store.write(M.silver_observations(cat.observations), P.SILVER_OBSERVATIONS)
    store.write(M.silver_spectra(cat.stamped_edition(edition)), P.SILVER_SPECTRA)
    M.run_crossmatch(store)
    return store.read(P.CROSSMATCH)


def _radius_inputs(spark: SparkSession, sf_dir: str, edition: str):
    spectra, silver_obs = _inputs(spark, sf_dir, edition)
    return spectra.select("objid", "ra", "dec"), M.unique_priors(silver_obs)


def nearest_prior_within_radius(spark: SparkSession, sf_dir: str, edition: str = DEFAULT_EDITION,
                                radius_arcsec: float = P.MATCH_TOLERANCE_ARCSEC) -> DataFrame:
    """Per primary spectrum, its nearest valid prior closer than the radius; others left out."""
    probes, priors = _radius_inputs(spark, sf_dir, edition)
    return nearest_within_radius(probes, priors, radius_arcsec)


def sky_separation_pairs(spark: SparkSession, sf_dir: str, edition: str = DEFAULT_EDITION,
                         radius_arcsec: float = 2.0) -> DataFrame:
    """All pairs of primary spectrum and valid prior closer than the radius, with their separation."""
    probes, priors = _radius_inputs(spark, sf_dir, edition)
    return pairs_within_radius(probes, priors, radius_arcsec)


def _rate(xm: DataFrame, by: list[str]) -> DataFrame:
    g = xm.groupBy(*by) if by else xm
    agg = g.agg(
        F.count_if(F.col("is_matched")).alias("n_matched"), F.count(F.lit(1)).alias("n_total"),
        F.count_distinct(F.when(F.col("is_matched"), F.col("id_new"))).alias("n_matched_sources"),
    )
    return agg.withColumn("pct_matched", F.when(F.col("n_total") > 0, 100.0 * F.col("n_matched") / F.col("n_total")))


def match_rate(spark: SparkSession, sf_dir: str, edition: str = DEFAULT_EDITION) -> DataFrame:
    """Matched primary spectra out of all, with a percentage and the distinct matched sources."""
    return _rate(crossmatch_frame(spark, sf_dir, edition), []).select(
        "n_matched", "n_total", "pct_matched", "n_matched_sources")


def match_rate_by_release(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match rate of every edition, from one cross-match of all editions' primary spectra
    (the probe key is the (edition, object) pair)."""
    cat = CatalogueFolder(spark, sf_dir)
    priors = M.unique_priors(M.type_observations(cat.observations))
    spectra = silver_spectra_all_editions(spark, sf_dir).select(
        F.struct("catalogue_version", "objid").alias("probe"), "catalogue_version", "ra", "dec")
    xm = crossmatch(spectra, priors, P.MATCH_TOLERANCE_ARCSEC, probe_key="probe")
    rates = _rate(xm, ["catalogue_version"]).withColumnRenamed("catalogue_version", "release")
    # An edition without a primary spectrum still has its row.
    none = F.lit(0).cast("bigint")
    return cat.spectra_releases.select("release").distinct().join(rates, "release", "left").select(
        "release", F.coalesce("n_total", none).alias("n_total"), F.coalesce("n_matched", none).alias("n_matched"), "pct_matched")


def approx_separation_quantiles(spark: SparkSession, sf_dir: str, edition: str = DEFAULT_EDITION) -> DataFrame:
    """Approximate 0.5, 0.9 and 0.99 quantiles of matched separations (rank error below 1e-4)."""
    xm = crossmatch_frame(spark, sf_dir, edition).filter(F.col("is_matched"))
    qs = [0.5, 0.9, 0.99]
    agg = xm.agg(F.percentile_approx(SEPARATION, qs, 10000).alias("v"))
    return agg.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                            F.coalesce(F.col("v"), F.array(*[F.lit(None).cast("double")] * 3))
                                            .alias(SEPARATION))))


def separation_histogram(spark: SparkSession, sf_dir: str, edition: str = DEFAULT_EDITION) -> DataFrame:
    """Nearest-prior separations in 0.1 arcsec bins below 2 arcsec, and one bin (20) above."""
    xm = crossmatch_frame(spark, sf_dir, edition).filter(F.col(SEPARATION).isNotNull())
    b = F.when(F.col(SEPARATION) >= 2.0, F.lit(20)).otherwise(F.floor(F.col(SEPARATION) / 0.1)).cast("int")
    return xm.groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n_spectra"), F.count_if(F.col("is_matched")).alias("n_matched"))


def shared_prior_matches(spark: SparkSession, sf_dir: str, edition: str = DEFAULT_EDITION) -> DataFrame:
    """Sources matched by more than one primary spectrum (each multiplies its gold rows)."""
    xm = crossmatch_frame(spark, sf_dir, edition).filter(F.col("is_matched"))
    return xm.groupBy("id_new").agg(
        F.count(F.lit(1)).alias("n_spectra"), F.min(SEPARATION).alias("min_separation"),
        F.max(SEPARATION).alias("max_separation"),
    ).filter(F.col("n_spectra") >= 2)


def crossmatch_drift(spark: SparkSession, sf_dir: str, a: str = "v4.6", b: str = "v5.1") -> DataFrame:
    """Per source matched in edition ``a`` or ``b``: its closest matched separation and number of
    matched spectra in each, and the change in separation (b - a, null unless matched in both).
    A drift in the closest separation flags astrometry revised between editions. Both editions
    are cross-matched in one pass, keyed by (edition, object)."""
    cat = CatalogueFolder(spark, sf_dir)
    priors = M.unique_priors(M.type_observations(cat.observations))
    both = silver_spectra_all_editions(spark, sf_dir).filter(F.col("catalogue_version").isin(a, b))
    probes = both.select(F.struct("catalogue_version", "objid").alias("probe"), "catalogue_version", "ra", "dec")
    xm = crossmatch(probes, priors, P.MATCH_TOLERANCE_ARCSEC, probe_key="probe").filter(F.col("is_matched"))

    def side(ed: str):
        on = F.col("catalogue_version") == ed
        return F.min(F.when(on, F.col(SEPARATION))), F.count_if(on)

    (sa, na), (sb, nb) = side(a), side(b)
    per = xm.groupBy("id_new").agg(sa.alias("sep_a"), sb.alias("sep_b"), na.alias("n_matched_a"),
                                   nb.alias("n_matched_b"))
    return per.withColumn("drift_arcsec", F.col("sep_b") - F.col("sep_a"))


def counterpart_candidates(spark: SparkSession, sf_dir: str, edition: str = DEFAULT_EDITION, k: int = 5) -> DataFrame:
    """The ``k`` nearest priors of every primary spectrum however far, to settle doubtful or crowded matches."""
    probes, priors = _radius_inputs(spark, sf_dir, edition)
    return nearest_candidates(probes, priors, k)


def match_reliability(spark: SparkSession, sf_dir: str, edition: str = DEFAULT_EDITION, radius_arcsec: float = 30.0) -> DataFrame:
    """How likely each spectrum's match is one by pure chance, judged by the density of unrelated priors around it.

    ``p_tolerance`` is the chance that one lies within the match tolerance (its sum is the number of chance matches to expect), ``p_match``
    that one lies as close as the match."""
    spectra, observations = _inputs(spark, sf_dir, edition)
    priors = M.index_priors(observations)
    matches = M.silver_crossmatch(spectra, priors).filter(F.col(SEPARATION).isNotNull()).select("objid", "id_new", SEPARATION, "is_matched")
    near = pairs_within_radius(spectra.select("objid", "ra", "dec"), priors, radius_arcsec).groupBy(F.col("objid").alias("near_objid")).agg(F.count("*").alias("n"))
    rows = matches.join(near, F.col("objid").eqNullSafe(F.col("near_objid")), "left").withColumn(
        "n_nearby", F.coalesce("n", F.lit(0)) - F.col("is_matched").cast("long"))

    def chance(distance) -> Column:
        return 1 - F.exp(-F.col("n_nearby") * F.pow(distance / radius_arcsec, F.lit(2.0)))

    return rows.select("objid", "id_new", SEPARATION, "is_matched", "n_nearby", chance(F.lit(P.MATCH_TOLERANCE_ARCSEC)).alias("p_tolerance"),
                       F.when(F.col("is_matched"), chance(F.col(SEPARATION))).alias("p_match"))


def duplicate_source_groups(spark: SparkSession, sf_dir: str, radius_arcsec: float = P.MATCH_TOLERANCE_ARCSEC) -> DataFrame:
    """Sources listed under several ids: a group is everything linked by priors closer than the radius, named after its smallest id.

    Ids at the same position are linked to one of them, so many such ids make few links."""
    observations = M.type_observations(CatalogueFolder(spark, sf_dir).observations)
    priors = valid_reference_points(M.unique_priors(observations), P.SOURCE_KEY, *P.PRIOR_POSITION)
    placed = priors.groupBy(*P.PRIOR_POSITION).agg(F.min("id_new").alias("first"))
    same = priors.join(placed, list(P.PRIOR_POSITION)).select(F.col("id_new").alias("a"), F.col("first").alias("b"))
    close = pairs_within_radius(placed.withColumnRenamed("first", "a"), placed.withColumnRenamed("first", "b"), radius_arcsec, "a", "b", P.PRIOR_POSITION)
    groups = connected_components(same.unionByName(close.select("a", "b"))).select(F.col("node").alias("id_new"), F.col("component").alias("group_id"))
    sources = observations.groupBy("id_new").agg(F.count("*").alias("n"), F.sort_array(F.collect_set("band")).alias("bands")).join(groups, "id_new")
    whole = sources.groupBy("group_id").agg(F.count("*").alias("n_ids"), F.sum("n").alias("n_observations"),
                                            F.sort_array(F.array_distinct(F.flatten(F.collect_set("bands")))).alias("bands_observed"))
    return groups.join(whole, "group_id").select("id_new", "group_id", "n_ids", "n_observations", "bands_observed")


def aligned_crossmatch(spectra: DataFrame, observations: DataFrame, radius_arcsec: float = 2.0, least_offsets: int = 10) -> DataFrame:
    """Cross-match primary spectra after removing each programme's systematic offset from the source priors.

    A programme (``root``, null as one) is moved by the median offset between its spectra and their nearest priors
    within the radius; with fewer than ``least_offsets`` of them it stays where it is, and so do its matches."""
    priors = M.index_priors(observations)
    probes = spectra.select(F.struct("objid", "root", "ra", "dec").alias("probe"), "ra", "dec")
    places = priors.points.select(F.struct("r_k", "r_ra", "r_dec").alias("prior"), "r_ra", "r_dec")
    nearest = nearest_within_radius(probes, places, radius_arcsec, "probe", "prior", ref_pos=("r_ra", "r_dec"))
    east, north = offset_arcsec("probe.ra", "probe.dec", "prior.r_ra", "prior.r_dec")
    offsets = nearest.select(F.col("probe.root").alias("programme"), F.posexplode(F.array(east, north)).alias("axis", "offset"))
    enough = F.col("n") >= least_offsets
    shifts = exact_medians(offsets, ["programme", "axis"], "offset").groupBy("programme").agg(F.max("n").alias("n_offsets"), *[
        F.max(F.when((F.col("axis") == axis) & enough, F.col("median"))).alias(name) for axis, name in enumerate(("shift_east", "shift_north"))])
    rows = spectra.select("objid", "root", "ra", "dec").join(shifts, F.col("root").eqNullSafe(F.col("programme")), "left").fillna(
        0, ["n_offsets", "shift_east", "shift_north"])
    is_moved = valid_position("ra", "dec") & ((F.col("shift_east") != 0) | (F.col("shift_north") != 0))
    ra, dec = moved_position("ra", "dec", "shift_east", "shift_north")
    moved = rows.select("objid", "root", "n_offsets", "shift_east", "shift_north",
                        F.when(is_moved, ra).otherwise(F.col("ra")).alias("ra"), F.when(is_moved, dec).otherwise(F.col("dec")).alias("dec"))
    return crossmatch(moved, priors, P.MATCH_TOLERANCE_ARCSEC).drop("ra", "dec")


def aligned_matches(spark: SparkSession, sf_dir: str, edition: str = DEFAULT_EDITION) -> DataFrame:
    """The cross-match of an edition with every programme's systematic offset measured and removed."""
    return aligned_crossmatch(*_inputs(spark, sf_dir, edition))
