"""Gold enrichment: join observations to their matched spectra, merge redshifts with provenance,
and flag sources newly filled since the previous gold snapshot.

The observations are the fact table and the matched spectra the dimension. The dimension is not
unique per source (several spectra can match one prior), so a source can gain rows; use
``closest_per_key`` first for at most one spectrum per observation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyforge.functions.redshift import best_available, filled_gap
from skyforge.operators.groups import top_per_key

DIMENSION_COLUMNS = ["zsp_dja_new", "dja_updated_version", "root"]
_SPEC_FILE = "__spectrum_file"
MOST_MARKS = 1 << 23


def matched_dimension(crossmatch: DataFrame, keep_separation: bool = False) -> DataFrame:
    """Matched cross-match rows as the dimension: ``id_new``, ``zsp_dja_new`` (the new redshift),
    ``dja_updated_version`` (its edition), ``root`` and the spectrum's file."""
    cols = [
        F.col("id_new"), F.col("zgrade").alias("zsp_dja_new"),
        F.col("catalogue_version").alias("dja_updated_version"), F.col("root"), F.col("file").alias(_SPEC_FILE),
    ]
    if keep_separation:
        cols.append(F.col("separation_arcsec"))
    return crossmatch.filter(F.col("is_matched") & F.col("id_new").isNotNull()).select(*cols)


def closest_per_key(dim: DataFrame, key: str = "id_new") -> DataFrame:
    """Per source, only its matched spectrum with the smallest separation, ties to the smallest file."""
    best = top_per_key(dim, key, [("separation_arcsec", "asc"), (_SPEC_FILE, "asc")])
    return best.drop("separation_arcsec")


def enrich_left(fact: DataFrame, dim: DataFrame, key: str = "id_new") -> DataFrame:
    """Every fact row left-joined to its dimension rows on equal non-null key: k matches give k
    rows, none gives one row with null dimension columns. Spark picks broadcast or sort-merge
    from runtime sizes; adaptive execution splits a hot key on the fact side."""
    clash = [c for c in DIMENSION_COLUMNS if c in fact.columns]
    if clash:
        raise ValueError(f"fact table already has dimension column(s) {clash}; rename them before enriching")
    d = dim.withColumnRenamed(key, "__dim_key")
    joined = fact.join(d, F.col(key) == F.col("__dim_key"), "left")
    return joined.drop("__dim_key")


def enrich_stored(fact: DataFrame, dim: DataFrame, key: str = "id_new") -> DataFrame:
    """``enrich_left`` for a fact table that is stored, so that it is cheap to read twice: only rows whose key may have a match are
    joined, and the others, mostly the greater part by far, are never shuffled.

    The keys are told apart by a broadcast set of at most ``MOST_MARKS`` hashes; a key that shares its hash with a matched one is joined in vain."""
    mark = F.pmod(F.xxhash64(key), F.lit(MOST_MARKS))
    marks = F.broadcast(dim.select(mark.alias("__mark")).distinct())
    maybe, without = (fact.join(marks, mark == F.col("__mark"), how) for how in ("left_semi", "left_anti"))
    return enrich_left(maybe, dim, key).unionByName(without, allowMissingColumns=True)


def merge_provenance(joined: DataFrame, obs_file: str = "file") -> DataFrame:
    """The gold projection: observation columns (without ``file``), then the new redshift, the best
    available one, the filled-gap flag, the edition and root of the spectrum, and ``file`` = the
    spectrum's file, else the observation's."""
    base = [c for c in joined.columns if c not in (obs_file, _SPEC_FILE, *DIMENSION_COLUMNS)]
    return joined.select(
        *[F.col(f"`{c}`") for c in base],
        F.col("zsp_dja_new"),
        best_available("zsp_dja_new", "zsp_best_avail").alias("zsp_best_avail_updated"),
        filled_gap("zsp_dja_new", "zsp_best_avail").alias("has_jwst_filled_gap"),
        F.col("dja_updated_version"), F.col("root"),
        F.coalesce(F.col(_SPEC_FILE), F.col(obs_file).cast("string")).alias("file"),
    )


def filled_gap_counts(observations: DataFrame, dim: DataFrame, key: str = "id_new") -> DataFrame:
    """Per source, how many gold rows would have a filled gap, without building gold.

    A gold row is an (observation, matched spectrum) pair of one source, and it fills a gap when
    the observation's original redshift is negative and the spectrum's is positive. So a source
    has ``n_obs * n_spec`` such rows, from two per-source partial aggregates joined on the key,
    instead of a join that multiplies rows (a hot source would otherwise explode)."""
    old = observations.filter((F.col("zsp_best_avail") < 0) & F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("__n_obs"))
    new = dim.filter(F.col("zsp_dja_new") > 0).groupBy(key).agg(F.count(F.lit(1)).alias("__n_spec"))
    return old.join(new, key).select(key, (F.col("__n_obs") * F.col("__n_spec")).alias("n_gap_rows"))


def redshifts_per_source(observations: DataFrame, dim: DataFrame, key: str = "id_new") -> DataFrame:
    """What gold would hold of each source (null as one), without building it: ``n_rows``, and whether any row has a
    valid original redshift (``has_original``), a valid updated one (``has_updated``) or a filled gap (``has_gap``).

    Observations and matched spectra are aggregated per source first, so a source with any number of rows joins as one."""
    valid, missing = F.col("zsp_best_avail") > 0, F.col("zsp_best_avail") < 0
    some = lambda flag: F.coalesce(F.bool_or(flag), F.lit(False))
    old = observations.groupBy(key).agg(F.count("*").alias("__n_obs"), some(valid).alias("has_original"), some(missing).alias("__old_missing"))
    new = dim.groupBy(F.col(key).alias("__dim_key")).agg(
        F.count("*").alias("__n_spec"), some(F.col("zsp_dja_new") > 0).alias("__new_valid"), some(F.col("zsp_dja_new").isNull()).alias("__new_null"))
    keeps_original = F.coalesce("__new_null", F.lit(True))  # also without a spectrum
    new_valid = F.coalesce("__new_valid", F.lit(False))
    return old.join(new, F.col(key) == F.col("__dim_key"), "left").select(
        key, (F.col("__n_obs") * F.coalesce("__n_spec", F.lit(1))).alias("n_rows"), "has_original",
        (new_valid | (F.col("has_original") & keeps_original)).alias("has_updated"), (new_valid & F.col("__old_missing")).alias("has_gap"))


def gap_keys(gold: DataFrame, key: str = "id_new") -> DataFrame:
    """Distinct keys with a true filled gap in a gold table."""
    return gold.filter(F.col("has_jwst_filled_gap") & F.col(key).isNotNull()).select(key).distinct()


def build_gold(observations: DataFrame, crossmatch: DataFrame, previous_keys: DataFrame | None = None,
               one_per_source: bool = False, stored: bool = False) -> DataFrame:
    """Gold: silver observations enriched with matched spectra and change flags. ``stored`` observations are read twice rather than shuffled."""
    enrich = enrich_stored if stored else enrich_left
    dim = matched_dimension(crossmatch, keep_separation=one_per_source)
    if one_per_source:
        dim = closest_per_key(dim)
    if previous_keys is None:
        return merge_provenance(enrich(observations, dim)).withColumn("is_newly_added_specz", F.col("has_jwst_filled_gap"))
    # A filled gap needs a matched spectrum, so marking the small dimension is enough, and the
    # observations are joined only once: adaptive execution can then split a hot source.
    marks = previous_keys.select(F.col("id_new").alias("__prev")).distinct().withColumn("__seen", F.lit(True))
    dim = dim.join(marks, F.col("id_new") == F.col("__prev"), "left").drop("__prev")
    gold = merge_provenance(enrich(observations, dim))
    return gold.withColumn("is_newly_added_specz", F.col("has_jwst_filled_gap") & F.col("__seen").isNull()).drop("__seen")
