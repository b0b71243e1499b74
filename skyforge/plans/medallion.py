"""The bronze, silver and gold stages, and the scheduled catalogue refresh that chains them.

Each stage reads the previous stage's committed snapshot and writes its own, so a stage restarts
from durable tables (never from a long lineage), and an interrupted run can simply be run again:
the watermark only advances after the bronze spectra snapshot is committed, so a rerun reloads a
release whose load did not finish, and readers never see a half-written snapshot.

Only control values reach the driver: the resolved release, the gate verdict, snapshot ids and
summary counts.
"""

from __future__ import annotations

import datetime as dt
import itertools
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyforge.functions.quality import observation_rules
from skyforge.operators import quality as Q
from skyforge.operators.enrich import build_gold, gap_keys
from skyforge.operators.groups import first_position_per_key, observation_groups, top_per_key
from skyforge.operators.reports import filter_grade
from skyforge.operators.schema import enforce_schema
from skyforge.operators.skyjoin import SkyIndex, build_sky_index, crossmatch
from skyforge.operators.watermarks import advance_watermark, resolve_release, seed_watermarks
from skyforge.plans import presets as P
from skyforge.plans.withdrawals import finish_withdrawals, without_withdrawn
from skyforge.sources.files import read_csv, read_release_path, release_files
from skyforge.sources.snapshots import SnapshotStore


# ---------------------------------------------------------------- frame builders (no side effects)

def stamp_version(df: DataFrame, version: str, column: str = "catalogue_version") -> DataFrame:
    """Tag every row with the catalogue edition it came from, for lineage."""
    return df.withColumn(column, F.lit(version))


def type_observations(raw: DataFrame) -> DataFrame:
    """Silver types for observations: measurement columns to double (NaN to null), band and
    project to text; every other column passes through."""
    return enforce_schema(raw, P.OBSERVATION_TYPES)


def flag_observations(raw: DataFrame, rules=None) -> DataFrame:
    """Typed observations with their quality flags: row-local, so reports that need only the
    flags skip the per-source shuffle."""
    return Q.apply_rules(type_observations(raw), rules or observation_rules())


def silver_observations(raw: DataFrame, rules=None) -> DataFrame:
    """Typed observations with quality flags, per-source multiplicity and bands; drops no row.

    The flags are set after the rows have met their source's bands, so they are not shuffled."""
    typed = type_observations(raw)
    grouped = observation_groups(typed, P.SOURCE_KEY, "band")
    flagged = Q.apply_rules(grouped, rules or observation_rules())
    of_source = grouped.columns[len(typed.columns):]
    return flagged.select(*[F.col(f"`{c}`") for c in flagged.columns if c not in of_source], *of_source)


def type_spectra(raw: DataFrame) -> DataFrame:
    """Silver types for a spectra edition (NaN to null, grade to int, validity text to Boolean)."""
    return enforce_schema(raw, P.SPECTRA_TYPES)


def silver_spectra(raw_edition: DataFrame, grade: int = P.SECURE_GRADE) -> DataFrame:
    """One secure spectrum per object: among rows with ``grade`` equal to the secure grade, the
    longest exposure (null last), ties to the smallest file; with per-object row counts."""
    typed = type_spectra(raw_edition)
    secure = filter_grade(typed, grade)
    best = top_per_key(secure, P.OBJECT_KEY, [("effexptm", "desc"), ("file", "asc")], count_col="n_rows_per_objid")
    return best.withColumns({
        "has_multiple_rows": F.col("n_rows_per_objid") > 1,
        "row_rank_within_objid": F.lit(1).cast("int"),
    })


def unique_priors(silver_obs: DataFrame) -> DataFrame:
    """One reference position per source, whatever its quality flags."""
    return first_position_per_key(silver_obs.select(P.SOURCE_KEY, *P.PRIOR_POSITION), P.SOURCE_KEY, *P.PRIOR_POSITION)


def index_priors(silver_obs: DataFrame) -> SkyIndex:
    """The observations' priors, stored for any number of cross-matches. They
    need only their typed key and prior position (silver or just typed)."""
    return build_sky_index(unique_priors(silver_obs), P.SOURCE_KEY, P.PRIOR_POSITION)


def silver_crossmatch(spectra: DataFrame, priors: DataFrame | SkyIndex, tolerance: float = P.MATCH_TOLERANCE_ARCSEC) -> DataFrame:
    """Every primary spectrum with its nearest valid prior, separation and match flag. ``priors`` is an index of them or observations."""
    index = priors if isinstance(priors, SkyIndex) else index_priors(priors)
    return crossmatch(spectra.select(*P.CROSSMATCH_PROBE_COLUMNS), index, tolerance)


def gold(silver_obs: DataFrame, xmatch: DataFrame, previous_keys: DataFrame | None = None,
         one_per_source: bool = False, stored: bool = False) -> DataFrame:
    return build_gold(silver_obs, xmatch, previous_keys, one_per_source, stored)


# ---------------------------------------------------------------- the scheduled refresh

@dataclass
class CatalogueInputs:
    """Where a refresh reads from. ``load_release(version, path)`` returns one raw edition
    (file columns only); ``initial_state`` seeds the control table on the very first run."""

    observations: DataFrame
    manifest: DataFrame
    load_release: Callable[[str, str | None], DataFrame]
    initial_state: DataFrame | None = None
    feed: str = P.SPECTRA_FEED
    seeds: list[tuple[str, str]] = field(default_factory=lambda: list(P.SEED_FEEDS))


def delivered_files(spark: SparkSession, observations: str, releases: str, watermarks: DataFrame | None = None) -> CatalogueInputs:
    """Inputs for a refresh from files alone: an observations CSV, and a folder in which a release is available
    when its file ``<feed>_<version>.csv.gz`` is there. Only the release that is due is read."""
    return CatalogueInputs(read_csv(spark, observations), release_files(spark, releases), lambda version, path: read_release_path(spark, path), watermarks)


@dataclass
class RunReport:
    loaded_version: str | None
    watermark_before: str | None
    next_version: str | None
    snapshots: dict[str, int] = field(default_factory=dict)
    metrics: dict[str, object] = field(default_factory=dict)


REPORT_SCHEMA = (
    "run_number int, edition string, pass_rate double, gate_passed boolean, all_rows bigint, grade3_rows bigint, primary_rows bigint, "
    "n_matched bigint, pct_matched double, n_new bigint, n_original bigint, n_updated bigint")


def _stage(hook, name: str) -> None:
    if hook is not None:
        hook(name)


def current_state(store: SnapshotStore, inputs: CatalogueInputs, now: dt.datetime) -> DataFrame:
    """The control table: the latest committed snapshot, else the initial state, with seeds added."""
    state = store.read_or_none(P.WATERMARKS)
    if state is None:
        state = inputs.initial_state
    return seed_watermarks(store.spark, state, inputs.seeds, now)


def land_bronze(store: SnapshotStore, inputs: CatalogueInputs, now: dt.datetime, hook=None) -> RunReport:
    """Land the observations unchanged, and the feed's next release when it is due; then
    advance the watermark (only after the spectra snapshot is committed)."""
    state = current_state(store, inputs, now)
    resolved = resolve_release(state, without_withdrawn(store, inputs.manifest))
    row = resolved.filter(F.col("source_name") == inputs.feed).first()
    report = RunReport(None, row["current_version"] if row else None, row["next_version"] if row else None)
    report.snapshots[P.BRONZE_OBSERVATIONS] = store.write(inputs.observations, P.BRONZE_OBSERVATIONS)
    _stage(hook, "bronze_observations")
    loaded: list[str] = []
    if row is not None and row["to_load"]:
        version = row["next_version"]
        path_row = (inputs.manifest.filter((F.col("source_name") == inputs.feed) & (F.col("version") == version))
                    .select("path").orderBy("path").first())
        raw = inputs.load_release(version, path_row["path"] if path_row else None)
        report.snapshots[P.BRONZE_SPECTRA] = store.write(stamp_version(raw, version), P.BRONZE_SPECTRA,
                                                         {"release": version})
        report.loaded_version = version
        loaded.append(inputs.feed)
        _stage(hook, "bronze_spectra")
    report.snapshots[P.WATERMARKS] = store.write(advance_watermark(state, resolved, loaded, now), P.WATERMARKS,
                                                 {P.BRONZE_SPECTRA: store.latest_snapshot_id(P.BRONZE_SPECTRA)})
    _stage(hook, "watermark")
    return report


def run_silver_observations(store: SnapshotStore, threshold: float = P.GATE_THRESHOLD, hook=None) -> dict:
    """Write silver observations, then report counts and apply the gate (raises on failure).
    The pass and per-rule failure counts are observed while the table is written, so the gate
    costs no second pass over the data."""
    bronze = store.read(P.BRONZE_OBSERVATIONS)
    rules = observation_rules()
    counts = {"passed": F.count_if(F.coalesce(F.col("qc_all_pass"), F.lit(False))),
              **{r.fail_name: F.count_if(F.coalesce(~F.col(r.name), F.lit(False))) for r in rules}}
    sid, metrics = store.write_observed(silver_observations(bronze), P.SILVER_OBSERVATIONS, counts)
    _stage(hook, "silver_observations")
    metrics["total"] = metrics.pop("rows")
    metrics["bronze_rows"] = store.row_count(P.BRONZE_OBSERVATIONS)
    metrics["counts_match"] = metrics["bronze_rows"] == metrics["total"]
    total, passed = metrics["total"], metrics["passed"]
    rate = passed / total if total else None
    verdict = {"total": total, "pass_rate": rate, "threshold": threshold,
               "passed": rate is not None and rate >= threshold}
    metrics["snapshot_id"] = sid
    metrics["gate"] = Q.enforce_gate(verdict)
    return metrics


def run_silver_spectra(store: SnapshotStore, hook=None) -> dict:
    """Write the primary spectra; report how many rows were there, secure and primary."""
    bronze_id = store.latest_snapshot_id(P.BRONZE_SPECTRA)
    bronze = store.read(P.BRONZE_SPECTRA, bronze_id)
    secure = {"grade3_rows": F.coalesce(F.sum("n_rows_per_objid"), F.lit(0))}
    sid, counts = store.write_observed(silver_spectra(bronze), P.SILVER_SPECTRA, secure, {P.BRONZE_SPECTRA: bronze_id})
    _stage(hook, "silver_spectra")
    return {"snapshot_id": sid, "all_rows": store.row_count(P.BRONZE_SPECTRA, bronze_id), "grade3_rows": counts["grade3_rows"], "primary_rows": counts["rows"]}


def run_crossmatch(store: SnapshotStore, tolerance: float = P.MATCH_TOLERANCE_ARCSEC, hook=None, priors: SkyIndex | None = None) -> dict:
    """Write the cross-match; report how many spectra matched, and their share. ``priors`` spares indexing the same observations again."""
    xm = silver_crossmatch(store.read(P.SILVER_SPECTRA), priors or store.read(P.SILVER_OBSERVATIONS), tolerance)
    sid, counts = store.write_observed(xm, P.CROSSMATCH, {"n_matched": F.count_if("is_matched")}, store.lineage(P.SILVER_SPECTRA))
    _stage(hook, "crossmatch")
    return {"snapshot_id": sid, "n_matched": counts["n_matched"], "pct_matched": 100.0 * counts["n_matched"] / counts["rows"] if counts["rows"] else None}


def previous_gap_keys(store: SnapshotStore) -> DataFrame | None:
    """Sources with a filled gap in the latest gold snapshot; None when there is no gold history.
    Any other read error propagates (it is not treated as a first run)."""
    previous = store.read_or_none(P.GOLD)
    return None if previous is None else gap_keys(previous)


def source_coverage(gold_df: DataFrame) -> DataFrame:
    """One row: the distinct sources (null as one) newly added, with a valid original, and with a valid updated redshift."""
    flags = {"n_new": F.col("is_newly_added_specz"), "n_original": F.col("zsp_best_avail") > 0, "n_updated": F.col("zsp_best_avail_updated") > 0}
    per_source = gold_df.groupBy("id_new").agg(*[F.bool_or(F.coalesce(flag, F.lit(False))).alias(name) for name, flag in flags.items()])
    return per_source.agg(*[F.count_if(name).alias(name) for name in flags])


def run_gold(store: SnapshotStore, one_per_source: bool = False, hook=None) -> dict:
    """Write gold, compared with the latest earlier gold snapshot (resolved before the new write); report how many
    sources (null as one) are newly added, had a valid redshift, and have one now."""
    prev = previous_gap_keys(store)
    g = gold(store.read(P.SILVER_OBSERVATIONS), store.read(P.CROSSMATCH), prev, one_per_source, stored=True)
    sid = store.write(g, P.GOLD, store.lineage(P.CROSSMATCH))
    _stage(hook, "gold")
    return {"snapshot_id": sid, "first_run": prev is None, **source_coverage(store.read(P.GOLD)).first().asDict()}


def catalogue_refresh(store: SnapshotStore, inputs: CatalogueInputs, now: dt.datetime,
                      threshold: float = P.GATE_THRESHOLD, hook: Callable[[str], None] | None = None) -> RunReport:
    """One scheduled run: bronze, silver observations with the gate, silver spectra, cross-match
    and gold, each only after the previous one succeeded. When no release is due, the later
    stages run on the bronze spectra already held. ``hook(stage)`` is called after each commit.

    A run that stopped midway is resumed, never skipped ahead: if the latest bronze spectra
    snapshot has not reached gold yet and the watermark already advanced with it, the landing
    is not repeated (it would resolve the release after it); if the watermark did not advance,
    the landing runs again and reloads the same release.

    Every run leaves a row with its counts in the run report table, also one that ends with an error; what it did not reach is null there."""
    counts: dict[str, object] = {}
    try:
        return _refresh(store, inputs, now, threshold, hook, counts)
    finally:
        append_run_report(store, counts)


def append_run_report(store: SnapshotStore, counts: dict) -> None:
    """Add a run to the report table, numbered from 1, with the edition that bronze holds."""
    latest = store.latest_snapshot_id(P.RUN_REPORTS)
    row = {"run_number": 1 if latest is None else latest + 2, "edition": store.lineage(P.BRONZE_SPECTRA).get("release"), **counts}
    columns = [field.split(" ") for field in REPORT_SCHEMA.split(", ")]
    store.append(store.spark.range(1).select(*[F.lit(row.get(name)).cast(kind).alias(name) for name, kind in columns]), P.RUN_REPORTS)


def run_reports(store: SnapshotStore) -> DataFrame:
    """One row per run so far, failed runs included."""
    return store.read_appended(P.RUN_REPORTS, REPORT_SCHEMA)


def _refresh(store: SnapshotStore, inputs: CatalogueInputs, now: dt.datetime, threshold: float, hook, counts: dict) -> RunReport:
    finish_withdrawals(store)
    bronze_id = store.latest_snapshot_id(P.BRONZE_SPECTRA)
    pending = bronze_id is not None and store.lineage(P.GOLD).get(P.BRONZE_SPECTRA) != bronze_id
    if pending and store.lineage(P.WATERMARKS).get(P.BRONZE_SPECTRA) == bronze_id:
        report = RunReport(store.lineage(P.BRONZE_SPECTRA).get("release"), None, None)
        report.metrics["resumed"] = True
        # Corrected observations may have arrived since; only the spectra load is not repeated.
        report.snapshots[P.BRONZE_OBSERVATIONS] = store.write(inputs.observations, P.BRONZE_OBSERVATIONS)
        _stage(hook, "bronze_observations")
        state = current_state(store, inputs, now)
        checked = advance_watermark(state, resolve_release(state, without_withdrawn(store, inputs.manifest)), [], now)
        report.snapshots[P.WATERMARKS] = store.write(checked, P.WATERMARKS, {P.BRONZE_SPECTRA: bronze_id})
        _stage(hook, "watermark")
    else:
        report = land_bronze(store, inputs, now, hook)
    if not store.exists(P.BRONZE_SPECTRA):
        raise RuntimeError(f"no {inputs.feed} edition has been landed yet")
    try:
        gate = run_silver_observations(store, threshold, hook)
    except Q.QualityGateError as failure:
        counts |= {"pass_rate": failure.verdict["pass_rate"], "gate_passed": False}
        raise
    counts |= {"pass_rate": gate["gate"]["pass_rate"], "gate_passed": True}
    report.metrics["silver_observations"], report.snapshots[P.SILVER_OBSERVATIONS] = gate, gate["snapshot_id"]
    for table, stage in ((P.SILVER_SPECTRA, run_silver_spectra), (P.CROSSMATCH, run_crossmatch), (P.GOLD, run_gold)):
        done = stage(store, hook=hook)
        report.snapshots[table] = done.pop("snapshot_id")
        report.metrics[table] = done
        counts |= done
    return report


def newly_added_sources(gold_df: DataFrame) -> DataFrame:
    """Distinct non-null sources flagged newly added in a gold table."""
    return gold_df.filter(F.col("is_newly_added_specz") & F.col("id_new").isNotNull()).select("id_new").distinct()


def release_replay(store: SnapshotStore, inputs: CatalogueInputs, start: dt.datetime,
                   step: dt.timedelta = dt.timedelta(days=1),
                   on_run: Callable[[int, RunReport, DataFrame], None] | None = None) -> list[dict]:
    """Run the refresh repeatedly until a run loads nothing; one summary per run."""
    out = []
    for run_number in itertools.count(1):
        report = catalogue_refresh(store, inputs, start + step * (run_number - 1))
        if report.loaded_version is not None and any(r["loaded_version"] == report.loaded_version for r in out):
            raise RuntimeError(f"release {report.loaded_version} was loaded twice: the watermark does not advance")
        g = store.read(P.GOLD)
        counts = g.agg(F.count(F.lit(1)).alias("rows"),
                       F.count_distinct(F.when(F.col("is_newly_added_specz"), F.col("id_new"))).alias("new")).first()
        out.append({"run_number": run_number, "loaded_version": report.loaded_version,
                    "gold_rows": counts["rows"], "newly_added_sources": counts["new"]})
        if on_run is not None:
            on_run(run_number, report, g)
        if report.loaded_version is None:
            break
    return out
