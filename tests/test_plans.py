"""Physical-plan properties that matter at scale, checked on the smallest tables."""

from skyforge.plans import medallion as M
from skyforge.plans import observation_queries as OQ
from skyforge.sources.catalogue import CatalogueFolder


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_edition_filter_and_columns_reach_the_scan(spark, small):
    df = CatalogueFolder(spark, small).edition("v4.6").select("objid", "file")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(release,v4.6)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<objid:double,file:string,release:string>" in scan


def test_flag_only_reports_skip_the_per_source_join(spark, small):
    for job in (OQ.qc_summary, OQ.qc_failures_by_project, OQ.quality_gate, OQ.profile_observations):
        plan = _plan(job(spark, small))
        assert "Join" not in plan, job.__name__


def test_per_key_work_uses_partial_aggregation_not_windows(spark, small):
    cat = CatalogueFolder(spark, small)
    for df in (M.silver_observations(cat.observations), M.silver_spectra(cat.stamped_edition("v4.6")),
               M.unique_priors(M.type_observations(cat.observations))):
        plan = df._jdf.queryExecution().optimizedPlan().toString() + _plan(df)
        assert "Window" not in plan
        assert "partial_" in plan
