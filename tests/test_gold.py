"""Gold-derived reports checked against gold itself, on the smallest and the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

from skyforge.operators.enrich import enrich_left, enrich_stored, filled_gap_counts, gap_keys, matched_dimension
from skyforge.plans import gold_queries as G
from skyforge.plans import medallion as M
from skyforge.sources.catalogue import CatalogueFolder


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def _inputs(spark, folder, edition="v4.6"):
    cat = CatalogueFolder(spark, folder)
    obs = M.silver_observations(cat.observations)
    xm = M.silver_crossmatch(M.silver_spectra(cat.stamped_edition(edition)), obs)
    return obs, xm


def test_filled_gap_counts_equal_counts_over_gold(spark, folder):
    obs, xm = _inputs(spark, folder)
    gold = M.gold(obs, xm)
    want = gold.filter(F.col("has_jwst_filled_gap") & F.col("id_new").isNotNull()).groupBy("id_new").count()
    got = filled_gap_counts(obs, matched_dimension(xm))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert sorted(map(tuple, got.select("id_new").collect())) == sorted(map(tuple, gap_keys(gold).collect()))


def test_gold_keeps_every_observation_and_multiplies_shared_priors(spark, folder):
    obs, xm = _inputs(spark, folder)
    gold = M.gold(obs, xm)
    dim_per_id = matched_dimension(xm).groupBy("id_new").count()
    expected = obs.join(dim_per_id, "id_new", "left").select(F.coalesce("count", F.lit(1)).alias("k")).agg(F.sum("k"))
    assert gold.count() == expected.first()[0]
    one = G.gold_one_per_source(spark, folder)
    assert one.count() == obs.count()


def test_source_summary_flags_match_gold(spark, folder):
    obs, xm = _inputs(spark, folder)
    gap_ids = {r.id_new for r in gap_keys(M.gold(obs, xm)).collect()}
    rows = G.source_summary(spark, folder).collect()
    assert {r.id_new for r in rows if r.has_filled_gap} == gap_ids
    assert all(r.id_new is not None for r in rows)


def test_crossmatch_drift_equals_two_separate_matches(spark, folder):
    from skyforge.plans import sky_queries as S

    def per_edition(ed):
        xm = S.crossmatch_frame(spark, folder, ed).filter("is_matched")
        return {r.id_new: (r.s, r.n) for r in xm.groupBy("id_new").agg(F.min("separation_arcsec").alias("s"),
                                                                      F.count(F.lit(1)).alias("n")).collect()}

    a, b = per_edition("v4.6"), per_edition("v5.1")
    got = {r.id_new: r for r in S.crossmatch_drift(spark, folder).collect()}
    assert set(got) == set(a) | set(b)
    for k, r in got.items():
        assert (r.sep_a, r.n_matched_a) == a.get(k, (None, 0))
        assert (r.sep_b, r.n_matched_b) == b.get(k, (None, 0))
        if k in a and k in b:
            assert r.drift_arcsec == pytest.approx(b[k][0] - a[k][0])
        else:
            assert r.drift_arcsec is None


def _bag(rows):
    return sorted((tuple(r) for r in rows), key=repr)


def test_remeasured_redshifts_equal_those_in_gold(spark, folder):
    gold = M.gold(*_inputs(spark, folder)).filter("zsp_best_avail > 0 and zsp_dja_new is not null")
    want = gold.groupBy("id_new", "file", "zsp_best_avail", "zsp_dja_new").count()
    rows = G.remeasured_redshifts(spark, folder).collect()
    assert _bag(r[:4] + (r.n_rows,) for r in rows) == _bag(want.collect())
    assert all(r.is_lost == (r.zsp_dja_new <= 0) and (r.relative_change is None) == r.is_lost for r in rows)


def test_gold_history_diff_equals_comparing_both_golds(spark, folder):
    def pairs(edition):
        gold = M.gold(*_inputs(spark, folder, edition)).filter("dja_updated_version is not null")
        keys = gold.columns[:gold.columns.index("zsp_best_avail") + 1] + ["file"]
        return {tuple(r[c] for c in keys): (r["count"], r.zsp_dja_new, r.root) for r in gold.groupBy(*keys, "zsp_dja_new", "root").count().collect()}

    before, after = pairs("v4.6"), pairs("v5.1")
    none = (None, None, None)
    want = []
    for key in before.keys() | after.keys():
        old, new = before.get(key, none), after.get(key, none)
        if key not in before or key not in after or old[1:] != new[1:]:
            change = "added" if key not in before else "removed" if key not in after else "revised"
            want.append(key + (change, new[0] or old[0], old[1], new[1], old[2], new[2]))
    assert _bag(G.gold_history_diff(spark, folder).collect()) == _bag(want)


def test_reports_per_source_equal_gold(spark, folder):
    gold = G.gold_frame(spark, folder, "v5.1", "v4.6").select("id_new", "zsp_best_avail", "zsp_best_avail_updated", "is_newly_added_specz").persist()
    assert G.redshift_coverage(spark, folder).collect() == M.source_coverage(gold).collect()
    rows = G.rows_per_source(spark, folder).collect()
    assert _bag(rows) == _bag(gold.groupBy("id_new").count().collect())
    assert [r.id_new for r in rows] == sorted((r.id_new for r in rows), key=lambda x: (x is not None, (x or "").encode()))


def test_split_source_keys(spark, folder):
    obs, xm = _inputs(spark, folder)
    matched = {r.id_new for r in xm.filter("is_matched").collect()}
    rows = {}
    for r in obs.filter("id_new is not null").groupBy("id_new").count().collect():
        rows.setdefault(r.id_new.strip(" ").lower(), {})[r.id_new] = r["count"]  # the keys are ASCII
    want = []
    for key, own in rows.items():
        if len(own) > 1:
            missed = sum(n for k, n in own.items() if k not in matched) if own.keys() & matched else 0
            want.append((key, sorted(own), sum(own.values()), missed))
    assert _bag(G.split_source_keys(spark, folder).collect()) == _bag(want)


def test_stored_observations_without_a_match_are_not_shuffled(spark):
    """Null keys, a source with two spectra, and sources with none; joins by shuffle."""
    fact = spark.createDataFrame([(None, 0), *[(f"S{i % 7}", i) for i in range(1, 30)]], "id_new string, n int")
    dim = spark.createDataFrame([("S1", 0.5), ("S1", 1.5), ("S4", 2.5), ("S9", 3.5)], "id_new string, zsp_dja_new double")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = enrich_stored(fact, dim)
        assert sorted(map(str, got.collect())) == sorted(map(str, enrich_left(fact, dim).collect()))
        plan = got._jdf.queryExecution().sparkPlan().toString()
        assert "LeftSemi, BuildRight" in plan and "LeftAnti, BuildRight" in plan and plan.count("SortMergeJoin") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
