"""Sky joins against brute force, on positions built here (RA wrap, poles, ties, invalid rows)."""

import contextlib
import math
import random

import pytest

from skyforge.functions.sky import angular_separation_arcsec
from skyforge.operators.skyjoin import (_compared_pairs, _prep, build_sky_index, crossmatch, nearest_candidates,
                                        nearest_within_radius, pairs_within_radius)

PRIORS = "id_new string, RA_parent double, DEC_parent double"
PROBES = "objid double, ra double, dec double"


def sep(ra1, dec1, ra2, dec2):
    l1, l2, b1, b2 = map(math.radians, (ra1, ra2, dec1, dec2))
    dl = l2 - l1
    n1 = math.cos(b2) * math.sin(dl)
    n2 = math.cos(b1) * math.sin(b2) - math.sin(b1) * math.cos(b2) * math.cos(dl)
    d = math.sin(b1) * math.sin(b2) + math.cos(b1) * math.cos(b2) * math.cos(dl)
    return math.degrees(math.atan2(math.hypot(n1, n2), d)) * 3600


@pytest.mark.parametrize("probe,prior,arcsec,matched", [
    ((359.99995, 0.0), (0.00005, 0.0), 0.36, True),
    ((0.0, 89.99995), (180.0, 89.99995), 0.36, True),
    ((10.0, 60.0), (10.0002, 60.0), 0.36, True),
    ((10.0, 0.0), (10.0002, 0.0), 0.72, False),
    ((0.0, 0.0), (180.0, 0.0), 648000.0, False),
])
def test_single_prior_cases(spark, probe, prior, arcsec, matched):
    p = spark.createDataFrame([(1.0, *probe)], PROBES)
    r = spark.createDataFrame([("S", *prior)], PRIORS)
    row = crossmatch(p, r, 0.5).first()
    assert row.id_new == "S"
    assert row.separation_arcsec == pytest.approx(arcsec, rel=1e-3)
    assert row.is_matched is matched


def test_ties_invalid_rows_and_empty_priors(spark):
    priors = spark.createDataFrame([("B", 10.0, 0.0001), ("A", 10.0, -0.0001), ("Z", None, 0.0),
                                    ("Y", 10.0, 95.0), (None, 10.0, 0.0)], PRIORS)
    probes = spark.createDataFrame([(1.0, 10.0, 0.0), (2.0, None, 0.0), (3.0, 400.0, 0.0), (None, 10.0, 0.0)], PROBES)
    got = {r.objid: (r.id_new, r.is_matched) for r in crossmatch(probes, priors, 0.5).collect()}
    assert got == {1.0: ("A", True), 2.0: (None, False), 3.0: (None, False), None: ("A", True)}
    empty = spark.createDataFrame([], PRIORS)
    got = {r.objid: (r.id_new, r.separation_arcsec, r.is_matched) for r in crossmatch(probes, empty).collect()}
    assert all(v == (None, None, False) for v in got.values()) and len(got) == 4


def _random_sky(seed, n_refs=120, n_probes=150):
    rnd = random.Random(seed)
    fields = [(359.99, -0.01), (150.0, 2.0), (45.0, 89.97), (200.0, -89.97)]
    refs, probes = [], []
    for i in range(n_refs):
        ra, dec = fields[i % 4]
        refs.append((f"S{i:04d}", (ra + rnd.uniform(0, 0.02)) % 360, dec + rnd.uniform(0, 0.02)))
    for j in range(n_probes):
        if j % 3 == 2:
            probes.append((float(j), rnd.uniform(0, 360), math.degrees(math.asin(rnd.uniform(-1, 1)))))
        else:
            _, ra, dec = refs[rnd.randrange(n_refs)]
            probes.append((float(j), (ra + rnd.uniform(-4e-4, 4e-4)) % 360, max(-90, min(90, dec + rnd.uniform(-4e-4, 4e-4)))))
    return refs, probes


@contextlib.contextmanager
def broadcast_limit(spark, limit):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, limit)
    yield
    spark.conf.set(name, before)


@pytest.mark.parametrize("seed", [1, 2])
def test_nearest_equals_brute_force(spark, seed):
    refs, probes = _random_sky(seed)
    R, P = spark.createDataFrame(refs, PRIORS), spark.createDataFrame(probes, PROBES)
    for limit in ("10m", "-1"):  # joins by broadcast, then by shuffle
        with broadcast_limit(spark, limit):
            got = {r.objid: (r.id_new, r.separation_arcsec) for r in crossmatch(P, R).collect()}
        for k, ra, dec in probes:
            best = min((sep(ra, dec, r[1], r[2]), r[0]) for r in refs)
            assert got[k][0] == best[1]
            assert got[k][1] == pytest.approx(best[0], rel=1e-9, abs=1e-7)


def test_pairs_and_radius_nearest_equal_brute_force(spark):
    refs, probes = _random_sky(3)
    R, P = spark.createDataFrame(refs, PRIORS), spark.createDataFrame(probes, PROBES)
    radius = 20.0
    got = sorted((r.objid, r.id_new) for r in pairs_within_radius(P, R, radius).collect())
    want = sorted((k, r[0]) for k, ra, dec in probes for r in refs if sep(ra, dec, r[1], r[2]) < radius)
    assert got == want
    near = {r.objid: r.id_new for r in nearest_within_radius(P, R, radius).collect()}
    for k, ra, dec in probes:
        cands = [(sep(ra, dec, r[1], r[2]), r[0]) for r in refs if sep(ra, dec, r[1], r[2]) < radius]
        assert near.get(k) == (min(cands)[1] if cands else None)


def test_result_does_not_depend_on_partitioning(spark):
    refs, probes = _random_sky(4)
    R, P = spark.createDataFrame(refs, PRIORS), spark.createDataFrame(probes, PROBES)
    a = sorted(crossmatch(P, R).collect())
    b = sorted(crossmatch(P.repartition(7), R.repartition(3)).collect())
    assert a == b


def test_plans_have_no_nested_loop_or_cartesian_join(spark):
    refs, probes = _random_sky(5, 20, 20)
    R, P = spark.createDataFrame(refs, PRIORS), spark.createDataFrame(probes, PROBES)
    for df in (crossmatch(P, R), pairs_within_radius(P, R, 0.5)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_separation_precision_at_milliarcsec(spark):
    df = spark.createDataFrame([(10.0, 20.0, 10.0, 20.0 + 0.001 / 3600)], "a double, b double, c double, d double")
    v = df.select(angular_separation_arcsec("a", "b", "c", "d").alias("s")).first().s
    assert v == pytest.approx(0.001, rel=1e-6)


def test_distant_probes_compare_few_points(spark):
    """A probe opposite a crowded field, and one at a right angle to it, among 20,000 priors."""
    rnd = random.Random(6)
    refs = [(f"S{i:05d}", 150 + rnd.uniform(-0.5, 0.5), 2 + rnd.uniform(-0.5, 0.5)) for i in range(20_000)]
    probes = [(1.0, 330.0, -2.0), (2.0, 330.1, -2.2), (3.0, 240.0, 0.0)]
    index = build_sky_index(spark.createDataFrame(refs, PRIORS))
    p = _prep(spark.createDataFrame(probes, PROBES), "objid", "ra", "dec", "p_")
    for k in (1, 5):
        compared = {r.p_k: r["count"] for r in _compared_pairs(p, index, k).groupBy("p_k").count().collect()}
        assert len(compared) == 3 and max(compared.values()) < 60
    got = nearest_candidates(spark.createDataFrame(probes, PROBES), index, 5).orderBy("objid", "candidate_rank").collect()
    want = [(key, rank, name) for key, ra, dec in probes for rank, (_, name) in enumerate(sorted((sep(ra, dec, r[1], r[2]), r[0]) for r in refs)[:5], 1)]
    assert [tuple(r)[:3] for r in got] == want


@pytest.mark.parametrize("k, n_refs", [(5, 120), (5, 3)])
def test_nearest_candidates_equal_brute_force(spark, k, n_refs):
    refs, probes = _random_sky(7, n_refs)
    refs.append(("Twin", *refs[0][1:]))  # a tie
    probes = [*probes, (None, 10.0, 10.0), (1000.0, None, 1.0)]
    got = nearest_candidates(spark.createDataFrame(probes, PROBES), spark.createDataFrame(refs, PRIORS), k).collect()
    want = [(key, rank, name) for key, ra, dec in probes if ra is not None for rank, (_, name) in
            enumerate(sorted((round(sep(ra, dec, r[1], r[2]), 6), r[0]) for r in refs)[:k], 1)]
    assert sorted((tuple(r)[:3] for r in got), key=str) == sorted(want, key=str)


def test_one_index_serves_several_searches(spark):
    refs, probes = _random_sky(8)
    index = build_sky_index(spark.createDataFrame(refs, PRIORS))
    for part in (probes[:40], probes[40:]):
        P = spark.createDataFrame(part, PROBES)
        assert sorted(crossmatch(P, index).collect()) == sorted(crossmatch(P, spark.createDataFrame(refs, PRIORS)).collect())


def test_cells_met_in_a_crowd_are_reduced_before_they_are_shuffled(spark):
    """The bound of a probe is found from one row per parent cell, not from all the cells in it."""
    refs, probes = _random_sky(9, 20, 20)
    index = build_sky_index(spark.createDataFrame(refs, PRIORS))
    pairs = _compared_pairs(_prep(spark.createDataFrame(probes, PROBES), "objid", "ra", "dec", "p_"), index)
    plan = pairs._jdf.queryExecution().optimizedPlan().toString().splitlines()
    below = [plan[i + 1] for i, line in enumerate(plan) if "Window [" in line]
    assert len(below) == len(index.levels) and all("Aggregate" in line for line in below)


@pytest.mark.parametrize("k", [1, 5])
def test_crowded_field_needs_no_cells(spark, k):
    rnd = random.Random(9)
    refs = [(f"S{i:04d}", 150 + rnd.uniform(0, 0.005), 2 + rnd.uniform(0, 0.005)) for i in range(800)]
    probes = [(float(j), 150 + rnd.uniform(0, 0.005), 2 + rnd.uniform(0, 0.005)) for j in range(60)]
    index = build_sky_index(spark.createDataFrame(refs, PRIORS))
    got = {(r.objid, r.candidate_rank): r.id_new for r in nearest_candidates(spark.createDataFrame(probes, PROBES), index, k).collect()}
    best = {p[0]: sorted(refs, key=lambda r: sep(*p[1:], *r[1:]))[:k] for p in probes}
    assert got == {(p, i + 1): r[0] for p, near in best.items() for i, r in enumerate(near)}
    assert "cells" not in vars(index)
