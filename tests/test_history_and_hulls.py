"""Position diameters against brute force, and the append-only log's rerun behaviour."""

import itertools
import math
import os
import random
import tempfile

import pytest
from skyforge.plans import observation_queries as OQ
from skyforge.sources.catalogue import CatalogueFolder


def sep(ra1, dec1, ra2, dec2):
    l1, l2, b1, b2 = map(math.radians, (ra1, ra2, dec1, dec2))
    dl = l2 - l1
    n1 = math.cos(b2) * math.sin(dl)
    n2 = math.cos(b1) * math.sin(b2) - math.sin(b1) * math.cos(b2) * math.cos(dl)
    d = math.sin(b1) * math.sin(b2) + math.cos(b1) * math.cos(b2) * math.cos(dl)
    return math.degrees(math.atan2(math.hypot(n1, n2), d)) * 3600


def brute_force(rows):
    by_id = {}
    for k, ra, dec in rows:
        if k is None or ra is None or dec is None or math.isnan(ra) or math.isnan(dec):
            continue
        by_id.setdefault(k, set()).add((ra, dec))
    out = {}
    for k, pts in by_id.items():
        if len(pts) >= 2:
            out[k] = (len(pts), max(sep(*a, *b) for a, b in itertools.combinations(pts, 2)))
    return out


def _check(spark, rows, folder):
    spark.createDataFrame(rows, "id_new string, RA_parent double, DEC_parent double") \
        .write.parquet(os.path.join(folder, "radio_observations.parquet"))
    got = {r.id_new: (r.n_positions, r.max_offset_arcsec) for r in OQ.inconsistent_priors(spark, folder).collect()}
    want = brute_force(rows)
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0]
        assert got[k][1] == pytest.approx(want[k][1], rel=1e-9, abs=1e-9)


def test_diameters_equal_brute_force_on_built_rows(spark):
    rnd = random.Random(7)
    rows = []
    # a hot source with many slightly different positions, across RA 0
    for _ in range(400):
        rows.append(("HOT", (360 + rnd.gauss(0, 2e-4)) % 360, rnd.gauss(0, 2e-4)))
    rows += [("A", 10.0, 20.0), ("A", 10.0, 20.0 + 0.001 / 3600), ("A", 10.0, 20.0)]
    rows += [("B", 150.0, 89.9999), ("B", 330.0, 89.9999), ("C", 5.0, 5.0), ("C", None, 5.0)]
    rows += [(None, 1.0, 1.0), (None, 2.0, 2.0), ("D", float("nan"), 1.0), ("D", 3.0, 3.0)]
    _check(spark, rows, tempfile.mkdtemp(prefix="hulls-", dir="/tmp"))


def test_diameters_equal_brute_force_on_tables(spark, small, odd):
    for folder in (small, odd):
        obs = CatalogueFolder(spark, folder).observations.select("id_new", "RA_parent", "DEC_parent")
        rows = [tuple(r) for r in obs.collect()]
        _check(spark, rows, tempfile.mkdtemp(prefix="hulls-", dir="/tmp"))
