"""Reports on matches and sources against brute force over all priors of the smallest tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from skyforge.plans import observation_queries, sky_queries
from skyforge.sources.catalogue import CatalogueFolder
from tests.test_sky import sep


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def priors(spark, folder):
    rows = observation_queries.unique_priors(spark, folder).collect()
    return [tuple(r) for r in rows if r[0] is not None and r[1] is not None and 0 <= r[1] <= 360 and -90 <= r[2] <= 90]


def test_reliability_and_candidates(spark, folder, priors):
    spectra = {r.objid: (r.ra, r.dec) for r in sky_queries.crossmatch_frame(spark, folder).collect()}
    rows = sky_queries.match_reliability(spark, folder).collect()
    ranked = {}
    for r in sky_queries.counterpart_candidates(spark, folder).orderBy("candidate_rank").collect():
        ranked.setdefault(r.objid, []).append(r.id_new)
    assert len(rows) == len(ranked) > 20
    for r in rows:
        near = sorted((sep(*spectra[r.objid], ra, dec), name) for name, ra, dec in priors)
        n = sum(s < 30 for s, _ in near) - r.is_matched
        assert r.n_nearby == n and r.id_new == ranked[r.objid][0]
        assert [s for s, name in near if name in ranked[r.objid]] == pytest.approx([s for s, _ in near[:5]], abs=1e-6)
        assert r.p_tolerance == pytest.approx(1 - math.exp(-n * (0.5 / 30) ** 2))
        assert r.p_match == (pytest.approx(1 - math.exp(-n * (r.separation_arcsec / 30) ** 2)) if r.is_matched else None)


def test_groups_of_sources(spark, folder, priors):
    group = {name: name for name, _, _ in priors}
    for i, (a, ra, dec) in enumerate(priors):
        for b, other_ra, other_dec in priors[:i]:
            if abs(dec - other_dec) < 0.001 and group[a] != group[b] and sep(ra, dec, other_ra, other_dec) < 0.5:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    counts = {r.id_new: r for r in observation_queries.silver_observations_frame(spark, folder).groupBy("id_new").agg(
        F.count("*").alias("n"), F.any_value("bands_observed").alias("bands")).collect()}
    want = []
    for name, head in group.items():
        ids = [k for k, v in group.items() if v == head]
        if len(ids) > 1:
            want.append((name, head, len(ids), sum(counts[k].n for k in ids), sorted({b for k in ids for b in counts[k].bands})))
    assert sorted(map(tuple, sky_queries.duplicate_source_groups(spark, folder).collect())) == sorted(want)


def test_a_chain_of_sources_is_one_group(spark, small, tmp_path):
    """Made-up ids across RA 0: a chain with 0.4 arcsec between neighbours, two ids at one position, and one alone."""
    places = {"C": 359.9999, "A": (359.9999 + 0.4 / 3600) % 360, "B": (359.9999 + 0.8 / 3600) % 360, "x": 50.0, "X": 50.0, "alone": 50.1}
    row = CatalogueFolder(spark, small).observations.limit(1).drop("id_new", "RA_parent", "DEC_parent", "band")
    sources = spark.createDataFrame([(k, ra, 0.0, band) for k, ra in places.items() for band in (3, 7)], "id_new string, RA_parent double, DEC_parent double, band bigint")
    row.join(sources, F.lit(True)).write.parquet(str(tmp_path / "radio_observations.parquet"))
    got = sorted(map(tuple, sky_queries.duplicate_source_groups(spark, str(tmp_path)).collect()))
    assert got == sorted([(k, "A", 3, 6, ["3", "7"]) for k in "ABC"] + [(k, "X", 2, 4, ["3", "7"]) for k in "xX"])
