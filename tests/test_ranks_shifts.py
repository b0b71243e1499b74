"""Exact medians, offsets between catalogues and the accuracy of photometric redshifts, against plain versions."""

import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from skyforge.functions.sky import moved_position, offset_arcsec
from skyforge.plans import gold_queries, medallion, sky_queries
from tests.test_sky import PRIORS, sep


def test_moving_by_an_offset_arrives(spark):
    """Across RA 0, next to both poles, and without any distance."""
    pairs = [(359.9999, 10.0, 0.0002, 10.0003), (20.0, 89.9999, 200.0, 89.9998), (5.0, -89.9999, 95.0, -89.9999), (7.0, 3.0, 7.0, 3.0)]
    df = spark.createDataFrame(pairs, "a double, b double, c double, d double")
    east, north = offset_arcsec("a", "b", "c", "d")
    for r in df.select("*", east.alias("e"), north.alias("n")).select("*", *[c.alias(x) for c, x in zip(moved_position("a", "b", "e", "n"), "xy")]).collect():
        assert sep(r.x, r.y, r.c, r.d) < 1e-6
        assert math.hypot(r.e, r.n) == pytest.approx(sep(r.a, r.b, r.c, r.d))


def test_a_shifted_programme_keeps_its_matches(spark):
    """Made-up fields: one programme lies 1.2 arcsec off, one has too few spectra to tell, and one spectrum has no valid place."""
    rnd = random.Random(3)
    priors = [(f"S{i:03d}", (359.99 + (i % 10) * 0.003) % 360, 30 + i // 10 * 0.003) for i in range(60)]
    degree = 1 / 3600

    def near(i, east, north):
        _, ra, dec = priors[i]
        return (ra + (east + rnd.gauss(0, 0.02)) * degree / math.cos(math.radians(dec))) % 360, dec + (north + rnd.gauss(0, 0.02)) * degree

    spectra = [(float(i), "off", *near(i, -0.8, 0.9)) for i in range(40)]
    spectra += [(100.0 + i, None, *near(40 + i, 0.9, 0.0)) for i in range(9)] + [(200.0, "off", 10.0, 95.0)]
    frame = spark.createDataFrame(spectra, "objid double, root string, ra double, dec double").withColumns(
        {"catalogue_version": F.lit("v1.0"), "file": F.lit("f"), "zgrade": F.lit(1.0)})
    observations = spark.createDataFrame(priors, PRIORS)
    got = {r.objid: r for r in sky_queries.aligned_crossmatch(frame, observations).collect()}
    plain = {r.objid: r for r in medallion.silver_crossmatch(frame, observations).collect()}
    assert len(got) == len(spectra) and not any(r.is_matched for r in plain.values())
    for i in range(40):
        assert got[i].is_matched and got[i].id_new == priors[i][0] and got[i].n_offsets == 40
        assert (got[i].shift_east, got[i].shift_north) == pytest.approx((0.8, -0.9), abs=0.03)
    for i in range(9):
        r = got[100 + i]
        assert (r.n_offsets, r.shift_east, r.shift_north) == (9, 0, 0)
        assert (r.id_new, r.separation_arcsec, r.is_matched) == tuple(plain[100 + i][c] for c in ("id_new", "separation_arcsec", "is_matched"))
    assert got[200].id_new is None and not got[200].is_matched


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_photometric_redshifts_against_gold(spark, data_dir, folder):
    gold = gold_queries.gold_frame(spark, f"{data_dir}/{folder}", "v4.6").filter("z_phot_eazy > 0 and zsp_dja_new > 0")
    bins = {}
    for r in {tuple(r) for r in gold.select("id_new", "file", "z_phot_eazy", "zsp_dja_new").collect()}:
        bins.setdefault(math.floor(r[3]), []).append((r[2] - r[3]) / (1 + r[3]))
    want = {}
    for z, errors in bins.items():
        bias = statistics.median(errors)
        want[z] = (len(errors), bias, 1.4826 * statistics.median(abs(e - bias) for e in errors), sum(abs(e) > 0.15 for e in errors) / len(errors))
    got = {r.z_from: tuple(r)[1:] for r in gold_queries.photoz_accuracy(spark, f"{data_dir}/{folder}").collect()}
    assert got.keys() == want.keys() and len(want) > 1
    for z, row in want.items():
        assert got[z] == pytest.approx(row)


def test_programmes_that_stay_keep_their_matches(spark, odd):
    plain = {r.objid: tuple(r[c] for c in ("id_new", "separation_arcsec", "is_matched")) for r in sky_queries.crossmatch_frame(spark, odd).collect()}
    got = sky_queries.aligned_matches(spark, odd).collect()
    assert len(got) == len(plain)
    assert all(plain[r.objid] == (r.id_new, r.separation_arcsec, r.is_matched) for r in got if not (r.shift_east or r.shift_north))
