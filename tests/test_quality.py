"""Quality rules, summaries and the gate on small rows built here (edge cases of every threshold)."""

import pytest

from skyforge.functions.quality import observation_rules
from skyforge.operators import quality as Q
from skyforge.plans import medallion as M

COLS = ("RA_peak_alma", "DEC_peak_alma", "flux_peak", "noise", "sn", "beam_maj", "separation_prior")
BASE = dict(RA_peak_alma=150.0, DEC_peak_alma=2.0, flux_peak=1.0, noise=0.125, sn=8.0, beam_maj=0.5,
            separation_prior=0.1)
# (changes to the base row, expected valid_coords, positive_noise, sn_consistent, separation, all_pass)
CASES = [
    ({}, True, True, True, True, True),
    (dict(RA_peak_alma=360.0, DEC_peak_alma=-90.0), True, True, True, True, True),
    (dict(DEC_peak_alma=None), None, True, True, True, None),
    (dict(RA_peak_alma=361.0, DEC_peak_alma=None), False, True, True, True, False),
    (dict(sn=8.5), True, True, False, True, False),
    (dict(flux_peak=-1.0, sn=99.0), True, True, True, True, True),
    (dict(flux_peak=None), True, True, True, True, True),
    (dict(noise=0.0), True, False, None, True, False),
    (dict(noise=-0.125, sn=-8.0), True, False, True, True, False),
    (dict(beam_maj=0.25, separation_prior=0.19), True, True, True, True, True),
    (dict(beam_maj=0.26, separation_prior=0.19), True, True, True, False, False),
    (dict(beam_maj=None, separation_prior=0.2), True, True, True, False, False),
]
SCHEMA = ", ".join(f"{c} double" for c in COLS) + ", z_phot_eazy double, zsp_best_avail double, case_id int"


def _rows(spark, cases):
    rows = []
    for i, (change, *_ignored) in enumerate(cases):
        r = {**BASE, **change}
        rows.append(tuple(r[c] for c in COLS) + (1.0, -99.0, i))
    return spark.createDataFrame(rows, SCHEMA)


def test_rule_edge_cases(spark):
    out = Q.apply_rules(_rows(spark, CASES), observation_rules()).orderBy("case_id").collect()
    for row, (change, *expected) in zip(out, CASES):
        got = [row.qc_valid_coords, row.qc_positive_noise, row.qc_sn_consistent, row.qc_separation, row.qc_all_pass]
        assert got == expected, change


def test_informational_rules_do_not_gate(spark):
    out = Q.apply_rules(_rows(spark, CASES[:1]), observation_rules()).first()
    assert out.qc_all_pass is True and out.qc_eazypy_pass is True and out.qc_zspec is False


def test_summary_counts_null_verdict_as_failed_but_not_as_false(spark):
    flagged = Q.apply_rules(_rows(spark, CASES), observation_rules())
    s = Q.qc_summary(flagged).first()
    assert (s.total, s.passed, s.failed) == (12, 5, 7)
    assert s.pct_passed == pytest.approx(100 * 5 / 12)
    b = Q.qc_failure_breakdown(flagged, observation_rules()).first()
    assert (b.fail_coords, b.fail_noise, b.fail_sn_consistency, b.fail_separation) == (1, 2, 1, 2)


def _gate_rows(spark, n_pass, n_total):
    cases = [({},) + (True,) * 5] * n_pass + [(dict(noise=0.0),) + (True,) * 5] * (n_total - n_pass)
    return Q.apply_rules(_rows(spark, cases), observation_rules()) if cases else \
        Q.apply_rules(_rows(spark, CASES).limit(0), observation_rules())


@pytest.mark.parametrize("n_pass,n_total,passed", [(9, 10, True), (8, 10, False), (0, 0, False)])
def test_gate_threshold_and_empty_input(spark, n_pass, n_total, passed):
    verdict = Q.quality_verdict(_gate_rows(spark, n_pass, n_total), 0.90).first().asDict()
    assert verdict["passed"] is passed
    if passed:
        Q.enforce_gate(verdict)
    else:
        with pytest.raises(Q.QualityGateError):
            Q.enforce_gate(verdict)


def test_profile_is_typed_and_unpivoted(spark):
    df = spark.createDataFrame([(1.0, None), (3.0, None)], "a double, b double")
    rows = {r.column_name: r for r in Q.profile(df, ["a", "b"]).collect()}
    assert rows["a"].n == 2 and rows["a"].mean == 2.0 and rows["a"].min == 1.0 and rows["a"].max == 3.0
    assert rows["a"].stddev == pytest.approx(2 ** 0.5)
    assert rows["b"].n == 0 and rows["b"].mean is None and rows["b"].stddev is None


def test_silver_observations_keeps_every_row_and_groups_null_ids(spark):
    schema = ("id_new string, srcid bigint, RA_peak_alma double, DEC_peak_alma double, RA_parent double, "
              "DEC_parent double, band bigint, projectID string, frequency double, beam_maj double, "
              "separation_prior double, flux_peak double, noise double, sn double, flux_aper double, "
              "eflux_aper double, z_phot_eazy double, zsp_best_avail double, file string")
    base = ["S1", 1, 150.0, 2.0, 150.0, 2.0, 6, "P", 100.0, 0.5, 0.1, 1.0, 0.125, 8.0, 1.0, 0.1, 1.0, -99.0, "f"]

    def row(**kw):
        r = dict(zip([c.split()[0] for c in schema.split(", ")], base))
        r.update(kw)
        return tuple(r.values())

    rows = [row(), row(band=3), row(), row(id_new="S1 "), row(id_new=None, band=None),
            row(id_new=None, noise=float("nan"))]
    out = M.silver_observations(spark.createDataFrame(rows, schema))
    got = sorted(((r.id_new, r.n_observations, r.bands_observed) for r in out.collect()), key=str)
    assert out.count() == 6
    assert ("S1", 3, ["3", "6"]) in got and ("S1 ", 1, ["6"]) in got and (None, 2, ["6"]) in got
    nan_row = [r for r in out.collect() if r.id_new is None and r.noise is None]
    assert len(nan_row) == 1 and nan_row[0].qc_positive_noise is None
