"""Schema enforcement and per-key operators on small rows built here."""

import math

from skyforge.functions.text import is_unreadable_bool, parse_bool
from skyforge.operators.groups import first_position_per_key, multiplicity, observation_groups, top_per_key
from skyforge.operators.schema import enforce_schema
from skyforge.plans import medallion as M


def test_enforce_schema_nan_text_and_bool(spark):
    df = spark.createDataFrame([(float("nan"), "3.0", " False", 1.5), (2.0, "x", "unknown", float("nan"))],
                               "a double, g string, v string, other double")
    out = enforce_schema(df, {"a": "double", "g": "int", "v": "boolean"}).collect()
    assert out[0].a is None and out[0].g == 3 and out[0].v is False and out[0].other == 1.5
    assert out[1].a == 2.0 and out[1].g is None and out[1].v is None and out[1].other is None


def test_bool_words(spark):
    words = ["True", "t", " YES ", "y", "1", "false", "F", "no", "N", "0", "", "unknown", None]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = [(r.b, r.bad) for r in df.select(parse_bool("w").alias("b"), is_unreadable_bool("w").alias("bad")).collect()]
    assert [g[0] for g in got] == [True] * 5 + [False] * 5 + [None, None, None]
    assert [g[1] for g in got] == [False] * 10 + [False, True, False]


def test_top_per_key_longest_exposure_nulls_last_ties_by_file(spark):
    rows = [(1.0, 100.0, "b"), (1.0, 100.0, "a"), (1.0, None, "0"), (2.0, None, "z"), (None, 5.0, "q"),
            (None, 7.0, "r")]
    df = spark.createDataFrame(rows, "objid double, effexptm double, file string")
    best = top_per_key(df, "objid", [("effexptm", "desc"), ("file", "asc")], count_col="n")
    got = {r.objid: (r.file, r.n) for r in best.collect()}
    assert got == {1.0: ("a", 3), 2.0: ("z", 1), None: ("r", 2)}


def test_multiplicity_null_safe(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), (None,), ("b",)], "k string")
    got = sorted(((r.k, r.n, r.m) for r in multiplicity(df, "k", "n", "m").collect()), key=str)
    assert got == [("a", 2, True), ("a", 2, True), ("b", 1, False)] + [(None, 3, True)] * 3


def test_first_position_per_key(spark):
    df = spark.createDataFrame([("s", 2.0, 1.0), ("s", 1.0, 5.0), ("s", 1.0, 4.0), ("s", None, 0.0),
                                ("t", None, 1.0), (None, 3.0, 3.0)], "k string, ra double, dec double")
    got = {r.k: (r.ra, r.dec) for r in first_position_per_key(df, "k", "ra", "dec").collect()}
    assert got == {"s": (1.0, 4.0), "t": (None, None), None: (3.0, 3.0)}


def test_silver_spectra_grade_equality_and_typing(spark):
    cols = "objid double, ra double, dec double, file string, root string, valid string, grade double, " \
           "zgrade double, effexptm double, grating string, obs_time timestamp, catalogue_version string"
    rows = [(1.0, 1.0, 1.0, "f1", "r", "yes", 3.0, 1.5, 10.0, "g", None, "v"),
            (1.0, 1.0, 1.0, "f2", "r", "no", 3.0, 2.5, float("nan"), "g", None, "v"),
            (1.0, 1.0, 1.0, "f3", "r", "no", 4.0, 2.5, 99.0, "g", None, "v"),
            (float("nan"), 1.0, 1.0, "f4", "r", "1", 3.0, 1.0, 1.0, "g", None, "v"),
            (2.0, 1.0, 1.0, "f5", "r", "1", float("nan"), 1.0, 1.0, "g", None, "v")]
    out = {r.objid: r for r in M.silver_spectra(spark.createDataFrame(rows, cols)).collect()}
    assert set(out) == {1.0, None}
    assert out[1.0].file == "f1" and out[1.0].n_rows_per_objid == 2 and out[1.0].has_multiple_rows
    assert out[1.0].valid is True and out[1.0].grade == 3 and out[1.0].row_rank_within_objid == 1
    assert out[None].file == "f4" and not math.isnan(out[None].effexptm)


def test_no_python_udf_in_silver_plans(spark):
    cols = "objid double, ra double, dec double, file string, root string, valid string, grade double, " \
           "zgrade double, effexptm double, grating string, obs_time timestamp, catalogue_version string"
    df = spark.createDataFrame([], cols)
    plan = M.silver_spectra(df)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_group_aggregates_are_joined_without_another_shuffle(spark):
    """The rows and their partial aggregates are shuffled once each, null keys included."""
    df = spark.createDataFrame([("a", "6"), ("a", "7"), (None, "3"), (None, "3"), ("b", None)], "id_new string, band string")
    out = observation_groups(df.hint("merge"))
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert sorted(map(tuple, out.select("id_new", "n_observations", "bands_observed").collect()), key=str) == sorted(
        [("a", 2, ["6", "7"]), ("a", 2, ["6", "7"]), (None, 2, ["3"]), (None, 2, ["3"]), ("b", 1, [])], key=str)
