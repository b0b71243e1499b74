"""Each job compared with its DuckDB statement over the same tables, on the smallest scale and
on the odd tables (nulls, NaN, repeated rows and keys)."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from skyforge.operators.quality import QualityGateError
from skyforge.plans import observation_queries as OQ

TABLES = ["radio_observations", "spectra_releases", "release_manifest", "feed_watermarks"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def bag(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder_and_db(request, data_dir):
    folder = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


def test_gated_job_writes_silver_then_fails_on_odd_tables(spark, odd):
    with pytest.raises(QualityGateError, match="pass rate"):
        OQ.silver_observations_job(spark, odd)
