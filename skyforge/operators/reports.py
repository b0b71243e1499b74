"""Small row-level operators used by the stages and reports: filters, ordering and previews."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_grade(df: DataFrame, grade: int = 3, column: str = "grade") -> DataFrame:
    """Rows whose grade equals ``grade`` (equality, not a threshold; null grades are dropped)."""
    return df.filter(F.col(column) == grade)


def filter_flag(df: DataFrame, flag: str) -> DataFrame:
    """Rows where a Boolean flag is true (false and null are dropped)."""
    return df.filter(F.coalesce(F.col(flag), F.lit(False)))


def sort_by_key(df: DataFrame, key: str = "id_new") -> DataFrame:
    """Ascending by key in binary text order, nulls first."""
    return df.orderBy(F.col(key).asc_nulls_first())


def preview(df: DataFrame, n: int, order_by: list[str], where: Column | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order (all order columns ascending, nulls first), optionally
    filtered first. Spark plans this as a distributed top-k (each task keeps its best ``n``)."""
    rows = df.filter(where) if where is not None else df
    return rows.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
