"""Per-key operators: multiplicity, distinct values, best record per key, one position per key.

Everything here is a ``groupBy`` with map-side partial aggregation, joined back to the rows where
the rows must be kept. A window partitioned by the key would gather a whole key group into one
task, so a single hot key (or a mass of null keys) would pin one task with a large share of the
rows; a partial aggregate reduces every key to a single small record before the shuffle instead.
Null keys form one group, and joins back are null-safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_KEY = "__group_key"


def attach_key_aggregates(df: DataFrame, key: str, aggs: dict[str, Column]) -> DataFrame:
    """Add per-key aggregates to every row of ``df`` (all rows kept, null key as one group).

    Keys are compared as structs, in which nulls are equal, so the aggregates are joined where they were made."""
    agg = df.groupBy(F.struct(key).alias(_KEY)).agg(*[c.alias(n) for n, c in aggs.items()])
    joined = df.join(agg, F.struct(key) == F.col(_KEY), "left")
    return joined.select(*[F.col(f"`{c}`") for c in df.columns], *[F.col(n) for n in aggs])


def multiplicity(df: DataFrame, key: str, count_col: str, flag_col: str) -> DataFrame:
    """Add the number of rows sharing the key and whether it is more than one."""
    out = attach_key_aggregates(df, key, {count_col: F.count(F.lit(1))})
    return out.withColumn(flag_col, F.col(count_col) > 1)


def observation_groups(df: DataFrame, key: str = "id_new", value: str = "band") -> DataFrame:
    """Per source: ``n_observations``, ``has_multiple_observations`` and ``bands_observed``
    (its distinct non-null values, sorted ascending), from one partial aggregation."""
    out = attach_key_aggregates(df, key, {
        "n_observations": F.count(F.lit(1)),
        "bands_observed": F.sort_array(F.collect_set(F.col(value))),
    })
    return out.select(
        *[F.col(f"`{c}`") for c in df.columns], "n_observations",
        (F.col("n_observations") > 1).alias("has_multiple_observations"), "bands_observed",
    )


def top_per_key(df: DataFrame, key: str | list[str], order: list[tuple[str, str]],
                count_col: str | None = None) -> DataFrame:
    """One row per key (null key as one group): the first row under ``order``, a list of
    (column, "asc" | "desc") with nulls last; "desc" needs a numeric column. Remaining ties go
    to the smallest row. Optionally adds the group's row count.

    Implemented as ``min(struct(sort key, row))`` per key, so each task keeps only its best row
    per key before the shuffle (top-1 pushdown) whatever the group size.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    sort_parts = []
    for i, (c, direction) in enumerate(order):
        sort_parts.append(F.col(c).isNull().alias(f"n{i}"))
        v = F.col(c)
        if direction == "desc":
            if isinstance(types[c], (T.TimestampType, T.TimestampNTZType)):
                v = F.unix_micros(v.cast("timestamp"))
            v = -v
        sort_parts.append(v.alias(f"v{i}"))
    payload = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    best = F.min(F.struct(F.struct(*sort_parts).alias("k"), payload.alias("row"))).alias("best")
    aggs = [best]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    keys = [key] if isinstance(key, str) else list(key)
    grouped = df.groupBy(*[F.col(k).alias(f"{_KEY}{i}") for i, k in enumerate(keys)]).agg(*aggs)
    cols = [F.col("best.row")[c].alias(c) for c in df.columns]
    if count_col:
        cols.append(F.col(count_col))
    return grouped.select(*cols)


def first_position_per_key(df: DataFrame, key: str, ra: str, dec: str) -> DataFrame:
    """One row per key (null key as one row) with the smallest (ra, dec) pair, by ra then dec,
    among its rows where both are non-null; both null when there is none."""
    pos = F.when(F.col(ra).isNotNull() & F.col(dec).isNotNull(), F.struct(F.col(ra).alias("a"), F.col(dec).alias("d")))
    g = df.groupBy(F.col(key)).agg(F.min(pos).alias("p"))
    return g.select(F.col(key), F.col("p.a").alias(ra), F.col("p.d").alias(dec))


def distinct_key_count(df: DataFrame, key: str) -> Column:
    """Distinct values of ``key`` with null counted as one value (as ``SELECT DISTINCT`` counts)."""
    return F.count_distinct(F.col(key)) + F.coalesce(F.max(F.col(key).isNull().cast("int")), F.lit(0))
