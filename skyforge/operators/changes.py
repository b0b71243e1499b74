"""Change detection between editions and snapshots, and key-based upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _same(a: Column, b: Column) -> Column:
    """Null-safe equality (Spark also treats NaN as equal to NaN)."""
    return a.eqNullSafe(b)


def diff_by_key(a: DataFrame, b: DataFrame, key: str, compare: list[str], carry: str) -> DataFrame:
    """Rows of ``key`` that were added (only in b), removed (only in a) or revised (a compared
    column differs, null equal to null). ``carry`` is taken from b, else a. Each side must
    have one row per key."""
    left = a.select(F.col(key).alias("__ka"), *[F.col(c).alias(f"a_{c}") for c in compare])
    right = b.select(F.col(key).alias("__kb"), *[F.col(c).alias(f"b_{c}") for c in compare])
    j = left.join(right, F.col("__ka") == F.col("__kb"), "full_outer")
    changed = None
    for c in compare:
        d = ~_same(F.col(f"a_{c}"), F.col(f"b_{c}"))
        changed = d if changed is None else changed | d
    in_a, in_b = F.col("__ka").isNotNull(), F.col("__kb").isNotNull()
    change = (F.when(in_a & ~in_b, F.lit("removed")).when(~in_a & in_b, F.lit("added"))
              .when(changed, F.lit("revised")))
    return j.select(
        F.coalesce(F.col("__kb"), F.col("__ka")).alias(key), change.alias("change"),
        F.when(in_b, F.col(f"b_{carry}")).otherwise(F.col(f"a_{carry}")).alias(carry),
    ).filter(F.col("change").isNotNull())


def pair_changes(a: DataFrame, b: DataFrame, key: str, compare: list[str]) -> DataFrame:
    """Keys (null-safe) present on one side only, or whose compared columns differ, with both sides."""
    left = a.select(F.col(key).alias("__ka"), F.lit(True).alias("__in_a"), *[F.col(c).alias(f"{c}_a") for c in compare])
    right = b.select(F.col(key).alias("__kb"), F.lit(True).alias("__in_b"), *[F.col(c).alias(f"{c}_b") for c in compare])
    j = left.join(right, F.col("__ka").eqNullSafe(F.col("__kb")), "full_outer")
    differs = None
    for c in compare:
        d = ~_same(F.col(f"{c}_a"), F.col(f"{c}_b"))
        differs = d if differs is None else differs | d
    one_side = F.col("__in_a").isNull() | F.col("__in_b").isNull()
    key_col = F.when(F.col("__in_b").isNotNull(), F.col("__kb")).otherwise(F.col("__ka")).alias(key)
    return j.filter(one_side | differs).select(key_col, *[F.col(f"{c}_{s}") for c in compare for s in ("a", "b")])


def upsert_by_key(existing: DataFrame | None, updates: DataFrame, key: str) -> DataFrame:
    """Merge: every update row replaces the existing row with the same key (null matches null) or
    is inserted; existing keys absent from the updates keep their row. Applying the same updates
    twice gives the same table."""
    if existing is None:
        return updates
    keys = updates.select(F.col(key).alias("__k")).distinct()
    kept = existing.join(keys, F.col(key).eqNullSafe(F.col("__k")), "left_anti")
    return kept.unionByName(updates, allowMissingColumns=True)
