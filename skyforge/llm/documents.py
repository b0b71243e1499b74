"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skyforge.session import new_work_root


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once under the shared checkpoint folder and read back: later steps neither
    compute it again nor depend on executors that held parts of it."""
    path = new_work_root(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def beside_groups(df: DataFrame, keys: list[str], name: str, part: Column, whole: Callable[[str], Column], spread: Column, ways: int = 64) -> DataFrame:
    """``df`` with an aggregate of each group of equal ``keys`` (nulls together) beside every row, as column ``name``.

    ``spread`` deals the rows of a group into ``ways`` parts; ``part`` aggregates a part and ``whole`` the results of
    all parts. No task meets more than one part of a group, so a group may hold any share of the rows."""
    way = unused_name(df, "way")
    df = df.withColumn(way, F.pmod(spread, F.lit(ways)))
    parts = df.groupBy(*keys, way).agg(part.alias(name)).withColumn(name, whole(name).over(W.partitionBy(*keys)))
    renamed = parts.select(*[F.col(c).alias(f"{c} of group") for c in (*keys, way)], name)
    same = [F.col(c).eqNullSafe(F.col(f"{c} of group")) for c in (*keys, way)]
    return df.join(renamed, same, "left").select(*[F.col(f"`{c}`") for c in df.columns if c != way], name)
