"""CSV readers for the bronze landing: catalogue CSVs and versioned release files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared schema of a spectra release file, in file column order.
SPECTRA_FILE_SCHEMA = (
    "objid double, ra double, dec double, file string, root string, valid string, grade double, "
    "zgrade double, effexptm double, grating string, obs_time timestamp"
)
# Timestamps in release files: ISO-8601 with microseconds and a UTC offset.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# An unquoted empty field is null; a quoted empty field ("") is empty text. The reader marks the
# latter with this control character and turns it back into "" in every text column.
EMPTY_TEXT_MARK = "\u0000"


def restore_empty_text(df: DataFrame) -> DataFrame:
    fixes = {f.name: F.when(F.col(f"`{f.name}`") == EMPTY_TEXT_MARK, F.lit("")).otherwise(F.col(f"`{f.name}`"))
             for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns(fixes) if fixes else df


def read_csv(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """A CSV with a header, untransformed. ``infer=True`` infers column types (as a landing job
    usually does); ``infer=False`` is lossless: every column is the field text."""
    df = (
        spark.read.option("header", True).option("inferSchema", infer).option("nanValue", "NaN")
        .option("emptyValue", EMPTY_TEXT_MARK).option("mode", "FAILFAST").csv(path)
    )
    return restore_empty_text(df)


def release_path(prefix: str, feed: str, version: str) -> str:
    """Location of one release file: ``<prefix>/<feed>_<version>.csv.gz``."""
    return f"{prefix.rstrip('/')}/{feed}_{version}.csv.gz"


def release_files(spark: SparkSession, folder: str) -> DataFrame:
    """The release files in a folder as a manifest: source_name, version and path. Files are listed, not read."""
    name = F.regexp_extract("path", r"([^/]+)\.csv\.gz$", 1)
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*_*.csv.gz").load(folder)
    return listed.select(F.regexp_extract(name, "^(.*)_([^_]*)$", 1).alias("source_name"), F.regexp_extract(name, "^(.*)_([^_]*)$", 2).alias("version"), "path")


def read_release(spark: SparkSession, prefix: str, feed: str, version: str,
                 schema: str = SPECTRA_FILE_SCHEMA, partitions: int | None = None) -> DataFrame:
    """Load one gzip release file with a declared schema. A missing file is an error.

    Gzip is not splittable, so one task decompresses each file; ``partitions`` spreads the rows
    for the work downstream."""
    return read_release_path(spark, release_path(prefix, feed, version), schema, partitions)


def read_release_path(spark: SparkSession, path: str, schema: str = SPECTRA_FILE_SCHEMA,
                      partitions: int | None = None) -> DataFrame:
    df = (
        spark.read.schema(schema).option("header", True).option("nanValue", "NaN")
        .option("emptyValue", EMPTY_TEXT_MARK).option("timestampFormat", TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST").csv(path)
    )
    df = restore_empty_text(df)
    return df.repartition(partitions) if partitions else df
