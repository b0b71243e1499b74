"""Structured Streaming landing of release files: every file that appears in a landing folder is
read once with the declared schema, stamped with the edition from its file name, and appended
to a bronze Parquet table. Progress lives in the checkpoint, so the stream can be stopped and
restarted at any time; the file source and the Parquet sink's commit log make each file land
exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyforge.sources.files import EMPTY_TEXT_MARK, SPECTRA_FILE_SCHEMA, TIMESTAMP_FORMAT, restore_empty_text


def release_stream(spark: SparkSession, landing_dir: str, feed: str = "jwst_spectra",
                   schema: str = SPECTRA_FILE_SCHEMA, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the rows of ``<feed>_<version>.csv.gz`` files, with ``catalogue_version``."""
    reader = (
        spark.readStream.schema(schema).option("header", True).option("nanValue", "NaN")
        .option("timestampFormat", TIMESTAMP_FORMAT).option("emptyValue", EMPTY_TEXT_MARK)
        .option("pathGlobFilter", f"{feed}_*.csv.gz")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = reader.csv(landing_dir)
    version = F.regexp_extract(F.col("_metadata.file_name"), rf"^{feed}_(.+)\.csv\.gz$", 1)
    return restore_empty_text(rows).withColumn("catalogue_version", version)


def land_available_releases(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                            feed: str = "jwst_spectra") -> StreamingQuery:
    """Process every file not yet landed, then stop (an incremental batch run of the stream)."""
    query = (
        release_stream(spark, landing_dir, feed).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start(table_dir)
    )
    query.awaitTermination()
    return query
