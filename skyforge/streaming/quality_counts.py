"""Running quality counts per receiver band while observation files stream in.

Each row is typed and flagged as in silver (the flags need no other row), and a stateful
aggregation keeps the counts per band in the checkpoint. Every micro-batch commits the full,
updated counts as a new snapshot of the result table, so the latest snapshot is always the
running total and a restart resumes from the checkpointed state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skyforge.functions.quality import observation_rules
from skyforge.operators import quality as Q
from skyforge.plans import medallion as M
from skyforge.sources.snapshots import SnapshotStore

COUNTS_TABLE = "silver.quality_counts_by_band"


def flagged_observations(rows: DataFrame) -> DataFrame:
    """Row-local silver typing and quality flags (no per-source columns), for streams."""
    return M.flag_observations(rows)


def quality_counts(flagged: DataFrame, key: str = "band") -> DataFrame:
    return Q.qc_failures_by(flagged, key, observation_rules())


def observation_stream(spark: SparkSession, folder: str, schema, file_glob: str = "*.parquet",
                       bytes_per_batch: int = 8 << 30) -> DataFrame:
    """Files in batches by size: each batch updates the state and commits the counts anew, so many small files share one."""
    return (spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
            .option("maxBytesPerTrigger", bytes_per_batch).parquet(folder))


def run_quality_counts(spark: SparkSession, stream: DataFrame, store: SnapshotStore, checkpoint_dir: str,
                       table: str = COUNTS_TABLE) -> StreamingQuery:
    """Process all available input, committing the running counts after every micro-batch."""
    counts = quality_counts(flagged_observations(stream))

    def commit(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, table, {"batch_id": batch_id})

    query = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir)
             .foreachBatch(commit).trigger(availableNow=True).start())
    query.awaitTermination()
    return query
