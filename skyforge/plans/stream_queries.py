"""Named streaming jobs over the observations."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from skyforge.session import new_work_root
from skyforge.sources.catalogue import OBSERVATIONS, CatalogueFolder
from skyforge.sources.snapshots import SnapshotStore
from skyforge.streaming.quality_counts import COUNTS_TABLE, observation_stream, run_quality_counts


def stream_quality_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running quality counts per receiver band while the observation files stream in; the
    aggregate state is checkpointed, and the latest committed counts are returned."""
    root = new_work_root(spark, "quality_stream")
    store = SnapshotStore(spark, root)
    observations = CatalogueFolder(spark, sf_dir).observations
    folder, name = sf_dir.rstrip("/"), f"{OBSERVATIONS}.parquet"
    # A stream reads folders: the table's own one, or its parent when the table is a single file.
    is_file = all(f.endswith(f"/{name}") for f in observations.inputFiles())
    stream = observation_stream(spark, folder if is_file else f"{folder}/{name}", observations.schema, name if is_file else "*.parquet")
    run_quality_counts(spark, stream, store, os.path.join(root, "checkpoint"))
    return store.read(COUNTS_TABLE)
