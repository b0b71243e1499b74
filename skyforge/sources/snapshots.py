"""Layer tables with a history: every write is a Parquet table of its own, and an ordinary Spark table lists them.

Each write goes to a new folder under the root, on storage that the whole cluster shares. Once it has succeeded, a row is
appended to the ``history`` table: table_name, snapshot_id, written_at, row_count, location and lineage. Readers find
tables through that list, so they never see a write that failed or still runs, earlier snapshots stay readable, and
each keeps its own schema. One writer at a time is assumed, as for a scheduled job. Tables are compressed with Zstandard.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

HISTORY_SCHEMA = "table_name string, snapshot_id bigint, written_at timestamp, row_count bigint, location string, lineage string"


class SnapshotNotFound(KeyError):
    """Raised for a snapshot id that was never committed."""


class SnapshotStore:
    """Snapshot tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history_path = f"{self.root}/history"
        self._files, self._rows = None, []
        spark.createDataFrame([], HISTORY_SCHEMA).write.mode("ignore").parquet(self.history_path)

    def _entries(self, table: str) -> list:
        """The table's rows of the history, in write order; it is read again only when something was appended."""
        listed = self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_path)
        if (files := set(listed.inputFiles())) != self._files:
            self._files, self._rows = files, sorted(listed.collect(), key=lambda e: e["snapshot_id"])
        return [row for row in self._rows if row["table_name"] == table]

    def history(self, table: str) -> DataFrame:
        """Committed versions of a table, in write order (with location and lineage)."""
        listed = self.spark.read.schema(HISTORY_SCHEMA).parquet(self.history_path)
        return listed.filter(F.col("table_name") == table).orderBy("snapshot_id")

    def table_history(self, table: str) -> DataFrame:
        return self.history(table).select("table_name", "snapshot_id", "written_at", "row_count")

    def _latest(self, table: str):
        return next(reversed(self._entries(table)), None)

    def latest_snapshot_id(self, table: str) -> int | None:
        latest = self._latest(table)
        return latest and latest["snapshot_id"]

    def row_count(self, table: str, snapshot_id: int | None = None) -> int:
        return self._entry(table, snapshot_id)["row_count"]

    def lineage(self, table: str) -> dict:
        """What the latest snapshot was built from, as recorded at its commit ({} if nothing)."""
        latest = self._latest(table)
        return json.loads(latest["lineage"]) if latest else {}

    def exists(self, table: str) -> bool:
        return self._latest(table) is not None

    def write(self, df: DataFrame, table: str, lineage: dict | None = None) -> int:
        """Commit ``df`` as the table's next snapshot (rows and schema replaced); returns its id.
        ``lineage`` (e.g. the input snapshot ids) is recorded with the commit."""
        return self.write_observed(df, table, {}, lineage)[0]

    def write_observed(self, df: DataFrame, table: str, metrics: dict, lineage: dict | None = None) -> tuple[int, dict]:
        """``write`` that also computes aggregate ``metrics`` (name to Column) of the written rows
        in the same pass over the data; returns (snapshot id, metric values). ``rows`` is always among them."""
        location = f"{self.root}/{table.replace('.', '/')}/{uuid.uuid4().hex}"
        counted = Observation(f"rows_{uuid.uuid4().hex}")
        df.observe(counted, F.count(F.lit(1)).alias("rows"), *[c.alias(n) for n, c in metrics.items()]).write.parquet(location, compression="zstd")
        values = dict(counted.get)
        latest, now = self._latest(table), dt.datetime.now(dt.timezone.utc)
        snapshot_id = latest["snapshot_id"] + 1 if latest else 0
        entry = {"table_name": table, "snapshot_id": snapshot_id, "written_at": now, "row_count": values["rows"],
                 "location": location, "lineage": json.dumps(lineage or {}, sort_keys=True)}
        row = self.spark.range(1).select(*[F.lit(v).alias(c) for c, v in entry.items()])
        row.select(*[F.col(c).cast(t) for c, t in (x.split(" ") for x in HISTORY_SCHEMA.split(", "))]).write.mode("append").parquet(self.history_path)
        return snapshot_id, values

    def _entry(self, table: str, snapshot_id: int | None):
        if snapshot_id is None:
            entry, which = self._latest(table), "any snapshot"
        else:
            entry, which = next((e for e in self._entries(table) if e["snapshot_id"] == snapshot_id), None), f"snapshot {snapshot_id}"
        if entry is None:
            raise SnapshotNotFound(f"table {table!r} has no committed {which}")
        return entry

    def read(self, table: str, snapshot_id: int | None = None) -> DataFrame:
        """The latest committed snapshot, or the one with ``snapshot_id``."""
        return self.spark.read.parquet(self._entry(table, snapshot_id)["location"])

    def read_as_of(self, table: str, snapshot_id: int) -> DataFrame:
        return self.read(table, snapshot_id)

    def read_or_none(self, table: str) -> DataFrame | None:
        """The latest snapshot, or None when the table has no history at all."""
        latest = self._latest(table)
        return latest and self.spark.read.parquet(latest["location"])

    def append(self, df: DataFrame, table: str) -> int:
        """Append-only tables: commit only the new rows, as the next segment. Earlier segments
        are never rewritten; ``read_appended`` returns all of them."""
        return self.write(df, table)

    def read_appended(self, table: str, schema: str | None = None) -> DataFrame:
        """Union of every committed segment of an append-only table (empty when there is none)."""
        locations = [e["location"] for e in self._entries(table)]
        if locations:
            return self.spark.read.parquet(*locations)
        if schema is None:
            raise SnapshotNotFound(f"table {table!r} has no committed segment")
        return self.spark.createDataFrame([], schema)
