"""Taking back a faulty edition of a feed after it was loaded.

The tables get the contents they had before the run that loaded it, as new snapshots, and then the feed's watermark is set
back. Snapshots of the withdrawn edition stay readable. Later runs pass the edition over, as if its file were missing.

A withdrawal is recorded before its first write and again when it is complete. One that was interrupted is
finished by the next scheduled run, or by withdrawing again; a complete one is never repeated.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyforge.plans import presets as P
from skyforge.sources.snapshots import SnapshotStore

WITHDRAWN_SCHEMA = "source_name string, version string, is_complete boolean"


def withdrawn_editions(store: SnapshotStore) -> DataFrame:
    """(source_name, version, is_complete) for each withdrawn edition."""
    return store.read_appended(P.WITHDRAWN, WITHDRAWN_SCHEMA).groupBy("source_name", "version").agg(F.bool_or("is_complete").alias("is_complete"))


def without_withdrawn(store: SnapshotStore, manifest: DataFrame) -> DataFrame:
    """The manifest without withdrawn editions."""
    if not store.exists(P.WITHDRAWN):
        return manifest
    return manifest.join(withdrawn_editions(store), ["source_name", "version"], "left_anti")


def _record(store: SnapshotStore, feed: str, version: str, is_complete: bool) -> None:
    store.append(store.spark.createDataFrame([(feed, version, is_complete)], WITHDRAWN_SCHEMA), P.WITHDRAWN)


def withdraw_edition(store: SnapshotStore, version: str, feed: str = P.SPECTRA_FEED) -> bool:
    """Take back an edition; False if that has been done already. An edition that was never loaded, or before which
    there was none to go back to, is an error."""
    known = {(r["source_name"], r["version"]): r["is_complete"] for r in withdrawn_editions(store).collect()}
    if known.get((feed, version)):
        return False
    loads = [r["snapshot_id"] for r in store.history(P.BRONZE_SPECTRA).collect() if json.loads(r["lineage"]).get("release") == version]
    if not loads or _latest_before(store, P.WATERMARKS, loads[0]) is None:
        raise ValueError(f"{feed} {version} " + ("was the first edition: there is none to restore" if loads else "was never loaded"))
    if (feed, version) not in known:
        _record(store, feed, version, False)
    _restore(store, loads[0], feed)
    _record(store, feed, version, True)
    return True


def finish_withdrawals(store: SnapshotStore) -> None:
    """Complete withdrawals that were interrupted."""
    if store.exists(P.WITHDRAWN):
        for r in withdrawn_editions(store).filter(~F.col("is_complete")).collect():
            withdraw_edition(store, r["version"], r["source_name"])


def _latest_before(store: SnapshotStore, table: str, loaded: int) -> int | None:
    """The table's last snapshot built from an earlier bronze snapshot than ``loaded``."""
    built_from = {r["snapshot_id"]: json.loads(r["lineage"]).get(P.BRONZE_SPECTRA) for r in store.history(table).collect()}
    return max((i for i, bronze in built_from.items() if bronze is not None and bronze < loaded), default=None)


def _restore(store: SnapshotStore, loaded: int, feed: str) -> None:
    """Bring back what the tables held before bronze snapshot ``loaded``."""
    release = next(json.loads(r["lineage"]) for r in store.history(P.BRONZE_SPECTRA).collect() if r["snapshot_id"] == loaded - 1)
    bronze = {P.BRONZE_SPECTRA: store.write(store.read(P.BRONZE_SPECTRA, loaded - 1), P.BRONZE_SPECTRA, release)}
    for table in (P.SILVER_SPECTRA, P.CROSSMATCH, P.GOLD):
        if store.exists(table):
            earlier = _latest_before(store, table, loaded)  # none if no run got that far: the table was empty then
            store.write(store.read(table).limit(0) if earlier is None else store.read(table, earlier), table, bronze)
    is_feed = F.col("source_name") == feed
    others = store.read(P.WATERMARKS).filter(~is_feed)
    store.write(others.unionByName(store.read(P.WATERMARKS, _latest_before(store, P.WATERMARKS, loaded)).filter(is_feed)), P.WATERMARKS, bronze)
