"""Taking back an edition: restored contents, interrupted withdrawals, and the runs that follow."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skyforge.plans import medallion as M
from skyforge.plans import presets as P
from skyforge.plans import withdrawals
from skyforge.session import new_work_root
from skyforge.sources.catalogue import CatalogueFolder
from skyforge.sources.snapshots import SnapshotStore

NOW = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
TABLES = [P.BRONZE_SPECTRA, P.SILVER_SPECTRA, P.CROSSMATCH, P.GOLD]


def test_an_interrupted_withdrawal_is_finished_by_the_next_run(spark, small, monkeypatch):
    cat = CatalogueFolder(spark, small)
    store = SnapshotStore(spark, new_work_root(spark, "test"))
    inputs = M.CatalogueInputs(cat.observations, cat.manifest, cat.load_release, cat.watermarks)
    M.catalogue_refresh(store, inputs, NOW)
    held = {t: store.read(t) for t in TABLES}
    watermark = store.read(P.WATERMARKS).filter(F.col("source_name") == P.SPECTRA_FEED).collect()
    with pytest.raises(ValueError, match="never loaded"):
        withdrawals.withdraw_edition(store, "v5.1")
    with pytest.raises(ValueError, match="first edition"):
        withdrawals.withdraw_edition(store, "v4.6")
    M.catalogue_refresh(store, inputs, NOW + dt.timedelta(days=1))
    faulty = store.latest_snapshot_id(P.BRONZE_SPECTRA)

    write = store.write

    def stop_at_gold(df, table, lineage=None):
        if table == P.GOLD:
            raise RuntimeError("stopped")
        return write(df, table, lineage)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
        patched.setattr(store, "write", stop_at_gold)
        withdrawals.withdraw_edition(store, "v5.1")
    withdrawals.finish_withdrawals(store)
    for table, before in held.items():
        assert store.read(table).exceptAll(before).isEmpty() and before.exceptAll(store.read(table)).isEmpty()
    assert store.read(P.WATERMARKS).filter(F.col("source_name") == P.SPECTRA_FEED).collect() == watermark
    written = [store.latest_snapshot_id(t) for t in TABLES]
    assert not withdrawals.withdraw_edition(store, "v5.1") and written == [store.latest_snapshot_id(t) for t in TABLES]
    assert store.read(P.BRONZE_SPECTRA, faulty).first()["catalogue_version"] == "v5.1"  # still readable

    assert M.catalogue_refresh(store, inputs, NOW + dt.timedelta(days=2)).loaded_version == "v5.0"
    assert M.catalogue_refresh(store, inputs, NOW + dt.timedelta(days=3)).loaded_version is None
