"""The catalogue tables as stored in one folder of Parquet files (one file or folder per table)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

OBSERVATIONS = "radio_observations"
SPECTRA_RELEASES = "spectra_releases"
MANIFEST = "release_manifest"
WATERMARKS = "feed_watermarks"


class CatalogueFolder:
    """Readers for the radio observations, the spectra editions, the release manifest and the
    feed watermarks found under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @cached_property
    def observations(self) -> DataFrame:
        return self.table(OBSERVATIONS)

    @cached_property
    def spectra_releases(self) -> DataFrame:
        return self.table(SPECTRA_RELEASES)

    @cached_property
    def manifest(self) -> DataFrame:
        return self.table(MANIFEST)

    @cached_property
    def watermarks(self) -> DataFrame:
        return self.table(WATERMARKS)

    def edition(self, version: str) -> DataFrame:
        """One edition's rows as landed from its file (the edition column removed)."""
        return self.spectra_releases.filter(F.col("release") == version).drop("release")

    def stamped_edition(self, version: str) -> DataFrame:
        """One edition with ``catalogue_version`` added, as bronze holds it."""
        return self.edition(version).withColumn("catalogue_version", F.lit(version))

    def all_editions_stamped(self) -> DataFrame:
        """Every edition at once, with the edition label as ``catalogue_version``."""
        return self.spectra_releases.withColumnRenamed("release", "catalogue_version")

    def load_release(self, version: str, path: str | None = None) -> DataFrame:
        """Loader for the scheduled refresh: an edition of the spectra table by its label."""
        return self.edition(version)
