"""Input tables, each loaded lazily with its declared schema."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from regvault.runtime.folders import Location
from regvault.runtime.frames import estimate_size_in_bytes
from regvault.schemas import TABLE_SCHEMAS


class Tables:
    """A folder with one `NAME.parquet` file or folder per table in `schemas.TABLE_SCHEMAS`.

    Tables are exposed as attributes, such as `tables.deliveries`. Keyword arguments override
    individual tables: `Tables(spark, folder, pseudonyms=mapping)`. `source` is either a folder or
    another `Tables` instance.
    """

    def __init__(
        self, spark: SparkSession, source: "str | Tables", **overrides: DataFrame
    ):
        if unknown := overrides.keys() - TABLE_SCHEMAS.keys():
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        if isinstance(source, Tables):
            source, overrides = source.folder, source._supplied | overrides
        self.spark = spark
        self.folder = str(source).rstrip("/")
        self._supplied = overrides
        self._opened = dict(overrides)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._opened:
            reader = self.spark.read.schema(TABLE_SCHEMAS[name])
            self._opened[name] = reader.parquet(f"{self.folder}/{name}.parquet")
        return self._opened[name]

    def having(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with `overrides` applied and fresh file listings for the other tables."""
        return Tables(self.spark, self, **overrides)

    def edition(self, name: str) -> str | None:
        """Return a fingerprint of a table's files, computed from the file listing alone.

        Use it to detect stale derived data. Returns None for an overridden table.
        """
        if name in self._supplied:
            return None
        table = getattr(self, name)
        location = Location(self.spark, f"{self.folder}/{name}.parquet")
        listing = (
            sorted(table.inputFiles()),
            estimate_size_in_bytes(table),
            location.modified_at(),
        )
        return hashlib.sha256(repr(listing).encode()).hexdigest()

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source only accepts a single file if its path is a glob pattern.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
