"""Versioned table state on plain files, with a completion marker per version.

Parquet folders have no multi-table commit, so a job that changes several tables
writes all of them into a fresh folder of a new *version*, and only then appends one
row to the store's manifest.  That manifest row is the completion marker: readers
take the newest version that has one, so they never see half of a change.  A job
that stops before its marker leaves an unreferenced folder behind and changes
nothing; running it again writes a new attempt folder.  A job that finds its version
already marked reuses it instead of applying its change twice.

Nothing here deletes or overwrites files: every attempt writes a folder of its own.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MANIFEST_SCHEMA = "version string, ordinal bigint, path string, committed_at timestamp"


class VersionedStore:
    """A folder of table versions with a manifest of completed ones."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"

    def manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(self.manifest_path)
        except AnalysisException:
            return self.spark.createDataFrame([], _MANIFEST_SCHEMA)

    def find(self, version: str) -> str | None:
        """The folder of a completed ``version``, or None."""
        rows = (self.manifest().where(F.col("version") == version)
                .orderBy(F.desc("committed_at")).select("path").limit(1).collect())
        return rows[0]["path"] if rows else None

    def latest(self) -> tuple[str, str] | None:
        """``(version, folder)`` of the newest completed version, or None."""
        rows = (self.manifest().orderBy(F.desc("ordinal"), F.desc("committed_at"))
                .select("version", "path").limit(1).collect())
        return (rows[0]["version"], rows[0]["path"]) if rows else None

    def read(self, folder: str, table: str, schema=None) -> DataFrame:
        """One table of a version; pass ``schema`` for tables that may have no rows."""
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{folder}/{table}")

    def new_folder(self, version: str) -> str:
        """A fresh folder for one attempt at writing ``version``."""
        return f"{self.root}/versions/{version}/{uuid.uuid4().hex}"

    def commit(self, version: str, ordinal: int, tables: dict[str, DataFrame],
               folder: str | None = None, partition_by: dict[str, str] | None = None,
               check: Callable[[str], None] | None = None) -> str:
        """Write ``tables`` as ``version`` and mark it complete; returns its folder.

        ``partition_by`` names, per table, a column to lay the table out by, so readers
        of part of it read only those files.  ``check`` is given the written folder and raises
        if the version must not be marked.
        """
        folder = folder or self.new_folder(version)
        for name, frame in tables.items():
            writer = frame.write
            if partition_by and name in partition_by:
                writer = writer.partitionBy(partition_by[name])
            writer.parquet(f"{folder}/{name}")
        if check is not None:
            check(folder)
        marker = self.spark.createDataFrame(
            [(version, ordinal, folder)], "version string, ordinal bigint, path string"
        ).withColumn("committed_at", F.current_timestamp())
        marker.coalesce(1).write.mode("append").parquet(self.manifest_path)
        return folder

    def commit_once(self, version: str, ordinal: int,
                    build: Callable[[], dict[str, DataFrame]]) -> str:
        """The folder of ``version``, writing it with ``build()`` only if not yet marked."""
        done = self.find(version)
        if done is not None:
            return done
        return self.commit(version, ordinal, build())


def now_ordinal() -> int:
    """An ordinal that grows with wall-clock time (microseconds)."""
    return time.time_ns() // 1000
