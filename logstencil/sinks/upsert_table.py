"""Idempotent, atomic upserts on plain Parquet."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, rank
from pyspark.sql.types import StructType

from logstencil.runtime import files
from logstencil.sinks.write_once import write_once

_VERSION_PREFIX = "version="


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table of versioned change folders, resolved to the latest version per key.

    Versions are immutable. The first version in each interval of ``compact_every`` version numbers
    is a full snapshot, so reads never go further back and older versions can be archived.
    A key may have several rows in one version, which together replace all its earlier rows.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    compact_every: int = 20

    def versions(self, before: int | None = None) -> list[int]:
        """List the versions needed to read the table, now or prior to ``before``, oldest first."""
        names = files.children(self.spark, self.folder)
        all_versions = [
            int(name.removeprefix(_VERSION_PREFIX))
            for name in names
            if name.startswith(_VERSION_PREFIX)
        ]
        visible_versions = sorted(
            version for version in all_versions if before is None or version < before
        )
        return [
            version
            for version in visible_versions
            if self._same_span(version, visible_versions[-1])
        ]

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before version ``before`` was written."""
        escaped_folder = files.escape_glob(self.folder)
        paths = [
            f"{escaped_folder}/{_VERSION_PREFIX}{version}"
            for version in self.versions(before)
        ]
        reader = self.spark.read.schema(
            f"{self.schema}, withdrawn BOOLEAN, version BIGINT"
        )
        changes_df = (
            reader.option("basePath", self.folder) if paths else reader
        ).parquet(*paths)
        return (self._latest(changes_df) if len(paths) > 1 else changes_df).select(
            *self._columns
        )

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert the rows of ``df``. Rows whose ``withdrawn`` column is true are deletes."""
        tombstone_expr = (
            "withdrawn" if "withdrawn" in df.columns else "false AS withdrawn"
        )
        changes_df = df.selectExpr(*self._columns, tombstone_expr, "1 AS version")
        previous_versions = self.versions(version)
        if not previous_versions:
            changes_df = changes_df.filter("NOT withdrawn")
        elif not self._same_span(version, previous_versions[-1]):
            changes_df = self._latest(
                changes_df.union(self.read(version).selectExpr("*", "false", "0"))
            )
        write_once(
            changes_df.drop("version"), self.folder, f"{_VERSION_PREFIX}{version}"
        )

    @property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _same_span(self, version: int, other_version: int) -> bool:
        return version // self.compact_every == other_version // self.compact_every

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(desc("version"))
        )
        return (
            changes_df.withColumn("age", version_rank)
            .filter("age = 1 AND NOT withdrawn")
            .drop("age")
        )
