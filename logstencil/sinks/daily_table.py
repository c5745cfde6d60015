"""A table of hourly rows, partitioned by day so that a batch rewrites only the affected days."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import floor, unix_seconds
from pyspark.sql.types import StructType

from logstencil.runtime import files

SECONDS_PER_DAY = 86_400


def epoch_day() -> Column:
    """Return the UTC day of the ``hour_start`` column as days since the Unix epoch."""
    return floor(unix_seconds("hour_start") / SECONDS_PER_DAY)


@dataclass(frozen=True)
class DailyTable:
    """A versioned table with an immutable snapshot of one day in each ``day=<d>/version=<v>`` folder.

    Reads use each day's latest version, and older versions may be archived. Retrying an
    interrupted write commits only the days that are still missing.
    """

    spark: SparkSession
    folder: str
    schema: str

    def days(self) -> list[int]:
        """Return the days that have a partition, in ascending order."""
        return self._numbers(self.folder, "day=")

    def version(self, day: int, before: int | None = None) -> int | None:
        """Return the day's latest version (less than ``before``, if given), or ``None``."""
        versions = self._numbers(f"{self.folder}/day={day}", "version=")
        return max((v for v in versions if before is None or v < before), default=None)

    def read(
        self, days: Iterable[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read ``days`` (default: all) at their latest version (less than ``before``, if given)."""
        paths = [
            files.escape_glob(self._path(day, version))
            for day in (self.days() if days is None else days)
            if (version := self.version(day, before)) is not None
        ]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def replace(self, days: Iterable[int], df: DataFrame, version: int) -> None:
        """Replace each of ``days`` with its rows from ``df``. A day with no rows becomes empty."""
        with_day = df.select(
            *StructType.fromDDL(self.schema).names, epoch_day().alias("day")
        )
        with files.TemporaryFolder(self.spark, self.folder, "_draft") as staging_dir:
            with_day.hint("rebalance", "day").write.partitionBy("day").parquet(
                f"{staging_dir}/days"
            )
            for day in days:
                if not files.exists(self.spark, self._path(day, version)):
                    files.make_folder(self.spark, f"{staging_dir}/days/day={day}")
                    files.move(
                        self.spark,
                        f"{staging_dir}/days/day={day}",
                        self._path(day, version),
                    )

    def _path(self, day: int, version: int) -> str:
        return f"{self.folder}/day={day}/version={version}"

    def _numbers(self, folder: str, prefix: str) -> list[int]:
        names = files.children(self.spark, folder)
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )
