"""Intermediate tables kept in shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from logstencil.runtime.files import TemporaryFolder, escape_glob

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_current_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder below ``spark.checkpoint.dir``.

    It lasts until the innermost :func:`scratch_scope` ends or, outside one, until the
    application does.
    """
    folder = TemporaryFolder(spark, _get_scratch_root(spark), "logstencil")
    scope = _current_scope.get()
    return scope.enter_context(folder) if scope else folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, to limit storage use in long-running jobs."""
    with ExitStack() as scope:
        token = _current_scope.set(scope)
        try:
            yield
        finally:
            _current_scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a scan of that table.

    This truncates the lineage. It also gives Spark the table's actual size, so a later join
    broadcasts it only when it is below the session's broadcast threshold and shuffles it otherwise.
    Shuffle files from the write are deleted immediately rather than on garbage collection.
    """
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark)}/table"
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return spark.read.schema(df.schema).parquet(escape_glob(path))
