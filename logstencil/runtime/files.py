"""File and folder utilities for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would interpret as glob syntax."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path within its file system, without scheme or host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def children(spark: SparkSession, folder: str) -> list[str]:
    """The sorted names directly inside ``folder``; none if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return (
        sorted(_get_entry_names(spark, fs.listStatus(hadoop_path)))
        if fs.exists(hadoop_path)
        else []
    )


def walk(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield the relative paths of all files under ``folder``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return
    entries = fs.listStatus(hadoop_path)
    for name, entry in zip(_get_entry_names(spark, entries), entries):
        if entry.isDirectory():
            yield from (f"{name}/{path}" for path in walk(spark, f"{folder}/{name}"))
        else:
            yield name


def _get_entry_names(spark: SparkSession, entries: JavaObject) -> list[str]:
    # Concatenate in the JVM to fetch the listing in one Py4J call instead of several per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(entries)
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return [path.rpartition("/")[2] for path in listing.split("\0") if path]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def unused(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``FileExistsError`` if it exists, so that a job can fail fast."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    return path


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder to ``target``, which must not exist."""
    fs, target_path = _resolve_hadoop_path(spark, unused(spark, target))
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file to a staging path, then rename it to ``target``, which must not exist."""
    staging_path = f"{target}._COPYING_"
    hadoop_conf = spark._jsc.hadoopConfiguration()
    copy_file = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy_file(
        *_resolve_hadoop_path(spark, source),
        *_resolve_hadoop_path(spark, staging_path),
        False,
        hadoop_conf,
    )
    move(spark, staging_path, target)


class TemporaryFolder:
    """A temporary folder, deleted when its ``with`` block ends or otherwise on JVM exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *exc_info: object) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
