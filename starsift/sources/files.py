"""File and directory operations on the file system Spark is configured to use."""

import posixpath
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

# Restarts rely on the success marker, so enable it even if the cluster config disables it.
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

join = posixpath.join


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def unique_name() -> str:
    """Generate a unique directory name that sorts chronologically."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the success marker of a completed Spark write."""
    return exists(spark, join(directory, SUCCESS_MARKER))


def list_children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or [] if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory, failing if the target already exists."""
    fs, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


class StagedReplacement:
    """Replaces directories under ``root`` without deleting any data.

    New data is written under ``staging`` while readers still see the old version. ``swap_in`` then
    moves the old directory to ``root/_replaced``, where it stays until cleaned up manually. Spark
    ignores both the staging and backup directories when it reads ``root``.
    """

    def __init__(self, spark: SparkSession, root: str):
        attempt_id = unique_name()
        self._spark = spark
        self._root = root
        self._replaced = join(root, "_replaced", attempt_id)
        self.staging = join(root, "_staging", attempt_id)

    def swap_in(self, name: str) -> None:
        """Replace ``root/name`` with ``staging/name``, leaving it absent if nothing was staged."""
        current_path = join(self._root, name)
        staged_path = join(self.staging, name)
        if exists(self._spark, current_path):
            move(self._spark, current_path, join(self._replaced, name))
        if exists(self._spark, staged_path):
            move(self._spark, staged_path, current_path)


@contextmanager
def writing(spark: SparkSession, root: str, name: str) -> Iterator[str]:
    """Yield ``root/name`` to write to or, if it exists, a staging path that replaces it on success."""
    if exists(spark, join(root, name)):
        replacement = StagedReplacement(spark, root)
        yield join(replacement.staging, name)
        replacement.swap_in(name)
    else:
        yield join(root, name)
