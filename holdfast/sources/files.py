"""Small-file I/O and directory listings, using the Hadoop FileSystem API to support any storage Spark can read."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from holdfast.runtime import new_scratch_path

# Directories created by this process. Nothing outside them is ever deleted.
_own_folders: set[str] = set()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _extract_paths(spark: SparkSession, statuses) -> list[str]:
    """Return the paths in a ``FileStatus`` array, fetched from the JVM in one call."""
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        paths
    ).mkString("\0")
    return joined.split("\0") if joined else []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_entry_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """List non-hidden names starting with ``prefix``, sorted and with the prefix removed. Empty if ``folder`` is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    names = map(
        posixpath.basename,
        (
            _extract_paths(spark, fs.listStatus(hadoop_path))
            if fs.exists(hadoop_path)
            else []
        ),
    )
    return sorted(
        name.removeprefix(prefix)
        for name in names
        if name.startswith(prefix) and name[0] not in "._"
    )


def has_entries(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains any entries that Spark would read."""
    return bool(list_entry_names(spark, folder))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, including empty files."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return _extract_paths(spark, fs.globStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(
            spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
        ).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a new small file, so readers never see a partial write."""
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    write_text(spark, temp_path, text)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_filesystem_and_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"{path} has been written by another job")


def create_owned_dir(spark: SparkSession, path: str) -> str:
    """Create a new directory and register it as owned by this process."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise FileExistsError(f"{path} cannot be made anew")
    _own_folders.add(path)
    return path


def remove_owned_dir(spark: SparkSession, path: str) -> None:
    """Delete a directory only if this process created it, or its direct parent, with :func:`create_owned_dir`."""
    if path in _own_folders or posixpath.dirname(path) in _own_folders:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)
        _own_folders.discard(path)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the shared scratch directory and delete it on exit."""
    path = create_owned_dir(spark, new_scratch_path(spark, "work"))
    try:
        yield path
    finally:
        remove_owned_dir(spark, path)
