"""Helpers for small control files (markers, commits, models) on any Hadoop file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Most of the stored data is hex keys and IDs, which Snappy does not compress.
PARQUET_CODEC = "zstd"


def join(folder: str, *names: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *names])


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path objects for a path."""
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme, so it resolves the same on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding dotfiles, or [] if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    if not len(statuses):
        return []
    # Fetch the listing as a single "{path,path}" string to avoid several Py4J calls per entry.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    parent = paths[0].toString().rpartition("/")[0]
    entries = f",{listing[1:-1]}".split(f",{parent}/")[1:]
    return sorted(name for name in entries if not name.startswith("."))


def get_modification_times(
    spark: SparkSession, folder: str, name: str
) -> dict[str, float]:
    """Map each subfolder containing `name` to that file's modification time in epoch seconds."""
    fs, pattern = _get_fs_and_path(spark, join(folder, "*", name))
    return {
        status.getPath().getParent().getName(): status.getModificationTime() / 1000
        for status in fs.globStatus(pattern)
    }


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create or overwrite a small UTF-8 file, creating parent folders as needed."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file, creating parent folders as needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a text file atomically, raising FileExistsError if it already exists."""
    temp_path = join(folder, f".{uuid.uuid4().hex}")
    write_text(spark, temp_path, text)
    fs, target_path = _get_fs_and_path(spark, join(folder, name))
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, temp_path)[1], target_path
    ):
        raise FileExistsError(join(folder, name))


class TempFolder:
    """A uniquely named temporary folder, deleted on context exit or when the application ends.

    These are the only folders this module can delete.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = join(parent, self.name)
        make_folder(spark, self.path)
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> TempFolder:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
