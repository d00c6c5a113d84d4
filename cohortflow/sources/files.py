"""Metadata operations on any Spark-accessible file system: local, HDFS or an object store."""

import re
from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

READ_BUFFER_BYTES = 4096


class FileEntry(NamedTuple):
    """A file or directory, with its size in bytes."""

    path: str
    is_folder: bool
    size: int

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _to_file_entry(status: JavaObject) -> FileEntry:
    return FileEntry(status.getPath().toString(), status.isDirectory(), status.getLen())


def literal(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_entries(spark: SparkSession, folder: str, pattern: str) -> list[FileEntry]:
    """List the files and directories under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{literal(folder)}/{pattern}")
    return [_to_file_entry(status) for status in fs.globStatus(hadoop_path) or ()]


def iter_data_files(spark: SparkSession, path: str) -> Iterator[FileEntry]:
    """Yield the file at ``path``, or the files in that directory, skipping empty or hidden ones."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        entry = _to_file_entry(statuses.next())
        if entry.size and not entry.is_folder and not entry.name.startswith(("_", ".")):
            yield entry


def read_first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a possibly compressed UTF-8 file, with its line ending but no BOM."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    codec_factory_cls = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    stream, buffer = fs.open(hadoop_path), b""
    if codec := codec_factory_cls(fs.getConf()).getCodec(hadoop_path):
        stream = codec.createInputStream(stream)
    try:
        while len(buffer.splitlines()) < 2 and (
            chunk := stream.readNBytes(READ_BUFFER_BYTES)
        ):
            buffer += chunk
    finally:
        stream.close()
    return b"".join(buffer.splitlines(keepends=True)[:1]).decode("utf-8-sig", "replace")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write a single-line UTF-8 file."""
    write_bytes(spark, path, f"{line}\n".encode())


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def delete_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that this application created and no longer needs."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Register a directory that this application just created for deletion on exit."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
