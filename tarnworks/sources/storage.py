"""Path and small-file utilities for Hadoop-compatible file systems (file, hdfs, gs, abfss, s3a)."""

import re
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def join_path(root: str, *parts: str) -> str:
    """Join path parts onto the root. A part with a leading '/' is still treated as relative."""
    return "/".join([root.rstrip("/"), *(part.strip("/") for part in parts)])


def build_glob(root: str, pattern: str) -> str:
    """Join a glob pattern onto the root, escaping any glob characters in the root."""
    return join_path(re.sub(r"([*?\[\]{}\\])", r"\\\1", root), pattern)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative one differently."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path within its file system, without scheme or host."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def has_glob_match(spark: SparkSession, glob: str) -> bool:
    """Return whether any file or directory matches the glob."""
    fs, hadoop_path = _locate(spark, glob)
    return bool(fs.globStatus(hadoop_path))


def find(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to the root."""
    fs, hadoop_path = _locate(spark, build_glob(root, pattern))
    depth = pattern.count("/") + 1
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file within its file system. An existing file is never overwritten."""
    (fs, source), (_, destination) = _locate(spark, path), _locate(spark, new_path)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"could not move {path} to {new_path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file as a string."""
    return read_bytes(spark, path).decode()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file, with the same guarantees as `create_binary_file`."""
    create_binary_file(spark, path, text.encode())


def create_binary_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. An existing file is never overwritten."""
    fs, hadoop_path = _locate(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _locate(
        spark, join_path(path.rsplit("/", 1)[0], f".{uuid.uuid4().hex}.draft")
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def _locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
