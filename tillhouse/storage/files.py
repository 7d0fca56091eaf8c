"""Hadoop FileSystem helpers for listings and small-file I/O on any file system that Spark supports."""

import json
import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that it resolves the same way everywhere."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a directory, in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def is_on_local_disk(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is on the local file system."""
    fs, _ = _get_fs_and_path(spark, path)
    return fs.getUri().getScheme() == "file"


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or directory matches a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of the files and directories that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()]


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file. Return None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file. Return None if it does not exist or was left empty by a crash."""
    text = read_text(spark, path)
    return json.loads(text) if text else None


def write_json(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small JSON file."""
    write_text(spark, path, json.dumps(content))


def commit_path(spark: SparkSession, written: str, target: str) -> None:
    """Rename a staged file or directory to its final path. An existing file is replaced atomically."""
    fs, destination = _get_fs_and_path(spark, target)
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    context.rename(hadoop.Path(written), destination, options)


def make_staging_folder(spark: SparkSession, beside: str) -> str:
    """Create a staging directory that readers ignore, as a sibling of ``beside`` to stay on the same file system."""
    return make_temporary_folder(
        spark,
        f"{qualify_path(spark, beside).rpartition('/')[0]}/_staging-{uuid.uuid4().hex}",
    )


def make_temporary_folder(spark: SparkSession, path: str) -> str:
    """Create a directory that is deleted on application exit and return its qualified path. It must not exist yet."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return qualify_path(spark, path)
