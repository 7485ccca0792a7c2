"""File utilities for any Hadoop-compatible file system that Spark can access."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, concat_ws, count, lit, xxhash64


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder recursively. Use only on folders that the caller has just created."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted entry names matching a glob, or ``[]`` if the path is not a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, contents: bytes) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(contents)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"could not create {path}")


def files_fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the names, sizes and modification times of all files under the paths.

    File contents are not read.
    """
    files = spark.read.load(list(paths), format="binaryFile", recursiveFileLookup=True)
    digest = bit_xor(xxhash64(*map(lit, paths), "path", "length", "modificationTime"))
    return files.agg(concat_ws("-", count("*"), F.hex(digest))).first()[0]
