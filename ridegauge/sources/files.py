"""File utilities for any Hadoop-compatible file system."""

from collections.abc import Collection, Iterable
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def _get_hadoop_classes(context: SparkContext) -> tuple:
    """Return Hadoop's Path class and config, cached as the lookup is slower than most file I/O."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    path_class, hadoop_conf = _get_hadoop_classes(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def is_write_complete(spark: SparkSession, directory: str) -> bool:
    """Check for the ``_SUCCESS`` marker left by a completed Spark write."""
    return exists(spark, f"{directory}/_SUCCESS")


def _list_status(spark: SparkSession, directory: str) -> list:
    fs, hadoop_path = locate(spark, directory)
    return list(fs.listStatus(hadoop_path)) if fs.exists(hadoop_path) else []


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """List entry names non-recursively. Return an empty list if the directory does not exist."""
    return [status.getPath().getName() for status in _list_status(spark, directory)]


def filter_existing_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Return the paths that exist, listing each parent directory only once."""
    requested = set(paths)
    parents = {path.rpartition("/")[0] for path in requested}
    existing = {
        f"{parent}/{name}" for parent in parents for name in list_names(spark, parent)
    }
    return sorted(requested & existing)


def list_sizes(spark: SparkSession, directory: str) -> dict[str, int]:
    """Return the size in bytes of each directory entry, keyed by name."""
    return {
        status.getPath().getName(): status.getLen()
        for status in _list_status(spark, directory)
    }


def count_entries(spark: SparkSession, directory: str) -> int:
    """Count the entries in an existing directory without fetching them from the JVM."""
    fs, hadoop_path = locate(spark, directory)
    return len(fs.listStatus(hadoop_path))


def get_total_size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or directory tree, or 0 if it does not exist."""
    fs, hadoop_path = locate(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def list_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list each file's path, size and modification time without reading its content."""
    listing_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return listing_df.select("_metadata.file_path", "length", "modificationTime")


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Compute a fingerprint of the file metadata returned by :func:`list_files`."""
    listing_df = list_files(spark, *paths)
    digest = F.bit_xor(F.xxhash64(*listing_df.columns))
    return "{} files, digest {}".format(*listing_df.agg(F.count("*"), digest).first())


def filter_by_file_paths(
    df: DataFrame, file_paths: Collection[str] | None
) -> DataFrame:
    """Restrict a scan to the given paths, as returned by :func:`list_files`. None selects all."""
    if file_paths is None:
        return df
    return df.filter(F.col("_metadata.file_path").isin(list(file_paths)))


def count_input_files(df: DataFrame) -> int:
    """Count input files without fetching every path from the JVM, as ``df.inputFiles()`` would."""
    return len(df._jdf.inputFiles())


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, overwriting it if it exists."""
    fs, hadoop_path = locate(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text_file`. Return an empty string if it is missing."""
    fs, hadoop_path = locate(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()
