"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import DataFrame, Observation, SparkSession

from parcelmart.functions.columns import aliased_columns

# Spark writes this file last, so a folder without it is incomplete.
SUCCESS_MARKER = "_SUCCESS"


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.isFile(hadoop_path)


def require_exists(spark: SparkSession, path: str) -> str:
    """Return the path, or raise `FileNotFoundError` if it does not exist."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    return path


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under a folder that match a glob pattern."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    file_system, hadoop_path = resolve_path(spark, f"{escaped_folder}/{pattern}")
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of the entries in a folder that match a glob pattern."""
    return sorted(
        path.rpartition("/")[2] for path in glob_paths(spark, folder, pattern)
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small text file."""
    file_system, hadoop_path = resolve_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def dense_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec if set, else zstd. Spark's default compresses ID-heavy data poorly."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def overwrite(
    rows: DataFrame,
    path: str,
    *partition_by: str,
    only_written_partitions: bool = False,
    dense: bool = False,
    **metrics: str,
) -> dict:
    """Overwrite a Parquet folder and return the output's `metrics` (SQL aggregates), plus its row count as `rows`.

    Metrics are observed in the write stage, where retried tasks are counted only once.
    With `dense`, files are compressed with `dense_codec`.
    """
    observation = Observation()
    (
        rows.observe(observation, *aliased_columns(rows="count(*)", **metrics))
        .write.mode("overwrite")
        .option(
            "partitionOverwriteMode", "dynamic" if only_written_partitions else "static"
        )
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        .options(**{"compression": dense_codec(rows.sparkSession)} if dense else {})
        .partitionBy(*partition_by)
        .parquet(path)
    )
    return observation.get


def require_success_marker(spark: SparkSession, path: str) -> str:
    """Return the path, or raise if it has no success marker, so an interrupted `overwrite` is not read as empty."""
    if not exists(spark, f"{path}/{SUCCESS_MARKER}"):
        raise FileNotFoundError(f"{path} is missing or was not written to the end")
    return path
