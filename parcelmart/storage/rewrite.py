"""Rewrite Parquet files in place, for the rare case where no copy of the old values may remain."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, md5

from parcelmart.operators.lookup import lookup
from parcelmart.storage import files


def overwrite_values(
    spark: SparkSession,
    folder: str,
    keys: DataFrame,
    key: str,
    updates: Mapping[str, str],
) -> int:
    """Apply column `updates` in all files under a folder to rows where the SQL expression `key` is in `keys`.

    Rewrite only files with values that need to change, and return the file count. Each file keeps its name
    and row order, and therefore its partition, commit and bucket. It is replaced by a single rename, so an
    interrupted run loses no rows and is safe to retry. Columns missing from every file are skipped. A column
    present only in other files is written as null, matching how it was read before.
    """
    if not _has_data_files(spark, folder):
        return 0
    stored_df = spark.read.options(
        recursiveFileLookup=True, mergeSchema=True, pathGlobFilter="*.parquet"
    ).parquet(folder)
    updates = {
        name: value for name, value in updates.items() if name in stored_df.columns
    }
    lookup_df = keys.toDF("_key").distinct().selectExpr("_key", "true AS _listed")

    def flag_matches(df: DataFrame) -> DataFrame:
        df = df.selectExpr(
            "*",
            f"{key} AS _key",
            "_metadata.file_path AS _file",
            "_metadata.row_index AS _row",
        )
        return lookup(df, lookup_df, ["_key"], spread_by=["_file", "_row"])

    is_up_to_date = " AND ".join(
        f"{name} <=> {value}" for name, value in updates.items()
    )
    stale_files = (
        flag_matches(stored_df)
        .where(f"_listed AND NOT ({is_up_to_date})")
        .selectExpr("_file", "md5(_file)")
        .distinct()
    )
    stale_files = {
        spark._jvm.java.net.URI(uri): digest for uri, digest in stale_files.collect()
    }
    if not stale_files:
        return 0

    hadoop = spark._jvm.org.apache.hadoop.fs
    df = flag_matches(
        spark.read.schema(stored_df.schema).parquet(
            *(hadoop.Path(uri).toString() for uri in stale_files)
        )
    )
    df = df.withColumns(
        {name: expr(f"if(_listed, {value}, {name})") for name, value in updates.items()}
    )
    df = (
        df.withColumn("_file", md5("_file"))
        .repartition("_file")
        .sortWithinPartitions("_file", "_row")
    )
    # Write inside the target folder because renames cannot cross file systems. Readers skip `_`-prefixed folders.
    temp_folder = f"{folder}/_rewrite-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_path(spark, temp_folder)
    try:
        df.select("_file", *stored_df.columns).write.option(
            "maxRecordsPerFile", 0
        ).parquet(temp_folder, None, "_file")
        for uri, digest in stale_files.items():
            [new_file] = files.glob_paths(spark, temp_folder, f"_file={digest}/part-*")
            _rename_over(spark, hadoop.Path(new_file), hadoop.Path(uri))
    finally:
        file_system.delete(hadoop_path, True)
    return len(stale_files)


def _has_data_files(spark: SparkSession, folder: str) -> bool:
    file_system, hadoop_path = files.resolve_path(spark, folder)
    file_iterator = file_system.exists(hadoop_path) and file_system.listFiles(
        hadoop_path, True
    )
    while file_iterator and file_iterator.hasNext():
        if file_iterator.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def _rename_over(spark: SparkSession, source, target) -> None:
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    context = hadoop.FileContext.getFileContext(
        target.toUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(source, target, rename_options)
