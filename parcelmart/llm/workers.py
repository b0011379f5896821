"""Python worker utilities: ship this package to executors and limit Arrow batch sizes."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from contextvars import Context
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import parcelmart
from parcelmart.storage import files
from parcelmart.storage.scratch import work_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on executors and set an Arrow batch size limit unless one is already configured."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_package(spark.sparkContext)


@cache
def _ship_package(sc: SparkContext) -> None:
    package_dir = Path(parcelmart.__file__).parent
    if not package_dir.is_dir():
        return  # Imported from a `--py-files` archive, which the executors already have.
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    spark = SparkSession(sc)
    # Executors may be added at any time, so create the folder outside the caller's scratch scope.
    path = f"{Context().run(work_folder, spark)}/parcelmart-{uuid.uuid4().hex}.zip"
    file_system, hadoop_path = files.resolve_path(spark, path)
    with closing(file_system.create(hadoop_path)) as stream:
        stream.write(zip_buffer.getvalue())
    sc.addPyFile(file_system.makeQualified(hadoop_path).toUri().toString())


def text_or_empty(column_name: str) -> Column:
    """Cast a column to string, converting nulls to empty strings and invalid UTF-8 to replacement characters."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def batch_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a vectorized UDF that maps Arrow arrays to an Arrow array of the SQL type `return_type`."""
    prepare_workers(spark)

    def on_batch(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return arrow_udf(on_batch, return_type)


def row_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create a UDF that applies `func` to each row's Python values. Data is still transferred in Arrow batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def on_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return batch_udf(spark, on_batch, return_type)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split `values` into consecutive lists of the given `lengths`."""
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values
    )
