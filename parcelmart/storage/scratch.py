"""Materialize intermediate results on shared checkpoint storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from parcelmart.session import is_local
from parcelmart.storage import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def _shared_root(spark: SparkSession) -> str:
    if (
        root := spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return root.rstrip("/")
    if not is_local(spark):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def work_folder(spark: SparkSession) -> str:
    """Create a temporary folder, deleted when the enclosing `scratch_scope` (or else the application) exits."""
    path = f"{_shared_root(spark)}/parcelmart-{uuid.uuid4().hex}"
    file_system, hadoop_path = files.resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    if cleanup := _cleanup.get():
        cleanup.callback(file_system.delete, hadoop_path, True)
    else:
        file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's temporary folders on exit, so they do not accumulate during a backfill."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def measured(
    rows: DataFrame, *, dense: bool = False, **metrics: str
) -> tuple[DataFrame, dict]:
    """Like `materialized`, but also return the row count (`rows`) and SQL aggregate `metrics` with no extra pass."""
    spark = rows.sparkSession
    path = f"{work_folder(spark)}/rows"
    observed_metrics = files.overwrite(rows, path, dense=dense, **metrics)
    return spark.read.schema(rows.schema).parquet(path), observed_metrics


def materialized(rows: DataFrame, *, dense: bool = False) -> DataFrame:
    """Materialize a DataFrame for reuse. Parquet enables pruning and gives Spark accurate size statistics."""
    return measured(rows, dense=dense)[0]
