"""A Parquet folder partitioned by run date."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelmart.session import empty_frame
from parcelmart.storage import files


@dataclass(frozen=True)
class DailyFolder:
    """A Parquet folder partitioned by `day_column`, which must be included in `schema`."""

    spark: SparkSession
    path: str
    schema: str
    day_column: str

    def replace_days(self, df: DataFrame, days: Iterable[date] = ()) -> int:
        """Overwrite the partitions present in `df`, truncate the rest of `days`, and return the row count.

        Other partitions are untouched, and the new files are swapped in only after all of them are written.
        """
        days_expr = f"collect_set({self.day_column})"
        metrics = files.overwrite(
            df,
            self.path,
            self.day_column,
            only_written_partitions=True,
            dense=True,
            days=days_expr,
        )
        self.empty_days(set(days) - set(metrics["days"]))
        return metrics["rows"]

    def empty_days(self, days: Iterable[date]) -> None:
        for day in days:
            if files.exists(self.spark, self.partition(day)):
                files.overwrite(
                    empty_frame(self.spark, self.schema).drop(self.day_column),
                    self.partition(day),
                )

    def days(self) -> list[date]:
        """Return the dates of non-empty partitions.

        Truncated partitions are written individually, so they can be identified by their own success marker.
        """
        partitions = files.names(self.spark, self.path, f"{self.day_column}=*")
        truncated = {
            marker.split("/")[-2]
            for marker in files.glob_paths(
                self.spark, self.path, f"*/{files.SUCCESS_MARKER}"
            )
        }
        return [
            date.fromisoformat(name.partition("=")[2])
            for name in partitions
            if name not in truncated
        ]

    def read(self, day: date | None = None) -> DataFrame:
        """Read all partitions, or only `day` without listing the others. A missing folder reads as empty."""
        empty_df = empty_frame(self.spark, self.schema)
        folder = self.path if day is None else self.partition(day)
        if not files.exists(self.spark, folder):
            return empty_df
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(folder)
        )
        return df.selectExpr(*empty_df.columns)

    def partition(self, day: date) -> str:
        return f"{self.path}/{self.day_column}={day}"
