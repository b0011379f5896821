"""Read the CSV and JSON files that source systems deliver to a drop folder."""

from __future__ import annotations

import csv
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.columns import union_all
from parcelmart.model.entities import CUSTOMERS, DRIVERS, PACKAGES, VEHICLES, Entity
from parcelmart.session import empty_frame
from parcelmart.sources.base import as_extract
from parcelmart.sources.json_documents import (
    PACKAGE_DOCUMENT_SCHEMA,
    package_records,
    vehicle_records,
)
from parcelmart.storage import files

# File names used by the source systems. Each may be a single file or a folder of files.
FILE_NAMES = {
    CUSTOMERS: "customers.csv",
    DRIVERS: "drivers.csv",
    VEHICLES: "vehicles_api.json",
    PACKAGES: "packages.json",
}

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

DAY_PLACEHOLDER = "{day}"

_CORRUPT_RECORD_COLUMN = "_ragged_line"


@dataclass(frozen=True)
class DropFolder:
    """A drop folder source. `{day}` in the folder path is replaced with the run date (yyyy-MM-dd).

    A file with multiline records is read by a single task, so large extracts should be split into many files.
    If no CSV field contains a line break, set `multiline_csv=False` to let Spark split the files instead.
    """

    spark: SparkSession
    folder: str
    multiline_csv: bool = True

    def records(
        self, entity: Entity, days: Sequence[date], keep_unreadable: bool = False
    ) -> DataFrame:
        if not days:
            return empty_frame(self.spark, f"{entity.record_schema}, extract_date date")
        if len(days) > 1 and DAY_PLACEHOLDER not in self.folder:
            raise ValueError(
                f"{self.folder} holds a single day's files; put {DAY_PLACEHOLDER} into the path"
            )
        return union_all(
            self._records_of_day(entity, day, keep_unreadable) for day in days
        )

    def path(self, entity: Entity, day: date) -> str:
        return f"{self.folder.replace(DAY_PLACEHOLDER, day.isoformat())}/{FILE_NAMES[entity]}"

    def _records_of_day(
        self, entity: Entity, day: date, keep_unreadable: bool
    ) -> DataFrame:
        path = files.require_exists(self.spark, self.path(entity, day))
        if entity is VEHICLES:
            responses = self.spark.read.text(path, wholetext=True).toDF("body")
            return vehicle_records(as_extract(responses, day), keep_unreadable)
        if entity is PACKAGES:
            documents = self.spark.read.json(
                path, PACKAGE_DOCUMENT_SCHEMA, multiLine=True, mode="FAILFAST"
            )
            return package_records(as_extract(documents, day))
        csv_df = as_extract(self._read_csv(entity, path), day).selectExpr(
            "row_id",
            "extract_date",
            *entity.source_columns,
            f"if({_CORRUPT_RECORD_COLUMN} IS NULL, NULL, struct({_CORRUPT_RECORD_COLUMN} AS body)) AS unreadable",
        )
        return (
            csv_df
            if keep_unreadable
            else csv_df.where("unreadable IS NULL").drop("unreadable")
        )

    def _read_csv(self, entity: Entity, path: str) -> DataFrame:
        """Read the declared columns as strings, matching them by header name without schema inference."""
        first_row = self.spark.read.text(path, lineSep="\n").first()
        header_line = first_row.value if first_row else ",".join(entity.source_columns)
        [header] = csv.reader([header_line])
        if missing_columns := [
            name for name in entity.source_columns if name not in header
        ]:
            raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
        schema = ", ".join(
            f"`{name}` {'bigint' if name == 'row_id' else 'string'}" for name in header
        )
        # Set the line separator explicitly: auto-detection would also rewrite line breaks inside quoted fields.
        line_sep = "\r\n" if header_line.endswith("\r") else "\n"
        options = {
            **CSV_DIALECT,
            "multiLine": self.multiline_csv,
            "lineSep": line_sep,
            "enforceSchema": False,
        }
        # Disable column pruning: Spark only detects a wrong field count when it parses every field.
        options |= {
            "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
            "columnPruning": False,
        }
        return (
            self.spark.read.options(**options)
            .schema(f"{schema}, {_CORRUPT_RECORD_COLUMN} string")
            .csv(path)
        )
