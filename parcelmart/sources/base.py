"""The source interface used by the ingestion job."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.times import date_literal
from parcelmart.model.entities import Entity


class Source(Protocol):
    """A source of raw records, such as extract tables, a landing directory or a database."""

    spark: SparkSession

    def records(
        self, entity: Entity, run_dates: Sequence[date], keep_unreadable: bool = False
    ) -> DataFrame:
        """Return the entity's raw records for the given run dates, with `extract_date` and their read order.

        With `keep_unreadable`, a text-based source adds a row for each malformed line or document.
        The `unreadable` column holds the raw text in its `body` field, and is null in all other rows.
        """


@dataclass(frozen=True)
class CompositeSource:
    """Delegates reads to the source configured for each entity."""

    spark: SparkSession
    sources: Mapping[Entity, Source]

    def records(
        self, entity: Entity, run_dates: Sequence[date], keep_unreadable: bool = False
    ) -> DataFrame:
        if entity not in self.sources:
            raise ValueError(f"no source is given for {entity.name}")
        return self.sources[entity].records(entity, run_dates, keep_unreadable)


def as_extract(df: DataFrame, run_date: date) -> DataFrame:
    """Add `run_date` as `extract_date` and, if the column is missing, a `row_id` that increases in read order."""
    row_id_exprs = (
        [] if "row_id" in df.columns else ["monotonically_increasing_id() AS row_id"]
    )
    return df.selectExpr(
        *row_id_exprs, f"{date_literal(run_date)} AS extract_date", "*"
    )
