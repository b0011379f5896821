"""Transformations that split staged deliveries into fact rows and rejects.

A delivery is complete if it has a delivery time and its ids resolve in all six dimensions. The dimension
lookups add a `missing` column listing the unresolved dimensions, which is empty for complete deliveries.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from parcelmart.functions.columns import concat_matching_labels
from parcelmart.functions.times import date_key, minutes_between
from parcelmart.model.entities import DELIVERIES, DIMENSIONS, Entity
from parcelmart.model.spec import schema_ddl
from parcelmart.operators.history import valid_on
from parcelmart.operators.lookup import Lookup, lookup, lookups, prune_history

IS_COMPLETE = "missing = ''"

_DIMENSION_ID_COLUMNS = [entity.id for entity in DIMENSIONS]

REJECTS_SCHEMA = f"extract_date date, {schema_ddl(DELIVERIES.fields)}, source_file string, missing string, missing_count int"


def with_current_keys(
    deliveries: DataFrame,
    current_dimensions: Mapping[Entity, DataFrame],
    *extra_lookups: Lookup,
) -> DataFrame:
    """Add each dimension's current surrogate key, the columns from `extra_lookups`, and the `missing` column."""
    key_lookups = [
        Lookup(
            prune_history(current_dimensions[e].select(e.id, e.key), deliveries, e.id),
            e.id,
        )
        for e in DIMENSIONS
    ]
    enriched = lookups(deliveries, [*key_lookups, *extra_lookups], "delivery_id")
    return with_missing_dimensions(
        enriched, {entity: entity.key for entity in DIMENSIONS}
    )


def with_version_valid_on(
    deliveries: DataFrame,
    date_column: str,
    entity: Entity,
    versions: DataFrame,
    *select_exprs: str,
    census: DataFrame,
) -> DataFrame:
    """Join the dimension version valid as of `date_column`, adding its effective date and `select_exprs`."""
    table = versions.selectExpr(
        entity.id, "effective_date", "expiry_date", *select_exprs
    )
    id_columns = [
        column for column in _DIMENSION_ID_COLUMNS if column in deliveries.columns
    ]
    enriched = lookup(
        deliveries,
        table,
        [entity.id],
        where=valid_on(date_column),
        spread_by=["delivery_id"],
        census=census,
        counted_with=id_columns,
    )
    return enriched.selectExpr(
        "* EXCEPT (effective_date, expiry_date)", f"effective_date AS {entity.version}"
    )


def with_missing_dimensions(
    deliveries: DataFrame, lookup_columns: Mapping[Entity, str]
) -> DataFrame:
    """Add the `missing` column. `lookup_columns` maps each dimension to the column that is null when it has no match."""
    required_columns = {"date": "delivery_time"} | {
        entity.singular: lookup_columns[entity] for entity in DIMENSIONS
    }
    missing_expr = concat_matching_labels(
        {label: f"{column} IS NULL" for label, column in required_columns.items()}
    )
    return deliveries.selectExpr("*", f"{missing_expr} AS missing")


def complete_facts(deliveries: DataFrame) -> DataFrame:
    """Convert complete deliveries to fact rows, keeping all columns added by the lookups."""
    return deliveries.where(IS_COMPLETE).selectExpr(
        "* EXCEPT (extract_date, source_file, missing)",
        "extract_date AS load_date",
        f"{date_key('delivery_time')} AS date_key",
        f"try_cast({minutes_between('departure_time', 'delivery_time')} AS int) AS delivery_duration_min",
        "year(delivery_time) AS year",
        "month(delivery_time) AS month",
    )


def rejects(deliveries: DataFrame) -> DataFrame:
    """Return incomplete deliveries with all their source columns and their missing dimensions."""
    return deliveries.where(f"NOT {IS_COMPLETE}").selectExpr(
        "extract_date",
        *DELIVERIES.columns,
        "source_file",
        "missing",
        "size(split(missing, ',')) AS missing_count",
    )
