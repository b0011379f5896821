"""Table definitions for the staging layer and the star schema."""

from __future__ import annotations

from typing import NamedTuple

from parcelmart.model.entities import (
    CUSTOMERS,
    DELIVERY_DETAILS,
    DIMENSIONS,
    DRIVERS,
    ENTITIES,
    PACKAGES,
    ROUTES,
    VEHICLES,
    WAREHOUSES,
    Entity,
)
from parcelmart.model.spec import Field, TableSpec, fields, text

AUDIT_FIELDS = fields("timestamp", "created_at", "updated_at")
VALIDITY_FIELDS = (
    *fields("date", "effective_date", "expiry_date", required=True),
    Field("is_current", "boolean"),
)


class AgeColumn(NamedTuple):
    """Derived age in whole years as of a version's effective date, placed after its source column `basis`."""

    name: str
    basis: str
    expression: str


_PERSON_AGE = AgeColumn(
    "age", "date_of_birth", "floor(datediff(effective_date, date_of_birth) / 365)"
)
AGE_COLUMNS = {
    CUSTOMERS: _PERSON_AGE,
    DRIVERS: _PERSON_AGE,
    VEHICLES: AgeColumn(
        "vehicle_age",
        "manufacture_year",
        "try_subtract(year(effective_date), manufacture_year)",
    ),
}

# Indexed columns for each dimension, in addition to its business key and is_current.
_INDEX_COLUMNS = {
    CUSTOMERS: (("province",), ("customer_type",)),
    DRIVERS: (("status",), ("base_city",)),
    VEHICLES: (("status",), ("vehicle_type",)),
    ROUTES: (("origin_province", "destination_province"), ("region",)),
    PACKAGES: (("package_type",), ("size_category",)),
    WAREHOUSES: (("province",), ("operational_status",)),
}


def _staging_table(entity: Entity) -> TableSpec:
    columns = (
        *entity.fields,
        Field("load_timestamp", "timestamp"),
        text("source_file", 200),
    )
    return TableSpec(f"stg_{entity.singular}", columns, primary_key=(entity.id,))


def _dimension_table(entity: Entity) -> TableSpec:
    attributes = list(entity.fields)
    if age_column := AGE_COLUMNS.get(entity):
        attributes.insert(
            entity.columns.index(age_column.basis) + 1, Field(age_column.name, "int")
        )
    return TableSpec(
        f"dim_{entity.singular}",
        (
            Field(entity.key, "bigint", required=True),
            *attributes,
            *VALIDITY_FIELDS,
            *AUDIT_FIELDS,
        ),
        primary_key=(entity.key,),
        indexes=((entity.id,), ("is_current",), *_INDEX_COLUMNS[entity]),
    )


STAGING_TABLES = {entity: _staging_table(entity) for entity in ENTITIES}
DIMENSION_TABLES = {entity: _dimension_table(entity) for entity in DIMENSIONS}

DIM_DATE = TableSpec(
    "dim_date",
    (
        Field("date_key", "int", required=True),
        Field("full_date", "date", required=True),
        Field("day", "int", required=True),
        text("day_name", 20, required=True),
        *fields(
            "int", "day_of_week", "day_of_year", "week_of_year", "month", required=True
        ),
        text("month_name", 20, required=True),
        *fields("int", "quarter", "year", required=True),
        *fields("boolean", "is_weekend", "is_holiday"),
        *fields("int", "fiscal_year", "fiscal_quarter"),
        *VALIDITY_FIELDS,
        *AUDIT_FIELDS,
    ),
    primary_key=("date_key",),
    indexes=(("full_date",), ("year", "month"), ("is_current",)),
)

FACT_DELIVERY = TableSpec(
    "fact_delivery",
    (
        Field("fact_delivery_id", "bigint", required=True),
        text("delivery_id", 50, required=True),
        Field("load_date", "date", required=True),
        Field("date_key", "int", required=True),
        *fields("bigint", *(entity.key for entity in DIMENSIONS), required=True),
        *DELIVERY_DETAILS,
        *fields("int", "delivery_duration_min", "year", "month"),
        *AUDIT_FIELDS,
    ),
    primary_key=("fact_delivery_id",),
    indexes=(
        ("date_key",),
        ("customer_key",),
        ("driver_key",),
        ("vehicle_key",),
        ("route_key",),
        ("delivery_status",),
        ("payment_status",),
        ("delivery_id",),
        ("year", "month"),
        ("delivery_time",),
    ),
    parents=(DIM_DATE, *DIMENSION_TABLES.values()),
)
