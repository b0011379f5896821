"""Helpers for building small extract tables. All people, addresses and numbers in the tests are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parcelmart.model.entities import (
    CUSTOMERS,
    DELIVERIES,
    DRIVERS,
    PACKAGES,
    ROUTES,
    VEHICLES,
    WAREHOUSES,
    Entity,
)
from parcelmart.sources.extracts import (
    HOLIDAYS_SCHEMA,
    LAYOUTS,
    SCHEDULE_LAYOUTS,
    Extracts,
)

DAY_1 = date(2024, 9, 30)
DAY_2 = date(2024, 12, 31)
DAY_3 = date(2025, 3, 31)
DAY_4 = date(2025, 6, 30)

SCHEMAS = {
    layout.table: layout.schema
    for layout in (*LAYOUTS.values(), *SCHEDULE_LAYOUTS.values())
}
SCHEMAS["holidays"] = HOLIDAYS_SCHEMA


class Record(NamedTuple):
    """A row of an extract table. Omitted columns are null, and `row_id` is assigned in record order."""

    table: str
    values: dict


def make_record(entity: Entity, day: date, **fields) -> Record:
    return Record(LAYOUTS[entity].table, {"extract_date": day, **fields})


def make_customer(day: date, id: str | None = "c", **overrides) -> Record:
    defaults = {
        "customer_name": "Ada",
        "province": "North",
        "customer_type": "Private",
        "is_active": "True",
    }
    return make_record(CUSTOMERS, day, customer_id=id, **defaults | overrides)


def make_driver(day: date, id: str | None = "d", **overrides) -> Record:
    return make_record(
        DRIVERS,
        day,
        driver_id=id,
        **{"driver_name": "Bo", "status": "Active", "rating": "4.5"} | overrides,
    )


def make_vehicle(day: date, id: str | None = "v", **overrides) -> Record:
    vehicle = {
        "vehicle_id": id,
        "brand": "Acme",
        "model": "Van",
        "status": "Available",
    } | overrides
    return make_record(
        VEHICLES,
        day,
        body=json.dumps({"total_records": 1, "data": [vehicle]}, indent=1),
    )


def make_package(day: date, id: str | None = "p", **overrides) -> Record:
    return make_record(
        PACKAGES,
        day,
        total=1,
        packages=[{"package_id": id, "package_type": "Box"} | overrides],
    )


def make_route(day: date, id: str | None = "r", **overrides) -> Record:
    defaults = {
        "origin_province": "North",
        "destination_province": "South",
        "region": "Coast",
    }
    return make_record(ROUTES, day, route_id=id, **defaults | overrides)


def warehouse(day: date, id: str | None = "w", **overrides) -> Record:
    return make_record(
        WAREHOUSES,
        day,
        warehouse_id=id,
        **{"warehouse_name": "Depot", "capacity_packages": 10} | overrides,
    )


def make_delivery(
    day: date, id: str | None, on: str = "2024-09-02", **overrides
) -> Record:
    """Build a valid delivery dated `on` that references the default ids of the other record factories."""
    defaults = {
        "customer_id": "c",
        "driver_id": "d",
        "vehicle_id": "v",
        "route_id": "r",
        "package_id": "p",
        "warehouse_id": "w",
        "pickup_time": f"{on} 08:00:00",
        "departure_time": f"{on} 09:00:00",
        "arrival_time": f"{on} 10:00:00",
        "delivery_time": f"{on} 10:30:00",
        "distance_km": 50.0,
        "fuel_used_liters": 5.0,
        "total_delivery_cost": 20.0,
        "base_cost": 14.0,
        "fuel_cost": 3.0,
        "toll_cost": 2.0,
        "insurance_cost": 1.0,
        "payment_method": "Cash",
        "payment_status": "Paid",
        "delivery_status": "Delivered",
        "on_time_flag": 1,
        "damaged_flag": 0,
        "returned_flag": 0,
    }
    return make_record(DELIVERIES, day, delivery_id=id, **defaults | overrides)


def make_holiday(day: date, name: str | None) -> Record:
    return Record("holidays", {"holiday_date": day, "holiday_name": name})


def make_plan_record(
    entity: Entity, id: str | None, start: str | None, end: str | None
) -> Record:
    return Record(
        SCHEDULE_LAYOUTS[entity].table,
        {"extract_date": DAY_1, entity.id: id, "start_time": start, "end_time": end},
    )


def make_master_data(day: date) -> list[Record]:
    """Build one record for each entity that a default delivery references."""
    return [
        make_customer(day),
        make_driver(day),
        make_vehicle(day),
        make_package(day),
        make_route(day),
        warehouse(day),
    ]


def write_extracts(
    spark: SparkSession, directory: Path, records: Iterable[Record]
) -> Extracts:
    """Append one Parquet file to each table in the directory, with row ids higher than those in earlier files."""
    records = list(records)
    for table, schema in SCHEMAS.items():
        path = directory / f"{table}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        part_number = len(list(path.iterdir()))
        numbered_records = enumerate(records, start=part_number * 10**9)
        rows = [
            {"row_id": row_id} | fields
            for row_id, (record_table, fields) in numbered_records
            if record_table == table
        ]
        pq.write_table(
            _to_arrow_table(rows, StructType.fromDDL(schema)),
            path / f"part-{part_number}.parquet",
        )
    return Extracts(spark, str(directory))


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    parsed_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        _to_arrow_table(
            [dict(zip(parsed_schema.names, row)) for row in rows], parsed_schema
        ),
        parsed_schema,
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns (all by default), sorted nulls first, as tuples or as scalars for a single column."""
    selected_df = df.select(*columns or df.columns)
    sorted_rows = sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return (
        [row[0] for row in sorted_rows]
        if len(selected_df.columns) == 1
        else sorted_rows
    )


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map each Parquet file under the directory to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def _to_arrow_table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))
