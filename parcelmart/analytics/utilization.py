"""Driver and vehicle utilization: the percentage of available or planned time spent on deliveries.

Working time runs from departure to delivery for each attempted trip, regardless of which dimension version
the fact references. Overlapping intervals are counted once, and time after the report date is excluded.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.arithmetic import percentage, ratio
from parcelmart.functions.columns import aliased_columns, union_all
from parcelmart.functions.conversions import cast_field, trimmed
from parcelmart.functions.times import (
    SECONDS_PER_DAY,
    date_from_epoch_seconds,
    date_literal,
    epoch_seconds,
)
from parcelmart.model.entities import DRIVERS, VEHICLES
from parcelmart.model.marts import DEFAULT_REPORT_DATE
from parcelmart.model.spec import Field
from parcelmart.operators.intervals import covered_seconds
from parcelmart.plans.marts import RESOURCES, current_resources
from parcelmart.plans.replay import replay
from parcelmart.plans.star import StarSchema
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.scratch import materialized

# Statuses of trips with actual rather than planned timestamps, and of resources available for dispatch.
ATTEMPTED_STATUSES = ("delivered", "completed", "failed")
AVAILABLE_STATUSES = ("active", "available")

RESOURCE_KEY = ["resource_type", "resource_identifier"]


def compute_utilization(star: StarSchema, report_date: date) -> DataFrame:
    """Compute the percentage of available wall-clock time that each driver and vehicle worked.

    A resource is available while its dimension version has an available status. The first version is backdated
    to the date of the first trip if that is earlier, because extracts include deliveries from before their run date.
    """
    trips = _stored(_get_trip_intervals(star))
    versions = union_all(
        star.dimensions[entity].select(
            *aliased_columns(
                resource_type=column_exprs["resource_type"],
                resource_identifier=entity.id,
            ),
            *aliased_columns(
                is_first=f"effective_date = min(effective_date) OVER (PARTITION BY {entity.id})"
            ),
            "status",
            "effective_date",
            "expiry_date",
        )
        for entity, column_exprs in RESOURCES.items()
    )
    first_trips = trips.groupBy(*RESOURCE_KEY).agg(
        *aliased_columns(first_trip=date_from_epoch_seconds("min(start)"))
    )
    available_intervals = (
        versions.where(f"lower(status) IN {AVAILABLE_STATUSES}")
        .join(first_trips, RESOURCE_KEY, "left")
        .selectExpr(
            *RESOURCE_KEY,
            f"{_midnight_epoch_seconds('if(is_first, least(effective_date, first_trip), effective_date)')} AS start",
            f"{_midnight_epoch_seconds('expiry_date')} AS end",
        )
    )
    return _compute_utilization_rates(
        star, trips, available_intervals, "available", report_date
    )


def compute_planned_utilization(
    star: StarSchema, planned_intervals: DataFrame, report_date: date
) -> DataFrame:
    """Compute the percentage of planned time that each driver and vehicle worked.

    `planned_intervals` is the output of `parse_planned_intervals`.
    """
    return _compute_utilization_rates(
        star,
        _stored(_get_trip_intervals(star)),
        planned_intervals,
        "planned",
        report_date,
    )


def parse_planned_intervals(extracts: Extracts) -> DataFrame:
    """Parse shifts and service periods into `start` and `end` epoch seconds. Unparseable timestamps become null."""
    bound_exprs = {
        bound: epoch_seconds(cast_field(Field(f"{bound}_time", "timestamp_ntz")))
        for bound in ("start", "end")
    }
    return union_all(
        extracts.planned_times(entity).select(
            aliased_columns(
                resource_type=column_exprs["resource_type"],
                resource_identifier=trimmed(entity.id),
                **bound_exprs,
            )
        )
        for entity, column_exprs in RESOURCES.items()
    )


def _midnight_epoch_seconds(date_expr: str) -> str:
    return f"unix_date({date_expr}) * {SECONDS_PER_DAY}L"


def _stored(intervals: DataFrame) -> DataFrame:
    """Materialize intervals, sorted by resource within partitions so ids compress well in files and shuffles."""
    return materialized(
        intervals.sortWithinPartitions("resource_identifier", "start"), dense=True
    )


def _get_trip_intervals(star: StarSchema) -> DataFrame:
    facts = star.facts_with_ids(*RESOURCES)
    return facts.where(
        f"lower(delivery_status) IN {ATTEMPTED_STATUSES} AND departure_time < delivery_time"
    ).selectExpr(
        "stack(2, 'DRIVER', driver_id, 'VEHICLE', vehicle_id) AS (resource_type, resource_identifier)",
        f"{epoch_seconds('departure_time')} AS start",
        f"{epoch_seconds('delivery_time')} AS end",
    )


def _compute_utilization_rates(
    star: StarSchema,
    trips: DataFrame,
    capacity: DataFrame,
    capacity_type: str,
    report_date: date,
) -> DataFrame:
    """Compute capacity hours, working hours and the utilization rate per resource.

    Work outside the capacity intervals is reported separately, so the rate stays between 0 and 100.
    The rate is null for resources with no capacity.
    """

    def to_hours(seconds: str) -> str:
        return f"CAST({ratio(f'coalesce({seconds}, 0)', '3600')} AS decimal(15,2))"

    cutoff = _midnight_epoch_seconds(date_literal(report_date + timedelta(days=1)))
    intervals = trips.selectExpr("*", "true AS is_trip").unionByName(
        _stored(capacity).selectExpr("*", "false AS is_trip")
    )
    intervals = intervals.where(f"start < end AND start < {cutoff}")
    intervals = intervals.selectExpr("* EXCEPT (end)", f"least(end, {cutoff}) AS end")
    coverage = covered_seconds(intervals, RESOURCE_KEY, marked="is_trip")
    metric_exprs = {
        f"{capacity_type}_hours": to_hours("other_seconds"),
        "working_hours": to_hours("marked_seconds"),
        f"worked_un{capacity_type}_hours": to_hours("marked_seconds - shared_seconds"),
        "utilization_rate": percentage("shared_seconds", "other_seconds"),
    }
    return (
        current_resources(star)
        .join(coverage, RESOURCE_KEY, "left")
        .select(*RESOURCE_KEY, *aliased_columns(**metric_exprs))
    )


def resource_utilization_rate(
    spark: SparkSession, source_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Report the utilization rate, which the resource mart declares but does not populate."""
    return compute_utilization(
        replay(Extracts(spark, source_dir), DRIVERS, VEHICLES), report_date
    )


def planned_time_utilization(
    spark: SparkSession, source_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Report utilization of driver shifts and vehicle service hours, along with unplanned working hours."""
    extracts = Extracts(spark, source_dir)
    return compute_planned_utilization(
        replay(extracts, DRIVERS, VEHICLES),
        parse_planned_intervals(extracts),
        report_date,
    )
