"""Tests for boundary cases and null handling in fleet, route and warehouse reports, with hand-calculated results."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from parcelmart.analytics import backlog, fleet, network, utilization
from parcelmart.model.entities import DRIVERS, VEHICLES
from tests.records import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_delivery,
    make_driver,
    make_master_data,
    make_package,
    make_plan_record,
    make_route,
    values,
    make_vehicle,
    warehouse,
)


def make_timed_delivery(
    day: date, delivery_id: str, start: str, end: str, status: str = "Delivered"
):
    return make_delivery(
        day,
        delivery_id,
        departure_time=f"{start}:00:00",
        delivery_time=f"{end}:00:00",
        delivery_status=status,
    )


def test_fleet_compliance_uses_dimension_versions_referenced_by_fact(report):
    records = [
        make_driver(DAY_1, license_expiry="2024-09-02"),
        make_vehicle(
            DAY_1,
            insurance_expiry="2024-09-03",
            next_service_date=None,
            capacity_kg=100,
        ),
        make_package(DAY_1, weight_kg=100.0),
        make_package(DAY_1, "heavy", weight_kg=100.01),
        *make_master_data(DAY_1),
        make_delivery(DAY_1, "just in time", "2024-09-02"),
        make_delivery(DAY_1, "over", "2024-09-04", package_id="heavy"),
        make_driver(DAY_2, license_expiry="2030-01-01"),
    ]
    assert values(
        report(fleet.fleet_compliance, records),
        "delivery_id",
        "breach",
        "days_over",
        "kg_over",
    ) == [
        ("over", "INSURANCE", 1, None),
        ("over", "LICENSE", 2, None),
        ("over", "OVERLOAD", None, Decimal("0.01")),
    ]


def test_route_performance_averages_only_positive_trip_durations(report):
    records = [
        make_route(DAY_1, average_time_min=50.125),
        make_route(DAY_1, "unused"),
        make_delivery(DAY_1, "an hour", on_time_flag=-1),
        make_delivery(
            DAY_1, "longer", arrival_time="2024-09-02 10:00:30", on_time_flag=0
        ),
        make_delivery(
            DAY_1,
            "instant",
            arrival_time="2024-09-02 09:00:00",
            on_time_flag=None,
            total_delivery_cost=None,
        ),
        make_delivery(DAY_1, "elsewhere", route_id="R"),
    ]
    assert values(report(network.route_performance, records)) == [
        ("r", "North", "South", 50.125, 3, 2, 60.25, 10.125, 0.5, 40),
        ("unused", "North", "South", None, 0, 0, None, None, None, 0),
    ]


def test_warehouse_dwell_interval_includes_pickup_and_excludes_departure(report):
    records = [
        warehouse(DAY_1),
        warehouse(DAY_1, "tiny", capacity_packages=0),
        make_delivery(DAY_1, "leaves at eight", departure_time="2024-09-03 08:00:00"),
        make_delivery(DAY_1, "leaves later", departure_time="2024-09-03 08:00:01"),
        make_delivery(DAY_1, "next day", "2024-09-03"),
        make_delivery(DAY_1, "never waits", warehouse_id="tiny", departure_time=None),
        make_delivery(DAY_1, "unknown", warehouse_id="x"),
    ]
    monday = date(2024, 9, 2)
    tuesday = date(2024, 9, 3)
    assert values(report(network.warehouse_daily_load, records)) == [
        ("tiny", monday, 1, 0, 0, None),
        ("w", monday, 2, 2, 10, 0.2),
        ("w", tuesday, 1, 2, 10, 0.2),
        ("x", monday, 1, 1, None, None),
    ]


def test_rolling_window_looks_back_exactly_thirty_days(report):
    flags_by_date = {"2024-08-01": 2, "2024-08-31": None, "2024-09-01": 0}
    records = [
        make_delivery(DAY_1, day, day, on_time_flag=flag)
        for day, flag in flags_by_date.items()
    ]
    assert values(
        report(
            fleet.rolling_on_time_rate,
            [*records, make_delivery(DAY_1, "nobody's", driver_id="")],
        )
    ) == [
        ("d", date(2024, 8, 1), 1, 1, 1, 100),
        ("d", date(2024, 8, 31), 1, 2, 1, 50),
        ("d", date(2024, 9, 1), 1, 2, 0, 0),
    ]


def test_utilization_compares_actual_trip_time_to_available_time(report):
    records = [
        *make_master_data(DAY_1),
        make_driver(DAY_1, "suspended", status="Suspended"),
        make_timed_delivery(DAY_1, "a day", "2024-09-22 08", "2024-09-23 08"),
        make_timed_delivery(
            DAY_1, "within it", "2024-09-22 09", "2024-09-22 10", "Failed"
        ),
        make_timed_delivery(
            DAY_1, "called off", "2024-09-24 08", "2024-09-25 08", "Cancelled"
        ),
        make_timed_delivery(
            DAY_1, "only planned", "2024-10-01 08", "2024-10-02 08", "Pending"
        ),
        make_vehicle(DAY_2, status="Retired"),
        make_timed_delivery(DAY_3, "past the report", "2025-06-30 12", "2025-07-05 00"),
    ]
    # From 22 September, there are 100 days until the vehicle is retired and 282 through the end of the report date.
    assert values(report(utilization.resource_utilization_rate, records)) == [
        ("DRIVER", "d", 282 * 24, 36, 0, 0.53),
        ("DRIVER", "suspended", 0, 0, 0, None),
        ("VEHICLE", "v", 100 * 24, 36, 12, 1.0),
    ]


def test_planned_time_counts_overlapping_shifts_once(report):
    shifts = [("06", "12"), ("06", "12"), ("11", "14"), ("20", "19")]
    records = [
        *make_master_data(DAY_1),
        make_timed_delivery(DAY_1, "overtime", "2024-09-02 12", "2024-09-02 15"),
    ]
    records += [
        make_plan_record(
            DRIVERS, " d", f"2024-09-02 {start}:00:00", f"2024-09-02 {end}:00:00"
        )
        for start, end in shifts
    ]
    records += [
        make_plan_record(DRIVERS, "d", "2024-09-03 06:00:00", None),
        make_plan_record(DRIVERS, None, "soon", "later"),
    ]
    records += [
        make_plan_record(
            VEHICLES, vehicle_id, "2025-06-30 00:00:00", "9999-12-31 00:00:00"
        )
        for vehicle_id in ("v", "unassigned")
    ]
    assert values(report(utilization.planned_time_utilization, records)) == [
        ("DRIVER", "d", 8, 3, 1, 25),
        ("VEHICLE", "v", 24, 3, 3, 0),
    ]


def test_backlog_carries_forward_missing_deliveries_and_clears_reassigned_ones(report):
    def make_pending_delivery(day: date, delivery_id: str, **overrides):
        return make_delivery(
            day, delivery_id, "2024-09-29", delivery_status="Pending", **overrides
        )

    records = [
        make_pending_delivery(DAY_1, "absent"),
        make_pending_delivery(DAY_1, "moves"),
        make_pending_delivery(DAY_1, "closes"),
        make_pending_delivery(
            DAY_2,
            "moves",
            warehouse_id=None,
            pickup_time=None,
            total_delivery_cost=None,
        ),
        make_delivery(DAY_2, "closes", "2025-01-02", delivery_status="In Transit"),
        make_delivery(DAY_3, "closes", delivery_status="pending"),
    ]
    assert values(report(backlog.open_delivery_backlog, records)) == [
        (DAY_1, "w", 3, 0, 3, 0, 60, 1),
        (DAY_2, None, 1, 0, 1, 0, 0, None),
        (DAY_2, "w", 2, 2, 0, 1, 40, 93),
        (DAY_3, None, 1, 1, 0, 0, 0, None),
        (DAY_3, "w", 1, 1, 0, 1, 20, 183),
    ]
