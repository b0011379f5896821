"""Tests for the data quality checks, using hand-computed results for boundary values and null handling."""

from __future__ import annotations

from decimal import Decimal

from parcelmart.model.entities import PACKAGES, VEHICLES
from parcelmart.quality import (
    constraints,
    documents,
    freshness,
    histories,
    keys,
    profile,
    rules,
)
from tests.records import (
    DAY_1,
    DAY_2,
    DAY_3,
    make_customer,
    make_delivery,
    make_driver,
    make_master_data,
    make_package,
    make_record,
    make_route,
    values,
)


def test_fact_is_stale_when_any_id_or_attribute_is_corrected(report):
    corrections = {
        "customer": {"customer_id": "other"},
        "driver": {"driver_id": None, "delivery_status": "Failed"},
        "price": {"total_delivery_cost": None},
        "respelled": {
            "customer_id": " c ",
            "total_delivery_cost": 20.004,
            "on_time_flag": 2,
        },
    }
    records = [
        *make_master_data(DAY_1),
        *(make_delivery(DAY_1, id) for id in [*corrections, "changed back"]),
    ]
    records += [
        make_delivery(DAY_2, id, **changes) for id, changes in corrections.items()
    ]
    records += [
        make_delivery(DAY_2, "changed back", route_id="x"),
        make_delivery(DAY_3, "changed back"),
    ]
    assert values(report(freshness.stale_facts, records)) == [
        ("customer", DAY_1, DAY_2, "customer_id", "Delivered", "Delivered", 0),
        ("driver", DAY_1, DAY_2, "driver_id,delivery_status", "Delivered", "Failed", 0),
        ("price", DAY_1, DAY_2, "total_delivery_cost", "Delivered", "Delivered", -20),
    ]


def test_rejected_delivery_loads_only_if_extracted_again(report):
    records = [
        *make_master_data(DAY_1),
        make_package(DAY_2, "late"),
        make_delivery(DAY_1, "at once"),
        make_delivery(DAY_2, "next"),
    ]
    extract_keys = [
        (DAY_1, "a"),
        (DAY_2, "a"),
        (DAY_1, "b"),
        (DAY_3, "b"),
        (DAY_1, "never again"),
    ]
    records += [make_delivery(day, id, package_id="late") for day, id in extract_keys]
    assert values(report(freshness.fact_load_delay, records)) == [
        (DAY_1, 4, 1, 2, 1, (92 + 182) / 2),
        (DAY_2, 1, 1, 0, 0, None),
    ]


def test_dimension_churn_distinguishes_single_and_multi_column_changes(report):
    records = [make_customer(DAY_1, id) for id in "abc"] + [
        make_customer(DAY_3, "a", province=None),
        make_customer(DAY_3, "b", province="South", gender="F"),
        make_customer(DAY_3, "c", registration_date="2020-01-01"),
        make_customer(DAY_3, "new"),
    ]
    assert values(report(histories.dimension_churn, records)) == [
        ("customers", DAY_3, "gender", 1, 0),
        ("customers", DAY_3, "province", 2, 1),
    ]


def test_duplicate_keys_conflict_only_if_trimmed_values_differ(report):
    records = [
        *[make_customer(DAY_1, row_id=7)] * 2,
        make_customer(DAY_1, " c", row_id=5, province="North ", gender=""),
        make_customer(DAY_2, row_id=8),
        *(make_customer(DAY_2, None, row_id=id) for id in (9, 10)),
        make_driver(DAY_1, row_id=1, rating="4.5"),
        make_driver(DAY_1, row_id=2, rating="4.50"),
    ]
    assert values(report(keys.duplicate_key_check, records)) == [
        ("customers", DAY_1, "c", 3, 2, 1, 5),
        ("drivers", DAY_1, "d", 2, 2, 2, 1),
    ]


def test_foreign_keys_are_classified_as_null_resolved_late_or_orphaned(report):
    records = [
        make_customer(DAY_1, "earlier"),
        make_customer(DAY_2, "today"),
        make_customer(DAY_3, "late"),
    ]
    customer_ids = [None, " ", "earlier", " today", "late", "TODAY", "TODAY", "never"]
    records += [
        make_delivery(DAY_2, str(index), customer_id=id)
        for index, id in enumerate(customer_ids)
    ]
    result_df = report(keys.referential_check, records).where(
        "dimension IN ('customer', 'route')"
    )
    assert values(result_df) == [
        (DAY_2, "customer", 8, 2, 2, 1, 3, 2),
        (DAY_2, "route", 8, 0, 0, 0, 8, 1),
    ]


def test_length_limits_count_code_points_and_are_inclusive(report):
    records = [
        make_customer(DAY_1, "fits", gender=f" {'😀' * 20} ", address="x" * 5_000),
        make_customer(DAY_1, "breaks", gender="x" * 21, customer_name=" "),
        make_driver(DAY_1, driver_name=None),
    ]
    assert values(report(constraints.column_constraint_check, records)) == [
        ("customers", DAY_1, "breaks", "customer_name", "NOT_NULL", None, None),
        ("customers", DAY_1, "breaks", "gender", "TOO_LONG", 20, 21),
    ]


def test_conversion_loss_counts_overflow_but_not_rounding(report):
    ratings = [None, " ", "4,5", "9.995", "9.994", " 4.125 "]
    records = [
        *(
            make_driver(DAY_1, str(id), rating=rating)
            for id, rating in enumerate(ratings)
        ),
        make_driver(DAY_1, "0"),
    ]
    losses_df = report(constraints.conversion_loss_report, records).where(
        "column_name IN ('rating', 'hire_date')"
    )
    assert values(losses_df) == [
        ("drivers", DAY_1, "hire_date", 6, 6, 0, 0),
        ("drivers", DAY_1, "rating", 6, 2, 2, 2),
    ]


def test_rule_audit_compares_rounded_amounts_and_non_null_timestamps(report):
    records = [
        make_delivery(
            DAY_1,
            "sound",
            total_delivery_cost=20.004,
            arrival_time="2024-09-02 09:00:00",
        ),
        make_delivery(DAY_1, "a cent", total_delivery_cost=20.005),
        make_delivery(DAY_1, "negative", toll_cost=-0.01, base_cost=None),
        make_delivery(
            DAY_1, "order", departure_time=None, arrival_time="2024-09-02 07:59:59"
        ),
        make_delivery(DAY_1, "untimed", delivery_time="2024-09-31 10:00:00"),
        make_delivery(DAY_1, "open", delivery_time=None, delivery_status="delivered"),
    ]
    assert values(
        report(rules.delivery_rule_audit, records), "delivery_id", "rule", "difference"
    ) == [
        ("a cent", "TOTAL_MISMATCH", Decimal("0.01")),
        ("negative", "NEGATIVE_AMOUNT", None),
        ("order", "TIME_ORDER", None),
        ("untimed", "NO_DELIVERY_TIME", None),
    ]


def test_schema_drift_counts_each_top_level_field_once_using_last_value(report):
    records = [
        make_record(
            VEHICLES,
            DAY_1,
            body='{"data": [{"brand": "A", "brand": null}, {}, null, 3]}',
        ),
        make_record(
            VEHICLES, DAY_2, body='{"data": [{"brand": "A", "Brand": {"model": null}}]}'
        ),
        make_record(VEHICLES, DAY_2, body='{"data": [{"cut": 1}]'),
    ]
    assert values(report(documents.vehicle_schema_drift, records)) == [
        (DAY_1, "brand", 2, 1, 1, DAY_1, True),
        (DAY_2, "Brand", 1, 1, 0, DAY_2, False),
        (DAY_2, "brand", 1, 1, 0, DAY_1, True),
    ]


def test_document_count_check_returns_first_matching_verdict(report):
    expected_by_body = {
        None: (None, None, "UNREADABLE"),
        '{"total_records": 0, "data": []},{}': (None, None, "UNREADABLE"),
        '{"total_records": 2, "data": null}': (2, None, "NO_ARRAY"),
        "{}": (None, None, "NO_ARRAY"),
        '{"total_records": "1", "data": [{}]}': (None, 1, "NO_TOTAL"),
        '{"total_records": 1.5, "data": [{}]}': (None, 1, "NO_TOTAL"),
        '{"total_records": 1, "data": [{}, null]}': (1, 2, "MISMATCH"),
        '{"total_records": 1.0, "data": [null], "_end_of_document": true}': (
            1,
            1,
            "OK",
        ),
        '{"status": "error", "total_records": 0, "data": []}': (0, 0, "OK"),
    }
    records = [make_record(VEHICLES, DAY_1, body=body) for body in expected_by_body]
    records.append(make_record(PACKAGES, DAY_1, total=2, packages=[None]))
    verdicts = values(
        report(documents.document_count_check, records),
        "row_id",
        "declared",
        "found",
        "verdict",
    )
    assert [row[1:] for row in verdicts] == [
        *expected_by_body.values(),
        (2, 1, "MISMATCH"),
    ]


def test_column_profile_compares_staged_values(report):
    distances = {DAY_1: [1.0, 1.004, 2.0, None], DAY_2: [None], DAY_3: [2.0, 3.0]}
    records = [
        make_route(day, str(id), distance_km=km)
        for day in distances
        for id, km in enumerate(distances[day])
    ]
    profiles_df = report(profile.staging_column_profile, records).where(
        "column_name = 'distance_km'"
    )
    assert values(profiles_df.drop("entity", "column_name")) == [
        (DAY_1, 4, 1, 2, 2, 2),
        (DAY_2, 1, 1, 0, 0, 0),
        (DAY_3, 2, 0, 2, 1, 1),
    ]
