"""Test the staging data-cleaning rules against individual values."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from math import inf, nan

import pytest

from parcelmart.functions.arithmetic import percentage, ratio
from parcelmart.functions.conversions import cast_field
from parcelmart.model.entities import CUSTOMERS, DELIVERIES, DRIVERS, PACKAGES, VEHICLES
from parcelmart.plans.staging import read_latest_records, stage_extracts
from tests.records import (
    DAY_1,
    DAY_2,
    make_customer,
    create_df,
    make_record,
    values,
    write_extracts,
)

# For each field, synthetic source values (many of them malformed) mapped to their expected staged values.
CONVERSION_CASES = {
    CUSTOMERS.field("postal_code"): {
        " 01234 ": "01234",
        "": None,
        "  ": None,
        "\t1\u00a0": "\t1\u00a0",
    },
    CUSTOMERS.field("email"): {
        " A.b@Example.org ": "A.b@Example.org",
        "a@b": None,
        "a@example.org\n": None,
    },
    CUSTOMERS.field("phone"): {
        "+1 (555) 010.99": "+1 (555) 01099",
        "tel 55": " 55",
        "none": "",
        "٥٥": "",
        " ": None,
    },
    CUSTOMERS.field("is_active"): {
        "YES": True,
        " t": True,
        "0": False,
        "N": False,
        "maybe": None,
        "2": None,
    },
    CUSTOMERS.field("date_of_birth"): {
        " 2024-02-29": date(2024, 2, 29),
        "1500-01-01": date(1500, 1, 1),
        **dict.fromkeys(
            [
                "2023-02-29",
                "2024-2-9",
                "2024",
                "2024-02-09 10:00:00",
                "0000-01-01",
                "09/02/2024",
            ]
        ),
    },
    DRIVERS.field("experience_years"): {
        "007": 7,
        "+3": 3,
        "-1": -1,
        "4.0": None,
        "ten": None,
        "3000000000": None,
    },
    DRIVERS.field("rating"): {
        "4.125": Decimal("4.13"),
        "5": Decimal(5),
        "9.995": None,
        "4,5": None,
        "4e0": None,
    },
    VEHICLES.field("manufacture_year"): {2020: 2020, 10**10: None},
    DELIVERIES.field("pickup_time"): {
        "2024-03-10 02:30:00 ": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            [
                "2024-03-10T02:30:00",
                "2024-03-10 24:00:00",
                "2024-03-10 23:59:60",
                "2024-03-10 2:30:00",
            ]
        ),
    },
    DELIVERIES.field("distance_km"): {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        99999999.994: Decimal("99999999.99"),
        **dict.fromkeys([99999999.995, nan, inf]),
    },
    DELIVERIES.field("on_time_flag"): {0: False, 1: True, 2: True, -1: True},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("field", CONVERSION_CASES, ids=lambda field: field.name)
def test_conversion(spark, configure, field, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    cases = CONVERSION_CASES[field] | {None: None}
    source_df = create_df(
        spark, f"{field.name} {field.source_type}", [(value,) for value in cases]
    )
    assert [
        value for (value,) in source_df.selectExpr(cast_field(field)).collect()
    ] == list(cases.values())


def test_staging_keeps_first_record_per_key_and_day_and_drops_missing_keys(
    spark, tmp_path
):
    records = [
        make_customer(DAY_1, "a", row_id=2, email="second@example.org"),
        make_customer(DAY_1, " a ", row_id=1, province=" West "),
        make_customer(DAY_1, "A", row_id=3),
        make_customer(DAY_2, "a", row_id=4, province="East"),
        *(
            make_customer(DAY_1, customer_id, row_id=row_id)
            for row_id, customer_id in enumerate([None, "", "  "], start=5)
        ),
    ]
    extracts = write_extracts(spark, tmp_path, records)
    assert values(
        stage_extracts(extracts, CUSTOMERS),
        "source_file",
        "customer_id",
        "province",
        "email",
    ) == [
        ("HDFS-2024-09-30", "A", "North", None),
        ("HDFS-2024-09-30", "a", "West", None),
        ("HDFS-2024-12-31", "a", "East", None),
    ]
    assert values(
        read_latest_records(extracts, CUSTOMERS), "customer_id", "province"
    ) == [("A", "North"), ("a", "East")]


def test_deduplication_keeps_first_array_element_within_document(spark, tmp_path):
    elements = [
        None,
        {"package_id": "p", "package_type": "first"},
        {"package_id": "p", "package_type": "second"},
    ]
    extracts = write_extracts(
        spark, tmp_path, [make_record(PACKAGES, DAY_1, packages=elements)]
    )
    assert values(stage_extracts(extracts, PACKAGES), "package_type") == ["first"]


def test_ratios_round_half_away_from_zero_and_require_positive_divisor(spark):
    operands_df = create_df(
        spark,
        "a int, b int",
        [(201, 200), (-201, 200), (1, 32), (1, 0), (1, -2), (None, 2)],
    )
    assert [
        tuple(row)
        for row in operands_df.selectExpr(
            ratio("a", "b"), percentage("a", "b")
        ).collect()
    ] == [
        (Decimal("1.01"), 100.5),
        (Decimal("-1.01"), -100.5),
        (Decimal("0.03"), 3.13),
        *[(None, None)] * 3,
    ]
