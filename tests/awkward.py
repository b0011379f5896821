"""Synthetic records covering the edge cases of every rule. Many are intentionally malformed."""

from __future__ import annotations

from datetime import date
from math import inf, nan

from parcelmart.model.entities import ENTITIES, PACKAGES, VEHICLES
from tests.records import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    Record,
    make_customer,
    make_delivery,
    make_driver,
    make_holiday,
    make_master_data,
    make_package,
    make_record,
    make_route,
    make_vehicle,
    warehouse,
)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "\t",
    " padded ",
    " no-break ",
    "007",
    "#hash",
    "NULL",
    "\\N",
    "a,b",
    "😀",
    "～",
    "ភ្នំពេញ",
    '"',
    '""',
    'say "hi"',
    '"quoted"',
    "back\\",
    '\\"',
    '\\\\"x',
    "two\nlines",
    "old\rbreak",
    "both\r\nends",
    "\n",
    "x" * 200,
    "x" * 201,
    "😀" * 200,
    "y" * 20_000,
]

_RESPONSE_BODIES = [
    None,
    "",
    "  ",
    "null",
    "[]",
    "42",
    "{}",
    "<html>busy</html>",
    '[{"data": [{"vehicle_id": "in-array"}]}]',
    '{"total_records": 2, "data": [{"vehicle_id": "cut"}, {"vehicle_id": "of',
    '{"total_records": 1, "data": [{"vehicle_id": "unclosed"}]',
    '{"total_records": 1, "data": [{"vehicle_id": "trailed"}]} <!-- end -->',
    '{"data": [{"vehicle_id": "first"}]}{"data": [{"vehicle_id": "second"}]}',
    '{"data": [{"vehicle_id": "first"}]},{"data": []}',
    "{'data': [{'vehicle_id': 'single-quoted'}]}",
    '{"total_records": 0, "data": []}',
    '{"total_records": 1, "data": null}',
    '{"total_records": 1, "data": {"vehicle_id": "no-array"}}',
    '{"data": "none", "total_records": 3}',
    '{"data": {"total_records": 9, "data": [1]}, "total_records": 4}',
    '{"total_records": "1", "data": [{"vehicle_id": "text-total"}]}',
    '{"total_records": 1.0, "_end_of_document": true, "data": [{"vehicle_id": "marked"}]}',
    '{"total_records": 1.5, "data": [{"vehicle_id": "odd-total"}]}',
    '{"total_records": {"n": 1}, "data": [{"vehicle_id": "object-total"}]}',
    '{"total_records": [1, {"n": 1}], "data": [{"vehicle_id": "array-total"}]}',
    '\n {"data": [null, {}, {"vehicle_id": "\\u0076\\"2", "Brand": "x", "new": {"in": null}}], "total_records": 4}\n',
    '{"data": [7, "{\\"vehicle_id\\": \\"in-text\\"}", [{"vehicle_id": "nested"}], {"vehicle_id": "last"}]}',
    '{"data": [{"vehicle_id": "twice", "note": 1, "note": null, "tag": null, "tag": 2, "": 0}]}',
]

_NUMBERS = [
    "4.125",
    "9.995",
    "4,5",
    "+4",
    "-3",
    "4e0",
    "45.0",
    "ten",
    "3000000000",
    "2024",
]

_AMOUNTS = [
    0.0,
    -0.0,
    -0.005,
    0.004,
    1.005,
    2.675,
    0.1 + 0.2,
    1e-7,
    99999999.994,
    99999999.995,
    1e13,
    nan,
    inf,
    None,
]

_TIMES = [
    " 2024-09-03 10:00:00 ",
    "2024-09-03 10:00:00\t",
    "2024-09-03T10:00:00",
    "2024-09-03 10:00:00Z",
    "2024-9-3 10:00:00",
    "2024-09-03",
    "2024-09-03 10:00:00.5",
    "2024-02-30 10:00:00",
    "2024-09-03 25:00:00",
    "2024-02-29 23:59:59",
    "2024-09-02 08:59:01",
    "2024-12-30 00:00:00",
    "2025-03-09 02:30:00",
    "2025-06-30 23:59:59",
    "2025-08-01 00:00:00",
    "soon",
    "",
    None,
]


def edge_case_records() -> list[Record]:
    return [
        *make_master_data(DAY_1),
        *(make_record(entity, DAY_2) for entity in ENTITIES),
        *_person_records(),
        *_json_document_records(),
        *_route_records(),
        *_delivery_records(),
        *(
            make_holiday(date(2024, 9, 2), name)
            for name in ("Fair", "Fair", "Arbor Day", None)
        ),
        make_holiday(date(2024, 9, 3), None),
    ]


def _person_records() -> list[Record]:
    days = (DAY_1, DAY_2, DAY_3, DAY_4)
    loyalty_histories = {
        "back": "ABAA",
        "gap": "A-AB",
        "late": "-BBC",
        "early": "ABBB",
        "gone": "A---",
        "blank": "A AB",
    }
    return [
        *(
            make_customer(
                DAY_1, f"text-{i}", customer_name=text, address=text, phone=text
            )
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ),
        *(make_customer(DAY_1, text) for text in EDGE_CASE_TEXTS),
        *(make_customer(DAY_1, "copy", row_id=-1) for _ in range(3)),
        make_customer(DAY_1, " copy ", province="South"),
        *(
            make_customer(
                day, customer_id, loyalty_level=level, registration_date=str(day)
            )
            for customer_id, history in loyalty_histories.items()
            for day, level in zip(days, history)
            if level != "-"
        ),
        make_customer(
            DAY_3, "c", province=None, date_of_birth="2030-01-01", is_active=" Y "
        ),
        make_customer(DAY_1, "chain-1", email="Ada@Example.org", phone="ext. 12"),
        make_customer(
            DAY_1, "chain-2", email=" ada@example.org ", phone="555.010.1234"
        ),
        make_customer(
            DAY_1,
            "chain-3",
            email="ada@example.org\n",
            phone="(555) 0101234",
            is_active="true\t",
        ),
        *(
            make_driver(
                DAY_2,
                f"number-{i}",
                rating=number,
                experience_years=number,
                license_expiry=number,
            )
            for i, number in enumerate(_NUMBERS)
        ),
        make_driver(DAY_2, license_expiry="2024-09-01", hire_date="2020-02-30"),
    ]


def _json_document_records() -> list[Record]:
    duplicate_packages = [
        {"package_id": "twice", "weight_kg": 1.0},
        None,
        {"package_id": " twice", "weight_kg": 2.0},
    ]
    return [
        *(make_record(VEHICLES, DAY_2, body=body) for body in _RESPONSE_BODIES),
        make_vehicle(
            DAY_1,
            "v2",
            brand=None,
            model=" ",
            manufacture_year=10**10,
            capacity_kg=1.005,
            fuel_efficiency=12,
        ),
        make_vehicle(
            DAY_2,
            capacity_kg=10,
            insurance_expiry="2024-09-02",
            next_service_date="2024-09-01",
        ),
        *(
            make_record(PACKAGES, DAY_1, packages=packages, total=0)
            for packages in (None, [], [None], duplicate_packages)
        ),
        *(
            make_package(DAY_1, f"measure-{i}", weight_kg=x, insurance_value=x)
            for i, x in enumerate(_AMOUNTS)
        ),
        make_package(DAY_2, weight_kg=10.01, insurance_value=100.0, fragile=True),
        make_package(DAY_3, "late", package_type=None),
    ]


def _route_records() -> list[Record]:
    """Build a route graph: a cycle of fifteen provinces with a slow shortcut, a parallel edge and a self-loop."""
    legs = [(stop, (stop + 1) % 15, "10:00") for stop in range(15)]
    legs += [(0, 9, "23:00"), (0, 1, "09:30"), (2, 2, "09:01")]
    records = [
        warehouse(DAY_1, "empty", warehouse_name=None, capacity_packages=0),
        make_route(DAY_4, toll_required=2),
    ]
    for i, (origin, destination, arrival) in enumerate(legs):
        endpoints = {
            "origin_province": f"Ring {origin}",
            "destination_province": f"Ring {destination}",
        }
        records.append(
            make_route(
                DAY_1, f"leg-{i}", region=None, average_time_min=59.999, **endpoints
            )
        )
        arrival_time = f"2024-09-02 {arrival}:00"
        records.append(
            make_delivery(
                DAY_1,
                f"leg-{i}",
                route_id=f"leg-{i}",
                arrival_time=arrival_time,
                warehouse_id="empty",
            )
        )
    return records


def _delivery_records() -> list[Record]:
    pickup_times = [
        "04 20:00:00",
        "05 00:00:00",
        "05 04:00:01",
        "05 04:00:01",
        "05 04:59:59",
        "05 05:00:00",
    ]
    previous_hour_trip = {
        "departure_time": "2024-09-02 08:00:00",
        "arrival_time": "2024-09-02 09:00:00",
    }
    return [
        *(
            make_delivery(
                DAY_2,
                f"amount-{i}",
                total_delivery_cost=x,
                distance_km=x,
                toll_cost=x,
                payment_status="Overdue",
            )
            for i, x in enumerate(_AMOUNTS)
        ),
        *(
            make_delivery(DAY_3, f"time-{i}", delivery_time=time, damaged_flag=-1)
            for i, time in enumerate(_TIMES)
        ),
        *(
            make_delivery(DAY_4, f"pickup-{i}", pickup_time=time, departure_time=time)
            for i, time in enumerate(_TIMES)
        ),
        *(
            make_delivery(
                DAY_4, text, payment_method=text, vehicle_id="v2", on_time_flag=None
            )
            for text in EDGE_CASE_TEXTS
        ),
        *(
            make_delivery(
                DAY_1, f"shift-{i}", "2024-09-05", pickup_time=f"2024-09-{time}"
            )
            for i, time in enumerate(pickup_times)
        ),
        *(make_delivery(DAY_1, "copy", row_id=-1) for _ in range(3)),
        *(
            make_delivery(day, "waits", package_id="late")
            for day in (DAY_1, DAY_2, DAY_4)
        ),
        make_delivery(
            DAY_1, "never", package_id="late", customer_id="C", driver_id=" "
        ),
        make_delivery(DAY_1, "first-is-open", delivery_time=None),
        make_delivery(DAY_1, "first-is-open"),
        make_delivery(DAY_1, "moved", "2024-01-15", payment_status="Pending"),
        make_delivery(DAY_2, "moved", "2024-01-16", delivery_status="Failed"),
        make_delivery(DAY_3, "moved", "2024-01-16", delivery_time=None),
        make_delivery(
            DAY_3,
            "free",
            "2024-03-01",
            total_delivery_cost=None,
            fuel_cost=None,
            fuel_used_liters=0.0,
        ),
        make_delivery(
            DAY_3,
            "refund",
            "2024-04-01",
            total_delivery_cost=-5.0,
            fuel_used_liters=500.0,
        ),
        make_delivery(DAY_1, "touches", vehicle_id="v2", **previous_hour_trip),
    ]
