"""Tests for the customer and finance reports, using hand-computed results for boundary values and null handling."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from parcelmart.analytics import customers, finance
from parcelmart.plans.dimensions import customer_change_detection
from tests.records import (
    DAY_1,
    DAY_2,
    DAY_3,
    DAY_4,
    make_customer,
    make_delivery,
    make_holiday,
    make_master_data,
    make_route,
    values,
)

# The customer changes province between two deliveries.
RELOCATED_CUSTOMER_RECORDS = [
    *make_master_data(DAY_1),
    make_customer(DAY_1, "idle"),
    make_delivery(DAY_1, "1", "2024-09-01"),
    make_customer(DAY_2, province="South", loyalty_level="Gold", customer_type=None),
    make_delivery(DAY_2, "2", "2024-09-30", total_delivery_cost=None),
]


def test_change_detection_compares_reappearing_customer_with_last_record(report):
    records = [
        make_customer(DAY_1, "a"),
        make_customer(DAY_3, "a", province="north", customer_name=None),
        make_customer(DAY_2, "b"),
        make_customer(
            DAY_3, "b", province=" North", registration_date="2020-01-01", is_active="1"
        ),
    ]
    assert values(report(customer_change_detection, records)) == [
        (DAY_1, "a", "NEW", None),
        (DAY_2, "a", "MISSING", None),
        (DAY_2, "b", "NEW", None),
        (DAY_3, "a", "CHANGED", "customer_name,province"),
        (DAY_3, "b", "SAME", None),
    ]


def test_customer_totals_include_facts_of_expired_versions(report):
    assert values(
        report(customers.customer_totals_all_versions, RELOCATED_CUSTOMER_RECORDS)
    ) == [
        ("c", 2, "Gold", 2, 20, date(2024, 9, 1), date(2024, 9, 30), 1, 20),
        ("idle", 1, None, 0, 0, None, None, 0, 0),
    ]


def test_financial_history_is_grouped_by_current_dimension_attributes(report):
    assert values(
        report(finance.financial_whole_history, RELOCATED_CUSTOMER_RECORDS)
    ) == [
        ("PROVINCE", "South", 2024, 9, 2, 1, 20, 12, 8),
        ("REGION", "Coast", 2024, 9, 2, 1, 20, 12, 8),
    ]


def test_cohort_retention_uses_calendar_months(report):
    records = [
        make_delivery(DAY_3, "1", "2024-12-31"),
        make_delivery(DAY_3, "2", "2024-12-01", customer_id="once"),
        *(
            make_delivery(DAY_3, id, "2025-01-01", total_delivery_cost=None)
            for id in "34"
        ),
        make_delivery(DAY_3, "5", "2025-03-31"),
        make_delivery(DAY_3, "6", customer_id=" "),
        make_delivery(DAY_3, "7", delivery_time=None),
    ]
    cohort_month = date(2024, 12, 1)
    assert values(report(customers.customer_cohort_retention, records)) == [
        (cohort_month, 0, 2, 2, 1.0, 2, 40),
        (cohort_month, 1, 2, 1, 0.5, 2, 0),
        (cohort_month, 3, 2, 1, 0.5, 1, 20),
    ]


def test_loyalty_level_is_forward_filled_across_gaps_and_nulls(report):
    levels = {
        "a": ("Silver", "Silver", None, "Gold"),
        "b": (None, "Gold", "Silver", "Gold"),
    }
    days = (DAY_1, DAY_2, DAY_3, DAY_4)
    records = [
        make_customer(day, id, loyalty_level=level)
        for id in levels
        for day, level in zip(days, levels[id])
    ]
    assert values(report(customers.loyalty_transitions, records)) == [
        (DAY_3, "Gold", "Silver", 1, 90),
        (DAY_4, "Silver", "Gold", 2, (273 + 91) / 2),
    ]


def test_preferred_payment_methods_include_ties(report):
    methods = ["cash", "cash", "Cash", " Cash", None, "", "Card"]
    records = [
        make_delivery(DAY_2, str(id), payment_method=method)
        for id, method in enumerate(methods)
    ]
    records += [
        make_delivery(DAY_1, "0", payment_method="Card"),
        make_delivery(DAY_1, "x", customer_id=None),
    ]
    assert values(report(customers.preferred_payment_methods, records)) == [
        ("c", 1, None, 2, 7, 3),
        ("c", 2, "Cash", 2, 7, 3),
        ("c", 3, "cash", 2, 7, 3),
    ]


def test_top_ten_revenue_share_is_relative_to_province_total(report):
    provinces = dict.fromkeys("abcdefghijZ", "North") | {
        "refund": "South",
        "nowhere": None,
    }
    records = [
        make_customer(DAY_1, id, province=province)
        for id, province in [*provinces.items(), ("idle", "South")]
    ]
    records += [
        make_delivery(
            DAY_1,
            id,
            customer_id=id,
            total_delivery_cost=-5.0 if id == "refund" else 20.0,
        )
        for id in [*provinces, "unknown"]
    ]
    columns = ["province", "position", "customer_id", "revenue", "revenue_share"]
    assert values(report(customers.top_customers_by_province, records), *columns) == [
        *(
            ("North", position, id, 20, 20 / 220)
            for position, id in enumerate("Zabcdefghi", start=1)
        ),
        ("South", 1, "refund", -5, None),
    ]


def test_receivables_are_assigned_to_aging_buckets(report):
    def make_unpaid_delivery(
        id: str,
        age_days: int,
        amount: float | None,
        status: str = "Overdue",
        **overrides,
    ):
        day = str(DAY_4 - timedelta(days=age_days))
        return make_delivery(
            DAY_4,
            id,
            day,
            total_delivery_cost=amount,
            payment_status=status,
            **overrides,
        )

    records = [
        make_unpaid_delivery(str(age_days), age_days, 2.0**bit)
        for bit, age_days in enumerate([-1, 30, 31, 60, 61, 90, 91])
    ]
    records += [
        make_customer(DAY_1),
        make_unpaid_delivery("a", 200, None),
        make_unpaid_delivery("b", 200, 9.0, "pending"),
    ]
    records.append(
        make_unpaid_delivery("credit", 0, -3.0, "Pending", customer_id="unknown")
    )
    assert values(report(finance.receivables_aging, records)) == [
        ("c", "Ada", 7, 127, 3, 12, 48, 64, 91),
        ("unknown", None, 1, -3, -3, 0, 0, 0, 0),
    ]


def test_fiscal_year_starts_in_july_and_holiday_overrides_weekend(report):
    days = ["2024-06-29", "2024-06-30", "2024-07-01", "2024-07-01"]
    records = [
        *make_master_data(DAY_1),
        *(make_delivery(DAY_1, str(id), day) for id, day in enumerate(days)),
    ]
    records += [make_holiday(date(2024, 6, 30), None)] * 2
    records.append(make_delivery(DAY_1, "cent", "2024-09-30", total_delivery_cost=0.01))
    records.append(
        make_delivery(DAY_2, "unpriced", "2024-10-01", total_delivery_cost=None)
    )
    assert values(report(finance.fiscal_quarter_revenue, records)) == [
        (2024, 4, "HOLIDAY", 1, 1, 20, 20),
        (2024, 4, "WEEKEND", 1, 1, 20, 20),
        (2025, 1, "WORKDAY", 2, 3, Decimal("40.01"), Decimal("20.01")),
        (2025, 2, "WORKDAY", 1, 1, 0, 0),
    ]


def test_growth_requires_positive_revenue_in_previous_month(report):
    totals = {
        "2024-11-01": 0.0,
        "2024-12-31": 30.0,
        "2025-01-01": 8.0,
        "2025-01-02": 2.0,
        "2025-03-01": 5.0,
    }
    records = [*make_master_data(DAY_1), make_route(DAY_1, "up", region="Hills")]
    records.append(make_delivery(DAY_3, "up", "2025-01-09", route_id="up"))
    records += [
        make_delivery(DAY_3, day, day, total_delivery_cost=total)
        for day, total in totals.items()
    ]
    regions_df = report(finance.financial_growth_and_share, records).where(
        "analysis_dimension = 'REGION'"
    )
    assert values(regions_df.drop("analysis_dimension")) == [
        ("Coast", 2024, 11, 0, None, None, None, None),
        ("Coast", 2024, 12, 30, None, 0, 0, 100),
        ("Coast", 2025, 1, 10, -66.67, 100, 100, 33.33),
        ("Coast", 2025, 3, 5, None, None, None, 100),
        ("Hills", 2025, 1, 20, None, None, None, 66.67),
    ]
