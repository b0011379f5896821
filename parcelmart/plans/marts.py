"""Build the customer, delivery performance, resource and financial marts.

Each mart scans the facts once and uses partial aggregation before the shuffle, so a skewed key, such as
a customer or route with a third of all deliveries, is reduced on the map side. Marts list current
dimension versions and count only the facts that reference them; use `StarSchema.on_current_versions`
to include facts that reference earlier versions.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame

from parcelmart.functions.arithmetic import percentage, ratio
from parcelmart.functions.columns import AUDIT_COLUMNS, aliased_columns, union_all
from parcelmart.functions.times import date_literal, explode_periods
from parcelmart.model.entities import CUSTOMERS, DRIVERS, ROUTES, VEHICLES
from parcelmart.model.marts import (
    CUSTOMER_MART,
    FINANCIAL_MART,
    PERFORMANCE_MART,
    PLACEHOLDERS,
    RESOURCE_MART,
)
from parcelmart.model.spec import TableSpec
from parcelmart.plans.star import StarSchema

# Aggregate expressions over the fact table, shared by marts and reports.
MEASURES = {
    "total_deliveries": "count(*)",
    "completed_deliveries": "count_if(delivery_status = 'Delivered')",
    "pending_deliveries": "count_if(delivery_status = 'Pending')",
    "in_transit_deliveries": "count_if(delivery_status = 'In Transit')",
    "failed_deliveries": "count_if(delivery_status = 'Failed')",
    "returned_deliveries": "count_if(returned_flag)",
    "on_time_deliveries": "count_if(on_time_flag)",
    "late_deliveries": "count_if(NOT on_time_flag)",
    "damaged_deliveries": "count_if(damaged_flag)",
    "total_distance_km": "sum(distance_km)",
    "total_fuel_used_liters": "sum(fuel_used_liters)",
    "avg_delivery_time_min": ratio(
        "sum(delivery_duration_min)", "count(delivery_duration_min)"
    ),
    "total_working_hours": ratio("sum(delivery_duration_min)", "60"),
    "active_drivers": "count(DISTINCT driver_key)",
    "active_vehicles": "count(DISTINCT vehicle_key)",
    "total_revenue": "sum(total_delivery_cost)",
    "base_revenue": "sum(base_cost)",
    "total_fuel_cost": "sum(fuel_cost)",
    "total_toll_cost": "sum(toll_cost)",
    "total_insurance_cost": "sum(insurance_cost)",
    "total_operating_cost": "sum(fuel_cost) + sum(toll_cost) + sum(insurance_cost)",
}

# Fact columns required by the marts, excluding surrogate keys.
FACT_COLUMNS = (
    "delivery_time",
    "year",
    "month",
    "delivery_duration_min",
    "distance_km",
    "fuel_used_liters",
    "base_cost",
    "fuel_cost",
    "toll_cost",
    "insurance_cost",
    "total_delivery_cost",
    "payment_method",
    "delivery_status",
    "on_time_flag",
    "damaged_flag",
    "returned_flag",
)

# Performance tiers, keyed by minimum delivery count.
TIERS = {
    100: "High Performer",
    50: "Medium Performer",
    1: "Low Performer",
    0: "No Activity",
}

# Column mappings from the driver and vehicle dimensions to the resource mart.
RESOURCES = {
    DRIVERS: {
        "resource_type": "'DRIVER'",
        "resource_name": "driver_name",
        "category": "license_type",
        "base_location": "base_city",
        "avg_rating": "rating",
    },
    VEHICLES: {
        "resource_type": "'VEHICLE'",
        "resource_name": "concat_ws(' ', brand, model)",
        "category": "vehicle_type",
        "base_location": "NULL",
        "avg_rating": "NULL",
    },
}

# Grouping attributes for the financial mart. Their uppercased names are the `analysis_dimension` values.
FINANCIAL_LABELS = {CUSTOMERS: ("province", "customer_type"), ROUTES: ("region",)}


def measures(*names: str) -> list[Column]:
    """Return the named `MEASURES` as aliased columns for `agg`."""
    return aliased_columns(**{name: MEASURES[name] for name in names})


def _sum_measures(*names: str) -> list[Column]:
    """Return sum expressions that roll up measures aggregated at a finer grain."""
    return aliased_columns(**{name: f"sum({name})" for name in names})


def _zero_if_null(*names: str) -> dict[str, str]:
    return {name: f"coalesce({name}, 0)" for name in names}


def _select_mart_columns(
    rows: DataFrame, mart: TableSpec, **derived_exprs: str
) -> DataFrame:
    """Project rows onto the mart schema, preferring derived expressions, then input columns, then defaults."""
    defaults = PLACEHOLDERS | dict.fromkeys(AUDIT_COLUMNS, "current_timestamp()")
    exprs = defaults | {name: name for name in rows.columns} | derived_exprs
    return rows.selectExpr(
        *(
            f"CAST({exprs[field.name]} AS {field.type}) AS {field.name}"
            for field in mart.fields
        )
    )


def customer_analytics(star: StarSchema, report_date: date) -> DataFrame:
    """Compute delivery counts, spend, recency and preferred payment method for each current customer.

    Facts are aggregated once by customer and payment method, then rolled up per customer, which also
    selects the most frequent method. Ties are broken alphabetically, nulls first.
    """
    count_cols = [
        f"{kind}_deliveries"
        for kind in ("total", "completed", "failed", "returned", "on_time", "damaged")
    ]
    by_payment_method = star.facts.groupBy("customer_key", "payment_method").agg(
        *measures(*count_cols),
        *aliased_columns(
            total_spent="sum(total_delivery_cost)",
            priced_orders="count(total_delivery_cost)",
            highest="max(total_delivery_cost)",
            lowest="min(total_delivery_cost)",
            earliest="min(delivery_time)",
            latest="max(delivery_time)",
        ),
    )
    by_customer = by_payment_method.groupBy("customer_key").agg(
        *aliased_columns(
            preferred_payment="min(struct(-total_deliveries, payment_method)).payment_method",
            max_order_value="max(highest)",
            min_order_value="min(lowest)",
            first_order_date="to_date(min(earliest))",
            last_order_date="to_date(max(latest))",
        ),
        *_sum_measures(*count_cols, "total_spent", "priced_orders"),
    )
    return _select_mart_columns(
        star.current(CUSTOMERS)
        .drop(*AUDIT_COLUMNS)
        .join(by_customer, "customer_key", "left"),
        CUSTOMER_MART,
        **_zero_if_null(*count_cols, "total_spent"),
        avg_order_value=ratio("total_spent", "priced_orders"),
        days_since_last_order=f"datediff({date_literal(report_date)}, last_order_date)",
        avg_days_between_orders=ratio(
            "datediff(last_order_date, first_order_date)", "total_deliveries - 1"
        ),
    )


def delivery_performance(
    star: StarSchema, date_types: Sequence[str] = ("DAILY",)
) -> DataFrame:
    """Compute volume, on-time, damage, fuel, resource and profit metrics per DAILY, MONTHLY or QUARTERLY period.

    Every grain is aggregated directly from the facts because distinct counts are not additive across days.
    """
    by_period = (
        star.facts.selectExpr(
            "*", explode_periods("to_date(delivery_time)", *date_types)
        )
        .groupBy(*PERFORMANCE_MART.primary_key)
        .agg(
            *measures(*(name for name in PERFORMANCE_MART.columns if name in MEASURES))
        )
    )
    profit = "total_revenue - total_operating_cost"
    return _select_mart_columns(
        by_period,
        PERFORMANCE_MART,
        year="year(date_value)",
        month="if(date_type = 'QUARTERLY', NULL, month(date_value))",
        month_name="if(date_type = 'QUARTERLY', NULL, date_format(date_value, 'MMMM'))",
        quarter="quarter(date_value)",
        day_of_week="if(date_type = 'DAILY', date_format(date_value, 'EEEE'), NULL)",
        on_time_percentage=percentage("on_time_deliveries", "total_deliveries"),
        completion_rate=percentage("completed_deliveries", "total_deliveries"),
        damage_rate=percentage("damaged_deliveries", "total_deliveries"),
        avg_fuel_efficiency=ratio("total_distance_km", "total_fuel_used_liters"),
        avg_deliveries_per_driver=ratio("total_deliveries", "active_drivers"),
        avg_deliveries_per_vehicle=ratio("total_deliveries", "active_vehicles"),
        gross_profit=profit,
        profit_margin_pct=percentage(profit, "total_revenue"),
    )


def current_resources(star: StarSchema) -> DataFrame:
    """Union the current drivers and vehicles under a common schema."""
    return union_all(
        star.current(entity).select(
            "status",
            *aliased_columns(
                resource_key=entity.key, resource_identifier=entity.id, **column_exprs
            ),
        )
        for entity, column_exprs in RESOURCES.items()
    )


def resource_performance(star: StarSchema, working_hours: bool = False) -> DataFrame:
    """Compute workload, on-time rate, fuel usage, profit and tier for each current driver and vehicle.

    Each fact is counted once for its driver and once for its vehicle, in a single scan of the facts.
    """
    count_cols = [
        f"{kind}_deliveries"
        for kind in ("total", "completed", "failed", "on_time", "damaged")
    ]
    sum_cols = ["total_distance_km", "total_fuel_used_liters", "total_revenue"]
    key_cols = list(RESOURCE_MART.primary_key)
    unpivot_expr = "stack(2, 'DRIVER', driver_key, 'VEHICLE', vehicle_key) AS (resource_type, resource_key)"
    by_resource = (
        star.facts.selectExpr("*", unpivot_expr)
        .groupBy(*key_cols)
        .agg(
            *measures(
                *count_cols,
                *sum_cols,
                *(["total_working_hours"] if working_hours else []),
            ),
            # Unlike in the other marts, a fact contributes no cost if any of its three components is null.
            *aliased_columns(total_cost="sum(fuel_cost + toll_cost + insurance_cost)"),
        )
    )
    tier_cases = " ".join(
        f"WHEN coalesce(total_deliveries, 0) >= {threshold} THEN '{tier}'"
        for threshold, tier in TIERS.items()
    )
    return _select_mart_columns(
        current_resources(star).join(by_resource, key_cols, "left"),
        RESOURCE_MART,
        **_zero_if_null(*count_cols, *sum_cols, "total_cost"),
        on_time_percentage=percentage("on_time_deliveries", "total_deliveries"),
        completion_rate=percentage("completed_deliveries", "total_deliveries"),
        avg_fuel_efficiency=ratio(
            "coalesce(total_distance_km, 0)", "total_fuel_used_liters"
        ),
        profit_contribution="coalesce(total_revenue, 0) - coalesce(total_cost, 0)",
        performance_tier=f"CASE {tier_cases} END",
    )


def financial_analytics(star: StarSchema) -> DataFrame:
    """Compute monthly revenue, cost and margins by customer province, customer type and route region.

    All three groupings share a single scan of the facts. A grouping excludes facts whose dimension version
    is expired or has a null grouping attribute, and is empty if its dimension is not in the star schema.
    """
    additive_cols = [
        "total_deliveries",
        "completed_deliveries",
        "total_revenue",
        "base_revenue",
    ]
    additive_cols += ["total_fuel_cost", "total_toll_cost", "total_insurance_cost"]
    attributes, groupings = {}, []
    for entity, group_cols in FINANCIAL_LABELS.items():
        if has_dimension := entity in star.dimensions:
            attributes[entity] = [
                f"if(is_current, {column}, NULL) AS {column}" for column in group_cols
            ]
        groupings += [
            f"'{column.upper()}', {column if has_dimension else 'string(NULL)'}"
            for column in group_cols
        ]
    by_dimension = (
        star.facts_with(attributes)
        .selectExpr(
            "*",
            f"stack({len(groupings)}, {', '.join(groupings)}) AS (analysis_dimension, dimension_key)",
        )
        .where("dimension_key IS NOT NULL")
        .groupBy(*FINANCIAL_MART.primary_key)
        .agg(
            *measures(*additive_cols),
            *aliased_columns(customer_count="count(DISTINCT customer_key)"),
        )
    )
    cost = "(total_fuel_cost + total_toll_cost + total_insurance_cost)"
    profit = f"total_revenue - {cost}"
    margin = percentage(profit, "total_revenue")
    return _select_mart_columns(
        by_dimension,
        FINANCIAL_MART,
        dimension_name="dimension_key",
        quarter="(month + 2) DIV 3",
        period_type="'MONTHLY'",
        additional_charges="total_revenue - base_revenue",
        revenue_per_delivery=ratio("total_revenue", "total_deliveries"),
        total_cost=cost,
        fuel_cost="total_fuel_cost",
        toll_cost="total_toll_cost",
        insurance_cost="total_insurance_cost",
        cost_per_delivery=ratio(cost, "total_deliveries"),
        avg_customer_value=ratio("total_revenue", "customer_count"),
        # No source provides maintenance, labor or overhead costs, so all three profit metrics are equal.
        **dict.fromkeys(("gross_profit", "operating_profit", "ebitda"), profit),
        **dict.fromkeys(
            ("gross_margin_pct", "operating_margin_pct", "ebitda_margin_pct"), margin
        ),
    )
