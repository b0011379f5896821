"""Table definitions for the four data marts."""

from datetime import date

from parcelmart.model.spec import (
    MEASURE_TYPE,
    MONEY_TYPE,
    MONEY_TOTAL_TYPE,
    Field,
    TableSpec,
    fields,
    text,
)
from parcelmart.model.warehouse import AUDIT_FIELDS

# As-of date for reports when the caller does not specify one.
DEFAULT_REPORT_DATE = date(2025, 6, 30)

_MEASURE_TOTAL_TYPE = "decimal(15,2)"

CUSTOMER_MART = TableSpec(
    "mart_customer_analytics",
    (
        Field("customer_key", "bigint", required=True),
        text("customer_id", 50, required=True),
        text("customer_name", 200, required=True),
        text("province", 100),
        text("country", 100),
        text("customer_type", 50),
        text("loyalty_level", 50),
        *fields(
            "bigint", "total_deliveries", "completed_deliveries", "failed_deliveries"
        ),
        *fields(
            "bigint", "returned_deliveries", "on_time_deliveries", "damaged_deliveries"
        ),
        *fields(
            MONEY_TOTAL_TYPE,
            "total_spent",
            "avg_order_value",
            "max_order_value",
            "min_order_value",
        ),
        *fields("date", "first_order_date", "last_order_date"),
        Field("days_since_last_order", "int"),
        Field("avg_days_between_orders", MEASURE_TYPE),
        text("preferred_payment", 50),
        Field("is_active", "boolean"),
        *AUDIT_FIELDS,
    ),
    primary_key=("customer_key",),
    indexes=(
        ("customer_id",),
        ("province",),
        ("customer_type",),
        ("loyalty_level",),
        ("last_order_date",),
    ),
)

PERFORMANCE_MART = TableSpec(
    "mart_delivery_performance",
    (
        text("date_type", 20, required=True),
        Field("date_value", "date", required=True),
        Field("year", "int", required=True),
        Field("month", "int"),
        text("month_name", 20),
        Field("quarter", "int"),
        text("day_of_week", 20),
        *fields(
            "bigint", "total_deliveries", "completed_deliveries", "pending_deliveries"
        ),
        *fields(
            "bigint",
            "in_transit_deliveries",
            "failed_deliveries",
            "returned_deliveries",
        ),
        *fields(
            "bigint", "on_time_deliveries", "late_deliveries", "damaged_deliveries"
        ),
        *fields("double", "on_time_percentage", "completion_rate", "damage_rate"),
        *fields(_MEASURE_TOTAL_TYPE, "total_distance_km", "total_fuel_used_liters"),
        *fields(_MEASURE_TOTAL_TYPE, "avg_delivery_time_min", "avg_fuel_efficiency"),
        *fields("bigint", "active_drivers", "active_vehicles"),
        *fields(
            MEASURE_TYPE, "avg_deliveries_per_driver", "avg_deliveries_per_vehicle"
        ),
        *fields(
            MONEY_TOTAL_TYPE,
            "total_revenue",
            "total_fuel_cost",
            "total_toll_cost",
            "total_insurance_cost",
        ),
        *fields(MONEY_TOTAL_TYPE, "total_operating_cost", "gross_profit"),
        Field("profit_margin_pct", "double"),
        *AUDIT_FIELDS,
    ),
    primary_key=("date_type", "date_value"),
    indexes=(("date_type",), ("date_value",), ("year", "month"), ("quarter",)),
)

RESOURCE_MART = TableSpec(
    "mart_resource_performance",
    (
        text("resource_type", 20, required=True),
        Field("resource_key", "bigint", required=True),
        text("resource_identifier", 50, required=True),
        text("resource_name", 200),
        text("category", 50),
        text("status", 50),
        text("base_location", 100),
        *fields(
            "bigint",
            "total_deliveries",
            "completed_deliveries",
            "failed_deliveries",
            "on_time_deliveries",
        ),
        *fields("double", "on_time_percentage", "completion_rate"),
        *fields(_MEASURE_TOTAL_TYPE, "total_distance_km", "total_fuel_used_liters"),
        *fields(_MEASURE_TOTAL_TYPE, "avg_fuel_efficiency", "total_working_hours"),
        Field("utilization_rate", "double"),
        *fields(MONEY_TOTAL_TYPE, "total_revenue", "total_cost", "profit_contribution"),
        Field("avg_rating", "decimal(3,2)"),
        *fields("bigint", "damaged_deliveries", "customer_complaints"),
        Field("performance_rank", "int"),
        text("performance_tier", 20),
        *AUDIT_FIELDS,
    ),
    primary_key=("resource_type", "resource_key"),
    indexes=(
        ("resource_type",),
        ("resource_identifier",),
        ("status",),
        ("performance_rank",),
        ("performance_tier",),
    ),
)

FINANCIAL_MART = TableSpec(
    "mart_financial_analytics",
    (
        text("analysis_dimension", 50, required=True),
        text("dimension_key", 100, required=True),
        text("dimension_name", 200),
        *fields("int", "year", "month", required=True),
        Field("quarter", "int"),
        text("period_type", 20),
        *fields("bigint", "total_deliveries", "completed_deliveries"),
        *fields(
            MONEY_TOTAL_TYPE, "total_revenue", "base_revenue", "additional_charges"
        ),
        Field("revenue_per_delivery", MONEY_TYPE),
        *fields(
            MONEY_TOTAL_TYPE, "total_cost", "fuel_cost", "toll_cost", "insurance_cost"
        ),
        *fields(MONEY_TOTAL_TYPE, "maintenance_cost", "labor_cost", "overhead_cost"),
        Field("cost_per_delivery", MONEY_TYPE),
        Field("gross_profit", MONEY_TOTAL_TYPE),
        Field("gross_margin_pct", "double"),
        Field("operating_profit", MONEY_TOTAL_TYPE),
        Field("operating_margin_pct", "double"),
        Field("ebitda", MONEY_TOTAL_TYPE),
        Field("ebitda_margin_pct", "double"),
        *fields(
            "double",
            "revenue_growth_pct",
            "volume_growth_pct",
            "cost_growth_pct",
            "market_share_pct",
        ),
        Field("customer_count", "bigint"),
        Field("avg_customer_value", MONEY_TOTAL_TYPE),
        *AUDIT_FIELDS,
    ),
    primary_key=("analysis_dimension", "dimension_key", "year", "month"),
    indexes=(
        ("analysis_dimension",),
        ("dimension_key",),
        ("year", "month"),
        ("quarter",),
        ("gross_margin_pct",),
        ("total_revenue",),
    ),
)

MART_TABLES = (CUSTOMER_MART, PERFORMANCE_MART, RESOURCE_MART, FINANCIAL_MART)

# Placeholder values for mart columns that the nightly build does not compute.
PLACEHOLDERS = {
    "total_working_hours": "NULL",
    "utilization_rate": "NULL",
    "customer_complaints": "0",
    "performance_rank": "NULL",
    "maintenance_cost": "0",
    "labor_cost": "0",
    "overhead_cost": "0",
    "revenue_growth_pct": "NULL",
    "volume_growth_pct": "NULL",
    "cost_growth_pct": "NULL",
    "market_share_pct": "NULL",
}
