"""Definitions of the three dashboard views over the marts published to a reporting database."""

from __future__ import annotations

from collections.abc import Collection
from typing import NamedTuple

from parcelmart.model.marts import (
    CUSTOMER_MART,
    FINANCIAL_MART,
    PERFORMANCE_MART,
    RESOURCE_MART,
)
from parcelmart.model.spec import TableSpec

# Dashboard settings: on-time rate lookback window, customer inactivity threshold and number of top performers.
PUNCTUALITY_WINDOW_DAYS = 30
INACTIVE_AFTER_DAYS = 90
TOP_PERFORMERS_LIMIT = 20


class ViewSpec(NamedTuple):
    """A view definition. `query` is a standard SQL template, evaluated relative to the current date.

    It has positional placeholders ({0}, {1}, ...) for `marts` and named placeholders for dialect-specific SQL.
    """

    name: str
    marts: tuple[TableSpec, ...]
    query: str


EXECUTIVE_VIEW = ViewSpec(
    "v_executive_summary",
    (PERFORMANCE_MART, RESOURCE_MART, CUSTOMER_MART),
    f"""SELECT CURRENT_DATE AS "report_date", recent.*, fleet.*, customers.*
FROM (
    SELECT MAX(CASE WHEN "date_value" = CURRENT_DATE THEN "total_deliveries" END) AS "today_deliveries",
           MAX(CASE WHEN "date_value" = CURRENT_DATE THEN "total_revenue" END) AS "today_revenue",
           AVG("on_time_percentage") AS "monthly_on_time_rate"
    FROM {{0}} WHERE "date_type" = 'DAILY' AND "date_value" >= {{period_start}}
) recent, (
    SELECT COUNT(CASE WHEN "resource_type" = 'DRIVER' AND "status" = 'Active' THEN 1 END) AS "active_drivers",
           COUNT(CASE WHEN "resource_type" = 'VEHICLE' AND "status" = 'Available' THEN 1 END) AS "available_vehicles"
    FROM {{1}}
) fleet, (
    SELECT COUNT(CASE WHEN "is_active" THEN 1 END) AS "active_customers",
           COUNT(CASE WHEN "days_since_last_order" > {INACTIVE_AFTER_DAYS} THEN 1 END) AS "inactive_customers"
    FROM {{2}}
) customers""",
)

TOP_PERFORMERS_VIEW = ViewSpec(
    "v_top_performers",
    (RESOURCE_MART,),
    """SELECT "resource_type", "resource_identifier", "resource_name", "total_deliveries",
       "on_time_percentage", "total_revenue", "avg_rating", "performance_tier"
FROM {0}
WHERE "status" IN ('Active', 'Available')
ORDER BY "total_deliveries" DESC, COALESCE("on_time_percentage", -1) DESC, "resource_type", "resource_identifier"
{top_only}""",
)

FINANCIAL_VIEW = ViewSpec(
    "v_financial_summary",
    (FINANCIAL_MART,),
    """SELECT "analysis_dimension", "dimension_name", "year", "month",
       "total_revenue", "total_cost", "gross_profit", "gross_margin_pct", "revenue_per_delivery"
FROM {0}
WHERE "period_type" = 'MONTHLY' AND "year" = {this_year}
ORDER BY "month" DESC, CASE WHEN "total_revenue" IS NULL THEN 1 ELSE 0 END, "total_revenue" DESC""",
)


def views_for_tables(tables: Collection[TableSpec]) -> list[ViewSpec]:
    """Return the views that depend only on the given tables."""
    return [
        view
        for view in (EXECUTIVE_VIEW, TOP_PERFORMERS_VIEW, FINANCIAL_VIEW)
        if set(view.marts) <= set(tables)
    ]
