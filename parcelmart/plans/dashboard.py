"""The three dashboard views over the marts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, desc_nulls_last, row_number

from parcelmart.functions.arithmetic import percentage
from parcelmart.functions.columns import aliased_columns, union_all
from parcelmart.functions.times import date_literal
from parcelmart.model.entities import CUSTOMERS, DRIVERS, ROUTES, VEHICLES
from parcelmart.model.marts import DEFAULT_REPORT_DATE
from parcelmart.model.spec import MONEY_TOTAL_TYPE
from parcelmart.model.views import (
    INACTIVE_AFTER_DAYS,
    PUNCTUALITY_WINDOW_DAYS,
    TOP_PERFORMERS_LIMIT,
)
from parcelmart.plans import marts
from parcelmart.plans.replay import replay
from parcelmart.sources.extracts import Extracts


def executive_view(
    performance: DataFrame,
    resources: DataFrame,
    customers: DataFrame,
    report_date: date,
) -> DataFrame:
    """Return a single row of KPIs. The three marts are unioned and aggregated together to avoid joins."""
    today = date_literal(report_date)
    recent_days = performance.where(
        f"date_type = 'DAILY' AND date_value >= date_sub({today}, {PUNCTUALITY_WINDOW_DAYS})"
    )
    combined = union_all(
        [
            recent_days.select(
                "date_value", "total_deliveries", "total_revenue", "on_time_percentage"
            ),
            resources.select("resource_type", "status"),
            customers.select("is_active", "days_since_last_order"),
        ]
    )
    return combined.agg(
        *aliased_columns(
            report_date=today,
            today_deliveries=f"max(total_deliveries) FILTER (WHERE date_value = {today})",
            today_revenue=f"max(total_revenue) FILTER (WHERE date_value = {today})",
            monthly_on_time_rate="avg(on_time_percentage)",
            active_drivers="count_if(resource_type = 'DRIVER' AND status = 'Active')",
            available_vehicles="count_if(resource_type = 'VEHICLE' AND status = 'Available')",
            active_customers="count_if(is_active)",
            inactive_customers=f"count_if(days_since_last_order > {INACTIVE_AFTER_DAYS})",
        )
    )


def top_performers_view(
    resources: DataFrame, count: int = TOP_PERFORMERS_LIMIT
) -> DataFrame:
    """Rank active drivers and available vehicles by delivery count. The limit is applied before the ranking window."""
    order_by = [
        desc("total_deliveries"),
        desc("on_time_percentage"),
        "resource_type",
        "resource_identifier",
    ]
    top_resources = (
        resources.where("status IN ('Active', 'Available')")
        .orderBy(*order_by)
        .limit(count)
    )
    return top_resources.select(
        row_number().over(Window.orderBy(*order_by)).alias("position"),
        "resource_type",
        "resource_identifier",
        "resource_name",
        "total_deliveries",
        "on_time_percentage",
        "total_revenue",
        "avg_rating",
        "performance_tier",
    )


def financial_view(financials: DataFrame, report_date: date) -> DataFrame:
    """Return monthly financials for the report year, sorted by month and then revenue, both descending."""
    return (
        financials.where(f"period_type = 'MONTHLY' AND year = {report_date.year}")
        .select(
            "analysis_dimension",
            "dimension_name",
            "year",
            "month",
            "total_revenue",
            "total_cost",
            "gross_profit",
            "gross_margin_pct",
            "revenue_per_delivery",
        )
        .orderBy(desc("year"), desc("month"), desc_nulls_last("total_revenue"))
    )


def executive_summary(
    spark: SparkSession, source_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the report date's deliveries and revenue, the recent on-time rate, and active resource and customer counts."""
    extracts = Extracts(spark, source_dir)
    # Building the full marts would materialize every measure; the summary needs only three fact columns.
    star = replay(extracts, CUSTOMERS).materialized(
        "delivery_time", "on_time_flag", "total_delivery_cost"
    )
    daily_performance = (
        star.facts.groupBy(
            *aliased_columns(date_type="'DAILY'", date_value="to_date(delivery_time)")
        )
        .agg(*marts.measures("total_deliveries", "on_time_deliveries", "total_revenue"))
        .selectExpr(
            "* EXCEPT (total_revenue)",
            f"CAST(total_revenue AS {MONEY_TOTAL_TYPE}) AS total_revenue",
            f"{percentage('on_time_deliveries', 'total_deliveries')} AS on_time_percentage",
        )
    )
    customer_recency = star.facts.groupBy("customer_key").agg(
        *aliased_columns(
            days_since_last_order=f"datediff({date_literal(report_date)}, to_date(max(delivery_time)))"
        )
    )
    customers = star.current(CUSTOMERS).join(customer_recency, "customer_key", "left")
    return executive_view(
        daily_performance,
        marts.current_resources(replay(extracts, DRIVERS, VEHICLES)),
        customers,
        report_date,
    )


def top_performers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top 20 active drivers and available vehicles by delivery count."""
    return top_performers_view(
        marts.resource_performance(
            replay(Extracts(spark, source_dir), DRIVERS, VEHICLES)
        )
    )


def financial_summary(
    spark: SparkSession, source_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Return the report year's monthly revenue, cost and margin by province, customer type and region."""
    star = replay(Extracts(spark, source_dir), CUSTOMERS, ROUTES)
    return financial_view(marts.financial_analytics(star), report_date)
