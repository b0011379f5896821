"""Financial reports: growth, market share, fiscal periods and receivables aging."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.arithmetic import money, percentage, ratio
from parcelmart.functions.columns import all_not_null, aliased_columns
from parcelmart.functions.times import date_literal, is_weekend
from parcelmart.model.entities import CUSTOMERS, DELIVERIES, ROUTES
from parcelmart.model.marts import DEFAULT_REPORT_DATE, FINANCIAL_MART
from parcelmart.operators.lookup import lookup
from parcelmart.plans.dimensions import with_company_calendar
from parcelmart.plans.marts import FACT_COLUMNS, financial_analytics, measures
from parcelmart.plans.replay import replay, replay_with_warehouse_keys
from parcelmart.plans.staging import read_latest_records
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.scratch import materialized

# Maps each growth column to its source measure.
GROWTH_COLUMNS = {
    "revenue_growth_pct": "total_revenue",
    "volume_growth_pct": "total_deliveries",
    "cost_growth_pct": "total_cost",
}

# Default first month of the fiscal year.
DEFAULT_FISCAL_START = 7

# Aging buckets for unpaid charges, in days since delivery.
AGING_BUCKETS = {
    "age_to_30": "age <= 30",
    "age_31_to_60": "age BETWEEN 31 AND 60",
    "age_61_to_90": "age BETWEEN 61 AND 90",
    "age_over_90": "age > 90",
}


def with_growth_and_share(financials: DataFrame) -> DataFrame:
    """Populate the financial mart's growth over the previous calendar month and each row's monthly market share."""
    market_keys = ["analysis_dimension", "year", "month"]
    financials = materialized(financials)
    market_totals = financials.groupBy(*market_keys).agg(
        *aliased_columns(market_revenue="sum(total_revenue)")
    )
    prev_month_window = """OVER (PARTITION BY analysis_dimension, dimension_key ORDER BY year * 12 + month
                            RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    metric_exprs = {
        name: percentage(f"{measure} - {measure}_before", f"{measure}_before")
        for name, measure in GROWTH_COLUMNS.items()
    }
    metric_exprs["market_share_pct"] = percentage("total_revenue", "market_revenue")
    return (
        lookup(financials, market_totals, market_keys, spread_by=["dimension_key"])
        .selectExpr(
            "*",
            *(
                f"max({measure}) {prev_month_window} AS {measure}_before"
                for measure in GROWTH_COLUMNS.values()
            ),
        )
        .selectExpr(
            *(
                f"{metric_exprs.get(column, column)} AS {column}"
                for column in financials.columns
            )
        )
    )


def compute_receivables_aging(
    deliveries: DataFrame, customers: DataFrame, report_date: date
) -> DataFrame:
    """Sum pending and overdue charges per customer, bucketed by days since delivery."""
    bucket_aggregates = {
        name: money(f"sum(total_delivery_cost) FILTER (WHERE {condition})")
        for name, condition in AGING_BUCKETS.items()
    }
    aggregates = {
        "unpaid_deliveries": "count(*)",
        "unpaid_amount": money("sum(total_delivery_cost)"),
    }
    aggregates |= {**bucket_aggregates, "oldest_age": "max(age)"}
    return (
        deliveries.where("payment_status IN ('Pending', 'Overdue')")
        .where(all_not_null("customer_id", "delivery_time", "total_delivery_cost"))
        .selectExpr(
            "*", f"datediff({date_literal(report_date)}, to_date(delivery_time)) AS age"
        )
        .groupBy("customer_id")
        .agg(*aliased_columns(**aggregates))
        .join(customers, "customer_id", "left")
        .select("customer_id", "customer_name", *aggregates)
    )


def revenue_by_fiscal_quarter(
    facts: DataFrame, holidays: DataFrame, start_month: int
) -> DataFrame:
    """Aggregate deliveries and revenue by fiscal quarter and day type. `days` counts only dates with deliveries."""
    by_date = facts.groupBy(*aliased_columns(full_date="to_date(delivery_time)"))
    daily_totals = by_date.agg(*measures("total_deliveries", "total_revenue"))
    day_kind_expr = f"CASE WHEN is_holiday THEN 'HOLIDAY' WHEN {is_weekend('full_date')} THEN 'WEEKEND' ELSE 'WORKDAY' END"
    return (
        with_company_calendar(daily_totals, holidays, start_month)
        .groupBy(
            "fiscal_year", "fiscal_quarter", *aliased_columns(day_kind=day_kind_expr)
        )
        .agg(
            *aliased_columns(
                days="count(*)",
                deliveries="sum(total_deliveries)",
                revenue=money("sum(total_revenue)"),
            )
        )
        .selectExpr("*", f"{money(ratio('revenue', 'days'))} AS revenue_per_day")
    )


def financial_growth_and_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report month-over-month growth and market share, which the financial mart declares but does not populate."""
    financials = financial_analytics(
        replay(Extracts(spark, source_dir), CUSTOMERS, ROUTES)
    )
    output_columns = [
        *FINANCIAL_MART.primary_key,
        "total_revenue",
        *GROWTH_COLUMNS,
        "market_share_pct",
    ]
    return with_growth_and_share(
        financials.select(*output_columns, "total_deliveries", "total_cost")
    ).select(*output_columns)


def financial_whole_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report key financial mart metrics with all facts mapped to current versions, so past months stay complete."""
    replayed = replay_with_warehouse_keys(
        Extracts(spark, source_dir), CUSTOMERS, ROUTES
    )
    star = replayed.on_current_versions(CUSTOMERS, ROUTES).materialized(
        "delivery_id", *FACT_COLUMNS
    )
    return financial_analytics(star).select(
        *FINANCIAL_MART.primary_key,
        "total_deliveries",
        "customer_count",
        "total_revenue",
        "total_cost",
        "gross_profit",
    )


def fiscal_quarter_revenue(
    spark: SparkSession, source_dir: str, start_month: int = DEFAULT_FISCAL_START
) -> DataFrame:
    """Report workday, weekend and holiday revenue for each fiscal quarter."""
    extracts = Extracts(spark, source_dir)
    return revenue_by_fiscal_quarter(
        replay(extracts).facts, extracts.holidays(), start_month
    )


def receivables_aging(
    spark: SparkSession, source_dir: str, report_date: date = DEFAULT_REPORT_DATE
) -> DataFrame:
    """Report each customer's outstanding balance by aging bucket, based on the latest delivery records."""
    extracts = Extracts(spark, source_dir)
    return compute_receivables_aging(
        read_latest_records(extracts, DELIVERIES),
        read_latest_records(extracts, CUSTOMERS),
        report_date,
    )
