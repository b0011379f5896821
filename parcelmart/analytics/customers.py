"""Customer reports: lifetime value, payment preferences, retention, loyalty and duplicate detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.arithmetic import money, share
from parcelmart.functions.columns import all_not_null, aliased_columns
from parcelmart.model.entities import CUSTOMERS, DELIVERIES
from parcelmart.operators.dedup import top_per_key
from parcelmart.operators.graphs import connected_components
from parcelmart.operators.history import versions
from parcelmart.operators.lookup import lookup
from parcelmart.plans.replay import replay_with_warehouse_keys
from parcelmart.plans.staging import read_latest_records, stage_extracts
from parcelmart.plans.star import StarSchema
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.scratch import materialized

# Shorter phone numbers are too likely to produce false matches.
MIN_PHONE_DIGITS = 7

_DELIVERY_AGGREGATES = {
    "deliveries": "count(*)",
    "revenue": money("sum(total_delivery_cost)"),
}


def compute_lifetime_totals(star: StarSchema) -> DataFrame:
    """Aggregate deliveries and spend per customer across all SCD versions, with subtotals for expired versions."""
    version_totals = star.facts.groupBy("customer_key").agg(
        *aliased_columns(orders="count(*)", spent="sum(total_delivery_cost)"),
        *aliased_columns(first="min(delivery_time)", last="max(delivery_time)"),
    )
    return (
        star.dimensions[CUSTOMERS]
        .join(version_totals, "customer_key", "left")
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                versions="int(count(*))",
                loyalty_level="max(loyalty_level) FILTER (WHERE is_current)",
                total_deliveries="coalesce(sum(orders), 0)",
                total_spent=money("sum(spent)"),
                first_order_date="to_date(min(first))",
                last_order_date="to_date(max(last))",
                expired_deliveries="coalesce(sum(orders) FILTER (WHERE NOT is_current), 0)",
                expired_spent=money("sum(spent) FILTER (WHERE NOT is_current)"),
            )
        )
    )


def get_top_payment_methods(deliveries: DataFrame) -> DataFrame:
    """Return each customer's most used payment methods. Deliveries are aggregated by method before windowing."""
    customer_partition = "PARTITION BY customer_id"
    return (
        deliveries.where("customer_id IS NOT NULL")
        .groupBy("customer_id", "payment_method")
        .agg(*aliased_columns(payment_count="count(*)"))
        .selectExpr(
            "*",
            f"max(payment_count) OVER ({customer_partition}) AS highest",
            f"sum(payment_count) OVER ({customer_partition}) AS total_deliveries",
        )
        .where("payment_count = highest")
        .selectExpr(
            "customer_id",
            f"row_number() OVER ({customer_partition} ORDER BY payment_method NULLS FIRST) AS choice",
            "payment_method",
            "payment_count",
            "total_deliveries",
            f"int(count(*) OVER ({customer_partition})) AS tied_methods",
        )
    )


def build_monthly_cohorts(deliveries: DataFrame) -> DataFrame:
    """Group customers into cohorts by first delivery month and compute monthly retention and revenue."""
    return (
        deliveries.where(all_not_null("customer_id", "delivery_time"))
        .groupBy(
            "customer_id",
            *aliased_columns(month="trunc(to_date(delivery_time), 'month')"),
        )
        .agg(*aliased_columns(**_DELIVERY_AGGREGATES))
        .selectExpr("*", "min(month) OVER (PARTITION BY customer_id) AS cohort_month")
        .groupBy(
            "cohort_month",
            *aliased_columns(months_since="int(months_between(month, cohort_month))"),
        )
        .agg(
            *aliased_columns(
                active_customers="count(*)",
                deliveries="sum(deliveries)",
                revenue=money("sum(revenue)"),
            )
        )
        # Every customer is active in month 0, so the maximum active count equals the cohort size.
        .selectExpr(
            "*", "max(active_customers) OVER (PARTITION BY cohort_month) AS cohort_size"
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
            "deliveries",
            "revenue",
        )
    )


def compute_loyalty_transitions(snapshots: DataFrame) -> DataFrame:
    """Count loyalty level transitions in staged customer snapshots. Null levels neither start nor end an interval."""
    levels = snapshots.where("loyalty_level IS NOT NULL").select(
        "customer_id", "extract_date", "loyalty_level"
    )
    return (
        versions(levels, "customer_id", "extract_date", ["loyalty_level"])
        .selectExpr(
            "expiry_date AS extract_date",
            "loyalty_level AS from_level",
            "lead(loyalty_level) OVER (PARTITION BY customer_id ORDER BY effective_date) AS to_level",
            "datediff(expiry_date, effective_date) AS days_held",
        )
        .where("to_level IS NOT NULL")
        .groupBy("extract_date", "from_level", "to_level")
        .agg(*aliased_columns(customers="count(*)", avg_days_held="avg(days_held)"))
    )


def get_top_customers_by_province(
    deliveries: DataFrame, customers: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` customers by revenue in each province, with their share of the province's total revenue."""
    customer_provinces = customers.where("province IS NOT NULL").select(
        "customer_id", "customer_name", "province"
    )
    customer_totals = deliveries.groupBy("customer_id").agg(
        *aliased_columns(**_DELIVERY_AGGREGATES)
    )
    customer_revenue = materialized(
        customer_totals.join(customer_provinces, "customer_id")
    )
    province_totals = customer_revenue.groupBy("province").agg(
        *aliased_columns(province_revenue="sum(revenue)")
    )
    top_customers = top_per_key(
        customer_revenue,
        ["province"],
        ["revenue DESC", "customer_id"],
        top_n,
        "position",
    )
    return top_customers.join(province_totals, "province").selectExpr(
        "province",
        "position",
        "customer_id",
        "customer_name",
        "deliveries",
        "revenue",
        f"{share('revenue', 'province_revenue')} AS revenue_share",
    )


def cluster_customers_by_contact(customers: DataFrame) -> DataFrame:
    """Cluster staged customers into connected components by shared email address or phone number.

    Each customer is linked only to the smallest customer id with the same contact value, so a placeholder
    number shared by a million customers produces a million edges rather than one per pair.
    """
    customers = materialized(
        customers.selectExpr(
            "customer_id",
            "lower(email) AS email",
            "regexp_replace(phone, '[^0-9]', '') AS digits",
        )
    )
    contact_expr = f"explode(array(email, if(length(digits) >= {MIN_PHONE_DIGITS}, digits, NULL))) AS contact"
    contacts = customers.selectExpr("customer_id AS a", contact_expr).where(
        "contact IS NOT NULL"
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(*aliased_columns(b="min(a)", holders="count(*)"))
        .where("holders > 1")
    )
    edges = lookup(
        contacts, shared_contacts, ["contact"], how="inner", spread_by=["a"]
    ).select("a", "b")

    members = connected_components(edges).withColumnRenamed("node", "customer_id")
    groups = members.groupBy("component").agg(
        *aliased_columns(group_id="min(customer_id)", group_size="count(*)")
    )
    group_assignments = lookup(
        members, groups, ["component"], spread_by=["customer_id"]
    )
    return customers.join(group_assignments, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def customer_totals_all_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report lifetime customer totals, including facts on expired versions, which the customer mart excludes."""
    return compute_lifetime_totals(
        replay_with_warehouse_keys(Extracts(spark, source_dir), CUSTOMERS)
    )


def preferred_payment_methods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each customer's most used payment method, including the ties that the customer mart omits."""
    return get_top_payment_methods(
        read_latest_records(Extracts(spark, source_dir), DELIVERIES)
    )


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report retention and revenue by month for each monthly cohort of first-time customers."""
    return build_monthly_cohorts(
        read_latest_records(Extracts(spark, source_dir), DELIVERIES)
    )


def loyalty_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report customer counts per loyalty transition and run date, with the average days at the previous level."""
    return compute_loyalty_transitions(
        stage_extracts(Extracts(spark, source_dir), CUSTOMERS)
    )


def top_customers_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the top ten customers by revenue in each province."""
    extracts = Extracts(spark, source_dir)
    return get_top_customers_by_province(
        read_latest_records(extracts, DELIVERIES),
        read_latest_records(extracts, CUSTOMERS),
    )


def duplicate_customer_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign every customer to a group of ids that likely belong to the same person."""
    return cluster_customers_by_contact(
        read_latest_records(Extracts(spark, source_dir), CUSTOMERS)
    )
