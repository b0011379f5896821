"""Freshness checks on the fact table: deliveries loaded late or never, and stale facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.arithmetic import money
from parcelmart.functions.columns import concat_matching_labels, aliased_columns
from parcelmart.model.entities import DELIVERIES, DIMENSIONS
from parcelmart.plans.facts import IS_COMPLETE
from parcelmart.plans.replay import replay
from parcelmart.plans.staging import get_latest_records, read_duplicate_candidates
from parcelmart.plans.star import StarSchema
from parcelmart.sources.extracts import Extracts

# All delivery attributes of a fact: the six business IDs and the detail columns.
FACT_ATTRIBUTE_COLUMNS = [field.name for field in DELIVERIES.attributes]
BUSINESS_IDS = {entity: [entity.id] for entity in DIMENSIONS}


def find_stale_facts(star: StarSchema, latest_deliveries: DataFrame) -> DataFrame:
    """Return facts that differ from their latest source record, with the changed columns and revenue difference.

    Null totals are treated as 0 when computing the difference.
    """
    changed_cols_expr = concat_matching_labels(
        {
            column: f"NOT ({column} <=> source.{column})"
            for column in FACT_ATTRIBUTE_COLUMNS
        }
    )
    source = latest_deliveries.selectExpr(
        "delivery_id",
        "extract_date",
        f"struct({', '.join(FACT_ATTRIBUTE_COLUMNS)}) AS source",
    )
    return (
        star.facts_with(BUSINESS_IDS)
        .join(source, "delivery_id")
        .select(
            "delivery_id",
            "load_date",
            *aliased_columns(
                last_listed_on="extract_date",
                changed_columns=changed_cols_expr,
                stored_status="delivery_status",
                latest_status="source.delivery_status",
                revenue_difference=money(
                    "coalesce(source.total_delivery_cost, 0) - coalesce(total_delivery_cost, 0)"
                ),
            ),
        )
        .where("changed_columns <> ''")
    )


def load_delays(lookup_results: DataFrame) -> DataFrame:
    """Count deliveries loaded the same day, later or not yet, and average the late loads' delay, per first-seen date."""
    return (
        lookup_results.groupBy("delivery_id")
        .agg(
            *aliased_columns(
                listed_on="min(extract_date)",
                loaded_on=f"min(extract_date) FILTER (WHERE {IS_COMPLETE})",
            )
        )
        .selectExpr("listed_on", "datediff(loaded_on, listed_on) AS days_waited")
        .groupBy("listed_on")
        .agg(
            *aliased_columns(
                deliveries="count(*)",
                loaded_at_once="count_if(days_waited = 0)",
                loaded_later="count_if(days_waited > 0)",
                never_loaded="count_if(days_waited IS NULL)",
                avg_days_waited="avg(days_waited) FILTER (WHERE days_waited > 0)",
            )
        )
    )


def stale_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report source corrections that never reach the marts because the fact table is insert-only."""
    extracts = Extracts(spark, source_dir)
    # A delivery with a single record cannot be stale, so only check duplicate candidates.
    records = read_duplicate_candidates(extracts, DELIVERIES)
    return find_stale_facts(
        replay(extracts, records=records), get_latest_records(records, DELIVERIES)
    )


def fact_load_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many deliveries are loaded into the fact table on their first-seen date, later or never."""
    return load_delays(replay(Extracts(spark, source_dir)).looked_up({}))
