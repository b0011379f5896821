"""Business rule validation for delivery amounts and timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelmart.model.entities import COST_COMPONENTS, DELIVERIES, DELIVERY_TIME_COLUMNS
from parcelmart.model.spec import MONEY_TOTAL_TYPE
from parcelmart.plans.staging import read_latest_records
from parcelmart.sources.extracts import Extracts

_COST_DISCREPANCY = f"total_delivery_cost - ({' + '.join(COST_COMPONENTS)})"

# Maps each rule to its violation condition. A comparison with null does not count as a violation.
RULES = {
    "TOTAL_MISMATCH": f"{_COST_DISCREPANCY} <> 0",
    "NEGATIVE_AMOUNT": f"least({', '.join(COST_COMPONENTS)}, total_delivery_cost) < 0",
    "TIME_ORDER": " OR ".join(
        f"{later} < {earlier}"
        for index, later in enumerate(DELIVERY_TIME_COLUMNS)
        for earlier in DELIVERY_TIME_COLUMNS[:index]
    ),
    "NO_DELIVERY_TIME": "delivery_status = 'Delivered' AND delivery_time IS NULL",
}


def find_rule_violations(deliveries_df: DataFrame) -> DataFrame:
    """Return one row per staged delivery and violated rule."""
    violation_exprs = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in RULES.items()
    )
    difference_expr = f"CAST(if(rule = 'TOTAL_MISMATCH', {_COST_DISCREPANCY}, NULL) AS {MONEY_TOTAL_TYPE})"
    return (
        deliveries_df.selectExpr("*", f"explode(array({violation_exprs})) AS rule")
        .where("rule IS NOT NULL")
        .selectExpr(
            "delivery_id", "rule", "extract_date", f"{difference_expr} AS difference"
        )
    )


def delivery_rule_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report deliveries whose latest record has invalid amounts, or missing or out-of-order timestamps."""
    return find_rule_violations(
        read_latest_records(Extracts(spark, source_dir), DELIVERIES)
    )
