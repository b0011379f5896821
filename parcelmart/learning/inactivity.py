"""Predict customer churn, defined as placing no orders during the dashboard's inactivity window."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.columns import all_not_null, aliased_columns
from parcelmart.functions.times import date_literal
from parcelmart.learning.store import ModelStore, evaluate_risk_scores
from parcelmart.model.entities import DELIVERIES
from parcelmart.model.views import INACTIVE_AFTER_DAYS
from parcelmart.plans.staging import read_latest_records
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.scratch import materialized, work_folder

# Default as-of date for scoring customers.
DEFAULT_CUTOFF = date(2025, 3, 31)

_RECENCY_DAYS_EXPR = "datediff(cutoff, last_order_date)"
FEATURES = {
    "log_silence": f"ln(1 + {_RECENCY_DAYS_EXPR})",
    "log_order_rate": "ln(orders / (datediff(cutoff, first_order_date) + 30))",
    "log_last_month": "ln(1 + last_month)",
    "log_last_quarter": "ln(1 + last_quarter)",
    "log_missed_orders": f"ln(1 + orders * {_RECENCY_DAYS_EXPR} / (datediff(last_order_date, first_order_date) + 30))",
}


def get_training_cutoffs(
    cutoff: date, num_cutoffs: int = 3, step_days: int = 30
) -> list[date]:
    """Return the latest training cutoffs whose labels are fully observed as of `cutoff`."""
    return [
        cutoff - timedelta(days=INACTIVE_AFTER_DAYS + step_days * i)
        for i in range(num_cutoffs)
    ]


def build_customer_features(
    deliveries: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Build point-in-time features and the `went_inactive` label for each cutoff and customer with an order by then."""
    return (
        deliveries.where(all_not_null("customer_id", "pickup_time"))
        .selectExpr("customer_id", "to_date(pickup_time) AS day")
        .selectExpr(
            "*", f"explode(array({', '.join(map(date_literal, cutoffs))})) AS cutoff"
        )
        .groupBy("customer_id", "cutoff")
        .agg(
            *aliased_columns(
                orders="count_if(day <= cutoff)",
                first_order_date="min(day)",
                last_order_date="max(day) FILTER (WHERE day <= cutoff)",
                last_month="count_if(datediff(cutoff, day) BETWEEN 0 AND 29)",
                last_quarter="count_if(datediff(cutoff, day) BETWEEN 0 AND 89)",
                went_inactive=f"NOT any(datediff(day, cutoff) BETWEEN 1 AND {INACTIVE_AFTER_DAYS})",
            )
        )
        .where("orders > 0")
        .select("*", *aliased_columns(**FEATURES))
    )


def train_inactivity(features: DataFrame, store: ModelStore) -> None:
    """Train a logistic regression on `build_customer_features` rows whose labels are fully observed."""
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.01),
    ]
    store.train(
        stages,
        features.selectExpr("*", "double(went_inactive) AS label"),
        untrained=0.5,
    )


def predict_inactivity(features: DataFrame, store: ModelStore) -> DataFrame:
    """Predict the inactivity probability of each `build_customer_features` row with the saved model."""
    return store.score(features).selectExpr(
        "customer_id",
        "orders",
        "last_order_date",
        "went_inactive",
        "prediction AS inactive_probability",
    )


def predict_customer_inactivity(
    spark: SparkSession,
    source_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    model_dir: str | None = None,
) -> DataFrame:
    """Predict each customer's risk of going inactive after the cutoff, training only on orders up to that date."""
    deliveries = read_latest_records(Extracts(spark, source_dir), DELIVERIES)
    features = materialized(
        build_customer_features(deliveries, [cutoff, *get_training_cutoffs(cutoff)])
    )
    store = ModelStore(spark, model_dir or work_folder(spark))
    train_inactivity(features.where(f"cutoff < {date_literal(cutoff)}"), store)
    predictions = predict_inactivity(
        features.where(f"cutoff = {date_literal(cutoff)}"), store
    )
    store.report(
        "quality",
        evaluate_risk_scores(predictions, "went_inactive", "inactive_probability"),
    )
    return predictions
