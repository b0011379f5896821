"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.arithmetic import money
from parcelmart.functions.columns import all_not_null, aliased_columns
from parcelmart.functions.times import date_literal
from parcelmart.learning.store import ModelStore
from parcelmart.model.entities import DELIVERIES
from parcelmart.model.marts import DEFAULT_REPORT_DATE
from parcelmart.plans.staging import read_latest_records
from parcelmart.session import map_concurrently
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.scratch import materialized, work_folder

RFM_COLUMNS = ("recency_days", "deliveries", "total_spent")

# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3, 4)


def build_rfm_profiles(deliveries: DataFrame, report_date: date) -> DataFrame:
    """Compute recency, frequency and monetary value for every customer with a delivery."""
    return (
        deliveries.where(all_not_null("customer_id", "delivery_time"))
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                recency_days=f"datediff({date_literal(report_date)}, to_date(max(delivery_time)))",
                deliveries="count(*)",
                total_spent=money("sum(total_delivery_cost)"),
            )
        )
    )


def with_scaled_features(profiles: DataFrame) -> DataFrame:
    """Add a `point` column holding the log-transformed, standardized RFM values."""
    log_exprs = [f"ln(1 + double(greatest({column}, 0)))" for column in RFM_COLUMNS]
    [moments] = profiles.selectExpr(
        *(f"array(avg({expr}), stddev_pop({expr}))" for expr in log_exprs)
    ).collect()
    scaled_exprs = [
        f"({expr} - {mean!r}d) / {stddev!r}d" if stddev else "0d"
        for expr, (mean, stddev) in zip(log_exprs, moments)
    ]
    return profiles.selectExpr("*", f"array({', '.join(scaled_exprs)}) AS point")


def assign_segments(
    profiles: DataFrame, store: ModelStore, num_segments: int = 4
) -> DataFrame:
    """Assign each profile a `segment` with k-means, and save the cluster centers and sizes.

    Identical feature vectors are deduplicated into one training example, weighted by customer count.
    """
    scaled_profiles = with_scaled_features(profiles)
    train_df = materialized(
        scaled_profiles.groupBy("point")
        .agg(*aliased_columns(customers="count(*)"))
        .sortWithinPartitions("point")
    )

    def fit_kmeans(seed: int):
        # The default solver fails if there are fewer distinct points than clusters.
        return KMeans(
            k=num_segments, seed=seed, weightCol="customers", tol=0.01, solver="row"
        ).fit(_with_feature_vector(train_df))

    if train_df.isEmpty():
        assigned = scaled_profiles.selectExpr("*", "0 AS segment")
    else:
        best_model = min(
            map_concurrently(store.spark, fit_kmeans, SEEDS).values(),
            key=lambda model: model.summary.trainingCost,
        )
        assigned = best_model.transform(
            _with_feature_vector(scaled_profiles)
        ).withColumnRenamed("prediction", "segment")
    center_expr = (
        f"array({', '.join(f'avg(point[{i}])' for i in range(len(RFM_COLUMNS)))})"
    )
    avg_exprs = {f"avg_{column}": f"double(avg({column}))" for column in RFM_COLUMNS}
    store.report(
        "segments",
        assigned.groupBy("segment").agg(
            *aliased_columns(customers="count(*)", center=center_expr, **avg_exprs)
        ),
    )
    return assigned.select(*profiles.columns, "segment")


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("point"))


def customer_segments(
    spark: SparkSession,
    source_dir: str,
    report_date: date = DEFAULT_REPORT_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Assign every customer with a delivery to one of four RFM segments."""
    profiles = materialized(
        build_rfm_profiles(
            read_latest_records(Extracts(spark, source_dir), DELIVERIES), report_date
        )
    )
    return assign_segments(profiles, ModelStore(spark, model_dir or work_folder(spark)))
