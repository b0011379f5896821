"""Predict delivery duration and lateness from features available at pickup time."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from parcelmart.functions.columns import aliased_columns
from parcelmart.functions.times import seconds_between
from parcelmart.learning.store import ModelStore, evaluate_risk_scores
from parcelmart.model.entities import DELIVERIES, DRIVERS, ROUTES
from parcelmart.operators.lookup import lookup
from parcelmart.plans.replay import scan_delivery_keys
from parcelmart.plans.staging import read_latest_records
from parcelmart.sources.extracts import Extracts
from parcelmart.storage.scratch import materialized, work_folder

# Default train/test split date: deliveries picked up on or after it are held out.
DEFAULT_SPLIT_DATE = date(2025, 4, 1)

# CountVectorizer keeps only the `vocabSize` most frequent terms, so use the maximum to retain every category.
_MAX_VOCAB_SIZE = 2**31 - 1

# Numeric features. Nulls are imputed with 0 and flagged with a missing-value indicator.
NUMERIC_FEATURES = {
    "log_distance": "coalesce(ln(distance_km), ln(route_km))",
    "log_planned_min": "ln(average_time_min)",
    "rating_above_4": "double(rating - 4)",
}

# Categorical features, one-hot encoded. All unmatched route ids share a single category.
CATEGORICAL_FEATURES = {
    "route": "known_route",
    "hour": "hour(pickup_time)",
    "road": "road_type",
    "traffic": "traffic_level",
}


def build_trip_features(
    deliveries: DataFrame,
    routes: DataFrame,
    drivers: DataFrame,
    census: DataFrame | None = None,
) -> DataFrame:
    """Build features for picked-up deliveries, with the labels `actual_min` and `is_late` where known."""
    census = deliveries if census is None else census
    route_columns = [
        "distance_km AS route_km",
        "average_time_min",
        "road_type",
        "traffic_level",
    ]
    routes = routes.selectExpr("route_id", "route_id AS known_route", *route_columns)
    drivers = drivers.select("driver_id", "rating")
    trips = deliveries.where("pickup_time IS NOT NULL")
    trips = lookup(
        trips, routes, ["route_id"], spread_by=["delivery_id"], census=census
    )
    trips = lookup(
        trips, drivers, ["driver_id"], spread_by=["delivery_id"], census=census
    )
    duration_expr = f"if(delivery_time > departure_time, {seconds_between('departure_time', 'delivery_time')} / 60, NULL)"
    labels = aliased_columns(actual_min=duration_expr, is_late="NOT on_time_flag")
    return trips.select(
        "delivery_id",
        "pickup_time",
        *labels,
        *aliased_columns(**NUMERIC_FEATURES, **CATEGORICAL_FEATURES),
    )


def train_duration(trips: DataFrame, store: ModelStore) -> None:
    """Train a ridge regression on log duration, which models delays as multiplicative and dampens outliers."""
    train_df = trips.where("actual_min IS NOT NULL").selectExpr(
        "*", "ln(actual_min) AS label"
    )
    model = LinearRegression(solver="l-bfgs", regParam=0.002)
    store.train(
        [*_build_encoding_stages(), model], _prepare_features(train_df), untrained=0.0
    )


def predict_durations(trips: DataFrame, store: ModelStore) -> DataFrame:
    """Return the saved model's predicted minutes from departure to delivery, alongside the actual duration."""
    scored = store.score(_prepare_features(trips))
    return scored.selectExpr(
        "delivery_id", "pickup_time", "actual_min", "exp(prediction) AS predicted_min"
    )


def train_lateness(trips: DataFrame, store: ModelStore) -> None:
    """Train a logistic regression for lateness; its probabilities are calibrated on the training set."""
    train_df = trips.where("is_late IS NOT NULL").selectExpr(
        "*", "double(is_late) AS label"
    )
    model = LogisticRegression(family="binomial", regParam=0.02, tol=1e-5)
    store.train(
        [*_build_encoding_stages(), model], _prepare_features(train_df), untrained=0.5
    )


def predict_lateness(trips: DataFrame, store: ModelStore) -> DataFrame:
    """Return the saved model's probability of late delivery, alongside the label where known."""
    scored = store.score(_prepare_features(trips))
    return scored.selectExpr(
        "delivery_id", "pickup_time", "is_late", "prediction AS late_probability"
    )


def _prepare_features(trips: DataFrame) -> DataFrame:
    token_exprs = [
        f"concat_ws('=', '{name}', string({name}))" for name in CATEGORICAL_FEATURES
    ]
    token_exprs += [
        f"if({name} IS NULL, 'no {name}', NULL)" for name in NUMERIC_FEATURES
    ]
    return trips.selectExpr(
        "*", f"array_compact(array({', '.join(token_exprs)})) AS traits"
    ).fillna(0.0, list(NUMERIC_FEATURES))


def _build_encoding_stages() -> list:
    return [
        CountVectorizer(
            inputCol="traits", outputCol="trait_flags", vocabSize=_MAX_VOCAB_SIZE
        ),
        VectorAssembler(
            inputCols=["trait_flags", *NUMERIC_FEATURES], outputCol="features"
        ),
    ]


def _split_train_test(
    extracts: Extracts, split_date: date
) -> tuple[DataFrame, DataFrame]:
    sources = (
        read_latest_records(extracts, entity)
        for entity in (DELIVERIES, ROUTES, DRIVERS)
    )
    trips = materialized(
        build_trip_features(*sources, census=scan_delivery_keys(extracts))
    )
    split_timestamp = f"TIMESTAMP_NTZ '{split_date.isoformat()} 00:00:00'"
    return trips.where(f"pickup_time < {split_timestamp}"), trips.where(
        f"pickup_time >= {split_timestamp}"
    )


def predict_delivery_duration(
    spark: SparkSession,
    source_dir: str,
    split_date: date = DEFAULT_SPLIT_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a duration model on deliveries before the split date, and score held-out ones with a known duration."""
    train_df, test_df = _split_train_test(Extracts(spark, source_dir), split_date)
    store = ModelStore(spark, model_dir or work_folder(spark))
    train_duration(train_df, store)
    predictions = predict_durations(test_df.where("actual_min IS NOT NULL"), store)
    with_baseline = predictions.withColumn(
        "median", train_df.selectExpr("percentile_approx(actual_min, 0.5)").scalar()
    )
    error_metrics = aliased_columns(
        examples="count(*)",
        mean_absolute_error="avg(abs(predicted_min - actual_min))",
        baseline_error="avg(abs(median - actual_min))",
    )
    store.report("quality", with_baseline.agg(*error_metrics))
    return predictions


def predict_late_delivery(
    spark: SparkSession,
    source_dir: str,
    split_date: date = DEFAULT_SPLIT_DATE,
    model_dir: str | None = None,
) -> DataFrame:
    """Train a lateness model on deliveries before the split date, and score every held-out delivery."""
    train_df, test_df = _split_train_test(Extracts(spark, source_dir), split_date)
    store = ModelStore(spark, model_dir or work_folder(spark))
    train_lateness(train_df, store)
    predictions = predict_lateness(test_df, store)
    store.report(
        "quality", evaluate_risk_scores(predictions, "is_late", "late_probability")
    )
    return predictions
