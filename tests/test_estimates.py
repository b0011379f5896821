"""Test approximate aggregates against exact values, and models against held-out outcomes."""

from __future__ import annotations

import shutil
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from parcelmart.analytics.summaries import (
    approx_active_counts,
    approx_duration_percentiles,
)
from parcelmart.definitions import load_sql_definition
from parcelmart.learning.forecast import (
    compute_daily_volumes,
    forecast,
    forecast_daily_volume,
)
from parcelmart.learning.inactivity import (
    FEATURES,
    build_customer_features,
    predict_customer_inactivity,
    get_training_cutoffs,
)
from parcelmart.learning.segments import RFM_COLUMNS, customer_segments
from parcelmart.learning.store import ModelStore
from parcelmart.learning.trips import predict_delivery_duration, predict_late_delivery
from parcelmart.model.entities import DELIVERIES, ROUTES
from parcelmart.plans.staging import read_latest_records
from parcelmart.sources.extracts import Extracts
from tests.awkward import edge_case_records
from tests.comparison import assert_matches_sql, assert_same_rows, connect_duckdb
from tests.records import (
    DAY_4,
    make_delivery,
    make_holiday,
    make_route,
    values,
    write_extracts,
)

DELIVERIES_SQL = f"({load_sql_definition('latest_deliveries')})"


@pytest.fixture(scope="module")
def source_dir(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module", params=["samples", "awkward"])
def sketched_dir(request, spark, source_dir, tmp_path_factory) -> str:
    if request.param == "samples":
        return source_dir
    delivery_without_ids = make_delivery(
        DAY_4, "nameless", "2023-01-01", customer_id=None, driver_id=" ", vehicle_id=""
    )
    return write_extracts(
        spark,
        tmp_path_factory.mktemp("sketched"),
        [*edge_case_records(), delivery_without_ids],
    ).folder


def run_duckdb_query(sql: str, source_dir: str) -> list[tuple]:
    with connect_duckdb(source_dir) as connection:
        return connection.sql(sql).fetchall()


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_approx_active_counts_are_within_tolerance(spark, sketched_dir):
    exact_rows = run_duckdb_query(
        f"""SELECT kind, date_trunc(unit, delivery_time)::DATE, count(*),
                   count(DISTINCT customer_id), count(DISTINCT driver_id), count(DISTINCT vehicle_id)
            FROM (SELECT *, unnest(['DAILY', 'MONTHLY', 'QUARTERLY', 'YEARLY']) AS kind,
                         unnest(['day', 'month', 'quarter', 'year']) AS unit FROM {DELIVERIES_SQL})
            WHERE delivery_time IS NOT NULL GROUP BY ALL ORDER BY ALL""",
        sketched_dir,
    )
    for estimated, exact in zip(
        values(approx_active_counts(spark, sketched_dir)), exact_rows, strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.05, abs=3)


def test_approx_percentiles_are_observed_durations_within_rank_tolerance(
    spark, sketched_dir
):
    exact_rows = run_duckdb_query(
        f"""SELECT route_id, year(delivery_time), month(delivery_time),
                   list(trunc(date_diff('second', departure_time, delivery_time) / 60))
            FROM {DELIVERIES_SQL} WHERE route_id IS NOT NULL AND delivery_time - departure_time IS NOT NULL
            GROUP BY ALL ORDER BY ALL""",
        sketched_dir,
    )
    for row, (*group_key, durations) in zip(
        values(approx_duration_percentiles(spark, sketched_dir)),
        exact_rows,
        strict=True,
    ):
        size = len(durations)
        assert row[:6] == (*group_key, size, min(durations), max(durations))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[6:], strict=True):
            assert estimate in durations
            assert (
                sum(duration < estimate for duration in durations)
                <= (quantile + 0.01) * size + 1
            )
            assert (
                sum(duration <= estimate for duration in durations)
                >= (quantile - 0.01) * size - 1
            )


def test_duration_model_halves_median_baseline_mae(spark, source_dir, tmp_path):
    predictions_df = predict_delivery_duration(
        spark, source_dir, model_dir=str(tmp_path)
    )
    durations_sql = f"""SELECT delivery_id, pickup_time, date_diff('second', departure_time, delivery_time) / 60 AS actual_min
                FROM {DELIVERIES_SQL} WHERE delivery_time > departure_time"""
    assert_matches_sql(
        predictions_df.drop("predicted_min"),
        f"{durations_sql} AND pickup_time >= DATE '2025-04-01'",
        source_dir,
    )
    [(median,)] = run_duckdb_query(
        f"SELECT median(actual_min) FROM ({durations_sql} AND pickup_time < DATE '2025-04-01')",
        source_dir,
    )
    pdf = predictions_df.toPandas()
    mae = (pdf.predicted_min - pdf.actual_min).abs().mean()
    assert mae <= 0.5 * (pdf.actual_min - median).abs().mean()
    assert ModelStore(spark, str(tmp_path)).read_report(
        "quality"
    ).first().mean_absolute_error == pytest.approx(mae)


def test_duration_model_learns_rare_route_effect_at_high_cardinality(spark, tmp_path):
    def make_trip(id: str, day: str, route_id: str, hours: int):
        return make_delivery(
            DAY_4, id, day, route_id=route_id, delivery_time=f"{day} {9 + hours}:00:00"
        )

    common_route_ids = [str(index) for index in range(4_200)]
    records = [
        *(make_route(DAY_4, id) for id in [*common_route_ids, "rare"]),
        *(
            make_trip(f"{id}-{n}", "2025-01-06", id, 1)
            for id in common_route_ids
            for n in range(2)
        ),
        make_trip("only one", "2025-01-06", "rare", 10),
        *(make_trip(id, "2025-05-05", id, 1) for id in ("7", "rare", "unlisted")),
    ]
    predictions_df = predict_delivery_duration(
        spark, write_extracts(spark, tmp_path, records).folder
    )
    predicted_minutes = dict(values(predictions_df, "delivery_id", "predicted_min"))
    assert predicted_minutes == pytest.approx(
        {"7": 60, "rare": 600, "unlisted": 60}, rel=0.2
    )


def test_late_delivery_model_meets_auc_threshold_and_is_calibrated(
    spark, source_dir, tmp_path
):
    predictions_df = predict_late_delivery(spark, source_dir, model_dir=str(tmp_path))
    holdout_sql = f"""SELECT delivery_id, pickup_time, NOT on_time_flag AS is_late
                FROM {DELIVERIES_SQL} WHERE pickup_time >= DATE '2025-04-01'"""
    assert_matches_sql(predictions_df.drop("late_probability"), holdout_sql, source_dir)
    pdf = predictions_df.where("is_late IS NOT NULL").toPandas()
    auc = area_under_roc(pdf.is_late, pdf.late_probability)
    assert auc >= 0.65
    assert pdf.late_probability.mean() == pytest.approx(pdf.is_late.mean(), abs=0.05)
    stored_metrics = ModelStore(spark, str(tmp_path)).read_report("quality").first()
    assert stored_metrics.area_under_roc == pytest.approx(auc, abs=1e-9)


def test_inactivity_model_meets_auc_threshold(spark, source_dir):
    predictions_df = predict_customer_inactivity(spark, source_dir)
    expected_sql = f"""SELECT customer_id, count(*) FILTER (age >= 0) AS orders, max(day) FILTER (age >= 0) AS last_order_date,
                       count(*) FILTER (age BETWEEN -90 AND -1) = 0 AS went_inactive
                FROM (SELECT *, pickup_time::DATE AS day, DATE '2025-03-31' - day AS age FROM {DELIVERIES_SQL})
                WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING orders > 0"""
    assert_matches_sql(
        predictions_df.drop("inactive_probability"), expected_sql, source_dir
    )
    pdf = predictions_df.toPandas()
    assert area_under_roc(pdf.went_inactive, pdf.inactive_probability) >= 0.7


def test_inactivity_training_data_has_no_leakage_past_cutoff(spark, source_dir):
    cutoff = date(2025, 3, 31)
    deliveries_df = read_latest_records(Extracts(spark, source_dir), DELIVERIES)
    input_exprs = [
        "customer_id",
        "cutoff",
        *FEATURES,
        f"went_inactive AND cutoff < DATE '{cutoff}' AS label",
    ]
    with_future_df, without_future_df = (
        build_customer_features(
            input_df, [cutoff, *get_training_cutoffs(cutoff)]
        ).selectExpr(*input_exprs)
        for input_df in (
            deliveries_df,
            deliveries_df.where(f"to_date(pickup_time) <= DATE '{cutoff}'"),
        )
    )
    assert values(with_future_df) == values(without_future_df)


def test_segments_have_low_within_cluster_variance_and_stored_centroids(
    spark, source_dir, tmp_path
):
    pdf = customer_segments(spark, source_dir, model_dir=str(tmp_path)).toPandas()
    log_rfm = np.log1p(pdf[list(RFM_COLUMNS)].astype(float).clip(lower=0))
    scaled_rfm = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    by_segment = scaled_rfm.groupby(pdf.segment)
    assert (
        (scaled_rfm - by_segment.transform("mean")) ** 2
    ).to_numpy().sum() <= 0.4 * (scaled_rfm**2).to_numpy().sum()
    stored_segments = values(
        ModelStore(spark, str(tmp_path)).read_report("segments"),
        "segment",
        "customers",
        "center",
    )
    assert [row[:2] for row in stored_segments] == list(
        zip(range(4), by_segment.size(), strict=True)
    )
    assert np.allclose([row[2] for row in stored_segments], by_segment.mean())


def test_segments_separate_four_customer_profiles(spark, tmp_path):
    profiles = {
        "lapsed": (1, "2024-07-01", 20.0),
        "refunded": (1, "2025-07-15", -5.0),
        "regular": (30, "2025-06-29", 20.0),
        "unpriced": (30, "2024-07-01", None),
    }
    records = [
        make_delivery(
            DAY_4,
            f"{profile}-{customer_idx}-{n}",
            order_date,
            customer_id=f"{profile}-{customer_idx}",
            total_delivery_cost=price,
        )
        for profile, (order_count, order_date, price) in profiles.items()
        for customer_idx in range(30)
        for n in range(order_count + customer_idx % 2)
    ]
    segments_df = customer_segments(
        spark, write_extracts(spark, tmp_path, records).folder
    )
    profile_segments_df = segments_df.selectExpr(
        "split(customer_id, '-')[0] AS kind", "segment"
    ).distinct()
    assert values(profile_segments_df, "segment") == [0, 1, 2, 3]
    assert values(segments_df.where("customer_id = 'refunded-1'"), *RFM_COLUMNS) == [
        (-15, 2, -10)
    ]


def test_spend_outlier_does_not_collapse_other_segments(spark, tmp_path):
    prices = [*(100 + 0.005 * n for n in range(150)), 9e9]
    records = [
        make_delivery(DAY_4, str(n), customer_id=str(n), total_delivery_cost=price)
        for n, price in enumerate(prices)
    ]
    segments_df = customer_segments(
        spark, write_extracts(spark, tmp_path, records).folder
    )
    assert set(values(segments_df, "segment")) == {0, 1, 2, 3}


def test_forecast_is_robust_to_outlier_pickup_date(spark, source_dir, tmp_path):
    for table in ("delivery_extracts", "route_extracts", "holidays"):
        (tmp_path / f"{table}.parquet").mkdir()
        shutil.copyfile(
            f"{source_dir}/{table}.parquet",
            tmp_path / f"{table}.parquet" / "sample.parquet",
        )
    route_id = (
        read_latest_records(Extracts(spark, source_dir), ROUTES)
        .where("region IS NOT NULL")
        .first()
        .route_id
    )
    write_extracts(
        spark,
        tmp_path,
        [
            make_delivery(
                DAY_4, "epoch", route_id=route_id, pickup_time="1970-01-01 00:00:00"
            )
        ],
    )
    forecast_daily_volume(spark, str(tmp_path), model_dir=str(tmp_path / "model"))
    stored_metrics = (
        ModelStore(spark, str(tmp_path / "model")).read_report("quality").first()
    )
    assert stored_metrics.forecast_error <= 0.5 * stored_metrics.baseline_error


def test_forecast_outperforms_mean_baseline(spark, source_dir, tmp_path):
    pdf = forecast_daily_volume(spark, source_dir, model_dir=str(tmp_path)).toPandas()
    baseline_sql = f"""SELECT region, count(*) / 28
                 FROM {DELIVERIES_SQL} JOIN ({load_sql_definition("latest_routes")}) USING (route_id)
                 WHERE DATE '2025-06-02' - pickup_time::DATE BETWEEN 0 AND 27 GROUP BY region"""
    baseline_error = (
        (
            pdf.region.map(dict(run_duckdb_query(baseline_sql, source_dir)))
            - pdf.actual_pickups
        )
        .abs()
        .sum()
    )
    forecast_error = (pdf.predicted_pickups - pdf.actual_pickups).abs().sum()
    assert set(pdf.groupby("region").forecast_date.nunique()) == {28}
    assert forecast_error <= 0.75 * baseline_error
    stored_metrics = ModelStore(spark, str(tmp_path)).read_report("quality").first()
    assert (
        stored_metrics.forecast_error,
        stored_metrics.baseline_error,
    ) == pytest.approx((forecast_error, baseline_error))


def test_forecast_reproduces_weekly_seasonality_and_holiday_effect(spark, tmp_path):
    holidays = [date(2025, 5, 6), date(2025, 6, 10)]

    def get_expected_pickups(day: date) -> int:
        return 0 if day in holidays else [3, 2, 2, 2, 4, 1, 0][day.weekday()]

    history = [date(2025, 6, 2) - timedelta(days=offset) for offset in range(42)]
    records = [
        make_route(DAY_4),
        make_route(DAY_4, "new", region="Opens later"),
        make_route(DAY_4, "nowhere", region=" "),
        *(
            make_delivery(DAY_4, f"{day}-{n}", str(day))
            for day in history * 2
            for n in range(get_expected_pickups(day))
        ),
        *(
            make_delivery(DAY_4, id, "2025-06-01", route_id=id)
            for id in ("nowhere", "unknown")
        ),
        make_delivery(DAY_4, "future", "2025-06-20", route_id="new"),
        make_delivery(DAY_4, "untimed", pickup_time="soon"),
        *(make_holiday(day, None) for day in holidays * 2),
    ]
    predictions_df = forecast_daily_volume(
        spark, write_extracts(spark, tmp_path, records).folder
    )
    horizon = [date(2025, 6, day) for day in range(3, 31)]
    assert_same_rows(
        predictions_df.collect(),
        [("Coast", day, 0, float(get_expected_pickups(day))) for day in horizon],
    )


def test_forecast_has_no_leakage_past_cutoff(spark, source_dir):
    extracts = Extracts(spark, source_dir)
    cutoff = date(2025, 6, 2)
    deliveries_df = read_latest_records(extracts, DELIVERIES)
    routes_df = read_latest_records(extracts, ROUTES)
    with_future_rows, without_future_rows = (
        forecast(
            compute_daily_volumes(input_df, routes_df, extracts.holidays(), cutoff)
        )
        .drop("actual_pickups")
        .collect()
        for input_df in (
            deliveries_df,
            deliveries_df.where(f"to_date(pickup_time) <= DATE '{cutoff}'"),
        )
    )
    assert_same_rows(with_future_rows, without_future_rows)


@pytest.mark.parametrize(
    "history",
    [edge_case_records(), [make_delivery(DAY_4, "only")]],
    ids=["awkward", "one delivery"],
)
@pytest.mark.parametrize(
    ("model", "highest"),
    [
        (predict_delivery_duration, 1e9),
        (predict_late_delivery, 1),
        (predict_customer_inactivity, 1),
        (customer_segments, 3),
    ],
)
def test_predictions_stay_in_range_with_poor_training_data(
    spark, tmp_path, history, model, highest
):
    out_of_distribution_records = [
        make_delivery(
            DAY_4,
            "unknown",
            "2025-05-01",
            route_id="new",
            driver_id=None,
            distance_km=None,
        ),
        make_delivery(DAY_4, "far", "2025-05-01", distance_km=9e7),
    ]
    predictions_df = model(
        spark,
        write_extracts(
            spark, tmp_path, [*history, *out_of_distribution_records]
        ).folder,
    )
    estimates = values(predictions_df, predictions_df.columns[-1])
    assert estimates and all(0 <= estimate <= highest for estimate in estimates)
