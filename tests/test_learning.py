"""Tests that evaluate the models on held-out days and check for leakage of future data."""

from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from skyledger.plans.learning.forecasts import (
    forecast_rain,
    forecast_temperature,
    forecast_temperatures,
    predict_rain,
)
from skyledger.plans.learning.gusts import estimate_gusts, impute_gusts
from skyledger.plans.learning.patterns import (
    PCA_MEASURES,
    climate_clusters,
    cluster_climates,
    compute_principal_components,
    weather_components,
)
from skyledger.plans.learning.training import TRAIN_CUTOFF
from skyledger.sources.tables import HISTORY
from skyledger.sql_specs import load_sql_spec
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    to_tuples,
    run_sql,
)
from tests.support.rows import at, make_history_df, observation

TEMPERATURE_SAMPLES_SQL = f"""
    WITH hours AS (
        SELECT city, date_trunc('hour', event_time) AS hour_start, avg(temperature_c) AS mean_c
        FROM ({load_sql_spec("plausible_readings")}) GROUP BY ALL
    )
    SELECT a.city, a.hour_start AS target_hour, a.mean_c AS actual_c, b.mean_c AS persistence_c
    FROM hours a JOIN hours b ON a.city = b.city AND a.hour_start = b.hour_start + INTERVAL 6 HOUR
    WHERE target_hour >= '2024-03-04'"""

RAIN_SAMPLES_SQL = f"""
    WITH hours AS (
        SELECT city, date_trunc('hour', event_time) AS hour_start, bool_or(precip_mm > 0 AND precip_mm <= 400) AS wet
        FROM ({load_sql_spec("readings")}) GROUP BY ALL
    )
    SELECT a.city, a.hour_start AS target_hour, a.wet
    FROM hours a JOIN hours b ON a.city = b.city AND a.hour_start = b.hour_start + INTERVAL 3 HOUR"""

GUST_SAMPLES_SQL = f"""
    SELECT city, event_time, wind_speed_ms,
        if(wind_gust_ms BETWEEN wind_speed_ms AND 115, wind_gust_ms, NULL) AS observed_gust_ms
    FROM ({load_sql_spec("readings")}) WHERE wind_speed_ms BETWEEN 0 AND 115"""

CLIMATE_FEATURES_SQL = f"""
    SELECT city, avg(temperature_c) AS mean_c, stddev_pop(temperature_c) AS stddev_c,
        avg(humidity_pct) AS mean_humidity_pct, avg(wind_speed_ms) AS mean_wind_ms
    FROM ({load_sql_spec("plausible_readings")})
    WHERE humidity_pct BETWEEN 0 AND 100 AND wind_speed_ms BETWEEN 0 AND 115
    GROUP BY city HAVING count(*) >= 24"""


@pytest.fixture(params=["small_data_dir", "data_dir"])
def sample_dir(request):
    return request.getfixturevalue(request.param)


def columns(df, *names):
    return np.array(to_tuples(df.select(*names)), float).T


def test_temperature_forecast_beats_persistence_baseline(spark, sample_dir):
    forecast = forecast_temperature(spark, sample_dir)
    assert_matches_sql(
        forecast.drop("predicted_c"), TEMPERATURE_SAMPLES_SQL, sample_dir
    )
    actual, persistence, predicted = columns(
        forecast, "actual_c", "persistence_c", "predicted_c"
    )
    assert np.linalg.norm(predicted - actual) <= 0.8 * np.linalg.norm(
        persistence - actual
    )


def test_rain_forecast_beats_base_rate(spark, data_dir):
    forecast = predict_rain(spark, data_dir)
    assert_matches_sql(
        forecast.drop("probability"),
        f"{RAIN_SAMPLES_SQL} WHERE target_hour >= '2024-03-04'",
        data_dir,
    )
    base_rate_sql = f"SELECT avg(wet::INT) FROM ({RAIN_SAMPLES_SQL}) WHERE target_hour < '2024-03-04'"
    [(base_rate,)] = to_tuples(run_sql(base_rate_sql, data_dir))
    labels, probability = columns(forecast, "wet", "probability")
    assert np.mean((probability - labels) ** 2) <= 0.9 * np.mean(
        (base_rate - labels) ** 2
    )


def test_gust_estimates_halve_mae_of_wind_speed_baseline(spark, sample_dir):
    estimates = impute_gusts(spark, sample_dir)
    assert_matches_sql(
        estimates.drop("estimated_gust_ms"), GUST_SAMPLES_SQL, sample_dir
    )
    held_out = estimates.filter(col("event_time") >= TRAIN_CUTOFF).dropna()
    speed, observed, estimated = columns(
        held_out, "wind_speed_ms", "observed_gust_ms", "estimated_gust_ms"
    )
    assert np.abs(estimated - observed).mean() <= 0.5 * np.abs(speed - observed).mean()


@pytest.mark.parametrize(
    "train_before", [TRAIN_CUTOFF, datetime(1, 1, 1, tzinfo=UTC) + timedelta(days=1)]
)
def test_predictions_are_valid_with_edge_case_or_empty_training_data(
    spark, awkward_dir, train_before
):
    history = HISTORY.read(spark, awkward_dir)
    [predicted] = columns(forecast_temperatures(history, train_before), "predicted_c")
    [probability] = columns(forecast_rain(history, train_before), "probability")
    speed, gust = columns(
        estimate_gusts(history, train_before), "wind_speed_ms", "estimated_gust_ms"
    )
    assert np.isfinite(predicted).all()
    assert ((probability >= 0) & (probability <= 1)).all()
    assert (np.isfinite(gust) & (gust >= speed)).all()


@pytest.mark.parametrize(
    ("model", "lead_hours", "answer"),
    [(forecast_temperatures, 6, "predicted_c"), (forecast_rain, 3, "probability")],
)
def test_forecast_ignores_data_after_issue_hour(
    spark, small_data_dir, model, lead_hours, answer
):
    history = HISTORY.read(spark, small_data_dir)
    perturbed_from = TRAIN_CUTOFF + timedelta(hours=12)
    is_future = col("event_time") >= perturbed_from
    overrides = {
        "temperature_c": 55.0,
        "precip_mm": 9.0,
        "humidity_pct": 3,
        "pressure_hpa": 900,
        "longitude": 1.0,
    }
    perturbed = history.withColumns(
        {c: when(is_future, value).otherwise(col(c)) for c, value in overrides.items()}
    )

    def forecast_before_perturbation(df):
        forecasts = model(df, TRAIN_CUTOFF).filter(
            col("target_hour") < perturbed_from + timedelta(hours=lead_hours)
        )
        return forecasts.select("city", "target_hour", answer)

    assert_rows_equal(
        forecast_before_perturbation(perturbed),
        to_tuples(forecast_before_perturbation(history)),
    )


@pytest.mark.parametrize("gusts", [[7.0], [7.0, 7.0], [6.0, 8.0]])
def test_gust_model_trains_on_very_few_samples(spark, gusts):
    labeled_rows = [
        observation("A", at(hour), wind_speed_ms=5.0, wind_gust_ms=gust)
        for hour, gust in enumerate(gusts)
    ]
    estimates = estimate_gusts(
        make_history_df(spark, [*labeled_rows, observation("B", wind_speed_ms=5.0)]),
        TRAIN_CUTOFF,
    )
    assert columns(estimates, "estimated_gust_ms")[0] == pytest.approx(7.0, abs=0.01)


def test_gust_estimates_have_no_target_leakage(spark, small_data_dir):
    history = HISTORY.read(spark, small_data_dir).dropDuplicates(["city", "event_time"])
    masked = history.withColumn(
        "wind_gust_ms", when(col("event_time") < TRAIN_CUTOFF, col("wind_gust_ms"))
    )
    estimates, masked_estimates = (
        estimate_gusts(df, TRAIN_CUTOFF).drop("observed_gust_ms")
        for df in (history, masked)
    )
    assert_rows_equal(estimates, to_tuples(masked_estimates))


def test_climate_clusters_converge_to_k_means_optimum(spark, sample_dir):
    clusters = climate_clusters(spark, sample_dir)
    assert_matches_sql(clusters.drop("cluster_id"), CLIMATE_FEATURES_SQL, sample_dir)
    *features, labels = columns(clusters, *clusters.columns[1:])
    points = np.column_stack(
        [(feature - feature.mean()) / feature.std() for feature in features]
    )
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    assert (
        np.mean(
            np.linalg.norm(points[:, np.newaxis] - centroids, axis=2).argmin(axis=1)
            == labels
        )
        >= 0.99
    )


@pytest.mark.parametrize("climates", [1, 3])
def test_cluster_count_does_not_exceed_distinct_climates(spark, climates):
    readings = [
        observation(
            f"C{city}",
            at(hour),
            temperature_c=0.1 * (city % climates),
            humidity_pct=50,
            wind_speed_ms=0.3,
        )
        for city in range(9)
        for hour in range(24 + city)
    ]
    clusters = set(
        to_tuples(
            cluster_climates(make_history_df(spark, readings)).select(
                "cluster_id", "mean_c"
            )
        )
    )
    assert sorted(cluster_id for cluster_id, _ in clusters) == list(range(climates))


def test_principal_components_match_correlation_matrix_eigenvectors(spark, data_dir):
    valid_readings_sql = f"""
        SELECT {", ".join(PCA_MEASURES)} FROM ({load_sql_spec("plausible_readings")})
        WHERE humidity_pct BETWEEN 0 AND 100 AND pressure_hpa BETWEEN 850 AND 1100
            AND wind_speed_ms BETWEEN 0 AND 115 AND cloud_cover_pct BETWEEN 0 AND 100"""
    _, variances, eigenvectors = np.linalg.svd(
        np.corrcoef(np.array(to_tuples(run_sql(valid_readings_sql, data_dir))).T)
    )
    expected = [
        (
            i + 1,
            measure,
            float(loading * np.sign(vector[np.abs(vector).argmax()])),
            float(variances[i] / 5),
        )
        for i, vector in enumerate(eigenvectors)
        for measure, loading in zip(PCA_MEASURES, vector)
    ]
    assert_rows_equal(weather_components(spark, data_dir), expected)


def test_constant_measure_yields_no_principal_components(spark, small_data_dir):
    assert compute_principal_components(
        HISTORY.read(spark, small_data_dir).withColumn("wind_speed_ms", lit(0.1))
    ).isEmpty()
