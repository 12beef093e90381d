"""Tests for model accuracy on held-out days, data leakage and edge cases."""

import math
import re
from datetime import date, datetime, timedelta
from statistics import fmean, pstdev

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.models import dewpoint, rain, temperature, unusual
from skyledger.queries import learning
from skyledger.schema import FINAL_SCHEMA, FLAT_SCHEMA
from skyledger.sources.datasets import read_dataset
from tests import plain
from tests.helpers import (
    assert_same_rows,
    read_dataset_rows,
    make_final_row,
    make_flat_row,
    make_dataframe,
    collect_records,
    values,
    write_datasets,
)

EDGE_CASE_CUTOFF = date(2024, 3, 11)


@pytest.fixture
def sample_dir(data_root):
    return data_root / "sf0.01"


def get_plausible_readings(data_dir) -> list[dict]:
    readings = plain.get_distinct_readings(
        read_dataset_rows(data_dir, "weather_history")
    )
    return [row for row in readings if -90 <= row["temperature_c"] <= 60]


def group_by_city_hour(readings: list[dict]) -> dict:
    return plain.group_rows(
        readings,
        lambda row: (
            row["city"],
            plain.observed_at(row).replace(minute=0, second=0, microsecond=0),
        ),
    )


def test_temperature_forecast_beats_persistence_baseline(spark, sample_dir):
    forecasts = (
        learning.forecast_temperature(spark, str(sample_dir)).toArrow().to_pandas()
    )
    assert len(forecasts) > 2000
    assert (forecasts.forecast_c - forecasts.actual_c).abs().mean() < 0.5 * (
        forecasts.earlier_c - forecasts.actual_c
    ).abs().mean()


def test_forecasts_every_hour_with_six_hour_lag_available(spark, awkward_dir):
    hourly_readings = group_by_city_hour(get_plausible_readings(awkward_dir))
    means = {
        key: fmean(row["temperature_c"] for row in rows)
        for key, rows in hourly_readings.items()
    }
    expected = [
        {
            "city": city,
            "target_hour": hour,
            "actual_c": mean,
            "earlier_c": means[city, hour - timedelta(hours=6)],
        }
        for (city, hour), mean in means.items()
        if hour.date() >= EDGE_CASE_CUTOFF
        and (city, hour - timedelta(hours=6)) in means
    ]
    result_df = learning.forecast_temperature(spark, str(awkward_dir), EDGE_CASE_CUTOFF)
    assert_same_rows(result_df.drop("forecast_c"), expected)
    assert all(map(math.isfinite, values(result_df, "forecast_c")))


def test_rain_predictions_meet_auc_and_brier_score_thresholds(spark, sample_dir):
    predictions = (
        learning.predict_rain_next_hour(spark, str(sample_dir)).toArrow().to_pandas()
    )
    num_wet = predictions.was_wet.sum()
    num_dry = (~predictions.was_wet).sum()
    auc = (
        predictions.rain_chance.rank()[predictions.was_wet].sum()
        - num_wet * (num_wet + 1) / 2
    ) / (num_wet * num_dry)
    assert auc > 0.95
    assert (
        (predictions.rain_chance - predictions.was_wet) ** 2
    ).mean() < 0.5 * predictions.was_wet.var()


def test_predicts_rain_for_every_hour_with_previous_hour_available(spark, awkward_dir):
    hourly_readings = group_by_city_hour(
        plain.get_distinct_readings(read_dataset_rows(awkward_dir, "weather_history"))
    )
    expected = [
        {
            "city": city,
            "target_hour": hour,
            "was_wet": any(row["precip_mm"] > 0 for row in rows),
        }
        for (city, hour), rows in hourly_readings.items()
        if hour.date() >= EDGE_CASE_CUTOFF
        and (city, hour - timedelta(hours=1)) in hourly_readings
    ]
    result_df = learning.predict_rain_next_hour(
        spark, str(awkward_dir), EDGE_CASE_CUTOFF
    )
    assert_same_rows(result_df.drop("rain_chance"), expected)
    assert all(
        0 <= probability <= 1 for probability in values(result_df, "rain_chance")
    )


@pytest.mark.parametrize(
    ("model", "output", "first_unknown"),
    [
        (temperature, "forecast_c", "2024-03-10 19:00"),
        (rain, "rain_chance", "2024-03-11 00:00"),
    ],
    ids=["temperature", "rain"],
)
def test_first_forecast_has_no_future_data_leakage(
    spark, awkward_dir, tmp_path, model, output, first_unknown
):
    history_df = read_dataset(spark, str(awkward_dir), "weather_history")
    is_future = F.col("last_updated").try_cast("timestamp_ntz") >= F.lit(
        first_unknown
    ).cast("timestamp_ntz")
    perturbed_df = history_df.withColumns(
        {
            name: F.when(is_future, 33.0).otherwise(F.col(name))
            for name in ("temperature_c", "precip_mm")
        }
    )
    original_result_df, perturbed_result_df = (
        model.backtest(df, EDGE_CASE_CUTOFF, str(tmp_path / folder))
        .where("target_hour = TIMESTAMP_NTZ '2024-03-11'")
        .select("city", F.round(output, 6))
        for folder, df in (("first", history_df), ("second", perturbed_df))
    )
    forecasts = dict(original_result_df.collect())
    assert (
        forecasts and forecasts.items() <= dict(perturbed_result_df.collect()).items()
    )


def test_dewpoint_imputation_is_accurate_on_held_out_batches(spark, sample_dir):
    estimates = learning.impute_dewpoint(spark, str(sample_dir)).toArrow().to_pandas()
    assert estimates.dewpoint_c.count() > 1000
    assert (estimates.estimate_c - estimates.dewpoint_c).abs().median() < 0.5


def test_estimates_dewpoint_for_every_plausible_row_outside_training_set(
    spark, awkward_dir
):
    expected = []
    for row in read_dataset_rows(awkward_dir, "processed_weather"):
        temp_c = plain.number(row["temperature_c"])
        dewpoint_c = plain.number(row["dewpoint_c"])
        humidity = plain.whole(row["humidity"])
        is_plausible = (
            temp_c is not None
            and humidity is not None
            and -90 <= temp_c <= 60
            and 0 <= humidity <= 100
        )
        if is_plausible and (
            dewpoint_c is None or row["batch_id"] >= learning.DEWPOINT_CUTOFF
        ):
            key_fields = {
                name: row[name] for name in ("batch_id", "city", "last_updated")
            }
            expected.append(
                key_fields
                | {
                    "temperature_c": temp_c,
                    "humidity": humidity,
                    "dewpoint_c": dewpoint_c,
                }
            )
    result_df = learning.impute_dewpoint(spark, str(awkward_dir))
    assert_same_rows(result_df.drop("estimate_c"), expected)
    assert all(map(math.isfinite, values(result_df, "estimate_c")))


def test_imputes_missing_dewpoint_only_for_otherwise_valid_rows(
    spark, sample_dir, tmp_path
):
    training_rows = [
        row
        for row in read_dataset_rows(sample_dir, "processed_weather")
        if row["dewpoint_c"] is not None
    ]
    row_overrides = (
        {},
        *[{"city": "Twice"}] * 2,
        {"wind_dir": None},
        {"gust_kph": "n/a"},
        {"humidity": "255"},
    )
    write_datasets(
        tmp_path,
        processed_weather=training_rows
        + [make_flat_row(dewpoint_c=None, **overrides) for overrides in row_overrides],
    )
    (imputed_row,) = collect_records(
        learning.complete_missing_dewpoints(spark, str(tmp_path))
    )
    timestamps = {
        "local_time": datetime(2024, 3, 5, 9, 20),
        "last_updated": datetime(2024, 3, 5, 9, 15),
    }
    assert imputed_row == make_final_row(
        dewpoint_c=pytest.approx(7.2, abs=0.5), **timestamps
    )


def test_estimates_dewpoint_from_single_training_row(spark):
    flat_df = make_dataframe(
        spark, [make_flat_row(batch_id="1"), make_flat_row(batch_id="2")], FLAT_SCHEMA
    )
    (estimate,) = values(dewpoint.impute(flat_df, train_before="2"), "estimate_c")
    assert math.isfinite(estimate)


def test_forecasts_24_hours_after_latest_reading_per_city(spark, awkward_dir):
    def get_corrected_hour(row):
        batch_time = re.sub(
            r"^(....)(..)(..)_(..)(..)(..)$", r"\1-\2-\3 \4:\5:\6", row["batch_id"]
        )
        event_time = plain.observed_at(row)
        fetched_at = max(
            filter(None, map(plain.time, (row["local_time"], batch_time))),
            default=event_time,
        )
        event_time = (
            fetched_at if event_time - fetched_at > timedelta(hours=3) else event_time
        )
        return event_time.replace(minute=0, second=0, microsecond=0)

    history = read_dataset_rows(awkward_dir, "weather_history")
    valid_rows = [
        row
        for row in history
        if plain.observed_at(row) and -90 <= row["temperature_c"] <= 60
    ]
    latest_hour_by_city = dict(
        sorted((row["city"], get_corrected_hour(row)) for row in valid_rows)
    )
    result_df = learning.forecast_day_ahead_bands(spark, str(awkward_dir))
    expected = [
        (city, hour + timedelta(hours=lead), lead)
        for city, hour in latest_hour_by_city.items()
        for lead in range(1, 25)
    ]
    assert values(result_df, "city", "target_hour", "lead_hours") == expected
    assert all(
        row["lower_c"] < row["forecast_c"] < row["upper_c"]
        for row in collect_records(result_df)
    )


def test_day_ahead_forecast_beats_persistence_baseline_with_calibrated_intervals(
    spark, sample_dir
):
    cutoffs = (date(2024, 2, 28), date(2024, 3, 1), date(2024, 3, 3))
    lead_metrics = [
        row
        for cutoff in cutoffs
        for row in collect_records(
            learning.day_ahead_backtest(spark, str(sample_dir), cutoff)
        )
    ]
    assert fmean(row["mean_error_c"] for row in lead_metrics) < 0.6 * fmean(
        row["unchanged_error_c"] for row in lead_metrics
    )
    assert fmean(row["share_in_band"] for row in lead_metrics) == pytest.approx(
        0.9, abs=0.05
    )


def test_flags_injected_anomalies_but_not_normal_rows(spark, sample_dir):
    model = unusual.train(read_dataset(spark, str(sample_dir), "weather_history"))
    staged_df = read_dataset(spark, str(sample_dir), "staged_weather")
    assert fmean(values(unusual.score(staged_df, model), "is_unusual")) < 0.02
    # Inject synthetic anomalies that keep each row physically plausible.
    for measure, offset in (("temperature_c", 8), ("dewpoint_c", -8), ("gust_kph", 80)):
        scored_df = unusual.score(
            staged_df.withColumn(measure, F.col(measure) + offset), model
        )
        assert (
            fmean(
                actual == (True, measure)
                for actual in values(scored_df, "is_unusual", "suspect_measure")
            )
            > 0.9
        )


def test_anomaly_training_raises_without_plausible_readings(spark):
    with pytest.raises(ValueError, match="no possible reading"):
        unusual.train(
            make_dataframe(spark, [make_final_row(humidity=255)], FINAL_SCHEMA)
        )


def test_scores_every_staged_row(spark, awkward_dir):
    result_df = learning.unusual_reading_scores(spark, str(awkward_dir))
    assert_same_rows(
        result_df.select(*FINAL_SCHEMA),
        read_dataset_rows(awkward_dir, "staged_weather"),
    )
    assert all(map(math.isfinite, values(result_df, "score")))


def test_sigma_clipped_normals_match_python_reference(spark, data_dir):
    rows_by_city = plain.group_rows(
        plain.get_distinct_readings(read_dataset_rows(data_dir, "weather_history")),
        lambda row: row["city"],
    )
    expected = [
        (
            city,
            *plain.compute_sigma_clipped_stats([row["temperature_c"] for row in rows]),
        )
        for city, rows in rows_by_city.items()
    ]
    result_df = learning.clipped_city_normals(spark, str(data_dir))
    assert_same_rows(result_df, (dict(zip(result_df.columns, row)) for row in expected))


def test_climate_features_match_reference_and_clusters_are_compact(spark, data_dir):
    expected = [
        {
            "city": city,
            "mean_temp_c": fmean(row["temperature_c"] for row in rows),
            "sd_temp_c": pstdev(row["temperature_c"] for row in rows),
            "mean_humidity": fmean(row["humidity"] for row in rows),
            "mean_wind_kph": fmean(row["wind_kph"] for row in rows),
            "wet_share": fmean(row["precip_mm"] > 0 for row in rows),
        }
        for city, rows in plain.group_rows(
            get_plausible_readings(data_dir), lambda row: row["city"]
        ).items()
        if len(rows) >= 48
    ]
    result_df = learning.climate_clusters(spark, str(data_dir))
    assert_same_rows(result_df.drop("cluster_id"), expected)

    features = (
        result_df.toArrow().to_pandas().set_index("cluster_id").drop(columns="city")
    )
    scaled = (features - features.mean()) / features.std()
    centroids = scaled.groupby("cluster_id").mean()
    squared_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == list(range(min(5, len(expected))))
    assert np.array_equal(squared_distances.argmin(axis=1), scaled.index)
    assert squared_distances.min(axis=1).sum() < 0.45 * (scaled.to_numpy() ** 2).sum()
