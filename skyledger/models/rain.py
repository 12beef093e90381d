"""Predict each city's next-hour rain probability with a logistic regression on current rain, humidity and pressure."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import from_epoch_hour
from skyledger.models.linear import LinearModel
from skyledger.operators.readings import (
    HUMIDITY_RANGE,
    PRESSURE_RANGE_MB,
    aggregate_by_city_hour,
    distinct_readings,
    value_at_hour_offset,
)
from skyledger.scratch import materialize

FEATURES = (
    "wet",
    "wet_before",
    "rain",
    "humidity",
    "pressure",
    "pressure_change",
    "locations",
)

# Features are centered on these baselines, which also serve as defaults for hours with no valid value.
_BASELINE_HUMIDITY = 70
_BASELINE_PRESSURE_MB = 1013


def hourly_features(history_df: DataFrame) -> DataFrame:
    """Build features per `city` and `target_hour` as of the previous hour, with the `was_wet` label where known."""

    def mean_offset(name: str, valid_range: tuple[int, int], baseline: int) -> Column:
        return F.avg(F.when(F.col(name).between(*valid_range), F.col(name) - baseline))

    hourly_df = aggregate_by_city_hour(
        distinct_readings(history_df),
        (F.max("precip_mm") > 0).cast("int").alias("wet"),
        F.avg(F.log1p(F.greatest("precip_mm", F.lit(0.0)))).alias("rain"),
        mean_offset("humidity", HUMIDITY_RANGE, _BASELINE_HUMIDITY).alias("humidity"),
        mean_offset("pressure_mb", PRESSURE_RANGE_MB, _BASELINE_PRESSURE_MB).alias(
            "pressure"
        ),
        F.log(F.count("*")).alias("locations"),
    )
    return (
        hourly_df.withColumns(
            {
                "target_hour": from_epoch_hour(F.col("hour") + 1),
                "was_wet": value_at_hour_offset("wet", 1) == 1,
                "wet_before": F.coalesce(value_at_hour_offset("wet", -1), "wet"),
                "pressure_change": F.col("pressure")
                - value_at_hour_offset("pressure", -3),
            }
        )
        .fillna(0, list(FEATURES))
        .select("city", "target_hour", "was_wet", *FEATURES)
    )


def train(features_df: DataFrame, model_dir: str) -> None:
    """Fit the model on the labeled hours and save it to a new directory."""
    model = LinearModel.logistic(
        features_df.dropna(subset="was_wet"), FEATURES, F.col("was_wet")
    )
    model.save(features_df.sparkSession, model_dir)


def predict(features_df: DataFrame, model_dir: str) -> DataFrame:
    """Predict `rain_chance` for each city and target hour using the saved model."""
    log_odds = LinearModel.load(features_df.sparkSession, model_dir).score()
    return features_df.select(
        "city",
        "target_hour",
        "was_wet",
        (1 / (1 + F.exp(-log_odds))).alias("rain_chance"),
    )


def backtest(history_df: DataFrame, cutoff: date, model_dir: str) -> DataFrame:
    """Train on the hours before `cutoff` and predict the labeled hours from `cutoff` onward."""
    labeled_df = materialize(hourly_features(history_df).dropna(subset="was_wet"))
    is_train = F.col("target_hour").cast("date") < cutoff
    train(labeled_df.filter(is_train), model_dir)
    return predict(labeled_df.filter(~is_train), model_dir)
