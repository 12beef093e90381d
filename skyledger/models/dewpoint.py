"""Impute missing dew points from temperature and humidity.

The regression target is the dew point depression (temperature minus dew point). The target and every feature are
zero in saturated air, so the regression needs no intercept.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.logic import any_of
from skyledger.functions.readable import read_number, read_whole
from skyledger.models.linear import LinearModel
from skyledger.operators.conversion import cast_fields
from skyledger.operators.readings import (
    HUMIDITY_RANGE,
    TEMPERATURE_RANGE_C,
    has_plausible_temperature,
)
from skyledger.operators.rules import (
    DUPLICATE_FIELDS,
    RULE_NAMES,
    WEATHER_RULES,
    flag_violations,
)
from skyledger.schema import FIELD_NAMES
from skyledger.scratch import materialize

FEATURES = ("dryness", "dryness_squared", "warm_dryness")

_ID_COLUMNS = ("batch_id", "city", "last_updated")
_VALUE_COLUMNS = ("temperature_c", "humidity", "dewpoint_c")


def prepare_features(flat_df: DataFrame) -> DataFrame:
    """Cast the value columns, keep rows with a plausible temperature and humidity, and add the model features."""
    dryness = -F.log(F.greatest("humidity", F.lit(1)) / 100)
    return (
        cast_fields(flat_df, _VALUE_COLUMNS)
        .filter(
            has_plausible_temperature() & F.col("humidity").between(*HUMIDITY_RANGE)
        )
        .withColumns(
            dict(
                zip(
                    FEATURES,
                    (dryness, dryness * dryness, dryness * F.col("temperature_c")),
                )
            )
        )
    )


def train(features_df: DataFrame) -> LinearModel:
    """Fit on rows that have a dew point, excluding out-of-range values that would bias the fit."""
    train_df = features_df.filter(F.col("dewpoint_c").between(*TEMPERATURE_RANGE_C))
    return LinearModel.least_squares(
        train_df, FEATURES, F.col("temperature_c") - F.col("dewpoint_c")
    )


def predict(model: LinearModel) -> Column:
    """Return the predicted dew point for rows produced by `prepare_features`."""
    return F.col("temperature_c") - model.score()


def impute(flat_df: DataFrame, train_before: str) -> DataFrame:
    """Train on batches whose ID sorts before `train_before`, and predict for the rows outside the training set."""
    features_df = prepare_features(flat_df)
    is_train = (F.col("batch_id") < train_before) & F.col("dewpoint_c").isNotNull()
    model = train(features_df.filter(is_train))
    return features_df.filter(~is_train).select(
        *_ID_COLUMNS, *_VALUE_COLUMNS, predict(model).alias("estimate_c")
    )


def fill_missing_dewpoints(flat_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the distinct rows whose only row-level violation is a missing dew point into imputed and rejected rows.

    Imputed rows are typed and get an estimate, rounded to one decimal, from a model trained on rows with a dew point.
    Rejected rows are unchanged except for a `reason`: they are also quarantined as duplicates, or their temperature or
    humidity is out of range.
    """
    relaxed_rules = replace(
        WEATHER_RULES, required=[name for name in FIELD_NAMES if name != "dewpoint_c"]
    )
    flagged_df = flag_violations(flat_df.filter(F.isnull("dewpoint_c")), relaxed_rules)
    is_temperature_in_range = read_number(F.col("temperature_c")).between(
        *TEMPERATURE_RANGE_C
    )
    reason = (
        F.when(F.col(DUPLICATE_FIELDS), DUPLICATE_FIELDS)
        .when(~is_temperature_in_range, "impossible_temperature")
        .when(
            ~read_whole(F.col("humidity")).between(*HUMIDITY_RANGE),
            "impossible_humidity",
        )
    )
    candidates_df = flagged_df.filter(
        ~any_of(F.col(rule) for rule in RULE_NAMES if rule != DUPLICATE_FIELDS)
    )
    candidates_df = materialize(
        candidates_df.select(*flat_df.columns, reason.alias("reason"))
    )
    imputed_df = cast_fields(prepare_features(candidates_df.filter(F.isnull("reason"))))
    imputed_df = imputed_df.withColumn(
        "dewpoint_c", F.round(predict(train(prepare_features(flat_df))), 1)
    )
    return imputed_df.select(*flat_df.columns), candidates_df.filter(
        F.isnotnull("reason")
    )
