"""Compute per-city climate normals and cluster cities by climate."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.clipping import sigma_clip
from skyledger.operators.readings import distinct_readings, has_plausible_temperature
from skyledger.scratch import materialize

FEATURES = ("mean_temp_c", "sd_temp_c", "mean_humidity", "mean_wind_kph", "wet_share")

# Features with a smaller standard deviation vary only by rounding error and are excluded.
_MIN_STDDEV = 1e-9


def sigma_clipped_normals(history_df: DataFrame) -> DataFrame:
    """Compute each city's temperature mean and standard deviation after 3-sigma clipping."""
    clipped_df = sigma_clip(distinct_readings(history_df), "city", "temperature_c")
    return clipped_df.toDF(
        "city", "readings", "kept", "rounds", "mean_temp_c", "sd_temp_c"
    )


def city_features(history_df: DataFrame, min_readings: int = 48) -> DataFrame:
    """Compute the five climate features for each city with at least `min_readings` readings."""
    agg_exprs = (
        F.avg("temperature_c"),
        F.stddev_pop("temperature_c"),
        F.avg("humidity"),
        F.avg("wind_kph"),
        F.avg((F.col("precip_mm") > 0).cast("int")),
    )
    return (
        distinct_readings(history_df.filter(has_plausible_temperature()))
        .groupBy("city")
        .agg(
            F.count("*").alias("readings"),
            *(expr.alias(name) for name, expr in zip(FEATURES, agg_exprs))
        )
        .filter(F.col("readings") >= min_readings)
        .drop("readings")
    )


def cluster_climates(
    history_df: DataFrame, n_clusters: int = 5, n_init: int = 3
) -> DataFrame:
    """Cluster cities with k-means on standardized features, keeping the best of `n_init` initializations."""
    cities_df = materialize(city_features(history_df))
    stddevs = (
        cities_df.agg(*(F.stddev_pop(name).alias(name) for name in FEATURES))
        .first()
        .asDict()
    )
    scaled_cols = [
        F.col(name) / stddev
        for name, stddev in stddevs.items()
        if stddev and stddev > _MIN_STDDEV
    ]
    if not scaled_cols:
        return cities_df.withColumn("cluster_id", F.lit(0))
    features_df = cities_df.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    # MLlib fails if k exceeds the number of distinct points.
    k = min(n_clusters, cities_df.select(F.array(*scaled_cols)).distinct().count())
    models = (
        KMeans(
            k=k,
            seed=seed,
            initSteps=k,
            maxIter=100,
            tol=1e-2,
            predictionCol="cluster_id",
        ).fit(features_df)
        for seed in range(n_init)
    )
    return min(models, key=_fit_sort_key).transform(features_df).drop("features")


def _fit_sort_key(fit: KMeansModel) -> tuple[int, float]:
    """Rank models by most non-empty clusters, then by lowest within-cluster sum of squares."""
    return -sum(size > 0 for size in fit.summary.clusterSizes), fit.summary.trainingCost
