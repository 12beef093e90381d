"""Filter and count rows by batch.

Stage jobs take batch ids as parameters. There is one batch per hour regardless of how many locations report, so
a list of batch ids stays small at any data volume.
"""

from collections.abc import Collection, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.logic import is_one_of
from skyledger.operators.groups import collect_distinct_values


def collect_batch_ids(df: DataFrame) -> list[str]:
    """Return the distinct batch ids in sorted order."""
    return collect_distinct_values(df, F.col("batch_id"))


def is_in_batches(batch_ids: Collection[str]) -> Column:
    return is_one_of("batch_id", batch_ids)


def filter_by_batch_ids(df: DataFrame, batch_ids: Collection[str]) -> DataFrame:
    """Filter to the given batches with a predicate that supports partition and row group pruning."""
    return df.filter(is_in_batches(batch_ids))


def create_batch_ids_df(spark: SparkSession, batch_ids: Collection[str]) -> DataFrame:
    """Create a DataFrame with one row per distinct batch id."""
    return spark.createDataFrame(
        pa.table({"batch_id": pa.array(sorted(set(batch_ids)), pa.string())})
    ).coalesce(1)


def count_by_batch(
    tables: Mapping[str, DataFrame], batch_ids: Collection[str] = ()
) -> DataFrame:
    """Count rows per batch, with one count column named after each table. Reads only `batch_id`."""
    return sum_by_batch(
        [df.select("batch_id", F.lit(1).alias(name)) for name, df in tables.items()],
        batch_ids,
    )


def sum_by_batch(
    tables: Collection[DataFrame], batch_ids: Collection[str] = ()
) -> DataFrame:
    """Group the tables by `batch_id` and sum every other column, using one shuffle and no join.

    Null sums become 0. Ids in `batch_ids` get a row even if they appear in no table.
    """
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )
    if batch_ids:
        combined_df = combined_df.unionByName(
            create_batch_ids_df(combined_df.sparkSession, batch_ids),
            allowMissingColumns=True,
        )
    sum_exprs = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in combined_df.columns
        if name != "batch_id"
    )
    return combined_df.groupBy("batch_id").agg(*sum_exprs)
