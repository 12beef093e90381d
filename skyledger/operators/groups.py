"""Per-group operations that stay distributed under heavy data skew."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.logic import all_of, condition_labels

# Maximum range length that one input row is exploded to without repartitioning.
RANGE_CHUNK_SIZE = 10_000

# Target and maximum number of groups per task in `aggregate_high_cardinality`.
GROUPS_PER_TASK = 250_000
MOST_GROUPS_PER_TASK = 1_000_000
# Above this partition count Spark buffers shuffle writes, so fill these partitions before adding more.
_MAX_UNBUFFERED_PARTITIONS = 200
# Buckets are hash-partitioned, so an even distribution needs many buckets per partition.
_BUCKETS_PER_PARTITION = 256
# Bucket counts for skew detection: per table in `repartition_by_keys` and per day in `aggregate_by_day`.
_BUCKETS_PER_TABLE = 16_384
_BUCKETS_PER_DAY = 2048
# Skew threshold for a bucket, as a fraction of `GROUPS_PER_TASK`, when a task runs several operations on its rows.
_SKEWED_BUCKET_FRACTION = 1 / 8


def collect_distinct_values(rows: DataFrame, value: Column) -> list[str]:
    """Collect a column's distinct values as sorted strings.

    Intended for partition columns, such as batch ids or days, whose cardinality grows with time rather than row count.
    """
    return sorted(
        row[0] for row in rows.select(value.cast("string")).distinct().collect()
    )


def fingerprint(rows: DataFrame) -> Column:
    """Hash all columns of a flat DataFrame, so duplicate rows get the same hash."""
    # Adding zero normalizes -0.0 to 0.0, matching deduplication semantics.
    return F.xxhash64(
        *(
            F.col(name) + 0.0 if dtype == "double" else F.col(name)
            for name, dtype in rows.dtypes
        )
    )


def compute_num_partitions(spark: SparkSession, count: int, per_task: float) -> int:
    """Return the partition count for `count` rows, targeting `per_task` rows each while the shuffle is unbuffered."""
    target_partitions = min(ceil(count / per_task), _MAX_UNBUFFERED_PARTITIONS)
    return max(
        target_partitions,
        ceil(count / MOST_GROUPS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )


def aggregate_high_cardinality(
    rows: DataFrame,
    keys: Sequence[str],
    *agg_exprs: Column,
    most_groups: int | None = None,
    dealt: bool = False,
) -> DataFrame:
    """Run `groupBy(keys).agg(agg_exprs)` in bounded memory on materialized data with nearly unique keys.

    By default Spark partially aggregates each input split, which saves little here and holds the whole split in memory
    at about 20 times its Parquet size. Instead, rows are first repartitioned by a hash bucket of their keys.
    Only skewed buckets are still partially aggregated before the shuffle, so no task receives all rows of a hot key.

    Triggers an eager count unless `most_groups` is given, and scans a large table once more to find skewed buckets.
    Set `dealt` if `repartition_by_keys` has already partitioned the rows by a subset of the keys, to skip the shuffle.
    """
    if dealt:
        # With no aggregates a sort is enough. It buffers rows once, while partial and final aggregation do so twice.
        return (
            rows.groupBy(*keys).agg(*agg_exprs)
            if agg_exprs
            else max_row_per_key(rows.select(*keys), keys, keys[:1])
        )
    max_groups = rows.count() if most_groups is None else most_groups
    if max_groups <= MOST_GROUPS_PER_TASK:
        return rows.groupBy(*keys).agg(*agg_exprs)
    num_partitions = compute_num_partitions(
        rows.sparkSession, max_groups, GROUPS_PER_TASK
    )
    bucketed_df = rows.withColumn(
        "_bucket",
        F.pmod(
            fingerprint(rows.select(*keys)), num_partitions * _BUCKETS_PER_PARTITION
        ),
    )
    skewed_buckets_df = (
        bucketed_df.groupBy("_bucket").count().filter(F.col("count") > GROUPS_PER_TASK)
    )
    is_skewed = F.col("_bucket").isin([row[0] for row in skewed_buckets_df.collect()])
    unskewed_agg_df = (
        bucketed_df.filter(~is_skewed)
        .repartition(num_partitions, "_bucket")
        .groupBy("_bucket", *keys)
        .agg(*agg_exprs)
    )
    return unskewed_agg_df.drop("_bucket").unionByName(
        bucketed_df.filter(is_skewed).groupBy(*keys).agg(*agg_exprs)
    )


def repartition_by_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Repartition materialized data by `keys`, so later groupings that include them need no further shuffle.

    The keys are scanned once up front. Skewed buckets would overload a task, so their rows are not repartitioned.
    Returns the repartitioned rows and the skewed rows, the latter being None if there are none.
    """
    bucket = F.pmod(fingerprint(rows.select(*keys)), _BUCKETS_PER_TABLE)
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    row_count = sum(bucket_sizes.values())
    skew_threshold = (
        row_count / _BUCKETS_PER_TABLE + GROUPS_PER_TASK * _SKEWED_BUCKET_FRACTION
    )
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    # Halve the target partition size because each task runs several aggregations.
    num_partitions = compute_num_partitions(
        rows.sparkSession, row_count, GROUPS_PER_TASK / 2
    )
    is_skewed = bucket.isin(skewed_buckets)
    return rows.filter(~is_skewed).repartition(num_partitions, *keys), (
        rows.filter(is_skewed) if skewed_buckets else None
    )


def deduplicate_rows(rows: DataFrame, *, dealt: bool = False) -> DataFrame:
    """Deduplicate materialized data in bounded memory. Hashing only co-locates duplicates; all columns are compared."""
    if dealt:
        return aggregate_high_cardinality(rows, rows.columns, dealt=True)
    return aggregate_high_cardinality(
        rows, rows.columns, F.count("*").alias("_copies")
    ).drop("_copies")


def aggregate_by_day(
    rows: DataFrame, date: Column, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Run `groupBy(keys).agg(agg_exprs)` in one shuffle that also clusters the result for a date-partitioned table.

    The keys must determine `date`, which must not be null. They are scanned once up front to choose each day's
    partition count. Skewed buckets are partially aggregated before a separate shuffle and clustered afterwards,
    so no task receives all rows of a hot key.
    """
    day = F.unix_date(date)
    key_hash = fingerprint(rows.select(*keys))
    bucket = day.cast("bigint") * _BUCKETS_PER_DAY + F.pmod(key_hash, _BUCKETS_PER_DAY)
    is_large = F.col("count") > GROUPS_PER_TASK * _SKEWED_BUCKET_FRACTION
    unskewed_count = F.sum(F.when(is_large, 0).otherwise(F.col("count"))).alias("size")
    skewed_buckets = F.collect_list(F.when(is_large, F.col("bucket"))).alias("crowded")
    day_stats = (
        rows.groupBy(day.alias("day"), bucket.alias("bucket"))
        .count()
        .groupBy("day")
        .agg(unskewed_count, skewed_buckets)
        .collect()
    )
    if not day_stats:
        return rows.groupBy(*keys).agg(*agg_exprs)

    is_skewed = bucket.isin(
        [bucket_id for row in day_stats for bucket_id in row.crowded]
    )
    num_partitions, partition_id = _assign_day_partitions(
        {row.day: row.size for row in day_stats}, day, key_hash
    )
    partitioned_df = (
        rows.filter(~is_skewed)
        .withColumn("_task", partition_id)
        .repartitionById(num_partitions, "_task")
    )
    unskewed_agg_df = (
        partitioned_df.groupBy(*keys, "_task").agg(*agg_exprs).drop("_task")
    )
    skewed_agg_df = rows.filter(is_skewed).groupBy(*keys).agg(*agg_exprs)
    return unskewed_agg_df.unionByName(
        skewed_agg_df.withColumn("_day", day).hint("rebalance", "_day").drop("_day")
    )


def _assign_day_partitions(
    day_sizes: Mapping[int, int], day: Column, key_hash: Column
) -> tuple[int, Column]:
    """Return the total partition count and a partition id expression that gives each day its own partitions."""
    # Rounding up can add a partition per day, so leave headroom to avoid triggering a buffered shuffle.
    partition_budget = max(
        _MAX_UNBUFFERED_PARTITIONS - len(day_sizes), _MAX_UNBUFFERED_PARTITIONS // 2
    )
    # Halve the target partition size because each task sorts twice: once to aggregate and once to write.
    rows_per_partition = min(
        max(GROUPS_PER_TASK / 2, sum(day_sizes.values()) / partition_budget),
        MOST_GROUPS_PER_TASK,
    )
    partition_counts = [
        max(ceil(size / rows_per_partition), 1) for size in day_sizes.values()
    ]
    *partition_offsets, num_partitions = accumulate(partition_counts, initial=0)

    def lookup_by_day(values: Sequence[int]) -> Column:
        entries = ", ".join(f"{key}, {value}" for key, value in zip(day_sizes, values))
        return F.expr(f"map({entries})")[day]

    return num_partitions, (
        lookup_by_day(partition_offsets)
        + F.pmod(key_hash, lookup_by_day(partition_counts))
    ).cast("int")


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], count: int
) -> DataFrame:
    """Return the top `count` rows per key, numbered from 1 in `ranking`.

    Spark also applies the limit before the shuffle, so each task sends at most `count` rows for a hot key.
    """
    ranking = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("ranking", ranking).filter(F.col("ranking") <= count)


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return each key's row with the greatest values in the `by` columns, compared from left to right."""
    return top_n_per_key(rows, keys, [F.desc(name) for name in by], 1).drop("ranking")


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup table on `join_keys` using null-safe equality.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, which is not true
    of an aggregate on the join keys. A null-safe join uses derived keys, so it always qualifies.
    """
    key_aliases = {key: f"_their_{key}" for key in join_keys}
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return rows.join(
        lookup_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group-level aggregates to each row. `rows` is read twice, so materialize it if it is expensive to compute.

    A window would send a whole group to one task, so groups are partially aggregated before the shuffle and joined back.
    """
    return join_lookup(rows, rows.groupBy(*keys).agg(*agg_exprs), keys)


def most_frequent(value: Column, count: Column) -> Column:
    """Return an aggregate for the mode of pre-counted values, breaking ties by the smallest value."""
    return F.min(F.when(value.isNotNull(), F.struct(-count, value.alias("value"))))[
        "value"
    ]


def explode_labels(
    rows: DataFrame, conditions: Mapping[str, Column], name: str
) -> DataFrame:
    """Explode each row into one row per matching condition, with the condition's label in the column `name`."""
    return rows.withColumn(
        name, F.explode(F.array(*condition_labels(conditions)))
    ).filter(F.col(name).isNotNull())


def explode_range(
    rows: DataFrame,
    first: Column,
    last: Column,
    name: str,
    piece: int = RANGE_CHUNK_SIZE,
) -> DataFrame:
    """Explode each row into one row per integer from `first` to `last` inclusive. Requires `first <= last`.

    Long ranges are split into chunks of size `piece` and repartitioned before being exploded.
    """
    is_short = last - first < piece
    short_ranges_df = rows.filter(is_short).withColumn(
        name, F.explode(F.sequence(first, last))
    )
    chunks_df = rows.filter(~is_short).withColumn(
        name, F.explode(F.sequence(first, last, F.lit(piece)))
    )
    # Set the partition count explicitly, or adaptive query execution would coalesce the still-small partitions.
    chunks_df = chunks_df.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    start = F.col(name)
    return short_ranges_df.unionByName(
        chunks_df.withColumn(
            name, F.explode(F.sequence(start, F.least(start + piece - 1, last)))
        )
    )
