"""Helpers for running streaming jobs and replaying a stored table as a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.scratch import resolve_hadoop_path, new_scratch_path
from skyledger.sources.warehouse import Warehouse

_MIN_ROWS_PER_FILE = 20_000


def create_checkpointed_writer(
    warehouse: Warehouse, stream_df: DataFrame, job_name: str
) -> DataStreamWriter:
    """Create a writer that checkpoints inside the warehouse, since epoch IDs are only meaningful with its tables."""
    return stream_df.writeStream.option(
        "checkpointLocation", warehouse.folder("checkpoints", job_name)
    )


def run_until_caught_up(writer: DataStreamWriter) -> None:
    """Start a job from its checkpoint, process all available data, and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay(
    df: DataFrame, job: Callable[[DataFrame], DataStreamWriter], num_increments: int = 3
) -> None:
    """Replay a stored table through a streaming job in row order, stopping the job after each increment.

    The job resumes from its checkpoint every time, as it would after an outage.
    """
    spark = df.sparkSession
    staging_dir = new_scratch_path(spark, "waiting")
    input_dir = new_scratch_path(spark, "inbox")
    _write_increments(df, num_increments, staging_dir)
    file_system, input_path = resolve_hadoop_path(spark, input_dir)
    file_system.mkdirs(input_path)
    writer = job(
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", "true")
        .parquet(input_dir)
    )
    for index in range(num_increments):
        _, source = resolve_hadoop_path(spark, f"{staging_dir}/increment={index}")
        _, target = resolve_hadoop_path(spark, f"{input_dir}/{index}")
        if file_system.exists(source) and not file_system.rename(source, target):
            raise OSError(f"Could not deliver {source}")
        run_until_caught_up(writer)


def _write_increments(df: DataFrame, num_increments: int, output_dir: str) -> None:
    """Write the rows as contiguous increments of roughly equal size, each in enough files to keep all cores busy."""
    indexed_df = df.withColumn("_position", F.monotonically_increasing_id())
    quantiles = [(index + 1) / num_increments for index in range(num_increments)]
    row_count, upper_bounds = indexed_df.agg(
        F.count("*"), F.percentile_approx("_position", quantiles, 100)
    ).first()
    increment = sum(
        (
            (F.col("_position") > bound).cast("int")
            for bound in (upper_bounds or [])[:-1]
        ),
        F.lit(0),
    )
    rows_per_file = max(
        _MIN_ROWS_PER_FILE,
        row_count // (num_increments * df.sparkSession.sparkContext.defaultParallelism),
    )
    writer = (
        indexed_df.withColumn("increment", increment)
        .drop("_position")
        .write.partitionBy("increment")
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(output_dir)
