"""Monitor the run audit stream and report late or unfinished runs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.functions.clock import hours_interval
from skyledger.operators.attempts import is_successful_load
from skyledger.sources.warehouse import Warehouse
from skyledger.streaming import tables
from skyledger.streaming.runner import create_checkpointed_writer

BATCH_INTERVAL_HOURS = 1


def track_runs(warehouse: Warehouse, audit: DataFrame) -> DataStreamWriter:
    """Pair each run's first ingest with its first successful load, regardless of arrival order."""
    is_ingest = F.col("phase") == "ingest"
    events = audit.filter(is_ingest | is_successful_load()).select(
        "collector_id",
        "batch_id",
        F.when(is_ingest, F.col("start_time")).alias("started_at"),
        F.when(~is_ingest, F.col("end_time")).alias("loaded_at"),
    )
    return create_checkpointed_writer(warehouse, events, "track_runs").foreachBatch(
        partial(absorb_run_events, warehouse)
    )


def absorb_run_events(warehouse: Warehouse, events: DataFrame, epoch: int) -> None:
    """Process one micro-batch of `track_runs`. Only the earliest timestamps are kept, so duplicate events are harmless."""
    runs_table = warehouse.table(tables.RUNS)
    run_status = (
        F.when(F.col("loaded_at").isNull(), "unfinished")
        .when(
            F.col("loaded_at") - F.col("started_at")
            <= hours_interval(BATCH_INTERVAL_HOURS),
            "on_time",
        )
        .when(F.col("started_at").isNotNull(), "late")
    )
    runs_table.overwrite(
        events.unionByName(
            runs_table.read(runs_table.partitions_of(events)).drop("verdict")
        )
        .groupBy("collector_id", "batch_id")
        .agg(
            F.min("started_at").alias("started_at"),
            F.min("loaded_at").alias("loaded_at"),
        )
        .withColumn("verdict", run_status)
    )


def read_run_results(warehouse: Warehouse) -> DataFrame:
    """Read the runs with a known start time. A load that arrives before its ingest is stored with a null `verdict`."""
    return warehouse.table(tables.RUNS).read().filter(F.col("started_at").isNotNull())
