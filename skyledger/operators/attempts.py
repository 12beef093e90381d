"""Predicates on the run audit table, where each row records one attempt at one phase of a run."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schema import FAILED, SUCCESS

# A run is identified by its collector and batch.
RUN_KEY = ("collector_id", "batch_id")


def has_error() -> Column:
    return F.col("error_message").isNotNull() & (F.col("error_message") != "")


def is_successful_load() -> Column:
    return (F.col("phase") == "load") & (F.col("status") == SUCCESS)


def is_check_with_violations() -> Column:
    """Return whether a data quality check finished and quarantined rows, which is audited as failed with no error."""
    return (F.col("phase") == "dq") & (F.col("status") == FAILED) & ~has_error()


def is_phase_complete() -> Column:
    """Return whether the phase is complete, so a restart can resume from the next phase.

    An ingest that wrote no rows must be retried. A data quality check is complete even if it found invalid rows.
    """
    succeeded = F.col("status") == SUCCESS
    return (
        F.when(
            F.col("phase") == "ingest",
            succeeded & F.coalesce(F.col("rows_processed") > 0, F.lit(True)),
        )
        .when(F.col("phase") == "dq", ~has_error())
        .otherwise(succeeded)
    )
