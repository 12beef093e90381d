"""Run auditing: every phase attempt writes one audit row per batch, whether it succeeds or fails."""

import logging
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import timestamp_literal, utc_now
from skyledger.operators.batches import create_batch_ids_df
from skyledger.schema import FAILED, SUCCESS
from skyledger.sources import tables
from skyledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class PhaseAttempt:
    """A single attempt at a pipeline phase. The start time is captured on creation; all times are UTC."""

    def __init__(self, warehouse: Warehouse, phase: str):
        self.warehouse, self.phase = warehouse, phase
        self.started_at = utc_now()

    def record(
        self,
        batches_df: DataFrame,
        *,
        succeeded: Column | bool = True,
        rows_processed: Column | int = 0,
        dq_passed: Column | bool | None = None,
        error: Column | str | None = None,
    ) -> None:
        """Append an audit row for each row of `batches_df`. The other arguments may reference its columns."""
        ended_at = max(self.started_at, utc_now())
        audit_table = self.warehouse.table(tables.AUDIT)
        audit_df = batches_df.withColumns(
            {
                "phase": F.lit(self.phase),
                "start_time": timestamp_literal(self.started_at),
                "end_time": timestamp_literal(ended_at),
                "status": F.when(F.lit(succeeded), SUCCESS).otherwise(FAILED),
                "rows_processed": F.lit(rows_processed),
                "dq_passed": F.lit(dq_passed).cast("boolean"),
                "error_message": F.nullif(F.lit(error).cast("string"), F.lit("")),
                "inserted_at": timestamp_literal(max(ended_at, utc_now())),
            }
        )
        # There is only one row per batch, so write a single file.
        audit_table.append(audit_df.coalesce(1))
        log.info("%s ended after %s", self.phase, ended_at - self.started_at)


@contextmanager
def audited(
    warehouse: Warehouse, phase: str, batch_ids: Collection[str]
) -> Iterator[PhaseAttempt]:
    """Yield a phase attempt. If the block raises, record all its batches as failed and re-raise."""
    log.info("%s of %d batches begins", phase, len(batch_ids))
    attempt = PhaseAttempt(warehouse, phase)
    try:
        yield attempt
    except Exception as error:
        try:
            attempt.record(
                create_batch_ids_df(warehouse.spark, batch_ids),
                succeeded=False,
                dq_passed=False if phase == "dq" else None,
                error=f"{type(error).__name__}: {error}",
            )
        except Exception:
            log.exception("The failure of %s could not be audited", phase)
        raise
