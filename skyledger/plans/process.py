"""Process stage: flatten each batch's landed documents into one Parquet partition of string columns."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.batches import count_by_batch, is_in_batches
from skyledger.operators.documents import flatten_parsed
from skyledger.plans.audit import audited
from skyledger.sources import tables
from skyledger.sources.landing import LandingFolder
from skyledger.sources.warehouse import Warehouse


class UnknownBatchError(LookupError):
    """A batch was asked for that has no flat rows."""


def process_batches(warehouse: Warehouse, batch_ids: Collection[str]) -> None:
    """Flatten the given batches and overwrite their partitions, using a single file scan and no shuffle.

    A batch with no documents is audited as failed and left unchanged.
    """
    with audited(warehouse, "process", batch_ids) as attempt:
        landing = LandingFolder(warehouse)
        processed_table = warehouse.table(tables.PROCESSED)
        landed_ids = landing.batch_ids(among=batch_ids)
        processed_table.replace(
            flatten_parsed(landing.documents(landed_ids)), landed_ids, clustered=True
        )
        has_documents = is_in_batches(landed_ids)
        attempt.record(
            count_by_batch({"flat_rows": processed_table.read(landed_ids)}, batch_ids),
            succeeded=has_documents,
            rows_processed=F.col("flat_rows"),
            error=F.when(
                ~has_documents, F.format_string("Batch %s has no documents", "batch_id")
            ),
        )


def read_batch(warehouse: Warehouse, batch_id: str) -> DataFrame:
    """Read one processed batch for its quality check. If the ID is unknown, audit a failed check and raise."""
    with audited(warehouse, "dq", [batch_id]):
        batch_df = warehouse.table(tables.PROCESSED).read([batch_id])
        if batch_df.isEmpty():
            raise UnknownBatchError(f"Batch {batch_id} has no flat rows")
        return batch_df
