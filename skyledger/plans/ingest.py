"""Ingest: land the provider's responses as raw JSON documents, one per location and batch."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.batches import count_by_batch, filter_by_batch_ids
from skyledger.operators.documents import (
    get_latest_documents,
    split_json_objects,
    with_batch_id,
)
from skyledger.plans.audit import audited
from skyledger.sources.landing import LandingFolder
from skyledger.sources.warehouse import Warehouse


def ingest_responses(
    warehouse: Warehouse, responses_df: DataFrame, batch_ids: Collection[str]
) -> None:
    """Land the latest usable response per location in each given batch, skipping failed and empty responses."""
    _land_documents(
        warehouse,
        get_latest_documents(filter_by_batch_ids(responses_df, batch_ids)),
        batch_ids,
    )


def ingest_files(
    warehouse: Warehouse, files_df: DataFrame, batch_ids: Collection[str]
) -> None:
    """Land documents from a collector's saved files, including malformed ones. Files outside these batches are skipped."""
    _land_documents(
        warehouse,
        split_json_objects(filter_by_batch_ids(with_batch_id(files_df), batch_ids)),
        batch_ids,
    )


def _land_documents(
    warehouse: Warehouse, documents_df: DataFrame, batch_ids: Collection[str]
) -> None:
    """Write documents to the landing folder. Audit counts are read back from the folder, not taken from the input."""
    with audited(warehouse, "ingest", batch_ids) as attempt:
        landing = LandingFolder(warehouse)
        landing.land(documents_df, batch_ids)
        attempt.record(
            count_by_batch({"landed": landing.lines(batch_ids)}, batch_ids),
            rows_processed=F.col("landed"),
        )
