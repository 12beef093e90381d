"""The landing folder for the provider's raw JSON documents, partitioned by batch.

To avoid the small files problem, documents are packed into JSON Lines files, which Spark can
split and read with a nested schema. Each line represents one raw file:

    {"file_name": "...", "modified_at": "...", "request_id": 7, "document": {"location": {...}, "current": {...}}}

Content that is not a single JSON object, or that would be parsed incorrectly, is stored verbatim in `other_text`.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions import json_text
from skyledger.schema import BATCH_ID_SCHEMA, DOCUMENT_SCHEMA
from skyledger.sources import tables
from skyledger.sources.warehouse import Warehouse

_METADATA_SCHEMA = {
    "file_name": "string",
    "modified_at": "timestamp_ntz",
    "request_id": "bigint",
}
_FILE_NAME_PATTERN = rf'\A\{{"file_name":({json_text.STRING_PATTERN})'
_OTHER_TEXT_SCHEMA = {"other_text": "string"}
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_READ_OPTIONS = _TIMESTAMP_OPTIONS | json_text.STRICT_OPTIONS


class LandingFolder:
    """Reads and writes raw documents in a warehouse's landing folder."""

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.table(tables.LANDING)

    def batch_ids(self, among: Collection[str] | None = None) -> set[str]:
        """Return the IDs of batches with landed files, optionally restricted to those in `among`."""
        return self._table.partitions(among)

    def land(self, files: DataFrame, batch_ids: Collection[str]) -> None:
        """Upsert files into the given batches, keyed on file name.

        Each row needs a `batch_id` and the `document` text, plus any applicable metadata or `other_text` columns.
        """
        envelope_columns = [
            name
            for name in _METADATA_SCHEMA | _OTHER_TEXT_SCHEMA
            if name in files.columns
        ]
        envelope = F.to_json(F.struct(*envelope_columns), _TIMESTAMP_OPTIONS)
        with_document = json_text.with_member(
            envelope, "document", json_text.remove_line_breaks(F.col("document"))
        )
        lines = files.select(
            F.coalesce(with_document, envelope).alias("line"), "batch_id"
        )
        self._table.upsert(
            lines, [F.regexp_extract("line", _FILE_NAME_PATTERN, 1)], within=batch_ids
        )

    def lines(self, batch_ids: Collection[str] | None = None) -> DataFrame:
        """Read one unparsed `line` per landed file. This is the cheapest way to count files."""
        return self._table.read(batch_ids)

    def files(self, batch_ids: Collection[str] | None = None) -> DataFrame:
        """Read the landed files with their `content` as a string."""
        schema = (
            _METADATA_SCHEMA
            | {"document": "string"}
            | _OTHER_TEXT_SCHEMA
            | BATCH_ID_SCHEMA
        )
        landed = self._table.read_as("json", schema, batch_ids, _READ_OPTIONS)
        return landed.select(
            *_METADATA_SCHEMA,
            F.coalesce("document", "other_text").alias("content"),
            "batch_id",
        )

    def documents(self, batch_ids: Collection[str] | None = None) -> DataFrame:
        """Read each landed file's `document` using the nested schema, or its `other_text` if it has no document."""
        return self._table.read_as(
            "json",
            {"document": DOCUMENT_SCHEMA} | _OTHER_TEXT_SCHEMA | BATCH_ID_SCHEMA,
            batch_ids,
            _READ_OPTIONS,
        )
