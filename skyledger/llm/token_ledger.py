"""Token totals by source, language and tokenizer version, updated incrementally without recounting the corpus.

Each batch of changes produces signed delta entries: positive for an insert, negative for a delete and both for an
update. The new totals are the previous totals plus the deltas. Entries and totals are written to a new folder that only
becomes visible once the commit log references it, so a partially failed batch has no effect and can be retried.

Periodically, a commit also compacts all entries into a snapshot of per-document balances. Later commits read only that
snapshot and the batches after it, regardless of the length of the history.
"""

import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.batches import rebatch_by_bytes
from skyledger.llm.corpus import document_id, text_hash, sanitized_text
from skyledger.llm.tokenizer import BATCH_BYTES, Tokenizer
from skyledger.operators.groups import max_row_per_key
from skyledger.schema import to_ddl
from skyledger.scratch import resolve_hadoop_path, temporary_table

# Maximum number of batches between snapshots.
SNAPSHOT_INTERVAL = 64

_GROUP_FIELDS = dict.fromkeys(("source", "lang", "tokenizer_version"), "string")
_METRIC_FIELDS = dict.fromkeys(("n_documents", "n_tokens", "n_bytes"), "bigint")
_TOTAL_FIELDS = _GROUP_FIELDS | _METRIC_FIELDS
_ENTRY_FIELDS = {"doc_id": "bigint", "text_hash": "bigint"} | _TOTAL_FIELDS
_COMMIT_FIELDS = {
    "sequence": "bigint",
    "batch_id": "string",
    "folder": "string",
    "settled": "boolean",
}
_CONTENT_COLUMNS = ("text_hash", "source", "lang")


class TokenLedger:
    """A token ledger stored under `root`. Concurrent writers are not supported."""

    def __init__(
        self, spark: SparkSession, root: str, snapshot_interval: int = SNAPSHOT_INTERVAL
    ):
        self._spark = spark
        self._root = root.rstrip("/")
        self._settle_every = snapshot_interval

    def batches(self) -> list[str]:
        """Return the committed batch ids in commit order."""
        return list(self._folders())

    def totals(self, as_of: str | None = None) -> DataFrame:
        """Return `n_documents`, `n_tokens` and `n_bytes` per non-empty group after batch `as_of` (default: latest)."""
        folders = self._folders()
        return self._read(
            "totals",
            _TOTAL_FIELDS,
            list(folders.values())[-1:] if as_of is None else [folders[as_of]],
        )

    def entries(self, batch_id: str) -> DataFrame:
        """Return a batch's per-document delta entries."""
        return self._read("entries", _ENTRY_FIELDS, [self._folders()[batch_id]])

    def commit(
        self,
        batch_id: str,
        changes: DataFrame,
        tokenizers: Sequence[Tokenizer],
        deleted: Column | bool = False,
        revision: Column | int = 0,
    ) -> bool:
        """Apply rows of `doc_id`, `text`, `source` and `lang`. If already committed, return False without reading them.

        Each row upserts its document, or deletes it if `deleted` is true. Tokens are counted with each of the
        `tokenizers`. Counts from other versions are kept if text, source and language are unchanged, and retracted
        otherwise. Deleting an unknown document or resubmitting an unchanged one is a no-op.

        Rows are deduplicated by id, preferring the highest `revision`, then deletes, then the longer text. Rows with a
        null id are all counted and cannot be changed later. A null text counts as a document with no tokens, and a null
        source or language forms its own group. Empty batches are also committed.
        """
        commits = self._commits()
        if any(commit.batch_id == batch_id for commit in commits):
            return False
        folder = uuid.uuid4().hex
        folders = [commit.folder for commit in commits]
        n_compacted = max(
            (commit.sequence + 1 for commit in commits if commit.settled), default=0
        )
        balances = self._read("balances", _ENTRY_FIELDS, folders[:n_compacted][-1:])
        history = balances.union(
            self._read("entries", _ENTRY_FIELDS, folders[n_compacted:])
        )
        by_version = {tokenizer.version: tokenizer for tokenizer in tokenizers}
        with temporary_table(
            _with_token_counts(changes, list(by_version.values()), deleted, revision)
        ) as token_counts:
            _build_delta_entries(token_counts, list(by_version), history).write.parquet(
                self._path(folder, "entries")
            )
        old_totals = self._read("totals", _TOTAL_FIELDS, folders[-1:])
        entries = self._read("entries", _ENTRY_FIELDS, [folder])
        _sum_metrics(old_totals.union(entries.select(*_TOTAL_FIELDS))).write.parquet(
            self._path(folder, "totals")
        )
        if should_snapshot := len(commits) + 1 - n_compacted >= self._settle_every:
            _compute_balances(history.union(entries)).write.parquet(
                self._path(folder, "balances")
            )
        values = map(F.lit, (len(commits), batch_id, folder, should_snapshot))
        log_columns = (
            value.cast(sql_type).alias(column)
            for value, (column, sql_type) in zip(values, _COMMIT_FIELDS.items())
        )
        self._spark.range(1, numPartitions=1).select(*log_columns).write.mode(
            "append"
        ).parquet(f"{self._root}/log")
        return True

    def _commits(self) -> list[Row]:
        """Collect the commit log in order. It has only one row per batch, regardless of batch size."""
        file_system, log_path = resolve_hadoop_path(self._spark, f"{self._root}/log")
        if not file_system.exists(log_path):
            return []
        commits = (
            self._spark.read.schema(to_ddl(_COMMIT_FIELDS))
            .parquet(f"{self._root}/log")
            .collect()
        )
        if len({commit.sequence for commit in commits}) < len(commits):
            raise RuntimeError(
                f"Two writers have committed to {self._root} at the same time"
            )
        return sorted(commits)

    def _folders(self) -> dict[str, str]:
        return {commit.batch_id: commit.folder for commit in self._commits()}

    def _path(self, folder: str, table: str) -> str:
        return f"{self._root}/batches/{folder}/{table}"

    def _read(
        self, table: str, schema: dict[str, str], folders: list[str]
    ) -> DataFrame:
        return self._spark.read.schema(to_ddl(schema)).parquet(
            *(self._path(folder, table) for folder in folders)
        )


def _with_token_counts(
    changes: DataFrame,
    tokenizers: list[Tokenizer],
    deleted: Column | bool,
    revision: Column | int,
) -> DataFrame:
    """Replace each change's text with a `tokens` array holding one token count per tokenizer."""
    is_deleted = F.coalesce(F.lit(deleted), F.lit(False))
    texts = changes.select(
        document_id(),
        text_hash(),
        *(F.col(name).cast("string").alias(name) for name in ("source", "lang")),
        is_deleted.alias("deleted"),
        F.lit(revision).alias("revision"),
        F.octet_length(sanitized_text()).cast("bigint").alias("n_bytes"),
        F.when(is_deleted, "").otherwise(sanitized_text()).alias("text"),
    )
    task_tokenizers = [
        tokenizer.for_tasks(changes.sparkSession) for tokenizer in tokenizers
    ]

    def count_tokens(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = np.array(
            [
                np.diff(tokenizer().encode(batch["text"])[1])
                for tokenizer in task_tokenizers
            ],
            np.int64,
        )
        tokens = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(tokenizers), counts.T.ravel()
        )
        return batch.drop_columns("text").append_column("tokens", tokens)

    schema = (
        texts.drop("text")
        .withColumn("tokens", F.lit(None).cast("array<bigint>"))
        .schema
    )
    return texts.mapInArrow(
        lambda batches: map(count_tokens, rebatch_by_bytes(batches, BATCH_BYTES)),
        schema,
    )


def _build_delta_entries(
    token_counts: DataFrame, versions: list[str], history: DataFrame
) -> DataFrame:
    """Build a batch's delta entries, sorted by id so later batches can skip data outside their own id range."""
    has_id = F.col("doc_id").isNotNull()
    latest = max_row_per_key(
        token_counts.filter(has_id),
        ["doc_id"],
        ["revision", "deleted", "n_bytes", *_CONTENT_COLUMNS],
    )
    counts_by_version = F.map_from_arrays(
        F.lit(versions).cast("array<string>"), "tokens"
    )
    additions = (
        latest.unionByName(token_counts.filter(~has_id))
        .filter(~F.col("deleted"))
        .select(
            "*",
            F.explode(counts_by_version).alias("tokenizer_version", "n_tokens"),
            F.lit(1).alias("n_documents"),
        )
    )
    min_id, max_id = token_counts.agg(F.min("doc_id"), F.max("doc_id")).first()
    is_changed = F.col("deleted") | (F.struct(*_CONTENT_COLUMNS) != F.col("content"))
    retractions = (
        history.filter(F.col("doc_id").between(F.lit(min_id), F.lit(max_id)))
        .join(
            latest.select(
                "doc_id", "deleted", F.struct(*_CONTENT_COLUMNS).alias("content")
            ),
            "doc_id",
        )
        .filter(is_changed | F.col("tokenizer_version").isin(versions))
        .withColumns({name: -F.col(name) for name in _METRIC_FIELDS})
    )
    return _sum_metrics(
        additions.select(*_ENTRY_FIELDS).union(retractions.select(*_ENTRY_FIELDS))
    ).sortWithinPartitions("doc_id")


def _compute_balances(entries: DataFrame) -> DataFrame:
    """Compute net balances for documents that can still change (non-null ids), range-partitioned by id."""
    balances = _sum_metrics(
        entries.filter(F.col("doc_id").isNotNull()).repartitionByRange("doc_id")
    )
    return balances.sortWithinPartitions("doc_id")


def _sum_metrics(df: DataFrame) -> DataFrame:
    """Sum the metrics grouped by all other columns, dropping groups whose document count nets to zero."""
    sums = df.groupBy(*df.drop(*_METRIC_FIELDS).columns).agg(
        *(F.sum(name).alias(name) for name in _METRIC_FIELDS)
    )
    return sums.filter(F.col("n_documents") != 0)
