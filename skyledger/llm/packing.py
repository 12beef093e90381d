"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence length."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from skyledger.llm.batches import from_byte_buffer, sizes_to_offsets, rebatch_by_bytes
from skyledger.llm.bin_completion import pack_by_bin_completion
from skyledger.llm.corpus import (
    document_id,
    repartition_for_parallelism,
    sanitized_text,
)
from skyledger.llm.tokenizer import BATCH_BYTES, Tokenizer
from skyledger.scratch import materialize

# Target number of pieces per packing group. Each group rounds up to whole sequences, so small groups add a few extra.
PIECES_PER_GROUP = 20_000
# Search budget for improving on the best-fit packing.
STEPS_PER_PIECE = 40

_ID_TYPE = np.dtype("<u4")
_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_MIN_STEPS = 100_000


def split_into_pieces(
    documents: DataFrame, tokenizer: Tokenizer, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split it into pieces of `capacity` tokens; the first may be shorter.

    Each piece has a `doc_id`, a zero-based `piece` index, its `start` offset in the document, its `length`, and its token
    `ids` as little-endian uint32. Null or empty text yields one piece containing only `eos_id`. Duplicate rows and rows
    with a null ID are processed like any other.
    """
    if capacity < 1:
        raise ValueError("A sequence must have room for a token")
    get_tokenizer = tokenizer.for_tasks(documents.sparkSession)

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = get_tokenizer().encode(batch["text"])
        ids = np.insert(ids, offsets[1:], eos_id).astype(_ID_TYPE, copy=False)
        sizes = np.diff(offsets) + 1
        piece_counts = -(-sizes // capacity)
        row_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = (
            np.arange(len(row_indices)) - sizes_to_offsets(piece_counts)[row_indices]
        )
        end = (
            sizes[row_indices]
            - (piece_counts[row_indices] - 1 - piece_indices) * capacity
        )
        start = np.maximum(end - capacity, 0)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": from_byte_buffer(
                    ids, sizes_to_offsets(end - start) * _ID_TYPE.itemsize
                ),
            }
        )

    texts = documents.select(document_id(), sanitized_text())
    return texts.mapInArrow(
        lambda batches: map(split_batch, rebatch_by_bytes(batches, BATCH_BYTES)),
        _PIECE_SCHEMA,
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    pieces_per_group: int = PIECES_PER_GROUP,
    steps_per_piece: int = STEPS_PER_PIECE,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence. `length` must be between 1 and `capacity`.

    Full-length pieces are already complete sequences and skip the shuffle. The rest are hashed, regardless of content,
    into groups of about `pieces_per_group`, each packed by bin completion. A group that exhausts its search budget keeps
    the best packing found, so every piece is assigned. Pieces of equal length are assigned in their stored order.

    Existing `sequence_id` and `offset` columns are replaced, and all others pass through. Drop `ids` first if only the
    layout is needed.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length = length.otherwise(
        F.raise_error(f"The length of a piece must be from 1 to {capacity}")
    ).alias("length")
    key = F.monotonically_increasing_id().alias("key")
    keyed_pieces = materialize(pieces.select(F.struct("*").alias("row"), length, key))
    full_pieces = keyed_pieces.filter(F.col("length") == capacity)
    partial_pieces = keyed_pieces.filter(F.col("length") < capacity)
    num_groups = max(1, -(-partial_pieces.count() // pieces_per_group))

    output_schema = StructType(
        [
            keyed_pieces.schema["row"],
            *(StructField(name, LongType()) for name in ("sequence_id", "offset")),
        ]
    )
    packed = (
        repartition_for_parallelism(
            partial_pieces.withColumn("group", F.pmod(F.xxhash64("key"), num_groups)),
            "group",
        )
        .groupBy("group")
        .applyInArrow(
            lambda group: _pack_group(group, capacity, steps_per_piece), output_schema
        )
    )
    full_sequences = full_pieces.select(
        "row",
        F.col("key").alias("sequence_id"),
        F.lit(0).cast("bigint").alias("offset"),
    )
    return packed.unionByName(full_sequences).select("row.*", "sequence_id", "offset")


def _pack_group(group: pa.Table, capacity: int, steps_per_piece: int) -> pa.Table:
    """Pack one group, independently of input row order. Each sequence uses the key of its first piece as its ID."""
    keys = group["key"].to_numpy()
    lengths = group["length"].to_pylist()
    unassigned_by_length = defaultdict(list)
    for row_index in np.argsort(-keys).tolist():
        unassigned_by_length[lengths[row_index]].append(row_index)
    sequence_ids, offsets = np.empty((2, len(group)), np.int64)
    for sizes in pack_by_bin_completion(
        lengths, capacity, max(_MIN_STEPS, steps_per_piece * len(group))
    ):
        sequence_id = keys[unassigned_by_length[sizes[0]][-1]]
        offset = 0
        for size in sizes:
            row_index = unassigned_by_length[size].pop()
            sequence_ids[row_index], offsets[row_index] = sequence_id, offset
            offset += size
    return pa.table(
        {"row": group["row"], "sequence_id": sequence_ids, "offset": offsets}
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated `ids`, plus its pieces' `doc_ids` and `lengths` for masking."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )
