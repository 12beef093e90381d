"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002).

Only fingerprints are shuffled, and they are deduplicated before the pair search, so a group of exact duplicates costs
no more to search than a single document.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skyledger.llm.corpus import (
    broadcast_if_small,
    document_id,
    document_join_condition,
    text_hash,
    sanitized_text,
    exclude_documents,
)
from skyledger.llm.popcount_grid import Grid, find_near_pairs
from skyledger.operators.components import connected_components
from skyledger.operators.groups import top_n_per_key, join_lookup, with_group_aggregates
from skyledger.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

_SHINGLE_BATCH_SIZE = 50_000


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as the bitwise majority of the XXH64 hashes of a text's shingles. Ties give a 0 bit.

    Words are split on ASCII whitespace, with A-Z lowercased. Repeated shingles count each time. A text shorter than
    `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle has at least one word")

    @F.arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        values = [
            _fingerprint(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.large_binary())
        ]
        return pa.array(values, pa.int64())

    return fingerprint_udf(text)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).view(np.int64).item()


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    grid: Grid = Grid(),
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Each row has its `doc_id`, `text_hash`, `fingerprint`, `group_size`, `component_id` (the group's smallest id) and
    `is_first`, which is true if the row has that id and the smallest text hash among rows sharing it.
    Null ids sort last, so `component_id` is null only if no member has an id. Texts with no words are linked like
    any others, and duplicate rows always belong to the same group.
    """
    fingerprint = simhash(sanitized_text(), shingle_words).alias("fingerprint")
    fingerprints = materialize(
        documents.select(document_id(), text_hash(), fingerprint)
    )
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "text_hash")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("size")
        )
    )
    components = connected_components(
        materialize(find_near_pairs(nodes, max_distance, grid))
    )

    labeled = nodes.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labeled = labeled.withColumn("component", F.coalesce("component", "fingerprint"))
    groups = with_group_aggregates(
        labeled,
        ["component"],
        F.min("first").alias("head"),
        F.sum("size").alias("group_size"),
    )
    return join_lookup(
        fingerprints,
        groups.select("fingerprint", "head", "group_size"),
        ["fingerprint"],
    ).select(
        *fingerprints.columns,
        "group_size",
        F.col("head.doc_id").alias("component_id"),
        (F.col("head") == sort_key).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    grid: Grid = Grid(),
) -> DataFrame:
    """Keep only the first row of each group from `near_duplicate_groups`, unchanged.

    Ties between rows with the same id and text go to the row whose JSON representation sorts first.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance, grid)
    members = materialize(
        groups.filter("group_size > 1")
        .groupBy("doc_id", "text_hash", "is_first")
        .count()
    )
    deduplicated = exclude_documents(
        documents, members.filter("NOT is_first OR count > 1")
    )
    tied_keys = members.filter("is_first AND count > 1")
    if tied_keys.isEmpty():
        return deduplicated
    tied_keys = broadcast_if_small(tied_keys)
    tied_rows = documents.join(
        tied_keys, document_join_condition(documents, tied_keys), "left_semi"
    )
    tied_rows = tied_rows.select("doc_id", text_hash(), F.struct("*").alias("row"))
    return deduplicated.union(
        top_n_per_key(tied_rows, ["doc_id", "text_hash"], [F.to_json("row")], 1).select(
            "row.*"
        )
    )
