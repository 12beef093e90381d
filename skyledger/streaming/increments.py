"""Write micro-batches to a table without accumulating partitions and small files.

Each micro-batch appends files to its daily partitions. Once a partition has many small files, the next micro-batch
that writes to it compacts it.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.logic import is_one_of
from skyledger.sources.warehouse import Table

SMALL_FILE_BYTES = 4 * 2**20
MAX_SMALL_FILES = 64


def add_increment(
    table: Table,
    rows: DataFrame,
    epoch: int,
    partitions: Collection[str],
    most_small_files: int = MAX_SMALL_FILES,
) -> None:
    """Write `rows` tagged with their `epoch`. All rows must belong to `partitions`.

    The write is idempotent: a replayed micro-batch replaces the full or partial output of the earlier attempt.
    """
    rows = rows.withColumn("epoch", F.lit(epoch)).select(*table.spec.columns)
    file_sizes = table.file_sizes(partitions)
    partitions_to_rewrite = {
        partition
        for partition in file_sizes
        if needs_compaction(file_sizes[partition], most_small_files)
    }
    if file_sizes:
        partitions_to_rewrite.update(
            table.partitions_of(table.read(file_sizes).filter(F.col("epoch") == epoch))
        )
    if not partitions_to_rewrite:
        table.append(rows)
        return
    (partition_col,) = table.spec.partitions
    incoming_df = rows.withColumn(partition_col.name, partition_col.value())
    needs_rewrite = is_one_of(partition_col.name, partitions_to_rewrite)
    existing_df = table.read(partitions_to_rewrite).filter(F.col("epoch") != epoch)
    table.replace(
        existing_df.union(incoming_df.filter(needs_rewrite).select(*rows.columns)),
        partitions_to_rewrite,
    )
    if not partitions_to_rewrite.issuperset(partitions):
        table.append(incoming_df.filter(~needs_rewrite))


def needs_compaction(
    file_sizes: Sequence[int], most_small_files: int = MAX_SMALL_FILES
) -> bool:
    """Return whether a partition has many small files and opening them costs more than reading all its data.

    Opening a file is estimated to cost as much as reading `SMALL_FILE_BYTES`, so larger partitions are compacted
    less often.
    """
    small_file_count = sum(size < SMALL_FILE_BYTES for size in file_sizes)
    return (
        small_file_count >= most_small_files
        and small_file_count * SMALL_FILE_BYTES > sum(file_sizes)
    )
