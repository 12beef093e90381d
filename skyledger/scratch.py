"""Scratch space on shared cluster storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Identifies the files created by this process, which are the only ones it may delete.
_PROCESS_TOKEN = uuid.uuid4().hex[:12]


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="skyledger-"))
    return sc.getCheckpointDir()


def _get_process_scratch_dir(spark: SparkSession) -> str:
    return f"{_get_checkpoint_dir(spark)}/skyledger-{_PROCESS_TOKEN}"


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this process's scratch directory, which is deleted on application exit."""
    root = _get_process_scratch_dir(spark)
    file_system, path = resolve_hadoop_path(spark, root)
    if not file_system.exists(path):
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
    return f"{root}/{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, to truncate its lineage and survive executor loss."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table on context exit so long-running streams do not accumulate files."""
    table_dir = new_scratch_path(rows.sparkSession, "rows")
    try:
        yield _write_and_read_back(rows, table_dir)
    finally:
        file_system, path = resolve_hadoop_path(rows.sparkSession, table_dir)
        file_system.delete(path, True)


def _write_and_read_back(rows: DataFrame, table_dir: str) -> DataFrame:
    rows.write.parquet(table_dir)
    return rows.sparkSession.read.schema(rows.schema).parquet(table_dir)
