"""Catalog tables under one root directory, and the write operations that the jobs use on them.

These are Spark's native file-based tables. New rows become visible when their job commits, so a lost executor leaves
no partial data in a table. There are no transactions, so each table must have one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.logic import is_one_of, sql_literal
from skyledger.operators.groups import collect_distinct_values, join_lookup
from skyledger.schema import ColumnTypes, to_ddl
from skyledger.scratch import resolve_hadoop_path, new_scratch_path, temporary_table

MAX_ROWS_PER_FILE = 5_000_000
# Up to this many partitions are looked up by name. Larger requests, such as backfills, list all partitions in one call.
_MAX_PARTITION_LOOKUPS = 4

# Spark writes an empty partition value under this name and reads it back as null.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# The scratch warehouses created by this process, which are the only ones it may drop.
_scratch_warehouses: list["Warehouse"] = []


@dataclass(frozen=True)
class Partition:
    """A partition column of a table. If `derive` is set, the column is computed on write and omitted by `read`."""

    name: str
    sql_type: str
    derive: Callable[[], Column] | None = None
    varies_within_write: bool = True

    def value(self) -> Column:
        return self.derive() if self.derive else F.col(self.name)


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, partitioning and storage format."""

    namespace: str
    name: str
    columns: ColumnTypes
    partitions: tuple[Partition, ...] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


def escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Table:
    """A warehouse table. Partitions are identified by the string value of the top-level partition column."""

    def __init__(self, spark: SparkSession, name: str, location: str, spec: TableSpec):
        self.spark = spark
        self.name = name
        self.location = location
        self.spec = spec

    def create(self) -> None:
        """Register the table in the catalog, including any files that an earlier session left at its location."""
        file_system, path = resolve_hadoop_path(self.spark, self.location)
        location_existed = file_system.exists(path)
        file_system.mkdirs(path)
        partition_types = {
            column.name: column.sql_type for column in self.spec.partitions
        }
        options = {
            "partitionOverwriteMode": "dynamic",
            "maxRecordsPerFile": str(MAX_ROWS_PER_FILE),
        }
        options_sql = ", ".join(
            f"{key} {sql_literal(value)}"
            for key, value in {**options, **self.spec.options}.items()
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl({**self.spec.columns, **partition_types})})"
            f" USING {self.spec.format} OPTIONS ({options_sql}) LOCATION {sql_literal(self.location)}"
            + (
                f" PARTITIONED BY ({', '.join(partition_types)})"
                if partition_types
                else ""
            )
        )
        if location_existed and partition_types:
            self.spark.catalog.recoverPartitions(self.name)

    def check_layout(self) -> None:
        """Raise if the existing files are partitioned differently, as the table would silently omit their rows."""
        expected = self.spec.partitions[0].name if self.spec.partitions else ""
        if (actual := self._stored_level()) not in (None, expected):
            raise ValueError(
                f"{self.location} is partitioned by {actual or 'nothing'}, but {self.name} by {expected or 'nothing'};"
                " move the folder away and append its rows to the new table"
            )

    def check_location(self) -> None:
        """Raise if the catalog has this table at a different location, as writing to it would destroy other data."""
        details = dict(
            row[:2]
            for row in self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        )
        if (
            resolve_hadoop_path(self.spark, details["Location"])[1]
            != resolve_hadoop_path(self.spark, self.location)[1]
        ):
            raise ValueError(
                f"{self.name} lies in {details['Location']}; give this warehouse a prefix of its own"
            )

    def partitions(self, among: Collection[str] | None = None) -> set[str]:
        """Return the partitions registered in the catalog, optionally limited to those in `among`."""
        return set(self._folders(among))

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct top-level partition values of the rows in `df`."""
        return collect_distinct_values(df, self.spec.partitions[0].value())

    def file_sizes(self, partitions: Collection[str]) -> dict[str, list[int]]:
        """Return the file sizes in bytes for each of the given partitions that exists."""
        file_system, _ = resolve_hadoop_path(self.spark, self.location)
        paths = {
            value: resolve_hadoop_path(self.spark, directory)[1]
            for value, directory in self._folders(partitions).items()
        }
        return {
            value: [file.getLen() for file in file_system.listStatus(path)]
            for value, path in paths.items()
            if file_system.exists(path)
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table. If `partitions` is given, all others are pruned without listing or opening their files."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        if partitions is not None:
            partition_col = self.spec.partitions[0].name
            partition_filter = is_one_of(partition_col, partitions)
            df = df.filter(
                partition_filter | F.isnull(partition_col)
                if "" in partitions
                else partition_filter
            )
        return self._with_empty_partition(df).select(*self.spec.columns)

    def read_as(
        self,
        format: str,
        schema: ColumnTypes,
        partitions: Collection[str] | None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Like `read`, but with a different format and schema, such as JSON for a table of text lines."""
        paths = self._folders(partitions).values()
        reader = (
            self.spark.read.format(format)
            .schema(to_ddl(schema))
            .options(basePath=self.location, **(options or {}))
        )
        return self._with_empty_partition(
            reader.load([escape_glob(path) for path in paths])
        )

    def append(self, df: DataFrame) -> None:
        """Append `df` as new files, leaving existing files unchanged."""
        self._arranged(df).write.insertInto(self.name)

    def overwrite(self, df: DataFrame, *, clustered: bool = False) -> None:
        """Overwrite the partitions present in `df`, or the whole table if it is unpartitioned.

        Set `clustered` to skip the shuffle when the rows are already clustered by partition, for example when they
        come from a source with the same partitioning.
        """
        self._arranged(df, clustered).write.insertInto(self.name, overwrite=True)

    def replace(
        self, df: DataFrame, partitions: Collection[str], *, clustered: bool = False
    ) -> None:
        """Like `overwrite`, but also truncate any of `partitions` that receive no rows."""
        file_system, _ = resolve_hadoop_path(self.spark, self.location)
        sample_files = {
            value: self._any_file_in(directory)
            for value, directory in self._folders(partitions).items()
        }
        self.overwrite(df, clustered=clustered)
        # Overwriting a partition deletes all its old files, so a remaining file means it received no rows.
        for value, file in sample_files.items():
            if file is not None and file_system.exists(file):
                self._clear(value)

    def upsert(
        self,
        df: DataFrame,
        keys: Sequence[str | Column],
        within: Collection[str] | None = None,
    ) -> None:
        """Insert `df`, replacing existing rows with the same keys. The keys must determine the partition.

        Only the partitions present in `df` are rewritten. If given, `within` must list every partition that `df` can
        contain; if none of them exists yet, the merge is skipped and `df` is written directly.
        """
        if not self._stored_level() or (
            within is not None and not self.partitions(within)
        ):
            self.overwrite(df, clustered=within is not None and len(within) == 1)
            return
        merge_key = F.struct(*keys).alias("_key")
        with temporary_table(df.select(*self.spec.columns)) as incoming_df:
            existing_df = self.read(self.partitions_of(incoming_df)).select(
                "*", merge_key
            )
            unchanged_df = join_lookup(
                existing_df,
                incoming_df.select(merge_key).distinct(),
                ["_key"],
                "left_anti",
            ).drop("_key")
            self.overwrite(unchanged_df.unionByName(incoming_df))

    def _arranged(self, df: DataFrame, clustered: bool = False) -> DataFrame:
        """Match the catalog's column order, and rebalance so each task writes one partition or part of a large one."""
        partition_exprs = {
            column.name: column.value() for column in self.spec.partitions
        }
        data_cols = [name for name in self.spec.columns if name not in partition_exprs]
        df = df.select(
            *data_cols, *(expr.alias(name) for name, expr in partition_exprs.items())
        )
        rebalance_cols = [
            column.name for column in self.spec.partitions if column.varies_within_write
        ]
        return (
            df.hint("rebalance", *rebalance_cols)
            if rebalance_cols and not clustered
            else df
        )

    def _with_empty_partition(self, df: DataFrame) -> DataFrame:
        """Restore empty-string partition values, which Spark reads back as null."""
        string_cols = [
            column.name
            for column in self.spec.partitions
            if column.sql_type == "string" and not column.derive
        ]
        return df.fillna("", string_cols) if string_cols else df

    def _folders(self, among: Collection[str] | None) -> dict[str, str]:
        """Map partition values to directories. Small requests use lookups by name so hourly jobs avoid a full listing."""
        clauses = (
            [""]
            if among is None or len(among) > _MAX_PARTITION_LOOKUPS
            else map(self._partition_clause, among)
        )
        listings = (
            self.spark.sql(f"SHOW PARTITIONS {self.name} {clause}").collect()
            for clause in clauses
        )
        dir_names = {
            row.partition.split("/")[0] for listing in listings for row in listing
        }
        catalog_paths = {
            unquote(name.partition("=")[2]): f"{self.location}/{name}"
            for name in dir_names
        }
        paths = {
            "" if value == _HIVE_DEFAULT_PARTITION else value: path
            for value, path in catalog_paths.items()
        }
        return (
            paths
            if among is None
            else {value: paths[value] for value in among if value in paths}
        )

    def _partition_clause(self, partition: str) -> str:
        return f"PARTITION ({self.spec.partitions[0].name} = {sql_literal(partition or _HIVE_DEFAULT_PARTITION)})"

    def _stored_level(self) -> str | None:
        """Return the top-level partition column on disk, an empty string if unpartitioned, or None if there is no data.

        The directory listing stops at the first match.
        """
        file_system, path = resolve_hadoop_path(self.spark, self.location)
        if not file_system.exists(path):
            return None
        entries = file_system.listStatusIterator(path)
        while entries.hasNext():
            if match := re.match(r"(\w+)=|part-", entries.next().getPath().getName()):
                return match[1] or ""
        return None

    def _any_file_in(self, directory: str) -> JavaObject | None:
        file_system, path = resolve_hadoop_path(self.spark, directory)
        files = file_system.listStatus(path) if file_system.exists(path) else ()
        return next((file.getPath() for file in files), None)

    def _clear(self, partition: str) -> None:
        (partition_col,) = self.spec.partitions
        nulls = ", ".join(
            "NULL" for name in self.spec.columns if name != partition_col.name
        )
        self.spark.sql(
            f"INSERT OVERWRITE {self.name} {self._partition_clause(partition)} SELECT {nulls} WHERE false"
        )


class Warehouse:
    """The tables under `root`, registered in the catalog as `<prefix><namespace>.<name>`."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        if prefix and not prefix.isidentifier():
            raise ValueError(f"A namespace cannot begin with {prefix!r}")
        file_system, path = resolve_hadoop_path(spark, root)
        self.spark = spark
        self.root = file_system.makeQualified(path).toString()
        self.prefix = prefix
        self.created_namespaces: set[str] = set()
        self._opened: dict[str, Table] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty, isolated warehouse for one trial run in this process's scratch space."""
        warehouse = cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:16]}_",
        )
        _scratch_warehouses.append(warehouse)
        return warehouse

    def folder(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    def namespace(self, name: str) -> str:
        """Return the SQL name of a namespace, creating the namespace if it is missing."""
        namespace = self.prefix + name
        if not self.spark.catalog.databaseExists(namespace):
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {sql_literal(self.folder(name))}"
            )
            self.created_namespaces.add(namespace)
        return namespace

    def table(self, spec: TableSpec) -> Table:
        """Open a table, creating it and its namespace if they are missing."""
        name = f"{self.prefix}{spec.namespace}.{spec.name}"
        if name not in self._opened:
            table = Table(
                self.spark, name, self.folder(spec.namespace, spec.name), spec
            )
            table.check_layout()
            if self.spark.catalog.tableExists(name):
                table.check_location()
            else:
                self.namespace(spec.namespace)
                table.create()
            self._opened[name] = table
        return self._opened[name]


def drop_scratch_warehouses() -> None:
    """Drop this process's scratch warehouses from the catalog. DataFrames that read from them become unusable."""
    while _scratch_warehouses:
        warehouse = _scratch_warehouses.pop()
        for namespace in warehouse.created_namespaces:
            warehouse.spark.sql(f"DROP DATABASE {namespace} CASCADE")
