"""Test data builders and order-insensitive result assertions."""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from skyledger.schema import FIELDS, ColumnTypes, to_ddl
from skyledger.sources.datasets import DATASET_SCHEMAS

NOW = datetime(2024, 3, 5, 9, 20)
MIDNIGHT = datetime(2024, 3, 6)
BATCH_ID = "20240305_092000"
LATER_BATCH_ID = "20240305_102000"
NEXT_DAY_BATCH_ID = "20240306_092000"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

_VALID_ROW = {
    "city": "Alderby",
    "local_time": "2024-03-05 9:20",
    "last_updated": "2024-03-05 09:15",
    "temperature_c": 12.5,
    "condition_desc": "Bright sun",
    "wind_kph": 9.4,
    "wind_dir": "NW",
    "pressure_mb": 1013.0,
    "precip_mm": 0.0,
    "humidity": 70,
    "feelslike_c": 12.0,
    "windchill_c": 11.5,
    "dewpoint_c": 7.2,
    "gust_kph": 14.0,
    "batch_id": BATCH_ID,
}


def make_final_row(**changes) -> dict:
    """Build a valid final-table row with optional overrides."""
    return _VALID_ROW | changes


def hour(hours: float) -> datetime:
    """Return `MIDNIGHT` offset by the given number of hours."""
    return MIDNIGHT + timedelta(hours=hours)


def reading(hours: float, **changes) -> dict:
    """Build a valid row observed and fetched `hours` after `MIDNIGHT`, with optional overrides."""
    return make_final_row(
        **dict.fromkeys(("last_updated", "local_time"), str(hour(hours))) | changes
    )


def make_place(city: str, **fields) -> dict:
    return {"city": city} | fields


def make_flat_row(**changes) -> dict:
    """Build a valid flat row of string values with optional overrides."""
    return {name: str(value) for name, value in _VALID_ROW.items()} | changes


def make_document(**changes) -> str:
    """Build the provider's JSON payload for a valid row with optional overrides."""
    row, root = make_final_row(**changes), {}
    for field in FIELDS:
        *parents, leaf = field.path.split(".")
        node = root
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = row[field.name]
    return json.dumps(root, indent=2)


def make_response(request_id: int, **changes) -> dict:
    """Build a successful API response with a valid body and optional overrides."""
    return {
        "request_id": request_id,
        "collector_id": 1,
        "batch_id": BATCH_ID,
        "city_key": f"Place {request_id}",
        "coords": "-36.85,174.78",
        "requested_at": NOW,
        "http_status": 200,
        "body": make_document(city=f"Place {request_id}"),
    } | changes


def make_raw_file(
    slug: str, content: str, batch_id: str = BATCH_ID, modified_at: datetime = NOW
) -> dict:
    return {
        "file_name": f"{slug}_weather_{batch_id}.json",
        "modified_at": modified_at,
        "content": content,
    }


def make_audit_row(
    phase: str, status: str = "success", at: datetime = NOW, **changes
) -> dict:
    """Build an audit row for a collector's one-second phase attempt, with optional overrides."""
    ended_at = at + timedelta(seconds=1)
    return {
        "batch_id": BATCH_ID,
        "phase": phase,
        "start_time": at,
        "end_time": ended_at,
        "status": status,
        "rows_processed": 1,
        "dq_passed": None,
        "error_message": None,
        "inserted_at": ended_at,
        "collector_id": 1,
    } | changes


def generate_mutations(texts: Sequence[str], alphabet: str, count: int) -> list[str]:
    """Generate fuzz inputs by inserting, replacing or deleting up to two characters in samples from `texts`."""
    rng, mutations = Random(0), []
    for text in rng.choices(texts, k=count):
        for _ in range(rng.randint(1, 2)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(("", *alphabet))
                + text[position + rng.randint(0, 1) :]
            )
        mutations.append(text)
    return mutations


def make_arrow_table(rows: Iterable[dict], schema: ColumnTypes) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: ColumnTypes
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), to_ddl(schema))


def write_datasets(folder: Path, **datasets: Iterable[dict]) -> Path:
    """Write every dataset to `folder` as Parquet. Omitted datasets are written as empty tables."""
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(datasets.get(name, ()), schema), folder / f"{name}.parquet"
        )
    return folder


def read_dataset_rows(data_dir: Path, name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    sorted_rows = sorted(
        (tuple(row) for row in df.select(*columns).collect()), key=_sort_key
    )
    return [row[0] for row in sorted_rows] if len(columns) == 1 else sorted_rows


def connect_duckdb(data_dir: Path):
    connection = duckdb.connect()
    for name in DATASET_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir / name}.parquet'"
        )
    return connection


def list_data_files(location: str) -> set[Path]:
    """Return the part files under a table's local directory."""
    return set(Path(location.removeprefix("file:")).rglob("part-*"))


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def _sort_key(row: tuple) -> list:
    exact_key = [
        (value is not None, None if isinstance(value, float) else value)
        for value in row
    ]
    return [exact_key, [round(value, 6) for value in row if isinstance(value, float)]]


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: Iterable[dict]
) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual = collect_records(actual) if isinstance(actual, DataFrame) else list(actual)
    expected = list(expected)
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    left, right = (
        sorted((tuple(row.values()) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"\nfound:    {actual_row}\nexpected: {expected_row}"
    assert len(left) == len(right)
