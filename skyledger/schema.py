"""Observation field definitions and the table schemas derived from them.

A table schema maps column names to Spark SQL types, in column order.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from enum import Enum

ColumnTypes = Mapping[str, str]


class FieldType(Enum):
    """The logical type of a field. Each value is the Spark SQL type that the raw string is parsed into."""

    TEXT = "string"
    TIME = "timestamp_ntz"
    NUMBER = "double"
    WHOLE = "bigint"


@dataclass(frozen=True)
class Field:
    name: str
    path: str
    kind: FieldType


# The columns of an observation in table order, each with its path in the provider's JSON document.
FIELDS = (
    Field("city", "location.name", FieldType.TEXT),
    Field("local_time", "location.localtime", FieldType.TIME),
    Field("last_updated", "current.last_updated", FieldType.TIME),
    Field("temperature_c", "current.temp_c", FieldType.NUMBER),
    Field("condition_desc", "current.condition.text", FieldType.TEXT),
    Field("wind_kph", "current.wind_kph", FieldType.NUMBER),
    Field("wind_dir", "current.wind_dir", FieldType.TEXT),
    Field("pressure_mb", "current.pressure_mb", FieldType.NUMBER),
    Field("precip_mm", "current.precip_mm", FieldType.NUMBER),
    Field("humidity", "current.humidity", FieldType.WHOLE),
    Field("feelslike_c", "current.feelslike_c", FieldType.NUMBER),
    Field("windchill_c", "current.windchill_c", FieldType.NUMBER),
    Field("dewpoint_c", "current.dewpoint_c", FieldType.NUMBER),
    Field("gust_kph", "current.gust_kph", FieldType.NUMBER),
)

FIELD_TYPES = {field.name: field.kind for field in FIELDS}
FIELD_NAMES = tuple(FIELD_TYPES)
TIME_FIELDS = tuple(
    name for name, kind in FIELD_TYPES.items() if kind is FieldType.TIME
)
MEASURE_FIELDS = tuple(
    name
    for name, kind in FIELD_TYPES.items()
    if kind in (FieldType.NUMBER, FieldType.WHOLE)
)
TYPED_FIELDS = tuple(
    name for name, kind in FIELD_TYPES.items() if kind is not FieldType.TEXT
)
# Weather attributes: all fields except the city and timestamps.
WEATHER_FIELDS = tuple(
    name for name in FIELD_NAMES if name != "city" and name not in TIME_FIELDS
)


def _build_struct_ddl(paths: list[list[str]]) -> str:
    """Build the DDL for a nested struct with a string leaf at each of the given paths."""
    if paths == [[]]:
        return "string"
    children = {
        name: [path[1:] for path in paths if path[0] == name] for name, *_ in paths
    }
    return f"struct<{', '.join(f'`{name}`: {_build_struct_ddl(subpaths)}' for name, subpaths in children.items())}>"


# Provider JSON schema. Leaves are strings because typed leaves would turn invalid values into null before validation.
DOCUMENT_SCHEMA = _build_struct_ddl([field.path.split(".") for field in FIELDS])

# Timestamps before this date are placeholders from a faulty clock, not real observation times.
EARLIEST_TIME = "1900-01-01"

# Pipeline phases in execution order and their possible statuses, as recorded in the audit table.
PHASES = ("ingest", "process", "dq", "load")
SUCCESS, FAILED = "success", "failed"

BATCH_ID_SCHEMA = {"batch_id": "string"}
FLAT_SCHEMA = dict.fromkeys(FIELD_NAMES, "string") | BATCH_ID_SCHEMA
FINAL_SCHEMA = FLAT_SCHEMA | {name: FIELD_TYPES[name].value for name in MEASURE_FIELDS}
TYPED_SCHEMA = FINAL_SCHEMA | dict.fromkeys(TIME_FIELDS, FieldType.TIME.value)
QUARANTINE_SCHEMA = FLAT_SCHEMA | {"dq_type": "string", "dup_count": "bigint"}
READING_SCHEMA = {"city": "string", "observed_at": "timestamp_ntz"} | {
    name: FINAL_SCHEMA[name] for name in WEATHER_FIELDS
}
SETTINGS_FILE_SCHEMA = {
    "settings_id": "bigint",
    "collector_id": "bigint",
    "saved_at": "timestamp_ntz",
    "content": "string",
}
RESPONSE_SCHEMA = {
    "request_id": "bigint",
    "collector_id": "bigint",
    "batch_id": "string",
    "city_key": "string",
    "coords": "string",
    "requested_at": "timestamp_ntz",
    "http_status": "int",
    "body": "string",
}
PLACE_SCHEMA = {
    "city": "string",
    "region": "string",
    "country": "string",
    "lat": "double",
    "lon": "double",
}
RAW_FILE_SCHEMA = {
    "file_name": "string",
    "modified_at": "timestamp_ntz",
    "content": "string",
}
AUDIT_SCHEMA = BATCH_ID_SCHEMA | {
    "phase": "string",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "status": "string",
    "rows_processed": "bigint",
    "dq_passed": "boolean",
    "error_message": "string",
    "inserted_at": "timestamp_ntz",
}
COLLECTOR_AUDIT_SCHEMA = AUDIT_SCHEMA | {
    "rows_processed": "int",
    "collector_id": "bigint",
}


def to_ddl(schema: ColumnTypes) -> str:
    """Convert a schema mapping to a DDL string for Spark readers and CREATE TABLE."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
