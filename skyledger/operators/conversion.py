"""Cast flattened string columns to their target types and repair known formatting errors."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import timestamp_literal
from skyledger.functions.logic import (
    all_of,
    any_of,
    prevent_inlining,
    join_condition_labels,
)
from skyledger.functions.readable import any_unparseable, read_as, read_time
from skyledger.schema import (
    EARLIEST_TIME,
    FIELD_NAMES,
    FIELD_TYPES,
    MEASURE_FIELDS,
    TIME_FIELDS,
    TYPED_FIELDS,
    FieldType,
)

_DECIMAL_COMMA = (r"\A(-?\d++),(\d++)\z", "$1.$2")
_DAY_FIRST = (r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z", "$3-$2-$1 $4")
# Maps each repairable field to a (regex pattern, replacement) pair.
_REPAIRS = {
    name: _DECIMAL_COMMA if name in MEASURE_FIELDS else _DAY_FIRST
    for name in TYPED_FIELDS
}


def cast_fields(df: DataFrame, field_names: Sequence[str] = TYPED_FIELDS) -> DataFrame:
    """Cast the given fields to their target types if they are still strings. Unparseable values become null."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: read_as(F.col(name), FIELD_TYPES[name])
            for name in field_names
            if dtypes[name] == "string"
        }
    )


def cast_with_failures(flat_df: DataFrame) -> DataFrame:
    """Cast fields and add `unreadable_fields`, which distinguishes failed casts from missing values."""
    presence_flags = {f"_has_{name}": F.col(name).isNotNull() for name in TYPED_FIELDS}
    failed_fields = join_condition_labels(
        {name: F.col(f"_has_{name}") & F.col(name).isNull() for name in TYPED_FIELDS}
    )
    return (
        cast_fields(flat_df.withColumns(presence_flags))
        .withColumn("unreadable_fields", failed_fields)
        .drop(*presence_flags)
    )


def cast_valid_rows(flat_df: DataFrame) -> DataFrame:
    """Return typed rows that pass row-level validation. Each field is parsed once; failures are detected as nulls."""
    typed_df = (
        cast_fields(flat_df)
        .select(prevent_inlining(F.struct("*")).alias("row"))
        .select("row.*")
    )
    is_complete = all_of(F.col(name).isNotNull() for name in FIELD_NAMES)
    return typed_df.filter(
        is_complete & (F.col("last_updated") >= timestamp_literal(EARLIEST_TIME))
    )


def get_field_columns(exclude: Collection[str] = ()) -> dict[str, Column]:
    """Return the flattened field columns, keyed by name."""
    return {name: F.col(name) for name in FIELD_NAMES if name not in exclude}


def has_unparseable_measure(raw_fields: Mapping[str, Column]) -> Column:
    """Return whether any measure among the given fields is present but unparseable. Never null."""
    return any_of(
        any_unparseable(
            [
                column
                for name, column in raw_fields.items()
                if FIELD_TYPES[name] is field_type
            ],
            field_type,
        )
        for field_type in (FieldType.NUMBER, FieldType.WHOLE)
    )


def are_fields_valid(raw_fields: Mapping[str, Column]) -> Column:
    """Return whether all fields are present and parseable, with no timestamp before `EARLIEST_TIME`. Never null."""
    is_complete = F.forall(F.array(*raw_fields.values()), F.isnotnull)
    has_valid_times = all_of(
        (read_time(raw_fields[name]) >= timestamp_literal(EARLIEST_TIME)).eqNullSafe(
            True
        )
        for name in TIME_FIELDS
    )
    return is_complete & has_valid_times & ~has_unparseable_measure(raw_fields)


def _build_repair_conditions() -> dict[str, Column]:
    return {name: F.col(name).rlike(pattern) for name, (pattern, _) in _REPAIRS.items()}


def _build_repaired_columns() -> dict[str, Column]:
    return {
        name: F.regexp_replace(name, pattern, replacement)
        for name, (pattern, replacement) in _REPAIRS.items()
    }


def is_recoverable() -> Column:
    """Return whether a flattened row has decimal commas or day-first dates and is otherwise valid. Never null."""
    return any_of(_build_repair_conditions().values()) & are_fields_valid(
        get_field_columns() | _build_repaired_columns()
    )


def repair_rows(flat_df: DataFrame) -> DataFrame:
    """Repair and cast the fields, listing those that were repaired in `repaired_fields`."""
    return cast_fields(
        flat_df.withColumns(
            _build_repaired_columns()
            | {"repaired_fields": join_condition_labels(_build_repair_conditions())}
        )
    )
