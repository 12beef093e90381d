"""Declarative data quality rules for tables of any schema.

All four rules are evaluated on the table's distinct rows. This takes a single shuffle, and duplicate rows are
combined map-side before it, however many there are.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.clock import timestamp_literal
from skyledger.functions.logic import all_of, any_of
from skyledger.functions.readable import any_unparseable, read_number, read_time
from skyledger.operators.groups import join_lookup, explode_labels
from skyledger.schema import (
    EARLIEST_TIME,
    FIELD_NAMES,
    FIELD_TYPES,
    MEASURE_FIELDS,
    TIME_FIELDS,
    FieldType,
)

# Rule names as they appear in the dq_type column, in reporting order.
RULE_NAMES = ("null_fields", "bad_timestamps", "duplicate_fields", "bad_datatypes")
NULL_FIELDS, BAD_TIMESTAMPS, DUPLICATE_FIELDS, BAD_DATATYPES = RULE_NAMES


@dataclass(frozen=True)
class RuleSet:
    """Data quality constraints for a table's rows.

    required: columns that must not be null (null_fields).
    times: columns that must hold a parseable timestamp (bad_timestamps).
    earliest: minimum allowed timestamp per column (bad_timestamps).
    time_order: (start, end) column pairs where end must not precede start (bad_timestamps).
    duplicate_key: columns forming a null-safe unique key; all columns if empty (duplicate_fields).
    by_value: string columns compared numerically when parseable, so 12 equals 12.0 (duplicate_fields).
    kinds: expected type of each column's non-null values (bad_datatypes).
    sorts_after: exclusive lexicographic lower bound per column; affects validity but is not reported as a violation.
    """

    required: Sequence[str] = ()
    times: Sequence[str] = ()
    earliest: Mapping[str, str] = field(default_factory=dict)
    time_order: Sequence[tuple[str, str]] = ()
    duplicate_key: Sequence[str] = ()
    kinds: Mapping[str, FieldType] = field(default_factory=dict)
    sorts_after: Mapping[str, str] = field(default_factory=dict)
    by_value: Sequence[str] = ()

    @classmethod
    def from_config(cls, config: Mapping) -> "RuleSet":
        """Build rules from parsed JSON or YAML, where `kinds` values are "number", "whole" or "time"."""
        try:
            field_types = {
                name: FieldType[type_name.upper()]
                for name, type_name in config.get("kinds", {}).items()
            }
            return cls(**{**config, "kinds": field_types})
        except (KeyError, TypeError) as error:
            raise ValueError(
                f"Unknown setting or kind in the rules: {error}"
            ) from error

    def check_columns(self, df: DataFrame) -> None:
        """Raise ValueError if the rules reference a column missing from `df`."""
        referenced = {
            *self.required,
            *self.times,
            *self.earliest,
            *self.duplicate_key,
            *self.kinds,
            *self.sorts_after,
        }
        unknown = referenced.union(self.by_value, *self.time_order).difference(
            df.columns
        )
        if unknown:
            raise ValueError(
                f"The rules name unknown columns: {', '.join(sorted(unknown))}"
            )

    def is_valid(self) -> Column:
        """Return the staging predicate. It is less strict than the rules, so a valid row may still violate some."""
        is_complete = all_of(
            F.col(name).isNotNull() for name in (*self.required, *self.sorts_after)
        )
        return is_complete & all_of(
            F.col(name) > lower_bound for name, lower_bound in self.sorts_after.items()
        )

    def row_faults(self, df: DataFrame) -> dict[str, Column]:
        """Map each row-level rule to a non-null boolean column that flags its violations in `df`."""
        dtypes = dict(df.dtypes)

        def as_timestamp(name: str) -> Column:
            return (
                read_time(F.col(name))
                if dtypes[name] == "string"
                else F.col(name).cast("timestamp_ntz")
            )

        def is_bad_timestamp(name: str) -> Column:
            if name not in self.earliest:
                return as_timestamp(name).isNull()
            return F.coalesce(
                as_timestamp(name) < timestamp_literal(self.earliest[name]),
                F.lit(name in self.times),
            )

        def get_columns_as_strings(kind: FieldType) -> list[Column]:
            return [
                F.col(name).cast("string")
                for name in self.kinds
                if self.kinds[name] is kind
            ]

        bad_timestamps = [
            is_bad_timestamp(name)
            for name in dict.fromkeys((*self.times, *self.earliest))
        ]
        out_of_order = [
            (as_timestamp(end) < as_timestamp(start)).eqNullSafe(True)
            for start, end in self.time_order
        ]
        return {
            NULL_FIELDS: any_of(F.col(name).isNull() for name in self.required),
            BAD_TIMESTAMPS: any_of(bad_timestamps + out_of_order),
            BAD_DATATYPES: any_of(
                any_unparseable(get_columns_as_strings(kind), kind)
                for kind in dict.fromkeys(self.kinds.values())
            ),
        }


# Flattened rows include their batch id, so duplicates are only detected within a batch.
WEATHER_RULES = RuleSet(
    required=FIELD_NAMES,
    times=TIME_FIELDS,
    earliest={"last_updated": EARLIEST_TIME},
    kinds={name: FIELD_TYPES[name] for name in ("local_time", *MEASURE_FIELDS)},
    sorts_after={"local_time": EARLIEST_TIME},
)

AUDIT_RULES = RuleSet(
    required=("batch_id", "phase", "status", "rows_processed"),
    earliest={"start_time": EARLIEST_TIME},
    time_order=(("start_time", "end_time"),),
    duplicate_key=("collector_id", "batch_id", "phase", "status"),
)


def valid_rows(df: DataFrame, rules: RuleSet = WEATHER_RULES) -> DataFrame:
    """Return the rows eligible for staging, including duplicates. The whole filter is pushed down to the scan."""
    rules.check_columns(df)
    return df.filter(rules.is_valid())


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in `copies`."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def flag_violations(df: DataFrame, rules: RuleSet = WEATHER_RULES) -> DataFrame:
    """Return the distinct rows with `copies`, `dup_count` (rows sharing the duplicate key) and a flag per rule.

    Rows that differ only in the numeric formatting of `by_value` columns are deduplicated to the one that sorts first.
    """
    rules.check_columns(df)
    conflicts = {"copies", "dup_count", "dq_type", *RULE_NAMES}.intersection(df.columns)
    if conflicts:
        raise ValueError(
            f"The check adds columns that the table has already: {', '.join(sorted(conflicts))}"
        )
    if rules.by_value:
        with_originals_df = df.withColumn("_spelling", F.struct(*rules.by_value))
        normalized_df = with_originals_df.withColumns(
            {name: _normalize_numeric_text(F.col(name)) for name in rules.by_value}
        )
        aggregates = (
            F.count("*").alias("copies"),
            F.min("_spelling").alias("_spelling"),
        )
        counted_df = _with_dup_count(
            normalized_df.groupBy(*df.columns).agg(*aggregates),
            normalized_df,
            rules.duplicate_key,
        )
        counted_df = counted_df.withColumns(
            {name: F.col("_spelling")[name] for name in rules.by_value}
        ).drop("_spelling")
    else:
        counted_df = _with_dup_count(
            deduplicate_with_counts(df), df, rules.duplicate_key
        )
    return counted_df.withColumns(
        rules.row_faults(df) | {DUPLICATE_FIELDS: F.col("dup_count") > 1}
    )


def broken_rules() -> dict[str, Column]:
    """Return the flag columns added by `flag_violations`, keyed by rule name."""
    return {name: F.col(name) for name in RULE_NAMES}


def explode_violations(flagged_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per flagged row and violated rule, with `columns`, `dq_type` and `dup_count` (duplicates only)."""
    dup_count = F.when(F.col("dq_type") == DUPLICATE_FIELDS, F.col("dup_count"))
    violations_df = explode_labels(flagged_df, broken_rules(), "dq_type")
    return violations_df.select(*columns, "dq_type", dup_count.alias("dup_count"))


def build_quarantine_rows(df: DataFrame, rules: RuleSet = WEATHER_RULES) -> DataFrame:
    """Return one row per distinct input row and violated rule."""
    return explode_violations(flag_violations(df, rules), df.columns)


def _normalize_numeric_text(text: Column) -> Column:
    """Convert numeric strings to a canonical form, treating -0 as 0. Other strings are unchanged."""
    return F.coalesce((read_number(text) + 0.0).cast("string"), text)


def _with_dup_count(
    distinct_df: DataFrame, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    if not key_columns:
        return distinct_df.withColumn("dup_count", F.col("copies"))
    # Join back only the duplicated keys, which are usually few.
    duplicate_keys_df = (
        df.groupBy(*key_columns)
        .agg(F.count("*").alias("dup_count"))
        .filter(F.col("dup_count") > 1)
    )
    return join_lookup(distinct_df, duplicate_keys_df, key_columns).fillna(
        1, "dup_count"
    )
