"""Parse numbers and timestamps from untrusted strings. Unparseable values become null and never fail the job.

Spark's casts are too permissive on their own (`12f`, `NaN`, `2024-03`, `now`), so each cast is guarded by a regex.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.schema import FieldType

NUMBER_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
TIME_PATTERN = r"\A\s*+(?!0000)\d{4}-\d\d?+-\d\d?+(?:[ T]\d\d?+:\d\d?+(?::\d\d?+(?:\.\d++)?+)?+)?+\s*+\z"

# Nearly all numbers have this format. Matches are too short to overflow, so they can be validated without a cast.
_PLAIN_NUMBER = r"-?+\d{1,9}+(?:\.\d++)?+"
_INT32_MIN, _INT32_MAX = -(2**31), 2**31 - 1


def read_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign and exponent as a double."""
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def read_whole(text: Column) -> Column:
    """Parse a number as a bigint, rounding half away from zero. Return null outside the 32-bit integer range."""
    value = text.try_cast("double")
    fits_int32 = (value > _INT32_MIN - 0.5) & (value < _INT32_MAX + 0.5)
    return F.when(
        text.rlike(NUMBER_PATTERN) & fits_int32, F.round(value).try_cast("bigint")
    )


def read_time(text: Column) -> Column:
    """Parse a valid `yyyy-M-d` date with an optional `H:m[:s[.fraction]]` and no time zone as a timestamp_ntz."""
    return F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz"))


_PARSERS = {
    FieldType.NUMBER: read_number,
    FieldType.WHOLE: read_whole,
    FieldType.TIME: read_time,
}


def read_as(text: Column, field_type: FieldType) -> Column:
    return text if field_type is FieldType.TEXT else _PARSERS[field_type](text)


def is_unparseable(text: Column, field_type: FieldType) -> Column:
    """Return true if a non-null string, including an empty one, cannot be parsed as `field_type`."""
    return text.isNotNull() & read_as(text, field_type).isNull()


def any_unparseable(columns: Sequence[Column], field_type: FieldType) -> Column:
    """Return true if any of the string columns cannot be parsed as `field_type`. The result is never null.

    Iterating over an array keeps the generated code small enough for the JVM to compile. As a fast path, a single
    regex match validates a whole row of plain numbers.
    """
    has_unparseable = F.exists(
        F.array(*columns), lambda text: is_unparseable(text, field_type)
    )
    if field_type not in (FieldType.NUMBER, FieldType.WHOLE):
        return has_unparseable
    all_plain_pattern = (
        rf"\A{_PLAIN_NUMBER}(?:;{_PLAIN_NUMBER}){{{len(columns) - 1}}}\z"
    )
    return (
        ~F.array_join(F.array(*columns), ";", null_replacement="0").rlike(
            all_plain_pattern
        )
        & has_unparseable
    )
