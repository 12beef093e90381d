"""Helpers for combining conditions and avoiding repeated evaluation of expressions."""

import operator
import re
from collections.abc import Callable, Collection, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def sql_literal(text: str) -> str:
    """Escape text as a SQL string literal, also preventing `${...}` variable substitution."""
    return "'" + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def is_one_of(column_name: str, values: Collection[str]) -> Column:
    """Build the equivalent of `isin` on the named column in a single JVM call, regardless of the number of values."""
    return (
        F.expr(f"`{column_name}` IN ({', '.join(map(sql_literal, values))})")
        if values
        else F.lit(False)
    )


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once no matter how often `func` references it."""
    return F.transform(F.array(value), func)[0]


def condition_labels(conditions: Mapping[str, Column]) -> list[Column]:
    """Return one column per condition, containing its name when it is true and null otherwise."""
    return [F.when(condition, name) for name, condition in conditions.items()]


def join_condition_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if there are none."""
    return F.concat_ws(",", *condition_labels(conditions))


def prevent_inlining(value: Column) -> Column:
    """Prevent an expensive expression from being inlined into downstream filters. Use at most once per `select`.

    Predicate pushdown moves a filter below a projection by inlining its expressions, but stops at a generator.
    """
    return F.explode(F.array(value))
