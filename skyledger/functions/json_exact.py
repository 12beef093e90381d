"""Lossless parsing of valid JSON, as a fallback for the few documents that Spark's parser would misread.

Values are extracted token by token, so their formatting is preserved and there is no depth or length limit. This runs
in the JVM but is much slower than Spark's parser; `json_text.is_unusual` identifies documents that need it.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.json_text import STRING_PATTERN, parse
from skyledger.functions.logic import bind_value

TOKEN_PATTERN = rf'{STRING_PATTERN}|[\[\]{{}},:]|[^"\[\]{{}},:]++'
# Appending copies the array, so delimiter positions are buffered in chunks of this size before being merged.
_SPLIT_CHUNK_SIZE = 512


def split_top_level(json: Column) -> Column:
    """Split an array into its elements, or an object into alternating keys and values, as raw JSON strings."""

    def scan_token(state: Column, token: Column) -> Column:
        depth = state.depth + F.when(token.isin("{", "["), 1).when(
            token.isin("}", "]"), -1
        ).otherwise(0)
        is_delimiter = (state.depth + depth == 1) | (
            (depth == 1) & token.isin(",", ":")
        )
        is_full = F.size(state.recent) >= _SPLIT_CHUNK_SIZE
        buffer = F.when(is_full, empty_positions).otherwise(state.recent)
        return F.struct(
            (state.at + 1).alias("at"),
            depth.alias("depth"),
            F.when(is_full, F.concat(state.earlier, state.recent))
            .otherwise(state.earlier)
            .alias("earlier"),
            F.when(is_delimiter, F.concat(buffer, F.array(state.at)))
            .otherwise(buffer)
            .alias("recent"),
        )

    def split_tokens(tokens: Column) -> Column:
        def join_tokens_between(start: Column, end: Column) -> Column:
            inner_tokens = F.transform(
                F.sequence(start + 1, end - 1), lambda index: tokens[index]
            )
            return F.when(
                end > start + 1,
                F.btrim(F.array_join(inner_tokens, ""), F.lit(" \t\r\n")),
            )

        positions = F.aggregate(
            tokens,
            initial_state,
            scan_token,
            lambda state: F.concat(state.earlier, state.recent),
        )
        return bind_value(
            positions,
            lambda pos: F.zip_with(
                pos, F.slice(pos, 2, F.size(pos)), join_tokens_between
            ),
        )

    empty_positions = F.array().cast("array<int>")
    initial_state = F.struct(F.lit(0), F.lit(0), empty_positions, empty_positions)
    initial_state = initial_state.cast(
        "struct<at: int, depth: int, earlier: array<int>, recent: array<int>>"
    )
    return F.array_remove(
        F.array_compact(
            bind_value(
                F.regexp_extract_all(json, F.lit(TOKEN_PATTERN), 0), split_tokens
            )
        ),
        "",
    )


def as_text(json: Column) -> Column:
    """Convert a JSON value to text: unescape strings, map JSON null to SQL null and return other values verbatim."""
    unescaped = F.get(parse(F.concat(F.lit("["), json, F.lit("]")), "array<string>"), 0)
    return F.when(json.startswith('"'), unescaped).when(json != "null", json)


def extract_members(json: Column) -> Column:
    """Return an object's members in order as structs of `key` and raw JSON `value`, or null for a non-object."""

    def build_members(parts: Column) -> Column:
        def build_member(value: Column, index: Column) -> Column:
            return F.when(
                index % 2 == 1,
                F.struct(as_text(parts[index - 1]).alias("key"), value.alias("value")),
            )

        return F.filter(F.transform(parts, build_member), F.isnotnull)

    return F.when(
        json.rlike(r"\A\s*+\{"), bind_value(split_top_level(json), build_members)
    )


def extract_paths(json: Column, paths: Sequence[str]) -> Column:
    """Return the raw JSON at each dotted path, or null if missing. Duplicate keys resolve to the last occurrence."""

    def get_member(value: Column, key: Column) -> Column:
        return F.try_element_at(
            F.filter(extract_members(value), lambda member: member.key == key),
            F.lit(-1),
        ).value

    path_array = F.split(F.lit(" ".join(paths)), " ")
    return F.transform(
        path_array, lambda path: F.aggregate(F.split(path, r"\."), json, get_member)
    )
