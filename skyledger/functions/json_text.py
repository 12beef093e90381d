"""Strict validation and value-preserving parsing of JSON string columns, entirely in the JVM.

Spark's parser stops after the first value and ignores trailing content. To detect this, the input is parsed as the
first element of an array whose second element is a sentinel derived from the input's hash. The sentinel is parsed as
the second and last element only if the input was exactly one complete value.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STANDARD_SYNTAX_OPTIONS = dict.fromkeys(
    ("allowSingleQuotes", "allowNonNumericNumbers"), "false"
)
_MAX_SIZE_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)
# By default Spark accepts some invalid JSON, and rejects very long values and very deep nesting.
STRICT_OPTIONS = _STANDARD_SYNTAX_OPTIONS | _MAX_SIZE_OPTIONS

STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# The parser rejects keys over 50,000 bytes, and the limit is not configurable. Keys of this many characters are safe.
_SAFE_NAME_LENGTH = 12_000
_SHORT_STRING = rf'"(?:[^"\\]|\\.){{0,{_SAFE_NAME_LENGTH}}}+"'
_NEXT_LONG_NAME = (
    rf'\G((?:[^"]++|{_SHORT_STRING}|{STRING_PATTERN}(?!\s*+:))*+)({STRING_PATTERN})'
)

_SENTINEL_MEMBER = "skyledger_seal"


def parse(json: Column, schema: str) -> Column:
    """Parse the first JSON value in a string. Parts that do not match the schema become null."""
    return F.from_json(json, schema, STRICT_OPTIONS)


def is_blank(text: Column) -> Column:
    return text.isNull() | ~text.rlike(r"\S")


def starts_with_array(text: Column) -> Column:
    return text.rlike(r"\A\s*+\[")


def is_valid_json(text: Column) -> Column:
    """Return true if the text is exactly one strict JSON value of any type; false for null.

    Only a single complete value is valid both as the contents of an array and as the value of an object member.
    """
    return _is_complete_object(
        F.concat(F.lit('{"a":['), text, F.lit('],"b":'), text, F.lit("}"))
    )


def is_json_object(text: Column) -> Column:
    """Return true if the text is exactly one strict JSON object; false for null."""
    return text.rlike(r"\A\s*+\{") & _is_complete_object(text)


def is_non_empty_object(text: Column) -> Column:
    """Return true if the text is exactly one strict JSON object with at least one member; false for null."""
    return text.rlike(r'\A\s*+\{\s*+"') & _is_complete_object(text)


def _is_complete_object(text: Column) -> Column:
    """Run the sentinel check, skipping the object's members. Keys too long for the parser are rewritten as values."""
    sentinel = F.xxhash64(text).cast("string")
    rewritten = F.regexp_replace(text, _NEXT_LONG_NAME, '$1"":$2,""')
    parseable = F.when(F.octet_length(text) > _SAFE_NAME_LENGTH, rewritten).otherwise(
        text
    )
    with_sentinel = F.concat(
        F.lit("["),
        parseable,
        F.lit(f',{{"{_SENTINEL_MEMBER}":"'),
        sentinel,
        F.lit('"}]'),
    )
    parsed_sentinels = parse(
        with_sentinel, f"array<struct<{_SENTINEL_MEMBER}: string>>"
    )[_SENTINEL_MEMBER]
    return F.slice(parsed_sentinels, 2, 2).eqNullSafe(F.array(sentinel))


def is_unusual(
    json: Column, containers: Iterable[str], leaves: Iterable[str]
) -> Column:
    """Return true if `parse` might misread the named members, so the `json_exact` fallback is required.

    This applies if a container is not an object (an earlier duplicate key would take precedence), a leaf is an object
    or array (it would be reformatted), a key may contain escape sequences, or a key is too long for the parser.
    """
    mismatch_pattern = rf'"(?:(?:{"|".join(containers)})"\s*+:\s*+[^{{]|(?:{"|".join(leaves)})"\s*+:\s*+[\[{{])'
    has_long_name = (F.octet_length(json) > _SAFE_NAME_LENGTH) & json.rlike(
        _NEXT_LONG_NAME
    )
    return json.rlike(mismatch_pattern) | json.rlike(r"\\u00[5-7]") | has_long_name


def remove_line_breaks(json: Column) -> Column:
    """Remove line breaks from valid JSON. This is safe because they can only occur between tokens."""
    return F.replace(F.replace(json, F.lit("\n")), F.lit("\r"))


def with_member(json_object: Column, name: str, json_value: Column) -> Column:
    """Append a member to a non-empty JSON object. The value is inserted as raw JSON without being parsed."""
    return F.concat(
        F.left(json_object, F.length(json_object) - 1),
        F.lit(f',"{name}":'),
        json_value,
        F.lit("}"),
    )


def quote_numbers(json: Column, members: Iterable[str]) -> Column:
    """Quote the numeric values of the named members in valid JSON.

    `from_json` normalizes numbers that it reads as strings (`1.50` becomes `1.5`); quoting preserves the original text.
    """
    names_pattern = "|".join(re.escape(member) for member in members)
    return F.regexp_replace(
        json, rf'("(?:{names_pattern})"\s*+:)\s*+(-?+\d[\d.eE+-]*+)', '$1"$2"'
    )


def array_elements(json: Column) -> Column:
    """Return the elements of a valid JSON array as strings. Only elements that were objects will parse as objects."""
    # Parsing strips the quotes from string elements, so prefix those that look like objects to tell them apart.
    return parse(
        F.regexp_replace(json, r'([\[,]\s*+")(?=(?: |\\[nrt])*+\{)', "$1#"),
        "array<string>",
    )


def string_value(variant: Column) -> Column:
    """Return a variant's value if it is a JSON string, or null for numbers and all other types."""
    return F.when(F.schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def shape(json: Column) -> Column:
    """Normalize valid JSON for structural comparison, replacing string values with "0" and digit sequences with 0."""
    string_end = r'(?:[^"\\]++|\\.)*+"'
    names_and_punctuation = rf'(?:[^"\d-]++|"{string_end}\s*+:)*+'
    next_value = (
        rf'\G(?<kept>{names_and_punctuation})(?:(?<quote>"){string_end}|-?+\d++)'
    )
    return F.regexp_replace(json, next_value, "${kept}${quote}0${quote}")
