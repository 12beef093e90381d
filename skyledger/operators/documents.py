"""Extract JSON documents from provider responses and flatten them into rows. Only `get_latest_documents` shuffles."""

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import json_exact, json_text
from skyledger.functions.logic import bind_value
from skyledger.functions.naming import batch_of_document, document_name
from skyledger.operators.groups import max_row_per_key
from skyledger.schema import DOCUMENT_SCHEMA, FIELDS

FIRST_ERROR_STATUS = 400

_PATHS = [field.path for field in FIELDS]
_LEAF_NAMES = [path.rpartition(".")[2] for path in _PATHS]
_CONTAINER_NAMES = sorted({name for path in _PATHS for name in path.split(".")[:-1]})


def is_usable_response() -> Column:
    """Return whether the request succeeded and the response body is a non-empty JSON object. Never null."""
    succeeded = F.col("http_status").isNotNull() & (
        F.col("http_status") < FIRST_ERROR_STATUS
    )
    return succeeded & json_text.is_non_empty_object(F.col("body"))


def get_latest_documents(responses_df: DataFrame) -> DataFrame:
    """Return the latest usable response for each location and batch.

    The body is stored in `document`, or in `other_text` if it needs exact parsing.
    """
    documents_df = responses_df.filter(is_usable_response()).select(
        document_name(F.col("city_key"), F.col("batch_id")).alias("file_name"),
        F.col("requested_at").alias("modified_at"),
        F.col("body").alias("content"),
        "request_id",
        "batch_id",
    )
    latest_df = max_row_per_key(
        documents_df, ["file_name"], ["modified_at", "request_id"]
    )
    return _split_content(latest_df, ~_needs_exact_parse(F.col("content")))


def with_batch_id(files_df: DataFrame) -> DataFrame:
    """Add `batch_id` from the file name suffix, or null if the name does not match."""
    return files_df.withColumn("batch_id", batch_of_document(F.col("file_name")))


def filter_batch_files(files_df: DataFrame) -> DataFrame:
    """Add `batch_id` and drop files that do not belong to a batch."""
    return with_batch_id(files_df).filter(F.col("batch_id").isNotNull())


def split_json_objects(files_df: DataFrame) -> DataFrame:
    """Move `content` to `document` if it is a single JSON object that needs no exact parsing, else to `other_text`."""
    return _split_content(
        files_df,
        json_text.is_json_object(F.col("content"))
        & ~_needs_exact_parse(F.col("content")),
    )


def _split_content(files_df: DataFrame, is_document: Column) -> DataFrame:
    return (
        files_df.withColumn("document", F.when(is_document, F.col("content")))
        .withColumn("other_text", F.when(F.col("document").isNull(), F.col("content")))
        .drop("content")
    )


def flatten(files_df: DataFrame) -> DataFrame:
    """Parse the JSON string in `content` and flatten it with `flatten_parsed`. Supports streaming DataFrames."""
    document = json_text.parse(
        json_text.quote_numbers(F.col("document"), _LEAF_NAMES), DOCUMENT_SCHEMA
    )
    return flatten_parsed(split_json_objects(files_df).withColumn("document", document))


def flatten_parsed(files_df: DataFrame) -> DataFrame:
    """Flatten each file's parsed `document` or raw `other_text` into observation fields, preserving values verbatim.

    An object yields one row, an array one row per element, and a blank file no rows. Anything else yields one row of
    nulls, so the data quality check can detect the corrupt document.
    """
    return _explode_documents(
        files_df, _build_document_leaves_expr(), dropping=("document", "other_text")
    )


@cache
def _build_document_leaves_expr() -> Column:
    """Build the leaf extraction expression. Cached per process because building it takes over a thousand JVM calls."""
    text = F.col("other_text")
    elements = F.when(
        json_text.starts_with_array(text) & ~_needs_exact_parse(text),
        json_text.array_elements(json_text.quote_numbers(text, _LEAF_NAMES)),
    )
    parsed_leaves = F.transform(
        F.transform(
            elements, lambda element: json_text.parse(element, DOCUMENT_SCHEMA)
        ),
        _extract_leaves,
    )
    exact_leaves = F.transform(
        F.when(
            json_text.starts_with_array(text), json_exact.split_top_level(text)
        ).otherwise(F.array(text)),
        _extract_leaves_exact,
    )
    # The parser returns null for very deeply nested elements, so fall back to exact parsing.
    return (
        F.when(text.isNull(), F.array(_extract_leaves(F.col("document"))))
        .when(json_text.is_blank(text), F.array())
        .when(json_text.is_valid_json(text), F.coalesce(parsed_leaves, exact_leaves))
        .otherwise(F.array(F.lit(None)))
    )


def flatten_responses(responses_df: DataFrame) -> DataFrame:
    """Return usable responses with observation fields added. Numbers keep their values but may be reformatted."""
    return _explode_documents(
        responses_df.filter(is_usable_response()),
        F.array(_parse_object_leaves(F.col("body"))),
    )


def extract_location_fields(
    body: Column, string_fields: Sequence[str], numeric_fields: Sequence[str] = ()
) -> Column:
    """Extract fields of a JSON object's `location` as a string array. Non-string `string_fields` values become null."""
    field_names = [*string_fields, *numeric_fields]
    ddl_fields = [f"{name}: variant" for name in string_fields] + [
        f"{name}: string" for name in numeric_fields
    ]

    def extract_from_struct(location: Column) -> Column:
        return F.array(
            *(json_text.string_value(location[name]) for name in string_fields),
            *map(location.getField, numeric_fields),
        )

    def decode_raw_value(value: Column, index: Column) -> Column:
        return F.when(
            value.startswith('"') | (index >= len(string_fields)),
            json_exact.as_text(value),
        )

    parsed_values = bind_value(
        json_text.parse(body, f"location struct<{', '.join(ddl_fields)}>")["location"],
        extract_from_struct,
    )
    exact_values = F.transform(
        json_exact.extract_paths(body, [f"location.{name}" for name in field_names]),
        decode_raw_value,
    )
    return F.when(
        json_text.is_unusual(body, ["location"], field_names), exact_values
    ).otherwise(parsed_values)


def classify_files(files_df: DataFrame) -> DataFrame:
    """Add each file's `batch_id`, its `verdict` and, for a single JSON object, the number of `missing_fields`."""
    content = F.col("content")
    format_issue = (
        F.when(F.col("batch_id").isNull(), "stray")
        .when(json_text.is_json_object(content), None)
        .when(json_text.is_blank(content), "blank")
        .when(_is_json_array(content), "array")
        .otherwise("corrupt")
    )
    is_object = F.col("verdict").isNull()
    missing_count = len(FIELDS) - F.size(F.array_compact(_parse_object_leaves(content)))
    completeness = F.when(F.col("missing_fields") > 0, "incomplete").otherwise(
        "complete"
    )
    return (
        with_batch_id(files_df)
        .withColumn("verdict", format_issue)
        .withColumn("missing_fields", F.when(is_object, missing_count))
        .withColumn("verdict", F.coalesce("verdict", completeness))
    )


def _is_json_array(text: Column) -> Column:
    return json_text.starts_with_array(text) & json_text.is_valid_json(text)


def _explode_documents(
    df: DataFrame, documents: Column, dropping: tuple[str, ...] = ()
) -> DataFrame:
    """Explode `documents` into one row per document, with a column per field.

    The generator also stops the optimizer from inlining the parse into downstream filters once per field.
    """
    passthrough_cols = [name for name in df.columns if name not in dropping]
    field_cols = (
        F.col("leaves")[index].alias(field.name) for index, field in enumerate(FIELDS)
    )
    return df.select(*passthrough_cols, F.explode(documents).alias("leaves")).select(
        *field_cols, *passthrough_cols
    )


def _needs_exact_parse(text: Column) -> Column:
    return json_text.is_unusual(text, _CONTAINER_NAMES, _LEAF_NAMES)


def _extract_leaves(parsed: Column) -> Column:
    return F.array(
        *(
            reduce(lambda value, name: value[name], path.split("."), parsed)
            for path in _PATHS
        )
    )


def _extract_leaves_exact(text: Column) -> Column:
    return F.transform(json_exact.extract_paths(text, _PATHS), json_exact.as_text)


def _parse_object_leaves(text: Column) -> Column:
    return F.when(_needs_exact_parse(text), _extract_leaves_exact(text)).otherwise(
        bind_value(json_text.parse(text, DOCUMENT_SCHEMA), _extract_leaves)
    )
