"""Reports on landed documents: late arrivals and schema drift across batches."""

import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import json_exact, json_text
from skyledger.functions.clock import MICROS_PER_MINUTE, hours_interval, micros_between
from skyledger.functions.naming import parse_batch_timestamp
from skyledger.operators.documents import filter_batch_files
from skyledger.scratch import materialize


def find_late_documents(files: DataFrame, late_after_hours: int = 1) -> DataFrame:
    """Return files that landed more than `late_after_hours` after their batch started, with the delay.

    These files probably missed batch processing. Files whose batch ID is not a valid timestamp are never reported.
    """
    started_at = parse_batch_timestamp(F.col("batch_id"))
    landed_at = F.col("modified_at")
    delay = (micros_between(started_at, landed_at) / MICROS_PER_MINUTE).alias(
        "delay_minutes"
    )
    late_files = filter_batch_files(files).where(
        landed_at > started_at + hours_interval(late_after_hours)
    )
    return late_files.select(
        "file_name", "batch_id", landed_at.alias("landed_at"), delay
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Return the non-null document count, inferred type and type-change flag per batch and JSON path seen in any batch.

    Documents are first grouped by shape and counted, so each shape is traversed only once per batch.
    """
    content = F.col("content")
    json_objects = filter_batch_files(files).where(json_text.is_json_object(content))
    shapes = materialize(
        json_objects.groupBy(
            "batch_id", json_text.shape(content).alias("shape")
        ).count()
    )
    path_types = shapes.select(
        "batch_id", "count", F.inline(_extract_path_types(F.col("shape")))
    )

    def has_only_types(*types: str) -> Column:
        return F.bool_and(F.size(F.array_except("types", F.lit(list(types)))) == 0)

    doc_count = F.sum(F.when(F.size("types") > 0, F.col("count")).otherwise(0))
    inferred_type = (
        F.when(doc_count == 0, "absent")
        .when(has_only_types("bigint"), "bigint")
        .when(has_only_types("bigint", "double"), "double")
        .when(has_only_types("boolean"), "boolean")
        .when(has_only_types("array"), "array")
        .otherwise("string")
    )
    path_stats = path_types.groupBy("batch_id", "path").agg(
        doc_count.alias("documents"), inferred_type.alias("inferred_type")
    )
    path_stats = materialize(path_stats)

    # Report every path for every batch. The batch list stays small: one per hour, regardless of document volume.
    paths = (
        path_stats.select("path")
        .distinct()
        .withColumn("batches", shapes.agg(F.collect_set("batch_id")).scalar())
    )
    batch_paths = paths.select(F.explode("batches").alias("batch_id"), "path")
    previous_type = F.lag("inferred_type").over(
        Window.partitionBy("path").orderBy("batch_id")
    )
    return (
        batch_paths.join(path_stats, ["batch_id", "path"], "left")
        .fillna({"documents": 0, "inferred_type": "absent"})
        .withColumn(
            "changed", F.coalesce(previous_type != F.col("inferred_type"), F.lit(False))
        )
    )


def _infer_member_types(json_object: str) -> dict:
    """Parse a valid JSON object of any nesting depth, replacing each non-object value with its type name."""
    type_names = {
        '"': "string",
        "[": "array",
        "t": "boolean",
        "f": "boolean",
        "n": None,
    }
    stack, key, array_depth = [{}], "", 0
    for token in filter(
        None, map(str.strip, re.findall(json_exact.TOKEN_PATTERN, json_object))
    ):
        if array_depth:
            array_depth += (token == "[") - (token == "]")
        elif token == "}":
            stack.pop()
        elif token in (",", ":"):
            continue
        elif key is None:
            key = json.loads(token)
        else:
            numeric_type = "bigint" if token.lstrip("-").isdigit() else "double"
            stack[-1][key] = value = (
                {} if token == "{" else type_names.get(token[0], numeric_type)
            )
            stack += [value] * (token == "{")
            key, array_depth = None, int(token == "[")
    return stack[0][""]


def _extract_path_types(document: Column) -> Column:
    """Return the path and types of every non-object value. Null values contribute no type.

    A path has multiple types only when keys containing dots cause different members to share the same path.
    """

    def flatten_types(text: str) -> list[dict]:
        types_by_path = {}
        stack = [("", _infer_member_types(text))]
        while stack:
            prefix, members = stack.pop()
            for name, value in members.items():
                if isinstance(value, dict):
                    stack.append((f"{prefix}{name}.", value))
                else:
                    types_by_path.setdefault(prefix + name, []).extend(
                        [] if value is None else [value]
                    )
        return [{"path": path, "types": types} for path, types in types_by_path.items()]

    @F.pandas_udf("array<struct<path: string, types: array<string>>>")
    def flatten_types_udf(texts: pd.Series) -> pd.Series:
        return texts.map(flatten_types)

    return flatten_types_udf(document)
