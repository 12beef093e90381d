"""Batch-level and row-level data quality reports on flattened rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.logic import any_of, join_condition_labels
from skyledger.functions.readable import any_unparseable, is_unparseable, read_as
from skyledger.operators.conversion import (
    get_field_columns,
    has_unparseable_measure,
    cast_fields,
)
from skyledger.operators.groups import explode_range, top_n_per_key
from skyledger.operators.rules import (
    RULE_NAMES,
    WEATHER_RULES,
    RuleSet,
    broken_rules,
    deduplicate_with_counts,
    flag_violations,
    build_quarantine_rows,
)
from skyledger.schema import (
    FIELD_NAMES,
    FIELD_TYPES,
    MEASURE_FIELDS,
    TIME_FIELDS,
    TYPED_FIELDS,
    FieldType,
)
from skyledger.scratch import materialize


def count_rule_violations(
    flat_df: DataFrame, rules: RuleSet = WEATHER_RULES
) -> DataFrame:
    """Return total and distinct flagged row counts per batch and rule, with the flagged share of the batch."""
    count_exprs = {
        rule: F.struct(
            F.sum(F.when(F.col(rule), F.col("copies")).otherwise(0)).alias(
                "flagged_rows"
            ),
            F.count_if(rule).alias("distinct_rows"),
        ).alias(rule)
        for rule in RULE_NAMES
    }
    return (
        flag_violations(flat_df, rules)
        .groupBy("batch_id")
        .agg(F.sum("copies").alias("row_count"), *count_exprs.values())
        .unpivot(["batch_id", "row_count"], list(count_exprs), "dq_type", "counts")
        .select(
            "batch_id",
            "dq_type",
            "counts.*",
            F.expr("counts.flagged_rows / row_count AS flagged_share"),
        )
    )


def tag_rows(flat_df: DataFrame, rules: RuleSet = WEATHER_RULES) -> DataFrame:
    """Tag every row with its duplicate count, violated rules and routing outcome.

    The `outcome` column also identifies rows that are both staged and quarantined, and rows that are neither.
    """
    has_violation = any_of(broken_rules().values())
    outcome = F.when(
        rules.is_valid(), F.when(has_violation, "both").otherwise("staged")
    ).otherwise(F.when(has_violation, "quarantined").otherwise("neither"))
    tagged = flag_violations(flat_df, rules).withColumns(
        {"broken_rules": join_condition_labels(broken_rules()), "outcome": outcome}
    )
    with_duplicates = explode_range(tagged, F.lit(1), F.col("copies"), "copy")
    return with_duplicates.select(
        *flat_df.columns, "dup_count", "broken_rules", "outcome"
    )


def find_numeric_duplicates(flat_df: DataFrame) -> DataFrame:
    """Return rows within a batch that differ only in numeric formatting (`12` vs `12.0`), as they would be loaded.

    The duplicate rule compares strings and misses these. Unparseable measures are compared as text and output as null.
    """
    unparseable = F.array(
        *(
            F.when(is_unparseable(F.col(name), FIELD_TYPES[name]), F.col(name))
            for name in MEASURE_FIELDS
        )
    )
    return (
        cast_fields(
            deduplicate_with_counts(flat_df).withColumn("unreadable", unparseable),
            MEASURE_FIELDS,
        )
        .groupBy(*flat_df.columns, "unreadable")
        .agg(F.count("*").alias("spellings"), F.sum("copies").alias("row_count"))
        .filter(F.col("spellings") > 1)
        .drop("unreadable")
    )


def profile_fields(flat_df: DataFrame) -> DataFrame:
    """Return null, unparseable and distinct counts, maximum length and value range per batch and field."""
    text = F.col("text")
    value_counts = (
        flat_df.unpivot("batch_id", list(FIELD_NAMES), "field", "text")
        .groupBy("batch_id", "field", "text")
        .count()
    )

    def parse_if_type(field_type: FieldType) -> Column:
        return F.when(
            F.col("field").isin(
                *(name for name in FIELD_TYPES if FIELD_TYPES[name] is field_type)
            ),
            read_as(text, field_type),
        )

    # Parse each distinct value once rather than once per input row.
    value_counts = value_counts.withColumn(
        "value",
        F.coalesce(
            parse_if_type(FieldType.NUMBER),
            parse_if_type(FieldType.WHOLE).cast("double"),
        ),
    )
    is_parsed = (
        F.col("value").isNotNull()
        | parse_if_type(FieldType.TIME).isNotNull()
        | parse_if_type(FieldType.TEXT).isNotNull()
    )
    return value_counts.groupBy("batch_id", "field").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(text.isNull(), F.col("count")).otherwise(0)).alias("nulls"),
        F.sum(F.when(text.isNotNull() & ~is_parsed, F.col("count")).otherwise(0)).alias(
            "unreadable"
        ),
        F.count(text).alias("distinct_values"),
        F.max(F.length(text)).alias("max_length"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def find_frequent_invalid_values(
    flat_df: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Return the values that each account for at least `min_share` of all unparseable measures and timestamps.

    Counts are exact: invalid values are rare and pre-aggregated before the shuffle, so a sketch would save nothing.
    """
    invalid_values = (
        F.when(is_unparseable(F.col(name), FIELD_TYPES[name]), F.col(name))
        for name in TYPED_FIELDS
    )
    has_invalid_value = has_unparseable_measure(get_field_columns()) | any_unparseable(
        [F.col(name) for name in TIME_FIELDS], FieldType.TIME
    )
    occurrences = (
        flat_df.filter(has_invalid_value)
        .select(F.explode(F.array(*invalid_values)).alias("bad_value"))
        .dropna()
    )
    counts = occurrences.groupBy("bad_value").agg(F.count("*").alias("estimate"))
    total = counts.agg(F.sum("estimate")).scalar()
    return counts.withColumn("total", total).filter(
        F.col("estimate") >= F.col("total") * min_share
    )


def sample_quarantined_rows(
    flat_df: DataFrame, size: int = 5, seed: int = 0, rules: RuleSet = WEATHER_RULES
) -> DataFrame:
    """Return a stratified random sample of `size` distinct quarantined rows per batch and rule, with stratum sizes.

    Rows are ranked by a seeded hash of their content, so the sample is independent of duplicates and row order.
    """
    stratum_keys = ["batch_id", "dq_type"]
    quarantined = materialize(build_quarantine_rows(flat_df, rules).drop("dup_count"))
    # Serialize to JSON first: hashing columns directly skips nulls, so rows differing only in null positions collide.
    row_json = F.to_json(F.struct(*quarantined.columns))
    hashed_rows = quarantined.withColumn("lot", F.xxhash64(F.lit(seed), row_json))
    sampled_rows = top_n_per_key(
        hashed_rows,
        stratum_keys,
        [F.col(name) for name in ("lot", *flat_df.columns)],
        size,
    )
    stratum_sizes = quarantined.groupBy(*stratum_keys).agg(
        F.count("*").alias("stratum_rows")
    )
    return sampled_rows.join(stratum_sizes, stratum_keys).select(
        *quarantined.columns, "stratum_rows"
    )
