"""Reports on provider API requests: outcomes, request rates and returned city names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions import json_text
from skyledger.functions.logic import prevent_inlining
from skyledger.operators.documents import (
    FIRST_ERROR_STATUS,
    is_usable_response,
    extract_location_fields,
)
from skyledger.operators.groups import with_group_aggregates
from skyledger.operators.ordered import running_sum
from skyledger.scratch import materialize

RATE_LIMITED_STATUS = 429
FIRST_SERVER_ERROR_STATUS = 500


def summarise_outcomes(responses: DataFrame) -> DataFrame:
    """Count requests and locations per batch and outcome (usable, or the reason the response was skipped)."""
    status, body = F.col("http_status"), F.col("body")
    outcome = (
        F.when(status.isNull(), "timeout")
        .when(status == RATE_LIMITED_STATUS, "rate_limited")
        .when(status >= FIRST_SERVER_ERROR_STATUS, "server_error")
        .when(status >= FIRST_ERROR_STATUS, "client_error")
        .when(json_text.is_non_empty_object(body), "usable")
        .when(json_text.is_blank(body) | json_text.is_valid_json(body), "empty")
        .otherwise("bad_json")
    )
    return (
        responses.select("request_id", "batch_id", "city_key", outcome.alias("outcome"))
        .distinct()
        .groupBy("batch_id", "outcome")
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("city_key").alias("locations"),
        )
        .withColumn(
            "share",
            F.col("requests") / F.sum("requests").over(Window.partitionBy("batch_id")),
        )
    )


def compute_peak_request_rates(responses: DataFrame) -> DataFrame:
    """Return each collector's daily request count, its peak in any 60-second window, and when the peak first occurred.

    Each request emits a +1 event when it is made and a -1 event 60 seconds later. Their running sum gives the
    sliding-window count, which avoids a self-join and spreads a high-volume collector across many tasks.
    """
    request_counts = (
        responses.select("request_id", "collector_id", "requested_at", "http_status")
        .distinct()
        .groupBy("collector_id", "requested_at")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("http_status") == RATE_LIMITED_STATUS).alias(
                "rate_limited"
            ),
        )
    )
    requested_at = F.col("requested_at")
    requests = F.col("requests")
    start_event = F.struct(requested_at.alias("at"), requests.alias("step"))
    expiry_event = F.struct(
        (requested_at + F.expr("INTERVAL 60 SECONDS")).alias("at"),
        (-requests).alias("step"),
    )
    events = request_counts.select(
        "collector_id", "rate_limited", F.inline(F.array(start_event, expiry_event))
    )
    rolling_counts = running_sum(events, ["collector_id"], ["at"], "step", "load")
    return (
        rolling_counts.filter(F.col("step") > 0)
        .groupBy("collector_id", F.col("at").cast("date").alias("request_date"))
        .agg(
            F.sum("step").alias("requests"),
            F.sum("rate_limited").alias("rate_limited"),
            F.max("load").alias("peak_per_minute"),
            F.min(F.struct(-F.col("load"), "at"))["at"].alias("peak_at"),
        )
    )


def build_city_name_mapping(responses: DataFrame) -> DataFrame:
    """Map configured city keys to the names returned by the API, to identify renamed and merged locations."""
    city_name = extract_location_fields(F.col("body"), ["name"])[0]
    pairs = materialize(
        responses.filter(is_usable_response())
        .withColumn("city", prevent_inlining(city_name))
        .filter(F.col("city").isNotNull())
        .groupBy("city_key", "city")
        .agg(
            F.count_distinct("request_id").alias("responses"),
            F.max("requested_at").alias("last_seen"),
        )
        .withColumn("same_name", F.col("city_key") == F.col("city"))
    )
    pairs_with_counts = with_group_aggregates(
        pairs, ["city"], F.count("*").alias("keys_for_city")
    )
    pairs_with_counts = with_group_aggregates(
        pairs_with_counts, ["city_key"], F.count("*").alias("cities_for_key")
    )
    return pairs_with_counts.select(*pairs.columns, "keys_for_city", "cities_for_key")
