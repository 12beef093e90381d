"""Definitions of the tables maintained by the streaming jobs."""

from pyspark.sql import functions as F

from skyledger import schema
from skyledger.operators.rules import RULE_NAMES
from skyledger.sources.tables import BY_BATCH_DAY, BY_OBSERVATION_DATE, date_partition
from skyledger.sources.warehouse import Partition, TableSpec

CITY_SHARDS = 8
# The number of micro-batches between merges of CONDITION_CHANGES into CURRENT_CONDITIONS.
CHANGE_SLOTS = 32

# The ID of the micro-batch that wrote a row, used to detect replays.
EPOCH = {"epoch": "bigint"}
BY_CITY_SHARD = (
    Partition(
        "shard", "bigint", lambda: F.pmod(F.xxhash64("city"), F.lit(CITY_SHARDS))
    ),
)

STAGING = TableSpec(
    "staging", "live_valid_weather", schema.FLAT_SCHEMA | EPOCH, BY_BATCH_DAY
)
QUARANTINE = TableSpec(
    "quarantine", "live_invalid_weather", schema.QUARANTINE_SCHEMA | EPOCH, BY_BATCH_DAY
)
SEEN_ROWS = TableSpec(
    "live",
    "seen_rows",
    schema.FLAT_SCHEMA
    | {"row_hash": "bigint", "copies": "bigint", "dup_count": "bigint"}
    | dict.fromkeys(("is_valid", *RULE_NAMES), "boolean")
    | EPOCH,
    BY_BATCH_DAY,
)
DQ_RESULTS = TableSpec(
    "live",
    "dq_verdicts",
    schema.BATCH_ID_SCHEMA
    | dict.fromkeys(("row_count", "valid_rows", *RULE_NAMES), "bigint")
    | {"dq_passed": "boolean"}
    | EPOCH,
    BY_BATCH_DAY,
)

READINGS = TableSpec("live", "readings", schema.READING_SCHEMA, BY_OBSERVATION_DATE)
REJECTED_RESPONSES = TableSpec(
    "quarantine",
    "live_rejected_responses",
    schema.RESPONSE_SCHEMA | EPOCH,
    BY_BATCH_DAY,
)

CURRENT_CONDITIONS = TableSpec(
    "live",
    "current_conditions",
    {"city": "string", "observed_at": "timestamp_ntz"}
    | schema.BATCH_ID_SCHEMA
    | schema.READING_SCHEMA,
    BY_CITY_SHARD,
)
CONDITION_CHANGES = TableSpec(
    "live",
    "condition_changes",
    CURRENT_CONDITIONS.columns,
    (
        Partition(
            "slot",
            "bigint",
            lambda: F.col("epoch") % CHANGE_SLOTS,
            varies_within_write=False,
        ),
    ),
)
REGION_PERIODS = TableSpec(
    "live",
    "region_periods",
    {"country": "string", "region": "string", "period_start": "timestamp_ntz"}
    | {
        "row_count": "bigint",
        "temp_sum": "double",
        "max_gust_kph": "double",
        "wet_rows": "bigint",
    }
    | EPOCH,
    (date_partition("period_start", "period_date"),),
)
GUSTS = TableSpec(
    "live",
    "gusts",
    {"city": "string", "observed_at": "timestamp_ntz", "gust_kph": "double"},
    BY_OBSERVATION_DATE,
)
GUST_ALERTS = TableSpec(
    "live",
    "gust_alerts",
    {"city": "string", "started_at": "timestamp_ntz", "ended_at": "timestamp_ntz"}
    | {"gust_times": "bigint", "peak_gust_kph": "double"},
    (date_partition("ended_at", "end_date"),),
)
# Every date range that an alert has ever had, used to find the partitions that a new gust can affect.
ALERT_SPANS = TableSpec(
    "live",
    "alert_spans",
    {"start_date": "date", "end_date": "date"},
    (Partition("end_year", "int", lambda: F.year("end_date")),),
)
RUNS = TableSpec(
    "live",
    "runs",
    {"collector_id": "bigint"}
    | schema.BATCH_ID_SCHEMA
    | {
        "started_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
        "verdict": "string",
    },
    BY_BATCH_DAY,
)
