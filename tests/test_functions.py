"""Tests comparing column expressions with Python reference implementations. All malformed inputs are synthetic."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from skyledger.functions import clock, json_text, naming
from skyledger.functions.readable import any_unparseable, read_as
from skyledger.schema import FieldType
from tests import plain
from tests.awkward import MALFORMED_JSON, EDGE_CASE_NUMBERS, EDGE_CASE_TIMESTAMPS
from tests.helpers import make_dataframe, generate_mutations, collect_records

NUMBERS = [
    *EDGE_CASE_NUMBERS,
    "-2147483648.4",
    "-2147483648.5",
    "0.49999999999999994",
    "999999999.9",
    "9" * 400,
    "١٢",
    None,
]
NUMBERS += generate_mutations(
    ["12.5", "-1e3", " 81 "], "0123456789+-.eEfd,_ \t\n\x0b\x0c\x1c\xa0", 1500
)
TIMES = [
    *EDGE_CASE_TIMESTAMPS,
    "0000-01-01",
    "2024-03-05 9:20:59.9999999",
    "2024-03-05 9:20:60",
    "2024-03-05 9",
    None,
]
TIMES += generate_mutations(
    ["2024-03-05 9:20", "2024-02-29T23:59:59.25", "1900-1-1"],
    "0123456789-:. TZ+\t\n\x0b\x0c\x1c",
    3000,
)


def evaluate(spark, expression, inputs, sql_type="string") -> dict:
    df = make_dataframe(
        spark, ({"input": value} for value in inputs), {"input": sql_type}
    )
    return {
        row["input"]: row["output"]
        for row in collect_records(df.withColumn("output", expression(F.col("input"))))
    }


@pytest.mark.parametrize(
    ("kind", "texts", "read"),
    [
        (FieldType.NUMBER, NUMBERS, plain.number),
        (FieldType.WHOLE, NUMBERS, plain.whole),
        (FieldType.TIME, TIMES, plain.time),
    ],
    ids=["number", "whole", "time"],
)
def test_string_parsing_matches_python_reference(spark, kind, texts, read):
    assert evaluate(spark, lambda text: read_as(text, kind), texts) == {
        text: read(text) for text in texts
    }


def test_integer_parsing_rounds_half_away_from_zero(spark):
    actual = evaluate(
        spark,
        lambda text: read_as(text, FieldType.WHOLE),
        ["81.5", "82.5", "-2.5", "4294967295"],
    )
    assert list(actual.values()) == [82, 83, -3, None]


@pytest.mark.parametrize(
    ("kind", "read"), [(FieldType.NUMBER, plain.number), (FieldType.WHOLE, plain.whole)]
)
def test_numeric_fast_path_does_not_miss_unparseable_values(spark, kind, read):
    rng = Random(1)
    rows = [
        dict(zip("abc", rng.choices(NUMBERS[:30] + ["7", "-0.25", None] * 15, k=3)))
        for _ in range(1000)
    ]
    has_unparseable = any_unparseable([F.col(name) for name in "abc"], kind)
    for row in collect_records(
        make_dataframe(spark, rows, dict.fromkeys("abc", "string")).withColumn(
            "found", has_unparseable
        )
    ):
        assert row["found"] is any(
            row[name] is not None and read(row[name]) is None for name in "abc"
        ), row


def test_json_validation_matches_strict_parser(spark):
    seeds = [
        '{"a": {"b": [1, -2.5e3, "x\\n\\u00e9"], "c": null}, "d": true}',
        '[{"a": 1}, "b"]',
        "{}",
        "10",
        '"s"',
    ]
    texts = [
        None,
        *MALFORMED_JSON,
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": 1}]',
        "1, 2",
        '{"a": 1}, {"b": 2}',
    ]
    texts += generate_mutations(seeds, "{}[]\",:\\ \n\t\x0c\x00-+.0e'/", 6000)

    def build_json_checks(text):
        return F.array(
            json_text.is_valid_json(text),
            json_text.is_json_object(text),
            json_text.is_non_empty_object(text),
        )

    for text, actual in evaluate(spark, build_json_checks, texts).items():
        parsed = plain.parse_strict_json(text)
        is_object = isinstance(parsed, dict)
        assert actual == [
            parsed is not plain.INVALID,
            is_object,
            is_object and bool(parsed),
        ], text


def test_document_name_contains_slug_and_batch_id(spark):
    names = evaluate(
        spark,
        lambda key: naming.document_name(key, F.lit("B")),
        [" Ōtaki  Beach", "%s"],
    )
    assert list(names.values()) == ["_ōtaki__beach_weather_B.json", "%s_weather_B.json"]


def test_batch_id_is_extracted_only_from_file_name_suffix(spark):
    expected = {
        "a_weather_20240101_000000_weather_20240305_092000.json": "20240305_092000",
        "a_weather_20240305_092000.json\n": None,
        "a_weather_20240305_092000.json.tmp": None,
        "a_weather_120240305_092000.json": None,
    }
    assert evaluate(spark, naming.batch_of_document, expected) == expected


def test_undated_batches_share_one_day_partition(spark):
    expected = {
        "20240305_092000": "20240305",
        "run-1": "undated",
        "00000042": "undated",
        "": "undated",
    }
    assert evaluate(spark, naming.day_folder, expected) == expected
    assert all(
        naming.day_folders([batch_id]) == {folder}
        for batch_id, folder in expected.items()
    )


def test_timestamps_are_independent_of_session_time_zone(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 5),
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(1900, 1, 1),
    ]

    def build_time_fields(timestamp):
        return F.struct(
            clock.from_epoch_hour(clock.to_epoch_hour(timestamp)).alias("hour"),
            clock.micros_between(
                clock.timestamp_literal("1970-01-01"), timestamp
            ).alias("micros"),
            naming.format_batch_id(timestamp).alias("batch_id"),
            naming.parse_batch_timestamp(naming.format_batch_id(timestamp)).alias(
                "again"
            ),
        )

    for timestamp, actual in evaluate(
        spark, build_time_fields, timestamps, "timestamp_ntz"
    ).items():
        assert actual == {
            "hour": timestamp.replace(minute=0, second=0),
            "micros": (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1),
            "batch_id": f"{timestamp:%Y%m%d_%H%M%S}",
            "again": timestamp,
        }
