"""Boundary-condition tests for reports, checked against hand-computed rows."""

from datetime import timedelta

from skyledger.models import dewpoint
from skyledger.queries import learning, quality
from skyledger.schema import FLAT_SCHEMA
from tests.helpers import (
    NOW,
    make_flat_row,
    make_dataframe,
    hour,
    make_raw_file,
    reading,
    values,
)


def test_rule_violations_are_counted_with_and_without_duplicates(ask):
    rows = [make_flat_row(humidity="n/a")] * 2 + [
        make_flat_row(last_updated=day) for day in ("1899-12-31 23:59", "1900-01-01")
    ]
    result = ask(quality.dq_rule_counts, processed_weather=rows)
    assert values(
        result, "dq_type", "flagged_rows", "distinct_rows", "flagged_share"
    ) == [
        ("bad_datatypes", 2, 1, 0.5),
        ("bad_timestamps", 1, 1, 0.25),
        ("duplicate_fields", 2, 1, 0.5),
        ("null_fields", 0, 0, 0.0),
    ]


def test_row_can_be_staged_quarantined_both_or_neither(ask):
    rows = [
        make_flat_row(),
        make_flat_row(local_time="1900-01-01"),
        make_flat_row(local_time=None),
        *[make_flat_row(gust_kph="")] * 2,
    ]
    assert values(
        ask(quality.dq_tag_rows, processed_weather=rows),
        "outcome",
        "dup_count",
        "broken_rules",
    ) == [
        *[("both", 2, "duplicate_fields,bad_datatypes")] * 2,
        ("neither", 1, ""),
        ("quarantined", 1, "null_fields,bad_timestamps"),
        ("staged", 1, ""),
    ]


def test_cast_reports_non_null_fields_that_fail_to_parse(ask):
    rows = [
        make_flat_row(humidity=text)
        for text in ("-81.5", "2147483647.4", "2147483647.5", None)
    ]
    result = values(
        ask(quality.cast_flat_rows, processed_weather=rows),
        "humidity",
        "unreadable_fields",
    )
    assert result == [(None, ""), (None, "humidity"), (-82, ""), (2**31 - 1, "")]


def test_differently_formatted_duplicates_are_detected_despite_unparseable_measure(ask):
    rows = [
        make_flat_row(temperature_c=temperature, gust_kph=gust)
        for temperature, gust in (("12", "?"), ("12.0", "?"), ("12.", "x"))
    ]
    result = ask(quality.dq_respelled_duplicates, processed_weather=rows)
    assert values(result, "temperature_c", "gust_kph", "spellings", "row_count") == [
        (12.0, None, 2, 2)
    ]


def test_file_is_late_only_when_delay_exceeds_one_hour(ask):
    files = [
        make_raw_file(f"m{delay}", "", modified_at=NOW + timedelta(minutes=delay))
        for delay in (60, 61)
    ]
    result = ask(quality.late_document_report, raw_files=files)
    assert values(result, "file_name", "delay_minutes") == [
        (files[1]["file_name"], 61.0)
    ]


def test_rows_missing_only_dewpoint_are_imputed_or_rejected_with_reason(spark):
    cases = [
        {"city": "old", "local_time": "1850-01-01"},
        {"humidity": "255"},
        {},
        {},
        {"wind_dir": None},
    ]
    rows = [
        make_flat_row(humidity=str(n), temperature_c=str(n % 7 + 10))
        for n in range(40, 90)
    ]
    rows += [make_flat_row(dewpoint_c=None, **overrides) for overrides in cases]
    imputed, rejected = dewpoint.fill_missing_dewpoints(
        make_dataframe(spark, rows, FLAT_SCHEMA)
    )
    assert values(imputed.dropna(), "city") == ["old"]
    assert values(rejected, "reason") == ["duplicate_fields", "impossible_humidity"]


def test_future_dated_reading_does_not_shift_forecast_window(ask):
    history = [*map(reading, range(72)), reading(30, last_updated="2034-01-01 00:00")]
    result = ask(learning.forecast_day_ahead_bands, weather_history=history)
    assert values(result, "target_hour") == list(map(hour, range(72, 96)))
