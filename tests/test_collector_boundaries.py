"""Boundary-condition tests for the settings, request and audit reports, checked against hand-computed rows."""

import json
from datetime import timedelta

from skyledger.queries import collectors
from tests.helpers import (
    MIDNIGHT,
    make_audit_row,
    make_document,
    make_final_row,
    hour,
    make_response,
    values,
)


def make_settings_version(
    settings_id: int, hour_offset: float, cities: dict | None = None, **overrides
) -> dict:
    """Build a row for one version of a collector's settings, using a fake API key."""
    content = json.dumps({"api_key": "k", "cities": cities})
    return {
        "settings_id": settings_id,
        "collector_id": 1,
        "saved_at": hour(hour_offset),
        "content": content,
    } | overrides


def test_coordinates_must_be_two_numbers_within_bounds(ask):
    cities = {"A": " -90 , 180", "a": "90.1,0", "B": "1;2", "C": "1,2,3", "D": None}
    result = ask(
        collectors.settings_location_list,
        settings_files=[make_settings_version(1, 0, cities)],
    )
    assert values(result, "city_key", "coords", "lat", "lon") == [
        ("A", " -90 , 180", -90.0, 180.0),
        *((key, cities[key], None, None) for key in "BCDa"),
    ]


def test_latest_settings_are_current_regardless_of_status(ask):
    files = [
        make_settings_version(1, 5, {"A": None, "a": "x"}),
        make_settings_version(2, 5, content=""),
        make_settings_version(3, 0, content=None),
        make_settings_version(
            4, 0, content='{"api_key": 7, "cities": {"A": "1,2", "A": "3,4"}}'
        ),
    ]
    result = ask(collectors.settings_validation, settings_files=files)
    assert values(result, "settings_id", "status", "locations", "is_current") == [
        (1, "ok", 2, False),
        (2, "invalid_json", 0, True),
        (3, "missing_file", 0, False),
        (4, "missing_values", 1, False),
    ]


def test_location_history_ignores_invalid_settings_and_opens_new_interval_when_readded(
    ask,
):
    versions = (
        {"A": "1,2", "B": None},
        {},
        {"A": "1, 2", "B": None},
        {"B": None},
        {"A": "1, 2", "B": None},
    )
    files = [make_settings_version(n, n, cities) for n, cities in enumerate(versions)]
    result = ask(collectors.location_change_history, settings_files=files)
    assert values(result, "city_key", "first_settings_id", "valid_to", "ended_by") == [
        ("A", 0, hour(2), "changed"),
        ("A", 2, hour(3), "removed"),
        ("A", 4, None, None),
        ("B", 0, None, None),
    ]


def test_coverage_uses_settings_as_of_first_request_in_run(ask):
    files = [
        make_settings_version(1, 1, {"old": ""}),
        make_settings_version(2, 1, dict.fromkeys("ABC", "")),
        make_settings_version(3, 1.5, {"new": ""}),
    ]
    failure = make_response(2, city_key="B", requested_at=hour(2), body="{}")
    responses = [make_response(1, city_key="A", requested_at=hour(1)), failure, failure]
    responses.append(make_response(3, city_key="c", requested_at=hour(2)))
    result = ask(
        collectors.location_coverage, settings_files=files, api_responses=responses
    )
    assert values(result, *result.columns[2:]) == [
        ("B", 2, 1, "failed"),
        ("C", 2, 0, "not_requested"),
    ]


def test_name_map_reports_merged_and_renamed_keys_and_excludes_numeric_names(ask):
    key_name_pairs = (("A", "A"), ("A", "Ash"), ("B", "Ash"), ("C", 5))
    responses = [
        make_response(n, city_key=key, body=make_document(city=name))
        for n, (key, name) in enumerate(key_name_pairs)
    ]
    result = ask(collectors.location_name_map, api_responses=responses * 2).drop(
        "last_seen"
    )
    assert values(result, *result.columns) == [
        ("A", "A", 1, True, 1, 2),
        ("A", "Ash", 1, False, 2, 2),
        ("B", "Ash", 1, False, 2, 1),
    ]


def test_request_is_classified_by_first_matching_outcome(ask):
    cases = [{"http_status": status} for status in (None, 399, 400, 429, 499, 500)]
    cases += [{"body": body} for body in (" \n", "[1]", "{", '{"error": 1}')]
    responses = [make_response(n, **case) for n, case in enumerate(cases)]
    result = ask(
        collectors.fetch_outcome_summary, api_responses=[*responses, responses[0]]
    )
    assert values(result, "outcome", "requests", "share") == [
        ("bad_json", 1, 0.1),
        ("client_error", 2, 0.2),
        ("empty", 2, 0.2),
        ("rate_limited", 1, 0.1),
        ("server_error", 1, 0.1),
        ("timeout", 1, 0.1),
        ("usable", 2, 0.2),
    ]


def test_rate_window_excludes_request_exactly_sixty_seconds_earlier(ask):
    times = [
        MIDNIGHT + timedelta(seconds=seconds)
        for seconds in (-30, -29.5, 30, 30, 200, 200, 200)
    ]
    responses = [make_response(n, requested_at=time) for n, time in enumerate(times)]
    result = ask(collectors.fetch_rate_peaks, api_responses=[*responses, responses[-1]])
    assert values(result, "requests", "peak_per_minute", "peak_at") == [
        (2, 2, times[1]),
        (5, 3, times[2]),
    ]


def test_phase_uses_latest_status_and_prefers_success_on_ties(ask):
    load = make_audit_row("load", at=hour(1), rows_processed=4)
    audit = [
        make_audit_row("ingest", at=hour(0)),
        make_audit_row("ingest", "failed", hour(0.5)),
        load,
        load,
    ]
    audit += [
        make_audit_row("load", "failed", hour(1)),
        make_audit_row("load", at=hour(0.75), rows_processed=None),
    ]
    result = ask(collectors.audit_run_overview, run_audit=audit)
    assert values(result, *result.columns[2:]) == [
        ("failed", None, None, "success", 5, 4, hour(0), 3601.0)
    ]


def test_run_restarts_after_furthest_completed_phase(ask):
    audit = [
        make_audit_row("dq", "failed", batch_id="bad rows", error_message=""),
        make_audit_row("ingest", batch_id="crashed", rows_processed=None),
        *(
            make_audit_row("dq", "failed", batch_id="crashed", error_message=text)
            for text in "ab"
        ),
        make_audit_row("ingest", batch_id="empty", rows_processed=0),
        make_audit_row("load", batch_id="loaded"),
    ]
    assert values(
        ask(collectors.audit_restart_plan, run_audit=audit),
        "batch_id",
        "resume_phase",
        "last_error",
    ) == [
        ("bad rows", "load", None),
        ("crashed", "process", "b"),
        ("empty", "ingest", None),
    ]


def test_percentiles_are_discrete_and_exclude_negative_durations(ask):
    durations = [("load", n) for n in range(-1, 20)] + [("dq", -1)]
    audit = [
        make_audit_row(phase, at=MIDNIGHT, end_time=MIDNIGHT + timedelta(seconds=n))
        for phase, n in durations
    ]
    result = ask(collectors.audit_phase_durations, run_audit=audit * 2)
    assert values(result, *result.columns[1:]) == [
        ("dq", 1, 0, 1, None, None, None, None),
        ("load", 21, 0, 1, 9.5, 9.0, 18.0, 19.0),
    ]


def test_hour_with_only_a_retry_counts_as_missed(ask):
    audit = [
        make_audit_row("ingest", at=hour(offset), batch_id=batch)
        for offset, batch in ((0.9, "a"), (1.5, "a"), (3, "b"))
    ]
    result = ask(collectors.audit_missed_hours, run_audit=audit)
    assert values(result, *result.columns[1:]) == [
        (hour(1), "20240306_010000", 2),
        (hour(2), "20240306_020000", 2),
    ]


def test_backfill_uses_locations_configured_at_start_of_missed_hour(ask):
    audit = [
        make_audit_row("ingest", at=hour(offset), batch_id=str(offset))
        for offset in (0, 4)
    ]
    files = [
        make_settings_version(1, 2, {"A": "1,2"}),
        make_settings_version(2, 2.01, {"B": "3,4"}),
        make_settings_version(3, 2.5, {}),
    ]
    result = ask(
        collectors.backfill_request_list, run_audit=audit, settings_files=files
    )
    assert values(result, "missed_hour", "city_key", "coords") == [
        (hour(2), "A", "1,2"),
        (hour(3), "B", "3,4"),
    ]


def test_outage_requires_at_least_two_consecutive_failed_runs(ask):
    audit = [make_audit_row("load", "failed", batch_id=batch) for batch in "abcdefgh"]
    audit += [make_audit_row("load", at=hour(99), batch_id=batch) for batch in "be"]
    result = ask(collectors.audit_failure_streaks, run_audit=audit)
    assert values(result, *result.columns[1:]) == [
        ("c", "d", 2, "e"),
        ("f", "h", 3, None),
    ]


def test_errors_are_grouped_by_first_line_with_numbers_masked(ask):
    messages = (
        "HTTP 503 after 2.5 s\ntrace",
        "HTTP 4 after 10.25 s",
        "http 503",
        "",
        None,
    )
    audit = [
        make_audit_row("ingest", "failed", error_message=text, collector_id=n)
        for n, text in enumerate(messages)
    ]
    result = ask(
        collectors.audit_error_summary,
        run_audit=[*audit, audit[0], make_audit_row("ingest", error_message="x")],
    )
    assert values(result, "error_kind", "failures", "collectors", "batches") == [
        ("(none)", 2, 2, 1),
        ("HTTP # after #.# s", 2, 2, 1),
        ("http #", 1, 1, 1),
    ]


def test_duplicate_audit_row_is_not_counted_as_second_load(ask):
    audit = [
        make_audit_row("load", at=hour(offset), batch_id=batch)
        for offset, batch in ((0, "a"), (0, "a"), (0, "b"), (1, "b"))
    ]
    audit.append(make_audit_row("load", "failed", batch_id="c"))
    history = [make_final_row(batch_id=batch) for batch in "abbd"]
    result = ask(
        collectors.reconcile_loaded_rows, run_audit=audit, weather_history=history
    )
    assert values(result, *result.columns) == [
        ("a", 1, 1, 0, 0, "ok"),
        ("b", 2, 2, 0, 1, "loaded_twice"),
        ("c", 0, 0, 0, 0, "not_loaded"),
        ("d", 0, 1, 1, 0, "mismatch"),
    ]
