"""Test the boundary conditions of the data quality reports against hand-computed results."""

import math

from skyledger.queries import quality
from tests.helpers import (
    BATCH_ID,
    LATER_BATCH_ID,
    make_final_row,
    make_flat_row,
    hour,
    make_place,
    reading,
    values,
)


def test_field_profile_distinguishes_null_from_empty_and_rounds_humidity(ask):
    rows = [
        make_flat_row(humidity=text, city=None)
        for text in ("81.5", "81.5", " 7", "", None)
    ]
    result_df = ask(quality.dq_field_profile, processed_weather=rows).filter(
        "field IN ('city', 'humidity')"
    )
    assert values(result_df, *result_df.columns[1:]) == [
        ("city", 5, 5, 0, 0, None, None, None),
        ("humidity", 5, 1, 1, 3, 4, 7.0, 82.0),
    ]


def test_bad_values_of_at_least_one_percent_are_reported_across_fields(ask):
    rows = (
        [make_flat_row(humidity="n/a", local_time="n/a")] * 148
        + [make_flat_row(gust_kph="")] * 3
        + [make_flat_row(wind_kph="N/A")]
    )
    result_df = ask(quality.approx_frequent_bad_values, processed_weather=rows)
    assert values(result_df, *result_df.columns) == [("", 3, 300), ("n/a", 296, 300)]


def test_load_preview_matches_duplicates_one_to_one(ask):
    staged = [
        make_final_row(batch_id=batch_id)
        for batch_id in ("fewer", "new", "same", "same")
    ]
    history = [
        make_final_row(batch_id=batch_id)
        for batch_id in ("fewer", "fewer", "same", "same", "unstaged")
    ]
    result_df = ask(
        quality.staged_load_preview, staged_weather=staged, weather_history=history
    )
    assert values(
        result_df, "batch_id", "verdict", "unchanged_rows", "added_rows", "removed_rows"
    ) == [
        ("fewer", "changed", 1, 0, 1),
        ("new", "new", 0, 1, 0),
        ("same", "identical", 2, 0, 0),
    ]


def test_anomaly_baseline_requires_five_readings_and_nonzero_variance(ask):
    baseline_by_hour = {
        1: (8.0, 8.0, 10.0, 12.0, 12.0),
        2: (8.0, 9.0, 10.0, 11.0),
        3: (10.1,) * 7,
    }
    history = [
        reading(hour_offset - 24 * days_ago, temperature_c=temperature)
        for hour_offset, series in baseline_by_hour.items()
        for days_ago, temperature in enumerate(series, 1)
    ]
    staged = [
        reading(hour_offset, temperature_c=13.0) for hour_offset in baseline_by_hour
    ]
    result_df = ask(
        quality.staged_temperature_anomalies,
        staged_weather=staged,
        weather_history=history,
    )
    rounded_df = result_df.selectExpr(
        "observed_at", "round(normal_c, 9) AS normal_c", "round(z_score, 9) AS z_score"
    )
    assert values(rounded_df, *rounded_df.columns) == [
        (hour(1), 10.0, 1.5),
        (hour(2), None, None),
        (hour(3), None, None),
    ]


def test_preferred_spelling_is_chosen_by_frequency_then_sort_order(ask):
    names = (
        "Sé Vale",
        "Sé Vale",
        "Se\u0301 Vale",
        "se \t vale ",
        "ash",
        "Ash",
        "Alone",
    )
    result_df = ask(
        quality.city_spelling_variants,
        weather_history=[make_final_row(city=name) for name in names],
    )
    assert values(result_df, *result_df.columns) == [
        ("Ash", "ash", 1, "Ash"),
        ("Se\u0301 Vale", "se vale", 1, "Sé Vale"),
        ("Sé Vale", "se vale", 2, "Sé Vale"),
        ("ash", "ash", 1, "Ash"),
        ("se \t vale ", "se vale", 1, "Sé Vale"),
    ]


def test_reading_is_stale_only_when_older_than_sixty_minutes(ask):
    history = [
        reading(12, last_updated=f"2024-03-06 {time}")
        for time in ("12:01", "12:00", "11:00", "10:59:30")
    ]
    result_df = ask(
        quality.stale_feed_report,
        weather_history=[*history, history[0], reading(12, local_time="now")],
    )
    assert values(result_df, *result_df.columns[2:]) == [(4, 1, 1, 30.0, 60.5)]


def test_repeats_require_different_batches_and_identical_timestamp_strings(ask):
    unparseable_row = make_final_row(last_updated="now")
    history = [
        unparseable_row,
        unparseable_row,
        unparseable_row | {"batch_id": LATER_BATCH_ID, "local_time": "later"},
    ]
    history += [
        make_final_row(),
        make_final_row(),
        make_final_row(batch_id=LATER_BATCH_ID, last_updated="2024-03-05 9:15"),
    ]
    result_df = ask(quality.cross_batch_repeats, weather_history=history)
    assert values(result_df, "last_updated", *result_df.columns[-4:]) == [
        ("now", 2, 3, BATCH_ID, LATER_BATCH_ID)
    ]


def test_plausibility_bounds_are_inclusive(ask):
    lower_bound_row = make_final_row(
        temperature_c=-90.0,
        dewpoint_c=-90.0,
        humidity=0,
        pressure_mb=850.0,
        wind_kph=0.0,
        gust_kph=0.0,
    )
    upper_bound_row = make_final_row(
        temperature_c=60.0, humidity=100, pressure_mb=1100.0
    )
    invalid_row = make_final_row(
        temperature_c=60.1,
        dewpoint_c=60.2,
        humidity=101,
        pressure_mb=849.9,
        gust_kph=-0.1,
    )
    result_df = ask(
        quality.plausibility_violations,
        weather_history=[lower_bound_row, upper_bound_row, invalid_row, invalid_row],
    )
    checks = "dewpoint_above_temperature gust_below_wind humidity negative_amount pressure temperature".split()
    assert values(result_df, "check_name", "copies") == [(check, 2) for check in checks]


def test_stuck_sensor_requires_six_consecutive_constant_hours(ask):
    hours_by_city = {
        "six": range(6),
        "five": range(5),
        "gap": (0, 1, 2, 4, 5, 6),
        "mixed": range(9),
    }
    history = [
        reading(hour_offset, city=city)
        for city, hours in hours_by_city.items()
        for hour_offset in hours
    ]
    history.append(reading(4.5, city="mixed", temperature_c=12.6))
    result_df = ask(quality.stuck_temperature_runs, weather_history=history)
    assert values(result_df, *result_df.columns) == [("six", hour(0), hour(5), 6, 12.5)]


def test_neighbour_check_uses_fifty_km_radius_and_eight_degree_tolerance(ask):
    metres_north = {"centre": 0, "north": 50_000, "south": -50_000, "too far": 50_001}
    places = [
        make_place(city, lat=math.degrees(metres / 6_371_000), lon=0.0)
        for city, metres in metres_north.items()
    ]
    temperatures_by_hour = {
        0: {"centre": 19.0, "north": 10.0, "south": 12.0},
        1: {"centre": 19.5, "north": 10.0, "south": 12.0, "too far": 14.0},
        2: {"centre": 40.0, "south": 12.0},
    }
    history = [
        reading(hour_offset, city=city, temperature_c=temperature)
        for hour_offset, temperature_by_city in temperatures_by_hour.items()
        for city, temperature in temperature_by_city.items()
    ]
    result_df = ask(
        quality.neighbour_temperature_check, weather_history=history, places=places
    )
    assert values(result_df, *result_df.columns) == [("centre", hour(1), 19.5, 11.0, 2)]


def test_spike_differs_from_both_adjacent_hours_by_over_six_degrees(ask):
    series = {
        "exactly six": {0: 10.1, 1: 16.1, 2: 10.1},
        "high": {0: 10.0, 1: 16.5, 2: 10.25},
        "low": {0: 10.0, 1: 3.5, 2: 10.0},
        "ramp": {0: 0.0, 1: 10.0, 2: 20.0},
        "beside a gap": {0: 0.0, 1: 30.0, 3: 0.0},
    }
    history = [
        reading(hour_offset, city=city, temperature_c=value)
        for city in series
        for hour_offset, value in series[city].items()
    ]
    result_df = ask(quality.temperature_spikes, weather_history=history)
    assert values(result_df, *result_df.columns) == [
        ("high", hour(1), 16.5, 10.0, 10.25),
        ("low", hour(1), 3.5, 10.0, 10.0),
    ]


def test_observation_gap_must_exceed_three_hours(ask):
    result_df = ask(
        quality.observation_gaps,
        weather_history=map(reading, (0.5, 3.5, 6.75, 6.9, 10)),
    )
    assert values(result_df, *result_df.columns[1:]) == [
        (hour(3.5), hour(6.75), 2),
        (hour(6.9), hour(10), 3),
    ]
