"""Boundary tests for the weather reports, using hand-calculated expected rows."""

from skyledger.queries import weather
from tests.helpers import LATER_BATCH_ID, hour, make_place, reading, values


def test_daily_summary_deduplicates_readings_and_aggregates_precipitation_hourly(ask):
    first_reading = reading(
        0, temperature_c=10.0, precip_mm=1.0, condition_desc="Rain "
    )
    history = [
        first_reading,
        first_reading | {"batch_id": LATER_BATCH_ID, "local_time": "2024-03-06 1:20"},
        reading(0.5, temperature_c=20.0, precip_mm=3.0, condition_desc="RAIN"),
        reading(23, temperature_c=-100.0, precip_mm=0.5, condition_desc="fog"),
        reading(23.99, temperature_c=30.0, precip_mm=0.5, condition_desc="Fog"),
        reading(24),
        reading(0, last_updated="1899-12-31 23:59"),
    ]
    result_df = ask(weather.daily_city_summary, weather_history=history)
    assert values(
        result_df,
        "obs_date",
        "readings",
        "hours",
        "mean_temp_c",
        "precip_mm",
        "main_condition",
    ) == [
        (hour(0).date(), 4, 2, -10.0, 2.5, "fog"),
        (hour(24).date(), 1, 1, 12.5, 0.0, "bright sun"),
    ]


def test_hourly_series_interpolates_gaps_of_at_most_six_hours(ask):
    history = [
        reading(offset, temperature_c=temp_c)
        for offset, temp_c in ((0, -1.0), (0.5, 1.0), (7, 14.0), (15, 3.0))
    ]
    actual = values(
        ask(weather.hourly_series_filled, weather_history=history),
        "obs_hour",
        "readings",
        "temp_c",
    )
    assert [
        (obs_hour, count, round(temp_c, 9)) for obs_hour, count, temp_c in actual
    ] == [
        (hour(0), 2, 0.0),
        *((hour(offset), 0, 2.0 * offset) for offset in range(1, 7)),
        (hour(7), 1, 14.0),
        (hour(15), 1, 3.0),
    ]


def test_rolling_window_includes_23_preceding_clock_hours_and_weights_readings_equally(
    ask,
):
    samples = (
        (0, 0.0, 1000.0),
        (0.5, 3.0, 1002.0),
        (3, 9.0, 1005.0),
        (23, 12.0, 990.0),
        (24, 3.0, 990.0),
    )
    history = [
        reading(offset, temperature_c=temp_c, pressure_mb=pressure)
        for offset, temp_c, pressure in samples
    ]
    result_df = ask(weather.rolling_day_statistics, weather_history=history)
    assert values(
        result_df,
        "obs_hour",
        "readings_24h",
        "mean_temp_c",
        "min_temp_c",
        "pressure_change_3h",
    ) == [
        (hour(0), 2, 1.5, 0.0, None),
        (hour(3), 3, 4.0, 0.0, 4.0),
        (hour(23), 4, 6.0, 0.0, None),
        (hour(24), 3, 8.0, 3.0, None),
    ]


def test_region_rollup_aggregates_over_readings_and_labels_unmatched_cities_unknown(
    ask,
):
    places = [
        make_place("A", region="North", country="X"),
        make_place("B", country="X"),
    ]
    samples = (("A", 0.0), ("A", 3.0), ("B", 9.0), ("a", 20.0))
    history = [reading(0, city=city, temperature_c=temp_c) for city, temp_c in samples]
    result_df = ask(weather.region_rollup, weather_history=history, places=places)
    assert values(
        result_df, "scope", "country", "region", "cities", "readings", "mean_temp_c"
    ) == [
        ("all", "(all)", "(all)", 3, 4, 8.0),
        ("country", "(unknown)", "(all)", 1, 1, 20.0),
        ("country", "X", "(all)", 2, 3, 4.0),
        ("region", "(unknown)", "(unknown)", 1, 1, 20.0),
        ("region", "X", "(unknown)", 1, 1, 9.0),
        ("region", "X", "North", 1, 2, 1.5),
    ]


def test_daily_extremes_include_sixty_degrees_and_break_ties_by_code_point(ask):
    history = [reading(0, city=city) for city in "aBCDEFGHIJK"]
    history += [
        reading(0, city="limit", temperature_c=60.0),
        reading(0, city="Above", temperature_c=60.1),
    ]
    actual = values(
        ask(weather.daily_extremes_top, weather_history=history),
        "category",
        "ranking",
        "city",
    )
    tied_cities = "BCDEFGHIJK"
    expected = {
        "coldest": tied_cities,
        "hottest": ["limit", *tied_cities[:9]],
        "wettest": tied_cities,
        "windiest": tied_cities,
    }
    assert actual == [
        (category, *ranked_city)
        for category, cities in expected.items()
        for ranked_city in enumerate(cities, 1)
    ]


def test_wind_band_includes_lower_bound(ask):
    samples = (
        ("N", 0.0),
        ("N", 9.99),
        ("N", 10.0),
        ("N", 49.9),
        ("n", 50.0),
        ("N", -0.1),
    )
    history = [
        reading(0, wind_dir=direction, wind_kph=speed) for direction, speed in samples
    ]
    assert values(
        ask(weather.wind_rose, weather_history=history),
        "direction",
        "band_kph",
        "readings",
        "share",
    ) == [
        ("N", 0, 2, 0.4),
        ("N", 10, 1, 0.2),
        ("N", 30, 1, 0.2),
        ("other", 50, 1, 0.2),
    ]


def test_rain_spell_spans_midnight_and_ends_at_dry_or_missing_hour(ask):
    samples = ((23, 2.0), (23.5, -8.0), (24, 3.0), (25, 0.0), (26, 0.5), (28, 0.25))
    result_df = ask(
        weather.rain_spells,
        weather_history=[
            reading(offset, precip_mm=precip_mm) for offset, precip_mm in samples
        ],
    )
    assert values(
        result_df, "first_hour", "last_hour", "hours", "total_mm", "peak_mm"
    ) == [
        (hour(23), hour(24), 2, 4.0, 3.0),
        (hour(26), hour(26), 1, 0.5, 0.5),
        (hour(28), hour(28), 1, 0.25, 0.25),
    ]


def test_condition_transitions_require_consecutive_hours_and_break_ties_lexicographically(
    ask,
):
    samples = ((0, "Sun"), (0.5, "fog"), (1, " FOG "), (2, ""), (4, "sun"))
    history = [
        reading(offset, condition_desc=condition) for offset, condition in samples
    ] + [reading(3, city="Elsewhere")]
    result_df = ask(weather.condition_transitions, weather_history=history)
    assert values(result_df, *result_df.columns) == [
        ("fog", "", 1, 0.5),
        ("fog", "fog", 1, 0.5),
    ]
