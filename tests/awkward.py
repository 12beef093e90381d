"""Small datasets dominated by edge cases. All names, keys, messages and malformed text are synthetic test data."""

import csv
import io
import json
import math
from datetime import datetime, timedelta
from random import Random

from skyledger.schema import (
    FIELD_NAMES,
    FLAT_SCHEMA,
    MEASURE_FIELDS,
    PHASES,
    TIME_FIELDS,
)
from tests.helpers import (
    make_audit_row,
    make_document,
    make_final_row,
    make_flat_row,
    make_raw_file,
    make_response,
)

START_TIME = datetime(2024, 3, 9, 12, 15)

# The last two sort one way by code point and the other way in UTF-16.
CITIES = (
    "Alderby",
    "alderby ",
    "Álderby",
    "Álderby",
    "",
    'Two, "lines"\nhere',
    "ｚed",
    "\U0001d49cstra",
)
CONDITIONS = (
    "Rain",
    "rain ",
    " RAIN",
    "Sun",
    "",
    "#mist",
    'Hail, "big"\r\nand\rmore\\',
    "\tcold ",
    "null",
)
TIMESTAMP_BATCH_IDS = (
    "20240309_232000",
    "20240310_023000",
    "20240310_032000",
    "20241399_999999",
)
BATCH_IDS = (
    *TIMESTAMP_BATCH_IDS,
    "20240310_023000_1",
    "",
    "007",
    "7",
    "a/b=c %2F",
    "{x}*[y]?",
    "it's \\",
)
EDGE_CASE_TIMESTAMPS = (
    "0001-01-01",
    "1582-10-10 12:00",
    "1899-12-31 23:59",
    "1900-01-01",
    "1900-01-01 00:00",
    "1969-12-31 23:30",
    "1970-1-1 0:30",
    " 2024-03-10T2:30:15.5 ",
    "2024-3-10",
    "2999-12-31 23:59",
    "10/03/2024 02:15",
    "31/02/2024 02:15",
    "2024-02-30",
    "2024-03",
    "2024-03-10 24:00",
    "2024-03-10 02:15Z",
    "now",
    "",
)
EDGE_CASE_NUMBERS = (
    " 12.5 ",
    "12.50",
    "1.25e1",
    "+5.",
    "-.5",
    "-0.0",
    "0",
    "81.5",
    "-2.5",
    "2147483647.4",
    "2147483647.5",
    "1e999",
    "12,5",
    "-3,25",
    "12f",
    "NaN",
    "0x10",
    "1;2",
    "n/a",
    "",
)
MALFORMED_JSON = (
    "",
    " \n",
    "{}",
    "{ }",
    "[]",
    "null",
    "7",
    '"text"',
    '{"a": 1} x',
    '{"a": 1}{"b": 2}',
    "{'a': 1}",
    "<p>",
)


def generate_datasets(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all datasets, keyed by name. The output is deterministic for a given seed."""
    rng = Random(seed)
    history = _generate_final_rows(rng, hours=60)
    return {
        "weather_history": history,
        "staged_weather": _generate_staged_rows(rng, history),
        "processed_weather": _generate_flat_rows(rng),
        "api_responses": _generate_responses(rng),
        "raw_files": _generate_raw_files(rng),
        "settings_files": _generate_settings_files(rng),
        "run_audit": _generate_audit_rows(rng),
        "quality_reports": _generate_reports(rng),
        "places": _generate_places(rng),
    }


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows


def _generate_final_rows(rng: Random, hours: int) -> list[dict]:
    rows = []
    for city_index, city in enumerate(CITIES):
        for hour in range(hours):
            is_sensor_stuck = city_index == 1 and 10 <= hour < 20
            if not is_sensor_stuck and (
                rng.random() < 0.1 or 40 <= hour < 40 + city_index + 2
            ):
                continue
            for _ in range(6 if city_index == 0 else 1):
                observed_at = START_TIME + timedelta(
                    hours=hour, minutes=rng.choice((0, 0, 15, 44))
                )
                baseline_temp = round(
                    3 * city_index + 5 * math.sin(hour / 4) + rng.random(), 1
                )
                row = make_final_row(
                    city=city,
                    local_time=f"{observed_at + timedelta(minutes=rng.choice((-5, 5, 60, 61, 900))):%Y-%m-%d %H:%M}",
                    last_updated=f"{observed_at:%Y-%m-%d %H:%M}",
                    temperature_c=(
                        7.5
                        if is_sensor_stuck
                        else rng.choice(
                            [baseline_temp] * 20 + [-99.9, 60.0, 40.0, 0.0, -0.0]
                        )
                    ),
                    condition_desc=rng.choice(CONDITIONS),
                    wind_kph=rng.choice((-1.0, 0.0, 9.9, 10.0, 30.0, 49.9, 50.0)),
                    wind_dir=rng.choice(("N", "NNW", "n", "VAR", "")),
                    pressure_mb=rng.choice((29.9, 850.0, 1003.0, 1013.5)),
                    precip_mm=rng.choice((-0.5, -0.0, 0.0, 0.2, 3.0)),
                    humidity=rng.choice((0, 55, 70, 100, 255)),
                    gust_kph=rng.choice((5.0, 49.9, 50.0, 88.0)),
                    batch_id=rng.choice(BATCH_IDS),
                )
                rows.append(row)
                if rng.random() < 0.1:
                    rows.append(row | {"batch_id": rng.choice(BATCH_IDS)})
                if rng.random() < 0.2:
                    rows.append(
                        row
                        | {rng.choice(TIME_FIELDS): rng.choice(EDGE_CASE_TIMESTAMPS)}
                    )
    return _add_duplicates(rng, rows)


def _generate_staged_rows(rng: Random, history: list[dict]) -> list[dict]:
    unchanged_rows = [row for row in history if row["batch_id"] == "007"]
    updated_rows = [
        row | {"temperature_c": 1.5}
        for row in history[::3]
        if row["batch_id"] in ("", "a/b=c %2F")
    ]
    new_rows = [
        row | {"batch_id": "20240311_002000"}
        for row in _generate_final_rows(rng, hours=6)
    ]
    return unchanged_rows + updated_rows + new_rows


def _generate_invalid_values(rng: Random) -> dict:
    overrides = {}
    for name in rng.sample(FIELD_NAMES, rng.choice((0, 1, 1, 1, 2))):
        choices = (
            EDGE_CASE_NUMBERS
            if name in MEASURE_FIELDS
            else EDGE_CASE_TIMESTAMPS if name in TIME_FIELDS else CITIES + CONDITIONS
        )
        overrides[name] = None if rng.random() < 0.15 else rng.choice(choices)
    return overrides


def _generate_flat_rows(rng: Random) -> list[dict]:
    dirty_rows = [
        make_flat_row(batch_id=rng.choice(BATCH_IDS), **_generate_invalid_values(rng))
        for _ in range(500)
    ]
    null_rows = [
        dict.fromkeys(FIELD_NAMES) | {"batch_id": batch_id}
        for batch_id in ("", "only nulls")
    ]
    clean_rows = [make_flat_row(city=city, batch_id="clean") for city in CITIES]
    pre_1900_row = make_flat_row(local_time="1899-12-31 23:59", batch_id="clean")
    return _add_duplicates(rng, dirty_rows + null_rows) + clean_rows + [pre_1900_row]


def _generate_responses(rng: Random) -> list[dict]:
    rows = [
        make_response(
            request_id,
            collector_id=rng.randint(1, 3),
            batch_id=rng.choice(BATCH_IDS),
            city_key=rng.choice((*CITIES, "ALDERBY", "alderby_", "a_weather_b")),
            requested_at=datetime(2024, 3, 9, 23, 58)
            + timedelta(seconds=rng.randrange(0, 300, 5)),
            http_status=rng.choice([200] * 12 + [None, 302, 399, 400, 429, 500]),
            body=rng.choice(
                [make_document(**_generate_invalid_values(rng))] * 60
                + [None, make_document()[:-9], *MALFORMED_JSON]
            ),
        )
        for request_id in range(400)
    ]
    return _add_duplicates(
        rng, [*rows, make_response(400, batch_id="all failed", http_status=503)]
    )


def _generate_raw_files(rng: Random) -> list[dict]:
    json_arrays = [
        f"[{make_document()},\n{make_document(city='B')}, 5, null, {{}}]",
        f" [ {make_document()} ]\r\n",
    ]
    contents = [make_document(**_generate_invalid_values(rng)) for _ in range(150)] + [
        make_document()[:-9],
        *json_arrays,
        *MALFORMED_JSON,
    ]
    files = [
        make_raw_file(
            f"{index}_weather_x",
            content,
            rng.choice(TIMESTAMP_BATCH_IDS),
            START_TIME + timedelta(minutes=13 * index),
        )
        for index, content in enumerate(contents)
    ]
    misnamed_files = [
        files[0] | {"file_name": files[0]["file_name"] + suffix}
        for suffix in (".tmp", "\n", " copy.json")
    ]
    return [
        *files,
        *misnamed_files,
        make_raw_file("blank", "", "20240311_000000"),
        make_raw_file("junk", "<p>", "20240311_010000"),
    ]


def _generate_settings_files(rng: Random) -> list[dict]:
    coordinates = (
        "1,2",
        "1,2",
        " -90 , 180 ",
        "91,0",
        "1;2",
        "1,2,3",
        "1e1,-.5",
        "",
        None,
        "Alderby",
    )
    files = []
    for settings_id in range(60):
        cities = [
            (key, rng.choice(coordinates))
            for key in rng.choices((*CITIES, "ALDERBY"), k=6)
        ]
        city_entries = ", ".join(
            f"{json.dumps(key)}: {json.dumps(coords)}" for key, coords in cities
        )
        api_key = rng.choice(['"made-up-key"'] * 9 + ['""', "null", "5"])
        content = f'{{"api_key": {api_key}, "cities": {{{city_entries}}}}}'
        invalid_contents = [
            None,
            content[:-3],
            '{"api_key": "k", "cities": {}}',
            '{"api_key": "k", "cities": ["a"]}',
        ]
        files.append(
            {
                "settings_id": settings_id,
                "collector_id": rng.randint(1, 4),
                "saved_at": datetime(2024, 3, 9, 23, 58)
                + timedelta(days=rng.randint(-12, 1)),
                "content": rng.choice(
                    [content] * 50 + invalid_contents + list(MALFORMED_JSON)
                ),
            }
        )
    return files


def _generate_audit_rows(rng: Random) -> list[dict]:
    messages = (
        None,
        None,
        "",
        "Timeout after 10.5 s\nat line 3",
        "Timeout after 7.25 s",
        "\nsecond line",
        "Full\r\n",
    )
    rows = []
    for collector_id in range(1, 4):
        for hour in rng.sample(range(260), 70):
            run_start = datetime(2024, 2, 29, 12, 20) + timedelta(hours=hour)
            batch_id = rng.choice([f"{run_start:%Y%m%d_%H%M%S}"] * 60 + list(BATCH_IDS))
            for phase in PHASES[: rng.choice((1, 2, 3, 4, 4, 4))] + tuple(
                rng.sample(PHASES, 1)
            ):
                phase_start = run_start + timedelta(
                    minutes=rng.choice((0, 0, 1, 60, 200))
                )
                attempt = {
                    "collector_id": collector_id,
                    "batch_id": batch_id,
                    "end_time": phase_start
                    + timedelta(microseconds=rng.choice((-5, 0, rng.randrange(10**8)))),
                    "rows_processed": rng.choice((None, 0, 5, 2**31 - 1)),
                    "error_message": rng.choice(messages),
                }
                rows.append(
                    make_audit_row(
                        phase,
                        rng.choice(("success", "success", "failed")),
                        phase_start,
                        **attempt,
                    )
                )
    return _add_duplicates(
        rng,
        [*rows, make_audit_row("ingest", at=datetime(1899, 12, 31), collector_id=9)],
    )


def _generate_reports(rng: Random) -> list[dict]:
    files = []
    for index in range(30):
        header = [
            *FLAT_SCHEMA,
            *rng.choice(
                (["dq_type"], ["dq_type", "dup_count"], ["dup_count", "dq_type"])
            ),
        ]
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer,
            header,
            extrasaction="ignore",
            lineterminator=rng.choice(("\n", "\r\n")),
        )
        writer.writeheader()
        for _ in range(rng.randrange(6)):
            row = make_flat_row(
                condition_desc=rng.choice(CONDITIONS),
                batch_id=rng.choice(TIMESTAMP_BATCH_IDS),
            )
            writer.writerow(
                row
                | _generate_invalid_values(rng)
                | {"dq_type": "x", "dup_count": rng.choice((None, 2, 3.0))}
            )
        files.append(
            {
                "collector_id": index % 3,
                "file_name": f"report_{index // 3}.csv",
                "content": buffer.getvalue(),
            }
        )
    return files


def _generate_places(rng: Random) -> list[dict]:
    def make_place_row(city: str, lat: float | None, lon: float | None) -> dict:
        region = rng.choice((None, "North", "South"))
        country = rng.choice((None, "Arland", "Brenia"))
        return {
            "city": city,
            "region": region,
            "country": country,
            "lat": lat,
            "lon": lon,
        }

    observed = [
        make_place_row(city, 10.0, (-1) ** index * 179.97)
        for index, city in enumerate(CITIES[:-1])
    ]
    neighbor_chain = [
        make_place_row(f"Link {index * 7 % 30}", 0.0, 0.0449 * index)
        for index in range(30)
    ]
    polar = [
        make_place_row(f"Pole {lon}", 89.99, lon) for lon in (-180.0, -90.0, 0.0, 180.0)
    ]
    return [
        *observed,
        *neighbor_chain,
        *polar,
        make_place_row("Nowhere", None, 3.0),
        make_place_row("Nowhere else", 3.0, None),
    ]
