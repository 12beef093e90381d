"""Tests for flattening JSON from raw text and the landing folder. All malformed documents are synthetic."""

import json

import pytest

from skyledger.operators.documents import (
    filter_batch_files,
    flatten,
    flatten_parsed,
    flatten_responses,
    split_json_objects,
)
from skyledger.operators.settings import (
    explode_cities,
    get_usable_settings,
    with_city_list,
)
from skyledger.reports.fetches import build_city_name_mapping
from skyledger.reports.landing import detect_schema_drift
from skyledger.schema import RAW_FILE_SCHEMA, RESPONSE_SCHEMA, SETTINGS_FILE_SCHEMA
from skyledger.sources.datasets import read_text_files
from skyledger.sources.landing import LandingFolder
from tests import plain
from tests.awkward import MALFORMED_JSON
from tests.helpers import (
    BATCH_ID,
    NOW,
    assert_same_rows,
    make_document,
    make_dataframe,
    generate_mutations,
    make_raw_file,
    collect_records,
    make_response,
    values,
)

VALID_DOCUMENT = make_document()
SCALAR_LITERALS = (
    "1.50",
    "1E2",
    "-0",
    "-0.0",
    "1e999",
    "0.0000001",
    "123456789012345678901234567890",
    "true",
    '" 7 "',
)
WRONG_TYPE_VALUES = (
    "5",
    '""',
    '"text"',
    "null",
    "[]",
    '[{"text": "inner"}]',
    "true",
    '"{\\"text\\": \\"quoted\\"}"',
)
LONG_NAME = "n\u00e9" * 30_000
EDGE_CASE_DOCUMENTS = [
    VALID_DOCUMENT.replace("{", '{"deep": ' + "[" * 1200 + "]" * 1200 + ",", 1),
    VALID_DOCUMENT.replace("{", f'{{"{LONG_NAME}": 1,', 1),
    VALID_DOCUMENT.replace("temp_c", "t\\u0065mp_c").replace("12.5", "12.50"),
    VALID_DOCUMENT[:-1] + ', "location": 5}',
]
CONTENTS = [
    *EDGE_CASE_DOCUMENTS,
    *(
        f"[1, {VALID_DOCUMENT}, {content}, {VALID_DOCUMENT}]"
        for content in EDGE_CASE_DOCUMENTS
    ),
    VALID_DOCUMENT.replace("{", f'{{"{LONG_NAME}\\q": 1,', 1),
    *MALFORMED_JSON,
    *(VALID_DOCUMENT.replace("12.5", literal) for literal in SCALAR_LITERALS),
    *(f"[{VALID_DOCUMENT.replace('12.5', literal)}]" for literal in SCALAR_LITERALS),
    *(
        f'{{"location": {value}, "current": {{"condition": {value}, "gust_kph": 1}}}}'
        for value in WRONG_TYPE_VALUES
    ),
    *(
        f'{{"current": {value}, "location": {{"name": "After"}}}}'
        for value in WRONG_TYPE_VALUES
    ),
    f"[{', '.join(WRONG_TYPE_VALUES)}, {json.dumps(VALID_DOCUMENT)}, {VALID_DOCUMENT}]",
    make_document(
        city='é\U0001d49c "q" \\ \n\r ', condition_desc='"temp_c": 1.0', wind_dir=""
    ),
    '{"location": {"name": "É\U0001d49c ", "n\\u0061me": "Last \\u00e9"}, "current": {"temp_c": 1, "temp_c": null}}',
    '{"location": {"name": "First"}, "location": {"localtime": "now"}}',
    '{"other_text": "x", "document": {}, "file_name": "y", "batch_id": "z", "location": {"Name": "Wrong case"}}',
    VALID_DOCUMENT.replace("\n", "\r\n") + " \t",
    VALID_DOCUMENT.replace("12.5", "9" * 1200),
    VALID_DOCUMENT + VALID_DOCUMENT,
    VALID_DOCUMENT + "," + VALID_DOCUMENT,
    *generate_mutations([VALID_DOCUMENT], '{}",:\\\n0-', 300),
]


@pytest.fixture
def files(spark):
    return filter_batch_files(
        make_dataframe(
            spark,
            (make_raw_file(str(i), content) for i, content in enumerate(CONTENTS)),
            RAW_FILE_SCHEMA,
        )
    )


def test_flatten_text_matches_python_reference(files):
    expected = [row for content in CONTENTS for row in plain.flatten_document(content)]
    assert_same_rows(flatten(files.select("content")), expected)


def test_flatten_landed_files_matches_python_reference(files, warehouse):
    landing = LandingFolder(warehouse)
    landing.land(split_json_objects(files), [BATCH_ID])
    expected = [
        row | {"batch_id": BATCH_ID}
        for content in CONTENTS
        for row in plain.flatten_document(content)
    ]
    assert_same_rows(flatten_parsed(landing.documents([BATCH_ID])), expected)


def test_landing_preserves_object_values_and_non_object_text(files, warehouse):
    landing = LandingFolder(warehouse)
    landing.land(split_json_objects(files), [BATCH_ID])
    landed_by_name = {row["file_name"]: row for row in collect_records(landing.files())}
    assert len(landed_by_name) == len(CONTENTS)
    for original in collect_records(files):
        landed_file = landed_by_name[original["file_name"]]
        parsed = plain.parse_strict_json(original["content"], read_number=str)
        assert (landed_file["modified_at"], landed_file["batch_id"]) == (NOW, BATCH_ID)
        if isinstance(parsed, dict):
            assert (
                plain.parse_strict_json(landed_file["content"], read_number=str)
                == parsed
            )
        else:
            assert landed_file["content"] == original["content"]


def test_object_or_array_in_leaf_field_returns_raw_json(spark, warehouse):
    leaf_values = ('{"text": 1.50, "v": [2.50]}', '["N",  "W"]')
    content = VALID_DOCUMENT.replace('"Alderby"', leaf_values[0]).replace(
        '"NW"', leaf_values[1]
    )
    files_df = filter_batch_files(
        make_dataframe(
            spark,
            [make_raw_file("a", content), make_raw_file("b", f"[{content}]")],
            RAW_FILE_SCHEMA,
        )
    )
    landing = LandingFolder(warehouse)
    landing.land(split_json_objects(files_df), [BATCH_ID])
    for flat_df in (flatten(files_df), flatten_parsed(landing.documents())):
        assert values(flat_df, "city", "wind_dir") == [leaf_values] * 2


def test_handles_deeply_nested_json(spark):
    content = (
        '{"deep": '
        + "[" * 100_000
        + "]" * 100_000
        + ', "location": {"name": "Alderby"}}'
    )
    files_df = make_dataframe(spark, [make_raw_file("a", content)], RAW_FILE_SCHEMA)
    assert values(flatten(files_df), "city") == ["Alderby"]
    assert values(detect_schema_drift(files_df), "path", "inferred_type") == [
        ("deep", "array"),
        ("location.name", "string"),
    ]


def test_response_parsing_matches_file_parsing(spark):
    responses_df = make_dataframe(
        spark,
        (make_response(i, body=body) for i, body in enumerate(EDGE_CASE_DOCUMENTS)),
        RESPONSE_SCHEMA,
    )
    assert values(flatten_responses(responses_df), "city") == [
        None,
        "Alderby",
        "Alderby",
        "Alderby",
    ]
    assert values(build_city_name_mapping(responses_df), "city_key") == [
        "Place 0",
        "Place 1",
        "Place 2",
    ]


def test_settings_preserve_long_keys_and_literals_and_use_last_duplicate_key(spark):
    # The API key is a dummy value.
    city_configs = (
        f'{{"{LONG_NAME}": "1,2", "A": 1.50, "B": 1, "\\u0042": [1e2], "C": null}}',
        '{"D": "1,2"}, "cities": []',
    )
    settings_df = make_dataframe(
        spark,
        (
            {"content": f'{{"api_key": "k", "cities": {config}}}'}
            for config in city_configs
        ),
        SETTINGS_FILE_SCHEMA,
    )
    actual = values(
        explode_cities(with_city_list(get_usable_settings(settings_df))),
        "city_key",
        "coords",
    )
    assert actual == [("A", "1.50"), ("B", "[1e2]"), ("C", None), (LONG_NAME, "1,2")]


def test_reads_hidden_files_without_opening_other_batches(spark, tmp_path):
    batch_files = [f"{slug}_weather_{BATCH_ID}.json" for slug in (".x", "_é 5%#", "x")]
    other_batch_files = [
        name.replace(BATCH_ID, "20240101_000000") for name in batch_files
    ]
    for name in batch_files + other_batch_files:
        (tmp_path / name).write_text(VALID_DOCUMENT)
    files_df = read_text_files(spark, str(tmp_path), [BATCH_ID])
    for name in other_batch_files:
        (tmp_path / name).unlink()
    assert values(files_df, "file_name", "content") == [
        (name, VALID_DOCUMENT) for name in batch_files
    ]


def test_read_text_files_preserves_names_and_content(spark, tmp_path):
    expected = sorted(
        [
            (f"ōtaki + 50%_weather_{BATCH_ID}.json", VALID_DOCUMENT),
            ("notes.txt", "é\r\n"),
        ]
    )
    for name, content in expected:
        (tmp_path / name).write_bytes(content.encode())
    assert (
        values(read_text_files(spark, str(tmp_path)), "file_name", "content")
        == expected
    )
