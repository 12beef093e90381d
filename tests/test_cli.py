"""Tests for the command-line interface."""

import json
import re

import pyarrow.parquet as pq
import pytest

from skyledger.cli import main
from skyledger.queries import by_name
from skyledger.sources import tables
from skyledger.sources.datasets import DATASET_SCHEMAS
from skyledger.streaming.weather import read_region_periods
from tests.helpers import (
    BATCH_ID,
    LATER_BATCH_ID,
    make_arrow_table,
    make_document,
    make_final_row,
    collect_records,
    make_response,
    values,
    write_datasets,
)


@pytest.fixture
def command(warehouse):
    return lambda *args: main(
        [*map(str, args), "--warehouse", warehouse.root, "--prefix", warehouse.prefix]
    )


def test_collect_runs_end_to_end_from_settings_file_to_final_table(
    command, warehouse, tmp_path
):
    # The API key is fake, and a local response file stubs the provider.
    settings = tmp_path / "settings.json"
    settings.write_text(
        json.dumps(
            {"api_key": "made-up", "cities": {"Alderby": "1,2", "Unanswered": "3,4"}}
        )
    )
    (tmp_path / "made-up_1,2").write_text(make_document())
    assert (
        command(
            "collect",
            "--settings",
            settings,
            "--url",
            tmp_path.as_uri() + "/{api_key}_{coords}",
        )
        == 0
    )
    (loaded,) = collect_records(warehouse.table(tables.FINAL).read())
    assert loaded == make_final_row(batch_id=loaded["batch_id"])
    assert re.fullmatch(r"\d{8}_\d{6}", loaded["batch_id"])


def test_run_loads_valid_batches_and_fails_for_batch_without_documents(
    command, warehouse, tmp_path
):
    write_datasets(
        tmp_path,
        api_responses=[
            make_response(1),
            make_response(2, batch_id=LATER_BATCH_ID, http_status=503),
        ],
    )
    assert command("run", "--data", tmp_path) == 1
    assert command("run", BATCH_ID, "--data", tmp_path, "--append") == 0
    assert values(warehouse.table(tables.FINAL).read(), "city") == ["Place 1"] * 2


def test_stages_run_individually_on_raw_files_with_custom_rules(
    command, warehouse, tmp_path
):
    (tmp_path / f"alderby_weather_{BATCH_ID}.json").write_text(make_document())
    rules = tmp_path / "rules.json"
    rules.write_text(json.dumps({"earliest": {"last_updated": "2030-01-01"}}))
    assert command("ingest-files", "--files", tmp_path) == 0
    assert command("process", BATCH_ID) == 0
    assert command("check", BATCH_ID, "--rules", rules) == 0
    assert command("load", BATCH_ID, "--gated") == 1
    assert warehouse.table(tables.FINAL).read().count() == 0
    assert command("resume", "--rules", rules) == 1
    assert warehouse.table(tables.FINAL).read().count() == 0
    assert command("resume", "--rules", rules, "--release") == 0
    assert collect_records(warehouse.table(tables.FINAL).read()) == [make_final_row()]


def test_maintenance_commands_succeed_after_pipeline_run(
    spark, command, warehouse, tmp_path
):
    bodies = [
        make_document(),
        make_document(),
        make_document(city="Brenna", gust_kph="14,5"),
    ]
    write_datasets(
        tmp_path,
        api_responses=[make_response(n, body=body) for n, body in enumerate(bodies)],
    )
    for args in (
        ("run", "--data", tmp_path),
        ("publish", BATCH_ID),
        ("recover",),
        ("derive", BATCH_ID),
        ("compact",),
    ):
        assert command(*args) == 0
    expected = {"strict_weather": ["Alderby"], "recovered_weather": ["Brenna"]}
    expected |= dict.fromkeys(
        ("readings", "daily_summary", "weather_by_day"), ["Alderby", "Brenna"]
    )
    assert {
        name: values(spark.table(f"{warehouse.prefix}public.{name}"), "city")
        for name in expected
    } == expected


def test_stream_resumes_from_checkpoint(command, warehouse, tmp_path):
    pq.write_table(
        make_arrow_table([{"city": "Alderby"}], DATASET_SCHEMAS["places"]),
        tmp_path / "places.parquet",
    )
    source_dir = tmp_path / "weather_history.parquet"
    source_dir.mkdir()
    for file_count in (1, 2):
        pq.write_table(
            make_arrow_table([make_final_row()], DATASET_SCHEMAS["weather_history"]),
            source_dir / f"{file_count}.parquet",
        )
        assert command("stream", "regions", "--data", tmp_path, "--once") == 0
        assert values(read_region_periods(warehouse), "row_count") == [file_count] * 2


def test_query_writes_result_without_overwriting_existing_output(
    spark, awkward_dir, tmp_path
):
    args = [
        "query",
        "dq_stage_valid_rows",
        "--data",
        str(awkward_dir),
        "--output",
        str(tmp_path / "result"),
    ]
    assert main(args) == 0
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(args)
    assert spark.read.parquet(args[-1]).count() > 0


def test_list_prints_each_entry_point_and_docstring_on_one_line(capsys):
    assert main(["list"]) == 0
    listed = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed == {name: function.__doc__ for name, function in by_name().items()}
