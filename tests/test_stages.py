"""Test the warehouse output of the four stages: individually, end to end, on failure and on rerun.

The malformed documents and the failures in these tests are synthetic.
"""

import csv
import json
import re
from datetime import timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from skyledger.plans import check, run
from skyledger.plans.ingest import ingest_files, ingest_responses
from skyledger.plans.load import (
    HELD_BACK_MESSAGE,
    LoadMode,
    load_batches,
    write_batches,
)
from skyledger.plans.process import UnknownBatchError, process_batches, read_batch
from skyledger.queries import stages
from skyledger.schema import (
    FINAL_SCHEMA,
    FLAT_SCHEMA,
    QUARANTINE_SCHEMA,
    RAW_FILE_SCHEMA,
    RESPONSE_SCHEMA,
)
from skyledger.sources import tables
from skyledger.sources.landing import LandingFolder
from tests import plain
from tests.helpers import (
    BATCH_ID,
    LATER_BATCH_ID,
    NEXT_DAY_BATCH_ID,
    NOW,
    assert_same_rows,
    list_data_files,
    read_dataset_rows,
    make_document,
    make_final_row,
    make_flat_row,
    make_dataframe,
    make_raw_file,
    collect_records,
    make_response,
    values,
    write_datasets,
)


def make_responses_df(spark, *rows):
    return make_dataframe(spark, rows, RESPONSE_SCHEMA)


def read_audit_values(warehouse, phase, *columns):
    return values(
        warehouse.table(tables.AUDIT).read().filter(F.col("phase") == phase), *columns
    )


def test_reingest_upserts_documents_by_file_name(spark, warehouse):
    ingest_responses(
        warehouse,
        make_responses_df(spark, make_response(1), make_response(2)),
        [BATCH_ID],
    )
    retry_overrides = {"requested_at": NOW + timedelta(minutes=1)}
    retries_df = make_responses_df(
        spark,
        make_response(
            3,
            city_key="PLACE 1",
            body=make_document(city="Corrected"),
            **retry_overrides,
        ),
        make_response(4, city_key="Place 2", http_status=500, **retry_overrides),
        make_response(5, batch_id=LATER_BATCH_ID),
    )
    for _ in range(2):
        ingest_responses(warehouse, retries_df, [BATCH_ID])
        landed_files = values(
            LandingFolder(warehouse).files(), "file_name", "request_id", "content"
        )
        assert [
            (name, request_id, json.loads(content))
            for name, request_id, content in landed_files
        ] == [
            (
                f"place_1_weather_{BATCH_ID}.json",
                3,
                json.loads(make_document(city="Corrected")),
            ),
            (
                f"place_2_weather_{BATCH_ID}.json",
                2,
                json.loads(make_document(city="Place 2")),
            ),
        ]
    assert (
        read_audit_values(warehouse, "ingest", "batch_id", "rows_processed")
        == [(BATCH_ID, 2)] * 3
    )


def test_process_overwrites_only_requested_batch_and_fails_batch_without_files(
    spark, warehouse
):
    files = [
        make_raw_file("a", make_document()),
        make_raw_file("b", make_document()[:-5]),
        make_raw_file("a", make_document(), LATER_BATCH_ID),
    ]
    ingest_files(
        warehouse,
        make_dataframe(spark, files, RAW_FILE_SCHEMA),
        [BATCH_ID, LATER_BATCH_ID],
    )
    process_batches(warehouse, [BATCH_ID, LATER_BATCH_ID])
    processed_table = warehouse.table(tables.PROCESSED)
    other_batch_files = list_data_files(
        f"{processed_table.location}/batch_id={LATER_BATCH_ID}"
    )

    process_batches(warehouse, [BATCH_ID, NEXT_DAY_BATCH_ID])
    assert values(processed_table.read(), "batch_id", "city") == [
        (BATCH_ID, None),
        (BATCH_ID, "Alderby"),
        (LATER_BATCH_ID, "Alderby"),
    ]
    assert (
        other_batch_files
        and list_data_files(f"{processed_table.location}/batch_id={LATER_BATCH_ID}")
        == other_batch_files
    )
    assert read_audit_values(
        warehouse, "process", "batch_id", "status", "rows_processed"
    ) == [
        (BATCH_ID, "success", 2),
        (BATCH_ID, "success", 2),
        (LATER_BATCH_ID, "success", 1),
        (NEXT_DAY_BATCH_ID, "failed", 0),
    ]


def test_read_batch_prunes_other_partitions(spark, warehouse):
    processed_table = warehouse.table(tables.PROCESSED)
    processed_table.overwrite(
        make_dataframe(
            spark,
            [make_flat_row(), make_flat_row(batch_id=f"1{BATCH_ID}")],
            FLAT_SCHEMA,
        )
    )
    for file in list_data_files(f"{processed_table.location}/batch_id=1{BATCH_ID}"):
        file.write_text("made up for the test, and not Parquet")
    assert collect_records(read_batch(warehouse, BATCH_ID)) == [make_flat_row()]

    with pytest.raises(UnknownBatchError):
        read_batch(warehouse, BATCH_ID[2:])
    assert read_audit_values(warehouse, "dq", "batch_id", "status", "dq_passed") == [
        (BATCH_ID[2:], "failed", False)
    ]


def test_check_reports_failing_batches_and_marks_clean_ones_as_passed(spark, warehouse):
    flat_df = make_dataframe(
        spark,
        [make_flat_row(), make_flat_row(batch_id=LATER_BATCH_ID, humidity="wet")],
        FLAT_SCHEMA,
    )
    check.check_batches(
        warehouse, flat_df, [BATCH_ID, LATER_BATCH_ID, NEXT_DAY_BATCH_ID]
    )

    assert values(
        spark.table(f"{warehouse.prefix}staging.valid_weather"), "batch_id"
    ) == [BATCH_ID, LATER_BATCH_ID]
    assert values(
        spark.table(f"{warehouse.prefix}quarantine.invalid_weather"), "batch_id"
    ) == [LATER_BATCH_ID]
    (report_path,) = list_data_files(warehouse.folder("reports"))
    assert list(csv.reader(report_path.read_text().splitlines())) == [
        list(QUARANTINE_SCHEMA),
        [
            *make_flat_row(batch_id=LATER_BATCH_ID, humidity="wet").values(),
            "bad_datatypes",
            "",
        ],
    ]
    assert read_audit_values(
        warehouse,
        "dq",
        "batch_id",
        "status",
        "rows_processed",
        "dq_passed",
        "error_message",
    ) == [
        (BATCH_ID, "success", 1, True, None),
        (LATER_BATCH_ID, "failed", 0, False, None),
        (
            NEXT_DAY_BATCH_ID,
            "failed",
            0,
            False,
            f"Batch {NEXT_DAY_BATCH_ID} has no flat rows",
        ),
    ]


@pytest.mark.parametrize("job", [check.check_batches, check.flag_batches])
def test_failed_recheck_clears_dq_passed_only_for_that_batch(spark, warehouse, job):
    job(
        warehouse,
        make_dataframe(
            spark,
            [make_flat_row(), make_flat_row(batch_id=LATER_BATCH_ID)],
            FLAT_SCHEMA,
        ),
        [BATCH_ID, LATER_BATCH_ID],
    )
    job(
        warehouse,
        make_dataframe(spark, [make_flat_row(city=None)], FLAT_SCHEMA),
        [BATCH_ID],
    )
    verdicts_df = check.read_latest_verdicts(warehouse, [BATCH_ID, LATER_BATCH_ID])
    assert values(verdicts_df, "batch_id", "dq_passed") == [
        (BATCH_ID, False),
        (LATER_BATCH_ID, True),
    ]
    assert warehouse.table(tables.STAGING).read().count() == 0


def test_report_export_round_trips_all_values_except_empty_strings(spark, data_dir):
    result_df = stages.dq_report_export(spark, str(data_dir))
    quarantined_rows = plain.get_quarantine_rows(
        read_dataset_rows(data_dir, "processed_weather")
    )
    assert_same_rows(
        result_df.drop("report_name"),
        ({key: row[key] or None for key in row} for row in quarantined_rows),
    )
    (report_name,) = set(values(result_df, "report_name"))
    assert re.fullmatch(
        r"invalid_records_\d{4}-\d\d-\d\d_\d\d-\d\d-\d\d\.csv", report_name
    )


@pytest.mark.parametrize(
    ("mode", "expected"),
    [(LoadMode.APPEND, [1.0, 2.0, 3.0, 3.0]), (LoadMode.REPLACE, [2, 3, 3])],
)
def test_reload_appends_or_replaces_batch_by_mode(spark, warehouse, mode, expected):
    initial_rows = [
        make_final_row(temperature_c=1.0),
        make_final_row(temperature_c=2.0, batch_id=LATER_BATCH_ID),
    ]
    load_batches(
        warehouse,
        make_dataframe(spark, initial_rows, FINAL_SCHEMA),
        [BATCH_ID, LATER_BATCH_ID],
        mode,
    )
    final_table = warehouse.table(tables.FINAL)
    retained_files = list_data_files(
        final_table.location
        if mode is LoadMode.APPEND
        else f"{final_table.location}/batch_id={LATER_BATCH_ID}"
    )

    reload_rows = [make_final_row(temperature_c=3.0)] * 2 + [
        make_final_row(batch_id=NEXT_DAY_BATCH_ID)
    ]
    load_batches(
        warehouse,
        make_dataframe(spark, reload_rows, FINAL_SCHEMA),
        [BATCH_ID, LATER_BATCH_ID],
        mode,
    )
    assert values(final_table.read(), "temperature_c") == expected
    assert retained_files < list_data_files(final_table.location)
    expected_counts = [
        (BATCH_ID, 1),
        (BATCH_ID, 2),
        (LATER_BATCH_ID, 0),
        (LATER_BATCH_ID, 1),
    ]
    assert (
        read_audit_values(warehouse, "load", "batch_id", "rows_processed")
        == expected_counts
    )
    assert set(read_audit_values(warehouse, "load", "status")) == {"success"}


def test_gated_load_blocks_failed_and_unchecked_batches(spark, warehouse):
    rows = [make_flat_row(), make_flat_row(batch_id=NEXT_DAY_BATCH_ID)] + [
        make_flat_row(batch_id=LATER_BATCH_ID)
    ] * 2
    flat_df = make_dataframe(spark, rows, FLAT_SCHEMA)
    check.flag_batches(warehouse, flat_df, [BATCH_ID, LATER_BATCH_ID])
    load_batches(
        warehouse, flat_df, [BATCH_ID, LATER_BATCH_ID, NEXT_DAY_BATCH_ID], gated=True
    )
    assert collect_records(warehouse.table(tables.FINAL).read()) == [make_final_row()]
    assert read_audit_values(
        warehouse, "load", "batch_id", "status", "error_message"
    ) == [
        (BATCH_ID, "success", None),
        (LATER_BATCH_ID, "failed", HELD_BACK_MESSAGE),
        (NEXT_DAY_BATCH_ID, "failed", HELD_BACK_MESSAGE),
    ]


def test_failed_load_is_audited_and_leaves_table_unchanged(spark, warehouse):
    staged_df = make_dataframe(spark, [make_final_row()], FINAL_SCHEMA)
    write_batches(warehouse, staged_df, [BATCH_ID], LoadMode.REPLACE)
    failing_df = staged_df.repartition(1).withColumn(
        "city", F.raise_error("made-up fault").cast("string")
    )
    with pytest.raises(Exception, match="made-up fault"):
        load_batches(warehouse, failing_df, [BATCH_ID])
    ((status, error),) = read_audit_values(warehouse, "load", "status", "error_message")
    assert status == "failed" and "made-up fault" in error
    assert collect_records(warehouse.table(tables.FINAL).read()) == [make_final_row()]


def test_failed_task_attempts_leave_no_partial_output(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    rows = [
        make_flat_row(city=str(i % 25), batch_id=(BATCH_ID, LATER_BATCH_ID)[i % 2])
        for i in range(60)
    ]
    flat_df = make_dataframe(spark, rows, FLAT_SCHEMA)
    flat_df = flat_df.mapInArrow(fail_first_attempt, flat_df.schema)
    check.check_batches(warehouse, flat_df, [BATCH_ID, LATER_BATCH_ID])
    load_batches(warehouse, flat_df, [BATCH_ID, LATER_BATCH_ID], LoadMode.APPEND)
    assert_same_rows(warehouse.table(tables.STAGING).read(), rows)
    assert_same_rows(
        warehouse.table(tables.QUARANTINE).read(), plain.get_quarantine_rows(rows)
    )
    assert warehouse.table(tables.FINAL).read().count() == 60
    assert read_audit_values(warehouse, "load", "rows_processed") == [30, 30]


def test_audit_trail_records_clean_invalid_and_empty_batches(spark, tmp_path):
    invalid_response = make_response(
        2, batch_id=LATER_BATCH_ID, body=make_document(humidity="wet")
    )
    write_datasets(
        tmp_path,
        api_responses=[
            make_response(1),
            invalid_response,
            make_response(3, batch_id=NEXT_DAY_BATCH_ID, body="{}"),
        ],
    )
    audit_df = stages.run_batches_audit_trail(spark, str(tmp_path)).withColumn(
        "erred", F.col("error_message") > ""
    )
    assert values(
        audit_df, "batch_id", "phase", "status", "rows_processed", "dq_passed", "erred"
    ) == [
        (BATCH_ID, "dq", "success", 1, True, None),
        (BATCH_ID, "ingest", "success", 1, None, None),
        (BATCH_ID, "load", "success", 1, None, None),
        (BATCH_ID, "process", "success", 1, None, None),
        (LATER_BATCH_ID, "dq", "failed", 0, False, None),
        (LATER_BATCH_ID, "ingest", "success", 1, None, None),
        (LATER_BATCH_ID, "load", "success", 1, None, None),
        (LATER_BATCH_ID, "process", "success", 1, None, None),
        (NEXT_DAY_BATCH_ID, "dq", "failed", 0, False, True),
        (NEXT_DAY_BATCH_ID, "ingest", "success", 0, None, None),
        (NEXT_DAY_BATCH_ID, "process", "failed", 0, None, True),
    ]
    assert all(
        row["start_time"] <= row["end_time"] <= row["inserted_at"]
        for row in collect_records(audit_df)
    )


def test_audit_counts_match_python_reference(spark, data_dir):
    expected = []
    sorted_responses = sorted(
        read_dataset_rows(data_dir, "api_responses"),
        key=lambda row: (row["requested_at"], row["request_id"]),
    )
    for batch_id, rows in plain.group_rows(
        sorted_responses, lambda row: row["batch_id"]
    ).items():
        body_by_city = {
            row["city_key"].lower().replace(" ", "_"): row["body"]
            for row in rows
            if plain.is_usable(row)
        }
        flat_rows = [
            row
            for body in body_by_city.values()
            for row in plain.flatten_document(body)
        ]
        valid_count = sum(
            None not in row.values() and row["local_time"] > "1900-01-01"
            for row in flat_rows
        )
        dq_result = (
            ("success", valid_count)
            if flat_rows and not plain.get_quarantine_rows(flat_rows)
            else ("failed", 0)
        )
        expected += [
            (batch_id, "ingest", "success", len(flat_rows)),
            (batch_id, "dq", *dq_result),
        ]
        expected += [
            (batch_id, "process", "success" if flat_rows else "failed", len(flat_rows))
        ]
        expected += [(batch_id, "load", "success", valid_count)] if flat_rows else []
    audit_df = stages.run_batches_audit_trail(spark, str(data_dir))
    assert values(audit_df, "batch_id", "phase", "status", "rows_processed") == sorted(
        expected
    )


@pytest.mark.parametrize("steps_done", range(4))
def test_resume_after_any_step_loads_each_batch_once(spark, warehouse, steps_done):
    batch_ids = [BATCH_ID, LATER_BATCH_ID]
    files = [
        make_raw_file("a", make_document()),
        make_raw_file("b", make_document()),
        make_raw_file("a", "{}", LATER_BATCH_ID),
    ]
    ingest_files(warehouse, make_dataframe(spark, files, RAW_FILE_SCHEMA), batch_ids)
    steps = [
        lambda: process_batches(warehouse, batch_ids),
        lambda: check.check_batches(
            warehouse, warehouse.table(tables.PROCESSED).read(), batch_ids
        ),
        lambda: write_batches(
            warehouse,
            warehouse.table(tables.STAGING).read().limit(1),
            [BATCH_ID],
            LoadMode.APPEND,
        ),
    ]
    for step in steps[:steps_done]:
        step()

    run.resume_batches(warehouse)
    inventory_df = run.build_batch_inventory(warehouse)
    assert values(inventory_df, *inventory_df.columns) == [
        (BATCH_ID, 2, 1, 2, 1),
        (LATER_BATCH_ID, 1, 2, 0, 1),
    ]
    assert warehouse.table(tables.AUDIT).read().count() == 8

    files_before_rerun = list_data_files(warehouse.root)
    run.resume_batches(warehouse)
    assert list_data_files(warehouse.root) == files_before_rerun


def test_resume_reprocesses_batch_with_late_arriving_documents(spark, warehouse):
    run.run_batches(
        warehouse,
        make_responses_df(
            spark, make_response(1), make_response(2, batch_id=LATER_BATCH_ID)
        ),
    )
    ingest_responses(warehouse, make_responses_df(spark, make_response(3)), [BATCH_ID])
    run.resume_batches(warehouse)
    assert values(warehouse.table(tables.FINAL).read(), "city") == [
        "Place 1",
        "Place 2",
        "Place 3",
    ]
    assert read_audit_values(warehouse, "load", "batch_id") == [
        BATCH_ID,
        BATCH_ID,
        LATER_BATCH_ID,
    ]
