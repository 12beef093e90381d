"""Test the reports that have no SQL definition against brute-force results."""

import math
import re
from collections import Counter
from statistics import fmean

import numpy as np
import pytest

from skyledger.queries import collectors, quality, weather
from skyledger.reports.landing import detect_schema_drift
from skyledger.reports.quality import sample_quarantined_rows
from skyledger.reports.staged import compute_distribution_drift
from skyledger.schema import FINAL_SCHEMA, FLAT_SCHEMA, MEASURE_FIELDS, RAW_FILE_SCHEMA
from skyledger.sources.datasets import read_dataset
from tests import plain
from tests.helpers import (
    BATCH_ID,
    LATER_BATCH_ID,
    NEXT_DAY_BATCH_ID,
    assert_same_rows,
    make_audit_row,
    read_dataset_rows,
    make_final_row,
    make_flat_row,
    make_dataframe,
    make_raw_file,
    collect_records,
    values,
    write_datasets,
)


def reference_schema_drift(files: list[dict]) -> list[dict]:
    def iter_leaves(node: dict, prefix: str = ""):
        for name, value in node.items():
            yield from (
                iter_leaves(value, f"{prefix}{name}.")
                if isinstance(value, dict)
                else [(prefix + name, value)]
            )

    documents_by_batch = {}
    for file in files:
        batch_id_match = re.search(r"_(\d{8}_\d{6})\.json\Z", file["file_name"])
        parsed = plain.parse_strict_json(file["content"])
        if batch_id_match and isinstance(parsed, dict):
            documents_by_batch.setdefault(batch_id_match[1], []).append(
                dict(iter_leaves(parsed))
            )

    allowed_types = {
        "absent": set(),
        "bigint": {int},
        "double": {int, float},
        "boolean": {bool},
        "array": {list},
    }
    rows = []
    for path in {
        path
        for documents in documents_by_batch.values()
        for document in documents
        for path in document
    }:
        previous_type = None
        for batch_id, documents in sorted(documents_by_batch.items()):
            types = [
                type(document[path])
                for document in documents
                if document.get(path) is not None
            ]
            inferred_type = next(
                (name for name in allowed_types if set(types) <= allowed_types[name]),
                "string",
            )
            metrics = {
                "documents": len(types),
                "inferred_type": inferred_type,
                "changed": previous_type not in (None, inferred_type),
            }
            rows.append({"batch_id": batch_id, "path": path} | metrics)
            previous_type = inferred_type
    return rows


def test_schema_drift_matches_python_reference(spark, data_dir):
    expected = reference_schema_drift(read_dataset_rows(data_dir, "raw_files"))
    assert_same_rows(quality.raw_schema_drift(spark, str(data_dir)), expected)


def test_schema_drift_handles_edge_case_keys_and_numbers(spark):
    files = [
        make_raw_file(
            "a",
            r'{"pm2_5": 1, "e": 1e3, "q\"1\\": "a\": 5", "twice": 1, "twice": "x", "none": null, "o": {}}',
        ),
        make_raw_file(
            "b",
            '{"pm2_5": -12345678901234567890123, "-1": {"": {"deep": [1, {"hidden": 2}]}}, "t": true}',
        ),
        make_raw_file("a", '{"pm2_5": 1.0, "e": "1", "t": 1, "-1": 7}', LATER_BATCH_ID),
        make_raw_file("b", '{"pm2_5" : 2, "t" : false}', LATER_BATCH_ID),
        make_raw_file("a", "{}", NEXT_DAY_BATCH_ID),
    ]
    assert_same_rows(
        detect_schema_drift(make_dataframe(spark, files, RAW_FILE_SCHEMA)),
        reference_schema_drift(files),
    )


def test_distribution_drift_matches_brute_force(spark, data_dir):
    history = read_dataset_rows(data_dir, "weather_history")
    expected = []
    for batch_id, rows in plain.group_rows(
        read_dataset_rows(data_dir, "staged_weather"), lambda row: row["batch_id"]
    ).items():
        for measure in MEASURE_FIELDS:
            new, old = (
                sorted(row[measure] for row in sample) for sample in (rows, history)
            )
            new_cdf, old_cdf = (
                np.searchsorted(sample, new + old, "right") / len(sample)
                for sample in (new, old)
            )
            metrics = {
                "distance": float(np.abs(new_cdf - old_cdf).max()),
                "mean_shift": fmean(new) - fmean(old),
            }
            expected.append(
                {"batch_id": batch_id, "measure": measure, "batch_rows": len(rows)}
                | metrics
            )
    assert_same_rows(quality.staged_distribution_drift(spark, str(data_dir)), expected)


def test_distribution_drift_is_null_for_empty_history(spark):
    result_df = compute_distribution_drift(
        make_dataframe(spark, [make_final_row()], FINAL_SCHEMA),
        make_dataframe(spark, [], FINAL_SCHEMA),
    )
    assert values(result_df, "batch_rows", "distance", "mean_shift") == [
        (1, None, None)
    ] * len(MEASURE_FIELDS)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    timestamped_rows = filter(
        plain.observed_at, read_dataset_rows(data_dir, "weather_history")
    )
    rows_by_day = plain.group_rows(
        timestamped_rows, lambda row: plain.observed_at(row).date()
    )
    result_rows = collect_records(
        weather.approx_measure_quantiles(spark, str(data_dir))
    )
    assert len(result_rows) == len(rows_by_day) * len(MEASURE_FIELDS) * 5
    for row in result_rows:
        sorted_values = sorted(
            reading[row["measure"]] for reading in rows_by_day[row["obs_date"]]
        )
        min_rank, max_rank = (
            len(sorted_values) * (row["pct"] + margin) / 100 for margin in (-0.5, 0.5)
        )
        assert row["row_count"] == len(sorted_values)
        assert (
            sorted_values[max(math.floor(min_rank), 1) - 1]
            <= row["estimate"]
            <= sorted_values[math.ceil(max_rank) - 1]
        )


def test_approx_distinct_readings_are_within_five_percent(spark, data_dir):
    rows_by_day = plain.group_rows(
        read_dataset_rows(data_dir, "weather_history"), lambda row: row["batch_id"][:8]
    )
    expected, cumulative_keys = [], set()
    for day, rows in sorted(rows_by_day.items()):
        daily_keys = {(row["city"], row["last_updated"]) for row in rows}
        cumulative_keys |= daily_keys
        expected.append(
            (
                day,
                len(rows),
                *(
                    pytest.approx(len(keys), rel=0.05, abs=2)
                    for keys in (daily_keys, cumulative_keys)
                ),
            )
        )
    result_df = weather.approx_distinct_readings(spark, str(data_dir))
    assert values(result_df, *result_df.columns) == expected


def test_sample_takes_five_rows_per_stratum_regardless_of_row_order(spark, data_dir):
    def get_stratum_key(row: dict) -> tuple:
        return row["batch_id"], row["dq_type"]

    def get_distinct_flat_rows(rows: list[dict]) -> set[tuple]:
        return {tuple(row[name] for name in FLAT_SCHEMA) for row in rows}

    strata = plain.group_rows(
        plain.get_quarantine_rows(read_dataset_rows(data_dir, "processed_weather")),
        get_stratum_key,
    )
    sample = collect_records(quality.spot_check_sample(spark, str(data_dir)))
    sample_by_stratum = plain.group_rows(sample, get_stratum_key)
    assert sample_by_stratum.keys() == strata.keys()
    for key, rows in sample_by_stratum.items():
        assert (
            len(rows)
            == len(get_distinct_flat_rows(rows) & get_distinct_flat_rows(strata[key]))
            == min(5, len(strata[key]))
        )
        assert {row["stratum_rows"] for row in rows} == {len(strata[key])}
    assert_same_rows(
        sample_quarantined_rows(
            read_dataset(spark, str(data_dir), "processed_weather").repartition(5)
        ),
        sample,
    )


def test_duplicates_do_not_increase_sampling_probability(spark):
    cities = ["many"] * 20 + list("abcdefghi")
    rows = [
        make_flat_row(city=city, wind_dir=None, batch_id=str(i))
        for i in range(200)
        for city in cities
    ]
    sample_df = sample_quarantined_rows(
        make_dataframe(spark, rows, FLAT_SCHEMA)
    ).filter("dq_type = 'null_fields'")
    assert Counter(values(sample_df, "city")) == pytest.approx(
        dict.fromkeys(cities, 100), abs=28
    )


def test_failed_checks_are_reconciled_with_their_reports(spark, tmp_path):
    def make_report(collector_id: int) -> dict:
        content = (
            f"batch_id,dq_type\n{BATCH_ID},null_fields\n{BATCH_ID},bad_datatypes\n"
        )
        return {
            "collector_id": collector_id,
            "file_name": "report.csv",
            "content": content,
        }

    audit_rows = [
        make_audit_row("dq", "failed", collector_id=collector_id)
        for collector_id in (1, 1, 2)
    ]
    audit_rows += [
        make_audit_row("dq", collector_id=4),
        make_audit_row("dq", "failed", collector_id=5, error_message="No input"),
    ]
    write_datasets(
        tmp_path, run_audit=audit_rows, quality_reports=[make_report(1), make_report(3)]
    )
    result_df = collectors.reconcile_quality_reports(spark, str(tmp_path))
    assert values(
        result_df, "collector_id", "failed_checks", "reports", "records", "verdict"
    ) == [
        (1, 1, 1, 2, "ok"),
        (2, 1, 0, 0, "report_missing"),
        (3, 0, 1, 2, "audit_row_missing"),
    ]
