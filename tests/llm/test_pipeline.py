import zlib
from random import Random

import duckdb
import numpy as np
import pytest

import corpus_pipeline
from skyledger.llm import queries
from skyledger.llm.corpus import DOCUMENT_COLUMNS
from skyledger.scratch import materialize
from tests.llm.texts import (
    make_corpus,
    sort_rows,
    reference_token_ids,
    generate_prose,
    table,
)

# Fake credential used only for testing.
FAKE_ACCESS_KEY = "AKIA" + "Q7ZX2MB4TR8WN5KD"


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Build a corpus where IDs 0-59 are high quality, 60-79 are low quality, and 100+ exercise the later stages."""
    rng = Random(0)
    data_dir = tmp_path_factory.mktemp("corpus")
    benchmark_item = generate_prose(rng, 20)
    texts = [generate_prose(rng, rng.randint(60, 400)) for _ in range(86)]
    texts[60:80] = (text.replace(" ", "### ") for text in texts[60:80])
    rows = [(n, text, "en", "web", len(text)) for n, text in enumerate(texts[:80])]
    rows += [
        (100, texts[0]),
        (101, texts[1].replace(" ", "  ")),
        rows[2],
        (102, f"{texts[80]} {benchmark_item}"),
    ]
    rows += [(103, f"{texts[81]} {FAKE_ACCESS_KEY}"), (None, texts[82]), (3, texts[83])]
    rows += [(104, None), (105, ""), (106, generate_prose(rng, 40_000))]
    labels = [(n, int(n not in range(60, 80))) for n in [*range(80), 104, 105, 106]]
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, [(1, benchmark_item)], "item_id bigint, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return rows, str(data_dir)


def test_each_stage_affects_only_its_target_documents(spark, planted):
    rows, data_dir = planted
    documents_df = make_corpus(spark, rows)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, data_dir))
        results.append(documents_df.collect())
    *document_results, packed_segments = results
    assert all(
        result[0].__fields__ == list(DOCUMENT_COLUMNS) for result in document_results
    )
    high_quality, deduplicated, decontaminated, redacted = (
        sort_rows(row[:2] for row in result) for result in document_results
    )
    assert high_quality == sort_rows(
        row[:2] for row in rows if row[0] not in range(60, 80)
    )
    assert deduplicated == sort_rows(
        row for row in set(high_quality) if row[0] not in (100, 101, 105)
    )
    assert decontaminated == [row for row in deduplicated if row[0] != 102]
    assert redacted == [
        (doc_id, text and text.replace(FAKE_ACCESS_KEY, "<SECRET>"))
        for doc_id, text in decontaminated
    ]
    assert all(
        row.n_chars == len(row.text)
        for row in document_results[3]
        if row.doc_id in (0, 103)
    )
    packed_tokens = [
        (row.doc_id, token_id)
        for row in packed_segments
        for token_id in np.frombuffer(row.ids, "<u4").tolist()
    ]
    assert sort_rows(packed_tokens) == sort_rows(
        (n, token_id)
        for n, text in redacted
        for token_id in [*reference_token_ids(text), 2]
    )
    assert all(row.ids_crc32 == zlib.crc32(row.ids) for row in packed_segments)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    make_corpus(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    table(spark, [], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []


def test_sample_contamination_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    expected = connection.execute(queries.BENCHMARK_CONTAMINATION_SQL).fetchall()
    assert any(row[-1] for row in expected)
    assert sort_rows(
        queries.benchmark_contamination(spark, str(data_dir)).collect()
    ) == sort_rows(expected)


def test_classifier_accuracy_on_sample_holdout(spark, data_root):
    labels_df = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    scored_rows = (
        queries.quality_scores(spark, f"{data_root}/sf0.01")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored_rows
    )
    assert (
        np.mean([row.predicted == row.quality for row in scored_rows if row.held_out])
        >= 0.97
    )
