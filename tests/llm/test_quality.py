import math
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm.additive_model import BoostingParams, fit_additive_model
from skyledger.llm.quality_classifier import (
    classify,
    fit_classifier,
    filter_high_quality,
)
from skyledger.llm.quality_rules import (
    RiskLimit,
    apply_cutoffs,
    calibrate_cutoffs,
    error_allowance,
    compute_quality_metrics,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    generate_prose,
    split_words,
    table,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
EDGE_CASE_LABELS = [(None, 1), (900, None), (905, 0), (905, 1), (-5, 1), (901, 7)]


def add_symbols(text, interval):
    return " ".join(
        word + "###" * (index % interval == 0)
        for index, word in enumerate(text.split())
    )


def test_pairwise_interactions_learn_xor():
    features = np.random.default_rng(0).random((3000, 5))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)

    def compute_accuracy(model):
        return np.mean((model.probability(features[2000:]) >= 0.5) == labels[2000:])

    interaction_model = fit_additive_model(
        features[:2000], labels[:2000], BoostingParams(pairs=1)
    )
    assert (1, 3) in interaction_model.tables and compute_accuracy(
        interaction_model
    ) > 0.95
    assert (
        compute_accuracy(
            fit_additive_model(features[:2000], labels[:2000], BoostingParams(pairs=0))
        )
        < 0.6
    )


def test_classifier_generalizes_to_unseen_documents(spark):
    rng = Random(1)
    corruptions = [
        str.upper,
        lambda text: add_symbols(text, 1),
        lambda text: text[:30] * 20,
    ]
    texts = [generate_prose(rng, rng.randint(30, 200)) for _ in range(300)]
    rows = [
        (n, text if n % 4 else corruptions[n % 3](text)) for n, text in enumerate(texts)
    ]
    documents_df = make_corpus(
        spark, [*rows, (301, generate_prose(rng, 100_000)), *EDGE_CASE_ROWS]
    )
    labels_df = table(
        spark,
        [(n, int(n % 4 > 0)) for n in range(200)] + EDGE_CASE_LABELS,
        LABEL_SCHEMA,
    )
    model = fit_classifier(documents_df, labels_df, max_rows=150)
    scored_rows = classify(documents_df, model).collect()
    assert len(scored_rows) == 301 + len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert (
        np.mean(
            [
                row.predicted == (row.doc_id % 4 > 0)
                for row in scored_rows
                if row.doc_id in range(200, 300)
            ]
        )
        >= 0.97
    )
    high_quality_rows = (
        filter_high_quality(documents_df, model).select("doc_id", "score").collect()
    )
    assert sort_rows(high_quality_rows) == sort_rows(
        (row.doc_id, "extra") for row in scored_rows if row.predicted
    )


def test_classifier_defaults_to_half_probability_without_labels(spark):
    model = fit_classifier(make_corpus(spark, []), table(spark, [], LABEL_SCHEMA))
    assert {
        row[1:] for row in classify(make_corpus(spark, EDGE_CASE_ROWS), model).collect()
    } == {(0.5, 1)}
    assert classify(make_corpus(spark, []), model).collect() == []


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated_positions = {
        i + n
        for i in range(len(words) - 2)
        if trigram_counts[tuple(words[i : i + 3])] > 1
        for n in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
        not failed,
    )


def test_metrics_and_fixed_rules_match_python_reference(spark):
    rng = Random(2)
    fragments = ["a", "A", "é|", "😀", "<b>", " ", " ", "\n", "\r\n", "\t", " ", "\x85"]
    unique_words = [f"w{n}" for n in range(100)]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(100)]
    texts += [" ".join(unique_words[:n]) for n in (49, 50)] + [
        " ".join(unique_words[:n] + unique_words[:25]) for n in (74, 75)
    ]
    rows = [*enumerate(texts), (500, generate_prose(rng, 100_000, 50)), *EDGE_CASE_ROWS]
    metrics_df = compute_quality_metrics(make_corpus(spark, rows), F.col("lang"))
    result_df = apply_cutoffs(
        metrics_df, calibrate_cutoffs(metrics_df, table(spark, [], LABEL_SCHEMA))
    )
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    expected = [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows]
    assert sort_rows(result_df.select("doc_id", *columns).collect()) == sort_rows(
        expected
    )


def test_cutoffs_are_calibrated_per_stratum(spark):
    """Symbols indicate low quality in prose but not in code, and a stratum with too few labels cannot be calibrated."""
    rng = Random(3)
    rows = []
    labels = list(EDGE_CASE_LABELS)
    for lang, n_positive, n_negative in (
        ("prose", 150, 30),
        (None, 150, 30),
        ("code", 150, 60),
        ("rare", 20, 30),
    ):
        for n in range(n_positive + n_negative):
            text = generate_prose(rng, 60, 500)
            has_symbols = n >= n_positive or (lang == "code" and n < 20)
            rows.append(
                (1000 + len(rows), add_symbols(text, 2) if has_symbols else text, lang)
            )
            labels.append((rows[-1][0], int(n < n_positive)))
    # Duplicates of a labelled row must not count as additional calibration samples.
    rows += [rows[-50]] * 200
    metrics_df = compute_quality_metrics(make_corpus(spark, rows), F.col("lang"))
    cutoffs = calibrate_cutoffs(
        metrics_df,
        table(spark, labels, LABEL_SCHEMA),
        RiskLimit(rules=("symbol_share",)),
    )
    rejected_rows = apply_cutoffs(metrics_df, cutoffs).filter("NOT kept").collect()
    rejection_counts = Counter(
        (row.stratum, dict(labels)[row.doc_id]) for row in rejected_rows
    )
    assert rejection_counts["prose", 0] == rejection_counts[None, 0] == 30
    assert (
        rejection_counts["prose", 1]
        == rejection_counts[None, 1]
        == rejection_counts["rare", 0]
        == rejection_counts["rare", 1]
        == 0
    )
    assert (
        rejection_counts["code", 1] < error_allowance(150, 0.05, 0.05 / 4)
        and rejection_counts["code", 0] < 30
    )


def test_cutoffs_handle_empty_table(spark):
    metrics_df = compute_quality_metrics(make_corpus(spark, []), F.col("lang"))
    assert (
        apply_cutoffs(
            metrics_df,
            calibrate_cutoffs(metrics_df, table(spark, EDGE_CASE_LABELS, LABEL_SCHEMA)),
        ).collect()
        == []
    )


@pytest.mark.parametrize("trials", [0, 1, 85, 86, 400, 3000])
def test_error_allowance_matches_exact_binomial_quantile(trials):
    cdf_numerators = accumulate(
        math.comb(trials, errors) * 19 ** (trials - errors)
        for errors in range(trials + 1)
    )
    assert error_allowance(trials, 1 / 20, 1 / 80) == sum(
        80 * numerator <= 20**trials for numerator in cdf_numerators
    )


def test_error_allowance_matches_normal_approximation_for_large_holdout():
    assert error_allowance(10**9, 0.05, 0.025) == pytest.approx(
        5e7 - 1.96 * math.sqrt(4.75e7), abs=5
    )


def test_strictest_allowed_cutoffs_satisfy_risk_guarantee():
    """Independent uniform signals are the worst case, and their true rejection rate is known."""
    holdouts = np.sort(np.random.default_rng(0).random((4000, 3, 400)))
    allowance = error_allowance(400, 0.05, 0.05)
    acceptance_rates = np.prod(
        [holdouts[:, rule, -math.ceil((allowance - rule) / 3)] for rule in range(3)],
        axis=0,
    )
    assert 0.01 < np.mean(1 - acceptance_rates > 0.05) <= 0.05
