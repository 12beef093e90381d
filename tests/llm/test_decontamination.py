import re
from random import Random

import pytest

from skyledger.llm.containment import find_passages
from skyledger.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    find_fuzzy_matches,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_corpus,
    sort_rows,
    generate_prose,
    table,
)

ITEM_SCHEMA = "item_id bigint, text string"


def tokenize_words(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))


def build_ngrams(words, n):
    return [words[start : start + n] for start in range(len(words) - n + 1)]


def reference_contamination(text, items):
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        if ngram_size := min(len(tokenize_words(item_text)), 10):
            item_ngrams = set(build_ngrams(tokenize_words(item_text), ngram_size))
            for start in (
                start
                for start, ngram in enumerate(build_ngrams(words, ngram_size))
                if ngram in item_ngrams
            ):
                matched_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_item_ids - {None}),
    )


@pytest.fixture(scope="module")
def case():
    """Return documents and benchmark items. A two-word vocabulary yields repeated shingles and full but out-of-order overlaps."""
    rng = Random(0)
    long_item = generate_prose(rng, 40)
    item_words = tokenize_words(long_item)
    items = [(n, generate_prose(rng, rng.randint(7, 14), 2)) for n in range(8, 13)]
    items += [
        (100, long_item),
        (2, long_item),
        (100, "École école"),
        (3, "ONE"),
        (None, "without an id"),
        (4, "?!"),
    ]
    items += [(5, None), (6, "la " * 12), (6, "la " * 12)]
    texts = [generate_prose(rng, rng.randint(5, 60), 2) for _ in range(80)]
    texts += [
        " ".join(item_words[5:14]),
        "_".join(item_words[5:15]).upper(),
        "la " * 9,
        "la " * 500,
        "ÉCOLE, éCOLE",
    ]
    texts.append(" ".join((long_item, generate_prose(rng, 50_000), long_item)))
    return [*enumerate(texts), *EDGE_CASE_ROWS, (905, long_item)], items


def test_contamination_matches_brute_force_reference(spark, case):
    rows, items = case
    actual = measure_contamination(
        make_corpus(spark, rows), table(spark, items, ITEM_SCHEMA)
    ).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *reference_contamination(text, items)) for doc_id, text in rows
    )


def test_drops_only_contaminated_rows(spark, case):
    rows, items = case
    actual = (
        drop_contaminated(make_corpus(spark, rows), table(spark, items, ITEM_SCHEMA))
        .select("doc_id", "text", "words")
        .collect()
    )
    expected = [
        (doc_id, text, "extra")
        for doc_id, text in rows
        if not reference_contamination(text, items)[1]
    ]
    assert sort_rows(actual) == sort_rows(expected)


def test_prefilters_have_no_false_negatives_with_saturated_bloom_filter(spark):
    rng = Random(1)
    passages = [
        (n, tokenize_words(generate_prose(rng, rng.randint(1, 25), 5)))
        for n in range(25)
    ]
    rows = [(n, generate_prose(rng, rng.randint(0, 90), 6)) for n in range(40)]
    expected = []
    for (doc_id, text), (item_id, words) in (
        (row, passage) for row in rows for passage in passages
    ):
        item_shingles, doc_shingles = build_ngrams(
            words, min(2, len(words))
        ), build_ngrams(tokenize_words(text), min(2, len(words)))
        for start in (
            start
            for start, shingle in enumerate(doc_shingles)
            if shingle in item_shingles
        ):
            window = doc_shingles[start : start + len(item_shingles)]
            if 10 * (overlap := len(set(window) & set(item_shingles))) >= 6 * len(
                set(item_shingles)
            ):
                expected.append(
                    (
                        doc_id,
                        item_id,
                        start,
                        overlap / len(set(item_shingles)),
                        window == item_shingles,
                    )
                )
    search = find_passages(
        make_corpus(spark, rows),
        table(spark, passages, "item_id int, words array<string>"),
        2,
        0.6,
        1,
    )
    matches_df = search.windows.join(search.documents, "document").join(
        search.passages, "passage_id"
    )
    assert len(expected) > 300
    actual = matches_df.select(
        "doc_id", "item_id", "start", "containment", "verbatim"
    ).collect()
    assert sort_rows(actual) == sort_rows(expected)


def test_fuzzy_match_allows_word_substitution_but_not_scattered_fragments(spark):
    words = [f"w{n}" for n in range(44)]
    substituted = ["before", *words[:20], "other", *words[21:]]
    scattered = [*words[:24], *["filler"] * 60, *words[20:]]
    documents_df = make_corpus(
        spark, [(1, " ".join(substituted)), (2, " ".join(scattered))]
    )
    actual = find_fuzzy_matches(
        documents_df, table(spark, [(7, " ".join(words))], ITEM_SCHEMA)
    ).collect()
    assert sort_rows(actual) == [(1, 7, 35 / 40, 1, 45)]


def test_empty_benchmark_reports_no_contamination(spark):
    actual = measure_contamination(
        make_corpus(spark, [(1, "some words"), (2, None)]),
        table(spark, [], ITEM_SCHEMA),
    ).collect()
    assert sort_rows(actual) == [(1, 2, 0, []), (2, 0, 0, [])]
