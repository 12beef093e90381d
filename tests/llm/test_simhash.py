from itertools import combinations, product
from random import Random

import pytest
import xxhash

from skyledger.llm.popcount_grid import Grid, find_near_pairs
from skyledger.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_corpus,
    sort_rows,
    generate_prose,
    split_words,
    table,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return to_signed_int64(
        sum(
            (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
            for bit in range(64)
        )
    )


def reference_groups(rows):
    groups = []
    for member in (
        (doc_id, text, reference_fingerprint(text)) for doc_id, text in rows
    ):
        connected = [
            group
            for group in groups
            if any(hamming_distance(member[2], other[2]) <= 2 for other in group)
        ]
        groups = [group for group in groups if group not in connected] + [
            sum(connected, [member])
        ]
    return groups


@pytest.fixture(scope="module")
def rows():
    """Return a near-duplicate chain with dissimilar endpoints, many duplicates, a very long text and edge cases."""
    rng = Random(0)
    words = generate_prose(rng, 1500).split()
    chain = []
    for n in range(12):
        words[100 * n] = "changed"
        chain.append((50 - n, " ".join(words)))
    duplicates = [
        (
            100 + n,
            "One text, MANY times over" if n % 2 else "one  text, many\ntimes over",
        )
        for n in range(80)
    ]
    unrelated = [(200 + n, generate_prose(rng, rng.randint(1, 40))) for n in range(60)]
    return [
        *chain,
        *duplicates,
        *unrelated,
        (300, generate_prose(rng, 60_000)),
        (None, "two words"),
        (None, "Two words"),
        *EDGE_CASE_ROWS,
    ]


@pytest.mark.parametrize(
    "max_distance, segments, crowd", [(2, 32, 64), (2, 32, 1), (3, 8, 4), (1, 16, 64)]
)
def test_grid_join_matches_brute_force(spark, max_distance, segments, crowd):
    rng = Random(segments)
    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(200):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        )
    # These fingerprints all map to the same grid cell.
    values += [
        int("01" * 26 + "".join(pairs), 2) for pairs in product(("01", "10"), repeat=6)
    ]
    values = [to_signed_int64(value) for value in values]
    fingerprints = table(
        spark, [(value,) for value in [*values, None]], "fingerprint bigint"
    )
    expected = [
        pair
        for pair in combinations(sorted(set(values)), 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert (
        sorted(
            map(
                tuple,
                find_near_pairs(
                    fingerprints, max_distance, Grid(segments), crowd
                ).collect(),
            )
        )
        == expected
    )


def test_near_duplicate_groups_match_brute_force(spark, rows):
    groups, expected = reference_groups(rows), []
    assert any(
        hamming_distance(left[2], right[2]) > 2
        for group in groups
        for left, right in combinations(group, 2)
    )
    for group in groups:
        min_doc_id = min(
            (doc_id for doc_id, _, _ in group if doc_id is not None), default=None
        )
        expected += [
            (doc_id, fingerprint, min_doc_id, len(group))
            for doc_id, _, fingerprint in group
        ]
    result = near_duplicate_groups(make_corpus(spark, rows)).select(
        "doc_id", "fingerprint", "component_id", "group_size"
    )
    assert sort_rows(result.collect()) == sort_rows(expected)


def test_deduplication_keeps_one_row_per_group(spark, rows):
    rows = [row for row in rows if row[0] is None or 100 <= row[0] != 300]
    documents = make_corpus(spark, rows)
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    representatives = [
        min(group, key=lambda member: (member[0] is None, member[0] or 0))
        for group in reference_groups(rows)
    ]
    actual = [
        (row.doc_id, reference_fingerprint(row.text), row.fingerprint)
        for row in deduplicated.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, fingerprint, "extra") for doc_id, _, fingerprint in representatives
    )
