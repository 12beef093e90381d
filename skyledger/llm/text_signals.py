"""Text features used by the quality classifier and the quality rules. Words are split on ASCII whitespace."""

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Byte values included in each character count. In UTF-8, exactly one byte of a character is outside 0x80 to 0xBF.
_BYTES_COUNTED = {
    "word_chars": bytes(
        set(range(256)) - set(range(0x80, 0xC0)) - set(string.whitespace.encode())
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
    "n_stops": b".",
    "n_commas": b",",
    "n_exclamations": b"!?",
}
_BYTE_CLASSES = np.array(
    [[byte in members for byte in range(256)] for members in _BYTES_COUNTED.values()],
    np.int64,
)

COUNTS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_BYTES_COUNTED,
)

# Each signal is a ratio of two counts, given as (numerator, denominator). It is 0 when the denominator is 0.
SIGNALS = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "stops_per_word": ("n_stops", "n_words"),
    "commas_per_word": ("n_commas", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
}


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `COUNTS` for each text. Texts must be non-null.

    Lines are split on line feeds, ignoring blank lines. `n_dup_lines` counts lines that duplicate an earlier line.
    `n_repeat_words` counts the words covered by a trigram that occurs more than once in the text.
    """
    rows = [_compute_counts(text.as_py()) for text in texts.cast(pa.large_binary())]
    return dict(
        zip(COUNTS, np.array(rows, np.int64).reshape(len(texts), len(COUNTS)).T)
    )


def _compute_counts(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    char_counts = _BYTE_CLASSES @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    return (
        len(words),
        len(set(words)),
        _count_repeated_words(words),
        len(lines),
        len(lines) - len(set(lines)),
        *char_counts,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    occurrences = Counter(trigrams)
    if len(occurrences) == len(trigrams):
        return 0
    is_repeated = (
        np.fromiter(map(occurrences.get, trigrams), np.int64, len(trigrams)) > 1
    )
    return np.count_nonzero(np.convolve(is_repeated, [1.0, 1.0, 1.0]))


def text_counts(text: Column) -> Column:
    """Return the `COUNTS` of a non-null text as a struct column."""

    @F.arrow_udf(f"struct<{', '.join(f'{name}: bigint' for name in COUNTS)}>")
    def counts_udf(texts: pa.Array) -> pa.Array:
        return pa.record_batch(compute_text_counts(texts)).to_struct_array()

    return counts_udf(text)


def signal(name: str) -> Column:
    """Compute the named ratio in `SIGNALS` from the count columns."""
    numerator, denominator = SIGNALS[name]
    return F.col(numerator) / F.greatest(denominator, F.lit(1))
