"""Helpers for building small test corpora. All texts, speakers and credentials in these tests are synthetic."""

import os
import re
import string
from functools import cache
from random import Random

import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.tokenizer import DEFAULT_VOCABULARY

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
# Column names the operators use internally, added to inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = "score words document text_hash fingerprint row key length edits count kind owner part tokens".split()

# Null, empty and blank texts, unusual whitespace and casing, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "ÉCOLE École  école x \x1c\x00 😀 İ"),
    (904, "one"),
    (905, "the same row twice"),
    (905, "the same row twice"),
    (905, "another text under that id"),
    (None, "a row without an id"),
    (None, None),
]

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_DIGIT_TO_LETTER_TABLE = str.maketrans(string.digits, "hinostuklm")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@cache
def plain_tokenizer() -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


def reference_token_ids(text: str | None) -> list[int]:
    return plain_tokenizer().encode(text or "", add_special_tokens=False).ids


def generate_prose(rng: Random, num_words: int, vocab_size: int = 2000) -> str:
    """Generate random sentences from a synthetic vocabulary."""
    words = (
        str(rng.randrange(vocab_size)).translate(_DIGIT_TO_LETTER_TABLE)
        for _ in range(num_words)
    )
    return " ".join(
        word + rng.choices(("", ",", ".", ".\n"), (30, 2, 3, 1))[0] for word in words
    )


def table(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    """Build a DataFrame, padding short rows with nulls and adding extra columns with conflicting names."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        schema_ddl,
    )
    return df.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in schema.names
        }
    )


def make_corpus(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, rows, DOCUMENT_SCHEMA)


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
