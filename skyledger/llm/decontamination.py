"""Detect and remove documents that overlap with a benchmark. Each benchmark item has an `item_id` and a `text`."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.containment import (
    SHINGLE_WORDS,
    THRESHOLD,
    PassageSearchResult,
    find_passages,
    extract_words,
)
from skyledger.llm.corpus import sanitized_text, exclude_documents
from skyledger.scratch import materialize

WINDOW_WORDS = 10


def measure_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Measure each document's exact n-gram overlap with the benchmark.

    A match is `window_words` consecutive words of an item, or all of a shorter item. Each output row has `doc_id`,
    `n_words`, the number of words covered by any match (`n_hit`), and the matched item ids as sorted strings (`items`).
    Matching ignores ASCII case, punctuation and whitespace.

    Null text is treated as empty in both inputs. Duplicate item ids are listed once. Items with a null id count toward
    `n_hit` but are not listed. An empty benchmark produces no matches.
    """
    result = _find_exact_matches(documents, benchmark, window_words)
    matches = materialize(result.windows)
    preceding = (
        Window.partitionBy("document")
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_words = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding)), F.lit(0)
    )
    hits = (
        matches.withColumn("fresh", n_new_words)
        .groupBy("document")
        .agg(F.sum("fresh").alias("n_hit"))
    )
    items = (
        matches.select("document", "passage_id")
        .distinct()
        .join(result.passages.distinct(), "passage_id")
        .groupBy("document")
        .agg(
            F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items")
        )
    )
    return result.documents.join(
        hits.join(items, "document"), "document", "left"
    ).select(
        "doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("items", F.array()).alias("items"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows for which `measure_contamination` finds a match. Rows sharing an id are checked by their own text."""
    result = _find_exact_matches(documents, benchmark, window_words)
    return exclude_documents(
        documents, result.documents.join(result.windows, "document", "left_semi")
    )


def find_fuzzy_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Find approximate matches of benchmark items in documents, tolerating changed words and reordered sentences.

    Returns one row per matching document and item, with `doc_id`, `item_id`, the highest `containment` in any window
    of the item's length, and that window's `start` and `end` word offsets. Ties resolve to the earliest window.
    """
    items = benchmark.select("item_id", extract_words(sanitized_text()).alias("words"))
    result = find_passages(documents, items, shingle_words, threshold)
    best = F.min_by(
        F.struct("containment", "start", "end"),
        F.struct(-F.col("containment"), "start", "end"),
    )
    matches = (
        result.windows.join(result.passages, "passage_id")
        .groupBy("document", "item_id")
        .agg(best.alias("best"))
    )
    return matches.join(result.documents, "document").select(
        "doc_id", "item_id", "best.*"
    )


def _find_exact_matches(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> PassageSearchResult:
    """Search for every sliding window of each item at full containment, keeping only verbatim matches."""
    if window_words < 1:
        raise ValueError("A window has at least one word")
    words = F.col("words")
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(words) - window_words + 1, F.lit(1))
    )
    windows = F.transform(starts, lambda start: F.slice(words, start, window_words))
    items = benchmark.select("item_id", extract_words(sanitized_text()).alias("words"))
    result = find_passages(
        documents,
        items.select("item_id", F.explode(windows).alias("words")),
        threshold=1.0,
    )
    return PassageSearchResult(
        result.documents, result.windows.filter("verbatim"), result.passages
    )
