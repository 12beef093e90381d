"""Find passages in documents with a prefix-filtered set similarity join, using only built-in Spark functions.

A passage is represented as a set of word shingles. A document window of the same length contains the passage if it
has at least a given fraction of that set. Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008):

1. Order shingles by corpus frequency, rarest first.
2. A window missing at most m of a passage's shingles must contain one of its m + 1 rarest. Join only on that prefix,
   so phrases common to many passages and documents do not generate candidate pairs.
3. Prune candidates whose document is too short, or has too few nearby shingles ordered at or after the rarest match.
4. Verify the remaining candidates against the shingle text, window by window.
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.corpus import document_id, text_hash, sanitized_text
from skyledger.operators.groups import join_lookup
from skyledger.scratch import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Maximum number of 64-bit slots in the Bloom filter of passage shingles, which is the only forced broadcast. The false
# positive rate is under 3% for up to about five million shingles; exceeding that affects cost but not correctness.
FILTER_SLOTS = 1 << 20

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class PassageSearchResult:
    """The result of `find_passages`.

    `documents` has one row per input row, with a surrogate key `document`, `doc_id`, `text_hash` and `n_words`.
    `windows` has one row per `document`, `passage_id` and window, with the word span from the first shared shingle
    (`start`) to the last (`end`, exclusive), the `containment` score, and whether the match is `verbatim`. `passages`
    maps each input `item_id` to its `passage_id`.
    """

    documents: DataFrame
    windows: DataFrame
    passages: DataFrame


def extract_words(text: Column) -> Column:
    """Extract runs of digits, ASCII letters and non-ASCII characters, lowercasing only A-Z."""
    return F.regexp_extract_all(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase),
        F.lit(_WORD),
        0,
    )


def find_passages(
    documents: DataFrame,
    passages: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    filter_slots: int = FILTER_SLOTS,
) -> PassageSearchResult:
    """Find all windows that start with a passage's shingle and contain at least `threshold` of its distinct shingles.

    Each passage has an `item_id` and `words`. A passage shorter than a shingle is treated as a single shingle, empty
    passages never match, and duplicates are searched for once. A window may extend past the end of its document.
    Documents are scanned once, keeping only the shingles that pass the Bloom filter.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle has at least one word, and a threshold is above 0 and at most 1"
        )
    shingled = materialize(_shingle_passages(passages, shingle_words))
    widths, max_shingles = shingled.agg(
        F.collect_set("width"), F.max(F.size("shingles"))
    ).first()
    vocabulary = shingled.select(F.explode("shingles").alias("shingle")).distinct()
    scanned = materialize(
        _scan_shingles(
            documents, vocabulary, sorted(widths) or [shingle_words], filter_slots
        )
    )

    postings = scanned.filter(F.col("shingle").isNotNull()).select(
        "document", "n_words", "width", "position", "shingle"
    )
    counts = postings.groupBy("shingle").agg(F.count("*").alias("frequency"))
    frequencies = materialize(
        vocabulary.join(counts, "shingle", "left").fillna(0, "frequency")
    )
    queries = materialize(_with_prefixes(shingled, frequencies, threshold))
    windows = _verify_candidates(
        _find_candidates(
            join_lookup(postings, frequencies, ["shingle"], "inner"),
            queries,
            max_shingles or 1,
        )
    )
    all_documents = scanned.filter("is_first").select(
        "document", "doc_id", "text_hash", "n_words"
    )
    return PassageSearchResult(
        all_documents, windows, shingled.select("item_id", "passage_id")
    )


def _shingle_passages(passages: DataFrame, shingle_words: int) -> DataFrame:
    words = F.col("words")
    width = F.least(F.size("words"), F.lit(shingle_words))
    starts = F.sequence(F.lit(1), F.size(words) - width + 1)
    return passages.filter(F.size(words) > 0).select(
        "item_id",
        F.unhex(F.sha2(F.array_join(words, " "), 256)).alias("passage_id"),
        width.alias("width"),
        F.transform(
            starts, lambda start: F.array_join(F.slice(words, start, width), " ")
        ).alias("shingles"),
    )


def _bloom_slot_and_mask(shingle_hash: Column, n_slots: int) -> tuple[Column, Column]:
    """Return a hash's Bloom filter slot and the mask of the three bits it sets in that slot."""
    one = F.lit(1).cast("bigint")
    bit_indices = (
        F.shiftrightunsigned(shingle_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    first, second, third = (
        F.call_function("shiftleft", one, bit_index) for bit_index in bit_indices
    )
    return F.pmod(shingle_hash, n_slots), first.bitwiseOR(second).bitwiseOR(third)


def _scan_shingles(
    documents: DataFrame, vocabulary: DataFrame, widths: list[int], n_slots: int
) -> DataFrame:
    """Return each `shingle` and `position` that passes the Bloom filter, keeping one `is_first` row per document."""
    tokens = F.split("shingle", " ")
    slot, mask = _bloom_slot_and_mask(
        F.xxhash64(*(F.get(tokens, i) for i in range(widths[-1]))), n_slots
    )
    bloom_filter = vocabulary.groupBy(slot.alias("slot")).agg(
        F.bit_or(mask).alias("bits")
    )

    # Attach each position's words before exploding, so that no exploded row carries the full text.
    words = F.col("words")
    ngrams = F.arrays_zip(
        *(
            F.slice(words, i + 1, F.size(words)).alias(f"w{i}")
            for i in range(widths[-1])
        )
    )
    positions = (
        documents.select(
            document_id(), text_hash(), extract_words(sanitized_text()).alias("words")
        )
        .withColumns(
            {
                "document": F.monotonically_increasing_id(),
                "n_words": F.size(words).cast("bigint"),
            }
        )
        .select(
            "document",
            "doc_id",
            "text_hash",
            "n_words",
            F.posexplode_outer(ngrams).alias("position", "run"),
        )
        .withColumn(
            "width", F.explode(F.lit(widths)) if len(widths) > 1 else F.lit(widths[0])
        )
    )
    shingle = [
        F.when(F.col("width") > i, F.col(f"run.w{i}")) for i in range(widths[-1])
    ]
    slot, mask = _bloom_slot_and_mask(F.xxhash64(*shingle), n_slots)
    passes_filter = (F.col("bits").bitwiseAND(mask) == mask) & (
        F.col("position") + F.col("width") <= F.col("n_words")
    )
    is_first = (F.zeroifnull("position") == 0) & (F.col("width") == widths[0])
    return (
        positions.join(F.broadcast(bloom_filter), slot == F.col("slot"), "left")
        .filter(is_first | passes_filter)
        .withColumns(
            {
                "is_first": is_first,
                "shingle": F.when(passes_filter, F.concat_ws(" ", *shingle)),
            }
        )
        .drop("run", "slot", "bits")
    )


def _with_prefixes(
    shingled: DataFrame, frequencies: DataFrame, threshold: float
) -> DataFrame:
    """Add the minimum overlap (`needed`) and `prefix` to each distinct passage.

    Passages are dropped if none of their prefix shingles occur in the corpus.
    """
    passages = shingled.drop("item_id").distinct()
    passage_shingles = passages.select(
        "passage_id", F.explode(F.array_distinct("shingles")).alias("shingle")
    )
    by_rarity = F.sort_array(F.collect_list(F.struct("frequency", "shingle"))).alias(
        "by_rarity"
    )
    n_shingles = F.size("by_rarity")
    prefix = F.slice("by_rarity", 1, n_shingles - F.col("needed") + 1)
    prefixes = (
        join_lookup(passage_shingles, frequencies, ["shingle"], "inner")
        .groupBy("passage_id")
        .agg(by_rarity)
        .withColumn(
            "needed",
            F.ceil(n_shingles * F.lit(threshold).cast("decimal(16, 15)")).cast("int"),
        )
        .select(
            "passage_id",
            "needed",
            F.filter(prefix, lambda entry: entry.frequency > 0).shingle.alias("prefix"),
        )
    )
    return passages.join(prefixes.filter(F.size("prefix") > 0), "passage_id")


def _find_candidates(
    postings: DataFrame, queries: DataFrame, tile_size: int
) -> DataFrame:
    """Return each passage and document tile with a prefix match, along with the eligible `nearby` shingles.

    A tile is as long as the longest passage, so a window spans at most two tiles regardless of document length.
    All of a window's shared shingles therefore lie in or next to the tile that contains the rarest one.
    """
    tile = F.floor(F.col("position") / tile_size)
    rarity = F.struct("frequency", "shingle").alias("rarity")
    tile_keys = ["document", "width", "tile"]
    prefix_matches = (
        postings.join(
            queries.select(
                "passage_id", "needed", F.explode("prefix").alias("shingle")
            ),
            "shingle",
        )
        .filter(F.col("n_words") - F.col("width") + 1 >= F.col("needed"))
        .groupBy("document", "width", tile.alias("tile"), "passage_id")
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            F.min(rarity).alias("rarest"),
        )
    )
    nearby_postings = (
        postings.withColumn("tile", F.explode(F.sequence(tile - 1, tile + 1)))
        .groupBy(*tile_keys)
        .agg(F.sort_array(F.collect_list(F.struct("position", rarity))).alias("nearby"))
    )
    max_distance = F.size("shingles") - 1

    def is_eligible(posting: Column) -> Column:
        in_range = posting.position.between(
            F.col("first") - max_distance, F.col("last") + max_distance
        )
        return in_range & (posting.rarity >= F.col("rarest"))

    return (
        prefix_matches.join(nearby_postings, tile_keys)
        .join(queries.select("passage_id", "needed", "shingles"), "passage_id")
        .withColumn("nearby", F.filter("nearby", is_eligible))
        .filter(F.size("nearby") >= F.col("needed"))
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    shingles = F.col("shingles")
    shared = F.col("shared")

    def build_window(start: Column) -> Column:
        return F.filter(
            shared,
            lambda posting: (posting.position - start.position).between(
                0, F.size(shingles) - 1
            ),
        )

    def summarize_window(window: Column) -> Column:
        return F.struct(
            window[0].position.alias("start"),
            (F.element_at(window, -1).position + F.col("width")).alias("end"),
            F.size(F.array_distinct(window.rarity.shingle)).alias("overlap"),
            (window.rarity.shingle == shingles).alias("verbatim"),
        )

    window_starts = F.slice(
        shared, 1, F.greatest(F.size(shared) - F.col("needed") + 1, F.lit(0))
    )
    matching_postings = F.filter(
        "nearby", lambda posting: F.array_contains(shingles, posting.rarity.shingle)
    )
    return (
        candidates.withColumn("shared", matching_postings)
        .withColumn("size", F.size(F.array_distinct(shingles)))
        .select(
            "*",
            F.inline(
                F.transform(F.transform(window_starts, build_window), summarize_window)
            ),
        )
        .filter(F.col("overlap") >= F.col("needed"))
        .groupBy("document", "passage_id", "start")
        .agg(
            F.max("end").alias("end"),
            F.max(F.col("overlap") / F.col("size")).alias("containment"),
            F.max("verbatim").alias("verbatim"),
        )
    )
