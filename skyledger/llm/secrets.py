"""Detect credentials and use ownership counts to distinguish live secrets from copied examples.

A key from a tutorial appears under many owners, while a real key appears under one. Each candidate is therefore hashed,
and distinct owners and repositories are counted per hash across the corpus. The scan uses only built-in Spark
functions and reads the texts once. It stores and shuffles hashes and positions, never the text itself.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.logic import bind_value
from skyledger.llm.corpus import (
    broadcast_if_small,
    document_id,
    document_join_condition,
    text_hash,
    sanitized_text,
)
from skyledger.operators.groups import join_lookup
from skyledger.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A regex whose last group captures the secret and ends the match. `clues` is an optional substring prefilter."""

    kind: str
    pattern: str
    min_length: int
    clues: tuple[str, ...] = ()


# Patterns whose matches are reported regardless of ownership.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        (":", "="),
    ),
    Detector("access", r"(AKIA[A-Z0-9]{16,})", 20, ("AKIA",)),
    Detector("hex", r"([0-9a-f]{24,})", 24),
)
# Looser patterns, reported only if the value looks random or matches a base detector somewhere in the corpus.
LOOSE_DETECTORS = (
    Detector("url_password", r"://[^\s/:@]*+:([!-.0-?A-~]++)(?=@)", 6, ("://",)),
    Detector(
        "private_key",
        r"PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])",
        40,
        ("PRIVATE KEY-----",),
    ),
    Detector("opaque", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+\d)([\w+/-]{16,}+={0,2})", 16),
)
BASE_KINDS = tuple(detector.kind for detector in BASE_DETECTORS)
KINDS = tuple(detector.kind for detector in BASE_DETECTORS + LOOSE_DETECTORS)

LIVE = "live"
COPIED = "copied"
PLACEHOLDER = "placeholder"
# Replacement text used by `redact` for each verdict, in descending order of severity.
REDACTION_MARKERS = {
    LIVE: "<SECRET>",
    COPIED: "<EXAMPLE_SECRET>",
    PLACEHOLDER: "<PLACEHOLDER>",
}

# Words and character sequences commonly used as placeholder credentials.
_PLACEHOLDER_PATTERN = r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|password|12345678|abcdefgh|(.)\1{7}"
_MIN_ENTROPY_BITS = 2.5
# Transitions between digits, uppercase and lowercase are common in random strings but rare in names and paths.
_CHAR_CLASS_TRANSITION = r"\d(?=[A-Za-z])|[a-z](?=[A-Z\d])|[A-Z](?=\d)"
_MIN_TRANSITIONS_PER_CHARACTER = 0.25
_BLOCK_CHARACTERS = 2048


def find_secrets(
    documents: DataFrame,
    owner: Column,
    repository: Column,
    owner_threshold: int = 3,
    repository_threshold: int = 5,
) -> DataFrame:
    """Return one row per secret, or a null-`kind` row for a document with none. `document` identifies the input row.

    Each secret has its `kind`, `start` and `end` (code points, end exclusive), the `secret_hash` of its value, the
    `n_owners` and `n_repositories` in which that value appears, and a `verdict`:

    - `copied` with at least `owner_threshold` owners and `repository_threshold` repositories,
    - else `live` if the value looks random,
    - else `placeholder`.

    `match_start` is the start of the full match, including any prefix before the value, such as `token = "`.

    Base matches are always returned. A loose match is returned if its value looks random (whether live or copied)
    or is a base match anywhere in the corpus, unless a base match already covers its span.

    Null counts as one owner, and as one repository within its owner. Duplicate rows do not affect either count.
    """
    texts = documents.select(
        document_id(),
        text_hash(),
        sanitized_text(),
        owner.alias("owner"),
        repository.alias("repository"),
    ).withColumn("document", F.monotonically_increasing_id())
    scanned = materialize(_find_candidates(texts))
    candidates = _with_positions(
        scanned.filter(F.col("kind").isNotNull()).drop("looks_live")
    )

    is_copied = (F.col("n_owners") >= owner_threshold) & (
        F.col("n_repositories") >= repository_threshold
    )
    verdict = (
        F.when(is_copied, COPIED).when(F.col("looks_live"), LIVE).otherwise(PLACEHOLDER)
    )
    is_likely_secret = F.col("looks_live") | F.col("is_base_anywhere")
    secrets = (
        join_lookup(
            candidates, _count_ownership(scanned.filter("long_enough")), ["secret_hash"]
        )
        .withColumn("verdict", verdict)
        .filter(_is_base_kind() | is_likely_secret)
        .select(
            "document",
            "kind",
            "start",
            "end",
            "secret_hash",
            "n_owners",
            "n_repositories",
            "verdict",
            "match_start",
        )
    )
    return (
        scanned.filter("is_first")
        .select("document", "doc_id", "text_hash")
        .join(secrets, "document", "left")
    )


def _is_base_kind() -> Column:
    return F.col("kind").isin(*BASE_KINDS)


def _extract_matches(detector: Detector) -> Column:
    """Extract each match's `value`, `match_length` and `advance` (its end relative to the previous match's end)."""
    text = F.col("text")
    pattern = F.lit(detector.pattern)
    lengths = F.zip_with(
        F.regexp_extract_all(text, pattern, 0),
        F.split(text, pattern),
        lambda match, gap: F.when(
            match.isNotNull(),
            F.struct(F.length(gap).alias("gap"), F.length(match).alias("match")),
        ),
    )
    matches = F.zip_with(
        F.regexp_extract_all(text, pattern, 1),
        F.array_compact(lengths),
        lambda value, length: F.struct(
            F.lit(detector.kind).alias("kind"),
            value.alias("value"),
            length.match.alias("match_length"),
            (length.gap + length.match).alias("advance"),
            (F.length(value) >= detector.min_length).alias("long_enough"),
        ),
    )
    passes_prefilter = (
        F.exists(F.lit(list(detector.clues)), text.contains)
        if detector.clues
        else F.lit(True)
    )
    return F.when(passes_prefilter & text.rlike(detector.pattern), matches).otherwise(
        F.array()
    )


def _find_candidates(texts: DataFrame) -> DataFrame:
    matches = F.concat(*map(_extract_matches, BASE_DETECTORS + LOOSE_DETECTORS))
    value = F.col("match.value")
    return texts.select(
        "*", F.posexplode_outer(matches).alias("place", "match")
    ).select(
        *texts.drop("text").columns,
        (F.zeroifnull("place") == 0).alias("is_first"),
        "place",
        "match.kind",
        "match.match_length",
        "match.advance",
        "match.long_enough",
        F.length(value).alias("length"),
        F.sha2(F.rtrim(value, F.lit(".=")), 256).alias("secret_hash"),
        _looks_live(value, F.col("match.kind")).alias("looks_live"),
    )


def _looks_live(value: Column, kind: Column) -> Column:
    """Check whether a value looks random. Opaque strings have no keyword or prefix, so they get a stricter check."""
    length = F.length(value)
    frequencies = F.transform(
        F.array_distinct(F.split(value, "")),
        lambda char: 1 - F.length(F.replace(value, char)) / length,
    )
    entropy = F.aggregate(frequencies, F.lit(0.0), lambda acc, p: acc - p * F.log2(p))
    is_mixed = (
        F.regexp_count(value, F.lit(_CHAR_CLASS_TRANSITION))
        >= _MIN_TRANSITIONS_PER_CHARACTER * length
    )
    is_placeholder = (kind != "private_key") & value.rlike(_PLACEHOLDER_PATTERN)
    return (
        ~is_placeholder
        & ((kind != "opaque") | is_mixed)
        & (entropy >= _MIN_ENTROPY_BITS)
    )


def _with_positions(matches: DataFrame) -> DataFrame:
    """Add match offsets, dropping matches that are too short and loose matches contained in a base match."""
    end = F.sum("advance").over(Window.partitionBy("document", "kind").orderBy("place"))
    max_base_end = F.max(F.when(_is_base_kind(), F.col("end"))).over(
        Window.partitionBy("document").orderBy("start")
    )
    return (
        matches.repartition("document")
        .withColumn("end", end)
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("match_start", F.col("end") - F.col("match_length"))
        .filter("long_enough")
        .withColumn("covered_to", F.zeroifnull(max_base_end))
        .filter(_is_base_kind() | (F.col("end") > F.col("covered_to")))
    )


def _count_ownership(candidates: DataFrame) -> DataFrame:
    """Count owners and repositories per hash, aggregating in stages so a skewed key never lands in a single task."""
    flag_aggs = [F.max(name).alias(name) for name in ("is_base_anywhere", "looks_live")]
    flagged = candidates.withColumn("is_base_anywhere", _is_base_kind())
    repositories = flagged.groupBy("secret_hash", "owner", "repository").agg(*flag_aggs)
    owners = repositories.groupBy("secret_hash", "owner").agg(
        F.count("*").alias("n_repositories"), *flag_aggs
    )
    return owners.groupBy("secret_hash").agg(
        F.count("*").alias("n_owners"),
        F.sum("n_repositories").alias("n_repositories"),
        *flag_aggs,
    )


def secrets_by_document(secrets: DataFrame) -> DataFrame:
    """Group `find_secrets` output into a `doc_id` and a `secrets` array per document, sorted by start, then kind."""
    rank = F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("rank")
    secret = F.when(
        F.col("kind").isNotNull(), F.struct("start", rank, "end", "kind", "verdict")
    )
    grouped = secrets.groupBy("document", "doc_id").agg(
        F.sort_array(F.collect_list(secret)).alias("secrets")
    )
    return grouped.drop("document")


def redact(documents: DataFrame, secrets: DataFrame) -> DataFrame:
    """Replace each of the given secrets in the documents with the marker for its verdict.

    Overlapping secrets are merged and use the marker of the most severe verdict. All other texts, including nulls, and
    all other columns are unchanged. To leave examples in place, filter `secrets` first.
    """
    edits = broadcast_if_small(materialize(_build_edits(secrets)), F.size("edits"))
    edited = F.when(edits["edits"].isNull(), documents["text"]).otherwise(
        _apply_edits(sanitized_text(), edits["edits"])
    )
    joined = documents.join(edits, document_join_condition(documents, edits), "left")
    return joined.withColumn("text", edited).drop(
        *(edits[name] for name in edits.columns)
    )


def _build_edits(secrets: DataFrame) -> DataFrame:
    """Build the merged spans to replace in each text, with their `start`, `end`, `marker` and `previous_end`."""
    keys = ["doc_id", "text_hash"]
    window = Window.partitionBy(*keys).orderBy("start", "end", "verdict")
    previous_end = F.zeroifnull(
        F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    severity_rank = F.array_position(
        F.lit(list(REDACTION_MARKERS)), F.col("verdict")
    ).cast("int")
    merged_span = F.struct(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("previous_end").alias("previous_end"),
        F.element_at(
            F.lit(list(REDACTION_MARKERS.values())), F.min(severity_rank)
        ).alias("marker"),
    )
    return (
        secrets.filter(F.col("kind").isNotNull())
        .select(*keys, "start", "end", "verdict")
        .distinct()
        .withColumn("previous_end", previous_end)
        .withColumn(
            "stretch", F.count_if(F.col("start") >= F.col("previous_end")).over(window)
        )
        .groupBy(*keys, "stretch")
        .agg(merged_span.alias("edit"))
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list("edit")).alias("edits"))
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    """Apply the edits. `substring` scans from the start, so the text is split into blocks once for random access."""

    def rebuild_text(blocks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            first_block = F.floor(start / _BLOCK_CHARACTERS)
            last_block = F.floor(end / _BLOCK_CHARACTERS)
            block_text = F.array_join(
                F.slice(blocks, first_block + 1, last_block - first_block + 1), ""
            )
            return F.substr(block_text, start % _BLOCK_CHARACTERS + 1, end - start)

        parts = F.transform(
            edits,
            lambda edit: F.concat(
                slice_text(edit.previous_end, edit.start), edit.marker
            ),
        )
        return F.concat(
            F.array_join(parts, ""), F.substr(text, F.element_at(edits, -1).end + 1)
        )

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARACTERS}}}+"), 0)
    return bind_value(blocks, rebuild_text)
