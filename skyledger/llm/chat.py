"""Convert conversations into training examples, one from each participant's perspective.

In a participant's example, their own turns take the assistant role and count toward the loss. Everyone else appears
as a named user, so multi-party conversations fit the standard two-role format and each turn is trained on once.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.llm.batches import sizes_to_offsets, rebatch_by_bytes
from skyledger.llm.corpus import broadcast_if_small, sanitized_text
from skyledger.llm.tokenizer import BATCH_BYTES, Tokenizer
from skyledger.operators.ordered import running_sum
from skyledger.scratch import materialize

SYSTEM = "system"
# Long conversations are split at turn boundaries into parts of about this size, with at most this many turns.
MAX_PART_BYTES = 2_000_000
MAX_PART_TURNS = 500

_EXAMPLE_SCHEMA = (
    "part bigint, perspective string, n_turns int, text string, loss_spans array<struct<start: bigint, end: bigint>>,"
    " input_ids array<int>, loss_mask array<boolean>"
)
_TOKENS_PER_BATCH = 500_000


@dataclass(frozen=True)
class ChatTemplate:
    """The format of a rendered turn: `start`, a role line, the text, `end` and a newline.

    Each marker is a single token. By default the markers use the first two ids after the vocabulary.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    marker_ids: tuple[int, int] | None = None

    def role_line(self, speaker: str | None, is_assistant: bool) -> str:
        """Return a turn's role line. Speaker names are percent-encoded so they cannot inject a role or marker."""
        if is_assistant:
            return "assistant\n"
        if speaker in (SYSTEM, None):
            return f"{speaker or 'user'}\n"
        return f"user name={quote(speaker, safe='')}\n"


def build_perspective_examples(
    conversations: DataFrame,
    tokenizer: Tokenizer,
    speaker: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_bytes: int = MAX_PART_BYTES,
    part_turns: int = MAX_PART_TURNS,
) -> DataFrame:
    """Build one example per conversation and participant from `conv_id`, `turn`, `text` and the `speaker` column.

    Each example has `conv_id`, `part`, the participant as `perspective`, `n_turns`, the rendered `text` with its
    `loss_spans` (code points, end exclusive), and the corresponding `input_ids` and `loss_mask`. Loss covers the
    participant's texts and their end markers. Texts are tokenized separately from the markers, so they cannot produce
    a marker id as long as the tokenizer treats special tokens as plain text.

    Most conversations have a single part, numbered 0. Long ones are split so that no task has to hold them in full.
    Every part is rendered for every participant in the conversation, with no loss in parts where they have no turns.
    Concatenating a perspective's texts, ids and masks in `part` order reproduces the unsplit conversation. Spans are
    relative to the start of their part.

    `system` keeps its role and a null speaker becomes an unnamed user; neither is a participant. Conversations without
    participants produce no examples. Null text is treated as empty. Null turn numbers sort last, ties are broken by
    speaker and text, and duplicate rows are dropped. Rows with a null `conv_id` form one conversation.
    """
    schema = StructType().add("conv_id", conversations.schema["conv_id"].dataType)
    for field in StructType.fromDDL(_EXAMPLE_SCHEMA):
        schema.add(field)
    arrow_schema = to_arrow_schema(schema)
    get_tokenizer = tokenizer.for_tasks(conversations.sparkSession)

    def render_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, n_tokens = [], 0
        for batch in rebatch_by_bytes(
            batches, BATCH_BYTES, lambda parts: parts["bytes"]
        ):
            for example in _render_examples(batch, get_tokenizer(), template):
                pending.append(example)
                if (
                    n_tokens := n_tokens + len(example["input_ids"])
                ) >= _TOKENS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(pending, arrow_schema)
                    pending, n_tokens = [], 0
        if pending:
            yield pa.RecordBatch.from_pylist(pending, arrow_schema)

    return _split_conversations(
        conversations, speaker, part_bytes, part_turns
    ).mapInArrow(render_partition, schema)


def _split_conversations(
    conversations: DataFrame, speaker: str, part_bytes: int, part_turns: int
) -> DataFrame:
    """Split conversations into parts, each with its sorted `turns` and the `perspectives` to render.

    Only the few long conversations need a running sum, which is distributed across tasks. Their parts have one row
    per participant, so row size does not grow with the number of participants.
    """
    speaker_name = F.make_valid_utf8(F.col(speaker).cast("string")).alias("speaker")
    turns = conversations.select(
        F.struct("conv_id").alias("conversation"),
        F.struct(
            F.isnull("turn").alias("unnumbered"), "turn", speaker_name, sanitized_text()
        ).alias("turn"),
        F.greatest(F.octet_length("text"), F.lit(-(-part_bytes // part_turns))).alias(
            "weight"
        ),
    )
    oversized = (
        turns.groupBy("conversation")
        .agg(F.sum("weight").alias("weight"))
        .where(F.col("weight") > part_bytes)
    )
    oversized = broadcast_if_small(materialize(oversized.select("conversation")))
    unsplit = _collect_turns(
        turns.join(oversized, "conversation", "left_anti"), F.lit(0).cast("bigint")
    )
    parts = unsplit.withColumn(
        "perspectives", F.filter(F.array_distinct("turns.speaker"), _is_participant)
    )
    if not oversized.isEmpty():
        long_turns = turns.join(oversized, "conversation", "left_semi")
        speakers = (
            long_turns.select("conversation", "turn.speaker")
            .where(_is_participant(F.col("speaker")))
            .distinct()
        )
        participants = materialize(
            speakers.select("conversation", F.array("speaker").alias("perspectives"))
        )
        cumulative = running_sum(
            long_turns.distinct(), ["conversation"], ["turn"], "weight", "reached"
        )
        split_parts = _collect_turns(
            cumulative, F.floor((F.col("reached") - F.col("weight")) / part_bytes)
        )
        parts = parts.unionByName(
            split_parts.join(broadcast_if_small(participants), "conversation")
        )
    return parts.select(
        "conversation.conv_id", "part", "turns", "bytes", "perspectives"
    )


def _is_participant(speaker: Column) -> Column:
    return speaker.isNotNull() & (speaker != SYSTEM)


def _collect_turns(turns: DataFrame, part: Column) -> DataFrame:
    return turns.groupBy("conversation", part.alias("part")).agg(
        F.sort_array(F.collect_set("turn")).alias("turns"),
        F.sum(F.octet_length("turn.text")).alias("bytes"),
    )


class _Segment(NamedTuple):
    text: str
    ids: np.ndarray


def _tokenize_segments(texts: pa.Array, tokenizer: Tokenizer) -> list[_Segment]:
    ids, offsets = tokenizer.encode(texts)
    return list(
        map(_Segment, texts.to_pylist(), np.split(ids.astype(np.int32), offsets[1:-1]))
    )


def _render_examples(
    parts: pa.RecordBatch, tokenizer: Tokenizer, template: ChatTemplate
) -> Iterator[dict]:
    """Yield one example per part and perspective, tokenizing each text and role line in the batch only once."""
    turns = parts["turns"].flatten()
    speakers = turns.field("speaker").to_pylist()
    texts = _tokenize_segments(turns.field("text"), tokenizer)
    roles = [
        (speaker, is_assistant)
        for speaker in set(speakers)
        for is_assistant in (False, True)
    ]
    newline, *lines = _tokenize_segments(
        pa.array(["\n", *(template.role_line(*role) for role in roles)]), tokenizer
    )
    role_lines = dict(zip(roles, lines))
    marker_ids = np.array(
        template.marker_ids or (tokenizer.size, tokenizer.size + 1), np.int32
    )
    start_marker = _Segment(template.start, marker_ids[:1])
    end_marker = _Segment(template.end, marker_ids[1:])

    bounds = pairwise(
        sizes_to_offsets(parts["turns"].value_lengths().to_numpy()).tolist()
    )
    keys = parts.select(["conv_id", "part"]).to_pylist()
    for key, perspectives, (start, end) in zip(
        keys, parts["perspectives"].to_pylist(), bounds
    ):
        for perspective in sorted(perspectives):
            segments, loss_flags = [], []
            for speaker, text in zip(speakers[start:end], texts[start:end]):
                is_assistant = speaker == perspective
                segments += (
                    start_marker,
                    role_lines[speaker, is_assistant],
                    text,
                    end_marker,
                    newline,
                )
                loss_flags += (False, False, is_assistant, is_assistant, False)
            yield key | {
                "perspective": perspective,
                "n_turns": end - start,
            } | _concat_segments(segments, loss_flags)


def _concat_segments(segments: list[_Segment], loss_flags: list[bool]) -> dict:
    texts, ids = zip(*segments)
    span_bounds = sizes_to_offsets([len(text) for text in texts])[1:-1][
        np.diff(loss_flags)
    ].tolist()
    return {
        "text": "".join(texts),
        "loss_spans": list(zip(span_bounds[::2], span_bounds[1::2])),
        "input_ids": np.concatenate(ids),
        "loss_mask": np.repeat(loss_flags, [len(segment_ids) for segment_ids in ids]),
    }
