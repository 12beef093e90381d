"""Batch encoding of texts into token ids using a `tokenizers` vocabulary file."""

import hashlib
import os
from collections.abc import Callable
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import SparkSession

from skyledger.llm.batches import from_byte_buffer, to_byte_buffer, sizes_to_offsets

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Bytes of text to encode per call. Encoding uses about 15 times the input size in memory.
BATCH_BYTES = 2_500_000

# Possible first bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_WORDS_PER_CALL = 48
# Size limit for the cache of encoded words. Frequent words tend to appear early, before it fills up.
_MAX_CACHE_BYTES = 12_000_000


class Tokenizer:
    """A tokenizer whose vocabulary is shipped to executors, so they need no local copy of the file.

    With `specials_as_text`, special token strings in the input are encoded as ordinary text.
    """

    _known_words = pa.array([], pa.binary())
    _known_ids = pa.array([], pa.large_list(pa.uint32()))

    def __init__(self, path: str | None = None, specials_as_text: bool = False):
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        self._definition = file.read_bytes()
        self._specials_as_text = specials_as_text
        digest = hashlib.sha256(self._definition).hexdigest()[:12]
        self.version = f"{file.stem}@{digest}" + "+text" * specials_as_text

    def for_tasks(self, spark: SparkSession) -> Callable[[], "Tokenizer"]:
        """Broadcast the vocabulary file and return a factory that provides this tokenizer inside a task.

        Workers keep broadcast values between tasks, so the loaded vocabulary and the word cache are reused too.
        """
        fields = {
            name: vars(self)[name]
            for name in ("_definition", "_specials_as_text", "version")
        }
        broadcast_state = spark.sparkContext.broadcast(fields)

        def get_tokenizer() -> Tokenizer:
            tokenizer = Tokenizer.__new__(Tokenizer)
            tokenizer.__dict__ = broadcast_state.value
            return tokenizer

        return get_tokenizer

    @cached_property
    def _engine(self) -> tokenizers.Tokenizer:
        # Each task has one core, so the library's thread pool would only add overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        engine = tokenizers.Tokenizer.from_buffer(self._definition)
        engine.encode_special_tokens = self._specials_as_text
        engine.no_truncation()
        engine.no_padding()
        return engine

    @cached_property
    def size(self) -> int:
        """The number of ids in the vocabulary."""
        return self._engine.get_vocab_size()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts without truncation. Return the concatenated token ids and each text's offsets."""
        if self._splits_at_spaces():
            return self._encode_by_word(texts)
        encoded = [np.array(self._ids(text.as_py()), np.uint32) for text in texts]
        return np.concatenate([np.empty(0, np.uint32), *encoded]), sizes_to_offsets(
            [len(ids) for ids in encoded]
        )

    def _ids(self, text: str) -> list[int]:
        (encoding,) = self._engine.encode_batch_fast([text], add_special_tokens=False)
        return encoding.ids

    def _splits_at_spaces(self) -> bool:
        """Check whether this is plain byte-level BPE, where the space before a word always starts a token."""
        pre_tokenizer = self._engine.pre_tokenizer
        model = self._engine.model
        added_tokens = self._engine.get_added_tokens_decoder().values()
        return (
            self._engine.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, tokenizers.models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and all(
                model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
            )
            and not any(
                " " in token.content or token.lstrip or token.rstrip
                for token in added_tokens
            )
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """The byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
        vocabulary = self._engine.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        for token_id, token in self._engine.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return lengths

    def _word_starts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of spaces guaranteed to start a token: those not followed by whitespace or an added token."""
        added_tokens = self._engine.get_added_tokens_decoder().values()
        can_start_word = np.ones(256, bool)
        can_start_word[
            _WHITESPACE_LEAD_BYTES
            + [token.content.encode()[0] for token in added_tokens]
        ] = False
        starts = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        starts[spaces] = can_start_word[data[spaces + 1]]
        starts[offsets[1:] - 1] = False
        return starts

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each distinct word once. This gives the same ids as encoding full texts, several times faster."""
        data, text_offsets = to_byte_buffer(texts)
        is_boundary = self._word_starts(data, text_offsets)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        encoded = self._look_up(words.dictionary).take(words.indices)
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)],
        )

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of distinct words, encoding only the cache misses."""
        matches = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        indices = np.full(len(words), -1)
        cache_hits = np.flatnonzero(matches >= 0)
        indices[matches[cache_hits]] = np.arange(len(cache_hits))
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(cache_hits) + np.arange(len(new_words))
        new_ids = self._encode_words(new_words)
        if self._known_words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
            # Each copy is larger than the last, so Arrow's memory pool can never reuse the old buffers.
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays([self._known_ids.take(cache_hits), new_ids]).take(
            indices
        )

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words in chunks joined at token boundaries to save calls, then split the ids by token byte length."""
        data, offsets = to_byte_buffer(words)
        is_chunk_boundary = ~self._word_starts(data, offsets)[offsets]
        is_chunk_boundary[::_WORDS_PER_CALL] = True
        chunks = (
            data[start:end].tobytes().decode()
            for start, end in pairwise(offsets[is_chunk_boundary].tolist())
        )
        ids = np.fromiter(chain.from_iterable(map(self._ids, chunks)), np.uint32)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets), ids
        )
