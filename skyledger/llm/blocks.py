"""Encode sequences of integers or words as binary blocks, to shuffle a few bytes per n-gram instead of a full row.

Each function is vectorized over a column of blocks. Only large blocks are compressed individually, so the cost per
value stays bounded even when values are spread over many small blocks. Blocks must not be empty.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.batches import from_byte_buffer, to_byte_buffer, sizes_to_offsets

_COMPRESSION_THRESHOLD_BYTES = 512
# A compressed block ends with its uncompressed size and this byte, which cannot end a varint or UTF-8 text.
_COMPRESSED_MARKER = b"\xff"


def encode_varints(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Encode non-negative integers in blocks of `sizes` varints, with 7 data bits and a continuation bit per byte."""
    max_value = int(values.max())
    values, widths = values.astype(np.min_scalar_type(max_value), copy=False), np.ones(
        len(values), np.uint8
    )
    for bits in range(7, max_value.bit_length(), 7):
        widths += values >= 1 << bits
    offsets = sizes_to_offsets(widths)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        continued = np.flatnonzero(has_more)
        positions = positions[continued] + 1
        values = values[continued] >> 7
    return _compress(from_byte_buffer(data, offsets[sizes_to_offsets(sizes)]))


def decode_varints(blocks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the decoded integers from all blocks and the number of values in each block."""
    data, offsets = to_byte_buffer(_decompress(blocks))
    end_positions = np.flatnonzero(data < 128)
    previous_bytes = np.roll(data, 1)
    values = data[end_positions].astype(np.int64)
    pending = np.flatnonzero(previous_bytes[end_positions] > 127)
    positions = end_positions[pending]
    while len(positions):
        positions -= 1
        values[pending] = values[pending] << 7 | data[positions] & 127
        continued = np.flatnonzero(previous_bytes[positions] > 127)
        pending = pending[continued]
        positions = positions[continued]
    return values, np.diff(np.searchsorted(end_positions, offsets))


def encode_deltas(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Delta-encode values using `encode_varints`. Values must be non-decreasing within each block."""
    deltas = np.diff(values, prepend=0)
    starts = sizes_to_offsets(sizes)[:-1]
    deltas[starts] = values[starts]
    return encode_varints(deltas, sizes)


def decode_deltas(blocks: pa.Array) -> np.ndarray:
    deltas, sizes = decode_varints(blocks)
    prefix_sums = sizes_to_offsets(deltas)
    return prefix_sums[1:] - np.repeat(prefix_sums[sizes_to_offsets(sizes)[:-1]], sizes)


def encode_words(words: pa.Array, sizes: np.ndarray) -> pa.Array:
    """Encode space-delimited blocks of `sizes` words each. Words may be empty but must not contain spaces."""
    return _compress(
        pc.binary_join(
            pa.ListArray.from_arrays(sizes_to_offsets(sizes), words), " "
        ).cast(pa.binary())
    )


def decode_words(blocks: pa.Array) -> pa.Array:
    return pc.split_pattern(_decompress(blocks).cast(pa.string()), " ").flatten()


def _compress(blocks: pa.Array) -> pa.Array:
    codec = pa.Codec("zstd")
    is_large = pc.greater_equal(pc.binary_length(blocks), _COMPRESSION_THRESHOLD_BYTES)
    compressed = [
        codec.compress(block, asbytes=True)
        + len(block).to_bytes(4)
        + _COMPRESSED_MARKER
        for block in blocks.filter(is_large).to_pylist()
    ]
    return pc.replace_with_mask(blocks, is_large, pa.array(compressed, blocks.type))


def _decompress(blocks: pa.Array) -> pa.Array:
    codec = pa.Codec("zstd")
    is_compressed = pc.ends_with(blocks, _COMPRESSED_MARKER)
    decompressed = [
        codec.decompress(block[:-5], int.from_bytes(block[-5:-1]), asbytes=True)
        for block in blocks.filter(is_compressed).to_pylist()
    ]
    return pc.replace_with_mask(
        blocks, is_compressed, pa.array(decompressed, blocks.type)
    )
