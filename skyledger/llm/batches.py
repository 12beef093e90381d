"""Helpers for the Arrow batches that tasks work on."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What a row counts for besides its text, so that empty texts fill a batch too.
_ROW_BYTES = 32


def _text_bytes(batch: pa.RecordBatch) -> pa.Array:
    return pc.binary_length(batch["text"])


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    limit: int,
    sizes: Callable[[pa.RecordBatch], pa.Array] = _text_bytes,
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that each end with the row that takes their bytes, by default of `text`, to `limit`."""
    pending, room = [], limit
    for batch in batches:
        while len(batch):
            reached = np.cumsum(sizes(batch).to_numpy().astype(np.int64) + _ROW_BYTES)
            taken = min(int(np.searchsorted(reached, room)) + 1, len(batch))
            pending.append(batch[:taken])
            batch = batch[taken:]
            room = room - reached[taken - 1]
            if room <= 0:
                yield pa.concat_batches(pending)
                pending, room = [], limit
    if pending:
        yield pa.concat_batches(pending)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries end to end, and the offsets at which they start and end."""
    _, offsets, data = (wide := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `as_bytes`, without copying the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes start when laid end to end, and where the last one ends."""
    offsets = np.empty(len(sizes) + 1, np.int64)
    offsets[0], offsets[1:] = 0, sizes
    return np.cumsum(offsets, out=offsets)
