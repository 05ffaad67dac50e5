"""Blocks of neighbouring documents, and numbers packed in few bytes.

A block is a run of neighbouring documents of one scan. Its list of words holds each distinct
word once, so work on words (counting, encoding, scoring) shuffles a word once per block
instead of once per occurrence, and the results return to the block. Blocks are known by a
digest of their texts: two scans of the same rows name the same blocks, also when a lost task
runs again, and blocks of equal texts have equal lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A block of documents ends with the one that takes it past so many bytes of text.
BLOCK_BYTES = 12_000_000


def text_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, pa.Table]]:
    """The blocks of one task's documents and their names, however the rows are dealt to batches.

    A name is a digest of the texts, so two scans of the same rows name the same blocks.
    """

    def finish() -> tuple[bytes, pa.Table]:
        table = pa.Table.from_batches(held)
        digest = blake2b(digest_size=8)
        for chunk in table["text"].chunks:
            offsets = np.frombuffer(chunk.buffers()[1], np.int32)[chunk.offset : chunk.offset + len(chunk) + 1]
            sizes.append(np.diff(offsets))
            digest.update(memoryview(chunk.buffers()[2] or b"")[offsets[0] : offsets[-1]])
        digest.update(np.concatenate(sizes).tobytes())
        return digest.digest(), table

    held, sizes, room = [], [], BLOCK_BYTES
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64)
        start, before = 0, 0
        while start < len(batch):
            stop = min(int(np.searchsorted(ends, before + room)) + 1, len(batch))
            held.append(batch.slice(start, stop - start))
            room -= int(ends[stop - 1]) - before
            start, before = stop, int(ends[stop - 1])
            if room <= 0:
                yield finish()
                held, sizes, room = [], [], BLOCK_BYTES
                pa.default_memory_pool().release_unused()
    if held:
        yield finish()


def pack(numbers: np.ndarray) -> bytes:
    """Unsigned numbers below 2**28 as 1 to 4 bytes each, seven bits a byte, the last byte below 128."""
    size = 1 + (numbers >= 1 << 7).astype(np.int64) + (numbers >= 1 << 14) + (numbers >= 1 << 21)
    start = np.cumsum(size) - size
    out = np.zeros(int(size.sum()), np.uint8)
    for k in range(4):
        more = size > k
        out[start[more] + k] = (numbers[more] >> 7 * k & 127) | np.where(size[more] > k + 1, 128, 0)
    return out.tobytes()


def unpack(data: bytes) -> np.ndarray:
    """The numbers that ``pack`` wrote."""
    raw = np.frombuffer(data, np.uint8)
    if not len(raw):
        return np.zeros(0, np.int64)
    start = np.concatenate([[0], np.flatnonzero(raw < 128)[:-1] + 1])
    place = np.arange(len(raw)) - np.repeat(start, np.diff(np.append(start, len(raw))))
    return np.add.reduceat((raw & 127).astype(np.int64) << 7 * place, start)
