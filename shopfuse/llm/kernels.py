"""Array operations over the UTF-8 bytes of many texts at once.

Columns of text arrive from Spark as Arrow buffers. The functions here work on slices of
bounded size, without a Python object for each text or word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_BYTES = np.arange(256)
SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over all 64-bit integers, one to one (the finish of SplitMix64)."""
    x = (x + _STEP) * np.uint64(1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random odd number for each byte, none for spaces.
_VALUES = np.where(SPACE, np.uint64(0), scramble(_BYTES.astype(np.uint64)) | np.uint64(1))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the offset of each text, the end included; null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    body = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return body, at - at[0]


def sliced(batches: Iterator[pa.RecordBatch], column: int, limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches so that each piece holds about ``limit`` bytes of text, or a single text.

    Gives the piece, the bytes of its texts and their offsets.
    """
    for batch in batches:
        body, at = utf8(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
            yield batch.slice(first, last - first), body[at[first]:at[last]], at[first:last + 1] - at[first]
            first = last


def word_hashes(body: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z taken as a-z, and the number of the text that holds it."""
    inside = ~SPACE[body]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = at[:-1][at[:-1] < len(body)]
    first[begins] = inside[begins]  # words never reach over the end of a text
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    lengths = np.diff(starts, append=len(body))
    place = np.arange(starts[0], len(body)) - np.repeat(starts, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP | np.uint64(1)))
    sums = np.add.reduceat(_VALUES[LOWER[body[starts[0]:]]] * powers[place], starts - starts[0])
    return scramble(sums), np.searchsorted(at, starts, "right") - 1


class Packets:
    """Collects (key, owner) pairs of 64 bits and gives them out by bucket, as binary columns.

    Sending thousands of pairs in one row keeps Spark's shuffle as compact as the arrays. An owner that
    has several keys in a row and bucket is sent once, with their number. With ``brief``, five bytes of each key are sent beyond
    what its bucket tells: a few different keys of a bucket then look equal, so use it only where that does no harm.
    """

    TYPES = "bucket int, keys binary, owners binary"

    def __init__(self, buckets: int, brief: bool = False, held: int = 3_000_000):
        self.buckets, self.brief, self.limit, self.size = buckets, brief, held, 0
        self.keys: list[np.ndarray] = []
        self.owners: list[np.ndarray] = []

    def add(self, keys: np.ndarray, owners: np.ndarray) -> None:
        self.keys.append(keys)
        self.owners.append(owners)
        self.size += len(keys)

    def full(self) -> bool:
        return self.size >= self.limit

    def batch(self) -> pa.RecordBatch:
        """The collected pairs as rows (bucket, keys, owners), in order of arrival within a bucket."""
        # Arrays are let go as soon as they are copied: several tasks of an executor do this at the same time.
        keys = np.concatenate([np.zeros(0, np.uint64), *self.keys])
        self.keys = []
        owners = np.concatenate([np.zeros(0, np.int64), *self.owners])
        self.owners, self.size = [], 0
        bucket = (keys % np.uint64(self.buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable").astype(np.int32)
        keys = keys[order]
        owners = owners[order]
        bucket = bucket[order]
        del order
        runs = np.flatnonzero(np.append(True, (np.diff(owners) != 0) | (np.diff(bucket) != 0))[:len(keys)])
        counts = np.diff(runs, append=len(keys)).astype(np.int32)
        ends, last = (np.searchsorted(x, np.arange(self.buckets + 1)) for x in (bucket, bucket[runs]))
        held = np.flatnonzero(np.diff(ends)).tolist()
        if self.brief:
            keys = (keys // np.uint64(self.buckets)).view(np.uint8).reshape(-1, 8)[:, :5]
        return pa.RecordBatch.from_arrays([
            pa.array(held, pa.int32()), pa.array([keys[ends[b]:ends[b + 1]].tobytes() for b in held], pa.binary()),
            pa.array([owners[runs[last[b]:last[b + 1]]].tobytes() + counts[last[b]:last[b + 1]].tobytes() for b in held], pa.binary())],
            ["bucket", "keys", "owners"])


def unpacked(keys: Iterable[pa.BinaryScalar], owners: Iterable[pa.BinaryScalar]) -> tuple[np.ndarray, np.ndarray]:
    """All (key, owner) pairs of packets, which may be null."""
    parts = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for k, o in zip(keys, owners):
        if k.is_valid:
            runs = o.as_buffer().size // 12
            owner = np.repeat(np.frombuffer(o.as_buffer(), np.int64, runs), np.frombuffer(o.as_buffer(), np.int32, runs, 8 * runs))
            sent = np.frombuffer(k.as_buffer(), np.uint8).reshape(len(owner), -1)
            parts.append((np.pad(sent, ((0, 0), (0, 8 - sent.shape[1]))).view(np.uint64).ravel(), owner))
    return tuple(np.concatenate(x) for x in zip(*parts))
