"""Compute 64-bit word and shingle hashes for a batch of texts, directly on Arrow buffers within a task."""

import ctypes
import sys
from collections.abc import Iterator
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
# Polynomial hashes modulo 2^64 allow crafted collisions on long inputs, so longer words use BLAKE2b.
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indexes of the given ranges."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = bounds[1:] > bounds[:-1]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty], dtype=dtype)
    return sums


def release_unused_memory() -> None:
    """Return freed memory to the OS. Python workers are reused and would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` of text each, to limit the size of derived arrays."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    slice_starts = np.flatnonzero(np.diff(ends // target_bytes, prepend=-1)).tolist()
    yield from (
        slice(start, end) for start, end in pairwise([*slice_starts, len(texts)])
    )
    release_unused_memory()


def slice_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``iter_text_slices`` to its ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], target_bytes)
    )


def get_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the text bytes and the offsets of each text."""
    texts = texts.cast(pa.large_binary())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap array segments as an Arrow binary array without copying the data."""
    byte_bounds = pa.array(bounds * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, byte_bounds, pa.py_buffer(data)]
    )


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | between(data, "\t", "\r")


class SpanHasher:
    """Polynomial rolling hash that uses prefix sums to hash any span of a sequence in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.cumprod(np.full(len(values) + 1, _BASE, np.uint64))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:-1], out=self._sums[1:])
        self._falling_powers = powers[::-1]
        self._rescale = np.uint64(pow(_BASE, -len(values), 1 << 64))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts])
            * self._falling_powers[starts]
            * self._rescale
        )


class Words:
    """A batch of texts split into words on ASCII whitespace. Word comparison ignores ASCII case.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` contains words ``firsts[t]`` to
    ``firsts[t + 1]`` (exclusive). ``hash_runs(starts, ends)`` hashes spans of words.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.bounds = get_utf8_buffers(texts)
        is_word_byte = ~is_space(self.data)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.firsts = np.searchsorted(self.starts, self.bounds)
        self.hash_runs = SpanHasher(self._hashes())

    def shingles(
        self, width: int, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes and per-span offsets. A non-empty span under ``width`` words yields one shingle."""
        lengths = span_ends - span_starts
        counts = np.maximum(lengths - width + 1, lengths > 0)
        starts = concat_ranges(span_starts, counts)
        return self.hash_runs(
            starts, starts + np.repeat(np.minimum(lengths, width), counts)
        ), offsets(counts)

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return shingle hashes, deduplicated within each text, and per-text offsets."""
        hashes, bounds = self.shingles(width, self.firsts[:-1], self.firsts[1:])
        for start, end in pairwise(bounds.tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[bounds] = True
        return hashes[is_new[:-1]], offsets(segment_sums(is_new[:-1], bounds))

    def text_of(self, word_indexes: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.firsts, word_indexes, "right") - 1

    def character_spans(
        self, span_starts: np.ndarray, span_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert word spans to start and end code point offsets within their texts."""
        continuations = np.flatnonzero(self.data >> 6 == 0b10)
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuations, byte_offsets)
            for byte_offsets in (
                self.bounds[self.text_of(span_starts)],
                self.starts[span_starts],
                self.ends[span_ends - 1],
            )
        )
        return start - text_start, end - text_start

    def _hashes(self) -> np.ndarray:
        lowercase_table = np.frombuffer(bytes(range(256)).lower(), np.uint8)
        byte_hashes = mix64(lowercase_table + np.uint64(_BASE))
        hashes = SpanHasher(byte_hashes.take(self.data))(self.starts, self.ends)
        for word_index in np.flatnonzero(self.ends - self.starts > _LONG_WORD_BYTES):
            word_bytes = (
                self.data[self.starts[word_index] : self.ends[word_index]]
                .tobytes()
                .lower()
            )
            hashes[word_index] = int.from_bytes(
                blake2b(word_bytes, digest_size=8).digest()
            )
        return hashes
