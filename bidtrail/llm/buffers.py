"""NumPy views of Arrow text arrays, for vectorized processing of many documents at once."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_BYTE = 0x20
# An odd multiplier has an inverse modulo 2**64, which lets a range be hashed from prefix sums.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)

BatchIterator = Iterator[pa.RecordBatch]


class UnitSequence(NamedTuple):
    """Multiple texts concatenated into one sequence of units, which are either bytes or words.

    ``data`` holds the units' bytes, and ``bounds`` the index of each text's first unit. For words,
    ``edges`` holds each word's byte offset in ``data`` and ``origins`` its byte offset in the
    original texts. All three offset arrays include a trailing end offset.
    """

    data: np.ndarray
    bounds: np.ndarray
    edges: np.ndarray | None = None
    origins: np.ndarray | None = None

    def offset(self, positions: np.ndarray) -> np.ndarray:
        return positions if self.edges is None else self.edges[positions]

    def origin(self, positions: np.ndarray) -> np.ndarray:
        return positions if self.origins is None else self.origins[positions]

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each unit position."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


class BoundedCache:
    """Memoize an expensive function that maps short texts to binary values.

    The cache stops growing at ``max_bytes`` and never evicts. Frequent keys tend to appear early,
    so they are the ones that get cached.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 16 * 2**20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._keys = self._values = pa.array([], pa.binary())

    def __call__(self, keys: pa.Array) -> pa.Array:
        cached_keys = self._keys.cast(keys.type)
        requested = keys.dictionary_encode()
        # Cached keys far outnumber requested keys, so build the hash table on the latter.
        match_indices = (
            pc.index_in(cached_keys, value_set=requested.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(match_indices >= 0)
        slots = np.full(len(requested.dictionary), -1)
        slots[match_indices[hits]] = hits
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(cached_keys) + np.arange(len(misses))
        new_keys = requested.dictionary.take(misses)
        values = pa.concat_arrays([self._values, self._compute(new_keys)])
        if cached_keys.nbytes + new_keys.nbytes + values.nbytes <= self._max_bytes:
            self._keys, self._values = pa.concat_arrays([cached_keys, new_keys]), values
        return values.take(pa.array(slots).take(requested.indices))


def as_bytes(texts: pa.Array) -> UnitSequence:
    """Return the texts as a sequence of UTF-8 bytes, treating null as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return UnitSequence(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def as_words(texts: pa.Array) -> UnitSequence:
    """Split the texts on ASCII whitespace into words, each followed by a single space."""
    source = as_bytes(texts)
    padded = np.insert(source.data, source.bounds, SPACE_BYTE)
    is_space = (padded == SPACE_BYTE) | ((padded >= 0x09) & (padded <= 0x0D))
    word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    data = np.where(is_space, np.uint8(SPACE_BYTE), padded)[1:][
        ~(is_space[:-1] & is_space[1:])
    ]
    bounds = np.searchsorted(word_starts, source.bounds + np.arange(len(source.bounds)))
    word_offsets = np.append(0, np.flatnonzero(data == SPACE_BYTE) + 1)
    return UnitSequence(
        data,
        bounds,
        word_offsets,
        np.append(
            word_starts - lengths_to_row_indices(np.diff(bounds)), len(source.data)
        ),
    )


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a flattened array with the given row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_binary_groups(parts: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the parts between consecutive ``group_offsets`` into one binary value each."""
    units = as_bytes(parts)
    return build_binary_array(units.data, units.bounds[group_offsets])


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values so that every input bit affects the high bits of the result."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_INVERSE_HASH_BASE)
    return (values ^ (values >> np.uint64(29))) * np.uint64(_HASH_BASE)


def hash_ngrams(data: np.ndarray, offsets: np.ndarray, n: int) -> np.ndarray:
    """Hash every ``n`` consecutive units delimited by ``offsets``, based only on their bytes."""
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(
        (data + np.uint64(1)) * _compute_powers(_HASH_BASE, len(data)),
        out=prefix_sums[1:],
    )
    prefix_sums = prefix_sums[offsets]
    scale = _compute_powers(_INVERSE_HASH_BASE, len(data))[offsets[:-n]]
    return mix_bits((prefix_sums[n:] - prefix_sums[:-n]) * scale)


def _compute_powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


def slice_by_lengths(lengths: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return slices of whole rows whose lengths add up to about ``target_size``."""
    slice_starts = np.flatnonzero(
        is_run_start(lengths_to_offsets(lengths)[:-1] // target_size)
    )
    return (
        slice(*bounds) for bounds in pairwise([*slice_starts.tolist(), len(lengths)])
    )


def slice_by_bytes(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Return row slices of about ``target_bytes`` bytes each."""
    return slice_by_lengths(
        pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> BatchIterator:
    """Split the input into batches with about ``target_bytes`` bytes of ``text`` each."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in slice_by_bytes(batch["text"], target_bytes)
        )
        release_unused_memory()


def release_unused_memory() -> None:
    """Release unused Arrow and malloc memory, which a process would otherwise hold between tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> BatchIterator:
    """Yield batches of about ``target_rows`` rows without splitting a key across batches.

    The input must be sorted by ``key``, which must be numeric.
    """
    pending = []
    for batch in batches:
        for start in range(0, len(batch), target_rows):
            combined = pa.concat_batches([*pending, batch.slice(start, target_rows)])
            last_key_start = int(
                np.flatnonzero(is_run_start(combined[key].to_numpy()))[-1]
            )
            if last_key_start:
                yield combined[:last_key_start]
            pending = [combined[last_key_start:]]
    yield from pending
