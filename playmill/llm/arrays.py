"""NumPy building blocks for the work inside a task: runs, ranges, rolling hashes and compact storage."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard

# The constants of the SplitMix64 generator. The first is also the base of the polynomial hash.
_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_CACHED_POWERS = 1 << 19


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive stretches starts, and at last where all of them end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all given ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first or differs from the row before it."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal stretches that half-open spans cover, in ascending order. Spans that touch are joined."""
    starts, ends = np.sort(starts), np.sort(ends)
    apart = starts[1:] > ends[:-1]
    return np.concatenate([starts[:1], starts[1:][apart]]), np.concatenate(
        [ends[:-1][apart], ends[-1:]]
    )


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts laid end to end, and the texts' offsets in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, content = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Consecutive values as an Arrow array of lists."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, so that any of their bits can serve as a hash."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class SpanHasher:
    """64-bit polynomial hashes of any spans of an unsigned sequence, each in constant time.

    Equal spans have equal hashes wherever they lie. The high bits are well mixed, the low ones are not.
    """

    def __init__(self, values: np.ndarray) -> None:
        count = max(len(values) + 1, _CACHED_POWERS)
        self._inverses = _powers(pow(_HASH_BASE, -1, 1 << 64), count)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * _powers(_HASH_BASE, count)[1 : len(values) + 1], out=self._sums[1:]
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of half-open spans."""
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts] + (
            ends - starts
        ).astype(np.uint64)

    def windows(self, length: int) -> np.ndarray:
        """The hashes of all spans of one length, by their start."""
        differences = self._sums[length:] - self._sums[:-length]
        return differences * self._inverses[: len(differences)] + np.uint64(length)


def pack_integers(values: np.ndarray) -> bytes:
    """Compress non-negative integers. Bytes of equal weight are stored together, where they compress best."""
    width = np.min_scalar_type(int(values.max(initial=0))).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T
    return bytes([width]) + zstandard.compress(planes.tobytes(), 1)


def unpack_integers(packed: bytes) -> np.ndarray:
    """The integers given to ``pack``, in the narrowest unsigned type that holds them."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    return np.stack(planes, axis=1).view(f"<u{packed[0]}").ravel()
