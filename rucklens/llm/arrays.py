"""NumPy helpers for vectorised processing of text batches on executors.

Ragged data is a flat array plus ``offsets``: segment ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: An odd multiplier with evenly spread bits: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_BLOCK_BYTES = 1 << 19
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the ``sizes`` of consecutive segments to offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair of ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def lagged(
    values: np.ndarray, offsets: np.ndarray, num_lags: int, fill_value: int
) -> list[np.ndarray]:
    """Lag ``values`` by 0 to ``num_lags - 1`` within each segment, padding with ``fill_value``."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    shifted = [values]
    for _ in range(num_lags - 1):
        shifted.append(np.roll(shifted[-1], 1))
        shifted[-1][starts] = fill_value
    return shifted


def batch_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sequence_hashes(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive hash of each segment of 64-bit ``values``, given their ``sizes``."""
    positions = concat_ranges(np.ones_like(sizes), sizes).view(np.uint64)
    return segment_sums(
        mix64(values + positions * GOLDEN_GAMMA), sizes_to_offsets(sizes)
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of ``texts`` and their offsets. Texts must be non-null."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert the segments to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


class TokenizedTexts(NamedTuple):
    """A tokenised batch: each word's byte range in ``data``, and per-text word offsets in ``bounds``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            (windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + GOLDEN_GAMMA
        )

        long_words = np.flatnonzero(lengths > 8)
        num_chunks = (lengths[long_words] - 1) // 8
        offsets = np.repeat(self.ends[long_words], num_chunks) - 8 * concat_ranges(
            np.ones_like(num_chunks), num_chunks
        )
        hashes[long_words] = mix64(hashes[long_words]) + sequence_hashes(
            windows[offsets], num_chunks
        )
        return hashes + lengths.view(np.uint64)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split ``texts`` on ASCII whitespace."""
    data, offsets = utf8_bytes(texts)
    is_word_byte = (data != 32) & (data - np.uint8(9) > 4)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return TokenizedTexts(data, starts, ends, np.searchsorted(starts, offsets))


def batched_udf(
    func: Callable[..., pa.Array], return_type: str, block_bytes: int = _BLOCK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func(texts, *other_columns)`` on blocks of whole texts.

    Working memory scales with ``block_bytes`` or the longest text, rather than Spark's batch size.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        blocks = batch_slices(np.diff(utf8_bytes(columns[0])[1]), block_bytes)
        return pa.concat_arrays(
            [func(*(column[block] for column in columns)) for block in blocks]
        )

    return F.arrow_udf(apply, return_type)
