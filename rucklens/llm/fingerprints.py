"""Similarity digests from byte triplets, based on the TLSH hash of Oliver, Cheng and Chen.

Each byte forms six triplets with the four preceding bytes. Triplets are hashed into 256 buckets,
and the digest stores the quartile of each bucket's count. A digest is 136 hex digits: one byte
each for a checksum, the log length and two quartile ratios, followed by two bits per bucket.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rucklens.llm import arrays
from rucklens.llm.frames import let

NUM_BUCKETS = 256

#: Upper bound on the digest distance. Unrelated texts score about half of this.
MAX_DISTANCE = 3 * NUM_BUCKETS

_WINDOW_SIZE = 5
_HEADER_DIGITS, _PART_DIGITS = 8, 8
_LENGTH_BASE = 1.3
_RATIO_STEPS = 16
_HEADER_PENALTY, _OPPOSITE_PENALTY = 12, 6
_LOW_BITS_MASK = 0x55555555


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add the :func:`fingerprint` of each ``text``, which is all zeros for null or empty text.

    Requires no shuffle. Duplicate rows get the same result, and empty input yields empty output.
    Input columns are preserved, except that an existing ``fingerprint`` column is overwritten.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def fingerprint(text: Column) -> Column:
    """Return the digest of the full ``text``, of any length. Null or empty text gives all zeros."""
    digest_udf = arrays.batched_udf(_compute_digests, "binary", block_bytes=1 << 17)
    return F.lower(F.hex(digest_udf(F.coalesce(text.cast("string"), F.lit("")))))


def digest_distance(left: Column, right: Column) -> Column:
    """Return the distance between two digests, from 0 (identical) to :data:`MAX_DISTANCE`.

    Each bucket adds the difference between its quartiles, or 6 for opposite extremes. A header field
    adds 1 for the first unit of difference and 12 for each further unit. A checksum mismatch adds 1.
    """
    return let(F.array(left, right), lambda pair: _digest_distance(pair[0], pair[1]))


def digest_similarity(left: Column, right: Column) -> Column:
    """Convert :func:`digest_distance` to a score from 1 (identical) to 0; 0 if either is null."""
    return 1.0 - digest_distance(left, right) / MAX_DISTANCE


def _digest_distance(left: Column, right: Column) -> Column:
    def header_diff(idx: int) -> Column:
        return F.abs(
            _parse_hex_field(left, F.lit(2 * idx), 2)
            - _parse_hex_field(right, F.lit(2 * idx), 2)
        )

    def add_part_distance(acc: Column, offset: Column) -> Column:
        pair = F.array(
            _parse_hex_field(left, offset, _PART_DIGITS),
            _parse_hex_field(right, offset, _PART_DIGITS),
        )
        return acc + let(pair, lambda codes: _quartile_distances(codes[0], codes[1]))

    header_distance = F.least(header_diff(0), F.lit(1))
    for diff in map(header_diff, (1, 2, 3)):
        header_distance += F.greatest(diff, 1 + (diff - 1) * _HEADER_PENALTY)
    part_offsets = F.lit(
        list(range(_HEADER_DIGITS, _HEADER_DIGITS + NUM_BUCKETS // 2, _PART_DIGITS))
    )
    return F.least(
        F.aggregate(part_offsets, header_distance, add_part_distance),
        F.lit(MAX_DISTANCE),
    )


def _parse_hex_field(digest: Column, offset: Column, digits: int) -> Column:
    return F.conv(F.substring(digest, offset + 1, digits), 16, 10).cast("long")


def _quartile_distances(left: Column, right: Column) -> Column:
    """Sum the distances between the two-bit quartile codes packed into two integers."""

    def low_bits(bits: Column) -> Column:
        return bits.bitwiseAND(_LOW_BITS_MASK)

    def high_bits(bits: Column) -> Column:
        return low_bits(F.shiftright(bits, 1))

    diff_bits = left.bitwiseXOR(right)
    both_differ = low_bits(diff_bits).bitwiseAND(high_bits(diff_bits))
    outer_quartile_mask = F.bitwise_not(low_bits(left).bitwiseXOR(high_bits(left)))
    n_odd_steps = F.bit_count(low_bits(diff_bits))
    n_two_steps = F.bit_count(high_bits(diff_bits).bitwiseXOR(both_differ))
    n_opposite = F.bit_count(both_differ.bitwiseAND(outer_quartile_mask))
    return n_odd_steps + 2 * n_two_steps + (_OPPOSITE_PENALTY - 1) * n_opposite


def _bucket_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count triplets per text and bucket. Each text is left-padded with zero bytes."""
    n_texts = len(offsets) - 1
    window = arrays.lagged(data.astype(np.uint32), offsets, _WINDOW_SIZE, 0)
    row_offsets = np.repeat(np.arange(n_texts) * NUM_BUCKETS, np.diff(offsets))
    counts = np.zeros(n_texts * NUM_BUCKETS, np.int64)
    for salt, (near, far) in enumerate(combinations(window[1:], 2), 1):
        hashed = window[0] | near << 8 | far << 16 | np.uint32(salt << 24)
        # Multipliers from the MurmurHash3 finaliser.
        hashed *= np.uint32(0x85EBCA6B)
        hashed ^= hashed >> 13
        hashed *= np.uint32(0xC2B2AE35)
        counts += np.bincount(row_offsets + (hashed >> 24), minlength=len(counts))
    return counts.reshape(n_texts, NUM_BUCKETS)


def _compute_digests(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.utf8_bytes(texts)
    counts = _bucket_counts(data, offsets)
    quartiles = np.sort(counts)[:, NUM_BUCKETS // 4 - 1 : -1 : NUM_BUCKETS // 4]
    codes = sum(counts > quartile[:, None] for quartile in quartiles.T)
    digests = np.column_stack(
        [
            counts @ np.arange(1, NUM_BUCKETS + 1) % 251,
            np.log1p(np.diff(offsets)) // np.log(_LENGTH_BASE),
            _RATIO_STEPS * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1),
            codes.reshape(len(texts), -1, 4) @ [64, 16, 4, 1],
        ]
    )
    return pa.array(
        [digest.tobytes() for digest in digests.astype(np.uint8)], pa.binary()
    )
