"""Join sparse per-document results to the corpus without shuffling the whole corpus.

The result keys populate a blocked Bloom filter (Putze, Sanders and Singler, 2007), stored as a
table of 64-bit words. The table's size is bounded, so it can always be broadcast.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rucklens.llm.frames import (
    hint_shuffle_join,
    unique_column_name,
    with_struct_fields,
    join_results,
)

_WORD_BITS = 64
_BITS_PER_KEY = 3


def join_sparse_results(
    docs: DataFrame,
    key: Column,
    results: DataFrame,
    build_output: Callable[[Column], Column],
    filter_words: int = 1 << 21,
) -> DataFrame:
    """Like :func:`join_results`, but shuffle only the documents that pass the Bloom filter.

    ``results`` should be materialized, and ``docs`` is scanned twice. The filter has at most
    ``filter_words`` rows. At four keys per row, the false positive rate is about 1%. A more
    saturated filter shuffles more documents but does not change the output.
    """
    word_col = unique_column_name(docs, "word")
    bits_col = unique_column_name(docs, "bits")
    bloom = results.groupBy(
        _bloom_word_index(F.col("key"), filter_words).alias(word_col)
    ).agg(F.bit_or(_bloom_bit_mask(F.col("key"))).alias(bits_col))
    probed = docs.withColumn(word_col, _bloom_word_index(key, filter_words)).join(
        F.broadcast(bloom), word_col, "left"
    )
    may_match = F.col(bits_col).isNotNull() & (
        F.col(bits_col).bitwiseOR(_bloom_bit_mask(key)) == F.col(bits_col)
    )
    candidates, unmatched = (
        probed.filter(cond).drop(word_col, bits_col) for cond in (may_match, ~may_match)
    )
    null_result = F.lit(None).cast(results.drop("key").schema)
    joined = join_results(candidates, key, hint_shuffle_join(results), build_output)
    return joined.union(with_struct_fields(unmatched, build_output(null_result)))


def _bloom_word_index(key: Column, n_words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_words))


def _bloom_bit_mask(key: Column) -> Column:
    """Return the mask of bits that ``key`` sets in its Bloom filter word."""
    mask, one = F.lit(0), F.lit(1).cast("long")
    for seed in range(_BITS_PER_KEY):
        bit_index = F.pmod(F.hash(key, F.lit(seed)), F.lit(_WORD_BITS))
        mask = mask.bitwiseOR(F.call_function("shiftleft", one, bit_index))
    return mask
