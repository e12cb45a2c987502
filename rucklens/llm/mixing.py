"""Mix sources to target weights by upsampling or downsampling their documents.

The corpus is scanned twice, without collecting documents by source: once to compute source sizes
and once to assign each document a copy count. All operations on the source table are distributed
too, so sources can be as fine-grained as web hosts.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rucklens.llm.frames import (
    checkpoint,
    document_key,
    text_or_empty,
    join_results,
    join_skewed_results,
)
from rucklens.toolkit.ordered import OrderedGroups

#: Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_RANDOM_BITS = 53

# Estimated broadcast size of one target row, excluding the source name.
_TARGET_ROW_BYTES = 96


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign ``weights`` by source name, using ``default`` for unlisted sources."""
    cases = [
        F.when(F.col("source").eqNullSafe(name), value)
        for name, value in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(*cases, F.lit(default))
    )


def cyclic_weights(cycle: Sequence[float]) -> Weighting:
    """Assign the ``cycle`` weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        by_name = OrderedGroups(["everyone"], ["unnamed", "source"])
        keyed = sources.withColumns(
            {"everyone": F.lit(0), "unnamed": F.isnull("source")}
        )
        ranked = by_name.running_sums(by_name.cut_hot_groups(keyed), rank=F.lit(1))
        weights = F.lit([float(weight) for weight in cycle])
        return ranked.withColumn("weight", weights[(F.col("rank") - 1) % len(cycle)])

    return add_weights


def assign_copies(
    docs: DataFrame,
    weighting: Weighting,
    budget_fraction: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
    max_broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Compute the number of ``copies`` of each document to include in the mix.

    The budget, ``budget_fraction`` of the total word count, is allocated to sources by weight.
    Each source is capped at ``max_repeats`` times its size, and the excess is redistributed by
    weight. A source's sampling rate is its target divided by its size. Each document gets
    ``floor(rate)`` copies, plus one with probability equal to the rate's fractional part, sampled
    deterministically from a hash of ``seed``, id and text.

    Also adds the document's ``size`` in words, and its source's ``source_size`` and ``target``.
    Null is treated as a regular source. Sources with no words or no weight get no copies. Null
    text has size 0, rows with the same id and text share a random draw, and empty input returns
    no rows. Other columns are preserved unless an output column has the same name.

    Targets are broadcast if they fit in ``max_broadcast_bytes``. Otherwise a shuffle join with
    salting for skewed sources produces the same result.
    """
    aggregates = F.sum(_word_count()).alias("source_size"), F.count("*").alias(
        "documents"
    )
    sizes = docs.groupBy("source").agg(*aggregates)
    sources = weighting(checkpoint(sizes, "source-sizes"))
    weight = F.col("weight").cast("double")
    cap = F.col("source_size") * float(max_repeats)
    words_per_weight = _solve_words_per_weight(sources, weight, cap, budget_fraction)
    target = F.least(cap, weight * words_per_weight).alias("target")
    targets = checkpoint(
        sources.select(_source_key().alias("key"), "documents", "source_size", target),
        "targets",
    )

    def build_output(source: Column) -> Column:
        rate = F.zeroifnull(F.try_divide(source["target"], source["source_size"]))
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), document_key()), 64 - _RANDOM_BITS
        )
        extra_copy = bits / 2**_RANDOM_BITS < rate - F.floor(rate)
        return F.struct(
            source["source_size"].alias("source_size"),
            source["target"].alias("target"),
            (F.floor(rate) + extra_copy.cast("long")).alias("copies"),
        )

    target_bytes = F.zeroifnull(F.sum(F.octet_length("key") + _TARGET_ROW_BYTES))
    if targets.agg(target_bytes).first()[0] <= max_broadcast_bytes:
        mix_plan = join_results(docs, _source_key(), F.broadcast(targets), build_output)
    else:
        mix_plan = join_skewed_results(docs, _source_key(), targets, build_output)
    return mix_plan.withColumn("size", _word_count())


def explode_copies(mix_plan: DataFrame) -> DataFrame:
    """Repeat each row of :func:`assign_copies` ``copies`` times, with a 1-based ``copy`` index."""
    copy_numbers = F.when(F.col("copies") > 0, F.sequence(F.lit(1), "copies"))
    return mix_plan.withColumn("copy", F.explode(copy_numbers))


def _solve_words_per_weight(
    sources: DataFrame, weight: Column, cap: Column, share: float
) -> float:
    """Solve for the words allocated per unit of weight by water-filling.

    Capping a source raises the level for the rest, so iterate until no new source hits its cap.
    """
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        total, capped, active_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not active_weight
            or (next_level := (share * total - capped) / active_weight) <= level
        ):
            return level
        level = next_level


def _word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
