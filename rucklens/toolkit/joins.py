"""Join helpers for skewed data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_skewed_to_aggregate(
    skewed_df: DataFrame,
    agg_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``skewed_df``, which may have hot keys, to an aggregate grouped by ``join_keys``.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate is
    already partitioned by its keys and would be joined in place, leaving all rows of a hot key in
    one task. Wrapping its keys in a no-op expression forces a shuffle of that small side, and costs
    nothing if it is broadcast.
    """
    rekeyed_df = agg_df.withColumns({key: F.least(key, key) for key in join_keys})
    return skewed_df.join(rekeyed_df, list(join_keys), how)
