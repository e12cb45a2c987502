"""Top-N ranking helpers. Each task keeps only its local top rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_top_n(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted on ``order_by``, numbered from 1 in ``row_no``."""
    top_df = df.orderBy(*order_by).limit(limit)
    # This window has a single partition, but it never holds more than ``limit`` rows.
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``row_no``."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("row_no", row_number).filter(F.col("row_no") <= limit)
