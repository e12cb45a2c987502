"""Tests that block-wise windows match standard windows and that hot groups are split across blocks."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rucklens.toolkit.ordered import BLOCK_COLUMN, HOT_GROUP_SETTING, OrderedGroups
from tests.support.compare import assert_same_rows, rows

GROUPS = OrderedGroups(["key"], ["place", "amount"])
PARTITION_STRATEGIES = {
    "hot groups": GROUPS.cut_hot_groups,
    "tiny blocks": lambda df: GROUPS.cut(df, F.col("place")),
    "wide blocks": lambda df: GROUPS.cut(df, F.floor(F.col("place") / 40)),
}


def make_reference_window():
    return Window.partitionBy("key").orderBy("place", "amount")


@pytest.fixture(scope="module")
def data(crowded):
    rng = Random(1)
    keys = [1] * 150 + [2] * 30 + [3, 3, 4]
    random_rows = [(key, rng.randrange(-60, 60), rng.randrange(-9, 9)) for key in keys]
    all_rows = random_rows + [(1, 0, 0)] * 90
    rng.shuffle(all_rows)
    return crowded.createDataFrame(all_rows, "key long, place long, amount long")


@pytest.mark.parametrize("cut", PARTITION_STRATEGIES)
@pytest.mark.parametrize("reach", [1, 4])
def test_look_back_crosses_block_boundaries(data, cut, reach):
    def build_window_columns(window):
        return {
            "earlier": F.lag("place", reach).over(window),
            "recent": F.sum("amount").over(window.rowsBetween(-reach, 0)),
        }

    actual = GROUPS.look_back(
        PARTITION_STRATEGIES[cut](data), build_window_columns, reach
    )
    assert_same_rows(
        actual.drop(BLOCK_COLUMN),
        data.withColumns(build_window_columns(make_reference_window())),
    )


@pytest.mark.parametrize("cut", PARTITION_STRATEGIES)
def test_running_aggregates_accumulate_across_blocks(data, cut):
    with_sums = GROUPS.running_sums(
        PARTITION_STRATEGIES[cut](data), sum=F.col("amount")
    )
    actual = GROUPS.running_max(with_sums, "max", F.col("amount") - F.abs("place"))
    cumulative_window = make_reference_window().rowsBetween(
        Window.unboundedPreceding, 0
    )
    expected = {
        "sum": F.sum("amount").over(cumulative_window),
        "sum_total": F.sum("amount").over(Window.partitionBy("key")),
        "max": F.max(F.col("amount") - F.abs("place")).over(cumulative_window),
    }
    assert_same_rows(actual.drop(BLOCK_COLUMN), data.withColumns(expected))


def test_splits_hot_group_of_identical_rows_but_not_small_groups(spark):
    session = spark.newSession()
    session.conf.set(HOT_GROUP_SETTING, "500")
    skewed_df = session.range(6_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "0 AS place", "0 AS amount"
    )
    block_sizes = dict(
        rows(GROUPS.cut_hot_groups(skewed_df).groupBy(BLOCK_COLUMN).count())
    )
    assert block_sizes.pop(None) == 4_000
    assert sum(block_sizes.values()) == 2_000
    assert max(block_sizes.values()) <= 500
