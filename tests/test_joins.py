"""Tests that a skewed join key is split across multiple tasks."""

from rucklens.toolkit.joins import join_skewed_to_aggregate
from tests.support.compare import assert_same_rows


def test_join_to_aggregate_splits_skewed_partitions_unlike_plain_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    df = session.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    counts_df = df.groupBy("key").count()
    plain_join_df = df.join(counts_df, "key")
    skew_join_df = join_skewed_to_aggregate(df, counts_df, ["key"])

    assert_same_rows(skew_join_df, plain_join_df)
    for joined_df, expect_skew_join in ((plain_join_df, False), (skew_join_df, True)):
        joined_df.explain()
        assert ("skew=true" in capsys.readouterr().out) == expect_skew_join
