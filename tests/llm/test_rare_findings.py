"""Tests that sparse results are joined to documents without shuffling most unmatched rows."""

import pytest
from pyspark.sql import functions as F

from rucklens.llm.rare_findings import join_sparse_results
from tests.llm.support import collect_by_doc_id

DOCUMENTS, EVERY = 20_000, 50


def run_with_rare_findings(spark, filter_words):
    docs = spark.range(DOCUMENTS, numPartitions=1).toDF("doc_id")
    sparse_results = spark.range(0, DOCUMENTS, EVERY).selectExpr(
        "id AS key", "-id AS verdict"
    )

    def build_result_struct(result):
        return F.struct(result["verdict"].alias("verdict"))

    return join_sparse_results(
        docs, F.col("doc_id"), sparse_results, build_result_struct, filter_words
    )


@pytest.mark.parametrize("filter_words", [1, 10, 10**6])
def test_result_is_independent_of_filter_size(crowded, filter_words):
    expected = [None if doc_id % EVERY else -doc_id for doc_id in range(DOCUMENTS)]
    assert (
        collect_by_doc_id(run_with_rare_findings(crowded, filter_words), "verdict")
        == expected
    )


def test_most_unmatched_documents_are_not_shuffled(crowded):
    unmatched_df = run_with_rare_findings(crowded, DOCUMENTS // EVERY // 4).filter(
        "verdict IS NULL"
    )
    partition_sizes = [
        row["count"]
        for row in unmatched_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) / sum(partition_sizes) > 0.98
