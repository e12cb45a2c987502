"""Test the corpus queries against their reference SQL definitions on the provided tables."""

import duckdb
import pytest

from rucklens.llm import definitions, queries
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def answer(given_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{given_dir}/{name}.parquet'"
            )
        yield lambda query: connection.sql(query).to_arrow_table()


def test_near_duplicate_clusters(spark, given_dir, answer):
    expected = answer(definitions.NEAR_DUPLICATE_CLUSTERS_SQL)
    assert_same_rows(queries.near_duplicate_classes(spark, given_dir), expected)
    assert any(expected["n_links"].to_pylist())


def test_contained_items(spark, given_dir, answer):
    expected = answer(definitions.CONTAINED_ITEMS_SQL)
    contamination_df = queries.benchmark_contamination(spark, given_dir)
    assert_same_rows(contamination_df.selectExpr("doc_id", "inline(matches)"), expected)
    assert len(expected) > 0


def test_source_targets(spark, given_dir, answer):
    expected = answer(definitions.SOURCE_TARGETS_SQL)
    assert_same_rows(
        queries.source_mix(spark, given_dir).select(*expected.column_names), expected
    )
