"""Tests that table loads are atomic, including under failures and concurrent writes."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rucklens import schemas
from rucklens.sources.loads import Load, MissingLoadsError
from rucklens.sources.tables import BY_MATCH, KeyedTable, SummedTable, Table
from tests.support.compare import rows

SCORE_SCHEMA = schemas.schema(match_id=LongType(), points=LongType())


@pytest.fixture
def scores(spark):
    return lambda *pairs: spark.createDataFrame(pairs, SCORE_SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    path = str(tmp_path / "scores, old and new")
    return Table(spark, path, SCORE_SCHEMA, ["match_id", "points"], [BY_MATCH])


def test_create_is_idempotent_and_preserves_rows(table, scores):
    assert not table.exists()
    table.create()
    assert (
        table.exists()
        and table.read().schema == SCORE_SCHEMA
        and table.read().isEmpty()
    )
    table.append(scores((1, 5)))
    table.create()
    assert rows(table.read()) == [(1, 5)]


def test_labelled_append_is_idempotent_even_after_truncate(table, scores):
    for label in ("monday", "monday", None, None):
        table.append(scores((1, 5)), label)
    assert table.read().count() == 3
    table.truncate()
    table.append(scores((1, 5)), "monday")
    assert table.read().isEmpty()
    with pytest.raises(ValueError):
        table.append(scores(), "../outside")


def test_replace_preserves_existing_read_snapshot(table, scores):
    table.replace(scores((1, 5), (5_000, 7)))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("match_id = 1").withColumn("points", F.lit(9)))
    assert rows(snapshot_df) == [(1, 5), (5_000, 7)]
    assert rows(table.read()) == [(1, 9)]


def test_failed_write_leaves_table_unchanged_and_can_be_retried(
    spark, tmp_path, scores
):
    table = Table(spark, str(tmp_path), SCORE_SCHEMA)
    table.append(scores((1, 5)))
    failing_expr = F.expr("if(match_id = 3, raise_error('planned failure'), points)")
    failing_df = scores((2, 1), (3, 1)).withColumn("points", failing_expr)
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    with pytest.raises(PySparkException):
        table.append(failing_df, "retried")
    assert rows(table.read()) == [(1, 5)]
    table.append(scores((2, 1)), "retried")
    assert rows(table.read()) == [(1, 5), (2, 1)]


def test_compaction_sorts_rows_and_tolerates_interruption_and_concurrent_append(
    table, scores
):
    table.append(scores((2, 9), (1, 3), (-1, 0)))
    table.append(scores((2, 4), (1, 3)))
    expected = rows(table.read())
    table.consolidate()

    # Remove the _SUCCESS marker to simulate an interruption just before the commit.
    (marker,) = Path(table.path).glob("*merge*/_SUCCESS")
    marker.unlink()
    assert rows(table.read()) == expected and table.replaced_folders() == []
    table.append(scores((3, 1)))
    marker.touch()

    assert rows(table.read()) == [*expected, (3, 1)]
    assert len(table.loads.current()) == 2 and len(table.replaced_folders()) == 2
    files = sorted(marker.parent.glob("*/*.parquet"))
    stored_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert [(row["match_id"], row["points"]) for row in stored_rows] == expected


def test_compaction_does_not_restore_rows_after_concurrent_truncate(table, scores):
    table.append(scores((1, 1)))
    table.append(scores((2, 2)))
    original_write = table._write

    def truncate_then_write(df, load):
        Table(table.spark, table.path, SCORE_SCHEMA, folders=[BY_MATCH]).truncate()
        original_write(df, load)

    table._write = truncate_then_write
    table.consolidate()
    assert table.read().isEmpty()


def test_recent_only_compaction_skips_large_load_and_preserves_deletes(
    spark, tmp_path, scores
):
    table = KeyedTable(spark, str(tmp_path), SCORE_SCHEMA, ["match_id"])
    table.replace(spark.range(50_000).selectExpr("id AS match_id", "id AS points"))
    (large_load,) = table.loads.current()
    table.upsert(scores((1, -1), (2, -1)), withdraw=scores((0, 0)))
    table.upsert(scores((1, -2), (3, -2)), withdraw=scores((2, 0)))
    table.consolidate(recent_only=True)
    assert table.loads.current()[1:] == [large_load]
    assert rows(table.read().filter("match_id < 5")) == [(1, -2), (3, -2), (4, 4)]


def test_keyed_table_returns_latest_row_per_key(spark, tmp_path, scores):
    table = KeyedTable(spark, str(tmp_path), SCORE_SCHEMA, ["match_id"], [BY_MATCH])
    table.replace(scores((1, 1), (2, 1), (3, 1), (9_000, 1)))
    table.upsert(scores((2, 2), (4, 2)), "second", withdraw=scores((2, 1), (3, 1)))
    table.upsert(scores((2, 99)), "second")
    for _ in ("as loaded", "consolidated"):
        assert rows(table.read()) == [(1, 1), (2, 2), (4, 2), (9_000, 1)]
        assert rows(table.read(near=scores((9_001, 0)))) == [(9_000, 1)]
        table.consolidate()
    table.upsert(scores((3, 3)))
    assert rows(table.read().filter("match_id = 3")) == [(3, 3)]


@pytest.mark.parametrize("expiring", [False, True])
@pytest.mark.parametrize("merges", [[(1, 5), (4, 6)], [(4, 6), (1, 5)]])
def test_overlapping_merges_preserve_rows_in_any_order(
    spark, tmp_path, scores, merges, expiring
):
    table = Table(spark, str(tmp_path), SCORE_SCHEMA)
    replaced_folders = set()
    input_rows = [(match_id, 0) for match_id in range(1, 8)]
    for row in input_rows:
        table.append(scores(row))

    # The final merge includes the merge that took effect; the conflicting one must stay ignored.
    for first, last in [*merges, (merges[0][0], 7)]:
        table._write(
            scores(*input_rows[first - 1 : last]), Load(first, last, "merge.test")
        )
        replaced_folders.update(table.replaced_folders())
        for folder in table.replaced_folders() if expiring else ():
            shutil.rmtree(folder)
        assert rows(table.read()) == input_rows
        active_folders = {
            f"{table.path}/{load.folder}" for load in table.loads.current()
        }
        assert replaced_folders and replaced_folders.isdisjoint(active_folders)


def test_read_raises_on_missing_load(spark, tmp_path, scores):
    table = Table(spark, str(tmp_path), SCORE_SCHEMA)
    for match_id in range(3):
        table.append(scores((match_id, 0)))
    shutil.rmtree(tmp_path / table.loads.current()[1].folder)
    with pytest.raises(MissingLoadsError, match="write 2"):
        table.read()


def test_summed_table_persists_aggregates_on_compaction(spark, tmp_path, scores):
    table = SummedTable(spark, str(tmp_path), SCORE_SCHEMA, ["match_id"], [BY_MATCH])
    table.append(scores((1, 5), (9_000, 1)))
    table.append(scores((1, 2)))
    assert rows(table.read()) == [(1, 7), (9_000, 1)]
    table.consolidate()
    assert rows(spark.read.parquet(*table.read().inputFiles())) == [(1, 7), (9_000, 1)]


def test_partition_pruning_handles_widely_spaced_keys(table, scores):
    expected = [(-5_000, 0), (7, 0), (4_294_967_295, 0)]
    table.append(scores(*expected, (90_000, 0)))
    assert rows(table.read(near=scores(*expected))) == expected
    assert table.read(near=scores()).isEmpty()
