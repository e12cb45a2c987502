"""Tests that task retries do not change results and that intermediate data uses shared storage."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from rucklens.operators import possessions, wire
from rucklens.sources.inputs import Inputs
from rucklens.sources.warehouse import Warehouse
from rucklens.toolkit.scratch import CHECKPOINT_SETTING, materialize, new_scratch_path
from tests.support.compare import assert_same_rows


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task's first attempt after it has emitted output."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planned loss of a task")

    return df.repartition(3, "event_id").mapInArrow(fail_first_attempt, df.schema)


def test_load_writes_rows_exactly_once_despite_task_retries(
    spark, awkward_dir, tmp_path
):
    events = Inputs(spark, awkward_dir).events
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.load_events(inject_task_failures(events))
    assert_same_rows(warehouse.scan_events(), wire.enrich_events(events))


def test_hot_groups_are_split_consistently_despite_task_retries(crowded, awkward_dir):
    events = Inputs(crowded, awkward_dir).events
    expected = possessions.possession_phases(events)
    assert_same_rows(
        possessions.possession_phases(inject_task_failures(events)), expected
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3), "test").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2, 1, 1024]"])
def test_scratch_path_raises_on_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_local_mode_uses_local_scratch_path_without_modifying_session():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert new_scratch_path(session, "test").startswith("file:")
