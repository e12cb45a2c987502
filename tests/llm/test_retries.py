"""Tests that operators that number or batch rows are deterministic under task retries."""

from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from rucklens.llm.jaccard_join import jaccard_join
from rucklens.llm.lm_scoring import score_documents
from tests.llm.support import make_corpus, generate_text
from tests.support.compare import assert_same_rows

OPERATORS = {
    "jaccard join": lambda docs: jaccard_join(docs).with_classes(),
    "scoring": lambda docs: score_documents(docs, F.col("doc_id") % 2 == 0),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retry_after_partial_output_does_not_change_result(spark, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planned loss of a task")

    rng = Random(1)
    base_texts = [generate_text(rng, 60) for _ in range(8)]
    texts = [f"{rng.choice(base_texts)} {generate_text(rng, 1)}" for _ in range(30)]
    docs = make_corpus(spark, texts).repartition(3, "doc_id")
    assert_same_rows(
        OPERATORS[name](docs.mapInArrow(fail_first_attempt, docs.schema)),
        OPERATORS[name](docs),
    )
