"""Test resampling sources to target mixture weights."""

import pytest
from pyspark.sql import functions as F

from rucklens.llm.mixing import (
    assign_copies,
    explode_copies,
    named_weights,
    cyclic_weights,
)
from tests.llm.support import (
    collect_by_doc_id,
    largest_task_share,
    get_physical_plan,
    table,
    create_unoptimised_session,
)
from tests.support.compare import rows


def make_documents(spark, **doc_counts):
    """Create the given number of two-word documents per source. ``nameless`` is the null source."""
    sources = [
        None if name == "nameless" else name
        for name, n in doc_counts.items()
        for _ in range(n)
    ]
    input_rows = [(doc_id, "two\twords ", name) for doc_id, name in enumerate(sources)]
    return table(spark, "doc_id long, text string, source string", input_rows)


def get_targets_by_source(mix_df):
    return dict(rows(mix_df.select("source", "target").distinct()))


def test_assigns_source_weights_in_code_point_order_with_nulls_last(crowded):
    docs = make_documents(crowded, é=8, a=8, nameless=8, B=8, b=8, c=8)
    mix_df = assign_copies(docs, cyclic_weights((5, 2, 1)))
    assert get_targets_by_source(mix_df) == {
        "B": 30,
        "a": 12,
        "b": 6,
        "c": 30,
        "é": 12,
        None: 6,
    }


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # Of 200 words, a is allocated 125 and capped at 6. Then b is allocated 129 and capped at 60.
    mix_df = assign_copies(
        make_documents(spark, a=1, b=10, c=89), cyclic_weights((5, 2, 1))
    )
    assert get_targets_by_source(mix_df) == pytest.approx({"a": 6, "b": 60, "c": 134})
    assert set(collect_by_doc_id(mix_df, "copies")[:11]) == {3}


def test_rounds_sampling_rate_up_or_down_to_approximate_target(spark):
    docs = make_documents(spark, a=2000, b=6000, c=10)
    weights = named_weights({"a": 5, "b": 3})
    mix_df = assign_copies(docs, weights)
    copies = collect_by_doc_id(mix_df, "copies")
    assert [set(copies[:2000]), set(copies[2000:8000]), set(copies[8000:])] == [
        {2, 3},
        {0, 1},
        {0},
    ]
    sampled_sizes = dict(
        rows(explode_copies(mix_df).groupBy("source").agg(F.sum("size")))
    )
    assert sampled_sizes == pytest.approx({"a": 10_012.5, "b": 6_007.5}, rel=0.04)
    assert (
        collect_by_doc_id(assign_copies(docs.repartition(3), weights), "copies")
        == copies
    )


def test_sources_without_words_are_not_sampled(spark):
    input_rows = [(0, None, "a"), (1, " \n", "a"), (2, "one\xa0word", None)]
    docs = table(spark, "doc_id long, text string, source string", input_rows)
    mix_df = assign_copies(docs, cyclic_weights((5, 2, 1)))
    assert collect_by_doc_id(mix_df, "size", "target", "copies") == [
        (0, 0, 0),
        (0, 0, 0),
        (1, 1, 1),
    ]


def test_hot_source_does_not_skew_partitions_when_targets_exceed_broadcast_limit(spark):
    docs = make_documents(
        create_unoptimised_session(spark),
        nameless=900,
        **{f"host{n}": 3 for n in range(600)},
    )
    weights = cyclic_weights((5, 2, 1))
    shuffled_df = assign_copies(docs, weights, max_broadcast_bytes=0)
    broadcast_df = assign_copies(docs, weights)
    assert (
        rows(shuffled_df) == rows(broadcast_df)
        and shuffled_df.columns == broadcast_df.columns
    )
    assert largest_task_share(shuffled_df) < 0.12
    assert "Exchange hashpartitioning" not in get_physical_plan(broadcast_df)
