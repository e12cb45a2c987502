"""Test benchmark decontamination against a brute-force comparison of items and documents."""

import re
from random import Random

import pytest

from rucklens.llm.decontamination import find_contamination
from tests.llm.support import (
    make_corpus,
    collect_by_doc_id,
    get_physical_plan,
    generate_text,
    shingles,
    table,
    words,
)

ITEM_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("max_broadcast_rows", [10**6, 0])
def test_finds_exactly_the_items_meeting_containment_threshold(
    crowded, max_broadcast_rows
):
    rng = Random(1)
    items = [words(rng, size) for size in (5, 6, 9, 14, 20, 21, 36, 39, 68, 69, 300)]
    texts = [generate_text(rng, 50)]
    for item in items * 12:
        prefix = item[: round(len(item) * rng.uniform(0.75, 1.02))]
        texts.append(
            " ".join([*words(rng, rng.choice([0, 30, 900])), *prefix, *prefix[:7]])
        )

    def find_expected_matches(text):
        doc_shingles = shingles(re.findall(r"\w+", text))
        containments = [
            len(doc_shingles & shingles(item)) / len(shingles(item)) for item in items
        ]
        return [
            {"item_id": n, "containment": c}
            for n, c in enumerate(containments)
            if c >= 0.8
        ]

    items_df = table(crowded, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    docs = make_corpus(crowded, texts)
    result_df = find_contamination(
        docs, items_df, max_broadcast_rows=max_broadcast_rows
    )
    expected = list(map(find_expected_matches, texts))
    assert collect_by_doc_id(result_df, "matches") == expected
    assert 40 < sum(map(bool, expected)) < len(texts) - 20


def test_ignores_case_and_punctuation_and_handles_edge_case_items(spark):
    question = "Quelle équipe a gagné la finale en 1999?"
    items = [
        (1, question),
        (1, question),
        (2, "the"),
        (3, None),
        (4, "?!"),
        (None, "a b c d e"),
    ]
    reformatted = " | ".join(f"so {question} ok".upper().split())
    texts = [reformatted, "the cat", "The!", "x a b c d e", "", None]
    result_df = find_contamination(
        make_corpus(spark, texts), table(spark, ITEM_SCHEMA, items)
    )
    ids_df = result_df.withColumn("ids", result_df["matches.item_id"])
    assert collect_by_doc_id(ids_df, "ids", "contaminated") == [
        *[([1], True), ([], False), ([2], True), ([None], True)],
        *[([], False)] * 2,
    ]
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


def test_shared_instruction_alone_generates_no_candidates(spark):
    rng = Random(2)
    instruction = generate_text(rng, 40)
    items = [f"{instruction} {generate_text(rng, 16)}" for _ in range(200)]
    texts = [
        f"{generate_text(rng, 20)} {instruction} {generate_text(rng, 20)}"
        for _ in range(100)
    ]
    docs = make_corpus(spark, [*texts, f"{generate_text(rng, 20)} {items[7]}"])
    result_df = find_contamination(docs, table(spark, ITEM_SCHEMA, enumerate(items)))
    assert collect_by_doc_id(result_df, "matches") == [
        *[[]] * 100,
        [{"item_id": 7, "containment": 1.0}],
    ]
    candidates = spark.read.parquet(*result_df.inputFiles()).collect()
    assert [len(row["items"]) for row in candidates] == [1]


def test_benchmark_dump_matches_every_item_meeting_threshold(spark):
    rng = Random(3)
    items = [words(rng, 44) for _ in range(3000)]
    dump = " ".join(word for n, item in enumerate(items) for word in item[n % 10 :])
    items_df = table(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    expected = [
        {"item_id": n, "containment": (40 - n % 10) / 40} for n in range(len(items))
    ]
    (actual,) = collect_by_doc_id(
        find_contamination(make_corpus(spark, [dump]), items_df), "matches"
    )
    assert actual == [match for match in expected if match["containment"] >= 0.8]
