"""Test PII detection and redaction. All addresses, numbers and tokens are synthetic."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rucklens.llm.boosting import BoostedTrees
from rucklens.llm.pii import detect_pii, train_span_classifier
from rucklens.llm.pii_candidates import LOOSE_GENERATORS, find_candidate_spans
from tests.llm.support import (
    make_corpus,
    collect_by_doc_id,
    get_physical_plan,
    generate_text,
    table,
)

LABELLED_SCHEMA = (
    "doc_id long, text string, spans array<struct<kind: string, start: int, end: int>>"
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(value)[::-1])
    ]
    return (
        16 <= len(luhn_terms) <= 19
        and sum(sum(divmod(term, 10)) for term in luhn_terms) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def sentences(spark, seed, count):
    """Generate labelled sentences where only context separates PII from same-format non-PII."""
    rng, rows = Random(seed), []
    cases = [
        ("phone", "call "),
        (None, "order "),
        ("secret", "token "),
        (None, "commit "),
    ]
    for doc_id in range(count):
        kind, keyword = rng.choice(cases)
        value = rng.randbytes(16).hex()
        if keyword in ("call ", "order "):
            value = f"{rng.randint(200, 999)}-555-{rng.randint(1000, 9999)}"
        prefix = f"{generate_text(rng, 3, 'xyzé')} {keyword}"
        spans = [(kind, len(prefix), len(prefix) + len(value))] if kind else []
        rows.append((doc_id, f"{prefix}{value} soon", spans))
    return table(spark, LABELLED_SCHEMA, rows)


@pytest.fixture(scope="module")
def classifier(spark):
    return train_span_classifier(sentences(spark, 1, 400), max_training_spans=350)


def test_strict_spans_match_reference_rules(spark, classifier):
    rng = Random(2)
    fragments = ["a@b.example", "x_y", "@", "c.d", "192.0.2.1", "256.1.1.1", "0001.2"]
    fragments += [".", " ", "-", "7", "😀", "é", "\n"]
    fragments += ["4111 1111 1111 1111", "4111111111111112", "+1 (555) 555-0100", "+44"]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(300)]
    actual = collect_by_doc_id(
        detect_pii(make_corpus(spark, texts), classifier), "spans"
    )
    for text, spans in zip(texts, actual):
        assert {tuple(span.values())[:3] for span in spans if span["strict"]} == {
            (kind, *match.span())
            for kind, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, text)
            if is_valid(match[0])
        }


def test_prefilter_keeps_all_obfuscated_email_variants(spark):
    def make_variants(word):
        templates = [" %s ", "[%s]", "(%s)", "{%s}", " [%s] "]
        return [
            template % cased for template in templates for cased in (word, word.upper())
        ]

    # Use one synthetic address per document so that each must pass the prefilter on its own.
    at_variants = [*make_variants("at"), " @ "]
    dot_variants = [*make_variants("dot"), "."]
    texts = [f"jane{at}example{dot}com" for at in at_variants for dot in dot_variants]
    text_col = F.col("text")
    unfiltered = F.concat(
        *(generator.propose(text_col) for generator in LOOSE_GENERATORS)
    )
    candidates_df = make_corpus(spark, texts).withColumns(
        {"some": find_candidate_spans(text_col, LOOSE_GENERATORS), "all": unfiltered}
    )
    for address, (actual, expected) in zip(
        texts, collect_by_doc_id(candidates_df, "some", "all"), strict=True
    ):
        assert actual == expected and [span["value"] for span in actual] == [address]


def test_classifies_held_out_spans_by_context(spark, classifier):
    held_out_df = sentences(spark, 3, 200).withColumn("truth", F.col("spans"))
    results = collect_by_doc_id(detect_pii(held_out_df, classifier), "spans", "truth")
    correct = [
        spans == [span | {"strict": False} for span in truth]
        for spans, truth in results
    ]
    assert sum(correct) >= 196


def test_redaction_handles_overlapping_spans_nulls_and_long_texts(spark, classifier):
    texts = [
        "😀 a@b.example, call 202-555-0100; order 202-555-0100",
        "+1 192.0.2.100 end",
        "é a@b.example " * 20_000,
        "a" * 300_000 + " @ " + "1 " * 100_000 + "9" * 100_000,
        "",
        None,
    ]
    docs = make_corpus(spark, texts).withColumns(
        {"proposed": F.lit(7), "Redacted": F.lit(0)}
    )
    result_df = detect_pii(docs, classifier)
    assert collect_by_doc_id(result_df, "redacted", "proposed") == [
        ("😀 [EMAIL], call [PHONE]; order 202-555-0100", 7),
        ("[PHONE] end", 7),
        ("é [EMAIL] " * 20_000, 7),
        *((text, 7) for text in texts[3:]),
    ]


def test_detection_needs_no_shuffle_python_udf_or_training_data(spark, given_dir):
    untrained = train_span_classifier(
        table(spark, LABELLED_SCHEMA, [(None, None, None)])
    )
    docs = spark.read.parquet(f"{given_dir}/documents.parquet")
    result_df = detect_pii(docs, untrained)
    assert not re.search("Python|Pandas|Arrow|Exchange", get_physical_plan(result_df))
    assert result_df.select(F.inline("spans")).select(
        "strict"
    ).distinct().collect() == [(True,)]


def test_boosted_trees_learn_feature_interaction_and_match_generated_sql(spark):
    features = np.random.default_rng(1).integers(0, 10, (300, 2))
    labels = (features[:, 0] > 3) ^ (features[:, 1] > 6)
    trees = BoostedTrees.fit(features, labels.astype(int))
    features_df = table(
        spark, "doc_id long, a int, b int", np.c_[np.arange(300), features].tolist()
    )
    margins = collect_by_doc_id(
        features_df.withColumn("margin", F.expr(trees.as_sql("ab"))), "margin"
    )
    assert margins == pytest.approx(trees.margins(features))
    assert np.array_equal(np.array(margins) > 0, labels)
