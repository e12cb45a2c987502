"""Test language identification: smoothing, held-out accuracy and rejection."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rucklens.llm import queries, tables
from rucklens.llm.language_id import (
    CharacterModel,
    character_grams,
    identify_languages,
    train_identifier,
)
from tests.llm.support import make_corpus, collect_by_doc_id, generate_text, table

ALPHABETS = {"low": "abcdefgh", "mid": "efghijkl", "greek": "αβγδεζηθ"}


def make_labelled_corpus(spark, docs_per_lang=60):
    rng = Random(1)
    valid_rows = [
        (lang, generate_text(rng, 40, alphabet))
        for lang, alphabet in [*ALPHABETS.items()] * docs_per_lang
    ]
    invalid_rows = [(None, "unlabelled"), ("digits", "123"), ("missing", None)]
    return table(spark, "lang string, text string", valid_rows + invalid_rows)


def test_continuation_counts_match_worked_example():
    # The bigrams are " a" (3x), "a " (3x), " b" and "b ", so the bigram discount is D = 0.9.
    # The continuation counts of a, b and space are 1, 1 and 2, so the unigram discount is D = 0.5.
    model = CharacterModel.fit(character_grams(pa.array(["A a, a 7 b"]), 2)[0])
    unigram_prob = (1 - 0.5) / 4 + 0.5 * 3 / 4 / 0x110000
    bigram_prob = (3 - 0.9) / 4 + 0.9 * 2 / 4 * unigram_prob
    ngrams = np.array([[ord("a"), ord("a")], [ord(" "), ord("z")]], np.uint32)
    assert 2 ** -model.bits(ngrams) == pytest.approx([bigram_prob, unigram_prob])


@pytest.mark.parametrize("context", ["ht ", "na ", "zzz"])
def test_conditional_probabilities_sum_to_one(context):
    model = CharacterModel.fit(
        character_grams(pa.array(["the then that", "and than a"]), 4)[0]
    )
    code_points = np.arange(0x110000, dtype=np.uint32)
    ngrams = np.stack(
        [code_points, *(np.full_like(code_points, ord(char)) for char in context)]
    )
    assert (2 ** -model.bits(ngrams)).sum() == pytest.approx(1)


def test_unknown_languages_and_texts_without_letters_are_rejected(spark):
    rng = Random(2)
    known_texts = [generate_text(rng, 30, alphabet) for alphabet in ALPHABETS.values()]
    uppercase_text = "!! ".join(known_texts[0].upper().split())
    texts = [
        *known_texts,
        uppercase_text,
        generate_text(rng, 30, "abcdxyz"),
        "4 + 2",
        "",
        None,
    ]
    predictions_df = identify_languages(
        make_corpus(spark, texts), train_identifier(make_labelled_corpus(spark))
    )
    assert collect_by_doc_id(predictions_df, "lang_pred", "rejected") == [
        *[
            ("low", False),
            ("mid", False),
            ("greek", False),
            ("low", False),
            ("low", True),
        ],
        *[("und", True)] * 3,
    ]


@pytest.mark.parametrize("distinct, copies, rejected", [(6, 1, False), (1, 900, True)])
def test_rejection_threshold_is_calibrated_on_distinct_held_out_texts(
    spark, distinct, copies, rejected
):
    rng = Random(4)
    unseen_text, *dialect_texts = (
        generate_text(rng, 40, "abcdxyz") for _ in range(1 + distinct)
    )
    dialect_df = table(
        spark,
        "lang string, text string",
        [("low", text) for text in dialect_texts] * copies,
    )
    identifier = train_identifier(
        make_labelled_corpus(spark, 900).union(dialect_df), max_training_chars=45_000
    )
    predictions_df = identify_languages(make_corpus(spark, [unseen_text]), identifier)
    assert collect_by_doc_id(predictions_df, "lang_pred", "rejected") == [
        ("low", rejected)
    ]


@pytest.mark.parametrize("sample_chars", [30_000, 90_000])
def test_rejection_threshold_is_set_when_long_texts_leave_few_or_none_held_out(
    spark, sample_chars
):
    rng = Random(5)
    long_rows = [
        (lang, generate_text(rng, 400, alphabet))
        for lang, alphabet in [*ALPHABETS.items()] * 30
    ]
    docs = table(spark, "lang string, text string", long_rows)
    identifier = train_identifier(docs, max_training_chars=sample_chars)
    known_texts = [
        generate_text(rng, size, alphabet)
        for alphabet in ALPHABETS.values()
        for size in (5, 30, 400)
    ]
    predictions_df = identify_languages(
        make_corpus(spark, [*known_texts, generate_text(rng, 30, "abcdxyz")]),
        identifier,
    )
    assert collect_by_doc_id(predictions_df, "rejected") == [False] * len(
        known_texts
    ) + [True]


def test_rejection_threshold_is_infinite_with_few_distinct_texts(spark):
    duplicated_df = make_labelled_corpus(spark, 4).crossJoin(spark.range(30))
    assert train_identifier(duplicated_df, max_training_chars=1500).limit == np.inf


def test_training_sample_size_bounds_model_size(spark):
    identifier = train_identifier(make_labelled_corpus(spark), max_training_chars=300)
    assert identifier.languages == ("greek", "low", "mid")
    assert all(len(model.levels[-1][0].hashes) <= 101 for model in identifier.models)


def test_predicts_undetermined_without_training_labels(spark):
    predictions_df = identify_languages(
        make_corpus(spark, ["words"]), train_identifier(make_labelled_corpus(spark, 0))
    )
    assert collect_by_doc_id(predictions_df, "lang_pred", "score", "rejected") == [
        ("und", 0.0, True)
    ]


def test_held_out_documents_are_identified_and_accepted(spark, given_dir):
    predictions_df = queries.languages(spark, given_dir).join(
        tables.read_documents(spark, given_dir), "doc_id"
    )
    accuracy, acceptance_rate, mean_score = (
        predictions_df.filter("held_out")
        .agg(
            F.expr("avg(int(lang = lang_pred))"),
            F.expr("avg(int(NOT rejected))"),
            F.avg("score"),
        )
        .first()
    )
    assert (
        accuracy > 0.98
        and acceptance_rate > 0.99
        and mean_score == pytest.approx(accuracy, abs=0.02)
    )
