"""Test the backoff automaton against a dictionary-based implementation of the smoothing formula."""

from collections import Counter
from math import log10
from random import Random

import pytest
from pyspark.sql import functions as F

from rucklens.llm.backoff_automaton import Smoothing
from rucklens.llm.lm_scoring import score_documents
from rucklens.llm.shared_counts import Routing
from tests.llm.support import make_corpus, collect_by_doc_id, words

BOUNDARY_TOKEN = None


def tokenize(text):
    return [BOUNDARY_TOKEN, *(text or "").encode().lower().split(), BOUNDARY_TOKEN]


def extract_ngrams(text, order):
    """Return the n-gram of up to ``order`` tokens ending at each token after the first."""
    tokens = tokenize(text)
    return [
        tuple(tokens[max(0, end - order) : end]) for end in range(2, len(tokens) + 1)
    ]


def compute_reference_scores(texts, train_texts, order, smoothing=Smoothing()):
    train_ngrams = [
        ngram for text in train_texts for ngram in extract_ngrams(text, order)
    ]
    counts = Counter(
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    )
    vocab_size = sum(len(ngram) == 1 for ngram in counts)

    def probability(ngram):
        if len(ngram) == 1:
            return (counts[ngram] + 0.5) / (len(train_ngrams) + 0.5 * (vocab_size + 1))
        if not (context_count := counts[ngram[:-1]]):
            return probability(ngram[1:])
        prior = smoothing.strength * context_count**smoothing.growth
        return (counts[ngram] + prior * probability(ngram[1:])) / (
            context_count + prior
        )

    for text in texts:
        ngrams = extract_ngrams(text, order)
        n_known = sum(counts[ngram[-1:]] > 0 for ngram in ngrams)
        base_score = sum(log10(probability(ngram[-1:])) for ngram in ngrams)
        yield len(ngrams), n_known, len(train_ngrams), base_score, sum(
            log10(probability(ngram)) for ngram in ngrams
        )


@pytest.mark.parametrize(
    "order, batch_bytes, fan_out",
    [(1, 10**6, 99), (3, 10**6, 99), (3, 900, 99), (4, 3_000, 99), (3, 900, 2)],
)
def test_scores_match_reference_regardless_of_partitioning(
    crowded, order, batch_bytes, fan_out
):
    rng = Random(1)
    vocabulary = ["the", "The", "É", "é", *words(rng, 25)]
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    sizes = rng.choices([0, 1, 2, 30, 300], k=40)
    texts = [None, "never\x0bseen"]
    texts += [" ".join(rng.choices(vocabulary, weights, k=size)) for size in sizes]
    options = {"batch_bytes": batch_bytes, "shard_keys": 400, "fan_out": fan_out}
    scored_df = score_documents(
        make_corpus(crowded, texts), F.col("doc_id") % 3 != 1, order, **options
    )
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % 3 != 1]
    actual = collect_by_doc_id(
        scored_df, "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
    assert actual == [
        pytest.approx(row)
        for row in compute_reference_scores(texts, train_texts, order)
    ]


def test_routing_adds_hops_only_when_shard_count_exceeds_fan_out():
    routes = [Routing.reaching(n_shards, 100) for n_shards in (1, 100, 101, 10_001)]
    assert routes == [(1, 1), (100, 1), (11, 2), (22, 3)]


def test_word_order_affects_ngram_score_but_not_unigram_score(spark):
    texts = [
        "the cat sat on a mat",
        "mat a on sat cat the",
        *["the cat sat on a mat today"] * 9,
    ]
    fluent_scores, reversed_scores, *_ = collect_by_doc_id(
        score_documents(make_corpus(spark, texts), F.col("doc_id") > 1),
        "base_score",
        "score",
    )
    assert fluent_scores[0] == pytest.approx(reversed_scores[0])
    assert reversed_scores[1] < fluent_scores[0] < fluent_scores[1]


def test_empty_training_set_gives_no_known_tokens_and_zero_score(spark):
    scored_df = score_documents(
        make_corpus(spark, ["a b", None]), F.lit(None).cast("boolean")
    )
    assert collect_by_doc_id(scored_df, "n_tokens", "n_known", "score") == [
        (3, 0, 0.0),
        (1, 0, 0.0),
    ]
