"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from itertools import combinations
from random import Random

import pytest

from rucklens.llm.components import connected_components
from rucklens.llm.jaccard_join import jaccard_join
from rucklens.llm.lsh_forest import LshForest
from tests.llm.support import (
    make_corpus,
    collect_by_doc_id,
    largest_task_share,
    generate_text,
    shingles,
    table,
    create_unoptimised_session,
    words,
)
from tests.support.compare import rows


def generate_near_duplicates(rng):
    """Generate variants that each change at most one word of an earlier text; edits accumulate."""
    texts = []
    for n_variants, length in [(70, 120), (12, 60), (5, 400), (3, 9), *[(1, 30)] * 20]:
        variants = [words(rng, length)]
        while len(variants) < n_variants:
            edited = list(rng.choice(variants))
            if rng.random() < 0.8:
                edited[rng.randrange(length)] = generate_text(rng, 1)
            variants.append(edited)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return texts


def brute_force_similar_pairs(texts):
    sets = [shingles(text.lower().split()) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    similarities = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize("block_texts", [1024, 6])
def test_finds_each_similar_pair_exactly_once_regardless_of_block_size(
    crowded, block_texts
):
    texts = generate_near_duplicates(Random(1))
    edges = brute_force_similar_pairs(texts)
    cluster_ids = reference_connected_components(range(len(texts)), edges)
    result = jaccard_join(make_corpus(crowded, texts), block_texts=block_texts)

    expected = [
        (cluster_ids[doc], sum(doc in pair for pair in edges))
        for doc in range(len(texts))
    ]
    assert collect_by_doc_id(result.with_classes(), "class_id", "n_links") == expected
    assert rows(result.one_per_class(), "doc_id") == sorted(
        set(zip(cluster_ids.values()))
    )
    canonical_ids = {texts.index(text) for text in texts}
    expected_pairs = [
        (*pair, score)
        for pair, score in edges.items()
        if canonical_ids.issuperset(pair)
    ]
    assert rows(result.pairs()) == expected_pairs and len(expected_pairs) > 200


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f g h", "a b c d e f g h i", "k l m n o p q", "k l m n o p q r"]
    assert collect_by_doc_id(
        jaccard_join(make_corpus(spark, texts)).with_classes(), "class_id"
    ) == [0, 0, 2, 3]


def test_handles_short_blank_and_duplicate_rows(spark):
    short = [
        (1, "Two words"),
        (2, "two\n WORDS"),
        (3, "two other"),
        (None, "Two words"),
    ]
    blank = [(4, None), (5, None), (6, " "), (7, " ")]
    duplicates = [(8, "same row"), (8, "same row"), (None, "no id"), (None, "no id")]
    result = jaccard_join(
        table(spark, "doc_id long, text string", short + blank + duplicates)
    )
    assert rows(result.with_classes(), "doc_id", "class_id", "n_links") == [
        *[(1, 1, 2), (2, 1, 2), (3, 3, 0), (4, 4, 0), (5, 5, 0), (6, 6, 0), (7, 7, 0)],
        *[(8, 8, 1), (8, 8, 1), (None, 1, 2), (None, None, 1), (None, None, 1)],
    ]
    assert rows(result.one_per_class(), "doc_id") == list(
        zip([1, 3, 4, 5, 6, 7, 8, None])
    )


def test_frequent_duplicate_and_null_texts_do_not_skew_partitions(spark):
    rng = Random(3)
    texts = [
        text
        for _ in range(600)
        for text in ("one and the same", None, generate_text(rng, 6))
    ]
    clusters_df = jaccard_join(
        make_corpus(create_unoptimised_session(spark), texts)
    ).with_classes()
    expected = [(0, 599) if n % 3 == 0 else (n, 0) for n in range(1800)]
    assert collect_by_doc_id(clusters_df, "class_id", "n_links") == expected
    assert largest_task_share(clusters_df) < 0.12


def test_prefixes_shorten_only_until_target_recall_is_met():
    assert LshForest(target_recall=0.99).prefix_lengths() == [8]
    assert LshForest().prefix_lengths() == [8, 7, 6, 5]
    assert LshForest(threshold=0.6).prefix_lengths()[-1] == 2
    with pytest.raises(ValueError):
        LshForest(trees=2).prefix_lengths()


def test_connected_components_on_long_path_and_random_edges(spark):
    rng = Random(2)
    path = rng.sample(range(40), 40)
    edges = [*zip(path, path[1:]), *(rng.sample(range(100, 220), 2) for _ in range(70))]
    components_df = connected_components(table(spark, "node long, other long", edges))
    assert rows(components_df) == sorted(
        reference_connected_components(set().union(*edges), edges).items()
    )
