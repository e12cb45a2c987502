"""Tests for substring deduplication over sliding sentence spans."""

from random import Random

from rucklens.llm.sentence_spans import SpanRule, remove_repeated_spans
from tests.llm.support import make_corpus, collect_by_doc_id, generate_text


def find_span_ends(sentences, start, rule):
    """Return the exclusive end indices of the spans that begin at sentence ``start``."""
    ends = range(start + 1, len(sentences) + 1)
    word_counts = {end: len(" ".join(sentences[start:end]).split()) for end in ends}
    regular_ends = [
        end
        for end in ends
        if end - start >= rule.sentences and word_counts[end] >= rule.min_words
    ]
    early_ends = [
        end
        for end in ends
        if word_counts[end] >= rule.long_words and end not in regular_ends
    ]
    return regular_ends[:1] + early_ends[:1]


def remove_repeated_spans_sequentially(documents, rule=SpanRule()):
    seen = set()
    for sentences in documents:
        duplicate_indices = set()
        for start in range(len(sentences)):
            for end in find_span_ends(sentences, start, rule):
                if (span := tuple(sentences[start:end])) in seen:
                    duplicate_indices.update(range(start, end))
                seen.add(span)
        yield " ".join(
            s for i, s in enumerate(sentences) if i not in duplicate_indices
        ), len(duplicate_indices)


def test_matches_sequential_reference_implementation(crowded):
    rng = Random(1)

    def generate_sentence():
        return generate_text(rng, rng.choice([1, 1, 3, 9, 25, 45])) + rng.choice(
            [".", "!", '?"']
        )

    passages = [
        [generate_sentence() for _ in range(rng.randint(1, 6))] for _ in range(10)
    ]
    documents = [
        [
            sentence
            for passage in rng.choices(passages, k=3)
            for sentence in [generate_sentence(), *passage]
        ]
        for _ in range(50)
    ]
    deduplicated_df = remove_repeated_spans(
        make_corpus(crowded, map(" ".join, documents))
    )
    expected = list(remove_repeated_spans_sequentially(documents))
    assert collect_by_doc_id(deduplicated_df, "text", "n_sentences_removed") == expected
    assert sum(num_removed for _, num_removed in expected) > 200


def test_keeps_only_first_occurrence_ignoring_whitespace(spark):
    passage = "One two three. Four five six! Seven eight nine?"
    texts = [
        f"  Intro. {passage} Again: yes. {passage}",
        f"Héllo. {passage.replace(' ', '  ')}\nBye.",
        "One two three. Four five six! Something else here.  ",
        "Yes. No. Yes.",
        "Yes. No. Yes.",
        passage,
        " ",
        None,
    ]
    assert collect_by_doc_id(
        remove_repeated_spans(make_corpus(spark, texts)), "text"
    ) == [
        f"Intro. {passage} Again: yes.",
        "Héllo.\nBye.",
        *texts[2:5],
        "",
        " ",
        None,
    ]
