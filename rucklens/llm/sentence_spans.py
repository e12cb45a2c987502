"""Deduplicate substrings using sliding windows of sentences.

Each span of consecutive sentences is hashed, and a single aggregation by hash finds its first
occurrence in the corpus. Only first occurrences are joined back to their documents, and all other
spans are duplicates. This avoids skew even when a passage appears in a third of all texts.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rucklens.llm import arrays
from rucklens.llm.frames import (
    checkpoint,
    document_key,
    hint_shuffle_join,
    text_or_empty,
    join_results,
)

_IS_TERMINATOR = np.isin(np.arange(256), list(b".!?"))
_IS_CLOSING_PUNCTUATION = np.isin(np.arange(256), list(b"\"')]"))


@dataclass(frozen=True)
class SpanRule:
    """Span size settings: ``sentences`` sentences, extended as needed to reach ``min_words``.

    The minimum prevents chance matches between runs of one-word sentences. A run of fewer
    sentences also counts as a span if it reaches ``long_words``, so that passages of long
    sentences are not missed.
    """

    sentences: int = 3
    min_words: int = 8
    long_words: int = 40


class _SpanLayout(NamedTuple):
    """Sentence and span offsets for a batch of texts. Spans are measured in sentences."""

    words: arrays.TokenizedTexts
    sentence_words: np.ndarray
    text_sentences: np.ndarray
    span_starts: np.ndarray
    span_sizes: np.ndarray
    text_spans: np.ndarray


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove sentences from ``text`` that belong to a span seen earlier in the corpus.

    A sentence ends at a newline or at a word ending in ``.``, ``!`` or ``?``, optionally followed
    by a closing quote or bracket. Spans are compared by a 64-bit hash of their words.

    Adds ``n_sentences`` (counted before removal) and ``n_sentences_removed``. The text around a
    removed section is joined with a newline if that section contained one, or a space otherwise.
    Text without duplicates, including null or empty text, is unchanged.

    Documents are ordered by ``doc_id``, nulls last, with ties broken by text hash. Rows with the
    same id and text count as one document. Empty input returns no rows. Other columns are
    preserved unless an output column has the same name.
    """
    hash_udf = arrays.batched_udf(partial(_span_hashes, rule), "array<long>")
    first_occurrences = (
        docs.select(
            document_key().alias("key"), hash_udf(text_or_empty()).alias("hashes")
        )
        .select("key.*", F.posexplode_outer("hashes").alias("span", "hash"))
        .filter(F.col("hash").isNotNull())
        .groupBy("hash")
        .agg(F.min(F.struct("id", "tag", "span")).alias("earliest"))
        .groupBy("earliest.id", "earliest.tag")
        .agg(F.collect_list("earliest.span").alias("spans"))
        .select(F.struct("id", "tag").alias("key"), "spans")
    )
    dedup_udf = arrays.batched_udf(
        partial(_remove_duplicate_spans, rule),
        "text string, n_sentences long, n_sentences_removed long",
    )
    return join_results(
        docs,
        document_key(),
        hint_shuffle_join(checkpoint(first_occurrences, "first-spans")),
        lambda result: dedup_udf(
            text_or_empty(), result["spans"], F.col("text").isNull()
        ),
    )


def _build_span_layout(texts: pa.Array, rule: SpanRule) -> _SpanLayout:
    words = arrays.split_words(texts)
    has_closer = _IS_CLOSING_PUNCTUATION[words.data[words.ends - 1]] & (
        words.ends - words.starts > 1
    )
    is_boundary = np.concatenate(
        [[True], _IS_TERMINATOR[words.data[words.ends - 1 - has_closer]]]
    )
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    is_boundary[words.bounds] = True
    sentence_words = np.flatnonzero(is_boundary)
    text_sentences = np.searchsorted(sentence_words, words.bounds)

    starts = np.arange(len(sentence_words) - 1)
    text_ends = np.repeat(text_sentences[1:], np.diff(text_sentences))
    min_ends = np.searchsorted(sentence_words, sentence_words[:-1] + rule.min_words)
    ends = np.maximum(starts + rule.sentences, min_ends)
    early_ends = np.searchsorted(sentence_words, sentence_words[:-1] + rule.long_words)
    is_valid = np.column_stack(
        [ends <= text_ends, (early_ends < ends) & (early_ends <= text_ends)]
    )
    span_starts = np.nonzero(is_valid)[0]
    span_sizes = np.column_stack([ends, early_ends])[is_valid] - span_starts
    text_spans = np.searchsorted(span_starts, text_sentences)
    return _SpanLayout(
        words, sentence_words, text_sentences, span_starts, span_sizes, text_spans
    )


def _span_hashes(rule: SpanRule, texts: pa.Array) -> pa.Array:
    layout = _build_span_layout(texts, rule)
    sentence_hashes = arrays.sequence_hashes(
        layout.words.hashes(), np.diff(layout.sentence_words)
    )
    member_hashes = sentence_hashes[
        arrays.concat_ranges(layout.span_starts, layout.span_sizes)
    ]
    hashes = arrays.sequence_hashes(member_hashes, layout.span_sizes)
    return arrays.to_list_array(hashes.view(np.int64), layout.text_spans)


def _remove_duplicate_spans(
    rule: SpanRule, texts: pa.Array, firsts: pa.Array, is_null: pa.Array
) -> pa.Array:
    layout = _build_span_layout(texts, rule)
    n_firsts = pc.list_value_length(firsts).fill_null(0).to_numpy()
    is_duplicate = np.ones(len(layout.span_starts), bool)
    is_duplicate[
        np.repeat(layout.text_spans[:-1], n_firsts) + firsts.flatten().to_numpy()
    ] = False
    removed = np.zeros(len(layout.sentence_words) - 1, bool)
    removed[
        arrays.concat_ranges(
            layout.span_starts[is_duplicate], layout.span_sizes[is_duplicate]
        )
    ] = True

    n_removed = arrays.segment_sums(removed, layout.text_sentences)
    new_texts = [
        _join_remaining_sentences(layout, removed, i) for i in np.flatnonzero(n_removed)
    ]
    cleaned = pc.replace_with_mask(
        texts, pa.array(n_removed > 0), pa.array(new_texts, texts.type)
    )
    return pa.StructArray.from_arrays(
        [pc.if_else(is_null, None, cleaned), np.diff(layout.text_sentences), n_removed],
        ["text", "n_sentences", "n_sentences_removed"],
    )


def _join_remaining_sentences(
    layout: _SpanLayout, removed: np.ndarray, text_index: int
) -> bytes:
    """Rebuild one text from the sentences not marked as ``removed``."""
    first, end = layout.text_sentences[text_index : text_index + 2]
    run_bounds = np.flatnonzero(np.diff(removed[first:end], prepend=True, append=True))
    word_bounds = layout.sentence_words[first + run_bounds]
    data = layout.words.data
    starts = layout.words.starts[word_bounds[::2]]
    ends = layout.words.ends[word_bounds[1::2] - 1]
    parts = []
    for run, (start, stop) in enumerate(zip(starts, ends)):
        if run:
            parts.append(b"\n" if ord("\n") in data[ends[run - 1] : start] else b" ")
        parts.append(data[start:stop].tobytes())
    return b"".join(parts)
