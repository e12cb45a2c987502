"""Test line deduplication using content-defined chunking."""

from random import Random

import pytest

from rucklens.llm.line_chunks import Chunker, remove_repeated_chunks
from tests.llm.support import make_corpus, collect_by_doc_id, words


def remove_repeated_chunks_sequentially(texts):
    seen = set()
    for text in texts:
        lines, dropped = text.split("\n"), set()
        for start, count, _ in Chunker().chunks(text.encode()):
            if (chunk := tuple(lines[start : start + count])) in seen:
                dropped.update(range(start, start + count))
            seen.add(chunk)
        yield "\n".join(line for n, line in enumerate(lines) if n not in dropped), len(
            dropped
        )


@pytest.mark.parametrize("hash_bits", [63, 2])
def test_matches_sequential_reference_despite_hash_collisions(crowded, hash_bits):
    rng = Random(1)
    blocks = [[*words(rng, rng.randint(1, 12)), "", "é"] for _ in range(12)]
    texts = [
        "\n".join(
            line for block in rng.choices(blocks, k=3) for line in words(rng, 1) + block
        )
        for _ in range(40)
    ]
    deduped_df = remove_repeated_chunks(
        make_corpus(crowded, texts), Chunker(hash_bits=hash_bits)
    )
    expected = list(remove_repeated_chunks_sequentially(texts))
    assert collect_by_doc_id(deduped_df, "text", "n_lines_removed") == expected
    assert sum(removed for _, removed in expected) > 300


def test_chunk_boundaries_are_stable_after_shift():
    rng = Random(2)
    block = words(rng, 200)

    def hash_chunks(lines):
        return {chunk[2] for chunk in Chunker().chunks("\n".join(lines).encode())}

    for shift in range(1, 8):
        assert len(hash_chunks(block) - hash_chunks(words(rng, shift) + block)) <= 4
    assert len(hash_chunks(block)) > 50


def test_empties_duplicates_but_preserves_single_line_and_null_texts(spark):
    texts = [
        "a\nb\nc",
        "a\nb\nc",
        "one line",
        "one line",
        "x\n\n \n",
        "x\n\n \n",
        "",
        None,
    ]
    deduped_df = remove_repeated_chunks(make_corpus(spark, texts))
    assert collect_by_doc_id(deduped_df, "text", "n_lines", "n_lines_removed") == [
        ("a\nb\nc", 3, 0),
        ("", 3, 3),
        *[("one line", 1, 0)] * 2,
        *[("x\n\n \n", 4, 0)] * 2,
        ("", 0, 0),
        (None, 0, 0),
    ]


def test_empties_later_duplicates_of_short_texts(spark):
    rng = Random(3)
    sizes = [2, 3, 4, 5, 6] * 40
    texts = ["\n".join(words(rng, size)) for size in sizes]
    deduped_df = remove_repeated_chunks(make_corpus(spark, texts * 2))
    assert collect_by_doc_id(deduped_df, "text", "n_lines_removed") == [
        *((text, 0) for text in texts),
        *(("", size) for size in sizes),
    ]


@pytest.mark.parametrize("own_lines", [1, 2, 3])
def test_removes_duplicate_chunk_regardless_of_trailing_lines(spark, own_lines):
    rng, texts, expected = Random(4), [], []
    for _ in range(40):
        lines = words(rng, 30)
        trailing_lines = words(rng, own_lines)
        _, size, _ = Chunker().chunks("\n".join(lines).encode())[0]
        texts += ["\n".join(lines), "\n".join(lines[:size] + trailing_lines)]
        expected.append(("\n".join(trailing_lines), size))
    actual = collect_by_doc_id(
        remove_repeated_chunks(make_corpus(spark, texts)), "text", "n_lines_removed"
    )
    assert actual[::2] == [(text, 0) for text in texts[::2]]
    assert actual[1::2] == expected


def test_run_of_identical_lines_keeps_only_first_chunks(spark):
    texts = ["\n".join([line] * 101) for line in words(Random(5), 40)]
    deduped_df = remove_repeated_chunks(make_corpus(spark, texts))
    assert all(
        96 <= removed <= 99
        for removed in collect_by_doc_id(deduped_df, "n_lines_removed")
    )


def test_alternating_lines_are_chunked_even_without_hash_boundary(spark):
    rng = Random(6)
    texts = ["\n".join(words(rng, 2) * 100) for _ in range(40)]
    deduped_df = remove_repeated_chunks(make_corpus(spark, texts))
    assert all(
        192 <= removed <= 198
        for removed in collect_by_doc_id(deduped_df, "n_lines_removed")
    )
