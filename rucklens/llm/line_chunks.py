"""Line deduplication using content-defined chunking.

Texts are split at line boundaries chosen by a rolling hash over the last few line hashes. The
boundaries depend only on nearby content, so a block of lines is split the same way wherever it
appears. Chunk hashes only identify candidate duplicates: a chunk is removed only if its bytes equal
those of an earlier chunk.
"""

from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rucklens.llm.arrays import batched_udf
from rucklens.llm.frames import (
    checkpoint,
    document_key,
    hint_shuffle_join,
    let,
    text_or_empty,
    join_results,
)
from rucklens.toolkit.joins import join_skewed_to_aggregate

_BASE, _MODULUS = 1_000_003, 2**61 - 1
_CHUNKS_TYPE = pa.list_(
    pa.struct({"first": pa.int32(), "lines": pa.int32(), "hash": pa.int64()})
)


@dataclass(frozen=True)
class Chunker:
    """Splits after a line when the hash of the last ``window`` lines is a multiple of ``divisor``.

    It also splits when that hash is unchanged, as in a run of identical lines, and after
    ``max_lines``. A chunk has at least ``min_lines``, and the end of the text ends a chunk. A
    shorter remainder is combined with the previous chunk into an extra, overlapping chunk, so that
    duplicates of both the whole text and the previous chunk alone are detected.

    Blank lines are included in chunks, but excluded from the rolling hash and the line limits.
    Chunk hashes are truncated to ``hash_bits``: fewer bits cause more byte comparisons but do not
    affect the result.
    """

    window: int = 2
    divisor: int = 2
    min_lines: int = 2
    hash_bits: int = 63
    max_lines: int = 8

    def chunks(self, text: bytes) -> list[tuple[int, int, int]]:
        """Return each chunk's start line, line count and hash. The last two chunks may overlap."""
        lines = text.split(b"\n")
        return [
            (start, end - start, self._hash(b"\n".join(lines[start:end])))
            for start, end in self._bounds(lines)
        ]

    def _bounds(self, lines: list[bytes]) -> list[tuple[int, int]]:
        boundaries, n_trailing = self._cuts(lines)
        spans = list(pairwise(boundaries))
        if n_trailing >= self.min_lines:
            return [*spans, (boundaries[-1], len(lines))]
        if not spans:
            return []
        return [*(spans if n_trailing else spans[:-1]), (boundaries[-2], len(lines))]

    def _cuts(self, lines: list[bytes]) -> tuple[list[int], int]:
        """Return chunk boundaries, starting at 0, and the non-blank line count after the last."""
        outgoing_weight = pow(_BASE, self.window, _MODULUS)
        hashes = [0] * self.window
        rolling_hash = 0
        n_pending = 0
        boundaries = [0]
        for end, line in enumerate(lines, 1):
            if not line or line.isspace():
                continue
            hashes.append(xxhash.xxh3_64_intdigest(line))
            prev_hash = rolling_hash
            rolling_hash = (
                rolling_hash * _BASE
                + hashes[-1]
                - hashes[-1 - self.window] * outgoing_weight
            ) % _MODULUS
            n_pending += 1
            should_split = (
                rolling_hash % self.divisor == 0
                or rolling_hash == prev_hash
                or n_pending >= self.max_lines
            )
            if should_split and n_pending >= self.min_lines:
                boundaries.append(end)
                n_pending = 0
        return boundaries, n_pending

    def _hash(self, chunk: bytes) -> int:
        return xxhash.xxh3_64_intdigest(chunk) >> (64 - self.hash_bits)


def remove_repeated_chunks(docs: DataFrame, chunker: Chunker = Chunker()) -> DataFrame:
    """Remove from ``text`` every chunk that occurs earlier in the corpus or in the same text.

    Adds ``n_lines`` (the original line count) and ``n_lines_removed``. The remaining lines keep
    their order and bytes. A later duplicate of a whole text becomes empty. Texts too short to form
    a chunk are left unchanged, as are null and empty texts, which have 0 lines.

    Documents are ordered by ``doc_id``, with nulls last and ties broken by text hash. Rows with the
    same id and hash count as one document. Empty input yields empty output. Other columns are
    preserved unless an output column has the same name.
    """
    candidates = _find_duplicate_candidates(docs, chunker)
    first_occurrences = _find_first_occurrences(docs, candidates)
    duplicates = candidates.join(first_occurrences, "key", "left").select(
        "key",
        F.array_except("chunks", F.coalesce("originals", F.array())).alias("chunks"),
    )
    return join_results(
        docs, document_key(), hint_shuffle_join(duplicates), _remove_duplicate_chunks
    )


def _find_duplicate_candidates(docs: DataFrame, chunker: Chunker) -> DataFrame:
    """Return each document's ``chunks`` whose hash occurs more than once. No text is shuffled."""

    def chunk_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(chunker.chunks, texts.cast(pa.binary()).to_pylist()), _CHUNKS_TYPE
        )

    chunk_udf = batched_udf(
        chunk_texts, "array<struct<first: int, lines: int, hash: long>>"
    )
    chunks = checkpoint(
        docs.select(document_key().alias("key"), F.inline(chunk_udf(text_or_empty()))),
        "line-chunks",
    )
    duplicate_hashes = chunks.groupBy("hash").count().filter("count > 1")
    return (
        join_skewed_to_aggregate(chunks, duplicate_hashes, ["hash"], "left_semi")
        .groupBy("key")
        .agg(F.collect_set(F.struct("first", "lines")).alias("chunks"))
    )


def _find_first_occurrences(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each document's candidate chunks that are the first occurrence of their content.

    Grouping by content compares the exact bytes, and partial aggregation reduces a heavily
    duplicated chunk to one row per task.
    """

    def extract_chunks(found: Column) -> Column:
        def with_content(lines: Column, chunk: Column) -> Column:
            chunk_lines = F.slice(lines, chunk["first"] + 1, chunk["lines"])
            return F.struct(
                chunk.alias("chunk"), F.array_join(chunk_lines, "\n").alias("content")
            )

        contents = let(
            F.when(found.isNotNull(), _split_lines()),
            lambda lines: F.transform(
                found["chunks"], lambda chunk: with_content(lines, chunk)
            ),
        )
        return F.struct(document_key().alias("document"), contents.alias("contents"))

    return (
        join_results(
            docs.select("doc_id", "text"),
            document_key(),
            hint_shuffle_join(candidates),
            extract_chunks,
        )
        .select("document", F.inline_outer("contents"))
        .filter(F.col("chunk").isNotNull())
        .groupBy("content")
        .agg(F.min(F.struct("document", "chunk")).alias("earliest"))
        .groupBy(F.col("earliest.document").alias("key"))
        .agg(F.collect_list("earliest.chunk").alias("originals"))
    )


def _remove_duplicate_chunks(found: Column) -> Column:
    def line_indices(chunk: Column) -> Column:
        return F.sequence(chunk["first"], chunk["first"] + chunk["lines"] - 1)

    def build_record(lines: Column, removed_indices: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        deduped_text = F.array_join(
            F.transform(retained_indices, lambda i: lines[i]), "\n"
        )
        n_removed = F.zeroifnull(F.array_size(removed_indices))
        return F.struct(
            F.when(n_removed > 0, deduped_text).otherwise(F.col("text")).alias("text"),
            F.when(text_or_empty() == "", 0)
            .otherwise(F.size(lines))
            .cast("long")
            .alias("n_lines"),
            n_removed.cast("long").alias("n_lines_removed"),
        )

    duplicate_indices = F.array_distinct(
        F.flatten(F.transform(found["chunks"], line_indices))
    )
    return let(
        _split_lines(),
        lambda lines: let(
            duplicate_indices, lambda indices: build_record(lines, indices)
        ),
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")
