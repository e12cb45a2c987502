"""Find and replace text spans, stored as arrays of structs, using only built-in Spark functions.

``start`` (inclusive) and ``end`` (exclusive) are zero-based code point offsets. The text is never
rescanned per span, so runtime is roughly linear even for long texts with many spans.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from rucklens.llm.frames import let

_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 16
_SCAN_BLOCK_SIZE = 128


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches, each with ``start``, ``end`` and ``value``.

    ``before`` and ``after`` hold short context windows, truncated at the adjacent matches.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            return F.struct(
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                F.right(gaps[index], F.lit(_CONTEXT_BEFORE)).alias("before"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_AFTER)).alias("after"),
            )

        deltas = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(_prefix_scan(deltas, add), build_span)

    def matches_to_spans(values: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(values, gaps))
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), matches_to_spans)


def with_max_preceding_end(spans: Column) -> Column:
    """Add ``reached``, the maximum end of all preceding spans, to each of the sorted ``spans``."""

    def annotate(items: Column) -> Column:
        ends = F.array_prepend(items["end"], 0)
        max_ends = F.slice(_prefix_scan(ends, F.greatest), 1, F.size(items))
        return F.zip_with(
            items, max_ends, lambda span, end: span.withField("reached", end)
        )

    return let(spans, annotate)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace the sorted ``spans`` in ``text``.

    Overlapping spans are merged and use the first span's replacement.
    """

    def rebuild_text(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(span: Column) -> Column:
            return F.concat(
                slice_text(span["reached"], span["start"]), replacement(span)
            )

        first_spans = F.filter(
            with_max_preceding_end(spans), lambda span: span["start"] >= span["reached"]
        )
        suffix = slice_text(F.array_max(spans["end"]), F.size(characters))
        return F.concat(
            F.array_join(F.transform(first_spans, build_segment), ""), suffix
        )

    return F.when(F.size(spans) > 0, let(F.split(text, ""), rebuild_text)).otherwise(
        text
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an integer array with ``combine``, starting from 0.

    Each append copies the array, so the scan runs within small blocks and over their totals.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_next(acc: Column, item: Column) -> Column:
            return F.array_append(acc, combine(F.element_at(acc, -1), item))

        return F.aggregate(items, F.array(initial), append_next)

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE)
        )

    def reduce_block(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda acc, item: combine(acc, item))

    def scan_blocks(blocks: Column) -> Column:
        prefixes = F.slice(
            scan(F.transform(blocks, reduce_block), F.lit(0)), 1, F.size(blocks)
        )
        return F.zip_with(
            blocks,
            prefixes,
            lambda block, prefix: F.slice(scan(block, prefix), 2, _SCAN_BLOCK_SIZE),
        )

    return F.flatten(let(let(values, split_into_blocks), scan_blocks))
