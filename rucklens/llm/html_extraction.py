"""Main text extraction from web pages using a graphical model over their DOM trees.

Each text block is classified as content or boilerplate, and an element is content if it contains
any. The model learns both feature weights and parent-child label dependencies from labelled pages.
A one-word paragraph is thus kept with its article, and a long comment is dropped with its section.
"""

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rucklens.llm import arrays
from rucklens.llm.dom import KIND_IDS, DomTrees, parse_pages
from rucklens.llm.dom_features import node_features
from rucklens.llm.frames import text_or_empty, with_struct_fields
from rucklens.llm.tree_field import TreeField


def train_content_model(
    labelled_pages: DataFrame, max_training_pages: int = 1000
) -> TreeField:
    """Fit the model on up to ``max_training_pages`` pages, sampled by content hash.

    ``main_text`` is the expected output, one block per line; rows where it is null are skipped as
    unlabelled. If there are no labelled pages, the model keeps all visible text.
    """
    sample = (
        labelled_pages.filter(F.col("main_text").isNotNull())
        .select(text_or_empty("html").alias("html"), "main_text")
        .orderBy(F.xxhash64("html", "main_text"))
        .limit(max_training_pages)
        .collect()
    )
    trees = parse_pages([row.html for row in sample] or [""])
    labels = _label_nodes(trees, [row.main_text for row in sample])
    fit = TreeField.fit if sample else partial(TreeField.fit, steps=0)
    return fit(trees, node_features(trees), labels)


def extract_main_text(
    pages: DataFrame, model: TreeField, min_marginal: float = 0.5
) -> DataFrame:
    """Add ``text``: the blocks of ``html`` whose content probability is at least ``min_marginal``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines in document order; ``<br>`` ends a block. Also adds ``n_blocks`` (the page total)
    and ``n_blocks_kept``. Null or empty HTML yields empty text. Each page is parsed in full and
    independently, even if deeply nested or malformed, so no shuffle is required. Duplicate rows get
    the same result, and empty input yields empty output. Input columns are preserved unless an
    output column has the same name.
    """
    extract_udf = arrays.batched_udf(
        partial(_extract_batch, model, min_marginal),
        "text string, n_blocks long, n_blocks_kept long",
    )
    return with_struct_fields(pages, extract_udf(text_or_empty("html")))


def _extract_batch(model: TreeField, min_marginal: float, html: pa.Array) -> pa.Array:
    trees = parse_pages(html.to_pylist())
    is_block = trees.kind == KIND_IDS["text"]
    is_content = model.marginals(trees, node_features(trees)) >= min_marginal
    content_blocks: list[list[str]] = [[] for _ in range(len(html))]
    for node in np.flatnonzero(is_block & is_content):
        content_blocks[trees.page[node]].append(trees.texts[node])
    return pa.StructArray.from_arrays(
        [
            pa.array(map("\n".join, content_blocks), pa.string()),
            np.bincount(trees.page[is_block], minlength=len(html)),
            pa.array(map(len, content_blocks), pa.int64()),
        ],
        ["text", "n_blocks", "n_blocks_kept"],
    )


def _label_nodes(trees: DomTrees, main_texts: list[str]) -> np.ndarray:
    """Assign label 1 to blocks that match a line of their page's main text, and to their ancestors.

    If a line occurs more often in the page than in its main text, the blocks with the fewest link
    characters are matched first.
    """
    line_counts = [Counter(main_text.split("\n")) for main_text in main_texts]
    is_content = np.zeros(len(trees.kind), bool)
    blocks = np.flatnonzero(trees.kind == KIND_IDS["text"])
    for node in blocks[np.argsort(trees.link_chars[blocks], kind="stable")]:
        remaining = line_counts[trees.page[node]]
        text = trees.texts[node]
        is_content[node] = remaining[text] > 0
        remaining[text] -= 1
    prefix_sums = arrays.sizes_to_offsets(is_content)
    return (prefix_sums[trees.end] > prefix_sums[:-1]).astype(np.int64)
