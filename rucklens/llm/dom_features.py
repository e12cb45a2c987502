"""Per-node features for the content model, based on markup, text and position in the page."""

import numpy as np

from rucklens.llm.dom import CONTENT, FURNITURE, HEADER, HIDDEN, KIND_IDS, DomTrees

_LINK_DENSITY_THRESHOLD = 0.5
_SHORT_TEXT_CHARS = 40

# The headline's section expands up the tree until it contains this many characters of body text.
_MIN_SECTION_CHARS = 120


def node_features(trees: DomTrees) -> np.ndarray:
    """Return one feature row per node. Text and element nodes get separate columns and weights."""
    is_text = trees.kind == KIND_IDS["text"]
    chars = _subtree_sums(trees, trees.chars)
    link_chars = _subtree_sums(trees, trees.link_chars)
    link_density = link_chars / np.maximum(chars, 1)
    in_article = _in_marked_subtree(trees, trees.kind == KIND_IDS["article"])
    has_content_hint = trees.hints & (CONTENT | FURNITURE) == CONTENT
    is_hidden_or_control = _in_marked_subtree(
        trees, (trees.kind == KIND_IDS["control"]) | (trees.hints & HIDDEN > 0)
    )

    has_boilerplate_markup = _is_kind(trees, "margin", "form") | (
        trees.hints & FURNITURE > 0
    )
    is_header = (trees.kind == KIND_IDS["header"]) | (trees.hints & HEADER > 0)
    is_site_header = (
        is_header & ~in_article & ~_in_marked_subtree(trees, has_content_hint)
    )
    is_headline = _find_headline(
        trees,
        chars - link_chars,
        _in_marked_subtree(trees, has_boilerplate_markup | is_site_header)
        | is_hidden_or_control,
    )
    has_headline = _subtree_sums(trees, is_headline) > 0
    in_headline = _in_marked_subtree(trees, is_headline)

    # A form or "sidebar" containing the headline and most of the text is a wrapper, not boilerplate.
    is_page_wrapper = has_headline & (2 * chars > _page_sums(trees, trees.chars))
    in_boilerplate = (
        _in_marked_subtree(
            trees, (has_boilerplate_markup | is_site_header) & ~is_page_wrapper
        )
        | is_hidden_or_control
    )
    plain_chars = (trees.chars - trees.link_chars) * ~in_boilerplate

    container = _nearest_containers(trees)
    direct_chars = np.bincount(container, plain_chars * ~in_headline, len(plain_chars))
    is_headline_section = _find_headline_section(
        trees, has_headline, plain_chars * ~in_headline
    )
    in_section = _in_marked_subtree(trees, is_headline_section)
    is_densest = _page_argmax_mask(
        trees, direct_chars * (1 + 3 * in_section), direct_chars > 0
    )
    in_densest = _in_marked_subtree(trees, is_densest)
    # Teasers and comments are marked up as articles too.
    has_main_content = has_headline | (_subtree_sums(trees, is_densest) > 0)
    in_main_article = _in_marked_subtree(
        trees, (trees.kind == KIND_IDS["article"]) & has_main_content
    )
    headlines_seen = np.cumsum(is_headline)
    before_headline = (
        headlines_seen < headlines_seen[trees.end[_root_indices(trees)] - 1]
    )
    after_headline = ~before_headline & ~in_headline & (plain_chars > 0)
    is_lead_block = _page_argmax_mask(
        trees, np.minimum(plain_chars, _SHORT_TEXT_CHARS), after_headline & in_section
    )
    is_lead_container = np.bincount(container, is_lead_block, len(plain_chars)) > 0

    def is_outside(in_region: np.ndarray) -> np.ndarray:
        """Flag subtrees with none of the region's non-boilerplate nodes, on pages that have any."""
        eligible = in_region & ~in_boilerplate
        return (_page_sums(trees, eligible) > 0) & (_subtree_sums(trees, eligible) == 0)

    shared_features = np.column_stack(
        [
            in_boilerplate,
            is_hidden_or_control,
            in_main_article & ~in_boilerplate,
            is_outside(in_main_article),
            _in_marked_subtree(
                trees, (trees.kind == KIND_IDS["article"]) & ~has_main_content
            ),
            _in_marked_subtree(trees, has_content_hint) & ~in_boilerplate,
            _in_marked_subtree(trees, is_header) & ~in_headline & ~has_headline,
            in_headline | has_headline,
            before_headline & ~has_headline,
            in_section & ~in_boilerplate,
            is_outside(in_section),
            in_densest & ~in_boilerplate,
            is_outside(in_densest),
            is_densest[container] & ~in_boilerplate,
            is_lead_container[container] & ~in_boilerplate,
            _subtree_sums(trees, is_lead_container) > 0,
            _in_marked_subtree(trees, _has_same_size_sibling(trees) & ~has_headline),
            (container == np.arange(len(container)))
            & (link_chars > 0)
            & ~is_densest
            & ~has_headline,
            link_density,
            link_density > _LINK_DENSITY_THRESHOLD,
            chars == 0,
            chars < _SHORT_TEXT_CHARS,
            np.log1p(np.minimum(chars, 1000)) / 7,
            _subtree_sums(trees, plain_chars)
            / np.maximum(_page_sums(trees, plain_chars), 1),
        ]
    )
    kind_one_hot = trees.kind[:, None] == np.arange(len(KIND_IDS))
    return np.hstack(
        [
            kind_one_hot,
            shared_features * is_text[:, None],
            shared_features * ~is_text[:, None],
        ]
    )


def _is_kind(trees: DomTrees, *kinds: str) -> np.ndarray:
    return np.isin(trees.kind, [KIND_IDS[kind] for kind in kinds])


def _root_indices(trees: DomTrees) -> np.ndarray:
    return np.flatnonzero(trees.parent < 0)[trees.page]


def _subtree_sums(trees: DomTrees, values: np.ndarray) -> np.ndarray:
    prefix_sums = np.concatenate([[0], np.cumsum(values)])
    return prefix_sums[trees.end] - prefix_sums[:-1]


def _page_sums(trees: DomTrees, values: np.ndarray) -> np.ndarray:
    return np.bincount(trees.page, values)[trees.page]


def _in_marked_subtree(trees: DomTrees, marked: np.ndarray) -> np.ndarray:
    """Return whether each node is marked or has a marked ancestor."""
    end_counts = np.bincount(trees.end[marked], minlength=len(marked) + 1)[:-1]
    return np.cumsum(marked - end_counts) > 0


def _page_argmax_mask(
    trees: DomTrees, scores: np.ndarray, eligible: np.ndarray
) -> np.ndarray:
    """Flag each page's highest-scoring eligible node, breaking ties by document order."""
    nodes = np.flatnonzero(eligible)
    nodes = nodes[np.argsort(-scores[nodes], kind="stable")]
    mask = np.zeros(len(scores), bool)
    mask[nodes[np.unique(trees.page[nodes], return_index=True)[1]]] = True
    return mask


def _find_headline(
    trees: DomTrees, non_link_chars: np.ndarray, in_boilerplate: np.ndarray
) -> np.ndarray:
    """Flag the longest non-link ``h1`` outside boilerplate, falling back to the first heading."""
    is_title = trees.kind == KIND_IDS["title"]
    scores = is_title * (2 + np.minimum(non_link_chars, 30) / 30) - 4 * in_boilerplate
    return _page_argmax_mask(
        trees,
        scores,
        (non_link_chars > 0)
        & (is_title | _is_kind(trees, "heading") & ~in_boilerplate),
    )


def _find_headline_section(
    trees: DomTrees, has_headline: np.ndarray, body_chars: np.ndarray
) -> np.ndarray:
    """Flag the headline's nearest ancestor that contains enough body text."""
    min_chars = np.clip(_page_sums(trees, body_chars) / 4, 1, _MIN_SECTION_CHARS)
    return _page_argmax_mask(
        trees,
        trees.depth,
        has_headline & (_subtree_sums(trees, body_chars) >= min_chars),
    )


def _has_same_size_sibling(trees: DomTrees) -> np.ndarray:
    """Flag adjacent sibling containers with equal node counts, typical of comments and teasers."""
    sizes = trees.end - np.arange(len(trees.end))
    is_container = _is_kind(trees, "section", "article") & (sizes > 3)
    containers = np.flatnonzero(is_container & (trees.end < len(sizes)))
    next_nodes = trees.end[containers]
    is_match = (trees.parent[next_nodes] == trees.parent[containers]) & (
        sizes[next_nodes] == sizes[containers]
    )
    mask = np.zeros(len(sizes), bool)
    mask[containers[is_match]] = mask[next_nodes[is_match]] = True
    return mask


def _nearest_containers(trees: DomTrees) -> np.ndarray:
    """Return the index of each node's nearest ancestor-or-self that is a container of paragraphs."""
    nodes = np.arange(len(trees.kind))
    block_counts = _subtree_sums(trees, trees.kind == KIND_IDS["text"])
    is_text_wrapper = (trees.kind == KIND_IDS["section"]) & (trees.end - nodes <= 2)
    is_simple_item = (trees.kind == KIND_IDS["item"]) & (block_counts <= 1)
    is_paragraph_like = (
        _is_kind(trees, "text", "title", "heading", "paragraph", "list")
        | is_text_wrapper
        | is_simple_item
    )
    container = np.where(is_paragraph_like, trees.parent, nodes)
    while np.any(is_paragraph_like[container]):
        container = container[container]
    return container
