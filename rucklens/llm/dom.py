"""Parse web pages into block-level DOM trees, tolerating the missing end tags of real-world HTML.

Inline markup creates no nodes. The text between two block boundaries is a leaf. A control or hidden
span inside that text gets its own node, and the surrounding text remains a single block.
"""

import re
from collections import Counter
from collections.abc import Iterable
from html import unescape
from typing import NamedTuple

import numpy as np

#: The HTML tags for each node kind. All other tags are inline.
TAGS_BY_KIND = {
    "text": "",
    "page": "",
    "article": "article main",
    "section": "div section center details hgroup",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p pre blockquote summary",
    "list": "ul ol dl table thead tbody tfoot tr figure",
    "item": "li dt dd td th caption figcaption",
    "header": "header",
    "margin": "nav aside footer menu address dialog",
    "form": "form fieldset",
    "control": "button label select noscript template svg iframe object video audio canvas",
}
KIND_IDS = {name: kind_id for kind_id, name in enumerate(TAGS_BY_KIND)}

#: Bit flags for a node's ``hints``, inferred from keywords in its class, id or role.
CONTENT, FURNITURE, HEADER, HIDDEN = 1, 2, 4, 8
_HINT_WORDS = {
    CONTENT: "article body content entry main post prose story text",
    FURNITURE: """ad ads adsense advert advertisement advertising alert author banner bio bottom
        breadcrumb breadcrumbs byline comment comments consent cookie cookies copyright crumbs cta
        dialog disclaimer discussion disqus feedback foot footer gdpr legal login menu meta modal
        nav navbar navigation newsletter notice overlay pager pagination popular popup promo rail
        recommended related replies reply respond responses search share sharing side sidebar
        signup skip social sponsor sponsored subscribe tags teaser toolbar topbar trending widget
        aside complementary contentinfo""",
    HEADER: "head header masthead logo brand",
    HIDDEN: "hidden",
}

_KIND_BY_TAG = {
    tag: KIND_IDS[name] for name, tags in TAGS_BY_KIND.items() for tag in tags.split()
}
_HINT_BY_WORD = {
    word: hint for hint, words in _HINT_WORDS.items() for word in words.split()
}
_HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_PROSE_TAGS = {"p", "li", "td", "blockquote", *_HEADING_TAGS}

# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    **dict.fromkeys(("p", *_HEADING_TAGS), _HEADING_TAGS),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_HINT_ATTRIBUTES = ("class", "id", "role", "itemprop")
_STATE_MODIFIER_PATTERN = re.compile(r"\b(?:has|no|with|without)[-_]\w+")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=\d{9})0*(\d{1,8})\d*")


class DomTrees(NamedTuple):
    """The nodes of a batch of pages in document order; the subtree of ``i`` is ``i:end[i]``."""

    page: np.ndarray
    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    hints: np.ndarray
    chars: np.ndarray
    link_chars: np.ndarray
    end: np.ndarray
    texts: list[str]


def parse_pages(pages: Iterable[str]) -> DomTrees:
    """Parse each page into a tree rooted at a ``page`` node whose parent is -1."""
    nodes: list[list[int]] = []
    texts: list[str] = []
    for page_idx, html in enumerate(pages):
        _PageParser(page_idx, nodes, texts).read(html)
    columns = np.array(nodes, np.int64).reshape(-1, len(DomTrees._fields) - 1).T
    return DomTrees(*np.ascontiguousarray(columns), texts)


class _PageParser:
    """Parser that appends one page's nodes and their texts to shared lists."""

    def __init__(self, page: int, nodes: list[list[int]], texts: list[str]) -> None:
        self._page = page
        self._nodes = nodes
        self._texts = texts
        self._open: list[tuple[str, int]] = []
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []
        self._pending_links = 0
        self._interrupted: dict[int, tuple[list[str], int]] = {}
        self._link_depth = 0

    def read(self, html: str) -> None:
        self._push("", KIND_IDS["page"], 0)
        position = 0
        for markup in _MARKUP_PATTERN.finditer(html):
            if markup.start() > position:
                self._characters(html[position : markup.start()])
            position = markup.end()
            _, closing, tag, attributes = markup.groups()
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._characters(html[position:])
        self._end_tag("")

    def _characters(self, text: str) -> None:
        if "&" in text:
            text = unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self._pending.append(text)
        if self._link_depth:
            self._pending_links += len(text)

    def _start_tag(self, tag: str, attributes: str) -> None:
        kind = _KIND_BY_TAG.get(tag)
        if kind == KIND_IDS["control"]:
            if not attributes.endswith("/"):
                self._interrupt(tag, kind, _parse_hints(attributes))
        elif kind is not None:
            self._end_block()
            implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
            while self._open[-1][0] == "p" or self._open[-1][0] in implied_end_tags:
                self._pop()
            self._push(tag, kind, _parse_hints(attributes))
        elif tag == "a":
            self._link_depth = len(self._open) * ("href" in attributes.lower())
        elif tag in ("br", "hr"):
            self._end_block()
        elif tag == "span":
            hints = _parse_hints(attributes)
            in_prose = self._open[-1][0] in _PROSE_TAGS
            if hints & HIDDEN:
                self._interrupt(tag, KIND_IDS["section"], hints)
            elif not in_prose and (hints & FURNITURE or self._open_tags[tag]):
                # Outside prose, treat a boilerplate span and its nested spans as blocks.
                self._end_block()
                self._push(tag, KIND_IDS["section"], hints)

    def _end_tag(self, tag: str) -> None:
        if self._open_tags.get(tag):
            while self._pop() != tag:
                pass
        elif tag == "a":
            self._link_depth = 0
        elif tag == "p":
            self._end_block()

    def _end_block(self) -> None:
        if self._pending:
            # Split as bytes to collapse HTML whitespace while preserving non-breaking spaces.
            text = b" ".join("".join(self._pending).encode().split()).decode()
            if text and not text.isspace():
                self._add(
                    KIND_IDS["text"], 0, text, min(self._pending_links, len(text))
                )
            self._pending, self._pending_links = [], 0

    def _add(self, kind: int, hints: int, text: str = "", link_chars: int = 0) -> int:
        node, depth = len(self._nodes), len(self._open)
        parent = self._open[-1][1] if depth else -1
        end = node + 1
        self._nodes.append(
            [self._page, parent, depth, kind, hints, len(text), link_chars, end]
        )
        self._texts.append(text)
        return node

    def _push(self, tag: str, kind: int, hints: int) -> None:
        self._open.append((tag, self._add(kind, hints)))
        self._open_tags[tag] += 1

    def _interrupt(self, tag: str, kind: int, hints: int) -> None:
        """Open an element, saving the pending text buffer to be restored when it closes."""
        self._interrupted[len(self._nodes)] = self._pending, self._pending_links
        self._pending, self._pending_links = [], 0
        self._push(tag, kind, hints)

    def _pop(self) -> str:
        self._end_block()
        tag, node = self._open.pop()
        if node in self._interrupted:
            self._pending, self._pending_links = self._interrupted.pop(node)
        self._open_tags[tag] -= 1
        self._nodes[node][-1] = len(self._nodes)
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag


def _parse_hints(attributes: str) -> int:
    hints = 0
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        name = name.lower()
        if name in _HINT_ATTRIBUTES:
            for word in _NAME_TOKEN_PATTERN.findall(
                _STATE_MODIFIER_PATTERN.sub("", value)
            ):
                hints |= _HINT_BY_WORD.get(word.lower(), 0)
        elif name == "hidden" or name == "aria-hidden" and "true" in value:
            hints |= HIDDEN
        elif name == "style" and _HIDDEN_STYLE_PATTERN.search(value):
            hints |= HIDDEN
    return hints
