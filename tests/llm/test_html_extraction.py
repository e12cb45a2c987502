"""Test main-text extraction: HTML parsing, exact marginals and accuracy on held-out pages."""

from itertools import product
from random import Random

import numpy as np
import pytest

from rucklens.llm.dom import KIND_IDS, parse_pages
from rucklens.llm.html_extraction import extract_main_text, train_content_model
from rucklens.llm.tree_field import TreeField
from tests.llm.support import collect_by_doc_id, generate_text, table

PAGE_SCHEMA = "doc_id long, html string, main_text string"


def page(rng):
    """Generate a synthetic page and return its HTML and expected main text."""
    lines = [
        generate_text(rng, 4),
        *(generate_text(rng, rng.choice([1, 8, 40])) for _ in range(5)),
    ]
    article = f"<h1>{lines[0]}</h1>" + "".join(f"<p>{line}" for line in lines[1:4])
    article += f'<div class="ad">{generate_text(rng, 20)}</div><ul><li>{lines[4]}<li>{lines[5]}</ul>'
    menu = "".join(f'<li><a href="/">{generate_text(rng, 1)}</a>' for _ in range(4))
    comments = "".join(
        f"<div><p>{generate_text(rng, 60)}</div>" for _ in range(rng.randint(0, 9))
    )
    start_tag, end_tag = rng.choice([("article", "article"), ('div id="x7"', "div")])
    html = f"<ul>{menu}</ul><{start_tag}>{article}</{end_tag}><div id=comments>{comments}</div>"
    return f"{html}<footer>{generate_text(rng, 15)}</footer>", "\n".join(lines)


def pages(spark, seed, count):
    rng = Random(seed)
    return table(spark, PAGE_SCHEMA, [(doc_id, *page(rng)) for doc_id in range(count)])


@pytest.fixture(scope="module")
def model(spark):
    return train_content_model(pages(spark, 1, 80), max_training_pages=60)


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <b>b</b>c\n\t d<br>e<p>f</p>g", ["a bc d", "e", "f", "g"]),
        (
            "<p>&lt;i&gt; &amp;amp; &#233;&#xE9;&nbsp;x</p><p>&nbsp;</p>",
            ["<i> &amp; éé\xa0x"],
        ),
        ('<script>x="</p>"</script><STYLE>p{}</STYLE><!-- <p>no -->yes', ["yes"]),
        ('<a title="a > b" href=x>1 < 2</a>', ["1 < 2"]),
        (
            "<title>no</title><table><tr><td>a<td>b</table><p>cut off <a hre",
            ["a", "b", "cut off"],
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A�"]),
    ],
    ids=["blocks", "references", "unseen", "angles", "unclosed", "long numbers"],
)
def test_blocks_are_split_decoded_and_trimmed(html, blocks):
    assert list(filter(None, parse_pages([html]).texts)) == blocks


@pytest.mark.parametrize(
    "html, blocks",
    [
        ("<p>a <button>copy</button> b</p>c", ["copy", "a b", "c"]),
        ("<p>a <svg/> b <svg><path/></svg> c", ["a b c"]),
        ("<p>a <span hidden>x <span>y</span></span> b", ["x", "y", "a b"]),
        ("<p>a <label>never closed</p><p>b", ["never closed", "a", "b"]),
    ],
    ids=["button", "icons", "hidden span", "unclosed"],
)
def test_control_or_hidden_span_does_not_split_enclosing_block(html, blocks):
    assert list(filter(None, parse_pages([html]).texts)) == blocks


def test_marginals_match_brute_force_enumeration():
    trees = parse_pages(["<div><p>a<p>b</div><ul><li>c</ul>", "d"])
    rng = np.random.default_rng(1)
    n_nodes = len(trees.kind)
    field = TreeField(rng.normal(size=n_nodes), rng.normal(size=(len(KIND_IDS), 2, 2)))
    labellings = np.array(list(product((0, 1), repeat=n_nodes)))
    has_parent = trees.parent >= 0
    parent_labels = labellings[:, trees.parent[has_parent]]
    child_labels = labellings[:, has_parent]
    edge_scores = field.couplings[trees.kind[has_parent], parent_labels, child_labels]
    weights = np.exp(labellings @ field.weights + edge_scores.sum(axis=1))
    expected = weights @ labellings / weights.sum()
    assert field.marginals(trees, np.eye(n_nodes)) == pytest.approx(expected)


def test_extracts_exact_main_text_from_held_out_pages(spark, model):
    extracted = collect_by_doc_id(
        extract_main_text(pages(spark, 2, 60), model), "text", "main_text"
    )
    assert sum(text == expected for text, expected in extracted) >= 59


def test_handles_null_deeply_nested_long_and_duplicate_pages(spark, model):
    text = generate_text(Random(3), 40)
    nested_html = "<article>" + "<div>" * 20_000 + text
    long_html = "<article>" + f"<p>{text}" * 5_000
    input_rows = [
        (n, html, "stale")
        for n, html in enumerate([None, "", "<<>", nested_html, long_html, long_html])
    ]
    name_conflict_df = table(spark, "doc_id long, html string, TEXT string", input_rows)
    actual = collect_by_doc_id(extract_main_text(name_conflict_df, model), "text")
    assert actual[:2] == ["", ""] and actual[3:] == [
        text,
        *["\n".join([text] * 5_000)] * 2,
    ]
    assert extract_main_text(name_conflict_df.limit(0), model).collect() == []


def test_model_trained_without_labels_keeps_all_text(spark):
    unlabelled_df = table(spark, PAGE_SCHEMA, [(0, "<nav>a</nav><p>b", None)])
    extracted_df = extract_main_text(unlabelled_df, train_content_model(unlabelled_df))
    assert collect_by_doc_id(extracted_df, "text") == ["a\nb"]
