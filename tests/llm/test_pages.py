"""Main-text extraction tests. The synthetic pages were written independently of the training layouts."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tarnhouse.llm.pages import fit_extractor
from tarnhouse.llm.pages.dom import Forest
from tarnhouse.llm.pages.extraction import decode
from tarnhouse.llm.pages.markup import NodeKind
from tarnhouse.sources.datasets import load
from tests.llm.corpus import prose, add_conflicting_columns

TITLE, FIRST, SECOND, REMARK = (" ".join(prose(n, n).split()) for n in (6, 70, 45, 60))
BODY = f"<h1>{TITLE}</h1><p>{FIRST}<p>Yes.</p><p>{SECOND}</p>"
ARTICLE = f"{TITLE}\n{FIRST}\nYes.\n{SECOND}"
LINKS = "<ul>" + "<li><a href='/x'>Section</a></li>" * 5 + "</ul>"

LAYOUTS = {
    "bare": BODY,
    "semantic": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{BODY}</article>"
    f"<aside><p>{REMARK}</p></aside></main><footer>&copy; Site</footer>",
    "named divs": f"<div id=topMenu>{LINKS}</div><div class='cookie-notice'>We use cookies.</div>"
    f"<div class='post-body'>{BODY}</div><div class=sidebar><p>{REMARK}</div>"
    "<div id='footer'>All ours</div>",
    "unnamed divs": f"<div class=a1>{LINKS}</div><div class=b2>{BODY}</div>"
    f"<div class=c3>{LINKS}<p>Imprint and terms</p></div>",
    "long comments": f"<article>{BODY}</article><section id=comments><h3>Replies</h3>"
    + f"<article><p>{REMARK}</p></article>" * 6
    + "</section>",
    "furniture inside": f"<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p>"
    f"<div class='ad'>{REMARK}</div><p>Yes.<p>{SECOND}</p><form><label>Mail</label></form>"
    f"<div class=comments><p>{REMARK}</p></div></article>",
    "page in a form": f"<form><nav>{LINKS}</nav><div>{BODY}</div><footer>Site</footer></form>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td class=footer>Site</table>",
    "line breaks": f"<nav>{LINKS}</nav><div id=content>{ARTICLE.replace('\n', '<br>')}</div>",
}


@pytest.fixture(scope="module")
def extractor(spark, data_dir):
    return fit_extractor(
        add_conflicting_columns(load(spark, data_dir, "pages"), "page", "label")
    )


def extract_main_text(frame, extractor, pages):
    df = frame("name string, html string", *pages.items())
    return dict(df.select("name", extractor.main_text("html")).collect())


@pytest.mark.parametrize(
    "markup, lines",
    [
        ("a &amp;lt; <b>b</b>c&#x21;\n\t d&#" + "9" * 5000, ["a &lt; bc! d\ufffd"]),
        ("<script>'</p>'</SCRIPT>a<!-- <p>b --><style>p{}</style>c", ["ac"]),
        ("a<p title='>'>1 < 2", ["a", "1 < 2"]),
        ("<p>a<span hidden>b<p>c<svg/>d<button>e</button></i></div>", ["a", "cd"]),
        ("<div style='display: none'><div>a</div>b</div>c<div", ["c"]),
    ],
)
def test_parser_extracts_visible_text(markup, lines):
    assert [text for text in Forest.parse([markup]).texts if text] == lines


def test_decode_finds_highest_scoring_consistent_labelling():
    forest = Forest.parse(
        ["<div><p>a<p>b</div><ul><li>c<li><p>d</ul><div></div>", "<p>e</p>f"]
    )
    is_text = forest.kinds == NodeKind.TEXT
    labellings = []
    for text_labels in product([False, True], repeat=is_text.sum()):
        is_content = is_text.copy()
        is_content[is_text] = text_labels
        labellings.append(forest.subtree_sum(is_content) > 0)
    for log_odds in np.random.default_rng(0).normal(size=(200, len(is_text))):
        best = max(labellings, key=lambda mask: log_odds[mask].sum())
        assert decode(forest, log_odds).tolist() == best.tolist()


def test_extracts_article_from_unseen_layouts(frame, extractor):
    assert extract_main_text(frame, extractor, LAYOUTS) == dict.fromkeys(
        LAYOUTS, ARTICLE
    )


def test_extracts_edge_case_pages_without_truncation(frame, extractor):
    pages = {
        "null": None,
        "empty": "",
        "furniture": f"<nav>{LINKS}</nav><article></article><footer>Site</footer>",
        "tiny": f"<nav>{LINKS}</nav><article><p>A</p></article><footer>{REMARK}</footer>",
        "long": f"<nav>{LINKS}</nav><article>{f'<p>{FIRST}' * 5000}</article>",
        "deep": f"<article>{'<div>' * 5000}{FIRST}",
    }
    expected = ["", "", "", "A", "\n".join([FIRST] * 5000), FIRST]
    assert extract_main_text(frame, extractor, pages) == dict(zip(pages, expected))


def test_extracts_exact_text_from_held_out_pages(spark, data_root, extractor):
    pages = load(spark, f"{data_root}/sf0.1", "pages")
    for markup, text in pages.select("html", extractor.main_text("html")).collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        assert text == "\n".join(filter(None, lines))


def test_trains_on_synthetic_pages_when_corpus_is_empty(frame):
    extractor = fit_extractor(frame("html string"))
    assert extract_main_text(frame, extractor, {}) == {}
    assert extract_main_text(frame, extractor, LAYOUTS) == dict.fromkeys(
        LAYOUTS, ARTICLE
    )
