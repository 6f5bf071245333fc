"""Tests for main text extraction across HTML layouts. All pages are synthetic."""

from __future__ import annotations

import html
import random
import re
from collections import defaultdict
from xml.etree import ElementTree

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import make_prose, with_conflicting_columns
from tests.support import assert_same_rows
from tradegrain.llm import jobs, markup
from tradegrain.llm.extraction import extract, extract_main_text, group_by_tag_path
from tradegrain.llm.html_blocks import parse_page
from tradegrain.sources.literals import literal_table

FIRST, SECOND, THIRD = (f"{make_prose(n, 60)}." for n in range(3))
BODY = f"<p>{FIRST}<p>Short.<h2>More</h2><p>{SECOND}</p><ul><li>one<li>two</ul><blockquote><p>{THIRD}</blockquote>"
EXPECTED_TEXT = "\n".join(
    ["Title", FIRST, "Short.", "More", SECOND, "one", "two", THIRD]
)
MENU = "<ul>" + "<li><a href='/'>Some section</a></li>" * 30 + "</ul>"
HTML_FRAGMENTS = "<p>|</p>|<div>|<div class=x>|</div>|<h1>|<li>|<td>|<a href=x>|<svg>|<main>|<![x|<!--|&|<|a.|b".split(
    "|"
)
HTML_FRAGMENTS += [
    "<x-y>",
    "</x-y>",
    "<div class=menu>",
    "<article>",
    "<h2>",
    "Comments",
    "<span class=ad>",
    "</span>",
]
COOKIE_NOTICE = "We use cookies. By reading on, you agree."


def make_comments_html(css_class, count=5, length=40):
    return "".join(
        f"<div class='{css_class}'><div>reader {n}</div><p>{make_prose(-n, length)}.</p></div>"
        for n in range(count)
    )


LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header><h1>Title</h1>"
    f"<p>By someone</p></header>{BODY}<footer>Tags</footer></article><aside><p>{make_prose(9, 400)}</aside></main>",
    "class names": f"<div class='page has-sidebar'><div id='cookieBanner'>{COOKIE_NOTICE}</div><div class='post'>"
    f"<h1>Title</h1><div class='text'>{BODY}<div class='ad-slot'>{make_prose(8, 300)}</div></div></div>"
    f"<div id='comments'>{make_comments_html('c', 30, 80)}</div><form><p>{COOKIE_NOTICE}</p><button>Send</button></form></div>",
    "no hints": f"<div class='a'>{MENU}</div><div class='b'><p>{COOKIE_NOTICE}</p></div><div class='c'><div class='d'>"
    f"<h1>Title</h1>{BODY}</div><div class='e'><h3>About</h3><p>{make_prose(7, 30)}.</p>{MENU}</div></div>"
    f"<div class='f'>{make_comments_html('g', 12)}</div><div class='h'>All rights reserved.</div>",
    "bare divisions": f"<div>{MENU}</div><div><p>{COOKIE_NOTICE}</p></div><div><h1>Title</h1>{BODY}</div>"
    f"<div><h2>3 replies</h2>{make_comments_html('', 3)}</div><div><p>All rights reserved.</p></div>",
    "table": f"<table><tr><td>{MENU}<td><h1>Title</h1>{BODY}<td><p>{COOKIE_NOTICE}<tr><td>All rights reserved.</table>",
    "inset and hashed classes": f"<div class='f1'>{COOKIE_NOTICE}</div><div class='x-9ad3f'><h1>Title</h1>{BODY}"
    f"<div class='q7'><p>{make_prose(6, 25)}.</p></div></div><div class='k2'>{MENU * 9}</div>",
    "line breaks": f"<div>{COOKIE_NOTICE}</div><div><h1>Title</h1>{'<br><br>'.join(EXPECTED_TEXT.splitlines()[1:])}</div>{MENU}",
    "one form around all": f"<form><div class='menu'>{MENU}</div><div><h1>Title</h1>{BODY}</div></form>",
    "sections": f"<nav>{MENU}</nav><article><div><h1>Title</h1></div><section><p>{FIRST}<p>Short.</section><section>"
    f"<h2>More</h2><p>{SECOND}</p><ul><li>one<li>two</ul></section><div><blockquote>{THIRD}</blockquote></div>",
    "a wrapper named after its sidebar": f"<div>{MENU * 9}</div><div class='content-sidebar-wrap'><main>"
    f"<h1>Title</h1>{BODY}</main><div class='sidebar'><p>{make_prose(3, 400)}.</div></div>",
    "such a wrapper and no first heading": f"<div class='layout sidebar-right'><article><h2>Title</h2>{BODY}</article>",
    "an article that is open for comments": f"<article class='post comments-open'><h1>Title</h1>{BODY}"
    f"<div id='comments'>{make_comments_html('c', 30, 80)}</div></article>",
    "captioned comments in the article": f"<article><h1>Title</h1>{BODY}<section><h2>Comments (5)</h2>{make_comments_html('c')}",
    "captioned comments after it": f"<div><h1>Title</h1>{BODY}</div><div><h3>9 comments</h3>{f'<p>{COOKIE_NOTICE}' * 200}",
    "captioned teasers and adverts": f"<article><div>Advertisement</div><h1>Title</h1>{BODY}"
    f"<div><h3>Related articles</h3>{MENU}</div><div aria-label='Advertisement'><p>{make_prose(3, 20)}.</div></article>",
    "custom elements": f"<cookie-banner>{COOKIE_NOTICE}</cookie-banner><h1>Title</h1>{BODY}<site-footer>Bye.</site-footer>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert (
        extract(
            f"<html><head><title>Tab</title><style>p {{}}</style></head><body>{LAYOUTS[layout]}"
        )
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extraction_is_independent_of_nesting_depth(layout):
    assert (
        extract("<div>" * 5 + LAYOUTS[layout])
        == extract("<div>" * 500 + LAYOUTS[layout])
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    ("part", "kept"),
    [
        (
            "<section id='legal-background'><h2>Law</h2><p>It is old.</p></section>",
            ["Law", "It is old."],
        ),
        ("<div id='binary-search'><p>Halve it.</p></div>", ["Halve it."]),
        (
            "<section id='discussion'><h2>Discussion</h2><p>We were right.</section>",
            ["Discussion", "We were right."],
        ),
        (
            "<table><tr class='header'><th>Year<th>Logs<tr><td>2013<td>7</table>",
            ["Year", "Logs", "2013", "7"],
        ),
        ("<div class='callout'><p>Mind the bark.</p></div>", ["Mind the bark."]),
        (
            "<ul><li>plain<li><a href=x>a linked item</a></ul>",
            ["plain", "a linked item"],
        ),
        (
            "<p><span class='legal'>Section 3</span> says so.</p>",
            ["Section 3 says so."],
        ),
        ("<h2><span id='Navigation'>Navigation</span></h2>", ["Navigation"]),
        (
            "<pre><span class='comment'># a</span> <span class='comment'># b</span></pre>",
            ["# a # b"],
        ),
        (
            "<ins class='ad'>Buy logs.</ins> <span class='advert'><span>Buy</span> more.</span>",
            [],
        ),
        (
            "<p><a class='sponsored' href=x>Buy logs.</a></p><ins class='ad'><div>Buy more.</div></ins>",
            [],
        ),
        (
            f"<div id='related-posts'><p>{COOKIE_NOTICE}</p></div><div id='disqus_thread'><p>{COOKIE_NOTICE}</p></div>",
            [],
        ),
        (MENU * 3, []),
    ],
)
def test_keeps_content_and_drops_boilerplate_inside_article(part, kept):
    for tag in ("article", "div"):
        page = f"<nav>{MENU}</nav><{tag}><h1>Title</h1><p>{FIRST}</p>{part}<p>{SECOND}</p></{tag}>"
        assert extract(page).split("\n") == ["Title", FIRST, *kept, SECOND]
    assert extract(f"<article><p>{FIRST}</p>{part}</article>").split("\n") == [
        FIRST,
        *kept,
    ]


def test_tag_path_ratios_match_tree_traversal():
    rng = random.Random(1)
    expected = defaultdict(list)

    def build_subtree(parent, path):
        for _ in range(rng.randint(1, 4)):
            is_leaf = len(path) > 3 or rng.random() < 0.4
            segment = "p" if is_leaf else rng.choice(["div", "section"]), rng.choice(
                "xy"
            )
            child = ElementTree.SubElement(parent, segment[0], {"class": segment[1]})
            if is_leaf:
                child.text = make_prose(rng.random(), 20)
                expected[(*path, segment)].append((parent, child.text))
            else:
                build_subtree(child, (*path, segment))

    root = ElementTree.Element("main")
    for _ in range(10):
        build_subtree(root, ())
    actual = group_by_tag_path(
        parse_page(ElementTree.tostring(root, "unicode")), defaultdict(float)
    )
    for path, leaves in zip(actual, expected.values(), strict=True):
        text, num_parents = "".join(text for _, text in leaves), len(dict(leaves))
        punct_score = text.count(".") + len(text) / 200
        assert path.ratios == pytest.approx(
            (len(text), punct_score, len(text) / num_parents, punct_score / num_parents)
        )


def test_ratios_extract_most_articles_without_markup_hints(medium_dir, monkeypatch):
    pages = pd.read_parquet(f"{medium_dir}/pages.parquet")["html"]
    baseline = pages.map(extract)
    monkeypatch.setattr(
        markup, "markup_weights", lambda page: dict.fromkeys(page.elements, 1.0)
    )
    monkeypatch.setattr(markup, "marks_article", lambda element: False)
    assert (pages.map(extract) == baseline).mean() >= 0.9


def test_handles_entities_whitespace_and_inline_markup():
    page = "<p> a&amp;b&nbsp;&#x41;\n\t<b>bo</b>ld <a href=x>link</a> &lt;p&gt;.<!-- no --><script>'</p>'</script>"
    page += "<br>next<p hidden>no<p><span style='display: none'>no</span>last"
    assert extract(page) == "a&b A bold link <p>.\nnext\nlast"


def test_keeps_custom_elements_and_captions_in_main_text():
    page = "<h1>Title</h1><p><time-ago>Today</time-ago> it rained.<h2>Comments</h2><p>Code needs few.<p>Advertisement"
    assert (
        extract(page)
        == "Title\nToday it rained.\nComments\nCode needs few.\nAdvertisement"
    )


def test_comments_only_page_returns_empty_text():
    assert (
        extract(f"<div id='comments'>{f'<article><p>{FIRST}</article>' * 3}</div>")
        == ""
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_returns_normalized_text(fragments):
    text = extract("".join(fragments))
    assert not text or all(
        line == " ".join(line.split()) != "" for line in text.split("\n")
    )


def test_handles_edge_case_pages(spark):
    lines = [f"Line {n}, with some words." for n in range(20_000)]
    pages = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><footer>Bye.</footer>": "",
        "plain text": "plain text",
    }
    pages |= {
        "<p>".join(["", *lines]): "\n".join(lines),
        "<div>" * 5000 + "Deep.": "Deep.",
    }
    df = with_conflicting_columns(
        literal_table(spark, zip([*pages] * 2), "html string")
    )
    assert_same_rows(df.select("html", extract_main_text("html")), [*pages.items()] * 2)
    assert df.limit(0).select(extract_main_text("html")).collect() == []


def test_corpus_extraction_matches_article_elements(spark, medium_dir):
    expected = []
    for page in pd.read_parquet(f"{medium_dir}/pages.parquet").itertuples():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(jobs.article_texts(spark, medium_dir), expected)
