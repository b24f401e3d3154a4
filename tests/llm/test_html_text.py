"""Test main text extraction on synthetic pages with known article content."""

from __future__ import annotations

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislestats.llm.html_text import (
    DensityTree,
    composite_density,
    extract_main_text,
    extract_article_text,
)
from aislestats.llm.html_tree import parse_page
from aislestats.llm.jobs import page_texts
from tests.llm.corpus import random_text, read_rows
from tests.support import collect_rows

BLOCKS = [
    random_text(6, 0),
    random_text(60, 1),
    random_text(3, 2),
    random_text(90, 3),
    random_text(45, 4),
]
TITLE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = [f"<p>{block}</p>" for block in BLOCKS[1:]]
STORY = TITLE + "".join(PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{random_text(3, n)}</a>' for n in range(10, 18))
    + "</ul>"
)
NOTICE = random_text(25, 20)
ASIDE = f"<p>{random_text(55, 22)}</p>"
COMMENTS = "".join(
    f'<div><a href="/reader">reader</a><p>{random_text(num_words, num_words)}</p></div>'
    for num_words in (20, 30, 25)
)
LONG_COMMENT = f"<p>{random_text(400, 30)}</p>" * 2
HTML_FRAGMENTS = "< > </ <![ <!-- --> & &#x; x <p> </p> <a> <td> <li> </div>".split()

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{STORY}
        <footer>{NOTICE}</footer></article><aside><p>{NOTICE}</p></aside></main>
        <form><label>{NOTICE}</label><input></form><footer>{NOTICE}</footer>""",
    "named": f"""<div class="page has-sidebar"><div id="topMenu">{LINKS}</div>
        <div class="cookie-notice">{NOTICE}</div><div class="post">{STORY}</div>
        <div id="comments">{LONG_COMMENT}</div><div class="sidebar">{LONG_COMMENT}</div></div>""",
    "nameless": f"""<div>{LINKS}</div><div>{NOTICE}</div><div><div>{STORY}</div><div>{LINKS}</div>
        <div>{COMMENTS}</div></div><div>{NOTICE}</div>""",
    "long nameless comments": f"""<div class="k1"><div class="k2">{STORY}</div><div class="k3">
        <h3>2 answers</h3>{f'<div class="k4"><b>reader</b>{LONG_COMMENT}</div>' * 2}</div></div>""",
    "grid": f"""<h2>Site</h2><div class="row"><div class="col">{STORY}</div></div>
        <div class="row"><div class="col"><p>{random_text(10, 21)}</p></div></div>""",
    "table": f"""<table><tr><td colspan=2>{NOTICE}<tr><td>{LINKS}<td>{STORY}<tr><td>{NOTICE}
        </table>""",
    "line breaks": f"<div>{LINKS}</div><div>{'<br><br>'.join(BLOCKS)}</div><div>{NOTICE}</div>",
    "sections": f"""<div>{LINKS}</div><div>{TITLE}<section>{"".join(PARAGRAPHS[:1])}</section>
        <div class="advert">{NOTICE}</div><section>{"".join(PARAGRAPHS[1:])}</section></div>""",
    "interrupted": f"""<article><header>{TITLE}</header>{PARAGRAPHS[0]}<div>{LINKS}</div>
        <div class="ad-slot">{NOTICE}</div><p hidden>{NOTICE}</p><script>a = "<p>b</p>"</script>
        {"".join(PARAGRAPHS[1:])}<section class="comments">{COMMENTS}</section></article>""",
    "wrapped in a form": f"<form><div>{LINKS}</div><div>{STORY}</div></form>",
    "one box per paragraph": f"""<div>{LINKS}</div><div>{TITLE}
        {"".join(f'<div class="text">{paragraph}</div>' for paragraph in PARAGRAPHS)}</div>""",
    "left open": f"<div>{LINKS}</div><div>{TITLE}<p><b>" + "<p><i>".join(BLOCKS[1:]),
    "deep": "<div>" * 5_000 + STORY,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    head = (
        "<!DOCTYPE html><html><head><title>Site</title><style>p {}</style></head><body>"
    )
    assert extract_article_text(head + LAYOUTS[layout]).split("\n") == BLOCKS


def test_handles_block_elements_entities_and_whitespace():
    page = (
        "<article><h2> Fish &amp;\n chips </h2>loose<p>a<b>b</b> <a href=x>c</a>&#8364;&lt;p&gt;"
        "<!-- note --></p>after<ul><li>one<li>two</ul><table><tr><td>x<td>y</table><pre>p\n q</pre>"
    )
    expected = [
        "Fish & chips",
        "loose",
        "ab c€<p>",
        "after",
        "one",
        "two",
        "x",
        "y",
        "p q",
    ]
    assert extract_article_text(page).split("\n") == expected


def test_density_matches_formula_and_is_zero_for_link_only_nodes():
    base = math.log(100 / 80 * 20 + 0.3 * 100 + math.e)
    assert composite_density(100, 4, 20, 1, 0.3) == pytest.approx(
        25 * math.log(5 * 4, base)
    )
    assert (
        composite_density(30, 3, 30, 3, 0.3) == composite_density(0, 0, 0, 0, 0.3) == 0
    )


def test_threshold_is_min_density_between_core_and_body():
    nodes = parse_page(f"<div>{LINKS}</div><main>{STORY}</main>")
    tree = DensityTree(nodes)
    assert (
        tree.core.tag == "main" and tree.threshold == tree.density[0] > tree.density[1]
    )


@pytest.mark.parametrize("tag", ["article", "div"])
def test_extracts_single_paragraph_surrounded_by_boilerplate(tag):
    notices = f"<div>{NOTICE}</div>" * 2
    page = f"{notices}<{tag}>{TITLE}{PARAGRAPHS[2]}</{tag}>{notices}"
    assert extract_article_text(page) == f"{BLOCKS[0]}\n{BLOCKS[3]}"


@pytest.mark.parametrize(
    ("before", "after"),
    [
        (ASIDE, ""),
        ("", ASIDE + LINKS),
        ("", f'<h4><a href="/next">Next story</a></h4>{ASIDE}'),
        ("", f"<b>reader</b>{ASIDE}"),
    ],
    ids=["notice", "sidebar", "teaser", "lone comment"],
)
def test_short_article_excludes_unlabelled_siblings(before, after):
    page = f"<div>{before}</div><div>{TITLE}{PARAGRAPHS[0]}</div><div>{after}</div>{LINKS * 3}"
    assert extract_article_text(page).split("\n") == BLOCKS[:2]


def test_keeps_all_sections_with_their_own_headings():
    sections = [
        f"{TITLE}{PARAGRAPHS[0]}",
        f"<h1>{BLOCKS[2]}</h1>{''.join(PARAGRAPHS[2:])}",
    ]
    assert (
        extract_article_text(
            "".join(f"<section>{s}</section>" for s in sections)
        ).split("\n")
        == BLOCKS
    )


def test_page_without_article_returns_empty_text():
    assert (
        extract_article_text(
            f"<nav>{LINKS}</nav><div>{LINKS}</div><footer>{NOTICE}</footer>"
        )
        == ""
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert all(
        line == line.strip()
        for line in extract_article_text("".join(fragments)).split("\n")
    )


def test_handles_edge_case_pages_duplicates_and_column_collisions(documents):
    long_page = f"<article>{PARAGRAPHS[0] * 5_000}</article>"
    records = [
        (1, None),
        (2, ""),
        (3, "&#" + "9" * 5_000 + ";"),
        (4, long_page),
        (4, long_page),
    ]
    pages = documents(records, "nodes").selectExpr("*", "text AS html")
    actual = [
        text for _, text in collect_rows(extract_main_text(pages), "doc_id", "text")
    ]
    assert actual == ["", "", "\ufffd", *["\n".join([BLOCKS[1]] * 5_000)] * 2]
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_sample_page_text_matches_article_element(spark, sample_dir):
    expected = []
    for page_id, url, page in read_rows(sample_dir, "pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert collect_rows(page_texts(spark, sample_dir)) == sorted(expected)
