"""Tests for main-text extraction across page layouts. All pages are synthetic."""

from __future__ import annotations

import html
import math
import re
import statistics

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.llm import html_extraction, jobs
from panelcast.llm.html_extraction import (
    LineClusters,
    cluster_threshold,
    extract_main_text,
    extract_page_text,
    gaussian_smooth,
)
from panelcast.llm.page_lines import parse_page
from tests.llm.corpora import (
    create_partitioned_df,
    sort_rows,
    make_text,
    collect_sorted_rows,
)

FIRST = make_text(1, 60)
SECOND = make_text(2, 90)
THIRD = make_text(3, 45)
REMARK = make_text(4, 120)
BODY = f"<p>{FIRST}</p><h2>Part two</h2><p>{SECOND}</p><p>Short.</p>"
ARTICLE = f"Title\n{FIRST}\nPart two\n{SECOND}\nShort."
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{make_text(n, 3)}</a></li>' for n in range(8))
    + "</ul>"
)

LAYOUTS = {
    "semantic": f"""<html><head><title>Site</title><script>var p = "<p>{REMARK}</p>";</script></head><body>
        <header><h1>Site name</h1><p>{THIRD}</p></header><nav>{LINKS}</nav>
        <main><article><header><h1>Title</h1><p>By someone</p></header>{BODY}<footer>Filed under</footer></article>
        <section id="comments"><article><p>{REMARK}</p></article><article><p>{REMARK}</p></article></section></main>
        <aside><p>{REMARK}</p></aside><form><label>Mail</label><input><button>Go</button></form><footer>{THIRD}""",
    "named divs": f"""<div class="cookieBanner">{THIRD}</div><div id="top-menu">{LINKS}</div>
        <div class="page has-sidebar"><div class="post"><h1>Title</h1><div class="entry-content"><p>{FIRST}</p>
        <div class="ad-slot">{THIRD}</div><h2>Part two</h2><p>{SECOND}</p><p>Short.</p></div></div>
        <div class="comment"><p>{REMARK}</p></div><div class="sidebar"><p>{REMARK}</p></div></div>""",
    "nameless divs": f"""<div class="x1">{LINKS}</div><div class="x2"><p>{THIRD}</p></div>
        <div class="x3"><h1>Title</h1>{BODY}{LINKS}</div>
        <div class="x4"><div class="x5"><b>Ann</b><p>{REMARK}</p></div><div class="x5"><b>Bo</b><p>{THIRD}</p></div>
        </div><div class="x6">All rights reserved. <a href="/">Imprint</a></div>""",
    "sections": f"""<div>{LINKS}</div><div><h1>Title</h1><section><p>{FIRST}</p></section>
        <section><h2>Part two</h2><p>{SECOND}</p></section><section><p>Short.</p></section></div><div>Imprint</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>Title</h1>{FIRST}<br><br><b>Part two</b><br>{SECOND}<p>Short.
        <tr><td>Imprint</table>""",
    "misleading name": f"<aside>{REMARK * 3}</aside><article class='comments-open'><h1>Title</h1>{BODY}</article>",
    "form around the page": f"<form><nav>{LINKS}</nav><div><h1>Title</h1>{BODY}</div></form>",
    "unclosed": f"<nav>{LINKS}</nav></span><article><h1>Title</h1><p><b>{FIRST}<h2>Part two</h2><p>{SECOND}<p>Short.",
    "suspect wrapper": f"<div class='layout-right-sidebar'><div><h2>Title</h2>{BODY}</div>{LINKS}</div><p>Imprint",
    "wrapper named like a sidebar": f"""<nav>{LINKS}</nav><div class="right-sidebar"><div><h2>Title</h2>{BODY}</div>
        <div class="sidebar"><h2>About</h2><p>{THIRD}</p></div></div>""",
    "form around a page without h1": f"<form><nav>{LINKS}</nav><div><h2>Title</h2>{BODY}</div></form>",
    "site name in h1": f"<div><h1>Site</h1></div>{LINKS}<div><h2>Title</h2><div>{BODY}</div></div><div>Imprint</div>",
    "open anchor": f"<a name='top'><nav>{LINKS}</nav><article><h1>Title</h1>{BODY}</article>",
    "open link": f"<nav>{LINKS}</nav><div><a href='/'><h1>Title</h1>{BODY}</div>",
    "lead and body": f"""{LINKS}<div class="a"><h1>Title</h1><p>{FIRST}</p></div>
        <div class="b"><h2>Part two</h2><p>{SECOND}</p><p>Short.</p></div>{LINKS}""",
    "title above share links": f"<div><h1>Title</h1>{LINKS}</div><div class='text'>{BODY}</div><div>Imprint</div>",
    "comments under a heading": f"<article><h1>Title</h1>{BODY}<div><h3>2 Comments</h3><p>{REMARK}</p></div></article>",
    "more to read": f"<article><h1>Title</h1>{BODY}<h3>Read on</h3>{LINKS}</article>",
}

# No tag or class name identifies the article in these layouts, so extraction must rely on text-to-tag ratios.
TILES = "".join(
    f"<div><b>{make_text(n, 1)}</b> <i>{n}</i> <span>EUR</span></div>" for n in range(6)
)
PRICES = "".join(
    f"<tr><td><b>{make_text(n, 2)}</b><td><i>{n}</i> <span>EUR</span>"
    for n in range(400)
)
TAG_RATIO_LAYOUTS = {
    "flat": f"{TILES}<h1>Title</h1>{BODY}{TILES}",
    "flat with notices": f"<p>{make_text(5, 15)}</p>{TILES}<h1>Title</h1>{BODY}{TILES}<p>{make_text(6, 15)}</p>",
    "beside a long price list": f"<div class='a'><table>{PRICES}</table></div><div><h1>Title</h1>{BODY}</div>",
}


@pytest.mark.parametrize("layout", LAYOUTS | TAG_RATIO_LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert extract_page_text((LAYOUTS | TAG_RATIO_LAYOUTS)[layout]) == ARTICLE


@pytest.mark.parametrize("layout", TAG_RATIO_LAYOUTS)
def test_tag_ratio_layouts_require_clustering(layout, monkeypatch):
    monkeypatch.setattr(
        html_extraction, "cluster_threshold", lambda values, weights: 0.0
    )
    assert extract_page_text(TAG_RATIO_LAYOUTS[layout]) != ARTICLE


@pytest.mark.parametrize("container", ["article", "div"])
@pytest.mark.parametrize(
    "part, text",
    [
        (
            f"<section id='side-effects'><h2>Risks</h2><p>{THIRD}</p></section>",
            ["Risks", THIRD],
        ),
        (f"<section id='discussion'><p>{REMARK}</p></section>", [REMARK]),
        (
            "<section id='cookies'><h2>3. Cookies</h2><p>None.</p></section>",
            ["3. Cookies", "None."],
        ),
        (f"<div class='cookie-recipe'>{THIRD}</div>", [THIRD]),
        ("<h2 id='related-work'>Earlier studies</h2>", ["Earlier studies"]),
        ("<header><h2>Methods</h2></header>", ["Methods"]),
        (
            f"<section><header><h2>Methods</h2></header><p>{THIRD}</p></section>",
            ["Methods", THIRD],
        ),
        (
            "<h2><a href='#m'>Methods</a></h2><p><a href='/data'>The data</a></p>",
            ["Methods", "The data"],
        ),
        (f"<p><a href='/source'>{THIRD}</a></p>" * 3, [THIRD] * 3),
        ("<pre><span class='comment'># add one</span></pre>", ["# add one"]),
        (f"<span class='advert'>{THIRD}</span>", []),
        ("<p>Before <span class='ad'>Buy now!</span> after.</p>", ["Before after."]),
        ("<span class='share'>Tell a friend</span>", []),
        ("<div id='div-gpt-ad-17'>Advertisement</div>", []),
        (
            "<p><a href='/'>Home</a> | <a href='/a'>News</a> | <a href='/b'>Shop</a></p>",
            [],
        ),
        (f"<form><p>{THIRD}</p><input></form>", []),
    ],
    ids=lambda value: str(value)[:30],
)
def test_keeps_article_content_and_removes_nested_boilerplate(container, part, text):
    page = f"<nav>{LINKS}</nav><{container}><h1>Title</h1><p>{FIRST}</p>{part}<p>{SECOND}</p></{container}>"
    assert extract_page_text(page).split("\n") == ["Title", FIRST, *text, SECOND]


@pytest.mark.parametrize("layout", LAYOUTS | TAG_RATIO_LAYOUTS)
def test_dense_lines_match_brute_force_threshold_search(layout):
    lines = parse_page((LAYOUTS | TAG_RATIO_LAYOUTS)[layout])[1]
    ratios = [
        math.log(1 + (len(line.text) - line.link_chars) / max(line.tags, 1))
        for line in lines
    ]

    def compute_density(index: int) -> float:
        window = range(max(index - 3, 0), min(index + 4, len(ratios)))
        weights = [math.exp(-((neighbor - index) ** 2) / 2) for neighbor in window]
        return max(
            ratios[index],
            statistics.fmean([ratios[neighbor] for neighbor in window], weights),
        )

    densities = np.array([compute_density(index) for index in range(len(lines))])
    line_weights = np.sqrt([len(line.text) for line in lines])

    def compute_inertia(threshold: float) -> float:
        clusters = [
            (densities[mask], line_weights[mask])
            for mask in (densities < threshold, densities >= threshold)
        ]
        return sum(
            weights @ (values - np.average(values, weights=weights)) ** 2
            for values, weights in clusters
        )

    best_threshold = min(np.unique(densities)[1:], key=compute_inertia)
    assert LineClusters(lines, sigma=1).dense == {
        line for line in lines if densities[line.number] >= best_threshold
    }


def test_selects_region_by_text_density_with_article_tag_as_tiebreaker():
    teasers = "".join(f"<p><b><i>{make_text(n, 2)}</i></b></p>" for n in range(30))
    assert (
        extract_page_text(
            f"<article>{teasers}</article><div><p>{FIRST}</p><p>{SECOND}</p></div>"
        )
        == f"{FIRST}\n{SECOND}"
    )
    assert (
        extract_page_text(
            f"<div><p>{FIRST.upper()}</p></div>{LINKS}<article><p>{FIRST}</p></article>"
        )
        == FIRST
    )


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<p> a &amp;amp;\n\tb<i>c</i> &#233;&#x4e2d; <a href=x>link</a> <span hidden>no</span>&lt;p&gt; </p>"
    assert extract_page_text(page) == "a &amp; bc é中 link <p>"
    assert extract_page_text(f"<p>&#{'0' * 5000}233; &#{'9' * 5000};") == "é \ufffd"


def test_keeps_article_lists_tables_and_blockquotes():
    page = f"<div><p>{FIRST}</p><ul><li>one<li>two</ul><table><tr><td>a<td>b</table><blockquote>said</blockquote></div>"
    assert extract_page_text(page) == f"{FIRST}\none\ntwo\na\nb\nsaid"


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_page_text(
            f"<nav>{LINKS}</nav><div>{LINKS}</div><footer>{FIRST}</footer>"
        )
        == ""
    )


def test_gaussian_smoothing_and_cluster_threshold_match_known_values():
    assert gaussian_smooth(np.full(3, 2.0), sigma=2) == pytest.approx([2, 2, 2])
    assert gaussian_smooth(np.eye(15)[7], sigma=1)[6:9] == pytest.approx(
        [0.242, 0.399, 0.242], abs=1e-3
    )
    assert cluster_threshold(np.array([0.1, 5.0, 0.3, 4.0, 0.0, 6.0])) == 4.0


FRAGMENTS = "<p> </p> <div> </div> <td> <tr> <li> <a> <h1> <nav> <![x <!-- <script> <br/> <svg/> &# 9 text".split()


@given(st.lists(st.sampled_from([*FRAGMENTS, "9" * 5000]), max_size=30).map("".join))
def test_malformed_html_does_not_raise(malformed_html):
    extract_page_text(malformed_html)


def test_handles_edge_case_rows(spark):
    nested_page = "<div>" * 20_000 + FIRST
    long_page = f"<p>{FIRST}" * 5000
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        (None, nested_page, None),
        (3, long_page, "old"),
        (3, long_page, "old"),
    ]
    pages_df = create_partitioned_df(
        spark, rows, "page_id long, html string, text string"
    )
    result_df = extract_main_text(pages_df)
    long_text = "\n".join([FIRST] * 5000)
    assert collect_sorted_rows(result_df, "page_id", "text") == sort_rows(
        [(1, ""), (2, ""), (None, FIRST), (3, long_text), (3, long_text)]
    )
    assert result_df.columns == pages_df.columns
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_job_extracts_article_element_from_each_page(spark, small_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(text.replace("<b>", "")).split())
                    for text in blocks
                ),
            )
        )

    pages = jobs.read_table(spark, small_dir, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    ]
    assert collect_sorted_rows(
        jobs.extract_page_texts(spark, small_dir), "*"
    ) == sort_rows(expected)
