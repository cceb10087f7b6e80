"""Test article extraction across HTML page layouts. The pages are synthetic."""

import html
import math
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from revpulse.llm import queries
from revpulse.llm.main_text import (
    _decay_factors,
    count_by_path,
    main_text,
    smooth_scores,
)
from revpulse.llm.tag_paths import read_blocks
from tests.llm.corpus import prose, read_rows

FIRST = prose(1, 70)
SECOND = prose(2, 50)
OTHER = prose(3, 25)
BODY = f"<h1>Head line</h1><p>{FIRST}</p><h2>Part</h2><ul><li>one<li>two</ul><p>Ok.<p>{SECOND}</p>"
ARTICLE = f"Head line {FIRST} Part one two Ok. {SECOND}"
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{i}'>{prose(i, 4)}</a></li>" for i in range(12))
    + "</ul>"
)
READER_COMMENTS = "".join(
    f"<div class='c{i}'><b>Reader</b><p>{prose(i, 30)}</p></div>" for i in range(4)
)

LAYOUTS = {
    "landmarks": f"""<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{BODY}<aside>{OTHER}</aside>
        <footer>{OTHER}</footer></article><section>{READER_COMMENTS * 5}</section></main><footer>{OTHER}</footer>""",
    "telling classes": f"""<div class="cookieNotice">{OTHER}</div><div class="page has-sidebar"><div class="post">{BODY}
        <div class="ad-slot">{OTHER}</div></div><div id="comments">{READER_COMMENTS * 9}</div></div><form>{OTHER}</form>""",
    "meaningless classes": f"""<div class="a">{LINKS}</div><div class="b">{OTHER}</div>
        <div class="k">{BODY}{LINKS}</div><div class="m">{READER_COMMENTS}</div><div class="z"><p>{OTHER}</p></div>""",
    "table": f"<table><tr><td class=l>{LINKS}<p>{OTHER}<td class=r>{BODY}<tr><td class=b><p>{OTHER}</table>",
    "a cell of links beside a cell of text": f"<table><tr><td><a href=/>Home</a><td>{ARTICLE}</table>",
    "numbered columns": f"<div class=col-4><p>{OTHER}</div><div class=col-8>{BODY}</div>",
    "nameless cells": f"<table><tr><td><p>{OTHER}<tr><td>{LINKS}<p>{OTHER}<td>{BODY}<td><p>{OTHER}</table>",
    "nameless divisions": f"<div>{OTHER}</div><div><div>{BODY}</div><div><p>{OTHER}</div></div><div><p>{OTHER}</div>",
    "divisions as paragraphs": f"""<div>{LINKS}</div><div><div>Head line</div><div>{FIRST}</div><div>Part one two</div>
        <div>Ok.</div><div>{SECOND}</div></div><div>{OTHER}</div>""",
    "one form around all": f"<form><div class='menu'>{LINKS}</div><div class='content-sidebar'>{BODY}</div></form>",
    "bare": f"<title>Tab</title>{LINKS}{BODY}<div hidden>{FIRST}</div><p style='display: none'>{OTHER}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("", ""),
        (f"<nav>{LINKS}</nav><footer>{OTHER}</footer>{LINKS}", ""),
        ("plain \n text, 1 < 2", "plain text, 1 < 2"),
        (
            "<P>un<B>bro</B>ken<BR>line&nbsp;&amp;lt; &#x1F600;&eacute;",
            "unbroken line &lt; 😀é",
        ),
        (
            "<p title='a > b'>x<!-- <p>no --><script>'</p>'</script>y <a href=#>link</a> z.",
            "xy link z.",
        ),
        (
            "<article><p>De.</article><div class=ad>A far longer advert, with commas, and more.</div>",
            "De.",
        ),
        ("<div>" * 20_000 + "deep", "deep"),
        ("<p>kept<script>never closed", "kept"),
        (f"&#{'9' * 5000};", "\ufffd"),
    ],
    ids=range(9),
)
def test_strips_markup_and_normalizes_whitespace(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<header><h1>Head</h1><p>The lede.</p></header>", "Head The lede."),
        (
            "<header class=entry-header><h1>Head</h1><div class=share-buttons>Tell a friend</div></header>",
            "Head",
        ),
        (
            "<section id=legal-status><h2>Status</h2><p>It is lawful.</p></section>",
            "Status It is lawful.",
        ),
        (
            "<h2 id=related-work>A</h2><h2 id=binary-search>B</h2><h2 id=market-share>C</h2>",
            "A B C",
        ),
        (
            "<table><tr><td><a href=/fr>France</a></td><td>67</td></tr></table>",
            "France 67",
        ),
        (
            "<p>A <span class=advert>buy <span>it</span> now</span> b <ins class=ad>buy</ins> c</p>",
            "A b c",
        ),
        (
            "<p>A <a class=sponsored href=x>buy</a> <span class=comment>b</span></p>",
            "A b",
        ),
        (
            f"<p>A</p><section id=comments>{READER_COMMENTS}</section><div id=related-posts>{OTHER}</div>",
            "A",
        ),
    ],
    ids=range(8),
)
def test_keeps_article_content_and_drops_nested_boilerplate(markup, text):
    assert (
        main_text(f"<nav>{LINKS}</nav><article>{markup}<p>{FIRST}</p></article>")
        == f"{text} {FIRST}"
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<h1>Head</h1><article class='post comments-open'><p>Short.</article>",
            "Head Short.",
        ),
        (
            f"<h1>Head</h1><article class='post widget-ready'><p>{FIRST}<p>{SECOND}</article>",
            f"Head {FIRST} {SECOND}",
        ),
        (
            f"<form><div class=menu>{LINKS}</div><h2>Head</h2><p>Short.</form>",
            "Head Short.",
        ),
        (
            f"<form><p>{FIRST}<p>{SECOND}<div class=ad>{OTHER}</div></form>",
            f"{FIRST} {SECOND}",
        ),
        (f"<div class=cookie-notice>{OTHER}</div><form>Name: Password:</form>", ""),
        (f"<article></article><div class=ad>{FIRST} {SECOND}</div>", ""),
    ],
    ids=range(6),
)
def test_only_strong_content_signals_override_boilerplate_labels(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("layout", LAYOUTS)
def test_smoothing_matches_sum_over_all_path_pairs(layout):
    def get_lineage(path) -> set:
        return {path} | get_lineage(path.parent) if path.parent else set()

    paths, blocks = read_blocks(LAYOUTS[layout])
    scores = {path: counts.fused for path, counts in count_by_path(blocks).items()}
    decays = _decay_factors(paths)
    for path, smoothed in smooth_scores(paths, scores).items():
        contributions = (
            scores[other]
            * math.prod(map(decays.get, get_lineage(path) ^ get_lineage(other)))
            for other in scores
        )
        assert smoothed == pytest.approx(sum(contributions))


def test_treats_equivalent_paths_alike_and_does_not_truncate_long_articles():
    assert (
        main_text(f"<div class=a><p>{FIRST}</div><div class=b><p>{FIRST}</div>")
        == f"{FIRST} {FIRST}"
    )
    assert main_text(
        f"<nav>{LINKS}</nav><article>{f'<p>{FIRST}' * 10_000}</article>"
    ) == " ".join([FIRST] * 10_000)


def test_aggregates_counts_by_path():
    _, blocks = read_blocks(
        "<div id=a><p>One, two.</p></div><div id=a><p>See <a href=x>this</a></p></div><p>Else!"
    )
    counts = [
        tuple(vars(path_counts).values())
        for path_counts in count_by_path(blocks).values()
    ]
    assert counts == [(2, 17, 4, 2), (1, 5, 0, 1)]


@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <li> <td> <tr> </div> <div <a href=' <!-- &#9 x <i hidden>".split()
        )
    )
)
def test_handles_malformed_html(fragments):
    text = main_text(" ".join(fragments))
    assert text == " ".join(text.split())


def test_page_articles_matches_article_element_text(spark, medium):
    rows = queries.page_articles(spark, medium).toArrow().sort_by("page_id").to_pylist()
    for page, row in zip(read_rows(medium, "pages"), rows, strict=True):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]+>", " ", article_html)).split())
        assert row == {
            "page_id": page["page_id"],
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }
