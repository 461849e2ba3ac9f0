"""Tests for HTML parsing and CSS selector matching. The malformed markup is synthetic."""

import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stayatlas.functions.css import compile_selector, select
from stayatlas.functions.dom import parse_elements


def found(html: str, css: str) -> list:
    return select(parse_elements(html), compile_selector(css))


@pytest.mark.parametrize(
    ("html", "css", "texts"),
    [
        ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>e", "li", ["a", "bc", "c", "d"]),
        ("<p>a<div>b</div><p>c<p>d", "p", ["a", "c", "d"]),
        ("<p>a<div>b</div>", "p + div", ["b"]),
        ("<h3>a</h3></p><div>b</div>", "h3 + div", []),
        ("<h3>a</h3> text <!-- c --><div>b</div>", "h3+div", ["b"]),
        ("<div><h3>a</h3></div><div>b</div>", "h3 + div", []),
        ("<img><br/><i>a</i>", "img + br + i", ["a"]),
        ("<div/>a</div>b", "div", ["a"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>d", "tr", ["ab", "c"]),
        ("<h1>a<h2>b</h1>c", "h1, h2", ["a", "b"]),
        ("<a>a<a>b", "a", ["a", "b"]),
        ("<p><b>a<p>b</b>c", "b", ["a", "b"]),
        ("<span><div>a</span>b</div>c", "div", ["ab"]),
        ("<div>a</body></html>b", "div", ["ab"]),
        (
            "<div>a<script>x('</div><div>')</SCRIPT ><style>b{}</style>b</div>",
            "div",
            ["ab"],
        ),
        ("<title><b>a</b> &amp;</title><!-- <b>c</b> -->", "b, title", ["<b>a</b> &"]),
        (
            "<p>Caf&eacute; &#229;&#x41; &amp &bogus; 1 < 2",
            "p",
            ["Café åA & &bogus; 1 < 2"],
        ),
        ("<p>a\r\nb\rc", "p", ["a\nb\nc"]),
        ('<p>a<b class="cut', "p, b", ["a"]),
        ("<p>a<!-- never closed <p>", "p", ["a"]),
        ("<P CLASS='x\ty'>a</P><p class=X>b<p class=xy>c", "P.x", ["a"]),
        ("<p id=k class='a b'>1<p id=k class=a>2", "p#k.a.b", ["1"]),
        (
            "<p title='a, b > c'>1<p title=&#97;>2",
            '[title="a, b > c"], [ TITLE = a ]',
            ["1", "2"],
        ),
        ("<i class=a>1</i><b class=a>2</b>", "b, .a", ["1", "2"]),
        ("<nav><nav><a>1</a></nav></nav><a>2</a>", "nav a", ["1"]),
        (
            "<script><!-- w('<script></script><i>1</i>') --></script><i>2</i>",
            "i",
            ["2"],
        ),
        (
            "<script><!-- </script><i>1</i><script><!--><script></script><i>2</i>",
            "i",
            ["1", "2"],
        ),
        ("<script><!--<script>--></script><i>1</i>", "i", ["1"]),
        ("<iframe><i>&lt;</i></iframe><i>2</i>", "i, iframe", ["<i>&lt;</i>", "2"]),
        ("<p>a<template><i>1<td><table></template>b", "i, p, template", ["ab", ""]),
        ("<div>A<td>B</div><footer>FOOT</footer>", "div, td", ["AB"]),
        ("<b><h3>H</b></h3><div>x</div>", "h3 + div", ["x"]),
        ("<b>1<div>2<p>3</b>4</p>5</div>", "b, b + div", ["1", "2345", "2", "3"]),
        ("<table><tr><td>x</table>", "tbody td", ["x"]),
        (
            "<table><caption>c<td>x<tfoot><th>y</table>",
            "caption + tbody tr, tfoot tr",
            ["x", "y"],
        ),
        ("<table><td>a<table><td>b</table>c<td>d", "td", ["abc", "b", "d"]),
    ],
)
def test_selected_text(html, css, texts):
    assert [element.text() for element in found(html, css)] == texts


@pytest.mark.parametrize(
    "css", ["", "*", "ul > li", "li:first-child", "[id]", "li,", "+ li", "1a"]
)
def test_unsupported_selectors_match_nothing(css):
    assert found("<ul><li id=a>x<li>y</ul>", css) == []


@pytest.mark.parametrize(
    ("inside", "lead"),
    [("Old <b>Town</b>", "Old "), ("<b>x</b>y", None), ("a<!---->b", "a"), ("", None)],
)
def test_lead_text(inside, lead):
    assert found(f"<a>{inside}</a>", "a")[0].lead_text() == lead


def test_attributes():
    (link,) = found(
        """<a HREF="?a=1&amp;b&copy=2" href=x hidden title = 'a>"b' n=1/>""", "a"
    )
    assert link.attributes() == {
        "href": "?a=1&b&copy=2",
        "hidden": "",
        "title": 'a>"b',
        "n": "1/",
    }


_HTML_FRAGMENTS = (
    "< > / </ <! <!-- --> a p li b div script svg td = ' \" & &# 9 ; \0 \n".split(" ")
)
_HTML_FRAGMENTS += [
    f"<{slash}{tag}>"
    for slash in ("", "/")
    for tag in "a b p td tr table template".split()
]


@given(
    st.lists(
        st.sampled_from([*_HTML_FRAGMENTS, " "]) | st.text(max_size=3), max_size=60
    ).map("".join)
)
def test_parses_arbitrary_text(html):
    for element in found(html, "p a, li + li, [a=b], div"):
        assert element.text().startswith(element.lead_text() or "")
        element.attributes()


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        "<!--",
        "<div>",
        "<div><li></li>",
        "<p><b>",
        "&#9",
        "<a b='",
        "<script>",
    ],
)
def test_pathological_pages_parse_in_linear_time(piece):
    start_time = time.monotonic()
    for element in found("<main>" + piece * 50_000 + "9" * 9_000, "main, div div a"):
        element.text()
    assert time.monotonic() - start_time < 5


@pytest.mark.parametrize(
    ("start", "opening", "closing"),
    [
        ("<span><div>", "<i>", "</span>"),
        ("<li><table>", "<i>", "<li></li>"),
        ("<b>", "<div>", "</b>"),
        ("", "<b><div><q>", "</b>"),
    ],
)
def test_end_tags_do_not_scan_open_element_stack(start, opening, closing):
    repeats = 160_000 // len(opening + closing)
    start_time = time.process_time()
    parse_elements(start + opening * repeats + closing * repeats)
    assert time.process_time() - start_time < 1
