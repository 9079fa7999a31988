"""Rendered text of small pages.  All pages are made up for the test."""

import random
import re
import time
from collections import Counter

import pytest

from ticketlake.llm.html_text import _Node, _columns, extract_text, visible_text

PAGES = [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<p>One<p>Two  <b>bo</b>ld\n</p>tail", "One\n\nTwo bold\n\ntail"),
    ("<head><title>T</title><style>p{}</style><body>x<script>var t='</p>';</script>y<!-- z -->", "xy"),
    ("<div hidden>a</div><div style='Display: none'>b</div><span>c</span>", "c"),
    ("<ul><li>a<li>b<ol><li>c<li>d</ol><li>e</ul>f", "- a\n- b\n  1. c\n  2. d\n\n- e\n\nf"),
    ("<table><tr><th>Name<th>N<tr><td>Ann<td>1<tr><td>Barbara<td>22</table>", "Name     N\nAnn      1\nBarbara  22"),
    ("<table><caption>Cap</caption><tbody><tr><td>a</td><td><table><tr><td>x</td><td>y</td></tr></table></td></tr></tbody></table>z",
     "Cap\na  x  y\n\nz"),
    ("<pre>\n a\n   b </pre>c<br>d<br/>e", " a\n   b \n\nc\nd\ne"),
    ("<dl><dt>k<dd>v<dt>l<dd>w</dl>", "k\nv\nl\nw"), ("</p></div>a</b>", "a"), ("a <i> b</i> c&nbsp;d", "a b c\xa0d"),
    ("<div>" * 5000 + "deep", "deep"), ("<table><tr><td>" * 900 + "x<td>y", "x  y"), ("<h1>H</h1><div>a</div><div>b</div>", "H\n\na\nb"), ("<p>a</div>b</p>", "ab"),
    ("<table><colgroup><col><col><tr><td>a<td>b</table>c", "a  b\n\nc"), ("<table><colgroup>x<tr><td>a</table>", "x\n\na"),
    ("<head><title>T</title><h1>H</h1>a", "H\n\na"), ("<html><head><meta charset=utf-8>a<p>b", "a\n\nb"),
    ("<table><tr><form><td>a<td>b</form></tr><tr><td>c</table>", "a  b\nc"),
    ("<table><tbody><td>a<td>b<tr><td>c</tbody></table>", "a  b\nc"), ("<table><th>a<td>b</table>", "a  b"),
    ("x<table><tr>y<td>a</td><div>z<td>b</table>", "xy\nz\n\na  b"), ("<table><caption>C<tr><td>a</table>", "C\na"),
    ("<table><tr hidden>y<td>a</table><table><tr><table><tr><td>b", "y\n\nb"),
    ("<div hidden><div>a</div>b</div>c", "c"), ("<span hidden><span>a</span>b</span>c", "c"),
    ("<table><tr><td>a<td><table><tr><td>x</td></tr></table>y</td><td>z</td></tr><tr><td>long<td>b</table>c",
     "a     x  y  z\nlong  b\n\nc"),
    ("<ol><li>a<ol><li>b</li><li>c</li></ol>d</li><li>e</li></ol>f", "1. a\n  1. b\n  2. c\n\nd\n2. e\n\nf"),
    ("<ol><li>a<ol></li><li>b</ol><li>c</ol>", "1. a\n  1. b\n\n2. c"),
    ("<table><tr><td colspan=2>ab<td>c<tr><td>d<td>e<td>f</table>", "ab    c\nd  e  f"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<table><tr><td rowspan=2>a<td rowspan=2>b<td>c<tr><td>d<tr><td colspan=3>long enough<td>e</table>",
     "a  b  c\n      d\nlong enough  e"),
    ("<select><option>a<option>b</select>", "a b"), ("<ol start=5><li>a<li value=9>b<li>c</ol>", "5. a\n9. b\n10. c"),
    ("<table><tr><td><p>a<p>b</table>", "a\n\nb"),
]


@pytest.mark.parametrize("html, text", PAGES)
def test_pages(html, text):
    assert visible_text(html) == text


def test_as_a_table(spark):
    df = spark.createDataFrame([(i, h, "old") for i, (h, _) in enumerate(PAGES)], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in extract_text(df).collect()}
    assert got == {i: t for i, (_, t) in enumerate(PAGES)}
    assert extract_text(df.limit(0)).columns == ["page_id", "text"]


def grid(rows):
    """The first column of each (width, height), by marking every taken place."""
    taken, found = set(), []
    for r, row in enumerate(rows):
        column = 0
        for width, height in row:
            while (r, column) in taken:
                column += 1
            found.append(column)
            taken |= {(r + i, column + j) for i in range(height) for j in range(width)}
            column += width
    return found


def test_columns_against_a_marked_grid():
    rng = random.Random(3)
    for _ in range(300):
        rows = [[(rng.choice([1, 1, 2, 3]), rng.choice([1, 1, 2, 4])) for _ in range(rng.randrange(5))] for _ in range(6)]
        nodes = [[_Node("td", values={"colspan": str(w), "rowspan": str(h)}) for w, h in row] for row in rows]
        assert [start for row in _columns(nodes) for start, _ in row] == grid(rows)


@pytest.mark.parametrize("html", [
    "<table>" + "<tr><td>a<td>b" * 40_000 + "<tr><td>" + "word " * 80_000 + "<td>c</table>",
    "<table><tr>" + "<td rowspan=9999>x" * 5_000 + "<tr><td>y" * 5_000 + "</table>", "<p>" + "<span>" * 80_000 + "<div>a</div>" * 80_000,
    "<table><tr><td>" * 3_000 + "x<td>y", "<table><tr><td>" + "w" * 500_000 + "<td>b<tr><td>c<td>d</table>",
], ids=["long cell", "spans", "open tags", "nested tables", "long word"])
def test_long_pages_stay_in_proportion(html):
    began = time.monotonic()
    text = visible_text(html)
    assert time.monotonic() - began < 20
    assert len(text) < 30 * len(html)
    letters = lambda t: Counter(t.replace(" ", "").replace("\n", ""))
    assert letters(text) == letters(re.sub("<[^>]*>", "", html))
