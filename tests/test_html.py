"""Tests for parsing listing rows from malformed HTML."""

from html import escape

from hypothesis import given, settings
from hypothesis import strategies as st

from deedmill.operators.html import extract_listing_rows, parse_pages
from tests.brute_force.common import group_by
from tests.support import create_df, make_result_page, to_tuples

LABEL = "सूची क्र. २"

ROWS_BY_MARKUP = {
    "<TR ID=tbdata><TD>1<Th>2<tr id='tbdata'><td>3": [["1", "2"], ["3"]],
    '<tr data-id="tbdata" id="tbdata2"><td>1<tr id="TBDATA"><td>2<tr id=x id=tbdata><td>3': [],
    '<tr title="id=tbdata"><td>1<tr title=">" id = "tbdata"></tr>': [[]],
    "<!-- <tr id=tbdata> --><script>'<tr id=tbdata>'</script><!--><tr id=tbdata><td>1": [
        ["1"]
    ],
    "<tr id=tbdata><td>a<style>b</style><!-- c -->d < e<td>f<!-- <td>unclosed": [
        ["ad < e", "f"]
    ],
    "<tr id=tbdata><td> a\n &nbsp;b<br><br/> c</br>&amp;lt;&#x915;": [
        ["a b\nc\n&lt;क"]
    ],
    "<tr id=tbdata><td>a<table><tr><td>b<td>c</table>d<td>e": [["abcd", "b", "c", "e"]],
    "<tr id=tbdata><td><b>a</div>b</td>between<td>c</b>d": [["ab", "cd"]],
    "<tr id=tbdata><td>a</td><table><tr><td>b": [["a"]],
    "<tr id=tbdata><td>a<textarea rows=2>kept<td>&lt;</textarea>b": [["akept<td><b"]],
    "<tr id=tbdata><td>a<script></script-x><td>hidden</SCRIPT >b": [["ab"]],
    "<table><tr id=tbdata><td>a<caption>b<tr id=tbdata><td>c<col>d": [["a"], ["c"]],
    "<ul>" + "<li>" * 100_000 + "<tr id=tbdata><td>deep": [["deep"]],
    "<tbody id=tbdata><tr><td>a<tr><td>b<tbody><tr><td>c": [["a", "b"]],
    f"<tr id=tbdata><td><a href=' ../x?a=1&amp;b&copy=2 '>{LABEL}</a><a href=y></a>": [
        ["https://portal.example/x?a=1&b&copy=2"]
    ],
    f"<tr id=tbdata><td>{LABEL}<td><a>{LABEL}</a><a href=y></a><td><a href=y>other</a>": [
        [None, None, "other"]
    ],
}


def read_rows(spark, html_snippets):
    pages = create_df(
        spark,
        "result_pages",
        [make_result_page(*page) for page in enumerate(html_snippets)],
    )
    rows = sorted(
        to_tuples(extract_listing_rows(pages).select("page_id", "row_no", "cells"))
    )
    rows_by_page = group_by(rows, lambda row: row[0])
    return [
        [cells for _, _, cells in rows_by_page[n]] for n in range(len(html_snippets))
    ]


def test_malformed_html_parsing_matches_browser(spark):
    assert read_rows(spark, list(ROWS_BY_MARKUP)) == list(ROWS_BY_MARKUP.values())


def test_total_and_headers_use_first_matching_element(spark):
    html_snippets = [
        "<p id=total>none<table><thead><tr><th>a<td>b<th>c<tbody><tr><th>1</table><b id=total>7",
        '<div id="total">1<tr id="tbdata"><td>cut off <a href="x',
        None,
    ]
    pages = create_df(spark, "page_id int, html string", enumerate(html_snippets))
    assert sorted(to_tuples(parse_pages(pages, ["page_id"]))) == [
        (0, [], ["a", "c"], "none"),
        (1, [[{"text": "cut off", "href": None}]], [], "1cut off"),
        (2, [], [], None),
    ]


WORDS = st.text("<>&\"'=;/!-aक१", min_size=1, max_size=6)
LINES = st.lists(WORDS, min_size=1, max_size=3).map(" ".join)
ROWS = st.lists(
    st.lists(st.lists(LINES, max_size=2).map("\n".join), max_size=4), max_size=3
)


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(st.lists(ROWS, min_size=8, max_size=12), st.booleans())
def test_html_round_trip_preserves_cells(spark, pages, with_end_tags):
    def render_row(cells):
        end_tag = "</td>" if with_end_tags else ""
        texts = (escape(cell).replace("\n", "<br>") for cell in cells)
        return "<tr id=tbdata>" + "".join(f"<td>{text}{end_tag}" for text in texts)

    assert read_rows(spark, ["".join(map(render_row, rows)) for rows in pages]) == pages
