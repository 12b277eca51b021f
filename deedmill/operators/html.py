"""Extract listing rows from scraped HTML result pages.

Regular expressions alone cannot handle nested tables or omitted end tags, and Spark's XML
functions reject HTML, so each page is parsed in a single pass in Python. The parser only locates
rows and their cells. None of these transformations shuffle, so they also support streaming.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exists, posexplode, size, transform, when
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from deedmill.functions.batches import slice_batches
from deedmill.functions.urls import link_or_text
from deedmill.listing import CELLS, LINK_LABEL, ROW_ID, TOTAL_ID

_PAGES_PER_BATCH = 128
_PARSED_PAGE_TYPE = pa.struct(
    {
        "rows": pa.list_(
            pa.list_(pa.struct({"text": pa.string(), "href": pa.string()}))
        ),
        "headers": pa.list_(pa.string()),
        "total": pa.string(),
    }
)

_IN_TAG = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
# Each token is a run of text plus the markup that follows: a raw text element, a tag, a truncated
# tag, a comment or a declaration.
_TOKEN = re.compile(
    rf"""(?P<text>[^<]*+(?:<(?![a-zA-Z!?/])[^<]*+)*+)
    (?i: <(?P<raw>script|style|title|textarea)(?=[\s/>]){_IN_TAG}>?
         (?P<inside>.*?)(?:</(?P=raw)(?=[\s/>])[^>]*>?|\Z)
       | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_IN_TAG})>
       | </?[a-z].*
       | <!--(?:-?>|.*?(?:--!?>|\Z))
       | <[^>]*>?
    )?""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# In an attribute value, `&copy=1` is a query parameter, not an entity.
_ATTRIBUTE_ENTITY = re.compile(
    r"&(?:#\w+;?|\w+;|(?:amp|lt|gt|quot)(?![\w=]))", re.ASCII
)

_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "wbr",
}
_CELL_TAGS = {"td", "th"}
_SECTION_TAGS = {"thead", "tbody", "tfoot"}
_TABLE_TAGS = {"table", "caption", "colgroup", "tr", *_SECTION_TAGS, *_CELL_TAGS}
# Markup inside these tags is kept as text, whereas script and style content is discarded.
_VISIBLE_RAW_TEXT_TAGS = {"title", "textarea"}
_PARAGRAPH_CLOSING_TAGS = {
    "p",
    "div",
    "table",
    "form",
    "ul",
    "ol",
    "li",
    "h1",
    "h2",
    "h3",
    "section",
}
# Opening a table element implicitly closes anything still open inside its nearest allowed parent.
_ALLOWED_PARENTS = {
    **dict.fromkeys({"caption", "colgroup", *_SECTION_TAGS}, {"table"}),
    "col": {"table", "colgroup"},
    "tr": {"table", *_SECTION_TAGS},
    **dict.fromkeys(_CELL_TAGS, {"table", "tr", *_SECTION_TAGS}),
}


def parse_pages(pages: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Parse each page's `html` into `rows`, `headers` and `total`, passing through `keep_cols`.

    `rows` holds each listing row's cells, as visible `text` and the `href` of the first link.
    `headers` holds the header texts of the first `<thead>`, and `total` holds the raw text of the
    result count.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _PAGES_PER_BATCH):
            parsed = [
                _PageParser(html or "").outline() for html in batch["html"].to_pylist()
            ]
            yield batch.drop_columns("html").append_column(
                "outline", pa.array(parsed, _PARSED_PAGE_TYPE)
            )

    projected = pages.select(*keep_cols, "html")
    schema = StructType(
        [
            *projected.schema[:-1],
            StructField("outline", from_arrow_type(_PARSED_PAGE_TYPE)),
        ]
    )
    return projected.mapInArrow(parse_batches, schema).select(*keep_cols, "outline.*")


def extract_listing_rows(pages: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return `page_id`, `url`, `keep_cols`, `row_no`, `cells` and `reason` for each listing row.

    A cell whose text is `LINK_LABEL` is replaced by its link, or null if the link is missing.
    `reason` is the rejection reason, or null for a valid row.
    """
    page_cols = ["page_id", "url", *keep_cols]
    cell_values = transform(
        "cells",
        lambda cell: link_or_text(cell["text"], cell["href"], col("url"), LINK_LABEL),
    )
    reason = when(size("cells") != len(CELLS), "bad_arity").when(
        exists(
            "cells", lambda cell: (cell["text"] == LINK_LABEL) & cell["href"].isNull()
        ),
        "missing_link",
    )
    return (
        parse_pages(pages, page_cols)
        .select(*page_cols, posexplode("rows").alias("row_no", "cells"))
        .select(
            *page_cols, "row_no", cell_values.alias("cells"), reason.alias("reason")
        )
    )


def accepted_records(rows: DataFrame) -> DataFrame:
    """Return the valid listing rows, mapping their cells to the nine columns by position."""
    cell_exprs = [f"cells[{n}] AS {name}" for n, name in enumerate(CELLS)]
    return rows.where("reason IS NULL").selectExpr(
        "* EXCEPT (cells, reason)", *cell_exprs
    )


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Return the invalid listing rows and their cells in the quarantine table's schema."""
    return rows.where("reason IS NOT NULL").select(
        "page_id", "row_no", "url", size("cells").alias("cell_count"), "reason", "cells"
    )


@dataclass(slots=True)
class _Element:
    """An HTML element with the index ranges of its text fragments and descendants in the page."""

    tag: str
    attributes: str
    first_piece: int
    first_child: int
    end_piece: int | None = None
    end_child: int | None = None


class _PageParser:
    """HTML parser that tracks a stack of open elements and closes them as a browser would."""

    def __init__(self, html: str):
        self.pieces: list[str] = []
        self.elements: list[_Element] = []
        self.open: list[_Element] = []
        # Track positions in `open` per tag and for table elements to avoid scanning the stack.
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.part_depths: list[int] = []
        for text, raw_tag, raw_text, closing, tag, attributes in _TOKEN.findall(html):
            if raw_text and raw_tag.lower() in _VISIBLE_RAW_TEXT_TAGS:
                text += raw_text
            if text:
                self.pieces.append(unescape(text).replace("\n", " "))
            if (tag := tag.lower()) == "br":
                self.pieces.append("\n")
            elif closing:
                self._end(tag)
            elif tag:
                self._start(tag, attributes)

    def outline(self) -> tuple:
        id_pairs = [
            (_get_attribute(element, "id"), element)
            for element in self.elements
            if element.attributes
        ]
        rows = [
            [
                (self._text(cell), self._link(cell))
                for cell in self._within(row, _CELL_TAGS)
            ]
            for element_id, row in id_pairs
            if element_id == ROW_ID
        ]
        theads = [element for element in self.elements if element.tag == "thead"]
        headers = [
            self._text(cell)
            for thead in theads[:1]
            for cell in self._within(thead, {"th"})
        ]
        totals = (
            self._text(element)
            for element_id, element in id_pairs
            if element_id == TOTAL_ID
        )
        return rows, headers, next(totals, None)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _ALLOWED_PARENTS:
            self._end_inside(_ALLOWED_PARENTS[tag])
        elif tag in _PARAGRAPH_CLOSING_TAGS:
            self._end("p")
            if tag == "table" and self._innermost_table_part() not in {
                "caption",
                *_CELL_TAGS,
            }:
                self._end("table")
        element = _Element(tag, attributes, len(self.pieces), len(self.elements) + 1)
        self.elements.append(element)
        self.depths[tag].append(len(self.open))
        if tag in _TABLE_TAGS:
            self.part_depths.append(len(self.open))
        self.open.append(element)
        if tag in _VOID_TAGS:
            self._end(tag)

    def _end(self, tag: str) -> None:
        """Close the innermost open `tag` element within the current cell or table."""
        if not (depths := self.depths[tag]):
            return
        depth = depths[-1]
        scope_depths = self.depths["table"] if tag in _TABLE_TAGS else self.part_depths
        if scope_depths and scope_depths[-1] > depth:
            return
        while len(self.open) > depth:
            element = self.open.pop()
            element.end_piece, element.end_child = len(self.pieces), len(self.elements)
            self.depths[element.tag].pop()
            if element.tag in _TABLE_TAGS:
                self.part_depths.pop()

    def _end_inside(self, parent_tags: set[str]) -> None:
        """Close the table elements still open inside the nearest ancestor in `parent_tags`."""
        while (tag := self._innermost_table_part()) and tag not in parent_tags:
            self._end(tag)

    def _innermost_table_part(self) -> str | None:
        return self.open[self.part_depths[-1]].tag if self.part_depths else None

    def _within(self, parent: _Element, tags: set[str]) -> list[_Element]:
        descendants = self.elements[parent.first_child : parent.end_child]
        return [element for element in descendants if element.tag in tags]

    def _link(self, cell: _Element) -> str | None:
        links = self._within(cell, {"a"})
        return _get_attribute(links[0], "href") if links else None

    def _text(self, element: _Element) -> str:
        lines = "".join(self.pieces[element.first_piece : element.end_piece]).split(
            "\n"
        )
        return "\n".join([" ".join(words) for line in lines if (words := line.split())])


def _get_attribute(element: _Element, name: str) -> str | None:
    if name in element.attributes.lower():
        for attr_name, *value_groups in _ATTRIBUTE.findall(element.attributes):
            if attr_name.lower() == name:
                return _ATTRIBUTE_ENTITY.sub(
                    lambda entity: unescape(entity[0]), "".join(value_groups)
                )
    return None
