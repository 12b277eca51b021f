"""Reference listing jobs. Result pages are parsed into a DOM tree with `html.parser`."""

import re
from collections import Counter
from datetime import date
from functools import cache
from html.parser import HTMLParser
from itertools import pairwise
from urllib.parse import urljoin

from tests.brute_force.common import ASCII_DIGITS, group_by, rows
from tests.brute_force.texts import by_word, terms

CELLS = "serial_no doc_no doc_type office reg_year executant claimant other_info index2_url".split()
SCOPE = ("search_year", "district", "taluka", "village")
LABEL = "सूची क्र. २"
IMPLICITLY_CLOSED_BY = {
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead"},
}


class Node:
    def __init__(self, tag, attributes=()):
        self.tag = tag
        self.attributes = dict(reversed(attributes))
        self.children = []

    def descendants(self):
        for child in self.children:
            if isinstance(child, Node):
                yield child
                yield from child.descendants()

    def tagged(self, *tags):
        return [node for node in self.descendants() if node.tag in tags]

    def with_id(self, element_id):
        return [
            node
            for node in self.descendants()
            if node.attributes.get("id") == element_id
        ]

    def raw_text(self):
        if self.tag in ("script", "style"):
            return ""
        parts = (
            part if isinstance(part, str) else part.raw_text() for part in self.children
        )
        return "\0" if self.tag == "br" else "".join(parts)

    def text(self):
        lines = (
            re.sub(r"\s+", " ", line).strip() for line in self.raw_text().split("\0")
        )
        return "\n".join(filter(None, lines))


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.path = [Node("document")]

    def close_up_to(self, tags):
        for depth in reversed(range(1, len(self.path))):
            if self.path[depth].tag in tags:
                del self.path[depth:]
                return True
            if self.path[depth].tag == "table":
                break
        return False

    def handle_starttag(self, tag, attrs):
        while self.close_up_to(IMPLICITLY_CLOSED_BY.get(tag, ())):
            pass
        node = Node(tag, attrs)
        self.path[-1].children.append(node)
        if tag not in ("br", "input", "meta", "img", "hr"):
            self.path.append(node)

    def handle_endtag(self, tag):
        self.close_up_to({tag})

    def handle_data(self, data):
        self.path[-1].children.append(data)


@cache
def tree(html):
    builder = TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.path[0]


def cell_value(cell, url):
    if cell.text() != LABEL:
        return cell.text()
    href = next((link.attributes.get("href") for link in cell.tagged("a")), None)
    return None if href is None else urljoin(url, href)


@cache
def listed(data_dir):
    return [
        (
            page,
            row_no,
            [cell_value(cell, page["url"]) for cell in row.tagged("td", "th")],
        )
        for page in sorted(
            rows(data_dir, "result_pages"), key=lambda page: page["page_id"]
        )
        for row_no, row in enumerate(tree(page["html"]).with_id("tbdata"))
    ]


def accepted_rows(data_dir):
    return [row for row in listed(data_dir) if len(row[2]) == 9 and None not in row[2]]


def translate_cells(cells, known):
    return [
        (by_word(cell, known) if cell else "null") if i in (2, 3, 5, 6, 7) else cell
        for i, cell in enumerate(cells)
    ]


def key_and_values(cells):
    return (cells[3], cells[4], cells[1]), (cells[2], *cells[5:])


def listing_row_cells(data_dir):
    for page, row_no, cells in listed(data_dir):
        for cell_no, value in enumerate(cells):
            yield page["page_id"], row_no, cell_no, value


def listing_rejected_rows(data_dir):
    for page, row_no, cells in listed(data_dir):
        if len(cells) != 9 or None in cells:
            reason = "missing_link" if len(cells) == 9 else "bad_arity"
            yield page["page_id"], row_no, page["url"], len(cells), reason


def listing_scrape_to_raw_table(data_dir):
    for index, (page, row_no, cells) in enumerate(accepted_rows(data_dir)):
        yield index, page["page_id"], row_no, *cells


def raw_table_append(data_dir):
    existing = rows(data_dir, "deed_records")
    for record in existing:
        yield record["row_index"], *map(record.get, CELLS), record["scraped_at"], None
    next_index = max((record["row_index"] for record in existing), default=-1) + 1
    for index, (page, _, cells) in enumerate(accepted_rows(data_dir), next_index):
        yield index, *cells, page["captured_at"], date(2024, 4, 1)


def listing_search_to_english_table(data_dir):
    glossary = terms(data_dir, "hi")
    hits = sorted(
        (
            request["request_id"],
            page["page_id"],
            row_no,
            *translate_cells(cells, glossary),
        )
        for request in rows(data_dir, "search_requests")
        for page, row_no, cells in accepted_rows(data_dir)
        if all(
            request[name] is not None and request[name] == page[name] for name in SCOPE
        )
        and any((request["free_text"] or "") in cell for cell in cells)
    )
    return [(index, *hit) for index, hit in enumerate(hits)]


def listing_daily_refresh(data_dir):
    glossary = terms(data_dir, "hi")
    for page, row_no, cells in accepted_rows(data_dir):
        yield page["page_id"], row_no, page["captured_at"].date(), *translate_cells(
            cells, glossary
        )


def listing_header_translation(data_dir):
    glossary = terms(data_dir, "mr")
    party_columns = {"Will write": "buyer_name", "Will write down": "seller_name"}
    counts = Counter()
    for page in rows(data_dir, "result_pages"):
        for thead in tree(page["html"]).tagged("thead")[:1]:
            headers = [cell.text() for cell in thead.tagged("th")]
            names = [
                glossary.get(header, header).replace(".", "") for header in headers
            ]
            names = [party_columns.get(name, name) for name in names]
            for col_no, (header, name) in enumerate(zip(headers, names, strict=True)):
                counts[col_no, header, names.count(name) > 1, name] += 1
    return [(*key, count) for key, count in counts.items()]


def capture_completeness(data_dir):
    for page in rows(data_dir, "result_pages"):
        document = tree(page["html"])
        actual_count = len(document.with_id("tbdata"))
        total_text = "".join(node.text() for node in document.with_id("total")[:1])
        digits = re.search("[0-9]+", total_text.translate(ASCII_DIGITS))
        expected_count = int(digits[0]) if digits and int(digits[0]) < 2**63 else None
        if not page["html"]:
            status = "no_html"
        elif expected_count is None:
            status = "no_result"
        elif actual_count == expected_count:
            status = "complete"
        else:
            status = "incomplete" if actual_count < expected_count else "excess"
        yield page["page_id"], expected_count, actual_count, status


def capture_changes(data_dir):
    for url, url_rows in group_by(
        accepted_rows(data_dir), lambda row: row[0]["url"]
    ).items():
        captures = group_by(
            url_rows, lambda row: (row[0]["captured_at"], row[0]["page_id"])
        )
        for previous, current in pairwise(sorted(captures)):
            old = dict(key_and_values(cells) for _, _, cells in captures[previous])
            new = dict(key_and_values(cells) for _, _, cells in captures[current])
            for key in old.keys() | new.keys():
                if old.get(key) != new.get(key):
                    change = (
                        "added"
                        if key not in old
                        else "changed" if key in new else "removed"
                    )
                    yield current[1], *key, previous[1], url, change


def deed_upsert_from_pages(data_dir):
    target, source = {}, {}
    existing = rows(data_dir, "deed_records")
    for record in sorted(
        existing, key=lambda record: (record["scraped_at"], record["row_index"])
    ):
        key, values = key_and_values([record[name] for name in CELLS])
        target[key] = (values, record["scraped_at"], "kept")
    for page, _, cells in sorted(
        accepted_rows(data_dir), key=lambda row: row[0]["captured_at"]
    ):
        key, values = key_and_values(cells)
        source[key] = (values, page["captured_at"])
    for key, (values, captured_at) in source.items():
        if key not in target:
            target[key] = (values, captured_at, "inserted")
        elif captured_at > target[key][1] and values != target[key][0]:
            target[key] = (values, captured_at, "updated")
    return [
        (*key, *values, *metadata)
        for key, (values, *metadata) in target.items()
        if all(key)
    ]
