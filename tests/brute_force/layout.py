"""Reference page layout analysis by exhaustive search. Bounding boxes are (top, x0, bottom, x1)."""

from collections import Counter, defaultdict, namedtuple
from functools import cache
from itertools import combinations, product

from tests.brute_force.common import components, group_by, rows

Obj = namedtuple("Obj", "obj_id kind text x0 top x1 bottom")
KINDS = {"mask": ("line", "rect", "curve"), "grid": ("line", "rect")}
REACH = {"mask": 10, "grid": 3}


def cluster_values(values):
    clusters = []
    for value in sorted(set(values)):
        if clusters and value - clusters[-1][-1] <= 3:
            clusters[-1].append(value)
        else:
            clusters.append([value])
    return clusters


def rulings(objects, profile, orientation):
    edges = []
    for obj in objects:
        if obj.kind in KINDS[profile] and orientation == "h":
            edges += [(obj.top, obj.x0, obj.x1), (obj.bottom, obj.x0, obj.x1)]
        elif obj.kind in KINDS[profile]:
            edges += [(obj.x0, obj.top, obj.bottom), (obj.x1, obj.top, obj.bottom)]
    edges = [edge for edge in edges if edge[2] > edge[1]]
    merged = []
    for group in cluster_values(edge[0] for edge in edges):
        spans = []
        for start, end in sorted(edge[1:] for edge in edges if edge[0] in group):
            if spans and start - spans[-1][1] <= 3:
                spans[-1][1] = max(spans[-1][1], end)
            else:
                spans.append([start, end])
        merged += [
            (sum(group) / len(group), start, end)
            for start, end in spans
            if end - start >= 3
        ]
    return merged


def tables(objects, profile):
    intersections = defaultdict(set)
    for v, h in product(rulings(objects, profile, "v"), rulings(objects, profile, "h")):
        if (
            h[1] - 3 <= v[0] <= h[2] + 3
            and v[1] - REACH[profile] <= h[0] <= v[2] + REACH[profile]
        ):
            intersections[h[0], v[0]] |= {("v", v), ("h", h)}

    def corners(top, x0, bottom, x1):
        return [(top, x0), (top, x1), (bottom, x1), (bottom, x0)]

    def is_closed(box):
        corner_rulings = [intersections.get(corner, set()) for corner in corners(*box)]
        return all(corner_rulings[i - 1] & corner_rulings[i] for i in range(4))

    cells = []
    for top, x0 in intersections:
        candidates = (
            (top, x0, y, x) for y, x in sorted(intersections) if y > top and x > x0
        )
        cells += [box for box in [next(filter(is_closed, candidates), None)] if box]
    adjacent_pairs = [
        (a, b) for a, b in combinations(cells, 2) if {*corners(*a)} & {*corners(*b)}
    ]
    return sorted(
        sorted(table) for table in components(cells, adjacent_pairs) if len(table) > 1
    )


def characters(objects):
    return [obj for obj in objects if obj.kind == "char" and obj.text is not None]


def lines(chars):
    text_lines = []
    for group in cluster_values(char.top for char in chars):
        line = sorted(
            (c for c in chars if c.top in group), key=lambda c: (c.x0, c.obj_id)
        )
        text = ""
        for prev_char, char in zip([None, *line], line, strict=False):
            text += " " if prev_char and char.x0 - prev_char.x1 > 3 else ""
            text += char.text or " "
        text_lines.append(" ".join(text.split()))
    return list(filter(None, text_lines))


def inside(char, boxes):
    mid_x = (char.x0 + char.x1) / 2
    mid_y = (char.top + char.bottom) / 2
    return any(
        x0 <= mid_x < x1 and top <= mid_y < bottom for top, x0, bottom, x1 in boxes
    )


def mask_boxes(objects):
    table_coords = (list(zip(*table, strict=True)) for table in tables(objects, "mask"))
    return [
        (min(top), min(x0), max(bottom), max(x1))
        for top, x0, bottom, x1 in table_coords
    ]


def free_text(objects):
    boxes = mask_boxes(objects)
    return "\n".join(
        lines([char for char in characters(objects) if not inside(char, boxes)])
    )


def grid(table, objects):
    chars = characters(objects)
    texts = {
        cell[:2]: "\n".join(lines([c for c in chars if inside(c, [cell])]))
        for cell in table
    }
    col_xs = sorted({cell[1] for cell in table})
    return [
        [texts.get((top, x0)) for x0 in col_xs]
        for top in sorted({cell[0] for cell in table})
    ]


def main_table(objects):
    return max(tables(objects, "grid"), key=len, default=[])


def key_values(objects):
    table_rows = grid(main_table(objects), objects)
    if not table_rows or len(table_rows[0]) == 1:
        return None, "short_row" if table_rows else "no_table"
    return {row[0]: row[1] for row in table_rows if row[0] is not None}, None


@cache
def pages(data_dir):
    by_page = group_by(
        rows(data_dir, "page_objects"), lambda row: (row["doc_id"], row["page_no"])
    )
    return {
        page: {Obj(*map(row.get, Obj._fields)) for row in page_rows}
        for page, page_rows in sorted(by_page.items())
    }


def page_ruling_edges(data_dir):
    for (page, objects), profile, orientation in product(
        pages(data_dir).items(), KINDS, "hv"
    ):
        for ruling_no, ruling in enumerate(rulings(objects, profile, orientation)):
            yield *page, profile, orientation, ruling_no, *ruling


def page_table_cells(data_dir):
    for (page, objects), profile in product(pages(data_dir).items(), KINDS):
        for table_no, table in enumerate(tables(objects, profile)):
            for cell_no, (top, x0, bottom, x1) in enumerate(table):
                yield *page, profile, table_no, cell_no, x0, top, x1, bottom


def page_non_table_text(data_dir):
    for page, objects in pages(data_dir).items():
        yield *page, len(mask_boxes(objects)), free_text(objects)


def page_table_grids(data_dir):
    for page, objects in pages(data_dir).items():
        for table_no, table in enumerate(tables(objects, "grid")):
            for row_no, row in enumerate(grid(table, objects)):
                for col_no, text in enumerate(row):
                    yield *page, table_no, row_no, col_no, text


def first_page_key_values(data_dir):
    for doc_id in {doc_id for doc_id, _ in pages(data_dir)}:
        fields, error = key_values(pages(data_dir).get((doc_id, 0), ()))
        for key, value in (fields or {None: None}).items():
            yield doc_id, key, value, error


def extract_key_catalog(data_dir):
    valid_rows = [row for row in first_page_key_values(data_dir) if row[3] is None]
    doc_count = len({row[0] for row in valid_rows})
    for key, key_rows in group_by(valid_rows, lambda row: row[1]).items():
        counts = Counter(row[2] for row in key_rows if row[2])
        top_value = max(sorted(counts), key=counts.get, default=None)
        yield key, len(key_rows), len(key_rows) / doc_count, counts.total(), len(
            counts
        ), top_value


def page_lost_text_audit(data_dir):
    for page, objects in pages(data_dir).items():
        chars, boxes, cells = (
            characters(objects),
            mask_boxes(objects),
            main_table(objects),
        )
        lost_chars = [
            char for char in chars if inside(char, boxes) and not inside(char, cells)
        ]
        if lost_count := sum(bool(char.text.strip()) for char in lost_chars):
            total_count = sum(bool(char.text.strip()) for char in chars)
            yield *page, total_count, lost_count, "\n".join(lines(lost_chars))


def multi_page_table_rows(data_dir):
    table_spans = {}
    for (doc_id, page_no), objects in pages(data_dir).items():
        if table_rows := grid(main_table(objects), objects):
            start, offset = table_spans.get(
                (doc_id, page_no - 1, len(table_rows[0])), (page_no, 0)
            )
            table_spans[doc_id, page_no, len(table_rows[0])] = start, offset + len(
                table_rows
            )
            for row_no, row in enumerate(table_rows, offset):
                for col_no, text in enumerate(row):
                    yield doc_id, start, row_no, col_no, page_no, text
