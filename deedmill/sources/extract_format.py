"""A minimal PDF decoder that supports only the PDFs issued by the portal.

These files have uncompressed or Flate-compressed content streams, and encode text as UTF-16 hex
strings in a single font with half-em glyphs. Files that use other PDF features are rejected rather
than decoded incorrectly; `deedmill.sources.pdf` accepts a custom decoder for those.
"""

import re
import zlib
from collections.abc import Collection, Iterator

# kind, text, x0, top, x1, bottom. A `char` element may hold a run of equal-width characters.
PdfElement = tuple[str, str | None, float, float, float, float]

GLYPH_WIDTH = 0.5

_OBJECT = re.compile(rb"(\d+)\s+\d+\s+obj\b(.*?)(endobj|stream\r?\n)", re.DOTALL)
_REFERENCE = re.compile(rb"(\d+)\s+\d+\s+R")
_TOKEN = re.compile(rb"/?[^\0- /<>\[\]()%]+|<[^<>]*>|\((?:\\.|[^\\)])*\)|%[^\r\n]*")

_PATH_CONSTRUCTION_OPS = {b"m", b"l", b"c", b"v", b"y", b"h", b"re"}
_PATH_PAINTING_OPS = {b"S", b"s", b"f", b"F", b"f*", b"B", b"B*", b"b", b"b*", b"n"}
_PATH_KINDS = {(b"m", b"l"): "line", (b"re",): "rect"}
_UNSUPPORTED_OPS = {b"TJ", b"Tm", b"T*", b"'", b'"'}


def decode_extract(
    content: bytes, wanted: Collection[int] | None
) -> list[list[PdfElement] | None]:
    """Return each page's elements in drawing order, or None for pages excluded by `wanted`."""
    obj_dicts, streams = _parse_objects(content)
    catalog = obj_dicts[int(re.findall(rb"/Root\s+(\d+)", content)[-1])]
    pages = []
    for page_no, (page, media_box) in enumerate(
        _walk_page_tree(obj_dicts, _parse_references(catalog, b"Pages"), None)
    ):
        if wanted is not None and page_no not in wanted:
            pages.append(None)
            continue
        content_stream = b"\n".join(
            _inflate(obj_dicts[n], streams[n])
            for n in _parse_references(page, b"Contents")
        )
        left, _, _, top = map(float, media_box.split())
        pages.append(list(_extract_elements(content_stream, left, top)))
    return pages


def _parse_objects(content: bytes) -> tuple[dict[int, bytes], dict[int, bytes]]:
    obj_dicts, streams = {}, {}
    offset = 0
    while match := _OBJECT.search(content, offset):
        obj_no, offset = int(match[1]), match.end()
        obj_dicts[obj_no] = match[2]
        if match[3] != b"endobj":
            length = re.search(rb"/Length\s+(\d+)\s*[/>]", match[2])
            offset = content.index(
                b"endstream", offset + (int(length[1]) if length else 0)
            )
            streams[obj_no] = content[match.end() : offset]
    return obj_dicts, streams


def _parse_references(obj_dict: bytes, key: bytes) -> list[int]:
    match = re.search(rb"/" + key + rb"\s*(\[[^\]]*\]|\d+\s+\d+\s+R)", obj_dict)
    return [int(obj_no) for obj_no in _REFERENCE.findall(match[1])] if match else []


def _walk_page_tree(
    obj_dicts: dict[int, bytes], nodes: list[int], inherited_box: bytes | None
) -> Iterator[tuple[bytes, bytes]]:
    for node in nodes:
        box_match = re.search(rb"/MediaBox\s*\[([^\]]*)\]", obj_dicts[node])
        media_box = box_match[1] if box_match else inherited_box
        if b"/Kids" in obj_dicts[node]:
            yield from _walk_page_tree(
                obj_dicts, _parse_references(obj_dicts[node], b"Kids"), media_box
            )
        else:
            yield obj_dicts[node], media_box


def _inflate(obj_dict: bytes, stream: bytes) -> bytes:
    return zlib.decompress(stream) if b"/Filter" in obj_dict else stream


def _parse_operations(content_stream: bytes) -> Iterator[tuple[bytes, list[bytes]]]:
    operands = []
    for token in _TOKEN.findall(content_stream):
        if token[0] in b"+-.0123456789/<(":
            operands.append(token)
        elif not token.startswith(b"%"):
            yield token, operands
            operands = []


def _extract_elements(
    content_stream: bytes, page_left: float, page_top: float
) -> Iterator[PdfElement]:
    # The initial matrix flips PDF's bottom-up y-axis so that y is measured from the top of the page.
    matrix = (1.0, 0.0, 0.0, -1.0, -page_left, page_top)
    matrix_stack = []
    path_ops, points = [], []
    font_size = line_x = x = y = 0.0
    for operator, operands in _parse_operations(content_stream):
        if operator in _PATH_CONSTRUCTION_OPS:
            path_ops.append(operator)
            points += map(float, operands)
            if operator == b"re":
                points[-2:] = points[-4] + points[-2], points[-3] + points[-1]
        elif operator in _PATH_PAINTING_OPS:
            if points and operator != b"n":
                xs, ys = points[::2], points[1::2]
                box = _transform_box(matrix, min(xs), min(ys), max(xs), max(ys))
                yield _PATH_KINDS.get(tuple(path_ops), "curve"), None, *box
            path_ops, points = [], []
        elif operator == b"BT":
            line_x = x = y = 0.0
        elif operator == b"Tf":
            font_size = float(operands[1])
        elif operator in (b"Td", b"TD"):
            line_x = x = line_x + float(operands[0])
            y += float(operands[1])
        elif operator == b"Tj" and operands[0].startswith(b"<"):
            text = bytes.fromhex(operands[0][1:-1].decode()).decode(
                "utf-16-be", "replace"
            )
            start_x = x
            x = x + len(text) * font_size * GLYPH_WIDTH
            if text:
                yield "char", text, *_transform_box(
                    matrix, start_x, y, x, y + font_size
                )
        elif operator == b"q":
            matrix_stack.append(matrix)
        elif operator == b"Q":
            matrix = matrix_stack.pop()
        elif operator == b"cm":
            a, b, c, d, e, f = map(float, operands)
            linear = (*matrix[:4], 0.0, 0.0)
            matrix = (
                *_transform_point(linear, a, b),
                *_transform_point(linear, c, d),
                *_transform_point(matrix, e, f),
            )
        elif operator == b"Tj" or operator in _UNSUPPORTED_OPS:
            raise ValueError(
                f"unsupported use of the text operator {operator.decode()}"
            )


def _transform_point(
    matrix: tuple[float, ...], x: float, y: float
) -> tuple[float, float]:
    a, b, c, d, e, f = matrix
    return a * x + c * y + e, b * x + d * y + f


def _transform_box(
    matrix: tuple[float, ...], x0: float, y0: float, x1: float, y1: float
) -> tuple:
    """Transform an axis-aligned bounding box. Exact for translation, scaling and 90° rotations."""
    (x0, y0), (x1, y1) = _transform_point(matrix, x0, y0), _transform_point(
        matrix, x1, y1
    )
    return min(x0, x1), min(y0, y1), max(x0, x1), max(y0, y1)
