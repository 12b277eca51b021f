"""Assemble positioned characters into text.

`chars` is a page's array of structs with `obj_id`, `text` and a bounding box. If `runs` is set, an
item may hold several characters of equal width. A character belongs to a box if its midpoint lies
inside it; the left and top edges are inclusive, and the right and bottom edges are exclusive.

This is the only per-character processing step. It is vectorized across many pages because Spark
interprets array expressions element by element, which is many times slower.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from deedmill.functions.batches import (
    apply_in_chunks,
    code_points,
    list_offsets,
    list_parent_indices,
    struct_fields,
)

# Thresholds in points: a larger change in `top` starts a new line, and a wider gap a new word.
LINE_GAP = 3
WORD_GAP = 3

# Number of characters a task processes at once. Each needs a few hundred bytes of working memory.
CHARS_PER_CHUNK = 20_000

_SIDES = ("x0", "top", "x1", "bottom")
_UNBOUNDED_BOXES = """array(struct(double('-inf') AS x0, double('-inf') AS top,
                              double('inf') AS x1, double('inf') AS bottom))"""
_NO_BOXES = f"slice({_UNBOUNDED_BOXES}, 1, 0)"


def page_text(
    chars: Column | str,
    inside: Column | None = None,
    outside: Column | None = None,
    runs: bool = False,
) -> Column:
    """Return the `text` and non-whitespace `char_count` of a page or page region.

    If given, `inside` keeps only characters in one of its boxes, and `outside` excludes characters
    in any of its boxes.
    """

    def process_chunk(
        pages: pa.Array, include_boxes: pa.Array, exclude_boxes: pa.Array
    ) -> pa.Array:
        page_chars = _Chars.of(pages, runs)
        mask = np.zeros(len(page_chars.page), dtype=bool)
        mask[page_chars.in_boxes(include_boxes)[0]] = True
        mask[page_chars.in_boxes(exclude_boxes)[0]] = False
        texts = page_chars.assemble(
            np.flatnonzero(mask), page_chars.page[mask], len(pages)
        )
        counts = np.bincount(
            page_chars.page[mask & ~page_chars.blank], minlength=len(pages)
        )
        return pa.StructArray.from_arrays(
            [texts, pa.array(counts)], ["text", "char_count"]
        )

    @arrow_udf("text string, char_count bigint")
    def extract_page_text(
        pages: pa.Array, include_boxes: pa.Array, exclude_boxes: pa.Array
    ) -> pa.Array:
        sizes = _char_counts(pages, runs)
        return apply_in_chunks(
            process_chunk, [pages, include_boxes, exclude_boxes], sizes, CHARS_PER_CHUNK
        )

    return extract_page_text(
        chars,
        expr(_UNBOUNDED_BOXES) if inside is None else inside,
        expr(_NO_BOXES) if outside is None else outside,
    )


def box_texts(chars: Column | str, boxes: Column | str, runs: bool = False) -> Column:
    """Return the text in each box on a page, or an empty string for a box without words."""

    def process_chunk(pages: pa.Array, page_boxes: pa.Array) -> pa.Array:
        page_chars = _Chars.of(pages, runs)
        offsets = list_offsets(page_boxes)
        texts = page_chars.assemble(*page_chars.in_boxes(page_boxes), offsets[-1])
        return pa.ListArray.from_arrays(offsets, texts)

    @arrow_udf("array<string>")
    def extract_box_texts(pages: pa.Array, page_boxes: pa.Array) -> pa.Array:
        sizes = _char_counts(pages, runs)
        return apply_in_chunks(
            process_chunk, [pages, page_boxes], sizes, CHARS_PER_CHUNK
        )

    return extract_box_texts(chars, boxes)


def _char_counts(pages: pa.Array, runs: bool) -> np.ndarray:
    """Return the number of characters on each page after expanding runs."""
    offsets = list_offsets(pages)
    if runs:
        lengths = pc.utf8_length(pages.flatten().field("text")).to_numpy()
        offsets = np.concatenate([[0], np.cumsum(lengths)])[offsets]
    return np.diff(offsets)


@dataclass
class _Chars:
    """The characters of a batch of pages, stored as parallel arrays in page order."""

    page: np.ndarray
    obj_id: np.ndarray
    text: pa.Array
    blank: np.ndarray
    x0: np.ndarray
    top: np.ndarray
    x1: np.ndarray
    bottom: np.ndarray

    @classmethod
    def of(cls, pages: pa.Array, runs: bool) -> "_Chars":
        text = pages.flatten().field("text")
        page = list_parent_indices(pages)
        obj_id, x0, top, x1, bottom = struct_fields(pages, "obj_id", *_SIDES)
        if runs:
            lengths = pc.utf8_length(text).to_numpy()
            run_idx = np.repeat(np.arange(len(text)), lengths)
            offset = np.arange(len(run_idx)) - (np.cumsum(lengths) - lengths)[run_idx]
            x0, x1 = (
                x0[run_idx] + (x1 - x0)[run_idx] * edge / lengths[run_idx]
                for edge in (offset, offset + 1)
            )
            page = page[run_idx]
            obj_id = obj_id[run_idx]
            top = top[run_idx]
            bottom = bottom[run_idx]
            text = code_points(text)
        is_blank = np.asarray(pc.equal(pc.utf8_trim_whitespace(text), ""))
        return cls(page, obj_id, text, is_blank, x0, top, x1, bottom)

    def in_boxes(self, boxes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of character and box indices for every match on the same page.

        Binary search finds the characters in each box's vertical range and those in its horizontal
        range. Only the smaller candidate set is tested for containment.
        """
        mid_x = (self.x0 + self.x1) / 2
        mid_y = (self.top + self.bottom) / 2
        x0, top, x1, bottom = struct_fields(boxes, *_SIDES)
        pages = list_parent_indices(boxes)
        y_order, y_starts, y_counts = self._between(mid_y, pages, top, bottom)
        x_order, x_starts, x_counts = self._between(mid_x, pages, x0, x1)
        starts = np.where(y_counts <= x_counts, y_starts, x_starts + len(y_order))
        counts = np.minimum(y_counts, x_counts)
        box_idx = np.repeat(np.arange(len(counts)), counts)
        positions = (
            np.arange(len(box_idx)) + (starts + counts - np.cumsum(counts))[box_idx]
        )
        char_idx = np.concatenate([y_order, x_order])[positions]
        x, y = mid_x[char_idx], mid_y[char_idx]
        is_inside = (
            (x0[box_idx] <= x)
            & (x < x1[box_idx])
            & (top[box_idx] <= y)
            & (y < bottom[box_idx])
        )
        return char_idx[is_inside], box_idx[is_inside]

    def _between(
        self, coords: np.ndarray, pages: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the character sort order by page and `coords`, and each range's start and size."""

        def make_keys(page: np.ndarray, value: np.ndarray) -> np.ndarray:
            # NumPy sorts and searches complex numbers lexicographically, like composite keys.
            return np.column_stack([page, value]).view(complex).ravel()

        keys = make_keys(self.page, coords)
        order = np.argsort(keys, kind="stable")
        starts, ends = (
            np.searchsorted(keys[order], make_keys(pages, bound))
            for bound in (low, high)
        )
        return order, starts, np.where(low < high, ends - starts, 0)

    def assemble(
        self, char_idx: np.ndarray, region_idx: np.ndarray, region_count: int
    ) -> pa.Array:
        """Return each region's text, given parallel arrays of character and region indices."""
        y_order = np.lexsort((self.top[char_idx], region_idx))
        char_idx = char_idx[y_order]
        region_idx = region_idx[y_order]
        y_gap = np.diff(self.top[char_idx], prepend=-np.inf)
        line_id = np.cumsum((y_gap > LINE_GAP) | (np.diff(region_idx, prepend=-1) > 0))
        char_idx = char_idx[
            np.lexsort((char_idx, self.obj_id[char_idx], self.x0[char_idx], line_id))
        ]

        prev_idx = np.roll(char_idx, 1)
        starts_word = self.blank[prev_idx] | (
            self.x0[char_idx] - self.x1[prev_idx] > WORD_GAP
        )
        non_blank = ~self.blank[char_idx]
        char_idx = char_idx[non_blank]
        region_idx = region_idx[non_blank]
        line_id = line_id[non_blank]
        starts_text = np.diff(region_idx, prepend=-1) > 0
        starts_line = np.diff(line_id, prepend=0) > 0
        separator_idx = np.select(
            [starts_text, starts_line, starts_word[non_blank]], [0, 1, 2], default=0
        )
        separators = pa.array(["", "\n", " "]).take(separator_idx)
        parts = pc.binary_join_element_wise(separators, self.text.take(char_idx), "")
        offsets = np.searchsorted(region_idx, np.arange(region_count + 1))
        return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), "")
