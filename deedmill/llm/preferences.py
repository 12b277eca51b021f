"""Preference pairs as one prompt and two masked completions, in built-in functions only."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from deedmill.operators.joins import broadcast_or_salted_join
from deedmill.operators.ordering import row_number, running_sum, with_window_measures
from deedmill.workspace import materialize

SIDES = ("chosen", "rejected")
TURNS_PER_PART = 1024

_TURN_COLUMNS = ("turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """How a turn is written, by default in ChatML, and whose words a model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    missing_role: str = "unknown"

    def header(self, turn: Column) -> Column:
        return concat(lit(self.before_role), turn["role"], lit(self.after_role))

    def body(self, turn: Column) -> Column:
        return concat(turn["text"], lit(self.after_text))

    def render(self, turns: Column) -> Column:
        written = transform(
            turns, lambda turn: concat(self.header(turn), self.body(turn))
        )
        return array_join(written, "")

    def mask(self, turns: Column) -> Column:
        """The half-open ranges of characters in the rendered turns that count in the loss."""

        def advance(state: Column, turn: Column) -> Column:
            start = state["at"] + length(self.header(turn))
            end = start + length(self.body(turn))
            longer = array_append(
                state["mask"], struct(start.alias("start"), end.alias("end"))
            )
            mask = when(turn["role"] == self.trained_role, longer).otherwise(
                state["mask"]
            )
            return struct(end.alias("at"), mask.alias("mask"))

        no_ranges = array().cast("array<struct<start int, end int>>")
        nothing_yet = struct(lit(0).alias("at"), no_ranges.alias("mask"))
        return aggregate(turns, nothing_yet, advance)["mask"]


def format_preferences(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of `pair_id`, `side` (`chosen` or `rejected`), `turn`, `role` and `text`.

    A pair's `prompt` is the longest prefix of turns that both sides have with the same number,
    role and text. `chosen` and `rejected` are what follows on each side, `chosen_mask` and
    `rejected_mask` the ranges in them to train on, and the `*_turns` columns count the turns.

    A pair is one row, `part` 0. Only one with more than `turns_per_part` different turns goes on
    in further parts, whose texts continue those before and whose masks count from their own start.

    Turns are ordered by number (null first), role and text, and repeated rows count once. A null
    text is empty and a null role is the template's `missing_role`. Null pair ids are one pair.
    Equal sides leave both completions empty, and a pair with one side has an empty prompt. Rows
    of neither side are not part of any conversation, and other columns are ignored.
    """
    rows = turns.filter(col("side").isin(*SIDES)).select(
        struct("pair_id").alias("pair"),
        "side",
        "turn",
        coalesce("role", lit(template.missing_role)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    sizes = rows.groupBy("pair").count()
    long_pairs = materialize(sizes.filter(col("count") > turns_per_part).select("pair"))
    spread_rows = rows.withColumn("spread", xxhash64(*_TURN_COLUMNS))
    short, long = (
        broadcast_or_salted_join(
            spread_rows, long_pairs, ["pair"], how, spread_by="spread"
        )
        for how in ("left_anti", "left_semi")
    )
    parts = _aggregate_pairs(short).unionByName(
        _aggregate_pairs_in_parts(long, turns_per_part)
    )

    sections = parts.selectExpr(
        "pair.pair_id",
        "part",
        "slice(turns, 1, shared) AS prompt",
        *(
            f"filter(turns, (turn, n) -> n >= shared AND turn.{side}) AS {side}"
            for side in SIDES
        ),
    )
    return sections.select(
        "pair_id",
        "part",
        *(template.render(col(name)).alias(name) for name in ("prompt", *SIDES)),
        *(template.mask(col(side)).alias(f"{side}_mask") for side in SIDES),
        *(size(name).alias(f"{name}_turns") for name in ("prompt", *SIDES)),
    )


def _aggregate_pairs(rows: DataFrame) -> DataFrame:
    """One shuffle gathers each pair's different `turns`; the first `shared` are on both sides."""
    sides = rows.groupBy("pair").agg(
        *(
            collect_set(when(col("side") == s, struct(*_TURN_COLUMNS))).alias(s)
            for s in SIDES
        )
    )

    def with_sides(turn: Column) -> Column:
        flags = (array_contains(side, turn).alias(side) for side in SIDES)
        return struct(*(turn[name].alias(name) for name in _TURN_COLUMNS), *flags)

    turns = transform(sort_array(array_union(*SIDES)), with_sides)
    on_both_sides = (
        "array_append(transform(turns, turn -> turn.chosen AND turn.rejected), false)"
    )
    return sides.select(
        "pair", lit(0).cast("bigint").alias("part"), turns.alias("turns")
    ).select("*", expr(f"int(array_position({on_both_sides}, false) - 1) AS shared"))


def _aggregate_pairs_in_parts(rows: DataFrame, turns_per_part: int) -> DataFrame:
    """The same for pairs too long for one row, which an ordered scan cuts into parts."""
    merged = rows.groupBy("pair", *_TURN_COLUMNS).agg(
        *(bool_or(col("side") == side).alias(side) for side in SIDES)
    )
    scanned = with_window_measures(
        materialize(merged),
        ["pair"],
        _TURN_COLUMNS,
        number=row_number(),
        differences=running_sum(expr("int(NOT (chosen AND rejected))")),
    )
    return scanned.groupBy(
        "pair", expr(f"(number - 1) DIV {turns_per_part} AS part")
    ).agg(
        sort_array(collect_list(struct(*_TURN_COLUMNS, *SIDES))).alias("turns"),
        expr("int(count_if(differences = 0)) AS shared"),
    )
