import random
from itertools import groupby

import pytest

from deedmill.llm.preferences import ChatTemplate, format_preferences
from tests.support import assert_same_rows, create_df, get_query_plan, to_tuples

SCHEMA = "pair_id bigint, side string, turn bigint, role string, text string, pair int, part int"
COMPACT_TEMPLATE = ChatTemplate("<", ">", ";", trained_role="a", missing_role="?")


# All chat turns in this file are synthetic.
def make_pair_rows(pair_id, chosen, rejected):
    sides = {"chosen": chosen, "rejected": rejected}
    return [
        (pair_id, side, 10 * n, *turn)
        for side, turns in sides.items()
        for n, turn in enumerate(turns)
    ]


def extract_masked_text(text, mask):
    return "".join(text[span["start"] : span["end"]] for span in mask)


def reassemble_pairs(formatted_df):
    """Yield each pair's ID, prompt, two completions and the text selected by their loss masks."""
    rows = sorted(to_tuples(formatted_df), key=lambda row: (str(row[0]), row[1]))
    for pair_id, parts in groupby(rows, key=lambda row: row[0]):
        texts = [
            (
                *row[2:5],
                extract_masked_text(row[3], row[5]),
                extract_masked_text(row[4], row[6]),
            )
            for row in parts
        ]
        yield pair_id, *map("".join, zip(*texts, strict=True))


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_extracts_common_prefix_as_prompt(spark, turns_per_part):
    hi = ("u", "hi")
    ok = ("a", "ok😀")
    why = ("u", "why")
    rows = (
        make_pair_rows(1, [hi, ok, why, ("a", "yes")], [hi, ok, why, ("a", "no")]) * 2
    )
    rows += make_pair_rows(2, [hi, ("a", "x"), why, ok], [hi, ("a", "y"), why, ok])
    rows += (
        make_pair_rows(3, [hi, ok], [hi, ok])
        + make_pair_rows(4, [hi, ok], [hi])
        + make_pair_rows(5, [], [hi, ok])
    )
    rows += make_pair_rows(6, [hi], [("a", "hi")]) + [(6, None, 0, "u", "no side")]
    rows += make_pair_rows(
        None, [(None, None), ("a", None)], [(None, ""), ("a", "z" * 100_000)]
    )
    rows += [
        (7, "chosen", 1, "a", "b"),
        (7, "chosen", 1, "a", "a"),
        (7, "chosen", None, "u", "c"),
    ]
    random.Random(0).shuffle(rows)
    assert_same_rows(
        reassemble_pairs(
            format_preferences(
                create_df(spark, SCHEMA, rows), COMPACT_TEMPLATE, turns_per_part
            )
        ),
        [
            (1, "<u>hi;<a>ok😀;<u>why;", "<a>yes;", "<a>no;", "yes;", "no;"),
            (
                2,
                "<u>hi;",
                "<a>x;<u>why;<a>ok😀;",
                "<a>y;<u>why;<a>ok😀;",
                "x;ok😀;",
                "y;ok😀;",
            ),
            (3, "<u>hi;<a>ok😀;", "", "", "", ""),
            (4, "<u>hi;", "<a>ok😀;", "", "ok😀;", ""),
            (5, "", "", "<u>hi;<a>ok😀;", "", "ok😀;"),
            (6, "", "<u>hi;", "<a>hi;", "", "hi;"),
            (7, "", "<u>c;<a>a;<a>b;", "", "a;b;", ""),
            (None, "<?>;", "<a>;", f"<a>{'z' * 100_000};", ";", f"{'z' * 100_000};"),
        ],
    )


def test_long_conversation_is_split_into_bounded_parts_without_losing_turns(spark):
    turns_df = spark.range(40_000).selectExpr(
        "0L AS pair_id",
        "if(id % 2 = 0, 'chosen', 'rejected') AS side",
        "id DIV 2 AS turn",
        "'assistant' AS role",
        "if(id = 30001, 'worse', 'fine') AS text",
    )
    formatted_df = format_preferences(turns_df)
    counts = to_tuples(
        formatted_df.select("prompt_turns", "chosen_turns", "rejected_turns")
    )
    assert [sum(column) for column in zip(*counts, strict=True)] == [
        15_000,
        5_000,
        5_000,
    ]
    assert max(map(max, counts)) == 1024
    assert "Python" not in get_query_plan(
        formatted_df
    ) and "Arrow" not in get_query_plan(formatted_df)


def test_empty_input_returns_no_pairs(spark):
    assert format_preferences(create_df(spark, SCHEMA, [])).collect() == []
