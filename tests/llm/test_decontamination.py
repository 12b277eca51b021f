import pytest

from deedmill.llm.decontamination import find_contamination
from deedmill.operators.joins import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from tests.llm.brute_force import contamination
from tests.llm.corpus import generate_words
from tests.support import assert_same_rows, create_df, to_tuples

# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (2, ", ".join(generate_words("passage", 70)[5:30]).upper()),
    (10, " ".join(generate_words("passage", 70)[20:45])),
    (10, " ".join(generate_words("passage", 70)[20:45])),
    (3, " ".join(["other", *generate_words(8, 76)[:10], "words"])),
    (4, " ".join(["only", *generate_words(9, 83)[:9], "nine", "shared"])),
    (5, " ".join(generate_words("long", 60_000)[-12:])),
    (6, "Two-words!"),
    (7, "one"),
    (8, " ".join(["la"] * 9)),
    (9, "é é é"),
    (None, " ".join(generate_words(10, 90)[40:48])),
    (11, None),
    (12, "?!"),
]


@pytest.mark.parametrize("broadcast_limit", [DEFAULT_BROADCAST_LIMIT, 0])
def test_contamination_matches_brute_force(
    spark, setting, docs, documents, broadcast_limit
):
    with setting(BROADCAST_LIMIT_SETTING, broadcast_limit):
        actual = to_tuples(
            find_contamination(
                docs, create_df(spark, "item_id int, text string", BENCHMARK_ITEMS)
            )
        )
    expected = zip(documents, contamination(documents, BENCHMARK_ITEMS), strict=True)
    assert_same_rows(
        [
            (
                doc_id,
                count,
                hit_count,
                [n for s in spans for n in range(s["start"], s["end"])],
                item_ids,
            )
            for doc_id, count, hit_count, spans, item_ids in actual
        ],
        [
            (doc[0], count, len(positions), positions, item_ids)
            for doc, (count, positions, item_ids) in expected
        ],
    )
    assert {item_id for row in actual for item_id in row[-1]} == {
        2,
        3,
        5,
        6,
        7,
        8,
        9,
        10,
    }
