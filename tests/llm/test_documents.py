import pytest
from pyspark.sql.functions import length

from deedmill.llm.documents import KEY, select_with_key, split_by_bitmap, join_findings
from deedmill.operators.joins import BROADCAST_LIMIT_SETTING
from deedmill.workspace import materialize
from tests.support import assert_same_rows, create_df, to_tuples


@pytest.fixture(scope="module")
def rows(spark):
    regular_rows = [(n, f"text {n}") for n in range(600)]
    edge_case_rows = [
        (None, None),
        (None, "no id"),
        (20, None),
        (20, "same id"),
        *[(40, "text 40")] * 300,
    ]
    docs = create_df(spark, "doc_id bigint, text string", regular_rows + edge_case_rows)
    return materialize(select_with_key(docs, "doc_id", "text"))


@pytest.fixture(scope="module")
def findings(rows):
    flagged_df = rows.filter("doc_id % 20 = 0 OR text IS NULL")
    return materialize(
        flagged_df.select(*KEY, length("text").alias("finding")).distinct()
    )


@pytest.mark.parametrize("cells", [1, 1000])
@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_join_findings_matches_plain_join_above_broadcast_limit(
    rows, findings, setting, monkeypatch, how, cells
):
    monkeypatch.setattr("deedmill.llm.documents.BITMAP_CELLS", cells)
    with setting(BROADCAST_LIMIT_SETTING, "0"):
        joined_df = join_findings(rows, findings, how)
    assert_same_rows(joined_df, to_tuples(rows.join(findings, list(KEY), how)))


def test_bitmap_excludes_unmatched_rows_from_shuffle(rows, findings):
    candidates_df, unmatched_df = split_by_bitmap(rows, findings)
    assert_same_rows(
        candidates_df, to_tuples(rows.join(findings, list(KEY), "left_semi"))
    )
    assert_same_rows(
        unmatched_df, to_tuples(rows.join(findings, list(KEY), "left_anti"))
    )
