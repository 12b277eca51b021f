"""Tests for the per-lender mortgage summary against hand-calculated totals."""

from datetime import date

from deedmill.listing import MORTGAGE, RELEASE
from deedmill.plans.market.titles import mortgages_by_lender
from tests.support import assert_same_rows, create_df

DEEDS_SCHEMA = (
    "office string, deed_year int, cited_year int, deed_no bigint, doc_type string,"
    " deed_date date, cited_no bigint, price bigint, claimant string"
)


def test_counts_include_undated_deeds_and_mean_excludes_invalid_dates(spark):
    def make_date(day):
        return date(2020, 1, day)

    # Lender names are synthetic.
    deeds = [
        (1, MORTGAGE, make_date(1), None, 1, "bank a"),
        (2, MORTGAGE, None, None, 20, "bank a\nbank b"),
        (3, MORTGAGE, make_date(1), None, 300, "bank a"),
        (4, MORTGAGE, make_date(9), None, 4000, "bank a"),
        (5, MORTGAGE, make_date(1), None, 50_000, None),
        (6, RELEASE, make_date(11), 1),
        (7, RELEASE, None, 3),
        (8, RELEASE, make_date(2), 4),
    ]
    summary_df = mortgages_by_lender(
        create_df(spark, DEEDS_SCHEMA, [("o", 2020, 2020, *deed) for deed in deeds])
    )
    assert_same_rows(
        summary_df,
        [
            ("bank a", 4, 1, 20, 10.0),
            ("bank b", 1, 1, 20, None),
            (None, 1, 1, 50_000, None),
        ],
    )
