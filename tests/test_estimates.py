"""Check approximate and nondeterministic jobs against exact results and error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from deedmill.jobs import JOBS
from deedmill.listing import SALE, TEXT_CELLS
from deedmill.plans.translation.frequent_values import frequent_values
from tests.brute_force.common import group_by, rows
from tests.support import run_sql, to_tuples


def test_price_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    deeds = run_sql("deed_register", data_dir).to_pylist()
    sales = [deed for deed in deeds if deed["doc_type"] == SALE and deed["price"]]
    sales_by_key = group_by(sales, lambda deed: (deed["district"], deed["deed_year"]))

    result = group_by(
        to_tuples(JOBS["approx_price_quantiles"](spark, data_dir)), lambda row: row[:2]
    )
    assert result.keys() == sales_by_key.keys()
    for key, quantile_rows in result.items():
        prices = sorted(deed["price"] for deed in sales_by_key[key])
        percentiles, counts, estimates = zip(
            *sorted(row[2:] for row in quantile_rows), strict=True
        )
        assert percentiles == (10, 25, 50, 75, 90, 99)
        assert set(counts) == {len(prices)}
        assert list(estimates) == sorted(estimates)
        for percentile, estimate in zip(percentiles, estimates, strict=True):
            ranks = range(
                bisect_left(prices, estimate) + 1, bisect_right(prices, estimate) + 1
            )
            rank_error = min(
                abs(rank - len(prices) * percentile / 100) for rank in ranks
            )
            assert rank_error <= 0.005 * len(prices) + 1


def assert_frequent_values(result, records):
    for column in TEXT_CELLS:
        counts = Counter(record[column] for record in records if record[column])
        total = counts.total()
        estimates = {value: rest for name, value, *rest in result if name == column}
        assert {value for value, count in counts.items() if count >= 0.002 * total} <= {
            *estimates
        }
        for value, (estimate, value_total) in estimates.items():
            assert value_total == total
            assert counts[value] >= 0.001 * total
            assert abs(estimate - counts[value]) <= 0.001 * total


def test_frequent_values_has_no_false_negatives(spark, data_dir):
    result = to_tuples(JOBS["approx_frequent_values"](spark, data_dir))
    assert_frequent_values(result, rows(data_dir, "deed_records"))


def test_frequent_values_are_found_when_sketch_capacity_is_exceeded(spark):
    value_expr = (
        "string(CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1001 = 1 THEN -2 ELSE id END)"
    )
    column_exprs = dict.fromkeys(TEXT_CELLS, "string(NULL)") | {"office": value_expr}
    records = spark.range(0, 120_000, 1, 3).selectExpr(
        *(f"{v} AS {k}" for k, v in column_exprs.items())
    )
    assert_frequent_values(
        to_tuples(frequent_values(records)), records.toArrow().to_pylist()
    )


def test_emits_one_alert_per_request_and_deed_with_matching_record(spark, data_dir):
    records = {record["row_index"]: record for record in rows(data_dir, "deed_records")}
    row_indexes_by_key = defaultdict(set)
    matches = to_tuples(run_sql("saved_search_matches", data_dir))
    for request_id, row_index, office, doc_no, _ in matches:
        deed_key = (office, records[row_index]["reg_year"], doc_no)
        if all(deed_key):
            row_indexes_by_key[request_id, *deed_key].add(row_index)

    alerts = to_tuples(JOBS["stream_search_alerts"](spark, data_dir))
    assert Counter(alert[:4] for alert in alerts) == Counter(row_indexes_by_key.keys())
    assert all(alert[4] in row_indexes_by_key[alert[:4]] for alert in alerts)
