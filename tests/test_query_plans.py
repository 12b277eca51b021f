"""Tests for physical plan properties that matter at scale but do not affect query results."""

import re

import pytest

from deedmill.jobs import JOBS
from deedmill.operators.glossary import Glossary
from deedmill.operators.html import accepted_records, extract_listing_rows
from deedmill.operators.translation import translate_records
from deedmill.sources.inputs import load
from tests.support import get_query_plan


@pytest.fixture
def plan(spark, data_dir, setting):
    def explain_job(name):
        with setting("spark.sql.maxMetadataStringLength", "1000"):
            return get_query_plan(JOBS[name](spark, data_dir))

    return explain_job


def test_parsing_and_translation_avoid_shuffles_and_duplicate_udf_calls(
    spark, data_dir
):
    records_df = accepted_records(
        extract_listing_rows(load(spark, data_dir, "result_pages"))
    )
    translated_df = translate_records(
        records_df, Glossary(load(spark, data_dir, "glossary"))
    )
    query_plan = get_query_plan(translated_df.filter("office != doc_type"))
    assert "Exchange" not in query_plan
    assert query_plan.count("MapInArrow") == query_plan.count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("scrape_coverage", "html"),
        ("registration_rollup", "executant"),
    ],
)
def test_unused_wide_columns_are_pruned(plan, name, unread):
    read_schemas = re.findall(r"ReadSchema: (.*)", plan(name))
    assert read_schemas and not any(unread in schema for schema in read_schemas)


def test_first_page_filter_is_pushed_down_to_scans(plan):
    page_object_scans = re.findall(
        r"FileScan.*x0:double", plan("first_page_key_values")
    )
    assert page_object_scans and all(
        "EqualTo(page_no,0)" in scan for scan in page_object_scans
    )


def test_ordered_scan_shuffles_rows_once(plan):
    probe_side_plan = plan("manifest_entries").partition("BroadcastExchange")[0]
    assert probe_side_plan.count("Exchange") == 1
