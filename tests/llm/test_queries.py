"""Test the report queries against the sample corpus and empty tables."""

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, expr

from deedmill.llm import queries, statements
from deedmill.llm.__main__ import main
from tests.support import assert_same_rows, to_tuples

TABLES = ("documents", "labels", "benchmark")


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.near_duplicate_components, statements.NEAR_DUPLICATE_COMPONENTS),
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION),
        (queries.repeated_passages, statements.REPEATED_PASSAGES),
    ],
    ids=["components", "contamination", "passages"],
)
def test_reports_match_reference_sql(spark, corpus_dir, report, statement):
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(statement))
    actual = report(spark, corpus_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def test_packed_sequence_count_is_near_lower_bound(spark, corpus_dir):
    packed_df = queries.packed_pieces(spark, corpus_dir)
    num_sequences, num_tokens = packed_df.agg(
        count_distinct("sequence_id"), F.sum("length")
    ).first()
    assert num_sequences <= math.ceil(num_tokens / 2048) + 1


def test_language_model_beats_unigram_baseline_on_held_out_texts(spark, corpus_dir):
    scores_df = queries.language_model_scores(spark, corpus_dir).filter("held_out")
    gain_per_token, win_rate = scores_df.selectExpr(
        "sum(score - base_score) / sum(n_tokens)", "avg(int(score > base_score))"
    ).first()
    assert gain_per_token > 0.2 and win_rate > 0.9


def test_classifier_is_accurate_on_held_out_labels(spark, corpus_dir):
    labels_df = queries.read_table(spark, corpus_dir, "labels")
    scores_df = (
        queries.quality_scores(spark, corpus_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    pass_rates = dict(to_tuples(scores_df.groupBy("quality").avg("predicted")))
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.15


def test_perplexity_filter_keeps_high_quality_and_rejects_many_low_quality_texts(
    spark, corpus_dir
):
    labels_df = queries.read_table(spark, corpus_dir, "labels")
    result_df = queries.perplexity_verdicts(spark, corpus_dir).join(labels_df, "doc_id")
    pass_rates_df = (
        result_df.filter("NOT base_failed")
        .groupBy("quality")
        .agg(expr("avg(int(kept))"))
    )
    pass_rates = dict(to_tuples(pass_rates_df))
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.7


def test_detected_licenses_match_declared_licenses(spark, corpus_dir):
    declared_license = expr(
        """CASE WHEN text LIKE '%CC BY-NC%' THEN 'CC-BY-NC' WHEN text LIKE '%GNU%' THEN 'GPL'
                WHEN text LIKE '%Apache License%' THEN 'Apache'
                WHEN text LIKE '%MIT License%' THEN 'MIT'
                WHEN text LIKE '%rights reserved%' THEN 'proprietary' ELSE 'none' END"""
    )
    assert_same_rows(
        queries.document_licenses(spark, corpus_dir).select("doc_id", "license"),
        queries.read_documents(spark, corpus_dir).select("doc_id", declared_license),
    )


def test_adding_shard_moves_documents_only_to_new_shard(spark, corpus_dir, tmp_path):
    main(["document_shards", "--data", corpus_dir, "--out", f"{tmp_path}/shards"])
    assignments = to_tuples(
        spark.read.parquet(f"{tmp_path}/shards").select("shard", "grown_shard")
    )
    assert {shard for shard, _ in assignments} == set(range(16))
    assert {new_shard for shard, new_shard in assignments if new_shard != shard} == {16}


@pytest.mark.parametrize(
    "report",
    [
        queries.packed_pieces,
        queries.language_model_scores,
        queries.near_duplicate_components,
        queries.quality_scores,
        queries.benchmark_contamination,
        queries.perplexity_verdicts,
        queries.document_licenses,
        queries.document_shards,
        queries.repeated_passages,
    ],
)
def test_empty_tables_produce_empty_reports(spark, corpus_dir, tmp_path, report):
    for table in TABLES:
        empty_table = pq.read_schema(f"{corpus_dir}/{table}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{table}.parquet")
    assert report(spark, str(tmp_path)).collect() == []
