"""Full-text search over record details, ranked by BM25."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    lit,
    ln,
    lower,
    regexp_extract_all,
    size,
)

from deedmill.functions.text import to_ascii_digits
from deedmill.operators.joins import broadcast_or_salted_join
from deedmill.operators.ranking import top_per_group
from deedmill.sources.inputs import load
from deedmill.workspace import materialize, repartition_small_input

# k1 controls term frequency saturation; b controls document length normalization.
BM25_K1 = 1.2
BM25_B = 0.75


def best_matches(records: DataFrame, requests: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the `top_k` records for each distinct `free_text` query, with rank and BM25 score."""
    query_token = explode(_tokenize("free_text")).alias("token")
    query_terms = requests.select("free_text", query_token).distinct()
    documents = materialize(
        records.select("row_index", _tokenize("other_info").alias("tokens")).withColumn(
            "length", size("tokens")
        )
    ).filter("length > 0")
    doc_count, avg_doc_length = documents.agg(count("*"), avg("length")).first()

    # Filter to query terms first so that other tokens are not counted or shuffled.
    postings = materialize(
        broadcast_or_salted_join(
            documents.select("row_index", "length", explode("tokens").alias("token")),
            query_terms.select("token").distinct(),
            ["token"],
            "left_semi",
            spread_by="row_index",
        )
        .groupBy("row_index", "length", "token")
        .agg(count("*").alias("repeats"))
    )
    idf = ln(1 + (doc_count - count("*") + 0.5) / (count("*") + 0.5))
    weighted_terms = query_terms.join(
        postings.groupBy("token").agg(idf.alias("rarity")), "token"
    )
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * col("length") / avg_doc_length)
    term_freq = col("repeats")
    term_score = col("rarity") * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)
    scores = (
        broadcast_or_salted_join(
            postings, weighted_terms, ["token"], "inner", spread_by="row_index"
        )
        .groupBy("free_text", "row_index")
        .agg(F.sum(term_score).alias("score"))
    )
    # Round scores so that floating-point summation order does not affect tie-breaking.
    order_by = [F.round("score", 6).desc(), "row_index"]
    ranked = top_per_group(scores, ["free_text"], order_by, top_k, "hit_rank")
    return ranked.select("free_text", "hit_rank", "row_index", "score")


def ranked_deed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most relevant records per saved query, across all villages and years."""
    return best_matches(
        repartition_small_input(load(spark, data_dir, "deed_records")),
        load(spark, data_dir, "search_requests"),
    )


def _tokenize(text_col: str) -> Column:
    return regexp_extract_all(
        lower(to_ascii_digits(text_col)), lit(r"[\p{L}\p{M}\p{Nd}]+"), 0
    )
