"""Queries that run the operators on a directory of corpus tables, each taking `(spark, data_dir)`.

The directory contains `documents.parquet` (doc_id, text, lang), `labels.parquet` (doc_id, quality)
and `benchmark.parquet` (item_id, text). Where an operator returns text or token ids, the query
returns a digest of them instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from deedmill.llm.decontamination import find_contamination
from deedmill.llm.jaccard_join import find_similar_components
from deedmill.llm.licenses import (
    sample_background_examples,
    fit_license_model,
    scan_licenses,
)
from deedmill.llm.log_bilinear import score_texts
from deedmill.llm.packing import SEQUENCE_TOKENS, pack_pieces
from deedmill.llm.quality_classifier import QualityModel, fit_quality_model
from deedmill.llm.quality_rules import apply_quality_rules
from deedmill.llm.sharding import assign_shards, rendezvous_shard
from deedmill.llm.substring_dedup import remove_repeated_spans
from deedmill.llm.tokenization import tokenize_in_pieces
from deedmill.llm.words import SPACE_PATTERN
from deedmill.sources.inputs import input_path
from deedmill.workspace import repartition_small_input

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0
MIN_QUALITY = 0.3
SHARDS = 16


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token training sequences."""
    return pack_documents(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 90% of the documents."""
    return score_texts(read_documents(spark, data_dir), held_out(10))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates."""
    return find_similar_components(read_documents(spark, data_dir))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, training on 80% of the labels."""
    docs = read_documents(spark, data_dir)
    score = train_quality_classifier(docs, data_dir).score("text")
    scored = docs.select("doc_id", held_out(5).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark items, and which items match."""
    benchmark = read_table(spark, data_dir, "benchmark")
    item_ids = sort_array(col("item_ids").cast("array<string>"))
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against the base rules and its language's perplexity band."""
    return apply_quality_rules(read_documents(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license declared in each document, with confidence scores."""
    docs = read_documents(spark, data_dir)
    scanned = scan_licenses(docs, fit_license_model(sample_background_examples(docs)))
    matching_notices = F.filter(
        "notices", lambda notice: notice["family"] == col("license")
    )
    return scanned.select(
        "doc_id",
        "license",
        array_join("families", ",").alias("families"),
        size("notices").alias("n_notices"),
        array_min(matching_notices["paragraph"]).alias("paragraph"),
        array_max(matching_notices["probability"]).alias("probability"),
        array_max(matching_notices["similarity"]).alias("similarity"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among 16 shards, and its shard if one more is added."""
    content = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("bigint") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = assign_shards(records, "doc_id", SHARDS, ties=["text_crc32"])
    return assigned.withColumn("grown_shard", rendezvous_shard("doc_id", SHARDS + 1))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings, returning removed word counts and a digest of the remaining words."""
    normalized_text = trim(
        regexp_replace(coalesce("text", lit("")), f"{SPACE_PATTERN}+", " ")
    )
    return remove_repeated_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(input_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))


def held_out(num_buckets: int) -> Column:
    """Flag one in `num_buckets` documents as held out by id checksum, excluding null ids."""
    return (crc32(col("doc_id").cast("string")) % num_buckets).eqNullSafe(0)


def train_quality_classifier(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the classifier on the quality labels in `data_dir`, excluding the 20% holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels").filter(~held_out(5))
    return fit_quality_model(
        docs, labels.select("doc_id", col("quality").alias("label"))
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents. `tokenizer_dir` defaults to the TOKENIZER_DIR env variable."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_in_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_ID, by_word=True
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
