"""Pipeline that turns raw documents into packed training sequences using `deedmill.llm`.

Each stage is a function `(spark, docs, sf_dir)` that receives the previous stage's full output.
`sf_dir` is the directory containing the `documents`, `labels` and `benchmark` tables. Every stage
except the last preserves its input columns. See `deedmill.llm` for null and duplicate handling.
"""

from pyspark.sql import DataFrame, SparkSession

from deedmill.llm.decontamination import drop_contaminated
from deedmill.llm.jaccard_join import drop_near_duplicates
from deedmill.llm.queries import (
    MIN_QUALITY,
    train_quality_classifier,
    pack_documents,
    read_documents,
    read_table,
)
from deedmill.llm.substring_dedup import deduplicate_substrings
from deedmill.workspace import materialize, scratch_scope, scratch_tables


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. All rows are kept if there are no labels."""
    return docs.filter(
        train_quality_classifier(docs, sf_dir).score("text") >= MIN_QUALITY
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping each group's first row and all rows without words."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occur in earlier documents and update `n_chars`. No rows are dropped."""
    return deduplicate_substrings(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that overlap a benchmark item. All rows are kept if the benchmark is empty."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. An empty text becomes one EOS token."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", keep_good),
    ("jaccard_join", keep_one_of_each),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing intermediate results to Parquet."""
    docs = read_documents(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as write_scratch:
        for _, stage in filter_stages:
            with scratch_scope():
                docs = write_scratch(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
