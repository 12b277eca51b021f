"""Word alignment: learn word translations from the translation service's responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    expr,
    lower,
    min_by,
    monotonically_increasing_id,
    struct,
)

from deedmill.functions.text import has_devanagari, extract_words
from deedmill.operators.glossary import Glossary
from deedmill.operators.joins import salted_join
from deedmill.plans.translation.service_log import last_replies
from deedmill.sources.inputs import load
from deedmill.sources.tables import publish
from deedmill.workspace import (
    materialize,
    create_scratch_folder,
    scratch_tables,
    shuffle_partitions,
    repartition_small_input,
)

MIN_TEXTS = 5
# Translations tend to preserve word order, so a word pair at opposite ends of a text is weighted
# this much less than one at the same position. This breaks ties between words that always co-occur.
DISTANCE_PENALTY = 0.4
WORDS_PER_TILE = 64


def align_words(replies: DataFrame, min_texts: int = MIN_TEXTS) -> DataFrame:
    """Propose a translation for each Devanagari `word` that occurs in at least `min_texts` texts.

    The proposal is the English word with the highest Dice coefficient, which measures how often
    two words co-occur in a text, at any position, relative to their total frequencies.
    """
    tokenized = replies.select(
        monotonically_increasing_id().alias("text"),
        extract_words(lower("source_text")).alias("source"),
        extract_words(lower("english")).alias("target"),
    )
    with scratch_tables(replies.sparkSession) as write_scratch:
        texts = repartition_small_input(write_scratch(tokenized)).filter(
            "size(target) > 0"
        )
        source_words = write_scratch(
            _word_occurrences(texts, "source").filter(has_devanagari("word"))
        )
        target_words = write_scratch(_word_occurrences(texts, "target"))
        frequent_words = write_scratch(
            _word_totals(source_words).filter(col("texts") >= min_texts)
        )
        cooccurrences = _count_cooccurrences(
            salted_join(
                source_words, frequent_words, ["word"], "inner", spread_by="text"
            ),
            salted_join(
                target_words,
                _word_totals(target_words),
                ["word"],
                "inner",
                spread_by="text",
            ),
        )
        # Round so that floating-point summation order cannot break ties between candidates.
        dice = expr("round(2 * evidence / both_totals, 9)")
        best_candidate = min_by("candidate", struct(-dice, "candidate")).alias(
            "proposed_translation"
        )
        return materialize(
            cooccurrences.groupBy("word", "text_count").agg(best_candidate)
        )


def glossary_learning(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Learn word translations from the log, and publish the new ones as proposed glossary entries.

    For words already in the glossary, the existing translation is included for comparison.
    """
    terms = Glossary(load(spark, data_dir, "glossary")).terms("mr")
    known_translations = terms.selectExpr(
        "term AS word", "lower(translation) AS known_translation"
    )
    proposals = materialize(
        align_words(last_replies(load(spark, data_dir, "translation_log")))
        .join(known_translations, "word", "left")
        .select("word", "text_count", "known_translation", "proposed_translation")
    )
    new_entries = proposals.filter("known_translation IS NULL").selectExpr(
        "'mr' AS src_lang",
        "'en' AS dst_lang",
        "word AS term",
        "proposed_translation AS translation",
    )
    publish(new_entries, f"{out_dir or create_scratch_folder(spark)}/proposed_entries")
    return proposals


def _word_occurrences(texts: DataFrame, words_col: str) -> DataFrame:
    """Return each word's count (`uses`) and mean relative position (`place`) per text."""
    return (
        texts.selectExpr(
            "text",
            f"size({words_col}) AS length",
            f"posexplode({words_col}) AS (n, word)",
        )
        .groupBy("text", "length", "word")
        .agg(count("*").alias("uses"), expr("avg((n + 0.5D) / length) AS place"))
    )


def _word_totals(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("word").agg(
        count("*").alias("texts"), F.sum("uses").alias("total")
    )


def _count_cooccurrences(source_words: DataFrame, target_words: DataFrame) -> DataFrame:
    """Compute the position-weighted co-occurrence count of each `word` and English `candidate`.

    The words of a long text are hashed into tiles to distribute their cross product across tasks.
    """

    def group_into_tiles(occurrences: DataFrame, side: str) -> DataFrame:
        tile_id = expr(
            f"pmod(xxhash64(word), ceil(length / {WORDS_PER_TILE})) AS {side}_tile"
        )
        entries = collect_list(struct("word", "uses", "place", "texts", "total"))
        return occurrences.groupBy("text", tile_id).agg(entries.alias(side))

    weight = f"1 - {DISTANCE_PENALTY}D * abs(source.place - target.place)"
    return (
        group_into_tiles(source_words, "source")
        .join(group_into_tiles(target_words, "target"), "text")
        .repartition(
            shuffle_partitions(source_words.sparkSession),
            "text",
            "source_tile",
            "target_tile",
        )
        .withColumn("source", explode("source"))
        .withColumn("target", explode("target"))
        .groupBy(
            "source.word",
            col("source.texts").alias("text_count"),
            col("target.word").alias("candidate"),
            expr("source.total + target.total AS both_totals"),
        )
        .agg(expr(f"sum(least(source.uses, target.uses) * ({weight})) AS evidence"))
    )
