"""Source language classification, trained on the translation service's detected languages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    isnotnull,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from deedmill.functions.text import has_devanagari, extract_words
from deedmill.plans.models.holdout import report_accuracy, save_model, with_split
from deedmill.plans.models.token_classifier import classify, train_classifier
from deedmill.plans.translation.service_log import CALL_ORDER
from deedmill.sources.inputs import load
from deedmill.workspace import materialize, create_scratch_folder


def language_tokens(text_col: str) -> Column:
    """Extract script, word and suffix tokens from a text. Suffixes generalize to unseen words."""
    lowercase_text = lower(text_col)
    script = when(has_devanagari(text_col), "#devanagari").otherwise("#other")
    suffixes = regexp_extract_all(
        lowercase_text, lit(r"[\p{L}\p{M}]{2}(?![\p{L}\p{M}])"), 0
    )
    suffix_tokens = transform(suffixes, lambda suffix: concat(lit("-"), suffix))
    return array_distinct(
        concat(array(script), extract_words(lowercase_text), suffix_tokens)
    )


def predict_languages(calls: DataFrame, out_dir: str) -> DataFrame:
    """Train on each text's latest detected language and classify the test and unlabelled texts.

    The model and its test accuracy are saved in `out_dir`.
    """
    detection_order = when(isnotnull("detected_lang"), struct(*CALL_ORDER))
    texts = calls.groupBy("source_text").agg(
        F.min("call_id").alias("first_call_id"),
        max_by("detected_lang", detection_order).alias("language"),
    )
    examples = materialize(
        with_split(texts, "language", "first_call_id").select(
            "first_call_id",
            "split",
            "language",
            language_tokens("source_text").alias("tokens"),
        )
    )
    model = train_classifier(examples.filter("split = 'train'"), "language")
    save_model(model, f"{out_dir}/model")
    predictions = classify(examples.filter("split != 'train'"), model)
    report_accuracy(predictions, "language", "predicted", f"{out_dir}/metrics")
    return predictions.selectExpr(
        "first_call_id", "split", "predicted AS predicted_lang"
    )


def source_language_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the source language of logged texts, so that it can be set without a service call."""
    calls = load(spark, data_dir, "translation_log")
    return predict_languages(calls, out_dir or create_scratch_folder(spark))
