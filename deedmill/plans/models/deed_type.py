"""Deed type classification from a deed's details and parties."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    concat,
    concat_ws,
    expr,
    lit,
    regexp_extract_all,
    transform,
)

from deedmill.functions.text import WORD, to_ascii_digits, extract_words
from deedmill.listing import PARTY_CELLS
from deedmill.plans.models.holdout import report_accuracy, save_model, with_split
from deedmill.plans.models.token_classifier import classify, train_classifier
from deedmill.plans.register.deeds import load_deeds
from deedmill.workspace import materialize, create_scratch_folder


def deed_tokens() -> Column:
    """Tokenize a deed's details and parties, prefixing each party token with its role.

    A standalone zero value is kept in its token, because a zero price indicates a gift.
    """

    def tokenize_parties(role: str) -> Column:
        prefix = lit(f"{role}:")
        return transform(
            extract_words(concat_ws("", role)), lambda word: concat(prefix, word)
        )

    details = to_ascii_digits(concat_ws("", "other_info"))
    token_pattern = rf"{WORD}(?: ?: (?:रु\. )?0(?![0-9,./]*[0-9]))?"
    detail_tokens = regexp_extract_all(details, lit(token_pattern), 0)
    return array_distinct(concat(detail_tokens, *map(tokenize_parties, PARTY_CELLS)))


def predict_deed_types(deeds: DataFrame, out_dir: str) -> DataFrame:
    """Train on labelled deeds and predict the type of the test and unlabelled deeds.

    The model and its test accuracy are saved in `out_dir`.
    """
    cleaned_deeds = deeds.withColumn(
        "doc_type", expr("if(trim(doc_type) != '', doc_type, NULL)")
    )
    examples = materialize(
        with_split(cleaned_deeds, "doc_type", "deed_no").select(
            "row_index", "split", "doc_type", deed_tokens().alias("tokens")
        )
    )
    model = train_classifier(examples.filter("split = 'train'"), "doc_type")
    save_model(model, f"{out_dir}/model")
    predictions = classify(examples.filter("split != 'train'"), model)
    report_accuracy(predictions, "doc_type", "predicted", f"{out_dir}/metrics")
    return predictions.selectExpr(
        "row_index", "split", "predicted AS predicted_type", "confidence"
    )


def deed_type_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the deed types missing from scraped records, and evaluate on a holdout set."""
    return predict_deed_types(
        load_deeds(spark, data_dir), out_dir or create_scratch_folder(spark)
    )
