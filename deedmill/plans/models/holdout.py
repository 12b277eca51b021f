"""Train/test split shared by all classifiers: every fifth labelled example is held out."""

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

log = logging.getLogger(__name__)

TEST_SPLIT_MODULUS = 5


def with_split(examples: DataFrame, label_col: str, id_col: str) -> DataFrame:
    """Add a `split` column set to `train`, `test` or `unlabelled`."""
    split = f"""CASE WHEN {label_col} IS NULL THEN 'unlabelled'
                     WHEN {id_col} % {TEST_SPLIT_MODULUS} = 0 THEN 'test'
                     ELSE 'train' END"""
    return examples.withColumn("split", expr(split))


def save_model(model: PipelineModel | None, path: str) -> None:
    """Save a model for `PipelineModel.load`, or log a warning if it is None (no training data)."""
    if model is None:
        log.warning("nothing to train on, so no model is saved at %s", path)
    else:
        model.write().overwrite().save(path)


def report(
    predictions: DataFrame, path: str, **metrics: str
) -> dict[str, float | None]:
    """Evaluate the SQL aggregates in `metrics`, log them and write them as JSON to `path`."""
    summary = predictions.agg(*(expr(sql).alias(name) for name, sql in metrics.items()))
    summary.write.json(path, mode="overwrite")
    values = predictions.sparkSession.read.json(path, summary.schema).first().asDict()
    log.info("%s: %s", path, values)
    return values


def report_accuracy(
    predictions: DataFrame, label_col: str, prediction_col: str, path: str
) -> dict:
    test_set = predictions.filter("split = 'test'")
    return report(
        test_set,
        path,
        test_rows="count(*)",
        accuracy=f"avg(int({label_col} = {prediction_col}))",
    )
