"""Logistic regression over arrays of tokens."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col

from deedmill.workspace import create_scratch_folder

# The model has one weight per hashed feature and label, so these two limits bound its size.
NUM_FEATURES = 1 << 15
MAX_LABELS = 256
MAX_ITERATIONS = 25


def train_classifier(
    examples: DataFrame, label_col: str, l2_penalty: float = 2.0
) -> PipelineModel | None:
    """Train a model to predict `label_col` from `tokens`, or return None if there are no examples.

    `l2_penalty` does not scale with the number of examples. It prevents overfitting to infrequent
    names, while still allowing a rare label to be learned from its distinctive tokens.
    """
    label_counts = dict(
        examples.groupBy(label_col).count().limit(MAX_LABELS + 1).collect()
    )
    if not label_counts:
        return None
    if len(label_counts) > MAX_LABELS:
        raise ValueError(
            f"{label_col} has over {MAX_LABELS} values, so it is not a class label"
        )
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES, binary=True
    )
    indexer = StringIndexerModel.from_labels(
        sorted(label_counts), label_col, "label_no"
    )
    lr_model = LogisticRegression(
        labelCol="label_no",
        regParam=l2_penalty / sum(label_counts.values()),
        standardization=False,
        maxIter=MAX_ITERATIONS,
    ).fit(hasher.transform(indexer.transform(examples)))
    # Save and reload to drop the training summary, whose SparkSession must not be sent to tasks.
    model_path = f"{create_scratch_folder(examples.sparkSession)}/regression"
    lr_model.save(model_path)
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=sorted(label_counts)
    )
    return PipelineModel(
        [hasher, LogisticRegressionModel.load(model_path), label_decoder]
    )


def classify(examples: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Replace `tokens` with the `predicted` label and its `confidence`; null without a model."""
    passthrough_cols = [name for name in examples.columns if name != "tokens"]
    if model is None:
        return examples.selectExpr(
            *passthrough_cols, "string(NULL) AS predicted", "double(NULL) AS confidence"
        )
    confidence = array_max(vector_to_array(col("probability")))
    return model.transform(examples).select(
        *passthrough_cols, "predicted", confidence.alias("confidence")
    )
