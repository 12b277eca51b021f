"""Party name matching with a classifier trained on reviewed name pairs."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_join, col, expr, lit, replace

from deedmill.functions.names import party_names, sound_key
from deedmill.plans.models.holdout import report, save_model, with_split
from deedmill.sources.inputs import load
from deedmill.workspace import (
    truncate_lineage,
    create_scratch_folder,
    repartition_small_input,
)

# For each word of one name, the minimum edit distance to any word of the other. An initial has
# distance 0 to a word that starts with it.
_WORD_DISTANCES = """transform({own}, x -> array_min(transform({other}, y ->
    if(x RLIKE '^.h*$' AND startswith(y, x) OR y RLIKE '^.h*$' AND startswith(x, y),
       0, levenshtein(x, y)))))"""

# `short` and `long` hold the words of the two phonetic keys; `short` has fewer characters.
_FEATURES = {
    "worst_of_short": "array_max(short_distances)",
    "worst_of_long": "array_max(long_distances)",
    "unmatched_of_long": "size(array_remove(long_distances, 0))",
    "first_words": "greatest(short_distances[0], long_distances[0])",
    "last_words": "greatest(element_at(short_distances, -1), element_at(long_distances, -1))",
    "first_words_apart": "levenshtein(short[0], long[0])",
    "extra_words": "size(long) - size(short)",
    "edits_in_any_order": (
        "levenshtein(array_join(sort_array(short), ' '), array_join(sort_array(long), ' '))"
    ),
}


def with_features(pairs: DataFrame) -> DataFrame:
    """Add symmetric distance features between `name_a` and `name_b`."""
    phonetic_keys = (
        sound_key(array_join(party_names(replace(name, lit("\n"), lit(" "))), " "))
        for name in ("name_a", "name_b")
    )
    return (
        pairs.withColumn("sounds", array(*phonetic_keys))
        .withColumn(
            "sounds", expr("sort_array(transform(sounds, s -> struct(length(s), s))).s")
        )
        .selectExpr(
            "*", "split(sounds[0], ' ') AS short", "split(sounds[1], ' ') AS long"
        )
        .selectExpr(
            "*",
            _WORD_DISTANCES.format(own="short", other="long") + " AS short_distances",
            _WORD_DISTANCES.format(own="long", other="short") + " AS long_distances",
        )
        .select(
            *pairs.columns, *(expr(sql).alias(name) for name, sql in _FEATURES.items())
        )
    )


def train_matcher(labelled_pairs: DataFrame) -> PipelineModel | None:
    """Train a decision tree to predict `same_party`, or return None if there are no pairs."""
    examples = truncate_lineage(
        with_features(labelled_pairs).selectExpr(*_FEATURES, "int(same_party) label")
    )
    if examples.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    # Require several pairs per leaf to avoid overfitting to a single mislabelled pair.
    tree = DecisionTreeClassifier(maxDepth=4, minInstancesPerNode=4, seed=0)
    return Pipeline(stages=[assembler, tree]).fit(examples)


def score_pairs(pairs: DataFrame, matcher: PipelineModel | None) -> DataFrame:
    """Add `match_score` and `predicted_same`. Without a model, require a phonetic word match."""
    featurized_pairs = with_features(pairs)
    if matcher is None:
        score = expr("double(worst_of_short = 0 AND first_words = 0)")
    else:
        featurized_pairs = matcher.transform(featurized_pairs)
        score = 1 - vector_to_array(col("probability"))[0]
    predictions = featurized_pairs.select(*pairs.columns, score.alias("match_score"))
    return predictions.withColumn("predicted_same", col("match_score") >= 0.5)


def match_parties(reviews: DataFrame, out_dir: str) -> DataFrame:
    """Train on labelled pairs and score the test and unlabelled pairs.

    The model and its test precision and recall are saved in `out_dir`.
    """
    pairs = with_split(reviews, "same_party", "pair_id")
    matcher = train_matcher(pairs.filter("split = 'train'"))
    save_model(matcher, f"{out_dir}/model")
    predictions = truncate_lineage(
        score_pairs(pairs.filter("split != 'train'"), matcher)
    )
    true_positives = "count_if(predicted_same AND same_party)"
    report(
        predictions.filter("split = 'test'"),
        f"{out_dir}/metrics",
        test_rows="count(*)",
        precision=f"try_divide({true_positives}, count_if(predicted_same))",
        recall=f"try_divide({true_positives}, count_if(same_party))",
    )
    return predictions.select("pair_id", "split", "match_score", "predicted_same")


def party_match_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score the unreviewed name pairs, and evaluate on a holdout set."""
    reviews = repartition_small_input(load(spark, data_dir, "party_reviews"))
    return match_parties(reviews, out_dir or create_scratch_folder(spark))
