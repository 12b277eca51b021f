import numpy as np
import pytest

from deedmill.llm.quality_classifier import fit_svm, fit_quality_model, log_count_ratios
from tests.llm.corpus import generate_words
from tests.support import create_df, to_tuples

LABELS_SCHEMA = "doc_id bigint, label int"


def test_log_count_ratios_favour_class_with_higher_feature_count():
    ratios = log_count_ratios(np.array([[90, 10, 50, 0], [10, 90, 50, 0]]))
    assert ratios[0] < 0 < ratios[1] and ratios[2:] == pytest.approx(0)


def test_svm_fits_separable_examples_with_unit_margin():
    examples = [
        np.array(features) for features in ([0, 2], [0, 3], [1, 2], [1, 3]) * 10
    ]
    labels = np.array([0, 0, 1, 1] * 10)
    model = fit_svm(
        examples, labels, np.array([[99, 0, 50, 50], [0, 99, 50, 50]]), cost=10
    )
    margins = [model.margins(np.zeros(2, int), features, 1)[0] for features in examples]
    assert margins == pytest.approx(2 * labels - 1, abs=0.15)


def test_model_trained_on_bounded_sample_detects_low_quality_suffix(spark):
    # Synthetic low-quality documents start with clean words; only the second half is corrupted.
    def generate_text(doc_id):
        words = generate_words(doc_id, 200)
        return " ".join(
            words[:100] + [word + "##" * (doc_id % 4 == 0) for word in words[100:]]
        )

    docs = create_df(
        spark, "doc_id bigint, text string", [(n, generate_text(n)) for n in range(400)]
    )
    labels = [(n, int(n % 4 > 0)) for n in range(300)]
    labels += [(1, 1), (2, None), (3, 7), (None, 0), (999, 0)]
    model = fit_quality_model(
        docs, create_df(spark, LABELS_SCHEMA, labels), max_examples=120
    )
    scores = to_tuples(
        docs.filter("doc_id >= 300").select("doc_id", model.score("text"))
    )
    assert all((score > 0.5) == (doc_id % 4 > 0) for doc_id, score in scores)


@pytest.mark.parametrize(
    ("label", "low", "high"), [(None, 0.5, 0.5), (1, 0.9, 1), (0, 0, 0.1)]
)
def test_scores_edge_case_documents_with_fewer_than_two_classes(
    spark, docs, documents, label, low, high
):
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(doc_id, label) for doc_id, _ in documents]
    )
    scores = to_tuples(docs.select(fit_quality_model(docs, labels_df).score("text")))
    assert len(scores) == len(documents) and all(
        low <= score <= high for (score,) in scores
    )
