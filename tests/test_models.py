"""Tests for the ML jobs, using held-out rows and inputs with no usable training data."""

from collections import Counter
from datetime import date
from itertools import product
from random import Random
from statistics import fmean, median

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from deedmill.jobs import JOBS
from deedmill.listing import SALE
from deedmill.plans.models.deed_type import deed_tokens, predict_deed_types
from deedmill.plans.models.party_match import score_pairs, train_matcher
from deedmill.plans.models.sale_price import fit_price_levels, predict_prices
from deedmill.plans.models.source_language import predict_languages
from deedmill.plans.models.token_classifier import classify, train_classifier
from deedmill.plans.models.word_alignment import align_words
from deedmill.plans.parties.identities import (
    _phonetic_or_abbreviated_pairs,
    resolve_identities,
)
from deedmill.sources.inputs import load
from deedmill.sources.tables import publish
from tests.brute_force.common import group_by, rows
from tests.brute_force.layout import pages
from tests.brute_force.texts import is_letter, terms
from tests.support import (
    NOON,
    assert_same_rows,
    create_df,
    get_query_plan,
    run_sql,
    to_tuples,
)

FIRST_DEED_CITATION = "मूळ दस्त: 1/2020"
TEXTS_SCHEMA = "other_info string, executant string, claimant string"
SALES_SCHEMA = (
    "row_index bigint, district string, taluka string, village string,"
    " area_sqm double, deed_date date, price bigint"
)


def assert_beats_majority_baseline(predictions, examples, max_error_ratio):
    """Assert that test errors are at most `max_error_ratio` times the majority-class baseline's.

    `examples` maps an ID to (split key, label); `predictions` maps it to (split, predicted label).
    """
    train_labels = [
        label for n, label in examples.values() if label is not None and n % 5
    ]
    expected_splits = {
        key: "unlabelled" if label is None else "test"
        for key, (n, label) in examples.items()
        if label is None or n % 5 == 0
    }
    assert {key: split for key, (split, _) in predictions.items()} == expected_splits
    assert {predicted for _, predicted in predictions.values()} <= set(train_labels)
    ((majority_label, _),) = Counter(train_labels).most_common(1)
    test_ids = [key for key, split in expected_splits.items() if split == "test"]
    errors = sum(predictions[key][1] != examples[key][1] for key in test_ids)
    assert errors <= max_error_ratio * sum(
        majority_label != examples[key][1] for key in test_ids
    )


def test_deed_type_model_beats_baseline_and_scores_new_rows_after_reload(
    spark, data_dir, tmp_path
):
    deeds = run_sql("deed_register", data_dir).select(
        ["row_index", "deed_no", "doc_type"]
    )
    examples = {
        key: (n, doc_type if (doc_type or "").strip() else None)
        for key, n, doc_type in to_tuples(deeds)
    }
    result = to_tuples(JOBS["deed_type_prediction"](spark, data_dir, str(tmp_path)))
    assert_beats_majority_baseline({row[0]: row[1:3] for row in result}, examples, 0.6)
    assert all(0 <= row[3] <= 1 for row in result)

    lease_df = create_df(
        spark, TEXTS_SCHEMA, [("भाडे: 5000; मुदत: 11 महिने", None, None)]
    )
    model = PipelineModel.load(f"{tmp_path}/model")
    scored_df = classify(lease_df.withColumn("tokens", deed_tokens()), model)
    assert scored_df.first()["predicted"] == "भाडेकरार"
    assert spark.read.json(f"{tmp_path}/metrics").first()["accuracy"] > 0.5


def test_classifier_learns_rare_label_from_distinctive_token(spark):
    label_expr = (
        "CASE WHEN id % 250 = 1 THEN 'rare' WHEN id % 3 = 0 THEN 'some' ELSE 'most' END"
    )
    examples_df = spark.range(12_000).selectExpr(
        "id",
        f"{label_expr} AS label",
        f"array('word of ' || {label_expr}, 'name ' || id % 997) AS tokens",
    )
    model = train_classifier(examples_df.filter("id < 8000"), "label")
    assert (
        classify(examples_df.filter("id >= 8000"), model)
        .filter("predicted != label")
        .isEmpty()
    )


def test_deed_type_predictions_are_null_without_training_labels(spark, tmp_path):
    schema = f"row_index bigint, deed_no bigint, doc_type string, {TEXTS_SCHEMA}"
    deeds_df = create_df(spark, schema, [(1, 1, " "), (2, 5, SALE)])
    assert_same_rows(
        predict_deed_types(deeds_df, str(tmp_path)),
        [(1, "unlabelled", None, None), (2, "test", None, None)],
    )


def test_source_language_model_beats_baseline(spark, data_dir):
    examples = {}
    log = sorted(
        rows(data_dir, "translation_log"), key=lambda c: (c["called_at"], c["call_id"])
    )
    for calls in group_by(log, lambda call: call["source_text"]).values():
        first_call_id = min(call["call_id"] for call in calls)
        detected_langs = [
            call["detected_lang"] for call in calls if call["detected_lang"] is not None
        ]
        examples[first_call_id] = (
            first_call_id,
            detected_langs[-1] if detected_langs else None,
        )
    result = to_tuples(JOBS["source_language_model"](spark, data_dir))
    assert_beats_majority_baseline({row[0]: row[1:] for row in result}, examples, 0.5)


def test_single_training_language_is_predicted_for_blank_text(spark, tmp_path):
    calls_df = create_df(
        spark, "translation_log", [(1, NOON, "", 200, "mr"), (2, NOON, " ")]
    )
    assert to_tuples(predict_languages(calls_df, str(tmp_path))) == [
        (2, "unlabelled", "mr")
    ]


def test_binary_classifier_works_after_session_publishes_table(spark, tmp_path):
    labelled_df = create_df(
        spark, "label string, tokens array<string>", [("a", ["x"]), ("b", ["y"])]
    )
    examples_df = publish(labelled_df, f"{tmp_path}/examples")
    predictions_df = classify(examples_df, train_classifier(examples_df, "label"))
    assert_same_rows(
        predictions_df.select("label", "predicted"), [("a", "a"), ("b", "b")]
    )


def test_party_match_model_beats_baseline_and_is_symmetric(spark, data_dir, tmp_path):
    pairs = rows(data_dir, "party_reviews")
    examples = {
        pair["pair_id"]: (pair["pair_id"], pair["same_party"]) for pair in pairs
    }
    result = to_tuples(JOBS["party_match_model"](spark, data_dir, str(tmp_path)))
    assert_beats_majority_baseline({row[0]: row[1::2] for row in result}, examples, 0.6)
    assert all(
        0 <= score <= 1 and is_match == (score >= 0.5)
        for _, _, score, is_match in result
    )

    swapped_pairs = [
        (pair["pair_id"], pair["name_b"], pair["name_a"]) for pair in pairs
    ]
    model = PipelineModel.load(f"{tmp_path}/model")
    rescored_df = score_pairs(create_df(spark, "party_reviews", swapped_pairs), model)
    swapped_scores = dict(to_tuples(rescored_df.select("pair_id", "match_score")))
    assert all(swapped_scores[pair_id] == score for pair_id, _, score, _ in result)


def test_sale_price_model_beats_median_baseline(spark, data_dir):
    deeds = run_sql("deed_register", data_dir).to_pylist()
    sales = [
        d for d in deeds if d["doc_type"] == SALE and d["area_sqm"] and d["deed_date"]
    ]
    sales_by_recency = group_by(sales, lambda sale: sale["deed_date"].year >= 2023)
    baseline_price = median(
        sale["price"] for sale in sales_by_recency[False] if sale["price"]
    )

    result = to_tuples(JOBS["sale_price_model"](spark, data_dir))
    holdout_sales = [
        (sale["row_index"], sale["price"]) for sale in sales_by_recency[True]
    ]
    assert_same_rows([row[:2] for row in result], holdout_sales)
    median_error = median(
        abs(predicted / price - 1) for _, price, predicted in result if price
    )
    assert median_error <= 0.6 * median(
        abs(baseline_price / price - 1) for _, price, _ in result if price
    )


def test_predicted_prices_are_finite_for_unseen_locations_and_null_without_training_data(
    spark,
):
    train_rows = [
        (n, "d", "t", "v", 10.0, date(2020 + n, 1, 1), 1000 * 2**n) for n in range(3)
    ]
    test_df = create_df(
        spark,
        SALES_SCHEMA,
        [
            (7, None, None, "new", 20.0, date(2023, 1, 1)),
            (8, "d", "t", "v", 1.0, date(9999, 1, 1)),
        ],
    )
    model = fit_price_levels(create_df(spark, SALES_SCHEMA, train_rows))
    predictions = dict(
        to_tuples(predict_prices(test_df, model).select("row_index", "predicted_price"))
    )
    assert predictions[7] == pytest.approx(16_000, rel=0.01)
    assert 0 < predictions[8] < float("inf")

    untrained_predictions_df = predict_prices(
        test_df, fit_price_levels(create_df(spark, SALES_SCHEMA, []))
    )
    assert to_tuples(untrained_predictions_df.select("predicted_price")) == [
        (None,),
        (None,),
    ]


def test_learned_translations_match_glossary(spark, data_dir, tmp_path):
    def extract_words(text):
        return set(
            "".join(char if is_letter(char) else " " for char in text.lower()).split()
        )

    replies = to_tuples(
        run_sql("last_replies", data_dir).select(["source_text", "english"])
    )
    word_counts = Counter(
        word
        for text, english in replies
        if extract_words(english)
        for word in extract_words(text)
    )
    glossary = {
        term: english.lower() for term, english in terms(data_dir, "mr").items()
    }
    expected = [
        (word, count, glossary.get(word))
        for word, count in word_counts.items()
        if count >= 5 and any(0x900 <= ord(char) <= 0x97F for char in word)
    ]

    result = to_tuples(JOBS["glossary_learning"](spark, data_dir, str(tmp_path)))
    assert_same_rows([row[:3] for row in result], expected)
    assert (
        fmean(row[2] == row[3] for row in result if row[2] and " " not in row[2])
        >= 0.75
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/proposed_entries"),
        [
            ("mr", "en", word, proposal)
            for word, _, entry, proposal in result
            if entry is None
        ],
    )


@pytest.mark.parametrize("length", [40, 150])
def test_word_alignment_handles_long_distance_reordering(spark, length):
    # Synthetic words; the two halves of each text are swapped in the English translation.
    to_devanagari = str.maketrans("abcdefghij", "कखगघचछजझटठ")
    vocabulary = ["".join(word) for word in product("abcdefghij", repeat=3)]
    rng = Random(0)
    texts = [rng.sample(vocabulary[: 5 * length], length) for _ in range(60)]
    replies = [
        (
            " ".join(text).translate(to_devanagari),
            " ".join(text[length // 2 :] + text[: length // 2]),
        )
        for text in texts
    ]
    alignments = to_tuples(
        align_words(create_df(spark, "source_text string, english string", replies))
    )
    assert len(alignments) > 4 * length
    assert (
        fmean(
            word == english.translate(to_devanagari) for word, _, english in alignments
        )
        > 0.95
    )


def test_page_clusters_explain_half_the_variance(spark, data_dir):
    expected = []
    for page, objects in pages(data_dir).items():
        if heights := [obj.bottom - obj.top for obj in objects if obj.kind == "char"]:
            kind_counts = Counter(obj.kind for obj in objects)
            margins = (min(obj.x0 for obj in objects), max(obj.x1 for obj in objects))
            expected.append(
                (
                    *page,
                    fmean(heights),
                    *margins,
                    kind_counts["line"],
                    kind_counts["rect"],
                )
            )

    result = to_tuples(JOBS["page_template_clusters"](spark, data_dir))
    assert_same_rows([row[:-1] for row in result], expected)
    assert len({row[2:] for row in result}) == len({row[2:-1] for row in result})
    features = np.array([row[2:-1] for row in result])
    clusters = np.array(result)[:, -1]
    assert set(clusters) <= set(range(6))
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    cluster_points = (scaled[clusters == cluster] for cluster in set(clusters))
    within_cluster_sse = sum(
        ((points - points.mean(axis=0)) ** 2).sum() for points in cluster_points
    )
    assert within_cluster_sse <= (scaled**2).sum() / 2


def test_phonetic_and_abbreviated_name_matching_uses_one_shuffle(spark):
    # Synthetic phonetic keys. In scope 2, the abbreviated name matches two full names.
    phonetic_keys = [
        "rm vijy ptil",
        "rm vijy ptil",
        "r v ptil",
        "rm ptil",
        "rm sunil ptil",
        "ptil",
    ]
    nodes_by_scope = {1: [0, 0, 1, 2, 3, 5], 2: [0, 3, 4]}
    scoped_nodes = [
        (node, phonetic_keys[node], scope)
        for scope, nodes in nodes_by_scope.items()
        for node in nodes
    ]
    pairs_df = _phonetic_or_abbreviated_pairs(
        create_df(spark, "node int, sound string, scope bigint", scoped_nodes)
    )
    assert get_query_plan(pairs_df).count("Exchange") == 1
    assert_same_rows(pairs_df.filter("a != b"), [(1, 0), (2, 0), (3, 0)])


@pytest.fixture(scope="module")
def matcher(spark, data_dir):
    return train_matcher(
        load(spark, data_dir, "party_reviews").dropna(subset="same_party")
    )


@pytest.mark.parametrize("strangers", [0, 3000])
def test_identity_resolution_requires_evidence_regardless_of_unrelated_records(
    spark, matcher, strangers
):
    # Synthetic parties. Each mention is (village, executant cell, optional extra fields).
    deed = {"office": "o", "reg_year": "2020", "scraped_at": NOON}
    mentions_by_party = {
        "variants": [
            ("a", "श्री. गाकेश शमित थोठीकर", {**deed, "doc_no": "1"}),
            ("a", "गाकेश श. थोठीकर"),
            ("a", "थोठीकर गाकेश शमित"),
            ("a", "गाकेश शमीत थोठिकर"),
            (
                "b",
                "GAKESH SHAMIT THOTHEEKAR",
                {**deed, "doc_no": "2", "other_info": FIRST_DEED_CITATION},
            ),
        ],
        "rare namesake": [("c", "गाकेश शमित थोठीकर")],
        "sibling": [("a", "मिलिंद शमित थोठीकर")],
        "same companion": [
            ("a", "राम विजय पाटील\nअनिल राम काळे\nलता राम जोशी"),
            ("c", "राम विजय पाटील\nअमोल राम मोरे\nलता राम जोशी"),
        ],
        "namesake": [("b", "राम विजय पाटील")],
        "ambiguous": [("b", "राम पाटील")],
        "cousin": [("b", "राम सुनील पाटील")],
        "same property": [
            ("d", "राम सुनील पाटील", {**deed, "doc_no": "3", "other_info": "मिळकत: 7"}),
            ("d", "राम पाटील", {**deed, "doc_no": "4", "other_info": "मिळकत: 7"}),
        ],
        "neighbour": [("d", "राम अनिल पाटील")],
        "vijay": [("e", "श्री. विजय राम पाटील"), ("e", "विजय राम पाटील")],
        "vijaya": [("e", "सौ. विजया राम पाटील")],
        "ram": [("e", "राम गणेश जोशी")],
        "rama": [("e", "रमा गणेश जोशी")],
        "mr kiran": [("e", "श्री. किरण अनिल काळे")],
        "mrs kiran": [("e", "सौ. किरण अनिल काळे")],
        "giver": [("f", "सुनील राम मोरे", {"claimant": "सुनिल राम मोरे"})],
        "taker": [("f", "सुनिल राम मोरे")],
        "firm": [("a", "सागर सहकारी बँक"), ("g", "मे. सागर सहकारी बँक")],
    }
    mentions = [
        (party, *mention)
        for party, party_mentions in mentions_by_party.items()
        for mention in party_mentions
    ]
    unrelated_mentions = [
        ("stranger", "z", f"राम {n}x पाटील") for n in range(strangers)
    ]
    records = [
        {
            "row_index": n,
            "village": village,
            "executant": executant,
            **(extra_fields[0] if extra_fields else {}),
        }
        for n, (_, village, executant, *extra_fields) in enumerate(
            mentions + unrelated_mentions
        )
    ]
    resolved_df = resolve_identities(create_df(spark, "deed_records", records), matcher)
    first_executants_df = resolved_df.filter("party_no = 1 AND role = 'executant'")
    party_ids = dict(to_tuples(first_executants_df.select("row_index", "party_id")))
    clusters = group_by(
        enumerate(mentions), lambda mention: party_ids[mention[0]]
    ).values()
    assert [{party for _, (party, *_) in cluster} for cluster in clusters] == [
        {p} for p in mentions_by_party
    ]
