from collections import Counter

import pytest

import corpus_pipeline
from deedmill.operators.joins import BROADCAST_LIMIT_SETTING, DEFAULT_BROADCAST_LIMIT
from deedmill.workspace import materialize
from tests.llm import brute_force
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    SCHEMA,
    as_rows,
    generate_words,
    split_words,
)
from tests.support import assert_same_rows, create_df, to_tuples

# Synthetic low-quality documents and a synthetic benchmark item.
LOW_QUALITY_DOCUMENTS = [
    (1000 + n, " ".join(f"{word}$$" for word in generate_words(f"junk{n}", 90)))
    for n in range(60)
]
BENCHMARK_ITEMS = [(1, " ".join(generate_words(8, 76)[30:45]))]


@pytest.mark.parametrize("broadcast_limit", [DEFAULT_BROADCAST_LIMIT, 0])
def test_each_stage_processes_previous_stage_output(
    spark, setting, documents, tmp_path, monkeypatch, broadcast_limit
):
    labels = [(doc_id, 1) for doc_id, _ in documents] + [
        (doc_id, 0) for doc_id, _ in LOW_QUALITY_DOCUMENTS[:40]
    ]
    tables = {
        "documents": create_df(
            spark, SCHEMA, as_rows(documents + LOW_QUALITY_DOCUMENTS)
        ),
        "labels": create_df(spark, "doc_id bigint, quality int", labels),
        "benchmark": create_df(spark, "item_id bigint, text string", BENCHMARK_ITEMS),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    stage_inputs = []

    def spy_on_stage(stage):
        def wrapper(spark, docs, sf_dir):
            assert docs.dtypes == tables["documents"].dtypes
            assert set(to_tuples(docs.select(*COLLIDING_COLUMNS))) == {
                ("kept",) * len(COLLIDING_COLUMNS)
            }
            assert docs.filter("n_chars != length(text)").isEmpty()
            stage_inputs.append(to_tuples(docs.select("doc_id", "text")))
            return stage(spark, docs, sf_dir)

        return wrapper

    stages = [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    with setting(BROADCAST_LIMIT_SETTING, broadcast_limit):
        packed_df = corpus_pipeline.run(spark, str(tmp_path))
    _, filtered, deduped, span_deduped, decontaminated = stage_inputs

    assert Counter(filtered) == Counter(documents)
    components = {tuple(indices) for _, indices in brute_force.components(filtered)}
    canonical_ids = [
        min((filtered[i][0] for i in indices), key=brute_force.rank)
        for indices in components
    ]
    assert Counter(doc_id for doc_id, _ in deduped) == Counter(canonical_ids)
    assert set(deduped) <= set(filtered)
    assert_same_rows(
        [(doc_id, split_words(text)) for doc_id, text in span_deduped],
        zip(
            (doc_id for doc_id, _ in deduped),
            brute_force.deduplicated_words(deduped),
            strict=True,
        ),
    )
    hits = brute_force.contamination(span_deduped, BENCHMARK_ITEMS)
    assert_same_rows(
        decontaminated,
        [row for row, hit in zip(span_deduped, hits, strict=True) if not hit[1]],
    )
    assert len(decontaminated) < len(span_deduped)
    assert_same_rows(
        packed_df.filter("piece = 0").select("doc_id"),
        [row[:1] for row in decontaminated],
    )


def test_stages_handle_empty_input(spark, corpus_dir):
    docs = create_df(spark, SCHEMA, [])
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.isEmpty()
