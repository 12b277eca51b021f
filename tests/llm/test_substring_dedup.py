import pytest

from deedmill.llm import count_min
from deedmill.llm.substring_dedup import remove_repeated_spans
from deedmill.workspace import materialize
from tests.llm.brute_force import deduplicated_words
from tests.llm.corpus import split_words
from tests.support import assert_same_rows, create_df, to_tuples


@pytest.mark.parametrize(("window", "hashes_per_block"), [(50, 2), (7, 1_000_000)])
def test_dedup_matches_brute_force_even_with_saturated_sketch(
    docs, documents, window, hashes_per_block
):
    actual = to_tuples(
        remove_repeated_spans(docs, window, hashes_per_block).drop("spans")
    )
    expected_words = deduplicated_words(documents, window)
    assert_same_rows(
        [
            (doc_id, count, removed_count, split_words(text))
            for doc_id, count, removed_count, text in actual
        ],
        [
            (doc_id, len(split_words(text)), len(split_words(text)) - len(words), words)
            for (doc_id, text), words in zip(documents, expected_words, strict=True)
        ],
    )


def test_preserves_whitespace_outside_removed_spans(spark):
    texts = [" a  b c\n", "x\n\na b\tc  y\n a b c ", "a b c", None, "c  y a z"]
    deduped_df = remove_repeated_spans(
        create_df(spark, "doc_id bigint, text string", enumerate(texts)), window=3
    )
    assert_same_rows(
        deduped_df.select("doc_id", "spans.start", "spans.end", "text"),
        [
            (0, [], [], " a  b c\n"),
            (1, [1, 5], [4, 8], "x\n\ny\n "),
            (2, [0], [3], ""),
            (3, [], [], None),
            (4, [0], [3], "z"),
        ],
    )


def test_sketch_retains_all_duplicates_with_few_false_positives(spark):
    hashes_df = spark.range(0, 210_000, 1, 4).selectExpr(
        "id", "xxhash64(id % 200000) AS hash"
    )
    num_blocks = count_min.block_count(210_000)
    sketch_df = materialize(count_min.build_sketch(hashes_df, "hash", num_blocks))
    candidates_df = count_min.filter_probable_duplicates(
        hashes_df, "hash", sketch_df, num_blocks, spread_by="id"
    )
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id % 200000 < 10000)", "count_if(id % 200000 >= 10000)"
    ).first()
    assert true_positives == 20_000 and false_positives < 2_000
