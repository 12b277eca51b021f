import numpy as np
import pytest
from pyspark.sql.functions import col

from deedmill.llm.parity import may_be_similar, parity_sketch

SKETCH_SCHEMA = "struct<size: bigint, parity: array<bigint>>"


def evaluate_random_set_pairs(spark, pair_sizes, min_percent):
    """Run may_be_similar on random set pairs with the given (shared, left-only, right-only) sizes."""
    rng, rows = np.random.default_rng(0), []
    for shared, left_only, right_only in pair_sizes:
        hashes = rng.integers(
            1 << 64, size=left_only + shared + right_only, dtype=np.uint64
        )
        sides = hashes[: left_only + shared], hashes[left_only:]
        rows.append([(len(side), parity_sketch(side).tolist()) for side in sides])
    pairs_df = spark.createDataFrame(rows, f"a {SKETCH_SCHEMA}, b {SKETCH_SCHEMA}")
    result_df = pairs_df.select(may_be_similar(col("a"), col("b"), min_percent))
    return [row[0] for row in result_df.collect()]


@pytest.mark.parametrize("min_percent", [10, 75, 100])
def test_no_false_negatives_at_similarity_threshold(spark, min_percent):
    pair_sizes = []
    for shared in [*range(70), 96, 126, 255, 510, 1023, 3072]:
        max_unshared = shared * 100 // min_percent - shared
        pair_sizes += [
            (shared, left_only, max_unshared - left_only)
            for left_only in (0, max_unshared // 2, max_unshared)
        ]
    assert all(evaluate_random_set_pairs(spark, pair_sizes, min_percent))


def test_low_overlap_pairs_are_pruned(spark):
    pair_sizes = [
        (60, unshared, unshared + extra)
        for unshared in (196, 450, 964, 20_000)
        for extra in (0, 40)
    ]
    assert not any(evaluate_random_set_pairs(spark, pair_sizes, 75))
