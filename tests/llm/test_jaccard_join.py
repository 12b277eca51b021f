import random

from deedmill.llm import jaccard_join
from deedmill.llm.jaccard_join import find_similar_components, find_similar_pairs
from tests.llm import brute_force
from tests.support import assert_same_rows, create_df, to_tuples


def brute_force_min_match_ids(documents, min_percent=75, shingle_size=5):
    components = brute_force.components(documents, min_percent, shingle_size)
    return [
        (doc_id, count, min((documents[i][0] for i in indices), key=brute_force.rank))
        for (doc_id, _), (count, indices) in zip(documents, components, strict=True)
    ]


def make_overlapping_documents(count):
    """Build short documents from a tiny vocabulary so many share a prefix or tie at a threshold."""
    rng = random.Random(1)
    letters = "abcdefghijklmnopqrstuv"
    return [(n, " ".join(rng.sample(letters, rng.randint(1, 7)))) for n in range(count)]


def test_components_match_brute_force(docs, documents):
    assert_same_rows(
        find_similar_components(docs), brute_force_min_match_ids(documents)
    )


def test_groups_of_distinct_sets_are_expanded(spark):
    documents = make_overlapping_documents(900)
    components_df = find_similar_components(
        create_df(spark, "doc_id bigint, text string", documents), 75, 1
    )
    assert_same_rows(components_df, brute_force_min_match_ids(documents, 75, 1))


def test_similar_clusters_merge_without_all_pairs_comparison(spark, monkeypatch):
    # Two clusters of near-duplicates, assigned to different leaders by their distinct rare words.
    common_words = [f"c{n}" for n in range(180)]
    cluster_words = [
        common_words + [f"{prefix}{n}" for n in range(20)] for prefix in "xy"
    ]
    documents = [(n, " ".join([*cluster_words[n % 2], f"own{n}"])) for n in range(600)]
    candidate_counts = []
    original_verify = jaccard_join._PrefixJoin._verified

    def verify_spy(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(jaccard_join, "_LEADERS_TRIED_FIRST", 1)
    monkeypatch.setattr(jaccard_join._PrefixJoin, "_verified", verify_spy)
    components_df = find_similar_components(
        create_df(spark, "doc_id bigint, text string", documents), 75, 1
    )
    assert_same_rows(components_df, [(n, 201, 0) for n in range(600)])
    assert len(candidate_counts) == 3 and sum(candidate_counts) <= 2 * len(documents)


def test_each_similar_pair_of_distinct_sets_is_returned_once(spark):
    documents = make_overlapping_documents(300)
    pairs_df, members_df = find_similar_pairs(
        create_df(spark, "doc_id bigint, text string", documents), 50, 1
    )
    sets = {
        set_id: brute_force.shingles(documents[n][1], 1)
        for n, set_id in to_tuples(members_df)
    }
    actual = [
        (frozenset({sets[a], sets[b]}), *sizes) for a, b, *sizes in to_tuples(pairs_df)
    ]
    expected = brute_force.similar_sets(sets.values(), 50)
    assert len(actual) == len(set(actual))
    assert set(actual) == {
        (frozenset({a, b}), len(a & b), len(a | b)) for a, b in expected
    }
