"""An exact Jaccard self-join on word shingles, implemented as a grouped prefix join.

Shingles are globally ordered by ascending frequency. Two sets that meet the similarity threshold
must share a shingle in their prefixes (the first few shingles of each). Documents with the same
prefix and size form a group. Groups are joined on their prefix shingles, candidate group pairs are
pruned by size and positional filters, and the remaining pairs are expanded to their members.
Member pairs that pass the parity sketch filter are then verified on the full sets.
"""

import hashlib
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    least,
    max_by,
    mode,
    nvl,
    pmod,
    posexplode,
    row_number,
    struct,
    when,
    xxhash64,
)

from deedmill.llm.arrays import to_list_array, sizes_to_offsets, distinct, top_bits
from deedmill.llm.counters import count_cells, downcast_counts
from deedmill.llm.documents import (
    KEY,
    Columns,
    compute_text_features,
    select_with_key,
    slice_text_batches,
    to_keyed_structs,
    join_findings,
)
from deedmill.llm.parity import may_be_similar, parity_sketch
from deedmill.llm.words import Words
from deedmill.operators.graph import connected_components, with_components
from deedmill.operators.joins import join_with_salt_count, salt_count, salted_join
from deedmill.workspace import materialize, scratch_tables

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# Shingles are ordered by their counts in a table of `2 ** FREQUENCY_BITS` buckets. Any ordering
# finds the same links; more buckets produce fewer false positive candidates.
FREQUENCY_BITS = 22

_LEADERS_TRIED_FIRST = 3
_SHINGLES_PER_CANDIDATE = 20
_LARGE_GROUP_SIZE = 100


def find_similar_components(
    docs: DataFrame, min_percent: int = MIN_PERCENT, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's smallest id).

    Words are split on ASCII whitespace, with A to Z lowercased. A text's shingles are its n-grams
    of `shingle_words` words; a shorter text is a single shingle. Two documents are linked if their
    Jaccard similarity is at least `min_percent` percent. A text without words is never linked.
    A connected component whose ids are all null has a null id.
    """
    return _compute_components(docs, min_percent, shingle_words).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, min_percent: int = MIN_PERCENT, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the row with the smallest id in each component from `find_similar_components`.

    Texts without words are always kept. Ties on id are broken by a hash of the text.
    """
    keep_flags = (
        _compute_components(docs, min_percent, shingle_words)
        .filter("size > 0")
        .groupBy(*KEY, (struct(*KEY) == col("first")).alias("stays"))
        .count()
        .filter("count > 1 OR NOT stays")
    )
    flagged = join_findings(
        to_keyed_structs(docs), materialize(keep_flags.drop("count"))
    )
    deduplicated = flagged.filter("stays").dropDuplicates(list(KEY))
    return flagged.filter("stays IS NULL").unionByName(deduplicated).select("row.*")


def find_similar_pairs(
    docs: DataFrame, min_percent: int = MIN_PERCENT, shingle_words: int = SHINGLE_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets, and a mapping from each row to its set.

    Links have columns `a`, `b`, `intersection` and `union`. The mapping has `doc_id` and `set`,
    which is null for a text without words. Identical sets are one node, so exact duplicates produce
    no pairs. Near-duplicates do, so prefer `find_similar_components` unless you need the links.
    """
    with scratch_tables(docs.sparkSession) as store:
        join = _PrefixJoin(docs, min_percent, shingle_words, store)
        links = join.links_between(
            *join.contest(join.sets.withColumn("component", col("set")))
        )
        return materialize(links), materialize(join.rows.select("doc_id", "set"))


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text."""
    for batch in slice_text_batches([pa.record_batch({"text": texts})]):
        words = Words(batch["text"], lower=True)
        gram_hashes = cache(words.gram_hashes)
        for offset, count in zip(
            words.borders.tolist(), words.counts.tolist(), strict=False
        ):
            size = min(count, shingle_words) or 1
            yield distinct(gram_hashes(size)[offset : offset + count - size + 1])


def _compute_components(
    docs: DataFrame, min_percent: int, shingle_words: int
) -> DataFrame:
    """Materialize each row with its component's `first` document and smallest id.

    A few likely candidates per group are verified first, which connects most near-duplicates. While
    two large clusters still share a shingle, each member of one is checked against a representative
    of the other. The exhaustive search then skips pairs within the same component, which avoids
    comparing near-duplicates pairwise.
    """
    with scratch_tables(docs.sparkSession) as store:
        join = _PrefixJoin(docs, min_percent, shingle_words, store)
        links = join.links_to_leaders()
        while True:
            assignments = connected_components(links).withColumnRenamed("node", "set")
            labelled = join.sets.join(assignments, "set", "left")
            search_inputs = join.contest(
                labelled.withColumn("component", nvl("component", "set"))
            )
            if (new_links := join.links_between_crowds(*search_inputs)) is None:
                break
            links = links.unionByName(new_links)
        components = with_components(
            join.sets.drop("sketch").withColumnRenamed("set", "node"),
            links.unionByName(join.links_between(*search_inputs)),
            first=F.min(struct(*KEY)),
            component_id=F.min("doc_id"),
        )
        set_components = components.select(
            col("node").alias("set"), "first", "component_id"
        )
        return materialize(
            salted_join(join.rows, set_components, ["set"], "left", spread_by="key")
        )


class _PrefixJoin:
    """The materialized tables of a prefix join, and the similarity searches over them.

    `rows` holds each row's `set` and `group`. `sets` holds each set's first document and `sketch`.
    `entries` is an inverted index of the shingles (`token`) that groups are joined on, where `left`
    is how many of the group's `size` shingles remain, including that one.
    """

    def __init__(
        self,
        docs: DataFrame,
        min_percent: int,
        shingle_words: int,
        store: Callable[[DataFrame], DataFrame],
    ):
        if not 0 < min_percent <= 100:
            raise ValueError("min_percent must be above 0 and at most 100")
        self._docs, self._store = docs, store
        self._min_percent = min_percent
        self._shingle_words = shingle_words
        with scratch_tables(docs.sparkSession) as store_temp:
            signatures = store_temp(_with_prefixes(docs, min_percent, shingle_words))
            self.rows = store(signatures.drop("prefix", "parity"))
            self.entries = store(_shared_prefix_entries(signatures.filter("size > 0")))
            sketch = struct("size", "parity").alias("sketch")
            first_doc = F.min(struct(*KEY, "doc_id", sketch)).alias("first")
            sets = signatures.filter("size > 0").groupBy("set", "group").agg(first_doc)
            self.sets = store(sets.select("set", "group", "first.*"))

    def links_to_leaders(self) -> DataFrame:
        """Verify each group's members against the leaders it matches on the most prefix tokens.

        A group with few matches relative to its size is rarely a duplicate. It is deferred to the
        exhaustive search unless it matches on a token shared by many groups.
        """
        match_counts = (
            self.entries.filter(
                self._may_link("size", "left", "leader.size", "leader.left")
            )
            .groupBy("group", "size", col("leader.group").alias("leader"))
            .agg(F.count("*").alias("count"), F.max("leader.groups").alias("groups"))
        )
        group_window = Window.partitionBy("group")
        rank_window = group_window.orderBy(desc("count"), "leader")
        ranked = match_counts.withColumns(
            {
                "rank": row_number().over(rank_window),
                "meetings": F.sum("count").over(group_window),
            }
        )
        is_candidate = col("meetings") * _SHINGLES_PER_CANDIDATE >= col("size")
        is_candidate |= col("groups") > _LARGE_GROUP_SIZE
        top_leaders = self._store(
            ranked.filter(is_candidate & (col("rank") <= _LEADERS_TRIED_FIRST))
        )
        leader_sets = self.sets.groupBy(col("group").alias("leader")).agg(
            F.min("set").alias("a")
        )
        leaders = salted_join(
            top_leaders, leader_sets, ["leader"], "inner", spread_by="group"
        )
        pairs = salted_join(self.sets, leaders, ["group"], "inner", spread_by="set")
        return self._verified(pairs.selectExpr("a", "set b"))

    def links_between_crowds(
        self, members: DataFrame, shared_entries: DataFrame
    ) -> DataFrame | None:
        """Verify groups outside a hot token's largest component against its best candidate group.

        A token is hot if many of its groups are outside that component. Return None if there are
        no hot tokens or no links are found.
        """
        remaining_ratio = when(col("main"), col("left") / col("size"))
        hot_tokens = (
            shared_entries.groupBy("token")
            .agg(
                count_if(~col("main")).alias("outsiders"),
                max_by("group", remaining_ratio).alias("other_group"),
                max_by("label", remaining_ratio).alias("other_label"),
            )
            .filter(col("outsiders") > _LARGE_GROUP_SIZE)
        )
        if hot_tokens.isEmpty():
            return None
        non_main = shared_entries.filter("NOT main")
        candidates = salted_join(
            non_main, hot_tokens, ["token"], "inner", spread_by="group"
        )
        pairs = candidates.groupBy("group", "label", "other_label").agg(
            mode("other_group")
        )
        links = self._expanded(
            members, pairs.toDF("group", "label", "other_label", "other_group")
        )
        return None if links.isEmpty() else links

    def links_between(self, members: DataFrame, shared_entries: DataFrame) -> DataFrame:
        """Find all links between members with different component labels."""
        # Every cross-component pair on a token has at least one side outside its largest component.
        non_main = shared_entries.filter("NOT main").select(
            "token", struct("group", "label", "size", "left").alias("other")
        )
        pairs = (
            salted_join(shared_entries, non_main, ["token"], "inner", spread_by="group")
            .filter("main OR label < other.label")
            .filter(self._may_link("size", "left", "other.size", "other.left"))
            .selectExpr(
                "group", "label", "other.group other_group", "other.label other_label"
            )
        )
        return self._expanded(members, pairs.distinct())

    def contest(self, labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Materialize the `sets` with a `label` for their `component`, and the shared entries.

        An entry is shared if its token occurs in multiple components. `main` flags the entries of
        each token's largest component.
        """
        label = xxhash64("component").alias("label")
        members = self._store(labelled.select("set", "group", "sketch", label))
        labels = members.select("group", "label").distinct()
        with scratch_tables(labels.sparkSession) as store_temp:
            entries = store_temp(self.entries.drop("leader").join(labels, "group"))
            shared_tokens = (
                entries.groupBy("token", "label")
                .agg(F.count("*").alias("groups"), F.min("size").alias("smallest"))
                .groupBy("token")
                .agg(
                    F.count("*").alias("labels"),
                    max_by("label", "groups").alias("largest"),
                    F.min("smallest").alias("smallest"),
                )
                .filter("labels > 1")
            )
            return members, self._store(
                salted_join(
                    entries,
                    store_temp(shared_tokens),
                    ["token"],
                    "inner",
                    spread_by="group",
                )
                .filter(self._may_link("size", "left", "smallest", "left"))
                .select(
                    *entries.columns, (col("label") == col("largest")).alias("main")
                )
            )

    def _may_link(
        self, size: str, remaining: str, other_size: str, other_remaining: str
    ) -> Column:
        """Check whether two sets can meet the threshold if this is their first shared shingle."""
        max_overlap = least(remaining, other_remaining)
        total = col(size) + col(other_size)
        return 100 * max_overlap >= self._min_percent * (total - max_overlap)

    def _expanded(self, members: DataFrame, group_pairs: DataFrame) -> DataFrame:
        """Expand pairs of labelled groups into member pairs and verify them.

        Pairs that share only a passage multiply as the corpus grows. Parity sketches prune most of
        them, which avoids shuffling their texts.
        """
        side_a = salted_join(
            members, group_pairs, ["group", "label"], "inner", spread_by="set"
        )
        side_a = side_a.selectExpr(
            "set a", "sketch other", "other_group `group`", "other_label label"
        )
        pairs = salted_join(
            members, side_a, ["group", "label"], "inner", spread_by="set"
        )
        is_candidate = may_be_similar(col("sketch"), col("other"), self._min_percent)
        return self._verified(pairs.filter(is_candidate).selectExpr("a", "set b"))

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Materialize the set pairs `a`, `b` that meet the threshold, reading only needed texts."""
        shingle_words = self._shingle_words

        @arrow_udf("intersection bigint, union bigint")
        def compute_overlap(texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
            sets = (shingle_sets(texts, shingle_words) for texts in (texts_a, texts_b))
            pairs = zip(*sets, strict=True)
            sizes = [
                (len(a) + len(b), len(distinct(np.concatenate([a, b]))))
                for a, b in pairs
            ]
            total, union = np.array(sizes, dtype=np.int64).reshape(-1, 2).T
            return pa.StructArray.from_arrays(
                [total - union, union], ["intersection", "union"]
            )

        with scratch_tables(candidates.sparkSession) as store_temp:
            ordered = candidates.filter("a != b").selectExpr(
                "least(a, b) a", "greatest(a, b) b"
            )
            pairs = store_temp(ordered.distinct())
            candidate_sets = pairs.select(
                explode(array("a", "b")).alias("set")
            ).distinct()
            doc_keys = store_temp(
                self.sets.join(candidate_sets, "set").select(*KEY, "set")
            )
            candidate_docs = join_findings(
                select_with_key(self._docs, "text"), doc_keys, "inner"
            )
            texts = store_temp(
                candidate_docs.select("set", "text").dropDuplicates(["set"])
            )
            num_salts = {side: salt_count(pairs, [side]) for side in "ab"}
            for side, other_side in ("ab", "ba"):
                side_texts = texts.toDF(side, f"text_{side}")
                pairs = join_with_salt_count(
                    pairs, side_texts, [side], "inner", other_side, num_salts[side]
                )
            overlap = compute_overlap.asNondeterministic()("text_a", "text_b").alias(
                "sizes"
            )
            links = pairs.select("a", "b", overlap).select("a", "b", "sizes.*")
            return self._store(
                links.filter(f"100 * intersection >= {self._min_percent} * union")
            )


def _with_prefixes(docs: DataFrame, min_percent: int, shingle_words: int) -> DataFrame:
    """Replace each text with its shingles' `size`, digest (`set`), `prefix`, `parity` and `group`."""

    def get_shingle_buckets(batch: pa.RecordBatch) -> np.ndarray:
        words = Words(batch["text"], lower=True)
        shingles = words.gram_hashes(shingle_words)[words.window_starts(shingle_words)]
        return top_bits(shingles, FREQUENCY_BITS)

    frequency = downcast_counts(
        count_cells(docs.select("text"), get_shingle_buckets, 1 << FREQUENCY_BITS)
    )

    def get_prefix(shingles: np.ndarray) -> np.ndarray:
        frequency_order = np.argsort(
            frequency[top_bits(shingles, FREQUENCY_BITS)], kind="stable"
        )
        return shingles[
            frequency_order[: len(shingles) * (100 - min_percent) // 100 + 1]
        ]

    def compute_signatures(texts: pa.Array) -> Columns:
        sets = list(shingle_sets(texts, shingle_words))
        prefixes = [get_prefix(shingles).view(np.int64) for shingles in sets]
        parities = [parity_sketch(shingles) for shingles in sets]
        return {
            "size": [len(shingles) for shingles in sets],
            "set": [
                hashlib.blake2b(s, digest_size=16).digest() if len(s) else None
                for s in sets
            ],
            "prefix": to_list_array(
                np.concatenate(prefixes), sizes_to_offsets(list(map(len, prefixes)))
            ),
            "parity": to_list_array(
                np.concatenate(parities), sizes_to_offsets(list(map(len, parities)))
            ),
        }

    schema = "size bigint, set binary, prefix array<bigint>, parity array<bigint>"
    signatures = compute_text_features(
        select_with_key(docs, "doc_id", "text"), compute_signatures, schema
    )
    return signatures.withColumn("group", xxhash64("size", "prefix"))


def _shared_prefix_entries(signatures: DataFrame) -> DataFrame:
    """Collapse rows into groups and index their prefix shingles, dropping unshared ones.

    An entry's `leader` is the group with the shingle at the earliest position, and therefore with
    the fewest rarer shingles. Frequent shingles are salted, with one leader per salt bucket.
    """
    num_salts = salt_count(
        signatures.select(explode("prefix").alias("token")), ["token"]
    )
    groups = signatures.groupBy("group", "size", "prefix").agg(
        (F.min(xxhash64("set")) != F.max(xxhash64("set"))).alias("several_sets")
    )
    entries = groups.select(
        "*", posexplode("prefix").alias("position", "token")
    ).select(
        "token",
        pmod(xxhash64("token", "group"), num_salts).alias("part"),
        "group",
        "size",
        (col("size") - col("position")).alias("left"),
        # Sets within a group must also be compared, so keep its first shingle as their join key.
        expr("several_sets AND position = 0").alias("inner"),
    )
    bucket_window = Window.partitionBy("token", "part")
    shared_entries = entries.withColumn(
        "groups", F.count("*").over(bucket_window)
    ).filter((col("groups") > 1) | (num_salts > 1) | col("inner"))
    position = (col("size") - col("left")).alias("position")
    leader_struct = struct(position, "group", "size", "left", "groups")
    return shared_entries.select(
        "token",
        "group",
        "size",
        "left",
        F.min(leader_struct).over(bucket_window).alias("leader"),
    )
