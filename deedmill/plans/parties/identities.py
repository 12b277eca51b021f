"""Entity resolution for people and firms across villages, scripts, initials and misspellings.

Matching operates on *profiles*: distinct combinations of spelling, title and place. Phonetically
similar profiles become a candidate pair only if they share a blocking key (`scope`): a place, a
property, a deed citation, a co-party on a deed, or both being firms. The matcher must then accept
the pair. Conflicting titles, differing final vowels and being counterparties on a deed all count
against a merge. No rule depends on how common a name is, so records about unrelated parties never
change a cluster.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    nvl,
    posexplode_outer,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from deedmill.functions.names import sound_key, titled_parties
from deedmill.listing import PARTY_CELLS, PLACE
from deedmill.operators.graph import connected_components, node_id
from deedmill.operators.joins import salted_join
from deedmill.operators.similarity import one_edit_links
from deedmill.plans.models.party_match import score_pairs, train_matcher
from deedmill.plans.register.deeds import current_deeds
from deedmill.sources.inputs import load
from deedmill.workspace import truncate_lineage, materialize, repartition_small_input

# Firm name suffixes: limited, company, developers, credit society, society, bank.
FIRM_WORDS = ("मर्यादित", "कंपनी", "विकासक", "पतसंस्था", "संस्था", "बँक")

_MOST_FREQUENT_PROFILE = "min(struct(-mentions, party_name, node))"


def resolve_identities(records: DataFrame, matcher: PipelineModel | None) -> DataFrame:
    """Return every mention of a party with its `party_id` and that party's `standard_name`."""
    mentions = materialize(_extract_mentions(records))
    profiles = materialize(_build_profiles(mentions))
    firms = profiles.filter("kind = 'firm'").select(
        "node", "sound", lit(b"").alias("scope")
    )
    candidate_pairs = (
        _phonetic_pairs(firms.union(_co_party_scopes(mentions)))
        .union(_spelling_variant_pairs(profiles))
        .union(
            _phonetic_or_abbreviated_pairs(
                _blocking_scopes(profiles, mentions, current_deeds(records))
            )
        )
    )
    edges = _filter_accepted_pairs(
        truncate_lineage(candidate_pairs.filter("a != b").distinct()), profiles, matcher
    )
    # A profile with no edges is its own party, so only linked profiles need further processing.
    linked_profiles = profiles.select("node", "party_name", "mentions").join(
        connected_components(edges), "node"
    )
    resolved_profiles = materialize(
        _split_counterparties(materialize(linked_profiles), mentions)
    )
    standard_names = resolved_profiles.groupBy("component").agg(
        expr(f"{_MOST_FREQUENT_PROFILE}.party_name AS standard_name")
    )
    parties = salted_join(
        resolved_profiles, standard_names, ["component"], "inner", spread_by="node"
    ).selectExpr(
        "node",
        "nullif(component, node) AS other_id",
        "nullif(standard_name, party_name) AS other",
    )
    overrides = parties.dropna(how="all", subset=["other_id", "other"])
    return salted_join(
        mentions, overrides, ["node"], "left", spread_by="row_index"
    ).selectExpr(
        "row_index",
        "role",
        "party_no",
        "party_name",
        "lower(hex(coalesce(other_id, node))) AS party_id",
        "coalesce(other, party_name) AS standard_name",
    )


def party_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every party mention in the deed records, with one id per resolved person or firm."""
    labelled_pairs = repartition_small_input(
        load(spark, data_dir, "party_reviews")
    ).dropna(subset="same_party")
    records = repartition_small_input(load(spark, data_dir, "deed_records"))
    return resolve_identities(records, train_matcher(labelled_pairs))


def _extract_mentions(records: DataFrame) -> DataFrame:
    """Return each mention with its phonetic key (`sound`), `kind` if known, and profile `node`."""
    firm_words = split(sound_key(lit(" ".join(FIRM_WORDS)), final_vowels=True), " ")
    is_firm = arrays_overlap(split("sound", " "), firm_words)
    return (
        records.withColumn("place", node_id(*PLACE))
        .unpivot(["row_index", "place"], list(PARTY_CELLS), "role", "cell")
        .withColumn("parties", titled_parties("cell"))
        .withColumn("has_company", size("parties") > 1)
        # posexplode_outer stops Spark from inferring a non-empty filter that re-parses each cell.
        .select("*", posexplode_outer("parties").alias("n", "party"))
        .filter("n IS NOT NULL")
        .withColumns({"party_no": col("n") + 1, "party_name": col("party.name")})
        .withColumn("sound", sound_key(col("party_name"), final_vowels=True))
        .withColumn("kind", when(is_firm, "firm").otherwise(col("party.kind")))
        .withColumn("node", node_id("place", "party_name", "kind"))
        .drop("cell", "parties", "n", "party")
    )


def _build_profiles(mentions: DataFrame) -> DataFrame:
    """Count mentions per profile, filling a null `kind` from its (place, phonetic key) group.

    If the group has conflicting kinds, the fill value is `unclear`, so that an untitled profile
    cannot link them transitively. `is_commonest` flags the most frequent profile in each group.
    """
    phonetic_window = Window.partitionBy("place", "sound")
    min_kind = F.min("kind").over(phonetic_window)
    max_kind = F.max("kind").over(phonetic_window)
    most_frequent_node = expr(_MOST_FREQUENT_PROFILE).over(phonetic_window)["node"]
    return (
        mentions.groupBy("place", "sound", "party_name", "kind")
        .agg(count("*").alias("mentions"))
        # Node ids do not compress, so recompute them after the shuffle.
        .withColumn("usual", when(min_kind != max_kind, "unclear").otherwise(min_kind))
        .withColumn("node", node_id("place", "party_name", "kind"))
        .withColumn("is_commonest", col("node") == most_frequent_node)
        .withColumn("kind", coalesce("kind", "usual"))
        .drop("usual")
    )


def _blocking_scopes(
    profiles: DataFrame, mentions: DataFrame, deeds: DataFrame
) -> DataFrame:
    """Return each profile's blocking keys: its place, properties, deeds and the deeds they cite.

    Keys are only compared between matching names, so a 64-bit hash is sufficient. The result may
    contain duplicate rows.
    """

    def build_blocking_key(*columns: str) -> Column:
        return when(isnotnull(columns[-1]), xxhash64(node_id(*columns)))

    blocking_keys = array(
        build_blocking_key(*PLACE, "property_no"),
        build_blocking_key("office", "deed_year", "deed_no"),
        build_blocking_key("office", "cited_year", "cited_no"),
    )
    deed_scopes = deeds.select(
        "row_index", explode(array_compact(blocking_keys)).alias("scope")
    )
    # Force a sort-merge join: `deed_scopes` is so narrow that Spark might otherwise broadcast it.
    by_deed = salted_join(
        mentions, deed_scopes.hint("merge"), ["row_index"], "inner", spread_by="node"
    )
    by_place = profiles.select("node", "sound", xxhash64("place"))
    return by_deed.select("node", "sound", "scope").union(by_place)


def _co_party_scopes(mentions: DataFrame) -> DataFrame:
    """Return a blocking key (`scope`) for each other person listed in the same cell as a profile.

    Only names that occur in multiple places are used, since only they can link places. Party lists
    are deduplicated before the self-join.
    """
    people = mentions.filter("kind IS DISTINCT FROM 'firm'")
    multi_place_flags = people.groupBy("sound").agg(
        expr("min(place) != max(place) AS travels")
    )
    joint_mentions = people.filter("has_company")
    party_lists = (
        salted_join(
            joint_mentions,
            multi_place_flags.filter("travels"),
            ["sound"],
            "left_semi",
            "row_index",
        )
        .groupBy("row_index", "role")
        .agg(sort_array(collect_set(struct("node", "sound"))).alias("people"))
        .filter("size(people) > 1")
    )
    members = party_lists.select(node_id("people").alias("list"), inline("people"))
    distinct_members = truncate_lineage(members.distinct())
    co_parties = distinct_members.select("list", col("sound").alias("companion"))
    return (
        salted_join(distinct_members, co_parties, ["list"], "inner", spread_by="node")
        .filter("sound != companion")
        .select("node", "sound", node_id("companion").alias("scope"))
    )


def _phonetic_pairs(profile_scopes: DataFrame) -> DataFrame:
    """Pair profiles that share a scope and phonetic key with the group's minimum node id."""
    members = truncate_lineage(profile_scopes.withColumnRenamed("node", "a").distinct())
    representatives = members.groupBy("scope", "sound").agg(
        F.min("a").alias("b"), count("*").alias("size")
    )
    representatives = representatives.filter("size > 1")
    return salted_join(
        members, representatives, ["scope", "sound"], "inner", spread_by="a"
    ).select("a", "b")


def _spelling_variant_pairs(profiles: DataFrame) -> DataFrame:
    """Pair profiles in a place whose phonetic keys differ by one edit or by surname position."""
    phonetic_keys = profiles.filter("is_commonest").select("place", "sound", "node")
    surname_first_keys = phonetic_keys.select(
        "place",
        regexp_replace("sound", "^(.+) ([^ ]+)$", "$2 $1").alias("sound"),
        col("node").alias("a"),
    )
    reordered_pairs = surname_first_keys.join(phonetic_keys, ["place", "sound"]).select(
        "a", "node"
    )
    return one_edit_links(
        repartition_small_input(phonetic_keys), ["place"], "sound"
    ).union(reordered_pairs)


def _phonetic_or_abbreviated_pairs(profile_scopes: DataFrame) -> DataFrame:
    """Within a scope, pair each profile with its lowest-id phonetic match and with its full name.

    An abbreviated name (initials or no middle name) is paired with a full name only if exactly one
    in the scope matches. All forms of a name share its first letter and surname, so profiles are
    shuffled only once, on a hash of both and the scope (`kin`), and the forms are generated after
    the shuffle.
    """
    blocking_key = expr(
        "xxhash64(scope, left(sound, 1), substring_index(sound, ' ', -1)) AS kin"
    )
    name_forms = """explode(if(size(given) = 0 OR arrays_overlap(given, initials), array(sound),
        array_distinct(array(
            sound,
            concat_ws(' ', words[0], surname),
            concat_ws(' ', words[0], slice(initials, 2, size(given)), surname),
            concat_ws(' ', words[0], slice(letters, 2, size(given)), surname),
            concat_ws(' ', initials, surname),
            concat_ws(' ', letters, surname))))) AS form"""
    match_aggs = {
        "smallest": "min(if(form = sound, node, NULL))",
        "full": "min(if(form = sound, NULL, node))",
        "first_full": "min(nullif(sound, form))",
        "last_full": "max(nullif(sound, form))",
    }
    form_window = Window.partitionBy("kin", "form")
    return (
        profile_scopes.groupBy(blocking_key)
        .agg(collect_set(struct("node", "sound")).alias("members"))
        .filter("size(members) > 1")
        .select("kin", inline("members"))
        .withColumn("words", split("sound", " "))
        .selectExpr(
            "*",
            "slice(words, 1, size(words) - 1) given",
            "element_at(words, -1) surname",
        )
        .withColumn(
            "initials", expr("transform(given, w -> regexp_extract(w, '^.h*', 0))")
        )
        .withColumn("letters", expr("transform(given, w -> left(w, 1))"))
        .selectExpr("kin", "node", "sound", name_forms)
        .withColumns(
            {name: expr(sql).over(form_window) for name, sql in match_aggs.items()}
        )
        .filter("form = sound")
        .selectExpr(
            "node a",
            "explode(array(smallest, if(first_full = last_full, full, NULL))) b",
        )
        .dropna()
    )


def _filter_accepted_pairs(
    pairs: DataFrame, profiles: DataFrame, matcher: PipelineModel | None
) -> DataFrame:
    """Keep the pairs that the matcher accepts, unless a title or final vowel rules them out."""
    for side in "ab":
        attributes = profiles.select("node", "party_name", "kind", "sound")
        side_attributes = attributes.toDF(
            side, f"name_{side}", f"kind_{side}", f"sound_{side}"
        )
        pairs = pairs.join(side_attributes, side)
    pairs = pairs.withColumns(
        {f"words_{side}": split(f"sound_{side}", " ") for side in "ab"}
    )
    has_extra_vowel = """exists(array_except(words_{0}, words_{1}),
                              word -> array_contains(words_{1}, concat(word, 'a')))"""
    endings_differ = (
        f"{has_extra_vowel.format(*'ab')} OR {has_extra_vowel.format(*'ba')}"
    )
    compatible_pairs = pairs.filter(
        f"coalesce(kind_a = kind_b, NOT ({endings_differ}))"
    )
    return (
        score_pairs(compatible_pairs, matcher).filter("predicted_same").select("a", "b")
    )


def _split_counterparties(linked_profiles: DataFrame, mentions: DataFrame) -> DataFrame:
    """If a component's profiles are counterparties on a deed, detach all but the most frequent."""
    roles = mentions.select("row_index", "role", "node")
    deed_window = Window.partitionBy("row_index", "component")
    counterparties = (
        salted_join(roles, linked_profiles, ["node"], "inner", spread_by="row_index")
        .withColumn("stays", expr(_MOST_FREQUENT_PROFILE).over(deed_window)["node"])
        .withColumn(
            "opposed",
            F.min("role").over(deed_window) != F.max("role").over(deed_window),
        )
        .filter("opposed AND node != stays")
    )
    detached_nodes = counterparties.select(
        "node", node_id("node").alias("own")
    ).distinct()
    return linked_profiles.join(detached_nodes, "node", "left").withColumn(
        "component", nvl("own", "component")
    )
