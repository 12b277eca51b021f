"""Party graph analysis: connected components over shared deeds and PageRank over sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
)

from deedmill.functions.names import party_names
from deedmill.listing import PARTY_CELLS, SALE
from deedmill.operators.graph import node_id, page_rank, with_components
from deedmill.plans.register.deeds import load_deeds
from deedmill.workspace import truncate_lineage

RANK_ITERATIONS = 20
BUYERS_PER_CHUNK = 32


def find_party_networks(deeds: DataFrame) -> DataFrame:
    """Label each party with the minimum party name and the size of its connected component.

    Linking a deed's parties to its first party yields the same components as linking all pairs.
    """
    edges = truncate_lineage(
        deeds.select(party_names(concat_ws("\n", *PARTY_CELLS)).alias("names"))
        .selectExpr("explode(names) AS party_name", "get(names, 0) AS first_party")
        .distinct()
    )
    return with_components(
        edges.select("party_name").distinct().withColumn("node", node_id("party_name")),
        edges.filter("party_name != first_party").select(
            node_id("party_name").alias("a"), node_id("first_party").alias("b")
        ),
        network_name=F.min("party_name"),
        network_size=count("*"),
    ).select("party_name", "network_name", "network_size")


def rank_parties(deeds: DataFrame) -> DataFrame:
    """Rank parties by PageRank over each sale's buyer-to-seller edges, excluding self-loops."""
    sales = truncate_lineage(
        deeds.filter(col("doc_type") == SALE).select(
            "row_index",
            array_distinct(party_names("claimant")).alias("buyers"),
            array_distinct(party_names("executant")).alias("sellers"),
        )
    )
    sale_parties = sales.selectExpr(
        "row_index AS `group`",
        """stack(3, array_except(buyers, sellers), true, false,
                    array_except(sellers, buyers), false, true,
                    array_intersect(buyers, sellers), true, true) AS (names, sends, receives)""",
    ).select("group", explode("names").alias("node"), "sends", "receives")
    ranks = page_rank(sale_parties, RANK_ITERATIONS).join(
        _count_distinct_buyers(sales), "node", "left"
    )
    return ranks.selectExpr(
        "node AS party_name", "score", "coalesce(payers, 0) AS payer_count"
    )


def party_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group parties into networks connected by shared deeds."""
    return find_party_networks(load_deeds(spark, data_dir))


def party_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank parties by PageRank on the buyer-to-seller payment graph."""
    return rank_parties(load_deeds(spark, data_dir))


def _count_distinct_buyers(sales: DataFrame) -> DataFrame:
    """Count distinct buyers per seller. This is the only step that needs buyer-seller pairs.

    Party lists are deduplicated before exploding, and long buyer lists are chunked across tasks.
    """
    chunks = f"""transform(sequence(1, greatest(size(buyers), 1), {BUYERS_PER_CHUNK}),
                           start -> slice(buyers, start, {BUYERS_PER_CHUNK}))"""
    return (
        sales.selectExpr(f"explode({chunks}) AS buyers", "sellers")
        .distinct()
        .withColumn("payer", explode("buyers"))
        .withColumn("node", explode("sellers"))
        .filter("payer != node")
        .groupBy("node")
        .agg(count_distinct("payer").alias("payers"))
    )
