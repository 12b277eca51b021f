"""Chain-of-title analysis: property ownership, mortgages and deed citations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode_outer, expr

from deedmill.functions.names import party_names
from deedmill.listing import GIFT, MORTGAGE, RELEASE, SALE
from deedmill.operators.graph import trace_roots
from deedmill.operators.intervals import join_events_to_periods
from deedmill.operators.joins import salted_join
from deedmill.operators.ordering import lead, lag, with_window_measures
from deedmill.plans.market.prices import DEED_ORDER
from deedmill.plans.register.deeds import PROPERTY, REGISTER_KEY, load_deeds
from deedmill.workspace import materialize

CITED_KEY = ("office", "cited_year", "cited_no")


def build_ownership_history(deeds: DataFrame) -> DataFrame:
    """Return one ownership period per claimant of each sale or gift, ending at the next transfer.

    `title_break` is true when no executant was a claimant in the property's previous transfer.
    """
    transfers = materialize(
        deeds.filter(col("doc_type").isin(SALE, GIFT))
        .dropna(subset=[*PROPERTY, "deed_date"])
        .select(
            *PROPERTY,
            *DEED_ORDER,
            party_names("executant").alias("givers"),
            array_distinct(party_names("claimant")).alias("takers"),
        )
    )
    return with_window_measures(
        transfers,
        PROPERTY,
        DEED_ORDER,
        owners=lag("takers"),
        owned_to=lead("deed_date"),
    ).selectExpr(
        "row_index",
        "explode(takers) AS owner_name",
        *PROPERTY,
        "deed_date AS owned_from",
        "owned_to",
        """CASE WHEN size(givers) > 0 AND size(owners) > 0
                THEN NOT arrays_overlap(givers, owners) END AS title_break""",
    )


def mortgages_with_releases(deeds: DataFrame) -> DataFrame:
    """Return each mortgage with the count and earliest date of the releases that cite it."""
    releases = (
        deeds.filter(col("doc_type") == RELEASE)
        .groupBy(*CITED_KEY)
        .agg(count("*"), F.min("deed_date"))
        .toDF(*REGISTER_KEY, "releases", "released_on")
    )
    return deeds.filter(col("doc_type") == MORTGAGE).join(
        releases, list(REGISTER_KEY), "left"
    )


def encumbered_sales(deeds: DataFrame) -> DataFrame:
    """Join each sale to every mortgage on its property that was open on the sale date."""
    relevant_deeds = deeds.filter(col("doc_type").isin(SALE, MORTGAGE, RELEASE))
    columns = (*CITED_KEY, *PROPERTY, *DEED_ORDER, "deed_year", "doc_type", "price")
    dated_deeds = materialize(
        relevant_deeds.dropna(subset="deed_date").select(*columns)
    )
    sales = dated_deeds.filter(col("doc_type") == SALE).selectExpr(
        *PROPERTY, "row_index AS sale_row_index", "deed_date AS sale_date"
    )
    mortgages = mortgages_with_releases(dated_deeds).selectExpr(
        *PROPERTY,
        "row_index AS mortgage_row_index",
        "deed_date AS mortgage_date",
        "released_on",
        "price AS mortgage_amount",
    )
    return join_events_to_periods(
        sales,
        materialize(mortgages),
        PROPERTY,
        day="sale_date",
        between=("mortgage_date", "released_on"),
        ids=("sale_row_index", "mortgage_row_index"),
    ).select(
        "sale_row_index",
        "mortgage_row_index",
        "sale_date",
        "mortgage_date",
        "released_on",
        "mortgage_amount",
    )


def mortgages_by_lender(deeds: DataFrame) -> DataFrame:
    """Aggregate mortgages by lender (claimant). A joint mortgage counts in full for each lender.

    Any release that cites a mortgage closes it, dated or not. Dates only affect the mean time to
    release, which excludes null dates and releases dated before their mortgage. Mortgages with no
    claimant are grouped under a null `lender`.
    """
    relevant_deeds = deeds.filter(col("doc_type").isin(MORTGAGE, RELEASE))
    days_to_release = (
        "if(released_on >= deed_date, datediff(released_on, deed_date), NULL)"
    )
    columns = (
        *CITED_KEY,
        "deed_year",
        "deed_no",
        "doc_type",
        "deed_date",
        "price",
        "claimant",
    )
    return (
        mortgages_with_releases(materialize(relevant_deeds.select(*columns)))
        .withColumn("lender", explode_outer(array_distinct(party_names("claimant"))))
        .groupBy("lender")
        .agg(
            expr("count(*) AS mortgage_count"),
            expr("count_if(releases IS NULL) AS open_count"),
            expr("try_sum(if(releases IS NULL, coalesce(price, 0), 0)) AS open_amount"),
            expr(f"avg({days_to_release}) AS mean_days_to_release"),
        )
    )


def citation_chains(deeds: DataFrame) -> DataFrame:
    """Trace each deed's citations of earlier deeds, returning the root, depth and stop reason."""
    citing_deeds = materialize(
        deeds.selectExpr(
            "row_index AS node",
            *REGISTER_KEY,
            "cited_year",
            "cited_no",
            """CASE WHEN cited_no IS NULL OR cited_year IS NULL THEN 'no_citation'
                    WHEN (cited_year, cited_no) >= (deed_year, deed_no) THEN 'not_earlier'
                    ELSE 'not_found' END AS root_reason""",
        )
    )
    cited_deeds = citing_deeds.select(*REGISTER_KEY, "node").toDF(
        *CITED_KEY, "cited_node"
    )
    forest = salted_join(
        citing_deeds, cited_deeds, CITED_KEY, "left", spread_by="node"
    ).selectExpr(
        "node",
        "if(root_reason = 'not_found', cited_node, NULL) AS parent",
        "root_reason AS label",
    )
    return trace_roots(forest).toDF(
        "row_index", "root_row_index", "depth", "root_reason"
    )


def ownership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's ownership periods, flagging breaks in the chain of title."""
    return build_ownership_history(load_deeds(spark, data_dir))


def sales_under_open_mortgage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales made while the property had an unreleased mortgage."""
    return encumbered_sales(load_deeds(spark, data_dir))


def lender_mortgage_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lender's total and open mortgage counts, open amount and mean days to release."""
    return mortgages_by_lender(load_deeds(spark, data_dir))


def deed_citation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each deed through its citations to the root of title."""
    return citation_chains(load_deeds(spark, data_dir))
