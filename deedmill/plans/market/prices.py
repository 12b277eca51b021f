"""Aggregate registrations and sale prices by location and time period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    try_divide,
)

from deedmill.listing import MORTGAGE, PLACE, SALE
from deedmill.operators.ordering import lag, with_window_measures
from deedmill.operators.quantiles import median, ranked_values
from deedmill.plans.register.deeds import PROPERTY, load_deeds
from deedmill.workspace import materialize

DEED_ORDER = ("deed_date", "deed_no", "row_index")
PERCENTS = (10, 25, 50, 75, 90, 99)
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def filter_priced_sales(deeds: DataFrame) -> DataFrame:
    return deeds.filter(f"doc_type = '{SALE}' AND price > 0")


def roll_up(deeds: DataFrame) -> DataFrame:
    """Aggregate deeds per year at the village, taluka, district and overall levels."""
    is_sale = f"doc_type = '{SALE}'"
    measures = {
        "deed_count": "count(*)",
        "sale_count": f"count_if({is_sale})",
        "mortgage_count": f"count_if(doc_type = '{MORTGAGE}')",
        "sale_total": f"sum(cast(if({is_sale}, coalesce(price, 0), 0) AS decimal(28)))",
        "below_value_count": f"count_if({is_sale} AND price > 0 AND price < official_value)",
    }
    # Pre-aggregate by village so that only the totals are expanded into the four grouping sets.
    village_totals = deeds.groupBy("deed_year", *PLACE).agg(
        *(expr(measure).alias(name) for name, measure in measures.items())
    )
    grouping_sets = [["deed_year", *PLACE[:depth]] for depth in range(len(PLACE) + 1)]
    level_expr = """CASE WHEN grouping(district) = 1 THEN 'all'
                    WHEN grouping(taluka) = 1 THEN 'district'
                    WHEN grouping(village) = 1 THEN 'taluka'
                    ELSE 'village' END AS level"""
    return (
        village_totals.groupingSets(grouping_sets, "deed_year", *PLACE)
        .agg(
            expr(level_expr),
            *(F.sum(name).try_cast("bigint").alias(name) for name in measures),
        )
        .select("deed_year", "level", *PLACE, *measures)
    )


def price_trend(deeds: DataFrame) -> DataFrame:
    """Compute the exact median price per sqm and its year-over-year ratio by village and quarter."""
    rates = (
        filter_priced_sales(deeds)
        .filter("area_sqm > 0")
        .selectExpr(
            *PLACE,
            "trunc(deed_date, 'quarter') AS quarter_start",
            "price / area_sqm AS rate",
        )
        .dropna()
    )
    group_cols = (*PLACE, "quarter_start")
    quarterly_stats = (
        ranked_values(rates, group_cols, "rate")
        .groupBy(*group_cols)
        .agg(F.max("value_count").alias("sale_count"), median().alias("median_rate"))
    )
    # Window partitions stay small: one row per quarter, regardless of a village's sales volume.
    quarter_window = Window.partitionBy(*PLACE).orderBy(
        expr("year(quarter_start) * 4 + quarter(quarter_start)")
    )
    prior_year_rate = F.max("median_rate").over(quarter_window.rangeBetween(-4, -4))
    return quarterly_stats.withColumns(
        {
            "year_ratio": try_divide("median_rate", prior_year_rate),
            "trailing_sales": F.sum("sale_count").over(
                quarter_window.rangeBetween(-3, 0)
            ),
        }
    )


def price_quantiles(
    deeds: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Compute approximate sale price percentiles per district and year using mergeable sketches."""
    estimates = percentile_approx(
        "price", [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    price_by_percentile = map_from_arrays(lit(list(percentiles)), "estimates")
    return (
        filter_priced_sales(deeds)
        .groupBy("district", "deed_year")
        .agg(count("*").alias("sale_count"), estimates.alias("estimates"))
        .select("*", explode(price_by_percentile).alias("percent", "price_estimate"))
        .select("district", "deed_year", "percent", "sale_count", "price_estimate")
    )


def find_resales(deeds: DataFrame) -> DataFrame:
    """Pair each sale with the previous sale of the same property."""
    sales = materialize(
        filter_priced_sales(deeds).select(*PROPERTY, *DEED_ORDER, "price").dropna()
    )
    previous_sale = lag(struct("row_index", "deed_date", "price"))
    return (
        with_window_measures(sales, PROPERTY, DEED_ORDER, before=previous_sale)
        .filter("before IS NOT NULL")
        .selectExpr(
            "row_index",
            "before.row_index AS previous_row_index",
            *PROPERTY,
            "datediff(deed_date, before.deed_date) AS days_held",
            "price / before.price AS price_ratio",
        )
    )


def registration_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly deed counts and sale totals from village level to the whole register."""
    return roll_up(load_deeds(spark, data_dir))


def village_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median sale price per sqm by village and quarter, with its year-over-year ratio."""
    return price_trend(load_deeds(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate sale price percentiles per district and year."""
    return price_quantiles(load_deeds(spark, data_dir))


def repeat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holding period and price ratio between consecutive sales of each property."""
    return find_resales(load_deeds(spark, data_dir))
