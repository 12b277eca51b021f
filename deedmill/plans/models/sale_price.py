"""Sale price estimation from place, area and date.

The model is a lookup table: a baseline log price per square metre for each village, taluka and
district and for the whole register, plus a single yearly growth rate. It uses medians because some
listed prices are off by a factor of ten.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    expr,
    lit,
    percentile_approx,
    posexplode,
    year,
)

from deedmill.listing import PLACE, SALE
from deedmill.operators.joins import broadcast_or_salted_join
from deedmill.plans.models.holdout import report
from deedmill.plans.register.deeds import load_deeds
from deedmill.sources.tables import publish
from deedmill.workspace import materialize, create_scratch_folder

FIRST_PREDICTED_YEAR = 2023
# Weight of the parent region's estimate, as a pseudo-count of sales.
PRIOR_WEIGHT = 0.5

_YEARS = f"datediff(deed_date, DATE '{FIRST_PREDICTED_YEAR}-01-01') / 365.25D"
_LOG_RATE = "ln(price) - ln(area_sqm)"
_MAX_LOG_PRICE = 700


def fit_price_levels(sales: DataFrame) -> DataFrame:
    """Return `region`, `level`, `sales` and the yearly `growth` of log prices."""
    growth = _yearly_growth(sales)
    level = expr(_LOG_RATE) - growth * expr(_YEARS)
    return (
        sales.select(explode(_region_hierarchy()).alias("region"), level.alias("level"))
        .groupBy("region")
        .agg(
            percentile_approx("level", 0.5, 1000).alias("level"),
            count("*").alias("sales"),
        )
        .withColumn("growth", lit(growth))
    )


def predict_prices(sales: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_price`. Levels with few or no sales are shrunk towards the parent region's."""
    smoothed_level = f"""aggregate(regions, double(NULL), (outer, r) ->
        (r.sales * r.level + {PRIOR_WEIGHT} * coalesce(outer, r.level))
        / (r.sales + {PRIOR_WEIGHT}))"""
    keyed_sales = sales.withColumn("place", array(*PLACE))
    price_levels = (
        keyed_sales.select("place", *PLACE)
        .distinct()
        .select("place", posexplode(_region_hierarchy()).alias("depth", "region"))
        .join(model, "region")
        .groupBy("place", "growth")
        .agg(expr("sort_array(collect_list(struct(depth, level, sales))) AS regions"))
        .selectExpr("place", "growth", f"{smoothed_level} AS level")
    )
    log_price = f"ln(area_sqm) + level + growth * {_YEARS}"
    clamped_log_price = (
        f"least(greatest({log_price}, -{_MAX_LOG_PRICE}), {_MAX_LOG_PRICE})"
    )
    return broadcast_or_salted_join(
        keyed_sales, price_levels, ["place"], "left", spread_by="row_index"
    ).selectExpr(
        *sales.columns,
        f"if(level IS NULL, NULL, exp({clamped_log_price})) AS predicted_price",
    )


def predict_recent_sale_prices(deeds: DataFrame, out_dir: str) -> DataFrame:
    """Fit on earlier sales and predict recent prices; save the model and metrics in `out_dir`."""
    sales = materialize(
        deeds.filter(
            f"doc_type = '{SALE}' AND area_sqm > 0 AND deed_date IS NOT NULL"
        ).select("row_index", *PLACE, "area_sqm", "deed_date", "price")
    )
    is_recent = year("deed_date") >= FIRST_PREDICTED_YEAR
    model = publish(
        fit_price_levels(sales.filter(~is_recent).filter("price > 0")),
        f"{out_dir}/model",
    )
    predictions = materialize(
        predict_prices(sales.filter(is_recent), model).select(
            "row_index", "price", "predicted_price"
        )
    )
    report(
        predictions.filter("price > 0"),
        f"{out_dir}/metrics",
        test_rows="count(*)",
        median_error="percentile_approx(abs(predicted_price / price - 1), 0.5)",
    )
    return predictions


def sale_price_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate the expected price of recent sales to help detect price anomalies."""
    return predict_recent_sale_prices(
        load_deeds(spark, data_dir), out_dir or create_scratch_folder(spark)
    )


def _region_hierarchy() -> Column:
    """Return the regions that contain a sale, from the whole register down to its village."""
    return array(*(F.slice(array(*PLACE), 1, depth) for depth in range(len(PLACE) + 1)))


def _yearly_growth(sales: DataFrame) -> float:
    """Estimate the within-place slope of log unit price over time, using yearly medians."""
    yearly_medians = sales.groupBy(*PLACE, year("deed_date")).agg(
        expr(f"percentile_approx({_LOG_RATE}, 0.5, 1000) AS rate"),
        expr(f"avg({_YEARS}) AS years"),
        count("*").alias("sales"),
    )
    place_stats = yearly_medians.groupBy(*PLACE).agg(
        expr("sum(sales) * covar_pop(rate, years) AS covariance"),
        expr("sum(sales) * var_pop(years) AS variance"),
    )
    return (
        place_stats.selectExpr("try_divide(sum(covariance), sum(variance))").first()[0]
        or 0.0
    )
