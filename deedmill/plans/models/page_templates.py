"""Page clustering by layout, so that table settings can be chosen per template."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from deedmill.operators.ruled_tables import PAGE
from deedmill.sources.inputs import load
from deedmill.workspace import truncate_lineage

NUM_TEMPLATES = 6

# Sum heights as decimals so that identical pages get identical means regardless of row order.
_FEATURES = {
    "char_height": """double(sum(try_cast(bottom - top AS decimal(28, 15))) FILTER (WHERE is_char))
                      / nullif(count_if(is_char), 0)""",
    "left_x": "min(x0)",
    "right_x": "max(x1)",
    "line_count": "count_if(kind = 'line')",
    "rect_count": "count_if(kind = 'rect')",
}


def layout_features(page_objects: DataFrame) -> DataFrame:
    """Compute character height, margins, and line and rectangle counts for each page with text."""
    return (
        page_objects.drop("text")
        .distinct()
        .withColumn("is_char", col("kind") == "char")
        .groupBy(*PAGE)
        .agg(*(expr(sql).alias(name) for name, sql in _FEATURES.items()))
        .filter("char_height IS NOT NULL")
    )


def cluster_pages(
    page_objects: DataFrame, num_templates: int = NUM_TEMPLATES
) -> DataFrame:
    """Return each page's features and `cluster_no`, using k-means on the standardized features."""
    pages = truncate_lineage(layout_features(page_objects))
    if pages.isEmpty():
        return pages.withColumn("cluster_no", lit(0))
    stages = [
        VectorAssembler(inputCols=list(_FEATURES), outputCol="measures"),
        StandardScaler(inputCol="measures", outputCol="features", withMean=True),
        KMeans(k=num_templates, predictionCol="cluster_no", seed=0, tol=0.01),
    ]
    return (
        Pipeline(stages=stages)
        .fit(pages)
        .transform(pages)
        .select(*pages.columns, "cluster_no")
    )


def page_template_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each page in the archive to one of at most six layout clusters."""
    return cluster_pages(load(spark, data_dir, "page_objects"))
