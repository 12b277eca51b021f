"""Upsert captured pages into the current deeds table and build each deed's version history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, struct, when

from deedmill.listing import DEED_KEY, DEED_VALUES
from deedmill.operators.html import accepted_records, extract_listing_rows
from deedmill.operators.ordering import (
    lead,
    group_size,
    lag,
    row_number,
    with_window_measures,
)
from deedmill.operators.ranking import latest
from deedmill.plans.register.deeds import SCRAPE_ORDER
from deedmill.sources.inputs import load
from deedmill.sources.tables import ParquetTable, Table, publish
from deedmill.sources.upserts import UpsertTable
from deedmill.workspace import (
    materialize,
    create_scratch_folder,
    repartition_small_input,
)

HAS_KEY = " AND ".join(f"{name} != ''" for name in DEED_KEY)
LACKS_KEY = f"({HAS_KEY}) IS NOT TRUE"


def initialize_current_table(
    records: DataFrame, current_table: UpsertTable, quarantine_table: Table
) -> int:
    """Overwrite `current_table` with the latest record per deed and return the deed count."""
    quarantine_table.write(records.filter(LACKS_KEY))
    latest_df = latest(records.filter(HAS_KEY), DEED_KEY, SCRAPE_ORDER)
    return current_table.replace(
        latest_df.selectExpr(*DEED_KEY, *DEED_VALUES, "scraped_at AS as_of")
    )


def merge_pages(
    pages: DataFrame, current_table: UpsertTable, quarantine_table: Table
) -> DataFrame:
    """Upsert deeds from `pages` into `current_table`; return each written row's key and `action`.

    New deeds are inserted. Existing deeds are updated only if the capture is newer and its values
    differ, so the merge is idempotent.
    """
    listings_df = materialize(
        accepted_records(extract_listing_rows(pages, ["captured_at"]))
    )
    quarantine_table.write(listings_df.filter(LACKS_KEY))
    source_df = latest(
        listings_df.filter(HAS_KEY), DEED_KEY, ["captured_at", "page_id", "row_no"]
    )
    values = struct(*DEED_VALUES)
    target_df = current_table.read(pages.sparkSession).select(
        *DEED_KEY, values.alias("stored"), "as_of"
    )
    should_update = (col("captured_at") > col("as_of")) & (values != col("stored"))
    changes_df = materialize(
        source_df.join(target_df, list(DEED_KEY), "left")
        .withColumn(
            "action", when(isnull("as_of"), "inserted").when(should_update, "updated")
        )
        .filter("action IS NOT NULL")
        .selectExpr(*DEED_KEY, *DEED_VALUES, "captured_at AS as_of", "action")
    )
    current_table.upsert(changes_df.drop("action"))
    current_table.compact(pages.sparkSession)
    return changes_df.select(*DEED_KEY, "action")


def build_version_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, collapsing a deed's consecutive identical scrapes into one row."""
    # Compare columns by hash to avoid shuffling their full text.
    column_hashes = struct(
        *(expr(f"unhex(md5({name})) AS {name}") for name in DEED_VALUES)
    )
    scrapes_df = with_window_measures(
        records.filter(HAS_KEY).select(
            *DEED_KEY, *SCRAPE_ORDER, column_hashes.alias("now")
        ),
        DEED_KEY,
        SCRAPE_ORDER,
        before=lag("now"),
        scrape_no=row_number(),
        scrapes=group_size(),
    )
    changed_cols_sql = ", ".join(
        f"if(now.{name} <=> before.{name}, NULL, '{name}')" for name in DEED_VALUES
    )
    version_starts_df = scrapes_df.filter("now IS DISTINCT FROM before").selectExpr(
        "* EXCEPT (now, before)",
        f"if(scrape_no > 1, concat_ws(',', {changed_cols_sql}), NULL) AS changed",
    )
    return with_window_measures(
        materialize(version_starts_df),
        DEED_KEY,
        ["scrape_no"],
        version_no=row_number(),
        next=lead(struct("scraped_at", "scrape_no")),
    ).selectExpr(
        *DEED_KEY,
        "int(version_no) AS version_no",
        "row_index",
        "scraped_at AS valid_from",
        "next.scraped_at AS valid_to",
        "coalesce(next.scrape_no, scrapes + 1) - scrape_no AS times_seen",
        "changed AS changed_cells",
    )


def deed_upsert_from_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert captured pages into the current deeds table and return every deed with its `action`.

    The first run in `out_dir` initializes the table from the stored records.
    """
    out_dir = out_dir or create_scratch_folder(spark)
    current_table = UpsertTable(f"{out_dir}/current_deeds", DEED_KEY)
    if not current_table.exists(spark):
        records_df = load(spark, data_dir, "deed_records")
        initialize_current_table(
            records_df, current_table, ParquetTable(f"{out_dir}/keyless_records")
        )
    pages_df = repartition_small_input(load(spark, data_dir, "result_pages"))
    actions_df = merge_pages(
        pages_df, current_table, ParquetTable(f"{out_dir}/keyless_rows")
    )
    return (
        current_table.read(spark)
        .join(actions_df, list(DEED_KEY), "left")
        .fillna("kept", "action")
    )


def deed_change_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return the version history of each deed's listing."""
    history_df = build_version_history(load(spark, data_dir, "deed_records"))
    return publish(history_df, f"{out_dir or create_scratch_folder(spark)}/history")
