"""Tests for table storage and the shared scratch directory."""

from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from deedmill.listing import CELLS, SOURCE_HEADERS
from deedmill.plans.listings.database import embedded_table, store_records
from deedmill.plans.listings.scrape import append_pages, scrape_pages
from deedmill.plans.register.history import merge_pages, initialize_current_table
from deedmill.sources.tables import JdbcTable, ParquetTable, publish
from deedmill.sources.upserts import UpsertTable
from deedmill.workspace import (
    hadoop_path,
    materialize,
    scratch_scope,
    scratch_tables,
    get_checkpoint_dir,
    repartition_small_input,
)
from tests.support import (
    assert_same_rows,
    create_df,
    make_listing_row,
    make_result_page,
    to_tuples,
)

KEY_VALUE_SCHEMA = "key int, value string"


@pytest.fixture(params=["parquet", "database"])
def table(request, spark, tmp_path):
    if request.param == "parquet":
        return ParquetTable(f"{tmp_path}/table")
    return embedded_table(spark, str(tmp_path), "records")


def test_write_modes(spark, table):
    texts = [None, "", " ", "007\n", "क" * 40_000]
    rows = [{"row_index": 1000 * i, "doc_no": text} for i, text in enumerate(texts)]
    records_df = create_df(spark, "deed_records", rows).select("row_index", *CELLS)
    assert store_records(records_df.limit(0), table, "create") == 0
    assert to_tuples(table.read(spark)) == []
    with pytest.raises(Exception, match="already exists"):
        store_records(records_df, table, "create")
    for _ in range(2):
        assert store_records(records_df, table) == len(texts)
    assert table.read(spark).columns == ["row_index", *SOURCE_HEADERS.values()]
    assert_same_rows(table.read(spark), records_df)


def test_failed_overwrite_preserves_existing_rows(spark, table):
    table.write(spark.range(3))
    with pytest.raises(Exception, match="half way"):
        table.write(
            spark.range(9).selectExpr("if(id = 5, raise_error('half way'), id) AS id")
        )
    assert_same_rows(table.read(spark), spark.range(3))


def test_jdbc_exists_raises_when_database_is_unreachable(spark, tmp_path):
    assert not embedded_table(spark, str(tmp_path), "records").exists(spark)
    with pytest.raises(Exception, match="nowhere"):
        JdbcTable("jdbc:derby:memory:nowhere", "records").exists(spark)


@pytest.mark.parametrize("index", ["row_index", "index"])
def test_partitioned_jdbc_read_returns_all_rows(spark, tmp_path, index):
    table = embedded_table(spark, str(tmp_path), "numbers")
    numbers_df = spark.range(-5, 100).selectExpr(f"nullif(id, 7) AS {index}")
    table.write(numbers_df)
    for connections in (1, 3):
        stored_df = replace(table, connections=connections).read(spark)
        assert stored_df.rdd.getNumPartitions() == connections
        assert_same_rows(stored_df, numbers_df)


def test_jdbc_write_retries_when_rows_are_duplicated(spark, monkeypatch, tmp_path):
    original_save = DataFrameWriter.save
    save_calls = []

    def save_twice_on_first_call(writer, mode):
        save_calls.append(mode)
        original_save(writer, mode=mode)
        if len(save_calls) == 1:
            original_save(writer, mode="append")

    monkeypatch.setattr(DataFrameWriter, "save", save_twice_on_first_call)
    table = embedded_table(spark, str(tmp_path), "numbers")
    assert table.write(spark.range(4), "create") == 4
    assert_same_rows(table.read(spark), spark.range(4))


def test_jdbc_table_repr_hides_credentials():
    # Dummy password used only in this test.
    table = JdbcTable(
        "jdbc:x://db.example?password=sesame", "records", {"password": "sesame"}
    )
    assert "sesame" not in repr(table)


def test_scrape_overwrites_and_append_continues_row_index(spark, table, tmp_path):
    quarantine = ParquetTable(f"{tmp_path}/quarantine")
    page = make_result_page(
        1, make_listing_row("1"), "<tr id=tbdata><td>short", make_listing_row("2")
    )
    pages_df = create_df(spark, "result_pages", [page])
    assert append_pages(pages_df, table, quarantine) == (2, 2)
    assert append_pages(pages_df, table, quarantine) == (2, 4)
    assert_same_rows(table.read(spark).select("row_index"), [(0,), (1,), (2,), (3,)])
    rejected_df = quarantine.read(spark).select("reason", "cells")
    assert to_tuples(rejected_df) == [("bad_arity", ["short"])] * 2
    assert scrape_pages(pages_df, table, quarantine) == table.read(spark).count() == 2


def test_parquet_write_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(ValueError, match="will not be replaced"):
        ParquetTable(str(tmp_path)).write(spark.range(1))
    assert (tmp_path / "notes.txt").exists()


def test_repartitions_only_small_inputs(spark, tmp_path):
    digests_df = spark.range(20_000).selectExpr("md5(string(id)) AS digest")
    single_file_df = publish(digests_df.coalesce(1), f"{tmp_path}/one file")
    parallelism = spark.sparkContext.defaultParallelism
    assert repartition_small_input(single_file_df).rdd.getNumPartitions() >= min(
        parallelism, 2
    )
    multi_file_df = publish(digests_df.repartition(parallelism), f"{tmp_path}/many")
    assert repartition_small_input(multi_file_df) is multi_file_df


def test_upserts_overwrite_by_key_and_survive_compaction(spark, tmp_path):
    table = UpsertTable(str(tmp_path), ["key"])
    assert not table.exists(spark)
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(1, "a"), (2, "b")]))
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(2, "c"), (3, "d")]))
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(2, None)]))
    assert_same_rows(table.read(spark), [(1, "a"), (2, None), (3, "d")])
    table.compact(spark, force=True)
    assert all("snapshots" in file for file in table.read(spark).inputFiles())
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(1, "e")]))
    assert_same_rows(table.read(spark), [(1, "e"), (2, None), (3, "d")])
    table.replace(create_df(spark, KEY_VALUE_SCHEMA, [(9, "z")]))
    assert_same_rows(table.read(spark), [(9, "z")])


def test_read_ignores_uncommitted_upsert(spark, tmp_path):
    table = UpsertTable(str(tmp_path), ["key"])
    table.replace(create_df(spark, KEY_VALUE_SCHEMA, [(1, "a")]))
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    create_df(spark, KEY_VALUE_SCHEMA, [(1, "half")]).write.save(
        f"{tmp_path}/changes/version=1", **no_success_marker
    )
    assert_same_rows(table.read(spark), [(1, "a")])
    table.upsert(create_df(spark, KEY_VALUE_SCHEMA, [(2, "b")]))
    assert_same_rows(table.read(spark), [(1, "a"), (2, "b")])


def test_merge_pages_is_idempotent(spark, tmp_path):
    current_table = UpsertTable(f"{tmp_path}/current", ["office", "reg_year", "doc_no"])
    keyless_table = ParquetTable(f"{tmp_path}/keyless")
    initialize_current_table(
        create_df(spark, "deed_records", []), current_table, keyless_table
    )
    pages_df = create_df(
        spark,
        "result_pages",
        [make_result_page(1, make_listing_row("1"), make_listing_row(""))],
    )
    assert to_tuples(
        merge_pages(pages_df, current_table, keyless_table).select("action")
    ) == [("inserted",)]
    assert merge_pages(pages_df, current_table, keyless_table).isEmpty()
    assert current_table.read(spark).count() == keyless_table.read(spark).count() == 1


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as write_scratch:
        (file,) = write_scratch(spark.range(3).coalesce(1)).inputFiles()
        filesystem, path = hadoop_path(spark, file)
        assert filesystem.exists(path)
    assert not filesystem.exists(path)


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        filesystem, path = hadoop_path(spark, materialize(outer_df).inputFiles()[0])
    assert not filesystem.exists(path)
    assert materialize(outer_df).count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
