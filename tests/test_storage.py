"""Tests that table writes are atomic and idempotent."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import create_df, collect_rows
from tillhouse.session import SHARED_FOLDER_SETTING, materialize
from tillhouse.storage.batch_tables import AppendTable, UpsertTable
from tillhouse.storage.warehouse import Warehouse


def create_failing_df(spark):
    return spark.range(8).select(
        when(col("id") < 7, col("id")).otherwise(raise_error("made up")).alias("id")
    )


def test_failed_replace_leaves_table_unchanged(spark, warehouse):
    warehouse.replace_table("numbers", spark.range(1))
    with pytest.raises(Exception, match="made up"):
        warehouse.replace_table("numbers", create_failing_df(spark))
    assert collect_rows(warehouse.table("numbers")) == [(0,)]


def test_table_can_be_rebuilt_from_itself_and_reopened_in_new_namespace(
    spark, warehouse
):
    warehouse.replace_table("numbers", spark.range(1))
    for columns in (["id + 1 AS id"], ["id + 1 AS id"], ["id", "'new' AS note"]):
        warehouse.replace_table(
            "numbers", warehouse.table("numbers").selectExpr(*columns)
        )
    reopened = Warehouse(spark, warehouse.folder, f"{warehouse.namespace}_reopened")
    assert (
        collect_rows(reopened.table("numbers"))
        == collect_rows(warehouse.table("numbers"))
        == [(2, "new")]
    )


@pytest.mark.parametrize("name", ["..", "a/../b", "/etc", "", "a/*"])
def test_warehouse_rejects_path_traversal_and_invalid_names(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.path(name)


def test_batch_append_is_atomic_and_idempotent(spark, warehouse):
    table = AppendTable(warehouse, "numbers", "id bigint")
    with pytest.raises(Exception, match="made up"):
        table.append(0, create_failing_df(spark))
    assert collect_rows(table.rows()) == []
    for batch_no, value in [(0, 1), (0, 99), (1, 2)]:
        table.append(batch_no, spark.range(value, value + 1))
    assert collect_rows(table.rows()) == [(1,), (2,)]


def test_upsert_replaces_all_rows_for_matching_keys_across_compactions(
    spark, warehouse, settings
):
    settings({"spark.sql.shuffle.partitions": "2"})
    schema = "key string, value int"
    table = UpsertTable(warehouse, "pairs", schema, ["key"], max_layers=2)
    batches = [
        [("a", 0), ("a", 1), ("b", 0), (None, 0)],
        [("a", 2)],
        [("c", 3)],
        [(None, 4), ("c", 4), ("c", 5)],
    ]
    for batch_no, rows in [*enumerate(batches), (2, [("b", 9)])]:
        table.upsert(batch_no, create_df(spark, schema, rows))
        settings({"spark.sql.shuffle.partitions": "3"})
    assert collect_rows(table.read()) == [
        ("a", 2),
        ("b", 0),
        ("c", 4),
        ("c", 5),
        (None, 4),
    ]
    assert collect_rows(table.read(before=3)) == [
        ("a", 2),
        ("b", 0),
        ("c", 3),
        (None, 0),
    ]
    assert collect_rows(table.last_written()) == [("c", 4), ("c", 5), (None, 4)]
    with pytest.raises(LookupError):
        table.read(before=2)


def test_single_key_upserts_touch_one_bucket_and_keep_file_count_bounded(
    spark, warehouse, tmp_path
):
    def list_files():
        return set((tmp_path / "warehouse" / "pairs").rglob("*.parquet"))

    table = UpsertTable(
        warehouse, "pairs", "id bigint, value int", ["id"], max_layers=4
    )
    table.upsert(0, spark.range(1_000).withColumn("value", lit(0)))
    initial_files = list_files()
    single_key_df = spark.range(1, numPartitions=1)
    for batch_no in range(1, 51):
        table.upsert(batch_no, single_key_df.withColumn("value", lit(batch_no)))
    assert (
        len(initial_files - list_files()) == 1
        and len(list_files() - initial_files) == 5
    )
    assert (
        len(
            {
                path.rsplit("/", 2)[0]
                for path in table.read(matching=single_key_df).inputFiles()
            }
        )
        == 1
    )
    assert collect_rows(table.read()) == [
        (0, 50),
        *((key, 0) for key in range(1, 1_000)),
    ]


def test_upsert_commits_only_after_layout_file_is_fully_written(
    spark, warehouse, tmp_path
):
    table = UpsertTable(warehouse, "numbers", "id bigint", ["id"])
    table.upsert(0, spark.range(1))
    (tmp_path / "warehouse" / "numbers_layouts" / "b").write_text("[1, [[0, ")
    with pytest.raises(Exception, match="made up"):
        table.upsert(1, create_failing_df(spark))
    table.upsert(1, spark.range(5, 6))
    assert collect_rows(table.read()) == [(0,), (5,)]


def test_materialize_writes_to_shared_folder(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path for path in files
    )


def test_materialize_deletes_replaced_intermediate_but_not_input_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "input"))
    input_df = spark.read.parquet(str(tmp_path / "input"))
    first_df = materialize(input_df, replacing=input_df)
    second_df = materialize(first_df.filter("id > 0"), replacing=first_df)
    assert not any(Path(urlparse(path).path).exists() for path in first_df.inputFiles())
    assert (input_df.count(), second_df.count()) == (3, 2)
