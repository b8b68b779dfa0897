"""Partitioned and bucketed source tables produce the same results with less scanning and shuffling."""

import pytest

from shoprelay import schemas as S
from shoprelay.plans.orders import get_all_orders, with_payment
from shoprelay.sources.shop import CatalogShop, open_shop
from shoprelay.streaming.sync import stream_sync_orders
from tests.helpers import (
    NO_BROADCAST,
    SPECS,
    assert_tables_equal,
    run_duckdb_query,
    execute_with_shuffle_metrics,
    settings,
)


@pytest.fixture(scope="module")
def synced_orders(awkward):
    return run_duckdb_query(awkward, SPECS.statement("stream_sync_orders"))


def test_partitioned_tables_use_partition_pruning(
    spark, awkward, synced_orders, tmp_path
):
    partition_columns = {
        S.CHANGE_LOG: "table_name",
        S.POSTS: "post_type",
        S.POST_META: "meta_key",
        S.CUSTOMERS: [],
    }
    for table_name, column in partition_columns.items():
        df = open_shop(spark, awkward).table(table_name)
        df.write.partitionBy(column).parquet(f"{tmp_path}/{table_name}.parquet")
    shop = open_shop(spark, tmp_path)
    assert_tables_equal(stream_sync_orders(spark, shop).toArrow(), synced_orders)
    plan, _ = execute_with_shuffle_metrics(with_payment(get_all_orders(shop), shop))
    assert "PartitionFilters: [meta_key" in plan


def test_bucketed_tables_are_pivoted_and_joined_without_shuffle(
    spark, awkward, synced_orders, tmp_path
):
    spark.sql(f"CREATE DATABASE bucketed LOCATION '{tmp_path}'")
    bucket_columns = {
        S.CHANGE_LOG: "id",
        S.POSTS: "id",
        S.POST_META: "post_id",
        S.CUSTOMERS: "customer_id",
    }
    for table_name, column in bucket_columns.items():
        df = open_shop(spark, awkward).table(table_name)
        df.write.bucketBy(4, column).saveAsTable(f"bucketed.{table_name}")
    shop = CatalogShop(spark, "bucketed")
    assert_tables_equal(stream_sync_orders(spark, shop).toArrow(), synced_orders)
    with settings(spark, NO_BROADCAST):
        plan, _ = execute_with_shuffle_metrics(with_payment(get_all_orders(shop), shop))
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_overridden_table_is_conformed_to_declared_schema(spark, awkward):
    terms_df = spark.sql("SELECT 'clay' AS NAME, 'unused' AS slug, INT(7) AS term_id")
    shop = open_shop(spark, awkward).with_tables({S.TERMS: terms_df})
    assert shop.terms.dtypes == [("term_id", "bigint"), ("name", "string")]
    assert tuple(shop.terms.first()) == (7, "clay")
