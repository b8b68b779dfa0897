"""Tests for query plans on large or skewed data, triggered by lowering Spark's thresholds."""

import re
from functools import partial

import pytest
from pyspark.sql import functions as F

from shoprelay import schemas as S
from shoprelay.config import DEFAULT_RUN
from shoprelay.jobs import sync
from shoprelay.operators.joins import Scope, fits_broadcast
from shoprelay.operators.merge import Load, merge
from shoprelay.operators.sets import conform_to_schema
from shoprelay.operators.thinning import MAX_RANGES, IdRanges, apply_bloom_filter
from shoprelay.plans.members import member_records
from shoprelay.plans.order_items import get_order_lines
from shoprelay.plans.orders import order_records
from shoprelay.plans.products import get_product_posts, product_records
from shoprelay.plans.refunds import get_affected_net_lines
from shoprelay.reports.backlog import scan_pending_changes
from shoprelay.reports.members import membership_history
from shoprelay.reports.revenue import facet_revenue_rollup
from shoprelay.session import run_in_parallel
from shoprelay.sinks.target import Target
from shoprelay.sources.shop import open_shop
from shoprelay.storage.folders import Scratch
from shoprelay.streaming import sync as streams
from tests.helpers import (
    NO_BROADCAST,
    SPECS,
    assert_tables_equal,
    run_duckdb_query,
    execute_with_shuffle_metrics,
    settings,
)

BROADCAST_KEYS_ONLY = {"spark.sql.autoBroadcastJoinThreshold": "3KB"}
SMALL_PARTITIONS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB",
}

PLANS = {
    "members": lambda shop, scope: member_records(shop, DEFAULT_RUN, scope),
    "orders": lambda shop, scope: order_records(shop, DEFAULT_RUN, scope),
    "lines": lambda shop, scope: get_order_lines(shop, scope=scope),
    "products": lambda shop, scope: product_records(shop, DEFAULT_RUN, scope),
}


@pytest.fixture(scope="module")
def medium(spark, data_dir):
    return open_shop(spark, data_dir / "sf0.01")


@pytest.fixture(scope="module")
def skewed(spark, data_dir):
    """Return a shop with skewed join keys.

    A third of the orders, lines and variations share a hot key, and a third of the customers
    have a null user ID.
    """
    shop = open_shop(spark, data_dir / "sf0.1")
    scratch = Scratch(spark)
    hot_values = {
        S.CUSTOMERS: ("user_id", "NULL"),
        S.POST_META: ("meta_value", "IF(meta_key = '_customer_user', '1', meta_value)"),
        S.ITEMS: ("order_id", "5120"),
        S.POSTS: ("post_parent", "5120"),
    }
    tables = {}
    for name, (column, hot_value) in hot_values.items():
        df = shop.table(name)
        value = F.expr(
            f"IF(pmod(xxhash64({df.columns[0]}), 3) = 0, {hot_value}, {column})"
        )
        tables[name] = scratch.table(df.withColumn(column, value).repartition(8))
    return shop.with_tables(tables)


@pytest.mark.parametrize("name", PLANS)
def test_hot_key_uses_skew_join_and_plan_runs_entirely_in_jvm(spark, skewed, name):
    with settings(spark, NO_BROADCAST | SMALL_PARTITIONS):
        plan, _ = execute_with_shuffle_metrics(PLANS[name](skewed, Scope()))
    assert "skew=true" in plan
    assert not re.search(
        "Cartesian|NestedLoop|Python|BroadcastExchange|SinglePartition", plan
    )


@pytest.mark.parametrize("name", PLANS)
def test_small_key_scope_avoids_shuffling_large_tables(spark, data_dir, name):
    # At a smaller scale factor, the fixed-size term tables would dominate the shuffle volume.
    shop = open_shop(spark, data_dir / "sf0.1")
    with settings(spark, BROADCAST_KEYS_ONLY):
        _, scoped_shuffles = execute_with_shuffle_metrics(
            PLANS[name](shop, Scope(spark.range(10_200, 10_300), Scratch(spark)))
        )
        _, full_shuffles = execute_with_shuffle_metrics(PLANS[name](shop, Scope()))
    assert sum(scoped_shuffles) < sum(full_shuffles) / 10


def test_batch_too_large_to_broadcast_still_prefilters_tables(spark, data_dir):
    shop = open_shop(spark, data_dir / "sf0.1")
    scratch = Scratch(spark)
    shuffled_rows = {}
    for count in (200, 1000):
        keys = (
            shop.items.select("order_item_id")
            .orderBy(F.xxhash64("order_item_id"))
            .limit(count)
        )
        with settings(spark, BROADCAST_KEYS_ONLY):
            scope = Scope(scratch.table(keys), scratch)
            assert fits_broadcast(scope.keys) == (count == 200)
            plan, shuffled_rows[count] = execute_with_shuffle_metrics(
                get_order_lines(shop, scope=scope)
            )
        (meta_filters,) = set(re.findall("PushedFilters: .*meta_key.*", plan))
        assert "GreaterThanOrEqual(order_item_id" in meta_filters
    assert sum(shuffled_rows[1000]) <= 10 * 1000


def test_range_and_bloom_filters_keep_all_keys_with_few_false_positives(spark):
    ids = [-(2**63), -5, 0, None, *range(1000, 90_000, 37), 2**40, 2**63 - 1]
    keys = spark.createDataFrame([(key,) for key in ids], "id long")
    ranges = IdRanges.of(keys)
    other_keys = spark.range(100_000, 200_000)
    assert (len(ranges.bounds), ranges.n_ids) == (MAX_RANGES, len(ids) - 1)
    assert keys.filter(ranges.cover("id")).count() == ranges.n_ids
    assert other_keys.filter(ranges.cover("id")).isEmpty()
    assert apply_bloom_filter(keys, F.col("id"), keys, len(ids)).count() == len(ids)
    assert apply_bloom_filter(other_keys, F.col("id"), keys, len(ids)).count() < 2000
    assert other_keys.filter(IdRanges.of(keys.limit(0)).cover("id")).isEmpty()


def generate_shop(spark, source, num_customers):
    """Generate `num_customers` customers, each with a single-line order and a refund of it."""

    def generate_table(*columns):
        return Scratch(spark).table(
            spark.range(1, num_customers + 1).selectExpr(*columns)
        )

    tables = {
        S.CUSTOMERS: generate_table("id AS customer_id", "id AS user_id"),
        S.POSTS: generate_table(
            "id", "'shop_order' AS post_type", "'wc-completed' AS post_status"
        ),
        S.POST_META: generate_table(
            "id AS post_id", "'_customer_user' AS meta_key", "id AS meta_value"
        ),
        S.ITEMS: generate_table(
            "explode(array(2 * id, 2 * id + 1)) AS order_item_id",
            "id AS order_id",
            "'line_item' AS order_item_type",
        ),
        S.ITEM_META: generate_table(
            "id AS meta_id",
            "2 * id + 1 AS order_item_id",
            "'_refunded_item_id' AS meta_key",
            "2 * id AS meta_value",
        ),
    }
    conformed_tables = {
        name: conform_to_schema(df, S.TABLE_SCHEMAS[name])
        for name, df in tables.items()
    }
    return open_shop(spark, source).with_tables(conformed_tables)


@pytest.mark.parametrize(
    "plan",
    [
        PLANS["orders"],
        lambda shop, scope: get_affected_net_lines(shop, DEFAULT_RUN.site, scope),
    ],
    ids=["orders", "refunds"],
)
def test_rows_processed_for_ten_changes_do_not_grow_with_shop_size(
    spark, sample, monkeypatch, plan
):
    shops = [generate_shop(spark, sample, size) for size in (5000, 50_000)]
    rows_processed, materialize = [], Scratch.table

    def count_and_materialize(scratch, df):
        # Count every planned shuffle: Spark skips one if a small join side happens to finish first.
        with settings(spark, NO_BROADCAST):
            rows_processed[-1] += df.count() + sum(execute_with_shuffle_metrics(df)[1])
        return materialize(scratch, df)

    monkeypatch.setattr(Scratch, "table", count_and_materialize)
    for shop in shops:
        rows_processed.append(0)
        with settings(spark, BROADCAST_KEYS_ONLY):
            scope = Scope(spark.range(10, 20, numPartitions=1), Scratch(spark))
            scope.scratch.table(plan(shop, scope))
    assert rows_processed[1] <= rows_processed[0] < 300


@pytest.mark.parametrize("report", [membership_history, facet_revenue_rollup])
def test_report_uses_skew_join_without_changing_results(spark, data_dir, report):
    shop = open_shop(spark, data_dir / "sf0.1")
    scratch = Scratch(spark)
    product_id = get_product_posts(shop).agg(F.min("id")).first()[0]
    skew_condition = (
        "meta_key IN ('_product_id', '_variation_id') AND order_item_id % 3 = 0"
    )
    hot_values = {
        S.POSTS: ("post_author", "IF(id % 3 = 0, 1, post_author)"),
        S.ITEM_META: (
            "meta_value",
            f"IF({skew_condition}, '{product_id}', meta_value)",
        ),
    }
    skewed_shop = shop.with_tables(
        {
            name: scratch.table(
                shop.table(name).withColumn(column, F.expr(value)).repartition(8)
            )
            for name, (column, value) in hot_values.items()
        }
    )
    with settings(spark, NO_BROADCAST | SMALL_PARTITIONS):
        result = report(spark, skewed_shop)
        plan, _ = execute_with_shuffle_metrics(result)
    assert "skew=true" in plan and "SinglePartition" not in plan
    assert_tables_equal(result.toArrow(), report(spark, skewed_shop).toArrow())


def test_small_upsert_does_not_shuffle_large_multipart_target(spark, folder):
    target = Target(folder, S.TEACHER)
    for count in (40_000, 9_000, 8_000):
        teachers = spark.range(count).selectExpr(
            "id AS teacher_id", f"'load {count}' AS name"
        )
        target.upsert(Load(teachers))
    keys = spark.range(7_950, 8_050).toDF("teacher_id")
    with settings(spark, BROADCAST_KEYS_ONLY):
        merged = merge(target.read_for(keys), [Load(keys)], "teacher_id")
        plan, shuffled_rows = execute_with_shuffle_metrics(merged)
    assert max(shuffled_rows) <= 200 and "GreaterThanOrEqual(teacher_id,7950)" in plan
    assert dict(merged.groupBy("name").count().collect()) == {
        "load 8000": 50,
        "load 9000": 50,
    }


def test_scans_use_predicate_pushdown_and_column_pruning(spark, medium):
    plan, shuffled_rows = execute_with_shuffle_metrics(
        scan_pending_changes(spark, medium)
    )
    assert "EqualTo(table_name,posts)" in plan and not shuffled_rows
    plan, _ = execute_with_shuffle_metrics(get_order_lines(medium, "is_refund"))
    assert "EqualTo(meta_key,_refunded_item_id)" in plan and "post_excerpt" not in plan


def assert_syncs_match_reference_sql(spark, source):
    jobs = [
        streams.stream_sync_members,
        sync.sync_orders,
        sync.sync_items_then_refunds,
        sync.sync_refunds_idempotent,
        streams.stream_sync_order_items,
        streams.stream_sync_products,
    ]
    results = run_in_parallel(spark, [partial(job, spark, source) for job in jobs])
    for job, result in zip(jobs, results, strict=True):
        assert_tables_equal(
            result.toArrow(), run_duckdb_query(source, SPECS.statement(job.__name__))
        )


def test_batch_too_large_to_broadcast_matches_reference_sql(spark, awkward):
    with settings(spark, NO_BROADCAST):
        assert_syncs_match_reference_sql(spark, awkward)


def test_prefiltering_every_table_matches_reference_sql(spark, awkward, monkeypatch):
    for method_name in ("_can_thin", "is_worth_following"):
        monkeypatch.setattr(
            Scope, method_name, lambda scope, *_, **__: scope.keys is not None
        )
    assert_syncs_match_reference_sql(spark, awkward)
