"""Test that a shop partitioned by ID block yields the same records while reading fewer files."""

import pytest

from shoprelay import schemas as S
from shoprelay.config import DEFAULT_RUN
from shoprelay.jobs.layout import partition_shop
from shoprelay.operators.joins import LookupScope, Scope
from shoprelay.operators.thinning import MAX_RANGES
from shoprelay.plans.members import member_records
from shoprelay.plans.order_items import get_order_lines
from shoprelay.plans.orders import order_records
from shoprelay.plans.products import product_records
from shoprelay.sources.shop import open_shop
from shoprelay.storage.folders import Scratch
from tests.awkward import IDS
from tests.helpers import (
    SPECS,
    assert_tables_equal,
    run_duckdb_query,
    execute_with_shuffle_metrics,
    rows,
)


def test_partition_shop_assigns_every_row_to_its_id_block(spark, awkward, folder):
    blocks_df = partition_shop(spark, awkward, folder.path, ids_per_block=1000)
    assert_tables_equal(
        blocks_df.toArrow(),
        run_duckdb_query(awkward, SPECS.statement("rows_by_thousand_ids")),
    )


def test_plans_return_same_records_from_partitioned_shop(spark, awkward, folder):
    partition_shop(spark, awkward, folder.path, ids_per_block=3)
    unpartitioned = open_shop(spark, awkward)
    partitioned = open_shop(spark, folder.path)
    keys_df = Scratch(spark).table(
        spark.createDataFrame([(key,) for key in IDS[::7]], "id long")
    )
    for plan in (member_records, order_records, product_records):
        expected = plan(unpartitioned, DEFAULT_RUN, Scope(keys_df)).toArrow()
        assert_tables_equal(
            plan(
                partitioned, DEFAULT_RUN, LookupScope(keys_df, Scratch(spark))
            ).toArrow(),
            expected,
        )
    lines_df = get_order_lines(partitioned, scope=LookupScope(keys_df, Scratch(spark)))
    assert_tables_equal(
        lines_df.toArrow(),
        get_order_lines(unpartitioned, scope=Scope(keys_df)).toArrow(),
    )


def test_sparse_changes_use_dynamic_partition_pruning(spark, shop, tmp_path):
    changed_ids = range(5, 20 * (MAX_RANGES + 12), 20)
    output_dir = tmp_path / "blocks"
    for key in range(changed_ids.stop):
        shop.order(key, meta={"_order_total": str(key)})
    partition_shop(spark, shop.write(), str(output_dir), ids_per_block=10)
    for table in (S.POSTS, S.POST_META):
        pruned_files = list(
            output_dir.glob(f"{table}.parquet/id_block_10=*[13579]/part-*")
        )
        assert len(pruned_files) == len(changed_ids)
        for file in pruned_files:
            file.write_text("made unreadable for the test")

    scope = Scope(
        spark.range(changed_ids.start, changed_ids.stop, changed_ids.step),
        Scratch(spark),
    )
    orders_df = order_records(open_shop(spark, output_dir), DEFAULT_RUN, scope)
    assert "dynamicpruningexpression" in execute_with_shuffle_metrics(orders_df)[0]
    assert rows(orders_df, "order_number", "order_total_value") == [
        (key, key) for key in changed_ids
    ]


def test_ids_per_block_must_be_positive(spark, awkward, folder):
    with pytest.raises(ValueError, match="positive"):
        partition_shop(spark, awkward, folder.path, ids_per_block=0)
