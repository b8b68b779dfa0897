"""Tests for the sale-to-refund-line index and the syncs that use it to recompute refunds."""

import shutil
from pathlib import Path

import pytest

from shoprelay import schemas as S
from shoprelay.config import CORRECTED, Run
from shoprelay.jobs.sync import sync_items_then_refunds, sync_refunds_idempotent
from shoprelay.operators.sets import conform_to_schema
from shoprelay.sources.shop import open_shop
from shoprelay.storage.tables import Table
from shoprelay.streaming.refunds import look_up_refunds, stream_refund_lookup
from shoprelay.streaming.sync import stream_sync_order_items
from shoprelay.workspace import Workspace
from tests.awkward import build_edge_case_shop
from tests.helpers import SPECS, assert_tables_equal, run_duckdb_query, measured, rows
from tests.shops import ShopRows
from tests.test_streaming import (
    ONE_FILE_PER_BATCH,
    make_chunk_writers,
    fail_stream_after,
)


def test_lookup_is_unaffected_by_batching_and_restart(
    spark, tmp_path, state, monkeypatch
):
    write_first, *remaining_writers = make_chunk_writers(
        build_edge_case_shop(tmp_path / "shop", seed=3), S.ITEM_META, 3
    )
    source = write_first()
    with monkeypatch.context() as patcher, pytest.raises(
        Exception, match="made to stop"
    ):
        fail_stream_after(patcher, Table, "append")
        stream_refund_lookup(spark, source, state)
    for write in remaining_writers:
        write()
    result = stream_refund_lookup(spark, source, state, ONE_FILE_PER_BATCH)
    assert_tables_equal(
        result.toArrow(),
        run_duckdb_query(source, SPECS.statement("stream_refund_lookup")),
    )


def test_updated_refunded_item_id_reassigns_or_removes_line(spark, shop, state):
    shop.order(1).line(10, 1).stored("order_item", 10, quantity=3)
    for line_id in (11, 12, 13, 14):
        shop.refund(line_id, of=10, quantity=-1, total=-line_id)
    with pytest.raises(ValueError, match="no refund index"):
        look_up_refunds(spark, shop.write(), state, [10])
    index = Workspace(spark, shop.write(), state).refund_index
    index.follow(open_shop(spark, shop.write())).awaitTermination()
    existing_files = set(Path(state).rglob("part-*"))

    for line_id, refunded_item_id in ((12, " 020"), (13, None), (14, "none")):
        shop.meta(S.ITEM_META, line_id, "_refunded_item_id", refunded_item_id)
    index.follow(open_shop(spark, shop.write())).awaitTermination()
    assert rows(look_up_refunds(spark, shop.write(), state, [10, 20, 30])) == [
        (11, 10, -1, -11, True, 3, None),
        (12, 20, -1, -12, False, None, None),
    ]
    new_files = map(str, set(Path(state).rglob("part-*")) - existing_files)
    assert spark.read.parquet(*new_files).count() == 1 + 3


def test_index_resumes_from_snapshot_in_another_directory(spark, shop, state, tmp_path):
    stream_refund_lookup(spark, shop.refund(11, 10, -1, -1).write(), state, item_ids=[])
    next_snapshot = shutil.copytree(
        shop.refund(12, 10, -1, -1).write(), tmp_path / "later"
    )
    result = stream_refund_lookup(
        spark, next_snapshot, state, item_ids=spark.range(10, 11)
    )
    assert rows(result, "refund_line_id") == [(11,), (12,)]


@pytest.mark.parametrize("job", [sync_refunds_idempotent, stream_sync_order_items])
def test_sync_using_index_matches_reference_sql(spark, awkward, state, job):
    workspace = Workspace(spark, awkward, state)
    workspace.refund_index.follow(workspace.shop).awaitTermination()
    assert_tables_equal(
        job(spark, awkward, state).toArrow(),
        run_duckdb_query(awkward, SPECS.statement(job.__name__)),
    )


def test_index_tracks_non_streaming_source_by_meta_ids_and_changes(spark, shop, state):
    def run_sync(*changed_ids):
        batch_source = open_shop(
            spark, shop.change(S.ITEMS, *changed_ids).write()
        ).with_tables({})
        items = sync_items_then_refunds(spark, batch_source, state, Run(CORRECTED))
        return rows(items, "order_item_id", "quantity")

    workspace = Workspace(spark, shop.order(1).line(10, 1, _qty="9").write(), state)
    workspace.refund_index.follow(workspace.shop).awaitTermination()
    shop.refund(11, of=10, quantity=-1, total=-1)
    shop.line(12, 1, _qty="-2").add(S.ITEM_META, -5, 12, "_refunded_item_id", "10")
    assert run_sync(12) == run_sync(10) == [(10, 6)]


def build_shop_with_refunds(spark, folder, num_orders):
    """Build `num_orders` orders, each with a sale of 3 units and two refunds of 1 unit."""
    lines = spark.range(3 * num_orders).selectExpr(
        "id AS order_item_id", "id DIV 3 AS order_id"
    )
    refunded_id_expr = "IF(order_item_id % 3 = 0, NULL, STRING(3 * order_id))"
    tables = {
        S.POSTS: spark.range(num_orders).selectExpr(
            "id", "'wc-completed' AS post_status"
        ),
        S.ITEMS: lines.selectExpr("*", "'line_item' AS order_item_type"),
        S.ITEM_META: lines.selectExpr(
            "order_item_id",
            f"""stack(2, 2 * order_item_id, '_qty', IF({refunded_id_expr} IS NULL, '3', '-1'),
                2 * order_item_id + 1, '_refunded_item_id', {refunded_id_expr}
            ) AS (meta_id, meta_key, meta_value)""",
        ),
    }
    for name, table in tables.items():
        writer = conform_to_schema(table, S.TABLE_SCHEMAS[name]).write.option(
            "parquet.page.row.count.limit", 200
        )
        writer.parquet(str(folder / f"{name}.parquet"))
    return ShopRows(folder)


def test_rows_read_for_ten_changes_stay_stable_as_refunds_grow_tenfold(spark, tmp_path):
    rows_read = []
    for size in (16_000, 160_000):
        shop = build_shop_with_refunds(spark, tmp_path / f"shop{size}", size)
        state = tmp_path / str(size)
        stream_sync_order_items(spark, shop.change(S.ITEMS, 0).write(), state)
        sale_ids = range(30, 3 * size, 3 * size // 10)
        source = shop.change(
            S.ITEMS, *[sale_id + n % 3 for n, sale_id in enumerate(sale_ids)]
        ).write()
        with measured(spark, tmp_path) as metrics:
            items = stream_sync_order_items(spark, source, state)
            assert look_up_refunds(spark, source, state, sale_ids).count() == 20
        assert rows(items, "order_item_id", "item_quantity") == [
            (sale_id, 1) for sale_id in (0, *sale_ids)
        ]
        rows_read.append(metrics["rows_read"])
    assert 0 < rows_read[1] < 1.2 * rows_read[0]
