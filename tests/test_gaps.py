"""Test syncing records that are missing or stale in the CRM but have no change log entry."""

from decimal import Decimal

import pytest

from shoprelay import schemas as S
from shoprelay.config import Run
from shoprelay.jobs.gaps import sync_missing_references, sync_unlogged_edits
from shoprelay.operators.graph import compute_min_depths
from shoprelay.sinks.delivery import Delivery
from shoprelay.sinks.receivers import Reply
from shoprelay.storage.folders import Scratch
from shoprelay.workspace import Workspace
from tests.helpers import collect_as_dict, rows
from tests.shops import ShopRows


def test_min_depths_converges_in_few_iterations_on_long_chain_with_cycle(
    spark, monkeypatch
):
    writes, original_table = [], Scratch.table
    monkeypatch.setattr(
        Scratch, "table", lambda *args: writes.append(1) or original_table(*args)
    )
    edges_df = spark.range(30, numPartitions=1).selectExpr(
        "id", "IF(id = 29, 25, id + 1)"
    )
    seeds_df = spark.sql(
        "SELECT * FROM VALUES (1L, 0), (8L, 9), (27L, 1), (99L, 4) AS t(id, depth)"
    )
    expected = {n: n - 1 for n in range(1, 25)} | {
        27: 1,
        28: 2,
        29: 3,
        25: 4,
        26: 5,
        99: 4,
    }
    assert (
        collect_as_dict(
            compute_min_depths(seeds_df, edges_df, Scratch(spark)), "id", "depth"
        )
        == expected
    )
    assert len(writes) <= 1 + 2 * 6


def test_fully_loads_missing_records_once_and_reports_broken_references(
    spark, shop, state
):
    shop.customer(5, 50).customer(6, 0).order(1, meta={"_customer_user": "50"})
    shop.order(2, meta={"_customer_user": "0"}).order(
        3, "wc-failed", meta={"_customer_user": "50"}
    )
    shop.post(20, "product_variation", post_parent=21).post(
        21, "product", post_parent=22
    )
    shop.add(S.PRICES, 21, Decimal(9), 4).term(7, "Al Ost", parent=248, linked_to=[21])
    shop.line(10, 1, _product_id="21", _variation_id="20").line(11, 3, _product_id="21")
    source = (
        shop.stored("order_item", 10)
        .stored("order_item", 11)
        .stored("order", 2)
        .write()
    )

    broken = [("order", 3, 1, False), ("product", 22, 3, False)]
    loaded = [("member", 5, 2), ("order", 1, 1), ("product", 20, 1), ("product", 21, 2)]
    loaded = [(*key, True) for key in [*loaded, ("teacher", 7, 2)]]
    assert rows(sync_missing_references(spark, source, state)) == sorted(
        broken + loaded
    )
    report_df = spark.read.parquet(f"{state}/broken_references/rows-*")
    assert rows(report_df, "object_name", "external_id") == [key[:2] for key in broken]
    workspace = Workspace(spark, source, state)
    stock = collect_as_dict(
        workspace.stored(S.PRODUCT), S.PRODUCT.key, "available_stock"
    )
    assert stock == {20: None, 21: 4}
    assert collect_as_dict(workspace.stored(S.ORDER), S.ORDER.key, "loaded_in") == {
        1: 2,
        2: 0,
    }

    still_broken = [("order", 3, 1, False), ("product", 22, 1, False)]
    assert rows(sync_missing_references(spark, source, state)) == still_broken
    assert (workspace.target(S.PRODUCT).state.version, workspace.log.state.version) == (
        2,
        0,
    )


@pytest.fixture
def snapshots(shop, tmp_path):
    old_shop = ShopRows(tmp_path / "old")
    for snapshot, phone, price, teacher in (
        (old_shop, "1", 8, "Al"),
        (shop, "2", 9, "Al Ost"),
    ):
        snapshot.customer(1, 10).add(S.USER_META, 1, 10, "billing_phone", phone)
        snapshot.customer(2, 20).add(S.USER_META, 2, 20, "last_seen", phone)
        snapshot.post(5, "product").post(6, "product_variation", post_parent=5).post(
            7, "product"
        )
        snapshot.add(S.PRICES, 5, Decimal(price), 30).add(S.PRICES, 6, Decimal(1), 40)
        snapshot.order(3).term(8, teacher, parent=248, linked_to=[5])
    old_shop.add(S.POST_META, 1, 3, "_order_total", "5")
    return shop.stored("product", 5, available_stock=2).write(), old_shop.write()


def test_syncs_unlogged_edits_without_overwriting_crm_stock(spark, snapshots, state):
    written_df = sync_unlogged_edits(spark, *snapshots, state)
    assert rows(written_df) == [
        ("member", 1, True),
        ("order", 3, True),
        ("product", 5, False),
        ("product", 6, True),
        ("teacher", 8, True),
    ]
    workspace = Workspace(spark, snapshots[0], state)
    products = rows(
        workspace.stored(S.PRODUCT), "regular_price", "available_stock", "teacher_id"
    )
    assert products == [(1, 40, 8), (9, 2, 8)]
    assert rows(workspace.stored(S.MEMBER), "primary_phone") == [("2",)]
    assert workspace.log.state.version == 0


def test_rejected_edit_does_not_block_other_edits(spark, snapshots, state):
    def reject_new_product(chunk):
        is_new_product = "available_stock" in chunk.content
        return Reply(
            rejected="error,product_identifier\nno,6\n" if is_new_product else None
        )

    written_df = sync_unlogged_edits(
        spark, *snapshots, state, Run(delivery=Delivery(reject_new_product))
    )
    assert rows(written_df, "external_id") == [(1,), (3,), (5,), (8,)]
    rejected_df = Workspace(spark, snapshots[0], state).target(S.PRODUCT).rejected()
    assert rows(rejected_df, "external_id", "error") == [(6, "no")]
