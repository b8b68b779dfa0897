"""Tests for refunds when rebuilding a live shop. Results are (item ID, quantity, refund amount)."""

import pytest

from shoprelay.config import Run
from shoprelay.jobs.rebuild import rebuild_order_items
from shoprelay.jobs.sync import sync_items_then_refunds
from shoprelay.previews.orders import refund_patches
from shoprelay.schemas import ITEMS
from shoprelay.sinks.delivery import Delivery
from shoprelay.sinks.receivers import Reply
from shoprelay.sinks.target import Target
from shoprelay.workspace import Workspace
from tests.helpers import rows


@pytest.fixture
def synced(spark, shop, state):
    shop.order(1).line(10, 1, _qty="3").change(ITEMS, 10)

    def run_sync(*changed_ids):
        items = sync_items_then_refunds(
            spark, shop.change(ITEMS, *changed_ids).write(), state
        )
        return rows(items, "order_item_id", "quantity", "refund_amount")

    return run_sync


@pytest.mark.parametrize(
    ("step", "rebuilt"),
    [((Workspace, "target"), [(10, 2), (20, 3)]), ((Target, "rebuild"), [(10, 3)])],
    ids=["before the lines are read", "after the lines are read"],
)
def test_refund_arriving_during_rebuild_is_applied_once(
    spark, shop, state, synced, monkeypatch, step, rebuilt
):
    original = getattr(*step)

    def inject_concurrent_refunds(*args):
        monkeypatch.undo()
        shop.refund(11, 10, -1, -10).line(20, 1, _qty="5").refund(21, 20, -2, -7)
        shop.change(ITEMS, 11, 20, 21).write()
        return original(*args)

    monkeypatch.setattr(*step, inject_concurrent_refunds)
    items = rebuild_order_items(spark, shop.write(), state)
    assert rows(items, "order_item_id", "item_quantity") == rebuilt
    assert synced() == [(10, 2, 10), (20, 3, 7)]
    assert Workspace(spark, shop.write(), state).log.pending().isEmpty()


def test_applied_refund_is_not_reapplied_and_does_not_mask_new_refund(
    spark, shop, state, synced
):
    rebuild_order_items(spark, shop.refund(12, 10, -1, -10).write(), state)
    assert refund_patches(spark, shop.change(ITEMS, 12).write(), state).isEmpty()
    shop.refund(11, 10, -2, -4)
    assert synced(11) == [(10, 0, 6)]


def test_refund_of_rejected_sale_is_not_marked_applied(spark, shop, state, synced):
    rejecting_delivery = Delivery(
        lambda _: Reply(rejected="error,order_item_id\nmade to fail,10\n")
    )
    rebuild_order_items(
        spark,
        shop.refund(11, 10, -1, -10).write(),
        state,
        Run(delivery=rejecting_delivery),
    )
    assert synced(10, 11) == [(10, 2, 10)]
