"""Tests for refunds across runs. Results are (quantity, refund amount) for a sale of 3 units."""

import json

import pytest

from shoprelay.config import CORRECTED, PRODUCTION, Run
from shoprelay.jobs.sync import (
    sync_items_then_refunds,
    sync_refunds,
    sync_refunds_idempotent,
)
from shoprelay.schemas import ITEMS, ORDER_ITEM
from shoprelay.workspace import Workspace
from tests.helpers import rows

ADJUSTING = Run(PRODUCTION)
RECOMPUTING = Run(CORRECTED)


@pytest.fixture
def sync(spark, shop, state):
    shop.order(1).line(10, 1, _qty="3", _line_total="30")

    def run_sync(run, *changed_ids, item=10):
        items = sync_items_then_refunds(
            spark, shop.change(ITEMS, *changed_ids).write(), state, run
        )
        return rows(
            items.filter(items.order_item_id == item), "quantity", "refund_amount"
        )[0]

    return run_sync


@pytest.mark.parametrize(
    ("run", "after_second", "after_replay"),
    [(ADJUSTING, (1, 5), (0, -5)), (RECOMPUTING, (1, 15), (1, 15))],
)
def test_refunds_in_consecutive_batches(shop, sync, run, after_second, after_replay):
    shop.refund(11, of=10, quantity=-1, total=-10)
    assert sync(run, 10, 11) == (2, 10)
    shop.refund(12, of=10, quantity=-1, total=-5)
    assert sync(run, 12) == after_second
    assert sync(run, 11) == after_replay


@pytest.mark.parametrize(
    ("run", "expected"), [(ADJUSTING, (2, 5)), (RECOMPUTING, (1, 15))]
)
def test_two_refunds_in_one_batch(shop, sync, run, expected):
    shop.stored("order_item", 10, quantity=3).refund(11, 10, -1, -10).refund(
        12, 10, -1, -5
    )
    assert sync(run, 11, 12) == expected


@pytest.mark.parametrize(
    ("run", "expected"), [(ADJUSTING, (-1, -10)), (RECOMPUTING, (-1, 10))]
)
def test_refunds_of_unknown_lines(spark, shop, state, sync, run, expected):
    shop.refund(11, of=77, quantity=-1, total=-10).refund(
        12, of="none", quantity=-1, total=-1
    )
    assert sync(run, 11, 12, item=77) == expected
    (reject,) = (
        Workspace(spark, shop.write(), state).target(ORDER_ITEM).rejected().collect()
    )
    assert (reject.error, json.loads(reject.record)["refund_line_id"]) == (
        "unreadable_pointer",
        12,
    )


@pytest.mark.parametrize(
    ("job", "repatched"), [(sync_refunds, 0), (sync_refunds_idempotent, 1)]
)
def test_refund_job_is_rerunnable_and_patches_only_refund_fields(
    spark, shop, state, job, repatched
):
    shop.order(1).line(10, 1, _qty="3").refund(11, 10, -1, -10).change(ITEMS, 11)
    source = shop.stored("order_item", 10, quantity=3).write()
    assert job(spark, source, state).count() == 1
    assert job(spark, source, state).count() == repatched
    stored = Workspace(spark, source, state).stored(ORDER_ITEM)
    assert rows(stored, "item_quantity", "refund_amount", "parent_order_number") == [
        (2, 10, None)
    ]
