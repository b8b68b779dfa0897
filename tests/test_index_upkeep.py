"""Test reconciling the refund index after untracked edits to refund pointers."""

import pytest

from shoprelay import schemas as S
from shoprelay.config import CORRECTED, Run
from shoprelay.jobs.index_upkeep import reconcile_refund_index
from shoprelay.jobs.sync import sync_items_then_refunds
from shoprelay.sources.shop import open_shop
from shoprelay.streaming.refunds import look_up_refunds
from shoprelay.workspace import Workspace
from tests.helpers import rows

# Refund pointers as (meta ID, refund line ID, meta value).
ROWS_BEFORE = [
    (901, 11, "10"),
    (902, 12, "10"),
    (903, 13, "10"),
    (905, 15, "20"),
    (906, 15, "10"),
]
ROWS_AFTER = [
    (901, 11, "10"),
    (902, 12, "20"),
    (904, 14, "20"),
    (905, 15, "20"),
    (900, 16, "none"),
]
EXPECTED_DRIFT = [
    (12, 20, 10, "moved"),
    (13, None, 10, "stale"),
    (14, 20, None, "missing"),
]
EXPECTED_DRIFT += [(15, 20, 10, "moved")]


@pytest.fixture
def with_pointers(spark, shop):
    shop.order(1).line(10, 1, _qty="9").line(20, 1, _qty="9").post(
        2, "shop_order_refund"
    )
    for line_id in range(11, 17):
        shop.line(line_id, 2, _qty="-1")
    base_shop = open_shop(spark, shop.change(S.ITEMS, 10, 20).write())

    def build_shop(pointers):
        meta_rows = [
            (meta_id, line_id, "_refunded_item_id", value)
            for meta_id, line_id, value in pointers
        ]
        meta_rows = spark.createDataFrame(
            meta_rows, S.TABLE_SCHEMAS[S.ITEM_META]
        ).toArrow()
        meta_df = base_shop.table(S.ITEM_META).union(spark.createDataFrame(meta_rows))
        return base_shop.with_tables({S.ITEM_META: meta_df})

    return build_shop


def test_reconcile_raises_without_refund_index(spark, shop, state):
    with pytest.raises(ValueError, match="no refund index"):
        reconcile_refund_index(spark, shop.write(), state)


def test_untracked_edits_are_detected_repaired_and_synced(
    spark, shop, state, with_pointers
):
    workspace = Workspace(spark, shop.write(), state)
    config = Run(CORRECTED)
    before = with_pointers(ROWS_BEFORE)
    after = with_pointers(ROWS_AFTER)

    def sync_quantities(source):
        return rows(
            sync_items_then_refunds(spark, source, state, config),
            "order_item_id",
            "quantity",
        )

    workspace.refund_index.follow(workspace.shop).awaitTermination()
    assert sync_quantities(before) == [(10, 5), (20, 9)]
    assert rows(reconcile_refund_index(spark, after, state, config)) == EXPECTED_DRIFT
    assert (
        rows(reconcile_refund_index(spark, after, state, config, commit=True))
        == EXPECTED_DRIFT
    )
    assert sync_quantities(after) == [(10, 8), (20, 6)]
    assert reconcile_refund_index(spark, after, state).isEmpty()
    actual = rows(
        look_up_refunds(spark, after, state, [10, 20]),
        "refund_line_id",
        "order_item_id",
    )
    assert actual == [(11, 10), (12, 20), (14, 20), (15, 20)]

    # When refunds are applied additively, resending the sale line would overwrite them.
    assert reconcile_refund_index(spark, before, state, commit=True).count() == len(
        EXPECTED_DRIFT
    )
    assert workspace.log.pending(S.ITEMS).isEmpty()
