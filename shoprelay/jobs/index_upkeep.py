"""Reconcile the refund index with the shop and repair any drift.

The index is updated from new attribute rows and logged lines. Neither captures a refund reference
that is deleted, or that is edited or restored without a change log row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoprelay.codes import UPDATE
from shoprelay.config import DEFAULT_RUN, RefundRule, Run
from shoprelay.operators.changes import keys_to_changes
from shoprelay.plans.refunds import KEY
from shoprelay.refunds.index import INDEXED_ITEM_COLUMN
from shoprelay.schemas import ITEMS
from shoprelay.sources.shop import Source
from shoprelay.storage.folders import Scratch
from shoprelay.workspace import StateDir, Workspace


def reconcile_refund_index(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir,
    run: Run = DEFAULT_RUN,
    commit: bool = False,
) -> DataFrame:
    """Return the refund lines that the index and the shop link to different sales.

    A line's `problem` is 'missing' if only the shop links it, 'stale' if only the index does, and
    'moved' otherwise. With `commit`, only these lines are repaired; no sync may run concurrently.
    On a site that recomputes refunds, both the old and new sales are also logged for the next sync.
    """
    workspace = Workspace(spark, source, state_dir)
    index = workspace.refund_index
    if not index.exists:
        raise ValueError(
            f"{workspace.root.path} has no refund index; run stream_refund_lookup"
        )
    drift = Scratch(spark).table(index.drift(workspace.shop))
    if commit and not drift.isEmpty():
        # Log the changes first, since a repaired index no longer shows which sales were affected.
        if run.site.refund_rule is RefundRule.RECOMPUTE:
            sale_keys = (
                drift.select(KEY)
                .union(drift.select(INDEXED_ITEM_COLUMN))
                .dropna()
                .distinct()
            )
            workspace.log.enqueue(keys_to_changes(sale_keys, ITEMS, UPDATE), run.date)
        index.mend(drift)
    return drift.drop("meta_id")
