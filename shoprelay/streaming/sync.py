"""Streaming sync that updates the targets as new change log files arrive.

No watermark is used, because late changes must always be synced. Jobs run with the site's
batch-independent rules, so results do not depend on how the log is split into micro-batches.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoprelay.config import DEFAULT_RUN, Run
from shoprelay.jobs.handlers import Handler
from shoprelay.jobs.runner import SyncRunner, SyncReport
from shoprelay.operators.changes import filter_pending_changes
from shoprelay.operators.sets import union_tagged
from shoprelay.plans.refunds import PATCH_FIELDS
from shoprelay.schemas import (
    CHANGE_LOG,
    MEMBER,
    CRM_OBJECTS,
    ORDER,
    ORDER_ITEM,
    PRODUCT,
    CrmObject,
)
from shoprelay.sources.shop import Source
from shoprelay.streaming.pace import AVAILABLE_NOW, Pace, get_batch_marker
from shoprelay.workspace import StateDir, Workspace


class StreamingSync(SyncRunner):
    """Enqueues each change log micro-batch, then loads all queued batches.

    The stream checkpoint only tracks which files have been enqueued. If a CRM object fails to
    load, its batches stay queued and are retried with the next micro-batch, without blocking the
    other objects. Changes that a repair logs in the workspace also trigger a micro-batch and are
    included in it.
    """

    def __init__(
        self,
        name: str,
        workspace: Workspace,
        run: Run,
        handlers: Mapping[str, Handler] | None = None,
    ):
        self.folder = workspace.root / "streams" / name
        streaming_run = replace(run, site=run.site.batch_independent())
        super().__init__(name, workspace, streaming_run, handlers)
        self.last_report = SyncReport()
        self._stored_before: list[str] = []

    def start(self, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
        """Load any batches left queued by a previous run, then resume from the checkpoint."""
        log = self.workspace.log
        log.register(self.name)
        if self.queue.batches():
            self._load_queued()
        changes = filter_pending_changes(
            self.workspace.shop.stream(CHANGE_LOG, pace.files_per_batch)
        )
        writer = changes.unionByName(log.updates()).writeStream.foreachBatch(
            self.process
        )
        return pace.start(writer, self.folder / "checkpoint")

    def follow(self, pace: Pace = AVAILABLE_NOW) -> None:
        """Run until the stream terminates, then raise if any CRM object is still failing."""
        self.start(pace).awaitTermination()
        self.last_report.check()

    def process(self, changes: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. This is idempotent, so a batch can safely be replayed."""
        log = self.workspace.log
        consumers = self.run.site.consumers
        self.queue.admit(changes, consumers, get_batch_marker(changes, batch_id))
        stored_parts = log.state.parts
        if stored_parts != self._stored_before:
            self.queue.admit(log.unclaimed_stored(), consumers)
            self._stored_before = stored_parts
        self._load_queued()

    def _load_queued(self) -> None:
        self.workspace.shop.refresh()
        self.last_report = self.load()
        self.acknowledge(self.last_report)


def stream_sync_incremental(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally sync all five CRM objects from the change stream.

    Returns the key of every stored record and its outcome: inserted, updated or kept.
    """
    workspace = Workspace(spark, source, state_dir)
    StreamingSync("stream_sync_incremental", workspace, run).follow(pace)
    targets = {name: workspace.target(CRM_OBJECTS[name]) for name in run.site.objects}
    outcomes = {
        name: target.with_outcomes().selectExpr(
            f"{target.kind.key} AS external_id", "outcome"
        )
        for name, target in targets.items()
    }
    return union_tagged("object_name", outcomes)


def stream_sync_members(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Populate an empty member target from the stream of customer and membership changes."""
    workspace = Workspace(spark, source, state_dir, from_export=False)
    return _stream_object(MEMBER, workspace, run, pace).select(*MEMBER.columns)


def stream_sync_orders(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Populate an empty order target from the change stream."""
    workspace = Workspace(spark, source, state_dir, from_export=False)
    return _stream_object(ORDER, workspace, run, pace).select(*ORDER.columns)


def stream_sync_order_items(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Populate an empty order item target from the change stream.

    A sale and its refund may arrive in either order.
    """
    workspace = Workspace(spark, source, state_dir, from_export=False)
    return _stream_object(ORDER_ITEM, workspace, run, pace).select(
        ORDER_ITEM.key, *PATCH_FIELDS
    )


def stream_sync_products(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert CRM products from the change stream, sending stock only for inserts."""
    return _stream_object(
        PRODUCT, Workspace(spark, source, state_dir), run, pace
    ).select(*PRODUCT.columns)


def _stream_object(
    kind: CrmObject, workspace: Workspace, run: Run, pace: Pace
) -> DataFrame:
    """Run the streaming sync for one CRM object and return the records loaded into its target."""
    handlers = [route.handler for route in run.site.routes_to(kind.name)]
    StreamingSync(f"stream_sync_{kind.name}s", workspace, run.only(*handlers)).follow(
        pace
    )
    return workspace.target(kind).read().filter("loaded_in > 0")
