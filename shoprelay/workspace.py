"""Pairs a source shop with the directory where its jobs persist state."""

from __future__ import annotations

import os
from collections.abc import Collection, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shoprelay.operators.bitmaps import anti_join_bitmap
from shoprelay.operators.joins import FULL_SCOPE, Scope
from shoprelay.refunds.index import RefundIndex
from shoprelay.refunds.ledger import RefundLedger
from shoprelay.schemas import CRM_OBJECTS, ORDER_ITEM, CrmObject
from shoprelay.sinks.target import Target
from shoprelay.sources.crm_export import get_latest_exported_records
from shoprelay.sources.shop import Source, open_shop
from shoprelay.storage.change_log import ChangeLog
from shoprelay.storage.folders import Folder, fresh_folder
from shoprelay.storage.tables import WriterMarkers
from shoprelay.storage.work_queue import Batch

StateDir = str | os.PathLike | None


class Workspace:
    """A read-only source, plus the change log progress and targets stored under `state_dir`.

    Jobs that share a `state_dir` resume from each other's state. Without one, a job gets a new
    directory on shared storage, which makes it a trial run. On first use, a target is initialized
    from the CRM export, or starts empty if `from_export` is False.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        state_dir: StateDir = None,
        from_export: bool = True,
    ):
        self.spark = spark
        self.shop = open_shop(spark, source)
        self.root = (
            Folder(spark, os.fspath(state_dir))
            if state_dir
            else fresh_folder(spark, "run")
        )
        self.log = ChangeLog(self.root / "log", upstream=lambda: self.shop.log)
        self.inserts = self.root / "inserts"
        self._targets = {
            name: Target(self.root / "targets" / name, kind)
            for name, kind in CRM_OBJECTS.items()
        }
        self._from_export = from_export
        self.refund_ledger = RefundLedger(self._targets[ORDER_ITEM.name])

    @cached_property
    def refund_index(self) -> RefundIndex:
        return RefundIndex(self.root / "refund_index")

    def target(self, kind: CrmObject) -> Target:
        """Return the object's target, initializing it from the CRM export if needed."""
        target = self._targets[kind.name]
        if self._awaits_export(target):
            target.start_from(get_latest_exported_records(self.shop.crm_export, kind))
        return target

    def stored(self, kind: CrmObject, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Return the known CRM records in scope, with at least their exported fields."""
        target = self._targets[kind.name]
        if self._awaits_export(target):
            return get_latest_exported_records(
                scope.prefilter(self.shop.crm_export, "external_id"), kind
            )
        return target.read(scope)

    def applied(self, kind: CrmObject) -> list[str]:
        """Return the names of queued batches applied to the target but not yet acknowledged."""
        queued_names = {batch.name for batch in self.log.queue.batches()}
        applied_names = self._targets[kind.name].applied(self.log.state.reader)
        return [name for name in applied_names if name in queued_names]

    def unapplied(self, kind: CrmObject) -> list[Batch]:
        """Return the queued batches that have not yet been applied to the object's target."""
        applied_names = self.applied(kind)
        queued_batches = self.log.queue.batches()
        return [
            b
            for b in queued_batches
            if kind.name in b.waiting and b.name not in applied_names
        ]

    def due(self, kind: CrmObject, *tables: str) -> DataFrame:
        """Return the pending changes to `tables` that the next sync would load for the object."""
        queued_df = self.log.queue.read(
            [b.name for b in self.unapplied(kind) if b.table in tables]
        )
        return self.uncovered(kind, queued_df.unionByName(self.log.unclaimed(*tables)))

    def cover(self, changes: DataFrame | None) -> WriterMarkers:
        """Return writer markers recording which changes, if any, a target rebuild includes."""
        bitmap_names = [] if changes is None else [self.log.queue.add_bitmap(changes)]
        return {self._cover_mark: bitmap_names}

    def covers(self, kind: CrmObject) -> list[str]:
        """Return the names of the bitmaps of changes included in a rebuild of the object."""
        return self._targets[kind.name].applied(self._cover_mark)

    def uncovered(self, kind: CrmObject, changes: DataFrame) -> DataFrame:
        """Filter out changes already included in a rebuild of the object."""
        bitmap_names = self.covers(kind)
        return (
            anti_join_bitmap(changes, "trigger_id", self.log.queue.ids(bitmap_names))
            if bitmap_names
            else changes
        )

    def acknowledge(
        self,
        loaded_batches: Mapping[str, Collection[str]],
        errors: Mapping[str, str] | None = None,
    ) -> None:
        """Record each object's loaded batches or error, then send acknowledgements to the shop."""
        self.log.queue.settle(loaded_batches, errors)
        self.hand_back()

    def hand_back(self) -> None:
        """Mark acknowledged changes as processed in the shop's log, if the shop supports it."""
        if self.shop.takes_acknowledgements:
            self.log.hand_back(self.shop.mark_processed)
            self.shop.refresh()
        else:
            self.log.queue.merge_finished()

    @property
    def _cover_mark(self) -> str:
        return f"rebuilt with {self.log.root.name}"

    def _awaits_export(self, target: Target) -> bool:
        return self._from_export and target.state.version == 0
