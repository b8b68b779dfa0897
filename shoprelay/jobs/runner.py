"""The steps that every sync shares: read changes, load each object, acknowledge."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from shoprelay.config import RefundRule, Run
from shoprelay.jobs.changed_keys import ChangedKeysCache
from shoprelay.jobs.handlers import HANDLERS, Handler, HandlerContext, build_loads
from shoprelay.operators.sets import union_all
from shoprelay.schemas import CRM_OBJECTS, ORDER_ITEM, CrmObject
from shoprelay.session import run_in_parallel
from shoprelay.sinks.target import UpsertReceipt
from shoprelay.sources.shop import Shop
from shoprelay.storage.folders import Scratch
from shoprelay.storage.work_queue import Batch
from shoprelay.workspace import Workspace

logger = logging.getLogger(__name__)


@dataclass
class SyncReport:
    """The outcome per CRM object: its upsert receipt and loaded batches, or its error."""

    receipts: dict[str, UpsertReceipt] = field(default_factory=dict)
    batches: dict[str, list[str]] = field(default_factory=dict)
    errors: dict[str, Exception] = field(default_factory=dict)

    def check(self) -> SyncReport:
        """Raise an `ExceptionGroup` if any object failed; otherwise return this report."""
        if self.errors:
            failed = ", ".join(sorted(self.errors))
            raise ExceptionGroup(
                f"the sync could not load {failed}", list(self.errors.values())
            )
        return self


class SyncRunner:
    """Loads pending changes into the targets, applying each batch exactly once.

    A target commits its new rows together with the names of their source batches. If a run stops
    between loading and acknowledging, the restart therefore only acknowledges those batches.
    Changes already covered by a rebuild are acknowledged without being loaded.

    `name` identifies the job in the workspace. `handlers` overrides the default handler for the
    given objects.
    """

    def __init__(
        self,
        name: str,
        workspace: Workspace,
        run: Run,
        handlers: Mapping[str, Handler] | None = None,
    ):
        self.name = name
        self.workspace = workspace
        self.run = run
        self.handlers = {**HANDLERS, **(handlers or {})}
        self.queue = workspace.log.queue

    def drain(self, objects: Sequence[str] | None = None) -> SyncReport:
        """Read, load and acknowledge changes. Changes to excluded objects stay pending."""
        self.read_changes()
        report = self.load(objects)
        self.acknowledge(report)
        return report

    def read_changes(self) -> None:
        """Enqueue new changes from the change log and create any missing targets in parallel."""
        site, workspace = self.run.site, self.workspace
        claim_task = partial(workspace.log.claim, site.consumers, self.name)
        target_tasks = [
            partial(workspace.target, CRM_OBJECTS[name]) for name in site.objects
        ]
        run_in_parallel(workspace.spark, [claim_task, *target_tasks])

    def load(self, objects: Sequence[str] | None = None) -> SyncReport:
        """Load each object's queued batches in parallel. One failure does not stop the others."""
        queued_batches = self.queue.batches()
        report = SyncReport()

        def try_load_object(name: str, shared: ChangedKeysCache) -> None:
            batches = [batch for batch in queued_batches if name in batch.waiting]
            self.workspace.spark.sparkContext.setJobDescription(f"{self.name}: {name}")
            try:
                with Scratch(self.workspace.spark) as scratch:
                    report.receipts[name] = self.load_object(
                        CRM_OBJECTS[name], batches, scratch, shared=shared
                    )
                report.batches[name] = [batch.name for batch in batches]
                logger.info("%s is up to date with %d new batches", name, len(batches))
            except Exception as error:
                logger.exception("%s was not loaded; its changes stay pending", name)
                report.errors[name] = error

        names = objects or self.run.site.objects
        with Scratch(self.workspace.spark) as shared_scratch:
            shared = ChangedKeysCache(self.run.site, shared_scratch)
            run_in_parallel(
                self.workspace.spark,
                [partial(try_load_object, name, shared) for name in names],
            )
        return report

    def acknowledge(self, report: SyncReport) -> None:
        """Record the loaded batches and any errors in the workspace."""
        errors = {
            name: f"{type(error).__name__}: {error}"
            for name, error in report.errors.items()
        }
        self.workspace.acknowledge(report.batches, errors)

    def load_object(
        self,
        crm_object: CrmObject,
        batches: Sequence[Batch],
        scratch: Scratch,
        keep_sent: bool = False,
        shared: ChangedKeysCache | None = None,
    ) -> UpsertReceipt:
        """Build and upsert one object's records for the batches not yet applied to its target.

        Objects that use the same `shared` cache compact their common changes only once.
        """
        workspace = self.workspace
        target = self.workspace.target(crm_object)
        unapplied = workspace.unapplied(crm_object)
        batch_names = {batch.name for batch in batches}
        new_batches = [batch for batch in unapplied if batch.name in batch_names]
        routed_tables = {
            route.table for route in self.run.site.routes_to(crm_object.name)
        }
        shared = shared or ChangedKeysCache(self.run.site, scratch)
        changes = {}
        changed_keys = {}
        for table in sorted(routed_tables & {batch.table for batch in new_batches}):
            table_batches = [
                batch.name for batch in new_batches if batch.table == table
            ]
            changes[table] = workspace.uncovered(
                crm_object, self.queue.read(table_batches)
            )
            changed_keys[table] = shared.of(
                changes[table],
                table,
                origin=table_batches + workspace.covers(crm_object),
            )
        if not changes:
            return UpsertReceipt(target)

        marks = {
            self.name: workspace.applied(crm_object)
            + [batch.name for batch in new_batches]
        }
        if new_batches == unapplied:
            marks |= workspace.cover(None)
        shop = self._shop_for(crm_object, changes)
        refund_state = workspace.refund_ledger, workspace.refund_index
        context = HandlerContext(
            crm_object,
            shop,
            self.run,
            changed_keys,
            target.read_for,
            scratch,
            *refund_state,
        )
        loads = build_loads(self.handlers[crm_object.name], context)
        return target.upsert(
            *loads, delivery=self.run.delivery, marks=marks, keep_sent=keep_sent
        )

    def _shop_for(
        self, crm_object: CrmObject, changes: Mapping[str, DataFrame]
    ) -> Shop:
        """Return the shop to read from, filtered to the changed rows where possible.

        The filter misses unchanged refunds and changes that we enqueued ourselves, so recomputing
        refunds or loading such changes requires the full shop.
        """
        recomputes_refunds = (
            crm_object is ORDER_ITEM
            and self.run.site.refund_rule is RefundRule.RECOMPUTE
        )
        if recomputes_refunds or self.workspace.log.has_enqueued(
            union_all(changes.values())
        ):
            return self.workspace.shop
        return self.workspace.shop.changed_part(crm_object.name)
