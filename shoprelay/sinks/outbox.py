"""Track the loads being delivered to a receiver for the next version of a target."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from shoprelay.schemas import CrmObject
from shoprelay.sinks.chunk_plan import ChunkPlan
from shoprelay.sinks.delivery import Delivery
from shoprelay.storage.folders import Folder
from shoprelay.storage.versions import VersionStore


@dataclass(frozen=True)
class OutboxState:
    """The ordered chunk `plans` of the loads most recently started against `target_version`."""

    version: int = 0
    target_version: int | None = None
    plans: list[str] = field(default_factory=list)


class Outbox:
    """Lets a refused or interrupted upsert resume where it stopped.

    The next run recomputes its records. If they are unchanged, only the chunks that the receiver has
    not accepted are sent. If the source data has changed, the load is resent in full, along with
    every later load that must be applied on top of it.
    """

    def __init__(self, root: Folder, kind: CrmObject):
        self._root = root
        self._kind = kind
        self._versions = VersionStore(root, OutboxState)

    def plans(self) -> list[ChunkPlan]:
        """Return the chunk plans of the latest upsert, whether or not it completed."""
        return [
            ChunkPlan.open(self._root / plan_dir)
            for plan_dir in self._versions.latest().plans
        ]

    def deliver(
        self,
        delivery: Delivery,
        records_df: DataFrame,
        target_version: int,
        load_index: int,
    ) -> ChunkPlan:
        """Send the load at `load_index` of an upsert. Earlier loads must be delivered first."""
        state = self._versions.latest()
        plan_dirs = state.plans if state.target_version == target_version else []
        previous_plan = (
            ChunkPlan.open(self._root / plan_dirs[load_index])
            if load_index < len(plan_dirs)
            else None
        )
        plan = delivery.plan(records_df, self._kind, self._root, earlier=previous_plan)
        if plan is not previous_plan:
            new_plan_dirs = [*plan_dirs[:load_index], plan.folder.name]
            self._versions.publish(
                state, target_version=target_version, plans=new_plan_dirs
            )
        delivery.complete(plan)
        return plan
