"""Insert-only loads. The receiver does not match on keys, so records must not be delivered twice."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shoprelay.operators.merge import with_errors
from shoprelay.schemas import CrmObject
from shoprelay.sinks.chunk_plan import RESULT_SCHEMA, ChunkPlan
from shoprelay.sinks.delivery import Delivery
from shoprelay.storage.folders import Folder
from shoprelay.storage.versions import VersionStore


@dataclass(frozen=True)
class InsertState:
    """State of the latest load: its `records`, `inputs`, chunk `plan` and receiver `results`."""

    version: int = 0
    inputs: list[str] = field(default_factory=list)
    records: str | None = None
    plan: str | None = None
    results: str | None = None


class InsertLoad:
    """An insert load that is persisted before it is sent, so a later run can resume it.

    Chunks are fixed before the first one is sent, and later runs reuse them regardless of their
    parallelism or settings. Only chunks with no recorded acceptance are sent. After a crash, this
    may resend one wave that the receiver already has, which it can deduplicate by chunk ID.
    """

    def __init__(self, root: Folder, kind: CrmObject, schema: StructType):
        self.root = root
        self.kind = kind
        self._schema = schema
        self._versions = VersionStore(root, InsertState)

    @property
    def state(self) -> InsertState:
        return self._versions.latest()

    def begin(self, records_df: DataFrame, inputs: Sequence[str]) -> None:
        """Reset the state and start a new load. The records must have unique keys."""
        records_dir = self.root.add_parquet("records", records_df)
        base_state = InsertState(self.state.version)
        self._versions.publish(base_state, inputs=list(inputs), records=records_dir)

    def send(self, delivery: Delivery) -> None:
        """Send all chunks not yet accepted. Raises `LoadRefused` if the receiver refuses one."""
        state = self.state
        if state.plan is None:
            plan = delivery.plan(self._records(state), self.kind, self.root, "insert")
            state = self._versions.publish(state, plan=plan.folder.name)
        if state.results is None:
            plan = ChunkPlan.open(self.root / state.plan)
            delivery.complete(plan)
            self._versions.publish(
                state, results=self.root.add_parquet("results", plan.results())
            )

    def outcomes(self) -> DataFrame:
        """Return the records, with any `record_id`, `created` and `error` once all are sent."""
        state, key = self.state, self.kind.key
        results_df = self.root.read_parquet(
            [state.results] if state.results else [], RESULT_SCHEMA
        )
        return with_errors(
            self._records(state), results_df.withColumnRenamed("external_id", key), key
        )

    def _records(self, state: InsertState) -> DataFrame:
        return self.root.read_parquet(
            [state.records] if state.records else [], self._schema
        )


def get_latest_chunk_plan(root: Folder) -> ChunkPlan | None:
    """Return the chunk plan of the latest `InsertLoad` under `root`, or None if it has none."""
    plan_dir = VersionStore(root, InsertState).latest().plan
    return ChunkPlan.open(root / plan_dir) if plan_dir else None
