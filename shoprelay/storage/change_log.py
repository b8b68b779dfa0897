"""Unified view of the change log: upstream rows, locally added rows and acknowledgements."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprelay.functions.formatting import format_month
from shoprelay.operators.bitmaps import (
    build_bitmap,
    flag_in_bitmap,
    explode_bitmap,
    anti_join_bitmap,
)
from shoprelay.operators.changes import assign_trigger_ids, filter_pending_changes
from shoprelay.operators.joins import semi_join
from shoprelay.operators.sets import conform_to_schema, union_tagged
from shoprelay.schemas import CHANGE_LOG, TABLE_SCHEMAS
from shoprelay.session import run_in_parallel
from shoprelay.storage.folders import Folder, Scratch
from shoprelay.storage.versions import VersionStore
from shoprelay.storage.work_queue import WorkQueue

LOG_COLUMNS = TABLE_SCHEMAS[CHANGE_LOG].names

# The shop keeps assigning its own trigger ids, so local ids start far above its range.
FIRST_LOCAL_TRIGGER_ID = 2**48


@dataclass(frozen=True)
class ChangeLogState:
    """Versioned metadata of the change log.

    `parts` and `archive` hold the rows that were logged locally or copied from the shop. All other
    shop rows are read from upstream, regardless of their id or how late they arrive. `adopted` is
    a bitmap of the rows copied while still pending upstream. `id_floor` prevents the ids of
    archived rows from being reused. `baselines` maps each table to the row fingerprints up to
    which its changes have been captured.
    """

    version: int = 0
    parts: list[str] = field(default_factory=list)
    archive: list[str] = field(default_factory=list)
    adopted: list[str] = field(default_factory=list)
    id_floor: int | None = None
    reader: str | None = None
    baselines: dict[str, str] = field(default_factory=dict)


class ChangeLog:
    """A change log layered over the shop's `upstream` log, requiring only read access to it.

    Acknowledgements are stored separately from the rows, so a sync never rewrites the shop's
    largest table. They are applied as bitmaps, so acknowledged rows are never shuffled.
    `archive` merges them into the rows, which keeps both datasets small.
    """

    def __init__(self, root: Folder, upstream: Callable[[], DataFrame] | None = None):
        self.root = root
        self.queue = WorkQueue(root / "queue")
        self._upstream = upstream or partial(self._scan, [])
        self._versions = VersionStore(root, ChangeLogState)

    @property
    def state(self) -> ChangeLogState:
        return self._versions.latest()

    def read(self) -> DataFrame:
        """Return the live rows, with acknowledged rows marked as processed."""
        rows = self._flag_acknowledged(
            self._live(self.state), self.queue.state.finished
        )
        return _apply_acknowledgements(rows)

    def archived(self) -> DataFrame:
        """Return the rows that `archive` has moved out of the live log."""
        return self._scan(self.state.archive)

    def pending(self, *tables: str) -> DataFrame:
        """Return unprocessed rows for the given tables (default: all), without deduplicating."""
        return self._without(self._unprocessed(*tables), self.queue.state.finished)

    def unclaimed(self, *tables: str) -> DataFrame:
        """Return the `pending` rows that have not been added to the work queue."""
        return self._without(self._unprocessed(*tables), self.queue.names())

    def unclaimed_stored(self) -> DataFrame:
        """Return locally stored `unclaimed` rows, which a stream of the upstream log may miss."""
        return self._without(
            filter_pending_changes(self._scan(self.state.parts)), self.queue.names()
        )

    def updates(self) -> DataFrame:
        """Return a stream that emits an all-null row each time rows are stored locally."""
        notifications_df = self._versions.stream().drop("value")
        return conform_to_schema(notifications_df, TABLE_SCHEMAS[CHANGE_LOG])

    def progress(self, *tables: str) -> DataFrame:
        """Return acknowledged and pending counts and the next trigger id per unprocessed key."""
        rows = self._unprocessed(*tables)
        return (
            self._flag_acknowledged(rows, self.queue.state.finished)
            .groupBy("table_name", "id")
            .agg(
                F.count_if("acknowledged").alias("acknowledged"),
                F.count_if(~F.col("acknowledged")).alias("still_pending"),
                F.min(F.when(~F.col("acknowledged"), F.col("trigger_id"))).alias(
                    "next_trigger_id"
                ),
            )
        )

    def register(self, reader: str) -> None:
        """Register a job as the only reader of this log.

        A second reader is rejected because it would acknowledge changes the first never sees.
        """
        state = self.state
        if state.reader is None:
            self._versions.publish(state, reader=reader)
        elif state.reader != reader:
            raise ValueError(
                f"{self.root.path} is drained by {state.reader}, not by {reader}"
            )

    def claim(self, consumers: Mapping[str, list[str]], reader: str) -> None:
        """Add the pending changes that no previous run has claimed to the work queue."""
        self.register(reader)
        with Scratch(self.root.spark) as scratch:
            unclaimed_df = self._without(
                self._unprocessed(*consumers), self.queue.names(), scratch
            )
            self.queue.admit(unclaimed_df, consumers)

    def acknowledge_keys(self, ids_by_table: Mapping[str, DataFrame]) -> DataFrame:
        """Acknowledge and return all pending changes for the given ids of each table."""
        keys_df = union_tagged("table_name", ids_by_table)
        return self.queue.admit_finished(
            semi_join(self.pending(*ids_by_table), keys_df, "id", "table_name")
        )

    def hand_back(self, mark_processed: Callable[[DataFrame], None]) -> None:
        """Mark acknowledged rows as processed upstream so they need no more local tracking."""
        finished = self.queue.state.finished
        if finished:
            acknowledged_df = explode_bitmap(self.queue.ids(finished), "trigger_id")
            mark_processed(acknowledged_df)
            # Upstream flags don't affect local rows, so keep their acknowledgements for `archive`.
            parts = self.state.parts
            local_df = acknowledged_df.join(
                filter_pending_changes(self._scan(parts)), "trigger_id", "left_semi"
            )
            self.queue.forget(finished, keep=local_df if parts else None)

    def append(self, rows: DataFrame) -> None:
        """Append log rows that already have trigger ids."""
        base = self.state
        self._versions.publish(base, parts=[*base.parts, self._write(rows)])

    def take_over(self) -> None:
        """Copy the upstream rows to local storage so that the stored log is self-contained."""
        base = self.state
        copied_part = self._write(self._uncopied(base))
        adopted_bitmap = self._adopt(base, self._scan([copied_part]))
        self._versions.publish(
            base, parts=[*base.parts, copied_part], adopted=[adopted_bitmap]
        )

    def enqueue(
        self,
        changes_df: DataFrame,
        date: datetime.date,
        baselines: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Atomically log (table_name, id, operation) changes as pending, with new trigger ids.

        Only the new rows are written. They are returned with any extra columns of `changes_df`.
        New `baselines` are published in the same commit, so each edit is logged exactly once.
        """
        base, spark = self.state, self.root.spark
        # Lower ids cannot collide with local ones; the source skips them via statistics or index.
        local_range_df = self._upstream().filter(
            F.col("trigger_id") >= FIRST_LOCAL_TRIGGER_ID
        )
        with Scratch(spark) as scratch:
            changes_df, *max_ids = run_in_parallel(
                spark,
                [
                    partial(scratch.table, changes_df),
                    partial(_max_trigger_id, local_range_df),
                    partial(self._last_stored_id, base),
                ],
            )
            rows = assign_trigger_ids(
                changes_df, _max_or_none(FIRST_LOCAL_TRIGGER_ID - 1, *max_ids) + 1
            ).withColumns({"created_at": F.lit(date), "is_processed": F.lit(False)})
            part = self.root.add_parquet("rows", rows)
        baselines = {**base.baselines, **(baselines or {})}
        self._versions.publish(base, parts=[*base.parts, part], baselines=baselines)
        return self.root.read_parquet([part], rows.schema)

    def has_enqueued(self, changes_df: DataFrame) -> bool:
        """Return whether any change was created by `enqueue` and so does not exist upstream."""
        is_local = f"trigger_id >= {FIRST_LOCAL_TRIGGER_ID}"
        return bool(self.state.parts) and not changes_df.filter(is_local).isEmpty()

    def archive(self, before: datetime.date) -> None:
        """Move processed rows older than `before` to an archive partitioned by table and month.

        The archive and the remaining live rows are published atomically, so an interrupted job
        neither loses nor duplicates rows.
        """
        base = self.state
        finished = self.queue.state.finished
        spark = self.root.spark
        is_archivable = F.col("is_processed") & (F.col("created_at") < before)
        partition_cols = {
            "table": F.col("table_name"),
            "month": format_month(F.col("created_at")),
        }
        with Scratch(spark) as scratch:
            # Snapshot the upstream rows once, since the shop may append more in the meantime.
            snapshot_df = scratch.table(self._uncopied(base))
            rows = self._scan(base.parts).unionByName(snapshot_df)
            rows = _apply_acknowledgements(self._flag_acknowledged(rows, finished))
            if (
                not finished
                and snapshot_df.isEmpty()
                and rows.filter(is_archivable).isEmpty()
            ):
                return
            archive_df = (
                rows.filter(is_archivable)
                .withColumns(partition_cols)
                .hint("rebalance", *partition_cols)
            )
            archive_part, live_part, adopted_bitmap, max_id = run_in_parallel(
                spark,
                [
                    partial(
                        self.root.add_parquet,
                        "archive",
                        archive_df,
                        partition_by=list(partition_cols),
                    ),
                    partial(self._write, rows.filter(~is_archivable)),
                    partial(self._adopt, base, snapshot_df),
                    partial(self._last_stored_id, base),
                ],
            )
        self._versions.publish(
            base,
            parts=[live_part],
            archive=[*base.archive, archive_part],
            adopted=[adopted_bitmap],
            id_floor=max_id,
        )
        self.queue.forget(finished)

    def _live(self, state: ChangeLogState) -> DataFrame:
        uncopied_df = self._uncopied(state)
        return (
            self._scan(state.parts).unionByName(uncopied_df)
            if state.parts
            else uncopied_df
        )

    def _uncopied(self, state: ChangeLogState) -> DataFrame:
        if not state.adopted:
            return self._upstream()
        stored_df = self._scan(state.parts + state.archive)
        return anti_join_bitmap(
            self._upstream(), "trigger_id", build_bitmap(stored_df, "trigger_id")
        )

    def _unprocessed(self, *tables: str) -> DataFrame:
        """Return the unprocessed subset of the `_live` rows without scanning the archive."""
        state = self.state
        rows = self._without(
            filter_pending_changes(self._upstream(), *tables), state.adopted
        )
        return (
            rows.union(filter_pending_changes(self._scan(state.parts), *tables))
            if state.parts
            else rows
        )

    def _adopt(self, state: ChangeLogState, copied_df: DataFrame) -> str:
        """Write a bitmap of the previously and newly copied rows still pending upstream."""
        pending_df = filter_pending_changes(self._upstream())
        adopted_bitmap = self.queue.ids(state.adopted)
        adopted_df = flag_in_bitmap(
            pending_df, "trigger_id", adopted_bitmap, "is_adopted"
        ).filter("is_adopted")
        return self.queue.add_bitmap(
            adopted_df.select(LOG_COLUMNS).unionByName(
                filter_pending_changes(copied_df)
            )
        )

    def _without(
        self, rows: DataFrame, batches: list[str], scratch: Scratch | None = None
    ) -> DataFrame:
        return (
            anti_join_bitmap(rows, "trigger_id", self.queue.ids(batches), scratch)
            if batches
            else rows
        )

    def _flag_acknowledged(self, rows: DataFrame, batches: list[str]) -> DataFrame:
        return flag_in_bitmap(
            rows, "trigger_id", self.queue.ids(batches), "acknowledged"
        )

    def _scan(self, parts: list[str]) -> DataFrame:
        return self.root.read_parquet(parts, TABLE_SCHEMAS[CHANGE_LOG])

    def _write(self, rows: DataFrame) -> str:
        return self.root.add_parquet("rows", rows.select(*LOG_COLUMNS))

    def _last_stored_id(self, state: ChangeLogState) -> int | None:
        return _max_or_none(
            state.id_floor,
            _max_trigger_id(self._scan(state.parts)) if state.parts else None,
        )


def _apply_acknowledgements(rows: DataFrame) -> DataFrame:
    is_processed = F.col("is_processed") | F.col("acknowledged")
    return rows.withColumn("is_processed", is_processed).select(*LOG_COLUMNS)


def _max_trigger_id(rows: DataFrame) -> int | None:
    return rows.agg(F.max("trigger_id")).first()[0]


def _max_or_none(*ids: int | None) -> int | None:
    return max((value for value in ids if value is not None), default=None)
