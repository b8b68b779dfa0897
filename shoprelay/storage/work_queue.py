"""Queue of the changes claimed by a sync, tracking which objects still need to load them."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprelay.operators.bitmaps import BITMAP_SCHEMA, build_bitmap, merge_bitmaps
from shoprelay.operators.joins import fits_broadcast
from shoprelay.schemas import CHANGE_LOG, TABLE_SCHEMAS
from shoprelay.storage.folders import Folder
from shoprelay.storage.versions import VersionStore

MAX_LOOSE_BATCHES = 64
MAX_BITMAPS = 16
_BITMAP = "bitmap"


@dataclass(frozen=True)
class Batch:
    """Changes to a single table that were claimed together."""

    name: str
    table: str
    waiting: list[str]


@dataclass(frozen=True)
class QueueState:
    """Queue metadata: `finished` lists acknowledged batches, `errors` each object's last error."""

    version: int = 0
    open: list[dict] = field(default_factory=list)
    finished: list[str] = field(default_factory=list)
    errors: dict[str, str] = field(default_factory=dict)
    last_mark: str | None = None


class WorkQueue:
    """Stores changes as immutable batches and tracks each target object's progress through them.

    Because batches are immutable, a run acknowledges exactly what it read, and acknowledging is a
    metadata-only operation. Progress is tracked per object: a failed object keeps its batches for
    retry, without blocking the other objects or making them reprocess anything.

    Only the trigger ids of finished batches are needed, so they are eventually compacted into
    bitmaps.
    """

    def __init__(self, root: Folder):
        self.root = root
        self._versions = VersionStore(root, QueueState)

    @property
    def state(self) -> QueueState:
        return self._versions.latest()

    def batches(self) -> list[Batch]:
        """Return the open batches, which at least one object still needs to load."""
        return [Batch(**batch) for batch in self.state.open]

    def names(self) -> list[str]:
        """Return the names of all finished and open batches."""
        state = self.state
        return state.finished + [batch["name"] for batch in state.open]

    def read(self, names: Sequence[str]) -> DataFrame:
        """Read the change log rows of the named batches."""
        return self.root.read_parquet(names, TABLE_SCHEMAS[CHANGE_LOG])

    def ids(self, names: Sequence[str]) -> DataFrame:
        """Return a bitmap of the trigger ids in the named batches and bitmaps."""
        bitmap_names, batch_names = _split_by_format(names)
        bitmap_df = self.root.read_parquet(bitmap_names, BITMAP_SCHEMA)
        return (
            bitmap_df.union(build_bitmap(self.read(batch_names), "trigger_id"))
            if batch_names
            else bitmap_df
        )

    def add_bitmap(self, changes_df: DataFrame) -> str:
        """Write a bitmap of the changes' trigger ids and return its name for use with `ids`."""
        return self.root.add_parquet(_BITMAP, build_bitmap(changes_df, "trigger_id"))

    def admit(
        self,
        changes_df: DataFrame,
        consumers: Mapping[str, list[str]],
        marker: str | None = None,
    ) -> None:
        """Enqueue a batch per consumed table with changes. Repeating the last marker is a no-op."""
        base = self.state
        if marker is not None and marker == base.last_mark:
            return
        consumed_df = changes_df.filter(F.col("table_name").isin(*consumers))
        folder = self.root.add_parquet(
            "batch",
            consumed_df.withColumn("table", F.col("table_name")),
            partition_by=["table"],
        )
        new_batches = []
        for partition in (self.root / folder).names():
            table = unquote(partition.removeprefix("table="))
            new_batches.append(
                asdict(Batch(f"{folder}/{partition}", table, consumers[table]))
            )
        if new_batches:
            self._versions.publish(
                base, open=base.open + new_batches, last_mark=marker or base.last_mark
            )

    def admit_finished(self, changes_df: DataFrame) -> DataFrame:
        """Acknowledge changes that don't need to be loaded and return the stored rows."""
        base = self.state
        name = self.root.add_parquet("batch", changes_df)
        self._versions.publish(base, finished=[*base.finished, name])
        return self.read([name])

    def settle(
        self,
        loaded_batches: Mapping[str, Collection[str]],
        errors: Mapping[str, str] | None = None,
    ) -> None:
        """Record each object's loaded batches and errors, and finish the fully loaded batches."""
        base = self.state
        open_batches, finished = [], list(base.finished)
        for batch in (Batch(**entry) for entry in base.open):
            waiting = [
                name
                for name in batch.waiting
                if batch.name not in loaded_batches.get(name, ())
            ]
            if waiting:
                open_batches.append(asdict(replace(batch, waiting=waiting)))
            else:
                finished.append(batch.name)
        active_errors = {
            name: error
            for name, error in base.errors.items()
            if name not in loaded_batches
        }
        active_errors.update(errors or {})
        if (open_batches, active_errors) != (base.open, base.errors):
            self._versions.publish(
                base, open=open_batches, finished=finished, errors=active_errors
            )

    def forget(self, names: Collection[str], keep: DataFrame | None = None) -> None:
        """Stop tracking finished batches. Pass any changes that could be redelivered as `keep`."""
        if names:
            self._replace(names, [] if keep is None else [self.add_bitmap(keep)])

    def merge_finished(self) -> None:
        """Compact finished batches into a bitmap once they are large or numerous (as in streams)."""
        bitmap_names, batch_names = _split_by_format(self.state.finished)
        if len(batch_names) > MAX_LOOSE_BATCHES or (
            batch_names and not fits_broadcast(self.read(batch_names))
        ):
            names = (
                batch_names + bitmap_names
                if len(bitmap_names) >= MAX_BITMAPS
                else batch_names
            )
            self._replace(
                names, [self.root.add_parquet(_BITMAP, merge_bitmaps(self.ids(names)))]
            )

    def _replace(self, finished: Iterable[str], replacements: list[str]) -> None:
        base, dropped = self.state, set(finished)
        remaining = [name for name in base.finished if name not in dropped]
        self._versions.publish(base, finished=remaining + replacements)


def _split_by_format(names: Sequence[str]) -> tuple[list[str], list[str]]:
    """Split the names into bitmaps and batches of change log rows."""
    bitmap_names = [name for name in names if name.startswith(_BITMAP)]
    return bitmap_names, [name for name in names if not name.startswith(_BITMAP)]
