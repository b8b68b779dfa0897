"""Versioned Parquet tables with atomic commits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoprelay.operators.joins import (
    FULL_SCOPE,
    Scope,
    get_broadcast_threshold,
    estimate_size_bytes,
    get_input_bytes,
)
from shoprelay.operators.sets import conform_to_schema
from shoprelay.schemas import LONG
from shoprelay.storage.folders import Folder
from shoprelay.storage.versions import VersionStore

WriterMarkers = Mapping[str, list[str]]

MAX_PARTS = 16
# A Parquet page is the smallest unit that a key lookup can read.
KEYED_PAGE_ROW_LIMIT = 1024
_SMALL_WRITE_BYTES = 1 << 20


@dataclass(frozen=True)
class TableState:
    """Versioned metadata of a table.

    `parts` holds the rows, oldest first, and `rejects` holds the rejected records. `marks` maps
    each writer to the inputs of its last write. These idempotency markers are published atomically
    with the rows, so a restarted writer can skip inputs it has already applied. `receipts` records
    the outcome of those inputs.
    """

    version: int = 0
    parts: list[str] = field(default_factory=list)
    rejects: list[str] = field(default_factory=list)
    marks: WriterMarkers = field(default_factory=dict)
    receipts: list[dict] = field(default_factory=list)


class Table:
    """A table supporting append and overwrite. `written_in` is the version that wrote each row."""

    def __init__(self, root: Folder, schema: StructType):
        self.root = root
        self.schema = schema
        self._stored_schema = StructType(list(schema)).add("written_in", LONG)
        self._versions = VersionStore(root, TableState)

    @property
    def state(self) -> TableState:
        return self._versions.latest()

    def read(self) -> DataFrame:
        """Read the latest version of the table."""
        return self._rows(self.state.parts)

    def applied(self, writer: str) -> list[str]:
        """Return the idempotency markers recorded by the writer's last write."""
        return self.state.marks.get(writer, [])

    def append(self, rows: DataFrame, marks: WriterMarkers | None = None) -> None:
        """Append rows without reading or rewriting existing data."""
        base = self._starting_point()
        parts = [*base.parts, self._write(rows, base)]
        self._versions.publish(base, parts=parts, marks={**base.marks, **(marks or {})})

    def replace(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table and return the rows read back from storage."""
        base = self.state
        state = self._versions.publish(base, parts=[self._write(rows, base)])
        return self._scan(state.parts).select(*self.schema.names)

    def _starting_point(self) -> TableState:
        return self.state

    def _rows(self, parts: Sequence[str]) -> DataFrame:
        return self._scan(parts)

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        return self.root.read_parquet(parts, self._stored_schema)

    def _write(self, rows: DataFrame, base: TableState) -> str:
        return self.root.add_parquet("rows", self._stamped(rows, base))

    def _stamped(self, rows: DataFrame, base: TableState) -> DataFrame:
        return conform_to_schema(rows, self._stored_schema, written_in=base.version + 1)


class KeyedTable(Table):
    """A merge-on-read table in which appended rows are upserted by key.

    Write cost depends on the rows written, not on the table size. Reads merge the later (delta)
    parts over the first (base) part, and compaction runs before a write would exceed `max_parts`.
    Keys must be unique and non-null within a single write. Each part is sorted by key.
    """

    def __init__(
        self,
        root: Folder,
        schema: StructType,
        keys: Sequence[str],
        max_parts: int = MAX_PARTS,
    ):
        super().__init__(root, schema)
        self.keys = list(keys)
        self.max_parts = max_parts

    def read(self, scope: Scope = FULL_SCOPE) -> DataFrame:
        """Read the latest version, prefiltered on the first key. Out-of-scope rows may remain."""
        return self._rows(self.state.parts, scope)

    def compact(self) -> TableState:
        """Merge the delta parts, including the base part once they reach a quarter of its size."""
        base = self.state
        if len(base.parts) < 2:
            return base
        base_part, *delta_parts = base.parts
        if (
            4 * sum((self.root / part).size() for part in delta_parts)
            < (self.root / base_part).size()
        ):
            retained_parts = [base_part]
            merged_df = self._merged(self._scan(delta_parts))
        else:
            retained_parts = []
            merged_df = self._rows(base.parts)
        part = write_sorted_by_key(self.root, "rows", merged_df, self.keys)
        return self._versions.publish(base, parts=[*retained_parts, part])

    def _write(
        self, rows: DataFrame, base: TableState, sized_by: DataFrame | None = None
    ) -> str:
        return write_sorted_by_key(
            self.root, "rows", self._stamped(rows, base), self.keys, sized_by
        )

    def _starting_point(self) -> TableState:
        state = self.state
        return self.compact() if len(state.parts) >= self.max_parts else state

    def _rows(self, parts: Sequence[str], scope: Scope = FULL_SCOPE) -> DataFrame:
        """Prefilter the parts on the first key, then merge them. Out-of-scope rows may remain."""

        def scan_in_scope(part_names: Sequence[str]) -> DataFrame:
            return scope.prefilter(self._scan(part_names), self.keys[0])

        if len(parts) < 2:
            return scan_in_scope(parts)
        delta_df = scan_in_scope(parts[1:])
        unchanged_df = scan_in_scope(parts[:1]).join(delta_df, self.keys, "left_anti")
        return (self._merged(delta_df) if len(parts) > 2 else delta_df).unionByName(
            unchanged_df
        )

    def _merged(self, rows: DataFrame) -> DataFrame:
        # Each key has at most one row per part, so no window partition exceeds `max_parts` rows.
        row_num = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("written_in"))
        )
        return rows.withColumn("_age", row_num).filter("_age = 1").drop("_age")


class AggregateTable(KeyedTable):
    """A keyed table that merges rows with the same key using `aggregates`."""

    def __init__(
        self,
        root: Folder,
        schema: StructType,
        keys: Sequence[str],
        aggregates: Sequence[Column],
        max_parts: int = MAX_PARTS,
    ):
        super().__init__(root, schema, keys, max_parts)
        self._aggregates = [*aggregates, F.max("written_in").alias("written_in")]

    def _rows(self, parts: Sequence[str], scope: Scope = FULL_SCOPE) -> DataFrame:
        rows = scope.prefilter(self._scan(parts), self.keys[0])
        return self._merged(rows) if len(parts) > 1 else rows

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*self._aggregates)


def write_sorted_by_key(
    root: Folder,
    kind: str,
    rows: DataFrame,
    keys: Sequence[str],
    sized_by: DataFrame | None = None,
) -> str:
    """Write rows to a new subfolder, sorted by key so that lookups skip most files and pages.

    Large inputs are range-partitioned by key and small inputs are coalesced into one file. If the
    rows (or `sized_by`, when given) are tiny, they are only sorted within existing partitions.
    """
    sizing_df = rows if sized_by is None else sized_by
    if (
        get_input_bytes(sizing_df) > _SMALL_WRITE_BYTES
        and estimate_size_bytes(sizing_df) > _SMALL_WRITE_BYTES
    ):
        is_small = get_input_bytes(rows) <= get_broadcast_threshold(rows)
        rows = rows.coalesce(1) if is_small else rows.repartitionByRange(*keys)
    sorted_df = rows.sortWithinPartitions(*keys)
    return root.add_parquet(kind, sorted_df, rows_per_page=KEYED_PAGE_ROW_LIMIT)


def publish(root: Folder, rows: DataFrame) -> DataFrame:
    """Overwrite the table at `root` and return the rows read back from storage."""
    return Table(root, rows.schema).replace(rows)
