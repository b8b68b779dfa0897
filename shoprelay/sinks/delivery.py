"""Deliver loads to an external receiver in CSV chunks."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprelay.functions.csv_text import format_csv_header, format_csv_record
from shoprelay.functions.fingerprints import checksum
from shoprelay.schemas import LONG, TEXT, CrmObject, make_schema
from shoprelay.sinks.chunk_plan import ChunkPlan, LoadContents, LoadRefused
from shoprelay.sinks.receivers import ChunkDescriptor, Receiver
from shoprelay.sources.csv_texts import parse_csv_rows
from shoprelay.storage.folders import Folder, Scratch, empty_dataframe

__all__ = [
    "DESCRIPTOR_FIELDS",
    "Delivery",
    "LoadRefused",
    "received_records",
    "received_rows",
]

DESCRIPTOR_FIELDS = [item.name for item in fields(ChunkDescriptor)]

_RECEIVED_CHUNK_SCHEMA = make_schema(
    chunk_id=TEXT,
    **dict.fromkeys(DESCRIPTOR_FIELDS, TEXT),
    received_at=LONG,
    content=TEXT,
)


@dataclass(frozen=True)
class Delivery:
    """Sends loads to a receiver, which is called on the executors once per chunk.

    `field_names` maps our column names to the receiver's, per object. `max_connections` limits how
    many chunks of a load are in flight at once. A chunk is sent only after all chunks `wave_size` or
    more positions before it were accepted, so with a size of 1 nothing is sent after a refused chunk.

    Delivery is at-least-once, so the receiver should be idempotent: it should either upsert, or
    return its original reply for a chunk ID that it has already accepted.
    """

    receiver: Receiver
    chunk_size: int = 500
    line_ending: str = "LF"
    field_names: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    max_connections: int | None = None
    wave_size: int = 256

    def __post_init__(self) -> None:
        if min(self.chunk_size, self.wave_size) < 1:
            raise ValueError("chunk_size and wave_size must be positive")

    def send(
        self,
        records_df: DataFrame,
        kind: CrmObject,
        folder: Folder,
        operation: str = "upsert",
    ) -> DataFrame:
        """Run `plan` and `complete` for a load, and return the reply to each chunk."""
        plan = self.plan(records_df, kind, folder, operation)
        self.complete(plan)
        return plan.replies()

    def plan(
        self,
        records_df: DataFrame,
        kind: CrmObject,
        folder: Folder,
        operation: str = "upsert",
        earlier: ChunkPlan | None = None,
    ) -> ChunkPlan:
        """Write a chunk plan under `folder`, or reuse the `earlier` plan if its contents match."""
        renames = dict(self.field_names.get(kind.name, {}))
        records_df = records_df.withColumnsRenamed(renames)
        key = renames.get(kind.key, kind.key)
        key_field = key if operation == "upsert" else None
        descriptor = ChunkDescriptor(
            kind.name, key_field, operation, line_ending=self.line_ending
        )
        with Scratch(records_df.sparkSession) as scratch:
            lines_df = records_df.select(
                F.col(f"`{key}`").try_cast(LONG), format_csv_record(records_df.schema)
            )
            lines_df = scratch.table(lines_df.toDF("key", "line"))
            count_and_checksum = lines_df.agg(F.count("*"), checksum(["line"])).first()
            header = format_csv_header(records_df.columns)
            contents = LoadContents(
                descriptor, header, key, self.chunk_size, *count_and_checksum
            )
            if earlier and earlier.contents == contents:
                return earlier
            return ChunkPlan.write(folder, lines_df, contents)

    def complete(self, plan: ChunkPlan) -> None:
        """Send all chunks not yet accepted. Raises `LoadRefused` if the receiver refuses one."""
        plan.send(self.receiver, self.wave_size, self.max_connections)


def received_rows(folder: Folder) -> DataFrame:
    """Return every record a `FolderReceiver` received, with its `cells` map and chunk metadata."""
    if folder.exists():
        chunks_df = (
            folder.spark.read.schema(_RECEIVED_CHUNK_SCHEMA)
            .option("mode", "FAILFAST")
            .json(folder.path)
        )
    else:
        chunks_df = empty_dataframe(folder.spark, _RECEIVED_CHUNK_SCHEMA)
    return parse_csv_rows(chunks_df, "content")


def received_records(folder: Folder) -> DataFrame:
    """Return the latest `cells` a `FolderReceiver` received for each object and `key`."""
    key = F.col("cells")[F.col("key_field")].alias("key")
    latest_cells = F.max_by("cells", "received_at").alias("cells")
    return received_rows(folder).groupBy("object_name", key).agg(latest_cells)
