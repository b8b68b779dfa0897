"""Resumable delivery of a load that is split into numbered chunks up front and sent in waves.

Chunks are ordered by key and persisted as the exact payload sent to the receiver. A chunk id
therefore always identifies the same records, regardless of the sender, task count or restarts.

A wave is a batch of consecutive chunks sent in parallel. Its replies are persisted before the next
wave starts and serve as the only checkpoint. A refusal therefore stops the load within the current
wave, and at most one wave is resent after a sender failure.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType

from shoprelay.functions.csv_text import LINE_ENDINGS
from shoprelay.operators.sequence import with_global_rank
from shoprelay.schemas import BOOLEAN, LONG, TEXT, make_schema
from shoprelay.sinks.receivers import (
    REPLY_SCHEMA,
    ChunkDescriptor,
    Receiver,
    ChunkSender,
)
from shoprelay.sources.csv_texts import parse_result_rows
from shoprelay.storage.folders import Folder, Scratch, make_unique_name

RESULT_SCHEMA = make_schema(
    external_id=LONG, record_id=TEXT, created=BOOLEAN, error=TEXT
)

_CHUNK_SCHEMA = make_schema(chunk_number=LONG, keys=ArrayType(LONG), content=TEXT)
_SPARK_REPLY_SCHEMA = from_arrow_schema(REPLY_SCHEMA)
_SUMMARY_FILE = "plan.json"
# Chunks are partitioned by `sheaf` (a range of chunk numbers), so a wave reads only the files it needs.
_CHUNKS_PER_SHEAF = 256
_CHUNKS_PER_TASK = 8


class LoadRefused(RuntimeError):
    """Raised when the receiver refuses a chunk. The load is incomplete and must be retried."""


@dataclass(frozen=True)
class LoadContents:
    """Metadata describing a load. Loads with equal contents are split into identical chunks."""

    descriptor: ChunkDescriptor
    header: str
    key_column: str
    chunk_size: int
    n_records: int
    checksum: str

    @property
    def n_chunks(self) -> int:
        return -(-self.n_records // self.chunk_size)


@dataclass(frozen=True)
class ChunkPlan:
    """A persisted load: a folder with the `chunks` subfolder and the replies received so far."""

    folder: Folder
    contents: LoadContents
    chunks: str

    @classmethod
    def write(
        cls, parent: Folder, lines: DataFrame, contents: LoadContents
    ) -> ChunkPlan:
        """Write materialized (`key`, `line`) rows as chunks to a new folder under `parent`."""
        folder = parent / make_unique_name("load")
        sorted_rows = F.sort_array(F.collect_list(F.struct("rank", "key", "line")))
        line_ending = LINE_ENDINGS[contents.descriptor.line_ending]
        payload = F.concat_ws(
            line_ending, F.lit(contents.header), sorted_rows["line"], F.lit("")
        )
        with Scratch(parent.spark) as scratch:
            chunks = (
                with_global_rank(
                    lines.withColumn("tie", F.xxhash64("line")), ["key", "tie"], scratch
                )
                .withColumn(
                    "chunk_number", F.expr(f"rank DIV {contents.chunk_size} + 1")
                )
                .withColumn(
                    "sheaf", F.expr(f"(chunk_number - 1) DIV {_CHUNKS_PER_SHEAF}")
                )
                .repartition("sheaf")
                .groupBy("sheaf", "chunk_number")
                .agg(sorted_rows["key"].alias("keys"), payload.alias("content"))
            )
            chunks_dir = folder.add_parquet("chunks", chunks, partition_by=["sheaf"])
        folder.create_text(
            _SUMMARY_FILE, json.dumps({"chunks": chunks_dir, **asdict(contents)})
        )
        return cls(folder, contents, chunks_dir)

    @classmethod
    def open(cls, folder: Folder) -> ChunkPlan:
        """Read an existing plan from `folder`."""
        summary = json.loads(folder.read_text(_SUMMARY_FILE))
        chunks_dir = summary.pop("chunks")
        descriptor = ChunkDescriptor(**summary.pop("descriptor"))
        return cls(folder, LoadContents(descriptor, **summary), chunks_dir)

    def send(
        self, receiver: Receiver, wave_size: int, max_connections: int | None
    ) -> None:
        """Send the chunks that are not yet accepted. Raises `LoadRefused` at the first refusal."""
        first_pending, already_accepted = self._resumption()
        sender = ChunkSender(receiver, self.contents.descriptor, self.folder.name)
        for start in range(first_pending, self.contents.n_chunks + 1, wave_size):
            last = min(start + wave_size - 1, self.contents.n_chunks)
            n_tasks = min(
                max_connections or (last - start) // _CHUNKS_PER_TASK + 1, wave_size
            )
            wave = (
                self._read(start, last)
                .where(~F.col("chunk_number").isin(already_accepted))
                .repartitionById(n_tasks, (F.col("chunk_number") - start).cast("int"))
                .sortWithinPartitions("chunk_number")
            )
            wave_dir = self._replies.add_parquet(
                "wave", wave.mapInArrow(sender, _SPARK_REPLY_SCHEMA)
            )
            refusals = self._replies.read_parquet(
                [wave_dir], _SPARK_REPLY_SCHEMA
            ).dropna(subset="refusal")
            if refused := refusals.orderBy("chunk_number").first():
                raise LoadRefused(
                    f"{refused.object_name} chunk {refused.chunk_number} of "
                    f"{self.contents.n_chunks} ({refused.chunk_id}): {refused.refusal}"
                )

    def replies(self) -> DataFrame:
        """Return all stored replies. A refused chunk gets an additional reply for each retry."""
        return self._replies.read_parquet(self._replies.names(), _SPARK_REPLY_SCHEMA)

    def progress(self) -> DataFrame:
        """Return each record's `external_id`, `chunk_number` and `outcome`, with any `refusal`.

        The outcome is 'accepted' or 'refused', or 'unsent' if no reply has been stored yet.
        """
        chunk_status = self.replies().groupBy("chunk_number")
        chunk_status = chunk_status.agg(
            F.bool_or(F.isnull("refusal")).alias("taken"),
            F.max("refusal").alias("refusal"),
        )
        chunks = self.folder.read_parquet([self.chunks], _CHUNK_SCHEMA)
        return chunks.join(chunk_status, "chunk_number", "left").selectExpr(
            "explode(keys) AS external_id",
            "chunk_number",
            "IF(taken IS NULL, 'unsent', IF(taken, 'accepted', 'refused')) AS outcome",
            "IF(taken, NULL, refusal) AS refusal",
        )

    def results(self) -> DataFrame:
        """Return the receiver's result for each key in the accepted chunks, as `RESULT_SCHEMA` rows.

        A record counts as accepted unless explicitly rejected, even if the reply omits it.
        """
        accepted_replies = self.replies().where("refusal IS NULL")
        cells = F.col("cells")
        parsed_results = parse_result_rows(accepted_replies).select(
            cells[self.contents.key_column].try_cast(LONG).alias("external_id"),
            F.nullif(cells["record_id"], F.lit("")).alias("record_id"),
            cells["created"].try_cast(BOOLEAN).alias("created"),
            F.expr("IF(accepted, NULL, coalesce(cells.error, 'rejected'))").alias(
                "error"
            ),
        )
        sent_keys = accepted_replies.selectExpr(
            "explode(keys) AS external_id", "true AS was_sent"
        )
        return (
            parsed_results.unionByName(sent_keys, allowMissingColumns=True)
            .groupBy("external_id")
            .agg(
                *[
                    F.max(name).alias(name)
                    for name in (*RESULT_SCHEMA.names[1:], "was_sent")
                ]
            )
            .where("was_sent")
            .select(RESULT_SCHEMA.names)
        )

    @property
    def _replies(self) -> Folder:
        return self.folder / "replies"

    def _read(self, first: int, last: int) -> DataFrame:
        partitions = range(
            (first - 1) // _CHUNKS_PER_SHEAF, (last - 1) // _CHUNKS_PER_SHEAF + 1
        )
        chunks = self.folder.read_parquet(
            [f"{self.chunks}/sheaf={n}" for n in partitions], _CHUNK_SCHEMA
        )
        return chunks.where(F.col("chunk_number").between(first, last))

    def _resumption(self) -> tuple[int, list[int]]:
        """Return the first unaccepted chunk number and any later ones already accepted.

        The list is always smaller than one wave, so it is safe to collect to the driver.
        """
        if not self._replies.exists():
            return 1, []
        accepted = (
            self.replies().where("refusal IS NULL").selectExpr("chunk_number AS id")
        )
        candidates = self.folder.spark.range(1, self.contents.n_chunks + 2)
        (first_pending,) = (
            candidates.join(accepted, "id", "left_anti").agg(F.min("id")).first()
        )
        return first_pending, [
            row.id for row in accepted.where(F.col("id") > first_pending).collect()
        ]
