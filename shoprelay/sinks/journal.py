"""Exactly-once inserts for a receiver that deduplicates by neither key nor chunk ID.

Each request is logged to a write-ahead journal on shared storage, and its reply is logged on arrival.
A retried task or job reads the replies for its wave from the journal instead of sending duplicates.

A request has no reply only if it was in flight when its sender crashed. Only the receiver knows
whether it arrived, so the load blocks until `resolve_in_doubt_chunks` is given the received keys.
"""

from __future__ import annotations

import json
import sys
import uuid
from dataclasses import dataclass

from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprelay.functions.csv_text import format_csv_header
from shoprelay.operators.joins import flag_matches
from shoprelay.schemas import BOOLEAN, LONG, TEXT, make_schema
from shoprelay.sinks.chunk_plan import ChunkPlan
from shoprelay.sinks.receivers import Chunk, Receiver, Reply
from shoprelay.storage.folders import Folder, Scratch, empty_dataframe

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

IN_DOUBT_ERROR = "an earlier request has no reply; settle whether it arrived"
NOT_RECEIVED_ERROR = "not held after an unanswered request"
IN_DOUBT_SCHEMA = make_schema(external_id=LONG, chunk_number=LONG, is_held=BOOLEAN)

_ASKED = "asked"
_ACCEPTED = "accepted"
_REFUSED = "refused"
_JOURNAL_ENTRY_SCHEMA = make_schema(chunk_number=LONG, step=LONG, state=TEXT)


@dataclass(frozen=True)
class JournaledReceiver:
    """Forwards a chunk to `receiver` unless the journal shows it as accepted or in doubt.

    `folder` is a URI that both pyarrow and Spark can access from every executor.
    """

    receiver: Receiver
    folder: str

    def __call__(self, chunk: Chunk) -> Reply:
        journal = _ChunkJournal(
            self.folder, chunk.chunk_id.rpartition("-")[0], chunk.number
        )
        prior_entries = journal.read()
        if accepted_entries := [
            entry for entry in prior_entries if entry["state"] == _ACCEPTED
        ]:
            return Reply(**accepted_entries[0]["reply"])
        if prior_entries and prior_entries[-1]["state"] == _ASKED:
            return Reply(refusal=IN_DOUBT_ERROR)
        step = prior_entries[-1]["step"] + 1 if prior_entries else 1
        journal.add(step, _ASKED)
        # If two task attempts race to this point, at least one sees the other's entry.
        if len(journal.read()) > len(prior_entries) + 1:
            return Reply(refusal=IN_DOUBT_ERROR)
        reply = self.receiver(chunk)
        journal.add_reply(step + 1, reply)
        return reply


def read_chunk_states(plan: ChunkPlan, folder: str) -> DataFrame:
    """Return the latest `step` and the `state` of each journaled `chunk_number` in a load.

    The state is 'accepted' or 'refused', or 'asked' while the last request has no reply.
    """
    spark = plan.folder.spark
    entries_df = empty_dataframe(spark, _JOURNAL_ENTRY_SCHEMA)
    load_dir = Folder(spark, folder) / plan.folder.name
    if load_dir.exists():
        reader = spark.read.schema(_JOURNAL_ENTRY_SCHEMA).options(
            mode="FAILFAST", recursiveFileLookup=True
        )
        entries_df = reader.json(load_dir.path)
    precedence = F.struct(F.col("state") == _ACCEPTED, "step")
    return entries_df.groupBy("chunk_number").agg(
        F.max("step").alias("step"), F.max_by("state", precedence).alias("state")
    )


def resolve_in_doubt_chunks(
    plan: ChunkPlan, folder: str, received_keys_df: DataFrame
) -> DataFrame:
    """Reconcile a load's unanswered requests against the keys received since the load began.

    `received_keys_df` has those keys as its only column. A chunk with no matching key never arrived
    and is sent by the next run. A chunk with any match did arrive, and its unmatched records count
    as rejected. Must not run concurrently with a sender. Returns each in-doubt `external_id` with
    its `chunk_number` and `is_held` flag.
    """
    in_doubt_df = read_chunk_states(plan, folder).filter(F.col("state") == _ASKED)
    records_df = plan.progress().join(in_doubt_df, "chunk_number")
    scratch = Scratch(received_keys_df.sparkSession)
    keys_df = received_keys_df.select(
        received_keys_df[0].cast(LONG).alias("external_id")
    )
    records_df = scratch.table(
        flag_matches(records_df, keys_df, "external_id", "is_held")
    )
    missing_keys_col = F.sort_array(
        F.collect_list(F.when(~F.col("is_held"), F.col("external_id")))
    )
    chunks_df = records_df.groupBy("chunk_number", "step").agg(
        F.bool_or("is_held"), missing_keys_col
    )
    # An in-doubt chunk blocks its load, so this collects at most one wave.
    for chunk_number, step, has_arrived, missing_keys in chunks_df.collect():
        reply = Reply(refusal="the request never arrived")
        if has_arrived:
            lines = [f"{key},{NOT_RECEIVED_ERROR}" for key in missing_keys]
            header = format_csv_header([plan.contents.key_column, "error"])
            reply = Reply(rejected="\n".join([header, *lines]))
        _ChunkJournal(folder, plan.folder.name, chunk_number).add_reply(step + 1, reply)
    return records_df.select(IN_DOUBT_SCHEMA.names)


class _ChunkJournal:
    """The journal folder for one chunk. Entries are written atomically and are immutable."""

    def __init__(self, folder: str, load_id: str, chunk_number: int):
        self._system, root = FileSystem.from_uri(folder)
        self._folder = f"{root}/{load_id}/{chunk_number}"
        self._chunk_number = chunk_number
        # Create the folder up front: listing it fails if another attempt creates it concurrently.
        self._system.create_dir(self._folder)

    def read(self) -> list[dict]:
        entries = []
        for file_info in self._system.get_file_info(
            FileSelector(self._folder, allow_not_found=True)
        ):
            if file_info.extension == "json":
                with self._system.open_input_stream(file_info.path) as stream:
                    entries.append(json.loads(stream.read()))
        return sorted(entries, key=lambda entry: entry["step"])

    def add_reply(self, step: int, reply: Reply) -> None:
        self.add(
            step, _ACCEPTED if reply.refusal is None else _REFUSED, reply=vars(reply)
        )

    def add(self, step: int, state: str, **extra_fields: object) -> None:
        entry = {
            "chunk_number": self._chunk_number,
            "step": step,
            "state": state,
            **extra_fields,
        }
        file_name = f"{step}-{state}-{uuid.uuid4().hex}"
        with self._system.open_output_stream(f"{self._folder}/.{file_name}") as stream:
            stream.write(json.dumps(entry).encode())
        self._system.move(
            f"{self._folder}/.{file_name}", f"{self._folder}/{file_name}.json"
        )
