"""Executor-side delivery code: chunks, replies and the send loop."""

from __future__ import annotations

import json
import sys
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REPLY_SCHEMA = pa.schema(
    {
        "object_name": pa.string(),
        "chunk_id": pa.string(),
        "chunk_number": pa.int64(),
        "n_records": pa.int64(),
        "keys": pa.list_(pa.int64()),
        "refusal": pa.string(),
        "accepted": pa.string(),
        "rejected": pa.string(),
    }
)


@dataclass(frozen=True)
class ChunkDescriptor:
    """Metadata that tells the receiver what a chunk contains and which operation to apply."""

    object_name: str
    key_field: str | None
    operation: str = "upsert"
    content_type: str = "CSV"
    line_ending: str = "LF"


@dataclass(frozen=True)
class Chunk:
    """A CSV payload with its own header and a sequence `number` within its load.

    A chunk may be resent, but a given ID always refers to the same content.
    """

    chunk_id: str
    descriptor: ChunkDescriptor
    content: str
    number: int = 1


@dataclass(frozen=True)
class Reply:
    """The receiver's response: a reason for refusing the whole chunk, or optional CSV results.

    `accepted` and `rejected` contain the columns that were sent, or at least the key. `accepted`
    may add `record_id` and `created`; `rejected` adds `error`.
    """

    refusal: str | None = None
    accepted: str | None = None
    rejected: str | None = None


Receiver = Callable[[Chunk], Reply]


@dataclass(frozen=True)
class FolderReceiver:
    """Writes each chunk and its descriptor as a JSON file to a folder shared by the executors.

    `folder` is an absolute path or a URI for a file system that pyarrow supports.
    """

    folder: str

    def __call__(self, chunk: Chunk) -> Reply:
        fs, folder = FileSystem.from_uri(self.folder)
        fs.create_dir(folder)
        document = vars(chunk.descriptor) | {
            "chunk_id": chunk.chunk_id,
            "received_at": time.time_ns(),
            "content": chunk.content,
        }
        temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            stream.write(json.dumps(document).encode())
        fs.move(temp_path, f"{folder}/{chunk.chunk_id}.json")
        return Reply()


@dataclass(frozen=True)
class ChunkSender:
    """Sends a partition's planned chunks in order, stopping at the first refusal."""

    receiver: Receiver
    descriptor: ChunkDescriptor
    load_id: str

    def __call__(self, partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_row in (row for batch in partition for row in batch.to_pylist()):
            chunk_number = chunk_row["chunk_number"]
            chunk = Chunk(
                f"{self.load_id}-{chunk_number}",
                self.descriptor,
                chunk_row["content"],
                chunk_number,
            )
            reply = self.receiver(chunk)
            reply_row = {
                "object_name": self.descriptor.object_name,
                "chunk_id": chunk.chunk_id,
            }
            reply_row |= {
                "n_records": len(chunk_row["keys"]),
                **chunk_row,
                **vars(reply),
            }
            yield pa.RecordBatch.from_pylist([reply_row], REPLY_SCHEMA)
            if reply.refusal is not None:
                return
