"""Vectorised text processing on executors, in Arrow batches of a few megabytes."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shoprelay.llm.frames import get_unused_column_name

SLICE_BYTES = 3 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def slices[Rows: (pa.RecordBatch, pa.Array)](batch: Rows) -> Iterator[Rows]:
    """Yield consecutive slices of at most `SLICE_BYTES`. An oversized row gets its own slice."""
    if len(batch) > 1 and batch.nbytes > SLICE_BYTES:
        yield from slices(batch.slice(0, len(batch) // 2))
        yield from slices(batch.slice(len(batch) // 2))
    elif len(batch):
        yield batch


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    compute: Callable[..., Sequence],
    schema: pa.Schema,
) -> DataFrame:
    """Add the columns of `schema` using an Arrow UDF, replacing any of the same name.

    `compute` takes one Arrow array per input and returns one sequence per output column. Only the
    input columns are serialised to the Python workers.
    """

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slices(batch):
                results = zip(compute(*chunk.flatten()), schema.types, strict=True)
                arrays = [pa.array(values, dtype) for values, dtype in results]
                yield pa.StructArray.from_arrays(arrays, fields=list(schema))

    temp_col = get_unused_column_name(df)
    input_struct = F.struct(
        *[column.alias(f"input_{i}") for i, column in enumerate(inputs)]
    )
    result_df = df.withColumn(
        temp_col, F.arrow_udf(compute_batches, from_arrow_schema(schema))(input_struct)
    )
    return result_df.withColumns(
        {field: F.col(temp_col)[field] for field in schema.names}
    ).drop(temp_col)


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash mix to unsigned 64-bit integers."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, plus the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Split the values into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def to_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary view of the values, split at the indices in `starts`."""
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order, split on ASCII whitespace."""

    vocabulary: pa.StringArray
    codes: np.ndarray  # Vocabulary index of each word.
    owners: np.ndarray  # Index of the text that each word belongs to.
    counts: np.ndarray  # Word count of each text.

    @classmethod
    def of(cls, texts: pa.StringArray) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_nonempty = pc.not_equal(pc.binary_length(words), 0)
        encoded = words.filter(is_nonempty).dictionary_encode()
        text_indices = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and 64-bit hash of every n-gram of `width` words in each text.

        A non-empty text with fewer words produces a single n-gram.
        """
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        # Zero-pad between texts so that a short text's n-gram does not extend into the next text.
        positions = np.arange(len(self.codes)) + self.owners * width
        n_positions = len(self.codes) + len(self.counts) * width
        padded = np.zeros(n_positions + width, np.uint64)
        padded[positions] = vocab_hashes[self.codes]
        hashes = np.zeros(n_positions, np.uint64)
        for shift in range(width):
            hashes = mix_hash64(hashes + padded[shift : shift + n_positions])
        last_starts = sizes_to_offsets(self.counts)[:-1] + np.maximum(
            self.counts - width, 0
        )
        starts = np.flatnonzero(np.arange(len(self.codes)) <= last_starts[self.owners])
        return starts, hashes[positions[starts]]
