"""Build word shingle sets for documents that share enough shingles to have a near-duplicate."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprelay.llm.batches import Words, to_list_array, with_arrow_columns
from shoprelay.llm.frames import CheckpointStore
from shoprelay.llm.sharing import count_shared_hashes
from shoprelay.operators.joins import lookup_join

_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "n_shingles": pa.int64(),
        "fingerprint": pa.binary(),
        "shingles": pa.list_(pa.int64()),
    }
)


def build_shingle_sets(
    texts: DataFrame, width: int, percent: int, checkpoints: CheckpointStore
) -> DataFrame:
    """Replace each `key`'s `text` with `n_shingles`, hashed `shingles` and their `fingerprint`.

    A document that shares less than `percent` of its shingles with the rest of the corpus cannot
    reach that similarity with any single document, so it gets a null fingerprint and an empty
    shingle list. Identifying these documents is the only step that shuffles every shingle.
    """
    texts = texts.withColumn("owner", F.coalesce("key", F.lit(0)))
    shared_counts = checkpoints.table(
        count_shared_hashes(texts, partial(_hash_shingles, width=width))
    )
    # Use a sort-merge join: the counts grow with the corpus and are far larger in memory than on disk.
    texts_with_counts = lookup_join(texts, shared_counts.hint("merge"), "owner")
    inputs = [F.col("text"), F.zeroifnull("n_shared")]
    shingle_sets = with_arrow_columns(
        texts_with_counts,
        inputs,
        partial(_build_shingle_columns, width=width, percent=percent),
        _SHINGLE_SET_SCHEMA,
    )
    return shingle_sets.drop("text", "owner", "n_shared")


def _hash_shingles(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    """Return the sorted, deduplicated shingle hashes of each text."""
    words = Words.of(pc.ascii_lower(texts))
    starts, hashes = words.windows(width)
    hash_sets = []
    for doc_hashes in np.split(
        hashes, np.searchsorted(words.owners[starts], np.arange(1, len(texts)))
    ):
        doc_hashes.sort()
        duplicate_indices = np.flatnonzero(doc_hashes[1:] == doc_hashes[:-1])
        hash_sets.append(
            np.delete(doc_hashes, duplicate_indices)
            if len(duplicate_indices)
            else doc_hashes
        )
    return hash_sets


def _build_shingle_columns(
    texts: pa.StringArray, n_shared: pa.Int64Array, width: int, percent: int
) -> tuple:
    hash_sets = _hash_shingles(texts, width)
    sizes = np.array(list(map(len, hash_sets)))
    candidate_mask = (sizes > 0) & (100 * n_shared.to_numpy() >= percent * sizes)
    fingerprints = [
        xxhash.xxh3_128_digest(doc_hashes.tobytes()) if is_candidate else None
        for doc_hashes, is_candidate in zip(hash_sets, candidate_mask)
    ]
    candidate_hashes = np.concatenate(hash_sets)[np.repeat(candidate_mask, sizes)].view(
        np.int64
    )
    return sizes, fingerprints, to_list_array(candidate_hashes, sizes * candidate_mask)
