"""Approximate nearest neighbour search using multiprobe p-stable LSH, reranked by exact distance.

Each vector is stored once, in a shard of bounded size, along with its bucket in each hash table. A
directory maps each bucket to a bitmap of its shards. A query is routed to the shards of the buckets
it probes, where candidates from all tables are deduplicated and scored once. A dense cluster spans
many shards and a hot shard is replicated, so no task holds more than a block of vectors or queries.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoprelay.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    mix_hash64,
    slices,
    with_arrow_columns,
)
from shoprelay.llm.frames import CheckpointStore, sample_by_hash
from shoprelay.llm.stable_hashing import HashTables, tune_hash_tables
from shoprelay.operators.bitmaps import build_bitmap, explode_bitmap, merge_bitmaps
from shoprelay.operators.joins import lookup_join
from shoprelay.operators.sequence import with_global_rank

_BUCKETS_SCHEMA = pa.schema({"buckets": pa.list_(pa.int64())})
_SHARD = ["length", "shard"]
_CELL = ["length", "shard", "copy"]


@dataclass(frozen=True)
class LshIndex:
    """An LSH index: the valid rows with their `buckets` and `shard`, and hash tables by dimension."""

    entries: DataFrame
    directory: DataFrame
    tables: Mapping[int, HashTables]
    block_size: int

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return each query's `k` approximate nearest neighbours: `query_id`, `rank`, `vec_id`, `score`.

        The score is the exact Euclidean distance, and ties are broken by the smaller id. Candidates
        are the rows with the query's dimension, excluding those with its own id. A query whose
        probes find fewer than `k` falls back to a brute-force search. Queries are validated like
        indexed rows. If an id is duplicated on either side, its nearest vector is used.
        """
        checkpoints = CheckpointStore(queries.sparkSession)
        queries = _filter_valid_vectors(queries, key, vector).distinct()
        queries = _with_buckets(queries, self.tables, HashTables.probes)
        queries = checkpoints.table(queries.withColumn("version", F.xxhash64("vector")))
        probes = queries.select("id", "version", F.explode("buckets").alias("bucket"))
        query_shards = explode_bitmap(
            merge_bitmaps(probes.join(self.directory, "bucket"), "id", "version"),
            "shard",
        )
        visits = lookup_join(
            checkpoints.table(query_shards), queries, "id", "version", how="inner"
        )
        results = checkpoints.table(self._nearest(visits, k, checkpoints))

        complete_ids = results.filter(F.col("rank") == k).select(
            F.col("query_id").alias("id")
        )
        incomplete_queries = queries.join(complete_ids, "id", "left_anti")
        if incomplete_queries.isEmpty():
            return results
        shards = checkpoints.table(self.entries.select(_SHARD).distinct())
        full_scan_queries = incomplete_queries.withColumn(
            "buckets", F.lit(None).cast("array<long>")
        )
        complete_results = results.join(
            incomplete_queries, results.query_id == incomplete_queries.id, "left_anti"
        )
        return complete_results.unionByName(
            self._nearest(full_scan_queries.join(shards, "length"), k, checkpoints)
        )

    def _nearest(
        self, visits: DataFrame, k: int, checkpoints: CheckpointStore
    ) -> DataFrame:
        """Find each query's top `k` in every shard it is routed to, then merge across shards."""
        replica_counts = visits.groupBy(_SHARD).agg(
            F.ceil(F.count("*") / self.block_size).alias("n")
        )
        replica_counts = checkpoints.table(replica_counts)
        salted_queries = lookup_join(visits, replica_counts, *_SHARD, how="inner")
        salted_queries = salted_queries.withColumn(
            "copy", F.expr("pmod(xxhash64(id, version), n)")
        )
        replicated_entries = lookup_join(
            self.entries, replica_counts, *_SHARD, how="inner"
        )
        replicated_entries = replicated_entries.withColumn(
            "copy", F.expr("explode(sequence(0, n - 1))")
        )
        cogrouped = (
            salted_queries.drop("n")
            .groupBy(_CELL)
            .cogroup(replicated_entries.drop("n").groupBy(_CELL))
        )
        candidates = cogrouped.applyInArrow(
            lambda queries, entries: _rerank(queries, entries, k),
            "query_id long, vec_id long, score double",
        )
        merged = candidates.groupBy("query_id", "vec_id").agg(
            F.min("score").alias("score")
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        ranked = merged.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked.filter(F.col("rank") <= k)


def build_index(
    rows: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    n_tables: int = 8,
    max_probes: int = 48,
    n_samples: int = 200,
    block_size: int = 8192,
    seed: int = 0,
    key: str = "vec_id",
    vector: str = "embedding",
) -> LshIndex:
    """Build an LSH index of the valid rows, with hash tables tuned for the target `recall` at `k`.

    Each vector dimension gets its own tables, tuned on `n_samples` hash-sampled rows and their exact
    neighbours among all rows of that dimension. A dimension with at most `n_samples` rows uses a
    single bucket.

    A row is dropped if its key is null, or if its vector is null, all zeros, or contains a null or
    non-finite component. Exact duplicates are indexed once. Other columns are ignored, and
    searching an empty index returns no results.
    """
    spark, tables = rows.sparkSession, {}
    with CheckpointStore(spark) as checkpoints:
        valid_rows = checkpoints.table(
            _filter_valid_vectors(rows, key, vector).distinct()
        )
        counts = valid_rows.groupBy("length").count()
        for dim, _ in counts.filter(F.col("count") > n_samples).collect():
            dim_rows = valid_rows.filter(F.col("length") == dim).drop("length")
            samples = np.array(
                [row.vector for row in sample_by_hash(dim_rows, n_samples, seed)]
            )
            neighbours = _find_exact_neighbours(dim_rows, samples, k + 1)[:, 1:]
            tables[dim] = tune_hash_tables(
                samples, neighbours, recall, n_tables, max_probes, seed
            )

        # Colocate vectors by their first table's bucket: they are close, so they share many queries.
        bucketed = _with_buckets(valid_rows, tables, HashTables.buckets)
        bucketed, index_checkpoints = checkpoints.table(
            bucketed.withColumn("home", F.col("buckets")[0])
        ), CheckpointStore(spark)
        entries = with_global_rank(
            bucketed, ["length", "home", "id"], index_checkpoints
        )
    entries = entries.selectExpr(
        "* EXCEPT (home, rank)", f"rank DIV {block_size} AS shard"
    )
    directory = build_bitmap(
        entries.withColumn("bucket", F.explode("buckets")), "shard", "bucket"
    )
    return LshIndex(entries, index_checkpoints.table(directory), tables, block_size)


def _with_buckets(
    rows: DataFrame,
    tables: Mapping[int, HashTables],
    hash_fn: Callable[[HashTables, np.ndarray], np.ndarray],
) -> DataFrame:
    """Add the `hash_fn` buckets of all tables as one array, namespaced by dimension and table."""

    def compute_buckets(vectors: pa.ListArray) -> list[pa.Array]:
        dims = vectors.value_lengths().to_numpy()
        bucket_arrays = []
        for dim in np.unique(dims).tolist():
            matrix = _to_matrix(vectors.filter(dims == dim))
            buckets = np.zeros((len(matrix), 1, 1), np.int64)
            if dim in tables:
                buckets = np.atleast_3d(hash_fn(tables[dim], matrix))
            table_offsets = mix_hash64(
                np.arange(buckets.shape[1], dtype=np.uint64) + (dim << 32)
            )
            bucket_ids = buckets + table_offsets.view(np.int64)[:, None]
            bucket_arrays.append(
                _to_nested_list_array(bucket_ids.reshape(len(matrix), -1))
            )
        return [
            pa.concat_arrays(bucket_arrays).take(dims.argsort(kind="stable").argsort())
        ]

    return with_arrow_columns(rows, [F.col("vector")], compute_buckets, _BUCKETS_SCHEMA)


def _filter_valid_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    typed_rows = rows.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))
    valid_rows = typed_rows.filter(
        F.isnotnull("id") & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return valid_rows.withColumn("length", F.size("vector"))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _to_nested_list_array(values: np.ndarray) -> pa.Array:
    nested = pa.array(values.ravel())
    for size in reversed(values.shape[1:]):
        nested = to_list_array(nested, np.full(len(nested) // size, size))
    return nested


def _find_exact_neighbours(rows: DataFrame, samples: np.ndarray, k: int) -> np.ndarray:
    """Return each sample's `k` nearest vectors, nearest first, in a single pass over the rows."""
    partition_top_k = rows.select("vector").mapInArrow(
        partial(_find_nearest_in_partition, samples=samples, k=k),
        "sample long, distance double, vector array<double>",
    )
    rank = F.row_number().over(
        Window.partitionBy("sample").orderBy("distance", "vector")
    )
    top_k = partition_top_k.withColumn("rank", rank).filter(f"rank <= {k}").toArrow()
    top_k = top_k.sort_by([("sample", "ascending"), ("rank", "ascending")])
    return _to_matrix(top_k["vector"].combine_chunks()).reshape(
        len(samples), -1, samples.shape[1]
    )


def _find_nearest_in_partition(
    batches: Iterator[pa.RecordBatch], samples: np.ndarray, k: int
) -> Iterator[pa.RecordBatch]:
    centre = np.median(samples, axis=0)
    candidates = samples[:0]
    nearest = None
    for chunk in (chunk for batch in batches for chunk in slices(batch)):
        candidates = np.vstack([candidates, _to_matrix(chunk["vector"])])
        centred = candidates - centre
        relative_sq_distances = (centred**2).sum(axis=1) - 2 * (
            samples - centre
        ) @ centred.T
        top_k = np.argpartition(
            relative_sq_distances, min(k, len(candidates)) - 1, axis=1
        )[:, :k]
        nearest = candidates[top_k]
        candidates = candidates[np.unique(top_k)]
    if nearest is not None:
        yield pa.record_batch(
            {
                "sample": np.repeat(np.arange(len(samples)), nearest.shape[1]),
                "distance": np.linalg.norm(nearest - samples[:, None], axis=2).ravel(),
                "vector": _to_nested_list_array(nearest.reshape(-1, samples.shape[1])),
            }
        )


def _rerank(visits: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's `k` nearest ids in its probed buckets; null buckets scan the whole shard."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if visits.num_rows and entries.num_rows:
        entry_buckets = _to_matrix(entries["buckets"].combine_chunks())
        ids = entries["id"].to_numpy()
        bucket_order = entry_buckets.argsort(axis=None)
        sorted_buckets = entry_buckets.ravel()[bucket_order]
        entry_rows = bucket_order // entry_buckets.shape[1]
        vectors, query_vectors = (
            _to_matrix(table["vector"].combine_chunks()) for table in (entries, visits)
        )
        query_buckets = visits["buckets"].to_pylist()
        n_keep = (
            k + len(ids) - len(np.unique(ids))
        )  # Enough rows to guarantee `k` distinct ids.
        for query_id, query, buckets in zip(
            visits["id"].to_numpy(), query_vectors, query_buckets
        ):
            is_candidate = np.full(len(ids), buckets is None)
            is_candidate[
                entry_rows[_find_bucket_members(sorted_buckets, buckets or [])]
            ] = True
            rows = np.flatnonzero(is_candidate & (ids != query_id))
            scores = _distances(vectors[rows], query)
            if len(rows) > n_keep:
                within_cutoff = scores <= np.partition(scores, n_keep - 1)[n_keep - 1]
                rows = rows[within_cutoff]
                scores = scores[within_cutoff]
            order = np.lexsort((ids[rows], scores))
            _, first_indices = np.unique(ids[rows[order]], return_index=True)
            top_k = order[np.sort(first_indices)[:k]]
            results.append(
                (np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k])
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


def _distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    diffs = vectors - query
    return np.sqrt(np.einsum("ij,ij->i", diffs, diffs))


def _find_bucket_members(sorted_buckets: np.ndarray, buckets: list[int]) -> np.ndarray:
    """Return the indices in `sorted_buckets` (ascending) that match any of `buckets`."""
    starts = sorted_buckets.searchsorted(buckets)
    sizes = sorted_buckets.searchsorted(buckets, "right") - starts
    return np.arange(sizes.sum()) + np.repeat(
        starts - sizes_to_offsets(sizes)[:-1], sizes
    )
