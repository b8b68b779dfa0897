from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from shoprelay.llm import neighbours
from shoprelay.llm.neighbours import build_index
from shoprelay.llm.stable_hashing import HashTables
from tests.helpers import rows
from tests.llm.corpora import with_extra_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def clustered(draw):
    return np.repeat(draw.normal(size=(50, 24)), 30, axis=0) + 0.2 * draw.normal(
        size=(1500, 24)
    )


def structureless(draw):
    return draw.normal(size=(1500, 64))


def with_a_hot_point(draw):
    return np.vstack([clustered(draw)[:1000], np.ones((500, 24))])


def test_probes_buckets_in_distance_order():
    tables = HashTables.draw(3, 1, 5, 2.0, 40, seed=1)
    query = np.array([[0.3, -1.0, 2.0]])
    projection = query[0] @ tables.directions[:, 0] + tables.offsets[0]
    slots = [
        np.floor(projection) + perturbation
        for perturbation in product([-1, 0, 1], repeat=5)
    ]
    slots.sort(
        key=lambda slot: ((np.clip(projection, slot, slot + 1) - projection) ** 2).sum()
    )
    expected = np.array(slots[:40], np.int64) @ tables.multipliers
    assert tables.probes(query)[0, 0].tolist() == expected.tolist()


@pytest.mark.parametrize("make", [clustered, structureless, with_a_hot_point])
def test_recall_against_brute_force(spark, make):
    vectors = make(np.random.default_rng(0))
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    index = build_index(vectors_df, block_size=100)
    results = defaultdict(list)
    for query_id, rank, vec_id, score in rows(
        index.search(vectors_df.filter("vec_id % 4 = 0"))
    ):
        results[query_id].append((rank, vec_id, score))

    n_hits = 0
    for query_id in range(0, len(vectors), 4):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        expected_ids = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable")
            if vec_id != query_id
        ][:10]
        ranks, vec_ids, scores = map(list, zip(*results[query_id]))
        assert ranks == list(range(1, 11)) and sorted(zip(scores, vec_ids)) == list(
            zip(scores, vec_ids)
        )
        assert scores == pytest.approx(distances[vec_ids], rel=1e-12)
        n_hits += len(set(vec_ids) & set(expected_ids))
    assert n_hits >= 0.95 * 10 * len(results)

    if make is clustered:
        (tables,) = index.tables.values()
        is_probed = tables.buckets(vectors)[..., None] == tables.probes(vectors[:1])
        assert is_probed.any(axis=(1, 2)).mean() < 0.1


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    valid = [
        (0, [1.0, 0.0]),
        (2, [1.0, 1.0]),
        (1, [1.0, -1.0]),
        (1, [1.0, -1.0]),
        (3, [1e9, 0.0]),
    ]
    vectors = [*valid, (None, [1.0, 0.0]), *enumerate(invalid, 10)]
    vectors_df = with_extra_columns(
        spark.createDataFrame(vectors, VECTORS_SCHEMA), "id", "vector", "score"
    )
    result_df = build_index(vectors_df).search(
        vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert rows(result_df) == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 3, 1e9 - 1)]


def test_scores_pair_once_when_it_collides_in_multiple_tables(spark, monkeypatch):
    vectors = structureless(np.random.default_rng(0))
    n_scored = spark.sparkContext.accumulator(0)
    vectors_df = spark.createDataFrame(
        list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    index = build_index(vectors_df, block_size=400)
    original_distances = neighbours._distances

    def spy_distances(candidates, query):
        n_scored.add(len(candidates))
        return original_distances(candidates, query)

    monkeypatch.setattr(neighbours, "_distances", spy_distances)
    assert index.search(vectors_df.filter("vec_id = 0")).count() == 10
    (tables,) = index.tables.values()
    collisions = (
        tables.buckets(vectors[1:])[..., None] == tables.probes(vectors[:1])
    ).any(axis=2)
    assert n_scored.value == collisions.any(axis=1).sum() < collisions.sum() / 1.5


def test_searches_only_vectors_of_same_dimension(spark):
    ids_by_dim = {2: range(300), 3: range(1000, 1250), 5: range(2000, 2003)}
    vectors = [
        (n, [n + 1.0] + [1.0] * (dim - 1))
        for dim, vec_ids in ids_by_dim.items()
        for n in vec_ids
    ]
    vectors_df = spark.createDataFrame(vectors[::2] + vectors[1::2], VECTORS_SCHEMA)
    result_df = build_index(vectors_df).search(
        vectors_df.filter("vec_id % 1000 = 0"), k=2
    )
    assert rows(result_df) == [
        (query_id, n, query_id + n, n) for query_id in (0, 1000, 2000) for n in (1, 2)
    ]


def test_deduplicates_neighbours_by_id(spark):
    same_id_rows = [(1, [1.0, n / 64]) for n in range(1, 40)]
    other_rows = [(n, [float(n), 0.0]) for n in range(2, 6)]
    vectors_df = spark.createDataFrame(
        [(0, [1.0, 0.0]), *same_id_rows, *other_rows], VECTORS_SCHEMA
    )
    result_df = build_index(vectors_df).search(vectors_df.filter("vec_id = 0"), k=3)
    assert rows(result_df) == [(0, 1, 1, 1 / 64), (0, 2, 2, 1.0), (0, 3, 3, 2.0)]


def test_outlier_query_falls_back_to_full_scan(spark):
    vectors_df = spark.createDataFrame(
        [(n, [n + 1.0, 0.0]) for n in range(300)], VECTORS_SCHEMA
    )
    outlier_df = spark.createDataFrame([(999, [1e6, 0.0])], VECTORS_SCHEMA)
    result_df = build_index(vectors_df, block_size=50).search(outlier_df, k=2)
    assert rows(result_df, "rank", "vec_id") == [(1, 299), (2, 298)]


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])]])
def test_returns_empty_result_when_no_neighbours_exist(spark, vectors):
    vectors_df = spark.createDataFrame(vectors, VECTORS_SCHEMA)
    assert build_index(vectors_df).search(vectors_df).isEmpty()
