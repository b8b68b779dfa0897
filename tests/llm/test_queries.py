import numpy as np
import pytest
from pyspark.sql import functions as F

from shoprelay.llm import queries
from shoprelay.llm.__main__ import parse
from shoprelay.llm.frames import CheckpointStore, read_table
from tests.helpers import SPECS, assert_tables_equal, rows
from tests.llm.corpora import run_duckdb_query


@pytest.fixture(scope="module")
def corpus(data_dir):
    return str(data_dir / "sf0.01")


@pytest.mark.parametrize(
    ("query", "spec"),
    [
        (queries.quality_verdicts, "base_quality_counts"),
        (queries.warc_round_trip, "warc_round_trip"),
        (queries.jaccard_components, "jaccard_components"),
    ],
)
def test_query_matches_reference_sql(spark, corpus, query, spec):
    expected = run_duckdb_query(corpus, SPECS.statement(spec))
    assert_tables_equal(
        query(spark, corpus).select(expected.column_names).toArrow(), expected
    )


def test_distance_filters_reject_low_quality_and_keep_high_quality_documents(
    spark, corpus
):
    verdicts_df = queries.quality_verdicts(spark, corpus).where("NOT base_failed")
    labelled_df = verdicts_df.join(read_table(spark, corpus, "labels"), "doc_id")
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[0] < 0.1 and keep_rates[1] > 0.99


def test_nearest_neighbours_recall_is_at_least_90_percent(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    keys, vectors = map(
        np.array, zip(*rows(read_table(spark, corpus_dir, "embeddings")))
    )
    expected = {
        (query_id, key)
        for query_id, vector in zip(keys[keys % 100 == 0], vectors[keys % 100 == 0])
        for key in keys[np.linalg.norm(vectors - vector, axis=1).argsort()[1:11]]
    }
    actual = set(
        rows(queries.nearest_neighbours(spark, corpus_dir), "query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


@pytest.mark.parametrize(
    "query", [queries.pii_surrogates, queries.line_dedup, queries.mixing_rates]
)
def test_query_uses_only_built_in_functions(spark, sample, monkeypatch, query):
    checkpointed_dfs = []
    original_table = CheckpointStore.table

    def spy_table(store, df):
        checkpointed_dfs.append(df)
        return original_table(store, df)

    monkeypatch.setattr(CheckpointStore, "table", spy_table)
    result = query(spark, sample)
    assert len(result.collect()) == read_table(spark, sample, "documents").count()
    for df in (*checkpointed_dfs, result):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            node in plan for node in ("Python", "Pandas", "Arrow", "RDD", "Cartesian")
        )


def test_cli_resolves_chat_job_that_renders_every_turn(spark, sample):
    args = parse(["repaired_chats", sample, "unused"])
    (n_turns,) = args.job(spark, args.corpus).agg(F.sum("n_turns")).first()
    assert n_turns == read_table(spark, sample, "conversations").count()
