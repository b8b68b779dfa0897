from pyspark.sql import functions as F

from shoprelay.llm.frames import (
    CheckpointStore,
    sample_by_hash,
    text_or_empty,
    with_joined_columns,
)
from tests.helpers import rows


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [sample_by_hash(spark.range(1000, numPartitions=n), 20) for n in (1, 7)]
    assert samples[0] == samples[1] and len(set(samples[0])) == 20
    assert sample_by_hash(spark.range(0), 20) == []


def test_join_is_null_safe_and_replaces_only_selected_columns(spark):
    input_df = spark.createDataFrame(
        [(None, "a", "b"), (2, "c", "d")], "id int, n string, x string"
    )
    results_df = spark.createDataFrame([(None, 7, 8)], "id int, n int, x int")
    joined_df = with_joined_columns(
        input_df, results_df, {"id": F.col("id")}, lambda match: {"n": match.n}
    )
    assert rows(joined_df) == [(2, None, "d"), (None, 7, "b")]


def test_invalid_utf8_becomes_replacement_character(spark):
    invalid_df = spark.sql("SELECT STRING(X'61FF') AS text UNION ALL SELECT NULL")
    assert rows(invalid_df.select(F.hex(text_or_empty("text")))) == [
        ("",),
        ("61EFBFBD",),
    ]


def test_checkpointing_preserves_session_config(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    original_value = spark.conf.get(conf_key)
    assert CheckpointStore(spark).table(spark.range(9).repartition(3)).count() == 9
    assert spark.conf.get(conf_key) == original_value
