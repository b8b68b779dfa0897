"""DataFrame helpers for reading corpus tables, checkpointing, and joining results to a table."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shoprelay.storage.folders import Scratch

TABLE_SCHEMAS = {
    "documents": {
        "doc_id": "long",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "long",
    },
    "labels": {"doc_id": "long", "quality": "int", "toxic": "int"},
    "embeddings": {"vec_id": "long", "embedding": "array<double>"},
    "pages": {"page_id": "long", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "long",
        "turn": "long",
        "role": "string",
        "text": "string",
    },
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read `<base_path>/<name>.parquet`, selecting and casting the columns in its declared schema."""
    raw_df = spark.read.parquet(f"{base_path.rstrip('/')}/{name}.parquet")
    return raw_df.select(
        [F.col(column).cast(dtype) for column, dtype in TABLE_SCHEMAS[name].items()]
    )


class CheckpointStore(Scratch):
    """Checkpoints intermediate tables to shared storage, deleting shuffle files after each write.

    An operator then only needs enough local disk for its largest step, not for all steps combined.
    """

    def table(self, df: DataFrame) -> DataFrame:
        conf = df.sparkSession.conf
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
        conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            return super().table(df)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_result(df: DataFrame) -> DataFrame:
    """Write `df` to storage so that it outlives the `CheckpointStore` it was computed from."""
    return CheckpointStore(df.sparkSession).table(df)


def get_unused_column_name(df: DataFrame, name: str = "_result") -> str:
    """Return a column name that does not collide with any column of `df`."""
    while name in map(str.lower, df.columns):
        name += "_"
    return name


def sample_by_hash(df: DataFrame, size: int, seed: int = 0) -> list[Row]:
    """Collect up to `size` distinct rows with the smallest hashes, in hash order.

    The threshold is computed from the hashes alone, so tasks do not send rows that get discarded.
    """
    row_hash = F.xxhash64(F.lit(seed), *df.columns)
    smallest_hashes_df = df.select(row_hash.alias("rank")).orderBy("rank").limit(size)
    (threshold,) = smallest_hashes_df.agg(F.max("rank")).first()
    return df.filter(row_hash <= threshold).distinct().orderBy(row_hash).take(size)


def text_or_empty(column: str) -> Column:
    """Cast the column to string, replacing invalid UTF-8 bytes and treating null as empty."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def split_code_points(text: Column) -> Column:
    """Split the text into an array of Unicode code points."""
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if it is used inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_joined_columns(
    df: DataFrame,
    results_df: DataFrame,
    join_keys: Mapping[str, Column],
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join `df` to `results_df` and add columns derived from each row's single match.

    `join_keys` maps key columns of `results_df` to expressions over `df`; the join is null-safe.
    `build_columns` receives the matching row as a struct, or null if there is none. Its columns
    replace any of the same name, and no other column of `results_df` can collide with those of `df`.
    """
    struct_name = get_unused_column_name(df)
    match = F.col(struct_name)
    # Avoid a broadcast: results grow with the input, and their arrays are far larger in memory than on disk.
    packed_df = results_df.select(F.struct("*").alias(struct_name)).hint("merge")
    joined_df = df.join(
        packed_df,
        [match[key].eqNullSafe(value) for key, value in join_keys.items()],
        "left",
    )
    return joined_df.withColumns(dict(build_columns(match))).drop(struct_name)
