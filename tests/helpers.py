"""Helpers for collecting results and comparing them against the reference SQL."""

import json
import re
import tempfile
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
from pyspark.sql.pandas.types import from_arrow_schema

from shoprelay.schemas import TABLE_SCHEMAS
from shoprelay.specs import SqlSpecs

SPECS = SqlSpecs()
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def rows(df, *columns):
    """Collect the DataFrame's rows as sorted tuples, with nulls last."""
    collected = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(collected, key=lambda row: [(value is None, value) for value in row])


def collect_as_dict(df, key_col, value_col):
    return dict(df.select(key_col, value_col).collect())


def run_duckdb_query(folder, query):
    """Run a DuckDB query against a shop's tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def run_reference_sql(folder, name):
    """Run one of the package's SQL files against a shop and return the rows as dictionaries."""
    return run_duckdb_query(folder, SPECS.statement(name)).to_pylist()


def assert_tables_equal(actual, expected):
    """Assert that two Arrow tables have the same schema and rows, ignoring row order."""
    schemas = [
        from_arrow_schema(table.schema, True).simpleString()
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    actual_rows, expected_rows = (
        Counter(map(repr, table.to_pylist())) for table in (actual, expected)
    )
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        actual_rows == expected_rows
    ), f"extra: {str(extra[:3]):.900}\nlacking: {str(missing[:3]):.900}"


def execute_with_shuffle_metrics(df):
    """Execute the DataFrame and return its final plan and the row count of each shuffle."""
    df.collect()
    jvm = df.sparkSession._jvm
    plan = jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    row_counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([^)]+)\)", plan
    )
    return plan, [float(count) for count in row_counts]


@contextmanager
def settings(spark, values):
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def computed_ahead(request, compute):
    """Yield a future of `compute(*case)` for each selected test case in the module. Small jobs are
    dominated by query planning, so running a few concurrently saves most of the time.
    """
    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module and "case" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    try:
        yield {case: pool.submit(compute, *case) for case in dict.fromkeys(cases)}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def measured(spark, folder):
    """Sum `rows_read`, `rows_shuffled` and `bytes_shuffled` over all tasks run within the block.

    The metrics come from a Spark event log, which is written under `folder` only while the block
    runs and is parsed when it exits.
    """
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    metrics = Counter()
    log_dir = Path(tempfile.mkdtemp(dir=folder))
    uncompressed_conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "measured",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        uncompressed_conf,
    )
    spark_context.listenerBus().waitUntilEmpty()
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield metrics
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    for line in (
        line
        for log in log_dir.rglob("events_*")
        for line in log.read_text().splitlines()
    ):
        if task_metrics := json.loads(line).get("Task Metrics"):
            metrics["rows_read"] += task_metrics["Input Metrics"]["Records Read"]
            metrics["rows_shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            metrics["bytes_shuffled"] += task_metrics["Shuffle Write Metrics"][
                "Shuffle Bytes Written"
            ]
