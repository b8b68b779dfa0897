"""Parse CSV payloads stored in string columns, such as the CRM's results for each chunk of a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprelay.functions.csv_text import parse_header, split_cells, split_records


def parse_csv_rows(df: DataFrame, column: str) -> DataFrame:
    """Explode the CSV payloads in `column` into one row per record, with `cells` keyed by header name.

    Each payload has its own header, so payloads with different columns can be mixed. All other
    columns of `df` are preserved.
    """
    other_columns = [name for name in df.columns if name != column]
    records_df = df.withColumn("_header", parse_header(F.col(column))).select(
        *other_columns,
        "_header",
        F.posexplode(split_records(F.col(column))).alias("_line", "_record"),
    )
    cells = F.map_from_arrays("_header", split_cells(F.col("_record")))
    return records_df.filter("_line > 0").select(*other_columns, cells.alias("cells"))


def parse_result_rows(replies_df: DataFrame) -> DataFrame:
    """Return (object_name, chunk_id, accepted, cells) for each record in the receiver's CSV results.

    `replies_df` has one row per chunk, with nullable CSV payloads in `accepted` and `rejected`.
    """
    payloads_df = replies_df.unpivot(
        ["object_name", "chunk_id"], ["accepted", "rejected"], "result", "text"
    )
    return parse_csv_rows(payloads_df, "text").select(
        "object_name",
        "chunk_id",
        (F.col("result") == "accepted").alias("accepted"),
        "cells",
    )
