"""Write and read CSV exports, preserving quotes, whitespace and embedded line breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.functions.csv_text import (
    LINE_ENDINGS,
    format_csv_header,
    format_csv_record,
)
from shoprelay.functions.formatting import format_all_cells
from shoprelay.operators.sequence import position_in_partition
from shoprelay.schemas import TEXT, make_schema
from shoprelay.sources.csv_texts import parse_csv_rows

# By default, Spark escapes with a backslash and trims the whitespace around a cell.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With CRLF, Spark's CSV writer and reader also rewrite line breaks inside cells. These files are
# therefore written as plain text and kept small enough to read with `wholetext`.
_CRLF_FILE_RECORDS = 50_000
_CRLF_FILE_BYTES = 128 << 20


def write_csv(records: DataFrame, folder: str, line_ending: str = "LF") -> None:
    """Write UTF-8 CSV files, each with a header, to a new folder. Nulls become empty cells."""
    if line_ending == "LF":
        # Quote empty values in single-column files, since the reader skips blank lines.
        empty_value = '""' if len(records.columns) == 1 else ""
        format_all_cells(records).write.options(
            **_CSV_OPTIONS, emptyValue=empty_value
        ).csv(folder)
        return
    line_sep = LINE_ENDINGS[line_ending]
    csv_record = format_csv_record(records.schema)
    (max_record_bytes,) = records.agg(F.max(F.octet_length(csv_record))).first()
    records_per_file = max(
        min(_CRLF_FILE_RECORDS, _CRLF_FILE_BYTES // (max_record_bytes or 1)), 1
    )
    is_first_in_file = position_in_partition() % records_per_file == 0
    header = F.when(
        is_first_in_file, format_csv_header(records.columns) + line_sep
    ).otherwise("")
    lines_df = records.select(F.concat(header, csv_record))
    lines_df.write.options(lineSep=line_sep, maxRecordsPerFile=records_per_file).text(
        folder
    )


def read_csv(
    spark: SparkSession, folder: str, columns: Sequence[str], line_ending: str = "LF"
) -> DataFrame:
    """Read a CSV export, returning every cell as a non-null string."""
    if line_ending == "LF":
        schema = make_schema(**dict.fromkeys(columns, TEXT))
        reader = spark.read.schema(schema).options(
            **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
        )
        return format_all_cells(reader.csv(folder))
    parsed_df = parse_csv_rows(spark.read.text(folder, wholetext=True), "value")
    return parsed_df.select(*[F.col("cells")[name].alias(name) for name in columns])
