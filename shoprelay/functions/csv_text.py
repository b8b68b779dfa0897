"""Format and parse CSV held in string columns, such as request and response bodies.

Spark's `to_csv` and `from_csv` handle a single record and rewrite line breaks inside cells, so
the RFC 4180 rules are implemented here as column expressions.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from shoprelay.functions.formatting import format_cell, escaped_col

LINE_ENDINGS = {"LF": "\n", "CRLF": "\r\n"}

_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'
_CELL_AFTER_COMMA_PATTERN = r',((?:[^",]++|"[^"]*+")*+)'


def format_csv_header(column_names: Iterable[str]) -> str:
    """Format the column names as a CSV header, without a line ending."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(column_names)
    return buffer.getvalue().removesuffix("\r\n")


def format_csv_record(fields: Iterable[StructField]) -> Column:
    """Format the fields as one CSV record, without a line ending. Nulls become empty cells."""
    cells = []
    for field in fields:
        text = format_cell(escaped_col(field.name))
        cells.append(
            text if isinstance(field.dataType, NumericType) else _quote_cell(text)
        )
    if len(cells) == 1:
        # Quote a single empty cell, because a blank line would not be parsed as a record.
        return F.when(cells[0] == "", '""').otherwise(cells[0])
    return F.concat_ws(",", *cells)


def split_records(text: Column) -> Column:
    """Split CSV text into records, including the header. Accepts LF and CRLF line endings."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def parse_header(text: Column) -> Column:
    """Return the column names from the header of the CSV text."""
    return split_cells(F.regexp_extract(text, _RECORD_PATTERN, 0))


def split_cells(record: Column) -> Column:
    """Split a CSV record into its values, unquoted but otherwise unchanged."""
    cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_CELL_AFTER_COMMA_PATTERN), 1
    )
    return F.transform(cells, _unquote_cell)


def _quote_cell(text: Column) -> Column:
    quote = F.lit('"')
    quoted = F.concat(quote, F.replace(text, quote, F.lit('""')), quote)
    return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)


def _unquote_cell(cell: Column) -> Column:
    inner = F.substring(cell, 2, F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
