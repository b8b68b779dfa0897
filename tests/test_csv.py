import csv
import io
import itertools
from pathlib import Path

import pytest

from shoprelay.functions.csv_text import LINE_ENDINGS
from shoprelay.sinks import csv_files
from shoprelay.sources.csv_texts import parse_csv_rows
from tests.awkward import TEXTS
from tests.helpers import rows

# Synthetic values covering every three-character combination of CSV special characters.
CELLS = [*TEXTS, *map("".join, itertools.product('a ",\r\n\\', repeat=3)), '"' * 50_000]
CELLS += ["\x00", "a\x00b", "\ufeffa", "\x1a", "\x85", "\u2028", "\t", "\x0b"]


def to_csv(records, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


@pytest.mark.parametrize("line_ending", LINE_ENDINGS)
def test_export_round_trips_with_read_csv_and_stdlib(
    spark, folder, monkeypatch, line_ending
):
    monkeypatch.setattr(csv_files, "_CRLF_FILE_RECORDS", 50)
    records = [(cell, number, cell) for number, cell in enumerate([*CELLS, None])]
    df = spark.createDataFrame(
        records, "first string, number long, last string"
    ).coalesce(2)
    expected = sorted(
        (cell or "", str(number), cell or "") for cell, number, _ in records
    )
    csv_files.write_csv(df, folder.path, line_ending)

    actual = []
    for file in Path(folder.path).glob("part-*"):
        text = file.read_bytes().decode()
        assert text.startswith("first,number,last" + LINE_ENDINGS[line_ending])
        actual += map(tuple, list(csv.reader(io.StringIO(text, newline="")))[1:])
    assert sorted(actual) == expected
    assert (
        rows(csv_files.read_csv(spark, folder.path, df.columns, line_ending))
        == expected
    )


@pytest.mark.parametrize("line_ending", LINE_ENDINGS)
def test_preserves_blank_single_column_records(spark, folder, line_ending):
    df = spark.createDataFrame([("a",), ("",), (None,), (" ",)], "only string")
    csv_files.write_csv(df, folder.path, line_ending)
    actual_df = csv_files.read_csv(spark, folder.path, ["only"], line_ending)
    assert rows(actual_df) == [("",), ("",), (" ",), ("a",)]


@pytest.mark.parametrize(
    "dialect", [{}, {"lineterminator": "\n", "quoting": csv.QUOTE_ALL}]
)
def test_parses_stdlib_writer_output_losslessly(spark, dialect):
    records = [(cell, cell[::-1]) for cell in CELLS]
    csv_df = spark.createDataFrame(
        [(to_csv([("a", "b,c"), *records], **dialect),)], "text string"
    )
    assert rows(
        parse_csv_rows(csv_df, "text").selectExpr("cells.a", "cells['b,c']")
    ) == sorted(records)


def test_crlf_files_with_long_records_are_split_by_size(spark, folder, monkeypatch):
    monkeypatch.setattr(csv_files, "_CRLF_FILE_BYTES", 5000)
    notes_df = spark.range(20, numPartitions=1).selectExpr("repeat('é', 500) AS note")
    csv_files.write_csv(notes_df, folder.path, "CRLF")
    assert len(list(Path(folder.path).glob("part-*"))) == 4
    assert csv_files.read_csv(spark, folder.path, ["note"], "CRLF").count() == 20
