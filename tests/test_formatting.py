import datetime
import json

from pyspark.sql import functions as F

from shoprelay.functions.formatting import (
    format_timestamps_as_dates,
    format_date,
    format_iso_timestamp,
    format_time,
)
from shoprelay.functions.text import label, split_full_name
from shoprelay.previews.orders import order_json
from tests.helpers import rows, run_reference_sql


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    timestamp = F.expr("TIMESTAMP_NTZ '2024-03-10 02:30:00.5'")
    formatted_df = spark.range(1).select(
        format_date(timestamp), format_time(timestamp), format_iso_timestamp(timestamp)
    )
    assert rows(formatted_df) == [("2024-03-10", "02:30:00", "2024-03-10T02:30:00Z")]


def test_formats_nested_timestamps_as_dates(spark):
    df = spark.sql("""
        SELECT t AS `a.b`, DATE '2024-01-02' AS day, '2024-05-06 07:08:09' AS text,
            array(named_struct('at', t, 'n', 1), NULL) AS visits,
            map('seen', array(t, NULL), 'never', NULL) AS times
        FROM (SELECT TIMESTAMP_NTZ '2024-05-06 23:59:59' AS t)
        """)
    assert format_timestamps_as_dates(df).first().asDict(recursive=True) == {
        "a.b": "2024-05-06",
        "day": datetime.date(2024, 1, 2),
        "text": "2024-05-06 07:08:09",
        "visits": [{"at": "2024-05-06", "n": 1}, None],
        "times": {"seen": ["2024-05-06", None], "never": None},
    }


def test_json_keeps_every_field_and_writes_decimals_as_strings(spark, awkward):
    total_col = "order_total_value"
    expected = {
        order["order_number"]: order
        | {total_col: None if order[total_col] is None else str(order[total_col])}
        for order in run_reference_sql(awkward, "rebuild_orders")
    }
    assert {
        key: json.loads(text) for key, text in order_json(spark, awkward).collect()
    } == expected


def test_splits_full_name_on_first_unicode_whitespace(spark):
    expected = {
        "Ann van  Dyk": ("Ann", "van  Dyk"),
        "\u2003Ann\xa0\tOst\n": ("Ann", "Ost"),
        "Ann O\nst": ("Ann", "O\nst"),
        " Ann\xa0": (None, None),
        "": (None, None),
    }
    names_df = spark.createDataFrame([(name,) for name in expected], "name string")
    split_rows = names_df.withColumns(split_full_name(F.col("name"))).collect()
    assert {name: (first, last) for name, first, last in split_rows} == expected


def test_label_returns_null_for_empty_mapping(spark):
    assert rows(spark.range(1).select(label(F.col("id"), {}))) == [(None,)]
