import datetime
import re
from decimal import ROUND_HALF_EVEN, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoprelay.functions.parsing import (
    MAX_AMOUNT,
    needs_clamping,
    read_amount,
    read_datetime,
    read_id,
)
from tests import helpers


def parse_all(spark, parser, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", parser(F.col("text"))).collect())


def reference_amount(text):
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII):
        return None
    rounded = Decimal(text.strip()).quantize(
        Decimal("0.01"), ROUND_HALF_EVEN, Context(prec=2000)
    )
    return max(-MAX_AMOUNT, min(MAX_AMOUNT, rounded))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_amounts(spark, ansi):
    valid_cases = {
        "12.346": "12.35",
        "0.125": "0.12",
        "-0.135": "-0.14",
        " 42.50 ": "42.50",
        "7.5E1": "75",
        "+.5": "0.50",
        "5.": "5",
        "1e20": MAX_AMOUNT,
        "-1e15": -MAX_AMOUNT,
        "99999999999999.995": MAX_AMOUNT,
        "1e99999999999": MAX_AMOUNT,
        "1e-999999999": "0",
        "0e999999999": "0",
        "0.005" + "0" * 40: "0",
        "0.005" + "0" * 40 + "1": "0.01",
        "0.014" + "9" * 40: "0.01",
        "0" * 50 + "3": "3",
    }
    invalid_inputs = [None, "", " ", ".", "n/a", "1,250.00", "5\n", "\t5"]
    invalid_inputs += ["1e", "NaN", "1d", "٣", "- 1"]
    expected = {text: Decimal(value) for text, value in valid_cases.items()}
    expected |= dict.fromkeys(invalid_inputs)
    with helpers.settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert parse_all(spark, read_amount, expected) == expected


NUMERIC_STRINGS = st.from_regex(
    r" ?[+-]?[0-9]{0,16}(\.([0-9]{0,2}[45](0{0,30}|9{0,30})[0-9]?)?)?([eE][+-]?[0-9]{1,2})? ?",
    fullmatch=True,
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        NUMERIC_STRINGS | st.text("01.eE+- ", max_size=5), min_size=40, max_size=80
    )
)
def test_amounts_match_exact_decimal_arithmetic(spark, texts):
    assert parse_all(spark, read_amount, texts) == {
        text: reference_amount(text) for text in texts
    }


def test_clamping_is_checked_after_rounding(spark):
    expected = {
        "99999999999999.99": False,
        "99999999999999.994": False,
        "99999999999999.995": True,
        "-1e400": True,
        "n/a": False,
        None: False,
    }
    assert parse_all(spark, needs_clamping, expected) == expected


def test_parses_ids(spark):
    expected = {
        "001": 1,
        " 7 ": 7,
        "0": 0,
        "0" * 30 + "5": 5,
        str(2**63 - 1): 2**63 - 1,
    }
    expected |= dict.fromkeys(
        [str(2**63), "-1", "+1", "2.0", "1e3", "1\n", "", "guest", None]
    )
    assert parse_all(spark, read_id, expected) == expected


def test_parses_datetimes(spark):
    expected = {"2024-03-10 02:30:00": datetime.datetime(2024, 3, 10, 2, 30)}
    expected |= dict.fromkeys(
        [
            "2021-02-30 00:00:00",
            "0000-00-00 00:00:00",
            "2024-01-01 24:00:00",
            "2024-01-01 23:59:60",
            "2024-01-01T00:00:00",
            " 2024-01-01 00:00:00",
            "2020-09-01",
            None,
        ]
    )
    assert parse_all(spark, read_datetime, expected) == expected
