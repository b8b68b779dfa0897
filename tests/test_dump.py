import datetime
import json
from decimal import Decimal

from shoprelay.schemas import CHANGE_LOG, POSTS, PRICES, TEXT, make_schema
from shoprelay.sources.dump import read_dump
from shoprelay.storage.tables import Table
from tests.helpers import rows

POST = {
    "id": "1",
    "post_author": "0",
    "post_parent": "0",
    "post_type": "product",
    "post_status": "publish",
    "post_date": "2024-03-10 02:30:00",
    "post_title": "",
    "post_excerpt": ' a "b"\r\n',
    "guid": "",
}


def dump(tmp_path, *records):
    path = tmp_path / "dump.json"
    lines = [
        record if isinstance(record, str) else json.dumps(record) for record in records
    ]
    path.write_text("\n".join(lines))
    return str(path)


def test_casts_valid_rows_and_quarantines_invalid_rows(spark, tmp_path, folder):
    # The last four lines are corrupted on purpose.
    path = dump(
        tmp_path,
        POST,
        POST | {"id": "2", "post_date": "0000-00-00 00:00:00", "post_excerpt": ""},
        POST | {"id": "3", "post_type": "page"},
        POST | {"post_parent": str(2**64 - 1)},
        POST | {"post_date": "yesterday"},
        POST | {"guid": None},
        '{"id": "7", "post_ty',
    )
    columns = ["id", "post_date", "post_excerpt"]
    posts_df = read_dump(
        spark, path, POSTS, folder, columns, where="post_type != 'page'"
    )
    assert rows(posts_df) == [
        (1, datetime.datetime(2024, 3, 10, 2, 30), ' a "b"\r\n'),
        (2, None, ""),
    ]
    quarantine_df = Table(folder, make_schema(problem=TEXT, line=TEXT)).read()
    line_by_error = dict(rows(quarantine_df, "problem", "line"))
    assert list(line_by_error) == [
        "guid is missing",
        "malformed line",
        "post_date is not a timestamp_ntz",
        "post_parent is not a bigint",
    ]
    assert line_by_error["malformed line"] == '{"id": "7", "post_ty'


def test_parses_decimals_dates_booleans_and_negative_numbers(spark, tmp_path, folder):
    price = {"product_id": "1", "max_price": "12.5", "stock_quantity": "-2"}
    prices_df = read_dump(spark, dump(tmp_path, price), PRICES, folder)
    assert rows(prices_df) == [(1, Decimal("12.5"), -2)]
    change = {
        "trigger_id": "1",
        "id": "2",
        "created_at": "2025-01-02",
        "is_processed": "1",
    }
    path = dump(tmp_path, change | {"operation": "INSERT", "table_name": POSTS})
    assert rows(
        read_dump(spark, path, CHANGE_LOG, folder), "created_at", "is_processed"
    ) == [(datetime.date(2025, 1, 2), True)]
