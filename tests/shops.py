"""Builder for small shop datasets used in tests. All data is synthetic."""

import datetime
import itertools
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shoprelay import schemas as S

DAY = datetime.date(2025, 6, 1)
_DEFAULTS = {S.LONG: 0, S.TEXT: "", S.BOOLEAN: False, S.DATE: DAY}


class ShopRows:
    """Buffers rows; each `write` appends them to the shop's tables as new Parquet files."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.rows = defaultdict(list)
        self._serial = itertools.count(1)

    def add(self, table, *positional_values, **values):
        schema = S.TABLE_SCHEMAS[table]
        row = {f.name: None if f.nullable else _DEFAULTS[f.dataType] for f in schema}
        self.rows[table].append(
            row | dict(zip(schema.names, positional_values, strict=False)) | values
        )
        return self

    def meta(self, table, owner_id, key, *values):
        for value in values:
            self.add(table, next(self._serial), owner_id, key, value)
        return self

    def customer(self, customer_id, user_id=None, meta=None, **values):
        self.add(S.CUSTOMERS, customer_id, user_id, **values)
        return self._with(S.USER_META, user_id, meta)

    def post(self, post_id, post_type, status="publish", meta=None, **values):
        self.add(S.POSTS, post_id, post_type=post_type, post_status=status, **values)
        return self._with(S.POST_META, post_id, meta)

    def order(self, post_id, status="wc-completed", **values):
        return self.post(post_id, "shop_order", status, **values)

    def membership(self, post_id, user_id, plan, status="wcm-active", **meta):
        values = {"post_author": user_id, "post_parent": plan}
        return self.post(post_id, "wc_user_membership", status, meta, **values)

    def line(self, item_id, order_id, **meta):
        return self.add(S.ITEMS, item_id, order_id, "line_item")._with(
            S.ITEM_META, item_id, meta
        )

    def refund(self, item_id, of, quantity, total):
        self.post(item_id + 9000, "shop_order_refund", "wc-completed")
        meta = {
            "_refunded_item_id": str(of),
            "_qty": str(quantity),
            "_line_total": str(total),
        }
        return self.line(item_id, item_id + 9000, **meta)

    def term(self, term_id, name, taxonomy="product_cat", parent=0, linked_to=()):
        self.add(S.TERMS, term_id, name).add(
            S.TAXONOMY, term_id + 5000, term_id, taxonomy, parent
        )
        for post_id in linked_to:
            self.add(S.TERM_RELATIONSHIPS, post_id, term_id + 5000)
        return self

    def change(self, table, *ids, operation="UPDATE", **values):
        for key in ids:
            self.add(
                S.CHANGE_LOG, next(self._serial), key, DAY, operation, table, **values
            )
        return self

    def stored(self, object_name, external_id, **values):
        return self.add(
            S.CRM_EXPORT, f"r{next(self._serial)}", object_name, external_id, **values
        )

    def write(self) -> str:
        for table, schema in S.TABLE_SCHEMAS.items():
            table_dir = self.folder / f"{table}.parquet"
            rows = self.rows.pop(table, [])
            if rows or not table_dir.exists():
                table_dir.mkdir(parents=True, exist_ok=True)
                # Write to a temp file and rename it so a running stream never reads a partial file.
                temp_path = table_dir / ".draft"
                pq.write_table(
                    pa.Table.from_pylist(rows, to_arrow_schema(schema)), temp_path
                )
                temp_path.rename(table_dir / f"part-{next(self._serial):06d}.parquet")
        return str(self.folder)

    def _with(self, table, owner_id, meta):
        for key, values in (meta or {}).items():
            self.meta(
                table,
                owner_id,
                key,
                *(values if isinstance(values, list) else [values]),
            )
        return self
