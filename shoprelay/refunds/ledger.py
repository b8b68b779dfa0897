"""Track the refund lines counted by a rebuild, so that later syncs do not double-count them.

A rebuild covers the changes that were pending when it started. In a live shop it may also read a
refund whose change is logged later, which can only be detected from the lines it actually read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprelay.codes import REFUNDED
from shoprelay.operators.joins import Scope, lookup_join
from shoprelay.plans.refunds import KEY
from shoprelay.schemas import AMOUNT, LONG, TOTAL, make_schema
from shoprelay.storage.tables import WriterMarkers, Table, write_sorted_by_key

_SALE_ID_COLUMN = "refunded_item_id"
_ENTRY_SCHEMA = make_schema(refunded_item_id=LONG, order_item_id=LONG, quantity=AMOUNT)
_COUNTED_REFUNDS_MARKER = "counted refunds"


class RefundLedger:
    """Ledger of counted refunds, stored in the item target and committed with the rebuilt records."""

    def __init__(self, target: Table):
        self._target = target

    def enter(self, lines: DataFrame, written_sales: DataFrame) -> WriterMarkers:
        """Write the refund lines of `written_sales` and return the markers that commit them."""
        refunds = lines.select(_ENTRY_SCHEMA.names).dropna(subset=_SALE_ID_COLUMN)
        counted_refunds = lookup_join(
            refunds,
            written_sales.select(KEY).toDF(_SALE_ID_COLUMN),
            _SALE_ID_COLUMN,
            how="left_semi",
        )
        return {
            _COUNTED_REFUNDS_MARKER: [
                write_sorted_by_key(
                    self._target.root,
                    "refunds",
                    counted_refunds,
                    [_SALE_ID_COLUMN, KEY],
                )
            ]
        }

    def uncounted(self, lines: DataFrame) -> DataFrame:
        """Filter out the refund lines that are already in the ledger."""
        if not self._parts:
            return lines
        return lines.join(
            self._entries(lines.select(_SALE_ID_COLUMN)),
            [KEY, _SALE_ID_COLUMN],
            "left_anti",
        )

    def net(self, sales: DataFrame) -> DataFrame:
        """Apply the counted refunds to sales records, since no later sync will subtract them."""
        if not self._parts:
            return sales
        refunds_by_sale = self._entries(sales.select(KEY)).groupBy(
            F.col(_SALE_ID_COLUMN).alias(KEY)
        )
        refunds_by_sale = refunds_by_sale.agg(
            F.sum(F.zeroifnull("quantity")).alias("counted")
        )
        status = F.when(F.isnotnull("counted"), REFUNDED).otherwise(
            F.col("order_item_status")
        )
        quantity = (F.col("item_quantity") + F.zeroifnull("counted")).cast(TOTAL)
        fields = {"order_item_status": status, "item_quantity": quantity}
        return (
            lookup_join(sales, refunds_by_sale, KEY).withColumns(fields).drop("counted")
        )

    @property
    def _parts(self) -> list[str]:
        return self._target.applied(_COUNTED_REFUNDS_MARKER)

    def _entries(self, sale_ids: DataFrame) -> DataFrame:
        """Read the entries for a single-column DataFrame of sale ids; may include other entries."""
        entries = self._target.root.read_parquet(self._parts, _ENTRY_SCHEMA)
        return Scope(sale_ids.dropna().distinct()).prefilter(entries, _SALE_ID_COLUMN)
