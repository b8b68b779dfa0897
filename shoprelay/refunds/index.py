"""A persisted index from each sale to its refund lines.

The shop stores this reference only on the refund line, as a string in the item metadata, so finding
one sale's refunds requires a full scan. The index ingests metadata rows incrementally and stores
the links sorted by sale id, so looking up a few ids reads only a few pages.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoprelay.operators.joins import Scope
from shoprelay.plans.refunds import KEY, LINE, get_refund_references
from shoprelay.schemas import ITEM_META, LONG, make_schema
from shoprelay.sources.shop import ParquetShop, Shop, normalize_meta_columns
from shoprelay.storage.folders import Folder, Scratch
from shoprelay.storage.tables import WriterMarkers, AggregateTable
from shoprelay.streaming.pace import AVAILABLE_NOW, Pace, get_batch_marker

INDEXED_ITEM_COLUMN = "indexed_item_id"

_LINK_SCHEMA = make_schema(order_item_id=LONG, refund_line_id=LONG)
_REFERENCE_SCHEMA = make_schema(refund_line_id=LONG, order_item_id=LONG, meta_id=LONG)
_STREAM, _NEWEST_ROW = "stream", "newest meta id"


class RefundIndex:
    """Tracks every sale a refund line has ever referenced, and its current one, in two tables.

    Both tables aggregate appended rows by key, so a batch neither reads nor rewrites the index, and
    out-of-order or duplicate rows are harmless. As with any table, only one writer may run at a time.
    """

    def __init__(self, root: Folder):
        self._root = root
        self._by_sale = AggregateTable(root / "by_sale", _LINK_SCHEMA, [KEY, LINE], [])
        # A row updated in place is re-ingested with the same meta id, so `written_in` breaks ties.
        latest_sale_id = F.max_by(KEY, F.struct("meta_id", "written_in")).alias(KEY)
        self._by_line = AggregateTable(
            root / "by_line",
            _REFERENCE_SCHEMA,
            [LINE],
            [latest_sale_id, F.max("meta_id").alias("meta_id")],
        )

    @property
    def exists(self) -> bool:
        return bool(self._by_line.state.parts)

    def candidates(self, sales_scope: Scope) -> DataFrame:
        """Return (`order_item_id`, `refund_line_id`) for lines that ever referenced a sale in scope."""
        return sales_scope.limit(self._by_sale.read(sales_scope), KEY).select(KEY, LINE)

    def refund_lines(self, sales_scope: Scope) -> DataFrame:
        """Return the `candidates` whose latest reference is still to the same sale."""
        candidates = self.candidates(sales_scope)
        latest_refs = self._by_line.read(sales_scope.derive(candidates.select(LINE)))
        return candidates.join(latest_refs, [KEY, LINE], "left_semi")

    def follow(self, shop: Shop, trigger: Pace = AVAILABLE_NOW) -> StreamingQuery:
        """Stream the item metadata into the index, resuming from the last checkpoint.

        Each source folder has its own checkpoint, so a snapshot in a new folder is read in full.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            marker = [get_batch_marker(batch_df, batch_id)]
            if self._by_line.applied(_STREAM) != marker:
                self._add(batch_df, {_STREAM: marker})

        meta = normalize_meta_columns(shop.stream(ITEM_META, trigger.files_per_batch))
        source_uri = shop.folder.uri() if isinstance(shop, ParquetShop) else ""
        checkpoint = self._root / f"checkpoint-{zlib.crc32(source_uri.encode())}"
        return trigger.start(meta.writeStream.foreachBatch(process_batch), checkpoint)

    def catch_up(self, shop: Shop, changed_scope: Scope) -> None:
        """Update the index incrementally from any type of shop.

        Ingests every new file of a Parquet shop, and every row above the `meta_id` high-water mark.
        Rows for the lines in `changed_scope` are re-ingested, since a database may commit them late
        or update them in place.
        """
        if isinstance(shop, ParquetShop):
            self.follow(shop).awaitTermination()
        meta = shop.item_meta
        high_water_mark = self._newest_meta_id
        if high_water_mark is not None:
            changed_meta = changed_scope.limit(
                shop.around(changed_scope).item_meta, "owner_id"
            )
            meta = meta.filter(F.col("meta_id") > high_water_mark).unionByName(
                changed_meta
            )
        self._add(meta, {})

    def drift(self, shop: Shop) -> DataFrame:
        """Return the lines whose `order_item_id` in the shop differs from their `indexed_item_id`.

        Either id is null if that side has no link. Each row includes the `problem` type and the max
        `meta_id` of both sides. This scans all references and shuffles three numbers per line.
        """
        indexed = (
            self._by_line.read()
            .select(LINE, KEY, "meta_id")
            .toDF(LINE, INDEXED_ITEM_COLUMN, "seen")
        )
        joined = _get_latest_references(get_refund_references(shop.item_meta)).join(
            indexed, LINE, "full"
        )
        return joined.filter(f"NOT {KEY} <=> {INDEXED_ITEM_COLUMN}").selectExpr(
            LINE,
            KEY,
            INDEXED_ITEM_COLUMN,
            f"IF({INDEXED_ITEM_COLUMN} IS NULL, 'missing', IF({KEY} IS NULL, 'stale', 'moved')) AS problem",
            "greatest(meta_id, seen) AS meta_id",
        )

    def mend(self, drift: DataFrame) -> None:
        """Repair the lines in a materialized `drift`, as if their latest references were updated."""
        self._append(drift, {})

    @property
    def _newest_meta_id(self) -> int | None:
        return next(map(int, self._by_line.applied(_NEWEST_ROW)), None)

    def _add(self, meta: DataFrame, markers: WriterMarkers) -> None:
        # Read the high-water mark first, so rows added concurrently to a live shop are not skipped.
        (high_water_mark,) = meta.agg(F.max("meta_id")).first()
        if high_water_mark is None:
            return
        high_water_mark = (
            max(high_water_mark, self._newest_meta_id)
            if self.exists
            else high_water_mark
        )
        with Scratch(meta.sparkSession) as scratch:
            references = scratch.table(get_refund_references(meta))
            self._append(references, {**markers, _NEWEST_ROW: [str(high_water_mark)]})

    def _append(self, references: DataFrame, markers: WriterMarkers) -> None:
        self._by_sale.append(references.select(KEY, LINE).dropna().distinct())
        self._by_line.append(_get_latest_references(references), markers)


def _get_latest_references(references: DataFrame) -> DataFrame:
    aggregates = [
        F.max_by(KEY, "meta_id").alias(KEY),
        F.max("meta_id").alias("meta_id"),
    ]
    return references.groupBy(LINE).agg(*aggregates)
