"""Read the shop's tables with their declared schemas, regardless of storage backend."""

from __future__ import annotations

import os
from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from shoprelay import schemas
from shoprelay.operators.joins import Scope
from shoprelay.operators.sets import conform_to_schema, union_tagged
from shoprelay.storage.folders import Folder


class Shop(ABC):
    """Provides the source tables for query plans. Key/value tables share the same column names."""

    # Whether a sync should call `mark_processed` on the changes it has loaded.
    takes_acknowledgements = False

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._tables: dict[str, DataFrame] = {}

    @abstractmethod
    def _read(self, name: str) -> DataFrame:
        """Read a table. The result must include at least its declared columns."""

    def table(self, name: str) -> DataFrame:
        """Return a table by name. The lookup is cached, so all steps of a run see the same files."""
        return _apply_declared_schema(self._stored(name), name)

    def around(self, scope: Scope) -> Shop:
        """Return a pruned shop that keeps at least the rows whose `LOOKUP_KEYS` ID is in scope."""
        return self if scope.keys is None else _PrunedShop(self, scope)

    def refresh(self) -> None:
        """Clear the cached table lookups so that later reads see current data."""
        self._tables = {}

    def with_tables(self, overrides: Mapping[str, DataFrame]) -> Shop:
        """Return a shop with some tables overridden, e.g. by a dump or by cleaned versions."""
        return _AmendedShop(self, overrides)

    def changed_part(self, object_name: str) -> Shop:
        """Return a shop with at least the rows needed for the object's pending changes."""
        return self

    def mark_processed(self, changes_df: DataFrame) -> None:
        """Flag the rows with these `trigger_id`s as processed in the shop's change log."""
        raise NotImplementedError(f"{type(self).__name__} is read-only")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        raise NotImplementedError(f"{type(self).__name__} cannot be read as a stream")

    def meta(self, name: str) -> DataFrame:
        """Return a key/value table by name, with normalized column names."""
        return normalize_meta_columns(self.table(name))

    def all_meta(self) -> DataFrame:
        """Union all key/value tables, tagging each row with its source in `meta_table`."""
        return union_tagged(
            "meta_table", {name: self.meta(name) for name in schemas.META_TABLES}
        )

    def _stored(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables.setdefault(name, self._read(name))
        return self._tables[name]

    log = property(lambda self: self.table(schemas.CHANGE_LOG))
    customers = property(lambda self: self.table(schemas.CUSTOMERS))
    posts = property(lambda self: self.table(schemas.POSTS))
    items = property(lambda self: self.table(schemas.ITEMS))
    prices = property(lambda self: self.table(schemas.PRICES))
    terms = property(lambda self: self.table(schemas.TERMS))
    taxonomy = property(lambda self: self.table(schemas.TAXONOMY))
    links = property(lambda self: self.table(schemas.TERM_RELATIONSHIPS))
    crm_export = property(lambda self: self.table(schemas.CRM_EXPORT))
    user_meta = property(lambda self: self.meta(schemas.USER_META))
    post_meta = property(lambda self: self.meta(schemas.POST_META))
    item_meta = property(lambda self: self.meta(schemas.ITEM_META))


class ParquetShop(Shop):
    """A shop backed by a folder with one `<table>.parquet` file or subfolder per table.

    Subfolders may be partitioned. Syncs benefit most from `IdBlockPartitioning` on the
    `LOOKUP_KEYS`, and full scans from partitioning by `table_name`, `post_type` and `meta_key`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark)
        self.folder = Folder(spark, folder)

    def _read(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(schemas.TABLE_SCHEMAS[name])
        return reader.parquet((self.folder / f"{name}.parquet").path)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        location = self.folder / f"{name}.parquet"
        # The streaming source treats a plain path as a directory, but a glob can match a single file.
        path = (
            (self.folder / f"{{{name}}}.parquet").path
            if location.is_file()
            else location.path
        )
        reader = _build_stream_reader(self.spark, files_per_batch).schema(
            schemas.TABLE_SCHEMAS[name]
        )
        return _apply_declared_schema(reader.parquet(path), name)


class CatalogShop(Shop):
    """A shop backed by tables in a namespace of the session's catalog.

    Bucketing key/value tables by owner ID, and the owner tables by ID, avoids shuffling them.
    """

    def __init__(self, spark: SparkSession, namespace: str):
        super().__init__(spark)
        self.namespace = namespace

    def _read(self, name: str) -> DataFrame:
        self.spark.catalog.refreshTable(f"{self.namespace}.{name}")
        return self.spark.table(f"{self.namespace}.{name}")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        reader = _build_stream_reader(self.spark, files_per_batch)
        return _apply_declared_schema(reader.table(f"{self.namespace}.{name}"), name)


class _AmendedShop(Shop):
    def __init__(self, original: Shop, overrides: Mapping[str, DataFrame]):
        super().__init__(original.spark)
        self._original = original
        self._replaced = overrides

    def _read(self, name: str) -> DataFrame:
        return (
            self._replaced[name]
            if name in self._replaced
            else self._original._stored(name)
        )

    def refresh(self) -> None:
        super().refresh()
        self._original.refresh()


class _PrunedShop(Shop):
    def __init__(self, original: Shop, scope: Scope):
        super().__init__(original.spark)
        self._original = original
        self._scope = scope

    def _read(self, name: str) -> DataFrame:
        return self._scope.prune(self._original._stored(name))


Source = Shop | str | os.PathLike


def open_shop(spark: SparkSession, source: Source) -> Shop:
    """Return `source` if it is a `Shop`; otherwise open it as the path of a Parquet folder."""
    return source if isinstance(source, Shop) else ParquetShop(spark, os.fspath(source))


def normalize_meta_columns(df: DataFrame) -> DataFrame:
    """Rename a key/value table's columns to the names that the attribute operators expect."""
    return df.toDF("meta_id", "owner_id", "meta_key", "meta_value")


def _apply_declared_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Select the table's declared columns in order and cast them to their declared types."""
    schema = schemas.TABLE_SCHEMAS[table_name]
    if df.schema.simpleString() == schema.simpleString():
        return df
    return conform_to_schema(df.select(*schema.names), schema)


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    # By default, a file stream skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
