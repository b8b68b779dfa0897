"""Folder access on any Hadoop-compatible file system, and scratch space on shared storage."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Folder:
    """A path accessed through the Spark session's Hadoop FileSystem API."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def exists(self, name: str = "") -> bool:
        """Return whether the folder exists, or the entry `name` inside it if given."""
        return self._system.exists(self._entry(name))

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a directory."""
        return self._system.getFileStatus(self._path).isFile()

    def uri(self) -> str:
        """Return the fully qualified URI, for tools that don't use Spark's default file system."""
        return self._system.makeQualified(self._path).toUri().toString()

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self) -> int:
        """Return the total size of the folder's contents in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        with closing(self._system.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raises `FileExistsError` if it already exists.

        On HDFS and on local file systems with hard links, exactly one of two concurrent writers
        succeeds. On object stores, where rename overwrites the target, the only protection is the
        existence check before the rename.
        """
        temp_path = self._entry(make_unique_name(".draft"))
        target_path = self._entry(name)
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._link(temp_path, target_path):
            self._system.delete(temp_path, False)
        elif self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError((self / name).path)

    def add_parquet(
        self,
        kind: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        rows_per_page: int = 20_000,
    ) -> str:
        """Write the DataFrame as Parquet to a new subfolder and return the subfolder's name."""
        name = make_unique_name(kind)
        # The default buffers up to 10,000 rows between size checks, too many for very long strings.
        writer = df.write.option("parquet.page.size.row.check.max", 100)
        writer = writer.option("parquet.page.row.count.limit", rows_per_page)
        writer.partitionBy(*partition_by).parquet((self / name).path)
        return name

    def read_parquet(self, names: Sequence[str], schema: StructType) -> DataFrame:
        """Read the named subfolders recursively in a single scan."""
        if not names:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*[(self / name).path for name in names])

    def _link(self, *src_and_dst: JavaObject) -> bool:
        """Create a hard link without overwriting. Return False if hard links are unsupported."""
        if self._system.getUri().getScheme() != "file":
            return False
        try:
            os.link(
                *(
                    self._system.makeQualified(path).toUri().getPath()
                    for path in src_and_dst
                )
            )
        except FileExistsError:
            raise
        except OSError:
            return False
        return True

    def _entry(self, name: str) -> JavaObject:
        return self._path.suffix(f"/{name}") if name else self._path

    @cached_property
    def _path(self) -> JavaObject:
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _system(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def make_unique_name(kind: str) -> str:
    return f"{kind}-{uuid.uuid4().hex}"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer prune the joins and unions using it."""
    columns = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    ]
    return spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")


def fresh_folder(spark: SparkSession, kind: str) -> Folder:
    """An unused folder below `spark.checkpoint.dir`, which every executor can reach."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="shoprelay-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir) / make_unique_name(f"shoprelay-{kind}")


class Scratch:
    """A job's intermediate tables, written to shared storage so that they survive executor loss.

    When used as a context manager, it deletes its folder on exit. Otherwise the tables are kept,
    which is required when the job returns a DataFrame that still reads from them.
    """

    def __init__(self, spark: SparkSession):
        self._folder = fresh_folder(spark, "scratch")
        self._has_written = False

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize the DataFrame. Unlike a checkpoint, this gives the planner an exact size."""
        self._has_written = True
        return self._folder.read_parquet(
            [self._folder.add_parquet("table", df)], df.schema
        )

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        if self._has_written:
            self._folder._system.delete(self._folder._path, True)
