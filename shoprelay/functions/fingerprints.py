"""Row hashes and checksums for comparing data without shuffling or storing full rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def fingerprint(columns: Sequence[str]) -> Column:
    """Return a null-safe row hash as a struct of two 64-bit hashes, `a` and `b`."""
    # Spark's hash functions skip nulls. Null flags detect a value that moves between columns.
    inputs = [expr for name in columns for expr in (F.isnull(name), F.col(name))]
    return F.struct(
        F.xxhash64(*inputs).alias("a"), F.xxhash64(F.lit(1), *inputs[::-1]).alias("b")
    )


def checksum(columns: Sequence[str]) -> Column:
    """Aggregate the row hashes into an order-independent checksum string."""
    sums = [F.sum(fingerprint(columns)[field].cast("decimal(38,0)")) for field in "ab"]
    return F.concat_ws(" ", *sums)
