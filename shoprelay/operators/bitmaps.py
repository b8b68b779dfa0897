"""Represent id sets as bitmaps: (`word`, `bits`) rows that each cover 64 consecutive ids.

A set of sequential ids needs only 1/64 as many rows. Unlike a high-water mark, a bitmap is exact, so
a late-arriving id is never mistaken for one already seen. A word may span multiple rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoprelay.operators.joins import Scope, fits_broadcast
from shoprelay.schemas import LONG, make_schema
from shoprelay.storage.folders import Scratch

BITMAP_SCHEMA = make_schema(word=LONG, bits=LONG)


def build_bitmap(df: DataFrame, column: str, *group_cols: str) -> DataFrame:
    """Build a bitmap of a column's ids, optionally per group. Ids in a word are combined map-side."""
    return merge_bitmaps(_to_bitmap_rows(df, column, *group_cols), *group_cols)


def merge_bitmaps(bitmap: DataFrame, *group_cols: str) -> DataFrame:
    """Merge bitmap rows with bitwise OR into one row per word, optionally per group."""
    return bitmap.groupBy(*group_cols, "word").agg(F.bit_or("bits").alias("bits"))


def explode_bitmap(bitmap: DataFrame, column: str) -> DataFrame:
    """Expand a bitmap to one row per set bit, replacing `word` and `bits` with an id column."""
    bit_positions = bitmap.withColumn("place", F.expr("explode(sequence(0, 63))"))
    set_bits = bit_positions.filter("bit_get(bits, place) = 1")
    return set_bits.selectExpr(
        "* EXCEPT (word, bits, place)", f"word * 64 + place AS `{column}`"
    )


def anti_join_bitmap(
    df: DataFrame, column: str, bitmap: DataFrame, scratch: Scratch | None = None
) -> DataFrame:
    """Return the rows whose id is not in the bitmap, without shuffling the excluded rows.

    A bitmap too large to broadcast is subtracted word by word from a bitmap of the input's ids.
    The input is then scanned again and filtered to the remaining ids.
    """
    if fits_broadcast(bitmap):
        return df.join(F.broadcast(bitmap), _bitmap_contains(column), "left_anti")
    scratch = scratch or Scratch(df.sparkSession)
    combined = (
        _to_bitmap_rows(df, column)
        .unionByName(bitmap.toDF("word", "seen"), True)
        .fillna(0)
    )
    difference = combined.groupBy("word").agg(
        F.expr("bit_or(bits) & ~bit_or(seen) AS bits")
    )
    remaining_ids = scratch.table(
        explode_bitmap(difference.filter("bits != 0"), column)
    )
    return Scope(remaining_ids, scratch).limit(df, column)


def flag_in_bitmap(
    df: DataFrame, column: str, bitmap: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's id is in the bitmap."""
    joined = df.join(merge_bitmaps(bitmap), _bitmap_contains(column), "left")
    return joined.withColumn(flag_col, F.isnotnull("word")).drop(*BITMAP_SCHEMA.names)


def _to_bitmap_rows(df: DataFrame, column: str, *keep_cols: str) -> DataFrame:
    return df.select(
        *keep_cols, _word(column).alias("word"), _bit_mask(column).alias("bits")
    )


def _word(column: str) -> Column:
    return F.shiftright(column, 6)


def _bit_mask(column: str) -> Column:
    return F.expr(f"shiftleft(1L, INT(`{column}` & 63))")


def _bitmap_contains(column: str) -> Column:
    return (_word(column) == F.col("word")) & (
        _bit_mask(column).bitwiseAND(F.col("bits")) != 0
    )
