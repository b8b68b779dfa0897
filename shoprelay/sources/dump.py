"""Read shop table dumps: JSON Lines files in which every value is a string."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from shoprelay.functions.parsing import (
    read_amount,
    read_date,
    read_datetime,
    read_integer,
)
from shoprelay.schemas import (
    AMOUNT,
    DATE,
    DATETIME,
    LONG,
    TABLE_SCHEMAS,
    TEXT,
    make_schema,
)
from shoprelay.storage.folders import Folder
from shoprelay.storage.tables import publish

# Sentinel values that the shop database uses for unset dates.
ZERO_DATES = ("0000-00-00", "0000-00-00 00:00:00")

_PARSERS = {
    LONG: read_integer,
    AMOUNT: read_amount,
    DATE: read_date,
    DATETIME: read_datetime,
}
_CORRUPT_RECORD_COLUMN = "_malformed_line"


def read_dump(
    spark: SparkSession,
    path: str,
    table: str,
    quarantine: Folder,
    columns: Sequence[str] | None = None,
    where: Column | str = "true",
) -> DataFrame:
    """Read the selected columns and rows of a dump, cast to the table's declared types.

    Lines with malformed JSON, a missing required value or a value that cannot be cast are excluded
    and written to the `quarantine` table, with the reason in `problem`.
    """
    schema = TABLE_SCHEMAS[table]
    raw_df = spark.read.json(
        path,
        make_schema(**dict.fromkeys([*schema.names, _CORRUPT_RECORD_COLUMN], TEXT)),
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    parse_error = F.when(F.col(_CORRUPT_RECORD_COLUMN).isNotNull(), "malformed line")
    flagged_df = raw_df.withColumn(
        "problem", F.coalesce(parse_error, *map(_validation_error, schema))
    )

    line = F.coalesce(_CORRUPT_RECORD_COLUMN, F.to_json(F.struct(*schema.names))).alias(
        "line"
    )
    publish(
        quarantine, flagged_df.filter("problem IS NOT NULL").select("problem", line)
    )

    typed_df = flagged_df.filter("problem IS NULL").withColumns(
        {f.name: _cast_field(f) for f in schema}
    )
    return typed_df.filter(where).select(*(columns or schema.names))


def _cast_field(field: StructField) -> Column:
    raw_value = F.col(field.name)
    parser = _PARSERS.get(field.dataType)
    return parser(raw_value) if parser else raw_value.try_cast(field.dataType)


def _validation_error(field: StructField) -> Column:
    raw_value = F.col(field.name)
    is_missing = raw_value.isNull()
    if field.dataType in (DATE, DATETIME):
        is_missing |= raw_value.isin(*ZERO_DATES)
    missing_error = None if field.nullable else f"{field.name} is missing"
    type_error = f"{field.name} is not a {field.dataType.simpleString()}"
    return F.when(is_missing, missing_error).when(
        _cast_field(field).isNull(), type_error
    )
