"""Format typed values as the strings that the CRM expects.

Shop timestamps have no time zone. They are formatted by casting, because `date_format` uses
the session time zone and would shift times that fall in a daylight-saving gap.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def escaped_col(name: str) -> Column:
    """Return the top-level column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def format_date(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd."""
    return timestamp.cast("date").cast("string")


def format_month(timestamp: Column) -> Column:
    """Format a timestamp as yyyy-MM."""
    return F.substring(format_date(timestamp), 1, 7)


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as HH:mm:ss."""
    return F.substring(F.substring_index(timestamp.cast("string"), " ", -1), 1, 8)


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601, e.g. 2024-05-06T07:08:09Z, without converting it to UTC."""
    return F.concat(
        format_date(timestamp), F.lit("T"), format_time(timestamp), F.lit("Z")
    )


def format_cell(value: Column) -> Column:
    """Cast a value to string, replacing null with an empty string."""
    return F.coalesce(value.cast("string"), F.lit(""))


def format_all_cells(df: DataFrame) -> DataFrame:
    """Apply `format_cell` to every column."""
    return df.select(
        *[format_cell(escaped_col(name)).alias(name) for name in df.columns]
    )


def to_json_record(fields: Iterable[StructField]) -> Column:
    """Serialize the fields as a JSON object, keeping nulls. Decimals become strings to stay exact."""
    columns = []
    for field in fields:
        value = escaped_col(field.name)
        json_value = (
            value.cast("string") if isinstance(field.dataType, DecimalType) else value
        )
        columns.append(json_value.alias(field.name))
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def format_timestamps_as_dates(df: DataFrame) -> DataFrame:
    """Convert every timestamp to a date string, including in structs, arrays and map values.

    Map keys are left unchanged, since two keys on the same date would collide.
    """
    columns = []
    for field in df.schema:
        date_type = _replace_timestamp_types(field.dataType, DateType())
        string_type = _replace_timestamp_types(field.dataType, StringType())
        columns.append(
            escaped_col(field.name).cast(date_type).cast(string_type).alias(field.name)
        )
    return df.select(*columns)


def _replace_timestamp_types(data_type: DataType, new_type: DataType) -> DataType:
    match data_type:
        case TimestampType() | TimestampNTZType():
            return new_type
        case ArrayType():
            return ArrayType(_replace_timestamp_types(data_type.elementType, new_type))
        case MapType():
            return MapType(
                data_type.keyType,
                _replace_timestamp_types(data_type.valueType, new_type),
            )
        case StructType():
            return StructType(
                [
                    StructField(f.name, _replace_timestamp_types(f.dataType, new_type))
                    for f in data_type
                ]
            )
        case _:
            return data_type
