"""Read the records that existed in the CRM before the first sync from its export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprelay.schemas import CrmObject


def get_exported_rows(export_df: DataFrame, kind: CrmObject) -> DataFrame:
    """Return the exported rows for one object, with columns renamed to the object's field names."""
    field_to_column = {kind.key: "external_id", **kind.exported}
    return export_df.filter(F.col("object_name") == kind.name).selectExpr(
        *[f"{column} AS {field}" for field, column in field_to_column.items()],
        "record_id",
        "synced_on",
    )


def get_latest_exported_records(export_df: DataFrame, kind: CrmObject) -> DataFrame:
    """Deduplicate `get_exported_rows` by key, keeping the most recently synced row."""
    object_df = get_exported_rows(export_df, kind)
    latest = F.max(F.struct("synced_on", "record_id", *kind.exported)).alias("latest")
    return (
        object_df.groupBy(kind.key)
        .agg(latest)
        .select(kind.key, "latest.*")
        .select(*object_df.columns)
    )
