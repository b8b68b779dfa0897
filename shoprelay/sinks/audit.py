"""The audit trail: one JSON line for each record sent, with its outcome."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprelay.functions.formatting import format_cell
from shoprelay.schemas import CrmObject
from shoprelay.storage.folders import Folder, make_unique_name

_OUTCOME_COLUMNS = ("created", "record_id", "error")


def write_audit(
    outcomes: DataFrame, crm_object: CrmObject, folder: Folder, load_id: str
) -> DataFrame:
    """Write a load's audit trail, unless an earlier run already has, and read it back.

    `outcomes` holds the records that were sent, each with its outcome. The result has the raw JSON
    line as `audit_json` and two structs. In `sent`, the key is numeric and all other fields are
    strings, so decimals keep their precision and no field is omitted. `outcome` holds `created` and
    the receiver's `record_id`, or the `error` of a rejected record.
    """
    sent_fields = [
        name if name == crm_object.key else format_cell(F.col(name)).alias(name)
        for name in outcomes.columns
        if name not in _OUTCOME_COLUMNS
    ]
    outcome = F.struct(*[name for name in _OUTCOME_COLUMNS if name in outcomes.columns])
    entries = outcomes.select(
        F.struct(*sent_fields).alias("sent"), outcome.alias("outcome")
    )

    attempts = (
        folder / name
        for name in folder.names()
        if name.startswith(f"{crm_object.name}-{load_id}-")
    )
    audit_folder = next(
        (attempt for attempt in attempts if attempt.exists("_SUCCESS")), None
    )
    if audit_folder is None:
        audit_folder = folder / make_unique_name(f"{crm_object.name}-{load_id}")
        as_json = F.to_json(F.struct("*"), {"ignoreNullFields": "true"})
        entries.select(as_json).write.text(audit_folder.path)
    lines = folder.spark.read.text(audit_folder.path).toDF("audit_json")
    parsed = lines.withColumn("entry", F.from_json("audit_json", entries.schema))
    return parsed.select("entry.*", "audit_json")
