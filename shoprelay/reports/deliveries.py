"""Reports on the delivery progress of loads to a remote CRM."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoprelay.operators.sets import union_all
from shoprelay.schemas import LONG, CRM_OBJECTS, TEXT, make_schema
from shoprelay.sinks.inserts import get_latest_chunk_plan
from shoprelay.sources.shop import Source
from shoprelay.storage.folders import empty_dataframe
from shoprelay.workspace import StateDir, Workspace

_PROGRESS_SCHEMA = make_schema(
    object_name=TEXT,
    load_id=TEXT,
    external_id=LONG,
    chunk_number=LONG,
    outcome=TEXT,
    refusal=TEXT,
)


def delivery_progress(
    spark: SparkSession, source: Source, state_dir: StateDir = None
) -> DataFrame:
    """Report which records of each object's latest delivery are accepted, refused or unsent.

    Each record's chunk id, as seen by the receiver, is `<load_id>-<chunk_number>`.
    """
    workspace = Workspace(spark, source, state_dir, from_export=False)
    plans = [
        plan
        for obj in CRM_OBJECTS.values()
        for plan in workspace.target(obj).outbox.plans()
    ]
    progress_dfs = [
        plan.progress()
        .withColumn("object_name", F.lit(plan.contents.descriptor.object_name))
        .withColumn("load_id", F.lit(plan.folder.name))
        for plan in filter(None, [*plans, get_latest_chunk_plan(workspace.inserts)])
    ]
    return union_all([empty_dataframe(spark, _PROGRESS_SCHEMA), *progress_dfs])
