"""Sync data that the change log does not capture. Neither job modifies the change log."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoprelay.config import DEFAULT_RUN, Run
from shoprelay.operators.joins import Scope, flag_matches
from shoprelay.operators.merge import Load
from shoprelay.operators.sets import union_tagged
from shoprelay.plans.edits import UnloggedEditDetector
from shoprelay.plans.records import build_full_records
from shoprelay.plans.references import find_reachable_keys
from shoprelay.schemas import MEMBER, CRM_OBJECTS, ORDER, PRODUCT, TEACHER, CrmObject
from shoprelay.session import run_in_parallel
from shoprelay.sources.shop import Source, open_shop
from shoprelay.storage.folders import Scratch
from shoprelay.storage.tables import publish
from shoprelay.workspace import StateDir, Workspace


def sync_missing_references(
    spark: SparkSession,
    source: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Load every order, member, product and teacher that is referenced but missing in the CRM.

    References are followed transitively. Returns each missing key with its minimum depth and a
    `loaded` flag. Keys that could not be loaded, because the shop has no such record or the CRM
    rejected it, are also written to the `broken_references` table.
    """
    workspace = Workspace(spark, source, state_dir)
    scratch = Scratch(spark)
    reachable_keys = find_reachable_keys(
        workspace.shop, run.site, workspace.stored, scratch
    )

    def load(crm_object: CrmObject) -> DataFrame:
        target = workspace.target(crm_object)
        keys_df = reachable_keys[crm_object.name].toDF(crm_object.key, "depth")
        missing_df = scratch.table(
            keys_df.join(target.read(), crm_object.key, "left_anti")
        )
        scope = Scope(missing_df.select(crm_object.key), scratch)
        records_df = scratch.table(
            build_full_records(crm_object, workspace.shop, run, scope)
        )
        if not records_df.isEmpty():
            target.upsert(Load(records_df, keys=scope.keys), delivery=run.delivery)
        status_df = flag_matches(
            missing_df, target.read(scope), crm_object.key, "loaded"
        )
        return status_df.withColumnRenamed(crm_object.key, "external_id")

    # Load members and teachers first, in case the CRM enforces referential integrity.
    results = _load_per_object(spark, load, MEMBER, TEACHER) | _load_per_object(
        spark, load, ORDER, PRODUCT
    )
    result_df = union_tagged("object_name", results)
    publish(
        workspace.root / "broken_references",
        result_df.filter("NOT loaded").drop("loaded"),
    )
    return result_df


def sync_unlogged_edits(
    spark: SparkSession,
    source: Source,
    previous: Source,
    state_dir: StateDir = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Upsert records affected by unlogged edits since the `previous` snapshot.

    Edits to phones, addresses, membership dates, payment data, prices, terms and links fire no
    database trigger. Stock is sent only for products that are new to the CRM. Returns each
    upserted key with a `created` flag.
    """
    workspace = Workspace(spark, source, state_dir)
    with Scratch(spark) as scratch:
        detector = UnloggedEditDetector(
            open_shop(spark, previous), workspace.shop, run.site, scratch
        )
        scope_getters = {
            MEMBER.name: detector.members,
            ORDER.name: detector.orders,
            PRODUCT.name: detector.products,
            TEACHER.name: detector.teachers,
        }

        def load(crm_object: CrmObject) -> DataFrame:
            target = workspace.target(crm_object)
            scope = scope_getters[crm_object.name]()
            record_dfs = [build_full_records(crm_object, workspace.shop, run, scope)]
            if crm_object is PRODUCT:
                record_dfs = _drop_stock_for_existing_products(
                    scratch.table(record_dfs[0]), target.read(scope)
                )
            loads = [Load(df, keys=scope.keys) for df in record_dfs]
            written_df = target.upsert(*loads, delivery=run.delivery).written()
            return written_df.selectExpr(f"{crm_object.key} AS external_id", "created")

        return union_tagged(
            "object_name",
            _load_per_object(spark, load, *map(CRM_OBJECTS.get, scope_getters)),
        )


def _drop_stock_for_existing_products(
    products_df: DataFrame, target_df: DataFrame
) -> list[DataFrame]:
    existing_df = products_df.join(target_df, PRODUCT.key, "left_semi")
    return [
        products_df.join(target_df, PRODUCT.key, "left_anti"),
        existing_df.drop("available_stock"),
    ]


def _load_per_object(
    spark: SparkSession,
    load_fn: Callable[[CrmObject], DataFrame],
    *crm_objects: CrmObject,
) -> dict[str, DataFrame]:
    results = run_in_parallel(
        spark, [partial(load_fn, crm_object) for crm_object in crm_objects]
    )
    return {
        crm_object.name: result
        for crm_object, result in zip(crm_objects, results, strict=True)
    }
