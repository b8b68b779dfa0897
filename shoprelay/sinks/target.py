"""The target table that stores the records of one CRM object."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoprelay.functions.formatting import to_json_record
from shoprelay.operators.joins import FULL_SCOPE, Scope, fits_broadcast
from shoprelay.operators.merge import (
    Load,
    find_invalid_keys,
    merge,
    get_affected_keys,
    with_errors,
)
from shoprelay.schemas import DATE, LONG, TEXT, CrmObject, make_schema
from shoprelay.session import run_in_parallel
from shoprelay.sinks.chunk_plan import RESULT_SCHEMA
from shoprelay.sinks.delivery import Delivery
from shoprelay.sinks.outbox import Outbox
from shoprelay.storage.folders import Folder, Scratch
from shoprelay.storage.tables import KeyedTable, WriterMarkers, TableState

# `record_id` and `synced_on` are the CRM's own fields. `created_in` and `loaded_in` are the table
# versions in which a load created and last wrote the record; they are 0 for exported records.
_METADATA_SCHEMA = make_schema(
    record_id=TEXT, synced_on=DATE, created_in=LONG, loaded_in=LONG
)

REJECT_SCHEMA = make_schema(external_id=LONG, error=TEXT, record=TEXT, rejected_in=LONG)


class Target(KeyedTable):
    """A table of records keyed by the shop's ID. Loads update and insert, but never delete."""

    def __init__(self, root: Folder, kind: CrmObject):
        super().__init__(
            root, StructType([*kind.fields, *_METADATA_SCHEMA]), [kind.key]
        )
        self.kind = kind
        self.outbox = Outbox(root / "outbox", kind)

    def start_from(self, exported_df: DataFrame) -> None:
        """Initialize the table with the records that already exist in the CRM."""
        self.replace(
            exported_df.withColumns({"created_in": F.lit(0), "loaded_in": F.lit(0)})
        )

    def upsert(
        self,
        *loads: Load,
        delivery: Delivery | None = None,
        marks: WriterMarkers | None = None,
        expect_faults: bool = False,
        keep_sent: bool = False,
    ) -> UpsertReceipt:
        """Apply the loads in order and publish the result, including rejects, as one version.

        Records with a null or duplicate key, or a value that does not fit its type, are rejected
        without blocking the rest. Most loads have none, so they are merged optimistically and the
        written keys are audited before publishing. Each load is validated separately only if that
        audit fails or `expect_faults` is set.

        With a `delivery`, the validated records are sent first, and those that the receiver rejects
        are stored as rejects too. If it refuses a chunk, the target is left unchanged. With
        `keep_sent`, the loads' records are persisted with the receipt.
        """
        base_state, sent = self._starting_point(), []
        if keep_sent:
            sent_dirs = [self.root.add_parquet("sent", load.records) for load in loads]
            sent = [
                (sent_dir, load.records.schema.jsonValue())
                for sent_dir, load in zip(sent_dirs, loads)
            ]
            persisted_dfs = UpsertReceipt(self, sent=sent).sent_records()
            loads = [
                replace(load, records=records_df)
                for load, records_df in zip(loads, persisted_dfs)
            ]
        receipt = replace(
            self._load(base_state, loads, delivery, expect_faults), sent=sent
        )
        return self._publish(base_state, receipt, marks or {})

    def rebuild(
        self,
        records_df: DataFrame,
        delivery: Delivery | None = None,
        build_marks: Callable[[DataFrame], WriterMarkers] | None = None,
    ) -> UpsertReceipt:
        """Like `upsert`, but overwrite all stored records.

        `build_marks` takes the written records and returns the writer markers to publish with them.
        """
        base_state = replace(self.state, parts=[])
        receipt = self._load(base_state, [Load(records_df)], delivery, False)
        return self._publish(
            base_state, receipt, build_marks(receipt.written()) if build_marks else {}
        )

    def receipts_for(self, inputs: Collection[str]) -> list[UpsertReceipt]:
        """Return the receipts of loads that applied any of these marked inputs, even before a restart."""
        receipts = (
            UpsertReceipt(self, **receipt_fields)
            for receipt_fields in self.state.receipts
        )
        return [receipt for receipt in receipts if set(receipt.inputs) & set(inputs)]

    def read_for(self, keys_df: DataFrame) -> DataFrame:
        """Read at least the records with these keys. For a small key set, the target is not shuffled."""
        return self.read(Scope(keys_df))

    def with_outcomes(self, since: int = 0) -> DataFrame:
        """Return all records with their `outcome` after version `since`: inserted, updated or kept."""
        outcome = (
            F.when(F.col("created_in") > since, "inserted")
            .when(F.col("loaded_in") > since, "updated")
            .otherwise("kept")
        )
        return self.read().withColumn("outcome", outcome)

    def rejected(self) -> DataFrame:
        """Return the rejected records of all versions, as JSON, with their errors."""
        return self.root.read_parquet(self.state.rejects, REJECT_SCHEMA)

    def _load(
        self,
        base_state: TableState,
        loads: Sequence[Load],
        delivery: Delivery | None,
        validate: bool,
    ) -> UpsertReceipt:
        """Stage all changes from the loads without publishing them."""
        for load in loads:
            if self.kind.key not in load.columns or set(load.columns) - set(
                self.schema.names
            ):
                raise ValueError(
                    f"a load of {self.kind.name} cannot have columns {load.columns}"
                )
        if (
            validate
            or delivery
            or any(load.columns_to_convert(self.schema) for load in loads)
        ):
            merge_task = partial(self._screen_and_merge, base_state, loads, delivery)
        else:
            merge_task = partial(self._merge_and_audit, base_state, loads)
        rejects_task = partial(self._keep_known_rejects, base_state, loads)
        receipt, known_reject_dirs = run_in_parallel(
            self.root.spark, [merge_task, rejects_task]
        )
        return replace(receipt, rejects=[*receipt.rejects, *known_reject_dirs])

    def _publish(
        self, base_state: TableState, receipt: UpsertReceipt, marks: WriterMarkers
    ) -> UpsertReceipt:
        marks = {**base_state.marks, **marks}
        marked_inputs, prior_inputs = (
            set(chain(*markers.values())) for markers in (marks, base_state.marks)
        )
        receipt = replace(
            receipt,
            version=base_state.version + 1,
            inputs=sorted(marked_inputs - prior_inputs),
        )
        receipt_fields = {
            name: value for name, value in vars(receipt).items() if name != "target"
        }
        self._versions.publish(
            base_state,
            parts=[*base_state.parts, *receipt.parts],
            rejects=[*base_state.rejects, *receipt.rejects],
            marks=marks,
            receipts=[
                r
                for r in (*base_state.receipts, receipt_fields)
                if marked_inputs & set(r["inputs"])
            ],
        )
        return receipt

    def _merge_and_audit(
        self, base_state: TableState, loads: Sequence[Load]
    ) -> UpsertReceipt:
        part = self._write_merged(base_state, loads)
        if self._faults(Load(self._scan([part]).select(self.kind.key))).isEmpty():
            return UpsertReceipt(self, [part])
        return self._screen_and_merge(base_state, loads, None)

    def _screen_and_merge(
        self, base_state: TableState, loads: Sequence[Load], delivery: Delivery | None
    ) -> UpsertReceipt:
        valid_loads = []
        reject_dirs = []
        result_dirs = []
        key = self.kind.key

        def reject_invalid(errors_df: DataFrame, load: Load) -> Load:
            if errors_df.isEmpty():
                return load
            flagged_df = with_errors(load.records, errors_df, key)
            reject_dirs.append(
                self._write_rejects(base_state, flagged_df.filter("error IS NOT NULL"))
            )
            return replace(
                load, records=flagged_df.filter("error IS NULL").drop("error")
            )

        with Scratch(self.root.spark) as scratch:
            for load_index, load in enumerate(loads):
                # Materialize once so that every step sees the same rows even if the source changes.
                records_df = scratch.table(
                    load.records.withColumn(key, F.col(key).try_cast(LONG))
                )
                load = replace(
                    load, records=records_df, keys=records_df.select(key), scope=None
                )
                load = reject_invalid(self._faults(load), load)
                if not delivery:
                    valid_loads.append(load)
                    continue
                plan = self.outbox.deliver(
                    delivery, load.sent, base_state.version, load_index
                )
                result_dir = self.root.add_parquet("results", plan.results())
                results_df = self.root.read_parquet(
                    [result_dir], RESULT_SCHEMA
                ).withColumnRenamed("external_id", key)
                ids_df = results_df.filter(
                    "record_id IS NOT NULL AND error IS NULL"
                ).select(key, "record_id")
                load = reject_invalid(results_df.select(key, "error").dropna(), load)
                valid_loads += [load, Load(ids_df, keys=ids_df.select(key))]
                result_dirs.append(result_dir)
            return UpsertReceipt(
                self,
                [self._write_merged(base_state, valid_loads)],
                reject_dirs,
                result_dirs,
            )

    def _faults(self, load: Load) -> DataFrame:
        return find_invalid_keys(load, self.kind.key, self.schema)

    def _write_merged(self, base_state: TableState, loads: Sequence[Load]) -> str:
        version = F.lit(base_state.version + 1)
        keys_df = get_affected_keys(loads, self.kind.key)
        # Pruning the target reads the keys twice, so avoid it if that would recompute the records.
        should_prune = all(load.keys is not None for load in loads) or fits_broadcast(
            keys_df
        )
        scope = loads[0].scope if len(loads) == 1 and loads[0].scope else Scope(keys_df)
        existing_df = self._rows(
            base_state.parts, scope if should_prune else FULL_SCOPE
        )
        merged_df = merge(existing_df, loads, self.kind.key)
        version_columns = {
            "created_in": F.coalesce("created_in", version),
            "loaded_in": version,
        }
        return self._write(
            merged_df.withColumns(version_columns), base_state, sized_by=keys_df
        )

    def _keep_known_rejects(
        self, base_state: TableState, loads: Sequence[Load]
    ) -> list[str]:
        reject_dfs = [load.rejects for load in loads if load.rejects is not None]
        return [
            self._write_rejects(base_state, df) for df in reject_dfs if not df.isEmpty()
        ]

    def _write_rejects(self, base_state: TableState, failed_df: DataFrame) -> str:
        rejects_df = failed_df.select(
            F.col(self.kind.key).alias("external_id"),
            "error",
            to_json_record(
                field for field in failed_df.schema if field.name != "error"
            ).alias("record"),
            F.lit(base_state.version + 1).cast("long").alias("rejected_in"),
        )
        return self.root.add_parquet("rejects", rejects_df)


@dataclass(frozen=True)
class UpsertReceipt:
    """The output of one upsert. A receipt with no folders represents a run with nothing to load.

    `results` lists the folders of the receiver's results. `sent` holds the folder and schema of each
    load's records, if they were persisted. `inputs` lists the inputs first marked in this `version`.
    """

    target: Target
    parts: Sequence[str] = ()
    rejects: Sequence[str] = ()
    results: Sequence[str] = ()
    sent: Sequence[tuple[str, dict]] = ()
    inputs: Sequence[str] = ()
    version: int = 0

    def sent_records(self) -> list[DataFrame]:
        """Return the persisted records of each load, including their annotation columns."""
        read_parquet = self.target.root.read_parquet
        return [
            read_parquet([sent_dir], StructType.fromJson(schema))
            for sent_dir, schema in self.sent
        ]

    def written(self) -> DataFrame:
        """Return the records as written to the target; `created` is true for inserted records."""
        written_df = self.target.root.read_parquet(self.parts, self.target.schema)
        return written_df.withColumn(
            "created", F.col("created_in") == F.col("loaded_in")
        )

    def rejected(self) -> DataFrame:
        """Return the rejected records, as JSON, with their errors."""
        return self.target.root.read_parquet(self.rejects, REJECT_SCHEMA)

    def outcomes(self) -> DataFrame:
        """Return (external_id, created, error) for each written key and each rejected record.

        A `created` flag reported by the receiver takes precedence. After a delivery, the result also
        includes the `record_id` that the receiver assigned.
        """
        written_df = self.written().select(
            F.col(self.target.kind.key).alias("external_id"), "created"
        )
        if self.results:
            results_by_key = self.target.root.read_parquet(
                self.results, RESULT_SCHEMA
            ).groupBy("external_id")
            results_by_key = results_by_key.agg(
                F.max("created").alias("told"), F.max("record_id").alias("record_id")
            )
            written_df = written_df.join(
                results_by_key, "external_id", "left"
            ).selectExpr(
                "external_id", "coalesce(told, created) AS created", "record_id"
            )
        rejected_df = self.rejected().select("external_id", "error")
        return written_df.unionByName(rejected_df, allowMissingColumns=True)

    def outcomes_of(self, sent_df: DataFrame) -> DataFrame:
        """Join the sent records with their `outcomes`."""
        key = self.target.kind.key
        outcomes_df = self.outcomes().withColumnRenamed("external_id", key).distinct()
        return with_errors(sent_df, outcomes_df, key)
