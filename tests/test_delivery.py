import csv
import io
import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext

from shoprelay.config import Run
from shoprelay.jobs.backfill import commit_member_since
from shoprelay.jobs.rebuild import rebuild_members
from shoprelay.jobs.run_report import sync_run_report
from shoprelay.jobs.runner import SyncRunner
from shoprelay.schemas import CUSTOMERS, MEMBER, POSTS, PRICES
from shoprelay.sinks.delivery import (
    Delivery,
    LoadRefused,
    received_records,
    received_rows,
)
from shoprelay.sinks.receivers import FolderReceiver, Reply
from shoprelay.workspace import Workspace
from tests.helpers import rows


@pytest.fixture
def outbox(folder):
    return folder / "out box"


def member_ids(spark, count, partitions=1):
    return spark.range(count, numPartitions=partitions).toDF("member_id")


def documents(outbox):
    return [
        json.loads(file.read_text())
        for file in sorted(Path(outbox.path).glob("*.json"))
    ]


def test_chunks_fill_to_chunk_size_and_include_header_and_descriptor(
    spark, folder, outbox
):
    field_names = {"member": {"member_id": "Member Number"}}
    delivery = Delivery(
        FolderReceiver(outbox.uri()), line_ending="CRLF", field_names=field_names
    )
    replies_df = delivery.send(member_ids(spark, 1001), MEMBER, folder)
    assert rows(replies_df, "n_records") == [(1,), (500,), (500,)]
    last_chunk = documents(outbox)[-1]
    assert last_chunk["content"] == "Member Number\r\n1000\r\n"
    assert (
        last_chunk["key_field"],
        last_chunk["operation"],
        last_chunk["line_ending"],
    ) == (
        "Member Number",
        "upsert",
        "CRLF",
    )


@pytest.mark.parametrize("max_connections", [None, 2])
def test_every_record_is_in_exactly_one_chunk(spark, folder, outbox, max_connections):
    delivery = Delivery(
        FolderReceiver(outbox.uri()), chunk_size=7, max_connections=max_connections
    )
    delivery.send(
        member_ids(spark, 200, partitions=5), MEMBER, folder, operation="insert"
    )
    received = received_rows(outbox).collect()
    assert sorted(int(row.cells["member_id"]) for row in received) == list(range(200))
    assert max(Counter(row.chunk_id for row in received).values()) == 7
    assert {(row.operation, row.key_field) for row in received} == {("insert", None)}


def test_task_retry_resends_identical_chunks(spark, folder, outbox):
    folder_receiver = FolderReceiver(outbox.uri())

    def flaky_receiver(chunk):
        folder_receiver(chunk)
        if chunk.chunk_id.endswith("-2") and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made to fail")
        return Reply()

    shuffled_df = member_ids(spark, 100, partitions=4).repartition(2)
    replies_df = Delivery(flaky_receiver, chunk_size=10).send(
        shuffled_df, MEMBER, folder
    )
    assert sum(reply.n_records for reply in replies_df.collect()) == 100
    assert rows(received_rows(outbox).selectExpr("BIGINT(cells.member_id)")) == rows(
        shuffled_df
    )


@pytest.mark.parametrize(
    ("job", "fields"),
    [
        (commit_member_since, ["member_id", "member_since"]),
        (rebuild_members, MEMBER.columns),
    ],
)
def test_backfill_and_rebuild_deliver_only_their_fields(
    spark, shop, outbox, job, fields
):
    source = shop.customer(1, 10).membership(5, 10, 411, _start_date="2019").write()
    job(spark, source, run=Run(delivery=Delivery(FolderReceiver(outbox.uri()))))
    (cells,) = [row.cells for row in received_rows(outbox).collect()]
    assert (sorted(cells), cells["member_since"]) == (sorted(fields), "2019")


def test_empty_load_sends_nothing(spark, folder, outbox):
    Delivery(FolderReceiver(outbox.uri())).send(member_ids(spark, 0), MEMBER, folder)
    assert not outbox.exists() and received_rows(outbox).isEmpty()


@pytest.fixture
def drain(spark, shop, state):
    for customer_id in range(5):
        shop.customer(customer_id).change(CUSTOMERS, customer_id)

    def run_sync(receiver):
        workspace = Workspace(spark, shop.write(), state)
        delivery = Delivery(receiver, 2)
        runner = SyncRunner("test", workspace, Run(delivery=delivery).only("members"))
        return workspace, runner.drain()

    return run_sync


def test_refused_chunk_fails_load_and_rerun_completes_it(drain, outbox):
    folder_receiver = FolderReceiver(outbox.uri())
    workspace, report = drain(
        lambda c: Reply("full") if "\n4," in c.content else folder_receiver(c)
    )
    assert isinstance(report.errors["member"], LoadRefused)
    assert (workspace.log.pending().count(), workspace.stored(MEMBER).count()) == (5, 0)

    workspace, report = drain(folder_receiver)
    assert (workspace.log.pending().count(), workspace.stored(MEMBER).count()) == (0, 5)
    assert rows(received_records(outbox), "key") == [(str(key),) for key in range(5)]


def test_rejected_records_are_quarantined_and_acknowledged(drain):
    def rejecting_receiver(chunk):
        keys = [
            record["member_id"] for record in csv.DictReader(io.StringIO(chunk.content))
        ]
        return Reply(
            rejected='error,member_id\n"bad, email",3\n' if "3" in keys else None
        )

    workspace, report = drain(rejecting_receiver)
    assert rows(
        report.check().receipts["member"].rejected(), "external_id", "error"
    ) == [(3, "bad, email")]
    assert rows(workspace.stored(MEMBER), "member_id") == [(0,), (1,), (2,), (4,)]
    assert workspace.log.pending().isEmpty()


def test_run_report_writes_audit_line_per_record_and_acknowledges_changes(
    spark, shop, state
):
    source = shop.customer(1).order(2).change(CUSTOMERS, 1).change(POSTS, 2, 2).write()
    sync_run_report(spark, source, state)
    lines = "".join(
        file.read_text() for file in Path(state).glob("audit/*/*/part-*")
    ).splitlines()
    assert [json.loads(line)["outcome"] for line in lines] == [{"created": True}] * 2
    assert Workspace(spark, source, state).log.pending().isEmpty()
