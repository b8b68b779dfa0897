"""Tests for which chunks are sent, and how often, when loads are rejected, crash or restart."""

import json
from collections import Counter
from pathlib import Path

import pytest
from pyspark import TaskContext

from shoprelay import schemas as S
from shoprelay.config import Run
from shoprelay.jobs.sync import sync_members
from shoprelay.operators.merge import Load
from shoprelay.reports.deliveries import delivery_progress
from shoprelay.sinks import chunk_plan
from shoprelay.sinks.delivery import Delivery, LoadRefused, received_rows
from shoprelay.sinks.inserts import InsertLoad
from shoprelay.sinks.receivers import FolderReceiver, Reply
from shoprelay.sinks.target import Target
from tests.helpers import rows, settings


def parallelism_conf(n_partitions):
    return {
        "spark.sql.shuffle.partitions": str(n_partitions),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.openCostInBytes": "128MB" if n_partitions > 1 else "0",
    }


class RequestRecorder:
    """Creates receivers that log each request to a file; `take` returns the unread entries."""

    def __init__(self, path):
        self.file, self._n_taken = path, 0
        path.touch()

    def noted(self, respond=lambda chunk: Reply()):
        path = self.file

        def receive(chunk):
            with path.open("a") as log_file:
                log_file.write(
                    json.dumps([chunk.number, chunk.content.split()[1:]]) + "\n"
                )
            return respond(chunk)

        return receive

    def take(self):
        lines = self.file.read_text().splitlines()
        new_lines, self._n_taken = lines[self._n_taken :], len(lines)
        return list(map(json.loads, new_lines))

    def take_numbers(self):
        return sorted(number for number, _ in self.take())


@pytest.fixture
def requests(tmp_path):
    return RequestRecorder(Path(tmp_path, "requests"))


def make_rejecting_receiver(chunk_number):
    return lambda chunk: Reply("full" if chunk.number == chunk_number else None)


def test_chunks_follow_key_order_regardless_of_parallelism(
    spark, folder, requests, monkeypatch
):
    monkeypatch.setattr(chunk_plan, "_CHUNKS_PER_SHEAF", 4)
    keys = [str(key) for key in range(-20, 80)]
    for n_partitions in (1, 7):
        records = spark.range(-20, 80).repartition(n_partitions).toDF("member_id")
        with settings(spark, parallelism_conf(n_partitions)):
            Delivery(requests.noted(), chunk_size=9, wave_size=7).send(
                records, S.MEMBER, folder
            )
        assert sorted(requests.take()) == [
            [n + 1, keys[9 * n : 9 * n + 9]] for n in range(12)
        ]


def test_resumed_insert_load_stores_each_record_exactly_once(spark, folder, requests):
    receiver = FolderReceiver((folder / "held").uri())
    records = spark.range(2000).toDF(S.ORDER.key)

    def failing_receiver(chunk):
        receiver(chunk)
        if chunk.number == 12:
            raise ConnectionError("made to fail")
        return Reply()

    def open_load():
        return InsertLoad(folder / "load", S.ORDER, records.schema)

    with settings(spark, parallelism_conf(4)), pytest.raises(
        Exception, match="made to fail"
    ):
        open_load().begin(records.repartition(4), ["batch"])
        open_load().send(Delivery(failing_receiver, chunk_size=100, wave_size=5))
    with settings(spark, parallelism_conf(1)):
        for _ in range(2):
            open_load().send(
                Delivery(requests.noted(receiver), chunk_size=333, max_connections=3)
            )
    assert requests.take_numbers() == list(range(11, 21))
    received_df = received_rows(folder / "held").selectExpr(
        "BIGINT(cells.order_number)"
    )
    assert (
        rows(received_df) == rows(records) == rows(open_load().outcomes(), S.ORDER.key)
    )


@pytest.mark.parametrize(
    ("wave_size", "sent_first", "sent_next"),
    [(1, [1, 2, 3], [3, 4, 5]), (2, [1, 2, 3, 4], [3, 5])],
)
def test_rejected_chunk_stops_load_within_current_wave(
    spark, folder, requests, wave_size, sent_first, sent_next
):
    delivery = Delivery(
        requests.noted(make_rejecting_receiver(3)),
        1,
        max_connections=2,
        wave_size=wave_size,
    )
    plan = delivery.plan(spark.range(1, 6).toDF("member_id"), S.MEMBER, folder)
    with pytest.raises(LoadRefused, match="member chunk 3 of 5 .*: full"):
        delivery.complete(plan)
    assert requests.take_numbers() == sent_first
    Delivery(requests.noted()).complete(plan)
    assert requests.take_numbers() == sent_next
    assert rows(plan.progress()) == [
        (key, key, "accepted", None) for key in range(1, 6)
    ]


def test_task_retry_resends_only_chunks_of_its_own_wave(spark, folder, requests):
    def flaky_receiver(chunk):
        if chunk.number == 8 and TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made to fail")
        return Reply()

    delivery = Delivery(requests.noted(flaky_receiver), chunk_size=1, wave_size=4)
    replies = delivery.send(spark.range(12).toDF("member_id"), S.MEMBER, folder)
    assert [
        n for n, count in Counter(requests.take_numbers()).items() if count > 1
    ] == [5, 6, 7, 8]
    assert replies.count() == 12


def test_sync_reports_rejected_chunk_and_resumes_from_it(spark, shop, state, requests):
    for key in range(1, 6):
        source = shop.customer(key).change(S.CUSTOMERS, key).write()
    with pytest.raises(ExceptionGroup):
        sync_members(
            spark,
            source,
            state,
            Run(delivery=Delivery(make_rejecting_receiver(2), chunk_size=2)),
        )
    progress = delivery_progress(spark, source, state).filter("object_name = 'member'")
    assert rows(progress, "external_id", "chunk_number", "outcome", "refusal") == [
        (1, 1, "accepted", None),
        (2, 1, "accepted", None),
        (3, 2, "refused", "full"),
        (4, 2, "refused", "full"),
        (5, 3, "unsent", None),
    ]
    run_config = Run(delivery=Delivery(requests.noted(), chunk_size=2))
    assert (
        sync_members(spark, source, state, run_config).count(),
        requests.take_numbers(),
    ) == (5, [2, 3])


def test_changed_load_is_resent_with_all_subsequent_loads(spark, folder, requests):
    def make_load(name):
        return Load(spark.range(2).selectExpr("id AS teacher_id", f"'{name}' AS name"))

    def reject_last_chunk(chunk):
        return Reply("full" if "1,patch" in chunk.content else None)

    target = Target(folder, S.TEACHER)
    delivery = Delivery(requests.noted(), chunk_size=1)
    with pytest.raises(LoadRefused):
        target.upsert(
            make_load("old"),
            make_load("patch"),
            delivery=Delivery(reject_last_chunk, chunk_size=1),
        )
    target.upsert(make_load("new"), make_load("patch"), delivery=delivery)
    target.upsert(make_load("new"), delivery=delivery)
    sent_lines = [line for _, lines in requests.take() for line in lines]
    assert sent_lines == ["0,new", "1,new", "0,patch", "1,patch", "0,new", "1,new"]
