"""Test crash recovery for inserts into a non-idempotent, append-only receiver."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyarrow.fs import LocalFileSystem

from shoprelay import schemas as S
from shoprelay.config import Run
from shoprelay.jobs.loads import insert_orders, settle_inserts
from shoprelay.sinks.delivery import Delivery, LoadRefused
from shoprelay.sinks.journal import (
    IN_DOUBT_ERROR,
    NOT_RECEIVED_ERROR,
    JournaledReceiver,
    read_chunk_states,
    resolve_in_doubt_chunks,
)
from shoprelay.sinks.receivers import Chunk, ChunkDescriptor, Reply
from tests.helpers import rows
from tests.test_chunk_plans import RequestRecorder, make_rejecting_receiver


@pytest.fixture
def crm(tmp_path):
    return RequestRecorder(tmp_path / "requests")


@pytest.fixture
def journal(tmp_path):
    return (tmp_path / "journal").as_uri()


def make_crashing_receiver(receiver, before=None, after=None):
    def receive(chunk):
        if chunk.number == before:
            raise ConnectionError("made to fail")
        reply = receiver(chunk)
        if chunk.number == after:
            raise ConnectionError("made to fail")
        return reply

    return receive


def get_request_keys(requests):
    return sorted(int(line) for _, lines in requests for line in lines)


def plan_delivery(spark, folder, n_records, chunk_size):
    records_df = spark.range(n_records).toDF(S.ORDER.key)
    return Delivery(print, chunk_size).plan(records_df, S.ORDER, folder, "insert")


def test_crash_between_requests_causes_no_duplicates_or_lost_replies(
    spark, folder, crm, journal
):
    def reply_with_ids(chunk):
        lines = [f"{key},r{key}" for key in chunk.content.split()[1:]]
        return Reply(accepted="\n".join(["order_number,record_id", *lines]))

    plan = plan_delivery(spark, folder, 2000, 100)
    receiver = JournaledReceiver(crm.noted(reply_with_ids), journal)
    with pytest.raises(Exception, match="made to fail"):
        Delivery(make_crashing_receiver(receiver, after=13), wave_size=5).complete(plan)
    Delivery(receiver, max_connections=3).complete(plan)
    assert get_request_keys(crm.take()) == list(range(2000))
    assert rows(plan.results(), "external_id", "record_id") == [
        (n, f"r{n}") for n in range(2000)
    ]


@pytest.mark.parametrize(
    ("moment", "has_arrived"), [("before", False), ("after", True)]
)
def test_crash_during_request_blocks_load_until_in_doubt_chunk_is_resolved(
    spark, folder, crm, journal, moment, has_arrived
):
    plan = plan_delivery(spark, folder, 10, 2)
    healthy_delivery = Delivery(JournaledReceiver(crm.noted(), journal))
    for delivery in (
        Delivery(
            JournaledReceiver(
                make_crashing_receiver(crm.noted(), **{moment: 3}), journal
            )
        ),
        healthy_delivery,
    ):
        with pytest.raises(LoadRefused, match=f"chunk 3 of 5 .*{IN_DOUBT_ERROR}"):
            delivery.complete(plan)
    received_keys = get_request_keys(crm.take())
    crm_keys_df = spark.createDataFrame(
        zip([*received_keys, *received_keys, None]), "id long"
    )
    assert rows(resolve_in_doubt_chunks(plan, journal, crm_keys_df)) == [
        (4, 3, has_arrived),
        (5, 3, has_arrived),
    ]
    healthy_delivery.complete(plan)
    assert received_keys + get_request_keys(crm.take()) == list(range(10))
    assert rows(read_chunk_states(plan, journal), "state") == [("accepted",)] * 5


def test_resends_refused_chunk_but_not_accepted_chunk(crm, journal):
    chunk = Chunk("load-1", ChunkDescriptor("order", None), "order_number\n7\n")
    assert JournaledReceiver(crm.noted(make_rejecting_receiver(1)), journal)(
        chunk
    ) == Reply("full")
    assert [JournaledReceiver(crm.noted(), journal)(chunk) for _ in range(3)] == [
        Reply()
    ] * 3
    assert crm.take_numbers() == [1, 1]


def test_concurrent_attempts_send_each_chunk_at_most_once(crm, journal):
    chunks = [
        Chunk(f"load-{n}", ChunkDescriptor("order", None), "", n) for n in range(50)
    ]
    with ThreadPoolExecutor(4) as pool:
        list(
            pool.map(
                JournaledReceiver(crm.noted(), journal),
                [c for c in chunks for _ in range(4)],
            )
        )
    sent = crm.take_numbers()
    assert len(sent) == len(set(sent))


def test_tolerates_concurrent_folder_creation_during_listing(crm, journal, monkeypatch):
    class RacyFileSystem(LocalFileSystem):
        """Simulate pyarrow's error when a folder is created just after it was found missing."""

        @classmethod
        def from_uri(cls, uri):
            return cls(), LocalFileSystem.from_uri(uri)[1]

        def get_file_info(self, selector):
            if not Path(selector.base_dir).exists():
                self.create_dir(selector.base_dir)
                raise FileNotFoundError(selector.base_dir)
            return super().get_file_info(selector)

    monkeypatch.setattr("shoprelay.sinks.journal.FileSystem", RacyFileSystem)
    chunk = Chunk("load-1", ChunkDescriptor("order", None), "order_number\n7\n")
    assert JournaledReceiver(crm.noted(), journal)(chunk) == Reply()
    assert crm.take_numbers() == [1]


def test_crm_export_resolves_partially_received_chunk(spark, shop, state, crm, journal):
    for key in range(1, 6):
        source = shop.order(key).change(S.POSTS, key).write()
    assert settle_inserts(spark, source, state, journal).isEmpty()
    crashing_delivery = Delivery(
        JournaledReceiver(make_crashing_receiver(crm.noted(), after=2), journal),
        chunk_size=2,
    )
    with pytest.raises(LoadRefused, match=IN_DOUBT_ERROR):
        insert_orders(spark, source, state, Run(delivery=crashing_delivery))
    for key in (1, 2, 3):
        shop.stored("order", key)
    resolved_df = settle_inserts(
        spark, shop.stored("member", 4).write(), state, journal
    )
    assert rows(resolved_df) == [(3, 2, True), (4, 2, False)]
    config = Run(delivery=Delivery(JournaledReceiver(crm.noted(), journal)))
    outcomes = rows(insert_orders(spark, source, state, config), S.ORDER.key, "error")
    assert outcomes == [
        (1, None),
        (2, None),
        (3, None),
        (4, NOT_RECEIVED_ERROR),
        (5, None),
    ]
    assert crm.take_numbers() == [1, 2, 3]
