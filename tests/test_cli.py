import datetime
from pathlib import Path

import pytest

from shoprelay.cli import discover_jobs, build_parser, run_job
from shoprelay.schemas import CUSTOMERS
from tests.helpers import rows


@pytest.fixture
def command(spark):
    return lambda *args: run_job(
        spark, build_parser().parse_args([str(arg) for arg in args])
    )


def test_every_job_is_listed_in_help_and_readme():
    usage = build_parser().format_help()
    readme = Path(__file__).parents[1].joinpath("README.md").read_text()
    assert [
        name
        for name in discover_jobs()
        if name not in usage or f"`{name}`" not in readme
    ] == []


def test_site_label_and_date_are_passed_to_job(spark, command, shop, tmp_path):
    source = shop.customer(1, state="UT").change(CUSTOMERS, 1).write()
    output = tmp_path / "result"
    command(
        "sync_members",
        source,
        "--site",
        "corrected",
        "--label",
        "cron",
        "--output",
        output,
    )
    expected_label = f"cron - {datetime.date.today()}"
    assert rows(spark.read.parquet(str(output)), "state", "source") == [
        ("Utah", expected_label)
    ]


def test_backfill_writes_only_with_commit_flag(command, shop, state, capsys):
    shop.customer(1, 10, first_name="Ann", last_name="Ost")
    shop.membership(5, 10, 411, _start_date="2019")
    command(
        "backfill_member_since", shop.write(), "--state", state, "--member", "Ann Ost"
    )
    assert "2019" in capsys.readouterr().out and not Path(state).exists()
    command("backfill_member_since", shop.write(), "--state", state, "--commit")
    assert Path(state, "targets", "member").exists()


def test_required_job_parameter_becomes_required_flag(command, capsys):
    with pytest.raises(SystemExit):
        command("requeue_members", "some/shop")
    assert "--member-ids" in capsys.readouterr().err


def test_dry_run_rejects_deliver_flag(command):
    with pytest.raises(SystemExit, match="needs --state"):
        command("sync_orders", "some/shop", "--deliver", "builtins:print")
