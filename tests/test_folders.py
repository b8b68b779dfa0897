from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import partial
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from shoprelay.storage.folders import Scratch, fresh_folder


def session(master, checkpoint_dir=None):
    """Return a mock SparkSession, since these settings cannot change in a running session."""
    checkpoint_dirs = [None]
    context = Mock(master=master, setCheckpointDir=checkpoint_dirs.append)
    context.getCheckpointDir = lambda: checkpoint_dirs[-1]
    return Mock(sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir})


def test_fresh_folder_uses_configured_checkpoint_dir():
    folder = fresh_folder(session("yarn", "hdfs://shared/checkpoints"), "run")
    assert folder.path.startswith("hdfs://shared/checkpoints/shoprelay-run-")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        fresh_folder(session("yarn"), "run")


def test_local_session_reuses_one_temp_root():
    local_session = session("local[2]")
    first, second = (Path(fresh_folder(local_session, "run").path) for _ in range(2))
    assert first != second and first.parent == second.parent and first.parent.is_dir()


def test_scratch_space_removes_only_its_own_tables(spark):
    unrelated_df = Scratch(spark).table(spark.range(1))
    with Scratch(spark) as scratch:
        file = Path(urlparse(scratch.table(spark.range(1)).inputFiles()[0]).path)
        assert file.exists()
    assert not file.exists() and unrelated_df.count() == 1


def test_concurrent_create_succeeds_for_exactly_one_writer(folder):
    def try_create(name, writer_id):
        with suppress(FileExistsError):
            folder.create_text(name, writer_id)
            return writer_id

    with ThreadPoolExecutor(8) as pool:
        for name in map(str, range(15)):
            winners = list(
                filter(None, pool.map(partial(try_create, name), "abcdefgh"))
            )
            assert winners == [folder.read_text(name)]
