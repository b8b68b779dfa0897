"""Atomic commits using versioned manifest files.

Data is always written to a new folder first and becomes visible only when a small, numbered JSON
manifest that references it is published. An interrupted job therefore leaves only an orphaned
folder, and a DataFrame keeps reading the snapshot it was created from.
"""

from __future__ import annotations

import json
from dataclasses import asdict, replace
from typing import Generic, TypeVar

from pyspark.sql import DataFrame

from shoprelay.storage.folders import Folder

State = TypeVar("State")


class ConcurrentWriteError(RuntimeError):
    """Raised when another job has published a version since this job read its base version."""


class VersionStore(Generic[State]):
    """Version history of a state dataclass with JSON values, defaults and a `version` field."""

    def __init__(self, root: Folder, state_type: type[State]):
        self._folder = root / "versions"
        self._state_type = state_type
        self._last_seen: State | None = None

    def latest(self) -> State:
        """Return the latest published state, or the default state if there is none."""
        state = self._last_seen
        # Versions are consecutive, so only list the history again if the next version exists.
        if state is None or self._folder.exists(_version_file_name(state.version + 1)):
            file_names = self._folder.names()
            manifest = (
                json.loads(self._folder.read_text(file_names[-1])) if file_names else {}
            )
            state = self._last_seen = self._state_type(**manifest)
        return state

    def stream(self) -> DataFrame:
        """Stream each published state as a JSON line. At least one version must already exist."""
        return self._folder.spark.readStream.text(self._folder.path)

    def publish(self, base: State, **updates: object) -> State:
        """Apply the updates to `base` and publish the result as the next version."""
        state = replace(base, version=base.version + 1, **updates)
        try:
            self._folder.create_text(
                _version_file_name(state.version), json.dumps(asdict(state))
            )
        except FileExistsError as exc:
            raise ConcurrentWriteError(f"another job has published {exc}") from exc
        self._last_seen = state
        return state


def _version_file_name(version: int) -> str:
    return f"{version:012d}.json"
