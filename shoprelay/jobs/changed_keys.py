"""Changed keys to load in a run, computed once and shared across CRM objects."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame

from shoprelay.config import Route, SiteConfig
from shoprelay.operators.changes import get_routed_keys, filter_keys_by_routes
from shoprelay.operators.joins import Scope, fits_broadcast
from shoprelay.storage.folders import Scratch


class ChangedKeys:
    """The result of `get_routed_keys` for one table's changes, computed lazily on first access.

    Keys of a large batch are materialized. They are then compacted only once, and the broadcast
    decision is based on their actual size, no matter how often a hot key was logged.
    """

    def __init__(
        self, changes_df: DataFrame, table: str, site: SiteConfig, scratch: Scratch
    ):
        self._changes = changes_df
        self._routes = [route for route in site.routes if route.table == table]
        self._scratch = scratch
        self._scopes: dict[frozenset[str | None], Scope] = {}
        self._lock = Lock()

    def rows(self, object_name: str) -> DataFrame:
        """Return the keys routed to the object, with their insert flags."""
        with self._lock:
            return filter_keys_by_routes(self._compacted, self._routes_to(object_name))

    def scope(self, object_name: str) -> Scope:
        """Return the object's key scope, shared by objects that consume the same operations."""
        operations = frozenset(
            route.operation for route in self._routes_to(object_name)
        )
        scope = Scope(self.rows(object_name).select("id"), self._scratch)
        return self._scopes.setdefault(operations, scope)

    def _routes_to(self, object_name: str) -> list[Route]:
        return [route for route in self._routes if route.object_name == object_name]

    @cached_property
    def _compacted(self) -> DataFrame:
        keys_df = get_routed_keys(self._changes, self._routes)
        return (
            keys_df if fits_broadcast(self._changes) else self._scratch.table(keys_df)
        )


class ChangedKeysCache:
    """Per-run cache of `ChangedKeys`, backed by scratch space that outlives all object loads."""

    def __init__(self, site: SiteConfig, scratch: Scratch):
        self._site = site
        self._scratch = scratch
        self._by_origin: dict[tuple[str, ...], ChangedKeys] = {}

    def of(
        self, changes_df: DataFrame, table: str, origin: Sequence[str]
    ) -> ChangedKeys:
        """Return the cached keys for a table's changes. `origin` lists all sources of the changes."""
        keys = ChangedKeys(changes_df, table, self._site, self._scratch)
        return self._by_origin.setdefault((table, *origin), keys)
