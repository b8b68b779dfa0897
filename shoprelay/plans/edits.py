"""Detect the records affected by edits to tables that have no change-capture trigger."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoprelay.config import SiteConfig
from shoprelay.operators.capture import find_edited_rows
from shoprelay.operators.joins import Scope
from shoprelay.operators.taxonomy import get_linked_terms
from shoprelay.plans.members import CONTACT_ATTRIBUTES, grants_plan, is_membership
from shoprelay.plans.orders import PAYMENT_KEYS
from shoprelay.plans.products import get_product_posts
from shoprelay.schemas import POST_META, USER_META
from shoprelay.sources.shop import Shop
from shoprelay.storage.folders import Scratch


class UnloggedEditDetector:
    """Diffs two snapshots. Each method returns a superset of the affected keys of one object type.

    A row counts as edited if it was inserted, updated or deleted, even if a later row overrides it.
    Any extra keys are IDs that have no record of that object type.
    """

    def __init__(
        self, old_snapshot: Shop, new_snapshot: Shop, site: SiteConfig, scratch: Scratch
    ):
        self._old = old_snapshot
        self._new = new_snapshot
        self._site = site
        self._scratch = scratch

    def members(self) -> Scope:
        """Return the customers whose phone, address or membership dates were edited."""
        date_edits = self._scratch.table(
            self._meta(POST_META, ["_start_date", "_end_date"])
        )
        posts = (
            self._scope(date_edits.select("id"))
            .prefilter(self._new.posts, "id")
            .join(date_edits, "id")
        )
        is_start = F.col("meta_key") == "_start_date"
        affected_posts = posts.filter(
            F.when(is_start, is_membership()).otherwise(grants_plan(self._site))
        )
        contact_edits = self._meta(USER_META, CONTACT_ATTRIBUTES)
        user_scope = self._scope(
            contact_edits.select("id").union(affected_posts.select("post_author"))
        )
        return self._scope(
            user_scope.limit(self._new.customers, "user_id").select("customer_id")
        )

    def orders(self) -> Scope:
        """Return the posts whose buyer, total or payment data was edited."""
        return self._scope(self._meta(POST_META, PAYMENT_KEYS.values()).select("id"))

    def products(self) -> Scope:
        """Return posts with a price, stock, link, teacher or tag edit, and inheriting variations."""
        old, new = self._old, self._new
        term_edits = get_linked_terms(
            new.links, new.taxonomy, self._terms(), self._site.teacher_parent
        )
        link_edits = find_edited_rows(old.links, new.links, "object_id").union(
            term_edits.select("object_id")
        )
        link_scope = self._scope(link_edits)
        variations = link_scope.limit(
            get_product_posts(new).filter("post_parent != 0"), "post_parent"
        )
        price_edits = find_edited_rows(old.prices, new.prices, "product_id")
        return self._scope(
            variations.select("id").union(link_scope.keys).union(price_edits)
        )

    def teachers(self) -> Scope:
        """Return the terms that were added, renamed or deleted."""
        return self._scope(self._terms())

    def _terms(self) -> DataFrame:
        return find_edited_rows(self._old.terms, self._new.terms, "term_id")

    def _meta(self, table_name: str, meta_keys: Iterable[str]) -> DataFrame:
        """Return the owner `id` and `meta_key` of each edited row with one of `meta_keys`."""
        is_synced = F.col("meta_key").isin(*meta_keys)
        old_df, new_df = (
            shop.meta(table_name).filter(is_synced) for shop in (self._old, self._new)
        )
        return (
            find_edited_rows(old_df, new_df, "owner_id", "meta_key")
            .distinct()
            .toDF("id", "meta_key")
        )

    def _scope(self, ids_df: DataFrame) -> Scope:
        return Scope(self._scratch.table(ids_df.distinct()), self._scratch)
