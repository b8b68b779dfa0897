"""Per-shop (`SiteConfig`) and per-run (`Run`) configuration."""

from __future__ import annotations

import datetime
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from enum import Enum, auto

from shoprelay import codes
from shoprelay.schemas import CUSTOMERS, ITEM_META, ITEMS, POSTS, TAXONOMY
from shoprelay.sinks.delivery import Delivery


class RefundRule(Enum):
    """How the item sync handles a refund line.

    ADJUST adds the refund to the CRM's current values for the refunded line, so the result depends
    on batch boundaries. RECOMPUTE rebuilds that line from its sale and all its refunds, so it is
    idempotent and order-independent. NONE sends refund lines like any other line.
    """

    ADJUST = auto()
    RECOMPUTE = auto()
    NONE = auto()


class StockRule(Enum):
    """Which product changes trigger a stock update; otherwise the CRM keeps its own count."""

    FIRST_IS_INSERT = auto()
    ANY_IS_INSERT = auto()
    ALWAYS = auto()


@dataclass(frozen=True)
class Route:
    """Routes a table's changes, optionally filtered by operation, to a CRM object's handler."""

    table: str
    handler: str
    object_name: str
    operation: str | None = None


@dataclass(frozen=True)
class SiteConfig:
    """Routes, lookup tables and sync rules for one shop.

    `plan_status` is the status a post must have to assign a member a plan; None matches any post.
    With `inherit_within_batch`, a variation inherits its parent's teacher and tags only when the
    parent is processed in the same batch and by the same rule. With `absent_variation_is_zero`, a
    line that has no `_variation_id` at all is sent with product 0. `unsent_fields` lists, per
    object, the fields that this site's CRM does not accept.
    """

    routes: tuple[Route, ...]
    states: Mapping[str, str]
    plans: Mapping[int, str]
    order_statuses: Mapping[str, str]
    facets: Mapping[str, Mapping[int, str]]
    teacher_parent: int
    polled_tables: tuple[str, ...] = (CUSTOMERS, POSTS, ITEMS, TAXONOMY, ITEM_META)
    plan_status: str | None = codes.ACTIVE_STATUS
    refund_rule: RefundRule = RefundRule.ADJUST
    stock_rule: StockRule = StockRule.FIRST_IS_INSERT
    inherit_within_batch: bool = True
    absent_variation_is_zero: bool = True
    sends_order_time: bool = True
    sends_post_time: bool = False
    unsent_fields: Mapping[str, tuple[str, ...]] = field(default_factory=dict)

    @property
    def consumers(self) -> dict[str, list[str]]:
        """For each routed table, the objects that must load a change before it counts as processed."""
        return {
            table: sorted(
                {route.object_name for route in self.routes if route.table == table}
            )
            for table in sorted({route.table for route in self.routes})
        }

    @property
    def objects(self) -> list[str]:
        """Names of the CRM objects targeted by at least one route."""
        return sorted({route.object_name for route in self.routes})

    def routes_to(self, object_name: str) -> list[Route]:
        """Return the routes that target the given CRM object."""
        return [route for route in self.routes if route.object_name == object_name]

    def only(self, *handlers: str) -> SiteConfig:
        """Return a copy restricted to the routes of the given handlers."""
        unknown_handlers = set(handlers) - {route.handler for route in self.routes}
        if unknown_handlers:
            raise ValueError(f"the site has no route to {sorted(unknown_handlers)}")
        return replace(
            self, routes=tuple(r for r in self.routes if r.handler in handlers)
        )

    def batch_independent(self) -> SiteConfig:
        """Return a copy with rules whose results do not depend on batch boundaries."""
        routes = {
            (r.table, r.object_name): replace(r, operation=None) for r in self.routes
        }
        adjusts_refunds = self.refund_rule is RefundRule.ADJUST
        uses_first_insert = self.stock_rule is StockRule.FIRST_IS_INSERT
        return replace(
            self,
            routes=tuple(routes.values()),
            refund_rule=RefundRule.RECOMPUTE if adjusts_refunds else self.refund_rule,
            stock_rule=(
                StockRule.ANY_IS_INSERT if uses_first_insert else self.stock_rule
            ),
            inherit_within_batch=False,
        )


PRODUCTION = SiteConfig(
    routes=(
        Route(CUSTOMERS, "members", "member"),
        Route(POSTS, "members_from_posts", "member"),
        Route(POSTS, "orders", "order"),
        Route(POSTS, "new_products", "product", codes.INSERT),
        Route(POSTS, "updated_products", "product", codes.UPDATE),
        Route(ITEMS, "order_items", "order_item"),
        Route(TAXONOMY, "teachers", "teacher"),
    ),
    states=codes.CRM_STATES,
    plans=codes.PLANS,
    order_statuses=codes.ORDER_STATUSES,
    facets=codes.FACETS,
    teacher_parent=248,
)

STAGING = replace(
    PRODUCTION,
    routes=(
        Route(CUSTOMERS, "members", "member"),
        Route(POSTS, "orders", "order"),
        Route(POSTS, "products", "product"),
        Route(ITEMS, "order_items", "order_item"),
        Route(ITEM_META, "order_items", "order_item"),
        Route(TAXONOMY, "teachers", "teacher"),
    ),
    facets=codes.STAGING_FACETS,
    refund_rule=RefundRule.NONE,
    stock_rule=StockRule.ALWAYS,
    sends_order_time=False,
    unsent_fields={"member": ("landmark", "member_since", "membership_expiration")},
)

LEGACY = replace(
    STAGING,
    states={code: name for code, name in codes.CRM_STATES.items() if code != "AK"},
    plan_status=None,
    unsent_fields={
        "member": ("street", "landmark", "member_since", "membership_expiration"),
        "order_item": ("item_cost",),
    },
)

# The production config with its known quirks fixed, for a new CRM instance.
CORRECTED = replace(
    PRODUCTION,
    states=codes.US_STATES,
    refund_rule=RefundRule.RECOMPUTE,
    inherit_within_batch=False,
    absent_variation_is_zero=False,
    sends_post_time=True,
)

SITES = {
    "production": PRODUCTION,
    "staging": STAGING,
    "legacy": LEGACY,
    "corrected": CORRECTED,
}


@dataclass(frozen=True)
class Run:
    """Settings for one job run. The date is never read from the clock, so reruns are reproducible.

    If `delivery` is set, records are sent to a remote CRM first, and the target tables mirror
    the records it accepted.
    """

    site: SiteConfig = PRODUCTION
    label: str = "shop-sync"
    date: datetime.date = datetime.date(2026, 1, 1)
    delivery: Delivery | None = None

    @property
    def stamp(self) -> str:
        """Audit label that tells CRM users which run wrote a record."""
        return f"{self.label} - {self.date.isoformat()}"

    def only(self, *handlers: str) -> Run:
        """Return a copy restricted to the routes of the given handlers."""
        return replace(self, site=self.site.only(*handlers))


DEFAULT_RUN = Run()
STAGING_RUN = Run(STAGING)
LEGACY_RUN = Run(LEGACY)
