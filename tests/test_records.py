"""Tests for each target object's business rules, using small, hand-verifiable datasets."""

import datetime
from decimal import Decimal

import pytest

from shoprelay import schemas as S
from shoprelay.config import CORRECTED, LEGACY, PRODUCTION, STAGING, Run
from shoprelay.jobs import rebuild, sync
from shoprelay.reports.what_if import corrected_rule_effects
from tests.helpers import collect_as_dict, rows

MORNING = datetime.datetime(2024, 3, 15, 10, 30)


def test_member_since_uses_first_membership(spark, shop):
    shop.customer(1, 10).customer(2, 20).customer(3)
    shop.membership(
        100, 10, 413, "wcm-expired", _start_date="2019-01-01", _end_date="2020-01-01"
    )
    shop.membership(101, 10, 412, _start_date="2023-01-01", _end_date="2024-01-01")
    shop.membership(
        102, 10, 411, _start_date="2024-01-01", _end_date=["2026-01-01", "2025-01-01"]
    )
    shop.membership(103, 20, 9999)
    members = rebuild.rebuild_members(spark, shop.write())
    assert rows(
        members, "member_id", "plan", "member_since", "membership_expiration"
    ) == [
        (1, "Active Member", "2019-01-01", "2025-01-01"),
        (2, None, None, None),
        (3, "Guest", None, None),
    ]


def test_address_falls_back_to_shipping_when_billing_is_null_but_not_empty(spark, shop):
    for user_id, billing in enumerate([["B"], [""], [], ["B", None]], start=1):
        shop.customer(
            user_id, user_id, {"billing_address_1": billing, "shipping_address_1": "S"}
        )
    streets = collect_as_dict(
        rebuild.rebuild_members(spark, shop.write()), "member_id", "street"
    )
    assert streets == {1: "B", 2: "", 3: "S", 4: "S"}


@pytest.mark.parametrize(
    ("site", "states"),
    [
        (PRODUCTION, ["vrgfmia", None, "Alaska"]),
        (LEGACY, ["vrgfmia", None, None]),
        (CORRECTED, ["Virginia", "Utah", "Alaska"]),
    ],
)
def test_state_mapping_depends_on_site(spark, shop, site, states):
    for customer_id, code in enumerate(["VA", "UT", "AK"]):
        shop.customer(customer_id, state=code)
    members = rebuild.rebuild_members(spark, shop.write(), run=Run(site))
    assert collect_as_dict(members, "member_id", "state") == dict(enumerate(states))


def test_legacy_members_use_any_post_as_plan_and_preserve_unsent_fields(spark, shop):
    shop.customer(1, 10, {"billing_address_1": "1 Elm St"}).change(S.CUSTOMERS, 1)
    shop.membership(100, 10, 6514, "wcm-expired", _start_date="2019-01-01")
    shop.stored("member", 1, member_since="2001-01-01")
    run = Run(LEGACY, "nightly", datetime.date(2030, 2, 3))
    members = sync.sync_members(spark, shop.write(), run=run)
    assert rows(members, "plan", "street", "member_since", "source") == [
        ("Active Member - Senior", None, "2001-01-01", "nightly - 2030-02-03")
    ]


@pytest.mark.parametrize(
    ("site", "order_date"),
    [(PRODUCTION, "2024-03-15T10:30:00Z"), (STAGING, "2024-03-15")],
)
def test_orders_use_lexicographic_max_and_require_allowed_status(
    spark, shop, site, order_date
):
    shop.customer(5, 10).customer(4, 10).order(2, "wc-pending").order(3)
    meta = {"_order_total": ["9.00", "10.00"], "_customer_user": "10"}
    shop.order(1, post_date=MORNING, meta=meta)
    orders = rebuild.rebuild_orders(spark, shop.write(), run=Run(site))
    assert rows(
        orders, "order_number", "member_id", "order_date", "order_total_value"
    ) == [
        (1, 4, order_date, Decimal("9.00")),
        (3, None, None, None),
    ]


@pytest.mark.parametrize(
    ("site", "without_variation"), [(PRODUCTION, 0), (CORRECTED, 7)]
)
def test_variation_id_overrides_product_id(spark, shop, site, without_variation):
    shop.order(1, "wc-pending")
    for item_id, variation in enumerate([["0"], ["9"], [], ["00"]]):
        shop.line(item_id, 1, _product_id="7", _variation_id=variation)
    items = rebuild.rebuild_order_items(spark, shop.write(), run=Run(site))
    assert rows(items, "order_item_id", "original_product_id", "order_item_status") == [
        (0, 7, None),
        (1, 9, None),
        (2, without_variation, None),
        (3, 0, None),
    ]


@pytest.fixture
def catalogue(shop):
    shop.post(1, "product").post(
        2, "product_variation", post_parent=1, post_date=MORNING
    )
    shop.term(31, "wool", "product_tag", linked_to=[1, 1]).term(
        30, "clay", "product_tag", 0, [1]
    )
    shop.term(32, "own", "product_tag", linked_to=[2]).add(
        S.TERM_RELATIONSHIPS, 1, 23
    ).add(S.TERM_RELATIONSHIPS, 2, 309)
    shop.term(41, "Bo Ost", parent=248, linked_to=[1]).term(
        40, "Al Ost", parent=248, linked_to=[1]
    )
    return shop.add(S.PRICES, 2, Decimal("5.00"), 2).stored(
        "product", 2, available_stock=5
    )


@pytest.mark.parametrize(
    ("site", "expected"),
    [
        (PRODUCTION, (None, None, "00:00:00")),
        (CORRECTED, (40, "clay;wool;wool", "10:30:00")),
    ],
)
def test_syncs_updated_variation_of_unchanged_product(spark, catalogue, site, expected):
    source = catalogue.change(S.POSTS, 2).write()
    products = sync.sync_updated_products(spark, source, run=Run(site))
    assert rows(products, "teacher_id", "tags", "post_time") == [expected]
    assert rows(products, "category", "day_of_week", "available_stock") == [
        (None, "Sunday", 5)
    ]


def test_stock_is_sent_when_first_pending_change_is_insert(spark, catalogue):
    catalogue.change(S.POSTS, 2, is_processed=True).change(
        S.POSTS, 2, operation="INSERT"
    )
    products = sync.sync_new_products(spark, catalogue.change(S.POSTS, 2, 2).write())
    assert rows(products, "product_identifier", "available_stock") == [(2, 2)]


def test_corrected_rule_effects_are_reported_per_field(spark, catalogue):
    catalogue.customer(7, state="PA").customer(8, state="NY").order(3).line(
        4, 3, _product_id="1"
    )
    assert rows(corrected_rule_effects(spark, catalogue.write())) == [
        ("member", 7, "state", "Pennsytvania", "Pennsylvania"),
        ("order_item", 4, "original_product_id", "0", "1"),
        ("product", 2, "post_time", "00:00:00", "10:30:00"),
    ]
