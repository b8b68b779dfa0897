"""Generates a random shop in which nearly every row is an edge case. All data is synthetic.

IDs are drawn from one small pool so that they collide across tables, and keys are duplicated
wherever duplicates are allowed.
"""

import datetime
import random
from decimal import Decimal

from shoprelay import codes
from shoprelay import schemas as S
from tests.shops import ShopRows

IDS = [*range(1, 150), *range(2**40, 2**40 + 20)]
USERS = [0, *IDS[:25], 2**40]
TERM_IDS = [*IDS[:40], 248]
FACET_IDS = [23, 27, 256, 31, 37, 309, 273, 275, 276, 277, 284, 285]

AMOUNTS = [
    "1",
    "2",
    "3",
    "-1",
    "9.00",
    "10.00",
    "-12.50",
    " 4.005 ",
    "4.015",
    "+.5",
    "7.5E1",
]
AMOUNTS += [
    "1e20",
    "-1e15",
    "99999999999999.995",
    "",
    "  ",
    "n/a",
    "1,250.00",
    "5\n",
    None,
]
DATETIMES = [
    "2021-05-05 10:00:00",
    "2023-03-12 02:30:00",
    "2023-09-01 00:00:00",
    "2024-03-10 02:30:00",
    "2024-04-15 02:30:00",
    "2024-10-05 00:00:01",
    "2025-01-01 00:00:00",
    "2025-11-02 01:30:00",
]
BAD_DATETIMES = [
    "2021-02-30 00:00:00",
    "0000-00-00 00:00:00",
    "2020-09-01",
    "soon",
    "",
    " ",
    None,
]
TEXTS = [
    "",
    " ",
    "plain",
    " padded ",
    "a,b",
    'say "hi"',
    '"',
    "back\\slash\\",
    "NULL",
    "#1",
]
TEXTS += [
    "one\ntwo",
    "one\r\ntwo",
    "end\r",
    "\n",
    "größer 陶器 🧶",
    "\uffff",
    "a;b",
    "word " * 3000,
]
FIRST_NAMES = ["Ann", "ann ", "ÁNN", " Ann", "Bé", "Be", ""]
LAST_NAMES = ["van Dyk", "VAN DYK  ", "Öst", "Ost", ""]
FULL_NAMES = [
    "Ann van Dyk",
    "\tAnn\xa0Öst\n",
    "Bé  Ost",
    "Ann",
    "",
    " \xa0",
    "a;b",
    "Cy van  Dyk",
]
POST_TYPES = ["shop_order"] * 4 + [
    "wc_user_membership",
    "product",
    "product_variation",
] * 2
POST_TYPES += ["shop_order_refund", "page", "Product"]


def build_edge_case_shop(folder, seed) -> ShopRows:
    rng, shop = random.Random(seed), ShopRows(folder)
    _add_customers(rng, shop)
    _add_posts(rng, shop)
    _add_items(rng, shop)
    _add_terms(rng, shop)
    _add_changes(rng, shop)
    _add_export(rng, shop)
    for rows in shop.rows.values():
        rng.shuffle(rows)
    return shop


def _random_timestamp(rng):
    return rng.choice([None, *map(datetime.datetime.fromisoformat, DATETIMES)])


def _id_strings(ids):
    return [
        *map(str, ids),
        "0",
        "00",
        "001",
        " 2 ",
        "-3",
        "3.0",
        "9" * 20,
        "",
        "x",
        None,
    ]


def _add_meta(rng, shop, table, owner_ids, values_by_key):
    for owner_id in owner_ids:
        for key, values in (values_by_key | {None: TEXTS, "note": TEXTS}).items():
            shop.meta(
                table,
                owner_id,
                key,
                *rng.choices(values, k=rng.choice([0, 1, 1, 1, 2, 3])),
            )


def _add_customers(rng, shop):
    emails = [f"person{n}@example.org" for n in range(45)]
    emails += [" PERSON1@example.org ", "OLD@example.org", "none", "", None] * 3
    for customer_id in rng.sample(IDS, 70):
        shop.customer(
            customer_id,
            rng.choice([None] * 8 + USERS),
            first_name=rng.choice(FIRST_NAMES),
            last_name=rng.choice(LAST_NAMES),
            email=rng.choice(emails),
            date_registered=_random_timestamp(rng),
            date_last_active=_random_timestamp(rng),
            city=rng.choice(["Quillhaven", "QUÍLLHAVEN ", *TEXTS]),
            state=rng.choice(["NY", "VA", "UT", "RI", "ri", "NY ", ""]),
            postcode=rng.choice(["02134", " ", ""]),
        )
    phones = [f"555-01{n:02d}" for n in range(20)] + [
        "5550101",
        "000-000-0000",
        "555-01",
        None,
    ]
    address_keys = [
        f"{address_type}_address_{n}"
        for address_type in ("billing", "shipping")
        for n in (1, 2)
    ]
    values = {"billing_phone": phones} | dict.fromkeys(
        address_keys, ["1 Elm St", "2 Oak St", "", None]
    )
    _add_meta(rng, shop, S.USER_META, [*USERS, 999], values)


def _add_posts(rng, shop):
    order_statuses = [
        *codes.ORDER_STATUSES,
        "wc-completed",
        "wc-pending",
        "WC-COMPLETED",
    ]
    for post_id in rng.sample(IDS, 150):
        post_type = rng.choice(POST_TYPES)
        is_membership = post_type == "wc_user_membership"
        shop.post(
            post_id,
            post_type,
            rng.choice(
                ["wcm-active", *(["wcm-expired"] if is_membership else order_statuses)]
            ),
            post_author=rng.choice([*USERS[:12], 998]),
            post_parent=rng.choice(
                [411, 6514, 7905, 0] if is_membership else [0, rng.choice(IDS)]
            ),
            post_date=_random_timestamp(rng),
            post_title=rng.choice(TEXTS),
            post_excerpt=rng.choice(TEXTS),
            guid=f"https://shop.example/?p={post_id}",
        )
    for product_id in rng.sample(IDS, 100):
        price = rng.choice([None, Decimal("0.00"), Decimal("12.50"), Decimal("-0.05")])
        shop.add(S.PRICES, product_id, price, rng.choice([None, -2, 0, 7]))
    values = {"_order_total": AMOUNTS, "_customer_user": _id_strings(USERS)}
    values |= dict.fromkeys(["_start_date", "_end_date"], DATETIMES * 2 + BAD_DATETIMES)
    values |= dict.fromkeys(
        ["_transaction_id", "_created_via", "_payment_method"], [*TEXTS, None]
    )
    _add_meta(rng, shop, S.POST_META, rng.sample(IDS, 155), values)


def _add_items(rng, shop):
    for item_id in rng.sample(IDS, 150):
        shop.add(
            S.ITEMS,
            item_id,
            rng.choice(IDS[:60]),
            rng.choice(["line_item"] * 7 + ["fee"]),
        )
    values = dict.fromkeys(["_qty", "_line_total", "_line_subtotal"], AMOUNTS)
    values |= {
        "_product_id": _id_strings(IDS[:30]),
        "_variation_id": ["0"] * 9 + _id_strings([7]),
    }
    _add_meta(rng, shop, S.ITEM_META, rng.sample(IDS, 160), values)
    refund_refs = {"_refunded_item_id": _id_strings(IDS[:40])}
    _add_meta(rng, shop, S.ITEM_META, rng.sample(IDS, 90), refund_refs)


def _add_terms(rng, shop):
    taxonomy_ids = [*FACET_IDS, *range(500, 550)]
    for term_id in rng.sample(TERM_IDS, 36):
        shop.add(S.TERMS, term_id, rng.choice(FULL_NAMES))
    for taxonomy_id in rng.sample(taxonomy_ids, 55):
        parent = rng.choice([0, 248, 248, 777, *rng.choices(TERM_IDS, k=4)])
        taxonomy = rng.choice(["product_tag", "product_cat"])
        shop.add(S.TAXONOMY, taxonomy_id, rng.choice(TERM_IDS), taxonomy, parent)
    for _ in range(700):
        relationship = (rng.choice([0, 0, *IDS]), rng.choice(taxonomy_ids))
        for _ in range(rng.choice([1, 1, 1, 3])):
            shop.add(S.TERM_RELATIONSHIPS, *relationship)


def _add_changes(rng, shop):
    tables = [S.POSTS, S.ITEMS] * 3 + [S.CUSTOMERS, S.TAXONOMY] * 2
    tables += [S.ITEM_META, "wc_order_stats", "Posts", ""]
    for position in range(1100):
        day = datetime.date(2024, 12, 1) + datetime.timedelta(
            position // 3 - rng.choice([0, 0, 9])
        )
        shop.change(
            rng.choice(tables),
            rng.choice(IDS),
            operation=rng.choice(["INSERT", "UPDATE"] * 4 + ["DELETE"]),
            created_at=day,
            is_processed=rng.random() < 0.25,
        )


def _add_export(rng, shop):
    amounts = [None, *map(Decimal, ["0.00", "2.00", "-5.50", "99999999999999.99"])]
    for name, crm_object in S.CRM_OBJECTS.items():
        for external_id in rng.sample(IDS, 70):
            values = {
                "status": rng.choice([None, "Active", "Completed", "completed"]),
                "quantity": rng.choice(amounts),
                "refund_amount": rng.choice([None, *amounts]),
                "available_stock": rng.choice([None, 0, 5]),
                "member_since": rng.choice(DATETIMES + BAD_DATETIMES),
            }
            shop.stored(
                name,
                external_id,
                **{c: values[c] for c in crm_object.exported.values()},
            )
