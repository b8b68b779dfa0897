"""Test that source rows whose foreign keys are used to prune another table are scanned once."""

import pytest
from pyspark.sql import functions as F

from shoprelay import schemas as S
from shoprelay.config import DEFAULT_RUN
from shoprelay.operators.joins import LookupScope, Scope
from shoprelay.plans.members import member_records, members_of_posts
from shoprelay.plans.order_items import get_order_lines
from shoprelay.plans.orders import order_records
from shoprelay.plans.products import product_records
from shoprelay.sources.shop import open_shop
from shoprelay.storage.folders import Scratch
from tests.helpers import NO_BROADCAST, rows, settings

# Plan name -> (plan builder, tables it reads foreign keys from).
PLANS = {
    "orders": (
        lambda shop, scope: order_records(shop, DEFAULT_RUN, scope),
        [S.POST_META],
    ),
    "lines": (lambda shop, scope: get_order_lines(shop, scope=scope), [S.ITEMS]),
    "holders": (members_of_posts, [S.POSTS]),
    "products": (
        lambda shop, scope: product_records(shop, DEFAULT_RUN, scope),
        [S.POSTS],
    ),
    "members": (
        lambda shop, scope: member_records(shop, DEFAULT_RUN, scope),
        [S.CUSTOMERS, S.POSTS],
    ),
}


@pytest.fixture
def odd_shop(spark, shop):
    """Return a synthetic shop with duplicate rows and dangling, malformed and null foreign keys."""
    shop.customer(1, 10).customer(2, 10).customer(3)
    shop.membership(4, 10, plan=7, _start_date="2024-01-01").membership(5, 99, plan=7)
    shop.order(6, meta={"_customer_user": "10"}).order(
        7, meta={"_customer_user": "x"}
    ).order(8)
    shop.post(9, "product").post(11, "product_variation", post_parent=9)
    shop.term(20, "clay", taxonomy="product_tag", linked_to=[9])
    shop.line(1, 6, _qty="2").line(2, 99).line(3, 98)
    base_shop = open_shop(spark, shop.write())
    tables = {
        name: base_shop.table(name)
        for name in (S.CUSTOMERS, S.POSTS, S.POST_META, S.ITEMS)
    }
    return base_shop.with_tables(
        {name: df.union(df).replace(99, None) for name, df in tables.items()}
    )


@pytest.mark.parametrize("name", PLANS)
def test_lookup_scope_avoids_rescan_and_matches_key_scope(spark, odd_shop, name):
    plan, referencing_tables = PLANS[name]
    keys_df = spark.range(13).select(F.nullif("id", F.lit(0)).alias("id"))
    with settings(spark, NO_BROADCAST), Scratch(spark) as scratch:
        actual_df = plan(odd_shop, LookupScope(keys_df, scratch))
        input_files = " ".join(actual_df.inputFiles())
        assert not [
            table for table in referencing_tables if f"/{table}.parquet" in input_files
        ]
        assert (
            rows(actual_df)
            == rows(plan(odd_shop, Scope(keys_df)), *actual_df.columns)
            != []
        )


def test_empty_key_set_returns_no_records(spark, odd_shop):
    with settings(spark, NO_BROADCAST), Scratch(spark) as scratch:
        assert not rows(
            order_records(odd_shop, DEFAULT_RUN, LookupScope(spark.range(0), scratch))
        )
