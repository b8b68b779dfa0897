"""Schemas of the shop tables and of the CRM objects built from them."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
DATETIME = TimestampNTZType()
AMOUNT = DecimalType(16, 2)
TOTAL = DecimalType(26, 2)


def make_schema(
    nullable: Collection[str] | None = None, /, **columns: DataType
) -> StructType:
    """Build a schema in which only the `nullable` columns allow nulls, or all of them by default."""
    return StructType(
        [
            StructField(name, data_type, nullable is None or name in nullable)
            for name, data_type in columns.items()
        ]
    )


CHANGE_LOG = "trigger_table"
CUSTOMERS = "wc_customer_lookup"
USER_META = "usermeta"
POSTS = "posts"
POST_META = "postmeta"
ITEMS = "woocommerce_order_items"
ITEM_META = "woocommerce_order_itemmeta"
PRICES = "wc_product_meta_lookup"
TERMS = "terms"
TAXONOMY = "term_taxonomy"
TERM_RELATIONSHIPS = "term_relationships"
CRM_EXPORT = "crm_records"

TABLE_SCHEMAS = {
    CHANGE_LOG: make_schema(
        (),
        trigger_id=LONG,
        id=LONG,
        created_at=DATE,
        operation=TEXT,
        table_name=TEXT,
        is_processed=BOOLEAN,
    ),
    CUSTOMERS: make_schema(
        ("user_id", "email", "date_last_active", "date_registered"),
        customer_id=LONG,
        user_id=LONG,
        username=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        date_last_active=DATETIME,
        date_registered=DATETIME,
        country=TEXT,
        postcode=TEXT,
        city=TEXT,
        state=TEXT,
    ),
    USER_META: make_schema(
        ("meta_key", "meta_value"),
        umeta_id=LONG,
        user_id=LONG,
        meta_key=TEXT,
        meta_value=TEXT,
    ),
    POSTS: make_schema(
        ("post_date",),
        id=LONG,
        post_author=LONG,
        post_parent=LONG,
        post_type=TEXT,
        post_status=TEXT,
        post_date=DATETIME,
        post_title=TEXT,
        post_excerpt=TEXT,
        guid=TEXT,
    ),
    POST_META: make_schema(
        ("meta_key", "meta_value"),
        meta_id=LONG,
        post_id=LONG,
        meta_key=TEXT,
        meta_value=TEXT,
    ),
    ITEMS: make_schema((), order_item_id=LONG, order_id=LONG, order_item_type=TEXT),
    ITEM_META: make_schema(
        ("meta_key", "meta_value"),
        meta_id=LONG,
        order_item_id=LONG,
        meta_key=TEXT,
        meta_value=TEXT,
    ),
    PRICES: make_schema(
        ("max_price", "stock_quantity"),
        product_id=LONG,
        max_price=AMOUNT,
        stock_quantity=LONG,
    ),
    TERMS: make_schema((), term_id=LONG, name=TEXT),
    TAXONOMY: make_schema(
        (), term_taxonomy_id=LONG, term_id=LONG, taxonomy=TEXT, parent=LONG
    ),
    TERM_RELATIONSHIPS: make_schema((), object_id=LONG, term_taxonomy_id=LONG),
    CRM_EXPORT: make_schema(
        ("status", "quantity", "refund_amount", "available_stock", "member_since"),
        record_id=TEXT,
        object_name=TEXT,
        external_id=LONG,
        status=TEXT,
        quantity=AMOUNT,
        refund_amount=AMOUNT,
        available_stock=LONG,
        member_since=TEXT,
        synced_on=DATE,
    ),
}

META_TABLES = (USER_META, POST_META, ITEM_META)

# The key column that a sync uses to look up rows in each table that grows over time.
LOOKUP_KEYS = {
    CUSTOMERS: "customer_id",
    USER_META: "user_id",
    POSTS: "id",
    POST_META: "post_id",
    ITEMS: "order_item_id",
    ITEM_META: "order_item_id",
    PRICES: "product_id",
    TERM_RELATIONSHIPS: "object_id",
}


@dataclass(frozen=True)
class CrmObject:
    """Definition of a CRM object type.

    `fields` is the schema of the columns that the sync may send, starting with the shop's key.
    `exported` maps each field included in the CRM export to its export column name.
    """

    name: str
    fields: StructType
    exported: Mapping[str, str]

    @property
    def key(self) -> str:
        return self.fields.names[0]

    @property
    def columns(self) -> list[str]:
        return list(self.fields.names)


MEMBER = CrmObject(
    "member",
    make_schema(
        member_id=LONG,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        city=TEXT,
        state=TEXT,
        zipcode=TEXT,
        primary_phone=TEXT,
        street=TEXT,
        landmark=TEXT,
        plan=TEXT,
        member_since=TEXT,
        membership_expiration=TEXT,
        member_status=TEXT,
        source=TEXT,
    ),
    exported={"member_status": "status", "member_since": "member_since"},
)

ORDER = CrmObject(
    "order",
    make_schema(
        order_number=LONG,
        member_id=LONG,
        order_date=TEXT,
        completed_date=TEXT,
        order_status=TEXT,
        customer_note=TEXT,
        transaction_id=TEXT,
        source=TEXT,
        payment_method=TEXT,
        order_total_value=AMOUNT,
    ),
    exported={"order_status": "status"},
)

ORDER_ITEM = CrmObject(
    "order_item",
    make_schema(
        order_item_id=LONG,
        parent_order_number=LONG,
        order_item_status=TEXT,
        item_quantity=TOTAL,
        original_product_id=LONG,
        cost=AMOUNT,
        item_cost=AMOUNT,
        revenue=AMOUNT,
        source=TEXT,
        custom_flag=BOOLEAN,
        refund_amount=TOTAL,
    ),
    exported={
        "order_item_status": "status",
        "item_quantity": "quantity",
        "refund_amount": "refund_amount",
    },
)

PRODUCT = CrmObject(
    "product",
    make_schema(
        product_identifier=LONG,
        name=TEXT,
        product_page_url=TEXT,
        product_type=TEXT,
        post_parent=LONG,
        regular_price=AMOUNT,
        available_stock=LONG,
        teacher_id=LONG,
        tags=TEXT,
        category=TEXT,
        day_of_week=TEXT,
        trimester=TEXT,
        year=TEXT,
        post_date=TEXT,
        post_time=TEXT,
        did_not_run=BOOLEAN,
        source=TEXT,
    ),
    exported={"available_stock": "available_stock"},
)

TEACHER = CrmObject(
    "teacher",
    make_schema(teacher_id=LONG, name=TEXT, also_a_member=BOOLEAN),
    exported={},
)

CRM_OBJECTS = {obj.name: obj for obj in (MEMBER, ORDER, ORDER_ITEM, PRODUCT, TEACHER)}
