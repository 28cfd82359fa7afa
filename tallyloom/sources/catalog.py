"""Specs for a shop's five source exports, plus schemas for the auxiliary feeds."""

from pyspark.sql.functions import lower, upper
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyloom.sources.spec import MoneyRule, SourceSpec, TextRule, TimestampRule

PURCHASED_AT = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"
CATEGORY = "product_category_name"
PRODUCT_SIZE_COLUMNS = (
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

# Statuses that represent real orders. Rows with any other status are dropped.
VALID_STATUSES = ("delivered", "shipped", "invoiced", "processing", "canceled")

# Default labels for a missing location or majority-vote result, and for a missing category.
UNKNOWN = "unknown"
UNCATEGORIZED = "uncategorized"

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampNTZType()


def _layout(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDERS = SourceSpec(
    name="orders",
    key="order_id",
    layout=_layout(
        order_id=_TEXT,
        customer_id=_TEXT,
        order_status=_TEXT,
        order_purchase_timestamp=_TEXT,
        order_delivered_customer_date=_TEXT,
        note=_TEXT,
    ),
    required=("order_id", "customer_id", "order_status", PURCHASED_AT),
    rules={PURCHASED_AT: TimestampRule(), DELIVERED_AT: TimestampRule()},
    allowed={"order_status": VALID_STATUSES},
)

ORDER_ITEMS = SourceSpec(
    name="order_items",
    key="order_id",
    layout=_layout(
        order_id=_TEXT,
        item_number=_INT,
        product_id=_TEXT,
        price=_TEXT,
        freight_value=_TEXT,
    ),
    required=("order_id", "product_id", "price", "freight_value"),
    rules={"price": MoneyRule(fill=0, floor=0), "freight_value": MoneyRule(fill=0)},
)

PAYMENTS = SourceSpec(
    name="payments",
    key="order_id",
    layout=_layout(
        order_id=_TEXT,
        payment_number=_INT,
        payment_type=_TEXT,
        payment_installments=_INT,
        payment_value=_TEXT,
    ),
    required=("order_id", "payment_type", "payment_value"),
    rules={"payment_value": MoneyRule(fill=0, floor=0)},
)

CUSTOMERS = SourceSpec(
    name="customers",
    key="customer_id",
    layout=_layout(
        customer_id=_TEXT,
        customer_person_id=_TEXT,
        customer_contact_id=_TEXT,
        customer_zip=_TEXT,
        customer_city=_TEXT,
        customer_state=_TEXT,
        note=_TEXT,
    ),
    required=("customer_id", "customer_city", "customer_state"),
    rules={
        "customer_zip": TextRule(),
        "customer_city": TextRule(fill=UNKNOWN, case=lower),
        "customer_state": TextRule(fill=UNKNOWN, case=upper),
    },
)

PRODUCTS = SourceSpec(
    name="products",
    key="product_id",
    layout=_layout(
        product_id=_TEXT,
        product_category_name=_TEXT,
        **dict.fromkeys(PRODUCT_SIZE_COLUMNS, _INT)
    ),
    required=("product_id", CATEGORY),
    rules={CATEGORY: TextRule(fill=UNCATEGORIZED)},
)

SOURCES = (ORDERS, ORDER_ITEMS, PAYMENTS, CUSTOMERS, PRODUCTS)

# Foreign key relationships as (child, parent) pairs, each joined on the parent's key.
RELATIONSHIPS = {
    "items_orders": (ORDER_ITEMS, ORDERS),
    "payments_orders": (PAYMENTS, ORDERS),
    "orders_customers": (ORDERS, CUSTOMERS),
    "items_products": (ORDER_ITEMS, PRODUCTS),
}

# Full-row order updates, delivered at least once and possibly out of order.
ORDER_UPDATES_SCHEMA = StructType(
    [
        *_layout(update_id=_LONG),
        *ORDERS.layout,
        *_layout(changed_at=_TIME, received_at=_TIME),
    ]
)

# Late-arriving payments, received after the payments export was generated.
LATE_PAYMENTS_SCHEMA = StructType([*PAYMENTS.layout, *_layout(received_at=_TIME)])

# Optional inputs alongside the five exports: a manually maintained lookup table and the two feeds.
AUXILIARY_TABLES = (
    SourceSpec(
        name="category_translations",
        key=CATEGORY,
        layout=_layout(product_category_name=_TEXT, category_english=_TEXT),
        required=(CATEGORY, "category_english"),
    ),
    SourceSpec(
        name="order_updates",
        key="order_id",
        layout=ORDER_UPDATES_SCHEMA,
        required=("update_id", *ORDERS.required, "changed_at", "received_at"),
    ),
    SourceSpec(
        name="late_payments",
        key="order_id",
        layout=LATE_PAYMENTS_SCHEMA,
        required=(*PAYMENTS.required, "received_at"),
    ),
)

# Schema of an unparsed delivery of CSV files, with one row per line.
EXPORT_LINES_SCHEMA = _layout(
    file_name=_TEXT, source_name=_TEXT, line_no=_LONG, line_text=_TEXT
)
