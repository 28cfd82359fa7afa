"""Small synthetic inputs with hand-computed results, covering ties, nulls and boundary values."""

from dataclasses import dataclass
from datetime import date, datetime
from decimal import Decimal

import pytest

from tallyloom.cli import find_queries
from tests.support import (
    assert_same_rows,
    collect_sorted,
    run_queries_concurrently,
    write_tables,
)

QUERIES = find_queries()


@dataclass
class Example:
    """Expected `rows` of a query over `tables`, after filtering by `where` and selecting `columns`."""

    tables: dict[str, list]
    rows: list[tuple]
    columns: str = ""
    where: str = "true"


def order(
    key,
    customer_id="c",
    status="shipped",
    bought="2024-01-01",
    delivered=None,
    note=None,
):
    return key, customer_id, status, bought, delivered, note


def item(key, price="1", product="p", freight="0", number=1):
    return key, number, product, price, freight


def payment(key, value="1", payment_type="card", number=1):
    return key, number, payment_type, 1, value


def customer(key, state="VK", city="rio", zip_code=None, person=None, contact=None):
    return key, person, contact, zip_code, city, state


def update(number, key, status, changed_on, received_on=None, **order_fields):
    timestamps = (
        datetime.fromisoformat(f"2024-{day}")
        for day in (changed_on, received_on or changed_on)
    )
    return number, *order(key, status=status, **order_fields), *timestamps


def late(key, value, received_on, number=1):
    return *payment(key, value, number=number), datetime.fromisoformat(
        f"2024-{received_on}"
    )


def make_shop_tables(
    orders=(), items=(), payments=(), customers=(), products=(), **extra_tables
):
    table_names = (
        "raw_orders",
        "raw_order_items",
        "raw_payments",
        "raw_customers",
        "raw_products",
    )
    return dict(
        zip(table_names, (orders, items, payments, customers, products)), **extra_tables
    )


def make_sales_tables(*rows):
    """Build complete orders from (day, state, category, amount); state is also the customer ID."""
    keyed_rows = [(f"o{index}", *row) for index, row in enumerate(rows)]
    return make_shop_tables(
        [
            order(key, state, bought=day and f"2024-{day}")
            for key, day, state, *_ in keyed_rows
        ],
        [item(key, product=category) for key, _, _, category, _ in keyed_rows],
        [payment(key, str(amount)) for key, *_, amount in keyed_rows],
        [customer(state, state) for _, state, *_ in rows],
        [(category, category) for _, _, category, _ in rows],
    )


def delivery(source_name, **files):
    lines = [
        (file_name, source_name, line_no, line)
        for file_name, text in files.items()
        for line_no, line in enumerate(text.split("\n"), 1)
    ]
    return {"export_lines": lines}


EXAMPLES: dict[str, Example] = {}

# Loading

DIRTY_TABLES = make_shop_tables(
    [order(" a", bought="2024-02-30", delivered=" 2024-03-10T02:30:00")]
    + [order("b", status=" shipped")],
    [
        item("a", "-7", freight=None),
        item("a", "-7.0", freight="NA"),
        item("b", "x", freight="-1"),
    ],
    [
        payment("a", "-1"),
        payment("a", "-1.00"),
        payment("a ", "-1"),
        payment("b", None),
    ],
    [customer("c", "vk", " Rio"), customer(None, "NA", " ")],
    [("p", "NA"), ("q", " ")],
)
EXAMPLES |= {
    "dedup_rows": Example(
        DIRTY_TABLES, [("a", -1), ("a ", -1), ("b", None)], "order_id payment_value"
    ),
    "clip_lower": Example(DIRTY_TABLES, [(0,), (0,), (0,), (None,)], "payment_value"),
    "fill_numeric": Example(
        DIRTY_TABLES, [(-7, 0), (-7, 0), (0, -1)], "price freight_value"
    ),
    "fill_label": Example(
        DIRTY_TABLES, [("uncategorized",), (" ",)], "product_category_name"
    ),
    "filter_allowed": Example(DIRTY_TABLES, [(" a",)], "order_id"),
    "normalize_case": Example(
        DIRTY_TABLES, [(" rio", "VK"), (" ", None)], "customer_city customer_state"
    ),
    "trim_strings": Example(
        DIRTY_TABLES, [("Rio", "vk"), ("", None)], "customer_city customer_state"
    ),
    "parse_timestamps": Example(
        DIRTY_TABLES,
        [(None, "2024-03-10 02:30:00"), ("2024-01-01 00:00:00", None)],
        "order_purchase_timestamp order_delivered_customer_date",
    ),
    "clean_orders": Example(
        DIRTY_TABLES, [("a", "shipped"), ("b", "shipped")], "order_id order_status"
    ),
    "clean_items": Example(DIRTY_TABLES, [("a", 1, "p", 0, 0), ("b", 1, "p", 0, -1)]),
    "clean_payments": Example(
        DIRTY_TABLES, [("a", 0), ("a", 0), ("b", 0)], "order_id payment_value"
    ),
    "clean_customers": Example(
        DIRTY_TABLES, [("rio", "VK"), ("", "UNKNOWN")], "customer_city customer_state"
    ),
    "clean_products": Example(
        DIRTY_TABLES, [("uncategorized",), ("",)], "product_category_name"
    ),
    "duplicate_counts": Example(
        DIRTY_TABLES,
        [("order_items", 3, 2, 1), ("payments", 4, 3, 1)],
        where="rows_before > 2",
    ),
}

# Profiling and audit

EXAMPLES["cell_change_log"] = Example(
    DIRTY_TABLES,
    [
        ("orders", "a", "order_id", "trimmed", " a", "a"),
        ("orders", "a", "order_purchase_timestamp", "time_lost", "2024-02-30", None),
        ("orders", "b", "order_status", "trimmed", " shipped", "shipped"),
        ("order_items", "a", "price", "clipped", "-7.00", "0.00"),
        ("order_items", "a", "freight_value", "filled", None, "0.00"),
        ("order_items", "b", "price", "filled", None, "0.00"),
        ("payments", "a", "order_id", "trimmed", "a ", "a"),
        ("payments", "a", "payment_value", "clipped", "-1.00", "0.00"),
        ("payments", "a", "payment_value", "clipped", "-1.00", "0.00"),
        ("payments", "b", "payment_value", "filled", None, "0.00"),
        ("customers", "c", "customer_city", "recased", " Rio", "rio"),
        ("customers", "c", "customer_state", "recased", "vk", "VK"),
        ("customers", None, "customer_city", "trimmed", " ", ""),
        ("customers", None, "customer_state", "filled", None, "UNKNOWN"),
        ("products", "p", "product_category_name", "filled", None, "uncategorized"),
        ("products", "q", "product_category_name", "trimmed", " ", ""),
    ],
)
EXAMPLES["cleaning_audit"] = Example(
    DIRTY_TABLES,
    [
        ("order_items", "price", 3, 0, 2, 0, 1, 100),
        ("order_items", "freight_value", 3, 2, 2, 0, 1, 100),
        ("orders", "order_purchase_timestamp", 2, 0, 2, 1, 0, 0),
        ("customers", "customer_city", 2, 0, 2, 0, 0, None),
    ],
    where="column_name RLIKE 'price|freight|purchase|city'",
)
CATEGORY_LABEL_TABLES = make_shop_tables(
    products=[
        ("p", label) for label in ("b", "b", "🙂", "🙂", " NA", "NA", "", " ", None)
    ]
)
EXAMPLES["null_tokens"] = Example(
    CATEGORY_LABEL_TABLES,
    [("NA", 1, 1), ("(empty)", 1, 1), ("(null)", 1, 0)],
    "token n_missing n_escaped",
)
EXAMPLES["column_profile"] = Example(
    CATEGORY_LABEL_TABLES,
    [
        ("products", "product_category_name", 9, 3, 4, 2, 1, 3, "b", 2),
        ("products", "product_weight_g", 9, 9, 0, 0, None, None, None, 0),
    ],
    where="column_name RLIKE 'category|weight'",
)
EXAMPLES["discover_join_keys"] = Example(
    make_shop_tables(
        items=[(None, 7, f" {letter}") for letter in "abcdefghiZ"]
        + [(None, None, "NA")],
        products=[(letter,) for letter in "abcdefghii "] + [("NA", "7")],
    ),
    [
        ("order_items", "product_id", "products", "product_id", 10, 9, 9, 10, True),
        ("products", "product_id", "order_items", "product_id", 9, 10, 9, 10, True),
        (
            "order_items",
            "item_number",
            "products",
            "product_category_name",
            1,
            1,
            1,
            1,
            True,
        ),
        (
            "products",
            "product_category_name",
            "order_items",
            "item_number",
            1,
            1,
            1,
            10,
            False,
        ),
    ],
)

# Order a and order b's customer each have two rows. Order n has no items, u no payment, e neither.
MISMATCHED_TABLES = make_shop_tables(
    [
        order("a"),
        order("a", note="!"),
        order("b", "twice", bought=None),
        order("x", status="lost"),
    ]
    + [order("n", "stranger"), order("u", None), order("e")],
    [
        item("a", "3"),
        item("a", "1", "q", "2", 2),
        item("b", "0", None),
        item("u"),
        item("x", "?"),
    ],
    [
        payment("a", "10"),
        payment("a", "10.0"),
        payment("a", "-4", "bank", 2),
        payment(None, "7"),
    ]
    + [payment("b", "100", None), payment("n", "1000"), payment("x", "10000")],
    [customer("c"), customer("twice"), customer("twice", "LQ"), customer("idle")],
    [("p", "toys"), ("q", "lamps")],
)
EXAMPLES["revenue_bridge"] = Example(
    MISMATCHED_TABLES,
    [
        (1, "raw", 11123, None),
        (2, "without_repeats", 11113, -10),
        (3, "cleaned", 11117, 4),
        (4, "valid_order", 1110, -10007),
        (5, "with_items", 110, -1000),
        (6, "order_rows", 120, 10),
        (7, "reconciled", 220, 100),
        (8, "dated", 20, -200),
    ],
)
EXAMPLES["paper_trail_report"] = Example(
    MISMATCHED_TABLES,
    [
        ("orders", "rows_rejected", 4),
        ("orders", "invalid_status", 1),
        ("orders", "no_items", 2),
        ("orders", "no_payment", 2),
        ("order_items", "rows_rejected", 2),
        ("order_items", "no_parent_order", 1),
        ("order_items", "parent_dropped", 1),
        ("payments", "rows_rejected", 4),
        ("payments", "duplicate", 1),
        ("payments", "no_parent_order", 2),
        ("payments", "parent_dropped", 1),
        ("order_items.price", "pct_filled", 100),
    ],
    "row_key metric value",
    "value > 0 AND (section = 'rejections' OR metric IN ('rows_rejected', 'pct_filled'))",
)
EXAMPLES["referential_integrity"] = Example(
    MISMATCHED_TABLES,
    [
        ("items_orders", 5, 0, 1, 2, 2, 1, 2),
        ("payments_orders", 6, 1, 1, 2, 2, 1, 2),
        ("orders_customers", 6, 1, 1, 3, 1, 1, 1),
        ("items_products", 5, 1, 0, 4, 0, 0, 0),
    ],
)
EXAMPLES["duplicate_keys"] = Example(
    MISMATCHED_TABLES,
    [("orders", "a", 2, 2, "note"), ("customers", "twice", 2, 2, "customer_state")],
)
EXAMPLES["audit_sample"] = Example(
    MISMATCHED_TABLES, [("a", "lamps", 1, 1, 10), ("b", "unknown", 1, 1, 100)]
)

# Reconciliation

IS_N_OR_U = "order_id IN ('n', 'u')"
EXAMPLES |= {
    "item_totals": Example(
        MISMATCHED_TABLES,
        [("a", 4, 2, 2), ("b", 0, 0, 0), ("u", 1, 0, 1), ("x", 0, 0, 1)],
    ),
    "payment_summary": Example(
        MISMATCHED_TABLES, [("a", 10, "bank"), ("b", 100, None)], "", "order_id < 'n'"
    ),
    "payment_totals": Example(
        MISMATCHED_TABLES, [("a", 10), ("b", 100), ("n", 1000), ("x", 10000)]
    ),
    "payment_type_mode": Example(
        MISMATCHED_TABLES, [("a", "bank"), ("b", None)], "", "order_id < 'n'"
    ),
    "order_dominant_category": Example(
        MISMATCHED_TABLES,
        [("a", "lamps"), ("b", "unknown"), ("u", "toys"), ("x", "toys")],
    ),
    "join_products": Example(
        MISMATCHED_TABLES,
        [(None,), ("lamps",), *[("toys",)] * 3],
        "product_category_name",
    ),
    "join_item_totals": Example(
        MISMATCHED_TABLES, [("n", None), ("u", 1)], "order_id n_items", IS_N_OR_U
    ),
    "join_payments": Example(
        MISMATCHED_TABLES,
        [(None, 1000), (1, None)],
        "total_price total_paid",
        IS_N_OR_U,
    ),
    "join_category": Example(
        MISMATCHED_TABLES, [(None,), ("toys",)], "dominant_category", IS_N_OR_U
    ),
    "join_customers": Example(
        MISMATCHED_TABLES, [(None,), (None,), ("LQ",), *[("VK",)] * 4], "customer_state"
    ),
    "drop_incomplete": Example(MISMATCHED_TABLES, [("a",), ("a",), ("b",)], "order_id"),
    "product_labels": Example(MISMATCHED_TABLES, [("p", "toys"), ("q", "lamps")]),
    "orders_without_items": Example(MISMATCHED_TABLES, [("e",), ("n",)], "order_id"),
    "orders_without_payment": Example(MISMATCHED_TABLES, [("e",), ("u",)], "order_id"),
    "unreconciled_orders": Example(
        MISMATCHED_TABLES,
        [("e", True, True), ("n", True, False), ("u", False, True)],
        "order_id no_items no_payment",
    ),
    "order_price_rollup": Example(
        MISMATCHED_TABLES,
        [("n", None), ("u", 1), ("x", 0)],
        "order_id price",
        "order_id > 'e'",
    ),
    "reconciliation_stats": Example(MISMATCHED_TABLES, [(6, 5, 6, 4, 2, 2, 66.7)]),
    "reconciled_share": Example(MISMATCHED_TABLES, [(6, 4, 66.7)]),
    "monthly_quality_trend": Example(
        MISMATCHED_TABLES,
        [("2024-01", 5, 2, 2, 2, 2, 40), ("none", 1, 0, 0, 0, 1, 100)],
    ),
}
TRANSLATION_TABLES = make_shop_tables(
    [order("a", bought="03/04/2024 10:00:00"), order("a", "b", bought="soon")],
    [
        item("a", product=product_id, number=number)
        for number, product_id in enumerate("pqr")
    ],
    [payment("a", "9")],
    [
        customer("c", "VK", zip_code="01"),
        customer("c", "LQ", zip_code="01"),
        customer("c", "AA"),
    ],
    [("p", "luz"), ("q", "lume"), ("r", "Luz")],
    category_translations=[
        ("luz", "lights"),
        (" luz", "lamps"),
        ("lume", "lamps"),
        ("Luz", " "),
    ],
)
EXAMPLES["reconcile_strict"] = Example(
    TRANSLATION_TABLES,
    [("c", "2024-04-03 10:00:00", 9, "LQ", "lamps")],
    "customer_id order_purchase_timestamp total_paid customer_state dominant_category",
)

# Repairs

EXAMPLES["translate_categories"] = Example(
    TRANSLATION_TABLES,
    [
        ("p", "luz", "lamps", True),
        ("q", "lume", "lamps", True),
        ("r", "Luz", "Luz", False),
    ],
)
EXAMPLES["resolve_key_conflicts"] = Example(
    make_shop_tables(
        [
            order("a", "z", note=" "),
            order("a"),
            order("b", None, note="!"),
            order("b"),
            order(None),
        ]
    ),
    [("a", "z", "", 2), ("b", "c", None, 2)],
    "order_id customer_id note n_candidates",
)
EXAMPLES["parse_mixed_dates"] = Example(
    make_shop_tables(
        [
            order(" a", bought="03/04/2024 10:00:00", delivered="04/13/2024 10:00:00"),
            order("b", bought=" 29.02.2024", delivered="30.02.2024"),
        ]
    ),
    [
        (" a", "2024-04-03 10:00:00", 2, "2024-04-13 10:00:00", 3),
        ("b", "2024-02-29 00:00:00", 5, None, None),
    ],
)
EXAMPLES["match_orphan_payments"] = Example(
    make_shop_tables(
        [order("abc"), order("abd"), order("abx", status="lost")],
        [item("abc", "4", freight="1.01")],
        [payment("ABC", "5"), payment("abx"), payment("a")],
    ),
    [("ABC", "abc", 0, 5, 5.01, True), ("ABC", "abd", 1, 5, None, False)],
)
EXAMPLES["interpolate_values"] = Example(
    make_shop_tables(
        [order("a"), order("undated", bought=None)],
        [
            item("a", price, number=n)
            for n, price in enumerate([None, "-1", "?", None, "1", None])
        ]
        + [item("undated"), item("a", product=None)],
    ),
    [(1, None), (2, 0), (3, 1 / 3), (4, 2 / 3), (5, 1), (6, None)],
    "seq price",
)
CUSTOMER_IDENTITY_TABLES = make_shop_tables(
    [
        order("1", "b"),
        order("1", "d", bought=None),
        order("2", "c", "canceled", "2024-05-05"),
    ]
    + [order("unpaid", "d"), order("3", "stranger")],
    [item(key) for key in ("1", "2", "3", "unpaid")],
    [payment("1", "5"), payment("2", "7"), payment("3")],
    [
        customer("a", "VK", "são-vau", "01", person="x"),
        customer("b", "VK", "sao vau", "01", person="x", contact="y"),
        customer("c", "LQ", "são-vau", "01", contact="y"),
        customer("c", None, None, "01"),
        customer("d", " ", "rio", "02", person="y", contact=" "),
        customer("d", "LQ", "rio", None),
        customer(None, "LQ", "rio", "01", contact=" "),
    ],
)
EXAMPLES["customer_identity_clusters"] = Example(
    CUSTOMER_IDENTITY_TABLES,
    [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)],
)
EXAMPLES["standardize_cities"] = Example(
    CUSTOMER_IDENTITY_TABLES,
    [
        ("VK", "são-vau", "sao vau"),
        ("VK", "sao vau", "sao vau"),
        ("LQ", "são-vau", "são-vau"),
    ],
    "customer_state customer_city standard_city",
    "customer_city LIKE 's%'",
)
EXAMPLES["fill_state_from_zip"] = Example(
    CUSTOMER_IDENTITY_TABLES, [("c", "01", "LQ", 2, 4), ("d", "02", None, 0, 0)]
)
EXAMPLES["customer_master"] = Example(
    CUSTOMER_IDENTITY_TABLES,
    [
        ("a", 3, "VK", "sao vau", "01", 2, 12, "2024-05-05 00:00:00"),
        ("d", 1, "", "rio", "02", 0, 0, None),
    ],
)

# Data quality checks

RECEIVABLES_TABLES = make_shop_tables(
    [
        order("exact", bought="2024-03-01"),
        order("30 days", bought="2024-01-31 23:00:00"),
    ]
    + [order("31 days", bought="2024-01-30"), order("31 days", bought="2024-02-29")]
    + [
        order("undated", bought=None),
        order("over"),
        order("off"),
        order("off", status="canceled"),
    ],
    [
        item(key, "9", "p", "1")
        for key in ("exact", "30 days", "31 days", "undated", "over", "off")
    ],
    [payment("exact", "9.99"), payment("30 days", "9.98"), payment("over", "10.02")],
)
EXAMPLES["receivables_aging"] = Example(
    RECEIVABLES_TABLES, [(0, 0, 1, 0.02), (31, 1, 0, 10), (None, 1, 0, 10)]
)
EXAMPLES["paid_vs_billed"] = Example(
    RECEIVABLES_TABLES,
    [(-0.01, "balanced"), (-0.02, "underpaid"), (0.02, "overpaid")],
    "difference verdict",
)
EXAMPLES["price_outliers"] = Example(
    make_shop_tables(
        items=[
            item("a", price)
            for price in ("0", "0.99", "1", "10", "11", "100", "100.01")
        ]
        + [item("a", price, "rare") for price in ("1", "2", "3", "999")]
    ),
    [(0.99, 10, 6, "low"), (100.01, 10, 6, "high")],
    "price median_price n_prices direction",
)
EXAMPLES["hidden_duplicates"] = Example(
    make_shop_tables(
        items=[
            item("a", "-1", freight="-2"),
            item("a", None, freight="-2"),
            item("b"),
            item("b"),
        ],
        payments=[payment(key, "5") for key in ("a", " a", "a ", None)]
        + [payment(None, "5", " card")],
    ),
    [("order_items", "a", 1, -2), ("payments", "a", 2, 10)],
)
EXAMPLES["order_date_checks"] = Example(
    make_shop_tables(
        [
            order("same day", "c", "delivered", "2024-01-01 10:00:00", "2024-01-01"),
            order("early", delivered="2023-12-31 23:59:59"),
            order(None, status="delivered", bought="soon"),
        ]
    ),
    [
        ("early", "delivered_before_purchase"),
        ("early", "date_without_delivery"),
        (None, "no_purchase_time"),
        (None, "delivered_without_date"),
    ],
    "order_id problem",
)
SENT_AT = {"a": "00:00", "b": "00:00", "c": "10:00", "d": "20:00.5", "larger": "05:00"}
EXAMPLES["resubmitted_orders"] = Example(
    make_shop_tables(
        [order(key, bought=f"2024-01-01 09:{time}") for key, time in SENT_AT.items()],
        [item(key, "4", None) for key in SENT_AT]
        + [item("larger", "4", None, number=2)],
    ),
    [("b", "a", "c", 0, 4), ("c", "b", "c", 600, 4)],
)

# Reporting

SALES_TABLES = make_sales_tables(
    ("01-01", "VK", "toys", 10),
    ("01-07", "VK", "lamps", 10),
    ("01-08", None, "toys", 30),
    ("03-01", None, "toys", 20),
    (None, "LQ", "toys", 0),
)
EXAMPLES["value_drift"] = Example(
    SALES_TABLES,
    [
        (column_name, "2024-03-01", "2024-01-01", 1, 3, distance)
        for column_name, distance in [
            ("order_status", 0),
            ("payment_type", 0),
            ("customer_state", 2 / 3),
            ("dominant_category", 1 / 3),
            ("total_paid", 2 / 3),
        ]
    ],
)
EXAMPLES["revenue_subtotals"] = Example(
    SALES_TABLES,
    [
        ("---", None, None, None, 5, 2, 70),
        ("m--", "2024-01-01", None, None, 3, 1, 50),
        ("m--", "2024-03-01", None, None, 1, 0, 20),
        ("m--", None, None, None, 1, 1, 0),
        ("-sc", None, "VK", "toys", 1, 1, 10),
        ("-sc", None, "VK", "lamps", 1, 1, 10),
        ("-sc", None, "LQ", "toys", 1, 1, 0),
        ("-sc", None, None, "toys", 2, 0, 50),
    ],
    where="grouped_by IN ('---', 'm--', '-sc')",
)
EXAMPLES["category_revenue_allocated"] = Example(
    MISMATCHED_TABLES,
    [("toys", 1, 1, 7.5), ("lamps", 1, 1, 2.5), ("unknown", 1, 1, 100)],
)
CROSSTAB_CELLS = [("LQ", "toys", 0), ("VK", "lamps", 10), ("VK", "toys", 10)]
EXAMPLES |= {
    "monthly_volume": Example(
        SALES_TABLES,
        [("2024-01-01", 3, 50), ("2024-02-01", 0, 0), ("2024-03-01", 1, 20)],
    ),
    "state_daily_volume": Example(
        make_sales_tables(
            ("01-01", "VK", "p", 1), ("01-07", "VK", "p", 2), ("01-08", "LQ", "p", 4)
        ),
        [("VK", 1, 2, 3), ("VK", 0, 0, 2), ("LQ", 0, 0, 0), ("LQ", 1, 4, 4)],
        "customer_state order_count revenue revenue_7d",
        "purchase_date >= '2024-01-07'",
    ),
    "state_category_revenue": Example(SALES_TABLES, CROSSTAB_CELLS),
    "melt_crosstab": Example(SALES_TABLES, [*CROSSTAB_CELLS, ("LQ", "lamps", 0)]),
    "pivot_first_rows": Example(SALES_TABLES, [*CROSSTAB_CELLS, ("LQ", "lamps", 0)]),
    "state_category_pivot": Example(
        SALES_TABLES,
        [("LQ", ["lamps", "toys"], [0, 0]), ("VK", ["lamps", "toys"], [10, 10])],
    ),
    "top_categories_by_state": Example(
        make_sales_tables(
            *(("01-01", "VK", label, 5) for label in "dcba"), ("01-01", "LQ", "a", 0)
        ),
        [
            ("LQ", 1, "a", 0, None),
            *(("VK", rank, label, 5, 0.25) for rank, label in enumerate("abc", 1)),
        ],
    ),
}

# Updates

UPDATE_TABLES = make_shop_tables(
    [
        order("same"),
        order("raised"),
        order("gone", bought="2023-12-31"),
        order("rescued"),
    ],
    [item(key, "5") for key in ("same", "raised", "gone", "rescued", "new")],
    [
        payment("same"),
        payment("raised", "2"),
        payment("gone", "4"),
        payment("new", "8"),
    ],
    order_updates=[
        update(1, "same", "shipped", "01-02"),
        update(2, "new", "shipped", "01-03", bought="2024-03-01"),
        update(4, "gone", "returned", "02-01"),
        update(3, "gone", "shipped", "02-01", "04-01"),
        update(5, "raised", "invoiced", "01-04"),
        *[update(6, "raised", "invoiced", "01-05")] * 2,
    ],
    late_payments=[
        late("same", "1.0", "01-02"),
        late("rescued", "16", "01-03"),
        late("raised", "32", "02-29", 2),
        late("raised", "32", "04-30", 2),
    ],
)
EXAMPLES["upsert_order_updates"] = Example(
    UPDATE_TABLES,
    [("same", 1), ("raised", 6), ("rescued", None), ("new", 2)],
    "order_id update_id",
)
EXAMPLES["reconciled_diff"] = Example(
    UPDATE_TABLES,
    [
        ("raised", "changed", 1, 1, 2, 34, True),
        ("gone", "removed", 1, 0, 4, 0, None),
        ("rescued", "added", 0, 1, 0, 16, None),
        ("new", "added", 0, 1, 0, 8, None),
    ],
)
EXAMPLES["month_end_restatements"] = Example(
    UPDATE_TABLES,
    [
        ("2024-01-01", "2023-12-01", 1, 4, 1, 4),
        ("2024-01-01", "2024-01-01", 3, 19, 3, 19),
        ("2024-02-01", "2023-12-01", 0, 0, -1, -4),
        ("2024-02-01", "2024-01-01", 3, 51, 0, 32),
        ("2024-04-01", "2024-01-01", 3, 51, 0, 0),
        ("2024-04-01", "2024-03-01", 1, 8, 1, 8),
    ],
)
EXAMPLES["order_status_history"] = Example(
    UPDATE_TABLES,
    [
        ("gone", 1, "shipped", "2024-02-01 00:00:00", "2024-02-01 00:00:00", 1),
        ("gone", 2, "returned", "2024-02-01 00:00:00", None, 1),
        ("raised", 1, "invoiced", "2024-01-04 00:00:00", None, 2),
    ],
    where="order_id IN ('gone', 'raised')",
)
EXAMPLES["unpaid_backlog_daily"] = Example(
    UPDATE_TABLES,
    [
        ("2024-01-01", 1, 0, 1, 5),
        ("2024-01-02", 0, 0, 1, 5),
        ("2024-01-03", 0, 1, 0, 0),
    ],
)

# Export file ingestion

ITEM_FILES = delivery(
    "order_items",
    a='\ufeffprice,order_id,product_id,freight_value\n"1,5",o1,"NA",2\n\nshort',
    b="ORDER_ID,price \no2,3",
)
EXAMPLES["csv_scan"] = Example(ITEM_FILES, [("a", 2, "o1", None, None, None, 2)])
EXAMPLES["validate_export_headers"] = Example(
    ITEM_FILES,
    [("", True, 2), ("order_id,product_id,price,freight_value", False, 1)],
    "missing_columns accepted n_records",
)
EXAMPLES["header_variants"] = Example(
    ITEM_FILES,
    [("order_items", "a", 1, True, "item_number", "", True)],
    where="accepted",
)
EXAMPLES["csv_sink"] = Example(
    make_shop_tables([order("NA", "", note=' "a",\r\nb ')]),
    [("NA", None, "shipped", "2024-01-01", None, ' "a",\r\nb ')],
)
EXAMPLES["infer_column_types"] = Example(
    delivery("products", a="i,d,s,e\n" + "1,1,1,\n" * 8 + "1,1.5,x,\nx,x,x,NA"),
    [("i", "long"), ("d", "double"), ("s", "string"), ("e", "string")],
    "column_name inferred_type",
)
EXAMPLES["union_parts"] = Example(
    make_shop_tables([order(" a")] * 2)
    | delivery(
        "orders",
        f="storefront,order_status,order_id,customer_id,order_purchase_timestamp\nweb,x,NA,,",
    ),
    [
        (" a", "shipped", None, None),
        (" a", "shipped", None, None),
        (None, "x", "web", "f"),
    ],
    "order_id order_status storefront file_name",
)
HEADER = "product_id,product_category_name,size,Size,a.b,huge"
EXAMPLES["load_inferred_types"] = Example(
    delivery(
        "products",
        a=f"{HEADER}\np,x,1, +2,1e999,\np,x,1.0,2,1e999,\n"
        f"{HEADER}\nq,x,2.5,NA, 1e999,{2**63}\nshort",
        b="product_id,product_category_name,unused\nr,x,NA",
        rejected="size,other\nlarge,1",
    ),
    [
        ("products", "size", "double", 3, 1, 2, 3.5),
        ("products", "Size", "long", 3, 2, 1, 2),
        ("products", "a.b", "string", 3, 1, 1, None),
        ("products", "huge", "double", 3, 2, 1, 2**63),
        ("products", "unused", "string", 3, 3, 0, None),
    ],
)

# Test data generation

# These IDs map to buckets 0, 9, 10, 20, 29, 30 and 32.
IDS = ("k1135", "k267", "k193", "k97", "k260", "k564", "k870")
BUCKETED_TABLES = make_shop_tables(
    [order(key, key) for key in (*IDS, None)], [item(key) for key in (*IDS, None)]
)
EXAMPLES |= {
    "inject_duplicates": Example(
        BUCKETED_TABLES, list(zip([*IDS, None, *IDS[:2]])), "order_id"
    ),
    "inject_bad_values": Example(
        BUCKETED_TABLES,
        [
            ("p", None, 0),
            ("  p  ", 1, 0),
            *[("p", 1, -5), ("P", 1, 0), ("p", 1, 0)] * 2,
        ],
        "product_id price freight_value",
    ),
    "expand_children": Example(
        BUCKETED_TABLES, [("k564", 1, 1), *(("k870", n, 3) for n in (1, 2, 3))]
    ),
    "derive_dimension": Example(
        BUCKETED_TABLES,
        [("k870", "velodrim", "vk"), ("k97", "velodrim", None)],
        where="customer_id > 'k6' OR customer_id IS NULL",
    ),
}


def plain(value):
    if isinstance(value, Decimal):
        return float(value)
    return str(value) if isinstance(value, date) else value


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name):
        example = EXAMPLES[name]
        result_df = QUERIES[name](
            spark, write_tables(base_dir / name, **example.tables)
        )
        return collect_sorted(result_df.where(example.where), *example.columns.split())

    return run_queries_concurrently(request, run_example)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(name, results):
    actual_rows = (tuple(map(plain, row)) for row in results[name].result())
    assert_same_rows(actual_rows, EXAMPLES[name].rows)
