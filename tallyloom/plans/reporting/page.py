"""Render report metrics as Markdown for readers unfamiliar with the underlying tables."""

import re
from collections.abc import Iterable, Iterator, Mapping
from decimal import Decimal
from itertools import chain, groupby

from pyspark.sql import DataFrame, Row

# Display labels for the counters in the first two sections.
SOURCE_VOLUME_LABELS = {
    "orders_in": "Orders",
    "order_items_in": "Order items",
    "payments_in": "Payments",
}
OUTCOME_LABELS = {
    "orders_after_join": "Rows in the reconciled table",
    "orders_dropped_no_items": "Orders left out for having no items",
    "orders_dropped_no_payment": "Orders left out for having no payment",
    "pct_reconciled": "Reconciled rows per 100 orders",
}

_MONTHLY_LABELS = {"order_count": "Orders", "revenue": "Revenue"}

# Metrics displayed with two decimal places.
_DECIMAL_METRICS = ("revenue", "pct_filled")


def render_page(metrics_df: DataFrame) -> Iterator[str]:
    """Yield the report's Markdown lines from a stored metrics table."""
    # Safe to collect: seven metrics plus two per month. The crosstab is streamed separately.
    summary_rows = metrics_df.where("section != 'state_category'").collect()
    counters = {
        row.metric: row.value for row in summary_rows if row.section != "monthly"
    }

    yield "# Data-quality report"
    yield from render_heading(
        "Source volumes", "Rows left in each export after cleaning."
    )
    yield from _render_counter_table(SOURCE_VOLUME_LABELS, counters)
    yield from render_heading(
        "Outcome", "An order without items and payment counts under both causes."
    )
    yield from _render_counter_table(OUTCOME_LABELS, counters)
    yield from render_heading(
        "Orders and revenue by month", "Orders without a date are not shown."
    )
    yield from render_metric_table(summary_rows, "monthly", "Month", _MONTHLY_LABELS)
    yield from render_heading(
        "Revenue by category and state", "The first states in alphabetical order."
    )
    yield from _render_crosstab(metrics_df.where("section = 'state_category'"))


def _render_crosstab(cells: DataFrame) -> Iterator[str]:
    """Render a category-by-state table, streaming rows because the category count is unbounded."""
    states = sorted(row.row_key for row in cells.select("row_key").distinct().collect())
    sorted_cells = cells.orderBy("metric", "row_key").toLocalIterator()
    by_category = groupby(sorted_cells, lambda cell: cell.metric)
    rows = (
        [category, *(f"{cell.value:,}" for cell in group)]
        for category, group in by_category
    )
    return _table(["Category", *states], rows)


def render_heading(title: str, description: str) -> list[str]:
    """Return the Markdown lines for a section heading and its description."""
    return ["", f"## {title}", "", description, ""]


def render_metric_table(
    metrics: Iterable[Row], section: str, key_header: str, labels: Mapping[str, str]
) -> Iterator[str]:
    """Render a section as a table with one row per `row_key` and one column per `labels` metric."""
    values = {
        (row.row_key, row.metric): row.value
        for row in metrics
        if row.section == section
    }
    keys = sorted({key for key, _ in values})
    rows = (
        [key, *(_format_number(name, values[key, name]) for name in labels)]
        for key in keys
    )
    return _table([key_header, *labels.values()], rows)


def _format_number(metric: str, value: Decimal | None) -> str:
    if value is None:
        return "-"
    return f"{value if metric in _DECIMAL_METRICS else value.normalize():,f}"


def _render_counter_table(
    labels: Mapping[str, str], counters: Mapping[str, Decimal]
) -> Iterator[str]:
    rows = (
        [label, _format_number(name, counters[name])] for name, label in labels.items()
    )
    return _table(["Figure", "Value"], rows)


def _table(header: list[str], rows: Iterable[list[str]]) -> Iterator[str]:
    alignment = ["---", *["---:"] * (len(header) - 1)]
    for row in chain([header, alignment], rows):
        yield f"| {' | '.join(map(_escape_cell, row))} |"


def _escape_cell(text: str) -> str:
    """Escape Markdown so that labels from the data cannot break the table or inject markup."""
    return re.sub(r"[\\|<\[`*]", r"\\\g<0>", " ".join(text.split())) or "(blank)"
