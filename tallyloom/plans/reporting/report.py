"""Build the data quality report as a metrics table and a Markdown page."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, explode, lit

from tallyloom.functions.times import month_label, month_start
from tallyloom.operators.aggregates import union_by_name, sum_by_key
from tallyloom.operators.calendar import fill_calendar
from tallyloom.plans.reconciliation.outcome import compute_stats_from_child_counts
from tallyloom.plans.reconciliation.rollups import summarize_baskets_with_counts
from tallyloom.plans.reporting.page import (
    OUTCOME_LABELS,
    SOURCE_VOLUME_LABELS,
    render_page,
)
from tallyloom.plans.reporting.revenue import state_category_revenue
from tallyloom.plans.reporting.sales import build_sales, aggregate_sales_by
from tallyloom.session import run_concurrently
from tallyloom.sources.catalog import PURCHASED_AT, SOURCES
from tallyloom.sources.exports import load_sources
from tallyloom.storage.files import write_lines
from tallyloom.storage.publish import publish
from tallyloom.storage.scratch import Store, materialize, new_scratch_path, workspace

MAX_REPORTED_STATES = 10


def get_crosstab_preview(
    revenue: DataFrame, states: int = MAX_REPORTED_STATES
) -> DataFrame:
    """Return long-format crosstab cells for the first `states` states in alphabetical order.

    Includes every category found in any state. `revenue` has the schema of
    `state_category_revenue` and is scanned multiple times.
    """
    state_rows = (
        revenue.select("customer_state")
        .distinct()
        .orderBy("customer_state")
        .take(states)
    )
    selected_states = lit([row.customer_state for row in state_rows]).cast(
        "array<string>"
    )
    selected_revenue = revenue.where(
        array_contains(selected_states, col("customer_state"))
    )
    grid = revenue.select("dominant_category").distinct()
    grid = grid.withColumn("customer_state", explode(selected_states))
    return sum_by_key(["customer_state", "dominant_category"], selected_revenue, grid)


def section(name: str, df: DataFrame, row_key: Column, metrics: list[str]) -> DataFrame:
    """Unpivot the `metrics` columns into metric/value rows for the report section `name`."""
    stack_args = ", ".join(
        f"'{metric}', CAST({metric} AS DECIMAL(38, 2))" for metric in metrics
    )
    return df.withColumn("row_key", row_key).selectExpr(
        f"'{name}' AS section",
        "row_key",
        f"stack({len(metrics)}, {stack_args}) AS (metric, value)",
    )


def report_figures(counters: DataFrame, sales: DataFrame) -> DataFrame:
    """Build the four report sections as rows of `section`, `row_key`, `metric` and `value`."""
    month = month_start(col(PURCHASED_AT)).alias("month")
    volumes = aggregate_sales_by(sales, month, "customer_state", "dominant_category")
    counters, volumes = run_concurrently(
        sales.sparkSession,
        [partial(materialize, counters), partial(materialize, volumes)],
    )
    measures = ["order_count", "revenue"]
    monthly_sales = fill_calendar(
        volumes.select("month", *measures).dropna(), "month", "month"
    )
    revenue = volumes.selectExpr(
        "customer_state", "dominant_category", "revenue AS total_paid"
    )
    cells = get_crosstab_preview(revenue.dropna()).toDF("row_key", "metric", "value")
    return union_by_name(
        [
            section("source_volumes", counters, lit("all"), list(SOURCE_VOLUME_LABELS)),
            section("outcome", counters, lit("all"), list(OUTCOME_LABELS)),
            section("monthly", monthly_sales, month_label(col("month")), measures),
            cells.withColumn("section", lit("state_category")),
        ]
    )


def write_report(metrics: DataFrame, output: str) -> DataFrame:
    """Replace `report.md` and `report_figures.parquet` in `output`, and return the figures."""
    metrics = publish(metrics, f"{output}/report_figures.parquet")
    write_lines(metrics.sparkSession, f"{output}/report.md", render_page(metrics))
    return metrics


def figures_of_exports(spark: SparkSession, folder: str, store: Store) -> DataFrame:
    """Compute `report_figures` from the exports without building the reconciled table."""
    orders, items, payments, customers, products = load_sources(spark, folder, *SOURCES)
    baskets = summarize_baskets_with_counts(items, products.rows).select(
        "order_id", "item_rows", "dominant_category"
    )
    payment_totals = payments.rows.groupBy("order_id").agg(
        count("*").alias("payment_rows"), F.sum("payment_value").alias("total_paid")
    )
    # Counters and revenue share this summary, so the two largest exports are only cleaned once.
    facts = store(baskets.join(payment_totals, "order_id", "full"))
    sales = build_sales(orders, facts.dropna(), customers)
    return report_figures(
        compute_stats_from_child_counts(orders, facts, customers), sales
    )


def quality_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the report: source volumes, outcome, monthly series and a crosstab preview."""
    output = output or new_scratch_path(spark, "report")
    with workspace(spark) as store:
        return write_report(figures_of_exports(spark, folder, store), output)


def pivot_first_rows(
    spark: SparkSession, folder: str, states: int = MAX_REPORTED_STATES
) -> DataFrame:
    """Preview the revenue crosstab in long format for the first `states` states by name."""
    return get_crosstab_preview(
        materialize(state_category_revenue(spark, folder)), states
    )
