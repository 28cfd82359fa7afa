"""One-page audit report that shows a shop owner what was read, corrected and rejected."""

from collections.abc import Iterator
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, when

from tallyloom.functions.numbers import percentage
from tallyloom.operators.aggregates import union_by_name
from tallyloom.plans.audit.changes import cleaning_audit
from tallyloom.plans.audit.rejections import REASON_DESCRIPTIONS, count_rejections
from tallyloom.plans.reporting.page import (
    render_metric_table,
    render_heading,
    render_page,
)
from tallyloom.plans.reporting.report import figures_of_exports, section
from tallyloom.session import run_concurrently
from tallyloom.sources.exports import read_exports
from tallyloom.storage.files import write_lines
from tallyloom.storage.publish import publish
from tallyloom.storage.scratch import new_scratch_path, workspace

ROW_COUNT_LABELS = {
    "rows_before": "Exported",
    "rows_after": "After cleaning",
    "rows_rejected": "Rejected",
    "rows_used": "Used",
}
NULL_METRICS = {
    "nulls_before": "Missing before",
    "nulls_after": "Missing after",
    "nulls_filled": "Filled",
    "pct_filled": "Filled, in %",
}


def paper_trail_report(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the quality report, extended with row counts, filled nulls and rejected rows.

    Overwrites `paper_trail.md` and `paper_trail_figures.parquet` in `output`, and returns the
    metrics of the three added sections: 'rows', 'nulls' and 'rejections'.
    """
    output = output or new_scratch_path(spark, "paper-trail")
    with workspace(spark) as store:
        steps = [
            lambda: store(cleaning_audit(spark, folder)),
            lambda: store(count_rejections(read_exports(spark, folder))),
            partial(figures_of_exports, spark, folder, store),
        ]
        audit, rejections, quality = run_concurrently(spark, steps)
        metrics = publish(
            _build_audit_metrics(audit, rejections),
            f"{output}/paper_trail_figures.parquet",
        )
        lines = chain(render_page(store(quality)), _render_audit_report(metrics))
        write_lines(spark, f"{output}/paper_trail.md", lines)
    return metrics


def _build_audit_metrics(audit: DataFrame, rejections: DataFrame) -> DataFrame:
    source = col("source_name")
    source_counts = audit.select(source, "rows_before", "rows_after").distinct()
    row_counts = source_counts.join(rejections, "source_name")
    row_counts = row_counts.withColumn("rows_used", expr("rows_before - rows_rejected"))
    total_nulls = expr("nulls_filled + nulls_after")
    pct_filled = when(
        total_nulls > 0, percentage(col("nulls_filled"), total_nulls, decimals=2)
    )
    column = concat_ws(".", source, "column_name")
    return union_by_name(
        [
            section("rows", row_counts, source, list(ROW_COUNT_LABELS)),
            section(
                "nulls",
                audit.withColumn("pct_filled", pct_filled),
                column,
                list(NULL_METRICS),
            ),
            section("rejections", rejections, source, list(REASON_DESCRIPTIONS)),
        ]
    )


def _render_audit_report(metrics: DataFrame) -> Iterator[str]:
    # Safe to collect: there are only a few metrics per source and column.
    rows = metrics.collect()
    yield from render_heading(
        "Rows", "A row is used unless it is rejected for one of the reasons below."
    )
    yield from render_metric_table(rows, "rows", "Source", ROW_COUNT_LABELS)
    yield from render_heading(
        "Missing values", "Cleaning fills them in with 0 or with a label."
    )
    yield from render_metric_table(rows, "nulls", "Column", NULL_METRICS)
    yield from render_heading(
        "Rejected rows", "An order without items and payment is under both reasons."
    )
    yield from render_metric_table(
        rows, "rejections", "Source", {name: name for name in REASON_DESCRIPTIONS}
    )
    yield ""
    yield from (
        f"- **{reason}**: {description}"
        for reason, description in REASON_DESCRIPTIONS.items()
    )
