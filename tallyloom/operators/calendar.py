"""Fill missing periods in time series with zeros."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallyloom.operators.aggregates import sum_by_key
from tallyloom.session import shuffle_partitions
from tallyloom.storage.scratch import materialize

# SQL expressions per unit: the number of steps in a date range and the date at a given step.
_UNITS = {
    "day": ("datediff(_span.last, _span.first)", "date_add(_span.first, _step)"),
    "month": (
        "int(months_between(_span.last, _span.first))",
        "add_months(_span.first, _step)",
    ),
}
_BLOCK_STEPS = 1024


def fill_calendar(
    df: DataFrame, date_col: str, unit: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a row of zeros for each missing period between the first and last date.

    Args:
        df: Totals by period. Every column other than `date_col` and `by` is a measure, and rows for
            the same period are summed.
        date_col: The column holding the first day of the period. Must not contain nulls.
        unit: "day" or "month".
        by: Grouping columns that identify each series. All series get the same date range.
    """
    n_steps_expr, date_expr = _UNITS[unit]
    df = materialize(df)
    date_range_df = df.selectExpr(
        f"struct(min({date_col}) AS first, max({date_col}) AS last) AS _span"
    )
    if by:
        date_range_df = (
            df.select(*by).distinct().withColumn("_span", date_range_df.scalar())
        )
    # A single outlier date makes every series long, so generate the periods in blocks.
    blocks_df = date_range_df.selectExpr(
        "*", f"explode(sequence(0, {n_steps_expr}, {_BLOCK_STEPS})) AS _start"
    )
    block_steps_expr = (
        f"sequence(_start, least(_start + {_BLOCK_STEPS - 1}, {n_steps_expr}))"
    )
    calendar_df = (
        blocks_df.repartition(shuffle_partitions(df.sparkSession), *by, "_start")
        .selectExpr("*", f"explode({block_steps_expr}) AS _step")
        .selectExpr(*by, f"{date_expr} AS {date_col}")
    )
    return sum_by_key([*by, date_col], df, calendar_df)
