"""Pivot and unpivot between long and wide format, using labels that come from the data.

Unlike column names, labels may be empty, contain any character or differ only in case. Each pivoted
column therefore stores its original label in its metadata, which Parquet files preserve.
"""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
)

from tallyloom.errors import TooManyColumnsError
from tallyloom.functions.text import quoted

_LABEL = "label"
_CELL_TYPE = "decimal(38,2)"


def crosstab(df: DataFrame, row_key: str, label_col: str, amount_col: str) -> DataFrame:
    """Pivot to one row per `row_key` and one column of summed amounts per non-null label.

    Empty cells are 0. `df` is scanned twice. Raises `TooManyColumnsError` if the number of labels
    exceeds `spark.sql.pivotMaxValues`.
    """
    limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    labels = sorted(
        row[0] for row in df.select(label_col).dropna().distinct().take(limit + 1)
    )
    if len(labels) > limit:
        raise TooManyColumnsError(
            f"{label_col} has over {limit} values; use the long form instead"
        )
    if not labels:
        return df.select(row_key).distinct()

    # Pivot on label positions so that Spark never has to resolve the labels as column names.
    positions = list(range(1, len(labels) + 1))
    wide_df = (
        df.withColumn(label_col, array_position(lit(labels), col(label_col)))
        .groupBy(row_key)
        .pivot(label_col, positions)
        .sum(amount_col)
    )
    cells = (
        expr(f"CAST(coalesce(`{position}`, 0) AS {_CELL_TYPE})").alias(
            name, metadata={_LABEL: label}
        )
        for position, label, name in zip(
            positions, labels, _generate_column_names(labels, reserved=row_key)
        )
    )
    return wide_df.select(row_key, *cells)


def _generate_column_names(labels: Iterable[str], reserved: str) -> Iterable[str]:
    used_names = {reserved.casefold()}
    for label in labels:
        name = re.sub(r"\W", "_", label) or "blank"
        while name.casefold() in used_names:
            name += f"_{len(used_names)}"
        used_names.add(name.casefold())
        yield name


def pack_crosstab(wide_df: DataFrame) -> tuple[Column, Column]:
    """Return a crosstab's labels and cell values as two array columns, in column order."""
    fields = [field for field in wide_df.schema if _LABEL in field.metadata]
    labels = lit([field.metadata[_LABEL] for field in fields])
    cells = array(*(quoted(field.name) for field in fields))
    return labels.cast("array<string>"), cells.cast(f"array<{_CELL_TYPE}>")


def melt(
    wide_df: DataFrame, row_key: str, label_col: str, amount_col: str
) -> DataFrame:
    """Unpivot a crosstab to one row per cell, restoring each column's original label."""
    return wide_df.select(
        row_key,
        explode(map_from_arrays(*pack_crosstab(wide_df))).alias(label_col, amount_col),
    )
