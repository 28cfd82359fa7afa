"""Number the lines of text files and merge them into CSV records, reading each file in parallel.

Spark's CSV reader cannot split a file across tasks if quoted fields may contain newlines. Here,
each *block* (input split) is first summarized in one row, which gives its final quote state for
both possible initial states: inside and outside quotes. The summaries determine every block's
actual initial state, so each task can merge its own lines. Only records that cross a block
boundary are shuffled.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, concat, expr, left, length, lit, when

from tallyloom.errors import UnreadableSourceError
from tallyloom.functions.csv_text import csv_fields, ends_inside_quotes
from tallyloom.operators.skew import LookupTable

_BLOCK_KEY_COLUMNS = ["file_path", "block"]
_IS_BLANK = "(line_text < '!' AND btrim(line_text, ' \t\r') = '')"

# Start position of the record still open at the end of a block: null if none is open, and
# _STARTED_IN_EARLIER_BLOCK if it began before this block.
_STARTED_IN_EARLIER_BLOCK = -1
_OPEN_RECORD_START_EXPR = """aggregate(turns, bigint({}), (start, turn) ->
    if(start IS NULL, if(turn.opens, turn.place, NULL), if(turn.closes, NULL, start)))"""


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each `line_text` with its `file_path`, `block` and `place` (sequential per block)."""
    lines_df = spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS line_text",
    )
    # Input splits vary with cluster size. Pin them so that every pass sees the same splits.
    pinned_jdf = spark._jsparkSession.createDataFrame(
        lines_df._jdf.rdd(), lines_df._jdf.schema()
    )
    return DataFrame(pinned_jdf, spark)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of a file or folder as `file_path`, a 1-based `line_no` and `line_text`.

    Lines end with LF or CRLF.
    """
    lines_df = _scan_lines(spark, path)
    lines_before = (
        "sum(count(*)) OVER (PARTITION BY file_path ORDER BY block) - count(*)"
    )
    offsets_df = lines_df.groupBy(*_BLOCK_KEY_COLUMNS).agg(
        expr(f"{lines_before} + 1 - min(place) AS shift")
    )
    text = _strip_carriage_return(col("line_text")).alias("line_text")
    joined_df = LookupTable(offsets_df, _BLOCK_KEY_COLUMNS).attach(lines_df)
    return joined_df.select("file_path", expr("place + shift AS line_no"), text)


def read_records(spark: SparkSession, path: str) -> tuple[Row | None, DataFrame]:
    """Return the header row of one file, if any, and a DataFrame of all non-blank CSV records.

    Each record has a `file_path`, an `is_header` flag, its raw text in `record`, and its parsed
    `fields`, which are null if the quoting is invalid.

    Raises:
        UnreadableSourceError: A file ends inside a quoted field.
    """
    lines_df = _scan_lines(spark, path)
    blocks = sorted(_summarize_blocks(lines_df).collect())
    cross_block_spans = list(_find_cross_block_spans(blocks))
    header_positions = {
        block.file_path: block.filled
        for block in blocks[::-1]
        if block.filled is not None
    }
    records_df = lines_df
    if any(block.has_opening for block in blocks):
        records_df = _merge_lines_within_blocks(lines_df, cross_block_spans)
    if cross_block_spans:
        records_df = records_df.unionByName(
            _merge_lines_across_blocks(lines_df, cross_block_spans)
        )
    parsed_lines_df, parsed_df = (
        _parse_records(df, header_positions.values()) for df in (lines_df, records_df)
    )
    header_row = parsed_lines_df.where("is_header").first()
    if header_row and header_row.fields is None:
        header_row = parsed_df.where("is_header").first()
    return header_row, parsed_df


def _parse_records(records_df: DataFrame, header_positions: Iterable[int]) -> DataFrame:
    positions_sql = ", ".join(map(str, [-1, *header_positions]))
    return (
        records_df.where(f"NOT {_IS_BLANK}")
        .withColumn("record", _strip_carriage_return(col("line_text")))
        .selectExpr("file_path", f"place IN ({positions_sql}) AS is_header", "record")
        .withColumn("fields", csv_fields(col("record")))
    )


def _strip_carriage_return(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def _quote_transitions() -> Mapping[str, Column]:
    """Return flags for how a line changes the quote state.

    `opens` is true if the line ends inside quotes when it starts outside; `closes` is the reverse.
    """
    text = col("line_text")
    return {
        "opens": text.contains('"') & ends_inside_quotes(text),
        "closes": text.contains('"') & ~ends_inside_quotes(concat(lit('"'), text)),
    }


def _summarize_blocks(lines_df: DataFrame) -> DataFrame:
    """Summarize line positions and quote states in one row per block, roughly one per scan task."""
    agg_exprs = {
        "first": "min(place)",
        "last": "max(place)",
        "filled": f"min(place) FILTER (WHERE NOT {_IS_BLANK})",
        "closing": "min(place) FILTER (WHERE closes)",
        "has_opening": "any(opens)",
    }
    transitions = "sort_array(collect_list((place, opens, closes)) FILTER (WHERE opens OR closes))"
    return (
        lines_df.withColumns(_quote_transitions())
        .groupBy(*_BLOCK_KEY_COLUMNS)
        .agg(
            *(
                expr(sql).alias(name)
                for name, sql in (agg_exprs | {"turns": transitions}).items()
            )
        )
        .withColumn("open_from_outside", expr(_OPEN_RECORD_START_EXPR.format("NULL")))
        .withColumn(
            "open_from_inside",
            expr(_OPEN_RECORD_START_EXPR.format(_STARTED_IN_EARLIER_BLOCK)),
        )
        .drop("turns")
    )


def _find_cross_block_spans(blocks: Sequence[Row]) -> Iterator[Row]:
    """Yield the per-block line ranges, `first` to `last`, of records crossing a block boundary."""
    for file_path, file_blocks in groupby(blocks, lambda block: block.file_path):
        record_start, lines_before = None, 0
        for block in file_blocks:
            block_key = {"file_path": file_path, "block": block.block}
            start = block.open_from_outside
            if record_start is not None:
                start = block.open_from_inside
                end = (
                    block.last if start == _STARTED_IN_EARLIER_BLOCK else block.closing
                )
                yield Row(**block_key, first=block.first, last=end, record=record_start)
            if (
                start != _STARTED_IN_EARLIER_BLOCK
                and (record_start := start) is not None
            ):
                line_no = lines_before + start - block.first + 1
                yield Row(
                    **block_key, first=start, last=block.last, record=record_start
                )
            lines_before += block.last - block.first + 1
        if record_start is not None:
            reason = f"a quote in line {line_no} is never closed in {file_path}"
            raise UnreadableSourceError(file_path.rpartition("/")[2], reason)


def _merge_lines_within_blocks(
    lines_df: DataFrame, cross_block_spans: Sequence[Row]
) -> DataFrame:
    """Assemble the records contained in a single block, each with the `place` of its first line."""
    span_bounds = np.sort(
        [pos for span in cross_block_spans for pos in (span.first, span.last + 1)]
    )

    # Nested so that it is pickled by value and executors do not need this package installed.
    def merge_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            is_within_block = (
                np.searchsorted(span_bounds, batch["place"], "right") % 2 == 0
            )
            rows = pa.concat_batches([*pending, batch.filter(is_within_block)])
            opens = np.array(rows["opens"])
            closes = np.array(rows["closes"])
            quote_toggles = np.zeros(len(rows), bool)
            in_quotes = False
            for i in np.flatnonzero(opens | closes):
                quote_toggles[i] = closes[i] if in_quotes else opens[i]
                in_quotes ^= quote_toggles[i]
            offsets = np.append(
                0, np.flatnonzero(~np.logical_xor.accumulate(quote_toggles)) + 1
            )
            pending = [rows[offsets[-1] :]]
            records = pc.binary_join(
                pa.ListArray.from_arrays(offsets, rows["line_text"]), "\n"
            )
            record_starts = rows.select(["file_path", "place"]).take(offsets[:-1])
            yield record_starts.append_column("line_text", records)

    schema = "file_path string, place long, line_text string"
    return (
        lines_df.drop("block")
        .withColumns(_quote_transitions())
        .mapInArrow(merge_lines, schema)
    )


def _merge_lines_across_blocks(
    lines_df: DataFrame, cross_block_spans: Sequence[Row]
) -> DataFrame:
    spans_df = lines_df.sparkSession.createDataFrame(cross_block_spans)
    return (
        lines_df.join(broadcast(spans_df), _BLOCK_KEY_COLUMNS)
        .where("place BETWEEN first AND last")
        .groupBy("file_path", col("record").alias("place"))
        .agg(
            expr(
                "listagg(line_text, chr(10)) WITHIN GROUP (ORDER BY place) AS line_text"
            )
        )
    )
