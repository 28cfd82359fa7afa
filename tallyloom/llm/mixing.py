"""Upsample and downsample documents so that each source makes up a target share of the corpus.

    sources = compute_source_sizes(docs).join(weights, "source")
    mixed = mix(docs, compute_sampling_rates(sources))

The documents are read twice, and only one row per source and task is shuffled.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    conv,
    count_if,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    md5,
    struct,
    substring,
    when,
)

from tallyloom.functions.numbers import sum_counts
from tallyloom.llm.tasks import apply_in_chunks
from tallyloom.llm.texts import Words, sanitize_text
from tallyloom.operators.ordered import OrderedGroups, RunningSum
from tallyloom.operators.skew import LookupTable
from tallyloom.storage.scratch import materialize


def word_count() -> Column:
    """Count the words in `text`, split on ASCII whitespace. Null text counts as 0."""
    return apply_in_chunks(
        lambda texts: np.diff(Words.of(texts).offsets), sanitize_text(), "long"
    )


def compute_source_sizes(docs: DataFrame, size: Column | None = None) -> DataFrame:
    """Sum `size` (word count by default) as `source_size` for each `source`, including null."""
    doc_sizes = docs.select(
        "source", (word_count() if size is None else size).alias("size")
    )
    return materialize(
        doc_sizes.groupBy("source").agg(sum_counts("size").alias("source_size"))
    )


def assign_round_robin_weights(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Add `weight` by cycling through `weights`, with sources sorted by code point, nulls last."""
    sorted_sources = OrderedGroups.of(sources, [], [asc_nulls_last("source")])
    weight_index = expr(f"int((number - 1) % {len(weights)})")
    weight = get(lit([float(weight) for weight in weights]), weight_index)
    return (
        sorted_sources.scan(number=RunningSum("1"))
        .rows()
        .withColumn("weight", weight)
        .drop("number")
    )


def compute_sampling_rates(
    sources: DataFrame, scale: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Return each `source` and `source_size` with its `target` size and sampling `rate`.

    A budget of `scale` times the total size is allocated in proportion to `weight`. Each target is
    capped at `max_rate` times the source's size; the excess is redistributed to uncapped sources, or
    discarded if none remain. Empty sources and those without a positive weight get target and rate 0.
    """
    sources = materialize(
        sources.selectExpr(
            "source", "source_size", "greatest(double(weight), 0) AS weight"
        )
    )
    size = col("source_size")
    weight = col("weight")
    budget = scale * (sources.agg(F.sum(size)).first()[0] or 0)

    # Water-filling: raising the size per unit weight caps more sources, whose excess raises it again.
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = size * max_rate <= weight * size_per_weight
        n_capped, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, size)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        size_per_weight = (budget - max_rate * (capped_size or 0)) / uncapped_weight
        prev_n_capped = n_capped

    rate = when(
        size > 0, least(weight * size_per_weight / size, lit(max_rate))
    ).otherwise(0.0)
    target = least(weight * size_per_weight, size * max_rate)
    return sources.select("source", size, target.alias("target"), rate.alias("rate"))


def plan_mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Return each row as a `doc` struct with its `source_size`, `target`, `rate` and `copies`.

    `copies` is the integer part of the rate, plus one with probability equal to its fractional part.
    Sampling hashes the seed and `doc_id`, so it is deterministic across reruns and duplicate rows. A
    null id is treated as empty text. Sources missing from `rates` get zero copies.
    """
    join_key = expr("to_json(array(string(source))) AS key")
    rate_lookup = LookupTable(
        rates.select(join_key, "source_size", "target", "rate"), "key"
    )
    digest = md5(concat_ws(":", lit(str(seed)), "doc.doc_id"))
    uniform_draw = conv(substring(digest, 1, 13), 16, 10).cast("double") / 16**13
    copies = floor("rate") + (uniform_draw < col("rate") - floor("rate")).cast("long")
    docs_with_rates = rate_lookup.attach(
        docs.select(struct("*").alias("doc"), join_key)
    ).drop("key")
    return docs_with_rates.withColumn("copies", coalesce(copies, lit(0)))


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample `docs`, emitting each row unchanged as many times as `plan_mix` specifies."""
    copies = explode(expr("array_repeat(0, int(copies))"))
    return plan_mix(docs, rates, seed).select("doc", copies).select("doc.*")
