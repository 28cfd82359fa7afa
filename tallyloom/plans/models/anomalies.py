"""Rank reconciled orders by their deviation from the baseline for their category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, greatest, lit

from tallyloom.functions.numbers import blend_estimates
from tallyloom.operators.aggregates import get_most_complete_rows
from tallyloom.operators.ordered import OrderedGroups, RunningSum
from tallyloom.operators.skew import LookupTable
from tallyloom.plans.reconciliation.rollups import sum_payments, summarize_baskets
from tallyloom.sources.catalog import (
    DELIVERED_AT,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PURCHASED_AT,
)
from tallyloom.sources.exports import load_sources
from tallyloom.storage.scratch import materialize

# Maps each feature to its SQL expression and minimum scale. Without this floor, a one-cent
# difference would have an infinite z-score when nearly all orders are paid exactly. `asinh` is a
# log-like transform that also handles zero and negative amounts.
ANOMALY_FEATURES = {
    "order_value": ("asinh(total_paid)", 0.25),
    "unit_price": ("asinh(total_price / greatest(n_items, 1))", 0.25),
    "unit_freight": ("asinh(total_freight / greatest(n_items, 1))", 0.25),
    "item_count": ("asinh(n_items)", 0.5),
    "paid_vs_billed": ("asinh(total_paid) - asinh(total_price + total_freight)", 0.2),
    "delivery_time": ("double(delivery_days)", 2.0),
}

# Prior weight, in orders, for shrinking each category baseline towards the global baseline.
PRIOR_ORDERS = 30
REVIEW_THRESHOLD = 6.0

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def fit_baselines(orders: DataFrame) -> DataFrame:
    """Compute each feature's quartiles per category, plus a global row flagged `is_general`.

    Unlike the mean and standard deviation, quartiles are robust to the outliers being detected.
    """
    quartile_exprs = (
        f"percentile_approx({feature_expr}, array(0.25, 0.5, 0.75), 1000) AS {name}"
        for name, (feature_expr, _) in ANOMALY_FEATURES.items()
    )
    return orders.rollup("dominant_category").agg(
        expr(f"struct({', '.join(quartile_exprs)}) AS norm"),
        expr("grouping(dominant_category) = 1 AS is_general"),
        expr(f"count(*) / (count(*) + {PRIOR_ORDERS}) AS trust"),
    )


def with_anomaly_score(orders: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add `anomaly_score`, the L2 norm of an order's robust z-scores, and its `main_reason`."""
    category_baselines = baselines.where("NOT is_general").drop("is_general")
    global_baseline = baselines.where("is_general").select("norm").scalar()
    z_scores = {}
    for name, (feature_expr, min_scale) in ANOMALY_FEATURES.items():
        q1, median, q3 = (
            blend_estimates(
                col(f"norm.{name}")[i], col(f"general.{name}")[i], col("trust")
            )
            for i in range(3)
        )
        scale = greatest((q3 - q1) / _NORMAL_IQR, lit(min_scale))
        z_scores[name] = coalesce(F.abs(expr(feature_expr) - median) / scale, lit(0))
    sum_of_squares = " + ".join(f"pow({name}, 2)" for name in ANOMALY_FEATURES)
    reasons = ", ".join(
        f"struct({name} AS z, '{name}' AS name)" for name in ANOMALY_FEATURES
    )
    return (
        LookupTable(category_baselines, "dominant_category")
        .attach(orders)
        .withColumn("general", global_baseline)
        .withColumns(z_scores)
        .selectExpr(
            *orders.columns,
            f"sqrt({sum_of_squares}) AS anomaly_score",
            f"greatest({reasons}).name AS main_reason",
        )
    )


def score_order_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per reconciled order with its anomaly score and review rank.

    The score combines amounts, item count, the gap between paid and billed, and delivery time.
    `main_reason` is the feature with the largest absolute z-score, and `needs_review` flags scores
    that are very unlikely to result from normal variation.
    """
    orders, items, payments, products = load_sources(
        spark, folder, ORDERS, ORDER_ITEMS, PAYMENTS, PRODUCTS
    )
    order_facts = materialize(
        get_most_complete_rows(orders.rows, "order_id")
        .selectExpr(
            "order_id", f"datediff({DELIVERED_AT}, {PURCHASED_AT}) AS delivery_days"
        )
        .join(summarize_baskets(items, products.rows), "order_id")
        .join(sum_payments(payments.rows), "order_id")
    )
    scored_orders = with_anomaly_score(
        order_facts, materialize(fit_baselines(order_facts))
    )
    return (
        OrderedGroups.of(scored_orders, [], [desc("anomaly_score"), "order_id"])
        .scan(review_rank=RunningSum("1"))
        .rows()
        .selectExpr(
            "order_id",
            "review_rank",
            "anomaly_score",
            f"anomaly_score >= {REVIEW_THRESHOLD} AS needs_review",
            "main_reason",
            *order_facts.columns[1:],
        )
    )
