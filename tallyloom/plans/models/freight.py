"""Estimate freight from chargeable weight and destination, mirroring carrier pricing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expm1,
    expr,
    greatest,
    isnotnull,
    least,
    log1p,
)

from tallyloom.functions.hashing import in_holdout
from tallyloom.functions.numbers import blend_estimates
from tallyloom.operators.skew import LookupTable
from tallyloom.plans.repairs.customers import HAS_NO_STATE
from tallyloom.sources.catalog import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tallyloom.sources.exports import load_sources, read_cleaned_with_duplicates
from tallyloom.sources.spec import MoneyRule
from tallyloom.storage.scratch import materialize

ITEMS_WITH_NULLABLE_FREIGHT = ORDER_ITEMS.with_rules(freight_value=MoneyRule())

# Volumetric weight divisor: carriers bill bulky items at 1 kg per 6,000 cubic centimetres.
CUBIC_CM_PER_KG = 6000

# Prior weight, in items, for shrinking each state's estimate towards the global estimate.
PRIOR_ITEMS = 20


def _load_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Load the cleaned items with their `known_freight`, chargeable `kilograms` and `state`."""
    items, orders = load_sources(spark, folder, ITEMS_WITH_NULLABLE_FREIGHT, ORDERS)
    volumetric_kg = f"double(product_length_cm) * product_height_cm * product_width_cm / {CUBIC_CM_PER_KG}"
    product_weights = (
        read_cleaned_with_duplicates(spark, folder, PRODUCTS)
        .groupBy("product_id")
        .agg(
            expr(
                f"max(greatest(product_weight_g / 1000, {volumetric_kg})) AS kilograms"
            )
        )
        .where("kilograms > 0")
    )
    customer_states = (
        read_cleaned_with_duplicates(spark, folder, CUSTOMERS)
        .where(f"NOT {HAS_NO_STATE}")
        .groupBy("customer_id")
        .agg(F.min("customer_state").alias("state"))
    )
    destinations = (
        orders.with_repeats()
        .select("order_id", "customer_id")
        .join(customer_states, "customer_id", "inner")
        .groupBy("order_id")
        .agg(F.min("state").alias("state"))
    )
    return (
        items.with_rows(items.join(destinations, "order_id"))
        .join(product_weights, "product_id")
        .withColumn(
            "known_freight", expr("IF(freight_value >= 0, freight_value, NULL)")
        )
        .select(
            "order_id",
            "item_number",
            "product_id",
            "known_freight",
            "kilograms",
            "state",
        )
    )


def fit_freight_models(training_df: DataFrame) -> DataFrame:
    """Fit one freight model per state, plus a global model flagged `is_general`.

    `tariff` holds the least-squares regression of log freight on log weight, the mean as a fallback
    for unknown weights, and the bounds for clipping predictions. `trust` is the weight of a state's
    model when it is blended with the global model.
    """
    model_expr = """struct(regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
                       avg(y) AS mean, min(y) AS lowest, max(y) AS highest)"""
    return (
        training_df.selectExpr(
            "state", "log1p(kilograms) AS x", "log1p(known_freight) AS y"
        )
        .rollup("state")
        .agg(
            expr(model_expr).alias("tariff"),
            expr("grouping(state) = 1 AS is_general"),
            expr(f"count(*) / (count(*) + {PRIOR_ITEMS}) AS trust"),
        )
    )


def _predict_log_freight(model: Column) -> Column:
    estimate = coalesce(model.intercept + model.slope * log1p("kilograms"), model.mean)
    return least(greatest(estimate, model.lowest), model.highest)


def with_predicted_freight(shipments: DataFrame, models: DataFrame) -> DataFrame:
    """Add `predicted_freight` by blending the state-level and global model predictions."""
    state_models = LookupTable(
        models.where("NOT is_general").drop("is_general"), "state"
    )
    state_pred = _predict_log_freight(col("tariff"))
    global_pred = _predict_log_freight(col("general"))
    return (
        state_models.attach(shipments)
        .withColumn("general", models.where("is_general").select("tariff").scalar())
        .withColumn(
            "predicted_freight",
            expm1(blend_estimates(state_pred, global_pred, col("trust"))),
        )
        .drop("tariff", "trust", "general")
    )


def predict_missing_freight(spark: SparkSession, folder: str) -> DataFrame:
    """Predict freight for every item, so that missing values can be imputed instead of set to 0.

    Items flagged `held_out` have a known freight but are excluded from training, so comparing
    their `known_freight` and `predicted_freight` measures the model's error.
    """
    is_held_out = isnotnull("known_freight") & in_holdout(col("order_id"))
    shipments = materialize(
        _load_shipments(spark, folder).withColumn("held_out", is_held_out)
    )
    training_df = shipments.where("known_freight IS NOT NULL AND NOT held_out")
    models = materialize(fit_freight_models(training_df))
    return with_predicted_freight(shipments, models).drop("kilograms", "state")
