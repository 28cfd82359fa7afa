"""Predict product categories from weight, dimensions and selling price."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull

from tallyloom.functions.hashing import in_holdout
from tallyloom.operators import naive_bayes
from tallyloom.operators.sampling import bounded_sample
from tallyloom.sources.catalog import (
    CATEGORY,
    ORDER_ITEMS,
    PRODUCT_SIZE_COLUMNS,
    PRODUCTS,
    UNCATEGORIZED,
)
from tallyloom.sources.exports import read_cleaned_with_duplicates
from tallyloom.storage.scratch import materialize

FEATURES = (*PRODUCT_SIZE_COLUMNS, "price")


def build_product_features(products: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each product's mean log of `FEATURES`, and its `known_category` if unambiguous.

    The log of 0 is null, so zeros used as placeholders for unknown values are treated as missing.
    Only distinct prices are averaged, so duplicate item rows do not affect the result.
    """
    label = f"CASE WHEN {CATEGORY} NOT IN ('{UNCATEGORIZED}', '') THEN {CATEGORY} END"
    prices = items.groupBy("product_id").agg(expr("avg(DISTINCT ln(price)) AS price"))
    return (
        products.where("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(
            expr(
                f"IF(min({label}) = max({label}), min({label}), NULL) AS known_category"
            ),
            *(expr(f"avg(ln({name})) AS {name}") for name in PRODUCT_SIZE_COLUMNS),
        )
        .join(prices, "product_id", "left")
    )


def predict_missing_category(
    spark: SparkSession, folder: str, max_training_rows: int = 100_000
) -> DataFrame:
    """Predict a category and confidence for every product, for imputing missing categories.

    Products flagged `held_out` have a known category but are excluded from training, so comparing
    their `known_category` and `predicted_category` measures the model's accuracy.

    Args:
        max_training_rows: Maximum number of labelled products to sample for training.
            Every label in the sample is a candidate class.
    """
    features = build_product_features(
        read_cleaned_with_duplicates(spark, folder, PRODUCTS),
        read_cleaned_with_duplicates(spark, folder, ORDER_ITEMS),
    )
    is_held_out = isnotnull("known_category") & in_holdout(col("product_id"))
    products = materialize(features.withColumn("held_out", is_held_out))
    labelled_df = products.where("known_category IS NOT NULL AND NOT held_out")
    training_df = bounded_sample(labelled_df, max_training_rows, "product_id")
    model = naive_bayes.fit(training_df, "known_category", FEATURES)
    return naive_bayes.predict(products, model, FEATURES).selectExpr(
        "product_id",
        "known_category",
        "held_out",
        "prediction AS predicted_category",
        "confidence",
    )
