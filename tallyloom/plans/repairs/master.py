"""Build one golden record per customer across all of their accounts and rows.

Order-level and account-level tables use sort-merge join hints. Spark estimates their size from
the compressed source files, and would otherwise broadcast some that are far too large.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallyloom.functions.numbers import sum_counts, sum_amounts
from tallyloom.operators.aggregates import get_most_complete_rows
from tallyloom.operators.skew import LookupTable
from tallyloom.plans.reconciliation.rollups import sum_payments
from tallyloom.plans.repairs.customers import (
    HAS_NO_STATE,
    customer_identity_clusters,
    standardize_cities,
)
from tallyloom.sources.catalog import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PURCHASED_AT,
    UNKNOWN,
)
from tallyloom.sources.exports import load_sources
from tallyloom.sources.source import Source
from tallyloom.storage.publish import publish
from tallyloom.storage.scratch import new_scratch_path

ADDRESS_COLUMNS = ("customer_state", "customer_city", "customer_zip")

_ADDRESS_COMPLETENESS_CHECKS = (
    f"NOT {HAS_NO_STATE}",
    f"customer_city NOT IN ('{UNKNOWN}', '')",
    "customer_zip != ''",
)


def _select_best_addresses(candidates: DataFrame) -> DataFrame:
    """Select one whole address per `master_id`: most complete, then most frequent, then smallest."""
    completeness = " + ".join(
        f"int(({check}) IS TRUE)" for check in _ADDRESS_COMPLETENESS_CHECKS
    )
    nulls_last = ", ".join(
        f"{col} IS NULL AS no_{col}, {col}" for col in ADDRESS_COLUMNS
    )
    return (
        candidates.groupBy("master_id", *ADDRESS_COLUMNS)
        .count()
        .groupBy("master_id")
        .agg(
            expr(
                f"min(struct(-({completeness}) AS gaps, -count AS rarity, {nulls_last})) AS best"
            )
        )
        .select("master_id", *(f"best.{col}" for col in ADDRESS_COLUMNS))
    )


def _summarize_purchases(orders: Source, items: Source, payments: Source) -> DataFrame:
    """Aggregate reconciled orders per account, using only the most complete row of each order."""
    return (
        get_most_complete_rows(orders.rows, "order_id")
        .join(items.distinct_keys().hint("merge"), "order_id")
        .join(sum_payments(payments.rows).hint("merge"), "order_id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("n_orders"),
            F.sum("total_paid").alias("revenue"),
            F.max(PURCHASED_AT).alias("last_purchase"),
        )
    )


def customer_master(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge each cluster of linked accounts into a master record with an address and order totals.

    Overwrites `customer_master.parquet`, which is returned, and `customer_mapping.parquet`, which
    maps every `customer_id` to its `master_id`. City names are standardized first. Totals include
    canceled orders.
    """
    output = output or new_scratch_path(spark, "customer-master")
    customers, *sales = load_sources(
        spark, folder, CUSTOMERS, ORDERS, ORDER_ITEMS, PAYMENTS
    )
    city_lookup = LookupTable(
        standardize_cities(spark, folder), ["customer_city", "customer_state"]
    )
    clusters = customer_identity_clusters(spark, folder)
    accounts = clusters.selectExpr("customer_id", "cluster_id AS master_id")
    mapping = publish(accounts, f"{output}/customer_mapping.parquet").hint("merge")

    enriched = city_lookup.attach(
        customers.rows.select("customer_id", *ADDRESS_COLUMNS)
    )
    candidates = customers.with_rows(
        enriched.withColumn("customer_city", F.col("standard_city"))
    )
    totals = (
        mapping.join(_summarize_purchases(*sales), "customer_id", "left")
        .groupBy("master_id")
        .agg(
            count("*").alias("n_accounts"),
            sum_counts("n_orders").alias("n_orders"),
            sum_amounts("revenue").alias("revenue"),
            F.max("last_purchase").alias("last_purchase"),
        )
    )
    addresses = _select_best_addresses(candidates.join(mapping, "customer_id", "inner"))
    master = totals.join(addresses.hint("merge"), "master_id")
    columns = [*totals.columns[:2], *ADDRESS_COLUMNS, *totals.columns[2:]]
    return publish(master.select(*columns), f"{output}/customer_master.parquet")
