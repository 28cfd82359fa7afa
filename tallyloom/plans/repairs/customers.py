"""Customer repairs: city standardization, state imputation and identity resolution."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, first

from tallyloom.functions.places import place_key
from tallyloom.operators.aggregates import majority_vote
from tallyloom.operators.components import connected_components
from tallyloom.operators.skew import LookupTable
from tallyloom.sources.catalog import CUSTOMERS, UNKNOWN
from tallyloom.sources.exports import (
    load_sources,
    read_cleaned_export,
    read_cleaned_with_duplicates,
)
from tallyloom.storage.scratch import materialize

HAS_NO_STATE = f"customer_state IN ('{UNKNOWN.upper()}', '')"


def standardize_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Map each spelling of a city to its most frequent spelling within the state.

    Spellings refer to the same city if they differ only in accents, hyphens or spacing.
    """
    # Aggregate first so the window processes one row per spelling rather than one per customer.
    window = Window.partitionBy("customer_state", "town").orderBy(
        desc("n_rows"), "customer_city"
    )
    return (
        read_cleaned_export(spark, folder, CUSTOMERS)
        .groupBy("customer_state", "customer_city")
        .agg(count("*").alias("n_rows"))
        .withColumn("town", place_key(col("customer_city")))
        .withColumn("standard_city", first("customer_city").over(window))
        .drop("town")
    )


def fill_state_from_zip(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest a state for each customer missing one, using the most frequent state in their zip."""
    [customers] = load_sources(spark, folder, CUSTOMERS)
    state_by_zip = (
        customers.rows.where(f"NOT {HAS_NO_STATE} AND customer_zip != ''")
        .groupBy("customer_zip", "customer_state")
        .count()
        .groupBy("customer_zip")
        .agg(
            majority_vote("customer_state", "count").alias("filled_state"),
            F.max("count").alias("votes_for"),
            F.sum("count").alias("votes_total"),
        )
    )
    missing_state = customers.where(HAS_NO_STATE).select("customer_id", "customer_zip")
    return missing_state.join(state_by_zip, "customer_zip").fillna(
        0, ["votes_for", "votes_total"]
    )


def _build_token_edges(customers: DataFrame, max_holders: int) -> DataFrame:
    """Link accounts that share a token to its smallest `customer_id`, avoiding all-pairs edges."""
    customer_tokens = materialize(
        customers.where("customer_id IS NOT NULL")
        .selectExpr(
            "customer_id",
            "stack(2, 1, customer_person_id, 2, customer_contact_id) AS (kind, token)",
        )
        .where("token != ''")
        .distinct()
    )
    shared_tokens = (
        customer_tokens.groupBy("token", "kind")
        .agg(F.min("customer_id").alias("first_holder"), count("*").alias("holders"))
        .where(col("holders").between(2, max_holders))
    )
    edges = LookupTable(shared_tokens, ["token", "kind"]).attach(
        customer_tokens, "inner"
    )
    return edges.select("customer_id", "first_holder")


def customer_identity_clusters(
    spark: SparkSession, folder: str, max_holders: int = 20
) -> DataFrame:
    """Cluster accounts that are transitively connected by shared person or contact tokens.

    Tokens shared by more than `max_holders` accounts are ignored as placeholders. `cluster_id` is
    the smallest `customer_id` in the cluster. Unlinked accounts form singleton clusters.
    """
    customers = read_cleaned_with_duplicates(spark, folder, CUSTOMERS)
    members = connected_components(_build_token_edges(customers, max_holders))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    assignments = (
        LookupTable(clusters, "component")
        .attach(members)
        .withColumnRenamed("node", "customer_id")
    )
    return (
        customers.select("customer_id")
        .dropna()
        .distinct()
        .join(assignments, "customer_id", "left")
        .selectExpr(
            "customer_id",
            "coalesce(cluster_id, customer_id) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )
