"""Write tables for downstream consumers and read the output back for verification."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from tallyloom.functions.times import month_label
from tallyloom.plans.reconciliation.orders import reconciled_orders
from tallyloom.sources.catalog import ORDERS, PURCHASED_AT
from tallyloom.sources.csv_files import read_csv_export, write_csv_exports
from tallyloom.sources.exports import read_exports
from tallyloom.storage.publish import publish
from tallyloom.storage.scratch import new_scratch_path


def csv_sink(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the raw orders to `orders` as CSV with a header, and return the data read back.

    All values round-trip unchanged, except that empty strings are read back as null.
    """
    output = output or new_scratch_path(spark, "csv")
    write_csv_exports(read_exports(spark, folder, [ORDERS]), output)
    return read_csv_export(spark, output, ORDERS)


def parquet_sink(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Publish the reconciled table partitioned by purchase month, and return control totals.

    The totals are computed from the written files. All partitions from earlier runs are removed.
    """
    table = reconciled_orders(spark, folder).withColumn(
        "purchase_month", month_label(col(PURCHASED_AT))
    )
    output = output or new_scratch_path(spark, "monthly")
    published_df = publish(
        table, f"{output}/reconciled_by_month.parquet", ["purchase_month"]
    )
    return published_df.groupBy("purchase_month").agg(
        count("*").alias("n_rows"),
        count_distinct("order_id").alias("n_orders"),
        *(
            F.sum(name).alias(name)
            for name in ("total_price", "total_freight", "total_paid")
        ),
    )
