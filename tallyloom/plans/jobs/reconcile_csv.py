"""End-to-end job that reads five CSV exports and writes the reconciled table and report."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.inferred_types import with_inferred_types
from tallyloom.plans.loading.loads import loaded_sources
from tallyloom.plans.reconciliation.orders import reconcile
from tallyloom.plans.reconciliation.outcome import compute_run_stats
from tallyloom.plans.reporting.report import report_figures, write_report
from tallyloom.plans.reporting.sales import extract_sales
from tallyloom.sources.csv_files import read_csv_exports
from tallyloom.storage.publish import publish


def reconcile_csv_folder(
    spark: SparkSession, folder: str, output: str, infer_types: bool = False
) -> DataFrame:
    """Clean and reconcile a folder of five CSV exports, and write the table and the report.

    Overwrites `reconciled.parquet`, `report_figures.parquet` and `report.md` in `output`, and
    returns the reconciled table. All headers are validated and all exports parsed first, so invalid
    input leaves existing output intact. The job is idempotent and can be rerun after an
    interruption.

    Args:
        infer_types: Cast undeclared columns that contain only numbers to a numeric type, so that
            `1` and `1.0` are duplicates. This parses the files a second time.

    Raises:
        UnreadableSourceError: An export is missing, has invalid quoting or has too many fields.
        MissingColumnsError: An export is missing required columns.
    """
    exports = read_csv_exports(spark, folder)
    if infer_types:
        for spec, raw in exports.items():
            exports[spec] = with_inferred_types(raw, spec.undeclared(raw.columns))
    with loaded_sources(spark, exports) as sources:
        orders, items, payments, customers, _ = sources
        reconciled = publish(reconcile(*sources), f"{output}/reconciled.parquet")
        run_stats = compute_run_stats(orders, items, payments, customers)
        write_report(report_figures(run_stats, extract_sales(reconciled)), output)
    return reconciled
