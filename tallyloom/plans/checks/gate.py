"""Data quality gate that validates a set of exports before reconciliation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, map_from_arrays, try_element_at

from tallyloom.errors import QualityGateError
from tallyloom.functions.text import text_array
from tallyloom.operators.aggregates import union_by_name
from tallyloom.plans.loading.loads import duplicate_counts
from tallyloom.plans.profiling.keys import referential_integrity
from tallyloom.storage.scratch import materialize

# Maximum tolerated percentage of rows for each defect type.
DEFAULT_THRESHOLDS = {
    "repeated_row": 5.0,
    "null_key": 2.0,
    "no_parent": 10.0,
    "several_parents": 5.0,
}


def quality_gate(
    spark: SparkSession,
    folder: str,
    thresholds: Mapping[str, float] = DEFAULT_THRESHOLDS,
    strict: bool = False,
) -> DataFrame:
    """Check each export's duplicate rate and each foreign key's defect rate against `thresholds`.

    An export that was truncated or appended twice still reconciles, but to the wrong revenue. With
    `strict`, a failed check raises `QualityGateError`, so that a scheduler can block the job.
    """
    duplicate_checks = duplicate_counts(spark, folder).selectExpr(
        "source_name AS subject",
        "'repeated_row' AS defect",
        "duplicates_dropped AS defective_rows",
        "rows_before AS checked_rows",
    )
    integrity_checks = referential_integrity(spark, folder).selectExpr(
        "link AS subject",
        """stack(3, 'null_key', null_key_rows, 'no_parent', orphan_rows,
                 'several_parents', multi_match_rows) AS (defect, defective_rows)""",
        "child_rows AS checked_rows",
    )
    threshold_map = map_from_arrays(
        text_array(thresholds), lit([float(n) for n in thresholds.values()])
    )
    checks = (
        union_by_name([duplicate_checks, integrity_checks])
        .withColumn("limit_pct", try_element_at(threshold_map, "defect"))
        .selectExpr(
            "*",
            "(100 * defective_rows > limit_pct * checked_rows) IS NOT TRUE AS passed",
        )
    )
    if strict:
        checks = materialize(checks)
        failures = [
            f"{row.defect} in {row.subject}"
            for row in checks.where("NOT passed").collect()
        ]
        if failures:
            raise QualityGateError(f"over the limit: {', '.join(sorted(failures))}")
    return checks
