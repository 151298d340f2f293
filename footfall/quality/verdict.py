"""Table names for data quality reports and helpers to evaluate their results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SOURCE_CHECK_REPORT = "source_check_report"
MODEL_CHECK_REPORT = "model_check_report"


def all_passed(report: DataFrame) -> bool:
    return not describe_failed_checks(report)


def describe_failed_checks(report: DataFrame) -> list[str]:
    """Return a message for each failed check. Collecting is safe because a report has one row per check."""
    check_name = F.concat_ws(".", *report.drop("violations", "passed").columns)
    failed_checks = (
        report.filter("NOT passed").select(check_name, "violations").collect()
    )
    return sorted(
        f"{name}: {violations} violations" for name, violations in failed_checks
    )
