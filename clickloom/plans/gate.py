"""Quality gate for the nightly pipeline: publish only the raw partitions that pass their checks."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.plans import exports, layers, quality
from clickloom.plans.warehouse import Warehouse
from clickloom.sinks.tables import Database, Layout, collect_partition_values

VERDICTS = Layout(
    "dq_publish_verdicts",
    "status string, failed_checks array<string>, event_date string",
    layers.BY_LOAD_DATE,
)


def publish_checked_days(
    database: Database,
    dates: Collection[str],
    export_path: str,
    thresholds: quality.QualityThresholds = quality.QualityThresholds(),
) -> DataFrame:
    """Run quality checks on the raw rows for `dates`, then publish and export the dates that pass.

    Returns the stored verdicts: each date with raw data is either `published`, or `held` with its
    `failed_checks`. A held date retains any previously published data and does not block other
    dates.
    """
    warehouse = Warehouse(database)
    verdicts = database.table(VERDICTS)
    verdict_columns = {
        "status": F.when(F.col("passed"), "published").otherwise("held"),
        "failed_checks": thresholds.exceeded(),
    }
    report = quality.build_quality_report(
        warehouse.raw.read_for_update(dates), thresholds
    )
    verdicts.replace(report.withColumns(verdict_columns), dates)

    if passed_dates := collect_partition_values(
        verdicts.read(dates).filter(F.col("status") == "published")
    ):
        warehouse.load_detail(
            layers.clean(warehouse.raw.read(passed_dates)), passed_dates
        )
        exports.export_report(warehouse.summary.read(passed_dates), export_path)
    return verdicts.read(dates)
