"""Build and write the reports for a migration run."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from lakeshift.messages import lookup_message
from lakeshift.plans.plan import Plan
from lakeshift.settings import SINGLE_CLUSTER_STRATEGIES, Settings
from lakeshift.sources.catalog import TABLE_KEY
from lakeshift.sources.schemas import conform_to_schema
from lakeshift.sources.scripts import write_scripts
from lakeshift.vocabulary import LEFT, RIGHT, Action, Phase
from lakeshift.workspace import Output, run_concurrently

_DETAIL_COLUMNS = (
    "route",
    "target_location",
    "partition_count",
    "file_count",
    "data_size",
    "error",
)
_FINDING_TYPE = "struct<env: string, severity: string, message: string>"


def build_table_report(tables: DataFrame) -> DataFrame:
    """Return each table's action, phase, reason code, message and issues."""
    return tables.select(
        *TABLE_KEY,
        "kind",
        "target_db",
        "action",
        "phase",
        "reason",
        lookup_message(col("reason")).alias("message"),
        "issues",
        *(name for name in _DETAIL_COLUMNS if name in tables.columns),
    )


def build_database_report(tables: DataFrame) -> DataFrame:
    """Count the total, skipped, successful and failed tables and their issues per database."""
    phase = col("phase")
    return tables.groupBy("db_name").agg(
        count("*").alias("table_count"),
        count_if(phase.isNull()).alias("skipped"),
        count_if(phase != Phase.ERROR).alias("successful"),
        count_if(phase == Phase.ERROR).alias("failed"),
        F.sum(size("issues")).alias("issue_count"),
    )


def to_progress_records(report: DataFrame, settings: Settings) -> DataFrame:
    """Convert a table report to the progress log records read by :mod:`lakeshift.history`."""
    run_marker = lit(settings.run_marker)
    now = lit(datetime.now(UTC))
    env = LEFT if settings.strategy in SINGLE_CLUSTER_STRATEGIES else RIGHT

    def build_finding(severity: str, message: Column) -> Column:
        return struct(lit(env), lit(severity), message).cast(_FINDING_TYPE)

    issues = transform(
        "issues", lambda code: build_finding("ISSUE", lookup_message(code))
    )
    error = when(col("phase") == Phase.ERROR, build_finding("ERROR", col("message")))
    stat_names = ["file_format", "file_count", "data_size", "partition_count"]
    stat_columns = (
        col(name) if name in report.columns else lit(None) for name in stat_names
    )
    records = report.withColumns(
        {
            "record_id": xxhash64(run_marker, now, *TABLE_KEY, "phase"),
            "run_id": xxhash64(run_marker),
            "recorded_at": now,
            "strategy": lit(settings.strategy),
            "phase_state": coalesce("phase", lit(Phase.INIT)),
            "remove_reason": when(col("action") == Action.SKIP, col("reason")),
            "tbl_stats": struct(*stat_columns),
            "issues": array_compact(array_append(issues, error)),
        }
    )
    return conform_to_schema(records, "run_records")


def write_plan(plan: Plan, output: Output, *extra_writes: Callable[[], object]) -> None:
    """Write ``scripts``, ``tables``, ``skipped``, ``refused``, any copy plans, and findings.

    Any ``extra_writes`` run concurrently with these.
    """

    def write_reports() -> None:
        report = output.table("tables", build_table_report(plan.tables))
        reason_columns = [*TABLE_KEY, "reason", "message"]
        filtered_reports = {
            "skipped": report.filter(col("action") == Action.SKIP).select(
                reason_columns
            ),
            "refused": report.filter(col("phase") == Phase.ERROR).select(
                reason_columns
            ),
        }
        output.tables(filtered_reports)

    optional_plans = {"copy_plan": plan.moves, "schema_files": plan.schema_files}
    copy_plans = {name: df for name, df in optional_plans.items() if df is not None}
    writes = [
        lambda: write_scripts(plan.statements, output.path("scripts")),
        write_reports,
        lambda: output.tables({**copy_plans, **plan.findings}),
    ]
    run_concurrently(output.spark, [*writes, *extra_writes])
