"""Jobs that process the progress log and the SQL statements generated by previous runs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeshift.history import models, records
from lakeshift.history.scripts import assemble_scripts
from lakeshift.sources.catalog import TABLE_KEY, Catalog
from lakeshift.sources.schemas import read_table
from lakeshift.sources.scripts import script_kind
from lakeshift.sources.text_groups import write_text_groups
from lakeshift.workspace import Output, materialize

TRAINING_CUTOFF = datetime(2024, 10, 1, tzinfo=UTC)


def execution_scripts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Return the generated statements numbered in execution order.

    Writes ``scripts``, one per script kind (execute or cleanup), environment, database and run.
    """
    lines = assemble_scripts(read_table(spark, data_dir, "run_statements"))
    write_text_groups(
        lines.withColumn("script", script_kind()),
        Output(spark, "execution_scripts", output_dir).path("scripts"),
        group=["script", "env", "db_name", "run_id"],
        order=["script_pos"],
        line=col("script_text"),
    )
    return lines


def run_report(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Report total, skipped, successful and failed tables and data volume per run and database.

    Writes ``summary``, ``phase_counts``, ``skipped_tables`` and ``run_totals``.
    """
    run_records = read_table(spark, data_dir, "run_records")
    attempts = materialize(
        records.get_final_records(
            run_records, "phase_state", "remove_reason", "tbl_stats"
        )
    )
    summary = records.summarize_databases(attempts)
    reports = {
        "summary": summary,
        "phase_counts": records.count_by_phase(attempts),
        "skipped_tables": attempts.select(
            *records.ATTEMPT_KEYS, "remove_reason"
        ).dropna(),
        "run_totals": records.summarize_runs(summary),
    }
    return Output(spark, "run_report", output_dir).tables(reports)["summary"]


def run_issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report issues, errors and the most frequent message per run, database and environment."""
    return records.summarize_issues(read_table(spark, data_dir, "run_records"))


def resume_worklist(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Classify each table as done, needing cleanup and a retry, or pending.

    Writes ``worklist``, and ``next_run`` with the tables that aren't done.
    """
    tables = Catalog.from_parquet(spark, data_dir).candidates().select(TABLE_KEY)
    output = Output(spark, "resume_worklist", output_dir)
    worklist = output.table(
        "worklist",
        records.build_worklist(tables, read_table(spark, data_dir, "run_records")),
    )
    output.table(
        "next_run",
        worklist.filter(col("next_action") != "DONE").select(*TABLE_KEY, "next_action"),
    )
    return worklist


def copy_duration_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Return predicted and actual duration per table from the cutoff onward.

    Writes ``model`` and ``quality``.
    """
    output = Output(spark, "copy_duration_model", output_dir)
    run_records = read_table(spark, data_dir, "run_records")
    forecast = models.forecast_durations(run_records, cutoff, output.path("model"))
    output.table("quality", forecast.quality)
    return forecast.predictions


def failure_risk_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = TRAINING_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """Return predicted failure risk and actual outcome per table from the cutoff onward.

    Writes ``model`` and ``quality``.
    """
    output = Output(spark, "failure_risk_model", output_dir)
    run_records = read_table(spark, data_dir, "run_records")
    forecast = models.forecast_failures(run_records, cutoff, output.path("model"))
    output.table("quality", forecast.quality)
    return forecast.predictions
