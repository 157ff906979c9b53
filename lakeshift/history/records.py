"""Build reports from the progress log.

An *attempt* is one run's work on one table. The log may contain duplicate and late-arriving
records, so every report uses each attempt's *final* record: the latest by timestamp, then by ID.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from lakeshift.functions.conditions import case_when
from lakeshift.functions.text import is_blank
from lakeshift.sources.catalog import TABLE_KEY
from lakeshift.vocabulary import Phase

RUN_DATABASE_KEYS = ["run_id", "db_name"]
ATTEMPT_KEYS = [*RUN_DATABASE_KEYS, "tbl_name"]
RECENCY_COLUMNS = ["recorded_at", "record_id"]


def _latest(columns: Sequence[str]) -> Column:
    return max_by(struct(*columns), struct(*RECENCY_COLUMNS))


def get_final_records(records: DataFrame, *columns: str) -> DataFrame:
    """Return the latest record for each attempt, with its timestamp, ID and the given columns."""
    latest = records.groupBy(*ATTEMPT_KEYS).agg(
        _latest([*RECENCY_COLUMNS, *columns]).alias("final")
    )
    return latest.select(*ATTEMPT_KEYS, "final.*")


def summarize_databases(attempts: DataFrame) -> DataFrame:
    """Count tables by outcome and sum the volume of non-skipped tables per run and database."""
    is_included = col("remove_reason").isNull()
    phase = col("phase_state")
    is_successful = phase.isin(Phase.CALCULATED_SQL, Phase.PROCESSED)

    def sum_statistic(statistic: str) -> Column:
        return coalesce(F.sum(when(is_included, col("tbl_stats")[statistic])), lit(0))

    summary = attempts.groupBy(*RUN_DATABASE_KEYS).agg(
        count("*").alias("table_count"),
        count_if(~is_included).alias("skipped"),
        count_if(is_included & is_successful).alias("successful"),
        count_if(is_included & ~is_successful).alias("unsuccessful"),
        count_if(is_included & (phase == Phase.ERROR)).alias("failed"),
        sum_statistic("partition_count").alias("partition_total"),
        sum_statistic("data_size").alias("byte_total"),
    )
    return summary.withColumn("all_passed", col("unsuccessful") == 0)


def summarize_runs(summary: DataFrame) -> DataFrame:
    """Count databases, tables and partitions per run. A run passes only if all its databases do."""
    return summary.groupBy("run_id").agg(
        count("*").alias("database_count"),
        F.sum("table_count").alias("table_count"),
        F.sum("partition_total").alias("partition_total"),
        bool_and("all_passed").alias("passed"),
    )


def count_by_phase(attempts: DataFrame) -> DataFrame:
    return attempts.groupBy(*RUN_DATABASE_KEYS, "phase_state").agg(
        count("*").alias("table_count"), F.max("recorded_at").alias("last_change")
    )


def summarize_issues(records: DataFrame) -> DataFrame:
    """Count issues, errors and affected tables per run, database and environment.

    Each row also includes the group's most frequent message.
    """
    group_keys = [*RUN_DATABASE_KEYS, "env"]
    severity = col("severity")
    message = col("message")
    exploded_issues = get_final_records(records, "issues").select(
        *ATTEMPT_KEYS, inline("issues")
    )
    # Count by table and by message in one pass; each grouping set has null in the other's column.
    counts = (
        exploded_issues.filter(severity.isin("ISSUE", "ERROR") & ~is_blank(message))
        .groupingSets(
            [[*group_keys, "tbl_name"], [*group_keys, "message"]],
            *group_keys,
            "tbl_name",
            "message",
        )
        .agg(
            count_if(severity == "ISSUE").alias("issues"),
            count_if(severity == "ERROR").alias("errors"),
        )
    )
    is_table_row = message.isNull()
    issues = col("issues")
    errors = col("errors")
    sort_key = struct((-issues - errors).alias("rarity"), message)
    return counts.groupBy(*group_keys).agg(
        F.sum(when(is_table_row, issues)).alias("issue_count"),
        F.sum(when(is_table_row, errors)).alias("error_count"),
        count_if(is_table_row & (issues > 0)).alias("tables_with_issues"),
        count_if(is_table_row & (errors > 0)).alias("tables_with_errors"),
        F.min(when(~is_table_row, sort_key))["message"].alias("top_message"),
    )


def build_worklist(tables: DataFrame, records: DataFrame) -> DataFrame:
    """Determine each table's next action from its latest non-skipped attempt.

    An attempt that was interrupted or failed while applying SQL may leave staging tables to clean up.
    """
    phase = col("last.phase_state")
    history = (
        get_final_records(records, "phase_state", "remove_reason")
        .filter(col("remove_reason").isNull())
        .groupBy(*TABLE_KEY)
        .agg(
            count("*").alias("attempts"),
            count_if(col("phase_state") == Phase.ERROR).alias("errors"),
            _latest(["run_id", "phase_state"]).alias("last"),
        )
    )
    next_action = case_when(
        (phase.isin(Phase.PROCESSED, Phase.RETRY_SKIPPED_PAST_SUCCESS), "DONE"),
        (phase.isin(Phase.APPLYING_SQL, Phase.ERROR), "CLEAN_AND_RETRY"),
        otherwise="RUN",
    )
    return (
        tables.join(history, TABLE_KEY, "left")
        .fillna(0, ["attempts", "errors"])
        .select(
            *TABLE_KEY,
            "attempts",
            "errors",
            col("last.run_id").alias("last_run_id"),
            phase.alias("last_phase"),
            next_action.alias("next_action"),
        )
    )
