"""Tests for history job outputs and model accuracy on held-out records."""

import math
from datetime import timedelta
from random import Random

import pytest

from lakeshift.history import jobs
from tests.building import WarehouseBuilder, read_text_output, collect_tuples


def add_record(
    warehouse: WarehouseBuilder, record_id: int, days: int = 0, **overrides
) -> None:
    recorded_at = jobs.TRAINING_CUTOFF + timedelta(days=days)
    defaults = {
        "run_id": 1,
        "db_name": "db",
        "tbl_name": f"t{record_id}",
        "phase_state": "PROCESSED",
    }
    warehouse.add(
        "run_records",
        record_id=record_id,
        recorded_at=recorded_at,
        **(defaults | overrides),
    )


def test_scripts_are_partitioned_by_type_env_database_and_run(spark, tmp_path):
    warehouse = WarehouseBuilder()
    statements = [
        (False, "t", "B\nb"),
        (False, None, "A"),
        (True, "t", "-- then"),
        (True, "t", "C"),
    ]
    for statement_id, (is_cleanup, table_name, sql_text) in enumerate(statements):
        row = {"is_cleanup": is_cleanup, "tbl_name": table_name, "sql_text": sql_text}
        warehouse.add(
            "run_statements",
            statement_id=statement_id,
            run_id=7,
            env="LEFT",
            db_name="db",
            seq=1,
            **row,
        )
    jobs.execution_scripts(spark, warehouse.write(tmp_path), output_dir=f"{tmp_path}/o")
    execute_script, cleanup_script = (
        read_text_output(
            tmp_path / f"o/scripts/script={script_type}/env=LEFT/db_name=db/run_id=7"
        )
        for script_type in ("execute", "cleanup")
    )
    assert (execute_script, cleanup_script) == ("A;\nB\nb;\n", "-- then\nC;\n")


def test_run_passes_only_if_all_databases_pass(spark, tmp_path):
    warehouse = WarehouseBuilder()
    add_record(
        warehouse, 1, db_name="a", phase_state="ERROR", tbl_stats={"partition_count": 4}
    )
    add_record(warehouse, 2, db_name="z")
    add_record(warehouse, 3, run_id=2, phase_state="INIT", remove_reason="too large")
    jobs.run_report(spark, warehouse.write(tmp_path), output_dir=f"{tmp_path}/o")
    actual = collect_tuples(spark.read.parquet(f"{tmp_path}/o/run_totals"))
    assert actual == [(1, 2, 2, 4, False), (2, 1, 1, 0, True)]
    actual = collect_tuples(spark.read.parquet(f"{tmp_path}/o/skipped_tables"))
    assert actual == [(2, "db", "t3", "too large")]
    assert spark.read.parquet(f"{tmp_path}/o/phase_counts").count() == 3


def test_resume_worklist_writes_unfinished_tables_for_next_run(spark, tmp_path):
    warehouse = WarehouseBuilder()
    for name in ("t1", "t2", "t3"):
        warehouse.table(name)
    add_record(warehouse, 1)
    add_record(warehouse, 2, phase_state="APPLYING_SQL")
    jobs.resume_worklist(spark, warehouse.write(tmp_path), output_dir=f"{tmp_path}/o")
    pending_df = spark.read.parquet(f"{tmp_path}/o/next_run")
    assert collect_tuples(pending_df, "tbl_name", "next_action") == [
        ("t2", "CLEAN_AND_RETRY"),
        ("t3", "RUN"),
    ]


def test_duration_model_outperforms_mean_baseline(spark, data_root, tmp_path):
    predictions = jobs.copy_duration_model(
        spark, f"{data_root}/sf0.01", output_dir=str(tmp_path)
    ).collect()
    errors = [
        math.log1p(row.predicted_ms) - math.log1p(row.actual_ms) for row in predictions
    ]
    metrics = spark.read.parquet(f"{tmp_path}/quality").first()
    assert metrics.rmse == pytest.approx(
        math.sqrt(sum(error**2 for error in errors) / len(errors))
    )
    assert metrics.converged and metrics.rmse <= 0.5 * metrics.baseline_rmse
    assert (tmp_path / "model" / "metadata").exists()


def test_risk_model_ranks_failures_above_successes(spark, data_root, tmp_path):
    predictions = jobs.failure_risk_model(
        spark, f"{data_root}/sf0.1", output_dir=str(tmp_path)
    ).collect()
    failure_scores, success_scores = (
        [row.risk for row in predictions if row.failed == label]
        for label in (True, False)
    )
    auc = (
        sum((f > s) + (f == s) / 2 for f in failure_scores for s in success_scores)
        / len(failure_scores)
        / len(success_scores)
    )
    assert auc >= 0.78 and all(0 <= row.risk <= 1 for row in predictions)
    assert spark.read.parquet(f"{tmp_path}/quality").first().converged
    assert spark.read.parquet(
        f"{tmp_path}/quality"
    ).first().area_under_roc == pytest.approx(auc, abs=0.01)


def make_edge_case_history(held_out_seed: int, phases: list[str]) -> WarehouseBuilder:
    """Build a history with fixed features; the seed affects only labels at or after the cutoff."""
    feature_rng = Random(0)
    warehouse = WarehouseBuilder()
    statistics = [
        None,
        {},
        {"data_size": -1},
        {"data_size": 2**62, "file_format": "new"},
        {"file_count": 9},
    ]
    for record_id in range(60):
        days = -1 if record_id < 40 else 0
        label_rng = Random(record_id if days else record_id + held_out_seed)
        add_record(
            warehouse,
            record_id,
            days,
            strategy=feature_rng.choice([None, "SQL", "UNHEARD_OF"]),
            tbl_stats=feature_rng.choice(statistics),
            phase_state=label_rng.choice(phases),
            stage_ms=label_rng.choice([0, 10, 10**9]),
        )
    return warehouse


@pytest.mark.parametrize(
    ("job", "prediction", "phases"),
    [
        (jobs.copy_duration_model, "predicted_ms", ["PROCESSED"]),
        (jobs.failure_risk_model, "risk", ["PROCESSED", "ERROR"]),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, tmp_path, job, prediction, phases
):
    first_predictions, second_predictions = (
        dict(
            collect_tuples(
                job(
                    spark,
                    make_edge_case_history(seed, phases).write(tmp_path / str(seed)),
                ),
                "record_id",
                prediction,
            )
        )
        for seed in (100, 200)
    )
    assert set(first_predictions) == set(range(40, 60))
    assert first_predictions == pytest.approx(second_predictions)
    assert all(0 <= value < math.inf for value in first_predictions.values())


@pytest.mark.parametrize(("earlier", "duration"), [(0, 0.0), (1, 50.0)])
def test_models_fall_back_with_insufficient_training_data(
    spark, tmp_path, earlier, duration
):
    warehouse = WarehouseBuilder()
    add_record(warehouse, 9, stage_ms=7)
    for record_id in range(earlier):
        add_record(warehouse, record_id, days=-1, stage_ms=50)
    data_dir = warehouse.write(tmp_path)
    assert collect_tuples(jobs.copy_duration_model(spark, data_dir)) == [
        (9, 7, pytest.approx(duration))
    ]
    assert collect_tuples(jobs.failure_risk_model(spark, data_dir)) == [(9, False, 0.5)]
