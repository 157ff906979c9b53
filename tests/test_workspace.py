from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from lakeshift.errors import InvalidSettingsError
from lakeshift.workspace import (
    Output,
    run_concurrently,
    discard_intermediates,
    materialize,
    get_checkpoint_dir,
)


def stub_session_without_checkpoint_dir(master: str):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_checkpoint_dir_is_required_on_a_cluster():
    with pytest.raises(InvalidSettingsError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(stub_session_without_checkpoint_dir("yarn"))
    assert get_checkpoint_dir(
        stub_session_without_checkpoint_dir("local[2]")
    ).startswith("file:")


def test_discard_intermediates_is_scoped_to_the_session(spark):
    session = spark.newSession()
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    session_df = materialize(session.range(3))
    other_session_df = materialize(spark.range(3))
    result_df = Output(session, "job").table("result", session_df)
    intermediate_file = Path(session_df.inputFiles()[0].removeprefix("file://"))
    assert intermediate_file.is_relative_to(checkpoint_dir)

    discard_intermediates(session)
    assert not intermediate_file.exists()
    assert other_session_df.count() == result_df.count() == 3


def test_existing_output_table_is_not_overwritten(spark, tmp_path):
    output = Output(spark, "job", str(tmp_path))
    output.table("result", spark.range(1))
    with pytest.raises(AnalysisException, match="already exists"):
        output.table("result", spark.range(2))


def test_run_concurrently_skips_pending_actions_after_failure(spark):
    started = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, lambda: started.append(1)], threads=1)
    assert not started
