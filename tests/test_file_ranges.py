"""Tests for handling large files by byte range and large directories by file name.

All data corruption is synthetic.
"""

import hashlib
import os
from functools import partial
from pathlib import Path
from random import Random

import pytest
from pyarrow import fs
from lakeshift.sources.task_files import TaskFileSystems
from tests.building import make_df

CONTENT = Random(1).randbytes(1050)


def make_copy_pairs(spark, directory: Path, target_contents: dict[str, bytes | None]):
    (directory / "source").write_bytes(CONTENT)
    for name, content in target_contents.items():
        if content is not None:
            (directory / name).write_bytes(content)
    rows = [
        (f"{directory}/source", f"{directory}/{name}", len(CONTENT))
        for name in target_contents
    ]
    return make_df(
        spark, rows, "source_path string, target_path string, size_bytes bigint"
    )


def flipped(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def collect_by_file_name(df, *columns: str) -> dict:
    return {
        Path(row.target_path).name: tuple(row[c] for c in columns)
        for row in df.collect()
    }


def test_repair_falls_back_to_full_copy_without_partial_write_support(
    tmp_path, monkeypatch
):
    filesystems = TaskFileSystems()
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setitem(filesystems._opened, "hdfs://lake/", (remote_fs, "/"))
    (tmp_path / "source").write_bytes(CONTENT)
    assert not filesystems.begin_repair(f"{tmp_path}/source", "hdfs://lake/in/copy")
    assert (tmp_path / "in/copy").read_bytes() == CONTENT


def test_publish_folder_is_idempotent_and_rejects_conflicting_files(tmp_path):
    for name in ("draft/a", "draft/b", "half/a", "taken/a"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("theirs" if name == "taken/a" else "ours")
    publish = partial(TaskFileSystems().publish_folder, f"{tmp_path}/draft")
    with pytest.raises(FileExistsError):
        publish(f"{tmp_path}/taken")
    for name in ("half", "deep/new", "deep/new"):
        publish(f"{tmp_path}/{name}")
        assert sorted(path.name for path in (tmp_path / name).iterdir()) == ["a", "b"]
    assert (tmp_path / "taken/a").read_text() == "theirs"
