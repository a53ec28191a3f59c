"""Tests for scratch path resolution and cleanup of materialized DataFrames."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyweave.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_path,
    short_lived_copies,
)


def session_without_a_shared_folder(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=context)


def test_context_exit_removes_only_data_materialized_inside_it(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    retained_df = materialize(spark.range(3), "kept")
    paths_before = set(checkpoint_dir.iterdir())
    with short_lived_copies():
        assert materialize(retained_df, "passing").count() == 3
        assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1
    assert set(checkpoint_dir.iterdir()) == paths_before and retained_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_path(session_without_a_shared_folder(master), "trial")


def test_local_mode_does_not_require_checkpoint_dir():
    assert Path(
        create_scratch_path(session_without_a_shared_folder("local[2]"), "trial")
    ).parent.is_dir()
