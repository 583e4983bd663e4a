from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest

from panelcast.session import (
    CHECKPOINT_DIR,
    materialize,
    materialize_sized,
    resolve_output_dir,
    run_together,
    get_shared_dir,
)


def _mock_session_without_checkpoint_dir(master: str) -> mock.Mock:
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_checkpoints_and_default_outputs_use_shared_dir(spark):
    shared_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    df = materialize(spark.range(5))
    assert list(shared_dir.glob("*/rdd-*/part-*")) and df.count() == 5
    first_dir = resolve_output_dir(spark, None)
    second_dir = resolve_output_dir(spark, None)
    assert first_dir != second_dir and Path(first_dir).parent == shared_dir / "outputs"
    assert all(
        f"{shared_dir}/scratch/" in file for file in materialize_sized(df).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_configured_shared_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_dir(_mock_session_without_checkpoint_dir(master))


def test_local_session_creates_default_shared_dir():
    assert Path(
        get_shared_dir(_mock_session_without_checkpoint_dir("local[2]"))
    ).is_dir()


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_together(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_together(spark, spark.range(3).count, lambda: 1 / 0)
