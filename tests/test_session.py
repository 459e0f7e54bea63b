from types import SimpleNamespace

import pytest

from metrogauge.session import (
    CHECKPOINT_DIR_CONF,
    run_concurrently,
    materialize,
    scratch_folder,
)


def make_stub_session(master, settings):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_folders_are_unique_and_under_checkpoint_dir():
    cluster_session = make_stub_session(
        "yarn", {CHECKPOINT_DIR_CONF: "hdfs:///shared/"}
    )
    first_path = scratch_folder(cluster_session, "job")
    second_path = scratch_folder(cluster_session, "job")
    assert first_path.startswith("hdfs:///shared/job-")
    assert first_path != second_path


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        scratch_folder(make_stub_session("yarn", {}), "job")


def test_materialized_dataframe_is_independent_of_source(spark, tmp_path):
    source = tmp_path / "rows.txt"
    source.write_text("before")
    df = materialize(spark.read.text(str(source)))
    source.write_text("after!")
    assert df.first().value == "before"


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
