from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tablewarden.plans.size import fits_broadcast
from tablewarden.scratch import (
    apply_stages,
    discarding_steps,
    materialize,
    materialize_and_measure,
    materialize_unless_scan,
    get_checkpoint_dir,
)
from tablewarden.session import session_settings


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = mock.Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_materialize_and_measure_returns_dataframe_and_metric(spark):
    df, total = materialize_and_measure(spark.range(10), F.sum("id"))
    assert (df.count(), total) == (10, 45)
    assert (
        materialize_and_measure(
            spark.range(10).filter("id < 0").distinct(), F.count("*")
        )[1]
        == 0
    )


def test_size_estimates_stay_bounded_across_iterative_self_joins(spark):
    df = spark.range(3)
    for _ in range(8):
        df = materialize(
            df.join(df.alias("second"), "id").join(df.alias("third"), "id")
        )
        assert fits_broadcast(df)
    assert df.count() == 3


def test_materialize_unless_scan_writes_only_plans_with_shuffles(spark):
    scan_df = spark.range(10).filter("id > 2").select(F.explode(F.array("id", "id")))
    assert materialize_unless_scan(scan_df) is scan_df
    assert all(
        get_checkpoint_dir(spark) in path
        for path in materialize_unless_scan(scan_df.distinct()).inputFiles()
    )


def test_discarding_steps_deletes_only_checkpoints_created_in_context(spark):
    def list_checkpoints() -> set[Path]:
        return set(Path(get_checkpoint_dir(spark)).glob("step_*"))

    existing_df = materialize(spark.range(3))
    initial_checkpoints = list_checkpoints()
    with pytest.raises(KeyError), discarding_steps(spark):
        materialize(existing_df.distinct())
        assert len(list_checkpoints()) == len(initial_checkpoints) + 1
        raise KeyError
    assert list_checkpoints() == initial_checkpoints
    assert existing_df.count() == 3


def test_apply_stages_keeps_only_checkpoints_needed_by_next_stage(spark):
    def list_checkpoints() -> set[Path]:
        return set(Path(get_checkpoint_dir(spark)).glob("step_*"))

    def increment(df):
        checkpoint_counts.append(len(list_checkpoints() - initial_checkpoints))
        return materialize(df).select((F.col("id") + 1).alias("id"))

    input_df = materialize(spark.range(3))
    initial_checkpoints = list_checkpoints()
    checkpoint_counts = []
    assert sorted(
        row.id for row in apply_stages(input_df, [increment] * 4).collect()
    ) == [4, 5, 6]
    assert checkpoint_counts == [0, 1, 1, 1]
    assert input_df.count() == 3
    assert apply_stages(input_df, []) is input_df


def test_session_settings_are_restored_after_failure(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.sql.caseSensitive": "true"}
    with pytest.raises(KeyError), session_settings(spark, overrides):
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
