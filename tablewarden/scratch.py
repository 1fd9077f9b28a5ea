"""Materialize intermediate results in the shared checkpoint directory so that they survive executor loss.

Results are written as Parquet rather than with `checkpoint()`. A checkpoint retains the optimizer's size estimate,
which after a join is too large by many orders of magnitude. Files provide accurate size statistics, so Spark
broadcasts them exactly when they are small, and downstream steps benefit from column and row group pruning.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tablewarden.plans.size import fits_broadcast, is_scan
from tablewarden.session import eager_shuffle_cleanup
from tablewarden.sources.files import FileStore


class MaterializedStep(NamedTuple):
    """A query, its materialized result with truncated lineage, and the result's scratch directory, if any."""

    query: DataFrame
    rows: DataFrame
    folder: str | None = None


_step_listeners: ContextVar[tuple[Callable[[MaterializedStep], None], ...]] = (
    ContextVar("step_listeners", default=())
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without that setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tablewarden-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}_{uuid.uuid4().hex[:16]}"


def is_step_folder(spark: SparkSession, path: str) -> bool:
    return path.startswith(f"{get_checkpoint_dir(spark)}/step_")


def materialize(query: DataFrame) -> DataFrame:
    """Write `query` to the checkpoint directory and read it back, truncating its lineage."""
    spark = query.sparkSession
    path = new_scratch_path(spark, "step")
    with eager_shuffle_cleanup(spark):
        query.write.parquet(path)
    materialized_df = spark.read.schema(query.schema).parquet(path)
    notify_step_listeners(MaterializedStep(query, materialized_df, path))
    return materialized_df


def materialize_and_measure(query: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Materialize `query` and compute an aggregate metric in the same pass."""
    observation = Observation()
    materialized_df = materialize(query.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]


def materialize_unless_scan(query: DataFrame) -> DataFrame:
    """Materialize `query` for reuse, unless it is already a simple scan."""
    return query if is_scan(query) else materialize(query)


def make_broadcastable(query: DataFrame) -> DataFrame:
    """Materialize `query` if needed so that Spark broadcasts it when its actual size is small enough.

    Use this for a join side that a filter or aggregate has probably reduced to a few rows, such as one user's
    permissions. Otherwise, Spark only discovers the actual size after shuffling the other side.
    """
    return query if fits_broadcast(query) else materialize(query)


def apply_stages(
    df: DataFrame, stages: Iterable[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply `stages` in order, materializing the result between stages. The final result stays lazy.

    Once a result is materialized, earlier intermediate results are deleted. A chain of any length therefore stores
    at most two results, plus one stage's own scratch data. The sources of the input `df` are never modified.
    """
    steps: list[MaterializedStep] = []
    for index, stage in enumerate(stages):
        with watching_steps(steps.append):
            if index:
                df = materialize(df)
                _remove_folders(df.sparkSession, steps[:-1])
                del steps[:-1]
            df = stage(df)
    return df


def notify_step_listeners(step: MaterializedStep) -> None:
    for listener in _step_listeners.get():
        listener(step)


@contextmanager
def watching_steps(listener: Callable[[MaterializedStep], None]) -> Iterator[None]:
    """Call `listener` for each intermediate result materialized within the context."""
    token = _step_listeners.set((*_step_listeners.get(), listener))
    try:
        yield
    finally:
        _step_listeners.reset(token)


@contextmanager
def discarding_steps(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate results created within the context. They must not be read afterwards."""
    steps: list[MaterializedStep] = []
    try:
        with watching_steps(steps.append):
            yield
    finally:
        _remove_folders(spark, steps)


def _remove_folders(spark: SparkSession, steps: Iterable[MaterializedStep]) -> None:
    for step in steps:
        if step.folder is not None:
            FileStore(spark, step.folder).remove()
