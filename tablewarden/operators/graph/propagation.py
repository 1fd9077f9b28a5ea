"""Iterative message passing for graph searches, longest paths and labelling, keeping the best value per node."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.graph.branching import average_branching_factor
from tablewarden.operators.joins import fan_out_join, prepare_fan_out_join
from tablewarden.plans.size import fits_single_partition
from tablewarden.scratch import (
    materialize,
    materialize_and_measure,
    materialize_unless_scan,
)

_log = logging.getLogger(__name__)

Aggregate = Callable[[Column | str], Column]
StepFunction = Callable[[DataFrame], DataFrame]

_HOPS_PER_PASS = 4
# Depth at which the step length may start doubling, up to _MAX_STEP_LENGTH.
_DEEP_GRAPH_THRESHOLD = 16
_MAX_STEP_LENGTH = 16


def propagate(
    visited: DataFrame, depth: int, edges: DataFrame, best: Aggregate = F.min
) -> DataFrame:
    """Propagate rows of `node` and `depth` along `edges` until no node's value improves.

    Rows at a node are compared by `label`, if present, and then by `depth`; `best` is `min` or `max`. Any other
    columns act as additional grouping keys. The initial frontier is the rows at the given depth, and each later
    frontier is the rows just reached. Each iteration materializes only its new rows.

    A long-running traversal indicates a chain-like graph. It then switches to steps that span several edges, so
    a depth in the thousands takes only dozens of iterations. The cost of building these steps grows with the
    branching factor, so it is deferred until the traversal itself has cost about as much.
    """
    steps = materialize_unless_scan(edges).selectExpr("src", "dst", "1 AS length")
    # With `node` as the only grouping key, the row count is bounded by the node count for any graph topology.
    one_per_node = set(visited.columns) <= {"node", "depth", "label"}
    take_step = _make_step_function(steps, one_per_node)
    step_length = 1
    select_best = partial(
        _select_best_rows,
        best=best,
        unshuffled=one_per_node and fits_single_partition(steps, visited),
    )
    delta, deltas = visited, []
    while True:
        updated = _advance_frontier(
            visited, delta.filter(F.col("depth") == depth), take_step, select_best
        )
        new_rows = updated.filter(F.col("depth") > depth) if deltas else updated
        delta, max_depth = materialize_and_measure(new_rows, F.max("depth"))
        if max_depth is not None or not deltas:
            deltas.append(delta)
        visited = reduce(DataFrame.unionByName, deltas)
        depth += _HOPS_PER_PASS * step_length
        if max_depth != depth:
            # A later iteration can't find a shorter path, but it can find a longer one or a better label.
            is_final = len(deltas) == 1 or (
                best is F.min and "label" not in visited.columns
            )
            return visited if is_final else select_best(visited)
        _log.info("The search has reached depth %d and goes on", depth)
        if (
            depth >= _DEEP_GRAPH_THRESHOLD
            and step_length < _MAX_STEP_LENGTH
            and average_branching_factor(steps) <= depth / _HOPS_PER_PASS
        ):
            steps = _double_steps(steps, best)
            take_step = _make_step_function(steps, one_per_node)
            step_length = 2 * step_length


def _make_step_function(steps: DataFrame, one_per_node: bool) -> StepFunction:
    """Return a function that advances each row along every outgoing step of its node."""
    join_steps = prepare_fan_out_join(
        steps.withColumnRenamed("src", "node"), "node", unique_left_keys=one_per_node
    )
    update_exprs = {"node": "dst AS node", "depth": "depth + length AS depth"}
    return lambda rows: join_steps(rows).selectExpr(
        *(update_exprs.get(name, name) for name in rows.columns)
    )


def _advance_frontier(
    visited: DataFrame,
    frontier: DataFrame,
    take_step: StepFunction,
    select_best: StepFunction,
) -> DataFrame:
    """Advance the frontier by several hops. The full visited set is shuffled only on the last hop."""
    expanded = frontier
    for hop in range(1, _HOPS_PER_PASS + 1):
        existing = visited if hop == _HOPS_PER_PASS else frontier
        expanded = select_best(existing.unionByName(take_step(expanded)))
    return expanded


def _select_best_rows(rows: DataFrame, best: Aggregate, unshuffled: bool) -> DataFrame:
    rows = rows.coalesce(1) if unshuffled else rows
    groups = rows.groupBy(
        [name for name in rows.columns if name not in ("label", "depth")]
    )
    if "label" not in rows.columns:
        return groups.agg(best("depth").alias("depth"))
    best_value = best(F.struct("label", "depth"))
    return groups.agg(
        best_value["label"].alias("label"), best_value["depth"].alias("depth")
    )


def _double_steps(steps: DataFrame, best: Aggregate) -> DataFrame:
    step_pairs = fan_out_join(
        steps.toDF("src", "via", "first"), steps.toDF("via", "dst", "second"), "via"
    )
    all_steps = steps.union(step_pairs.selectExpr("src", "dst", "first + second"))
    return materialize(
        all_steps.groupBy("src", "dst").agg(best("length").alias("length"))
    )
