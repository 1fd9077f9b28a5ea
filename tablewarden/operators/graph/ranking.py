"""PageRank (Brin and Page, 1998) with a guaranteed relative error bound.

Given the damped transition matrix M and base scores b, the scores are b + Mb + MMb + ... On a cyclic graph the
series needs about fifty terms to converge, so two optimizations reduce the iteration count. While the branching
factor is low, M is squared: using MM and b + Mb gives the same sum in half as many terms. After that, only
residuals (the part of each score not yet propagated) are pushed, so nodes become inactive as they converge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.graph.branching import average_branching_factor
from tablewarden.operators.joins import fan_out_join, skew_join
from tablewarden.scratch import (
    materialize,
    materialize_and_measure,
    materialize_unless_scan,
)

_SQUARINGS = 4
_MAX_BRANCHING = 4
_STEPS_PER_PASS = 4


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 0.005
) -> DataFrame:
    """Return `node` and `score`, where score = 1 - damping + damping * (sum of incoming contributions).

    Each node splits its score evenly across its outgoing edges; dangling nodes contribute nothing. Once every
    residual is below `tolerance` times the base score, the relative error of every score is within
    `tolerance`.
    """
    base_score = 1 - damping
    edges = materialize_unless_scan(edges)
    weighted_edges = skew_join(
        edges, edges.groupBy("src").agg((damping / F.count("*")).alias("share")), "src"
    )
    # Store base scores as edges with a null `src`, so a single join both squares M and adds Mb to b.
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("dst")).distinct()
    system = materialize(
        weighted_edges.unionByName(
            nodes.withColumn("share", F.lit(base_score)), allowMissingColumns=True
        )
    )
    for _ in range(_SQUARINGS):
        if not 0 < average_branching_factor(_get_links(system)) <= _MAX_BRANCHING:
            break
        system = materialize(_square_system(system))

    links = _get_links(system).withColumnRenamed("src", "node")
    state = system.filter("src IS NULL").selectExpr(
        "dst AS node", "0D AS passed", "share AS pending"
    )
    max_residual = base_score
    while max_residual is not None and max_residual > tolerance * base_score:
        state, max_residual = materialize_and_measure(
            _push_residuals(state, links, tolerance * base_score), F.max("pending")
        )
    return state.selectExpr("node", "passed + pending AS score")


def _get_links(system: DataFrame) -> DataFrame:
    return system.filter("src IS NOT NULL")


def _square_system(system: DataFrame) -> DataFrame:
    pairs = fan_out_join(
        system.toDF("src", "via", "first"),
        _get_links(system).toDF("via", "dst", "second"),
        "via",
    )
    terms = system.filter("src IS NULL").union(
        pairs.selectExpr("src", "dst", "first * second")
    )
    return terms.groupBy("src", "dst").agg(F.sum("share").alias("share"))


def _push_residuals(state: DataFrame, links: DataFrame, threshold: float) -> DataFrame:
    """Push residuals above `threshold` several hops, accumulating them at each node along the way.

    For residuals r, `passed` increases by r + M(r + M(r + ...)) and r becomes M(M(M(... r))). This nested form
    lets both sums share a single chain of joins.
    """
    is_active = F.col("pending") > threshold
    active_nodes = state.filter(is_active)
    score_increments = active_nodes.selectExpr(
        "node", "pending AS passed", "0D AS pending"
    )
    retained_state = state.withColumn(
        "pending", F.when(is_active, 0.0).otherwise(F.col("pending"))
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("passed", "pending")]
    propagated = active_nodes.withColumn("passed", F.lit(0.0))
    for step in range(1, _STEPS_PER_PASS + 1):
        contributions = score_increments.union(
            skew_join(propagated, links, "node").selectExpr(
                "dst", "passed * share", "pending * share"
            )
        )
        if step == _STEPS_PER_PASS:
            contributions = contributions.union(retained_state)
        propagated = contributions.groupBy("node").agg(*sum_exprs)
    return propagated
