"""Iterative graph algorithms on DataFrames.

Each iteration is checkpointed to shared storage, which truncates lineage and means a lost executor
costs at most the current iteration. Checkpoints are deleted as soon as they are no longer needed.
"""

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from kerbside.functions.stars import collapse_to_stars
from kerbside.operators.frames import union_all
from kerbside.operators.ordered import first_row_per_group
from kerbside.sources.storage import pin, release_pinned

# Materialises a DataFrame until the end of the current iteration.
Materialiser = Callable[[DataFrame], DataFrame]

_STEPS_PER_CHECKPOINT = 4


def _relabel_nodes(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its leader, leaving unmatched nodes unchanged."""
    lookup = leaders.select(col("node").alias(column), col("leader").alias("_leader"))
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, coalesce("_leader", column)).select(df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, leader)`` rows for the edges ``(a, b)``, with one leader per component.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node merges into the
    lowest-ranked node known to be connected to it, under a new hash ranking in each pass. The
    graph shrinks by a constant factor per pass regardless of its diameter. Edges are first
    collapsed within each task, so a high-degree node shuffles one row per task, not one per edge.
    """
    levels = []
    node_type = edges.schema["a"].dataType.simpleString()
    for seed in itertools.count():
        ranks = {
            f"{endpoint}_rank": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")
        }
        ranked = edges.withColumns(ranks)
        stars = pin(
            ranked.mapInArrow(
                collapse_to_stars, f"node {node_type}, leader {node_type}, rank long"
            )
        )
        leaders = pin(
            first_row_per_group(stars, ["node"], ["rank", "leader"]).drop("rank")
        )
        levels.append(leaders)
        star_edges = stars.selectExpr("node AS a", "leader AS b")
        contracted = _relabel_nodes(
            _relabel_nodes(star_edges, "a", leaders), "b", leaders
        )
        to_release = [stars, edges] if seed else [stars]
        edges = pin(contracted.filter("a != b").distinct())
        release_pinned(*to_release)
        if edges.isEmpty():
            break
    resolved = levels.pop()
    for level in reversed(levels):
        previous = resolved
        resolved = pin(_relabel_nodes(level, "leader", resolved))
        release_pinned(previous, level)
    return resolved


def shortest_path_costs(
    sources: DataFrame, expand: Callable[[DataFrame, Materialiser], DataFrame]
) -> DataFrame:
    """Compute the minimum ``cost`` of reaching each ``node`` from the source nodes.

    ``expand`` takes the frontier (nodes whose cost just decreased) and returns the candidate
    ``(node, cost)`` rows reachable from it. The search ends when no candidate lowers a cost.
    """
    to_release: list[DataFrame] = []

    def materialise(df: DataFrame) -> DataFrame:
        to_release.append(pin(df))
        return to_release[-1]

    costs = sources.withColumn("before", lit(None).cast("bigint"))
    while True:
        merged = costs.groupBy("node").agg(
            F.min("cost").alias("cost"),
            (~F.min("cost").eqNullSafe(F.min("before"))).alias("fell"),
        )
        best_costs = pin(merged)
        release_pinned(*to_release)
        to_release[:] = [best_costs]
        frontier = best_costs.filter("fell").drop("fell")
        if frontier.isEmpty():
            return best_costs.drop("fell")
        candidates = expand(frontier, materialise)
        costs = union_all(
            [best_costs.selectExpr("node", "cost", "cost AS before"), candidates]
        )


def _propagate_mass(nodes: DataFrame, transitions: DataFrame, steps: int) -> DataFrame:
    """Propagate unit mass from each node; return ``(step, node, mass)`` for steps 0 to ``steps``."""
    mass = nodes.selectExpr("node", "1D AS mass")
    results = [mass.withColumn("step", lit(0))]
    pending = []
    for step in range(1, steps + 1):
        contributions = mass.join(transitions, "node").selectExpr(
            "target AS node", "mass * share AS mass"
        )
        mass = contributions.groupBy("node").agg(F.sum("mass").alias("mass"))
        pending.append(mass.withColumn("step", lit(step)))
        if step % _STEPS_PER_CHECKPOINT == 0 or step == steps:
            results.append(pin(union_all(pending)))
            mass = results[-1].filter(col("step") == step).drop("step")
            pending = []
    return union_all(results)


def page_rank(edges: DataFrame, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """Run exactly ``steps`` iterations of PageRank over edges ``(source, target, weight)``.

    Returns ``node, weight_in, weight_out, score``. Each iteration redistributes teleport and
    dangling-node mass uniformly. The result is therefore a weighted sum of random walks from a
    uniform distribution, one per iteration, with weights derived from each walk's total mass. This
    keeps the global aggregate out of the loop, leaving one join and one sum per step.
    """
    edges = pin(edges)
    endpoints = union_all(
        [
            edges.selectExpr(
                "source AS node", "0 AS weight_in", "weight AS weight_out"
            ),
            edges.selectExpr(
                "target AS node", "weight AS weight_in", "0 AS weight_out"
            ),
        ]
    )
    weight_sums = (
        F.sum(column).alias(column) for column in ("weight_in", "weight_out")
    )
    nodes = pin(endpoints.groupBy("node").agg(*weight_sums))
    transition_prob = (col("weight") / col("weight_out") * damping).alias("share")
    outgoing = edges.withColumnRenamed("source", "node").join(nodes, "node")
    transitions = pin(outgoing.select("node", "target", transition_prob))
    walks = _propagate_mass(nodes, transitions, steps)
    mass_by_step = dict(walks.groupBy("step").sum("mass").collect())

    # teleport_mass[k] is the mass added to each node k iterations ago so that scores sum to 1.
    teleport_mass: list[float] = []
    for _ in range(steps + 1):
        propagated = sum(
            mass * mass_by_step.get(step, 0.0)
            for step, mass in enumerate(teleport_mass, 1)
        )
        teleport_mass.insert(0, (1 - propagated) / mass_by_step.get(0, 1.0))
    score = F.sum(col("mass") * lit(teleport_mass)[col("step")]).alias("score")
    return nodes.join(walks.groupBy("node").agg(score), "node")
