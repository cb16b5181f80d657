"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a per-node minimum followed by a join, so skew from high-degree nodes is handled by
map-side aggregation and adaptive query execution. Even a long chain converges in a logarithmic
number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftwing.operators.columns import summarise
from driftwing.workspace import (
    materialize,
    new_scratch_path,
    scratch_scope,
    write_counted,
)

# At convergence, each non-root node has a single edge, to the root, which has no smaller neighbour.
_NOT_CONVERGED = "links_down > 1 OR (links_down > 0 AND links > links_down)"


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    endpoints = edges.selectExpr("explode(array(high, low)) AS node", "low")
    return summarise(
        endpoints,
        ["node"],
        lowest="min(low)",
        links="count(1)",
        links_down="count_if(low < node)",
    )


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = neighbourhoods.selectExpr("node AS low", "lowest")
    return edges.join(min_neighbours, "low").selectExpr("high", "lowest AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = materialize(
        edges.groupBy("high").agg(F.min("low").alias("lowest"))
    )
    joined = edges.join(min_neighbours, "high")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each `node` that has an edge, with its `root`: the minimum node in its component.

    `pairs` has columns `a` and `b`. Duplicates, self-loops and pairs with a null are ignored.
    """
    spark = pairs.sparkSession
    ordered_pairs = pairs.where("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(ordered_pairs.distinct())
    while True:
        path = new_scratch_path(spark, "links")
        with scratch_scope(spark):
            neighbourhoods = write_counted(
                _aggregate_neighbourhoods(edges), _NOT_CONVERGED
            )
            if not neighbourhoods.n_flagged:
                break
            next_edges = _small_star(
                materialize(_large_star(edges, neighbourhoods.rows))
            )
            edges = write_counted(next_edges, path=path).rows
    roots = edges.selectExpr("low AS node", "low AS root").distinct()
    return edges.selectExpr("high AS node", "low AS root").unionByName(roots)
