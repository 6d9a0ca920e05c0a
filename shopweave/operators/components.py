"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.operators.joins import lookup_join
from shopweave.workspace import materialize, scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each ``node`` that an edge (``a``, ``b``) links to another its ``component``.

    A component is named after its smallest node. In each step every node moves to the neighbour
    with the smallest hash, which removes a constant share of the nodes, so a chain of any length
    takes a logarithmic number of steps. A hub only ever meets aggregates and splittable joins.
    """
    with scratch(edges.sparkSession) as store:
        edges = store(_distinct_edges(edges))
        moves: list[DataFrame] = []
        while not edges.isEmpty():
            # Keeping a hash for two steps lets a hub take on its least neighbour, then the others.
            moves.append(store(_smallest_neighbour(edges, seed=len(moves) // 2)))
            for end in ("a", "b"):
                moved = lookup_join(
                    edges, moves[-1].withColumnRenamed("node", end), [end], "inner"
                )
                edges = moved.drop(end).withColumnRenamed("moved_to", end)
            edges = store(_distinct_edges(edges))

        roots = edges.selectExpr("a AS node", "b AS root")
        for move in reversed(moves):
            followed = lookup_join(
                move, roots.withColumnRenamed("node", "moved_to"), ["moved_to"]
            )
            roots = followed.selectExpr("node", "coalesce(root, moved_to) AS root")
        roots = store(roots)
        names = roots.groupBy("root").agg(F.min("node").alias("component"))
        return materialize(lookup_join(roots, names, ["root"]).drop("root"))


def _distinct_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _smallest_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    ends = [
        F.struct(F.xxhash64(F.lit(seed), end), F.col(end).alias("id"))
        for end in ("a", "b")
    ]
    offers = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*ends).alias("offer")
    )
    return offers.groupBy("node").agg(F.min("offer")["id"].alias("moved_to"))
