"""Near-duplicate vector search with a forest of random-projection spill trees (Liu et al., 2004)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopweave.llm import arrays
from shopweave.llm.batches import make_arrow_udf, map_groups, union_all
from shopweave.operators.components import connected_components
from shopweave.operators.joins import lookup_join, left_join, anti_join
from shopweave.workspace import Materializer, materialize, scratch

# Vectors are only compared within a space, defined by their group and dimensionality.
_VECTOR_SPACE_KEYS = ["group", "dimensions"]
# A leaf id packs the tree index into the high bits and the path into the low bits.
_PATH_BITS = 48
_ROOT_PATH = 1
# Each tree has its own projection directions, so that the trees miss a pair independently.
_DIRECTIONS_PER_LEVEL = 8
_LEAF_BATCH_SIZE = 4096
_VALID_VECTOR_PREDICATE = """
    group IS NOT NULL AND exists(vector, x -> x != 0)
    AND forall(vector, x -> abs(x) < double('infinity'))
"""
# 128-bit fingerprint of a valid vector and its group.
_DIGEST_EXPR = (
    "struct(xxhash64(1, group, vector), xxhash64(2, size(vector), vector, group))"
)


@dataclass(frozen=True)
class ProjectionForestConfig:
    """Search parameters for the random-projection forest.

    Each node splits its unit vectors by a random hyperplane through the origin, and a tree is deep
    enough for uniformly distributed vectors to form leaves of about ``leaf_size``. A vector whose
    Gaussian projection is within ``spill`` times the link radius, ``sqrt(2 - 2 * min_cosine)``,
    goes to both children. The probability that a hyperplane separates a pair thus depends only on
    their angle, not on the other vectors. A space gets as many trees as its depth requires to miss
    a pair at ``min_cosine`` with a probability of at most ``miss_chance``. Closer pairs are missed
    far less often.

    Near-duplicates stay in the same leaves. A leaf larger than ``tile_size`` is compared tile by
    tile in separate tasks, and a space is left unsplit if its tiled leaves contain at least as many
    pairs as a brute-force comparison. ``trees_per_pass`` limits how many trees are shuffled at once.
    """

    miss_chance: float = 1e-6
    leaf_size: int = 512
    spill: float = 0.27
    tile_size: int = 1024
    trees_per_pass: int = 2
    seed: int = 0

    def trees(self, min_cosine: float, n_vectors: int) -> int:
        """Return the number of trees needed for a space of ``n_vectors`` vectors."""
        tree_miss_prob = 1 - self._survival(min_cosine) ** self._depth(n_vectors)
        return (
            math.ceil(math.log(self.miss_chance, tree_miss_prob))
            if tree_miss_prob > 0
            else 1
        )

    def leaves(
        self, min_cosine: float, vectors: pa.Array, space_sizes: pa.Array
    ) -> pa.Array:
        """Return each vector's leaf ids across all trees, given the size of its space."""
        sizes, size_indices = np.unique(space_sizes.to_numpy(), return_inverse=True)
        depths = np.array([self._depth(n_vectors) for n_vectors in sizes])[size_indices]
        dimensions = arrays.list_lengths(vectors)
        assignments = []
        for n_dims, depth in set(zip(dimensions.tolist(), depths.tolist())):
            rows = np.flatnonzero((dimensions == n_dims) & (depths == depth))
            n_trees = self.trees(min_cosine, sizes[size_indices[rows[0]]])
            points = _l2_normalize(vectors.take(rows))
            point_ids, leaf_ids = self._descend(
                points, n_trees, depth, self._margin(min_cosine)
            )
            assignments.append((rows[point_ids], leaf_ids))
        row_ids, leaf_ids = map(np.concatenate, zip(*assignments))
        offsets = arrays.lengths_to_offsets(
            np.bincount(row_ids, minlength=len(vectors))
        )
        return arrays.to_list_array(offsets, leaf_ids[np.argsort(row_ids)])

    def _depth(self, n_vectors: int) -> int:
        return math.ceil(math.log2(max(n_vectors / self.leaf_size, 1)))

    def _margin(self, min_cosine: float) -> float:
        return self.spill * math.sqrt(max(2 - 2 * min_cosine, 0))

    def _survival(self, min_cosine: float) -> float:
        """Return a lower bound on the per-split collision probability of a pair at ``min_cosine``."""
        # A hyperplane between two vectors, at angle a from the nearer one, separates them if its
        # normal, projected onto their span, is longer than margin / sin(a). That length has a
        # Rayleigh distribution.
        angle = math.acos(min(max(min_cosine, -1), 1))
        if not angle:
            return 1.0
        lengths = self._margin(min_cosine) / np.sin(np.linspace(0, angle / 2, 1025)[1:])
        return 1 - angle / math.pi * float(np.exp(-(lengths**2) / 2).mean())

    def _descend(
        self, points: np.ndarray, n_trees: int, depth: int, margin: float
    ) -> tuple[np.ndarray, np.ndarray]:
        point_ids, tree_ids = np.divmod(np.arange(len(points) * n_trees), n_trees)
        paths = np.full(len(point_ids), _ROOT_PATH, np.int64)
        n_directions = _DIRECTIONS_PER_LEVEL
        for level in range(depth):
            rng = np.random.default_rng([self.seed, level])
            projections = points @ rng.standard_normal(
                (points.shape[1], n_trees * n_directions)
            )
            direction_ids = (arrays.hash_integers(paths) >> np.uint64(40)).astype(
                np.int64
            ) % n_directions
            split_values = projections[
                point_ids, tree_ids * n_directions + direction_ids
            ]
            left = np.flatnonzero(split_values < margin)
            right = np.flatnonzero(split_values >= -margin)
            paths = np.concatenate([2 * paths[left], 2 * paths[right] + 1])
            parent_indices = np.concatenate([left, right])
            point_ids = point_ids[parent_indices]
            tree_ids = tree_ids[parent_indices]
        return point_ids, tree_ids << _PATH_BITS | paths


def cluster_embeddings(
    embeddings_df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = None,
    min_cosine: float = 0.93,
    forest: ProjectionForestConfig = ProjectionForestConfig(),
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_links``, ``component_id`` and ``kept`` per ``vec_id``.

    Vectors in the same group and leaf are linked if their cosine similarity, in double precision,
    is at least ``min_cosine``. A connected component is identified by its smallest id, which is the
    one kept. Identical vectors are searched once and always linked, and links are counted without
    materializing the full edge list.

    A vector has no links if it is null, empty or zero, if it contains a null or non-finite element,
    or if its group is null. Vectors of different dimensionality are not compared. Rows with the
    same id are deduplicated, keeping one of their vectors. Rows with a null id and other columns
    are dropped.
    """
    group = F.col(group_column) if group_column else F.lit(True)
    df = embeddings_df.select(id_column, group, vector_column).toDF(
        "vec_id", "group", "vector"
    )
    df = df.dropna(subset="vec_id").selectExpr(
        "*", f"if({_VALID_VECTOR_PREDICATE}, {_DIGEST_EXPR}, NULL) AS digest"
    )
    digests_df = materialize(df.groupBy("vec_id").agg(F.max("digest").alias("digest")))
    by_digest = digests_df.dropna().groupBy("digest")
    nodes_df = materialize(
        by_digest.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )

    with scratch(embeddings_df.sparkSession) as store:
        distinct_df = (
            df.drop("vec_id").dropna(subset="digest").dropDuplicates(["digest"])
        )
        points_df = distinct_df.join(nodes_df, "digest").withColumn(
            "dimensions", F.size("vector")
        )
        points_df = store(points_df.drop("digest"))
        spaces_df = store(
            points_df.groupBy(*_VECTOR_SPACE_KEYS).agg(F.count("*").alias("population"))
        )
        assigned_df, tile_counts_df, n_trees = _placed(
            points_df, spaces_df, forest, min_cosine, store
        )
        matches_df = union_all(
            store(
                _compare_leaves(
                    assigned_df,
                    tile_counts_df,
                    start,
                    start + forest.trees_per_pass,
                    min_cosine,
                )
            )
            for start in range(0, n_trees, forest.trees_per_pass)
        )
        link_counts_df = materialize(
            matches_df.groupBy("node").agg(F.sum("partners").alias("partners"))
        )
        components_df = connected_components(
            matches_df.selectExpr("node AS a", "root AS b")
        )

    clustered_df = lookup_join(
        lookup_join(nodes_df, link_counts_df, ["node"]), components_df, ["node"]
    )
    return left_join(digests_df, clustered_df, ["digest"]).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
        "coalesce(component, node, vec_id) AS component_id",
        "vec_id = coalesce(component, node, vec_id) AS kept",
    )


def _placed(
    points_df: DataFrame,
    spaces_df: DataFrame,
    forest: ProjectionForestConfig,
    min_cosine: float,
    store: Materializer,
) -> tuple[DataFrame, DataFrame, int]:
    """Return the points with assigned ``leaves``, tile counts of large leaves, and the tree count."""
    leaves_udf = make_arrow_udf(
        points_df.sparkSession, partial(forest.leaves, min_cosine), "array<long>"
    )
    assigned_df = lookup_join(points_df, spaces_df, _VECTOR_SPACE_KEYS).withColumn(
        "leaves", leaves_udf("vector", "population")
    )
    assigned_df = store(assigned_df)
    group_keys = [*_VECTOR_SPACE_KEYS, "population"]
    by_leaf = assigned_df.select(
        *group_keys, F.explode("leaves").alias("leaf")
    ).groupBy(*group_keys, "leaf")
    large_leaves_df = store(
        by_leaf.agg(F.count("*").alias("size")).filter(F.col("size") > forest.tile_size)
    )

    pair_counts_df = large_leaves_df.groupBy(*group_keys).agg(
        F.expr("sum(pow(size, 2)) AS pairs")
    )
    unsplit_df = pair_counts_df.filter("pairs >= pow(population, 2)").selectExpr(
        *group_keys, f"{_ROOT_PATH}L AS leaf", "population AS size"
    )
    assigned_df = lookup_join(
        assigned_df, unsplit_df.select(*_VECTOR_SPACE_KEYS, "leaf"), _VECTOR_SPACE_KEYS
    ).select(
        *points_df.columns, F.expr("if(leaf IS NULL, leaves, array(leaf)) AS leaves")
    )
    tile_counts_df = union_all(
        [anti_join(large_leaves_df, unsplit_df, _VECTOR_SPACE_KEYS), unsplit_df]
    ).select(
        *_VECTOR_SPACE_KEYS,
        "leaf",
        F.ceil(F.col("size") / forest.tile_size).alias("tiles"),
    )
    max_space_size = (
        anti_join(spaces_df, unsplit_df, _VECTOR_SPACE_KEYS)
        .agg(F.max("population"))
        .first()[0]
    )
    return (
        assigned_df,
        store(tile_counts_df),
        forest.trees(min_cosine, max_space_size or 0),
    )


def _compare_leaves(
    assigned_df: DataFrame,
    tile_counts_df: DataFrame,
    start_tree: int,
    end_tree: int,
    min_cosine: float,
) -> DataFrame:
    """Compare the vectors within each leaf of the trees in ``[start_tree, end_tree)``.

    Returns each linked ``node`` with its new link count (``partners``) and local component ``root``.
    """
    leaves_df = assigned_df.withColumn("leaf", F.explode("leaves")).filter(
        F.shiftright("leaf", _PATH_BITS).between(start_tree, end_tree - 1)
    )
    tiles_df = lookup_join(
        leaves_df, tile_counts_df, [*_VECTOR_SPACE_KEYS, "leaf"]
    ).selectExpr(
        *_VECTOR_SPACE_KEYS,
        "leaf",
        "node",
        "copies",
        "vector",
        "filter(leaves, other -> other < leaf) AS earlier_leaves",
        "pmod(xxhash64(node), coalesce(tiles, 1)) AS tile",
        "explode(sequence(0, coalesce(tiles, 1) - 1)) AS other_tile",
    )
    tile_pairs_df = tiles_df.withColumns(
        {"low": F.least("tile", "other_tile"), "high": F.greatest("tile", "other_tile")}
    )
    schema = assigned_df.selectExpr("node", "copies AS partners", "node AS root").schema
    group_keys = [*_VECTOR_SPACE_KEYS, "leaf", "low", "high"]
    return map_groups(
        tile_pairs_df, group_keys, partial(_compare_tiles, min_cosine), schema
    )


def _compare_tiles(min_cosine: float, members: pa.Table) -> pa.Table:
    """Compare all vector pairs across two tiles, counting each only in its first shared leaf."""
    unit_vectors = _l2_normalize(members["vector"].combine_chunks())
    adjacency = unit_vectors @ unit_vectors.T >= min_cosine
    adjacency &= members["tile"].to_numpy() == members["other_tile"].to_numpy()[:, None]
    np.fill_diagonal(adjacency, False)
    linked_rows = np.flatnonzero(adjacency.any(axis=1))
    members = members.take(linked_rows)
    adjacency = adjacency[np.ix_(linked_rows, linked_rows)]

    earlier_leaves = members["earlier_leaves"].combine_chunks()
    unique_leaves, leaf_indices = np.unique(
        earlier_leaves.flatten().to_numpy(), return_inverse=True
    )
    row_ids = arrays.lengths_to_segment_ids(arrays.list_lengths(earlier_leaves))
    for start in range(0, len(unique_leaves), _LEAF_BATCH_SIZE):
        in_batch = (start <= leaf_indices) & (leaf_indices < start + _LEAF_BATCH_SIZE)
        membership = np.zeros(
            (len(members), min(len(unique_leaves) - start, _LEAF_BATCH_SIZE)),
            np.float32,
        )
        membership[row_ids[in_batch], leaf_indices[in_batch] - start] = 1
        adjacency &= membership @ membership.T == 0

    root_indices = arrays.label_components(
        len(members), *np.nonzero(np.triu(adjacency))
    )
    link_counts = adjacency @ members["copies"].to_numpy()
    nodes = members["node"]
    return pa.table(
        {"node": nodes, "partners": link_counts, "root": nodes.take(root_indices)}
    ).filter(link_counts > 0)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    matrix = _to_matrix(vectors)
    # Scaling by a power of two is exact and keeps the squares from overflowing or underflowing.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
