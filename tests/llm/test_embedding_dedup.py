from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from shopweave.llm.embedding_dedup import ProjectionForestConfig, cluster_embeddings
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import find_connected_components, table

SCHEMA = "vec_id long, embedding array<double>, label int"


def collect_embedding_groups(spark, rows, **options):
    return collect_sorted_rows(
        cluster_embeddings(table(spark, SCHEMA, rows), group_column="label", **options)
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_dense_clusters_and_duplicates_match_brute_force_with_small_tiles(spark):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((12, 32))[[0] * 150 + list(range(12)) * 8]
    vectors = np.vstack(
        [centroids + 0.1 * rng.standard_normal(centroids.shape), centroids[-20:]]
    )
    vectors = rng.permutation(np.vstack([vectors, rng.standard_normal((200, 32))]))
    labels = rng.integers(2, size=len(vectors))
    adjacency = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93) & (
        labels == labels[:, None]
    )
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )

    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    assert collect_embedding_groups(
        spark,
        rows,
        forest=ProjectionForestConfig(leaf_size=32, tile_size=24, trees_per_pass=4),
    ) == [
        (vec_id, adjacency[vec_id].sum() - 1, root, root == vec_id)
        for vec_id, root in roots.items()
    ]


def test_deep_trees_recall_pairs_at_threshold_and_reject_pairs_below(spark):
    rng = np.random.default_rng(2)
    anchors = normalize_vectors(rng.standard_normal((1000, 64)))
    noise = rng.standard_normal((1000, 64))
    orthogonal = normalize_vectors(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    cosine = np.repeat([0.930001, 0.929999], [800, 200])[:, None]
    vectors = np.vstack(
        [anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal]
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    neighbor_counts = np.array(
        collect_embedding_groups(
            spark, rows, forest=ProjectionForestConfig(leaf_size=8, trees_per_pass=8)
        )
    )[:, 1]
    assert neighbor_counts[:800].mean() >= 0.97
    assert neighbor_counts.max() == 1 and not neighbor_counts[800:1000].any()


def test_invalid_or_incomparable_vectors_have_no_neighbors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 2.0], None), (21, [1.0, 2.0], None), (22, [1.0, 2.0], 2)]
    rows += [(23, [1.0, 2.0, 0.0], 1)]
    collinear_rows = [
        (30, [1.0, 2.0], 1),
        (31, [1e300, 2e300], 1),
        (32, [1e-300, 2e-300], 1),
    ]
    actual = collect_embedding_groups(
        spark, [*rows, *collinear_rows, collinear_rows[0], (None, [1.0, 2.0], 1)]
    )
    assert actual == [(vec_id, 0, vec_id, True) for vec_id, *_ in rows] + [
        (vec_id, 2, 30, vec_id == 30) for vec_id, *_ in collinear_rows
    ]


def test_vectors_with_permuted_elements_are_not_duplicates(spark):
    vectors = [[1.0, 0.0], [0.0, 1.0], [1.0, -0.0], [-1.0, 0.0], [1.0]]
    actual = collect_embedding_groups(
        spark, [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    )
    assert [component for _, _, component, _ in actual] == [0, 1, 0, 3, 4]


def test_empty_input_returns_no_groups(spark):
    assert collect_embedding_groups(spark, []) == []


def find_groups_brute_force(vectors):
    adjacency = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.93
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [(n, adjacency[n].sum() - 1, root, root == n) for n, root in roots.items()]


@pytest.mark.parametrize("jitter, tile_size", [(0.03, 100), (0.03, 1024), (0.35, 1024)])
def test_single_cluster_label_retains_all_edges(spark, jitter, tile_size):
    rng = np.random.default_rng(3)
    vectors = np.ones(64) + jitter * rng.standard_normal((500, 64))
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    actual = collect_embedding_groups(
        spark,
        rows,
        forest=ProjectionForestConfig(
            leaf_size=8, tile_size=tile_size, trees_per_pass=8
        ),
    )
    expected = find_groups_brute_force(vectors)
    assert sum(row[1] for row in actual) == sum(row[1] for row in expected)
    assert actual == expected


@pytest.mark.parametrize("min_cosine, depth", [(0.93, 20), (0.7, 8)])
def test_pairs_at_threshold_share_a_leaf_at_any_depth(min_cosine, depth):
    rng = np.random.default_rng(4)
    anchors = normalize_vectors(2 + rng.standard_normal((500, 64)))
    noise = rng.standard_normal((500, 64))
    orthogonal = normalize_vectors(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    neighbors = min_cosine * anchors + math.sqrt(1 - min_cosine**2) * orthogonal
    group_sizes = pa.array([512 << depth] * 500)
    leaves = [
        ProjectionForestConfig()
        .leaves(min_cosine, pa.array(vectors.tolist()), group_sizes)
        .to_pylist()
        for vectors in (anchors, neighbors)
    ]
    assert all(
        set(anchor_leaves) & set(neighbor_leaves)
        for anchor_leaves, neighbor_leaves in zip(*leaves)
    )
