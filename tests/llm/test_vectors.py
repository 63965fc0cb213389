"""Clusters and nearest neighbours of vectors against brute force."""

import hashlib

import numpy as np
import pytest

from evflow.llm.centroid_clusters import clustered, nearest, planes
from evflow.llm.nearest_neighbours import Tree, neighbours

FIELDS = "vec_id long, embedding array<float>, label string, cluster string, leaf string"


def table(spark, rows):
    """Vectors with further columns, named like some that the jobs make."""
    return spark.createDataFrame([(i, v if v is None else [x if x is None else float(x) for x in v], "a", "b", "c") for i, v in rows], FIELDS)


def clusters_by_distances(rows, k, rounds):
    points = np.array([np.floor(np.float32(v).astype(float) * 1024) for _, v in rows]).astype(np.int64)
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest(), points[i].tolist()))
    centroids = points[order[:k]]
    for turn in range(rounds + 1):
        distances = ((points[:, None] - centroids) ** 2).sum(2)
        home = distances.argmin(1)
        if turn < rounds:
            centroids = np.array([points[home == c].sum(0) // (home == c).sum() if (home == c).any() else centroids[c] for c in range(len(centroids))])
    return sorted((i, int(c), int(d)) for (i, _), c, d in zip(rows, home, distances.min(1)))


def test_clusters_equal_brute_force(spark):
    random = np.random.default_rng(4)
    good = [(i, random.normal(size=4).round(2).tolist()) for i in range(60)]
    good += [(60 + i, [1, 1, 1, 1]) for i in range(5)] + [(3, good[3][1])] + [(70, [5000, -5000, 0, 1])]
    bad = [(80, None), (81, []), (82, [1, 2, 3]), (83, [1, None, 2, 3]), (84, [1, float("nan"), 2, 3]), (85, [1, float("inf"), 2, 3]), (86, [1e30, 0, 0, 0])]
    found = clustered(table(spark, good + bad), clusters=5, rounds=4, size=4).collect()
    assert sorted((r.vec_id, r.cluster, r.distance) for r in found) == clusters_by_distances(good, 5, 4)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for c in {r.cluster for r in found}:
        mine = [r for r in found if r.cluster == c]
        assert {r.cluster_inertia for r in mine} == {sum(r.distance for r in mine)} and len({r.centroid_sha256 for r in mine}) == 1


def test_few_or_no_vectors_to_cluster(spark):
    assert clustered(table(spark, []), size=4).collect() == []
    rows = clustered(table(spark, [(None, [1, 2, 3, 4]), (2, [0, 0, 0, 0])]), size=4).collect()
    assert {(r.vec_id, r.cluster, r.distance) for r in rows} == {(2, 0, 0), (None, 1, 0)}


def test_equally_near_centroids_give_the_smaller_number():
    centroids = np.array([[4, 0], [0, 0], [2, 2], [0, 0]])
    assert nearest(np.array([[2, 0], [0, 0], [3, 1], [-1 << 26, 0]]), *planes(centroids)).tolist() == [0, 1, 0, 1]


def by_all_products(rows, is_query, k):
    result = {}
    for q, v in rows:
        if is_query(q):
            scores = [(-float(np.float32(v).astype(float) @ np.float32(w).astype(float)), i) for i, w in rows if i != q]
            result[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return result


def found_by_query(df):
    result = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        result.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(result[r.query_id])
    return result


def test_neighbours_equal_brute_force_when_all_leaves_are_needed(spark):
    random = np.random.default_rng(5)
    good = [(i, random.integers(-3, 4, 6).tolist()) for i in range(300)]
    good = [(i, v) for i, v in good if any(v)] + [(400 + i, [1, 2, 0, 0, 0, 1]) for i in range(40)]  # many ties and equal vectors
    bad = [(500, None), (510, []), (520, [0] * 6), (530, [1, None, 0, 0, 0, 0]), (540, [float("nan")] * 6), (550, [float("inf")] + [0] * 5), (None, [1] * 6)]
    found = found_by_query(neighbours(table(spark, good + bad + good[:9]), "vec_id % 10 = 0", k=7, recall=1.0, shelf=64))
    exact = by_all_products(good, lambda i: i % 10 == 0, 7)
    assert found.keys() == exact.keys()
    agree = [len(set(found[q]) & set(exact[q])) / 7 for q in exact]
    assert np.mean(agree) == pytest.approx(1.0)


def test_recall_of_clustered_vectors(spark):
    random = np.random.default_rng(6)
    centres = random.normal(size=(40, 16)) * 3
    rows = [(i, (centres[i % 40] + random.normal(size=16)).tolist()) for i in range(3000)]
    found = found_by_query(neighbours(table(spark, rows), "vec_id % 30 = 0"))
    exact = by_all_products(rows, lambda i: i % 30 == 0, 20)
    shared = [len({i for i, _ in found[q]} & {i for i, _ in exact[q]}) for q in exact]
    assert sum(shared) >= 0.9 * 20 * len(exact)


def test_few_or_no_vectors_to_search(spark):
    assert neighbours(table(spark, []), "vec_id % 2 = 0").collect() == []
    assert neighbours(table(spark, [(1, [1, 2])]), "vec_id % 2 = 0").collect() == []
    assert neighbours(table(spark, [(2, [1, 2])]), "vec_id % 2 = 0").collect() == []
    # A shorter vector counts as ending in zeros.
    assert found_by_query(neighbours(table(spark, [(2, [1, 2]), (3, [5]), (5, [0, 3])]), "vec_id = 2")) == {2: [(5, 6.0), (3, 5.0)]}


def test_a_tree_meets_every_leaf_once():
    points = np.random.default_rng(7).normal(size=(900, 5))
    tree = Tree(points, leaf=20, branches=4)
    for met in tree.best_bins(points[:5], tree.leaves):
        assert len(set(met)) == len(met) == tree.leaves
    assert set(tree.leaf_of(points)) <= set(met)
