"""Density clusters of vectors against brute force, with crowded spots."""

import random

import pytest
from pyspark.sql import functions as F

from metrogrid.operators import dbscan as db


def brute_force(vectors, eps, least, distance):
    """``vector: (role, cluster)`` by the definition, comparing all pairs."""
    near = {i: [j for j, w in enumerate(vectors) if distance(v, w) <= eps] for i, v in enumerate(vectors)}
    core = {i for i in near if len(near[i]) >= least}
    cluster, n = {}, 0
    for i in sorted(core, key=lambda i: vectors[i]):
        if i not in cluster:
            n, todo = n + 1, [i]
            while todo:
                j = todo.pop()
                if j not in cluster:
                    cluster[j] = n
                    todo += [k for k in near[j] if k in core]
    out = {}
    for i, v in enumerate(vectors):
        c = cluster.get(i) or min((cluster[j] for j in near[i] if j in core), default=0)
        out[tuple(v)] = ("core" if i in core else "border" if c else "noise", c)
    return out


@pytest.mark.parametrize("width, metric", [(2, db.EUCLIDEAN), (5, db.MANHATTAN)])
def test_crowded_spots_equal_brute_force(spark, width, metric):
    rng = random.Random(width)
    # Spots a little more or less than eps apart, so balls link by members alone.
    spots = [[x] + [0.0] * (width - 1) for x in (0, 1.7, 3.5, 9, 10.9, 30)]
    vectors = [[x + rng.uniform(-0.5, 0.5) / (1 if metric == db.EUCLIDEAN else width) for x in rng.choice(spots)]
               for _ in range(500)]
    vectors += [[x + rng.uniform(-4, 4) / width for x in rng.choice(spots)] for _ in range(120)] + vectors[:40]
    distance = ((lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b)) ** 0.5) if metric == db.EUCLIDEAN
                else lambda a, b: sum(abs(x - y) for x, y in zip(a, b)))
    want = brute_force(vectors, 1.0, 6, distance)
    found = db.dbscan_nd(spark.createDataFrame([(v,) for v in vectors], "features array<double>"), 1.0, 6,
                         metric=metric).collect()
    assert {tuple(r.features): (r.role, r.cluster_id) for r in found} == want
    assert sum(r.points for r in found) == len(vectors)
    assert {role for role, _ in want.values()} == {"core", "border", "noise"}


def test_one_crowded_spot_lists_few_pairs(spark, monkeypatch):
    """Comparisons grow with the vectors, not with their pairs."""
    compared = []
    search = db.within

    def counted(left, right, *rest):
        found = search(left, right, *rest)
        compared.append(found.count())
        return found

    monkeypatch.setattr(db, "within", counted)
    rng = random.Random(1)
    vectors = [([rng.uniform(0, 0.2) for _ in range(4)],) for _ in range(2000)]
    labels = db.dbscan_nd(spark.createDataFrame(vectors, "features array<double>"), 1.0, 5).collect()
    assert {(r.role, r.cluster_id) for r in labels} == {("core", 1)} and len(labels) == 2000
    assert sum(compared) < 20 * len(vectors)


def greatest_gap(a, b):
    """A caller's own metric: the widest gap on one axis."""
    return F.array_max(F.zip_with(a, b, lambda u, v: F.abs(u - v)))
