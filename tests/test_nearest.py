"""Nearest entries against brute force, on points made up for the test."""

import math
import random

import numpy as np
import pytest

from metrogrid.operators.nearest import Tiles, knn_join, tiles_in_reach


def clustered(rng, n, spots=((0.2, 0.2, 1e-4), (0.7, 0.9, 1e-3), (0.5, 0.5, 0.5))):
    """Most points in two small spots, some anywhere."""
    chosen = rng.choices(spots, (6, 3, 1), k=n)
    return [(x + rng.uniform(-r, r), y + rng.uniform(-r, r)) for x, y, r in chosen]


@pytest.mark.parametrize("k, sample", [(1, 100_000), (3, 100_000), (12, 200)])
def test_nearest_entries_equal_brute_force(spark, k, sample):
    rng = random.Random(k)
    entries = [(*p, f"s{i:04d}") for i, p in enumerate(clustered(rng, 900))]
    entries += [(*entries[0][:2], f"t{i}") for i in range(40)] + [(float("nan"), 0.0, "u"), (None, 1.0, "v")]
    queries = clustered(rng, 150) + [(0.2, 0.2), (-30.0, 4.0), entries[0][:2], (None, 0.1), (float("inf"), 0.0)]
    found = knn_join(spark.createDataFrame(queries * 2, "lon double, lat double"),
                     spark.createDataFrame(entries, "ex double, ey double, entry_id string"), k, sample=sample)
    got = {}
    for r in found.collect():
        got.setdefault((r.lon, r.lat), []).append((r["rank"], r.distance, r.entry_id))
    valid = [e for e in entries if e[0] is not None and not math.isnan(e[0])]
    assert len(got) == len(set(queries)) - 2
    for (x, y), rows in got.items():
        near = sorted((math.sqrt((x - a) ** 2 + (y - b) ** 2), i) for a, b, i in valid)[:k]
        assert sorted(rows) == [(n, *r) for n, r in enumerate(near, 1)]


@pytest.mark.parametrize("k", [1, 4])
def test_queries_stay_in_place_unless_a_list_of_entries_is_full(spark, k):
    rng = random.Random(k)
    queries = spark.createDataFrame(clustered(rng, 60), "lon double, lat double")
    entries = spark.createDataFrame([(*p, f"s{i:03d}") for i, p in enumerate(clustered(rng, 300))],
                                    "ex double, ey double, entry_id string")
    whole, parts = knn_join(queries, entries, k), knn_join(queries, entries, k, longest_list=3)
    plan = whole._jdf.queryExecution().optimizedPlan().toString()
    assert not [step for step in ("Window", "Sort", "Aggregate") if step in plan]
    assert "Aggregate" in parts._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(whole.collect()) == sorted(parts.collect())


def test_few_or_no_entries(spark):
    queries = spark.createDataFrame([(0.0, 0.0), (1.0, 1.0)], "lon double, lat double")
    entries = spark.createDataFrame([(0.0, 1.0, "a"), (3.0, 0.0, "b")], "ex double, ey double, entry_id string")
    assert knn_join(queries, entries, 5).count() == 4
    for q, e, k in ((queries, entries, 0), (queries.limit(0), entries, 2), (queries, entries.limit(0), 2)):
        assert knn_join(q, e, k).columns == ["lon", "lat", "rank", "entry_id", "distance"]
        assert knn_join(q, e, k).count() == 0


def test_compared_entries_stay_few_where_entries_cluster():
    rng = random.Random(8)
    compared = []
    for n in (2_000, 20_000):
        points, queries = np.array(clustered(rng, n)), np.array(clustered(rng, 1_000))
        tiles = Tiles(np.array([-0.1, -0.1]), np.array([1.1, 1.1]))
        tiles.split([(points, 8), (queries, 4)])
        of = tiles.of(*points.T)
        held = np.unique(of)
        boxes = np.array([[*points[of == t].min(axis=0), *points[of == t].max(axis=0)] for t in held])
        counts = np.bincount(of)[held]
        home = tiles.boxes()[tiles.of(*queries.T)]
        compared.append(np.median([counts[near].sum() for _, near in tiles_in_reach(home, boxes, counts, 1)]))
    assert max(compared) < 150
