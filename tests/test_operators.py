import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from metrogrid.operators import dbscan as db
from metrogrid.operators import graph as g
from metrogrid.operators import models as mo
from metrogrid.operators import spatial as sp
from metrogrid.operators.entries import apply_entry_changes, compare_entry_sets, expand_copies
from metrogrid.operators.flows import hourly_baseline, od_flows


def brute_dbscan(pts, eps, minp, metric, borders_noise=False):
    """Expected labelling by direct pairwise comparison."""
    def d(a, b):
        dx, dy = abs(a[0] - b[0]), abs(a[1] - b[1])
        return math.hypot(dx, dy) if metric == "euclidean" else dx + dy
    uniq = sorted(set(pts))
    w = {p: pts.count(p) for p in uniq}
    core = {p for p in uniq if sum(w[q] for q in uniq if d(p, q) <= eps) >= minp}
    parent = {p: p for p in core}

    def find(p):
        while parent[p] != p:
            parent[p] = parent[parent[p]]
            p = parent[p]
        return p
    cl = sorted(core)
    for i, p in enumerate(cl):
        for q in cl[i + 1:]:
            if d(p, q) <= eps:
                parent[find(p)] = find(q)
    groups = {}
    for p in cl:
        groups.setdefault(find(p), []).append(p)
    order = sorted(groups.values(), key=min)
    cid = {}
    for n, members in enumerate(order, start=1):
        for p in members:
            cid[p] = n
    out = {}
    for p in uniq:
        if p in core:
            out[p] = ("core", cid[p])
        else:
            near = [cid[q] for q in core if d(p, q) <= eps]
            if near and not borders_noise:
                out[p] = ("border", min(near))
            else:
                out[p] = ("noise", 0)
    return out


@pytest.mark.parametrize("metric,eps,minp", [("euclidean", 1.0, 3), ("manhattan", 1.5, 4),
                                             ("euclidean", 0.35, 2)])
def test_dbscan_2d_matches_brute_force(spark, metric, eps, minp):
    rnd = random.Random(7)
    pts = [(round(rnd.uniform(0, 10), 2), round(rnd.uniform(0, 6), 2)) for _ in range(300)]
    pts += [(5.0, 5.0)] * 12 + [(-3.25, 1.5)] * 2
    df = spark.createDataFrame(pts, "x double, y double").repartition(5)
    got = {(r.x, r.y): (r.role, r.cluster_id) for r in
           db.dbscan_2d(df, eps, minp, metric=metric).collect()}
    assert got == brute_dbscan(pts, eps, minp, metric)


def test_dbscan_small_case(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.0, 0.0), (2.0, 0.0), (3.0, 0.0), (9.0, 0.0)],
                               "x double, y double")
    got = {r.x: (r.role, r.cluster_id) for r in db.dbscan_2d(df, 1.0, 3).collect()}
    assert got == {0.0: ("border", 1), 1.0: ("core", 1), 2.0: ("core", 1),
                   3.0: ("border", 1), 9.0: ("noise", 0)}
    nd = spark.createDataFrame([([x],) for x in (0.0, 1.0, 2.0, 3.0, 9.0)], "features array<double>")
    got = {r.features[0]: r.cluster_id for r in
           db.dbscan_nd(nd, 1.0, 3, borders_noise=True).collect()}
    assert got == {0.0: 0, 1.0: 1, 2.0: 1, 3.0: 0, 9.0: 0}


def test_dbscan_predict(spark):
    model = spark.createDataFrame(
        [(0.0, 0.0, 1, "border", 2), (1.0, 0.0, 1, "core", 2), (2.0, 0.0, 1, "core", 2),
         (3.0, 0.0, 1, "border", 2), (9.0, 0.0, 1, "noise", 0), (10.5, 0.0, 1, "noise", 0)],
        "x double, y double, points long, role string, cluster_id long")
    new = spark.createDataFrame([("a", 1.5, 0.0), ("b", 4.0, 0.0), ("c", 20.0, 0.0),
                                 ("d", 9.75, 0.0)], "key string, x double, y double")
    got = {r.key: r.cluster_id for r in db.predict(model, new, 1.0, 3).collect()}
    assert got == {"a": 2, "b": 2, "c": 0, "d": -1}


def test_eps_pairs_and_neighbor_counts(spark):
    rnd = random.Random(3)
    pts = [(round(rnd.uniform(0, 1), 3), round(rnd.uniform(0, 1), 3)) for _ in range(400)]
    pts += [pts[0]] * 3
    df = spark.createDataFrame(pts, "lon double, lat double")
    eps = 0.05
    got = {(r.lon_a, r.lat_a, r.lon_b, r.lat_b) for r in
           sp.eps_neighbor_pairs(df.distinct(), eps).collect()}
    u = sorted(set(pts))
    want = {(a + b) for i, a in enumerate(u) for b in u[i + 1:]
            if math.hypot(a[0] - b[0], a[1] - b[1]) <= eps}
    assert got == want
    nc = {(r.lon, r.lat): (r.points, r.neighbors) for r in sp.neighbor_counts(df, eps).collect()}
    for p in u:
        n = sum(1 for q in pts if math.hypot(p[0] - q[0], p[1] - q[1]) <= eps)
        assert nc[p] == (pts.count(p), n)


def test_neighbors_in_a_crowded_spot_are_counted_without_listing_pairs(spark):
    rnd = random.Random(5)
    pts = list({(round(rnd.gauss(121.4, 0.004), 5), round(rnd.gauss(31.2, 0.004), 5)) for _ in range(1500)})
    df = spark.createDataFrame([*pts, *pts[:20], (None, 31.0), (math.inf, 31.0)], "lon double, lat double")
    want = {(a, b): sum(1 + (i < 20) for i, (c, d) in enumerate(pts) if math.sqrt((a - c) ** 2 + (b - d) ** 2) <= 0.002)
            for a, b in pts} | {(None, 31.0): 1, (math.inf, 31.0): 1}
    for most in (1_000_000, 200):
        found = sp.neighbor_counts(df, 0.002, most=most)
        assert {(r.lon, r.lat): r.neighbors for r in found.collect()} == want
        assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString().replace("Join LeftOuter", "")


def test_boxes(spark):
    boxes = spark.createDataFrame([("q", 0.0, 2.0, 0.0, 2.0)],
                                  "site string, xmin double, xmax double, ymin double, ymax double")
    pts = spark.createDataFrame([("p", 2.0, 2.0), ("n", float("nan"), 1.0)],
                                "k string, lon double, lat double")
    assert [r.k for r in sp.box_contains_join(boxes, pts).collect()] == ["p"]
    assert sp.box_contains_join(boxes, pts, strict=True).count() == 0
    rects = spark.createDataFrame([(1, 2.0, 3.0, 0.0, 1.0), (2, 2.5, 3.0, 0.0, 1.0)],
                                  "cell int, xmin double, xmax double, ymin double, ymax double")
    assert [r.cell for r in sp.box_intersects_join(boxes, rects, "site", "cell").collect()] == [1]


def test_histogram(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "value double")
    got = [(r.bucket, r["count"]) for r in sp.equal_width_histogram(df, 2).orderBy("bucket").collect()]
    assert got == [(1, 2), (2, 3)]
    one = spark.createDataFrame([(3.0,), (3.0,)], "value double")
    assert [(r.low, r.high, r["count"]) for r in sp.equal_width_histogram(one, 16).collect()] == [(3.0, 3.0, 2)]
    with pytest.raises(ValueError):
        sp.equal_width_histogram(one.where("value > 10"), 4)


def test_shortest_paths_and_components(spark):
    v = spark.createDataFrame([(i,) for i in range(1, 5)], "id long")
    e = spark.createDataFrame([(1, 2, 5.0), (1, 3, 1.0), (3, 2, 1.0), (4, 1, 1.0)],
                              "src long, dst long, cost double")
    got = {r.id: r.distance for r in g.shortest_paths(v, e, 1).collect()}
    assert got == {1: 0.0, 2: 2.0, 3: 1.0, 4: None}
    rnd = random.Random(11)
    n = 60
    edges = [(rnd.randrange(n), rnd.randrange(n)) for _ in range(45)] + [(i, i + 1) for i in range(40, 55)]
    parent = list(range(n))

    def find(a):
        while parent[a] != a:
            a = parent[a]
        return a
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    want = {i: min(j for j in range(n) if find(j) == find(i)) for i in range(n)}
    vv = spark.createDataFrame([(i,) for i in range(n)], "id long")
    ee = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.component for r in g.connected_components(vv, ee).collect()}
    assert got == want


def test_graph_degrees(spark):
    e = spark.createDataFrame([(1, 2, 3), (2, 1, 1), (2, 3, 5)], "src long, dst long, weight long")
    d = {r.id: (r.in_degree, r.out_degree) for r in g.degrees(e).collect()}
    assert d == {1: (1, 1), 2: (1, 2), 3: (1, 0)}
    m = {r.kind: (r.id, r.degree) for r in g.max_degree(g.degrees(e)).collect()}
    assert m == {"in": (1, 1), "out": (2, 2), "total": (2, 3)}


def test_gradient_descent_example(spark):
    df = spark.createDataFrame([([1.0, 0.0], 2.0), ([0.0, 1.0], 3.0), ([1.0, 1.0], 5.0),
                                ([2.0, 1.0], 7.0)], "features array<double>, label double")
    xtx, xty, n, _ = mo.gram_matrix(df)
    w = mo.gradient_descent(xtx, xty, n, 0.1, 10)
    assert np.allclose(w, [1.704507, 1.291621], atol=1e-6)
    exact = mo.least_squares(xtx, xty)
    x = np.array([[1, 0], [0, 1], [1, 1], [2, 1]], float)
    assert np.allclose(exact, np.linalg.lstsq(x, [2, 3, 5, 7], rcond=None)[0])


def test_canopy_laws(spark):
    rnd = random.Random(2)
    rows = [(f"d{i}", [float(rnd.randrange(6)), float(rnd.randrange(4))]) for i in range(80)]
    rows += [rows[0]] * 3
    df = spark.createDataFrame(rows, "device_id string, features array<double>")
    cs = [r.features for r in mo.canopy_centers(df, 0.5, tile_dims=2).collect()]

    def sq(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))
    for i, a in enumerate(cs):
        for b in cs[i + 1:]:
            assert sq(a, b) >= 0.5
    for _, v in rows:
        assert any(sq(v, c) < 0.5 for c in cs)
    import hashlib
    order = sorted(set((hashlib.md5(d.encode()).hexdigest(), tuple(v)) for d, v in rows))
    want = []
    for _, v in order:
        if not any(sq(v, c) < 0.5 for c in want):
            want.append(list(v))
    assert sorted(map(tuple, cs)) == sorted(map(tuple, want))


def test_entries(spark):
    k = ["station_key", "lnglat"]
    t = "station_key string, lnglat string"
    base = spark.createDataFrame([("a", "1"), ("a", "1"), ("b", "2")], t)
    dels = spark.createDataFrame([("a", "1"), ("c", "3")], t)
    r = apply_entry_changes(base, base.limit(0), dels, k)
    assert sorted((x.station_key, x.copies) for x in r.collect()) == [("a", 1), ("b", 1)]
    diff = compare_entry_sets(base, expand_copies(r), k).collect()
    assert [(x.side, x.station_key, x.copies) for x in diff] == [("a_only", "a", 1)]


def test_flow_scaling_and_baseline(spark):
    tr = spark.createDataFrame([("2016-03-01", 8, 157, 157, "d")] * 3,
                               "day string, hour int, from_cell int, to_cell int, device_id string"
                               ).withColumn("day", F.to_date("day"))
    fac = spark.createDataFrame([("20160301", 10.9)], "day string, factor double")
    assert od_flows(tr, fac).first().scaled == 30
    rows = ([("2016-03-01", 8, 5, 5)] * 40 + [("2016-03-01", 8, 5, -1)] * 21
            + [("2016-03-01", 8, 5, 6)] * 99)
    t2 = spark.createDataFrame(rows, "day string, hour int, from_cell int, to_cell int"
                               ).withColumn("day", F.to_date("day"))
    one = spark.createDataFrame([("20160301", 1.0)], "day string, factor double")
    assert hourly_baseline(od_flows(t2, one)).first().baseline == 1
