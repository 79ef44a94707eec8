"""Exact, distributed DBSCAN.

Textbook rules: a point is *core* when at least ``min_points`` points (itself
and repeats included) lie at distance ``<= eps``; core points within ``eps`` of
each other are linked and each linked group is a cluster; a non-core point
within ``eps`` of a core point is a *border* point of the smallest-numbered
adjacent cluster (or noise when borders count as noise); the rest is noise,
cluster 0.  Clusters are numbered 1, 2, ... by their smallest core point in
coordinate order, so labels do not depend on row order or partitioning.

Equal positions are collapsed into weighted points first.  In two dimensions
the plane is cut into square cells small enough that any two points of a cell
are within ``eps`` (side ``eps / sqrt 2`` for Euclidean, ``eps / 2`` for
Manhattan distance), following Gan and Tao (SIGMOD 2015):

* a cell holding ``min_points`` points is all core;
* other points count neighbours per *sub-cell* (a quarter of a cell side):
  sub-cells wholly within ``eps`` add their weight, wholly outside add
  nothing, and only the boundary band is checked point by point;
* the core points of a cell form one group; two cells are linked when some
  pair of their core sub-cells is wholly within ``eps``, or, failing that,
  when a point check on the boundary sub-cell pairs finds a witness;
* groups linked for certain are merged before any points are compared, and the
  rest after it, by :func:`metrogrid.operators.graph.connected_components`.

No step materialises all pairs of a crowded spot.  In more dimensions vectors are
compared as matrices (:mod:`metrogrid.operators.vector_tiles`); under a caller's own
metric balls take the place of cells, with :mod:`metrogrid.operators.metric_join`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrogrid.operators.graph import connected_components
from metrogrid.operators.metric_join import BY_MATRIX, Metric, euclidean, manhattan, weights_near, within
from metrogrid.operators.vector_tiles import STRIP, links_within
from metrogrid.runtime import bounded_broadcast, cut_lineage, stored

EUCLIDEAN = "euclidean"
MANHATTAN = "manhattan"
_METRICS = {EUCLIDEAN: euclidean, MANHATTAN: manhattan}
_SUB = 4            # sub-cells per cell side
_SEEDS = 500        # vectors drawn to find crowded spots in n dimensions
_SHRINK = 1.0 - 1e-9
_MARGIN = 1e-6      # relative slack on sub-cell boxes for rounding


def _metric(dx: Column, dy: Column, metric: str) -> Column:
    if metric == EUCLIDEAN:
        return F.sqrt(dx * dx + dy * dy)
    if metric == MANHATTAN:
        return dx + dy
    raise ValueError(f"unknown metric {metric!r}")


def _metric_num(dx: float, dy: float, metric: str) -> float:
    return math.hypot(dx, dy) if metric == EUCLIDEAN else dx + dy


def _cell_side(eps: float, metric: str) -> float:
    return (eps / math.sqrt(2.0) if metric == EUCLIDEAN else eps / 2.0) * _SHRINK


def _offsets(reach: int, g: float, eps: float, metric: str) -> list[tuple[int, int]]:
    """Sub-cell offsets whose nearest possible point lies within ``eps``."""
    out = []
    for di in range(-reach, reach + 1):
        for dj in range(-reach, reach + 1):
            dmin = _metric_num(max(0, abs(di) - 1) * g, max(0, abs(dj) - 1) * g, metric)
            if dmin <= eps * (1 + 1e-9):
                out.append((di, dj))
    return out


def _explode(df: DataFrame, offsets: list[tuple[int, int]]) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(a).alias("di"), F.lit(b).alias("dj"))
                    for a, b in offsets])
    return df.withColumn("_o", F.explode(arr)).withColumns({
        "ti": F.col("i") + F.col("_o.di"), "tj": F.col("j") + F.col("_o.dj"),
    }).drop("_o")


def _point_rect(x: Column, y: Column, i: Column, j: Column, g: float, metric: str
                ) -> tuple[Column, Column]:
    """(min, max) distance from a point to sub-cell (i, j), boxes widened."""
    m = g * _MARGIN
    x0, x1 = i * g - m, (i + 1) * g + m
    y0, y1 = j * g - m, (j + 1) * g + m
    dxmin = F.greatest(F.lit(0.0), x0 - x, x - x1)
    dymin = F.greatest(F.lit(0.0), y0 - y, y - y1)
    dxmax = F.greatest(F.abs(x - x0), F.abs(x - x1))
    dymax = F.greatest(F.abs(y - y0), F.abs(y - y1))
    return _metric(dxmin, dymin, metric), _metric(dxmax, dymax, metric)


def _rect_rect_max(di: Column, dj: Column, g: float, metric: str) -> Column:
    m = 2 * g * _MARGIN
    return _metric((F.abs(di) + 1) * g + m, (F.abs(dj) + 1) * g + m, metric)


def _cell_offsets(s: float, eps: float, metric: str) -> list[tuple[int, int]]:
    """Cell offsets that may hold a point within ``eps`` of a point of cell 0."""
    reach = int(math.ceil(eps / s)) + 1
    out = []
    for a in range(-reach, reach + 1):
        for b in range(-reach, reach + 1):
            if _metric_num(max(0, abs(a) - 1) * s, max(0, abs(b) - 1) * s, metric) \
                    <= eps * (1 + 1e-9):
                out.append((a, b))
    return out


def _near_cells(cells: DataFrame, offsets: list[tuple[int, int]], value: str | None
                ) -> DataFrame:
    """For every cell within reach of a listed cell: the sum of ``value`` over
    the listed cells near it (or just the cell, when ``value`` is None)."""
    arr = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in offsets])
    ex = cells.withColumn("_o", F.explode(arr)).select(
        (F.col("ci") + F.col("_o.a")).alias("ci"), (F.col("cj") + F.col("_o.b")).alias("cj"),
        *([F.col(value)] if value else []))
    if value is None:
        return ex.distinct()
    return ex.groupBy("ci", "cj").agg(F.sum(value).alias("upper"))


def _node(ci: Column, cj: Column) -> Column:
    """A long id for cell (ci, cj); ordered like (ci, cj)."""
    return (ci + F.lit(1 << 30)) * F.lit(1 << 31) + (cj + F.lit(1 << 30))


def _in_cells(df: DataFrame, cells: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of ``df`` in the listed cells.  Where these are few, ``df`` stays in place."""
    return df.join(bounded_broadcast(cut_lineage(cells.select(*keys).distinct())), keys, "left_semi")


def dbscan_2d(points: DataFrame, eps: float, min_points: int, x: str = "x",
              y: str = "y", metric: str = EUCLIDEAN, borders_noise: bool = False
              ) -> DataFrame:
    """DBSCAN labels for every distinct position.

    Returns ``x, y, points, role, cluster_id`` (columns renamed back to the
    input names), ``points`` being the number of input rows at the position.
    """
    eps = float(eps)
    s = _cell_side(eps, metric)
    g = s / _SUB
    reach = int(math.ceil(eps / g)) + 1
    offs = _offsets(reach, g, eps, metric)

    base = points.select(F.col(x).cast("double").alias("x"),
                         F.col(y).cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
        & (F.abs("x") < float("inf")) & (F.abs("y") < float("inf")))

    def placed(df: DataFrame) -> DataFrame:
        df = df.withColumns({"i": F.floor(F.col("x") / g), "j": F.floor(F.col("y") / g)})
        df = df.withColumns({"ci": F.floor(F.col("i") / _SUB), "cj": F.floor(F.col("j") / _SUB)})
        return df.withColumn("node", _node(F.col("ci"), F.col("cj")))

    # Only positions are stored; their cells are worked out anew at each reading.
    # Cells are few beside positions, so positions are not moved to meet them.
    pos = placed(stored(base.groupBy("x", "y").agg(F.count(F.lit(1)).alias("w")), "positions"))

    cell_offs = _cell_offsets(s, eps, metric)
    cell_w = cut_lineage(pos.groupBy("node", "ci", "cj").agg(F.sum("w").alias("cw")))
    sub_w = cut_lineage(pos.groupBy("i", "j").agg(F.sum("w").alias("sw")))
    # Upper bound on any neighbour count: all points of the cells within reach.
    upper = _near_cells(cell_w, cell_offs, "cw")
    known = cut_lineage(cell_w.join(upper, ["ci", "cj"], "left").select("node", "cw", "upper"))
    pos = pos.join(bounded_broadcast(known), "node")

    # -- core points ------------------------------------------------------
    sparse = pos.where((F.col("cw") < min_points) & (F.col("upper") >= min_points)) \
        .select("x", "y", "i", "j")
    probe = _explode(sparse, offs).join(
        sub_w.select(F.col("i").alias("ti"), F.col("j").alias("tj"), "sw"), ["ti", "tj"])
    dmin, dmax = _point_rect(F.col("x"), F.col("y"), F.col("ti"), F.col("tj"), g, metric)
    probe = probe.withColumns({"_dmin": dmin, "_dmax": dmax})
    whole = probe.where(F.col("_dmax") <= eps).groupBy("x", "y").agg(
        F.sum("sw").alias("n1"))
    edge = probe.where((F.col("_dmax") > eps) & (F.col("_dmin") <= eps)).select(
        "x", "y", "ti", "tj")
    q = pos.select(F.col("x").alias("qx"), F.col("y").alias("qy"),
                   F.col("i").alias("ti"), F.col("j").alias("tj"), F.col("w").alias("qw"))
    d = _metric(F.abs(F.col("x") - F.col("qx")), F.abs(F.col("y") - F.col("qy")), metric)
    part = edge.join(_in_cells(q, edge, ["ti", "tj"]), ["ti", "tj"]).where(d <= eps).groupBy("x", "y").agg(
        F.sum("qw").alias("n2"))
    counts = sparse.select("x", "y").join(whole, ["x", "y"], "left").join(
        part, ["x", "y"], "left").select(
        "x", "y", (F.coalesce("n1", F.lit(0)) + F.coalesce("n2", F.lit(0))).alias("n"))
    sparse_core = cut_lineage(counts.where(F.col("n") >= min_points).select("x", "y", F.lit(True).alias("_sc")))
    labelled = pos.join(bounded_broadcast(sparse_core), ["x", "y"], "left")
    labelled = placed(stored(labelled.select("x", "y", "w", (
        (F.col("cw") >= min_points) | F.coalesce(F.col("_sc"), F.lit(False))).alias("core")), "core-positions"))

    core = labelled.where("core").select("x", "y", "i", "j", "node")
    core_sub = cut_lineage(core.select("i", "j", "node").distinct())

    # -- links between core cells -------------------------------------------
    a = _explode(core_sub, offs)
    b = core_sub.select(F.col("i").alias("ti"), F.col("j").alias("tj"),
                        F.col("node").alias("node_b"))
    pairs = a.join(b, ["ti", "tj"]).where(F.col("node_b") > F.col("node"))
    pairs = pairs.withColumn(
        "_dmax", _rect_rect_max(F.col("ti") - F.col("i"), F.col("tj") - F.col("j"),
                                g, metric))
    pairs = cut_lineage(pairs)
    # Cells linked for certain are merged first, so that points are compared only
    # between groups that may still turn out to be one cluster.
    sure = pairs.where(F.col("_dmax") <= eps).select(F.col("node").alias("src"),
                                                     F.col("node_b").alias("dst")).distinct()
    nodes = core_sub.select(F.col("node").alias("id")).distinct()
    groups = cut_lineage(connected_components(nodes, sure))
    open_pairs = cut_lineage(
        pairs.where(F.col("_dmax") > eps)
        .join(groups.select(F.col("id").alias("node"), F.col("component").alias("src")), "node")
        .join(groups.select(F.col("id").alias("node_b"), F.col("component").alias("dst")),
              "node_b")
        .where(F.col("src") != F.col("dst")).select("src", "dst", "i", "j", "ti", "tj"))
    ca = core.select(F.col("x").alias("ax"), F.col("y").alias("ay"), "i", "j")
    cb = core.select(F.col("x").alias("bx"), F.col("y").alias("by"),
                     F.col("i").alias("ti"), F.col("j").alias("tj"))
    dd = _metric(F.abs(F.col("ax") - F.col("bx")), F.abs(F.col("ay") - F.col("by")), metric)
    found = (open_pairs.join(_in_cells(ca, open_pairs, ["i", "j"]), ["i", "j"])
             .join(_in_cells(cb, open_pairs, ["ti", "tj"]), ["ti", "tj"]).where(dd <= eps)
             .select("src", "dst").distinct())
    merged = connected_components(groups.select(F.col("component").alias("id")).distinct(), found)
    comp = cut_lineage(
        groups.select("id", F.col("component").alias("_group"))
        .join(merged.withColumnRenamed("id", "_group"), "_group").select("id", "component"))

    # -- numbering: by the smallest core point of each cluster ---------------
    first = core.join(bounded_broadcast(comp.select(F.col("id").alias("node"), "component")), "node") \
        .groupBy("component").agg(F.min(F.struct("x", "y")).alias("_m"))
    numbered = first.withColumn(
        "cluster_id",
        F.row_number().over(Window.orderBy(F.col("_m.x"), F.col("_m.y"))).cast("long"))
    node_cluster = cut_lineage(comp.join(numbered.select("component", "cluster_id"),
                                         "component")
                               .select(F.col("id").alias("node"), "cluster_id"))

    core_lab = labelled.where("core").join(bounded_broadcast(node_cluster), "node").select(
        "x", "y", F.col("w").alias("points"), F.lit("core").alias("role"), "cluster_id")
    noncore = labelled.where(~F.col("core")).select("x", "y", "w", "i", "j", "ci", "cj")
    if borders_noise:
        rest = noncore.select("x", "y", F.col("w").alias("points"),
                              F.lit("noise").alias("role"),
                              F.lit(0).cast("long").alias("cluster_id"))
        out = core_lab.unionByName(rest)
    else:
        csub = core_sub.join(node_cluster, "node").select(
            F.col("i").alias("ti"), F.col("j").alias("tj"), "cluster_id")
        # Only cells with a core cell in reach can hold border points.
        core_cells = labelled.where("core").select("ci", "cj").distinct()
        near_core = _near_cells(core_cells, cell_offs, None)
        candidates = _in_cells(noncore, near_core, ["ci", "cj"])
        probe = _explode(candidates.select("x", "y", "i", "j"), offs).join(csub, ["ti", "tj"])
        dmin, dmax = _point_rect(F.col("x"), F.col("y"), F.col("ti"), F.col("tj"), g, metric)
        probe = probe.withColumns({"_dmin": dmin, "_dmax": dmax})
        sure_b = probe.where(F.col("_dmax") <= eps).select("x", "y", "cluster_id")
        cpts = core.select(F.col("x").alias("qx"), F.col("y").alias("qy"),
                           F.col("i").alias("ti"), F.col("j").alias("tj"))
        d = _metric(F.abs(F.col("x") - F.col("qx")), F.abs(F.col("y") - F.col("qy")), metric)
        edge_b = probe.where((F.col("_dmax") > eps) & (F.col("_dmin") <= eps))
        edge_b = edge_b.join(_in_cells(cpts, edge_b, ["ti", "tj"]), ["ti", "tj"]).where(d <= eps).select("x", "y", "cluster_id")
        border = sure_b.unionByName(edge_b).groupBy("x", "y").agg(
            F.min("cluster_id").alias("cluster_id"))
        rest = noncore.join(border, ["x", "y"], "left").select(
            "x", "y", F.col("w").alias("points"),
            F.when(F.col("cluster_id").isNull(), F.lit("noise"))
            .otherwise(F.lit("border")).alias("role"),
            F.coalesce(F.col("cluster_id"), F.lit(0)).cast("long").alias("cluster_id"))
        out = core_lab.unionByName(rest)
    return out.select(F.col("x").alias(x), F.col("y").alias(y), "points", "role",
                      "cluster_id")


# -- n dimensions ---------------------------------------------------------------

def _dense_balls(pos: DataFrame, eps: float, min_points: int, metric: Metric
                 ) -> tuple[DataFrame, DataFrame]:
    """Crowded spots as balls of radius ``eps / 2``: any two members lie within
    ``eps``, so a ball of ``min_points`` points is all core and one cluster.

    Returns the members, ``vid, v, w, ball``, and the balls, ``ball, v, w, far``
    (seed vector, points, radius).  Seeds are drawn by a hash, so a crowded spot
    has one almost surely; seeds close to an earlier one are left out, which keeps
    balls few.  Vectors outside all balls lose nothing but the shortcut.
    """
    drawn = pos.select("vid", "v").orderBy(F.xxhash64("v"), "vid").limit(_SEEDS)
    seed = F.aggregate(
        F.array_sort(F.collect_list(F.struct("vid", "v"))),
        F.array().cast("array<struct<vid:bigint,v:array<double>>>"),
        lambda kept, s: F.when(F.exists(kept, lambda k: metric(k["v"], s["v"]) <= eps / 4), kept)
        .otherwise(F.concat(kept, F.array(s))))
    seeds = cut_lineage(drawn.agg(seed.alias("kept")).select(F.inline("kept"))).select(
        F.col("vid").alias("id"), "v")
    home = within(pos.select(F.col("vid").alias("id"), "v"), seeds, eps / 2 * _SHRINK, metric).groupBy(
        F.col("left_id").alias("vid")).agg(F.min(F.struct("distance", F.col("right_id").alias("ball"))).alias("h"))
    held = cut_lineage(pos.join(home, "vid").select("vid", "v", "w", "h.ball", F.col("h.distance").alias("far")))
    balls = held.groupBy("ball").agg(F.sum("w").alias("w"), F.max("far").alias("far")).where(
        F.col("w") >= min_points)
    balls = cut_lineage(balls.join(seeds.withColumnRenamed("id", "ball"), "ball"))
    return held.join(balls.select("ball"), "ball", "left_semi").select("vid", "v", "w", "ball"), balls


def _ball_links(members: DataFrame, balls: DataFrame, nodes: DataFrame, sure: DataFrame, eps: float,
                metric: Metric) -> DataFrame:
    """``id, component`` of all core ``nodes``, given their ``sure`` links (``src, dst``).

    Balls whose seeds are within ``eps`` are linked for certain.  Members are
    compared only between balls still apart after that, and only those members
    that can reach the other ball.
    """
    ends = balls.select(F.col("ball").alias("id"), "v")
    a, b = (balls.select(*[F.col(c).alias(f"{c}_{side}") for c in balls.columns]) for side in "ab")
    near = cut_lineage(within(ends, ends, 2 * eps, metric).where("left_id < right_id").select(
        F.col("left_id").alias("ball_a"), F.col("right_id").alias("ball_b"), "distance"))
    seeds = near.where(F.col("distance") <= eps).select(F.col("ball_a").alias("src"), F.col("ball_b").alias("dst"))
    groups = cut_lineage(connected_components(nodes, sure.unionByName(seeds)))
    open_pairs = cut_lineage(
        near.where(F.col("distance") > eps).join(a, "ball_a").join(b, "ball_b")
        .where((F.col("distance") - F.col("far_a") - F.col("far_b")) * _SHRINK <= eps)
        .join(groups.select(F.col("id").alias("ball_a"), F.col("component").alias("src")), "ball_a")
        .join(groups.select(F.col("id").alias("ball_b"), F.col("component").alias("dst")), "ball_b")
        .where("src <> dst"))
    if open_pairs.isEmpty():
        return groups

    def reaching(side: str, other: str) -> DataFrame:
        return open_pairs.join(members.select(F.col("ball").alias(f"ball_{side}"), F.col("v").alias(f"at_{side}")),
                               f"ball_{side}").where(
            metric(F.col(f"at_{side}"), F.col(f"v_{other}")) * _SHRINK <= F.col(f"far_{other}") + eps).select(
            "ball_a", "ball_b", "src", "dst", f"at_{side}")

    found = reaching("a", "b").join(reaching("b", "a").drop("src", "dst"), ["ball_a", "ball_b"]).where(
        metric(F.col("at_a"), F.col("at_b")) <= eps).select("src", "dst").distinct()
    merged = connected_components(groups.select(F.col("component").alias("id")).distinct(), found)
    return groups.select("id", F.col("component").alias("group")).join(
        merged.withColumnRenamed("id", "group"), "group").select("id", "component")


def _components_by_matrix(pos: DataFrame, eps: float, min_points: int, metric: Metric
                          ) -> tuple[DataFrame, DataFrame]:
    """All vectors, ``vid, v, w, core``, and ``id, component`` of the core ones.

    One strip of vectors is enough to tell most others core and to link most of them.
    Only the rest is compared with everything.
    """
    def near(df: DataFrame, others: DataFrame) -> DataFrame:
        found = weights_near(df.select(F.col("vid").alias("id"), "v"), others.select(
            "v", "w", F.lit(0).cast("long").alias("label")), eps, metric).where(F.col("n") >= min_points)
        return found.select(F.col("left_id").alias("vid"))

    def linked(df: DataFrame, others: DataFrame) -> DataFrame:
        return cut_lineage(links_within(df, others, eps, BY_MATRIX[metric]))

    some = cut_lineage(pos.orderBy(F.xxhash64("v"), "vid").limit(STRIP))
    sure = cut_lineage(near(pos, some).unionByName(pos.where(F.col("w") >= min_points).select("vid")).distinct())
    core = cut_lineage(sure.unionByName(near(pos.join(sure, "vid", "left_anti"), pos)))
    lab = cut_lineage(pos.join(core.withColumn("core", F.lit(True)), "vid", "left").fillna(False, ["core"]))
    nodes = stored(lab.where("core").select(F.col("vid").alias("id"), "v"), "core-vectors")
    links = linked(nodes, nodes.orderBy(F.xxhash64("v"), "id").limit(STRIP))
    comp = cut_lineage(connected_components(nodes.select("id"), links))
    # Links inside the largest component are of no more use.
    largest = comp.groupBy("component").count().orderBy(F.desc("count"), "component").limit(1)
    apart = nodes.join(comp.join(largest, "component", "left_anti"), "id", "left_semi")
    return lab, connected_components(nodes.select("id"), links.unionByName(linked(apart, nodes)))


def _components_by_balls(pos: DataFrame, eps: float, min_points: int, metric: Metric
                         ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Vectors outside of balls, ``vid, v, w, core``; the members of balls, ``vid, v,
    w, ball``; and ``id, component`` of the core vectors and balls."""
    members, balls = _dense_balls(pos, eps, min_points, metric)
    members = cut_lineage(members)
    single = cut_lineage(pos.join(members.select("vid"), "vid", "left_anti"))

    # -- neighbours of single vectors: each other, and balls as wholes ----------
    ids = single.select(F.col("vid").alias("id"), "v")
    pairs = cut_lineage(
        within(ids, ids, eps, metric).where("left_id <> right_id")
        .select(F.col("left_id").alias("vid"), F.col("right_id").alias("node"))
        .join(single.select(F.col("vid").alias("node"), F.col("w").alias("n")), "node"))
    around = cut_lineage(
        within(ids, balls.select(F.col("ball").alias("id"), "v"), 1.5 * eps, metric)
        .select(F.col("left_id").alias("vid"), F.col("right_id").alias("ball"), "distance")
        .join(balls.select("ball", "far", "w"), "ball"))
    whole = F.col("distance") + F.col("far") <= eps * _SHRINK
    # A vector at the edge of a ball is compared with its members.
    edge = around.where(~whole & ((F.col("distance") - F.col("far")) * _SHRINK <= eps)).select("vid", "ball").join(
        single.select("vid", F.col("v").alias("at")), "vid").join(members.select("ball", "v", "w"), "ball").where(
        metric(F.col("at"), F.col("v")) <= eps).groupBy("vid", "ball").agg(F.sum("w").alias("n"))
    touched = cut_lineage(around.where(whole).select("vid", "ball", F.col("w").alias("n")).unionByName(edge)).select(
        "vid", F.col("ball").alias("node"), "n")
    near = pairs.select("vid", "node", "n").unionByName(touched)
    lab = cut_lineage(single.join(near.groupBy("vid").agg(F.sum("n").alias("n")), "vid", "left").withColumn(
        "core", (F.col("w") + F.coalesce("n", F.lit(0))) >= min_points).drop("n"))

    # -- linked core vectors and balls --------------------------------------
    nodes = cut_lineage(lab.where("core").select(F.col("vid").alias("id")).unionByName(
        balls.select(F.col("ball").alias("id"))))
    links = near.join(nodes.withColumnRenamed("id", "vid"), "vid", "left_semi").join(
        nodes.withColumnRenamed("id", "node"), "node", "left_semi").select(
        F.col("vid").alias("src"), F.col("node").alias("dst"))
    return lab, members, _ball_links(members, balls, nodes, links, eps, metric)


def dbscan_nd(points: DataFrame, eps: float, min_points: int, features: str = "features",
              metric: str | Metric = EUCLIDEAN, borders_noise: bool = False) -> DataFrame:
    """DBSCAN on vectors of any width; labels each distinct vector.

    Returns ``features, points, role, cluster_id``.  ``metric`` is Euclidean,
    Manhattan or a caller's own distance between two array columns.  Under a caller's
    own, members of a crowded spot count as one node (:func:`_dense_balls`), so pairs
    are listed only between vectors outside of such spots.
    """
    own = _METRICS.get(metric, metric)
    eps = float(eps)
    vecs = points.select(F.col(features).cast("array<double>").alias("v")).where(F.col("v").isNotNull())
    pos = cut_lineage(vecs.groupBy("v").agg(F.count(F.lit(1)).alias("w")).withColumn(
        "vid", F.monotonically_increasing_id()))
    if own in BY_MATRIX:
        lab, comp = _components_by_matrix(pos, eps, min_points, own)
        core = lab.where("core").select("v", "w", F.col("vid").alias("id"))
    else:
        lab, members, comp = _components_by_balls(pos, eps, min_points, own)
        core = members.select("v", "w", F.col("ball").alias("id")).unionByName(
            lab.where("core").select("v", "w", F.col("vid").alias("id")))
    comp = cut_lineage(comp)
    first = core.join(comp, "id").groupBy("component").agg(F.min("v").alias("_m"))
    numbered = first.withColumn("cluster_id", F.row_number().over(Window.orderBy("_m")).cast("long"))
    cluster = cut_lineage(comp.join(numbered, "component").select("id", "cluster_id"))
    core_lab = core.join(cluster, "id").select(
        "v", F.col("w").alias("points"), F.lit("core").alias("role"), "cluster_id")
    rest = lab.where(~F.col("core")).select("vid", "v", F.col("w").alias("points"))
    if borders_noise:
        rest = rest.withColumn("cluster_id", F.lit(None).cast("long"))
    else:
        near = weights_near(rest.select(F.col("vid").alias("id"), "v"), core_lab.select(
            "v", F.col("points").alias("w"), F.col("cluster_id").alias("label")), eps, own)
        rest = rest.join(near.groupBy(F.col("left_id").alias("vid")).agg(
            F.min("label").alias("cluster_id")), "vid", "left")
    return core_lab.unionByName(rest.select(
        "v", "points", F.when(F.col("cluster_id").isNull(), "noise").otherwise("border").alias("role"),
        F.coalesce("cluster_id", F.lit(0).cast("long")).alias("cluster_id"))).withColumnRenamed("v", features)


def predict(model: DataFrame, new_points: DataFrame, eps: float, min_points: int,
            x: str = "x", y: str = "y", key: str = "key",
            borders_noise: bool = False) -> DataFrame:
    """Label new points against a fitted 2-D labelling (Euclidean).

    ``model`` has ``x, y, points, role, cluster_id`` per distinct position.
    For each new point, with the model points within ``eps`` (counted with
    their repeats): the smallest cluster with at least ``min_points - 1`` such
    members; else the smallest cluster with any (unless borders are noise);
    else -1 when at least ``min_points - 1`` are noise; else 0.
    """
    s = float(eps) * (1.0 + 1e-9)
    m = model.select(F.col(x).alias("mx"), F.col(y).alias("my"), "points", "role",
                     "cluster_id").withColumns({
                         "_tx": F.floor(F.col("mx") / s), "_ty": F.floor(F.col("my") / s)})
    offs = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"))
                     for a in (-1, 0, 1) for b in (-1, 0, 1)])
    q = new_points.select(key, F.col(x).alias("qx"), F.col(y).alias("qy")).withColumns({
        "_tx": F.floor(F.col("qx") / s), "_ty": F.floor(F.col("qy") / s)})
    q = q.withColumn("_o", F.explode(offs)).withColumns({
        "_tx": F.col("_tx") + F.col("_o.a"), "_ty": F.col("_ty") + F.col("_o.b")})
    near = q.join(m, ["_tx", "_ty"]).where(
        F.sqrt(F.pow(F.col("qx") - F.col("mx"), 2) + F.pow(F.col("qy") - F.col("my"), 2))
        <= float(eps))
    return _labelled_by_neighbours(new_points, near, key, min_points, borders_noise)


def _labelled_by_neighbours(new_points: DataFrame, near: DataFrame, key: str, min_points: int,
                            borders_noise: bool) -> DataFrame:
    """Adds ``cluster_id`` by the model points near each new one: ``near`` has the
    ``key`` and their ``points, cluster_id``."""
    per = near.where(F.col("cluster_id") > 0).groupBy(key, "cluster_id").agg(F.sum("points").alias("n"))
    noise = near.where(F.col("cluster_id") == 0).groupBy(key).agg(F.sum("points").alias("nn"))
    found = per.groupBy(key).agg(
        F.min(F.when(F.col("n") >= min_points - 1, F.col("cluster_id"))).alias("c1"),
        F.min("cluster_id").alias("c2"))
    label = F.when(F.col("c1").isNotNull(), F.col("c1"))
    if not borders_noise:
        label = label.when(F.col("c2").isNotNull(), F.col("c2"))
    label = label.when(F.coalesce("nn", F.lit(0)) >= min_points - 1, F.lit(-1)).otherwise(F.lit(0))
    return new_points.join(found, key, "left").join(noise, key, "left").withColumn(
        "cluster_id", label.cast("long")).drop("c1", "c2", "nn")


def predict_nd(model: DataFrame, new_points: DataFrame, eps: float, min_points: int,
               features: str = "features", metric: str | Metric = EUCLIDEAN,
               borders_noise: bool = False) -> DataFrame:
    """``new_points`` with the ``cluster_id`` that :func:`predict`'s rules give them
    under a labelling by :func:`dbscan_nd`.  New points don't affect each other."""
    new = cut_lineage(new_points.select(F.col(features).alias("v")).distinct().withColumn(
        "id", F.monotonically_increasing_id()))
    old = model.select(F.col(features).alias("v"), F.col("cluster_id").alias("label"), F.col("points").alias("w"))
    near = weights_near(new.select("id", "v"), old, eps, _METRICS.get(metric, metric)).join(
        new.select(F.col("id").alias("left_id"), F.col("v").alias(features)), "left_id").select(
        features, F.col("label").alias("cluster_id"), F.col("n").alias("points"))
    return _labelled_by_neighbours(new_points, cut_lineage(near), features, min_points, borders_noise)


def split_noise(labels: DataFrame) -> DataFrame:
    """Tags each labelled row ``noise`` (cluster 0) or ``clustered``."""
    return labels.withColumn(
        "subset", F.when(F.col("cluster_id") == 0, F.lit("noise")).otherwise(F.lit("clustered")))


def single_points(labels: DataFrame, weight: str = "points") -> DataFrame:
    """One row per point instead of one per position, all else repeated."""
    block = 1 << 16     # keeps the arrays of crowded positions short
    blocks = labels.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("long"), F.col(weight) - 1,
                                                             F.lit(block).cast("long"))))
    n = F.least(F.lit(block), F.col(weight) - F.col("_from")).cast("int")
    return blocks.withColumn("_one", F.explode(F.array_repeat(F.lit(True), n))).drop("_from", "_one", weight)


def cluster_sizes(labels: DataFrame, weight: str = "points") -> DataFrame:
    """Points per cluster, noise as cluster 0."""
    return labels.groupBy("cluster_id").agg(F.sum(weight).cast("long").alias("points"))
