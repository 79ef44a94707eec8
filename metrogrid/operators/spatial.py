"""Distributed spatial operators on plain coordinate columns.

A bare distance predicate in a join is planned as a nested loop, so every
operator here turns it into an equi-join on square tiles: one side is placed in
its tile, the other is replicated to the tiles it may reach, and the exact test
runs on the matched pairs only.  Tiles are slightly wider than the search
distance so that rounding cannot put a matching pair two tiles apart.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogrid.operators.near_counts import weights_within
from metrogrid.runtime import bounded_broadcast, cut_lineage, share_package, stored

_WIDEN = 1.0 + 1e-9
#: Neighbours are counted in blocks of this many search distances a side, and of at
#: most this many positions.
BLOCK_SIDE = 32
BLOCK_POSITIONS = 250_000


def finite(*cols: Column) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & c.isNotNull() & (F.abs(c) < F.lit(float("inf")))
    return cond


def _explode_offsets(df: DataFrame, tx: str, ty: str, offsets: list[tuple[int, int]]) -> DataFrame:
    offs = F.array(*[F.struct(F.lit(i).alias("di"), F.lit(j).alias("dj")) for i, j in offsets])
    return (df.withColumn("_o", F.explode(offs))
              .withColumn(tx, F.col(tx) + F.col("_o.di"))
              .withColumn(ty, F.col(ty) + F.col("_o.dj"))
              .drop("_o"))


# -- eps neighbours ---------------------------------------------------------

def splitting_axes(vectors: DataFrame, features: str, side: float, n_axes: int) -> list[int]:
    """The coordinates on which tiles of ``side`` split the vectors best: those
    where the fewest pairs of vectors share a tile.  One row per axis is collected."""
    tiles = vectors.select(F.posexplode(features).alias("axis", "x")).groupBy(
        "axis", F.floor(F.col("x") / F.lit(float(side)))).agg(
        F.count(F.lit(1)).cast("double").alias("n"))
    best = tiles.groupBy("axis").agg(F.sum(F.col("n") * F.col("n")).alias("pairs")).orderBy(
        "pairs", "axis").limit(n_axes)
    return sorted(r["axis"] for r in best.collect()) or [0]


def eps_neighbor_pairs(points: DataFrame, eps: float, x: str = "lon", y: str = "lat"
                       ) -> DataFrame:
    """Unordered pairs of different positions at Euclidean distance ``<= eps``.

    ``points`` holds distinct positions.  Returns ``{x}_a, {y}_a, {x}_b, {y}_b,
    distance`` with ``(x_a, y_a)`` lexicographically smaller than ``(x_b, y_b)``.
    """
    s = float(eps) * _WIDEN
    pts = points.select(F.col(x).alias("xa"), F.col(y).alias("ya")).where(
        finite(F.col("xa"), F.col("ya")))
    a = pts.withColumns({"_tx": F.floor(F.col("xa") / s), "_ty": F.floor(F.col("ya") / s)})
    # The second position of a pair is never in a tile further west than the first.
    b = _explode_offsets(
        pts.select(F.col("xa").alias("xb"), F.col("ya").alias("yb"))
        .withColumns({"_tx": F.floor(F.col("xb") / s), "_ty": F.floor(F.col("yb") / s)}),
        "_tx", "_ty", [(i, j) for i in (-1, 0) for j in (-1, 0, 1)])
    pairs = a.join(b, ["_tx", "_ty"], "inner")
    smaller = (F.col("xa") < F.col("xb")) | (
        (F.col("xa") == F.col("xb")) & (F.col("ya") < F.col("yb")))
    d = F.sqrt(F.pow(F.col("xa") - F.col("xb"), 2) + F.pow(F.col("ya") - F.col("yb"), 2))
    return pairs.where(smaller).withColumn("distance", d).where(
        F.col("distance") <= F.lit(float(eps))
    ).select(
        F.col("xa").alias(f"{x}_a"), F.col("ya").alias(f"{y}_a"),
        F.col("xb").alias(f"{x}_b"), F.col("yb").alias(f"{y}_b"), "distance",
    )


def neighbor_counts(points: DataFrame, eps: float, x: str = "lon", y: str = "lat",
                    most: int = BLOCK_POSITIONS) -> DataFrame:
    """For each distinct position: ``points`` there and ``neighbors`` = points
    within ``eps`` (Euclidean), those at the same position included.

    Equal positions are collapsed into weights first.  Pairs are never listed: the
    plane is cut into blocks, and each block is counted together with a rim of
    width ``eps``.  A block of more than ``most`` positions is cut into parts, and
    each part is counted against each.
    """
    eps = float(eps)
    share_package(points.sparkSession)
    pos = stored(points.groupBy(F.col(x).alias("x"), F.col(y).alias("y")).agg(
        F.count(F.lit(1)).alias("points")), "positions")
    side, rim = F.lit(BLOCK_SIDE * eps), F.lit(eps * (1 + 1e-6))

    def blocks(c: str) -> Column:
        return F.explode(F.sequence(F.floor((F.col(c) - rim) / side), F.floor((F.col(c) + rim) / side)))

    placed = pos.where(finite(F.col("x"), F.col("y"))).withColumn("bx", blocks("x")).withColumn("by", blocks("y"))
    full = placed.groupBy("bx", "by").agg(F.ceil(F.count(F.lit(1)) / F.lit(most)).alias("parts")).where("parts > 1")
    home = (F.floor(F.col("x") / side) == F.col("bx")) & (F.floor(F.col("y") / side) == F.col("by"))
    placed = placed.join(bounded_broadcast(cut_lineage(full)), ["bx", "by"], "left").withColumns({
        "home": home, "parts": F.coalesce("parts", F.lit(1))})
    part = F.pmod(F.xxhash64("x", "y"), F.col("parts"))
    # A position is counted by every part of its block, and its own part asks every part.
    placed = placed.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    same = F.col("part") == F.col("other")
    roles = placed.select("bx", "by", "x", "y", "points", F.inline(F.array(
        F.struct(F.col("other").alias("asking"), F.col("part").alias("counted"), (F.col("home") & same).alias("asks"),
                 F.lit(True).alias("counts")),
        F.struct(F.col("part").alias("asking"), F.col("other").alias("counted"), (F.col("home") & ~same).alias("asks"),
                 F.lit(False).alias("counts"))))).where("asks or counts")

    def count(block: pd.DataFrame) -> pd.DataFrame:
        asks, counts = block[block["asks"]], block[block["counts"]]
        found = weights_within(asks[["x", "y"]].to_numpy(), counts[["x", "y"]].to_numpy(),
                               counts["points"].to_numpy(), eps)
        return asks[["x", "y", "points"]].assign(neighbors=found)

    counted = roles.groupBy("bx", "by", "asking", "counted").applyInPandas(
        count, "x double, y double, points long, neighbors long")
    # Positions without finite coordinates have no neighbours but themselves.
    apart = pos.where(~finite(F.col("x"), F.col("y"))).withColumn("neighbors", F.col("points"))
    return counted.unionByName(apart).groupBy("x", "y").agg(
        F.first("points").alias("points"), F.sum("neighbors").alias("neighbors")).select(
        F.col("x").alias(x), F.col("y").alias(y), "points", "neighbors")


# -- histograms, extents, tiles ----------------------------------------------

def equal_width_histogram(values: DataFrame, n: int = 16, value: str = "value",
                          weight: str | None = None) -> DataFrame:
    """``bucket, low, high, count`` for ``n`` equal-width buckets from min to max.

    Value ``v`` falls in ``min(n, floor((v - min) / w) + 1)``; the last bucket is
    closed at the maximum.  Constant input gives one bucket.  NULLs are
    ignored; no values or a non-finite value raise ``ValueError``.  Only the
    minimum, maximum and count reach the driver.
    """
    v = F.col(value)
    wt = F.col(weight) if weight else F.lit(1)
    vals = values.where(v.isNotNull()).select(v.cast("double").alias("v"),
                                              wt.cast("long").alias("w"))
    stats = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"),
                     F.count(F.lit(1)).alias("n"),
                     F.sum(F.when(F.isnan("v") | (F.abs("v") == float("inf")), 1)
                           .otherwise(0)).alias("bad")).first()
    if stats["n"] == 0:
        raise ValueError("histogram of no values")
    if stats["bad"]:
        raise ValueError("histogram of non-finite values")
    lo, hi = float(stats["lo"]), float(stats["hi"])
    spark = values.sparkSession
    if lo == hi:
        total = vals.agg(F.sum("w").alias("count"))
        return total.select(F.lit(1).alias("bucket"), F.lit(lo).alias("low"),
                            F.lit(hi).alias("high"),
                            F.col("count").cast("long").alias("count"))
    width = (hi - lo) / n
    bucket = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)) + 1, F.lit(n))
    counts = vals.groupBy(bucket.cast("int").alias("bucket")).agg(
        F.sum("w").alias("count"))
    buckets = spark.range(1, n + 1).select(F.col("id").cast("int").alias("bucket"))
    i = F.col("bucket").cast("double")
    return buckets.join(F.broadcast(counts), "bucket", "left").select(
        "bucket",
        (F.lit(lo) + (i - 1.0) * F.lit(width)).alias("low"),
        F.when(F.col("bucket") == n, F.lit(hi))
        .otherwise(F.lit(lo) + i * F.lit(width)).alias("high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def dataset_extent(points: DataFrame, x: str = "lon", y: str = "lat") -> DataFrame:
    """Bounding box of the points with its centre, area and the point count."""
    agg = points.agg(
        F.min(x).alias("lon_min"), F.max(x).alias("lon_max"),
        F.min(y).alias("lat_min"), F.max(y).alias("lat_max"),
        F.count(F.lit(1)).alias("points"),
    )
    return agg.select(
        "lon_min", "lon_max", "lat_min", "lat_max",
        ((F.col("lon_min") + F.col("lon_max")) / 2.0).alias("center_lon"),
        ((F.col("lat_min") + F.col("lat_max")) / 2.0).alias("center_lat"),
        ((F.col("lon_max") - F.col("lon_min")) * (F.col("lat_max") - F.col("lat_min")))
        .alias("area"),
        F.col("points").cast("long").alias("points"),
    )


def tile_counts(points: DataFrame, eps: float, x: str = "lon", y: str = "lat"
                ) -> DataFrame:
    """Points per square tile of side ``2 * eps`` anchored at the origin."""
    s = 2.0 * float(eps)
    return points.groupBy(
        F.floor(F.col(x) / F.lit(s)).alias("tile_x"),
        F.floor(F.col(y) / F.lit(s)).alias("tile_y"),
    ).agg(F.count(F.lit(1)).alias("points"))


# -- boxes --------------------------------------------------------------------

def boxes_around(df: DataFrame, key: str, half_width: float,
                 x: str = "lon", y: str = "lat") -> DataFrame:
    """Square query boxes ``[x - h, x + h] x [y - h, y + h]``."""
    h = F.lit(float(half_width))
    return df.select(
        key, (F.col(x) - h).alias("xmin"), (F.col(x) + h).alias("xmax"),
        (F.col(y) - h).alias("ymin"), (F.col(y) + h).alias("ymax"),
    )


def _box_tiles(boxes: DataFrame, tile: float) -> DataFrame:
    t = F.lit(tile)
    ok = finite(F.col("xmin"), F.col("xmax"), F.col("ymin"), F.col("ymax")) & (
        F.col("xmin") <= F.col("xmax")) & (F.col("ymin") <= F.col("ymax"))
    return (
        boxes.where(ok)
        .withColumn("_tx", F.explode(F.sequence(F.floor(F.col("xmin") / t),
                                                F.floor(F.col("xmax") / t))))
        .withColumn("_ty", F.explode(F.sequence(F.floor(F.col("ymin") / t),
                                                F.floor(F.col("ymax") / t))))
    )


def _box_tile_size(boxes: DataFrame) -> float:
    """A tile side of about the largest box extent, so each box covers a few
    tiles (one small aggregate reaches the driver)."""
    r = boxes.agg(F.max(F.greatest(F.col("xmax") - F.col("xmin"),
                                   F.col("ymax") - F.col("ymin")))).first()[0]
    if r is None or not math.isfinite(r) or r <= 0:
        return 1.0
    return float(r)


def box_contains_join(boxes: DataFrame, entries: DataFrame, strict: bool = False,
                      x: str = "lon", y: str = "lat",
                      condition: Column | None = None) -> DataFrame:
    """Entry points inside each query box, border included unless ``strict``.

    ``boxes`` has ``xmin, xmax, ymin, ymax`` plus key columns; non-finite boxes
    or points match nothing.  ``condition`` adds any further predicate.
    """
    tile = _box_tile_size(boxes)
    bt = bounded_broadcast(_box_tiles(boxes, tile))
    t = F.lit(tile)
    pts = entries.where(finite(F.col(x), F.col(y))).withColumns({
        "_tx": F.floor(F.col(x) / t), "_ty": F.floor(F.col(y) / t)})
    j = pts.join(bt, ["_tx", "_ty"], "inner")
    if strict:
        inside = ((F.col("xmin") < F.col(x)) & (F.col(x) < F.col("xmax"))
                  & (F.col("ymin") < F.col(y)) & (F.col(y) < F.col("ymax")))
    else:
        inside = ((F.col("xmin") <= F.col(x)) & (F.col(x) <= F.col("xmax"))
                  & (F.col("ymin") <= F.col(y)) & (F.col(y) <= F.col("ymax")))
    if condition is not None:
        inside = inside & condition
    return j.where(inside).drop("_tx", "_ty")


def box_intersects_join(boxes: DataFrame, rects: DataFrame, box_key: str,
                        rect_key: str) -> DataFrame:
    """Pairs of query boxes and entry rectangles that overlap or touch.

    Both sides are tiled; a pair is emitted only in the tile holding the
    lower-left corner of the overlap, so it appears once.
    """
    r = rects.select(rect_key, *[F.col(c).alias(f"r_{c}") for c in
                                 ("xmin", "xmax", "ymin", "ymax")])
    tile = max(_box_tile_size(boxes), 1e-12)
    t = F.lit(tile)
    bt = _box_tiles(boxes, tile)
    rt = _box_tiles(r.select(rect_key, *[F.col(f"r_{c}").alias(c) for c in
                                         ("xmin", "xmax", "ymin", "ymax")]), tile)
    rt = rt.select(rect_key, "_tx", "_ty", *[F.col(c).alias(f"r_{c}") for c in
                                             ("xmin", "xmax", "ymin", "ymax")])
    j = bt.join(rt, ["_tx", "_ty"], "inner")
    touch = ((F.col("xmin") <= F.col("r_xmax")) & (F.col("r_xmin") <= F.col("xmax"))
             & (F.col("ymin") <= F.col("r_ymax")) & (F.col("r_ymin") <= F.col("ymax")))
    cx = F.greatest(F.col("xmin"), F.col("r_xmin"))
    cy = F.greatest(F.col("ymin"), F.col("r_ymin"))
    home = (F.floor(cx / t) == F.col("_tx")) & (F.floor(cy / t) == F.col("_ty"))
    return j.where(touch & home).select(box_key, rect_key)


def box_aggregate(boxes: DataFrame, entries: DataFrame, key: str,
                  aggs: list[Column], zero: dict[str, object],
                  x: str = "lon", y: str = "lat") -> DataFrame:
    """Aggregates of the entries inside each box (border included); a box with
    no entries gets the ``zero`` values."""
    inside = box_contains_join(boxes, entries, x=x, y=y)
    per_box = inside.groupBy(key).agg(*aggs)
    out = boxes.select(key).join(per_box, key, "left")
    return out.fillna(zero)
