"""The nearest entries to each position, by tiles that follow density.

A quadtree over a sample of entries and queries cuts the plane into tiles, small
where points are dense.  For each tile, the counts and bounding boxes of the
entries in all tiles prove a distance within which every position of the tile
has its ``k`` nearest entries, so it is compared with the few tiles in reach and
no others.  The entries in reach of a tile form lists, and each position picks its
nearest from them where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrogrid.operators.spatial import finite
from metrogrid.runtime import bounded_broadcast, share_package, stored

#: Points that the quadtree is built from, of entries and of queries, about.
SAMPLE = 100_000
#: A tile splits above this many entries, or this share of all sampled points.
TILE_ENTRIES = 8
TILE_SHARE = 1 / 4096
#: Entries in one list that a query is compared with, and lists that a join may broadcast.
LIST_ENTRIES = 1_000
MOST_LISTS = 20_000
_DEPTH = 20
_SLACK = 1 + 1e-9


class Tiles:
    """Leaves of a quadtree over a box, numbered along a space-filling curve."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.low = low
        self.side = max(float((high - low).max()), 1e-9) * _SLACK
        self.starts = np.zeros(1, np.int64)

    def _codes(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Bits of both coordinates in turn, the highest first."""
        code = np.zeros(len(x), np.int64)
        for axis, v in enumerate((x, y)):
            cell = np.clip((v - self.low[axis]) / self.side * (1 << _DEPTH), 0, (1 << _DEPTH) - 1).astype(np.int64)
            for bit in range(_DEPTH):
                code |= (cell >> bit & 1) << (2 * bit + axis)
        return code

    def split(self, groups: list[tuple[np.ndarray, float]]) -> None:
        """Quarter every tile with more points of a group (an array of rows x, y)
        than its limit."""
        codes = [(np.sort(self._codes(*points.T)), most) for points, most in groups]
        starts, open_ = [], np.zeros(1, np.int64)
        for depth in range(_DEPTH, -1, -1):
            size = 1 << (2 * depth)
            full = np.zeros(len(open_), bool)
            for found, most in codes:
                full |= np.searchsorted(found, open_ + size) - np.searchsorted(found, open_) > most
            full &= depth > 0
            starts.append(open_[~full])
            open_ = (open_[full][:, None] + np.arange(4) * (size >> 2)).ravel()
        self.starts = np.sort(np.concatenate(starts))

    def of(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, self._codes(x, y), "right") - 1

    def boxes(self) -> np.ndarray:
        """Least x, least y, greatest x and greatest y of each tile."""
        sizes = np.diff(np.append(self.starts, 1 << (2 * _DEPTH)))
        side = np.sqrt(sizes.astype(float))
        corner = np.zeros((len(sizes), 2))
        for axis in (0, 1):
            for bit in range(_DEPTH):
                corner[:, axis] += (self.starts >> (2 * bit + axis) & 1) << bit
        unit = self.side / (1 << _DEPTH)
        # A little wider, for positions rounded across a border.
        return np.hstack([self.low + (corner - 0.5) * unit,
                          self.low + (corner + side[:, None] + 0.5) * unit])


def tiles_in_reach(boxes: np.ndarray, entries: np.ndarray, counts: np.ndarray, k: int
                   ) -> Iterator[tuple[int, np.ndarray]]:
    """For each box, the rows of ``entries`` (bounding boxes of ``counts`` entries)
    that can hold one of the ``k`` nearest entries of a position in it."""
    for i, box in enumerate(boxes):
        gap = np.maximum(0, np.maximum(entries[:, :2] - box[2:], box[:2] - entries[:, 2:]))
        reach = np.maximum(np.abs(entries[:, 2:] - box[:2]), np.abs(box[2:] - entries[:, :2]))
        far = np.hypot(*reach.T)
        order = np.argsort(far)
        enough = min(np.searchsorted(np.cumsum(counts[order]), k), len(order) - 1)
        yield i, np.flatnonzero(np.hypot(*gap.T) <= far[order[enough]] * _SLACK)


def knn_join(queries: DataFrame, entries: DataFrame, k: int, qx: str = "lon",
             qy: str = "lat", ex: str = "ex", ey: str = "ey", eid: str = "entry_id",
             sample: int = SAMPLE, longest_list: int = LIST_ENTRIES) -> DataFrame:
    """The ``k`` nearest entries to each distinct query point, nearest first.

    Returns the query columns plus ``rank, {eid}, distance`` (planar), ties
    broken by the entry id.  Fewer than ``k`` entries are all returned; ``k < 1``
    gives no rows; points without finite coordinates take no part.  However the
    entries cluster, most queries are compared with about a hundred of them; past
    some hundred thousand entries this number grows with them, and a query far
    from everything but one dense spot meets all of that spot.
    """
    share_package(queries.sparkSession)
    # Equal positions meet before they are made distinct: few repeat within one task, which
    # would only hold all of its positions in memory.
    q = stored(queries.select(F.col(qx).cast("double").alias("qx"), F.col(qy).cast("double").alias("qy")).where(
        finite(F.col("qx"), F.col("qy"))).repartition("qx", "qy").distinct(), "query-points")
    # Of entries at one position, only the first k ids can be among the nearest.
    same = Window.partitionBy("ex", "ey").orderBy("id")
    e = stored(entries.select(
        F.col(ex).cast("double").alias("ex"), F.col(ey).cast("double").alias("ey"), F.col(eid).alias("id")
    ).where(finite(F.col("ex"), F.col("ey"))).withColumn("n", F.row_number().over(same)).where(
        F.col("n") <= k).drop("n"), "entry-points")
    columns = [F.col("qx").alias(qx), F.col("qy").alias(qy), "rank", F.col("id").alias(eid), "distance"]
    points = [(q, "qx", "qy"), (e, "ex", "ey")]
    (n_q, *box_q), (n_e, *box_e) = (df.agg(F.count("*"), F.min(x), F.min(y), F.max(x), F.max(y)).first()
                                    for df, x, y in points)
    if k < 1 or not n_q or not n_e:
        return q.crossJoin(e).limit(0).select(
            "*", F.lit(1).alias("rank"), F.lit(0.0).alias("distance")).select(*columns)

    corners = np.array([box_q, box_e])
    tiles = Tiles(corners[:, :2].min(axis=0), corners[:, 2:].max(axis=0))
    drawn = [df.where(F.pmod(F.xxhash64(x, y), F.lit(1 << 20)) < min(1.0, sample / n) * (1 << 20)).select(
        x, y).toPandas().to_numpy(float).reshape(-1, 2) for (df, x, y), n in zip(points, (n_q, n_e))]
    tiles.split([(drawn[0], len(drawn[0]) * TILE_SHARE),
                 (drawn[1], max(TILE_ENTRIES * min(1.0, sample / n_e), len(drawn[1]) * TILE_SHARE))])

    @F.pandas_udf("long")
    def tile_of(x: pd.Series, y: pd.Series) -> pd.Series:
        return pd.Series(tiles.of(x.to_numpy(), y.to_numpy()))

    placed = stored(e.withColumn("near", tile_of("ex", "ey")), "entry-tiles")
    # At most one row for each tile.
    held = placed.groupBy("near").agg(F.count("*").alias("n"), F.min("ex"), F.min("ey"), F.max("ex"), F.max("ey")
                                      ).orderBy("near").toPandas().to_numpy(float)
    boxes = tiles.boxes()

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            near = [held[rows, 0].astype(np.int64) for _, rows in tiles_in_reach(
                boxes[ids], held[:, 2:], held[:, 1], k)]
            yield pd.DataFrame({"tile": np.repeat(ids, [len(x) for x in near]),
                                "near": np.concatenate(near) if near else []})

    pairs = q.sparkSession.range(len(boxes)).mapInPandas(reach, "tile long, near long")
    # The entries in reach of each tile, in lists of bounded length.
    part = F.floor((F.row_number().over(Window.partitionBy("tile").orderBy("near")) - 1) / F.lit(longest_list))
    lists = stored(pairs.join(placed, "near").withColumn("part", part).groupBy("tile", "part").agg(
        F.collect_list(F.struct("ex", "ey", "id")).alias("held")), "entries-in-reach")

    def nearest(found: Column) -> Column:
        return F.array(F.array_min(found)) if k == 1 else F.slice(F.array_sort(found), 1, k)

    # A query picks from a list in place; only the picks from several lists meet.
    found = q.withColumn("tile", tile_of("qx", "qy")).join(bounded_broadcast(lists, MOST_LISTS), "tile").select(
        "qx", "qy", nearest(F.transform("held", lambda at: F.struct(
            F.sqrt(F.pow(F.col("qx") - at["ex"], 2) + F.pow(F.col("qy") - at["ey"], 2)).alias("distance"),
            at["id"].alias("id")))).alias("found"))
    if not lists.where("part > 0").isEmpty():
        found = found.groupBy("qx", "qy").agg(nearest(F.flatten(F.collect_list("found"))).alias("found"))
    return found.select("qx", "qy", F.posexplode("found").alias("n", "at")).select(
        "qx", "qy", (F.col("n") + 1).alias("rank"), "at.id", "at.distance").select(*columns)
