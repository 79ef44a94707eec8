"""k-means with centres of good quality at any number of vectors.

A weighted sample stands in for the data: vectors far from the mean are drawn
more often and weigh less (Bachem, Lucic and Krause, KDD 2018).  Each fit on it
starts from spread-out centres and then exchanges single centres for better
ones (Lattanzi and Sohler, ICML 2019), which leads out of poor local optima.  Rounds over
all vectors then settle the centres.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogrid.runtime import share_package, stored

#: Vectors in the weighted sample, about; all of them if there are no more.
SAMPLE = 20_000
#: Rounds over all vectors after the fit on the sample.
SETTLE = 2
STARTS = 3


def _sq_dist(v: Column, centre: list[float]) -> Column:
    c = F.array(*[F.lit(float(x)) for x in centre])
    return F.aggregate(F.zip_with(v, c, lambda a, b: (a - b) * (a - b)),
                       F.lit(0.0), lambda acc, t: acc + t)


def assign_nearest(vectors: DataFrame, centres: list[list[float]],
                   features: str = "features") -> DataFrame:
    """Adds ``center_id`` (index into ``centres``, ties to the smaller) and
    ``sq_dist``.  The centres are literals in the expression, so no join."""
    best = F.least(*[F.struct(_sq_dist(F.col(features), c).alias("d"),
                              F.lit(i).alias("i")) for i, c in enumerate(centres)])
    return vectors.withColumn("_b", best).withColumns({
        "center_id": F.col("_b.i"), "sq_dist": F.col("_b.d")}).drop("_b")


def weighted_sample(vectors: DataFrame, size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct vectors and their weights, about ``size`` of them, drawn so that
    the sample's k-means cost is near that of ``vectors(v, n)`` for any centres."""
    width = vectors.select(F.max(F.size("v"))).first()[0] or 0
    means = vectors.agg(F.sum("n"), *[F.sum(F.get("v", i) * F.col("n")) for i in range(width)]).first()
    if not means[0]:
        return np.zeros((0, width)), np.zeros(0)
    far = _sq_dist(F.col("v"), [x / means[0] for x in means[1:]]) * F.col("n")
    spread = vectors.agg(F.sum(far)).first()[0]
    chance = F.lit(size / 2) * (F.col("n") / F.lit(float(means[0])) + far / F.lit(spread or 1.0))
    distinct = vectors.count()
    chance = F.least(F.lit(1.0), chance) if distinct > size else F.lit(1.0)
    # A vector's own hash decides, so a repeated task draws the same ones.
    draw = F.pmod(F.xxhash64("v", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    rows = vectors.select("v", F.col("n") / chance, (draw < chance).alias("in")).where("in").toPandas()
    rows = rows.sort_values("v", key=lambda v: v.map(tuple))
    return np.stack(rows.iloc[:, 0].to_numpy()), rows.iloc[:, 1].to_numpy(float)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances, one row for each centre."""
    return np.stack([((points - c) ** 2).sum(axis=1) for c in centres])


def fit_weighted(points: np.ndarray, weights: np.ndarray, k: int, rounds: int, seed: int
                 ) -> tuple[np.ndarray, float]:
    """Centres for weighted points, and their cost."""
    rng = np.random.default_rng(seed)

    def draw(near: np.ndarray) -> np.ndarray:
        p = near * weights
        return points[rng.choice(len(points), p=p / p.sum())]

    centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
    far = _distances(points, centres)
    while len(centres) < k and far.min(axis=0).any():
        centres = np.vstack([centres, draw(far.min(axis=0))])
        far = np.vstack([far, _distances(points, centres[-1:])])

    def means() -> None:
        nonlocal centres, far
        for _ in range(rounds):
            own = far.argmin(axis=0)
            total = np.bincount(own, weights, len(centres))
            sums = np.stack([np.bincount(own, weights * x, len(centres)) for x in points.T], axis=1)
            new = np.where(total[:, None] > 0, sums / np.maximum(total, 1e-300)[:, None], centres)
            if np.array_equal(new, centres):
                break
            centres, far = new, _distances(points, new)

    means()
    for _ in range(2 * k if len(centres) == k > 1 else 0):
        near = far.min(axis=0)
        if not near.any():
            break
        candidate = draw(near)
        to = ((points - candidate) ** 2).sum(axis=1)
        own, second = far.argmin(axis=0), np.partition(far, 1, axis=0)[1]
        kept = np.minimum(near, to)
        # Without centre j, its points go to the candidate or their second nearest.
        extra = np.bincount(own, weights * (np.minimum(second, to) - kept), k)
        j = int(extra.argmin())
        if (weights * kept).sum() + extra[j] < (weights * near).sum() * (1 - 1e-9):
            centres[j], far[j] = candidate, to
    means()
    return centres, float((weights * far.min(axis=0)).sum())


def _settled(vectors: DataFrame, models: list[np.ndarray]) -> tuple[list[np.ndarray], list[float]]:
    """The means of each centre's vectors, and the cost before that step, for
    several sets of centres in one pass."""
    width = models[0].shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(m), width + 2)) for m in models]
        for batch in batches:
            points = batch["v"].flatten().to_numpy().reshape(batch.num_rows, width)
            n = batch["n"].to_numpy().astype(float)
            for centres, total in zip(models, totals):
                far = _distances(points, centres)
                own, near = far.argmin(axis=0), far.min(axis=0)
                for i, x in enumerate([n, n * near, *(points * n[:, None]).T]):
                    total[:, i] += np.bincount(own, x, len(centres))
        for m, total in enumerate(totals):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(total), m)), pa.array(np.arange(len(total))),
                 pa.array(list(total), pa.list_(pa.float64()))], ["model", "centre", "sums"])

    rows = vectors.mapInArrow(sums, "model long, centre long, sums array<double>").groupBy(
        "model", "centre").agg(*[F.sum(F.get("sums", i)) for i in range(width + 2)]).collect()
    moved, costs = [m.copy() for m in models], [0.0] * len(models)
    for m, c, n, cost, *total in rows:
        costs[m] += cost
        if n:
            moved[m][c] = np.array(total) / n
    return moved, costs


def fit_kmeans(vectors: DataFrame, ks: list[int], rounds: int, seed: int = 1,
               features: str = "features", sample: int = SAMPLE, starts: int = STARTS
               ) -> dict[int, tuple[list[list[float]], float]]:
    """Centres (sorted by their coordinates) and cost, the sum of squared
    distances to the nearest centre, for each number of clusters in ``ks``.

    Vectors must share one width; null ones are left out.  Each ``k`` is fitted
    ``starts`` times on the weighted sample, one task for each fit.  With fewer
    distinct vectors than ``k`` there are fewer centres; without vectors, none.
    """
    share_package(vectors.sparkSession)
    counted = stored(vectors.where(F.col(features).isNotNull()).groupBy(
        F.col(features).cast("array<double>").alias("v")).agg(F.count("*").alias("n")), "vectors")
    points, weights = weighted_sample(counted, sample, seed)
    if not len(points):
        return {k: ([], 0.0) for k in ks}

    def fits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for k, start in (r for b in batches for r in zip(b["k"], b["start"])):
            centres, cost = fit_weighted(points, weights, int(k), rounds, int(start))
            yield pd.DataFrame({"k": [k], "cost": [cost], "centres": [centres.ravel().tolist()]})

    spark = vectors.sparkSession
    tries = spark.createDataFrame([(k, seed + i) for k in ks for i in range(starts)], "k int, start int")
    best = tries.repartition(len(ks) * starts, "k", "start").mapInPandas(
        fits, "k int, cost double, centres array<double>").groupBy("k").agg(
        F.min_by("centres", "cost").alias("centres")).collect()
    ks = [r["k"] for r in best]
    models = [np.array(r["centres"]).reshape(-1, points.shape[1]) for r in best]
    for _ in range(SETTLE):
        models = _settled(counted, models)[0]
    models = [np.array(sorted(m.tolist())) for m in models]
    return {k: (m.tolist(), c) for k, m, c in zip(ks, models, _settled(counted, models)[1])}
