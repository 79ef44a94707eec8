"""Canopy centres and regression models.

Model state (centres, weights) is small and lives on the driver; every pass
over the data is a Spark job.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metrogrid.operators.spatial import splitting_axes
from metrogrid.runtime import cut_lineage


# -- canopy -------------------------------------------------------------------

def _sq(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda u, v: (u - v) * (u - v)),
                       F.lit(0.0), lambda acc, t: acc + t)


def canopy_centers(points: DataFrame, t2: float = 0.5, id_col: str = "device_id",
                   features: str = "features", tile_dims: int = 3,
                   max_rounds: int = 10_000) -> DataFrame:
    """Greedy canopy centres: in priority order (ascending MD5 of the id, then
    the vector), a point becomes a centre unless an earlier centre lies at
    squared distance ``< t2``.

    The sequential greedy choice equals a parallel one taken in rounds: every
    undecided point that has no undecided earlier neighbour becomes a centre,
    and its neighbours are dropped.  Neighbour pairs come from a tile
    self-join on the ``tile_dims`` coordinates that split them best; repeats are collapsed
    first, so a repeated vector never yields pairs with itself.
    """
    r = math.sqrt(t2) * (1 + 1e-9)
    pts = points.select(id_col, F.col(features).cast("array<double>").alias("v")) \
        .distinct().withColumn("prio", F.struct(F.md5(F.col(id_col).cast("string")).alias("h"),
                                                F.col("v").alias("v")))
    pts = cut_lineage(pts.withColumn("pid", F.monotonically_increasing_id()))
    dims = splitting_axes(pts, "v", r, tile_dims)
    tiles = {f"_t{k}": F.coalesce(F.floor(F.get(F.col("v"), k) / r), F.lit(0)) for k in dims}
    tiled = pts.withColumns(tiles)
    offs = [[]]
    for _ in dims:
        offs = [o + [d] for o in offs for d in (-1, 0, 1)]
    arr = F.array(*[F.array(*[F.lit(d) for d in o]) for o in offs])
    a = tiled.select("pid", "v", "prio", *tiles).withColumn("_o", F.explode(arr)).select(
        "pid", "v", "prio", *[(F.col(f"_t{k}") + F.get(F.col("_o"), n)).alias(f"_t{k}")
                              for n, k in enumerate(dims)])
    b = tiled.select(F.col("pid").alias("nb"), F.col("v").alias("nv"),
                     F.col("prio").alias("nprio"), *tiles)
    pairs = cut_lineage(a.join(b, list(tiles)).where(F.col("nb") != F.col("pid")).where(
        _sq(F.col("v"), F.col("nv")) < F.lit(float(t2))).select("pid", "nb", "prio", "nprio"))
    # Directed edge u -> v when v is earlier than u.
    earlier = cut_lineage(pairs.where(F.col("nprio") < F.col("prio")).select(
        F.col("pid").alias("u"), F.col("nb").alias("v")))
    undecided = pts.select("pid")
    centres = None
    for _ in range(max_rounds):
        live_e = earlier.join(undecided.withColumnRenamed("pid", "u"), "u", "left_semi") \
            .join(undecided.withColumnRenamed("pid", "v"), "v", "left_semi")
        blocked = live_e.select(F.col("u").alias("pid")).distinct()
        chosen = cut_lineage(undecided.join(blocked, "pid", "left_anti"))
        centres = chosen if centres is None else cut_lineage(centres.unionByName(chosen))
        nbrs = pairs.select(F.col("pid").alias("c"), F.col("nb").alias("pid")).join(
            chosen.withColumnRenamed("pid", "c"), "c", "left_semi").select("pid")
        undecided = cut_lineage(undecided.join(chosen, "pid", "left_anti")
                                .join(nbrs, "pid", "left_anti"))
        if undecided.isEmpty():
            break
    else:
        raise RuntimeError("canopy selection did not finish")
    return pts.join(centres, "pid", "left_semi").select(
        id_col, F.col("v").alias(features))


# -- linear models ---------------------------------------------------------------

def gram_matrix(df: DataFrame, features: str = "features", label: str = "label"
                ) -> tuple[np.ndarray, np.ndarray, int, float]:
    """``X'X``, ``X'y``, the row count and ``y'y`` in one pass: each partition
    sums its rows with NumPy, and only the p x p partial sums are combined."""
    def partial(it):
        g = None
        for pdf in it:
            if len(pdf) == 0:
                continue
            x = np.stack(pdf["x"].to_numpy()).astype(float)
            y = pdf["y"].to_numpy(dtype=float)
            part = np.concatenate([(x.T @ x).ravel(), x.T @ y, [len(y), float(y @ y)]])
            g = part if g is None else g + part
        if g is not None:
            yield pd.DataFrame({"g": [g.tolist()]})

    rows = df.select(F.col(features).cast("array<double>").alias("x"),
                     F.col(label).cast("double").alias("y"))
    parts = rows.mapInPandas(partial, "g array<double>")
    total = parts.select(F.posexplode("g").alias("i", "v")).groupBy("i").agg(
        F.sum("v").alias("v")).orderBy("i").collect()
    if not total:
        raise ValueError("no training rows")
    vals = np.array([r["v"] for r in total])
    p = int(round((-1 + math.sqrt(1 + 4 * (len(vals) - 2))) / 2))
    xtx = vals[: p * p].reshape(p, p)
    xty = vals[p * p: p * p + p]
    return xtx, xty, int(vals[p * p + p]), float(vals[-1])


def gradient_descent(xtx: np.ndarray, xty: np.ndarray, n: int, step: float,
                     iterations: int = 10) -> np.ndarray:
    """Full-batch gradient steps from zero weights, no intercept:
    ``w_t = w_(t-1) - (step / sqrt(t)) * (X'X w - X'y) / n``."""
    w = np.zeros(len(xty))
    for t in range(1, iterations + 1):
        grad = (xtx @ w - xty) / n
        w = w - (step / math.sqrt(t)) * grad
    return w


def least_squares(xtx: np.ndarray, xty: np.ndarray) -> np.ndarray:
    """Minimum-norm weights minimising the squared error (collinear features
    allowed; predictions are unique)."""
    w, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    return w


def predict_linear(df: DataFrame, weights: np.ndarray, features: str = "features"
                   ) -> Column:
    """Dot product of the feature array with literal weights."""
    wl = F.array(*[F.lit(float(x)) for x in weights])
    return F.aggregate(F.zip_with(F.col(features).cast("array<double>"), wl,
                                  lambda a, b: a * b), F.lit(0.0), lambda acc, t: acc + t)


def finite(c: Column) -> Column:
    return F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False))


def score_with_tree(rows: DataFrame, max_depth: int = 5, max_bins: int = 32) -> DataFrame:
    """Adds ``prediction`` by one regression tree fitted to the rows' ``label``: the
    mean label of the leaf a row falls in."""
    vectors = rows.withColumn("_v", array_to_vector(F.col("features")))
    tree = DecisionTreeRegressor(featuresCol="_v", labelCol="label", maxDepth=max_depth,
                                 maxBins=max_bins).fit(vectors)
    return tree.transform(vectors).drop("_v")


def category_index(df: DataFrame, columns: list[str]) -> DataFrame:
    """``field, value, index``: the distinct values of each column as text, numbered
    from 0 in text order.  NULLs have no number."""
    values = df.select(*[F.col(c).cast("string") for c in columns]).unpivot(
        [], columns, "field", "value").dropna().distinct()
    w = Window.partitionBy("field").orderBy("value")
    return values.select("field", "value", (F.row_number().over(w) - 1).alias("index"))


def one_hot_features(df: DataFrame, categorical: list[str], numeric: list[str]
                     ) -> tuple[DataFrame, list[str]]:
    """Adds ``features``: one 0/1 slot per distinct value of each categorical
    column (no level dropped), then the numeric columns.

    Only the distinct levels, a small set per column, reach the driver.
    """
    levels = {}
    for c in categorical:
        levels[c] = [r[0] for r in df.select(c).distinct().orderBy(c).collect()]
    slots, names = [], []
    for c in categorical:
        for v in levels[c]:
            slots.append(F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)))
            names.append(f"{c}={v}")
    for c in numeric:
        slots.append(F.col(c).cast("double"))
        names.append(c)
    return df.withColumn("features", F.array(*slots)), names


def parse_labelled_csv(lines: DataFrame, categorical: list[int], numeric: list[int],
                       line_col: str = "value") -> DataFrame:
    """Comma text with a record number first and the label last.

    Returns ``record_id, label, features``: the one-hot fields numbered
    ``categorical``, then the ``numeric`` ones.  Lines where one of the latter is
    no finite number are skipped.
    """
    f = F.split(F.col(line_col), ",", -1)
    rows = lines.select(
        F.get(f, 0).try_cast("long").alias("record_id"),
        F.element_at(f, -1).try_cast("double").alias("label"),
        *[F.get(f, i).alias(f"c{i}") for i in categorical],
        *[F.get(f, i).try_cast("double").alias(f"n{i}") for i in numeric])
    for i in numeric:
        rows = rows.where(finite(F.col(f"n{i}")))
    feats, _ = one_hot_features(cut_lineage(rows), [f"c{i}" for i in categorical],
                                [f"n{i}" for i in numeric])
    return feats.select("record_id", "label", "features")


def parse_training_text(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """``label,f1 f2 ...`` text lines as ``label double, features array<double>``."""
    label = F.substring_index(F.col(line_col), ",", 1).cast("double")
    rest = F.expr(f"substring({line_col}, instr({line_col}, ',') + 1)")
    feats = F.split(rest, " ").cast("array<double>")
    return lines.select(label.alias("label"), feats.alias("features"))
