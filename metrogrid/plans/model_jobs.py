"""Subscriber segmentation and demand-model jobs."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogrid.operators import models as mo
from metrogrid.operators.kmeans import assign_nearest, fit_kmeans
from metrogrid.plans.common import written
from metrogrid.runtime import cut_lineage, output_dir
from metrogrid.sources.profiles import (APPLE_BRAND, complete_profiles, full_vectors,
                                        profile_fields, usage_vectors)
from metrogrid.sources.segments import attach_segments, current_segments, merge_segments
from metrogrid.sources.stores import upsert_by_key, write_lines
from metrogrid.sources.tables import read_table

log = logging.getLogger(__name__)

# The k values tried when choosing the number of subscriber clusters.
SWEEP_KS = [5, 10, 15] + list(range(20, 31)) + [35, 40, 45, 50]

DEMAND_CATEGORICAL = ["season", "year", "month", "hour", "holiday", "weekday",
                      "workingday", "weather"]
DEMAND_NUMERIC = ["temp", "feel_temp", "humidity", "windspeed"]


def _usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage_vectors(profile_fields(read_table(spark, base_dir, "profile_lines")))


def _full(spark: SparkSession, base_dir: str) -> DataFrame:
    return full_vectors(profile_fields(read_table(spark, base_dir, "profile_lines")))


def segment_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                k: int = 10, max_iter: int = 10, seed: int = 1) -> DataFrame:
    """Ten k-means segments of the 23-wide usage vectors; every profiled device
    is tagged with the name ('0'-'9', by sorted centre) of its nearest centre.
    The tags are merged into the stored segment lookup."""
    vecs = cut_lineage(_usage(spark, base_dir))
    centres, _ = fit_kmeans(vecs, [k], max_iter, seed)[k]
    tagged = assign_nearest(vecs, centres)
    cl = F.array(*[F.array(*[F.lit(x) for x in c]) for c in centres])
    out = tagged.select("device_id", F.col("center_id").cast("string").alias("segment"),
                        F.get(cl, F.col("center_id")).alias("center"))
    now = dt.datetime.now().replace(microsecond=0)
    tags = out.select("device_id", "segment",
                      F.lit(now).cast("timestamp_ntz").alias("tagged_at"))
    upsert_by_key(spark, f"{output_dir(spark, out_dir)}/segment_lookup", current_segments(tags), ["device_id"],
                  merge_segments)
    return out


def kmeans_sweep_job(spark: SparkSession, base_dir: str, max_iter: int = 30,
                     seed: int = 1) -> DataFrame:
    """k-means cost for each k of the sweep on the 29-wide profile vectors."""
    fits = fit_kmeans(_full(spark, base_dir), SWEEP_KS, max_iter, seed)
    return spark.createDataFrame([(k, cost) for k, (_, cost) in sorted(fits.items())],
                                 "k int, cost double")


def kmeans_centers_job(spark: SparkSession, base_dir: str, k: int = 10,
                       max_iter: int = 30, seed: int = 1) -> DataFrame:
    """Subscriber cluster centres (29-wide) numbered by sorted coordinates,
    with the number of vectors nearest to each."""
    vecs = cut_lineage(_full(spark, base_dir))
    centres, _ = fit_kmeans(vecs, [k], max_iter, seed)[k]
    members = assign_nearest(vecs, centres).groupBy("center_id").agg(
        F.count(F.lit(1)).alias("members"))
    cl = spark.createDataFrame([(i, c) for i, c in enumerate(centres)],
                               "center_id int, center array<double>")
    return cl.join(members, "center_id", "left").select(
        "center_id", "center", F.coalesce("members", F.lit(0)).cast("long").alias("members"))


def canopy_centers_job(spark: SparkSession, base_dir: str, t2: float = 0.5,
                       out_dir: str | None = None) -> DataFrame:
    """Canopy centres of the 29-wide subscriber vectors, also saved as text
    lines ``device_id,v1,...``."""
    centres = mo.canopy_centers(_full(spark, base_dir), t2)
    line = F.concat_ws(",", F.col("device_id"),
                       F.array_join(F.col("features").cast("array<string>"), ","))
    write_lines(centres.select(line.alias("value")),
                f"{output_dir(spark, out_dir)}/canopy_centers")
    return centres


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Headerless numeric comma text of any width as ``coords array<double>``;
    lines with a non-numeric field are skipped."""
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), ",", -1)
    coords = F.transform(parts, lambda s: F.when(
        F.trim(s).rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"),
        s.try_cast("double")))
    return lines.select(coords.alias("coords")).where(
        F.size("coords") > 0).where(~F.exists("coords", lambda c: c.isNull()))


def export_points(vectors: DataFrame, path: str, features: str = "features") -> None:
    """Write vectors as comma-joined numbers, one line per vector, no header."""
    write_lines(vectors.select(F.array_join(F.col(features).cast("array<string>"), ",")
                               .alias("value")), path)


def usage_vector_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 23-wide usage vectors of the valid profile lines."""
    return _usage(spark, base_dir)


def demand_rows(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str]]:
    rows = read_table(spark, base_dir, "demand_hours").where(F.col("humidity").isNotNull())
    feats, names = mo.one_hot_features(rows, DEMAND_CATEGORICAL, DEMAND_NUMERIC)
    return cut_lineage(feats.select("record_id", F.col("total").cast("double")
                                    .alias("label"), "features")), names


def demand_regression_job(spark: SparkSession, base_dir: str, step: float = 0.9,
                          iterations: int = 10) -> DataFrame:
    """Hourly demand model fitted by ten full-batch gradient steps from zero
    weights (no intercept), scoring every training row; the first five
    predictions are logged."""
    rows, _ = demand_rows(spark, base_dir)
    xtx, xty, n, _ = mo.gram_matrix(rows)
    w = mo.gradient_descent(xtx, xty, n, step, iterations)
    scored = rows.select("record_id", "label",
                         mo.predict_linear(rows, w).alias("prediction"))
    for label, prediction in first_predictions(scored):
        log.info("trips %s, predicted %s", label, prediction)
    return scored


def first_predictions(scored: DataFrame, n: int = 5) -> list[tuple[float, float]]:
    """The first ``n`` (label, prediction) pairs by record id, for a report."""
    return [(r["label"], r["prediction"]) for r in
            scored.orderBy("record_id").limit(n).collect()]


def demand_tree_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly demand by one regression tree of depth 5, scoring every training row."""
    rows, _ = demand_rows(spark, base_dir)
    usable = rows.where(F.forall("features", mo.finite))
    return mo.score_with_tree(usable).select("record_id", "label", "prediction")


def category_index_job(spark: SparkSession, base_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """The number of every value of the categorical demand fields, written as the
    ``category_index`` table."""
    numbered = mo.category_index(read_table(spark, base_dir, "demand_hours"), DEMAND_CATEGORICAL)
    return written(spark, numbered, out_dir, "category_index")


def segment_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Age, sex, tier and phone brand of the subscribers in each segment."""
    people = complete_profiles(profile_fields(read_table(spark, base_dir, "profile_lines")))
    tagged = attach_segments(people, current_segments(read_table(spark, base_dir, "segment_tags")))

    def having(i: int, value: str, name: str):
        return F.count_if(F.get("f", i) == F.lit(value)).alias(name)

    return tagged.groupBy("segment").agg(
        F.count(F.lit(1)).alias("profiles"),
        F.avg(F.get("f", 1).cast("double")).alias("mean_age"),
        having(2, "男", "male"), having(2, "女", "female"), having(2, "不详", "unknown_sex"),
        having(3, "低", "low_tier"), having(3, "中", "mid_tier"), having(3, "高", "high_tier"),
        having(4, APPLE_BRAND, "apple"))


def linear_regression_exact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Converged least-squares demand model on the same features."""
    rows, _ = demand_rows(spark, base_dir)
    xtx, xty, _, _ = mo.gram_matrix(rows)
    w = mo.least_squares(xtx, xty)
    return rows.select("record_id", "label",
                       mo.predict_linear(rows, w).alias("prediction"))


def fit_text_regression(spark: SparkSession, path: str, step: float = 0.1,
                        iterations: int = 10) -> DataFrame:
    """Fit gradient steps on ``label,f1 f2 ...`` text; ``feature, weight`` rows."""
    rows = mo.parse_training_text(spark.read.text(path))
    xtx, xty, n, _ = mo.gram_matrix(rows)
    w = mo.gradient_descent(xtx, xty, n, step, iterations)
    return spark.createDataFrame([(i, float(x)) for i, x in enumerate(w)],
                                 "feature int, weight double")


def write_training_text(rows: DataFrame, path: str, label: str,
                        features: list[str]) -> None:
    """Write ``label,f1 f2 ...`` lines, numbers in round-trip text."""
    line = F.concat(F.col(label).cast("string"), F.lit(","),
                    F.concat_ws(" ", *[F.col(c).cast("string") for c in features]))
    write_lines(rows.select(line.alias("value")), path)

