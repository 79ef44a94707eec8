"""k-means against independent seeded fits, and on small rows made up for the test."""

import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from metrogrid.operators.kmeans import assign_nearest, fit_kmeans


def best_of_three(data, k, rounds=30):
    df = data.select(array_to_vector("features").alias("features"))
    return min(KMeans(k=k, maxIter=rounds, seed=s).fit(df).summary.trainingCost for s in (11, 12, 13))


def total_distance(data, centres):
    return assign_nearest(data, centres).agg(F.sum("sq_dist")).first()[0]


def test_fewer_vectors_than_clusters(spark):
    data = spark.createDataFrame([([0.0, 1.0],)] * 9 + [([5.0, 1.0],), (None,)], "features array<double>")
    assert fit_kmeans(data, [1, 4], 10) == {
        1: ([[0.5, 1.0]], pytest.approx(22.5)), 4: ([[0.0, 1.0], [5.0, 1.0]], 0.0)}
    assert fit_kmeans(data.limit(0), [3], 10) == {3: ([], 0.0)}
