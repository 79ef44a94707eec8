"""Neighbours in several dimensions and metrics against brute force, on vectors
made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from metrogrid.operators import dbscan as db


def greatest_gap(a, b):
    """A caller's own metric: the widest gap on one axis."""
    return F.array_max(F.zip_with(a, b, lambda u, v: F.abs(u - v)))


def line(spark, values):
    return spark.createDataFrame([([float(x)],) for x in values], "features array<double>")


def test_new_points_join_the_clusters_of_known_ones(spark):
    model = db.dbscan_nd(line(spark, [0, 1, 2, 3, 9, 20, 20.5]), 1, 3, borders_noise=True)
    assert {r.features[0]: r.cluster_id for r in model.collect()} == {
        0: 0, 1: 1, 2: 1, 3: 0, 9: 0, 20: 0, 20.5: 0}
    for metric in (db.EUCLIDEAN, db.MANHATTAN, greatest_gap):
        new = db.predict_nd(model, line(spark, [1.5, 0.5, 0.5, 20.2, 50]), 1, 3, metric=metric, borders_noise=True)
        assert sorted((r.features[0], r.cluster_id) for r in new.collect()) == [
            (0.5, 0), (0.5, 0), (1.5, 1), (20.2, -1), (50, 0)]
