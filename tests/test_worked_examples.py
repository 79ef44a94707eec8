"""Operators on a few rows whose results were worked out by hand, or by plain Python."""

import json
import math
import random

from pyspark.sql import functions as F
from metrogrid.functions.grid import CITY_GRID
from metrogrid.operators import flows as fl
from metrogrid.operators import graph as g
from metrogrid.operators import models as mo
from metrogrid.operators.kmeans import assign_nearest, fit_kmeans
from metrogrid.operators import spatial as sp


def march_first():
    return F.to_date(F.lit("2016-03-01")).alias("day")


def cell_centre(spark, cell):
    c = F.lit(cell)
    return tuple(spark.range(1).select(CITY_GRID.center_lon(c), CITY_GRID.center_lat(c)).first())


# -- catchments -----------------------------------------------------------------


# -- flows ------------------------------------------------------------------------

def test_residents_and_members_by_segment(spark):
    lon, lat = cell_centre(spark, 157)
    moves = spark.createDataFrame(
        [(8, 157, 157, "d1"), (8, 157, -1, "d1"), (8, 157, 157, "d2"), (8, 157, 100, "d1"),
         (8, 100, 100, "d1")], "hour int, from_cell int, to_cell int, device_id string"
    ).withColumn("day", march_first())
    lookup = spark.createDataFrame([("d1", "3"), ("d2", "4")], "device_id string, segment string")
    factors = spark.createDataFrame([("20160301", 2.9)], "day string, factor double")
    sites = spark.createDataFrame([("a", lon, lat)], "site string, lon double, lat double")
    got = {(r["cell"], r["segment"]): r["residents"]
           for r in fl.resident_segments(moves, lookup, factors, sites).collect()}
    assert got == {(157, "3"): 4, (157, "4"): 2}

    members = fl.flow_members(moves, lookup).groupBy("segment", "device_id").count().collect()
    assert {tuple(r) for r in members} == {("3", "d1", 4), ("4", "d2", 1)}


def test_net_flows(spark):
    flows = spark.createDataFrame(
        [(8, 1, 1, 5), (8, 1, 2, 3), (8, 2, 1, 1), (8, 2, -1, 7)],
        "hour int, from_cell int, to_cell int, flows long").withColumn("day", march_first())
    got = {r["cell"]: (r["stays"], r["departures"], r["unknown"], r["arrivals"], r["net"])
           for r in fl.cell_net_flows(flows).collect()}
    assert got == {1: (5, 3, 0, 1, -2), 2: (0, 1, 7, 3, 2)}


def test_expansion_factor_needs_both_feeds(spark):
    cards = spark.createDataFrame([(1, "a"), (1, "b"), (1, "b"), (2, "a")], "day int, card string")
    devices = spark.createDataFrame([(1, "x"), (3, "x")], "day int, device string")
    got = fl.expansion_factors(fl.daily_unique(cards, "card", "cards"),
                               fl.daily_unique(devices, "device", "devices")).collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, 2.0)]


# -- space ------------------------------------------------------------------------

def test_box_totals_extent_and_tiles(spark):
    points = spark.createDataFrame([(0.0, 0.0, 2), (1.0, 1.0, 3), (5.0, -3.0, 4)],
                                   "lon double, lat double, n int")
    boxes = spark.createDataFrame([("q", 0.0, 1.0, 0.0, 1.0), ("none", 8.0, 9.0, 8.0, 9.0)],
                                  "k string, xmin double, xmax double, ymin double, ymax double")
    totals = sp.box_aggregate(boxes, points, "k", [F.sum("n").alias("total")], {"total": 0})
    assert {r["k"]: r["total"] for r in totals.collect()} == {"q": 5, "none": 0}
    assert tuple(sp.dataset_extent(points).first()) == (0.0, 5.0, -3.0, 1.0, 2.5, -1.0, 20.0, 3)
    tiles = {(r["tile_x"], r["tile_y"]): r["points"] for r in sp.tile_counts(points, 1.0).collect()}
    assert tiles == {(0, 0): 2, (2, -2): 1}


def test_weighted_histogram(spark):
    df = spark.createDataFrame([(0.0, 10), (1.0, 1), (4.0, 5)], "value double, w long")
    got = sp.equal_width_histogram(df, 2, weight="w").orderBy("bucket").collect()
    assert [(r["low"], r["high"], r["count"]) for r in got] == [(0.0, 2.0, 11), (2.0, 4.0, 5)]


# -- graph ------------------------------------------------------------------------

def test_graph_operators(spark):
    v = spark.createDataFrame([(1, 10), (2, 20), (3, 20), (4, 5)], "id long, size int")
    e = spark.createDataFrame([(1, 2, 3), (2, 1, 1), (2, 4, 3), (3, 4, 2)],
                              "src long, dst long, weight long")

    def ends(edges):
        return {(r["src"], r["dst"]) for r in edges.collect()}

    kept, edges = g.graph_filter(v, e, F.col("size") > 5, F.col("weight") > 1)
    assert {r["id"] for r in kept.collect()} == {1, 2, 3}
    assert ends(edges) == {(1, 2), (2, 4), (3, 4)}
    kept, edges = g.subgraph(v, e, F.col("size") > 5)
    assert {r["id"] for r in kept.collect()} == {1, 2, 3}
    assert ends(edges) == {(1, 2), (2, 1)}
    assert {(r["src"], r["dst"], r["src_size"], r["dst_size"])
            for r in g.triplets(v, e, ["size"]).collect()} == {
        (1, 2, 10, 20), (2, 1, 20, 10), (2, 4, 20, 5), (3, 4, 20, 5)}
    assert {r["id"] for r in g.balanced_vertices(v, e).collect()} == {1}
    # Vertices 2 and 3 are equally large, so the smaller id wins.
    assert {r["id"]: (r["top_in_neighbor"], r["top_size"])
            for r in g.top_in_neighbor(v, e, "size").collect()} == {
        1: (2, 20), 2: (1, 10), 3: (None, None), 4: (2, 20)}
    assert {(r["src"], r["dst"]): r["share"] for r in g.out_shares(e).collect()} == {
        (1, 2): 1.0, (2, 1): 0.25, (2, 4): 0.75, (3, 4): 1.0}


# -- points, profiles and models -----------------------------------------------------


def test_one_hot_and_linear_scores(spark):
    df = spark.createDataFrame([("b", 1.5), ("a", 2.0)], "c string, x double")
    rows, names = mo.one_hot_features(df, ["c"], ["x"])
    assert names == ["c=a", "c=b", "x"]
    scored = rows.select("c", "features", mo.predict_linear(rows, [10.0, 20.0, 2.0]).alias("y"))
    assert {r["c"]: (r["features"], r["y"]) for r in scored.collect()} == {
        "a": ([1.0, 0.0, 2.0], 14.0), "b": ([0.0, 1.0, 1.5], 23.0)}


def test_kmeans_finds_separate_groups(spark):
    rnd = random.Random(9)
    spots = [(0.0, 0.0), (50.0, 0.0), (0.0, 50.0)]
    rows = [([x + rnd.random(), y + rnd.random()],) for x, y in spots for _ in range(40)]
    df = spark.createDataFrame(rows, "features array<double>")
    centres, cost = fit_kmeans(df, [3], 20)[3]
    assert [[round(c - 0.5, -1) for c in centre] for centre in centres] == [
        [0.0, 0.0], [0.0, 50.0], [50.0, 0.0]]
    assert sorted(r["count"] for r in assign_nearest(df, centres).groupBy(
        "center_id").count().collect()) == [40, 40, 40]
    assert cost < 120 * 0.5
