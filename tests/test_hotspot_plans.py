"""Hotspots, transitions and neighbour pairs do no more work than they need."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from metrogrid.operators import dbscan as db
from metrogrid.operators.spatial import eps_neighbor_pairs
from metrogrid.sources.track_lines import hourly_transitions, parse_track_lines


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_on_transitions_do_not_repeat_cell_arithmetic(spark):
    line = "20160301,860000000000001,121.5,31.2,121.5,31.2"
    moves = hourly_transitions(parse_track_lines(spark.createDataFrame([(line,)], "line string")))
    stays = moves.where(F.col("to_cell") == F.col("from_cell"))
    filters = [x for x in _plan(stays).splitlines() if re.search(r"Filter \(", x)]
    assert filters and not any("FLOOR" in x for x in filters)
    assert [r["hour"] for r in stays.collect()] == [0]


def test_clustered_positions_are_not_shuffled_to_meet_their_cells(spark):
    rows = [(i * 0.1, 0.0) for i in range(30)] + [(50.0, 50.0)]
    labels = db.dbscan_2d(spark.createDataFrame(rows, "x double, y double"), 1.0, 3, metric=db.MANHATTAN)
    assert "hashpartitioning(node" not in _plan(labels)
    assert {(r["role"], r["cluster_id"]): r["count"] for r in labels.groupBy("role", "cluster_id").count().collect()} == {
        ("core", 1): 30, ("noise", 0): 1}


def test_single_points_repeat_each_position_as_often_as_it_was_seen(spark):
    seen = spark.createDataFrame([(1, 1), (2, 65_536), (3, 65_537), (4, 200_000)], "cluster_id int, points long")
    single = db.single_points(seen)
    assert single.columns == ["cluster_id"]
    assert {r["cluster_id"]: r["count"] for r in single.groupBy("cluster_id").count().collect()} == {
        1: 1, 2: 65_536, 3: 65_537, 4: 200_000}


def test_positions_meet_no_tile_further_west(spark):
    rows = [(i * 0.6, j * 0.6) for i in range(-3, 4) for j in range(-3, 4)]
    pairs = eps_neighbor_pairs(spark.createDataFrame(rows, "lon double, lat double"), 1.0)
    near = {(*a, *b) for a in rows for b in rows if a < b and (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 <= 1}
    assert {tuple(r)[:4] for r in pairs.collect()} == near
    assert "[1,1]" not in _plan(pairs)
