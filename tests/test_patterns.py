"""Movement patterns and demand models on small rows made up for the tests."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from metrogrid.operators import models as mo
from metrogrid.operators import patterns as pt
from metrogrid.sources.card_taps import read_tap_files

MONDAY = dt.date(2016, 3, 7)
PINGS = "device_id string, day date, hour int, cell int"


def test_stays_end_at_gaps_and_other_cells(spark):
    hours = {7: 157, 8: 157, 10: 157, 11: 180}
    rows = [("a", MONDAY, h, c) for h, c in hours.items()] * 2
    got = pt.cell_stays(spark.createDataFrame(rows, PINGS))
    assert {tuple(r) for r in got.select("cell", "start_hour", "end_hour", "hours").collect()} == {
        (157, 7, 8, 2), (157, 10, 10, 1), (180, 11, 11, 1)}
    assert got.count() == 3


def test_home_and_work(spark):
    sunday = MONDAY - dt.timedelta(1)
    rows = [("a", MONDAY, 1, 9), ("a", MONDAY, 1, 9), ("a", MONDAY, 2, 4), ("a", MONDAY, 12, 30),
            ("a", sunday, 12, 31), ("a", sunday, 13, 31), ("b", sunday, 12, 5)]
    got = {r[0]: (r[1], r[2]) for r in pt.home_and_work(spark.createDataFrame(rows, PINGS)).collect()}
    assert got == {"a": (4, 30), "b": (None, None)}


def test_weekly_flows_average_over_observed_days(spark):
    week = dt.timedelta(7)
    rows = [(MONDAY, 8, 1, 2, 6, None)] + [(MONDAY + week * i, 9, 3, 3, 1, 10) for i in (1, 2, 3)]
    flows = spark.createDataFrame(
        rows, "day date, hour int, from_cell int, to_cell int, flows long, scaled long")
    assert {tuple(r) for r in pt.weekly_flows(flows).collect()} == {
        (1, 8, 1, 2, 6, None, 4, 1.5), (1, 9, 3, 3, 3, 30, 4, 0.75)}


def test_forecast_is_the_mean_of_earlier_days(spark):
    days = [MONDAY + dt.timedelta(i) for i in range(9)]
    rows = [(d, 8, 1, 10 + i) for i, d in enumerate(days)] + [(days[8], 9, 2, 5)]
    density = spark.createDataFrame(rows, "day date, hour int, cell int, pings long")
    got = pt.crowd_forecast(density).collect()
    assert len(got) == 7 * 24
    assert {(r["day"], r["predicted"], r["actual"]) for r in got if r["hour"] == 8} == {
        (d, 10.5, 10 + i) for i, d in enumerate(days) if i >= 2}
    assert all(r["predicted"] == r["actual"] == 0 for r in got if r["hour"] != 8)
    assert pt.crowd_forecast(density.where(F.col("day") >= days[2])).isEmpty()


def test_rides_equal_brute_force(spark):
    rng = random.Random(4)
    start = dt.datetime(2016, 3, 7, 18)

    def events(n):
        return [(rng.choice("ab"), start + dt.timedelta(minutes=20 * rng.randrange(200)),
                 rng.choice("xyz")) for _ in range(n)]

    entries, exits = events(120), events(150)
    first_in, first_out = {}, {}
    for table, best in ((entries, first_in), (exits, first_out)):
        for card, at, station in table:
            best[card, at] = min(station, best.get((card, at), station))
    want = set()
    for (card, at), station in first_in.items():
        later = [t for c, t in first_out if c == card and t > at]
        if later and min(later) - at <= dt.timedelta(hours=4) and not any(
                c == card and at < t < min(later) for c, t in first_in):
            want.add((card, at, station, min(later), first_out[card, min(later)],
                      int((min(later) - at).total_seconds())))
    schema = "card_id string, at timestamp_ntz, station string"
    got = pt.metro_rides(spark.createDataFrame(entries, schema), spark.createDataFrame(exits, schema))
    assert Counter(tuple(r) for r in got.collect()) == Counter(want)
    assert len(want) > 20


def test_tap_files(spark, out_dir):
    with open(f"{out_dir}/taps-20160301.csv", "w") as f:
        f.write("1,2016-3-1,8:00:00,,bus,2.00,full\n1,2016-3-1,8:00:00,x,bus,2.00,\n1,a,b\n")
    rows = [tuple(r) for r in read_tap_files(spark, f"{out_dir}/taps-*.csv").collect()]
    assert rows == [("1", "2016-3-1", "8:00:00", "", "bus", "2.00", "full", "taps-20160301.csv")]


def test_labelled_csv(spark):
    lines = [("1,b,2.5,7",), ("2,a,1e1,8.5",), ("3,c,NaN,9",), ("4,b,,9",)]
    got = mo.parse_labelled_csv(spark.createDataFrame(lines, "value string"), [1], [2])
    assert sorted(tuple(r) for r in got.collect()) == [
        (1, 7.0, [0.0, 1.0, 2.5]), (2, 8.5, [1.0, 0.0, 10.0])]


def test_category_numbers(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (1, None)], "a int, b int")
    assert {tuple(r) for r in mo.category_index(df, ["a", "b"]).collect()} == {
        ("a", "1", 0), ("a", "2", 1), ("b", "5", 0)}


def test_tree_predicts_leaf_means(spark):
    rows = [([float(x), float(y)], 10.0 * (x > 3) + y) for x in range(8) for y in (0, 1)]
    scored = mo.score_with_tree(spark.createDataFrame(rows, "features array<double>, label double"))
    for r in scored.collect():
        assert r["prediction"] == pytest.approx(r["label"])


def test_dense_vectors_are_tiled_where_they_differ(spark):
    from metrogrid.operators.spatial import splitting_axes
    rows = [([0.0, float(i), 0.5, float(i % 3)],) for i in range(20)]
    vectors = spark.createDataFrame(rows, "features array<double>")
    assert splitting_axes(vectors, "features", 1.0, 2) == [1, 3]
