import math

from pyspark.sql import functions as F
from metrogrid.functions.grid import CITY_GRID as G


def test_cells_and_edges(spark):
    rows = [(121.01, 31.45), (121.93, 30.81), (121.96, 31.2), (121.5, 30.78),
            (121.002652, 31.2)]
    df = spark.createDataFrame(rows, "lon double, lat double")
    got = [r[0] for r in df.select(G.cell_of(F.col("lon"), F.col("lat"))).collect()]
    assert got == [1, 456, None, None, None]


def test_exact_column_edges(spark):
    edges = [(G.west + k * G.dx, 31.45) for k in range(1, 24)]
    df = spark.createDataFrame(edges, "lon double, lat double")
    got = [r[0] for r in df.select(G.cell_of(F.col("lon"), F.col("lat"))).collect()]
    assert got == [k + 1 for k in range(1, 24)]


def test_cell_centre(spark):
    df = spark.range(1).select(G.center_lon(F.lit(1)).alias("x"), G.center_lat(F.lit(1)).alias("y"))
    r = df.first()
    assert r.x == G.west + 0 * G.dx + G.dx / 2
    assert r.y == G.north - 0 * G.dy - G.dy / 2
