"""Crowd maps that are finer where more people are."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogrid.functions.grid import CITY_GRID, GridSpec
from metrogrid.runtime import stored

EDGES = ("west", "south", "east", "north")
# One digit for each split: 0 north-west, 1 north-east, 2 south-west, 3 south-east.


def _cell_box(cell: Column, grid: GridSpec) -> Column:
    r = grid.cell_rect(cell)
    return F.struct(*[r[c].alias(e) for c, e in zip(("xmin", "ymin", "xmax", "ymax"), EDGES)])


def _quarter(box: Column, digit: Column) -> Column:
    lon, lat = (box["west"] + box["east"]) / 2, (box["south"] + box["north"]) / 2
    east, south = digit % 2 == 1, digit >= 2
    return F.struct(F.when(east, lon).otherwise(box["west"]).alias("west"),
                    F.when(south, box["south"]).otherwise(lat).alias("south"),
                    F.when(east, box["east"]).otherwise(lon).alias("east"),
                    F.when(south, lat).otherwise(box["north"]).alias("north"))


def _digits(path: str) -> Column:
    return F.transform(F.filter(F.split(path, ""), lambda d: d != ""), lambda d: d.cast("int"))


def crowd_boxes(pings: DataFrame, max_points: int = 100, max_depth: int = 6, grid: GridSpec = CITY_GRID
                ) -> DataFrame:
    """Pings per hour and box, all days pooled: grid cells with more than
    ``max_points`` pings are split into quarters, and these again, at most
    ``max_depth`` times.

    A ping on a middle line belongs to the east or south part.  Columns: ``hour,
    cell, path, west, south, east, north, pings``; boxes without pings are left out.
    """
    steps = F.sequence(F.lit(1), F.lit(max_depth)) if max_depth else F.array().cast("array<int>")

    def halves(low: Column, high: Column, upper: Callable[[Column], Column], digits: tuple[str, str]) -> Column:
        """One digit for each halving of an axis: the first for the lower half."""
        def half(state: Column, _: Column) -> Column:
            middle = (state["low"] + state["high"]) / 2
            return F.when(upper(middle), F.struct(
                middle.alias("low"), state["high"].alias("high"), F.concat(state["path"], F.lit(digits[1])).alias("path"))
            ).otherwise(F.struct(
                state["low"].alias("low"), middle.alias("high"), F.concat(state["path"], F.lit(digits[0])).alias("path")))

        start = F.struct(low.alias("low"), high.alias("high"), F.lit("").alias("path"))
        return F.aggregate(steps, start, half)["path"]

    # The axes are halved on their own, and their digits added up once for each box.
    box = _cell_box(F.col("cell"), grid)
    across = halves(box["west"], box["east"], lambda middle: F.col("lon") >= middle, ("0", "1"))
    down = halves(box["south"], box["north"], lambda middle: F.col("lat") > middle, ("2", "0"))
    deepest = F.array_join(F.zip_with(_digits("across"), _digits("down"), lambda x, y: (x + y).cast("string")), "")
    finest = pings.where(F.col("cell").isNotNull()).groupBy(
        "hour", "cell", across.alias("across"), down.alias("down")).agg(F.count(F.lit(1)).alias("n")).select(
        "hour", "cell", deepest.alias("deepest"), "n")
    # Every box of every depth, from the counts of the deepest ones.
    sizes = stored(
        finest.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(max_depth)))).groupBy(
            "hour", "cell", F.col("deepest").substr(F.lit(1), F.col("depth")).alias("path")).agg(
            F.sum("n").alias("pings")), "box-sizes")
    depth = F.length("path")
    split = sizes.where((F.col("pings") > max_points) & (depth < max_depth)).select(
        "hour", "cell", F.col("path").alias("parent"))
    whole = sizes.where((F.col("pings") <= max_points) | (depth == max_depth)).withColumn(
        "parent", F.expr("left(path, length(path) - 1)"))
    kept = whole.where(depth == 0).unionByName(
        whole.where(depth > 0).join(split, ["hour", "cell", "parent"], "left_semi"))
    box = F.aggregate(_digits("path"), _cell_box(F.col("cell"), grid), _quarter)
    return kept.withColumn("box", box).select("hour", "cell", "path", *[f"box.{e}" for e in EDGES], "pings")
