"""The city grid: in-grid tests, cell ids and cell centres as Column expressions.

The grid is a bounding box cut into ``width / 25`` by ``height / 20`` steps of
which only the first 24 columns and 19 rows are numbered (456 cells).  Cell ids
run from 1, row by row from the north-west corner: ``cell = 24 * row + col + 1``.
A cell owns its west and north edges; edges are the doubles ``W + k * dx`` and
``N - r * dy``.  Plain ``floor((lon - W) / dx)`` puts some points that lie
exactly on an edge into the wrong column, so the column and row found by
``floor`` are corrected by one step after comparing with the rebuilt edges.

Everything here is a pure Column expression, so it stays inside whole-stage
code generation and needs no join against a cell table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class GridSpec:
    """A rectangular grid of numbered cells over a lon/lat bounding box."""

    west: float
    east: float
    south: float
    north: float
    steps_x: int = 25
    steps_y: int = 20
    cols: int = 24
    rows: int = 19

    @property
    def dx(self) -> float:
        return (self.east - self.west) / self.steps_x

    @property
    def dy(self) -> float:
        return (self.north - self.south) / self.steps_y

    @property
    def n_cells(self) -> int:
        return self.cols * self.rows

    # -- column and row -------------------------------------------------
    def column_index(self, lon: Column) -> Column:
        """Column k with ``W + k*dx <= lon < W + (k+1)*dx``."""
        w, dx = F.lit(self.west), F.lit(self.dx)
        k0 = F.floor((lon - w) / dx)
        lower = w + k0.cast("double") * dx
        upper = w + (k0 + 1).cast("double") * dx
        return (
            F.when(lon < lower, k0 - 1)
            .when(lon >= upper, k0 + 1)
            .otherwise(k0)
        )

    def row_index(self, lat: Column) -> Column:
        """Row r with ``N - (r+1)*dy < lat <= N - r*dy``."""
        n, dy = F.lit(self.north), F.lit(self.dy)
        r0 = F.floor((n - lat) / dy)
        top = n - r0.cast("double") * dy
        bottom = n - (r0 + 1).cast("double") * dy
        return (
            F.when(lat > top, r0 - 1)
            .when(lat <= bottom, r0 + 1)
            .otherwise(r0)
        )

    def in_box(self, lon: Column, lat: Column) -> Column:
        """Strictly inside the bounding box (plain comparisons push down)."""
        return (
            (lon > F.lit(self.west))
            & (lon < F.lit(self.east))
            & (lat > F.lit(self.south))
            & (lat < F.lit(self.north))
        )

    def has_cell(self, lon: Column, lat: Column) -> Column:
        """Whether a position lies in a numbered cell; plain comparisons only."""
        return (self.in_box(lon, lat)
                & (lon < F.lit(self.west + self.cols * self.dx))
                & (lat > F.lit(self.north - self.rows * self.dy)))

    def cell_of(self, lon: Column, lat: Column) -> Column:
        """Cell id 1..456 for an in-grid position, NULL otherwise."""
        k, r = self.column_index(lon), self.row_index(lat)
        return F.when(self.has_cell(lon, lat), (r * self.cols + k + 1).cast("int"))

    # -- centres and rectangles -----------------------------------------
    def _col_row(self, cell: Column) -> tuple[Column, Column]:
        k = ((cell - 1) % self.cols).cast("double")
        r = F.floor((cell - 1) / self.cols).cast("double")
        return k, r

    def center_lon(self, cell: Column) -> Column:
        k, _ = self._col_row(cell)
        dx = F.lit(self.dx)
        return F.lit(self.west) + k * dx + dx / F.lit(2.0)

    def center_lat(self, cell: Column) -> Column:
        _, r = self._col_row(cell)
        dy = F.lit(self.dy)
        return F.lit(self.north) - r * dy - dy / F.lit(2.0)

    def cell_rect(self, cell: Column) -> dict[str, Column]:
        """The closed rectangle of a cell as xmin, xmax, ymin, ymax columns."""
        k, r = self._col_row(cell)
        dx, dy = F.lit(self.dx), F.lit(self.dy)
        w, n = F.lit(self.west), F.lit(self.north)
        return {
            "xmin": w + k * dx,
            "xmax": w + (k + 1.0) * dx,
            "ymin": n - (r + 1.0) * dy,
            "ymax": n - r * dy,
        }

    def cells(self, spark: SparkSession) -> DataFrame:
        """The cell dimension: ``cell, center_lon, center_lat``."""
        c = F.col("id").cast("int")
        return spark.range(1, self.n_cells + 1).select(
            c.alias("cell"),
            self.center_lon(c).alias("center_lon"),
            self.center_lat(c).alias("center_lat"),
        )


# The study area's grid box: lon 121.002652-121.978284, lat 30.764571-31.459585,
# cut in 25 x 20 steps of which 24 x 19 cells are numbered.
CITY_GRID = GridSpec(
    west=121.002652,
    east=121.978284,
    south=30.764571,
    north=31.459585,
)
