"""Jobs over the cell flow graph.

Vertices are the grid cells with their in-grid ping totals (0 if none); an
edge ``a -> b`` exists when some hourly transition moves from cell ``a`` to a
different cell ``b``, weighted by the number of such transitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogrid.functions.geo import haversine_m
from metrogrid.functions.grid import CITY_GRID
from metrogrid.operators import graph as g
from metrogrid.plans.common import parsed_tracks
from metrogrid.runtime import cut_lineage
from metrogrid.sources.track_lines import in_grid_pings


def flow_graph(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """``vertices(id, pings)`` over all cells and ``edges(src, dst, weight)``.

    Both come from one aggregate of in-grid pings by (cell, next cell), at
    most 456 x 457 rows, which is checkpointed so the raw lines are read once.
    """
    pings = in_grid_pings(parsed_tracks(spark, base_dir))
    pairs = cut_lineage(pings.groupBy("cell", "next_cell").agg(
        F.count(F.lit(1)).alias("n")))
    totals = pairs.groupBy(F.col("cell").alias("id")).agg(F.sum("n").alias("pings"))
    cells = spark.range(1, CITY_GRID.n_cells + 1).select(F.col("id").cast("int").alias("id"))
    vertices = cells.join(totals, "id", "left").select(
        "id", F.coalesce("pings", F.lit(0)).cast("long").alias("pings"))
    edges = pairs.where(
        (F.col("next_cell") != F.col("cell")) & (F.col("next_cell") != F.lit(-1))
    ).select(F.col("cell").alias("src"), F.col("next_cell").alias("dst"),
             F.col("n").cast("long").alias("weight"))
    return vertices, edges


def _as_rows(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    v = vertices.select(F.lit("vertex").alias("kind"), F.col("id").alias("src"),
                        F.lit(None).cast("int").alias("dst"),
                        F.col("pings").cast("long").alias("value"))
    e = edges.select(F.lit("edge").alias("kind"), "src", "dst",
                     F.col("weight").cast("long").alias("value"))
    return v.unionByName(e)


def graph_filter_job(spark: SparkSession, base_dir: str, min_pings: int = 1000,
                     min_weight: int = 50) -> DataFrame:
    """Busy cells and, independently, heavy movement edges."""
    v, e = flow_graph(spark, base_dir)
    fv, fe = g.graph_filter(v, e, F.col("pings") >= min_pings,
                            F.col("weight") >= min_weight)
    return _as_rows(fv, fe)


def graph_triplets_job(spark: SparkSession, base_dir: str, min_weight: int = 20
                       ) -> DataFrame:
    """Strong movements with the ping counts of both end cells."""
    v, e = flow_graph(spark, base_dir)
    t = g.triplets(v, e.where(F.col("weight") >= min_weight), ["pings"])
    return t.select("src", "dst", F.col("weight").cast("long"),
                    F.col("src_pings").alias("src_pings"),
                    F.col("dst_pings").alias("dst_pings"))


def graph_degrees_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """In, out and total degree of every cell with an edge."""
    _, e = flow_graph(spark, base_dir)
    return g.degrees(e).select(F.col("id").alias("cell"), "in_degree", "out_degree",
                               "degree")


def graph_max_degree_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most connected cell for in, out and total degree."""
    _, e = flow_graph(spark, base_dir)
    return g.max_degree(g.degrees(e)).select(
        "kind", F.col("id").cast("int").alias("cell"), "degree")


def graph_map_attributes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each edge's weight as a share of all movement leaving its source."""
    _, e = flow_graph(spark, base_dir)
    return g.out_shares(e).select("src", "dst", F.col("weight").cast("long"), "share")


def graph_subgraph_job(spark: SparkSession, base_dir: str, min_pings: int = 1000
                       ) -> DataFrame:
    """Busy cells and only the edges between two of them."""
    v, e = flow_graph(spark, base_dir)
    sv, se = g.subgraph(v, e, F.col("pings") >= min_pings)
    return _as_rows(sv, se)


def graph_balanced_vertices_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cells with as many incoming as outgoing movement edges."""
    v, e = flow_graph(spark, base_dir)
    return g.balanced_vertices(v, e).select(F.col("id").alias("cell"), "in_degree",
                                            "out_degree")


def graph_top_in_neighbor_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each cell, the busiest cell sending movements into it."""
    v, e = flow_graph(spark, base_dir)
    return g.top_in_neighbor(v, e, "pings").select(
        F.col("id").alias("cell"), F.col("top_in_neighbor").cast("int"),
        F.col("top_pings").cast("long"))


def graph_shortest_paths_job(spark: SparkSession, base_dir: str, source: int = 157
                             ) -> DataFrame:
    """Shortest route length in metres (between cell centres) from ``source``
    to every cell along observed movement edges."""
    v, e = flow_graph(spark, base_dir)
    v = cut_lineage(v)
    s, d = F.col("src"), F.col("dst")
    costed = e.withColumn("cost", haversine_m(
        CITY_GRID.center_lon(s), CITY_GRID.center_lat(s),
        CITY_GRID.center_lon(d), CITY_GRID.center_lat(d)))
    r = g.shortest_paths(v, costed, source)
    return r.select(F.col("id").cast("int").alias("cell"), "distance")


def connected_components_job(spark: SparkSession, base_dir: str, min_weight: int = 5
                             ) -> DataFrame:
    """Cells linked by frequent movement in either direction, labelled by the
    smallest cell of their group."""
    v, e = flow_graph(spark, base_dir)
    r = g.connected_components(cut_lineage(v), e.where(F.col("weight") >= min_weight))
    return r.select(F.col("id").cast("int").alias("cell"),
                    F.col("component").cast("int").alias("component"))
