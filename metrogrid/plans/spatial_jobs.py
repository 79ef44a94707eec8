"""Spatial jobs over phone positions, stations and district boxes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogrid.functions.grid import CITY_GRID
from metrogrid.operators import spatial as sp
from metrogrid.operators.nearest import knn_join
from metrogrid.plans.common import grid_pings, parsed_tracks
from metrogrid.sources.gazetteer import resolved_stations
from metrogrid.sources.profiles import profile_fields
from metrogrid.sources.segments import current_segments, merge_segments
from metrogrid.sources.stores import upsert_by_key
from metrogrid.runtime import cut_lineage, output_dir
from metrogrid.sources.tables import read_table
from metrogrid.sources.track_lines import hour_positions, line_ping_counts, track_pings

# Half width, in degrees, of the query box drawn around each district centre.
BOX_HALF_DEG = 0.01


def _noon_pings(spark: SparkSession, base_dir: str, hour: int = 12) -> DataFrame:
    return hour_positions(parsed_tracks(spark, base_dir), hour)


def station_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-grid positions of resolving stations: ``station_key, lon, lat``."""
    st = resolved_stations(read_table(spark, base_dir, "station_coords"))
    return st.where(CITY_GRID.cell_of(F.col("lon"), F.col("lat")).isNotNull())


def district_boxes(spark: SparkSession, base_dir: str) -> DataFrame:
    return sp.boxes_around(read_table(spark, base_dir, "districts"), "site", BOX_HALF_DEG)


def eps_neighbor_pairs_job(spark: SparkSession, base_dir: str, eps: float = 0.0005
                           ) -> DataFrame:
    """Pairs of distinct noon positions within ``eps`` degrees."""
    pts = _noon_pings(spark, base_dir).select("lon", "lat").distinct()
    return sp.eps_neighbor_pairs(pts, eps)


def neighbor_counts_job(spark: SparkSession, base_dir: str, eps: float = 0.001
                        ) -> DataFrame:
    """For each distinct noon position: its pings and the pings within ``eps``."""
    return sp.neighbor_counts(_noon_pings(spark, base_dir), eps)


def neighbor_count_histogram_job(spark: SparkSession, base_dir: str, eps: float = 0.001,
                                 buckets: int = 16) -> DataFrame:
    """Histogram of noon neighbour counts, one value per ping."""
    nc = sp.neighbor_counts(_noon_pings(spark, base_dir), eps)
    # The histogram reads its values twice, and few differ.
    nc = cut_lineage(nc.groupBy("neighbors").agg(F.sum("points").alias("points")))
    return sp.equal_width_histogram(nc, buckets, value="neighbors", weight="points")


def equal_width_histogram_job(spark: SparkSession, base_dir: str, buckets: int = 16
                              ) -> DataFrame:
    """Histogram of pings per device-day line."""
    return sp.equal_width_histogram(line_ping_counts(parsed_tracks(spark, base_dir)),
                                    buckets)


def dataset_extent_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bounding box, centre, area and count of every parsed phone position."""
    return sp.dataset_extent(track_pings(parsed_tracks(spark, base_dir)))


def tile_counts_job(spark: SparkSession, base_dir: str, eps: float = 0.005) -> DataFrame:
    """In-grid pings per square tile of side ``2 * eps``."""
    return sp.tile_counts(grid_pings(spark, base_dir), eps)


def box_contains_join_job(spark: SparkSession, base_dir: str, strict: bool = False
                          ) -> DataFrame:
    """Stations inside each district's query box."""
    j = sp.box_contains_join(district_boxes(spark, base_dir),
                             station_points(spark, base_dir), strict=strict)
    return j.select("site", "station_key", "lon", "lat")


def grid_cell_rects(spark: SparkSession) -> DataFrame:
    c = F.col("cell")
    rect = CITY_GRID.cell_rect(c)
    return CITY_GRID.cells(spark).select("cell", *[v.alias(k) for k, v in rect.items()])


def box_intersects_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid cells whose rectangles overlap or touch each district's box."""
    return sp.box_intersects_join(district_boxes(spark, base_dir), grid_cell_rects(spark),
                                  "site", "cell")


def _stations_as_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return station_points(spark, base_dir).select(
        F.col("lon").alias("ex"), F.col("lat").alias("ey"),
        F.col("station_key").alias("entry_id"))


def nearest_join_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nearest station to every distinct in-grid phone position."""
    q = grid_pings(spark, base_dir).select("lon", "lat")
    r = knn_join(q, _stations_as_entries(spark, base_dir), 1)
    return r.select("lon", "lat", F.col("entry_id").alias("station_key"), "distance")


def knn_join_job(spark: SparkSession, base_dir: str, k: int = 3, hour: int = 8
                 ) -> DataFrame:
    """The ``k`` nearest stations to every distinct phone position at ``hour``."""
    q = _noon_pings(spark, base_dir, hour).select("lon", "lat")
    r = knn_join(q, _stations_as_entries(spark, base_dir), k)
    return r.select("lon", "lat", F.col("rank").cast("int").alias("rank"),
                    F.col("entry_id").alias("station_key"), "distance")


def keep_matching_keys_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-grid pings of devices that have a valid profile line (semi join, so
    a ping appears once however many profile lines match)."""
    pings = grid_pings(spark, base_dir)
    panel = profile_fields(read_table(spark, base_dir, "profile_lines")).select("device_id")
    return pings.join(panel, "device_id", "left_semi").select(
        "day", "hour", "device_id", "lon", "lat", "cell")


def box_aggregate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pings and distinct devices inside each district's box; empty boxes 0."""
    r = sp.box_aggregate(
        district_boxes(spark, base_dir), grid_pings(spark, base_dir), "site",
        [F.count(F.lit(1)).alias("pings"), F.count_distinct("device_id").alias("devices")],
        {"pings": 0, "devices": 0},
    )
    return r.select("site", F.col("pings").cast("long"), F.col("devices").cast("long"))


def upsert_lookup_job(spark: SparkSession, base_dir: str, out_dir: str | None = None
                      ) -> DataFrame:
    """Current segment lookup, newest tag per device, merged into the stored
    lookup (newer values win)."""
    newest = current_segments(read_table(spark, base_dir, "segment_tags"))
    return upsert_by_key(spark, f"{output_dir(spark, out_dir)}/segment_lookup", newest, ["device_id"],
                         merge_segments)
