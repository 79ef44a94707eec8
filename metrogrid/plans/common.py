"""Shared loaders for the job plans: each returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from metrogrid.runtime import output_dir, spread
from metrogrid.sources import card_taps as taps_src
from metrogrid.sources.segments import current_segments
from metrogrid.sources.stores import write_table
from metrogrid.sources.tables import read_table
from metrogrid.sources.track_lines import (hourly_transitions, in_grid_pings,
                                           parse_track_lines)
from metrogrid.operators.trajectories import card_points


def parsed_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_track_lines(read_table(spark, base_dir, "track_lines"))


def grid_pings(spark: SparkSession, base_dir: str) -> DataFrame:
    return in_grid_pings(parsed_tracks(spark, base_dir))


def transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    return hourly_transitions(parsed_tracks(spark, base_dir))


def segment_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_segments(read_table(spark, base_dir, "segment_tags"))


def classified_taps(spark: SparkSession, base_dir: str) -> DataFrame:
    return taps_src.classify_taps(spread(read_table(spark, base_dir, "card_taps")),
                                  read_table(spark, base_dir, "station_coords"))


def linked_card_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return card_points(taps_src.geocoded_taps(classified_taps(spark, base_dir)))


def written(spark: SparkSession, df: DataFrame, out_dir: str | None, name: str,
            partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` under the output folder and return the
    stored rows."""
    path = f"{output_dir(spark, out_dir)}/{name}"
    write_table(df, path, partition_by)
    return spark.read.parquet(path)
