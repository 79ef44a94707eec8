"""Jobs over many days: dwell times, commuting, weekly flows, forecast, metro rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogrid.operators import flows as fl
from metrogrid.operators.crowd_boxes import crowd_boxes
from metrogrid.operators.fares import fare_report
from metrogrid.operators import patterns as pt
from metrogrid.plans.common import grid_pings, transitions, written
from metrogrid.sources.card_taps import timed_taps, valid_taps
from metrogrid.sources.tables import read_table
from metrogrid.sources.track_lines import completed_tracks, parse_track_lines

# The fare mode of metro taps.
METRO = "地铁"


def cell_dwell_times_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long devices stay in one cell: runs of consecutive hours on one day."""
    return pt.cell_stays(grid_pings(spark, base_dir))


def home_work_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Commuting matrix: devices per home cell and work cell."""
    places = pt.home_and_work(grid_pings(spark, base_dir)).dropna()
    return places.groupBy("home_cell", "work_cell").agg(F.count(F.lit(1)).alias("devices"))


def weekly_flows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Origin-destination flows by weekday and hour, with the average per day."""
    return pt.weekly_flows(fl.od_flows(transitions(spark, base_dir),
                                       read_table(spark, base_dir, "day_factors")))


def crowd_forecast_job(spark: SparkSession, base_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Expected crowd of the last seven days from all earlier ones, written as the
    ``crowd_forecast`` table."""
    forecast = pt.crowd_forecast(fl.cell_density(grid_pings(spark, base_dir)))
    return written(spark, forecast, out_dir, "crowd_forecast")


def metro_trip_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metro rides with their duration, from card taps and gate exits."""
    taps = timed_taps(read_table(spark, base_dir, "card_taps")).where(F.col("mode") == METRO)
    entered = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(secs=F.col("secs"))
    exits = read_table(spark, base_dir, "metro_exits").where(F.col("station").isNotNull())
    return pt.metro_rides(taps.select("card_id", entered.alias("at"), "station"),
                          exits.select("card_id", F.col("exited_at").alias("at"), "station"))


def track_fill_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, strict: bool = False
                   ) -> DataFrame:
    """Phone tracks without gaps between the first and last ping of a line, written
    as the ``completed_tracks`` table.  With ``strict`` a bad slot stops the job."""
    lines = parse_track_lines(read_table(spark, base_dir, "track_lines"), strict=strict)
    return written(spark, completed_tracks(lines), out_dir, "completed_tracks")


def adaptive_grid_job(spark: SparkSession, base_dir: str, max_points: int = 100, max_depth: int = 6
                      ) -> DataFrame:
    """Where inside a grid cell people are, by hour: crowded cells in small boxes."""
    return crowd_boxes(grid_pings(spark, base_dir), max_points, max_depth)


def fare_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily fare revenue by transport mode, with discounts and refunds."""
    return fare_report(valid_taps(read_table(spark, base_dir, "card_taps")))
