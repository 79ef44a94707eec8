"""Transit-card taps: validation, geocoding and quarantine.

A tap row has seven fields, ``card_id`` to ``fare_type``, plus the daily file
it arrived in.  Rules, in order; the first failure names the reason:

``short``       a field is NULL or ``fare_type`` is empty (a short text row)
``bad_date``    ``trade_date`` is not a real ``y-M-d`` date
``bad_time``    ``trade_time`` is not ``H:mm:ss`` / ``HH:mm:ss`` with hour 0-23
``unresolved``  the gazetteer cannot place the station
``off_grid``    the station lies outside the numbered grid cells
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogrid.functions.grid import CITY_GRID, GridSpec
from metrogrid.functions.text import hms_hour, hms_seconds, parse_ymd
from metrogrid.runtime import bounded_broadcast
from metrogrid.sources.gazetteer import resolved_stations, station_key

TAP_FIELDS = ["card_id", "trade_date", "trade_time", "station", "mode",
              "amount", "fare_type"]
INPUT_COLUMNS = TAP_FIELDS + ["source_file"]


def read_tap_files(spark: SparkSession, files: str) -> DataFrame:
    """Taps from daily text files named ``taps-yyyyMMdd.csv``; ``files`` is a path or
    pattern.  Commas at a line's end are removed; lines that then have other than
    seven fields are skipped.  Empty fields stay empty text."""
    lines = spark.read.text(files).select(
        F.split(F.rtrim("value", F.lit(",")), ",", -1).alias("f"),
        F.regexp_extract("_metadata.file_path", r".*(taps-[0-9]{8}[.]csv)", 1).alias("source_file"))
    return lines.where(F.size("f") == len(TAP_FIELDS)).select(
        *[F.get("f", i).alias(c) for i, c in enumerate(TAP_FIELDS)], "source_file")


def with_tap_checks(taps: DataFrame) -> DataFrame:
    """Adds ``short, day, hour, secs`` to the raw tap columns."""
    short = F.lit(False)
    for c in TAP_FIELDS:
        short = short | F.col(c).isNull()
    short = short | (F.col("fare_type") == F.lit(""))
    return taps.select(
        *INPUT_COLUMNS,
        short.alias("short"),
        parse_ymd(F.col("trade_date")).alias("day"),
        hms_hour(F.col("trade_time")).alias("hour"),
        hms_seconds(F.col("trade_time")).alias("secs"),
    )


def valid_taps(taps: DataFrame) -> DataFrame:
    """Taps with all seven fields and a readable trade date (time not checked)."""
    return with_tap_checks(taps).where(~F.col("short") & F.col("day").isNotNull())


def timed_taps(taps: DataFrame) -> DataFrame:
    """Valid taps whose trade time is readable."""
    return valid_taps(taps).where(F.col("hour").isNotNull())


def classify_taps(taps: DataFrame, coords: DataFrame,
                  grid: GridSpec = CITY_GRID) -> DataFrame:
    """Every tap row with its position, cell and first failing rule.

    Columns: the eight input columns, ``day, hour, secs, lon, lat, cell,
    reason``; ``reason`` is NULL for a tap that becomes a card point.  The
    gazetteer is broadcast when its size is within bounds, so the hub station
    that holds a large share of taps causes no skewed shuffle.
    """
    gaz = bounded_broadcast(resolved_stations(coords))
    checked = with_tap_checks(taps).withColumn(
        "_key", station_key(F.col("station"))
    )
    joined = checked.join(
        gaz, checked["_key"] == gaz["station_key"], "left"
    )
    cell = grid.cell_of(F.col("lon"), F.col("lat"))
    reason = (
        F.when(F.col("short"), F.lit("short"))
        .when(F.col("day").isNull(), F.lit("bad_date"))
        .when(F.col("hour").isNull(), F.lit("bad_time"))
        .when(F.col("station_key").isNull(), F.lit("unresolved"))
        .when(cell.isNull(), F.lit("off_grid"))
    )
    return joined.select(
        *INPUT_COLUMNS, "day", "hour", "secs", "lon", "lat",
        cell.alias("cell"), reason.alias("reason"),
    )


def tap_quarantine(classified: DataFrame) -> DataFrame:
    """Rejected tap rows: the eight input columns and the reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        *INPUT_COLUMNS, "reason"
    )


def geocoded_taps(classified: DataFrame) -> DataFrame:
    """Taps that resolve to an in-grid position."""
    return classified.where(F.col("reason").isNull()).drop("reason")
