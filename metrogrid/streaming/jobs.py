"""Streaming versions of the crowd jobs.

Each job reads its input table as a file stream, keeps progress in a
checkpoint folder, and writes through an exactly-once micro-batch sink.
Without explicit folders a fresh pair under the session's checkpoint folder
is used; passing the same folders again resumes the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogrid.operators.flows import with_cell_center
from metrogrid.runtime import scratch_path
from metrogrid.sources import card_taps as taps_src
from metrogrid.sources.stores import read_if_exists
from metrogrid.sources.tables import table_path
from metrogrid.sources.track_lines import in_grid_pings, parse_track_lines
from metrogrid.streaming.sinks import append_smallest, latest_rows, run_to_end, upsert_batches

DENSITY_KEYS = ["day", "hour", "cell"]
DENSITY_COLUMNS = DENSITY_KEYS + ["center_lon", "center_lat", "pings"]
STATION_KEYS = ["day", "hour", "station"]
TAP_KEYS = taps_src.TAP_FIELDS
# Most days a tap file may trail its trade date and still count.
LATE_DAYS = 1


def _folders(spark: SparkSession, name: str, out_dir: str | None,
             checkpoint: str | None) -> tuple[str, str]:
    base = scratch_path(spark, name)
    return (out_dir or f"{base}/table", checkpoint or f"{base}/checkpoint")


def _stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table's files as a stream; a micro-batch takes all that have landed.

    The path is given as a glob so the stream also picks up further files
    of the same table (``<name>.parquet*``) as they land.
    """
    schema = spark.read.parquet(table_path(base_dir, name)).schema
    return spark.readStream.schema(schema).parquet(
        table_path(base_dir, name) + "*")


def streaming_cell_density_job(spark: SparkSession, base_dir: str,
                               out_dir: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Continuous density: running in-grid ping counts per day, hour and cell,
    upserted into the density table after every micro-batch."""
    table, ckpt = _folders(spark, "stream-density", out_dir, checkpoint)
    pings = in_grid_pings(parse_track_lines(_stream(spark, base_dir, "track_lines")))
    counts = pings.groupBy(*DENSITY_KEYS).agg(F.count(F.lit(1)).alias("pings"))
    out = with_cell_center(counts).select(*DENSITY_COLUMNS)
    run_to_end(out.writeStream.outputMode("update").foreachBatch(upsert_batches(table)),
               ckpt)
    result = latest_rows(spark, table, DENSITY_KEYS, DENSITY_COLUMNS)
    if result is None:
        return spark.createDataFrame([], out.schema)
    return result


def _file_day(source_file):
    return F.try_to_date(F.regexp_extract(source_file, r"^taps-([0-9]{8})\.csv$", 1),
                         "yyyyMMdd")


def _kept_taps(taps: DataFrame) -> DataFrame:
    """Valid taps with a readable time, at most ``LATE_DAYS`` behind their file."""
    checked = taps_src.with_tap_checks(taps).withColumn(
        "file_day", _file_day(F.col("source_file")))
    ok = (~F.col("short") & F.col("day").isNotNull() & F.col("hour").isNotNull()
          & F.col("file_day").isNotNull()
          & (F.datediff(F.col("file_day"), F.col("day")) <= LATE_DAYS))
    # The delay is wider than the lateness rule, so the watermark never drops a
    # row that the rule keeps.
    return checked.where(ok).withColumn(
        "event_ts", F.col("file_day").cast("timestamp")).withWatermark(
        "event_ts", f"{LATE_DAYS + 2} days")


def streaming_station_taps_job(spark: SparkSession, base_dir: str,
                               out_dir: str | None = None,
                               checkpoint: str | None = None) -> DataFrame:
    """Live station load: kept valid taps per day, hour and station."""
    table, ckpt = _folders(spark, "stream-stations", out_dir, checkpoint)
    kept = _kept_taps(_stream(spark, base_dir, "card_taps"))
    counts = kept.groupBy(*STATION_KEYS).agg(F.count(F.lit(1)).alias("taps"))
    run_to_end(counts.writeStream.outputMode("update")
               .foreachBatch(upsert_batches(table)), ckpt)
    cols = STATION_KEYS + ["taps"]
    result = latest_rows(spark, table, STATION_KEYS, cols)
    if result is None:
        return spark.createDataFrame([], "day date, hour int, station string, taps long")
    return result


def streaming_tap_dedup_job(spark: SparkSession, base_dir: str,
                            out_dir: str | None = None,
                            checkpoint: str | None = None) -> DataFrame:
    """Deduplicated tap feed: each distinct tap once, with the smallest name of a
    file that held it, from a table partitioned by trade day."""
    table, ckpt = _folders(spark, "stream-dedup", out_dir, checkpoint)
    kept = _kept_taps(_stream(spark, base_dir, "card_taps"))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy(*TAP_KEYS, "day").agg(
            F.min("source_file").alias("first_file"))
        append_smallest(table, TAP_KEYS, "first_file")(firsts, batch_id)

    run_to_end(kept.writeStream.foreachBatch(per_batch), ckpt)
    kept_rows = read_if_exists(spark, table)
    if kept_rows is None:
        return spark.createDataFrame([], ", ".join(
            [f"{c} string" for c in TAP_KEYS] + ["day date", "first_file string"]))
    return kept_rows.groupBy(*TAP_KEYS, "day").agg(F.min("first_file").alias("first_file"))
