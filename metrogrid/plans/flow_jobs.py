"""Phone-position jobs: density, transitions, OD flows, segments, baselines.

Each job takes the session, the folder holding the input tables and an
optional output folder, and returns its result table.  Jobs that store a table
write it into that folder (else the one of the ``metrogrid.output.dir`` setting,
else a new one under the checkpoint folder), replacing earlier runs, and return
the stored rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogrid.functions.grid import CITY_GRID
from metrogrid.operators import flows as fl
from metrogrid.plans.common import (classified_taps, grid_pings, parsed_tracks,
                                    segment_lookup, transitions, written)
from metrogrid.runtime import cut_lineage, output_dir
from metrogrid.sources import card_taps as taps_src
from metrogrid.sources.stores import jdbc_read as read_jdbc
from metrogrid.sources.stores import jdbc_write, write_csv_lines
from metrogrid.sources.tables import read_table
from metrogrid.sources.track_lines import track_line_quarantine as quarantine_lines

FLOW_COLUMNS = ["day", "hour", "from_cell", "to_cell", "group_id", "flows", "scaled"]
# Connections that read a relational flow table at once.
READ_TASKS = 8


def cell_density_job(spark: SparkSession, base_dir: str, out_dir: str | None = None
                     ) -> DataFrame:
    """Hourly crowd density: in-grid pings per day, hour and cell with the cell
    centre, written as the ``cell_density`` table."""
    df = fl.cell_density(grid_pings(spark, base_dir))
    return written(spark, df, out_dir, "cell_density")


def hourly_transitions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each in-grid ping with the cell its line reaches in exactly the next hour."""
    return transitions(spark, base_dir)


def od_flows_job(spark: SparkSession, base_dir: str, out_dir: str | None = None
                 ) -> DataFrame:
    """Origin-destination flows with group ids and population-scaled counts,
    written as the ``od_flows`` table."""
    df = fl.od_flows(transitions(spark, base_dir),
                     read_table(spark, base_dir, "day_factors"))
    return written(spark, df, out_dir, "od_flows")


def flow_release_job(spark: SparkSession, base_dir: str, out_dir: str | None = None, k: int = 5
                     ) -> DataFrame:
    """Flows for open data, free of device ids: those of fewer than ``k`` devices
    are pooled per origin or withheld.  Written as the ``flow_release`` table."""
    return written(spark, fl.publishable_flows(transitions(spark, base_dir), k).select(
        "day", "hour", "from_cell", "to_cell", "flows", "devices"), out_dir, "flow_release")


def od_flows_by_segment_job(spark: SparkSession, base_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Each flow split by the devices' segments, raw and scaled."""
    df = fl.od_flows_by_segment(transitions(spark, base_dir),
                                segment_lookup(spark, base_dir),
                                read_table(spark, base_dir, "day_factors"))
    return written(spark, df, out_dir, "od_flows_by_segment")


def flow_member_job(spark: SparkSession, base_dir: str, out_dir: str | None = None
                    ) -> DataFrame:
    """One ``group_id, segment, device_id`` row per transition, stored as a table
    and as comma-separated text lines."""
    df = fl.flow_members(transitions(spark, base_dir), segment_lookup(spark, base_dir))
    out = output_dir(spark, out_dir)
    stored = written(spark, df, out, "flow_members")
    write_csv_lines(stored, f"{out}/flow_member_lines", ["group_id", "segment", "device_id"])
    return stored


def daily_expansion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct cards and devices per day, and cards per device, for days
    present in both feeds."""
    cards = fl.daily_unique(taps_src.valid_taps(read_table(spark, base_dir, "card_taps")),
                            "card_id", "cards")
    devices = fl.daily_unique(grid_pings(spark, base_dir), "device_id", "devices")
    return fl.expansion_factors(cards, devices)


def approx_daily_unique_entities_job(spark: SparkSession, base_dir: str,
                                     rsd: float = 0.005) -> DataFrame:
    """Approximate distinct cards and devices per day (HyperLogLog++), for every
    day in either feed; a feed without the day has 0."""
    cards = fl.daily_unique(taps_src.valid_taps(read_table(spark, base_dir, "card_taps")),
                            "card_id", "cards", approx_rsd=rsd)
    devices = fl.daily_unique(grid_pings(spark, base_dir), "device_id", "devices",
                              approx_rsd=rsd)
    return cards.join(devices, "day", "full").select(
        "day", F.coalesce("cards", F.lit(0)).cast("long").alias("cards"),
        F.coalesce("devices", F.lit(0)).cast("long").alias("devices"),
    )


def hourly_baseline_job(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                        n_days: int = fl.BASELINE_DAYS) -> DataFrame:
    """Normal crowd per cell and hour of day from the stored flow table."""
    flows = od_flows_job(spark, base_dir, out_dir)
    return written(spark, fl.hourly_baseline(flows, n_days), out_dir,
                       "hourly_baseline")


def resident_segments_job(spark: SparkSession, base_dir: str, out_dir: str | None = None
                          ) -> DataFrame:
    """Scaled residents per day, hour, district cell and segment."""
    df = fl.resident_segments(transitions(spark, base_dir),
                              segment_lookup(spark, base_dir),
                              read_table(spark, base_dir, "day_factors"),
                              read_table(spark, base_dir, "districts"))
    return written(spark, df, out_dir, "resident_segments")


def cell_net_flows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrivals, departures, stays, unknown destinations and net inflow per
    day, hour and cell."""
    counts = transitions(spark, base_dir).groupBy(
        "day", "hour", "from_cell", "to_cell").agg(F.count(F.lit(1)).alias("flows"))
    return fl.cell_net_flows(counts)


def crowd_alerts_job(spark: SparkSession, base_dir: str, ratio: float = 1.5) -> DataFrame:
    """Cells and hours where scaled residents exceed the hourly baseline by
    ``ratio``."""
    # The flow table feeds both sides; it is far smaller than the raw lines,
    # so it is materialised once instead of being recomputed for each.
    flows = cut_lineage(fl.od_flows(transitions(spark, base_dir),
                                    read_table(spark, base_dir, "day_factors")))
    return fl.crowd_alerts(flows, fl.hourly_baseline(flows), ratio)


def track_line_quarantine_job(spark: SparkSession, base_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Rejected track lines with their reason, and kept lines with bad slots,
    written to the ``track_line_quarantine`` folder."""
    df = quarantine_lines(parsed_tracks(spark, base_dir))
    return written(spark, df, out_dir, "track_line_quarantine")


def jdbc_read_job(spark: SparkSession, base_dir: str, url: str | None = None,
                  table: str = "od_flows") -> DataFrame:
    """Writes the flow table to a relational database and reads back only the
    resident rows, with the filter evaluated by the database and the read split by
    ranges of cells.

    Without ``url`` an in-memory Derby database private to this process is
    used, which only works when Spark runs in local mode.
    """
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    if url is None:
        name = f"metrogrid_{uuid.uuid4().hex[:12]}"
        url = f"jdbc:derby:memory:{name};create=true"
    flows = fl.od_flows(transitions(spark, base_dir),
                        read_table(spark, base_dir, "day_factors"))
    jdbc_write(flows.select(*FLOW_COLUMNS), url, table, mode="overwrite",
               properties=props)
    query = (f'(SELECT * FROM {table} WHERE "to_cell" = "from_cell" '
             f'OR "to_cell" = -1) resident')
    return read_jdbc(spark, url, query, properties=props, partition_column="from_cell",
                     lower=0, upper=CITY_GRID.n_cells, num_partitions=READ_TASKS
                     ).select(*FLOW_COLUMNS)


def tap_quarantine_job(spark: SparkSession, base_dir: str, out_dir: str | None = None
                       ) -> DataFrame:
    """Every rejected tap row with the first rule it fails."""
    df = taps_src.tap_quarantine(classified_taps(spark, base_dir))
    return written(spark, df, out_dir, "tap_quarantine")


def approx_hourly_percentiles_job(spark: SparkSession, base_dir: str,
                                  accuracy: int = 10_000) -> DataFrame:
    """Typical and peak cell crowding per hour of day: approximate 50th, 90th
    and 99th percentiles of the cell-day ping counts, with the exact count."""
    dens = fl.cell_density(grid_pings(spark, base_dir))
    q = F.percentile_approx("pings", [0.5, 0.9, 0.99], accuracy)
    return dens.groupBy("hour").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "hour", "n", F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p90"), F.col("_q")[2].cast("long").alias("p99"))


def approx_top_stations_job(spark: SparkSession, base_dir: str, share: float = 0.01
                            ) -> DataFrame:
    """Daily heavy-hitter stations: every station taking at least ``share`` of
    a day's valid taps.  Counts are exact: a per-(day, station) partial
    aggregate is as cheap as a sketch here, since stations are few."""
    valid = taps_src.valid_taps(read_table(spark, base_dir, "card_taps"))
    per = valid.groupBy("day", "station").agg(F.count(F.lit(1)).alias("taps"))
    tot = per.groupBy("day").agg(F.sum("taps").alias("_t"))
    return per.join(tot, "day").where(
        F.col("taps") >= F.lit(float(share)) * F.col("_t")).select("day", "station", "taps")
