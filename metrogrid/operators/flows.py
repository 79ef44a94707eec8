"""Crowd density and origin-destination flow operators.

Inputs are the ping and transition tables of
:mod:`metrogrid.sources.track_lines`.  Every count here is a plain ``groupBy``
whose partial aggregation runs map-side, so a hot cell or a placeholder device
holding a large share of rows is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogrid.functions.grid import CITY_GRID, GridSpec
from metrogrid.functions.hashing import flow_group_id
from metrogrid.functions.text import day_text
from metrogrid.runtime import bounded_broadcast, stored
from metrogrid.sources.segments import attach_segments

# Divisor of the hourly baseline: the days of the month, however many have data.
BASELINE_DAYS = 31


def with_cell_center(df: DataFrame, cell_col: str = "cell",
                     grid: GridSpec = CITY_GRID, prefix: str = "center") -> DataFrame:
    c = F.col(cell_col)
    return df.withColumns({
        f"{prefix}_lon": grid.center_lon(c),
        f"{prefix}_lat": grid.center_lat(c),
    })


def cell_density(pings: DataFrame, grid: GridSpec = CITY_GRID) -> DataFrame:
    """In-grid pings per day, hour and cell (not distinct people), with the
    cell centre: ``day, hour, cell, center_lon, center_lat, pings``."""
    counts = (
        pings.where(F.col("cell").isNotNull())
        .groupBy("day", "hour", "cell")
        .agg(F.count(F.lit(1)).alias("pings"))
    )
    return with_cell_center(counts, grid=grid).select(
        "day", "hour", "cell", "center_lon", "center_lat", "pings"
    )


def _factor_multiplier(factors: DataFrame, truncate: bool) -> DataFrame:
    mult = F.floor("factor") if truncate else F.col("factor")
    return bounded_broadcast(
        factors.select(F.col("day").alias("_fday"), mult.alias("_mult"))
    )


def join_day_factor(df: DataFrame, factors: DataFrame, how: str = "left",
                    truncate: bool = True) -> DataFrame:
    """Adds ``_mult``: the day's expansion factor, truncated to an integer.

    Factors are keyed by ``yyyyMMdd`` text; a day without a factor gets NULL
    (or is dropped with ``how='inner'``).
    """
    f = _factor_multiplier(factors, truncate)
    return df.join(f, day_text(df["day"]) == f["_fday"], how).drop("_fday")


def _scaled(n: Column) -> Column:
    return (n * F.col("_mult")).cast("long")


def od_flows(transitions: DataFrame, factors: DataFrame,
             truncate: bool = True) -> DataFrame:
    """Transitions per day, hour, from and to cell, with the flow group id and
    the population-scaled count ``flows * floor(factor)``.

    Stays (``from = to``) and unknown destinations (``to = -1``) are kept.
    Columns: ``day, hour, from_cell, to_cell, group_id, flows, scaled``.
    """
    counts = transitions.groupBy("day", "hour", "from_cell", "to_cell").agg(
        F.count(F.lit(1)).alias("flows")
    )
    scaled = join_day_factor(counts, factors, truncate=truncate)
    return scaled.select(
        "day", "hour", "from_cell", "to_cell",
        flow_group_id(F.col("day"), F.col("hour"), F.col("from_cell"),
                      F.col("to_cell")).alias("group_id"),
        "flows",
        _scaled(F.col("flows")).alias("scaled"),
    )


def flow_members(transitions: DataFrame, lookup: DataFrame) -> DataFrame:
    """Drill-down: one ``group_id, segment, device_id`` row per transition."""
    tagged = attach_segments(transitions, lookup)
    return tagged.select(
        flow_group_id(F.col("day"), F.col("hour"), F.col("from_cell"),
                      F.col("to_cell")).alias("group_id"),
        "segment", "device_id",
    )


def od_flows_by_segment(transitions: DataFrame, lookup: DataFrame,
                        factors: DataFrame) -> DataFrame:
    """Each flow's transitions split by the segment of the devices making it.

    Columns: ``group_id, segment, day, transitions, scaled``.
    """
    tagged = attach_segments(transitions, lookup)
    counts = tagged.groupBy("day", "hour", "from_cell", "to_cell", "segment").agg(
        F.count(F.lit(1)).alias("transitions")
    )
    scaled = join_day_factor(counts, factors)
    return scaled.select(
        flow_group_id(F.col("day"), F.col("hour"), F.col("from_cell"),
                      F.col("to_cell")).alias("group_id"),
        "segment", "day", "transitions",
        _scaled(F.col("transitions")).alias("scaled"),
    )


def _is_resident(from_cell: Column, to_cell: Column) -> Column:
    return (to_cell == from_cell) | (to_cell == F.lit(-1))


def hourly_baseline(flows: DataFrame, n_days: int = BASELINE_DAYS) -> DataFrame:
    """Normal crowd per cell and hour of day: the scaled stays and unknown
    destinations summed over the month, integer-divided by ``n_days``.

    Rows whose day has no factor are left out.  Columns: ``cell, hour, baseline``.
    """
    resident = flows.where(
        _is_resident(F.col("from_cell"), F.col("to_cell")) & F.col("scaled").isNotNull()
    )
    return resident.groupBy(F.col("from_cell").alias("cell"), "hour").agg(
        F.expr(f"sum(scaled) div {int(n_days)}").cast("long").alias("baseline")
    )


def resident_counts(flows: DataFrame) -> DataFrame:
    """Scaled residents per day, hour and cell: ``day, hour, cell, residents``."""
    resident = flows.where(
        _is_resident(F.col("from_cell"), F.col("to_cell")) & F.col("scaled").isNotNull()
    )
    return resident.groupBy("day", "hour", F.col("from_cell").alias("cell")).agg(
        F.sum("scaled").cast("long").alias("residents")
    )


def crowd_alerts(flows: DataFrame, baseline: DataFrame, ratio: float = 1.5) -> DataFrame:
    """Day, hour and cell where scaled residents exceed ``ratio`` times the
    cell's hourly baseline.  Columns: ``day, hour, cell, residents, baseline,
    excess``.  The baseline table is at most 456 x 24 rows."""
    res = resident_counts(flows)
    base = bounded_broadcast(baseline.where(F.col("baseline") > 0))
    joined = res.join(base, ["cell", "hour"], "inner")
    return joined.where(
        F.col("residents") > F.lit(float(ratio)) * F.col("baseline")
    ).select(
        "day", "hour", "cell", "residents", "baseline",
        (F.col("residents") / F.col("baseline")).cast("double").alias("excess"),
    )


def district_cells(sites: DataFrame, grid: GridSpec = CITY_GRID) -> DataFrame:
    """The distinct cells holding a site centre; off-grid centres add none."""
    return (
        sites.select(grid.cell_of(F.col("lon"), F.col("lat")).alias("cell"))
        .where(F.col("cell").isNotNull())
        .distinct()
    )


def resident_segments(transitions: DataFrame, lookup: DataFrame, factors: DataFrame,
                      sites: DataFrame, grid: GridSpec = CITY_GRID) -> DataFrame:
    """Scaled stays and unknown destinations per day, hour, district cell and
    segment: ``day, hour, cell, segment, residents``."""
    cells = bounded_broadcast(district_cells(sites, grid))
    kept = transitions.where(
        _is_resident(F.col("from_cell"), F.col("to_cell"))
    ).join(cells, transitions["from_cell"] == cells["cell"], "left_semi")
    tagged = attach_segments(kept, lookup)
    counts = tagged.groupBy("day", "hour", F.col("from_cell").alias("cell"),
                            "segment").agg(F.count(F.lit(1)).alias("n"))
    scaled = join_day_factor(counts, factors, how="inner")
    return scaled.select(
        "day", "hour", "cell", "segment", _scaled(F.col("n")).alias("residents")
    )


def cell_net_flows(flows: DataFrame) -> DataFrame:
    """Arrivals, departures, stays and unknown destinations per day, hour and
    cell, from the flow counts, with ``net = arrivals - departures``."""
    fc, tc, n = F.col("from_cell"), F.col("to_cell"), F.col("flows")
    moving = (tc != fc) & (tc != F.lit(-1))
    zero = F.lit(0).cast("long")
    # Both ends of a flow come from one row, so the flows are computed once.
    out_end = F.struct(
        fc.alias("cell"),
        F.when(tc == fc, n).otherwise(zero).alias("stays"),
        F.when(moving, n).otherwise(zero).alias("departures"),
        F.when(tc == F.lit(-1), n).otherwise(zero).alias("unknown"),
        zero.alias("arrivals"),
    )
    in_end = F.struct(
        F.when(moving, tc).alias("cell"), zero.alias("stays"),
        zero.alias("departures"), zero.alias("unknown"), n.alias("arrivals"),
    )
    ends = flows.select("day", "hour", F.inline(F.array(out_end, in_end))).where(F.col("cell").isNotNull())
    summed = ends.groupBy("day", "hour", "cell").agg(
        *[F.sum(c).cast("long").alias(c)
          for c in ("stays", "departures", "unknown", "arrivals")]
    )
    return summed.withColumn(
        "net", F.col("arrivals") - F.col("departures")
    ).where(
        (F.col("stays") > 0) | (F.col("departures") > 0)
        | (F.col("unknown") > 0) | (F.col("arrivals") > 0)
    )


def daily_unique(df: DataFrame, id_col: str, name: str, approx_rsd: float | None = None
                 ) -> DataFrame:
    """Distinct ids per day, exact or by HyperLogLog++ with ``approx_rsd``."""
    if approx_rsd is None:
        agg = F.count_distinct(F.col(id_col))
    else:
        agg = F.approx_count_distinct(F.col(id_col), rsd=approx_rsd)
    return df.groupBy("day").agg(agg.cast("long").alias(name))


def expansion_factors(cards: DataFrame, devices: DataFrame) -> DataFrame:
    """Cards per device for days present in both feeds."""
    return cards.join(devices, "day", "inner").select(
        "day", "cards", "devices",
        (F.col("cards") / F.col("devices")).cast("double").alias("factor"),
    )


def publishable_flows(transitions: DataFrame, k: int = 5) -> DataFrame:
    """Flows fit for publication: each made by at least ``k`` distinct devices.

    Smaller flows of one day, hour and origin are pooled under ``to_cell = 0``, and
    left out if the pool has fewer than ``k`` devices too.  Columns: ``day, hour,
    from_cell, to_cell, flows, devices``.
    """
    flow = ["day", "hour", "from_cell", "to_cell"]
    # One row for each device of a flow: repeats are combined before the shuffle.
    made = stored(transitions.groupBy(*flow, "device_id").agg(F.count(F.lit(1)).alias("n")), "flow-devices")
    sizes = stored(made.groupBy(*flow).agg(F.sum("n").alias("flows"), F.count("device_id").alias("devices")),
                   "flow-sizes")
    small = made.join(sizes.where(F.col("devices") < k).select(*flow), flow, "left_semi")
    pooled = small.groupBy(*flow[:3], "device_id").agg(F.sum("n").alias("n")).groupBy(*flow[:3]).agg(
        F.sum("n").alias("flows"), F.count("device_id").alias("devices")).withColumn("to_cell", F.lit(0))
    return sizes.unionByName(pooled).where(F.col("devices") >= k)
