"""Movement patterns over many days: stays, home and work, weekly flows, a crowd
forecast and metro rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrogrid.runtime import cut_lineage

NIGHT_HOURS = (0, 5)
WORKING_HOURS = (10, 15)
# A longer gap between entry and exit is no ride.  Rides are matched within one
# day plus this many hours of the next.
MAX_RIDE_HOURS = 4


def cell_stays(pings: DataFrame) -> DataFrame:
    """Longest runs of consecutive hours that a device spends in one cell on one day.

    Columns: ``device_id, day, cell, start_hour, end_hour, hours``.  Repeated
    pings are dropped first, so a window holds at most 24 rows.
    """
    seen = pings.select("device_id", "day", "cell", "hour").distinct()
    w = Window.partitionBy("device_id", "day", "cell").orderBy("hour")
    runs = seen.withColumn("_run", F.col("hour") - F.row_number().over(w))
    return runs.groupBy("device_id", "day", "cell", "_run").agg(
        F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"),
        F.count(F.lit(1)).cast("int").alias("hours")).drop("_run")


def home_and_work(pings: DataFrame) -> DataFrame:
    """Each device's most frequent cell at night and in working hours.

    Columns: ``device_id, home_cell, work_cell``, NULL where it was never seen at
    those hours.  A device, day, hour and cell counts once; ties go to the
    smallest cell.
    """
    seen = pings.select("device_id", "day", "hour", "cell").distinct()
    at_night = F.col("hour").between(*NIGHT_HOURS)
    at_work = F.col("hour").between(*WORKING_HOURS) & (F.weekday("day") < 5)
    per_cell = seen.groupBy("device_id", "cell").agg(
        F.count_if(at_night).alias("_night"), F.count_if(at_work).alias("_work"))

    def most(count: str):
        return F.max(F.when(F.col(count) > 0, F.struct(F.col(count), (-F.col("cell")).alias("c"))))

    best = per_cell.groupBy("device_id").agg(most("_night").alias("_h"), most("_work").alias("_w"))
    return best.select("device_id", (-F.col("_h.c")).alias("home_cell"),
                       (-F.col("_w.c")).alias("work_cell"))


def weekly_flows(flows: DataFrame) -> DataFrame:
    """Daily flows summed by weekday (0 Sunday to 6 Saturday), with the average
    over the observed days of that weekday."""
    daily = cut_lineage(flows.select(
        "day", (F.dayofweek("day") - 1).alias("weekday"), "hour", "from_cell", "to_cell",
        "flows", "scaled"))
    days = daily.select("weekday", "day").distinct().groupBy("weekday").agg(
        F.count(F.lit(1)).alias("days"))
    sums = daily.groupBy("weekday", "hour", "from_cell", "to_cell").agg(
        F.sum("flows").alias("flows"), F.sum("scaled").alias("scaled"))
    # One row per weekday.
    return sums.join(F.broadcast(days), "weekday").select(
        "weekday", "hour", "from_cell", "to_cell", "flows", "scaled", "days",
        (F.col("flows") / F.col("days")).alias("flows_per_day"))


def crowd_forecast(density: DataFrame, test_days: int = 7) -> DataFrame:
    """Expected pings per hour and cell on the last ``test_days`` days: the mean
    over all earlier days, beside what was counted.

    Columns: ``day, hour, cell, predicted, actual``, for every hour and every cell
    that had pings on an earlier day; no rows without earlier days.
    """
    counts = cut_lineage(density.select("day", "hour", "cell", "pings"))
    days = [r["day"] for r in counts.select("day").distinct().orderBy(F.desc("day")).collect()]
    test, train = days[:test_days], days[test_days:]
    past = counts.where(F.col("day").isin(train)).groupBy("hour", "cell").agg(
        (F.sum("pings") / F.lit(max(1, len(train)))).alias("predicted"))
    slots = (
        past.select("cell").distinct()
        .withColumn("day", F.explode(F.array(*[F.lit(d) for d in test]).cast("array<date>")))
        .withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))))
    return (
        slots.join(past, ["hour", "cell"], "left").join(counts, ["day", "hour", "cell"], "left")
        .select("day", "hour", "cell", F.coalesce("predicted", F.lit(0.0)).alias("predicted"),
                F.coalesce("pings", F.lit(0)).cast("long").alias("actual")))


def metro_rides(entries: DataFrame, exits: DataFrame) -> DataFrame:
    """Gate entries matched to the exits that end the rides.

    ``entries`` has ``card_id, at, station``, as has ``exits``.  An entry is matched
    with the card's next exit if that follows within ``MAX_RIDE_HOURS`` and no
    other entry lies between.  At one instant only the smallest station counts.

    A card's events are matched day by day, each day with the first hours of the
    next, so that one busy card is spread over as many tasks as it has days.
    """
    def events(df: DataFrame, is_entry: bool) -> DataFrame:
        return df.groupBy("card_id", "at").agg(F.min("station").alias("station")).withColumn(
            "is_entry", F.lit(is_entry))

    both = events(entries, True).unionByName(events(exits, False))
    own = F.to_date("at")
    days = F.when(F.hour("at") <= MAX_RIDE_HOURS, F.array(own, F.date_sub(own, 1))).otherwise(
        F.array(own))
    # An exit at the instant of an entry ends an earlier ride.
    w = Window.partitionBy("card_id", "_day").orderBy("at", "is_entry")
    following = F.lead(F.struct("at", "station", "is_entry")).over(w)
    pairs = both.withColumn("_day", F.explode(days)).withColumn("_next", following)
    return pairs.where(
        F.col("is_entry") & (F.col("_day") == own) & ~F.col("_next.is_entry")
        & (F.col("_next.at") <= F.col("at") + F.expr(f"interval {MAX_RIDE_HOURS} hours"))
    ).select(
        "card_id", F.col("at").alias("entered_at"), F.col("station").alias("from_station"),
        F.col("_next.at").alias("exited_at"), F.col("_next.station").alias("to_station"),
        (F.col("_next.at") - F.col("at")).cast("interval second").cast("long").alias("seconds"))
