"""Fare revenue from transit-card taps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogrid.sources.card_taps import TAP_FIELDS

# The fare type of taps at a reduced price.
DISCOUNTED = "优惠"
_AMOUNT = r"^-?[0-9]{1,9}([.][0-9]{1,2})?\z"


def fare_report(taps: DataFrame) -> DataFrame:
    """Revenue per day and mode, and per day in total (``mode`` NULL).

    ``taps`` are valid ones with their ``day``.  Taps equal in all fields count once,
    whatever file they came in, so a file loaded again changes nothing.  Amounts
    that are no number add no money and are counted as ``unreadable``.  Columns:
    ``day, mode, taps, discounted, unreadable, fares, refunds, revenue``.
    """
    once = taps.select("day", *TAP_FIELDS).distinct()
    money = F.when(F.col("amount").rlike(_AMOUNT), F.col("amount").try_cast("decimal(12,2)"))
    zero = F.lit(0).cast("decimal(12,2)")
    per_mode = once.select("day", "mode", "fare_type", money.alias("money")).groupBy("day", "mode").agg(
        F.count(F.lit(1)).alias("taps"), F.count_if(F.col("fare_type") == DISCOUNTED).alias("discounted"),
        F.count_if(F.col("money").isNull()).alias("unreadable"),
        F.sum(F.greatest(F.coalesce("money", zero), zero)).alias("fares"),
        F.sum(F.least(F.coalesce("money", zero), zero)).alias("refunds"))
    sums = ["taps", "discounted", "unreadable", "fares", "refunds"]
    # The few rows above carry both levels, so the taps are grouped once.
    both = per_mode.withColumn("mode", F.explode(F.array("mode", F.lit(None).cast("string")))).groupBy(
        "day", "mode").agg(*[F.sum(c).alias(c) for c in sums])
    fares, refunds = (F.col(c).cast("decimal(20,2)") for c in ("fares", "refunds"))
    return both.select("day", "mode", *sums[:3], fares.alias("fares"), refunds.alias("refunds"),
                       (fares + refunds).cast("decimal(20,2)").alias("revenue"))
