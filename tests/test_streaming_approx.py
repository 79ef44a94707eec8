"""Streaming jobs against batch versions, approximate jobs against exact ones."""

import math

from pyspark.sql import functions as F

from metrogrid.plans import flow_jobs
from metrogrid.sources import card_taps as taps_src
from metrogrid.sources.tables import read_table
from metrogrid.streaming import jobs as sj


def _kept(spark, base):
    t = taps_src.with_tap_checks(read_table(spark, base, "card_taps"))
    fday = F.try_to_date(F.regexp_extract("source_file", r"^taps-([0-9]{8})\.csv$", 1), "yyyyMMdd")
    return t.withColumn("fday", fday).where(
        ~F.col("short") & F.col("day").isNotNull() & F.col("hour").isNotNull()
        & F.col("fday").isNotNull() & (F.datediff("fday", "day") <= 1))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_station_taps_stream(spark, small, out_dir):
    got = sj.streaming_station_taps_job(spark, small, f"{out_dir}/t", f"{out_dir}/c")
    want = _kept(spark, small).groupBy("day", "hour", "station").agg(
        F.count(F.lit(1)).alias("taps"))
    assert _same(got, want)


def test_tap_dedup_stream(spark, small, out_dir):
    got = sj.streaming_tap_dedup_job(spark, small, f"{out_dir}/t", f"{out_dir}/c")
    want = _kept(spark, small).groupBy(*taps_src.TAP_FIELDS, "day").agg(
        F.min("source_file").alias("first_file"))
    assert _same(got.select(*want.columns), want)


def test_approx_daily_uniques(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    approx = {r.day: (r.cards, r.devices) for r in
              flow_jobs.approx_daily_unique_entities_job(spark, base).collect()}
    taps = taps_src.valid_taps(read_table(spark, base, "card_taps"))
    cards = {r.day: r.n for r in taps.groupBy("day").agg(
        F.count_distinct("card_id").alias("n")).collect()}
    from metrogrid.plans.common import grid_pings
    devs = {r.day: r.n for r in grid_pings(spark, base).groupBy("day").agg(
        F.count_distinct("device_id").alias("n")).collect()}
    assert set(approx) == set(cards) | set(devs)
    for d, (c, v) in approx.items():
        for got, exact in ((c, cards.get(d, 0)), (v, devs.get(d, 0))):
            assert (got == 0) if exact == 0 else abs(got - exact) <= 0.02 * exact


def test_approx_percentiles_and_top_stations(spark, small):
    dens = flow_jobs.cell_density_job(spark, small)
    vals = {}
    for r in dens.select("hour", "pings").collect():
        vals.setdefault(r.hour, []).append(r.pings)
    for r in flow_jobs.approx_hourly_percentiles_job(spark, small).collect():
        v = sorted(vals[r.hour])
        n = len(v)
        assert r.n == n
        for q, p in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            want = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == p]
            assert ranks and min(abs(k - want) for k in ranks) <= 0.01 * n
    top = {(r.day, r.station): r.taps for r in flow_jobs.approx_top_stations_job(spark, small).collect()}
    taps = taps_src.valid_taps(read_table(spark, small, "card_taps"))
    per = taps.groupBy("day", "station").agg(F.count(F.lit(1)).alias("c"))
    tot = {r.day: r.t for r in per.groupBy("day").agg(F.sum("c").alias("t")).collect()}
    for r in per.collect():
        if r.c >= 0.01 * tot[r.day]:
            assert top[(r.day, r.station)] == r.c
        if r.c < 0.009 * tot[r.day]:
            assert (r.day, r.station) not in top


def test_tap_resent_in_an_earlier_file_gets_its_name(spark, out_dir):
    def land(name, day):
        spark.createDataFrame(
            [("1000000001", "2016-3-1", "8:00:00", "A", "地铁", "3.00", "优惠", f"taps-{day}.csv")],
            "card_id string, trade_date string, trade_time string, station string, mode string, "
            "amount string, fare_type string, source_file string").write.parquet(f"{out_dir}/in/{name}")

    folders = f"{out_dir}/table", f"{out_dir}/progress"
    for name, day, expected in (("card_taps.parquet", "20160302", "taps-20160302.csv"),
                                ("card_taps.parquet2", "20160301", "taps-20160301.csv")):
        land(name, day)
        rows = sj.streaming_tap_dedup_job(spark, f"{out_dir}/in", *folders).collect()
        assert [r.first_file for r in rows] == [expected]
