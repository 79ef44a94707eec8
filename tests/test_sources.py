from pyspark.sql import functions as F

from metrogrid.sources import card_taps as taps
from metrogrid.sources.segments import attach_segments, current_segments, merge_segments
from metrogrid.sources.track_lines import (hour_positions, hourly_transitions, in_grid_pings, line_ping_counts,
                                           parse_track_lines, track_line_quarantine, track_pings)

# Made-up track lines for the tests; the device ids are not real.
HEADER = '"日期","IMEI","00:00-01:00","","01:00-02:00",""'


def _line(day, dev, slots):
    f = [day, dev] + [""] * 48
    for h, (lon, lat) in slots.items():
        f[2 + 2 * h], f[3 + 2 * h] = lon, lat
    return ",".join(f)


def test_line_rules_and_quarantine(spark):
    good = _line("20160301", "dev1", {0: ("121.5", "31.2"), 1: ("null", "31.2"),
                                      2: ("121.5", "")})
    lines = [HEADER, "", "EOF", _line("20160230", "dev2", {}), _line("20160301", "", {}),
             '"' + good.replace(",", '","') + '"', good]
    parsed = parse_track_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    q = sorted((r.reason, r.bad_slots) for r in track_line_quarantine(parsed).collect())
    assert q == sorted([("header", 0), ("short", 0), ("short", 0), ("bad_date", 0),
                        ("no_device", 0), ("bad_slots", 2), ("bad_slots", 2)])
    pings = track_pings(parsed).collect()
    assert len(pings) == 2 and all(p.hour == 0 for p in pings)


def test_transition_rules(spark):
    from metrogrid.functions.grid import CITY_GRID as G

    def centre(cell):
        k, r = (cell - 1) % 24, (cell - 1) // 24
        return (f"{G.west + k * G.dx + G.dx / 2:.6f}", f"{G.north - r * G.dy - G.dy / 2:.6f}")

    line = _line("20160301", "dev", {7: centre(157), 8: centre(157), 10: centre(180),
                                     23: centre(226)})
    parsed = parse_track_lines(spark.createDataFrame([(line,), (line,)], "line string"))
    t = sorted((r.hour, r.from_cell, r.to_cell) for r in hourly_transitions(parsed).collect())
    assert t == sorted([(7, 157, 157), (8, 157, -1), (10, 180, -1), (23, 226, -1)] * 2)


def test_tap_rules(spark):
    cols = "card_id string, trade_date string, trade_time string, station string, " \
           "mode string, amount string, fare_type string, source_file string"
    # Made-up taps and stations for the test.
    rows = [("1", "2016-3-1", "8:00:00", "甲站", "地铁", "3.00", "优惠", "taps-20160301.csv"),
            ("2", "2016-3-1", "8:00:00", "甲站", "地铁", "3.00", "", "taps-20160301.csv"),
            ("3", "2016-2-30", "8:00:00", "甲站", "地铁", "3.00", "优惠", "taps-20160301.csv"),
            ("4", "2016-03-01", "24:00:00", "甲站", "地铁", "3.00", "优惠", "taps-20160301.csv"),
            ("5", "2016-03-01", "9:00:00", "乙站", "地铁", "3.00", "优惠", "taps-20160301.csv"),
            ("6", "2016-03-01", "9:00:00", "丙站", "地铁", "3.00", "优惠", "taps-20160301.csv"),
            ("7", "2016-03-01", "9:00:00", "丁站", "地铁", "3.00", "优惠", "taps-20160301.csv")]
    coords = spark.createDataFrame(
        [("上海甲站", "121.5,31.2", "2016-01-01 00:00:00"),
         ("上海乙站", "-1,-1", "2016-01-01 00:00:00"),
         ("上海丙站", "100.0,31.2", "2016-01-01 00:00:00"),
         ("上海丁站", "121.5,31.2", "2015-01-01 00:00:00"),
         ("上海丁站", "", "2016-01-01 00:00:00")],
        "station_key string, lnglat string, updated_at string").withColumn(
        "updated_at", F.col("updated_at").cast("timestamp_ntz"))
    c = taps.classify_taps(spark.createDataFrame(rows, cols), coords)
    got = {r.card_id: r.reason for r in c.collect()}
    assert got == {"1": None, "2": "short", "3": "bad_date", "4": "bad_time",
                   "5": "unresolved", "6": "off_grid", "7": "unresolved"}


def test_segment_upsert(spark):
    t = "device_id string, segment string, tagged_at timestamp_ntz"
    tags = spark.createDataFrame([
        ("a", "1", "2016-03-01 00:00:00"), ("a", "2", "2016-03-02 00:00:00"),
        ("b", "3", "2016-03-01 00:00:00"), ("b", None, "2016-03-01 00:00:00"),
        ("b", "4", "2016-03-01 00:00:00"), ("c", None, "2016-03-01 00:00:00")],
        "device_id string, segment string, tagged_at string").withColumn(
        "tagged_at", F.col("tagged_at").cast("timestamp_ntz"))
    cur = current_segments(tags)
    got = {r.device_id: r.segment for r in cur.collect()}
    assert got == {"a": "2", "b": "3", "c": None}
    again = {r.device_id: r.segment for r in merge_segments(cur, tags).collect()}
    assert again == got
    df = spark.createDataFrame([("a",), ("c",), ("z",)], "device_id string")
    seg = {r.device_id: r.segment for r in attach_segments(df, cur).collect()}
    assert seg == {"a": "2", "c": "0", "z": "0"}
    assert t


def test_lines_are_split_once_not_for_each_slot(spark):
    parsed = parse_track_lines(spark.createDataFrame([("20160301,d,121.5,31.2",)], "line string"))
    for rows in (line_ping_counts(parsed), track_line_quarantine(parsed), hourly_transitions(parsed)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        # Once for the text of the coordinates and once for their numbers.
        assert plan.count("split(") <= 2


def test_only_plain_decimal_numbers_are_coordinates(spark):
    slots = ["121.5,+31.2", "121.,.5", "1e2,31.2", "NaN,31.2", " 121.5,31.2", "121.5d,31.2", "121.5,", ",",
             f"{'9' * 400},31.2", "12-1,31.2"]
    parsed = parse_track_lines(spark.createDataFrame([("20160301,d," + ",".join(slots),)], "line string"))
    assert line_ping_counts(parsed).first()["value"] == 2.0
    assert track_line_quarantine(parsed).first()["bad_slots"] == 7


def test_one_hour_of_track_lines_equals_the_filtered_pings(spark):
    """Lines made up for the test: a ping, a gap, a bad slot and one off the grid."""
    slots = [("121.47", "31.23"), ("", ""), ("121.5", "x"), ("10.0", "10.0"), ("121.48", "31.24")]
    lines = [(f"20160301,d{i}," + ",".join(",".join(slots[(i + h) % 5]) for h in range(24)),) for i in range(7)]
    parsed = parse_track_lines(spark.createDataFrame(lines + [("junk",)], "line string"))
    for hour in (0, 12, 23):
        want = in_grid_pings(parsed).where(F.col("hour") == hour).select("lon", "lat").collect()
        found = hour_positions(parsed, hour).collect()
        assert sorted(found) == sorted(want) and len(want) in (2, 3, 4)
