"""Completed tracks, crowd boxes, released flows and fares, on small rows made up
for the tests and against plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from metrogrid.functions.grid import CITY_GRID
from metrogrid.operators.crowd_boxes import crowd_boxes
from metrogrid.operators.fares import fare_report
from metrogrid.operators.flows import cell_net_flows, publishable_flows
from metrogrid.plans.common import parsed_tracks
from metrogrid.sources.track_lines import completed_tracks, parse_track_lines, track_pings

DAY = dt.date(2016, 3, 7)


def test_gaps_are_filled_on_a_straight_line(spark):
    slots = [""] * 48
    slots[14:16], slots[20:22] = ["121", "31"], ["121.3", "31.6"]
    lines = [",".join(["20160307", "a", *slots])] * 2 + ["20160307,b", "20160307,c,120,30"]
    got = completed_tracks(parse_track_lines(spark.createDataFrame([(x,) for x in lines], "line string"))).collect()
    assert Counter((r.device_id, r.hour, r.filled) for r in got) == {
        ("a", 7, False): 2, ("a", 8, True): 2, ("a", 9, True): 2, ("a", 10, False): 2, ("c", 0, False): 1}
    assert {(round(r.lon, 9), round(r.lat, 9)) for r in got if r.hour == 8} == {(121.1, 31.2)}


def test_unfilled_positions_are_the_pings(spark, small):
    lines = parsed_tracks(spark, small)
    done, pings = completed_tracks(lines), track_pings(lines).select("day", "device_id", "hour", "lon", "lat")
    own = done.where("not filled").drop("filled")
    assert own.exceptAll(pings).isEmpty() and pings.exceptAll(own).isEmpty()


def test_crowded_cells_are_split_into_quarters(spark):
    rng = random.Random(4)
    west, north, dx, dy = CITY_GRID.west, CITY_GRID.north, CITY_GRID.dx, CITY_GRID.dy
    pings = [(8, 1, west + dx * rng.random() ** 3, north - dy * rng.random() ** 2) for _ in range(300)]
    pings += [(9, 1, west + dx / 2, north - dy / 3)] * 12 + [(9, 2, west + dx * 1.5, north - dy / 3), (9, None, 0.0, 0.0)]

    def split(points, box, path=""):
        if len(points) <= 10 or len(path) == 3:
            return {path: (*box, len(points))} if points else {}
        w, s, e, n = box
        x, y = (w + e) / 2, (s + n) / 2
        parts = {"0": (w, y, x, n), "1": (x, y, e, n), "2": (w, s, x, y), "3": (x, s, e, y)}
        out = {}
        for digit, part in parts.items():
            inside = [p for p in points if (p[0] >= x) == (digit in "13") and (p[1] > y) == (digit in "01")]
            out |= split(inside, part, path + digit)
        return out

    want = {}
    for hour, cell in {(h, c) for h, c, *_ in pings if c}:
        box = (west + (cell - 1) * dx, north - 1.0 * dy, west + cell * dx, north - 0.0 * dy)
        found = split([p[2:] for p in pings if p[:2] == (hour, cell)], box)
        want |= {(hour, cell, path): v for path, v in found.items()}
    got = crowd_boxes(spark.createDataFrame(pings, "hour int, cell int, lon double, lat double"), 10, 3).collect()
    assert len(got) == len(want) > 15
    for r in got:
        assert tuple(r)[3:] == pytest.approx(want[r.hour, r.cell, r.path])
    none = spark.createDataFrame([], "hour int, cell int, lon double, lat double")
    assert crowd_boxes(none, 10, 0).count() == 0


def test_released_flows_never_describe_few_devices(spark):
    def made(devices, start, cell, hour=8):
        return [(DAY, f"{start}{i}", hour, start, cell) for i in range(devices)]

    rows = made(6, 1, 1) + made(3, 1, 157) + [(DAY, "x1", 8, 1, 180), (DAY, "x2", 8, 1, -1)] + made(3, 1, 1)
    rows += made(4, 2, 3) + made(4, 2, 4)  # the same four devices twice: withheld
    got = publishable_flows(spark.createDataFrame(
        rows, "day date, device_id string, hour int, from_cell int, to_cell int")).collect()
    assert {(r.from_cell, r.to_cell): (r.flows, r.devices) for r in got} == {(1, 1): (9, 6), (1, 0): (5, 5)}


def test_fares_count_resent_taps_once(spark):
    rng = random.Random(2)
    amounts = ["3.00", "-1.5", "0", "4", "x", "1.234", "", "-0.50", "1234567890"]
    rows = [(DAY, str(rng.randrange(40)), "2016-03-07", f"{rng.randrange(5, 9)}:00:00", "s", rng.choice(["bus", "metro"]),
             rng.choice(amounts), rng.choice(["优惠", "非优惠"]), f"f{i % 3}") for i in range(400)]
    want = defaultdict(lambda: [0, 0, 0, Decimal(0), Decimal(0)])
    for r in {r[:8] for r in rows}:
        money = None if r[6] in ("x", "1.234", "", "1234567890") else Decimal(r[6])
        for mode in (r[5], None):
            sums = want[mode]
            sums[0] += 1
            sums[1] += r[7] == "优惠"
            sums[2] += money is None
            sums[3] += max(money or 0, 0)
            sums[4] += min(money or 0, 0)
    got = fare_report(spark.createDataFrame(
        rows, "day date, card_id string, trade_date string, trade_time string, station string, mode string, "
              "amount string, fare_type string, source_file string")).collect()
    assert {r.mode: list(r)[2:7] for r in got} == want
    assert all(r.revenue == r.fares + r.refunds for r in got) and len(got) == 3


def test_net_flows_read_the_flows_once(spark):
    flows = spark.createDataFrame([(DAY, 8, 1, 1, 4), (DAY, 8, 1, 2, 3), (DAY, 8, 2, -1, 5)],
                                  "day date, hour int, from_cell int, to_cell int, flows long")
    net = cell_net_flows(flows)
    assert "Union" not in net._jdf.queryExecution().optimizedPlan().toString()
    got = {r["cell"]: (r["stays"], r["departures"], r["unknown"], r["arrivals"], r["net"]) for r in net.collect()}
    assert got == {1: (4, 3, 0, 0, -3), 2: (0, 0, 5, 3, 3)}
