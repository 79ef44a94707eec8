"""Phone track lines: one text line per device and day with 24 hourly positions.

Layout: ``yyyyMMdd,device_id,lon0,lat0,...,lon23,lat23``, optionally with every
field in double quotes and with trailing gaps cut off.  Header lines recur
through the feed; some lines are junk.

:func:`parse_track_lines` checks each line and reads its coordinates, once.
:func:`track_slots` explodes a kept line into its 24 hour slots; each slot
carries the parsed position (NULL for a gap or a bad slot), its grid cell (NULL
off the grid) and the cell of the same line's next hour (-1 when that hour is
not an in-grid ping, and always at hour 23).  Pings and transitions derive from
that one explode, so none of them needs a shuffle: transitions never cross
lines, and repeated lines give repeated rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogrid.functions.grid import CITY_GRID, GridSpec
from metrogrid.functions.text import parse_day_text
from metrogrid.runtime import spread

# Text that a decimal number cannot hold.  With it replaced by a letter, exactly the
# decimal numbers still read as numbers ("1e5" and "NaN" no longer do).
_NOT_DECIMAL_RE = "[^0-9+.,-]"

# Text that marks a header line once quotes are removed.
HEADER_MARKER = "IMEI,00:00-01:00"
N_HOURS = 24


def parse_track_lines(lines: DataFrame, offset: int = 0,
                      line_col: str = "line", strict: bool = False) -> DataFrame:
    """Check raw track lines.

    Returns ``line, reason, day, device_id, fields, coords``.  ``reason`` is
    NULL for a kept line, else the first failing rule: ``header`` (the header
    marker after quote removal), ``short`` (fewer than two fields),
    ``bad_date`` (field 0 not a real yyyyMMdd date) or ``no_device`` (empty
    field 1).  ``fields`` holds the comma fields after day and device, as text:
    lon and lat of hour 0, then of hour 1 and so on, at most 48.  ``coords`` is
    aligned with it and holds the decimal numbers, NULL for anything else.
    ``offset`` serves layouts with that many extra columns in front.

    With ``strict``, a bad slot on a kept line (half a pair, or a value that is not
    a finite decimal number) stops the job; otherwise it is a gap.
    """
    s = F.replace(F.col(line_col), F.lit('"'), F.lit(""))
    split = spread(lines).select(F.col(line_col).alias("line"), s.alias("_s"))
    text = F.col("_s")
    # The line rules read the first two fields with plain string functions,
    # so a filter on them never has to split the whole line.
    first = F.substring_index(text, ",", offset + 1)
    f0 = F.substring_index(first, ",", -1)
    f1 = F.substring_index(F.substring_index(text, ",", offset + 2), ",", -1)
    n_commas = F.length(text) - F.length(F.replace(text, F.lit(","), F.lit("")))
    day = parse_day_text(f0)
    reason = (
        F.when(text.contains(HEADER_MARKER), F.lit("header"))
        .when(n_commas < offset + 1, F.lit("short"))
        .when(day.isNull(), F.lit("bad_date"))
        .when(f1 == F.lit(""), F.lit("no_device"))
    )

    def positions(c: Column) -> Column:
        return F.slice(F.split(c, ",", -1), offset + 3, 2 * N_HOURS)

    numbers = F.transform(positions(F.regexp_replace(text, _NOT_DECIMAL_RE, "x")),
                          lambda x: F.when(x != "", x.try_cast("double")))
    columns = F.struct(
        "line", reason.alias("reason"), day.alias("day"),
        F.when(n_commas >= offset + 1, f1).alias("device_id"),
        positions(text).alias("fields"), numbers.alias("coords"))
    # The generator keeps the optimizer from splitting the line anew for each use of a
    # slot, which would make the work grow with the square of a line's length.
    parsed = split.select(F.inline(F.array(columns)))
    if strict:
        bad = F.col("reason").isNull() & (_bad_slots() > 0)
        stop = F.raise_error(F.concat(F.lit("bad slot in track line: "), F.col("line"))).cast("boolean")
        parsed = parsed.where(F.when(bad, stop).otherwise(True))
    return parsed


def kept_lines(parsed: DataFrame) -> DataFrame:
    """Lines that pass every line rule (bad slots are gaps, not rejections)."""
    return parsed.where(F.col("reason").isNull())


def _hours() -> Column:
    return F.sequence(F.lit(0), F.lit(N_HOURS - 1))


def _position(h: Column) -> Column:
    """``hour, lon, lat`` of a parsed line in hour ``h``; NULL unless both are finite numbers."""
    lon, lat = F.get("coords", h * 2), F.get("coords", h * 2 + 1)
    known = F.greatest(F.abs(lon), F.abs(lat)) < F.lit(float("inf"))
    return F.when(known & lon.isNotNull() & lat.isNotNull(),
                  F.struct(h.alias("hour"), lon.alias("lon"), lat.alias("lat")))


def line_pings() -> Column:
    """The pings of a parsed line in hour order, as an array of ``hour, lon, lat``."""
    return F.filter(F.transform(_hours(), _position), lambda p: p.isNotNull())


def track_slots(parsed: DataFrame, grid: GridSpec = CITY_GRID,
                keep: list[str] | None = None) -> DataFrame:
    """Kept lines exploded into 24 hour slots.

    Columns: ``day, device_id, hour, lon, lat, cell, next_cell`` plus any
    ``keep`` columns of the line.  ``lon``/``lat`` are NULL for a gap or a bad
    slot; ``cell`` is NULL off the grid.
    """
    extra = [F.col(c) for c in (keep or [])]
    each = F.transform(_hours(), _position)
    lines = kept_lines(parsed).select("day", "device_id", *extra, F.explode(F.array(each)).alias("p"))
    # Plain columns after this, so that filters and cell arithmetic stay short.
    values = lines.select("day", "device_id", *extra, F.inline(F.transform("p", lambda a, h: F.struct(
        h.alias("hour"), a["lon"].alias("lon"), a["lat"].alias("lat"),
        F.get("p", h + 1)["lon"].alias("nlon"), F.get("p", h + 1)["lat"].alias("nlat")))))
    return values.select(
        "day", "device_id", *extra, "hour", "lon", "lat",
        grid.cell_of(F.col("lon"), F.col("lat")).alias("cell"),
        F.coalesce(grid.cell_of(F.col("nlon"), F.col("nlat")), F.lit(-1))
        .alias("next_cell"),
    )


def track_pings(parsed: DataFrame, grid: GridSpec = CITY_GRID,
                keep: list[str] | None = None) -> DataFrame:
    """All parsed pings, in-grid or not, repeats kept.

    Columns: ``day, device_id, hour, lon, lat, cell, next_cell``; ``cell`` is
    NULL off the grid.
    """
    return track_slots(parsed, grid, keep).where(F.col("lon").isNotNull())


def completed_tracks(parsed: DataFrame) -> DataFrame:
    """Every ping, and a position for each hour missing between two pings of a line.

    Missing positions lie on the straight line between the pings before and after,
    in proportion to the hours.  Lines are never joined, so nothing is shuffled.
    Columns: ``day, device_id, hour, lon, lat, filled``.
    """
    # The generator keeps the optimizer from parsing the line anew for each use of it.
    legs = kept_lines(parsed).select("day", "device_id", F.explode(F.array(line_pings())).alias("p")).select(
        "day", "device_id", F.inline(F.zip_with("p", F.slice("p", 2, N_HOURS), lambda a, b: F.struct(
            a.alias("a"), F.coalesce(b, a).alias("b")))))
    at = legs.select("day", "device_id", "a", "b", F.explode(F.sequence(
        F.col("a.hour"), F.greatest(F.col("a.hour"), F.col("b.hour") - 1))).alias("hour"))
    filled = F.col("hour") > F.col("a.hour")
    part = (F.col("hour") - F.col("a.hour")) / (F.col("b.hour") - F.col("a.hour"))

    def between(c: str) -> Column:
        return F.when(filled, F.col(f"a.{c}") + (F.col(f"b.{c}") - F.col(f"a.{c}")) * part).otherwise(
            F.col(f"a.{c}")).alias(c)

    return at.select("day", "device_id", "hour", between("lon"), between("lat"), filled.alias("filled"))


def in_grid_pings(parsed: DataFrame, grid: GridSpec = CITY_GRID,
                  keep: list[str] | None = None) -> DataFrame:
    """Pings that fall in a numbered cell."""
    return track_pings(parsed, grid, keep).where(grid.has_cell(F.col("lon"), F.col("lat")))


def hour_positions(parsed: DataFrame, hour: int, grid: GridSpec = CITY_GRID) -> DataFrame:
    """``lon, lat`` of the in-grid pings of one hour, repeats kept.  No other slot of a
    line is looked at."""
    at = kept_lines(parsed).select(_position(F.lit(int(hour))).alias("p")).where(F.col("p").isNotNull())
    return at.select("p.lon", "p.lat").where(grid.has_cell(F.col("lon"), F.col("lat")))


def hourly_transitions(parsed: DataFrame, grid: GridSpec = CITY_GRID) -> DataFrame:
    """Each in-grid ping with the cell its own line reaches in the next hour.

    ``to_cell`` is -1 after a gap, an off-grid fix, and at hour 23.
    Columns: ``day, device_id, hour, from_cell, to_cell``.
    """
    # The generator keeps later filters on cells from repeating the cell arithmetic,
    # which makes code too long for the JVM to compile.
    return in_grid_pings(parsed, grid).select("day", "device_id", "hour", F.inline(F.array(F.struct(
        F.col("cell").alias("from_cell"), F.col("next_cell").alias("to_cell")))))


def _count_slots(pred: Callable[[Column], Column]) -> Column:
    return F.size(F.filter(_hours(), pred))


def _bad_slots() -> Column:
    """Slots of a parsed line with half a pair or a value that is not a finite decimal number."""
    def bad(h: Column) -> Column:
        given = [F.coalesce(F.get("fields", i) != F.lit(""), F.lit(False)) for i in (h * 2, h * 2 + 1)]
        return (given[0] | given[1]) & _position(h).isNull()

    return _count_slots(bad)


def line_ping_counts(parsed: DataFrame) -> DataFrame:
    """Number of pings (0-24) on each kept line, repeats kept: ``value``."""
    return kept_lines(parsed).select(
        _count_slots(lambda h: _position(h).isNotNull()).cast("double").alias("value")
    )


def track_line_quarantine(parsed: DataFrame) -> DataFrame:
    """Rejected lines with their reason, and kept lines that have bad slots
    (half a pair, or a value that is not a finite decimal number).

    Columns: ``line, reason, bad_slots`` (0 for rejected lines).
    """
    flagged = parsed.select(
        "line", "reason",
        F.when(F.col("reason").isNull(), _bad_slots()).otherwise(F.lit(0)).cast("int")
        .alias("bad_slots"),
    )
    return flagged.where(
        F.col("reason").isNotNull() | (F.col("bad_slots") > 0)
    ).select(
        "line", F.coalesce("reason", F.lit("bad_slots")).alias("reason"), "bad_slots"
    )
