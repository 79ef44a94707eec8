"""Runs of lines that repeat across and within documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogrid.llm.tables import row_id, window_starts


def _window_lengths(run: int, least_words: int) -> Column:
    """Lengths of the windows at ``start`` that are compared: ``run`` lines, or fewer
    that hold ``least_words`` words or are the whole text.

    A window that two shorter ones cover is left out, as it repeats only where they
    do.  So no window ends before an earlier one does.
    """
    words = [F.get("counts", F.col("start") + i) for i in range(run)]

    def enough(start: int, end: int) -> Column:
        return sum(words[start:end], F.lit(0)) >= least_words

    return F.array_compact(F.array(*[F.when(
        (F.col("start") + n <= F.size("counts"))
        & (F.lit(n == run) | enough(0, n) | (F.size("counts") == n))
        & ~(enough(0, n - 1) & enough(1, n)), n) for n in range(1, run + 1)]))


def repeated_runs(docs: DataFrame, run: int, least_words: int) -> DataFrame:
    """``row`` and its sorted windows (``start``, ``end``) that stand earlier too, by
    document id and then place."""
    lines = docs.where(F.col("text").isNotNull()).select(
        row_id().alias("row"), F.split("text", "\n").alias("lines")).withColumn(
        "counts", F.transform("lines", lambda x: F.regexp_count(x, F.lit(r"\S++"))))
    windows = lines.select("*", window_starts("lines", 1).alias("start")).select(
        "row", "lines", "start", F.explode(_window_lengths(run, least_words)).alias("length")).select(
        "row", "start", "length", F.slice("lines", F.col("start") + 1, F.col("length")).alias("window")
    ).where(F.trim(F.array_join("window", "")) != "").select(
        F.struct("row", "start").alias("place"), "length", F.xxhash64("window").alias("hash"),
        # The smallest line hash: equal windows choose equal fingerprints.
        F.array_min(F.transform("window", lambda x: F.xxhash64(x))).alias("mark"))
    marks = windows.groupBy("mark").agg(
        F.min("place").alias("first"), F.max("place").alias("last")).where("first < last")
    # Each meeting of fingerprints grows over every window that holds it.
    around = windows.join(marks.select("mark"), "mark").select("hash", "length", "place")
    first = around.groupBy("hash", "length").agg(F.min("place").alias("first"))
    later = around.join(first, ["hash", "length"]).where(
        (F.col("place.row") > F.col("first.row"))
        | (F.col("place.start") >= F.col("first.start") + F.col("length")))
    return later.groupBy(F.col("place.row").alias("row")).agg(F.array_sort(F.collect_set(F.struct(
        F.col("place.start").alias("start"),
        (F.col("place.start") + F.col("length")).alias("end")))).alias("windows"))


def drop_repeated_lines(docs: DataFrame, run: int = 3, least_words: int = 50) -> DataFrame:
    """``docs`` without the lines of later repeated runs, and ``removed_lines``.

    A run is ``run`` or more consecutive lines, or fewer that hold ``least_words``
    or more words.  A shorter text is compared as a whole, with other whole texts.
    Each window of such a length is marked by its smallest line
    hash; windows whose marks meet are compared whole, and all but the first
    place, by document id and then position, are deleted.  Runs are judged on
    the input, so what an earlier document loses doesn't save a later one.

    Runs of blank lines and null texts stay.  Rows repeated exactly count as one
    document.  A column named ``removed_lines`` is replaced.
    """
    found = repeated_runs(docs, run, least_words).select(
        F.col("row").alias("_row"), F.col("windows").alias("_windows"))
    # What is left lies before, between and after the deleted windows.
    gaps = F.filter(F.transform(
        F.sequence(F.lit(0), F.size("_windows")), lambda i: F.struct(
            F.when(i == 0, 0).otherwise(F.get("_windows", i - 1)["end"]).alias("from"),
            F.coalesce(F.get("_windows", i)["start"], F.size("_lines")).alias("to"))),
        lambda g: g["to"] > g["from"])
    kept = F.flatten(F.transform(gaps, lambda g: F.slice("_lines", g["from"] + 1,
                                                         g["to"] - g["from"])))
    joined = docs.drop("removed_lines").withColumn("_row", row_id()).join(
        found, "_row", "left").withColumn(
        "_lines", F.when(F.col("_windows").isNotNull(), F.split("text", "\n"))).withColumn(
        "_kept", F.when(F.col("_windows").isNotNull(), kept))
    return joined.select(
        *[F.coalesce(F.array_join("_kept", "\n"), "text").alias("text") if c == "text" else c
          for c in docs.columns if c != "removed_lines"],
        F.coalesce(F.size("_lines") - F.size("_kept"), F.lit(0)).alias("removed_lines"))
