"""Benchmark items inside documents, also when their numbers, names or units
were replaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogrid.llm.tables import row_id, stored, window_starts
from metrogrid.runtime import bounded_broadcast

#: Words in a window.
WINDOW = 8
#: Shorter items are everyday phrases that say nothing about where a text is from.
LEAST_ITEM = 4
#: Placeholders: private-use characters for names and units, 0 for numbers.
_NAME, _UNIT, _NUMBER = "", "", "0"
_UNITS = ("%|mm|cm|m|km|g|kg|mg|t|l|ml|s|sec|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|"
          "years?|miles?|feet|inch(?:es)?|pounds?|dollars?|euros?|cents?|meters?|litres?|liters?")
_WORD = r"\p{L}\p{N}" + _NAME + _UNIT


def template(text: Column) -> Column:
    """The text with typed placeholders, in lower case and without punctuation
    at words; white space is left alone, so words keep their places."""
    # Each pattern starts with what it replaces, so most places fail at once.
    steps = (
        # A capital inside a sentence begins a name.
        (r"\p{Lu}(?<=[\p{Ll},;]\x20\p{Lu})\p{L}*", _NAME),
        (r"[0-9]+(?:[.,][0-9]+)*", _NUMBER),
        (rf"0\x20(?:{_UNITS})(?![{_WORD}])", f"0 {_UNIT}"),
        (rf"\p{{Punct}}++(?:(?=\S)|(?<=[{_WORD}]\p{{Punct}}{{1,9}}))", ""),
    )
    for pattern, by in steps:
        text = F.regexp_replace(text, pattern, by)
    return F.lower(text)


def _windows(texts: DataFrame, keys: list[str], sizes: Column, before: str = "") -> DataFrame:
    """Every window of ``sizes`` words of the column ``text``: its place ``at``, its
    template words, as they are after the word ``before``, and its own words."""
    words = F.split(template(F.concat(F.lit(before), "text")), r"\s+")
    split = texts.where(F.col("text").isNotNull()).select(
        *keys, (F.slice(words, 2, F.size(words)) if before else words).alias("words"),
        F.split("text", r"\s+").alias("own"), F.explode(sizes).alias("size"))
    return split.where(F.size("words") >= F.col("size")).select(
        "*", window_starts("words", F.col("size")).alias("at")).select(
        *keys, "size", "at", F.slice("words", F.col("at") + 1, F.col("size")).alias("window"),
        F.slice("own", F.col("at") + 1, F.col("size")).alias("own"))


def _slots() -> Column:
    return F.array(F.lit(_NAME), F.lit(_UNIT), F.lit(_NUMBER))


def _key(own: str) -> Column:
    """What windows meet by: their template, or their own words if they are loose."""
    return F.when(F.col("loose"), F.xxhash64(F.transform(own, _bare))).otherwise(F.col("hash"))


def _bare(word: Column) -> Column:
    return F.lower(F.regexp_replace(word, r"^\p{Punct}+|\p{Punct}+$", ""))


def _item_windows(benchmark: DataFrame, whole: int) -> DataFrame:
    """The windows of all items; one of up to ``whole`` words is a single window.

    What stands before an item decides whether its first word counts as a name
    or a unit, so each form of that word has its windows.  ``loose`` windows are
    mostly placeholders, and their ``key`` is made of the item's own words.
    """
    items = benchmark.select("item_id", F.regexp_replace(
        "text", r"^\s+|\s+\z", "").alias("text")).where("text != ''").distinct().withColumn(
        "item_words", F.size(F.split("text", r"\s+"))).where(F.col("item_words") >= LEAST_ITEM).withColumn(
        "first", F.get(F.split(template(F.col("text")), r"\s+"), 0))
    sizes = F.array(F.when(F.col("item_words") <= whole, F.col("item_words")).otherwise(WINDOW))
    # Units are written small after a number.
    small = items.withColumn("text", F.concat(F.lower(F.left("text", F.lit(1))), F.expr("substr(text, 2)")))
    forms = [_windows(texts, ["item_id", "item_words", "first"], sizes, before)
             for texts, before in ((items, ""), (items, "a "), (small, "0 "))]
    plain = F.size(F.filter("window", lambda w: ~F.array_contains(_slots(), w)))
    return forms[0].union(forms[1]).union(forms[2]).distinct().select(
        "item_id", "item_words", "first", "size", F.col("at").alias("item_at"),
        F.col("window").alias("item_window"), F.col("own").alias("item_own"),
        F.xxhash64("window").alias("hash"), (2 * plain <= F.col("size")).alias("loose")
    ).withColumn("key", _key("item_own"))


def benchmark_copies(docs: DataFrame, benchmark: DataFrame, least_words: int = 13) -> DataFrame:
    """Benchmark items that documents contain: ``doc_id, text_key, item_id, words,
    changed_slots``, one row for each document and item.

    Documents and ``benchmark(item_id, text)`` are reduced to templates with
    placeholders for numbers, names and units.  Their windows of eight words
    meet in a hash join, and hits are grouped by offset.  An item counts when
    windows on one offset cover ``least_words`` of its words, and each value in
    its slots was always replaced by the same one.  A shorter item is one window
    and has to be there whole; one of fewer than ``LEAST_ITEM`` words is left out.
    Where half of a window or more is placeholders,
    the document's own words must be the item's.  ``changed_slots`` counts the
    slots with another value.

    Null and empty texts and items match nothing.  Rows
    repeated exactly give one result; extra columns are ignored.
    """
    known = stored(_item_windows(benchmark, max(least_words, WINDOW)), "benchmark-windows")
    sizes = [row["size"] for row in known.select("size").distinct().collect()]
    templates = known.select("hash", "loose").distinct()
    hits = _windows(docs.select(row_id().alias("row"), "text"), ["row"],
                    F.array(*map(F.lit, sizes)).cast("array<int>")).drop("size").withColumn(
        "hash", F.xxhash64("window")).join(bounded_broadcast(templates), "hash").select(
        "row", "at", "window", "own", _key("own").alias("key")).join(
        bounded_broadcast(known.drop("hash")), "key").where(
        (F.col("window") == F.col("item_window"))
        & (~F.col("loose") | (F.transform("own", _bare) == F.transform("item_own", _bare)))
        & ((F.col("item_at") > 0) | (F.get("window", 0) == F.col("first"))
           | (_bare(F.get("own", 0)) == _bare(F.get("item_own", 0)))))

    def value(word: Column) -> Column:
        return F.lower(F.regexp_replace(word, r"[^\p{L}\p{N}]", ""))

    pairs = F.filter(F.transform("window", lambda w, i: F.struct(
        w.alias("slot"), value(F.get("item_own", i)).alias("old"),
        value(F.get("own", i)).alias("new"))), lambda p: F.array_contains(_slots(), p["slot"]))
    runs = hits.select("row", "item_id", "item_words", "size", "item_at",
                       (F.col("at") - F.col("item_at")).alias("offset"), pairs.alias("pairs")
                       ).groupBy("row", "item_id", "item_words", "size", "offset").agg(
        F.collect_set("item_at").alias("places"),
        F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "places", lambda p: F.sequence(p, p + F.col("size") - 1)))))
    return runs.withColumn("words", covered).where(
        (F.col("words") >= F.least(F.lit(least_words), "item_words"))
        & (F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: F.struct(
            p["slot"], p["old"])))))
    ).groupBy("row", "item_id").agg(
        F.max("words").alias("words"),
        F.min(F.size(F.filter("pairs", lambda p: p["old"] != p["new"]))).alias("changed_slots")
    ).select(F.col("row.doc").alias("doc_id"), F.col("row.key").alias("text_key"),
             "item_id", "words", "changed_slots")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    found = stored(benchmark_copies(docs, benchmark, **options).select(
        F.struct(F.col("doc_id").alias("doc"), F.col("text_key").alias("key")).alias("_row")
    ).distinct(), "benchmark-documents")
    # Few documents are found, so the texts need not be shuffled to leave them out.
    return docs.withColumn("_row", row_id()).join(bounded_broadcast(found), "_row", "left_anti").drop("_row")
