"""License notices in text, found by diagonal voting over word k-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrogrid.llm.tables import row_key, window_starts

#: Everything in ASCII that is not a letter or digit parts words.
_BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GRAM = 3

#: Phrases that name a license; every place counts.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Longer notices; most of one has to be there, with a few words changed at most.
NOTICES = {
    "licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the gnu general public license version 2": "gpl-2",
    "permission is hereby granted free of charge to any person obtaining a copy of this software "
    "and associated documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except "
    "in compliance with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    # The header of source files, whatever version it goes on to name.
    "under the terms of the gnu general public license as published by the free software "
    "foundation": "gpl",
    "under the terms of the gnu lesser general public license as published by the free software "
    "foundation": "lgpl",
    "under the terms of the gnu affero general public license as published by the free software "
    "foundation": "agpl",
}


def _grams(text: str) -> list[tuple[str, ...]]:
    words = text.split()
    return [tuple(words[i:i + GRAM]) for i in range(len(words) - GRAM + 1)]


def _telling(text: str, notices: dict[str, str], least: float) -> list[int]:
    """The k-grams that tell a notice from those of other labels that could pass
    for it; all of them if there is no such notice."""
    grams, others = _grams(text), set()
    for other, label in notices.items():
        known = set(_grams(other))
        if label != notices[text] and sum(g in known for g in grams) >= least * len(grams):
            others |= known
    return [i for i, g in enumerate(grams) if g not in others] or list(range(len(grams)))


def _templates(spark, phrases: dict[str, str], notices: dict[str, str], least: float) -> DataFrame:
    """One row for each k-gram of each template."""
    rows = []
    for n, (text, label, exact) in enumerate(
            [(t, k, True) for t, k in phrases.items()] + [(t, k, False) for t, k in notices.items()]):
        if len(text.split()) < GRAM:
            raise ValueError(f"a template needs {GRAM} words or more: {text!r}")
        grams = _grams(text)
        telling = range(len(grams)) if exact else _telling(text, notices, least)
        rows += [(n, label, exact, len(grams), i, list(g), i in telling) for i, g in enumerate(grams)]
    table = spark.createDataFrame(
        rows, "template int, label string, phrase boolean, grams int, at int, gram array<string>, "
        "telling boolean")
    return table.withColumn("gram_hash", F.xxhash64("gram"))


def license_matches(docs: DataFrame, phrases: dict[str, str] | None = None,
                    notices: dict[str, str] | None = None, least: float = 0.7, drift: int = 3
                    ) -> DataFrame:
    """One row for each place of a template in a document: ``doc_id, text_key,
    label, phrase, first_word, cover``.

    Rolling k-gram hashes of all words meet the templates' k-grams in a join,
    hits are counted by diagonal (position in the text less that in the
    template), diagonals at most ``drift`` apart are merged, and the share of
    the template's k-grams found is checked.  A phrase must stand there whole.
    Of a notice that differs from another in few words, such as the version, some
    of these must be there.
    """
    templates = _templates(docs.sparkSession, PHRASES if phrases is None else phrases,
                           NOTICES if notices is None else notices, least)
    words = docs.select("doc_id", row_key().alias("text_key"), license_words().alias("words"))
    hits = words.where(F.size("words") >= GRAM).select(
        "*", window_starts("words", GRAM).alias("pos")).select(
        "doc_id", "text_key", "pos", F.slice("words", F.col("pos") + 1, GRAM).alias("found")
    ).withColumn("gram_hash", F.xxhash64("found")).join(
        F.broadcast(templates), "gram_hash").where(F.col("found") == F.col("gram"))
    keys = ["doc_id", "text_key", "template", "label", "phrase", "grams"]
    diagonals = hits.groupBy(*keys, (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("at"), F.max("telling").alias("telling"))
    exact = diagonals.where(F.col("phrase") & (F.size("at") == F.col("grams"))).select(
        "doc_id", "text_key", "label", "phrase", F.col("diagonal").alias("first_word"),
        F.lit(1.0).alias("cover"))
    along = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal")
    spans = diagonals.where(~F.col("phrase")).withColumn(
        "new", (F.col("diagonal") - F.lag("diagonal", 1, -1_000_000).over(along) > drift).cast("int")
    ).withColumn("span", F.sum("new").over(along)).groupBy(*keys, "span").agg(
        F.min("diagonal").alias("first_word"),
        F.array_distinct(F.flatten(F.collect_list("at"))).alias("at"),
        F.max("telling").alias("telling"))
    near = spans.withColumn("cover", F.size("at") / F.col("grams")).where(
        (F.col("cover") >= least) & F.col("telling")).select(
        "doc_id", "text_key", "label", "phrase", F.greatest("first_word", F.lit(0)), "cover")
    return exact.union(near)


def license_words():
    """Lower-case words of the column ``text``."""
    return F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), _BREAKS), "")


def license_report(docs: DataFrame, **options) -> DataFrame:
    """One row for each document: ``doc_id, n_words, n_base, first_word,
    last_word, base_labels, labels, score``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` speak of whole
    phrases; ``labels`` adds notices found in most part, and ``score`` is the
    largest share found of any template.  Null and empty texts have no words
    and no labels; repeated rows are each reported; extra columns are ignored.
    """
    def joined(labels):
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    at = F.when(F.col("phrase"), F.col("first_word")).cast("long")
    found = license_matches(docs, **options).groupBy("doc_id", "text_key").agg(
        F.count(at).alias("n_base"), F.min(at).alias("first_word"), F.max(at).alias("last_word"),
        joined(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"), F.max("cover").alias("score"))
    every = docs.select(F.col("doc_id").alias("_id"), row_key().alias("_key"),
                        F.size(license_words()).cast("long").alias("n_words"))
    return every.join(found, F.col("_id").eqNullSafe(F.col("doc_id"))
                      & F.col("_key").eqNullSafe(F.col("text_key")), "left").select(
        F.col("_id").alias("doc_id"), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word", "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
        F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
