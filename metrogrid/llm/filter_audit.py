"""How document filters interact: what each removes at every place in every order.

Documents are first counted by the set of filters that they fail.  All subsets
of the filters are then visited in Gray-code order, one filter switched on or
off at a time, which gives the survivors of every subset; a filter's effect at
some step is the difference of two of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogrid.llm.tables import share_package, stored

#: Shortest good document in words, least share of distinct words and greatest
#: share of capital letters, both in percent.
MIN_WORDS, MIN_DISTINCT, MAX_CAPITALS = 100, 80, 10
_WHITE = "[ \\t-\\r]+"


def text_failures(text: Column) -> list[Column]:
    """Whether a text is short, repeats its words, shouts, or holds symbols of
    markup; a null text is empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.array_remove(F.split(text, _WHITE), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [F.size(words) < MIN_WORDS,
            F.size(F.array_distinct(words)) * F.lit(100) < F.size(words) * F.lit(MIN_DISTINCT),
            capitals.cast("long") * 100 > F.length(text).cast("long") * MAX_CAPITALS,
            text.rlike("[#$%&*|]")]


def failure_cells(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """``part, mask, docs, good, toxic``: documents by the filters they fail.

    Bits 0 to 3 of ``mask`` are ``text_failures``; bit 4 marks a text that a
    smaller id has too.  All rows of one text fail the same filters but for that
    bit, so the rows of its smallest id are taken out of the copies after both
    were counted, and no row meets its copies in a join.

    A null ``part`` counts as ''.  A null id is compared with nothing.  Repeated
    rows count each, and are no copies of each other.  An id with several labels
    is good, or toxic, if one of them says so.
    """
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(
        text_failures(F.col("text")))), F.lit(0))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    judged = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        mask.alias("mask"), F.unhex(F.md5(text.cast("binary"))).alias("text_key")).join(marks, "id", "left")
    rows = stored(judged.groupBy("id", "text_key", "mask", "part").agg(
        F.count("*").alias("docs"),
        F.coalesce(F.max("good"), F.lit(0)).alias("good"),
        F.coalesce(F.max("toxic"), F.lit(0)).alias("toxic")), "judged-documents")
    copy = F.lit(1 << 4)
    firsts = rows.where("id is not null").groupBy("text_key", "id", "mask", "good", "toxic").agg(
        F.collect_list(F.struct("part", "docs")).alias("parts")).groupBy("text_key").agg(
        F.min_by(F.struct("mask", "good", "toxic", "parts"), "id").alias("r")).select(
        "r.*", F.explode("r.parts").alias("p")).select("p.part", "mask", "p.docs", "good", "toxic")
    counted = rows.select("part", (F.col("mask") + F.when(F.col("id").isNull(), 0).otherwise(copy)
                                   ).alias("mask"), "docs", "good", "toxic")
    taken = firsts.select("part", (F.col("mask") + copy).alias("mask"), (-F.col("docs")).alias("docs"),
                          "good", "toxic")
    return counted.unionByName(taken).unionByName(firsts).groupBy("part", "mask").agg(
        F.sum("docs").alias("docs"), F.sum(F.col("docs") * F.col("good")).alias("good"),
        F.sum(F.col("docs") * F.col("toxic")).alias("toxic"))


def survivors(amounts: np.ndarray, filters: int) -> np.ndarray:
    """What passes each subset of the filters.

    ``amounts`` has a row for each mask of failed filters.  The walk keeps, for
    every mask, the number of its filters that are switched on: what leaves zero
    stops surviving, and what returns to zero survives again.
    """
    masks = np.arange(1 << filters)
    failing = np.zeros(1 << filters, np.int64)
    active, running = 0, amounts.sum(axis=0)
    states = np.zeros_like(amounts)
    states[0] = running
    for step in range(1, 1 << filters):
        toggled = step & -step
        active ^= toggled
        touched = masks & toggled > 0
        if active & toggled:
            running = running - amounts[touched & (failing == 0)].sum(axis=0)
            failing[touched] += 1
        else:
            failing[touched] -= 1
            running = running + amounts[touched & (failing == 0)].sum(axis=0)
        states[active] = running
    return states


def filter_steps(cells: DataFrame, names: str = "ABCDE") -> DataFrame:
    """Every step of every order of the filters, for each ``part`` of ``cells``.

    ``cells(part, mask, docs, good, toxic)`` counts documents by failed filters,
    bit i for ``names[i]``.  Returns ``part, filter_order, step`` and the step's
    ``kept, removed, redundant`` (fail this filter, removed before),
    ``unique_fails`` (fail this filter alone), ``good_lost, toxic_lost`` and
    ``shapley``: what the filter removes, summed over all orders.  Without cells
    there are no rows.
    """
    share_package(cells.sparkSession)
    n = len(names)
    orders = np.array(list(permutations(range(n))))
    after = np.cumsum(1 << orders, axis=1)
    before = after - (1 << orders)
    every = (1 << n) - 1

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part, rows in (r for b in batches for r in zip(b["part"], b["cells"])):
            amounts = np.zeros((1 << n, 3), np.int64)
            for r in rows:
                amounts[r["mask"]] += [r["docs"], r["good"], r["toxic"]]
            states = survivors(amounts, n)
            lost = states[before] - states[after]
            fails = np.array([states[0, 0] - states[1 << i, 0] for i in range(n)])
            alone = np.array([states[every ^ (1 << i), 0] - states[every, 0] for i in range(n)])
            total = np.bincount(orders.ravel(), lost[:, :, 0].ravel(), n).astype(np.int64)
            yield pd.DataFrame({
                "part": part,
                "filter_order": np.repeat(["".join(names[i] for i in o) for o in orders], n),
                "step": np.tile(np.arange(1, n + 1, dtype=np.int32), factorial(n)),
                "kept": states[after][:, :, 0].ravel(), "removed": lost[:, :, 0].ravel(),
                "redundant": (fails[orders] - lost[:, :, 0]).ravel(),
                "unique_fails": alone[orders].ravel(), "good_lost": lost[:, :, 1].ravel(),
                "toxic_lost": lost[:, :, 2].ravel(), "shapley": total[orders].ravel()})

    grouped = cells.groupBy("part").agg(
        F.collect_list(F.struct("mask", "docs", "good", "toxic")).alias("cells"))
    return grouped.mapInPandas(
        run, "part string, filter_order string, step int, kept long, removed long, redundant long, "
             "unique_fails long, good_lost long, toxic_lost long, shapley long")
