"""Multiset operations on entry tables (bulk insert and delete, comparison).

Entries are compared by value; duplicates are separate copies.  Both
operations count copies per entry with partial aggregation, so a heavily
repeated entry is combined map-side rather than shipped copy by copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _copies(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def apply_entry_changes(base: DataFrame, inserts: DataFrame, deletes: DataFrame,
                        keys: list[str]) -> DataFrame:
    """Base plus inserts, then each delete removes one copy if any remains.

    Returns ``keys..., copies`` for entries with copies left; deletes of absent
    entries are ignored.
    """
    have = _copies(base.select(*keys).unionByName(inserts.select(*keys)), keys, "n")
    gone = _copies(deletes.select(*keys), keys, "d")
    out = have.join(gone, keys, "left").select(
        *keys, (F.col("n") - F.coalesce(F.col("d"), F.lit(0))).alias("copies"))
    return out.where(F.col("copies") > 0).withColumn("copies", F.col("copies").cast("long"))


def expand_copies(df: DataFrame, copies: str = "copies") -> DataFrame:
    """One row per copy of each entry."""
    return df.withColumn("_r", F.explode(F.array_repeat(F.lit(1), F.col(copies).cast("int")))) \
        .drop("_r", copies)


def compare_entry_sets(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Multiset difference of two entry tables: ``side, keys..., copies`` with
    ``side`` naming the table holding the extra copies; equal tables give no
    rows."""
    ca = _copies(a.select(*keys), keys, "na")
    cb = _copies(b.select(*keys), keys, "nb")
    j = ca.join(cb, keys, "full").select(
        *keys, (F.coalesce("na", F.lit(0)) - F.coalesce("nb", F.lit(0))).alias("diff"))
    return j.where(F.col("diff") != 0).select(
        F.when(F.col("diff") > 0, F.lit("a_only")).otherwise(F.lit("b_only")).alias("side"),
        *keys, F.abs(F.col("diff")).cast("long").alias("copies"))
