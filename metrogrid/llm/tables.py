"""Intermediate tables and row keys shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogrid.runtime import share_package, stored

__all__ = ["broadcast_within", "row_id", "row_key", "share_package", "stored", "window_starts"]


def row_key(text: str = "text") -> Column:
    """With the document id, names a row by its content, so repeated ids with
    different texts stay apart and rows repeated exactly get equal results."""
    return F.xxhash64(text)


def row_id() -> Column:
    """The document id and ``row_key`` as one value, for joins that also match
    null ids."""
    return F.struct(F.col("doc_id").alias("doc"), row_key().alias("key"))


def window_starts(words: str, length: int) -> Column:
    """Starts of all windows of ``length`` entries; the array must hold that many."""
    return F.explode(F.sequence(F.lit(0), F.size(words) - F.lit(length)))


def broadcast_within(df: DataFrame, values: Column, most: int = 4_000_000) -> DataFrame:
    """``df``, a stored table, marked for a broadcast if the sum of ``values``,
    the 8-byte values in each row, is ``most`` or less; joins shuffle a larger one."""
    total = df.agg(F.sum(values)).first()[0] or 0
    return F.broadcast(df) if total <= most else df
