"""The device segment lookup: versioned tags where the newest one counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogrid.runtime import bounded_broadcast


def current_segments(tags: DataFrame) -> DataFrame:
    """One row per device: its newest ``tagged_at`` and the segment written then.

    When several rows share the newest time, the smallest non-NULL segment
    wins (NULL only if all are NULL); empty and ``"null"`` values are kept as
    they are.  Two partial aggregations, so a device with many versions is
    combined map-side and never gathered into one task.  The result does not
    depend on row order, and merging a table into its own result is a no-op.
    """
    per_version = tags.groupBy("device_id", "tagged_at").agg(
        F.min("segment").alias("segment")
    )
    return per_version.groupBy("device_id").agg(
        F.max_by("segment", "tagged_at").alias("segment"),
        F.max("tagged_at").alias("tagged_at"),
    ).select("device_id", "segment", "tagged_at")


def merge_segments(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: new devices are inserted, existing ones replaced by newer tags."""
    cols = ["device_id", "segment", "tagged_at"]
    return current_segments(stored.select(*cols).unionByName(updates.select(*cols)))


def attach_segments(df: DataFrame, lookup: DataFrame, default: str = "0",
                    id_col: str = "device_id") -> DataFrame:
    """Adds ``segment``: the device's current tag, or ``default`` when the
    device has no tag or its tag is NULL, empty or ``"null"``.

    The lookup is broadcast when small enough; otherwise the join shuffles and
    adaptive execution splits the partition of any hot device.
    """
    lk = lookup.select(F.col("device_id").alias("_dev"),
                       F.col("segment").alias("_seg"))
    lk = bounded_broadcast(lk)
    seg = F.coalesce(
        F.nullif(F.nullif(F.col("_seg"), F.lit("")), F.lit("null")), F.lit(default)
    )
    return (
        df.join(lk, df[id_col] == lk["_dev"], "left")
        .withColumn("segment", seg)
        .drop("_dev", "_seg")
    )
