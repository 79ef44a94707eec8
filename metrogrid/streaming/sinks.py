"""Exactly-once micro-batch sinks for Structured Streaming queries.

Each micro-batch is written to its own ``batch_id=<n>`` folder with overwrite,
so a batch that is replayed after a failure replaces its own output instead of
adding to it; together with the query checkpoint this gives exactly-once
tables on any shared file system.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogrid.sources.stores import read_if_exists


def batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={int(batch_id)}"


def upsert_batches(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer for update-mode aggregations: each batch holds the
    changed rows with their new values."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_path(path, batch_id))
    return write


def latest_rows(spark: SparkSession, path: str, keys: list[str], columns: list[str]
                ) -> DataFrame | None:
    """The upserted table: per key, the row of the newest batch."""
    df = read_if_exists(spark, path)
    if df is None:
        return None
    vals = [c for c in columns if c not in keys]
    latest = df.groupBy(*keys).agg(
        F.max_by(F.struct(*vals), "batch_id").alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in vals]).select(*columns)


def append_smallest(path: str, keys: list[str], value: str, day_col: str = "day"
                    ) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer for a table of keys with the smallest ``value`` seen.

    A row is appended when its key is new or its value is below all that earlier
    batches wrote, so a reader takes the minimum for each key.  Only the
    partitions of the days present in the batch are read back, so the check
    stays proportional to the batch, not to the table.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in batch.select(day_col).distinct().collect()]
        old = read_if_exists(batch.sparkSession, path) if days else None
        new = batch
        if old is not None:
            known = old.where((F.col("batch_id") < F.lit(int(batch_id))) & F.col(day_col).isin(days)
                              ).groupBy(*keys).agg(F.min(value).alias("_known"))
            new = batch.join(known, keys, "left").where(
                F.col("_known").isNull() | (F.col(value) < F.col("_known"))).drop("_known")
        new.write.mode("overwrite").partitionBy(day_col).parquet(batch_path(path, batch_id))
    return write


def run_to_end(writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop; a rerun with the
    same checkpoint resumes where the last one ended."""
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    err = q.exception()
    if err is not None:
        raise RuntimeError(str(err))
