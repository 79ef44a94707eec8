"""Sinks and stores: Parquet tables, a partitioned point store, key-value
upserts, text exports and relational tables over JDBC."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogrid.runtime import scratch_path
from metrogrid.runtime import stored as stored_apart

#: Buckets of a new key store.  An existing store keeps the number it was made with.
KEY_BUCKETS = 32

#: Lines that agree in this many first characters are sorted by one task.
SHARED_START = 10
#: Parquet settings that store each text as its difference from the one before.
SORTED_TEXT = {"compression": "zstd", "parquet.writer.version": "v2", "parquet.enable.dictionary": "false"}


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None if there is no data; other errors are raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _gathered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Rows of one folder brought together, large folders split over several tasks,
    so that tasks don't each write a small file into every folder."""
    return df.hint("rebalance", *partition_by)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path``; rerunning the same input gives the same rows."""
    if partition_by:
        _gathered(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: list[str],
                     sort_by: list[str] | None = None) -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite), so
    rerunning one day rewrites that day and leaves the others alone.

    With ``sort_by``, rows are in that order inside each file: a filter on the
    first of these columns then reads only the pages whose range can match.
    """
    rows = _gathered(df, partition_by)
    if sort_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    (rows.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def read_key_store(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows of a store written by :func:`upsert_by_key`, or None if there is none."""
    rows = read_if_exists(spark, path)
    return rows if rows is None else rows.drop("buckets", "bucket")


def upsert_by_key(spark: SparkSession, path: str, updates: DataFrame, keys: list[str],
                  merge: Callable[[DataFrame, DataFrame], DataFrame] | None = None) -> DataFrame:
    """Merge ``updates`` into the store at ``path`` and return the stored rows.

    By default updates replace the stored rows of their keys; ``merge(stored,
    updates)`` may decide otherwise, key by key.  Rows lie in folders by a hash of
    their key, and only the folders that hold a key of ``updates`` are read and
    rewritten.  They are merged into a table apart before that, so the write never
    reads the files it replaces.
    """
    held = read_if_exists(spark, path)
    known = held is not None and "bucket" in held.columns
    n = held.select("buckets").first() if known else None
    n = n["buckets"] if n else KEY_BUCKETS

    def dealt(df: DataFrame) -> DataFrame:
        return df.withColumns({"buckets": F.lit(n), "bucket": F.pmod(F.xxhash64(*keys), F.lit(n)).cast("int")})

    if held is None:
        write_table(dealt(updates), path, ["buckets", "bucket"])
        return read_key_store(spark, path)
    updates = stored_apart(dealt(updates), "updates")
    if known:
        touched = [r["bucket"] for r in updates.select("bucket").distinct().collect()]
        held = held.where(F.col("bucket").isin(touched))
    columns = [c for c in held.columns if c not in ("buckets", "bucket")]
    old, new = held.select(*columns), updates.select(*columns)
    if merge:
        merged = merge(old, new)
    else:
        merged = old.join(new.select(*keys).distinct(), keys, "left_anti").select(*columns).unionByName(new)
    merged = stored_apart(dealt(merged), "merged")
    # A store without buckets is rewritten whole, once.
    (write_partitions if known else write_table)(merged, path, ["buckets", "bucket"])
    return read_key_store(spark, path)


def begins_with_literal(c: Column, pattern: str) -> Column:
    """``c.rlike(pattern)``, after a plain starts-with test of the pattern's fixed
    beginning, if it has one: unlike the pattern, that test reaches the files.

    A pattern with a choice, a class or an escape outside of simple groups counts as
    having no fixed beginning.
    """
    found = c.rlike(pattern)
    fixed = re.match(r"\^([0-9A-Za-z_]+)([*?{]?)", pattern)
    rest = re.sub(r"\([^()\[\]\\]*\)", "", pattern)
    if not fixed or re.search(r"[|\[\\]", rest):
        return found
    start = fixed[1][:-1] if fixed[2] else fixed[1]
    return c.startswith(start) & found if start else found


def write_lines(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a one-column string DataFrame as text lines.

    With ``single_file``, one task writes all lines, in no fixed order.  Other tasks
    sort them first and store them by what differs from the line before, so that this
    one task has little to read.
    """
    if single_file:
        held = scratch_path(df.sparkSession, "lines")
        df = df.toDF("value")
        (df.repartition(F.substring("value", 1, SHARED_START)).sortWithinPartitions("value")
         .write.options(**SORTED_TEXT).parquet(held))
        df = df.sparkSession.read.schema(df.schema).parquet(held).coalesce(1)
    df.write.mode("overwrite").text(path)


def write_csv_lines(df: DataFrame, path: str, columns: list[str],
                    single_file: bool = False) -> None:
    """Comma-joined text of ``columns``, numbers in round-trip form."""
    line = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                              for c in columns])
    write_lines(df.select(line.alias("value")), path, single_file)


# -- relational tables ----------------------------------------------------

def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "append",
               properties: dict[str, str] | None = None,
               batch_size: int = 10_000) -> None:
    """Append (or overwrite) a result table in a relational database, in
    batched inserts from every partition."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode=mode, properties=props)


def jdbc_read(spark: SparkSession, url: str, table: str,
              properties: dict[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """A relational table as a DataFrame; filters applied to it are pushed to
    the database, and an optional numeric column splits the read."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column,
                               lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)
