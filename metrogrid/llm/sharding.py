"""Consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

import hashlib
from bisect import bisect_left

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts of the ring.  Rows are counted and numbered part by part.
SEGMENT_BITS = 12


def ring_nodes(shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Ring position (16 bits finer than a segment) and shard of each virtual node."""
    span = SEGMENT_BITS + 16

    def position(shard: int, copy: int) -> int:
        digest = hashlib.blake2b(f"{shard}/{copy}".encode(), digest_size=8).digest()
        return int.from_bytes(digest, "big") >> (64 - span)

    return sorted((position(s, c), s) for s in range(shards) for c in range(virtual_nodes))


def capacities(rows: int, shards: int, slack: float) -> list[int]:
    """Most rows for each shard.  Without slack they add up to ``rows`` and
    differ by one at most; slack raises each by that share."""
    even = [rows // shards + (s < rows % shards) for s in range(shards)]
    return [int(c * (1 + slack)) + (slack > 0) for c in even]


def place_segments(counts: dict[int, int], nodes: list[tuple[int, int]], limits: list[int]
                   ) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(segment, from, to, shard, slot)`` of each segment's numbered rows.

    A segment's rows go to the next virtual node clockwise as long as its shard
    has room; the rest continue to the nodes after it.
    """
    free, used, runs, waiting = list(limits), [0] * len(limits), [], []

    def put(segment: int, start: int, end: int, shard: int) -> int:
        take = min(end - start, free[shard])
        if take:
            runs.append((segment, start, start + take, shard, used[shard]))
            free[shard] -= take
            used[shard] += take
        return start + take

    positions = [p for p, _ in nodes]
    home = {s: bisect_left(positions, s << 16) for s in counts}
    for segment in sorted(counts):
        done = put(segment, 0, counts[segment], nodes[home[segment] % len(nodes)][1])
        if done < counts[segment]:
            waiting.append((segment, done))
    for segment, done in waiting:
        step = home[segment]
        while done < counts[segment]:
            step += 1
            done = put(segment, done, counts[segment], nodes[step % len(nodes)][1])
    return runs


def ring_shards(rows: DataFrame, keys: list[str], shards: int, virtual_nodes: int = 64,
                slack: float = 0.0, order: list[str] | None = None) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    ``keys`` place a row on the ring and ``order`` settles which rows of a ring
    segment overflow first.  Without slack, shards differ by one row at most;
    with it, fewer rows move when a shard is added.  Null keys are a key like
    any other, rows repeated exactly may swap places, and an empty table stays
    empty.  Only the row count of each of the ring's 4,096 segments reaches the
    driver.  Columns named ``shard``, ``slot`` or ``_ring*`` are replaced.
    """
    spark = rows.sparkSession
    position: Column = F.shiftrightunsigned(F.xxhash64(*keys), 64 - SEGMENT_BITS).cast("int")
    placed = rows.drop("shard", "slot").withColumn("_ring", position)
    counts = {r["_ring"]: r["count"] for r in placed.groupBy("_ring").count().collect()}
    runs = place_segments(counts, ring_nodes(shards, virtual_nodes),
                          capacities(sum(counts.values()), shards, slack))
    table = spark.createDataFrame(
        runs, "_ring_at int, _ring_from long, _ring_to long, shard int, _ring_slot long")
    number = F.row_number().over(
        Window.partitionBy("_ring").orderBy(F.xxhash64(*keys), *(order or keys))) - 1
    return placed.withColumn("_ring_no", number.cast("long")).join(
        F.broadcast(table), (F.col("_ring") == F.col("_ring_at"))
        & (F.col("_ring_no") >= F.col("_ring_from")) & (F.col("_ring_no") < F.col("_ring_to"))
    ).withColumn("slot", F.col("_ring_slot") + F.col("_ring_no") - F.col("_ring_from")).drop(
        "_ring", "_ring_at", "_ring_from", "_ring_to", "_ring_slot", "_ring_no")

