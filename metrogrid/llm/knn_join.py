"""Exact top-k search by inner product, as a Voronoi join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metrogrid.llm.tables import share_package, stored

#: Most rows of either side that one task compares.
BLOCK_QUERIES, BLOCK_ROWS = 4_000, 50_000


def _matrix(column) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = values.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(values), -1) if len(values) else np.zeros((0, 0))


def _best(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int
          ) -> list[tuple[int, int, int]]:
    """``(query id, id, score)`` of each query's ``k`` best rows, ties to smaller ids."""
    out = []
    for at in range(0, len(queries), 64):
        scores = queries[at:at + 64] @ rows.T
        scores[query_ids[at:at + 64, None] == ids] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if k < len(ids) else np.full(
            len(scores), -np.inf)
        for q, s, t in zip(query_ids[at:at + 64], scores, least):
            near = np.flatnonzero((s >= t) & (s > -np.inf))
            near = near[np.lexsort((ids[near], -s[near]))[:k]]
            out += [(int(q), int(i), int(v)) for i, v in zip(ids[near], s[near])]
    return out


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 20, cells: int = 16
                       ) -> DataFrame:
    """Each query's ``k`` rows of largest inner product: ``query_id, rank, vec_id, score``.

    Both tables hold ``vec_id`` and ``vector``, an array of whole numbers.
    Queries are grouped by the nearest of ``cells`` pivots.  For a query within
    radius s of its pivot c, a row x scores between c.x - s|x| and c.x + s|x|:
    summaries of the lower bounds give each cell a score that all its queries
    reach k times, and only rows whose upper bound comes up to it are sent
    there.  Cells are compared in blocks of bounded size.

    A query never finds rows of its own id; ties go to smaller ids.  Rows with
    a null id or vector or a null in the vector take no part, shorter vectors
    are filled with zeros, and an empty table gives no rows.  Scores are exact
    below 2^53.
    """
    spark = vectors.sparkSession
    share_package(spark)

    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>")).where(
            F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
            & ~F.exists("vector", lambda x: x.isNull()))

    data, asked = usable(vectors), usable(queries)
    size = data.agg(F.count("*"), F.max(F.size("vector"))).first()
    pivots = [r["vector"] for r in asked.orderBy(F.xxhash64("vec_id"), "vec_id").limit(cells).collect()]
    result = "query_id long, rank int, vec_id long, score long"
    if not size[0] or not pivots:
        return spark.createDataFrame([], result)
    width = max(size[1], asked.agg(F.max(F.size("vector"))).first()[0])

    def filled(df: DataFrame) -> DataFrame:
        return df.withColumn("vector", F.concat("vector", F.array_repeat(
            F.lit(0.0), F.lit(width) - F.size("vector"))))

    data, centre = filled(data), np.array([p + [0.0] * (width - len(p)) for p in pivots])

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["vector"])
                far = np.sqrt(np.maximum((x ** 2).sum(1)[:, None] - 2 * x @ centre.T
                                         + (centre ** 2).sum(1), 0))
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], batch["vector"], pa.array(far.argmin(1).astype(np.int32)),
                     pa.array(far.min(1))], ["query_id", "query", "cell", "far"])

    grouped = stored(filled(asked).mapInArrow(
        nearest, "query_id long, query array<double>, cell int, far double"), "query-cells")
    radius, members = np.full(len(centre), -1.0), [0] * len(centre)
    for r in grouped.groupBy("cell").agg(F.max("far").alias("far"), F.count("*").alias("n")).collect():
        # A little more than measured, for rounding.
        radius[r["cell"]], members[r["cell"]] = r["far"] * (1 + 1e-9) + 1e-6, r["n"]
    used = np.flatnonzero(radius >= 0)

    def lower(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, ids = _matrix(batch["vector"]), batch["vec_id"].to_numpy()
            low = x @ centre[used].T - np.sqrt((x ** 2).sum(1))[:, None] * radius[used]
            top = np.argsort(-low, axis=0, kind="stable")[:k + 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(used.astype(np.int32), len(top))), pa.array(ids[top].T.ravel()),
                 pa.array(np.take_along_axis(low, top, 0).T.ravel())], ["cell", "vec_id", "low"])

    reached = np.full(len(centre), -np.inf)
    # One id of the k + 1 may be the query's own.
    for r in data.mapInArrow(lower, "cell int, vec_id long, low double").groupBy(
            "cell", "vec_id").agg(F.max("low").alias("low")).groupBy("cell").agg(
            F.get(F.sort_array(F.collect_list("low"), asc=False), F.lit(k)).alias("low")).collect():
        reached[r["cell"]] = -np.inf if r["low"] is None else r["low"] - 1e-6 * (1 + abs(r["low"]))
    chunks = -(-size[0] // BLOCK_ROWS)
    blocks = [-(-m // BLOCK_QUERIES) for m in members]

    def needed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, ids = _matrix(batch["vector"]), batch["vec_id"].to_numpy()
            norm = np.sqrt((x ** 2).sum(1))
            for cell in used:
                rows = np.flatnonzero(x @ centre[cell] + radius[cell] * norm >= reached[cell])
                part = batch.take(pa.array(rows))
                for block in range(blocks[cell]):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(rows), cell, np.int32)),
                         pa.array(np.full(len(rows), block, np.int32)), part["vec_id"],
                         part["vector"]], ["cell", "block", "vec_id", "vector"])

    task = ["cell", "block", "chunk"]
    sent = data.mapInArrow(
        needed, "cell int, block int, vec_id long, vector array<double>").withColumn(
        "chunk", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int"))
    block_count = F.element_at(F.array(*[F.lit(max(b, 1)) for b in blocks]), F.col("cell") + 1)
    asking = grouped.withColumn("block", F.pmod(F.xxhash64("query_id"), block_count).cast("int")
                                ).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))

    def solve(rows: pa.Table, query: pa.Table) -> pa.Table:
        found = _best(_matrix(query["query"]), query["query_id"].to_numpy(),
                      _matrix(rows["vector"]), rows["vec_id"].to_numpy(), k
                      ) if rows.num_rows and query.num_rows else []
        cols = list(zip(*found)) or [()] * 3
        return pa.table({n: pa.array(c, pa.int64()) for n, c in
                         zip(("query_id", "vec_id", "score"), cols)})

    local = sent.groupBy(*task).cogroup(asking.groupBy(*task)).applyInArrow(
        solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
