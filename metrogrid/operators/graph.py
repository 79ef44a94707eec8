"""Property-graph operators on vertex and edge DataFrames.

A graph is ``vertices(id, ...attributes)`` and ``edges(src, dst, ...attributes)``.
Iterative algorithms run as loops of joins and aggregations; every round is
checkpointed into the shared checkpoint folder so lineage stays short, and a
round limit raises instead of returning partial results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metrogrid.runtime import cut_lineage


def graph_filter(vertices: DataFrame, edges: DataFrame, vertex_pred: Column,
                 edge_pred: Column) -> tuple[DataFrame, DataFrame]:
    """Vertices and, independently, edges passing their predicates."""
    return vertices.where(vertex_pred), edges.where(edge_pred)


def triplets(vertices: DataFrame, edges: DataFrame, attrs: list[str],
             id_col: str = "id") -> DataFrame:
    """Edges with both endpoints' attributes as ``src_<a>`` and ``dst_<a>``."""
    src = vertices.select(F.col(id_col).alias("src"),
                          *[F.col(a).alias(f"src_{a}") for a in attrs])
    dst = vertices.select(F.col(id_col).alias("dst"),
                          *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return edges.join(src, "src", "inner").join(dst, "dst", "inner")


def degrees(edges: DataFrame) -> DataFrame:
    """In, out and total degree over distinct edges: ``id, in_degree,
    out_degree, degree`` for every vertex with at least one edge."""
    e = edges.select("src", "dst").distinct()
    ends = e.select(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")
                    ).unionByName(
        e.select(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")))
    return ends.groupBy("id").agg(
        F.sum("i").cast("long").alias("in_degree"),
        F.sum("o").cast("long").alias("out_degree"),
    ).withColumn("degree", F.col("in_degree") + F.col("out_degree"))


def max_degree(deg: DataFrame) -> DataFrame:
    """For kinds ``in``, ``out`` and ``total``: the vertex with the largest
    degree, ties to the smallest id.  No rows for a graph without edges."""
    kinds = [("in", "in_degree"), ("out", "out_degree"), ("total", "degree")]
    best = deg.agg(*[F.max(F.struct(F.col(c).alias("d"), (-F.col("id")).alias("n")))
                     .alias(k) for k, c in kinds])
    rows = best.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(f"{k}.n").alias("n"),
                 F.col(f"{k}.d").alias("degree")) for k, _ in kinds])).alias("r"))
    return rows.where(F.col("r.degree").isNotNull()).select(
        F.col("r.kind").alias("kind"), (-F.col("r.n")).alias("id"),
        F.col("r.degree").cast("long").alias("degree"))


def map_edges(edges: DataFrame, **new_cols: Column) -> DataFrame:
    """Recompute edge attributes; the structure is unchanged."""
    return edges.withColumns(new_cols)


def out_shares(edges: DataFrame, weight: str = "weight") -> DataFrame:
    """Adds ``share``: each edge's weight over the total leaving its source.

    The per-source totals are a partial aggregate joined back, so a source
    with a huge fan-out is never gathered into one window partition.
    """
    tot = edges.groupBy("src").agg(F.sum(weight).alias("_tot"))
    return edges.join(tot, "src").withColumn(
        "share", (F.col(weight) / F.col("_tot")).cast("double")).drop("_tot")


def subgraph(vertices: DataFrame, edges: DataFrame, vertex_pred: Column,
             id_col: str = "id") -> tuple[DataFrame, DataFrame]:
    """Vertices passing ``vertex_pred`` and the edges with both ends kept."""
    kept = vertices.where(vertex_pred)
    ids = kept.select(F.col(id_col).alias("_id"))
    e = edges.join(ids, edges["src"] == ids["_id"], "left_semi")
    e = e.join(ids, e["dst"] == ids["_id"], "left_semi")
    return kept, e


def balanced_vertices(vertices: DataFrame, edges: DataFrame, id_col: str = "id"
                      ) -> DataFrame:
    """Vertices whose in-degree equals their out-degree (missing degrees 0)."""
    deg = degrees(edges).withColumnRenamed("id", "_did")
    v = vertices.select(id_col).join(deg, F.col(id_col) == F.col("_did"), "left")
    return v.select(
        F.col(id_col),
        F.coalesce(F.col("in_degree"), F.lit(0)).cast("long").alias("in_degree"),
        F.coalesce(F.col("out_degree"), F.lit(0)).cast("long").alias("out_degree"),
    ).where(F.col("in_degree") == F.col("out_degree"))


def top_in_neighbor(vertices: DataFrame, edges: DataFrame, attr: str,
                    id_col: str = "id") -> DataFrame:
    """For each vertex, the in-neighbour with the largest ``attr`` (ties to the
    smallest id), and that attribute; NULL when nothing points in."""
    t = triplets(vertices, edges.select("src", "dst").distinct(), [attr], id_col)
    best = t.groupBy("dst").agg(
        F.max(F.struct(F.col(f"src_{attr}").alias("a"), (-F.col("src")).alias("n")))
        .alias("b"))
    out = vertices.select(id_col).join(best, vertices[id_col] == best["dst"], "left")
    return out.select(
        F.col(id_col), (-F.col("b.n")).alias("top_in_neighbor"),
        F.col("b.a").alias(f"top_{attr}"),
    )


def shortest_paths(vertices: DataFrame, edges: DataFrame, source: int,
                   cost: str = "cost", id_col: str = "id",
                   max_rounds: int | None = None) -> DataFrame:
    """Least total ``cost`` over directed paths from ``source`` (Bellman-Ford).

    Each round relaxes the edges leaving the vertices improved in the previous
    round and keeps the minimum per target; it ends when nothing improves.
    Returns ``id, distance`` for every vertex, NULL when unreachable.
    """
    spark = vertices.sparkSession
    e = edges.select("src", "dst", F.col(cost).alias("_c")).where(
        F.col("src") != F.col("dst"))
    e = cut_lineage(e.groupBy("src", "dst").agg(F.min("_c").alias("_c")))
    ids = vertices.select(F.col(id_col).alias("id"))
    has_source = ids.where(F.col("id") == F.lit(source)).limit(1).count() > 0
    dist = spark.createDataFrame([(int(source), 0.0)], "id long, d double")
    if not has_source:
        dist = dist.limit(0)
    dist = cut_lineage(dist)
    frontier = dist
    limit = max_rounds if max_rounds is not None else ids.count() + 1
    for _ in range(limit + 1):
        if frontier.isEmpty():
            break
        cand = frontier.join(e, frontier["id"] == e["src"]).select(
            F.col("dst").alias("id"), (F.col("d") + F.col("_c")).alias("nd"))
        best = cand.groupBy("id").agg(F.min("nd").alias("nd"))
        joined = best.join(dist, "id", "left")
        improved = cut_lineage(joined.where(
            F.col("d").isNull() | (F.col("nd") < F.col("d"))
        ).select("id", F.col("nd").alias("d")))
        dist = cut_lineage(dist.join(improved.select("id"), "id", "left_anti")
                           .unionByName(improved))
        frontier = improved
    else:
        raise RuntimeError("shortest paths did not converge (negative cycle?)")
    return ids.join(dist, "id", "left").select(
        F.col("id").alias(id_col), F.col("d").alias("distance"))


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select(F.least("src", "dst").alias("a"),
                        F.greatest("src", "dst").alias("b")).where(
        F.col("a") != F.col("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple[int, int | None]:
    """Row count and combined hash: equal for equal sets of distinct edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(vertices: DataFrame, edges: DataFrame, id_col: str = "id",
                         max_rounds: int = 200) -> DataFrame:
    """Label every vertex with the smallest id of its connected component,
    ignoring edge direction.

    Alternating large-star and small-star rounds (Kiveris et al., SoCC 2014)
    turn each component into a star around its smallest vertex in a
    logarithmic number of rounds; no group is ever collected to one place.
    """
    e = cut_lineage(_undirected(edges))
    state = _fingerprint(e)
    for _ in range(max_rounds):
        both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            e.select(F.col("b").alias("u"), F.col("a").alias("v")))
        m = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        large = both.where(F.col("v") > F.col("u")).join(m, "u").select(
            F.col("v").alias("src"), F.col("m").alias("dst"))
        e1 = cut_lineage(_undirected(large))
        both = e1.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            e1.select(F.col("b").alias("u"), F.col("a").alias("v")))
        smaller = both.where(F.col("v") < F.col("u"))
        m2 = smaller.groupBy("u").agg(F.min("v").alias("m"))
        small = smaller.join(m2, "u").select(F.col("v").alias("src"),
                                             F.col("m").alias("dst")).unionByName(
            m2.select(F.col("u").alias("src"), F.col("m").alias("dst")))
        e2 = cut_lineage(_undirected(small))
        e, before, state = e2, state, _fingerprint(e2)
        if state == before:
            break
    else:
        raise RuntimeError("connected components did not converge")
    label = e.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("component"))
    v = vertices.select(F.col(id_col).alias("id"))
    return v.join(label, "id", "left").select(
        F.col("id").alias(id_col),
        F.coalesce(F.col("component"), F.col("id")).alias("component"))
