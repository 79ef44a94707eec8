"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, base_dir)``
and returns the documents it keeps, with their columns; the last returns the
pieces of the packed sequences.  ``run`` writes what a stage returns to the
shared scratch folder and hands the written table to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogrid.llm.decontamination import without_benchmark
from metrogrid.llm.jobs import GOOD, quality_labels, tokenizer_spec
from metrogrid.llm.line_dedup import drop_repeated_lines
from metrogrid.llm.packing import pack
from metrogrid.llm.quality import fit_quality, score_quality
from metrogrid.llm.similar_texts import similar_groups
from metrogrid.llm.tables import broadcast_within, row_id, stored
from metrogrid.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = fit_quality(docs, quality_labels(spark, base_dir))
    return score_quality(docs, model).where(F.col("score") >= GOOD).select(docs.columns)


def drop_known_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without runs of lines seen earlier; one that held nothing else goes."""
    left = drop_repeated_lines(docs)
    return left.where("removed_lines = 0 or trim(text) != ''").select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document of the smallest id in each group of near-duplicates, and one row
    of each repeated id and text."""
    rows = docs.withColumn("_row", row_id())
    # Texts that share an id are documents of their own, so each has a number.
    number = F.when(F.col("doc_id").isNotNull(), F.xxhash64("_row"))
    linked = similar_groups(rows.select(number.alias("doc_id"), "text")).where(
        "component_id < doc_id").select(F.col("doc_id").alias("number"), "component_id").distinct()
    linked = stored(linked, "linked-documents")
    members = linked.union(linked.select("component_id", "component_id").distinct())
    named = stored(rows.select("_row", number.alias("number")).distinct().join(
        members, "number").select("_row", "component_id"), "near-duplicates")
    first = stored(named.groupBy("component_id").agg(F.min("_row").alias("first")), "first-documents")
    others = stored(named.join(broadcast_within(first, F.lit(3)), "component_id").where(
        F.col("_row") > F.col("first")).select("_row"), "later-documents")
    return rows.join(others, "_row", "left_anti").dropDuplicates(["_row"]).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_benchmark(docs, read_table(spark, base_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of 1,024-token sequences, with their token ids."""
    return pack(docs, tokenizer_spec())


STAGES = [
    ("quality", keep_good_texts),
    ("line dedup", drop_known_lines),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
