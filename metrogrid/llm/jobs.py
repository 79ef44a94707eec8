"""The corpus operators applied to the tables of a folder.

Each function takes a session and the folder that holds ``documents.parquet``
and the other tables, and returns one result table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogrid.llm.decontamination import benchmark_copies
from metrogrid.llm.filter_audit import failure_cells, filter_steps
from metrogrid.llm.knn_join import top_inner_products
from metrogrid.llm.language_id import fit_languages, identify_languages
from metrogrid.llm.license_scan import license_report
from metrogrid.llm.line_dedup import drop_repeated_lines
from metrogrid.llm.packing import pack
from metrogrid.llm.passages import drop_repeated_passages
from metrogrid.llm.quality import fit_quality, score_quality
from metrogrid.llm.secret_scan import secret_spans
from metrogrid.llm.sharding import ring_shards
from metrogrid.llm.similar_texts import similar_groups
from metrogrid.llm.token_alignment import align_tokens
from metrogrid.sources.tables import read_table

SHARDS = 8
#: Scores from here on count as good text.
GOOD = 0.7
#: Tokenizer files in the folder named by the environment variable TOKENIZER_DIR.
TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def shard_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents on a ring of eight shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = ring_shards(docs, ["doc_id", "text_crc32"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_copies_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that contain benchmark items, word for word or with other numbers,
    names and units."""
    return benchmark_copies(read_table(spark, base_dir, "documents"),
                            read_table(spark, base_dir, "benchmark"))


def held_out() -> Column:
    """A quarter of the documents that no quality label is learned from."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2


def quality_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "labels").where(~held_out()).select(
        "doc_id", F.col("quality").alias("label"))


def quality_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels that aren't held out."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, quality_labels(spark, base_dir))
    return score_quality(docs, model, ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"))


def unrepeated_passages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without passages of 50 words and more that
    documents of smaller ids have too."""
    return drop_repeated_passages(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def similar_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share 80% of their five-word shingles."""
    return similar_groups(read_table(spark, base_dir, "documents"))


def _span_text(spans: Column) -> Column:
    """``kind:start:end`` of spans by start and then kind, comma-joined."""
    kinds = F.array(*[F.lit(k) for k in ("assign", "access", "hex", "novel")])
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("a"), F.array_position(kinds, s["kind"]).alias("b"),
        s["end"].alias("c"), s["kind"].alias("d"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(
        ":", s["d"], s["a"].cast("string"), s["c"].cast("string"))), ",")


def secret_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and all spans."""
    found = secret_spans(read_table(spark, base_dir, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] != "novel")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(_span_text(base), 256).alias("base_sha256"), _span_text(F.col("spans")).alias("spans"))


def tokenizer_spec() -> str:
    """The tokenizer's JSON text, read here and sent to the tasks."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        return f.read()


def packed_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents cut into sequences of 1,024 tokens, one row for each piece."""
    return pack(read_table(spark, base_dir, "documents"), tokenizer_spec()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def unrepeated_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the runs of lines that stand in earlier places."""
    return drop_repeated_lines(read_table(spark, base_dir, "documents"))


def license_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_report(read_table(spark, base_dir, "documents"))


def nearest_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector, by inner product of vectors
    in steps of 1/64."""
    vectors = read_table(spark, base_dir, "embeddings")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x)
                       | (F.abs(x) == float("inf")))
    ready = vectors.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", steps.alias("vector"))
    return top_inner_products(ready, ready.where(F.col("vec_id") % 20 == 0), k=20)


def language_id_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the languages that four fifths
    of them carry; ``near`` is false for texts unlike any learned one."""
    held = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang", held.alias("held_out"))
    model = fit_languages(docs.where(~F.coalesce("held_out", F.lit(False))))
    return identify_languages(docs, model, ["doc_id", "held_out"])


def filter_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five text filters remove from each language, in every order of them."""
    return filter_steps(failure_cells(read_table(spark, base_dir, "documents"),
                                      read_table(spark, base_dir, "labels")))


def token_alignment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which tokens of two tokenizers stand for the same text in each document, and
    how many documents share those links."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], PIECES), "rb") as f:
        model = f.read()
    return align_tokens(read_table(spark, base_dir, "documents"), tokenizer_spec(), model)[0]
