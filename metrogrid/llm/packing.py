"""Concatenate-and-cut packing of tokenised documents into fixed sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metrogrid.llm.byte_tokens import byte_tokenizer
from metrogrid.llm.tables import share_package, stored
from metrogrid.llm.words import pieces


def _id_type(spec: str) -> np.dtype:
    """The narrower type that holds every id; it halves the table between the passes."""
    return np.dtype("<u2" if Tokenizer.from_str(spec).get_vocab_size() <= 1 << 16 else "<u4")


def tokenized(docs: DataFrame, spec: str, end_id: int) -> DataFrame:
    """``doc_id``, its ``ids``, their number ``tokens``, and the place of the first
    one among the ids of its partition: ``part`` and ``part_start``."""
    kind = _id_type(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, tokenizer = TaskContext.get().partitionId(), 0, byte_tokenizer(spec)
        for batch in (p for b in batches for p in pieces(b)):
            ids = [np.array([*tokenizer.ids(t or ""), end_id], kind).tobytes()
                   for t in batch["text"].to_pylist()]
            sizes = np.array([len(x) // kind.itemsize for x in ids], np.int64)
            starts = at + np.cumsum(sizes) - sizes
            at += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.full(len(ids), part, np.int32)),
                 pa.array(starts), pa.array(sizes), pa.array(ids, pa.binary())],
                ["doc_id", "part", "part_start", "tokens", "ids"])

    share_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, part int, part_start long, tokens long, ids binary")


def _cut(length: int, kind: np.dtype):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for doc, first, ids in zip(*(batch[c].to_pylist() for c in ("doc_id", "at", "ids"))):
                ids = np.frombuffer(ids, kind).astype("<u4").tobytes()
                total, start = len(ids) // 4, 0
                while start < total:
                    offset = (first + start) % length
                    n = min(length - offset, total - start)
                    rows.append((doc, start, n, ids[4 * start:4 * (start + n)], total,
                                 (first + start) // length, offset))
                    start += n
            cols = list(zip(*rows)) or [()] * 7
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(cols, kinds)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

    return run


def pack(docs: DataFrame, tokenizer_spec: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Cut the concatenated token ids of all documents into ``length``-token sequences.

    ``tokenizer_spec`` is the JSON text of a byte-level BPE tokenizer; ``end_id``
    follows each document.  One row for each piece of a document in a sequence:
    ``doc_id, start, length, ids`` (little-endian 32-bit)``, doc_tokens,
    sequence_id, offset``.  Only the last sequence can be short.

    The first pass writes each partition's ids with offsets inside it; prefix
    sums over the partitions' totals then place every document, so no text or
    id is shuffled.  A null or empty text is its end id alone; null, repeated
    and extra columns change nothing else; an empty table gives no rows.
    """
    ids = stored(tokenized(docs, tokenizer_spec, end_id), "token-ids")
    totals = ids.groupBy("part").agg(
        F.sum("tokens").alias("n"))
    # One row for each partition of the input: few enough for one window.
    before = totals.select("part", F.coalesce(F.sum("n").over(
        Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    ).alias("before"))
    placed = ids.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("at"), "ids")
    return placed.mapInArrow(
        _cut(length, _id_type(tokenizer_spec)),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
