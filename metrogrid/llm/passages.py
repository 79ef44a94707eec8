"""Long passages that repeat across documents, removed from the later ones."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogrid.llm.tables import share_package, stored
from metrogrid.llm.words import (find_words, mix, ngrams, pieces, text_bytes, window_rows,
                                 word_hashes)


def sliding_min(values: np.ndarray, n: int) -> np.ndarray:
    """The least of every ``n`` consecutive values, by doubling the length."""
    out, length = values, 1
    while length < n:
        step = min(length, n - length)
        out = np.minimum(out[:len(out) - step], out[step:])
        length += step
    return out


def _windows(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first word, mark and hash of every window of ``length`` words.

    The mark is the least hash of the half-length windows inside: equal windows
    have equal marks, and neighbouring windows mostly share theirs.
    """
    data, bounds = text_bytes(texts)
    starts, _, first = find_words(data, bounds)
    hashes = word_hashes(data, starts)
    at, rows = window_rows(first, length)
    if not len(at):
        return rows, at, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    half = length // 2
    marks = sliding_min(mix(ngrams(hashes, half)), length - half + 1)
    return rows, at - first[rows], marks[at], mix(ngrams(hashes, length)[at])


def _marks(length: int):
    """Distinct neighbouring marks of each document, and a hash of its words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b)):
            rows, at, marks, _ = _windows(batch["text"], length)
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:] != rows[:-1]) | (marks[1:] != marks[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows[new])), pa.array(marks[new].view(np.int64))],
                ["doc_id", "mark"])
    return run


def _whole(length: int):
    """A hash of all words of each document that has a window."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = [], []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                words = (text.as_py() or "").encode().split()
                if len(words) >= length:
                    ids.append(doc)
                    keys.append(hashlib.blake2b(b" ".join(words), digest_size=16).digest())
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], ["doc_id", "words"])
    return run


def _extended(length: int):
    """Whole windows around the marks of each document that others have too."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b)):
            rows, at, marks, hashes = _windows(batch["text"], length)
            cuts, keep = np.searchsorted(rows, np.arange(batch.num_rows + 1)), np.zeros(len(rows), bool)
            for i, shared in enumerate(batch["marks"]):
                here = slice(cuts[i], cuts[i + 1])
                known = shared.values.to_numpy(zero_copy_only=False).view(np.uint64)
                keep[here] = np.isin(marks[here], known)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows[keep])), pa.array(at[keep].astype(np.int32)),
                 pa.array(hashes[keep].view(np.int64))], ["doc_id", "start", "hash"])
    return run


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id`` and ``starts``: its windows of ``length`` words that a smaller id
    has too.  An exact copy has the single start -1, for all of them."""
    share_package(docs.sparkSession)
    texts = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long"), F.col("text").cast("string"))
    whole = stored(texts.mapInArrow(_whole(length), "doc_id long, words binary"), "whole-texts")
    copies = whole.join(whole.groupBy("words").agg(F.min("doc_id").alias("first")), "words"
                        ).where("doc_id > first").select("doc_id").distinct()
    marks = stored(texts.mapInArrow(_marks(length), "doc_id long, mark long"), "passage-marks")
    # Stored, so that adaptive execution can split the join at a very common mark.
    shared = stored(marks.groupBy("mark").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")
                                              ).where("a < b").select("mark"), "common-marks")
    # The first copy speaks for all copies of a text.
    by_doc = stored(marks.join(shared, "mark").groupBy("doc_id").agg(
        F.collect_set("mark").alias("marks")).join(copies, "doc_id", "left_anti"), "shared-marks")
    windows = texts.join(by_doc, "doc_id").select(
        "doc_id", "text", "marks").mapInArrow(
        _extended(length), "doc_id long, start int, hash long")
    windows = stored(windows, "passage-windows")
    first = stored(windows.groupBy("hash").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last"), "first-windows")
    later = windows.join(first, "hash").where("doc_id > first").groupBy("doc_id").agg(
        F.collect_set("start").alias("starts"))
    return later.unionByName(copies.select("doc_id", F.array(F.lit(-1)).alias("starts")))


def drop_repeated_passages(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, kept``: each document's words, joined by one
    space, without those in a window of ``length`` words that a document of a
    smaller id has too.

    Works by levels.  One window of half the length is chosen inside each full
    window; those that repeat across documents, and no others, are extended to
    twice that length and compared again.  A longer passage is covered by its
    windows, so the search ends at the level asked for.

    Words are runs without ASCII white space.  Windows are judged on the input.
    Null and empty texts have no words; a null id is compared with nothing;
    rows that share an id aren't compared with each other and lose the same
    places; extra columns are ignored.
    """
    gone = stored(repeated_windows(docs, length), "repeated-passages")
    found = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(
        gone, "doc_id", "left").select(
        "doc_id", "text", "starts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b)):
            total, removed, kept = [], [], []
            for text, starts in zip(batch["text"], batch["starts"]):
                words = (text.as_py() or "").encode().split()
                total.append(len(words))
                if starts.is_valid:
                    at = starts.values.to_numpy(zero_copy_only=False)
                    change = np.zeros(len(words) + length + 1, np.int64)
                    at = at[at + length <= len(words)]
                    np.add.at(change, at[at >= 0], 1)
                    np.add.at(change, at[at >= 0] + length, -1)
                    cover = np.cumsum(change)[:len(words)] > 0
                    words = [] if len(at) and at.min() < 0 else [
                        words[i] for i in np.flatnonzero(~cover)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return found.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")
