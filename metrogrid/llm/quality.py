"""Text quality scores: kernel ridge regression on document statistics.

Random Fourier features approximate a Gaussian kernel over the statistics; the
normal equations of the ridge fit are summed partition by partition, and an
isotonic step turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from metrogrid.llm.tables import share_package, stored
from metrogrid.llm.words import SPACE, find_words, ngrams, pieces, text_bytes, word_hashes

# Byte classes counted in each text.
_KINDS = ("letter", "upper", "digit", "sentence mark", "symbol", "space", "line end", "high")
_KIND = np.full(256, _KINDS.index("symbol"), np.int64)
_KIND[97:123], _KIND[65:91], _KIND[48:58] = 0, 1, 2
_KIND[[ord(c) for c in ".,;:'\"()-?"]] = 3
_KIND[SPACE], _KIND[10], _KIND[128:] = 5, 6, 7

STATISTICS = len(_KINDS) + 7
#: Most labelled rows that a fit learns from, drawn by a hash of the id.
FIT_ROWS = 200_000
_FIT_TASKS = 32
_BINS = 500


def _distinct_share(rows: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Distinct values among each row's values, as a share of them."""
    keys = np.sort((rows.astype(np.uint64) << np.uint64(40)) | (values >> np.uint64(24)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    distinct = np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=n)
    return distinct / np.maximum(np.bincount(rows, minlength=n), 1)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of ``STATISTICS`` numbers for each text, whole texts counted."""
    data, bounds = text_bytes(texts)
    n, size = len(texts), np.diff(bounds)
    rows = np.repeat(np.arange(n), size)
    kinds = np.bincount(rows * len(_KINDS) + _KIND[data], minlength=n * len(_KINDS)
                        ).reshape(n, -1) / np.maximum(size, 1)[:, None]
    starts, ends, first = find_words(data, bounds)
    words, hashes = np.diff(first), word_hashes(data, starts)
    owner = np.repeat(np.arange(n), words)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])
    pairs, at = ngrams(hashes, 2), owner[:-1][owner[:-1] == owner[1:]]
    pairs = pairs[owner[:-1] == owner[1:]] if len(owner) > 1 else pairs[:0]
    some = np.maximum(words, 1)
    length = ends - starts
    mean = np.bincount(owner, length, n) / some
    spread = np.sqrt(np.maximum(np.bincount(owner, length ** 2.0, n) / some - mean ** 2, 0))
    return np.column_stack([
        kinds, np.log1p(size), np.log1p(words), np.minimum(mean, 50), np.minimum(spread, 50),
        np.bincount(owner, again, n) / some, _distinct_share(owner, hashes, n),
        _distinct_share(at, pairs * np.uint64(0x9E3779B97F4A7C15), n)])


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    levels: np.ndarray

    def kernel_features(self, stats: np.ndarray) -> np.ndarray:
        z = np.cos((stats - self.mean) / self.scale @ self.frequencies + self.phases)
        return np.column_stack([z * np.sqrt(2 / len(self.phases)), np.ones(len(z))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.kernel_features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.edges, self.levels)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The nearest non-decreasing sequence, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for v, w in zip(values, weights):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v2, w2, n2 = pools.pop()
            v1, w1, n1 = pools[-1]
            pools[-1] = [(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2]
    return np.concatenate([np.full(int(n), v) for v, _, n in pools])


def _statistics_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (p for b in batches for p in pieces(b)):
        stats = text_statistics(batch["text"])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(list(stats), pa.list_(pa.float64()))], ["doc_id", "stats"])


def fit_quality(docs: DataFrame, labels: DataFrame, features: int = 256, ridge: float = 1e-2,
                width: float = 4.0, fit_rows: int = FIT_ROWS) -> QualityModel:
    """Learn from ``labels(doc_id, label)``, 1 for good text and 0 for bad.

    Learns from ``fit_rows`` labelled documents at most, a quarter of them kept
    for the calibration.  Labels other than 0 and 1, and labels without a
    document, are left out; without any label every text scores 1.
    """
    share_package(docs.sparkSession)
    known = labels.select(F.col("doc_id").cast("long"), F.col("label").cast("double")).where(
        "label in (0, 1)").groupBy("doc_id").agg(F.avg("label").alias("label"))
    share = min(1.0, fit_rows / max(known.count(), 1))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000))
    chosen = known.where(draw < F.lit(int(share * 1_000_000)))
    stats = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where(
        draw < F.lit(int(share * 1_000_000))).mapInArrow(
        _statistics_rows, "doc_id long, stats array<double>")
    rows = stored(stats.join(chosen, "doc_id").withColumn(
        "held", F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(4)) == 0
    ).repartition(_FIT_TASKS, "doc_id"), "quality-fit")
    moments = rows.agg(*[f(F.col("stats")[i]) for f in (F.avg, F.stddev_pop)
                         for i in range(STATISTICS)]).first()
    rng = np.random.default_rng(7)
    model = QualityModel(
        mean=np.array([x or 0.0 for x in moments[:STATISTICS]]),
        scale=np.array([x or 1.0 for x in moments[STATISTICS:]]),
        frequencies=rng.normal(0, 1 / width, (STATISTICS, features)),
        phases=rng.uniform(0, 2 * np.pi, features), weights=np.zeros(features + 1),
        edges=np.array([0.0]), levels=np.array([1.0]))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            if batch.num_rows:
                z = model.kernel_features(np.stack(batch["stats"].to_numpy(zero_copy_only=False)))
                total += z.T @ np.column_stack([z, batch["label"].to_numpy()])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    sums = sum(np.frombuffer(r["sums"]).reshape(features + 1, features + 2) for r in
               rows.where("not held").mapInArrow(equations, "sums binary").collect())
    if not np.any(sums):
        return model
    model.weights = np.linalg.solve(
        sums[:, :-1] + ridge * np.eye(features + 1), sums[:, -1])

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw = model.raw(np.stack(batch["stats"].to_numpy(zero_copy_only=False)))
                at = np.clip(np.floor(raw * _BINS), -_BINS, 2 * _BINS).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(at), batch["label"]], ["bin", "label"])

    bins = sorted(rows.where("held").mapInArrow(binned, "bin long, label double").groupBy(
        "bin").agg(F.avg("label").alias("v"), F.count("*").alias("n")).collect())
    if bins:
        model.edges = np.array([(b["bin"] + 0.5) / _BINS for b in bins])
        model.levels = np.clip(isotonic([b["v"] for b in bins], [b["n"] for b in bins]), 0, 1)
    return model


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str] | None = None
                  ) -> DataFrame:
    """``docs`` (or its columns ``keep``) with ``score`` from 0 to 1.

    Null and empty texts get the score of an empty text; an input column named
    ``score`` is replaced.
    """
    share_package(docs.sparkSession)
    keep = [c for c in keep or docs.columns if c != "score"]
    source = docs.withColumn("text", F.col("text").cast("string")).select(
        *keep, *([] if "text" in keep else ["text"]))
    schema = StructType([source.schema[c] for c in keep] + [StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b)):
            score = model.score(text_statistics(batch["text"]))
            yield pa.RecordBatch.from_arrays(
                [*[batch[c] for c in keep], pa.array(score)], [*keep, "score"])

    return source.mapInArrow(run, schema)
