"""Language identification by the nearest centroid of TF-IDF n-gram vectors.

Texts become normalised vectors of weighted byte n-grams.  Each language has
several centroids, so that its registers (prose, lists, short notes) need not
share one mean.  A text takes the language of the centroid with the greatest
cosine, and counts as unlike all of them when it lies further away than nearly
every text that the language was learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from metrogrid.llm.tables import share_package
from metrogrid.llm.words import pieces, text_bytes

#: Language of texts without a letter.
UNKNOWN = "und"
#: Most texts of one language that its centroids are clustered from.
FIT_TEXTS = 2_000
CENTROIDS = 4
#: A language's distance limit: so many times the distance to the nearest centroid
#: that holds this share of the texts it was learned from.
MARGIN, WITHIN = 1.5, 0.99

_LENGTHS = (2, 3, 4)
_BUCKETS = 1 << 12
_ROWS = 256

# Bytes of letters keep their value; every other ASCII byte is a space.
_CODE = np.full(256, 32, np.uint32)
_CODE[97:123], _CODE[128:] = np.arange(97, 123), np.arange(128, 256)


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """How often each bucket of n-grams occurs, one row for each text."""
    data, bounds = text_bytes(texts)
    n, codes = len(texts), _CODE[data]
    rows = np.repeat(np.arange(n, dtype=np.int64) * _BUCKETS, np.diff(bounds))
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(data))
    out = np.zeros(n * _BUCKETS, np.int64)
    gram = codes
    for length in range(2, max(_LENGTHS) + 1):
        gram = gram[:-1] * np.uint32(0x01000193) + codes[length - 1:]
        if length in _LENGTHS:
            whole = left[:len(gram)] >= length
            bucket = (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - 12)
            out += np.bincount(rows[:len(gram)][whole] + bucket[whole], minlength=len(out))
    return out.reshape(n, _BUCKETS)


def _normal(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return (vectors / np.where(length > 0, length, 1)).astype(np.float32)


def _slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Runs of rows whose counts fit in a few megabytes."""
    for piece in (p for b in batches for p in pieces(b, text)):
        for at in range(0, piece.num_rows, _ROWS):
            yield piece.slice(at, _ROWS)


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """``k`` unit centroids of unit vectors (fewer for fewer vectors): far-apart
    starts, then rounds of assignment by cosine and new means."""
    chosen = [int(np.argmax(vectors @ vectors.mean(axis=0)))]
    nearest = vectors @ vectors[chosen[0]]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    centres = vectors[chosen]
    for _ in range(rounds):
        own = np.argmax(vectors @ centres.T, axis=1)
        sums = np.stack([vectors[own == i].sum(axis=0) for i in range(len(centres))])
        centres = _normal(sums[np.bincount(own, minlength=len(centres)) > 0])
    return centres


@dataclass
class LanguageModel:
    """Inverse document frequencies, and the centroids with their languages and
    the least cosine that counts as near."""

    weights: np.ndarray
    languages: list[str]
    centres: np.ndarray
    limits: np.ndarray

    def vectors(self, texts: pa.Array) -> np.ndarray:
        return _normal(np.sqrt(ngram_counts(texts)) * self.weights)


def _prepared(text: str = "text") -> Column:
    """Lower case, with a space at both ends so that word ends show."""
    return F.concat(F.lit(" "), F.lower(F.col(text).cast("string")), F.lit(" "))


def has_letter(text: str = "text") -> Column:
    return F.coalesce(F.col(text).cast("string").rlike(r"\p{L}"), F.lit(False))


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, held = 0, np.zeros(_BUCKETS, np.int64)
    for batch in _slices(batches):
        total += batch.num_rows
        held += (ngram_counts(batch["text"]) > 0).sum(axis=0)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.arange(-1, _BUCKETS)), pa.array(np.append(total, held))], ["bucket", "docs"])


def fit_languages(docs: DataFrame, centroids: int = CENTROIDS, fit_texts: int = FIT_TEXTS
                  ) -> LanguageModel:
    """Learn from ``docs(text, lang)``.

    Document frequencies cover all rows that have a language and a letter.  The
    centroids of a language come from ``fit_texts`` of its different texts at
    most, drawn by a hash of the text.  The model holds every language, so
    ``lang`` must be a vocabulary, not free text.
    """
    share_package(docs.sparkSession)
    known = docs.where(F.col("lang").isNotNull() & has_letter()).select(
        F.col("lang").cast("string"), _prepared().alias("text"))
    docs_with = dict(known.select("text").mapInArrow(_document_counts, "bucket long, docs long")
                     .groupBy("bucket").agg(F.sum("docs")).collect())
    held = np.array([docs_with.get(i, 0) for i in range(-1, _BUCKETS)], float)
    model = LanguageModel(np.log((1 + held[0]) / (1 + held[1:])) + 1e-3, [],
                          np.zeros((0, _BUCKETS), np.float32), np.zeros(0))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return model

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple] = set()
        for batch in _slices(batches):
            keys = list(zip(batch["lang"].to_pylist(), batch["key"].to_pylist()))
            new = [i for i, k in enumerate(keys) if k not in seen and not seen.add(k)]
            batch = batch.take(pa.array(new, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch["lang"], batch["key"],
                 pa.array([v.tobytes() for v in model.vectors(batch["text"])], pa.binary())],
                ["lang", "key", "vector"])

    def centres(rows: pd.DataFrame) -> pd.DataFrame:
        vectors = np.stack([np.frombuffer(v, np.float32) for v in rows.sort_values("key")["vector"]])
        found = cluster(vectors, centroids)
        # One limit for the language: a centroid of few texts has no spread to judge by.
        limit = 1 - MARGIN * np.quantile(1 - (vectors @ found.T).max(axis=1), WITHIN)
        return pd.DataFrame({"lang": rows["lang"].iloc[0], "part": range(len(found)),
                             "limit": limit, "centre": [c.tobytes() for c in found]})

    share = F.create_map(*[F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, fit_texts / n))])
    drawn = known.withColumn("key", F.xxhash64("text")).where(
        F.pmod("key", F.lit(1_000_000)) < F.element_at(share, F.col("lang")) * 1_000_000)
    rows = drawn.mapInArrow(sample, "lang string, key long, vector binary").dropDuplicates(
        ["lang", "key"]).groupBy("lang").applyInPandas(
        centres, "lang string, part int, limit double, centre binary").orderBy("lang", "part").collect()
    model.languages = [r["lang"] for r in rows]
    model.limits = np.array([r["limit"] for r in rows])
    model.centres = np.stack([np.frombuffer(r["centre"], np.float32) for r in rows])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with ``lang_pred``, its cosine ``score``
    from 0 to 1, and ``near``: whether the text lies within the language's limit.

    Whole texts are read.  Null texts and texts without a letter are ``und`` with
    score 0 and not near, as is every text if nothing was learned.  Equal cosines
    go to the language that sorts first.  Repeated rows get equal results; other
    columns are ignored, and columns of ``keep`` named like the new ones replaced.
    """
    share_package(docs.sparkSession)
    keep = [c for c in keep if c not in ("lang_pred", "score", "near")]
    source = docs.select(*keep, F.when(has_letter(), _prepared()).alias("_text"))
    schema = StructType([source.schema[c] for c in keep] + [
        StructField("lang_pred", StringType()), StructField("score", DoubleType()),
        StructField("near", BooleanType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches, "_text"):
            score, best = np.zeros(batch.num_rows), np.zeros(batch.num_rows, int)
            found = batch["_text"].is_valid().to_numpy(zero_copy_only=False) & bool(model.languages)
            if found.any():
                cosines = model.vectors(batch["_text"]) @ model.centres.T
                best, score = cosines.argmax(axis=1), np.clip(cosines.max(axis=1), 0, 1)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in keep),
                 pa.array([model.languages[i] if f else UNKNOWN for i, f in zip(best, found)], pa.string()),
                 pa.array(np.where(found, score, 0.0).astype(float)),
                 pa.array(found & (score >= (model.limits[best] if model.languages else 1)))],
                schema.names)

    return source.mapInArrow(run, schema)
