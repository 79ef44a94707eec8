"""Groups of texts whose word shingles overlap, found exactly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogrid.llm.signature_tree import links
from metrogrid.llm.tables import broadcast_within, share_package, stored
from metrogrid.llm.words import find_words, mix, ngrams, pieces, text_bytes, word_hashes
from metrogrid.operators.graph import connected_components

#: Shingles compared in one task, in either of its two blocks.
BLOCK = 2_000_000
#: Stands for the frequency of a shingle whose rows lie in several tasks.
_EVERYWHERE = 2**31 - 1


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct shingles, A-Z taken as a-z."""
    data, bounds = text_bytes(texts)
    starts, _, first = find_words(data, bounds)
    hashes = word_hashes(data, starts, lower=True)
    grams, out = mix(ngrams(hashes, words)), []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(grams[a:b - words + 1]))
        else:
            out.append(mix(ngrams(hashes[a:b], b - a)) if b > a else np.zeros(0, np.uint64))
    return out


def _set_key(values: np.ndarray) -> int | None:
    """Names a set by its values; an empty set has no name."""
    if not len(values):
        return None
    total = mix(values * np.uint64(0x9E3779B97F4A7C15)).sum(dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(values))], np.uint64)).view(np.int64)[0])


def _least(size: int, percent: int) -> int:
    """Smallest set that can be similar to one of ``size``."""
    return -(-percent * size // 100)


def _names(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b)):
            sets = shingle_sets(batch["text"], words)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_key(s) for s in sets], pa.int64())],
                ["doc_id", "n_shingles", "key"])
    return run


def _prefixes(words: int, percent: int):
    """The smallest shingles of each set: so many that similar sets have at least
    a tenth of the smaller one in common among them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b)):
            parts, keys, sizes = [], [], []
            for s in shingle_sets(batch["text"], words):
                if len(s):
                    parts.append(s[:len(s) - _least(len(s), percent) + -(-len(s) // 10)])
                    keys.append(_set_key(s))
                    sizes.append(len(s))
            n = [len(p) for p in parts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(parts or [np.zeros(0, np.uint64)]).view(np.int64)),
                 pa.array(np.repeat(np.array(keys, np.int64), n)),
                 pa.array(np.repeat(np.array(sizes, np.int32), n))], ["shingle", "key", "size"])
    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of shingles that several sets have, from rows sorted by shingle and set,
    with the number of these sets.

    A shingle at either end of a partition may go on in the next, and a very
    long run isn't held in memory: both count as being everywhere.
    """
    names = ["shingle", "key", "size"]
    held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)]
    edge: int | None = None

    def found(cols: list[np.ndarray], last: bool) -> pa.RecordBatch:
        new = np.ones(len(cols[0]), bool)
        new[1:] = cols[0][1:] != cols[0][:-1]
        at = np.flatnonzero(new)
        length = np.diff(np.append(at, len(new)))
        number = np.where(cols[0][at] == edge, _EVERYWHERE, length)
        if last and len(number):
            number[-1] = _EVERYWHERE
        number = np.repeat(number, length)
        keep = number > 1
        return pa.RecordBatch.from_arrays(
            [*[pa.array(c[keep]) for c in cols], pa.array(number[keep].astype(np.int32))],
            [*names, "sets"])

    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [np.concatenate((h, batch[n].to_numpy())) for h, n in zip(held, names)]
        once = np.ones(len(cols[0]), bool)
        once[1:] = (cols[0][1:] != cols[0][:-1]) | (cols[1][1:] != cols[1][:-1])
        cols = [c[once] for c in cols]
        edge = cols[0][0] if edge is None else edge
        tail = int(np.searchsorted(cols[0], cols[0][-1]))
        if len(cols[0]) - tail > 200_000:
            # The rows before the long run end here; its own go out at once.
            yield found([c[:tail] for c in cols], False)
            edge, cols, tail = cols[0][-1], [c[tail:] for c in cols], 0
        if cols[0][-1] == edge:
            # All but one row, which the next batch needs to drop repeats.
            tail = max(tail, len(cols[0]) - 1)
        yield found([c[:tail] for c in cols], False)
        held = [c[tail:] for c in cols]
    yield found(held, True)


def candidate_groups(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """``key, size, part`` of all sets that could be similar to another; similar
    sets are in the same part."""
    rows = stored(texts.mapInArrow(
        _prefixes(words, percent), "shingle long, key long, size int").repartitionByRange(
        "shingle", "key").sortWithinPartitions("shingle", "key").mapInArrow(
        _shared, "shingle long, key long, size int, sets int"), "shared-shingles")
    # As many of a set's shared shingles as it has in common with any similar
    # set, less one, can be left out: the most frequent ones.
    least = F.ceil(F.ceil(F.col("size") * percent / 100) / 10).cast("int")
    rare = rows.groupBy("key", "size").agg(
        F.array_sort(F.collect_set(F.struct("sets", "shingle"))).alias("shingles")
    ).withColumn("least", least).where(F.size("shingles") >= F.col("least")).select(
        "key", "size", F.explode(F.slice(
            "shingles", F.lit(1), F.size("shingles") - F.col("least") + 1)).alias("s")).select(
        "key", "size", F.col("s.shingle").alias("shingle"))
    rare = stored(rare, "rare-shingles")
    first = rare.groupBy("shingle").agg(F.min("key").alias("src"), F.max("key").alias("last")
                                        ).where("src < last")
    edges = rare.join(first, "shingle").where("key > src").select(
        "src", F.col("key").alias("dst")).distinct()
    edges = stored(edges, "candidate-edges")
    linked = edges.select(F.col("src").alias("key")).union(edges.select("dst")).distinct()
    parts = connected_components(linked, edges, "key").withColumnRenamed("component", "part")
    return rare.select("key", "size").distinct().join(parts, "key")


def similar_pairs(texts: DataFrame, names: DataFrame, words: int, percent: int) -> DataFrame:
    """``src, dst``: pairs of set keys that connect all similar sets."""
    groups = stored(candidate_groups(texts, words, percent), "candidate-groups")
    # Sets of a small part meet in one block.  A large part is cut by size, in
    # steps as wide as the sizes of similar sets, and then by key.
    step = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100.0 / percent))).cast("int")
    weights = groups.groupBy("part").agg(F.sum("size").alias("weight"))
    total = groups.agg(F.sum("size")).first()[0] or 0
    bins = total // BLOCK + 1
    placed = groups.join(weights, "part").withColumn("large", F.col("weight") > BLOCK).select(
        "key", F.when(F.col("large"), F.col("part")).otherwise(
            F.pmod(F.xxhash64("part"), F.lit(bins))).alias("unit"), "part", "large", "size",
        F.when(F.col("large"), step).otherwise(0).alias("step"))
    blocks = placed.where("large").groupBy("unit", "step").agg(
        F.ceil(F.sum("size") / BLOCK).cast("int").alias("blocks"))
    mine, other = blocks.alias("a"), blocks.alias("b")
    meet = mine.join(other, (F.col("a.unit") == F.col("b.unit")) & (
        F.col("b.step") - F.col("a.step")).between(0, 1)).select(
        F.col("a.unit").alias("unit"), F.col("a.step").alias("s1"), F.col("b.step").alias("s2"),
        F.explode(F.sequence(F.lit(0), F.col("a.blocks") - 1)).alias("b1"), F.col("b.blocks").alias("n")
    ).select("*", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("b2")).where(
        "s1 < s2 or b1 <= b2").select(
        "unit", F.struct("s1", "b1", "s2", "b2").alias("task"),
        F.explode(F.array_distinct(F.array(
            F.struct(F.col("s1").alias("step"), F.col("b1").alias("block")),
            F.struct(F.col("s2").alias("step"), F.col("b2").alias("block"))))).alias("side"))
    large = placed.where("large").join(blocks, ["unit", "step"]).withColumn(
        "block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")).alias("p").join(
        meet.alias("m"), (F.col("p.unit") == F.col("m.unit")) & (F.col("p.step") == F.col("m.side.step"))
        & (F.col("p.block") == F.col("m.side.block"))).select("key", "part", F.xxhash64(
            "p.unit", "m.task").alias("task"))
    tasks = large.unionByName(placed.where("not large").select(
        "key", "part", F.xxhash64("unit", F.lit("small")).alias("task")))
    # One document stands for each set.
    chosen = names.join(tasks.groupBy("key").agg(
        F.collect_list(F.struct("part", "task")).alias("tasks")), "key").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.any_value("tasks").alias("tasks"))
    chosen = stored(chosen, "candidate-documents")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for b in batches for p in pieces(b)):
            found = shingle_sets(batch["text"], words)
            # An id with several texts brings them all here.
            right = [_set_key(s) == k for s, k in zip(found, batch["key"].to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["tasks"], pa.array([s.tobytes() for s in found], pa.binary())],
                ["key", "tasks", "shingles"]).filter(pa.array(right, pa.bool_()))

    kinds = "key long, tasks array<struct<part:long,task:long>>, shingles binary"
    ready = texts.join(broadcast_within(chosen, F.size("tasks") * 2 + 4), "doc_id").select(
        "key", "text", "tasks").mapInArrow(sets, kinds).select(
        "key", "shingles", F.inline("tasks"))

    def connect(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        keys, part = table["key"].to_numpy(), table["part"].to_numpy()
        values = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), len(part)]
        pairs = [(keys[a + i], keys[a + j]) for a, b in zip(cuts[:-1], cuts[1:])
                 for i, j in links(values[a:b], percent)]
        return pa.table({n: pa.array([p[i] for p in pairs], pa.int64())
                         for i, n in enumerate(("src", "dst"))})

    return ready.groupBy("task").applyInArrow(connect, "src long, dst long")


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every document.

    Two documents are linked when the common shingles of ``words`` words are
    ``percent`` of all of theirs or more; the component is the smallest id
    reached by links.  Equal sets are one set from the start.  Sets that can be
    similar share many of their smallest shingles; they are grouped by the
    rarest of these, and each group is joined with a tree of signatures.  All
    steps are exact, but for equal 64-bit hashes.

    A text of fewer words is one shingle.  Texts without words and null texts
    have no shingles and no links.  Documents with a null id are linked with
    nothing; rows repeated exactly get equal results; extra columns are ignored.
    """
    share_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    names = stored(texts.mapInArrow(
        _names(words), "doc_id long, n_shingles long, key long"), "shingle-sets")
    known = texts.where("doc_id is not null")
    pairs = stored(similar_pairs(known, names.where("doc_id is not null and key is not null"),
                                 words, percent), "similar-sets")
    sets = names.where("doc_id is not null and key is not null").groupBy("key").agg(
        F.min("doc_id").alias("first"))
    groups = connected_components(
        pairs.select(F.col("src").alias("key")).union(pairs.select("dst")).distinct(), pairs, "key")
    labelled = sets.join(groups, "key", "left").withColumn("component", F.coalesce("component", "key"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("smallest"))
    named = labelled.join(smallest, "component").select("key", "smallest")
    return names.join(named, "key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(
            "smallest", "doc_id")).alias("component_id"))
