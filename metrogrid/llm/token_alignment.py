"""Which tokens of two tokenizers stand for the same text, and how widely.

Both tokenizers cut a text into byte ranges.  Places where both cut divide it
into groups, and the tokens in a group are linked.  An inverted index holds, for
each linked pair of token ids and each block of documents, a compressed bitmap
of the documents with that pair.  Its bits count the pair's documents; further
planes of bits hold how often each document links the pair, so that the index
can hand every pair's count back to its documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogrid.llm.byte_tokens import byte_tokenizer
from metrogrid.llm.tables import share_package, stored
from metrogrid.llm.words import pieces

#: A block ends at this many documents, or links of a document and a pair.
BLOCK_DOCUMENTS = 4096
BLOCK_LINKS = 1 << 21
_TEXT = 1 << 19

_ENTRY = np.dtype([("word", "<u2"), ("bits", "<u2")])
_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


class Side:
    """One tokenizer: ids of a text, and the bytes of each id."""

    def __init__(self, encode: Callable[[str], list[int]], pieces_by_id: dict[int, bytes]):
        self.encode, self.bytes_of = encode, pieces_by_id
        size = max(pieces_by_id) + 1
        self.length = np.array([len(pieces_by_id.get(i, b"")) for i in range(size)], np.int64)
        # What stands before and after an id in the text of its group.
        self.more = np.array([f"{i}," for i in range(size)], object)
        self.last = np.array([str(i) for i in range(size)], object)


def byte_side(spec: str) -> Side:
    """A byte-level BPE tokenizer from its JSON text; the text gets a space in front."""
    tokenizer = byte_tokenizer(spec, True)
    return Side(lambda text: tokenizer.ids(" " + text), tokenizer.pieces)


def piece_side(model: bytes) -> Side:
    """A sentencepiece model, which puts the space in front itself."""
    tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = {i: tokenizer.id_to_piece(i) for i in range(tokenizer.get_piece_size())}
    return Side(tokenizer.encode, {
        i: bytes([int(name[3:5], 16)]) if tokenizer.is_byte(i) else name.replace("▁", " ").encode()
        for i, name in names.items()})


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct values, and how often each occurs."""
    keys = np.sort(keys)
    new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[new], np.diff(np.append(new, len(keys)))


def group_pairs(a: np.ndarray, group_a: np.ndarray, b: np.ndarray, group_b: np.ndarray, groups: int
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, pair and number of links for the different ids that share a group.

    A pair is ``a << 32 | b``.  Repeated ids in a group are counted first, so a
    long run of one token costs one pair.
    """
    (a, n_a), (b, n_b) = (_distinct(g << 32 | x) for x, g in ((a, group_a), (b, group_b)))
    start = np.searchsorted(b, np.arange(groups + 1) << 32)
    with_b = np.diff(start)[a >> 32]
    left = np.repeat(np.arange(len(a)), with_b)
    right = np.arange(len(left)) - np.repeat(np.cumsum(with_b) - with_b, with_b) + start[a >> 32][left]
    low = (1 << 32) - 1
    return a[left] >> 32, (a[left] & low) << 32 | b[right] & low, n_a[left] * n_b[right]


def align(texts: list[str | None], one: Side, two: Side) -> tuple[dict[str, list], tuple]:
    """Counts and groups of each text, and its linked pairs as arrays of row, pair
    and number of links."""
    ids, rows = ([], []), []
    for row, text in enumerate(texts):
        if text:
            whole = b" " + text.encode()
            found = [side.encode(text) for side in (one, two)]
            if all(b"".join(map(side.bytes_of.__getitem__, f)) == whole
                   for side, f in zip((one, two), found)):
                rows.append(row)
                for to, f in zip(ids, found):
                    to.append(np.array(f, np.int64))
    out = {c: np.zeros(len(texts), np.int64) for c in _COUNTS}
    digests = [""] * len(texts)
    if not rows:
        return out | {"groups_sha256": digests}, (np.zeros(0, np.int64),) * 3
    for name, found in zip(("n_a", "n_b"), ids):
        out[name][rows] = [len(x) for x in found]
    (a, b), kept = map(np.concatenate, ids), np.array(rows)
    end_a, end_b = np.cumsum(one.length[a]), np.cumsum(two.length[b])
    # Texts end for both sides at once, so no group spans two of them.
    cuts = np.intersect1d(end_a, end_b, assume_unique=True)
    group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
    row_of = np.repeat(kept, out["n_a"][kept])[np.searchsorted(end_a, cuts)]
    out["n_groups"] += np.bincount(row_of, minlength=len(texts))
    in_a, in_b = np.bincount(group_a), np.bincount(group_b)
    np.add.at(out["n_links"], row_of, in_a * in_b)

    last_a = np.append(group_a[1:] != group_a[:-1], True)
    last_b = np.append(group_b[1:] != group_b[:-1], True)
    shown = np.empty(len(a) + len(b), object)
    shown[np.arange(len(a)) + np.cumsum(in_b)[group_a] - in_b[group_a]] = np.where(
        last_a, one.last[a] + "|", one.more[a])
    shown[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = np.where(
        last_b, two.last[b] + ";", two.more[b])
    at = 0
    for row in rows:
        to = at + out["n_a"][row] + out["n_b"][row]
        digests[row] = hashlib.sha256("".join(shown[at:to])[:-1].encode()).hexdigest()
        at = to
    group, pair, links = group_pairs(a, group_a, b, group_b, len(cuts))
    return out | {"groups_sha256": digests}, (row_of[group], pair, links)


def _merged(slots: np.ndarray, pairs: np.ndarray, links: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One entry for each document and pair, by pair and then document."""
    order = np.lexsort((slots, pairs))
    slots, pairs, links = slots[order], pairs[order], links[order]
    new = np.flatnonzero(np.append(True, (slots[1:] != slots[:-1]) | (pairs[1:] != pairs[:-1])))
    return slots[new], pairs[new], np.add.reduceat(links, new)


def bitmaps(slots: np.ndarray, pairs: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
    """``a, b, docs, planes`` for each pair of a block.

    Plane k holds the documents whose number of links has bit k.  A plane keeps
    its 16-bit words that aren't zero, each with the plane's and its own number.
    ``docs`` counts the bits of the planes' union.
    """
    distinct, of = np.unique(pairs, return_inverse=True)

    def words(chosen: np.ndarray, plane: int) -> tuple[np.ndarray, np.ndarray]:
        key = of[chosen] << 16 | plane << 8 | slots[chosen] >> 4
        new = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        return key[new], np.bitwise_or.reduceat(1 << (slots[chosen] & 15), new)

    key, bits = words(np.arange(len(slots)), 0)
    docs = np.bincount(key >> 16, np.bitwise_count(bits)).astype(np.int32)
    planes = [words(chosen, k) for k in range(int(links.max()).bit_length())
              if len(chosen := np.flatnonzero(links >> k & 1))]
    key, bits = (np.concatenate(x) for x in zip(*planes))
    order = np.argsort(key)
    entries = np.empty(len(key), _ENTRY)
    entries["word"], entries["bits"] = key[order] & 0xFFFF, bits[order]
    ends = np.append(0, np.cumsum(np.bincount(key >> 16))) * _ENTRY.itemsize
    packed = pa.Array.from_buffers(pa.binary(), len(distinct), [
        None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(entries.tobytes())])
    return pa.RecordBatch.from_arrays(
        [pa.array((distinct >> 32).astype(np.int32)), pa.array(distinct.astype(np.int32)),
         pa.array(docs), packed], ["a", "b", "docs", "planes"])


def _indexed(spec: str, model: bytes):
    """Rows of documents, and rows of the index without a slot, block by block."""
    schema = pa.schema([("block", pa.int64()), ("slot", pa.int32()), ("doc_id", pa.int64()),
                        *((c, pa.int64()) for c in _COUNTS), ("groups_sha256", pa.string()),
                        ("a", pa.int32()), ("b", pa.int32()), ("docs", pa.int32()), ("planes", pa.binary())])

    def rows(block: int, columns: dict, n: int) -> pa.RecordBatch:
        columns["block"] = pa.array(np.full(n, block))
        return pa.RecordBatch.from_arrays(
            [columns[f.name] if f.name in columns else pa.nulls(n, f.type) for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, two = byte_side(spec), piece_side(model)
        block, at, held, size = TaskContext.get().partitionId() << 32, 0, [], 0

        def index() -> Iterator[pa.RecordBatch]:
            if size:
                found = bitmaps(*_merged(*map(np.concatenate, zip(*held))))
                yield rows(block, dict(zip(found.schema.names, found.columns)), found.num_rows)

        for piece in (p for b in batches for p in pieces(b, size=_TEXT)):
            for batch in (piece.slice(i, BLOCK_DOCUMENTS) for i in range(0, piece.num_rows, BLOCK_DOCUMENTS)):
                if at + batch.num_rows > BLOCK_DOCUMENTS or size > BLOCK_LINKS:
                    yield from index()
                    block, at, held, size = block + 1, 0, [], 0
                found, (row, pair, links) = align(batch["text"].to_pylist(), one, two)
                if len(row):
                    held.append(_merged(row + at, pair, links))
                    size += len(held[-1][0])
                slots = pa.array(np.arange(at, at + batch.num_rows, dtype=np.int32))
                yield rows(block, {k: pa.array(v) for k, v in found.items()} | {
                    "slot": slots, "doc_id": batch["doc_id"]}, batch.num_rows)
                at += batch.num_rows
        yield from index()

    return run


def _scored(docs: pa.Table, index: pa.Table) -> pa.Table:
    """The documents of one block with the sums over their links."""
    total, best = np.zeros(BLOCK_DOCUMENTS), np.zeros(BLOCK_DOCUMENTS)
    for batch in index.to_batches(max_chunksize=1 << 14):
        planes = batch["planes"]
        entries = np.frombuffer(b"".join(planes.to_pylist()), _ENTRY)
        owner = np.repeat(np.arange(len(planes)), [len(x) // _ENTRY.itemsize for x in planes.to_pylist()])
        at, bit = np.nonzero(entries["bits"][:, None] >> np.arange(16) & 1)
        word = entries["word"][at].astype(np.int64)
        slot, links = (word & 255) << 4 | bit, np.exp2(word >> 8)
        count = batch["count"].to_numpy()[owner[at]]
        top = batch["best"].to_numpy(zero_copy_only=False)[owner[at]]
        # Sums of whole numbers below 2^53 are exact.
        total += np.bincount(slot, links * count, BLOCK_DOCUMENTS)
        best += np.bincount(slot, links * top, BLOCK_DOCUMENTS)
    slots = docs["slot"].to_numpy()
    return docs.select(["doc_id", *_COUNTS]).append_column(
        "n_best", pa.array(best[slots].astype(np.int64))).append_column(
        "count_sum", pa.array(total[slots].astype(np.int64))).append_column(
        "groups_sha256", docs["groups_sha256"])


def align_tokens(docs: DataFrame, spec: str, model: bytes) -> tuple[DataFrame, DataFrame]:
    """Links between the tokens of a byte-level BPE tokenizer (``a``) and of a
    sentencepiece model (``b``), over all whole texts.

    ``spec`` is the first one's JSON text and ``model`` the second one's file.
    Returns two tables:

    * documents: ``doc_id, n_a, n_b, n_groups, n_links``, how many links have the
      highest count of their ``a`` (``n_best``), the sum of the links' counts
      (``count_sum``), and a digest of the groups (``groups_sha256``);
    * pairs: ``a, b, count``, the number of documents that link the two ids, and
      whether that is the highest count of ``a`` (``best``; ties included).

    Null and empty texts, and texts that a tokenizer changes, have no tokens:
    zeros and an empty digest.  Each row is a document of its own, repeated ids
    and rows too; null ids stay null; extra columns are ignored.
    """
    share_package(docs.sparkSession)
    index = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _indexed(spec, model),
        "block long, slot int, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
        "groups_sha256 string, a int, b int, docs int, planes binary"), "token-index")
    postings = index.where("slot is null").select("block", "a", "b", "docs", "planes")
    counts = stored(postings.groupBy("a", "b").agg(F.sum("docs").alias("count")), "pair-counts")
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    pairs = stored(counts.join(highest, "a").select(
        "a", "b", "count", (F.col("count") == F.col("highest")).alias("best")), "token-pairs")
    returned = postings.join(pairs, ["a", "b"]).select(
        F.col("block").alias("index_block"), "planes", "count", "best")
    found = index.where("slot is not null").select("block", "slot", "doc_id", *_COUNTS, "groups_sha256")
    documents = found.groupBy("block").cogroup(returned.groupBy("index_block")).applyInArrow(
        _scored, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                 "count_sum long, groups_sha256 string")
    return documents, pairs
