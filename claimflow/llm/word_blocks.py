"""Documents packed into blocks of word numbers, and counts over all blocks.

Documents are packed into blocks of about ``BLOCK_TOKENS`` words. To count
something over the whole corpus, a block sends its distinct keys (hashes, sorted
and packed) to slices of the hash range. A slice adds up the counts of all
blocks and answers each block where the total differs from its own count.

Slices are as many as blocks, so either kind of task stays the same size however
large the corpus is, and a frequent key adds one entry per block, not one per
occurrence.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from copy import copy
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.common import store, store_by_key

BLOCK_TOKENS = 1_000_000
TEXTS_AT_ONCE = 256  # texts that are held as Python strings while a block is packed
# A row's number is its partition (24 bits), block within it and position in the block.
BLOCK_BITS = 18
POSITION_BITS = 21  # a block holds at most BLOCK_TOKENS documents
COUNTED = 6  # how many small totals are tallied: once, twice, ...
BLOCK_SCHEMA = ("block long, doc_ids array<long>, texts binary, marked binary, lengths binary, "
                "tokens binary, vocabulary binary")


def pack(values: np.ndarray) -> bytes:
    """Compressed bytes of an array, equal places of all numbers together."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def unpack(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(kind).reshape(-1)


def _numbering() -> defaultdict[bytes, int]:
    """Gives every new word the next number."""
    return defaultdict(count().__next__)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents (id, text, hash of the text, flag)."""
    # Words become numbers at once: a million words as Python objects take a hundred megabytes.
    n, ids, texts, marks, lengths, tokens, numbers = 0, [], [], [], [], array("i"), _numbering()
    names = [c.split()[0] for c in BLOCK_SCHEMA.split(", ")]

    def block() -> pa.RecordBatch:
        hashes = [xxhash.xxh64_intdigest(w) for w in numbers]
        row = [(TaskContext.get().partitionId() << BLOCK_BITS) + n, ids, pack(np.array(texts, np.int64)),
               pack(np.array(marks, np.uint8)), pack(np.array(lengths, np.int32)),
               pack(np.array(tokens, np.int32)), pack(np.array(hashes, np.uint64))]
        kinds = [pa.int64(), pa.list_(pa.int64())] + [pa.binary()] * 5
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], names)

    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
            some = batch.slice(at, TEXTS_AT_ONCE)
            for key, content, text_hash, mark in zip(*(c.to_pylist() for c in some.columns)):
                found = (content or "").encode().lower().split()
                ids.append(key)
                texts.append(text_hash)
                marks.append(bool(mark))
                lengths.append(len(found))
                tokens.extend(map(numbers.__getitem__, found))
                if len(tokens) + len(ids) >= BLOCK_TOKENS:
                    yield block()
                    n, ids, texts, marks, lengths, tokens, numbers = (
                        n + 1, [], [], [], [], array("i"), _numbering())
    if ids:
        yield block()


def pack_blocks(docs: DataFrame, doc_id: str, text: str, marked: Column, keyed: bool = False) -> DataFrame:
    """Documents as blocks of word numbers with the hash of each block's words.

    Words are lower-cased in A-Z and separated by ASCII white space; a NULL text
    has none. ``marked`` is a flag that documents carry along; NULL is false.
    With ``keyed``, blocks are stored by their number, so that a join on it leaves
    them where they lie.
    """
    rows = docs.select(F.col(doc_id), F.col(text), F.xxhash64(text), F.coalesce(marked, F.lit(False)))
    blocks = rows.mapInArrow(_gather, BLOCK_SCHEMA)
    return store_by_key(blocks, "word_blocks", "block") if keyed else store(blocks, "word_blocks")


class Block:
    """The documents of one block: ids, text hashes, flags, word counts, and the
    hash of every word in order."""

    def __init__(self, row: pd.Series):
        self.number = int(row["block"])
        self.doc_ids = list(row["doc_ids"])
        self.texts = unpack(row["texts"], np.int64)
        self.marked = unpack(row["marked"], np.uint8).astype(bool)
        self.lengths = unpack(row["lengths"], np.int32).astype(np.int64)
        tokens = unpack(row["tokens"], np.int32)
        vocabulary = unpack(row["vocabulary"], np.uint64)
        self.words = vocabulary[tokens] if len(tokens) else np.empty(0, np.uint64)

    def rows(self) -> np.ndarray:
        """A number for each document that no other row of the corpus has."""
        return (self.number << POSITION_BITS) + np.arange(len(self.lengths))

    def take(self, positions: np.ndarray) -> Block:
        """The block with only the documents at ``positions``, which ascend."""
        some, kept = copy(self), np.zeros(len(self.lengths), bool)
        kept[positions] = True
        some.doc_ids = [self.doc_ids[i] for i in positions]
        some.texts, some.marked, some.lengths = self.texts[kept], self.marked[kept], self.lengths[kept]
        some.words = self.words[np.repeat(kept, self.lengths)]
        return some


def mix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash of a pair of hashes."""
    mixed = (left * np.uint64(0x9E3779B97F4A7C15)) ^ (right + np.uint64(0x632BE59BD9B4E019))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def slice_edges(keys: np.ndarray, slices: int) -> np.ndarray:
    """Where each equal part of the hash range starts in sorted keys."""
    starts = [(i << 64) // slices for i in range(1, slices)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(starts, np.uint64)), [len(keys)]])


def total_counts(blocks: DataFrame, slices: int,
                 keys_of: Callable[[Block], list[tuple[np.ndarray, np.ndarray]]]) -> DataFrame:
    """Total counts of keys over all blocks, as answers to the blocks.

    ``keys_of`` gives one or more kinds of keys of a block, each as sorted
    distinct hashes with their counts. An answer (block, kind, slice) lists the
    places, within the block's keys of that slice, whose total differs from the
    block's own count, the totals, and whether the block is the one that
    accounts for the key. Rows with block -1 hold a slice's sums: distinct keys,
    their occurrences, and how many occur once, twice and so on.
    """

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, row in batch.iterrows():
                for kind, (keys, counts) in enumerate(keys_of(Block(row))):
                    edges = slice_edges(keys, slices)
                    yield pd.DataFrame([
                        (kind, i, row["block"], pack(np.diff(keys[a:b], prepend=np.uint64(0))),
                         pack(counts[a:b].astype(np.uint32)))
                        for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a],
                        columns=["kind", "slice", "block", "keys", "counts"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        keys = [np.cumsum(unpack(k, np.uint64), dtype=np.uint64) for k in rows["keys"]]
        sizes = [len(k) for k in keys]
        counts = np.concatenate([unpack(c, np.uint32) for c in rows["counts"]]).astype(np.int64)
        merged = np.concatenate(keys)
        order = np.argsort(merged, kind="stable")
        starts = np.flatnonzero(np.diff(merged[order], prepend=merged[order[0]] + np.uint64(1)))
        group = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(order))))
        totals = np.add.reduceat(counts[order], starts)
        # The first block that counts a key accounts for it.
        counted = np.flatnonzero(counts[order] > 0)
        owners = np.zeros(len(order), bool)
        owners[order[counted[np.unique(group[counted], return_index=True)[1]]]] = True
        total = np.empty_like(counts)
        total[order] = totals[group]
        kind, part = int(rows["kind"].iloc[0]), int(rows["slice"].iloc[0])
        seen = totals[totals > 0]
        stats = np.array([len(seen), seen.sum(), *np.bincount(
            seen[seen <= COUNTED], minlength=COUNTED + 1)[1:]], np.int64)
        out = [(-1, kind, part, pack(stats), b"", b"")]
        for block, a, n in zip(rows["block"], np.cumsum([0, *sizes]), sizes):
            at = np.flatnonzero(total[a:a + n] != counts[a:a + n])
            if len(at):
                out.append((block, kind, part, pack(np.diff(at, prepend=0).astype(np.uint32)),
                            pack(total[a + at]), pack(owners[a + at].astype(np.uint8))))
        return pd.DataFrame(out, columns=["block", "kind", "slice", "places", "totals", "owned"])

    sent = blocks.mapInPandas(send, "kind int, slice int, block long, keys binary, counts binary")
    return store(sent.groupBy("kind", "slice").applyInPandas(
        add, "block long, kind int, slice int, places binary, totals binary, owned binary"),
        "key_counts")


def sums_of(counts: DataFrame, kind: int) -> np.ndarray:
    """Distinct keys, occurrences and small totals of one kind, over all slices.
    A few numbers per slice pass through the driver, one partition at a time."""
    total = np.zeros(COUNTED + 2, np.int64)
    for row in counts.where((F.col("block") == -1) & (F.col("kind") == kind)).select(
            "places").toLocalIterator():
        total += unpack(bytes(row["places"]), np.int64)
    return total


def answered(keys: np.ndarray, counts: np.ndarray, answers: pd.DataFrame, kind: int,
             slices: int) -> tuple[np.ndarray, np.ndarray]:
    """Total counts of a block's keys and which ones it accounts for."""
    total, owned = counts.astype(np.int64), counts > 0
    edges = slice_edges(keys, slices)
    for answer in answers[answers["kind"] == kind].itertuples(index=False):
        at = edges[answer.slice] + np.cumsum(unpack(answer.places, np.uint32), dtype=np.int64)
        total[at] = unpack(answer.totals, np.int64)
        owned[at] = unpack(answer.owned, np.uint8).astype(bool)
    return total, owned
