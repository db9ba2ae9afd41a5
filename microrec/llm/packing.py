"""Packing tokenized documents into training sequences by cutting-stock column generation.

1. Every document is tokenized once; its ids are stored in the shared scratch folder.
2. Whatever is longer than a sequence gives full sequences; the rest of each document is an
   item.  Spark counts the items by length class (:data:`CLASSES` of them).
3. A linear program over the class counts finds how often to use which pattern of classes.
   Patterns are generated on demand: a knapsack over the current prices proposes the next one.
4. Each task ranks its items by length within their class and fills its share of the patterns
   with them.  Items left over by rounding are cut to fill what the patterns leave free; the
   last tokens go to sequences whose length is a power of two, which need no padding.

The program's size depends on the number of classes only, and tasks pack independently.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microrec.llm.chunks import read_tokenizer, text_slices
from microrec.llm.text_encoder import encoder
from microrec.session import scratch_path

CLASSES = 128
#: Tokens that a task packs at once.
BLOCK_TOKENS = 8_000_000
#: A shorter gap at a sequence's end is padded rather than filled with a scrap of a document.
LEAST_PIECE = 8
#: Multiples of it, less their whole part, are spread evenly between 0 and 1.
GOLDEN = (5**0.5 - 1) / 2
PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def best_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable multiset of classes 1..m whose sizes sum to at most m."""
    m = len(prices)
    value, last = np.zeros(m + 1), np.zeros(m + 1, int)
    for size in range(1, m + 1):
        options = value[size - 1 :: -1][:size] + prices[:size]
        last[size] = np.argmax(options) + 1
        value[size] = options[last[size] - 1]
        if value[size - 1] >= value[size]:
            value[size], last[size] = value[size - 1], 0
    pattern, size = np.zeros(m), m
    while size > 0:
        if last[size]:
            pattern[last[size] - 1] += 1
        size -= last[size] or 1
    return value[m], pattern


def solve_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, float]]:
    """Fractional uses of patterns that cover ``demand`` items of every class with fewest sequences."""
    m = len(demand)
    basis = np.diag([float(m // size) for size in range(1, m + 1)])
    for _ in range(50 * m):
        value, pattern = best_pattern(np.linalg.solve(basis.T, np.ones(m)))
        if value <= 1 + 1e-7:
            break
        uses, change = np.linalg.solve(basis, np.stack([demand, pattern], axis=1)).T
        steps = np.where(change > 1e-9, np.maximum(uses, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, np.argmin(steps)] = pattern
    uses = np.linalg.solve(basis, demand)
    return [(basis[:, k].astype(int), uses[k]) for k in np.argsort(-uses) if uses[k] > 1e-9]


class Packer:
    """Packs the documents of one task, block by block."""

    def __init__(self, patterns: list[tuple[np.ndarray, float]], items: int, limit: int, first_sequence: int):
        self.patterns, self.items, self.limit, self.next = patterns, max(items, 1), limit, first_sequence

    def _place(self, pieces: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int, int]]:
        offset = 0
        for doc, start, length in pieces:
            yield doc, start, length, self.next, offset
            offset += length
        self.next += 1

    def _patterned(self, ranked: list[list[tuple[int, int, int]]]) -> Iterator[list[tuple[int, int, int]]]:
        """Sequences of whole items, by the patterns' share for this many items; takes them from ``ranked``.

        The share is dealt along the running total of uses, so that a small block gets some whole
        patterns, the frequent ones more often, instead of a fraction of each.
        """
        share = sum(map(len, ranked)) / self.items
        dealt = np.floor(np.cumsum([0] + [uses for _, uses in self.patterns]) * share + self.next * GOLDEN % 1)
        for (pattern, _), times in zip(self.patterns, np.diff(dealt).astype(int)):
            wanted = np.repeat(np.arange(len(pattern)), pattern)[::-1]
            if (wanted + 1).sum() < 0.9 * len(ranked):
                continue  # mostly free space: its items serve better as filling
            for _ in range(times):
                found = []
                for size in wanted:
                    # Where a class has no item left, one that is slightly shorter takes its place.
                    fits = (k for k in range(size, size - size // 4 - 1, -1) if ranked[k])
                    if (k := next(fits, None)) is None:
                        break
                    found.append((k, ranked[k].pop()))
                if len(found) < len(wanted):
                    for k, item in reversed(found):
                        ranked[k].append(item)
                    break
                yield [item for _, item in found]

    def pack(self, tokens: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """Pieces ``(document, start, length, sequence, offset)`` of documents with so many tokens."""
        ranked: list[list[tuple[int, int, int]]] = [[] for _ in range(CLASSES)]
        rest = tokens % self.limit
        for doc in np.lexsort((np.arange(len(tokens)), rest)):
            full = tokens[doc] - rest[doc]
            for start in range(0, full, self.limit):
                yield from self._place([(doc, start, self.limit)])
            if rest[doc]:
                ranked[-(-rest[doc] * CLASSES // self.limit) - 1].append((doc, full, rest[doc]))
        sequences = list(self._patterned(ranked))
        free = [self.limit - sum(x[2] for x in s) for s in sequences]
        loose = [item for of_class in ranked for item in of_class]
        left, needed = sum(x[2] for x in loose), sum(free)
        while sequences and left < needed:
            opened = sequences.pop()
            needed -= free.pop()
            left += sum(x[2] for x in opened)
            loose += opened

        def take(length: int) -> list[tuple[int, int, int]]:
            taken = []
            while length and loose:
                doc, start, size = loose.pop()
                if size > length:
                    loose.append((doc, start + length, size - length))
                    size = length
                taken.append((doc, start, size))
                length -= size
            return taken

        for pieces, gap in zip(sequences, free):
            yield from self._place(pieces + (take(gap) if gap >= LEAST_PIECE else []))
        left = sum(x[2] for x in loose)
        while left:
            size = self.limit if left >= self.limit else 1 << (int(left).bit_length() - 1)
            yield from self._place(take(size))
            left -= size


def _tokenizer(spec: str, end_id: int):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(spec)
        for batch in batches:
            for part in text_slices(batch):
                ids, counts = tokenizer.encode(part.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                ends = np.concatenate([[0], np.cumsum(counts + 1)])
                stored = pa.Array.from_buffers(
                    pa.large_binary(), len(part), [None, pa.py_buffer((ends * 4).astype(np.int64)), pa.py_buffer(ids)]
                )
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts + 1, pa.int64()), stored.cast(pa.binary())],
                    ["doc_id", "n_tokens", "ids"],
                )

    return tokenize


def _packer(patterns: list[tuple[np.ndarray, float]], items: int, limit: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Task numbers are stable: the stored ids are read by the same splits after a lost executor.
        packer = Packer(patterns, items, limit, TaskContext.get().partitionId() << 36)

        def pieces(block: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(block)
            tokens = np.asarray(table["n_tokens"])
            ids = [x.as_buffer() for x in table["ids"]]
            found = list(packer.pack(tokens))
            doc, start, length, sequence, offset = np.array(found, np.int64).reshape(-1, 5).T
            crcs = [zlib.crc32(memoryview(ids[d])[4 * a : 4 * (a + n)]) for d, a, n in zip(doc, start, length)]
            doc_ids = table["doc_id"].combine_chunks().take(pa.array(doc))  # may hold nulls
            columns = [start, length, np.array(crcs, np.int64), tokens[doc], sequence, offset]
            names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([doc_ids, *(pa.array(c, pa.int64()) for c in columns)], names)

        block, held = [], 0
        for batch in batches:
            block.append(batch)
            held += int(np.asarray(batch.column("n_tokens")).sum())
            if held >= BLOCK_TOKENS:
                yield pieces(block)
                block, held = [], 0
        if held:
            yield pieces(block)

    return pack


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, limit: int = 2048) -> DataFrame:
    """Pack all documents, each with ``end_id`` appended, into sequences of at most ``limit`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` and ``length`` within the
    document's ids, ``ids_crc32`` of the piece (little-endian unsigned 32-bit ids),
    ``doc_tokens``, ``sequence_id`` and the piece's ``offset`` in that sequence.  Null texts
    count as empty and hold just the end id.  Rows with equal ``doc_id`` are packed separately.
    ``limit`` must be a power of two and at least 128.
    """
    spark = docs.sparkSession
    stored = scratch_path(spark, "token-ids")
    schema = "doc_id long, n_tokens long, ids binary"
    docs.select("doc_id", "text").mapInArrow(_tokenizer(read_tokenizer(tokenizer_file), end_id), schema).write.parquet(stored)
    table = spark.read.schema(schema).parquet(stored)
    rest = F.col("n_tokens") % limit
    counts = table.where(rest > 0).groupBy(F.ceil(rest * CLASSES / limit).cast("int").alias("class")).count().collect()
    demand = np.zeros(CLASSES)
    for size, n in counts:
        demand[size - 1] = n
    patterns = solve_patterns(demand)
    return table.mapInArrow(_packer(patterns, int(demand.sum()), limit), PIECE_SCHEMA)
