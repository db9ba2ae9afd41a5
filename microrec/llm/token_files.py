"""Token-id files with directly addressable codes: any token can be read without decoding others.

An id is split into 8-bit chunks, lowest first.  Level 0 holds the lowest chunk of every id;
a bitmap tells which ids go on, and those have their next chunk in level 1, and so on.  A rank
directory counts the bitmap's ones before every 512-bit block, so the place of an id's next
chunk takes one lookup and one short popcount.

A file is a series of records, each ``<length: u8 little-endian><payload>\\n``.  A payload
holds some documents in ascending ``doc_id`` order; files in the order of their first document
make up the whole corpus.  Spark's own writer commits the files, so a lost task leaves no part.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from microrec.llm.chunks import read_tokenizer, text_slices
from microrec.llm.text_encoder import encoder

BLOCK_BITS = 512
#: Records in one file, each of about 2 MB of text or one longer text; files are read whole.
FILE_RECORDS = 32
MAGIC = b"DAC1"
DOCS_SCHEMA = "path string, record int, doc_id long, local_start long, n_tokens long, ids_crc32 long"


class AddressableIds:
    """A sequence of non-negative ids below 2**32 in directly addressable codes."""

    def __init__(self, size: int, levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.size, self.levels = size, levels

    @classmethod
    def encode(cls, ids: np.ndarray) -> AddressableIds:
        rest, levels = np.asarray(ids, np.uint32), []
        while len(rest) or not levels:
            more = rest > 0xFF
            bits = np.packbits(more, bitorder="little")
            bits = np.pad(bits, (0, -len(bits) % (BLOCK_BITS // 8)))
            ones = np.bitwise_count(bits.reshape(-1, BLOCK_BITS // 8)).sum(axis=1, dtype=np.uint32)
            levels.append((rest.astype(np.uint8), bits, (np.cumsum(ones) - ones).astype("<u4")))
            rest = rest[more] >> np.uint32(8)
        return cls(len(ids), levels)

    def _rank(self, level: int, i: int) -> int:
        """Ones before bit ``i`` of the level's bitmap."""
        _, bits, directory = self.levels[level]
        if not len(directory):
            return 0
        block = min(i // BLOCK_BITS, len(directory) - 1)
        inside = np.unpackbits(bits[block * BLOCK_BITS // 8 : -(-i // 8)], bitorder="little")
        return int(directory[block]) + int(inside[: i - block * BLOCK_BITS].sum())

    def __len__(self) -> int:
        return self.size

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.size:
            raise IndexError(i)
        value = 0
        for level, (chunks, bits, _) in enumerate(self.levels):
            value |= int(chunks[i]) << 8 * level
            if not bits[i // 8] >> (i % 8) & 1:
                break
            i = self._rank(level, i)
        return value

    def slice(self, a: int, b: int) -> np.ndarray:
        """Ids ``a`` to ``b`` (exclusive), reading only their own chunks."""
        out, at = np.zeros(b - a, np.uint32), np.arange(b - a)
        for level, (chunks, bits, _) in enumerate(self.levels):
            out[at] |= chunks[a:b].astype(np.uint32) << np.uint32(8 * level)
            more = np.unpackbits(bits[a // 8 : -(-b // 8)], bitorder="little")[a % 8 :][: b - a].astype(bool)
            if not more.any():
                break
            a = self._rank(level, a)
            at = at[more]
            b = a + len(at)
        return out


def write_record(doc_ids: np.ndarray, counts: np.ndarray, ids: np.ndarray) -> bytes:
    codes = AddressableIds.encode(ids)
    parts = [MAGIC, struct.pack("<IQI", len(doc_ids), len(ids), len(codes.levels)), doc_ids.astype("<i8").tobytes()]
    parts.append(np.concatenate([[0], np.cumsum(counts)]).astype("<u8").tobytes())
    for chunks, bits, directory in codes.levels:
        parts += [struct.pack("<QQ", len(chunks), len(bits)), chunks.tobytes(), bits.tobytes(), directory.tobytes()]
    payload = b"".join(parts)
    return struct.pack("<Q", len(payload)) + payload


def read_records(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, AddressableIds]]:
    """Document ids, their starts (with the total at the end) and the ids of every record."""
    at = 0
    while at < len(content):
        (size,) = struct.unpack_from("<Q", content, at)
        pos = at + 8
        if content[pos : pos + 4] != MAGIC:
            raise ValueError(f"no token-id record at byte {at}")
        n_docs, n_ids, n_levels = struct.unpack_from("<IQI", content, pos + 4)
        pos += 20
        doc_ids = np.frombuffer(content, "<i8", n_docs, pos)
        starts = np.frombuffer(content, "<u8", n_docs + 1, pos + 8 * n_docs).astype(np.int64)
        pos += 16 * n_docs + 8
        levels = []
        for _ in range(n_levels):
            n, n_bits = struct.unpack_from("<QQ", content, pos)
            blocks = n_bits * 8 // BLOCK_BITS
            pos += 16
            levels.append(
                (
                    np.frombuffer(content, np.uint8, n, pos),
                    np.frombuffer(content, np.uint8, n_bits, pos + n),
                    np.frombuffer(content, "<u4", blocks, pos + n + n_bits),
                )
            )
            pos += n + n_bits + 4 * blocks
        yield doc_ids, starts, AddressableIds(n_ids, levels)
        at += 8 + size + 1


def _writer(spec: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(spec)
        for batch in batches:
            for part in text_slices(batch):
                ids, counts = tokenizer.encode(part.column("text"))
                ids = np.insert(ids, np.cumsum(counts), end_id)
                record = write_record(np.asarray(part.column("doc_id"), np.int64), counts + 1, ids)
                yield pa.RecordBatch.from_arrays([pa.array([record], pa.binary())], ["value"])

    return write


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, end_id: int) -> None:
    """Encode every text, append ``end_id`` and write the ids in ascending ``doc_id`` order.

    Null texts count as empty and hold just the end id.  Rows with equal ``doc_id`` keep one
    entry each.  ``path`` must not exist.
    """
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    records = ordered.mapInArrow(_writer(read_tokenizer(tokenizer_file), end_id), "value binary")
    records.select(F.col("value").cast("string")).write.option("maxRecordsPerFile", FILE_RECORDS).text(path)


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            for n, (doc_ids, starts, codes) in enumerate(read_records(content.as_buffer().to_pybytes())):
                ids = codes.slice(0, len(codes)).astype("<u4")
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1], starts[1:])]
                columns = [[path] * len(doc_ids), [n] * len(doc_ids), doc_ids, starts[:-1], np.diff(starts), crcs]
                types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)],
                    ["path", "record", "doc_id", "local_start", "n_tokens", "ids_crc32"],
                )


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
            for n, (doc_ids, _, codes) in enumerate(read_records(content.as_buffer().to_pybytes())):
                yield pa.RecordBatch.from_pylist(
                    [{"path": path, "record": n, "first_id": int(doc_ids[0]), "total": len(codes)}],
                    pa.schema([("path", pa.string()), ("record", pa.int32()), ("first_id", pa.int64()), ("total", pa.int64())]),
                )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it in the corpus; the checksum covers the
    document's ids as little-endian unsigned 32-bit integers.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    # One row per record (some megabytes of text each), so the running total is small work.
    totals = files.mapInArrow(_totals, "path string, record int, first_id long, total long")
    before = Window.orderBy("first_id", "path", "record").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("path", "record", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    documents = files.mapInArrow(_reader, DOCS_SCHEMA)
    return documents.join(starts, ["path", "record"]).select(
        "doc_id", (F.col("before") + F.col("local_start")).alias("start"), "n_tokens", "ids_crc32"
    )
