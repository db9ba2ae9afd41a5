"""SentencePiece encoding and decoding by suffix-array matching.

The distinct words of a batch are joined into one text and indexed by a suffix array.  A binary
search finds the range of suffixes that begin with each piece of the vocabulary; every suffix in
it is an edge (position, piece).  Edges are sorted by position and then relaxed: starting from
single characters, each word takes its best-scored edge that joins two neighbours, the first one
of equals, until none is left.  This is the order in which a BPE model merges, so the ids equal
those of the ``sentencepiece`` library.  Characters without a piece become byte pieces.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from microrec.llm.chunks import ChunkMemory, text_slices

SPACE = "▁"
NO_EDGE = np.int64(2**30)


def sort_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of all suffixes, ordered by their first ``depth`` (or more) symbols."""
    symbols, code = np.unique(text, return_inverse=True)
    bits = max(len(symbols).bit_length(), 1)
    width = 1
    while 2 * width * bits <= 63 and width < depth:  # several symbols fit one number
        code = code << width * bits | np.append(code[width:], np.zeros(min(width, len(code)), np.int64))[: len(code)]
        width *= 2
    order = np.argsort(code, kind="stable")
    while width < depth:
        rank = np.empty(len(code), np.int64)
        rank[order] = np.cumsum(np.diff(code[order], prepend=code[order[:1]]) != 0)
        ahead = np.zeros(len(rank), np.int64)
        ahead[:-width] = rank[width:] + 1
        code = rank * (len(rank) + 2) + ahead
        order = np.argsort(code, kind="stable")
        width *= 2
    return order


class PieceEncoder(ChunkMemory):
    """Encoder and decoder for a BPE model with byte fallback, given as the model file's bytes."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        super().__init__()
        processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        self.byte_ids = {processor.id_to_piece(i): i for i in ids if processor.is_byte(i)}
        self.byte_ids = np.array([self.byte_ids[f"<0x{b:02X}>"] for b in range(256)])
        plain = [i for i in ids if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))]
        pieces = [processor.id_to_piece(i) for i in plain]
        if any(SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError("pieces that span several words are not supported")
        self.piece_ids = np.array(plain)
        # Best score first; pieces with equal scores don't occur in BPE models.
        self.rank = np.argsort(np.argsort([-processor.get_score(i) for i in plain], kind="stable"))
        self.by_rank = self.piece_ids[np.argsort(self.rank)]
        self.size = np.array([len(p) for p in pieces])
        self.depth = int(self.size.max())
        self.pieces = np.zeros((len(pieces), self.depth), np.int64)
        for row, piece in zip(self.pieces, pieces):
            row[: len(piece)] = [ord(c) + 1 for c in piece]
        self.surface = [b""] * len(ids)
        for i, piece in zip(plain, pieces):
            self.surface[i] = piece.replace(SPACE, " ").encode()
        for b, i in enumerate(self.byte_ids):
            self.surface[i] = bytes([b])

    def find_edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys ``position * (depth + 1) + length`` of all occurrences of pieces, and the pieces' ranks."""
        order = sort_suffixes(text, self.depth)
        padded = np.concatenate([text, np.zeros(self.depth, text.dtype)])

        def bound(after: bool) -> np.ndarray:
            low, high = np.zeros(len(self.pieces), np.int64), np.full(len(self.pieces), len(order))
            while (open_ := low < high).any():
                middle = (low + high) // 2
                at = order[np.minimum(middle, len(order) - 1)]
                differ = np.zeros(len(low), np.int64)
                for k in range(self.depth):
                    delta = np.sign(padded[at + k].astype(np.int64) - self.pieces[:, k])
                    differ = np.where((differ == 0) & (k < self.size), delta, differ)
                right = (differ <= 0 if after else differ < 0) & open_
                low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
            return low

        first = bound(after=False)
        count = bound(after=True) - first
        place = order[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
        key = place * (self.depth + 1) + np.repeat(self.size, count)
        by_place = np.argsort(key)
        return key[by_place], np.repeat(self.rank, count)[by_place]

    def _encode(self, chunks: list[str]) -> list[list[int]]:
        joined = " ".join(c.replace(" ", SPACE) for c in chunks) + " "
        text = np.frombuffer(joined.encode("utf-32-le"), np.uint32) + 1  # 0 ends a word
        text[np.cumsum([len(c) + 1 for c in chunks]) - 1] = 0
        keys, ranks = self.find_edges(text)

        def edge(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            """Rank of the piece that covers ``start`` to ``end``, or NO_EDGE."""
            key = start * (self.depth + 1) + end - start
            at = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
            hit = (end - start <= self.depth) & (keys[at] == key) if len(keys) else np.zeros(len(key), bool)
            return np.where(hit, ranks[at] if len(keys) else 0, NO_EDGE)

        start = np.flatnonzero(text)
        word = np.cumsum(text == 0)[start]
        end = start + 1
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        joins = np.full(len(start), NO_EDGE)
        same = np.flatnonzero(np.diff(word) == 0)
        joins[same] = edge(start[same], end[same + 1])
        while len(start):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat((joins << 32) | np.arange(len(joins)), first)
            ready = (best >> 32) == NO_EDGE
            if ready.any():
                out = np.repeat(ready, np.diff(np.append(first, len(word))))
                done.append((word[out], start[out], end[out]))
                moved = np.cumsum(~out) - 1
                best = moved[best[~ready] & 0xFFFFFFFF]
                word, start, end, joins = word[~out], start[~out], end[~out], joins[~out]
            else:
                best &= 0xFFFFFFFF
            if not len(best):
                break
            end[best] = end[best + 1]
            keep = np.ones(len(start), bool)
            keep[best + 1] = False
            best = (np.cumsum(keep) - 1)[best]
            word, start, end, joins = word[keep], start[keep], end[keep], joins[keep]
            for left in (best, best - 1):
                left = left[left >= 0]
                joins[left] = NO_EDGE
                left = left[left + 1 < len(word)]
                left = left[word[left] == word[left + 1]]
                joins[left] = edge(start[left], end[left + 1])
        word, start, end = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, np.int64),) * 3
        order = np.argsort(start)
        word, start, end = word[order], start[order], end[order]
        rank = edge(start, end)
        ids: list[list[int]] = [[] for _ in chunks]
        known = np.where(rank < NO_EDGE, self.by_rank[np.minimum(rank, len(self.by_rank) - 1)], -1)
        for w, s, i in zip(word.tolist(), start.tolist(), known.tolist()):
            if i >= 0:
                ids[w].append(i)
            else:  # a character without a piece
                ids[w] += self.byte_ids[list(joined[s].encode())].tolist()
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array and the number of ids of every text; a null text counts as empty."""
        texts = pc.fill_null(texts, "")
        led = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
        mark = next(c for c in map(chr, range(0x10FFFF, 0, -1)) if not pc.any(pc.match_substring(texts, c)).as_py())
        parts = pc.split_pattern(pc.replace_substring_regex(led, f"[ {SPACE}]+", mark + r"\0"), mark)
        ends = np.asarray(parts.offsets, np.int64)
        coded = parts.flatten().dictionary_encode()
        slots = self._slots(coded.dictionary.to_pylist())[np.asarray(coded.indices, np.int64)]
        totals = np.concatenate([[0], np.cumsum(self.length[slots])])
        return self._joined(slots), np.diff(totals[ends - ends[0]])

    def decode(self, ids: np.ndarray) -> str:
        """The text that these ids came from."""
        return b"".join([self.surface[i] for i in ids.tolist()])[1:].decode("utf-8", "replace")


_encoders: dict[bytes, PieceEncoder] = {}


def piece_encoder(model: bytes) -> PieceEncoder:
    """The worker process's encoder; kept between tasks."""
    if model not in _encoders:
        _encoders.clear()
        _encoders[model] = PieceEncoder(model)
    return _encoders[model]


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``ids`` (without begin and end pieces) of every row's whole text.

    Null and empty texts have no ids.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_encoder(model)
        for batch in batches:
            for part in text_slices(batch):
                ids, counts = pieces.encode(part.column("text"))
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def check_round_trip(docs: DataFrame, model_file: str) -> DataFrame:
    """Per row: ``n_tokens``, checksum of the ids (little-endian, 32 bits) and whether they decode to the text."""
    with open(model_file, "rb") as f:
        model = f.read()

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_encoder(model)
        for batch in batches:
            for part in text_slices(batch):
                ids, counts = pieces.encode(part.column("text"))
                own = np.split(ids.astype("<u4"), np.cumsum(counts)[:-1])
                # The model spells a space as "▁", so a "▁" of the text comes back as a space.
                same = [pieces.decode(x) == (t or "").replace(SPACE, " ") for x, t in zip(own, part.column("text").to_pylist())]
                columns = [part.column("doc_id"), pa.array(counts), pa.array([zlib.crc32(x) for x in own], pa.int64()), pa.array(same)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_crc32", "round_trip"])

    return docs.select("doc_id", "text").mapInArrow(
        check, "doc_id long, n_tokens long, ids_crc32 long, round_trip boolean"
    )
