"""Texts in slices of bounded size, and a memory for the ids of chunks that repeat.

Natural text repeats its words, so an encoder that works on them one by one encodes those that
it has not met yet and looks the others up.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Chunks that one Python worker remembers; beyond it, the memory starts afresh.
REMEMBERED = 700_000
#: Bytes of text that a task works on at once.
SLICE_BYTES = 2_000_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file below ``folder`` (default: the folder in TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """The file's text, which travels to the executors so that they need no copy of the file."""
    return Path(path).read_text(encoding="utf-8")


def text_slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``limit`` bytes of text; a longer text stands alone."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), np.int64)
    part = np.cumsum(lengths) // limit
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=part[-1] + 1 if len(part) else 0))
    for a, b in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(a, b - a)


class ChunkMemory:
    """Remembers the ids of chunks; subclasses encode the new ones in :meth:`_encode`."""

    def __init__(self):
        self._forget()

    def _forget(self) -> None:
        self.slot: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)
        self.begin, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode(self, chunks: list[str]) -> list[list[int]]:
        raise NotImplementedError

    def _slots(self, chunks: list[str]) -> np.ndarray:
        """Where the ids of every chunk are remembered; encodes the new ones."""
        if len(self.slot) > REMEMBERED:
            self._forget()
        found = np.fromiter(map(self.slot.get, chunks, repeat(-1)), np.int64, len(chunks))
        if (new := np.flatnonzero(found < 0)).size:
            fresh = list(dict.fromkeys(chunks[i] for i in new))
            ids = self._encode(fresh)
            self.slot.update(zip(fresh, range(len(self.length), len(self.length) + len(fresh))))
            length = np.fromiter(map(len, ids), np.int64, len(ids))
            self.begin = np.concatenate([self.begin, len(self.ids) + np.cumsum(length) - length])
            self.length = np.concatenate([self.length, length])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, length.sum())])
            found[new] = [self.slot[chunks[i]] for i in new]
        return found

    def _joined(self, slots: np.ndarray) -> np.ndarray:
        """The ids of all these chunks one after the other."""
        length = self.length[slots]
        ends = np.cumsum(length)
        return self.ids[np.repeat(self.begin[slots] - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]
