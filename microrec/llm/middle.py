"""Fill-in-the-middle examples: texts rearranged so that a model learns to write what is missing.

A text is cut into prefix, middle and suffix at units (a run of letters, or any other single
character) and written in one of three forms::

    psm    <P>prefix<S>suffix<M>middle
    spm    <S>suffix<P>prefix<M>middle
    plain  the text as it is

All texts of a batch lie in one byte array.  Differences between the displacements of
neighbouring segments, summed up along the array, tell every byte where it belongs; outputs are
written by scattering along these places and texts are restored by gathering from them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microrec.llm.chunks import text_slices

MARK_LETTERS = b"PSM"
#: Bytes displaced at a time, so that one very long text needs no array of its length in integers.
STEP = 1 << 20
#: Of 100 texts: how many stay plain, and how many of the others put the suffix first.
PLAIN, SUFFIX_FIRST = 10, 20

SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and where each begins (with the end of the last)."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def as_texts(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    offsets = pa.py_buffer(bounds.astype(np.int64))
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]).cast(pa.string())


def find_marks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every mark that lies within one text, and the number of that text."""
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">")))
    at = at[np.isin(data[at + 1], np.frombuffer(MARK_LETTERS, np.uint8))]
    text = np.searchsorted(bounds, at, "right") - 1
    inside = at + 3 <= bounds[text + 1]
    return at[inside], text[inside]


def displaced(size: int, begin: np.ndarray, place: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Where the bytes of segments that begin at ``begin`` lie when these begin at ``place`` instead."""
    change = np.diff(place - begin, prepend=0)
    shift = 0
    for low in range(0, size, STEP):
        high = min(low + STEP, size)
        a, b = np.searchsorted(begin, [low, high])
        steps = np.zeros(high - low, np.int64)
        np.add.at(steps, begin[a:b] - low, change[a:b])
        steps[0] += shift
        steps = np.cumsum(steps)
        shift = steps[-1]
        yield slice(low, high), steps + np.arange(low, high)


def in_turn(*columns: np.ndarray) -> np.ndarray:
    """First entry of every column, then the second ones, and so on."""
    return np.stack(columns, axis=1).ravel()


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            yield rearranged(part)


def rearranged(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, bounds = flat_bytes(batch.column("text"))
    draws = np.stack([np.asarray(batch.column(f"draw{i}"), np.int64) for i in range(4)])
    low, high = bounds[:-1], bounds[1:]

    letter = ((data | 32) - np.uint8(ord("a"))) < 26
    later = (data & 0xC0) == 0x80  # bytes after a character's first one
    opens = ~later
    opens[1:] &= ~(letter[1:] & letter[:-1])
    opens[low[low < high]] = True
    units = np.append(np.flatnonzero(opens), len(data))
    first = np.searchsorted(units, bounds)
    n = np.diff(first)
    cuts = np.sort(draws[:2] % (n + 1), axis=0)
    a, b = units[first[:-1] + cuts[0]], units[first[:-1] + cuts[1]]

    plain = (n == 0) | (draws[2] % 100 >= 100 - PLAIN)
    plain[find_marks(data, bounds)[1]] = True
    spm = ~plain & (draws[3] % 100 < SUFFIX_FIRST)

    mark = np.where(plain, 0, 3)
    ends = np.cumsum(high - low + 3 * mark)
    start = ends - (high - low + 3 * mark)
    prefix = start + mark + np.where(spm, high - b + mark, 0)
    suffix = np.where(plain, start + b - low, np.where(spm, start + mark, prefix + a - low + mark))
    middle = np.where(plain, start + a - low, ends - (b - a))
    output = np.empty(ends[-1], np.uint8)
    for piece, place in displaced(len(data), in_turn(low, a, b), in_turn(prefix, middle, suffix)):
        output[place] = data[piece]
    for letter_byte, after in zip(MARK_LETTERS, (prefix, suffix, middle)):
        at = after[~plain] - 3
        output[at], output[at + 1], output[at + 2] = ord("<"), letter_byte, ord(">")

    more = np.flatnonzero(later)
    counted = [np.diff(np.searchsorted(more, [x, y], "left"), axis=0)[0] for x, y in ((low, a), (a, b))]
    columns = [
        batch.column("doc_id"),
        pa.array(n, pa.int64()),
        pa.array(np.where(plain, "plain", np.where(spm, "spm", "psm")), pa.string()),
        pa.array(a - low - counted[0], pa.int64(), mask=plain),
        pa.array(b - a - counted[1], pa.int64(), mask=plain),
        as_texts(output, np.append(0, ends)),
    ]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Every document's text in a form drawn by its id: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``n`` counts units; the lengths in characters are null for plain texts.  A document's cuts and
    form depend on ``seed`` and its id alone.  Null texts count as empty; empty texts and texts
    that hold a mark stay plain.  Repeated rows give equal rows, and null ids share one draw.
    Other columns of ``docs`` are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    drawn = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), *draws)
    return drawn.mapInArrow(_rearrange, SCHEMA)


def restored_texts(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts that were rearranged, from outputs and their forms."""
    data, bounds = flat_bytes(outputs)
    form = np.asarray(forms.to_pylist(), object)
    moved, spm = form != "plain", form == "spm"
    at, text = find_marks(data, bounds)
    at, text = at[moved[text]], text[moved[text]]
    if not np.array_equal(text, np.repeat(np.flatnonzero(moved), 3)):
        raise ValueError("an output lacks a mark or has one too many")
    low, high = bounds[:-1], bounds[1:]
    after = np.tile(low, (3, 1))  # where prefix, suffix and middle begin
    for row, letter in zip(after, MARK_LETTERS):
        row[moved] = at[data[at + 1] == letter] + 3
    prefix, suffix, middle = after
    # A plain text is all prefix.
    n_prefix = np.where(moved, np.where(spm, middle, suffix) - 3 - prefix, high - low)
    n_middle = np.where(moved, high - middle, 0)
    ends = np.cumsum(high - low - np.where(moved, 9, 0))
    start = np.append(0, ends[:-1])
    restored = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    begins = in_turn(start, start + n_prefix, start + n_prefix + n_middle)
    for piece, place in displaced(len(restored), begins, in_turn(prefix, middle, suffix)):
        restored[piece] = data[place]
    return as_texts(restored, np.append(0, ends))


def restore_texts(rearranged: DataFrame) -> DataFrame:
    """``rearranged`` (the result of :func:`fill_in_middle`) with the original text as column ``text``."""

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "output"):
                text = restored_texts(part.column("output"), part.column("form"))
                yield pa.RecordBatch.from_arrays([*part.columns, text], [*part.schema.names, "text"])

    return rearranged.mapInArrow(restore, f"{SCHEMA}, text string")
