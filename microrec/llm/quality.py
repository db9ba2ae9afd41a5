"""Text quality by regularised quadratic discriminant analysis over document statistics.

Each text is summed up by a few transformed statistics (length, shares of kinds of characters,
word repetition).  Per class, a mean and a covariance matrix are estimated from all labelled
rows and shrunk towards the pooled diagonal; a text's score is the posterior probability of
the good class, from the difference of the two Gaussian log densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from microrec.llm.chunks import text_slices

STATISTICS = [
    "log_words", "word_length", "upper", "digits", "punctuation", "spaces", "lines", "non_ascii",
    "bare_words", "marked_words", "distinct_words", "repeated_words",
]
SCHEMA = "doc_id long, statistics array<double>"
SHRINKAGE = 0.1

_KIND = np.full(256, 6, np.uint8)  # 6: bytes of characters beyond ASCII
_KIND[:128] = 4  # punctuation and control characters
for _kind, _chars in enumerate(["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t"]):
    _KIND[list(_chars.encode())] = _kind
_KIND[list(b"\r\n")] = 5


def _log_odds(part, whole):
    return np.log((part + 0.5) / (whole - part + 0.5))


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of :data:`STATISTICS` per text; a null text counts as an empty one."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    n, size = len(texts), np.diff(ends)
    doc = np.repeat(np.arange(n), size)
    kinds = np.bincount(doc * 8 + _KIND[data], minlength=8 * n).reshape(n, 8)

    parts = pc.split_pattern_regex(texts.cast(pa.large_string()), r"\s+")
    coded = parts.flatten().dictionary_encode()
    of_doc = np.repeat(np.arange(n), np.diff(np.asarray(parts.offsets, np.int64)))
    code = np.asarray(coded.indices, np.int64)
    length = np.asarray(pc.binary_length(coded.dictionary), np.int64)
    bare = np.asarray(pc.match_substring_regex(coded.dictionary, r"^[!-/:-@\[-`{-~]+$"))
    marked = np.asarray(pc.match_substring_regex(coded.dictionary, r"[!-/:-@\[-`{-~]{2}$"))
    real = length[code] > 0
    of_doc, code = of_doc[real], code[real]

    def tally(which=None):
        return np.bincount(of_doc if which is None else of_doc[which], minlength=n)

    words = tally()
    again = np.flatnonzero((np.diff(code) == 0) & (np.diff(of_doc) == 0))
    distinct = np.unique(of_doc * (len(length) + 1) + code) // (len(length) + 1)
    return np.stack(
        [
            np.log1p(words),
            np.log1p(size / (words + 1)),
            *(_log_odds(kinds[:, k], size) for k in (1, 2, 4, 3, 5, 6)),
            _log_odds(tally(bare[code]), words),
            _log_odds(tally(marked[code]), words),
            _log_odds(np.bincount(distinct.astype(np.int64), minlength=n), words),
            _log_odds(tally(again), words),
        ],
        axis=1,
    )


#: Bytes of text that are described at once; this takes about 20 times as much memory.
STATISTICS_BYTES = 2_000_000


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, limit=STATISTICS_BYTES):
            rows = text_statistics(part.column("text"))
            values = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), values.cast(pa.list_(pa.float64()))], ["doc_id", "statistics"]
            )


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``statistics`` of every row's whole text."""
    return docs.select("doc_id", "text").mapInArrow(_statistics, SCHEMA)


@dataclass
class QualityModel:
    """Means, inverse Cholesky factors and constants of the two classes' log densities."""

    means: np.ndarray
    whiteners: np.ndarray
    constants: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        logs = [
            c - 0.5 * np.square((rows - m) @ w.T).sum(axis=1)
            for m, w, c in zip(self.means, self.whiteners, self.constants)
        ]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def fit_quality(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> QualityModel:
    """Fit on all rows of ``statistics`` and ``quality`` (0 or 1; rows with other labels are left out).

    Spark sums counts, values and products per class; only those sums reach the driver.  A
    class without rows gets the pooled estimate, so that scores stay defined.
    """
    d = len(STATISTICS)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, 1 + d, 1 + d))
        for batch in batches:
            label = np.asarray(batch.column("quality"))
            rows = np.asarray(batch.column("statistics").flatten()).reshape(-1, d)
            rows = np.hstack([np.ones((len(rows), 1)), rows])
            for k in (0, 1):
                total[k] += rows[label == k].T @ rows[label == k]
        cells = np.arange(total.size)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), pa.array(total.ravel())], ["cell", "total"])

    known = labelled.where(F.col("quality").isin(0, 1)).select(F.col("quality").cast("int"), "statistics")
    cells = known.mapInArrow(sums, "cell int, total double").groupBy("cell").agg(F.sum("total")).collect()
    moments = np.zeros(2 * (1 + d) ** 2)
    for cell, total in cells:
        moments[cell] = total
    moments = moments.reshape(2, 1 + d, 1 + d)

    def estimate(moment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = max(moment[0, 0], 1)
        mean = moment[0, 1:] / n
        return mean, moment[1:, 1:] / n - np.outer(mean, mean)

    pooled_mean, pooled = estimate(moments.sum(axis=0))
    target = np.diag(np.diag(pooled) + 1e-3)
    means, whiteners, constants = [], [], []
    for moment in moments:
        mean, covariance = estimate(moment) if moment[0, 0] else (pooled_mean, pooled)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * target)
        means.append(mean)
        whiteners.append(np.linalg.inv(factor))
        constants.append(np.log(moment[0, 0] + 1) - np.log(np.diag(factor)).sum())
    return QualityModel(np.array(means), np.array(whiteners), np.array(constants))


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``: 0 to 1, higher where the good class is likelier."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.asarray(batch.column("statistics").flatten()).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(rows))], ["doc_id", "score"])

    return statistics.mapInArrow(score, "doc_id long, score double")
