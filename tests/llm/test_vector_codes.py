"""Vector codes against a plain Lloyd's algorithm on all points."""

import hashlib

import numpy as np
import pytest

from microrec.llm import queries, vector_codes


def expected(vectors, parts, entries, rounds):
    """Codes and errors by id, and the codebooks, from (id, whole components)."""
    ids, points = zip(*sorted(vectors))
    points = np.array(points).reshape(len(ids), parts, -1)
    books = points[:entries].copy()
    for turn in range(rounds + 1):
        away = ((points[:, None] - books) ** 2).sum(axis=3)
        code = away.argmin(axis=1)
        if turn == rounds:
            return {i: (tuple(c), int(e)) for i, c, e in zip(ids, code, away.min(axis=1).sum(axis=1))}, books.transpose(1, 0, 2)
        for part in range(parts):
            for entry in range(len(books)):
                own = points[code[:, part] == entry, part]
                if len(own):
                    books[entry, part] = own.sum(axis=0) // len(own)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(6)
    rows = np.concatenate([rng.normal(size=(700, 32)) * 0.2, np.repeat(rng.normal(size=(1, 32)), 300, axis=0), np.zeros((3, 32))])
    return [(int(i), row.tolist(), int(i) % 3 or None) for i, row in zip(rng.permutation(len(rows)), rows)]


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(-1, None), (-2, []), (-3, [1.0, None] * 16), (-4, [float("nan")] * 32), (-5, [float("inf")] * 32), (None, [1.0] * 32), (9999, [1.0])]
    return spark.createDataFrame([*vectors, *((i, v, 1) for i, v in odd)], "id long, vector array<double>, label int").repartition(3)


@pytest.mark.parametrize("entries", [1, 64])
def test_equals_plain_version(table, vectors, entries):
    whole = [(i, np.floor(256 * np.array(v)).astype(int)) for i, v, _ in vectors]
    codes, books = expected(whole, 16, entries, 2)
    found, found_books = vector_codes.compress_vectors(table, 16, entries, 2)
    assert np.array_equal(found_books, books)
    assert {r.id: (tuple(r.code), r.error) for r in found.collect()} == codes


def test_trees_assign_whole_nodes():
    rng = np.random.default_rng(7)
    centres = rng.integers(-1000, 1000, (20, 4))
    points = (centres[:, None] + rng.integers(-9, 9, (20, 200, 4))).reshape(-1, 4)
    begin, entry = vector_codes.CoverTree(points).assign(centres)
    assert len(begin) < len(points) / 20


def test_query_sums_errors_by_label(spark, table, vectors, tmp_path):
    table.selectExpr("id as vec_id", "vector as embedding", "label").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = queries.compressed_embeddings(spark, str(tmp_path)).collect()
    codes, books = expected([(i, np.floor(256 * np.array(v)).astype(int)) for i, v, _ in vectors], 16, 64, 2)
    label = {i: x for i, _, x in vectors}
    total = {x: sum(codes[i][1] for i in codes if label[i] == x) for x in {*label.values()}}
    digest = hashlib.sha256(",".join(str(x) for x in books.ravel()).encode()).hexdigest()
    assert sorted(map(tuple, found)) == sorted(
        (i, bytes(code).hex(), error, total[label[i]], digest) for i, (code, error) in codes.items()
    )


def test_nothing_to_compress(table):
    codes, books = vector_codes.compress_vectors(table.where("id < 0"), 16)
    assert codes.columns == ["id", "label", "code", "error"] and codes.count() == 0 and books.size == 0
