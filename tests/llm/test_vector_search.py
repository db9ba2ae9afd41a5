"""Vector searches against exhaustive ones, with copies, ties and unusable vectors."""

import numpy as np
import pytest

from microrec.llm import vector_blocks
from microrec.llm.inner_product import top_inner_products
from microrec.llm.nearest import nearest_vectors


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    rows = {i: v for i, v in enumerate(rng.normal(size=(300, 8)).astype(np.float32).astype(float))}
    rows |= {300 + i: rows[7] for i in range(40)}  # copies: ties go to smaller ids
    return rows | {400: np.zeros(8)}


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(500, None), (501, []), (502, [1.0, None] * 4), (503, [float("nan")] * 8), (504, [float("inf")] * 8), (None, [1.0] * 8), (505, [1.0, 2.0])]
    return spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] + odd, "id long, vector array<double>")


def best(scores, query, k=5):
    others = [(-s, i) for i, s in scores.items() if i != query]
    return [(i, -s) for s, i in sorted(others)[:k]]


def lists(df):
    found = {}
    for row in df.orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    return found


@pytest.mark.parametrize("slice_rows", [16384, 50])
def test_searches_equal_exhaustive_ones(table, vectors, monkeypatch, slice_rows):
    monkeypatch.setattr(vector_blocks.search_blocks, "__defaults__", (slice_rows,))
    found = lists(nearest_vectors(table.where("id % 7 = 0"), table, 5))
    whole = {i: np.floor(256 * v).astype(int) for i, v in vectors.items()}
    products = lists(top_inner_products(table.where("id % 7 = 0"), table, 5))
    for query in (i for i in vectors if i % 7 == 0):
        assert products[query] == best({i: int(v @ whole[query]) for i, v in whole.items()}, query)
        q = vectors[query]
        if q.any():
            cosine = {i: round(float(v @ q / np.linalg.norm(v) / np.linalg.norm(q)), 12) for i, v in vectors.items() if v.any()}
            assert [i for i, _ in found[query]] == [i for i, _ in best(cosine, query)]
    assert 400 not in found and 505 not in found


def test_empty_tables(table):
    assert nearest_vectors(table.where("false"), table, 5).count() == 0
    assert top_inner_products(table, table.where("false"), 5).count() == 0
