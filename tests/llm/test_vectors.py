import math
import random

import pytest

from ledgerlens.llm import vector_blocks
from ledgerlens.llm.hard_negatives import hard_negatives
from ledgerlens.llm.vector_blocks import integer_vectors
from ledgerlens.llm.vector_search import nearest_by_product

SCHEMA = "vec_id long, embedding array<float>, label int, row string, score string, query_block string, place string"


def rows_with_odd_ones(seed, count=300, width=12):
    """Made-up vectors: ties, copies, zeros, and rows that take no part."""
    pick = random.Random(seed)
    rows = [(i, [round(pick.uniform(-1, 1), 1) for _ in range(width)], pick.choice([0, 0, 0, 1, 2, 3])) for i in range(count)]
    rows += [(1000 + i, rows[0][1], i % 2) for i in range(40)]
    rows += [(2000, [0.0] * width, 1), (2100, None, 1), (2200, [float("nan")] * width, 0), (2300, [None] + [1.0] * (width - 1), 0)]
    rows += [(2400, [float("inf")] * width, 0), (2500, rows[5][1], None), (2600, [900.5] * width, 1), (2700, [], 1)]
    return rows


def table(spark, rows):
    return spark.createDataFrame([r + ("x",) * 4 for r in rows], SCHEMA)


def whole(rows, scale, spark):
    kept = {}
    for r in table(spark, rows).select("vec_id", "embedding", "label").collect():  # as 32-bit floats
        if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding):
            kept[r.vec_id] = ([math.floor(scale * x) for x in r.embedding], r.label)
    return kept


def product(a, b):
    return sum(x * y for x, y in zip(a, b))


@pytest.fixture(params=[(8192, 4096), (37, 3)], ids=["one block", "many blocks"])
def blocks(request, monkeypatch):
    monkeypatch.setattr(vector_blocks, "ROW_BLOCK", request.param[0])
    monkeypatch.setattr(vector_blocks, "QUERY_BLOCK", request.param[1])


def test_search_equals_comparing_all(spark, blocks):
    data = rows_with_odd_ones(1)
    rows = integer_vectors(table(spark, data), "vec_id", "embedding", 1024)
    found = nearest_by_product(rows.where("id % 20 = 0"), rows, 10).collect()
    kept, want = whole(data, 1024, spark), []
    for q in (i for i in kept if i % 20 == 0):
        scores = sorted((-product(kept[q][0], v), i) for i, (v, _) in kept.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_part_of_the_result_can_be_read(spark):
    rows = integer_vectors(table(spark, rows_with_odd_ones(3)), "vec_id", "embedding", 256, "label")
    asked = rows.where("id % 20 = 0")
    for found, column in ((nearest_by_product(asked, rows), "rank"), (hard_negatives(asked, rows), "rank")):
        whole_rows = found.collect()
        assert found.count() == len(whole_rows) > 0
        assert sorted(r[0] for r in found.select(column).collect()) == sorted(r[column] for r in whole_rows)


def test_negatives_equal_comparing_all(spark, blocks):
    data = rows_with_odd_ones(2)
    rows = integer_vectors(table(spark, data), "vec_id", "embedding", 256, "label")
    found = hard_negatives(rows.where("id % 20 = 0"), rows).collect()
    kept = {i: v for i, v in whole(data, 256, spark).items() if v[1] is not None}
    want = []
    for a in (i for i in kept if i % 20 == 0):
        scores = sorted((-product(kept[a][0], v), i) for i, (v, _) in kept.items() if i != a)
        for p, positive in [(-s, i) for s, i in scores if kept[i][1] == kept[a][1]][:5]:
            inside = [(-s, i) for s, i in scores if kept[i][1] != kept[a][1] and 30 * p <= -100 * s <= 90 * p]
            want += [(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(inside[:10], 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_few_rows_and_none(spark):
    rows = integer_vectors(table(spark, [(0, [1.0, 2.0], 1), (0, [1.0, 2.0], 1), (5, [3.0], 2)]), "vec_id", "embedding", 1, "label")
    found = nearest_by_product(rows.where("id = 0"), rows, 10).collect()
    assert [tuple(r) for r in found] == [(0, 1, 5, 3)] * 2  # a repeated query is answered each time
    assert hard_negatives(rows, rows).count() == 0
    none = integer_vectors(table(spark, []), "vec_id", "embedding", 1, "label")
    assert nearest_by_product(none, none).count() == hard_negatives(none, none).count() == 0
