import numpy as np
import pandas as pd
import pytest
from ledgerlens.operators.models import knn_approx_candidates

COORDS = ["a", "b", "c"]


def clustered(rng, count):
    """Made-up points: dense clusters, a few far away, many on one spot and ties on a coarse grid."""
    dense = rng.normal(rng.choice([0.0, 5.0, 5.1], (count, 1)), 0.01, (count, 3))
    return np.concatenate([dense, rng.normal(0, 1000, (20, 3)), np.full((count // 3, 3), 2.0), rng.integers(0, 4, (count, 3))])


def test_approximate_search_stands_many_rows_at_one_point(spark):
    # made-up rows; their pairs would number 900 million
    refs = spark.range(30_000).selectExpr("id as rid", "double(id) as y", "1.0D as a", "if(id < 20, id, 2.0D) as b")
    queries = spark.range(30_000).selectExpr("id as qid", "1.0D as a", "2.0D as b")
    found = knn_approx_candidates(queries, refs, ["a", "b"], k=3).groupBy("rid", "rank", "dist").count()
    assert sorted(map(tuple, found.collect())) == [(2, 1, 0.0, 30_000), (20, 2, 0.0, 30_000), (21, 3, 0.0, 30_000)]
