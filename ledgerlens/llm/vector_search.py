"""Exact search for the vectors with the highest inner products.

Vectors are treated as sparse rows of terms.  A block of rows becomes an
inverted index with one posting list a term.  Each query goes through its
terms one by one and adds its weighted postings to a dense array of scores, one
for each row of the block.  The best of each block are then merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.vector_blocks import best_rows, compare_in_blocks, entries


class Postings:
    """For each term, the rows that hold it and their values."""

    def __init__(self, vectors: pa.ChunkedArray) -> None:
        row, term, value = entries(vectors)
        held = np.flatnonzero(value)
        held = held[np.argsort(term[held], kind="stable")]
        terms, starts = np.unique(term[held], return_index=True)
        self.size = len(vectors)
        self.lists = {
            t: (self._rows(r), v)
            for t, r, v in zip(terms.tolist(), np.split(row[held], starts[1:]), np.split(value[held], starts[1:]))
        }

    def _rows(self, rows: np.ndarray) -> np.ndarray | slice:
        return slice(None) if len(rows) == self.size else rows  # a list of all rows needs no positions

    def scores(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Inner products of one query with every row."""
        total = np.zeros(self.size, np.int64)
        for term, weight in zip(terms.tolist(), weights):
            if weight and term in self.lists:
                rows, values = self.lists[term]
                total[rows] += weight * values
        return total


def nearest_by_product(queries: DataFrame, rows: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` rows with the highest integer inner product for each query, all if there are fewer.

    Both tables come from :func:`~ledgerlens.llm.vector_blocks.integer_vectors`.
    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``.  Ties go to the
    smaller id.  Rows with the query's own id are no candidates for it.  Equal
    rows under different ids all count, and a query that is repeated is answered
    each time.  Vectors of unequal length are compared as if the shorter one
    ended in zeros.  Scores must fit in 64 bits.  Empty tables give no rows.
    """
    schema = "query long, query_id long, id long, score long"

    def search(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
        index, ids = Postings(row_block["vector"]), row_block["id"].to_numpy()
        owner, terms, weights = entries(query_block["vector"])
        bounds = np.searchsorted(owner, np.arange(len(query_block) + 1))
        found = []
        for i, (query, own) in enumerate(zip(query_block["row"].to_pylist(), query_block["id"].to_pylist())):
            scores = index.scores(terms[bounds[i] : bounds[i + 1]], weights[bounds[i] : bounds[i + 1]])
            best = best_rows(scores, ids, np.flatnonzero(ids != own), count)
            found.append((np.full(len(best), query), np.full(len(best), own), ids[best], scores[best]))
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        return pa.table(columns, names=["query", "query_id", "id", "score"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    merged = compare_in_blocks(queries, rows, search, schema).withColumn("rank", F.row_number().over(order))
    return merged.where(F.col("rank") <= count).select("query_id", "rank", "id", "score")
