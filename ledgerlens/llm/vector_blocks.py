"""Integer vectors, and comparing a set of queries with all of them in blocks.

Rows are dealt to blocks of bounded size by a number of their own, so neither a
frequent label nor repeated rows fill one block.  Every block of queries meets
every block of rows in one task, whatever their total number.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import stored

ROW_BLOCK, QUERY_BLOCK = 8192, 4096


def integer_vectors(df: DataFrame, id_column: str, vector_column: str, scale: int, label_column: str | None = None) -> DataFrame:
    """Rows as ``row`` (a unique number), ``id``, ``vector`` and, if named, ``label``, written to the shared folder.

    Each component x becomes floor(``scale`` * x), computed in doubles.  Rows
    whose vector is null or holds a null, NaN or infinite component are left
    out, as are rows without an id or without the named label.
    """
    finite = F.forall(vector_column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    given = [c for c in (id_column, label_column) if c]
    rows = df.where(finite).dropna(subset=given).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        *([F.col(label_column).alias("label")] if label_column else []),
    )
    return stored(rows.select(F.monotonically_increasing_id().alias("row"), "*"))


def compare_in_blocks(
    queries: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """``compare(block of queries, block of rows)`` for every pair of blocks, as one table.

    Both sides need the column ``row``.  The blocks of one side are repeated
    once for each block of the other.
    """
    n_queries, n_rows = (max(1, math.ceil(df.count() / size)) for df, size in ((queries, QUERY_BLOCK), (rows, ROW_BLOCK)))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.withColumns({
            own: F.pmod(F.xxhash64("row"), F.lit(blocks)),
            other: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))),
        }).groupBy("query_block", "row_block")

    # Queries are often rows of the same table.  Without columns of their own, Spark takes those of
    # the other side for unused where only part of the result is read, and leaves them out.
    rows = rows.select(*[F.col(c).alias(c) for c in rows.columns])
    left = dealt(queries, "query_block", n_queries, "row_block", n_rows)
    return left.cogroup(dealt(rows, "row_block", n_rows, "query_block", n_queries)).applyInArrow(compare, schema)


def entries(vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All components of a column of vectors: their row, place in the vector, and value."""
    whole = vectors.combine_chunks()
    lengths = whole.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return row, place, whole.flatten().to_numpy(zero_copy_only=False)


def best_rows(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores among ``allowed`` positions, in order; ties go to smaller ids."""
    if len(allowed) > count:
        values = scores[allowed]
        allowed = allowed[values >= np.partition(values, -count)[-count]]  # with all that tie for the last place
    return allowed[np.lexsort((ids[allowed], -scores[allowed]))[:count]]
