"""Mining hard negatives: rows of other labels that score close to an anchor's positives.

Scores are exact integer inner products, found without multiplying vectors.
For each eight dimensions of an anchor, a table holds the sums of all 256
subsets of its components.  A row's components are cut into bit planes, and the
bits of eight dimensions form a byte, which picks the subset's sum.  Doubling
the total from plane to plane gives the product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import stored
from ledgerlens.llm.vector_blocks import best_rows, compare_in_blocks, entries

ANCHORS_AT_ONCE = 64  # their tables and scores stay within a few megabytes


def grouped(vectors: pa.ChunkedArray, groups: int) -> np.ndarray:
    """Vectors as rows of ``groups`` times eight components, ended by zeros."""
    row, place, value = entries(vectors)
    dense = np.zeros((len(vectors), groups * 8), np.int64)
    dense[row, place] = value
    return dense.reshape(-1, groups, 8)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of dimensions and each byte, the sum of the components whose bits are set, for every anchor."""
    count, groups, _ = anchors.shape
    sums = np.zeros((groups, 256, count), np.int64)
    for bit in range(8):
        half = 1 << bit
        sums[:, half : 2 * half] = sums[:, :half] + anchors[:, :, bit].T[:, None]
    return sums


def bit_planes(rows: np.ndarray) -> list[np.ndarray]:
    """One byte a group for each bit of the components, highest first; the highest is the sign in two's complement."""
    width = max(int(rows.max(initial=0)), ~int(rows.min(initial=0))).bit_length() + 1
    return [np.packbits((rows >> bit & 1).astype(np.uint8), axis=2, bitorder="little")[:, :, 0] for bit in reversed(range(width))]


def products(sums: np.ndarray, planes: list[np.ndarray]) -> np.ndarray:
    """Inner products, one row for each row of the planes and one column for each anchor."""
    total = None
    for plane in planes:
        looked_up = sums[0][plane[:, 0]]
        for group in range(1, len(sums)):
            looked_up += sums[group][plane[:, group]]
        total = -looked_up if total is None else (total << 1) + looked_up
    return total


def scored(anchors: pa.Table, rows: pa.Table):
    """Each anchor's place in its block with its scores for all ``rows``."""
    longest = max(entries(table["vector"])[1].max(initial=0) for table in (anchors, rows)) + 1
    groups = -(-int(longest) // 8)
    planes, own = bit_planes(grouped(rows["vector"], groups)), grouped(anchors["vector"], groups)
    for start in range(0, len(own), ANCHORS_AT_ONCE):
        scores = np.ascontiguousarray(products(subset_sums(own[start : start + ANCHORS_AT_ONCE]), planes).T)
        yield from enumerate(scores, start)


def as_table(found: list[tuple], names: list[str]) -> pa.Table:
    columns = zip(*found) if found else [[np.zeros(0, np.int64)]] * len(names)
    return pa.table([np.concatenate(c).astype(np.int64) for c in columns], names=names)


def positives(anchors: DataFrame, rows: DataFrame, count: int) -> DataFrame:
    """Each anchor's ``count`` best other rows of its own label, as an array in column ``positives``."""

    def nearest(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
        found = []
        labels = row_block["label"].to_numpy()
        mark = anchor_block["label"].to_numpy()
        for label in np.intersect1d(mark, labels):
            mine, theirs = anchor_block.filter(mark == label), row_block.filter(labels == label)
            ids, names, keys = theirs["id"].to_numpy(), mine["id"].to_numpy(), mine["row"].to_numpy()
            for i, scores in scored(mine, theirs):
                best = best_rows(scores, ids, np.flatnonzero(ids != names[i]), count)
                found.append((np.full(len(best), keys[i]), ids[best], scores[best]))
        return as_table(found, ["row", "positive_id", "positive_score"])

    near = compare_in_blocks(anchors, rows, nearest, "row long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("positive_score"), "positive_id"))
    kept = near.withColumn("place", place).where(F.col("place") <= count)
    return kept.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives"))


def hard_negatives(
    anchors: DataFrame, rows: DataFrame, positive_count: int = 5, negative_count: int = 10, band: tuple[int, int] = (30, 90)
) -> DataFrame:
    """The best-scoring rows of other labels whose score lies in a band below a positive's.

    Both tables come from :func:`~ledgerlens.llm.vector_blocks.integer_vectors`
    with a label.  An anchor's positives are its ``positive_count`` best other
    rows with its label.  For each of them the ``negative_count`` best rows of
    other labels are returned whose score is within ``band`` percent of the
    positive's, both ends included; all, if there are fewer.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id`` and
    both scores.  Ties go to the smaller id.  Equal rows under different ids all
    count.  An anchor alone in its label gives no rows, and neither does a
    positive with a negative score, whose band is empty.  Vectors of unequal
    length are compared as if the shorter one ended in zeros.  A hundred times a
    score must fit in 64 bits.
    """
    low, high = band
    known = stored(anchors.join(positives(anchors, rows, positive_count), "row"))

    def mined(anchor_block: pa.Table, row_block: pa.Table) -> pa.Table:
        ids, labels = row_block["id"].to_numpy(), row_block["label"].to_numpy()
        names, keys, mark = (anchor_block[c].to_numpy() for c in ("id", "row", "label"))
        near = anchor_block["positives"].to_pylist()
        found = []
        for i, scores in scored(anchor_block, row_block):
            others = np.flatnonzero(labels != mark[i])
            hundredfold = 100 * scores[others]
            for p in near[i]:
                score = p["positive_score"]
                inside = others[(hundredfold >= low * score) & (hundredfold <= high * score)]
                best = best_rows(scores, ids, inside, negative_count)
                same = (keys[i], names[i], p["place"], p["positive_id"], score)
                found.append((*(np.full(len(best), v) for v in same), ids[best], scores[best]))
        return as_table(found, columns)

    columns = ["row", "anchor_id", "place", "positive_id", "positive_score", "negative_id", "negative_score"]
    order = Window.partitionBy("row", "place").orderBy(F.desc("negative_score"), "negative_id")
    merged = compare_in_blocks(known, rows, mined, ", ".join(f"{c} long" for c in columns)).withColumn("rank", F.row_number().over(order))
    return merged.where(F.col("rank") <= negative_count).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
