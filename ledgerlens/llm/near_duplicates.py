"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Fingerprints are cut into a ring of more segments than ``max_bits``.  If two differ
in at most ``max_bits`` bits, some segment starts a chain along the ring on
which the first l segments never differ in more than ``l * max_bits /
segments`` bits, for every l.  So the first segment of the chain is equal and
the second differs in one bit at most.  Joining on both finds every pair;
the rest of the chain discards most accidental matches before the distance of
the whole fingerprints is taken.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import connected_components, stored
from ledgerlens.llm.words import split_words, type_of

BITS = 64
HASH_SEED = 42


def simhash(text: str | None, shingle_words: int) -> int:
    """Majority bits of the XXH64 values of all word shingles, as an unsigned number.

    A text of fewer words is one shingle; a text without words gives zero.
    """
    words = split_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join(
        [digest(joined[s:e], HASH_SEED) for s, e in zip(starts[: len(words) - span].tolist(), ends[span:].tolist())]
    )
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, BITS // 8), axis=1)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big")


def fingerprints(docs: DataFrame, id_column: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint) of every row; the 64 bits are stored as a signed long."""

    def per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(values.view(np.int64))], names=[id_column, "fingerprint"]
            )

    schema = f"`{id_column}` {type_of(docs, id_column)}, fingerprint long"
    return docs.select(id_column, "text").mapInArrow(per_batch, schema)


def segment_bounds(max_bits: int) -> list[tuple[int, int]]:
    """(first bit, width) of each segment of the ring."""
    count = max(max_bits + 1, 3)  # two segments fit one key
    edges = [round(i * BITS / count) for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def segment(value: Column, bounds: tuple[int, int]) -> Column:
    return F.shiftrightunsigned(value, bounds[0]).bitwiseAND(F.lit((1 << bounds[1]) - 1))


def close_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of distinct fingerprints, a < b, that differ in ``max_bits`` bits at most."""
    ring = segment_bounds(max_bits)
    count = len(ring)
    value = F.col("fingerprint")

    def keys(near: bool) -> Column:
        """For each place on the ring, the two first segments of a chain; ``near``: also with any one bit of the second flipped."""
        made = []
        for i in range(count):
            second = ring[(i + 1) % count]
            base = (
                F.shiftleft(segment(value, ring[i]), second[1])
                .bitwiseOR(segment(value, second))
                .bitwiseOR(F.lit(i << (ring[i][1] + second[1] + 1)))
            )
            made.append(base)
            if near:
                made += [base.bitwiseXOR(F.lit(1 << bit)) for bit in range(second[1])]
        return F.explode(F.array(*made))

    if max_bits == 0:
        return prints.select(value.alias("a"), value.alias("b")).where("a < b")
    stay = prints.select(keys(False).alias("key"), value.alias("a"))
    probe = prints.select(keys(True).alias("key"), value.alias("b"))
    differ = F.col("a").bitwiseXOR(F.col("b"))

    def chain_from(i: int) -> Column:
        """Every start of the chain at segment ``i`` stays within its share of the budget."""
        bits, within = F.lit(0), F.lit(True)
        for length in range(1, count):
            bits = bits + F.bit_count(segment(differ, ring[(i + length - 1) % count]))
            within = within & (bits <= length * max_bits // count)
        return within

    some_chain = chain_from(0)
    for i in range(1, count):
        some_chain = some_chain | chain_from(i)
    # Spark takes exploded keys for as small as their fingerprints and would broadcast them.
    return (
        stay.join(probe.hint("merge"), "key")
        .where(F.col("a") < F.col("b"))
        .where(some_chain)
        .where(F.bit_count(differ) <= max_bits)
        .select("a", "b")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, *, id_column: str = "doc_id", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Groups of documents that are linked by fingerprints within ``max_bits`` bits.

    Returns one row per row of ``docs``: its id, ``fingerprint`` (long) and
    ``component_id``, the smallest id that any chain of links reaches.

    Equal fingerprints are joined by one aggregate, so exact copies cost no
    pairs.  Null and empty texts have fingerprint zero and are linked like any
    other.  A null id counts only where its whole group has no other; then
    ``component_id`` is null.  Repeated ids keep a row each.  An empty table
    gives no rows.  Other columns are ignored.  All joins are merge joins, so no
    table that grows with ``docs`` passes through the driver.
    """
    prints = stored(fingerprints(docs, id_column, shingle_words))
    smallest = stored(prints.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")))
    links = close_pairs(smallest.select("fingerprint"), max_bits)
    member = connected_components(links).select(F.col("node").alias("fingerprint"), "root")
    rooted = stored(
        smallest.join(member.hint("merge"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    )
    component = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    of_print = stored(rooted.join(component.hint("merge"), "root").select("fingerprint", "component_id"))
    return prints.join(of_print.hint("merge"), "fingerprint").select(id_column, "fingerprint", "component_id")
