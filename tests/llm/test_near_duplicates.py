import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerlens.llm.near_duplicates import close_pairs, near_duplicate_groups, simhash
from tests.llm.rows import ODD_TEXTS, documents, prose


def slow_simhash(text, shingle):
    words = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).encode().split()
    if not words:
        return 0
    parts = [b" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash(text, 4) == slow_simhash(text, 4)


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4, 6])
def test_all_close_pairs_are_found(spark, max_bits):
    pick = random.Random(max_bits)
    values = {pick.getrandbits(64) for _ in range(40)} | {0, (1 << 64) - 1}
    for value in list(values):
        for distance in range(1, max_bits + 2):
            for bit in pick.sample(range(64), distance):
                value ^= 1 << bit
            values.add(value)
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    found = {(r.a, r.b) for r in close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits).collect()}
    near = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= max_bits}
    assert found == near


def brute_groups(texts, max_bits):
    prints = [slow_simhash(t, 4) for t in texts]
    root = list(range(len(texts)))
    for _ in texts:
        for i in range(len(texts)):
            for j in range(len(texts)):
                if (prints[i] ^ prints[j]).bit_count() <= max_bits:
                    root[i] = min(root[i], root[j])
    return root


def test_groups_reach_over_chains_of_links(spark):
    base = prose(5, 400).split()
    texts = list(ODD_TEXTS)
    for step in range(12):  # each copy differs from the last by one more word
        base[step * 30] = f"changed{step}"
        texts.append(" ".join(base))
    rows = near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(brute_groups(texts, 4)))


def test_null_ids_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b"), (None, "c d e f g")], "doc_id long, text string")
    got = sorted((r.doc_id is None, r.doc_id, r.component_id or -1) for r in near_duplicate_groups(rows).collect() if r.doc_id)
    assert got == [(False, 3, 3), (False, 3, 3)]
    nulls = [r.component_id for r in near_duplicate_groups(rows).collect() if r.doc_id is None]
    assert sorted(nulls, key=str) == [3, None]
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_links_are_found_without_the_memory_of_the_driver(spark, tmp_path):
    spark.range(50).select(F.xxhash64("id").alias("fingerprint")).write.parquet(f"{tmp_path}/prints")
    links = close_pairs(spark.read.parquet(f"{tmp_path}/prints"), 4)
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
