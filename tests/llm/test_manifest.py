from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm.manifest import leaf_digest, manifest, proof_digest, root_from
from tests.llm.rows import ODD_TEXTS, documents


def digest(text):
    return sha256(text.encode()).hexdigest()


def slow_leaf(*values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def slow_tree(nodes):
    """The top digest, and for each node the digests left and right of its way."""
    ways, here = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for way, at in zip(ways, here):
            run = runs[at // 8]
            way.append(("".join(run[: at % 8]), "".join(run[at % 8 + 1 :])))
        nodes, here = [digest("".join(run)) for run in runs], [at // 8 for at in here]
    return nodes[0], ways


def slow_manifest(trees):
    """(item, digest, way, tops) for every leaf of ``trees``, {name: [(item, digest)]}."""
    names = sorted(trees, key=lambda n: (n is not None, (n or "").encode()))
    tops = {name: slow_tree([d for _, d in trees[name]]) for name in names}
    root, above = slow_tree([tops[name][0] for name in names])
    return {
        item: (leaf, way + above[i], [tops[name][0], root])
        for i, name in enumerate(names)
        for (item, leaf), way in zip(trees[name], tops[name][1])
    }


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 9, "a": 8, "b": 1, "é": 64, "z": 65}, {"a": 4097, "b": 513, None: 4096}, {str(i): i % 3 + 1 for i in range(20)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    trees = {name: [(f"{name}{i}", digest(f"{name}{i}")) for i in range(size)] for name, size in sizes.items()}
    rows = [(name, i, leaf, item) for name, leaves in trees.items() for i, (item, leaf) in enumerate(leaves)]
    leaves = spark.createDataFrame(rows[::-1], "tree string, i int, digest string, item string")
    proved = manifest(leaves.withColumn("item", F.struct("item")), ["i"])
    changed = F.when(F.col("item.item").endswith("7"), F.sha2(F.lit("changed"), 256)).otherwise(F.col("digest"))
    got = proved.select("item.item", "digest", "way", "tops", proof_digest(F.col("way")).alias("proof"), root_from(changed, F.col("way")).alias("folded")).collect()
    want = slow_manifest(trees)
    assert len(got) == len(rows)
    for r in got:
        leaf, way, tops = want[r.item]
        assert (r.digest, [tuple(s) for s in r.way], r.tops) == (leaf, way, tops)
        assert r.proof == digest("".join(left + right for left, right in way))
        assert (r.folded == tops[1]) == (not r.item.endswith("7"))


def test_leaf_digests_tell_nulls_and_lengths_apart(spark):
    docs = documents(spark, ODD_TEXTS)
    got = docs.select("doc_id", "text", leaf_digest(F.col("doc_id"), F.col("text"), F.col("n_chars")).alias("d"), "n_chars").collect()
    assert all(r.d == slow_leaf(r.doc_id, r.text, r.n_chars) for r in got)


def test_repeated_and_missing_leaves(spark):
    same = spark.createDataFrame([(None, None, digest("x"))] * 3, "tree string, i int, digest string").withColumn("item", F.struct("i"))
    assert {r.tops[1] for r in manifest(same, ["i"]).collect()} == {digest(digest("x") * 3)}
    assert manifest(same.limit(0), ["i"]).count() == 0
