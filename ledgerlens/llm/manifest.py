"""A Merkle tree over all rows of a dataset, with a proof for each row.

Rows are leaves, numbered in order within their tree.  The digits of that number
to base eight tell where a leaf stands on each level.  Grouping the digits away,
lowest first, joins eight nodes into their parent, which keeps them as nested
structs.  A block of four levels holds 4096 leaves at most, and the blocks'
own nodes are the leaves of the next, much smaller table.  From the top down,
each block then unfolds into its leaves and gives them the digests beside their
way up: the way above a block reaches it as one more row of its group, so
nothing is joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.components import stored

FAN, LEVELS = 8, 4  # nodes under a parent; levels in a block
BLOCK = FAN**LEVELS
STEPS = "array<struct<left:string,right:string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as ``-`` if null, else its length in UTF-8 bytes, ``:`` and its text."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``place``, from 0 in each ``tree`` by ``order``, and ``size``, the tree's leaves; written to the shared folder.

    Leaves are range-partitioned, so a tree of any size spreads over many tasks.
    Only the partitions' sizes are added up.
    """
    number = F.monotonically_increasing_id()  # the partition, then 33 bits for the row in it
    rows = stored(leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).select("*", number.alias("number")))
    part, tree = F.shiftright("number", 33).alias("part"), F.struct("tree").alias("key")  # a struct equals itself with a null inside
    parts = rows.groupBy(tree, part).agg(F.count(F.lit(1)).alias("held"), F.min("number").alias("first"))
    whole = Window.partitionBy("key")
    before = F.sum("held").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    sizes = parts.select(
        "key", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("held").over(whole).alias("size")
    )
    placed = rows.select("*", tree, part).join(sizes, ["key", "part"])
    return stored(placed.withColumn("place", F.col("number") + F.col("shift")).drop("key", "part", "number", "shift"))


def rolled_up(leaves: DataFrame) -> DataFrame:
    """One row for each block of ``leaves``: its place, the tree's number of blocks, and ``node`` with all its leaves nested.

    A node alone on its level is the tree's top and moves up unchanged.
    """
    digits = [F.shiftright("place", 3 * level).bitwiseAND(FAN - 1).alias(f"digit_{level}") for level in range(LEVELS)]
    rows = leaves.select(
        "tree", F.shiftright("place", 3 * LEVELS).alias("block"), "size", *digits, F.struct("digest", "item").alias("node")
    ).repartition("tree", "block")  # all groups below lie within these
    for level in range(LEVELS):
        above = [f"digit_{k}" for k in range(level + 1, LEVELS)]
        run = F.sort_array(F.collect_list(F.struct(F.col(f"digit_{level}").alias("digit"), "node")))
        rows = rows.groupBy("tree", "block", "size", *above).agg(run.alias("run"))
        digests = F.transform("run", lambda child: child["node"]["digest"])
        digest = F.when(F.col("size") > FAN**level, F.sha2(joined(digests), 256)).otherwise(digests[0])
        node = F.struct(digest.alias("digest"), F.transform("run", lambda child: child["node"]).alias("nodes"))
        rows = rows.select("tree", "block", "size", *above, node.alias("node"))
    return rows


def as_leaves(blocks: DataFrame) -> DataFrame:
    """The blocks' own nodes as the leaves of the next table; each keeps its place as ``item``."""
    return blocks.select(
        "tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"),
        F.col("node")["digest"].alias("digest"), F.struct("tree", "block").alias("item"),
    )


def unfolded(blocks: DataFrame, ways: DataFrame) -> DataFrame:
    """Every leaf's ``item``, ``digest``, ``way`` up and the ``tops`` it leads to.

    ``ways`` has the way and tops (tree, block, way, tops) above each block.
    """
    reached = blocks.unionByName(ways, allowMissingColumns=True).groupBy("tree", "block")
    rows = reached.agg(*(F.first(c, ignorenulls=True).alias(c) for c in ("size", "node", "way", "tops")))

    def beside(node: Column, at: Column) -> Column:
        left, right = F.slice("digests", F.lit(1), at), F.slice("digests", at + 2, F.lit(FAN))
        return F.struct(node.alias("node"), F.struct(joined(left).alias("left"), joined(right).alias("right")).alias("step"))

    for level in reversed(range(LEVELS)):
        rows = (
            rows.withColumn("digests", F.transform("node.nodes", lambda node: node["digest"]))
            .select("size", "way", "tops", F.inline(F.transform("node.nodes", beside)))
            .withColumn("way", F.when(F.col("size") > FAN**level, F.concat(F.array("step"), "way")).otherwise(F.col("way")))
        )
    return rows.select("node.item", "node.digest", "way", "tops")


def block_tables(leaves: DataFrame) -> list[DataFrame]:
    """Blocks of the leaves, blocks of these blocks, and so on until every tree is a single block."""
    tables = [stored(rolled_up(leaves))]
    while (tables[-1].agg(F.max("size")).first()[0] or 0) > BLOCK:
        tables.append(stored(rolled_up(as_leaves(tables[-1]))))
    return tables


def manifest(leaves: DataFrame, order: list[str]) -> DataFrame:
    """A proof for every leaf of a forest whose trees are joined under one root.

    ``leaves`` has ``tree`` (the tree's name), the columns of ``order``,
    ``digest`` (hexadecimal text) and ``item``, a struct that names the leaf and
    comes back with it.  Trees hold their leaves in ascending ``order``.  On each
    level, eight neighbours become the digest of their joined digests; the last
    run may be shorter.  The trees' tops, by name with null first, are joined
    alike.

    Returns ``item``, ``digest``, ``way`` (from the leaf up, the digests left and
    right of it on each level) and ``tops`` (the tree's top and the root).
    Repeated leaves all count.  Leaves that tie in ``order`` stand in the order in
    which they are stored.  Nulls come first.  No leaves give no rows.
    """
    trees = block_tables(numbered(leaves, order))
    named = trees[-1].select(
        F.lit(0).alias("tree"), F.col("tree").alias("name"), "node.digest", F.struct("tree", "block").alias("item")
    )
    forest = block_tables(numbered(named, ["name"]))
    ways = forest[-1].select("tree", "block", F.array().cast(STEPS).alias("way"), F.array("node.digest").alias("tops"))
    for blocks in reversed(forest):
        ways = unfolded(blocks, ways).select("item.*", "digest", "way", "tops")
    ways = ways.withColumn("tops", F.concat(F.array("digest"), "tops"))
    for blocks in reversed(trees[1:]):
        ways = unfolded(blocks, ways.drop("digest")).select("item.*", "digest", "way", "tops")
    return unfolded(trees[0], ways.drop("digest"))


def proof_digest(way: Column) -> Column:
    """SHA-256 of all digests beside the way, level by level and from left to right."""
    return F.sha2(joined(F.transform(way, lambda step: F.concat(step["left"], step["right"]))), 256)


def root_from(digest: Column, way: Column) -> Column:
    """The root that a leaf with this digest leads to; the true root only if the leaf is unchanged."""
    return F.aggregate(way, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))
