"""Connected components of a link table, without gathering links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import scratch_path


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, "tables")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the component's smallest node.

    Alternates two steps until nothing changes.  First every node's larger
    neighbours are linked to its smallest neighbour, then its smaller ones.
    Both keep components intact and turn each into a star within a
    logarithmic number of steps.  Rows between steps never outnumber the
    links, and each step is one aggregate and one merge join, which keeps them
    out of the driver's memory.
    """
    edges = stored(
        links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .where("hi <> lo")
        .distinct()
    )
    before = None
    while True:
        both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("near")).union(
            edges.select(F.col("lo").alias("node"), F.col("hi").alias("near"))
        )
        smallest = both.groupBy("node").agg(F.least("node", F.min("near")).alias("least"))
        larger = (
            both.where("near > node").join(smallest.hint("merge"), "node").select(F.col("near").alias("hi"), F.col("least").alias("lo"))
        ).distinct()
        smallest = larger.groupBy("hi").agg(F.min("lo").alias("least"))
        smaller = larger.join(smallest.hint("merge"), "hi").select(
            F.when(F.col("lo") == F.col("least"), F.col("hi")).otherwise(F.col("lo")).alias("hi"),
            F.col("least").alias("lo"),
        )
        edges = stored(smaller.where("hi <> lo").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
    return stars.union(edges.select(F.col("lo").alias("node"), F.col("lo").alias("root")).distinct())
