from pyspark.sql import functions as F

from ledgerlens.operators.features import random_split, stratified_split
from ledgerlens.plans.patients import patients_table
from ledgerlens.plans.rentals import rentals_table


def test_stratified_split_keeps_class_shares(spark, sf001):
    p = patients_table(spark, sf001)
    split = stratified_split(p, "id", "label", 0.2, 42).join(p.select("id", "label"), "id")
    assert split.count() == p.count()
    for r in split.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("split") == "test").alias("t")
    ).collect():
        assert abs(r["t"] - 0.2 * r["n"]) <= 1


def test_splits_ignore_partitioning_and_order(spark, sf001):
    p = patients_table(spark, sf001)
    a = {r["id"]: r["split"] for r in stratified_split(p, "id", "label").collect()}
    shuffled = p.repartition(7).orderBy(F.rand(3))
    b = {r["id"]: r["split"] for r in stratified_split(shuffled, "id", "label").collect()}
    assert a == b
    r = rentals_table(spark, sf001)
    x = {row["id"]: row["split"] for row in random_split(r, "id").collect()}
    y = {row["id"]: row["split"] for row in random_split(r.repartition(5), "id").collect()}
    assert x == y
    other = {row["id"]: row["split"] for row in random_split(r, "id", seed=7).collect()}
    assert other != x


def test_random_split_share_on_many_ids(spark):
    ids = spark.range(20_000)
    share = random_split(ids, "id").agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert abs(share - 0.2) <= 0.01
