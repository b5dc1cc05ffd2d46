"""Bounded samples that depend on the rows alone, not on how they are stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.words import free_name

BUCKETS = 64


def sample_per_group(df: DataFrame, by: str, key: str, count: int) -> DataFrame:
    """The ``count`` rows of each value of ``by`` whose ``key`` has the smallest hashes.

    Groups are thinned in 64 buckets before one task sees what is left of a
    group.  Up to a ``count`` of 1000, Spark also thins them within each task
    that reads them.
    """
    bucket, place = free_name(df, "bucket"), free_name(df, "place")
    rows = df.withColumn(bucket, F.pmod(F.xxhash64(key, F.lit("bucket")), F.lit(BUCKETS)))
    for groups in ((by, bucket), (by,)):
        order = Window.partitionBy(*groups).orderBy(F.xxhash64(key), key)
        rows = rows.withColumn(place, F.row_number().over(order)).where(F.col(place) <= count).drop(place)
    return rows.drop(bucket)
