"""Writers for report tables and the partitioned payment history."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.time import utc_instant
from ledgerlens.session import scratch_path

RUN_COLUMN = "run"
REPORTS_AT_ONCE = 4


def write_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of that name in shared storage, and read back."""
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def run_id(as_of: str | datetime) -> str:
    return utc_instant(as_of).strftime("%Y%m%dT%H%M%SZ")


def write_reports(
    spark: SparkSession, reports: dict[str, DataFrame], target: str, as_of: str | datetime
) -> DataFrame:
    """Write each report to ``target/<name>``, stamped ``created_at = as_of``.

    Tables are partitioned by run; dynamic partition overwrite replaces only
    this run's partition, so a rerun for the same ``as_of`` replaces its rows
    and other runs stay.  Returns ``(report, row_count)`` for the rows written,
    counted from the written partition (Parquet footers, no rescan of data).
    """
    stamp = utc_instant(as_of)
    rid = run_id(stamp)

    def write(name: str) -> tuple[str, int]:
        path = os.path.join(target, name)
        (
            reports[name].withColumn("created_at", F.lit(stamp))
            .withColumn(RUN_COLUMN, F.lit(rid))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(RUN_COLUMN)
            .parquet(path)
        )
        return name, spark.read.parquet(path).filter(F.col(RUN_COLUMN) == rid).count()

    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:  # small reports leave room for others
        counts = list(pool.map(write, reports))
    return spark.createDataFrame(counts, "report string, row_count long")


def replace_nights(spark: SparkSession, reports: DataFrame, path: str) -> DataFrame:
    """Write ``reports`` of many nights (``as_of``) to one table, a partition for each, and read the table.

    A night written before loses its old rows; nights that ``reports`` lacks stay.
    """
    run = F.date_format("as_of", "yyyyMMdd'T'HHmmss'Z'")
    (
        reports.withColumn(RUN_COLUMN, run)
        .repartition(RUN_COLUMN)  # one file a night
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(RUN_COLUMN)
        .parquet(path)
    )
    return spark.read.parquet(path).drop(RUN_COLUMN)


def read_report(spark: SparkSession, target: str, name: str, as_of: str | datetime) -> DataFrame:
    return (
        spark.read.parquet(os.path.join(target, name))
        .filter(F.col(RUN_COLUMN) == run_id(as_of))
        .drop(RUN_COLUMN)
    )


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def append_new_payments(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Append payments whose ``transaction_id`` is not yet in the history at ``target``.

    ``batch`` holds decoded valid payments with ``created_at`` and ``date``;
    within it the copy with the lowest (partition, offset) wins.  A payment's
    date never changes, so the existing history is only read for the dates
    present in the batch (partition pruning), and the anti-join makes a
    replayed or restarted load add nothing.  Returns the rows appended.
    """
    rest = [c for c in batch.columns if c not in ("transaction_id", "kafka_partition", "kafka_offset")]
    first = (
        batch.groupBy("transaction_id")
        .agg(F.min(F.struct("kafka_partition", "kafka_offset", *rest)).alias("r"))
        .select("transaction_id", *[F.col(f"r.{c}").alias(c) for c in rest])
    )
    if _exists(spark, target):
        dates = [r[0] for r in first.select("date").distinct().collect()]
        existing = spark.read.parquet(target).filter(F.col("date").isin(dates)).select("date", "transaction_id")
        new = first.join(existing, ["date", "transaction_id"], "left_anti")
    else:
        new = first
    # cut the lineage first: recomputing the anti-join after the append would find nothing new
    new = new.checkpoint(eager=True)
    new.write.mode("append").partitionBy("date").parquet(target)
    return new
