"""Job-level queries: batch report writers, the history load and stream replays.

Each takes a session and the folder holding the tables, runs the job into a
fresh location under the cluster's shared checkpoint folder and returns the
job's result as a DataFrame.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.time import utc_instant
from ledgerlens.operators import reports as R
from ledgerlens.operators import validation as V
from ledgerlens.operators.summaries import category_reports, daily_summaries
from ledgerlens.plans import messages
from ledgerlens.plans.messages import baseline, decoded_transactions, fraud_alerts, raw_messages
from ledgerlens.session import checkpoint_root, scratch_path, use_utc
from ledgerlens.sources import sinks
from ledgerlens.sources.tables import PAYMENTS, read_table
from ledgerlens.streaming import jobs as S
from ledgerlens.streaming.health import read_topic_health, start_topic_health
from ledgerlens.streaming.publish import TOPICS, read_published, start_publishing, topic_records
from ledgerlens.streaming.topic import TopicSource, flush_open_windows

RESTATED_NIGHTS = 90


def _shared_window(spark: SparkSession, base: str, as_of=R.AS_OF) -> DataFrame:
    """Distinct payments of the window, projected and checkpointed once for all reports."""
    use_utc(spark)
    checkpoint_root(spark)
    history = spark.read.schema(PAYMENTS).parquet(os.path.join(base, "payments.parquet"))
    tx = R.distinct_payments(
        R.history_window(history, as_of).select(
            "transaction_id", "timestamp", "customer_id", "merchant_id",
            "merchant_category", "amount", "commission_amount",
        )
    )
    return tx.checkpoint(eager=True)


def payment_pattern_reports(spark: SparkSession, base: str) -> DataFrame:
    """Nightly job: the nine pattern reports over the 90-day window, written as tables."""
    tx = _shared_window(spark, base)
    target = scratch_path(spark, "reports")
    return sinks.write_reports(spark, R.pattern_reports(tx), target, R.AS_OF)


def commission_analysis_reports(spark: SparkSession, base: str) -> DataFrame:
    """Batch job: the three commission reports over the 90-day window, written as tables."""
    tx = _shared_window(spark, base)
    target = scratch_path(spark, "reports")
    return sinks.write_reports(spark, R.commission_reports(tx), target, R.AS_OF)


def report_restatement(spark: SparkSession, base: str) -> DataFrame:
    """The category report of the last ninety nights as each night's run saw it, beside what it missed.

    Payments are read once, into daily summaries; every night merges those of its window.
    """
    use_utc(spark)
    columns = ["transaction_id", "timestamp", "created_at", "customer_id", "merchant_category", "amount", "commission_amount"]
    tx = R.distinct_payments(read_table(spark, base, "payments").select(columns))
    summaries = sinks.write_table(spark, daily_summaries(tx), "daily_summaries")
    last = utc_instant(R.AS_OF).date()
    reports = category_reports(summaries, str(last - timedelta(days=RESTATED_NIGHTS - 1)), str(last))
    return sinks.replace_nights(spark, reports, scratch_path(spark, "restated_reports"))


def valid_payments(raw: DataFrame) -> DataFrame:
    """Decoded valid records with load time (broker time) and partition date."""
    v = V.validated_messages(raw).filter(F.size("errors") == 0)
    fields = [f.name for f in PAYMENTS.fields if f.name != "created_at"]
    return v.select(
        "kafka_partition",
        "kafka_offset",
        *fields,
        F.col("broker_ts").alias("created_at"),
        F.to_date("timestamp").alias("date"),
    )


def payment_history_load(spark: SparkSession, base: str) -> DataFrame:
    """Load valid topic records into a date-partitioned history, once per transaction."""
    target = scratch_path(spark, "history")
    loaded = sinks.append_new_payments(spark, valid_payments(raw_messages(spark, base)), target)
    return loaded.select(*[f.name for f in PAYMENTS.fields], "date")


# ---------------------------------------------------------------------------
# Stream replays: the topic table is delivered in arrival order, one chunk per
# run of the stream, each run restarting from the previous checkpoint.

ARRIVAL_CHUNK_HOURS = 24


def _replay(spark: SparkSession, base: str, run_once, windows: bool = True) -> TopicSource:
    """Deliver the topic table chunk by chunk into a landing folder, running the stream after each.

    ``windows``: the stream has windows, which the end of the input must close.
    """
    raw = raw_messages(spark, base)
    root = scratch_path(spark, "replay")
    source = TopicSource(path=os.path.join(root, "landing"), control=os.path.join(root, "control"))
    chunk = F.floor(F.unix_seconds("broker_ts") / (ARRIVAL_CHUNK_HOURS * 3600))
    by_arrival = os.path.join(root, "by_arrival")
    raw.withColumn("chunk", chunk).write.partitionBy("chunk").parquet(by_arrival)
    staged = spark.read.parquet(by_arrival)  # each chunk is a folder of its own
    spark.createDataFrame([], raw.schema).write.mode("append").parquet(source.path)
    chunks = sorted(r[0] for r in staged.select("chunk").distinct().collect())
    for c in chunks:
        staged.filter(F.col("chunk") == c).drop("chunk").write.mode("append").parquet(source.path)
        run_once(source, root)
    if windows:
        flush_open_windows(spark, source)
        run_once(source, root)
    return source


def payment_consumer_stream(spark: SparkSession, base: str) -> DataFrame:
    """Streaming consumer over a replay of the topic; returns the dead letters it wrote."""
    out = {}

    def run_once(source: TopicSource, root: str) -> None:
        out["errors"] = os.path.join(root, "errors")
        q = S.start_payment_consumer(
            spark, source, out["errors"], os.path.join(root, "counts"),
            os.path.join(root, "checkpoint"), available_now=True,
        )
        q.awaitTermination()

    use_utc(spark)
    _replay(spark, base, run_once, windows=False)
    return S.read_dead_letters(spark, out["errors"])


def topic_health(spark: SparkSession, base: str) -> DataFrame:
    """Records, invalid records, redeliveries and delay of the topic per five minutes, from a stream over its replay."""
    use_utc(spark)

    def run_once(source: TopicSource, root: str) -> None:
        health = os.path.join(root, "health")
        start_topic_health(spark, source, health, os.path.join(root, "checkpoint"), available_now=True).awaitTermination()

    source = _replay(spark, base, run_once, windows=False)
    return read_topic_health(spark, os.path.join(os.path.dirname(source.path), "health"))


def fraud_detection_stream(spark: SparkSession, base: str) -> DataFrame:
    """The four fraud rules as streams over a replay of the topic; returns the alert feed."""
    use_utc(spark)
    checkpoint_root(spark)
    # the static side of the stream-static join is computed once, not per micro-batch
    base_line = baseline(spark, base).checkpoint(eager=True)
    hours = read_table(spark, base, "merchant_hours")
    out = {}

    def run_once(source: TopicSource, root: str) -> None:
        out["alerts"] = os.path.join(root, "alerts")
        S.await_all(
            S.start_fraud_detection(
                spark, source, base_line, hours, out["alerts"],
                os.path.join(root, "checkpoint"), available_now=True,
            )
        )

    _replay(spark, base, run_once)
    return S.read_alert_feed(spark, out["alerts"])


def publish_stream_results(spark: SparkSession, base: str) -> DataFrame:
    """Alerts, dead letters and commission metrics published as JSON records, each kind to its own topic.

    The results are stored first and then streamed from there, so late payments
    are part of them.  A folder takes the place of the message broker.
    """
    root = scratch_path(spark, "published")
    results = {name: getattr(messages, name)(spark, base) for name in TOPICS}

    def streamed(name: str) -> DataFrame:
        stored = os.path.join(root, "results", name)
        results[name].write.parquet(stored)
        return topic_records(spark.readStream.schema(results[name].schema).parquet(stored), TOPICS[name])

    topics = os.path.join(root, "topics")
    streams = {name: streamed(name) for name in TOPICS}
    S.await_all(start_publishing(spark, streams, topics, os.path.join(root, "checkpoint"), available_now=True))
    return read_published(spark, topics, list(TOPICS))


def alert_feed_summary(spark: SparkSession, base: str) -> DataFrame:
    """Alerts per fraud type, UTC day and merchant category, counted in the published feed.

    A repeated alert counts once.  Velocity alerts span categories and take
    the day their window starts; the others take both from the alerted payment.
    """
    use_utc(spark)
    feed = scratch_path(spark, "alerts")
    fraud_alerts(spark, base).write.json(feed)
    published = spark.read.schema(S.ALERT_SCHEMA).json(feed)
    meta = F.col("metadata")
    alerts = published.select(
        "fraud_type",
        "customer_id",
        F.to_json(F.array_sort(F.map_entries(meta))).alias("content"),
        F.to_date(meta["window_start"].try_cast("timestamp")).alias("window_date"),
        F.coalesce(meta["transaction_id"], meta["current_transaction_id"]).alias("transaction_id"),
    ).distinct()
    tx = decoded_transactions(spark, base).select("transaction_id", "timestamp", "merchant_category")
    return (
        alerts.join(tx, "transaction_id", "left")
        .groupBy(
            "fraud_type",
            F.coalesce("window_date", F.to_date("timestamp")).alias("alert_date"),
            "merchant_category",
        )
        .agg(F.count(F.lit(1)).alias("alerts"))
    )


def commission_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """The three commission streams over a replay of the topic; returns rows emitted per stream."""
    use_utc(spark)
    out = {}

    def run_once(source: TopicSource, root: str) -> None:
        out["sink"] = os.path.join(root, "metrics")
        S.await_all(
            S.start_commission_streams(
                spark, source, out["sink"], os.path.join(root, "checkpoint"), available_now=True
            )
        )

    _replay(spark, base, run_once)
    counts = [
        (name, spark.read.parquet(os.path.join(out["sink"], name)).count())
        for name in ("commission_by_type", "commission_ratio_windows", "top_commission_windows")
    ]
    return spark.createDataFrame(counts, "report string, row_count long")
