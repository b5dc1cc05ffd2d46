import json
import os

from ledgerlens.plans import jobs as J
from ledgerlens.plans import messages as M
from ledgerlens.session import scratch_path
from ledgerlens.sources.tables import read_table
from ledgerlens.streaming.jobs import await_all
from ledgerlens.streaming.publish import TOPICS, read_published, result_streams, start_publishing, topic_records
from ledgerlens.streaming.topic import TopicSource, flush_open_windows


def plain(value):
    """A row or value as its JSON record should read, without NULL fields."""
    if hasattr(value, "asDict"):
        value = value.asDict()
    if isinstance(value, dict):
        return {k: plain(v) for k, v in value.items() if v is not None}
    if hasattr(value, "isoformat"):
        return value.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return value


def parsed(records):
    return sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in records)


def expected(rows):
    return sorted(json.dumps(plain(r), sort_keys=True) for r in rows)


def test_each_result_reaches_its_own_topic(spark, odd):
    records = J.publish_stream_results(spark, odd).collect()
    assert {r.topic for r in records} <= set(TOPICS.values())
    for name, topic in TOPICS.items():
        assert parsed(r for r in records if r.topic == topic) == expected(getattr(M, name)(spark, odd).collect()), name


def test_text_survives(spark):
    texts = ['a "quoted"\nline', "\\ / \t é 漢 🙂  ", "", None]  # made-up texts
    rows = spark.createDataFrame([(t, [t or "x"]) for t in texts], "text string, codes array<string>")
    assert parsed(topic_records(rows, "t").collect()) == expected(rows.collect())


def test_live_streams_publish_side_by_side(spark, sf001):
    """All streams over the topic itself, each with its own checkpoint; a restart publishes nothing again."""
    root = scratch_path(spark, "live")
    source = TopicSource(path=os.path.join(root, "landing"), control=os.path.join(root, "control"))
    M.raw_messages(spark, sf001).write.parquet(source.path)
    baseline = M.baseline(spark, sf001).checkpoint()

    streams = result_streams(spark, source, baseline, read_table(spark, sf001, "merchant_hours"))

    def run():
        await_all(start_publishing(spark, streams, f"{root}/topics", f"{root}/checkpoint", available_now=True, partitions=4))
        return read_published(spark, f"{root}/topics", list(streams)).collect()

    run()
    flush_open_windows(spark, source)
    records = run()
    letters = [r for r in records if r.topic == "error_logs" and '"kafka_partition":-1' not in r.value]
    assert parsed(letters) == expected(M.dead_letters(spark, sf001).collect())
    batch = {TOPICS[name] for name in TOPICS if not getattr(M, name)(spark, sf001).isEmpty()}
    assert {r.topic for r in records} == batch
    assert sorted(run()) == sorted(records)
    own = [os.path.isdir(f"{root}/checkpoint/{name}/commits".removeprefix("file:")) for name in streams]
    assert len(own) == 8 and all(own)
