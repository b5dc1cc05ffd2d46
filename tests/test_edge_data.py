"""Operators on data at the edge of what they are defined for; all rows are made up."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import features as FE
from ledgerlens.operators import models as MD
from ledgerlens.operators import validation as V
from ledgerlens.operators.inference import normal_fit, pooled_shares, spread_test, welch_test
from ledgerlens.operators.profiling import histogram, spearman_matrix
from ledgerlens.plans import payments as P
from ledgerlens.sources.messages import event_time, whole_number
from ledgerlens.sources.csv import read_csv
from ledgerlens.sources.tables import PAYMENT_MESSAGES
from ledgerlens.streaming.topic import end_of_input_record, message_rows


@pytest.mark.parametrize(
    "text, value",
    [("12", 12), ("-5", -5), ("12.0", 12), ("12.", 12), ("1e3", 1000), ("12.0000001", None), ("12.5", None),
     ("9223372036854775807", 2**63 - 1), ("9223372036854775808", None), ("x", None), (None, None)],
)
def test_whole_numbers(spark, text, value):
    assert spark.createDataFrame([(text,)], "t string").select(whole_number(F.col("t"))).first()[0] == value


@pytest.mark.parametrize(
    "text, valid",
    [("2026-03-31T10:30:00+03:30", True), ("2026-03-31T10:30:00.123456Z", True), ("2026-03-31 10:30:00", True),
     ("10:30:00", False), ("2026", False), ("31/03/2026 10:30", False), ("2026-02-31T00:00:00", False), (None, False)],
)
def test_event_times(spark, text, valid):
    got = spark.createDataFrame([(text,)], "t string").select(event_time(F.col("t"))).first()[0]
    assert (got is not None) == valid


def test_overflowing_total_is_an_amount_error(spark):
    largest = str(2**63 - 1)
    value = end_of_input_record() | {
        "timestamp": "2026-03-31T10:00:00Z", "merchant_category": "retail",
        "amount": largest, "vat_amount": largest, "commission_amount": largest, "total_amount": "1",
    }
    when = spark.sql("SELECT timestamp'2026-03-31 10:00:01'").first()[0]
    raw = spark.createDataFrame([(b"c", json.dumps(value).encode(), "t", 0, 0, when, 0)], PAYMENT_MESSAGES)
    assert V.validate_payments(raw).first()["errors"] == ["ERR_AMOUNT"]


@pytest.fixture
def table(spark):
    rows = [(float(i), 2.0 * i + 1, float(i % 2), 7.0, i % 2) for i in range(20)]
    return spark.createDataFrame(rows, "size double, twice double, side double, flat double, label int")


def test_metric_without_variance_keeps_the_others(table):
    arms = table.withColumn("arm", F.when(F.col("label") == 1, "a").otherwise("b"))
    rows = {r.metric: r for r in welch_test(arms, "arm", "a", "b", ["size", "flat"]).collect()}
    assert rows["size"].p_value is not None
    assert rows["flat"].t is None and rows["flat"].evidence == "none"


def test_folds_hold_every_class_evenly(spark):
    rows = [(i, int(i % 7 == 0)) for i in range(500)]
    folds = FE.stratified_folds(spark.createDataFrame(rows, "id int, label int"), "id", "label")
    counts = {(r.label, r.fold): r["count"] for r in folds.groupBy("label", "fold").count().collect()}
    for label in (0, 1):
        own = [counts[label, k] for k in range(5)]
        assert max(own) - min(own) <= 1


@pytest.mark.parametrize("references", [3, 200])
def test_approximate_neighbours_of_far_and_few_rows(spark, references):
    refs = spark.createDataFrame([(i, float(i), i / 200, (i * 7 % 200) / 200) for i in range(references)], "rid int, y double, a double, b double")
    queries = spark.createDataFrame([(1, 0.5, 0.5), (2, -90_000.0, 40_000.0)], "qid int, a double, b double")
    found = MD.knn_approx_candidates(queries, refs, ["a", "b"], k=5)
    assert {r.qid: r["count"] for r in found.groupBy("qid").count().collect()} == dict.fromkeys((1, 2), min(5, references))


def test_unconverged_fit_is_an_error(table):
    with pytest.raises(RuntimeError):
        MD.logistic_newton(table, ["size"], "label", iterations=1)


def test_velocity_profile_counts_half_open_windows(spark, tmp_path):
    times = {
        "apart": ["10:00:00", "10:02:00"],
        "together": ["10:00:00", "10:01:59.999999"],
        "instant": ["23:59:59"] * 6,
        "midnight": ["23:59:30", "24:00:10"],
    }
    rows = [
        (f"{c}{i}", c, ("2026-01-02 00:00:10" if t.startswith("24") else f"2026-01-01 {t}"))
        for c, ts in times.items() for i, t in enumerate(ts)
    ]
    tx = spark.createDataFrame(rows + rows[:3], "transaction_id string, customer_id string, t string")
    tx.select("transaction_id", "customer_id", F.to_timestamp("t").alias("timestamp")).write.parquet(str(tmp_path / "payments.parquet"))
    got = {r.customer_id: r.max_payments for r in P.customer_velocity_profile(spark, str(tmp_path)).collect()}
    assert got == {"apart": 1, "together": 2, "instant": 6, "midnight": 2}


def test_recode(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "season int")
    assert [r[0] for r in df.select(FE.recode(F.col("season"), {1: "winter"}, "other")).collect()] == ["winter", "other", "other"]


def test_csv_with_declared_schema(spark, tmp_path):
    (tmp_path / "t.csv").write_text('id,name,day\n1,"a, ""b""\nc",2026-01-02\nx,,oops\n')
    rows = read_csv(spark, str(tmp_path / "t.csv"), "id int, name string, day date").collect()
    assert [(r.id, r.name, str(r.day)) for r in rows] == [(1, 'a, "b"\nc', "2026-01-02"), (None, None, "None")]


def test_alerts_as_topic_messages(spark):
    alert = spark.createDataFrame([("c1", {"n": "6"})], "customer_id string, metadata map<string,string>")
    row = message_rows(alert, "customer_id").first()
    assert row.key == "c1" and json.loads(row.value) == {"customer_id": "c1", "metadata": {"n": "6"}}


def test_rank_correlation_of_ties_and_constants(spark):
    df = spark.createDataFrame([(1, 10.0, 5), (1, 20.0, 5), (2, 30.0, 5), (3, None, 5)], "a int, b double, c int")
    got = {(r.col_a, r.col_b): r.correlation for r in spearman_matrix(df, ["a", "b", "c"]).collect()}
    assert len(got) == 9 and got["a", "b"] == got["b", "a"] == pytest.approx(0.75**0.5)
    assert got["a", "a"] == pytest.approx(1) and got["a", "c"] is None and got["c", "c"] is None


@pytest.fixture
def arms(spark):
    """Two groups of five values an arm, one value alone and a group without a key."""
    rows = [(g, arm, float(i * (2 if arm == "a" else 3) + shift), 10.0) for g, shift in (("u", 0), ("v", 7)) for arm in "ab" for i in range(5)]
    return spark.createDataFrame(rows + [("w", "a", 1.0, 10.0), (None, "a", 19.0, 10.0)], "g string, arm string, x double, w double")


def test_grouped_tests_equal_those_of_each_group(arms):
    grouped = {r.g: r for r in welch_test(arms, "arm", "a", "b", ["x"], by=["g"]).collect()}
    for g in ("u", "v"):
        alone = welch_test(arms.where(F.col("g") == g), "arm", "a", "b", ["x"]).first()
        assert tuple(grouped[g])[1:] == tuple(alone)
    assert grouped["w"].p_value is None


def test_grouped_shares_and_fits(arms):
    shares = pooled_shares(arms, {"x": "x"}, "w", by=["g"])
    one = pooled_shares(arms.where("g = 'u'"), {"x": "x"}, "w").first()
    assert shares.where("g = 'u'").drop("g").first() == one
    assert {r.g for r in spread_test(shares, by=["g"]).collect()} == {"u", "v", "w", None}
    fits = normal_fit(arms, "x", 5, by=["g"])
    own = normal_fit(arms.where("g = 'v'"), "x", 5)
    assert sorted(fits.where("g = 'v'").drop("g").collect()) == sorted(own.collect())
    assert fits.where("g = 'w' and density is not null").count() == 0


def test_grouped_histogram_shares_its_bins(arms):
    rows = histogram(arms, "x", 4, by="g").collect()
    assert len(rows) == 16 and len({(r.bin, r.lower, r.upper) for r in rows}) == 4
    assert {g: sum(r["count"] for r in rows if r.g == g) for g in ("u", "v", "w", None)} == {"u": 10, "v": 10, "w": 1, None: 1}
    assert histogram(arms.limit(0), "x", 4, by="g").columns == ["g", "bin", "lower", "upper", "count"]


def test_encoding_many_values(spark, monkeypatch):
    df = spark.createDataFrame([(i, None if i % 9 == 0 else f"v{i % 50:02}") for i in range(300)], "id int, v string")
    train = df.where("v <> 'v07'")
    few = sorted(FE.label_encode(train, df, "v", "code").collect(), key=lambda r: r.id)
    monkeypatch.setattr(FE, "MOST_CATEGORIES", 20)
    many = FE.label_encode(train, df, "v", "code")
    assert many.columns == ["id", "v", "code"] and sorted(many.collect(), key=lambda r: r.id) == few
    with pytest.raises(ValueError, match="more than 20"):
        FE.one_hot_long(train, df, "id", ["v"])
