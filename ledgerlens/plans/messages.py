"""Queries over the raw payment topic: decoding, validation, fraud and commission windows.

Each query reads ``payment_messages`` (Kafka-shaped rows) under ``base``; the
batch forms here equal what the streaming jobs emit once every record has
arrived within its rule's watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import commission as C
from ledgerlens.operators import fraud as FR
from ledgerlens.operators import reports as R
from ledgerlens.operators import validation as V
from ledgerlens.operators.lateness import count_late
from ledgerlens.session import use_utc
from ledgerlens.sources import messages as M
from ledgerlens.sources.sinks import write_table
from ledgerlens.sources.tables import read_table


def raw_messages(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "payment_messages")


def decoded_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Decoded payments, one row per transaction id."""
    return FR.distinct_transactions(M.decode_payment_messages(raw_messages(spark, base)))


def baseline(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return R.customer_baseline(
        R.distinct_payments(read_table(spark, base, "payments").select("transaction_id", "customer_id", "amount"))
    )


def decode_payment_messages(spark: SparkSession, base: str) -> DataFrame:
    return M.decode_payment_messages(raw_messages(spark, base))


def message_conformance(spark: SparkSession, base: str) -> DataFrame:
    return M.message_conformance(raw_messages(spark, base))


def validate_payments(spark: SparkSession, base: str) -> DataFrame:
    return V.validate_payments(raw_messages(spark, base))


def dead_letters(spark: SparkSession, base: str) -> DataFrame:
    return V.dead_letters(V.validated_messages(raw_messages(spark, base)))


def validation_summary(spark: SparkSession, base: str) -> DataFrame:
    return V.validation_summary(V.validated_messages(raw_messages(spark, base)))


def fraud_velocity(spark: SparkSession, base: str) -> DataFrame:
    return FR.fraud_velocity(decoded_transactions(spark, base))


def fraud_geo(spark: SparkSession, base: str) -> DataFrame:
    return FR.fraud_geo(decoded_transactions(spark, base))


def fraud_amount(spark: SparkSession, base: str) -> DataFrame:
    return FR.fraud_amount(decoded_transactions(spark, base), baseline(spark, base))


def fraud_outside_hours(spark: SparkSession, base: str) -> DataFrame:
    hours = read_table(spark, base, "merchant_hours")
    return FR.fraud_outside_hours(decoded_transactions(spark, base), hours)


def fraud_alerts(spark: SparkSession, base: str) -> DataFrame:
    hours = read_table(spark, base, "merchant_hours")
    return FR.fraud_alerts(decoded_transactions(spark, base), baseline(spark, base), hours)


def commission_by_type(spark: SparkSession, base: str) -> DataFrame:
    return C.commission_by_type(decoded_transactions(spark, base))


def commission_ratio_windows(spark: SparkSession, base: str) -> DataFrame:
    return C.commission_ratio_windows(decoded_transactions(spark, base))


def top_commission_windows(spark: SparkSession, base: str) -> DataFrame:
    return C.top_commission(decoded_transactions(spark, base), by="merchant_category")


def top_commission_merchants(spark: SparkSession, base: str) -> DataFrame:
    return C.top_commission(decoded_transactions(spark, base), by="merchant_id")


def fraud_rule_backtest(spark: SparkSession, base: str) -> DataFrame:
    """The four fraud rules over the whole payment history, judged by the payments that were stopped as fraud."""
    use_utc(spark)
    columns = ["transaction_id", "customer_id", "timestamp", "amount", "location", "merchant_category", "failure_reason"]
    tx = write_table(spark, R.distinct_payments(read_table(spark, base, "payments").select(columns)), "distinct_payments")
    stopped = F.col("failure_reason") == "fraud_prevented"
    return FR.backtest_rules(tx, R.customer_baseline(tx), read_table(spark, base, "merchant_hours"), stopped)


def allowed_delays() -> dict[str, int]:
    """How many minutes late a record may be for each streamed result that has windows."""
    names = {FR.VELOCITY: "fraud_velocity", FR.GEO: "fraud_geo", FR.AMOUNT: "fraud_amount"}
    minutes = {"minutes": 1, "hours": 60}
    delays = {names.get(k, k): v.split() for k, v in (FR.WATERMARKS | C.WATERMARKS).items()}
    return {name: int(count) * minutes[unit] for name, (count, unit) in delays.items()}


def arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Every decoded record with an event time, redelivered ones included, and when it arrived."""
    decoded = M.decode_payment_messages(raw_messages(spark, base), keep=("broker_ts",))
    return decoded.filter(F.col("timestamp").isNotNull())


ARRIVAL_ORDER = ["broker_ts", "kafka_partition", "kafka_offset"]


def stream_lateness_audit(spark: SparkSession, base: str) -> DataFrame:
    """How many records each streamed result would drop as late, and how many even if no record were future-dated."""
    records = arrivals(spark, base).select("timestamp", *ARRIVAL_ORDER)
    return count_late(records, ARRIVAL_ORDER, allowed_delays())


# ---------------------------------------------------------------------------
# Equivalent DuckDB SQL

_DECODE = """
WITH raw AS (
  SELECT kafka_partition, kafka_offset, broker_ts,
         CASE WHEN msg_value IS NULL THEN NULL ELSE decode(msg_value) END AS v
  FROM payment_messages
), obj AS (
  SELECT *, json_keys(v) AS k FROM raw WHERE json_valid(v) AND json_type(v) = 'OBJECT'
), dec AS (
  SELECT kafka_partition, kafka_offset, broker_ts, v, k,
    json_extract_string(v, '$.transaction_id') AS transaction_id,
    TRY_CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMPTZ) AS "timestamp",
    json_extract_string(v, '$.customer_id') AS customer_id,
    json_extract_string(v, '$.merchant_id') AS merchant_id,
    json_extract_string(v, '$.merchant_category') AS merchant_category,
    json_extract_string(v, '$.payment_method') AS payment_method,
    TRY_CAST(json_extract_string(v, '$.amount') AS BIGINT) AS amount,
    CASE WHEN json_type(v, '$.location') = 'OBJECT' THEN {
      'lat': TRY_CAST(json_extract_string(v, '$.location.lat') AS DECIMAL(10,6)),
      'lng': TRY_CAST(json_extract_string(v, '$.location.lng') AS DECIMAL(10,6))} END AS location,
    CASE WHEN json_type(v, '$.device_info') = 'OBJECT' THEN {
      'os': json_extract_string(v, '$.device_info.os'),
      'app_version': json_extract_string(v, '$.device_info.app_version'),
      'device_model': json_extract_string(v, '$.device_info.device_model')} END AS device_info,
    json_extract_string(v, '$.status') AS status,
    json_extract_string(v, '$.commission_type') AS commission_type,
    TRY_CAST(json_extract_string(v, '$.commission_amount') AS BIGINT) AS commission_amount,
    TRY_CAST(json_extract_string(v, '$.vat_amount') AS BIGINT) AS vat_amount,
    TRY_CAST(json_extract_string(v, '$.total_amount') AS BIGINT) AS total_amount,
    json_extract_string(v, '$.customer_type') AS customer_type,
    json_extract_string(v, '$.risk_level') AS risk_level,
    json_extract_string(v, '$.failure_reason') AS failure_reason
  FROM obj
)
"""

_FIELDS = """transaction_id, "timestamp", customer_id, merchant_id, merchant_category, payment_method, amount,
  location, device_info, status, commission_type, commission_amount, vat_amount, total_amount, customer_type,
  risk_level, failure_reason"""

DECODE_PAYMENT_MESSAGES_SQL = _DECODE + f"SELECT kafka_partition, kafka_offset, {_FIELDS} FROM dec"

_CONFORMS = _DECODE + """
, conf AS (
  SELECT r.kafka_partition, r.kafka_offset, r.broker_ts, r.v, d.transaction_id, d."timestamp",
    coalesce(
      list_has_all(d.k, ['transaction_id', 'timestamp', 'customer_id', 'merchant_id', 'merchant_category',
        'payment_method', 'amount', 'location', 'device_info', 'status', 'commission_type', 'commission_amount',
        'vat_amount', 'total_amount', 'customer_type', 'risk_level', 'failure_reason'])
      AND d.transaction_id IS NOT NULL AND d."timestamp" IS NOT NULL AND d.customer_id IS NOT NULL
      AND d.merchant_id IS NOT NULL AND d.amount IS NOT NULL AND d.location.lat IS NOT NULL
      AND d.location.lng IS NOT NULL AND d.commission_amount IS NOT NULL AND d.vat_amount IS NOT NULL
      AND d.total_amount IS NOT NULL
      AND d.merchant_category IN ('retail', 'food_service', 'entertainment', 'transportation', 'government')
      AND d.payment_method IN ('online', 'pos', 'mobile', 'nfc')
      AND d.status IN ('approved', 'declined')
      AND d.commission_type IN ('flat', 'progressive', 'tiered')
      AND d.customer_type IN ('individual', 'cip', 'business')
      AND d.risk_level IN ('1', '2', '3', '5')
      AND (d.failure_reason IS NULL
           OR d.failure_reason IN ('cancelled', 'insufficient_funds', 'system_error', 'fraud_prevented')),
      false) AS conforms,
    d.amount, d.vat_amount, d.commission_amount, d.total_amount, d.payment_method, d.device_info
  FROM raw r LEFT JOIN dec d USING (kafka_partition, kafka_offset)
), val AS (
  SELECT *, CASE WHEN NOT conforms THEN ['ERR_PARSE'] ELSE list_filter([
      CASE WHEN total_amount <> amount + vat_amount + commission_amount THEN 'ERR_AMOUNT' END,
      CASE WHEN "timestamp" > broker_ts OR "timestamp" < broker_ts - INTERVAL 1 DAY THEN 'ERR_TIME' END,
      CASE WHEN payment_method = 'mobile' AND device_info IS NOT NULL
                AND coalesce(device_info.os NOT IN ('IOS', 'Android'), true) THEN 'ERR_DEVICE' END],
      lambda x: x IS NOT NULL) END AS errors
  FROM conf
)
"""

MESSAGE_CONFORMANCE_SQL = _CONFORMS + """
SELECT kafka_partition, kafka_offset, conforms, CASE WHEN NOT conforms THEN 'ERR_PARSE' END AS error_code FROM conf"""

VALIDATE_PAYMENTS_SQL = _CONFORMS + """
SELECT kafka_partition, kafka_offset, transaction_id, errors FROM val WHERE conforms"""

DEAD_LETTERS_SQL = _CONFORMS + """
SELECT kafka_partition, kafka_offset, transaction_id, "timestamp", errors AS error_codes, v AS msg_value
FROM val WHERE len(errors) > 0"""

VALIDATION_SUMMARY_SQL = _CONFORMS + """
SELECT count(*) FILTER (WHERE len(errors) = 0) AS valid_count, count(*) FILTER (WHERE len(errors) > 0) AS invalid_count
FROM val"""

_TX = _DECODE + """
, t AS (
  SELECT *, epoch_us("timestamp") AS us FROM dec WHERE transaction_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY kafka_partition, kafka_offset) = 1
)
"""

FRAUD_VELOCITY_SQL = _TX + """
, w AS (
  SELECT customer_id, (CAST(floor(us / 20000000) AS BIGINT) - j) * 20000000 AS s
  FROM t, range(0, 6) r(j) WHERE customer_id IS NOT NULL AND us IS NOT NULL
)
SELECT customer_id, make_timestamp(s) AS window_start, make_timestamp(s + 120000000) AS window_end,
       count(*) AS transaction_count
FROM w GROUP BY customer_id, s HAVING count(*) > 5"""

FRAUD_GEO_SQL = _TX + """
, g AS (
  SELECT transaction_id, customer_id, us, CAST(location.lat AS DOUBLE) AS lat, CAST(location.lng AS DOUBLE) AS lng
  FROM t WHERE customer_id IS NOT NULL AND us IS NOT NULL AND location.lat IS NOT NULL AND location.lng IS NOT NULL
), p AS (
  SELECT a.customer_id, a.transaction_id AS previous_transaction_id, b.transaction_id AS current_transaction_id,
    2 * 6371.0 * asin(sqrt(least(1.0, greatest(0.0,
      pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
      + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lng) - radians(a.lng)) / 2), 2))))) AS distance_km
  FROM g a JOIN g b ON a.customer_id = b.customer_id
   AND (a.us < b.us OR (a.us = b.us AND a.transaction_id < b.transaction_id))
   AND b.us - a.us < 300000000
)
SELECT * FROM p WHERE distance_km > 50"""

FRAUD_AMOUNT_SQL = _TX + """
, base AS (
  SELECT customer_id, avg(amount) AS avg_amount
  FROM (SELECT DISTINCT transaction_id, customer_id, amount FROM payments) GROUP BY 1
), mc AS (
  SELECT customer_id, CAST(floor(us / 60000000) AS BIGINT) AS m, count(*) AS c
  FROM t WHERE customer_id IS NOT NULL AND us IS NOT NULL GROUP BY 1, 2
), cand AS (
  SELECT t.transaction_id, t.customer_id, t.amount AS transaction_amount, base.avg_amount AS transaction_avg_amount,
         t."timestamp", CAST(floor(t.us / 60000000) AS BIGINT) AS cm
  FROM t JOIN base USING (customer_id) WHERE t.amount IS NOT NULL AND t.us IS NOT NULL AND t.amount > 10 * base.avg_amount
), wc AS (
  SELECT cand.transaction_id, cand.cm - j AS s, sum(mc.c) AS n
  FROM cand, range(0, 60) r(j)
  JOIN mc ON mc.customer_id = cand.customer_id AND mc.m BETWEEN cand.cm - j AND cand.cm - j + 59
  GROUP BY 1, 2
)
SELECT transaction_id, customer_id, transaction_amount, transaction_avg_amount, "timestamp"
FROM cand WHERE transaction_id IN (SELECT transaction_id FROM wc WHERE n > 3)"""

FRAUD_OUTSIDE_HOURS_SQL = _TX + """
SELECT t.transaction_id, t.customer_id, t.merchant_category, t."timestamp",
       CAST(hour(timezone('UTC', t."timestamp")) AS INTEGER) AS transaction_hour,
       h.opening_hour AS merchant_opening_hour, h.closing_hour AS merchant_closing_hour
FROM t JOIN merchant_hours h USING (merchant_category)
WHERE t."timestamp" IS NOT NULL
  AND (hour(timezone('UTC', t."timestamp")) < h.opening_hour OR hour(timezone('UTC', t."timestamp")) >= h.closing_hour)"""

COMMISSION_BY_TYPE_SQL = _TX + """
SELECT make_timestamp(CAST(floor(us / 60000000) AS BIGINT) * 60000000) AS window_start, commission_type,
       CAST(sum(commission_amount) AS BIGINT) AS total_commission
FROM t WHERE us IS NOT NULL AND commission_type IS NOT NULL AND commission_amount IS NOT NULL
GROUP BY 1, 2"""

COMMISSION_RATIO_WINDOWS_SQL = _TX + """
, w AS (
  SELECT merchant_category, commission_amount, amount, (CAST(floor(us / 60000000) AS BIGINT) - j) * 60000000 AS s
  FROM t, range(0, 5) r(j)
  WHERE us IS NOT NULL AND merchant_category IS NOT NULL AND commission_amount IS NOT NULL AND amount IS NOT NULL
)
SELECT merchant_category, make_timestamp(s) AS window_start, make_timestamp(s + 300000000) AS window_end,
       count(*) AS transaction_count,
       CASE WHEN sum(amount) = 0 THEN NULL ELSE sum(commission_amount) / sum(amount) END AS commission_ratio
FROM w GROUP BY merchant_category, s HAVING count(*) > 10"""

_TOP = """
, s AS (
  SELECT CAST(floor(us / 300000000) AS BIGINT) * 300000000 AS s, KEY AS key, sum(commission_amount) AS total
  FROM t WHERE us IS NOT NULL AND KEY IS NOT NULL AND commission_amount IS NOT NULL GROUP BY 1, 2
)
SELECT make_timestamp(s) AS window_start, key AS top_merchant, CAST(total AS BIGINT) AS max_commission
FROM s QUALIFY row_number() OVER (PARTITION BY s ORDER BY total DESC, key) = 1"""

TOP_COMMISSION_WINDOWS_SQL = _TX + _TOP.replace("KEY", "merchant_category")
TOP_COMMISSION_MERCHANTS_SQL = _TX + _TOP.replace("KEY", "merchant_id")
