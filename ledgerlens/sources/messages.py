"""The payment topic: decoding, conformance and encoding of JSON messages.

Records arrive as Kafka rows (``msg_key``, ``msg_value`` binary, partition,
offset, broker time).  The producer writes numbers as text, other writers use
JSON numbers; both decode alike because every leaf is first read as text and
then converted with ``try_cast``.  Everything here is a column expression, so
the same code serves batch tables and streaming sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources.tables import PAYMENT_FIELDS

# Payload schema as read off the wire: every leaf is text.
_TEXT = T.StringType()
WIRE_SCHEMA = T.StructType(
    [
        T.StructField(
            f.name,
            T.StructType([T.StructField(s.name, _TEXT) for s in f.dataType.fields])
            if isinstance(f.dataType, T.StructType)
            else _TEXT,
        )
        for f in PAYMENT_FIELDS.fields
    ]
)

PAYMENT_KEYS = [f.name for f in PAYMENT_FIELDS.fields]
MONEY_FIELDS = ["amount", "commission_amount", "vat_amount", "total_amount"]
OPTIONAL_FIELDS = {"device_info", "failure_reason"}

# Allowed values of the enumerated payment fields, compared exactly.
DOMAINS = {
    "merchant_category": ["retail", "food_service", "entertainment", "transportation", "government"],
    "payment_method": ["online", "pos", "mobile", "nfc"],
    "status": ["approved", "declined"],
    "commission_type": ["flat", "progressive", "tiered"],
    "customer_type": ["individual", "cip", "business"],
    "risk_level": ["1", "2", "3", "5"],
    "failure_reason": ["cancelled", "insufficient_funds", "system_error", "fraud_prevented"],
}

ERR_PARSE = "ERR_PARSE"


def whole_number(text: Column) -> Column:
    """Long value of numeric text that is a whole number (``12``, ``-5``, ``12.0``), else NULL."""
    direct = text.try_cast("bigint")
    # a cast to decimal rounds, so a fraction must consist of zeros as text
    no_fraction = F.when(text.rlike(r"^\s*[+-]?\d+\.0*\s*$"), F.substring_index(text, ".", 1).try_cast("bigint"))
    dec = text.try_cast("decimal(38,18)")
    exponent = F.when(text.rlike("[eE]") & (dec == F.floor(dec)), dec.try_cast("bigint"))
    return F.coalesce(direct, no_fraction, exponent)


# A full date, then optionally a time of day and an offset.
ISO_8601 = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}([.,]\d+)?)?\s?(Z|[+-]\d{2}(:?\d{2})?)?)?$"


def event_time(text: Column) -> Column:
    """Timestamp of ISO-8601 text, else NULL; a bare time or year is not a moment."""
    return F.when(text.rlike(ISO_8601), text.try_cast("timestamp"))


def decoded_columns(wire: Column) -> dict[str, Column]:
    """The seventeen typed payment fields computed from the text-leaf payload ``wire``."""
    out: dict[str, Column] = {}
    for f in PAYMENT_FIELDS.fields:
        raw = wire[f.name]
        if f.name in MONEY_FIELDS:
            out[f.name] = whole_number(raw)
        elif f.name == "timestamp":
            out[f.name] = event_time(raw)
        elif f.name == "location":
            lat = raw["lat"].try_cast("decimal(10,6)")
            lng = raw["lng"].try_cast("decimal(10,6)")
            out[f.name] = F.when(raw.isNotNull(), F.struct(lat.alias("lat"), lng.alias("lng")))
        else:
            out[f.name] = raw
    return out


def parse_messages(raw: DataFrame) -> DataFrame:
    """Attach ``value`` (UTF-8 text), ``keys`` (NULL unless a JSON object) and ``wire`` (text leaves)."""
    value = F.col("msg_value").cast("string")
    return raw.withColumns(
        {
            "value": value,
            "keys": F.json_object_keys(value),
            "wire": F.from_json(value, WIRE_SCHEMA),
        }
    )


def decode_payment_messages(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records whose value is a JSON object, decoded into the seventeen typed payment fields.

    Offsets convert to UTC and text without an offset is read as UTC (the
    session zone), other timestamp text gives NULL; money must be a whole
    number; coordinates become decimal(10,6).  Text fields are kept as sent.
    """
    parsed = parse_messages(raw).filter(F.col("keys").isNotNull())
    return parsed.select(
        "kafka_partition",
        "kafka_offset",
        *keep,
        *[c.alias(n) for n, c in decoded_columns(F.col("wire")).items()],
    )


def conformance_expr(keys: Column, wire: Column) -> Column:
    """True when the record is a JSON object holding a complete, well-typed payment."""
    checks = [keys.isNotNull(), F.size(F.array_except(F.array(*map(F.lit, PAYMENT_KEYS)), keys)) == 0]
    for name in PAYMENT_KEYS:
        if name in OPTIONAL_FIELDS:
            continue
        checks.append(wire[name].isNotNull())
    for name in MONEY_FIELDS:
        checks.append(whole_number(wire[name]).isNotNull())
    checks.append(event_time(wire["timestamp"]).isNotNull())
    checks.append(wire["location"]["lat"].try_cast("decimal(10,6)").isNotNull())
    checks.append(wire["location"]["lng"].try_cast("decimal(10,6)").isNotNull())
    for name, domain in DOMAINS.items():
        ok = wire[name].isin(domain)
        if name in OPTIONAL_FIELDS:
            ok = wire[name].isNull() | ok
        checks.append(ok)
    cond = checks[0]
    for c in checks[1:]:
        cond = cond & F.coalesce(c, F.lit(False))
    return F.coalesce(cond, F.lit(False))


def message_conformance(raw: DataFrame) -> DataFrame:
    """One row per record: ``conforms`` and ``error_code`` (``ERR_PARSE`` when it does not)."""
    parsed = parse_messages(raw)
    conforms = conformance_expr(F.col("keys"), F.col("wire"))
    return parsed.select(
        "kafka_partition",
        "kafka_offset",
        conforms.alias("conforms"),
        F.when(~conforms, F.lit(ERR_PARSE)).alias("error_code"),
    )


def encode_payment_messages(payments: DataFrame) -> DataFrame:
    """Stored payments as topic messages keyed by customer, in the producer's JSON form.

    Numbers are written as text, timestamps as ISO-8601 UTC with microseconds
    and ``+00:00``, coordinates with six decimals, and optional fields as
    explicit nulls.
    """
    text = {
        "timestamp": F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"),
        "location": F.struct(
            F.col("location.lat").cast("decimal(10,6)").cast("string").alias("lat"),
            F.col("location.lng").cast("decimal(10,6)").cast("string").alias("lng"),
        ),
    }
    fields = []
    for name in PAYMENT_KEYS:
        if name in text:
            fields.append(text[name].alias(name))
        elif name in MONEY_FIELDS:
            fields.append(F.col(name).cast("string").alias(name))
        else:
            fields.append(F.col(name))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return payments.select(
        "transaction_id",
        F.col("customer_id").alias("msg_key"),
        value.alias("msg_value"),
    )
