"""Payment validation: business rules, dead letters and fee arithmetic.

Rules are column expressions, so the same validation runs in a batch job, a
streaming consumer or ``foreachBatch`` without per-row Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.messages import ERR_PARSE, conformance_expr, decoded_columns, parse_messages

ERR_AMOUNT = "ERR_AMOUNT"
ERR_TIME = "ERR_TIME"
ERR_DEVICE = "ERR_DEVICE"

# Operating systems accepted on mobile payments, compared exactly.
MOBILE_OS = ["IOS", "Android"]


@dataclass(frozen=True)
class ValidationRules:
    max_age_days: int = 1
    mobile_os: tuple[str, ...] = tuple(MOBILE_OS)


def amount_error() -> Column:
    """``ERR_AMOUNT`` unless total = amount + vat + commission exactly; a sum beyond a long never matches."""
    ok = F.col("total_amount") == F.try_add(
        F.try_add(F.col("amount"), F.col("vat_amount")), F.col("commission_amount")
    )
    return F.when(~F.coalesce(ok, F.lit(False)), F.lit(ERR_AMOUNT))


def time_error(as_of: Column, rules: ValidationRules = ValidationRules()) -> Column:
    """``ERR_TIME`` if after ``as_of`` or older than the age limit; both boundaries pass."""
    ts = F.col("timestamp")
    oldest = as_of - F.make_interval(days=F.lit(rules.max_age_days))
    ok = (ts <= as_of) & (ts >= oldest)
    return F.when(~F.coalesce(ok, F.lit(False)), F.lit(ERR_TIME))


def device_error(rules: ValidationRules = ValidationRules()) -> Column:
    """``ERR_DEVICE`` for a mobile payment with a device whose OS is not an accepted one."""
    bad = (
        (F.col("payment_method") == "mobile")
        & F.col("device_info").isNotNull()
        & ~F.coalesce(F.col("device_info.os").isin(list(rules.mobile_os)), F.lit(False))
    )
    return F.when(F.coalesce(bad, F.lit(False)), F.lit(ERR_DEVICE))


def validation_errors(as_of: Column, rules: ValidationRules = ValidationRules()) -> Column:
    """All failed checks in the order amount, time, device; empty when all pass."""
    return F.array_compact(F.array(amount_error(), time_error(as_of, rules), device_error(rules)))


def validated_messages(raw: DataFrame, rules: ValidationRules = ValidationRules()) -> DataFrame:
    """Every record with ``conforms``, decoded fields, ``errors`` and the original text.

    ``errors`` is ``[ERR_PARSE]`` for a non-conforming record, else the
    business-rule failures judged against the record's own broker time.
    """
    parsed = parse_messages(raw)
    decoded = parsed.select(
        "kafka_partition",
        "kafka_offset",
        "broker_ts",
        "value",
        conformance_expr(F.col("keys"), F.col("wire")).alias("conforms"),
        # decoded fields are only meaningful for JSON objects
        *[
            F.when(F.col("keys").isNotNull(), c).alias(n)
            for n, c in decoded_columns(F.col("wire")).items()
        ],
    )
    errors = F.when(F.col("conforms"), validation_errors(F.col("broker_ts"), rules)).otherwise(
        F.array(F.lit(ERR_PARSE))
    )
    return decoded.withColumn("errors", errors)


def validate_payments(raw: DataFrame, rules: ValidationRules = ValidationRules()) -> DataFrame:
    v = validated_messages(raw, rules).filter("conforms")
    return v.select("kafka_partition", "kafka_offset", "transaction_id", "errors")


def dead_letters(validated: DataFrame) -> DataFrame:
    """Records that do not conform or fail a rule, with codes and the text as received."""
    return validated.filter(F.size("errors") > 0).select(
        "kafka_partition",
        "kafka_offset",
        "transaction_id",
        "timestamp",
        F.col("errors").alias("error_codes"),
        F.col("value").alias("msg_value"),
    )


def validation_summary(validated: DataFrame) -> DataFrame:
    ok = F.size("errors") == 0
    return validated.agg(
        F.count_if(ok).alias("valid_count"), F.count_if(~ok).alias("invalid_count")
    )


def _ratio(rate: Decimal) -> tuple[int, int]:
    num, den = Decimal(rate).as_integer_ratio()
    return num, den


def derive_fees(
    payments: DataFrame, commission: Decimal = Decimal("0.02"), vat: Decimal = Decimal("0.09")
) -> DataFrame:
    """Recompute commission, VAT and total with exact integer arithmetic.

    ``amount * rate`` is evaluated as ``(amount * num) div den``, which
    truncates toward zero like the producer's integer conversion, with no
    binary floating point on the way.
    """
    cn, cd = _ratio(commission)
    vn, vd = _ratio(vat)
    amount = F.col("amount")
    commission_amount = F.expr(f"(amount * {cn}) div {cd}")
    vat_amount = F.expr(f"(amount * {vn}) div {vd}")
    total = amount + commission_amount + vat_amount
    matches = (
        (F.col("commission_amount") == commission_amount)
        & (F.col("vat_amount") == vat_amount)
        & (F.col("total_amount") == total)
    )
    return payments.select(
        "transaction_id",
        "amount",
        commission_amount.alias("commission_amount"),
        vat_amount.alias("vat_amount"),
        total.alias("total_amount"),
        F.coalesce(matches, F.lit(False)).alias("matches"),
    )
