"""Validation, quarantine and standardisation of payments and settlements.

Each rule is a boolean column; a rule that is unknown because of NULL counts as
failed, so every input row lands in exactly one of the valid and quarantined
outputs.  Failing rows carry ``failed_rules``, the sorted names of their
failed rules.  Validation looks at the values as delivered, before any
standardisation, and nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrecon.functions import date_from_text, decimal_from_text, timestamp_from_text
from payrecon.schemas import (
    MAX_AMOUNT,
    PAYMENT_CHANNELS,
    PAYMENT_RULES,
    PAYMENT_STATUSES,
    PAYMENT_TYPES,
    SETTLEMENT_RULES,
    SETTLEMENT_STATUSES,
)


def _known(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def payment_rules() -> dict[str, Column]:
    """The six payment rules by name, each true only when it certainly holds."""
    c = F.col
    return {
        "required_fields": c("txn_id").isNotNull() & c("rrn").isNotNull()
        & c("amount").isNotNull() & c("initiated_timestamp").isNotNull(),
        "response_code": _known((c("status") == "PENDING") | c("npci_response_code").isNotNull()),
        "amount_range": _known((c("amount") > 0) & (c("amount") < MAX_AMOUNT)),
        "status_value": _known(F.upper(c("status")).isin(PAYMENT_STATUSES)),
        "channel_value": _known(c("channel").isin(PAYMENT_CHANNELS)),
        "type_value": _known(c("txn_type").isin(PAYMENT_TYPES)),
    }


def settlement_rules() -> dict[str, Column]:
    """The three settlement rules by name; ``settlement_date`` is not checked."""
    c = F.col
    return {
        "required_fields": c("txn_id").isNotNull() & c("rrn").isNotNull()
        & c("settlement_amount").isNotNull() & c("settled_timestamp").isNotNull(),
        "amount_range": _known((c("settlement_amount") > 0) & (c("settlement_amount") < MAX_AMOUNT)),
        "status_value": _known(F.upper(c("settlement_status")).isin(SETTLEMENT_STATUSES)),
    }


def failed_rules(rules: dict[str, Column], order: list[str]) -> Column:
    """Sorted array of the names of the rules that do not hold."""
    return F.array_compact(F.array(*[F.when(~rules[name], F.lit(name)) for name in order]))


def all_hold(rules: dict[str, Column]) -> Column:
    out = None
    for rule in rules.values():
        out = rule if out is None else out & rule
    return out


def valid_payments(typed: DataFrame) -> DataFrame:
    """Rows passing all six payment rules, values unchanged."""
    return typed.filter(all_hold(payment_rules()))


def quarantine_payments(typed: DataFrame) -> DataFrame:
    """Rows failing any payment rule, unstandardised, with ``failed_rules``."""
    rules = payment_rules()
    return typed.filter(~all_hold(rules)).withColumn("failed_rules", failed_rules(rules, PAYMENT_RULES))


def split_payments(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, quarantined) from one typed input; the two never overlap and cover it."""
    return valid_payments(typed), quarantine_payments(typed)


def standardize_payments(valid: DataFrame) -> DataFrame:
    """Upper-case status, type and channel; lower-case both payment addresses. Nothing is trimmed."""
    return valid.withColumns({
        "status": F.upper("status"),
        "txn_type": F.upper("txn_type"),
        "channel": F.upper("channel"),
        "payer_vpa": F.lower("payer_vpa"),
        "payee_vpa": F.lower("payee_vpa"),
    })


def reconcilable_payments(silver: DataFrame) -> DataFrame:
    """Silver payments that can still reconcile: status PENDING or SUCCESS."""
    return silver.filter(F.col("status").isin("PENDING", "SUCCESS"))


def register_reconcilable_view(silver: DataFrame, name: str = "reconcilable_payments") -> DataFrame:
    """Register the reconcilable payments as a temporary view for SQL users and return them."""
    view = reconcilable_payments(silver)
    view.createOrReplaceTempView(name)
    return view


def rescue_settlement_fields(rows: DataFrame) -> DataFrame:
    """Type the settlement text fields; fields that do not parse become NULL.

    ``_rescued_data`` is a JSON object from each failed field's name to its raw
    text, NULL when every non-NULL field parsed.
    """
    typed = {
        "settlement_amount": decimal_from_text("settlement_amount"),
        "settlement_date": date_from_text("settlement_date"),
        "settled_timestamp": timestamp_from_text("settled_timestamp"),
    }
    failed = [
        F.when(F.col(name).isNotNull() & value.isNull(), F.col(name)).alias(name)
        for name, value in typed.items()
    ]
    rescued = F.nullif(F.to_json(F.struct(*failed)), F.lit("{}"))
    return rows.withColumn("_rescued_data", rescued).withColumns(typed)


def valid_settlements(typed: DataFrame) -> DataFrame:
    """Rows passing the settlement rules, with ``_rescued_data`` dropped and status upper-cased."""
    return (typed.filter(all_hold(settlement_rules()))
            .drop("_rescued_data")
            .withColumn("settlement_status", F.upper("settlement_status")))


def quarantine_settlements(typed: DataFrame) -> DataFrame:
    """Rows failing any settlement rule, as typed, with rescued text and ``failed_rules``."""
    rules = settlement_rules()
    return typed.filter(~all_hold(rules)).withColumn("failed_rules", failed_rules(rules, SETTLEMENT_RULES))
