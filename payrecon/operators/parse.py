"""Payment message decoding, payload parsing and typing.

bronze envelope -> text envelope -> twelve text fields -> typed fields -> derived columns.
All steps are projections of built-in expressions, so Spark fuses them into one
code-generated stage next to the scan, for batch and streaming input alike.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrecon.functions import decimal_from_text, strict_object, timestamp_from_text, utf8_text
from payrecon.schemas import PAYMENT_FIELDS

ENVELOPE_TAIL = ["topic", "partition", "offset", "timestamp", "timestampType"]


def time_literal(as_of: datetime | Column | None) -> Column:
    """A processing-time column: the given instant or column, or the clock when None."""
    if isinstance(as_of, Column):
        return as_of
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")


def decode_envelope(messages: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text; topic, partition, offset, timestamp and type unchanged."""
    return messages.select(
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
        *ENVELOPE_TAIL,
    )


def stamp_lineage(df: DataFrame, time_col: str, as_of: datetime | None = None,
                  run_id: str | None = None) -> DataFrame:
    """Add a processing-time column and, when given, the run id."""
    cols = {}
    if run_id is not None:
        cols["run_id"] = F.lit(run_id)
    cols[time_col] = time_literal(as_of)
    return df.withColumns(cols)


def inflate_payload(decoded: DataFrame) -> DataFrame:
    """Parse the JSON value into the twelve payload fields as text, beside the envelope.

    ``json_tuple`` reads each document once for all twelve fields, and being a
    generator it keeps later filters on the fields from being pushed below the
    parse (where each field reference would parse the document again).  A
    string gives its decoded content, a number its numeric text, other values
    their JSON text.  Broken JSON, a NULL value or anything but an object
    gives NULL fields and keeps the row.
    """
    extra = [c for c in decoded.columns if c not in {"key", "value", *ENVELOPE_TAIL}]
    return decoded.select(
        F.json_tuple(strict_object("value"), *PAYMENT_FIELDS).alias(*PAYMENT_FIELDS),
        "key",
        *ENVELOPE_TAIL,
        *extra,
    )


def parse_payments(messages: DataFrame) -> DataFrame:
    """Raw binary messages to the twelve text fields and the text envelope."""
    return inflate_payload(decode_envelope(messages))


def type_payments(parsed: DataFrame) -> DataFrame:
    """Amount to decimal(10,2) and initiation time to a timestamp; bad text becomes NULL."""
    return parsed.withColumns({
        "amount": decimal_from_text("amount"),
        "initiated_timestamp": timestamp_from_text("initiated_timestamp"),
    })


def add_time_parts(df: DataFrame) -> DataFrame:
    """``txn_date`` (yyyy-MM-dd) and ``txn_hour`` (HH) of the initiation time, in the session zone."""
    return df.withColumns({
        "txn_date": F.date_format("initiated_timestamp", "yyyy-MM-dd"),
        "txn_hour": F.date_format("initiated_timestamp", "HH"),
    })


def flag_late(df: DataFrame, as_of: datetime | None = None, grace_seconds: int = 120) -> DataFrame:
    """``late_flag`` 1 when initiated strictly before ``as_of - grace``, else 0 (NULL times too)."""
    cutoff = time_literal(as_of) - F.make_dt_interval(secs=F.lit(grace_seconds))
    late = F.coalesce(F.col("initiated_timestamp") < cutoff, F.lit(False))
    return df.withColumn("late_flag", late.cast("int"))


def inflate_payments(messages: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """The parsed payment table: typed payload, envelope, ``late_flag``, ``txn_date``, ``txn_hour``."""
    return add_time_parts(flag_late(type_payments(parse_payments(messages)), as_of))
