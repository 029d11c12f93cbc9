"""Jobs that replay the input tables as daily runs of the pipeline.

A run takes in one day's messages and settlement files and reconciles all that
has arrived so far.  See ``payrecon.operators.daily`` for how all runs are
worked out at once.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.operators import daily, parse, quality
from payrecon.operators.dedup import dedup_settlements
from payrecon.plans import batch, jobs
from payrecon.sources import tables


@dataclass
class Replay:
    """Both feeds by day of arrival.  ``payments`` are silver payments of any status, stored."""

    calendar: DataFrame
    typed_settlements: DataFrame
    valid_settlements: DataFrame
    payments: DataFrame

    def states(self) -> DataFrame:
        """The reconciled records as they stood after each run that may have changed them."""
        return daily.record_states(quality.reconcilable_payments(self.payments), self.valid_settlements, self.calendar)


def replay(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> Replay:
    spark.conf.set("spark.sql.session.timeZone", time_zone)
    messages = tables.input_table(spark, tables_dir, "payment_messages")
    rows = tables.input_table(spark, tables_dir, "settlement_rows")
    silver = batch.payment_tables(messages, silver_columns=daily.PAYMENT_SIDE).silver
    silver = silver.withColumn("day", daily.message_day()).select("day", *daily.PAYMENT_SIDE)
    typed = quality.rescue_settlement_fields(rows).withColumn("day", daily.file_day())
    return Replay(jobs.stored(daily.run_calendar(daily.run_days(messages, rows)), "run-calendar"), typed, quality.valid_settlements(typed),
                  jobs.stored(silver, "payments-by-day"))


def record_daily_run_metrics(spark: SparkSession, tables_dir: str, tables_root: str | None = None,
                             time_zone: str = "UTC") -> DataFrame:
    """All counts and rates of every daily run, upserted into one lasting run metrics table.

    The table is created when absent; ``run_date`` is set only when a run is inserted.
    """
    runs = replay(spark, tables_dir, time_zone)
    typed = parse.type_payments(parse.parse_payments(tables.input_table(spark, tables_dir, "payment_messages")))
    silver = dedup_settlements(runs.valid_settlements)
    arrivals = daily.arrival_counts(typed.withColumn("day", daily.message_day()), runs.payments, runs.typed_settlements, silver)
    updates = jobs.stored(daily.daily_run_metrics(arrivals, runs.states()), "run-updates")
    path = f"{tables_root or tables.lasting_workspace(spark, tables_dir, 'daily-runs')}/run_metrics"
    tables.create_once(updates.limit(0), path)
    table = jobs.apply_run_updates(spark, path, updates)
    return table.join(updates.select("run_id"), "run_id", "left_semi").select(*updates.columns)


def reconciliation_rollforward(spark: SparkSession, tables_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Per daily run: records and money that moved between reconciliation outcomes, or stayed."""
    runs = replay(spark, tables_dir, time_zone)
    return daily.outcome_transitions(jobs.stored(runs.states(), "record-states"), runs.calendar)


def outcomes_by_ingesting_run(spark: SparkSession, tables_dir: str, as_of: datetime = jobs.DEFAULT_AS_OF,
                              time_zone: str = "UTC") -> DataFrame:
    """Per daily run, how the records that it brought in have ended up by ``as_of``.

    A record belongs to the run in which its payment arrived or, without a payment, its settlement.
    """
    spark.conf.set("spark.sql.session.timeZone", time_zone)
    messages = tables.input_table(spark, tables_dir, "payment_messages")
    rows = tables.input_table(spark, tables_dir, "settlement_rows")
    payments = batch.payment_tables(messages, as_of, silver_columns=jobs.OUTCOME_INPUTS).silver
    records = batch.reconciled(payments.withColumn("payment_day", daily.message_day()),
                               batch.settlement_tables(rows).silver.withColumn("file_day", daily.file_day()), as_of)
    return daily.outcomes_by_run(records.withColumn("day", F.coalesce("payment_day", "file_day")), daily.run_days(messages, rows))
