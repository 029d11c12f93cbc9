"""A reconciled table that is kept up to date by change.

The table is stored as the log of its changes: the newest row of an id is its
record.  Beside it lie the two sides of every record, as far as they decide
what later input changes.  Each call takes in what arrived since the last one
and judges again only the records that this touches and those whose payment is
still ageing, which are the payments of the last days.  Nothing written is
rewritten: a call adds folders of its own and then, as its last step, a line to
the list of calls, so a failed call leaves no trace in the table.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from payrecon.operators import daily, quality
from payrecon.operators.dedup import PAYMENT_ARRIVAL, first_arrival
from payrecon.operators.reconcile import RECONCILED_COLUMNS, ageing_days
from payrecon.plans import batch, jobs
from payrecon.sources import tables

CALLS_SCHEMA = "call_no int, folder string, last_day date"
LOG_SCHEMA = """run_id string, txn_id string, change string, previous_outcome string, upi_txn_id string,
    settlement_txn_id string, upi_trans_rrn string, settlement_rrn string, upi_trans_amount decimal(10,2),
    settlement_amount decimal(10,2), status string, settlement_status string, initiated_timestamp timestamp,
    settlement_date date, settled_timestamp timestamp, reconciliation string, flag int"""


class Ledger:
    """The tables of one reconciled table under a shared ``root`` folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.calls = self._listed_calls()

    def _listed_calls(self) -> list[Row]:
        if not tables.path_exists(self.spark, f"{self.root}/calls"):
            return []
        return sorted(self.spark.read.schema(CALLS_SCHEMA).parquet(f"{self.root}/calls").collect())

    @property
    def last_day(self) -> date | None:
        """The day of the last run that the table has taken in."""
        return self.calls[-1].last_day if self.calls else None

    def read(self, name: str, last_only: bool = False) -> DataFrame:
        """What the calls so far wrote as ``name``, or only the last of them."""
        calls = self.calls[-1:] if last_only else self.calls
        return self.spark.read.parquet(*[f"{self.root}/{name}/{call.folder}" for call in calls])

    def changes(self) -> DataFrame:
        """Every record that a run added or changed, as it was after the run."""
        return self.read("changes") if self.calls else self.spark.createDataFrame([], LOG_SCHEMA)

    def records(self) -> DataFrame:
        """The reconciled table as it stands."""
        newest = F.max_by(F.struct(*RECONCILED_COLUMNS), "run_id").alias("record")
        return self.changes().groupBy("txn_id").agg(newest).select("record.*")

    def take_in(self, payments: DataFrame, lines: DataFrame, days: DataFrame) -> None:
        """Add the runs on ``days``, all after ``last_day``.

        ``payments`` are their silver payments of any status with the arrival
        columns, ``lines`` their valid settlement lines, both with their ``day``.
        """
        known = self._known_sides(payments.select("txn_id").union(lines.select("txn_id")))
        if known is not None:
            # What is known has arrived by the last run, which is where new changes start from.
            before = F.lit(self.last_day).alias("day")
            payments = payments.unionByName(known.where("payment is not null").select("payment.*", before))
            lines = lines.unionByName(known.where("line is not null").select("line.*", before))
            days = days.union(self.spark.createDataFrame([(self.last_day,)], "run_day date"))
        payments = jobs.stored(first_arrival(payments, "txn_id", PAYMENT_ARRIVAL), "ledger-payments")
        lines = jobs.stored(lines, "ledger-lines")
        calendar = jobs.stored(daily.run_calendar(days), "run-calendar")
        last_day = calendar.agg(F.max("run_day")).first()[0]

        folder, c = uuid.uuid4().hex[:12], F.col
        states = daily.record_states(quality.reconcilable_payments(payments), lines, calendar)
        if self.last_day is not None:
            states = states.where(c("run_day") > F.lit(self.last_day))
        change = F.when(c("previous_outcome").isNull(), "insert").otherwise("update").alias("change")
        (states.where("is_changed").select(daily.run_id(), "txn_id", change, "previous_outcome", *RECONCILED_COLUMNS)
         .write.parquet(f"{self.root}/changes/{folder}"))

        payment = F.struct("txn_id", *[x for x in payments.columns if x not in ("txn_id", "day")]).alias("payment")
        kept_lines = lines.groupBy("txn_id").agg(F.min(daily.settlement_line()).alias("line"))
        sides = jobs.stored(payments.select("txn_id", payment).join(kept_lines, "txn_id", "full_outer")
                            .select(F.lit(len(self.calls)).alias("call_no"), "txn_id", "payment", "line"), "ledger-sides")
        sides.write.parquet(f"{self.root}/sides/{folder}")
        (sides.where(F.greatest(*ageing_days(c("payment.initiated_timestamp"))) > F.lit(last_day))
         .write.parquet(f"{self.root}/ageing/{folder}"))
        self.spark.createDataFrame([(len(self.calls), folder, last_day)], CALLS_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/calls")
        self.calls = self._listed_calls()

    def _known_sides(self, ids: DataFrame) -> DataFrame | None:
        """The newest sides of the records named by ``ids`` and of those still ageing."""
        if not self.calls:
            return None
        ageing = self.read("ageing", last_only=True)
        touched = self.read("sides").join(ids.distinct(), "txn_id", "left_semi")
        newest = F.max_by(F.struct("payment", "line"), "call_no").alias("side")
        return ageing.unionByName(touched).groupBy("txn_id").agg(newest).select("side.*")


def maintain_reconciled_table(spark: SparkSession, tables_dir: str, tables_root: str | None = None,
                              time_zone: str = "UTC") -> DataFrame:
    """Bring the lasting reconciled table up to the last day of input and return its log of changes.

    Only input of days after the last run taken in is read, so a call without new days changes nothing.
    """
    spark.conf.set("spark.sql.session.timeZone", time_zone)
    ledger = Ledger(spark, tables_root or tables.lasting_workspace(spark, tables_dir, "reconciled"))
    messages = tables.input_table(spark, tables_dir, "payment_messages")
    rows = tables.input_table(spark, tables_dir, "settlement_rows")
    if ledger.last_day is not None:
        messages = messages.where(F.col("timestamp") >= F.date_add(F.lit(ledger.last_day), 1).cast("timestamp"))
        rows = rows.where(daily.file_day() > F.lit(ledger.last_day))
    days = daily.run_days(messages, rows)
    if not days.isEmpty():
        payments = batch.payment_tables(messages, silver_columns=daily.PAYMENT_SIDE).silver
        payments = payments.select(*dict.fromkeys([*daily.PAYMENT_SIDE, *PAYMENT_ARRIVAL]), daily.message_day().alias("day"))
        lines = quality.valid_settlements(quality.rescue_settlement_fields(rows)).withColumn("day", daily.file_day())
        ledger.take_in(payments, lines, days)
    return ledger.changes()
