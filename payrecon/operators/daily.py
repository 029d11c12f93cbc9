"""Both feeds replayed as daily runs, without one reconciliation per day.

Each day on which something arrived is a run: it takes in the day's rows and
reconciles everything that has arrived so far, as of the midnight that ends the
day.  A record changes on few days only: when one of its sides arrives or is
corrected, and when its payment ages.  So each record is judged on those days
alone, and figures of all runs follow from running sums over the changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrecon.functions import date_from_text
from payrecon.operators.dedup import SETTLEMENT_ARRIVAL
from payrecon.operators.metrics import ratio
from payrecon.operators.quality import all_hold, payment_rules, settlement_rules
from payrecon.operators.reconcile import PAYMENT_RENAMES, RECONCILED_COLUMNS, SETTLEMENT_RENAMES, ageing_days, classify_elapsed

UNDATED = "1970-01-01"
PAYMENT_SIDE = ["txn_id", "rrn", "amount", "status", "initiated_timestamp"]
SETTLEMENT_SIDE = ["txn_id", "rrn", "settlement_amount", "settlement_status", "settlement_date", "settled_timestamp"]


def message_day() -> Column:
    """The day a message arrived: that of its broker time."""
    return F.coalesce(F.to_date("timestamp"), F.lit(UNDATED).cast("date"))


def file_day() -> Column:
    """The day a settlement line arrived: the first real date in its file's name, written ``_yyyyMMdd_``."""
    dates = F.transform(F.regexp_extract_all("source_file", F.lit(r"_([0-9]{8})(?=_)"), F.lit(1)), lambda d: date_from_text(
        F.concat_ws("-", F.substring(d, 1, 4), F.substring(d, 5, 2), F.substring(d, 7, 2))))
    return F.coalesce(F.get(F.array_compact(dates), F.lit(0)), F.lit(UNDATED).cast("date"))


def run_days(messages: DataFrame, settlement_rows: DataFrame) -> DataFrame:
    """The days on which anything arrived, as ``run_day``."""
    return messages.select(message_day().alias("run_day")).union(settlement_rows.select(file_day())).distinct()


def run_calendar(days: DataFrame) -> DataFrame:
    """For every day from the first run to the last, the run that sees it: ``day, run_no, run_day``.

    ``run_no`` counts the runs from 1.  The table has one row per calendar day, whatever the input holds.
    """
    in_order = Window.orderBy("run_day")
    since = F.coalesce(F.date_add(F.lag("run_day").over(in_order), 1), F.col("run_day"))
    return (days.withColumns({"run_no": F.row_number().over(in_order), "since": since})
            .select("run_day", "run_no", F.explode(F.sequence("since", "run_day")).alias("day")))


def settlement_line() -> Column:
    """A settlement line as one value; the smallest of an id is the one that deduplication keeps."""
    return F.struct(*SETTLEMENT_ARRIVAL, *[x for x in SETTLEMENT_SIDE if x != "txn_id"], "txn_id")


def _versions(lines: Column) -> Column:
    """Of an id's best settlement line per day, those that were the best of all until then, oldest first."""
    is_first = lambda kept, line: F.coalesce(line["line"] < F.try_element_at(kept, F.lit(-1))["line"], F.lit(True))
    return F.aggregate(F.sort_array(lines), F.slice(lines, 1, 0), lambda kept, line: F.when(
        is_first(kept, line), F.concat(kept, F.array(line))).otherwise(kept))


def record_states(payments: DataFrame, settlements: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every reconciled record as it stood after each run that may have changed it.

    ``payments`` are the reconcilable silver payments with their arrival ``day``,
    ``settlements`` all valid settlement lines with theirs.  A later day may
    bring a settlement line that comes before the one kept so far, by file name;
    from then on it is the record's settlement.  Returns the reconciled columns
    with ``txn_id``, ``run_no``, ``run_day``, ``until`` (the next state's
    ``run_no``, null for the last), ``previous_outcome``, null for the first,
    and ``is_changed``, whether any reconciled column differs from the state before.
    """
    c = F.col
    paid = payments.select("txn_id", F.struct("day", *PAYMENT_SIDE).alias("payment"))
    lines = (settlements.groupBy("txn_id", "day").agg(F.min(settlement_line()).alias("line"))
             .select("txn_id", F.struct("day", "line").alias("settlement")))
    records = (paid.unionByName(lines, allowMissingColumns=True).groupBy("txn_id")
               .agg(F.first("payment", ignorenulls=True).alias("payment"), F.collect_list("settlement").alias("lines"))
               .withColumn("lines", _versions(c("lines"))))
    arrivals = F.array_compact(F.concat(F.array("payment.day"), c("lines.day")))
    ageing = F.filter(F.array(*ageing_days(c("payment.initiated_timestamp"))), lambda day: day > F.array_min(arrivals))
    states = (records.withColumn("day", F.explode(F.array_distinct(F.concat(arrivals, ageing))))
              .join(F.broadcast(calendar), "day").dropDuplicates(["txn_id", "run_no"]))
    has_arrived = c("payment.day") <= c("run_day")
    settled = F.try_element_at(F.filter("lines", lambda x: x["day"] <= c("run_day")), F.lit(-1))["line"]
    states = states.withColumn("settled", settled).select(
        "txn_id", "run_no", "run_day",
        *[F.when(has_arrived, c("payment")[x]).alias(PAYMENT_RENAMES.get(x, x)) for x in PAYMENT_SIDE],
        *[c("settled")[x].alias(SETTLEMENT_RENAMES.get(x, x)) for x in SETTLEMENT_SIDE])
    states = classify_elapsed(states, F.date_add("run_day", 1).cast("timestamp"))
    by_run = Window.partitionBy("txn_id").orderBy("run_no")
    whole = F.struct(*RECONCILED_COLUMNS)
    return states.select("txn_id", "run_no", "run_day", F.lead("run_no").over(by_run).alias("until"),
                         F.lag("reconciliation").over(by_run).alias("previous_outcome"),
                         (~whole.eqNullSafe(F.lag(whole).over(by_run))).alias("is_changed"), *RECONCILED_COLUMNS)


def run_id() -> Column:
    return F.date_format("run_day", "yyyy-MM-dd").alias("run_id")


def arrival_counts(typed_payments: DataFrame, payment_silver: DataFrame, typed_settlements: DataFrame,
                   settlement_silver: DataFrame) -> DataFrame:
    """Per day: rows that arrived, were rescued or rejected, and became silver; all inputs carry their ``day``."""
    counts = {
        "txn_bronze_count": (typed_payments, F.lit(True)),
        "txn_silver_reject_count": (typed_payments, ~all_hold(payment_rules())),
        "txn_silver_count": (payment_silver, F.lit(True)),
        "settlement_bronze_count": (typed_settlements, F.lit(True)),
        "settlement_rescued_count": (typed_settlements, F.col("_rescued_data").isNotNull()),
        "settlement_silver_rejected_count": (typed_settlements, ~all_hold(settlement_rules())),
        "settlement_silver_count": (settlement_silver, F.lit(True)),
    }
    tables: dict[int, tuple[DataFrame, list[Column]]] = {}
    for name, (rows, counted) in counts.items():
        tables.setdefault(id(rows), (rows, []))[1].append(F.count_if(counted).alias(name))
    parts = None
    for rows, columns in tables.values():
        part = rows.groupBy(F.col("day").alias("run_day")).agg(*columns)
        parts = part if parts is None else parts.unionByName(part, allowMissingColumns=True)
    return parts.groupBy("run_day").agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts])


def daily_run_metrics(arrivals: DataFrame, states: DataFrame) -> DataFrame:
    """One row per run: its counts and rates, and the outcome counts of the table it rebuilt."""
    c = F.col
    outcomes = {"gold_discrep_unsettled_success_count": "DISCREPANCY UNSETTLED SUCCESS",
                "gold_discrep_stale_pending_count": "DISCREPANCY STALE PENDING", "orphan_record_count": "ORPHAN RECORD"}
    steps = lambda outcome: ((c("reconciliation") == outcome).cast("int")
                             - F.coalesce((c("previous_outcome") == outcome).cast("int"), F.lit(0)))
    changes = states.groupBy("run_day").agg(
        F.count_if(c("previous_outcome").isNull()).alias("gold_count"),
        *[F.sum(steps(outcome)).alias(name) for name, outcome in outcomes.items()])
    so_far = Window.orderBy("run_day").rowsBetween(Window.unboundedPreceding, 0)
    runs = arrivals.join(changes, "run_day", "left").withColumns({
        name: F.coalesce(F.sum(name).over(so_far), F.lit(0)) for name in ("gold_count", *outcomes)})
    return runs.select(
        run_id(), F.date_add("run_day", 1).cast("timestamp").alias("run_date"),
        "txn_bronze_count", "settlement_bronze_count", "settlement_rescued_count", "txn_silver_count",
        "txn_silver_reject_count", "settlement_silver_count", "settlement_silver_rejected_count",
        ratio(c("txn_silver_reject_count"), c("txn_bronze_count")).alias("txn_rejection_rate"),
        ratio(c("settlement_silver_rejected_count"), c("settlement_bronze_count")).alias("settlement_rejection_rate"),
        "gold_count", *outcomes, ratio(sum(map(c, outcomes), F.lit(0)), c("gold_count")).alias("discrepancy_rate"))


def outcomes_by_run(records: DataFrame, days: DataFrame) -> DataFrame:
    """Per run, how the reconciled ``records`` that it brought in (by their ``day``) have ended up."""
    c = F.col
    kinds = {"gold_discrep_unsettled_success_count": "DISCREPANCY UNSETTLED SUCCESS",
             "gold_discrep_stale_pending_count": "DISCREPANCY STALE PENDING", "orphan_record_count": "ORPHAN RECORD"}
    counts = records.groupBy(c("day").alias("run_day")).agg(
        F.count("*").alias("run_gold_count"), *[F.count_if(c("reconciliation") == x).alias(name) for name, x in kinds.items()])
    return days.join(counts, "run_day", "left").fillna(0).select(
        run_id(), "run_gold_count", *kinds, ratio(sum(map(c, kinds), F.lit(0)), c("run_gold_count")).alias("discrepancy_rate"))


def outcome_transitions(states: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per run, the records and money that went from each outcome to each other one, or stayed.

    Records that a run left as they were are never listed: those with an outcome
    are summed up when they enter and leave it, and the sum holds until the next change.
    """
    c = F.col
    money = {"payment_amount": "upi_trans_amount", "settlement_amount": "settlement_amount"}
    figures = ["n", *money, *(f"{name}_known" for name in money)]
    values = [F.lit(1).alias("n"), *[F.coalesce(x, F.lit(0)).cast("decimal(20,2)").alias(name) for name, x in money.items()],
              *[c(x).isNotNull().cast("int").alias(f"{name}_known") for name, x in money.items()]]
    rows = states.select("run_no", "until", "previous_outcome", c("reconciliation").alias("outcome"), *values)
    sums = [F.sum(x).alias(x) for x in figures]
    moved = rows.groupBy("run_no", "previous_outcome", "outcome").agg(*sums)

    enter = rows.select((c("run_no") + 1).alias("run_no"), "outcome", *figures)
    leave = rows.where("until is not null").select(c("until").alias("run_no"), "outcome", *[(-c(x)).alias(x) for x in figures])
    by_run = Window.partitionBy("outcome").orderBy("run_no")
    last = calendar.agg(F.max("run_no")).first()[0] or 0
    stayed = (enter.unionByName(leave).groupBy("run_no", "outcome").agg(*sums)
              .withColumns({x: F.sum(x).over(by_run) for x in figures})
              .withColumn("next_run", F.lead("run_no").over(by_run)).where(c("run_no") <= last)
              .withColumn("run_no", F.explode(F.sequence("run_no", F.coalesce(c("next_run") - 1, F.lit(last)))))
              .select("run_no", c("outcome").alias("previous_outcome"), "outcome", *figures))
    runs = calendar.where("day = run_day").select("run_no", "run_day")
    return (moved.unionByName(stayed).groupBy("run_no", "previous_outcome", "outcome").agg(*sums).where("n > 0")
            .join(F.broadcast(runs), "run_no")
            .select(run_id(), "previous_outcome", "outcome", c("n").cast("long").alias("n"),
                    *[F.when(c(f"{name}_known") > 0, c(name)).cast("decimal(20,2)").alias(name) for name in money]))
