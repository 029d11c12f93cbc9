"""Streaming first-arrival deduplication within an event-time watermark.

Spark's ``dropDuplicatesWithinWatermark`` keeps whichever row of a key it sees
first inside a micro-batch, which after a shuffle is arbitrary.  Here each
micro-batch is reduced as a batch: rows behind the watermark are left out, each
key keeps its first arrival, and keys that an earlier micro-batch already kept
are anti-joined away.  The table written is its own memory of those keys, so
there is no separate state to size or to restore.

The watermark of a micro-batch is the latest event time of all earlier ones
less the delay.  A key is remembered until the watermark reaches its event time
plus the delay.  A versioned log beside the table gets one row per micro-batch.
Its newest row holds all that the next micro-batch needs to know: the latest
event time so far, the folders that may still hold remembered keys, and the last
micro-batch of every query.  The table is hashed by its key into as many parts
as a shuffle has when its first micro-batch is written, so joins on the key need
no shuffle of all that was ever written.  The work of a micro-batch thus depends on the
rows within the delay and not on how many micro-batches came before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payrecon.operators.dedup import first_arrival
from payrecon.sources import tables

LOG_SCHEMA = """folder string, latest_us long, watermark_us long, late_rows long, seen_us long,
                remembered map<string, long>, done map<string, string>, parts int"""


def batch_log(spark: SparkSession, path: str, newest: int | None = None) -> DataFrame:
    """One row for each of the ``newest`` micro-batches (default: all) that were written to the table at ``path``.

    ``folder``, ``latest_us`` and ``late_rows`` describe the micro-batch: its
    folder, latest event time and number of rows behind ``watermark_us``.  The
    other columns are the memory after it: ``seen_us`` is the latest event time
    so far, ``remembered`` the latest event time of each folder still needed,
    ``done`` the last micro-batch of each query, and ``parts`` the number of
    parts that the table is hashed into (NULL for a table begun without any).
    """
    log = f"{path.rstrip('/')}_batches"
    versions = [tables.version_path(log, v) for v in tables.newest_versions(spark, log, newest)]
    return spark.read.schema(LOG_SCHEMA).parquet(*versions) if versions else spark.createDataFrame([], LOG_SCHEMA).limit(0)


def append_first_arrivals(rows: DataFrame, path: str, folder: str, key: str, event_time: str, delay_seconds: int,
                          order: Sequence[str], written_at: str | None = None) -> None:
    """Add a micro-batch's first arrivals per ``key`` to the table at ``path``, in a ``folder`` of its own.

    ``folder`` is ``<query>/<batch>``, where the batches of a query ascend as
    text.  ``order`` is the arrival order among the rows of a key, which must
    tell apart all but copies, so that rows are shuffled once and not twice;
    ``written_at`` names a column to stamp with the processing time.  Rows
    without an event time are never late.  A micro-batch that is already in the
    log is left alone, and the partial output of a failed attempt is replaced,
    so a replayed micro-batch lands once.
    """
    spark, path, delay = rows.sparkSession, path.rstrip("/"), delay_seconds * 1_000_000
    query, _, batch = folder.rpartition("/")
    last = batch_log(spark, path, newest=1).first()
    done = dict(last.done) if last else {}
    if batch <= done.get(query, ""):
        return
    seen_us, remembered = (last.seen_us, dict(last.remembered)) if last else (None, {})
    watermark, late = None, F.lit(False)
    if seen_us is not None:
        watermark = seen_us - delay
        late = F.coalesce(F.col(event_time) <= F.timestamp_micros(F.lit(watermark)), F.lit(False))
        remembered = {name: latest for name, latest in remembered.items() if latest + delay > watermark}

    seen = Observation()
    counted = rows.observe(seen, F.max(F.unix_micros(event_time)).alias("latest_us"), F.count_if(late).alias("late_rows"))
    first = first_arrival(counted.where(~late), key, order)
    if remembered:
        earlier = (spark.read.schema(rows.schema).parquet(*[f"{path}/{name}" for name in remembered])
                   .where(F.col(event_time) > F.timestamp_micros(F.lit(watermark - delay))).select(key))
        first = first.join(earlier, key, "left_anti").select(*rows.columns)
    if written_at is not None:
        first = first.withColumn(written_at, F.current_timestamp())
    parts = last.parts if last else int(spark.conf.get("spark.sql.shuffle.partitions"))
    if parts is None:
        first.write.mode("overwrite").parquet(f"{path}/{folder}", compression=tables.COMPRESSION)
    else:
        tables.write_hashed(first, f"{path}/{folder}", key, parts)

    latest = seen.get["latest_us"]
    if latest is not None:
        seen_us, remembered = max(latest, seen_us or latest), remembered | {folder: latest}
    entry = (folder, latest, watermark, seen.get["late_rows"], seen_us, remembered, done | {query: batch}, parts)
    tables.replace_table(spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1), f"{path}_batches")


def read_first_arrivals(spark: SparkSession, path: str, schema: StructType, key: str) -> DataFrame:
    """The table that ``append_first_arrivals`` writes at ``path``, ready to be joined on ``key`` without a shuffle."""
    last = batch_log(spark, path, newest=1).first()
    if last is None or last.parts is None:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)
    return tables.read_hashed(spark, path, schema, key, last.parts)
