"""The bronze and silver streaming queries of the pipeline.

Each query reads an upstream table or source as a stream, applies the same
operators as the batch jobs, and appends to a Parquet table with its own
checkpoint, so a restart resumes offsets and seen files and never writes a row
twice.  Tables written by a streaming file sink are read back through its
commit log, by batch readers and by downstream streams alike; those written one
folder per micro-batch are read with ``read_appended``.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payrecon.operators import parse, quality
from payrecon.sources import tables
from payrecon.operators.dedup import PAYMENT_ARRIVAL
from payrecon.schemas import ENVELOPE_SCHEMA, SETTLEMENT_FIELDS
from payrecon.sources.files import read_csv_stream
from payrecon.streaming.dedup import append_first_arrivals, read_first_arrivals

PAYMENT_DELAY_SECONDS = 20 * 60
SETTLEMENT_DELAY_SECONDS = 24 * 60 * 60
# Lines arrive in file-name order, then line order.
SETTLEMENT_STREAM_ARRIVAL = ("source_file", "read_order")


def append_stream(df: DataFrame, path: str, checkpoint: str, name: str,
                  available_now: bool = True) -> StreamingQuery:
    """Start an append-only Parquet sink with a checkpoint; ``available_now`` drains input and stops."""
    writer = (df.writeStream.format("parquet").outputMode("append").queryName(name)
              .option("checkpointLocation", checkpoint).option("path", path).option("compression", tables.COMPRESSION))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_table_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """Stream the rows appended to a Parquet table."""
    return spark.readStream.schema(schema).parquet(path)


def payment_bronze(messages: DataFrame, run_id: str | None = None) -> DataFrame:
    """Bronze rows of a message stream: text key and value, envelope, ingestion time and run id."""
    return parse.stamp_lineage(parse.decode_envelope(messages), "upi_bronze_ingestion_time", run_id=run_id)


def keep_read_order(rows: DataFrame) -> DataFrame:
    """Add ``read_order`` to CSV rows of a batch, which rises along the lines of each file.

    A file is read whole by one task (multi-line CSV is not split), so a row's
    position in the scan follows its line order and needs no shuffle.
    """
    return rows.withColumn("read_order", F.monotonically_increasing_id())


def settlement_bronze_rows(rows: DataFrame, run_id: str | None = None) -> DataFrame:
    """Typed, rescued and stamped settlement rows of one batch of landed lines."""
    return parse.stamp_lineage(quality.rescue_settlement_fields(keep_read_order(rows)), "ingested_time",
                               run_id=run_id)


def batch_stream(rows: DataFrame, write: Callable[[DataFrame, str], None], checkpoint: str, name: str,
                 available_now: bool = True) -> StreamingQuery:
    """Call ``write(batch, folder)`` for each micro-batch, with a folder name that only this micro-batch has.

    The name is ``<query id>/b<batch id>``.  The query id is that of the
    checkpoint, so a new checkpoint, whose batches count from 0 again, never
    meets the folders of an old one.
    """
    spark = rows.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        write(batch, batch_folder(query_id, batch_id))

    writer = rows.writeStream.foreachBatch(write_batch).queryName(name).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def batch_folder(query_id: str, batch_id: int) -> str:
    return f"{query_id}/b{batch_id:010d}"


def settlement_bronze_stream(spark: SparkSession, landing: str, path: str, checkpoint: str,
                             name: str = "settlements_bronze", max_files_per_trigger: int | None = None,
                             available_now: bool = True, run_id: str | None = None) -> StreamingQuery:
    """Stream settlement CSV files landing under ``landing`` into the settlement bronze table at ``path``.

    Each micro-batch is typed and rescued as a batch and written to its own
    folder under ``path``.  A micro-batch replayed after a failure finds its
    folder complete and writes nothing, or replaces the partial output of its
    own failed attempt, so its rows land once.
    """
    rows = read_csv_stream(spark, landing, SETTLEMENT_FIELDS, max_files_per_trigger=max_files_per_trigger)

    def write(batch: DataFrame, folder: str) -> None:
        target = f"{path.rstrip('/')}/{folder}"
        if not tables.path_exists(spark, f"{target}/_SUCCESS"):
            settlement_bronze_rows(batch, run_id).write.mode("overwrite").parquet(target, compression=tables.COMPRESSION)

    return batch_stream(rows, write, checkpoint, name, available_now)


def first_arrival_stream(rows: DataFrame, path: str, checkpoint: str, name: str, key: str, event_time: str,
                         delay_seconds: int, order: Sequence[str], written_at: str | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Stream the first arrival of each ``key`` within the watermark into the table at ``path``."""
    def write(batch: DataFrame, folder: str) -> None:
        append_first_arrivals(batch, path, folder, key, event_time, delay_seconds, order, written_at)

    return batch_stream(rows, write, checkpoint, name, available_now)


def read_appended(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Batch read of a table written one folder per micro-batch."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.option("recursiveFileLookup", "true").parquet(path)


def read_appended_stream(spark: SparkSession, path: str, schema) -> DataFrame:
    """Stream the rows of a table written one folder per micro-batch."""
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(path)


SETTLEMENT_BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("txn_id", "rrn")]
    + [T.StructField("settlement_amount", T.DecimalType(10, 2)),
       T.StructField("settlement_status", T.StringType()),
       T.StructField("settlement_date", T.DateType()),
       T.StructField("settled_timestamp", T.TimestampType()),
       T.StructField("source_file", T.StringType()),
       T.StructField("_rescued_data", T.StringType()),
       T.StructField("read_order", T.LongType()),
       T.StructField("run_id", T.StringType()),
       T.StructField("ingested_time", T.TimestampType())])


def payment_inflated(bronze: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """The parsed payment stream: typed payload, envelope, late flag, date and hour."""
    return parse.add_time_parts(parse.flag_late(parse.type_payments(parse.inflate_payload(bronze)), as_of))


def payment_quarantine(inflated: DataFrame, run_id: str | None = None) -> DataFrame:
    out = quality.quarantine_payments(inflated)
    return out if run_id is None else out.withColumn("run_id", F.lit(run_id))


def payment_silver_stream(standardized: DataFrame, path: str, checkpoint: str, name: str = "payments_silver",
                          delay_seconds: int = PAYMENT_DELAY_SECONDS) -> StreamingQuery:
    """First arrival per txn_id of valid, standardised payments, within the watermark."""
    return first_arrival_stream(standardized, path, checkpoint, name, "txn_id", "initiated_timestamp", delay_seconds,
                                PAYMENT_ARRIVAL, "silver_processed_timestamp")


def settlement_silver_stream(valid: DataFrame, path: str, checkpoint: str, name: str = "settlements_silver",
                             delay_seconds: int = SETTLEMENT_DELAY_SECONDS) -> StreamingQuery:
    """First arrival per txn_id of valid settlements, within the watermark."""
    return first_arrival_stream(valid, path, checkpoint, name, "txn_id", "settled_timestamp", delay_seconds,
                                SETTLEMENT_STREAM_ARRIVAL)


def read_payment_silver(spark: SparkSession, path: str) -> DataFrame:
    """The payments that ``payment_silver_stream`` has written, hashed by ``txn_id``."""
    bronze = payment_bronze(spark.createDataFrame([], ENVELOPE_SCHEMA), run_id="")
    silver = parse.stamp_lineage(quality.standardize_payments(payment_inflated(bronze)), "silver_processed_timestamp")
    return read_first_arrivals(spark, path, silver.schema, "txn_id")


def read_settlement_silver(spark: SparkSession, path: str) -> DataFrame:
    """The settlements that ``settlement_silver_stream`` has written, hashed by ``txn_id``."""
    silver = quality.valid_settlements(spark.createDataFrame([], SETTLEMENT_BRONZE_SCHEMA))
    return read_first_arrivals(spark, path, silver.schema, "txn_id")


def settlement_quarantine(bronze: DataFrame, run_id: str | None = None) -> DataFrame:
    out = quality.quarantine_settlements(bronze)
    return out if run_id is None else out.withColumn("run_id", F.lit(run_id))
