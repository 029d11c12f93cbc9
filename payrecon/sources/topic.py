"""The payment message topic: reading it and writing keyed JSON messages to it.

On a cluster the topic is Kafka (``read_topic``).  The same envelope - key,
value, topic, partition, offset, timestamp, timestampType - can also be
replayed from Parquet files (``read_message_stream``), which is how the
pipeline runs where no broker is reachable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrecon.schemas import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA


def kafka_options(servers: str, topic: str, username: str | None = None,
                  password: str | None = None) -> dict[str, str]:
    """Options to subscribe from the earliest offset, over SASL_SSL with SCRAM-SHA-256 when credentials are given."""
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
    }
    if username is not None:
        opts.update({
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "SCRAM-SHA-256",
            "kafka.sasl.jaas.config": (
                "org.apache.kafka.common.security.scram.ScramLoginModule required "
                f'username="{username}" password="{password}";'),
        })
    return opts


def read_topic(spark: SparkSession, options: dict[str, str]) -> DataFrame:
    """Stream a Kafka topic; needs the Spark Kafka connector on the classpath."""
    return spark.readStream.format("kafka").options(**options).load().select(*ENVELOPE_COLUMNS)


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream message envelopes from Parquet files landing under ``path`` (any depth); each file is read once."""
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_message_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of message envelopes as a batch."""
    return spark.read.parquet(path)


def encode_keyed_json(df: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Rows as keyed messages: ``key`` is the key column's text, ``value`` a JSON object of ``fields``.

    NULL fields are written as JSON null, never left out.
    """
    value = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    return df.select(F.col(key).cast("string").cast("binary").alias("key"), value.cast("binary").alias("value"))


def write_topic(df: DataFrame, servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Write keyed messages to a Kafka topic in one batch; needs the Kafka connector."""
    (df.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
     .options(**(options or {})).save())
