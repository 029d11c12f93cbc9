"""Path-based Parquet tables and the job workspace.

Tables live under a shared folder.  Appended tables (bronze, silver,
quarantine) are plain Parquet folders, written by batch or streaming sinks.
Tables that are replaced as a whole while they are also read - the run metrics
table that an upsert reads and rewrites - are kept as numbered versions
(``v00000001``, ``v00000002`` ...): a new version is written next to the old
one and readers take the newest complete version, so a failed write never
leaves the table half replaced.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_PREFIX = "v"

#: Tables are written once and kept, so they are packed tighter than by Spark's default.
COMPRESSION = "zstd"


# Small, never-NULL columns that spread each input table evenly when hashed.
SPREAD_KEYS = {
    "payment_messages": ["partition", "offset"],
    "settlement_rows": ["source_file", "line_no"],
    "pipeline_events": ["id"],
    "run_metrics": ["run_id"],
    "stream_progress": ["query_run_id", "batch_id"],
}


def input_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from a folder of ``<name>.parquet`` tables."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return spread_small_input(df, SPREAD_KEYS.get(name))


def spread_small_input(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Spread a scan that yields fewer partitions than task slots over all of them.

    A table stored as one or a few row groups is read by as many tasks; the
    CPU-heavy parsing after the scan would then use a single core.  Large
    inputs already have more splits than slots and are returned unchanged, so
    no shuffle is added at scale.  Hashing on a few small ``keys`` is
    deterministic on retry, needs no sort, and keeps the scan pruned to the
    columns a query uses; without keys the rows are dealt round-robin.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    if keys:
        return df.repartition(slots, *[F.col(c) for c in keys])
    return df.repartition(slots)


def workspace_root(spark: SparkSession) -> str:
    """The shared folder for job tables and checkpoints: the session's checkpoint directory.

    When it is unset and Spark runs in local mode, a fresh local folder is made
    and set as the checkpoint directory; on a cluster an unset directory is an
    error, because a machine-local folder is not shared by the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="payrecon-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_workspace(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job run under the shared workspace root."""
    return f"{workspace_root(spark)}/payrecon/{job}-{uuid.uuid4().hex[:12]}"


def lasting_workspace(spark: SparkSession, tables_dir: str, job: str) -> str:
    """The folder in which ``job`` keeps its tables from call to call, one for each folder of input tables."""
    return f"{workspace_root(spark)}/payrecon/{job}-of-{hashlib.sha256(tables_dir.rstrip('/').encode()).hexdigest()[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents unless they exist."""
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def _started_versions(spark: SparkSession, path: str) -> list[int]:
    """The numbers of all versions of a table, newest first, failed writes included."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(jpath) if status.isDirectory()]
    return sorted((int(x[1:]) for x in names if x.startswith(VERSION_PREFIX) and x[1:].isdigit()), reverse=True)


def newest_versions(spark: SparkSession, path: str, count: int | None = 1) -> list[int]:
    """The numbers of the ``count`` newest complete versions of a table (None: of all), newest first."""
    complete = (v for v in _started_versions(spark, path) if path_exists(spark, f"{version_path(path, v)}/_SUCCESS"))
    return list(islice(complete, count))


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{VERSION_PREFIX}{version:08d}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a versioned table has at least one complete version."""
    return bool(newest_versions(spark, path))


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The newest complete version of a versioned table."""
    versions = newest_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no table at {path}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(path, versions[0]))


def replace_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version of a versioned table and return that version's path."""
    spark = df.sparkSession
    target = version_path(path, max(_started_versions(spark, path), default=0) + 1)
    df.write.mode("errorifexists").parquet(target, compression=COMPRESSION)
    return target


def create_once(df: DataFrame, path: str) -> bool:
    """Create a versioned table from ``df`` only if it has no version yet; True when created."""
    if table_exists(df.sparkSession, path):
        return False
    replace_table(df, path)
    return True


def refresh_table(df: DataFrame, path: str) -> str:
    """Replace a derived table with its current result, as a new version beside the old ones.

    Nothing is deleted; readers take the newest complete version with ``read_table``.
    """
    return replace_table(df, path)


def write_hashed(df: DataFrame, path: str, key: str, parts: int) -> None:
    """Write the folder ``path`` with its rows hashed by ``key`` into ``parts`` parts, for ``read_hashed``.

    Only Spark's catalog can write a table this way, so it knows the folder by a passing name meanwhile.
    """
    name = f"hashed_{uuid.uuid4().hex}"
    (df.write.format("parquet").mode("overwrite").bucketBy(parts, key)
     .options(path=path, compression=COMPRESSION).saveAsTable(name))
    df.sparkSession.sql(f"DROP TABLE {name}")


def read_hashed(spark: SparkSession, path: str, schema: StructType, key: str, parts: int) -> DataFrame:
    """Read every folder below ``path`` that ``write_hashed`` wrote.

    Tables hashed into equally many parts are joined on their keys without a shuffle.
    """
    name, place = f"hashed_{uuid.uuid4().hex}", path.replace("\\", "\\\\").replace("'", "\\'")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (recursiveFileLookup 'true') "
              f"CLUSTERED BY (`{key}`) INTO {parts} BUCKETS LOCATION '{place}'")
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def append_table(df: DataFrame, path: str) -> None:
    """Append a batch result to a table."""
    df.write.mode("append").parquet(path, compression=COMPRESSION)
