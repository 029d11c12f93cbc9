"""Settlement CSV files: streaming and batch reads, and export.

Files have a header and the six settlement columns in fixed order; an empty
field is NULL.  Fields are read as text and typed afterwards
(``payrecon.operators.quality.rescue_settlement_fields``), so a field that does
not parse is kept as rescued text instead of turning the row into a corrupt
record.  Quoting follows RFC 4180: a field holding a comma, quote or line
break is quoted and inner quotes are doubled; blanks inside fields are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "encoding": "UTF-8",
}


def _text_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def _blank_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in columns})


def read_csv_stream(spark: SparkSession, path: str, columns: Sequence[str], glob: str = "*.csv",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream CSV files landing under ``path`` (any depth) that match ``glob``; each file is read once.

    Adds ``source_file``, the file's path relative to ``path``.
    """
    reader = (spark.readStream.schema(_text_schema(columns)).options(**CSV_OPTIONS)
              .option("pathGlobFilter", glob).option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.csv(path)
    return _blank_to_null(df, columns).withColumn("source_file", relative_file(path))


def relative_file(root: str):
    """The input file's path relative to the folder ``root``."""
    tail = root.split(":", 1)[1] if ":" in root.split("/", 1)[0] else root
    tail = tail.lstrip("/").rstrip("/") + "/"
    full = F.col("_metadata.file_path")
    pos = F.locate(tail, full)
    return F.when(pos > 0, F.expr(f"substring(_metadata.file_path, {len(tail)} + locate('{tail}', _metadata.file_path))")) \
        .otherwise(full)


def read_csv_folder(spark: SparkSession, path: str, columns: Sequence[str], glob: str = "*.csv") -> DataFrame:
    """Read every CSV file under ``path`` as text columns; NULL and empty fields both read as NULL."""
    df = (spark.read.schema(_text_schema(columns)).options(**CSV_OPTIONS)
          .option("pathGlobFilter", glob).option("recursiveFileLookup", "true").csv(path))
    return _blank_to_null(df, columns)


def export_csv(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Write ``columns`` as CSV files with a header into the new folder ``path``."""
    out = df.select(*[F.col(c).cast("string") for c in columns])
    (out.write.mode("errorifexists").options(**{k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"})
     .option("nullValue", "").option("emptyValue", '""').option("quoteAll", "false").csv(path))
