"""Keyed column upsert of one DataFrame into another.

Plain Parquet has no ``MERGE``; the upsert is a full outer join on the key,
which is unique on both sides, followed by a per-column choice between the new
and the old value.  The result is written as a new table version by the
caller, since a path cannot be overwritten while it is being read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_columns(target: DataFrame, updates: DataFrame, key: str, columns: Sequence[str],
                   insert_only: Sequence[str] = ()) -> DataFrame:
    """Upsert ``updates`` into ``target`` on ``key``.

    A matched row takes the update's value in each of ``columns`` (NULL
    included) and keeps all its other values.  An unmatched update is inserted
    with ``columns`` and ``insert_only`` set and every other column NULL.
    Target rows without an update are unchanged.  The result has the target's
    schema; applying the same updates twice gives the same table.
    """
    c = F.col
    wanted = [key, *columns, *[x for x in insert_only if x not in columns]]
    u = updates.select(*wanted).withColumn("_updated", F.lit(True))
    t = target.withColumn("_existing", F.lit(True))
    u = u.select(key, *[c(x).alias(f"_u_{x}") for x in wanted if x != key], "_updated")
    joined = t.join(u, key, "full_outer")
    out = []
    for field in target.schema.fields:
        name = field.name
        if name == key:
            out.append(c(key))
        elif name in columns:
            out.append(F.when(c("_updated"), c(f"_u_{name}")).otherwise(c(name)).cast(field.dataType).alias(name))
        elif name in insert_only:
            out.append(F.when(c("_existing"), c(name)).otherwise(c(f"_u_{name}")).cast(field.dataType).alias(name))
        else:
            out.append(c(name))
    return joined.select(*out)


def fill_columns(target: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """Fill NULLs of ``target`` from ``found`` on ``key`` and insert the rows that it lacks.

    Values already there stay, as do columns that ``found`` does not have.  The
    result has the target's schema; filling twice from the same rows changes nothing.
    """
    given = found.select(key, *[F.col(x).alias(f"_f_{x}") for x in found.columns if x != key])
    filled = lambda name: F.coalesce(F.col(name), F.col(f"_f_{name}")) if name != key and name in found.columns else F.col(name)
    return target.join(given, key, "full_outer").select(
        *[filled(field.name).cast(field.dataType).alias(field.name) for field in target.schema.fields])
