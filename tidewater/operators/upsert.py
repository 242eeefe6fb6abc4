"""Keyed upsert of incoming records into a stored table on plain Parquet.

There is no ``MERGE``: the new table is the stored rows whose key is not
incoming, plus every incoming record.  Keys compare null-safely.  Only changed
tables are written, and always to a new folder, so a job never overwrites the
table it reads and an interrupted run leaves the old table as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import new_folder


def _key_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    cond = [left[k].eqNullSafe(right[k]) for k in keys]
    return left.join(right, cond, how)


def compared_columns(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> list[str]:
    return [c for c in stored.columns if c in incoming.columns and c not in keys]


def _same(a: Column, b: Column, kind: T.DataType) -> Column:
    """Whether two values are equal: nulls equal, numbers as doubles, maps by their entries."""
    if isinstance(kind, T.NumericType):
        a, b = a.cast("double"), b.cast("double")
    elif isinstance(kind, T.MapType):
        a, b = F.array_sort(F.map_entries(a)), F.array_sort(F.map_entries(b))
    return a.eqNullSafe(b)


def detect_changes(incoming: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """Per incoming key: status new, changed or unchanged, and the changed columns (sorted)."""
    cols = compared_columns(stored, incoming, keys)
    s = stored.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in cols]).withColumn("_stored", F.lit(True))
    i = incoming.select(*keys, *cols)
    joined = _key_join(i.alias("i"), s.alias("s"), keys, "left")
    diffs = [F.when(~_same(F.col(f"i.{c}"), F.col(f"s._s_{c}"), stored.schema[c].dataType), F.lit(c)) for c in cols]
    changed = F.array_sort(F.array_compact(F.array(*diffs))) if diffs else F.array().cast("array<string>")
    is_new = F.col("s._stored").isNull()
    return (joined.select(*[F.col(f"i.{k}").alias(k) for k in keys],
                          F.when(is_new, F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
                          is_new.alias("_new"))
            .withColumn("status", F.when(F.col("_new"), "new")
                        .when(F.size("changed_columns") > 0, "changed").otherwise("unchanged"))
            .select(*keys, "status", "changed_columns"))


def merged(incoming: DataFrame, stored: DataFrame, keys: list[str]) -> DataFrame:
    """The table after the upsert, in the stored table's columns."""
    cols = stored.columns
    inc = incoming.select(*[F.col(c) if c in incoming.columns else F.lit(None).cast(stored.schema[c].dataType).alias(c)
                            for c in cols])
    inc = inc.select(*[F.col(c).cast(stored.schema[c].dataType).alias(c) for c in cols])
    kept = _key_join(stored.alias("s"), incoming.select(*keys).alias("i"), keys, "left_anti")
    return kept.select(*cols).unionByName(inc)


def count_upserted(changes: DataFrame) -> int:
    return changes.filter(F.col("status") != "unchanged").count()


def write_table(spark: SparkSession, df: DataFrame, label: str, parent: str | None = None) -> str:
    """Write ``df`` to a new folder and return its path."""
    path = new_folder(spark, label, parent)
    df.write.parquet(path)
    return path


def reread(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder, for steps that read it several times."""
    return spark.read.schema(df.schema).parquet(write_table(spark, df, label))


def upsert(spark: SparkSession, incoming: DataFrame, stored: DataFrame | None, keys: list[str],
           label: str, parent: str | None = None) -> tuple[int, str | None]:
    """Apply the upsert; write the new table only when some key is new or changed.

    Without a ``stored`` table the incoming records become the table, with all
    their columns.  Returns the number of upserted keys and the new table's
    folder (or None).
    """
    if stored is None:
        path = write_table(spark, incoming, label, parent)
        return spark.read.parquet(path).count(), path
    n = count_upserted(detect_changes(incoming, stored, keys))
    if n == 0:
        return 0, None
    return n, write_table(spark, merged(incoming, stored, keys), label, parent)
