"""Shared steps of the corpus operators: reading, carrying columns along, checked broadcasts."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.session import new_folder
from tidewater.sources.tables import read_table

#: Rows of (id, small value) that a broadcast may hold: about 100 MB in each executor.
BROADCAST_ROWS = 4_000_000


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def packed(docs: DataFrame, **columns) -> DataFrame:
    """All columns of ``docs`` in one struct ``row``, so that new columns can't clash with them."""
    return docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")).withColumns(columns)


def unpacked(frame: DataFrame, **columns) -> DataFrame:
    """The columns of ``row`` again; the given ones replace those of the same name or follow."""
    names = frame.schema["row"].dataType.names
    given = {k.lower(): v.alias(k) for k, v in columns.items()}
    kept = [given.pop(n.lower(), F.col("row")[n].alias(n)) for n in names]
    return frame.select(*kept, *given.values())


def widened(frame: DataFrame, **types: str) -> StructType:
    """The schema of ``frame`` with further columns of the given types."""
    return frame.withColumns({name: F.lit(None).cast(kind) for name, kind in types.items()}).schema


def in_batches(frame: DataFrame, step: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``frame.mapInArrow(step, schema)`` in workers that hold no more memory than a batch needs.

    Workers live on between tasks, and Arrow keeps the memory of its freed
    batches until it is told to give it back.
    """

    def lean(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_back = pa.default_memory_pool().release_unused

        def arrived() -> Iterator[pa.RecordBatch]:
            for batch in source:
                yield batch
                give_back()

        yield from step(arrived())
        give_back()

    return frame.mapInArrow(lean, schema)


def small_side(side: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``side`` marked for broadcast if its counted rows are few enough, otherwise as it is.

    Beyond the limit the join that uses it shuffles both sides.
    """
    return F.broadcast(side) if side.count() <= limit else side


def written(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` as a table in the shared work folder, so that it is computed once and survives lost executors."""
    spark = frame.sparkSession
    path = new_folder(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


class Latest:
    """Writes the tables of steps that build on each other, and keeps only the latest.

    A step may read no table but the one before it.
    """

    def __init__(self, label: str):
        self.label = label
        self.path: str | None = None

    def written(self, frame: DataFrame) -> DataFrame:
        spark, old = frame.sparkSession, self.path
        self.path = new_folder(spark, self.label)
        frame.write.parquet(self.path)
        if old:
            folder = spark._jvm.org.apache.hadoop.fs.Path(old)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
        return spark.read.schema(frame.schema).parquet(self.path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
