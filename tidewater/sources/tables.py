"""The program's stored tables, one Parquet dataset each under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INJECTIONS = "injections"
EXPORT_FILES = "export_files"
SHEET_CELLS = "sheet_cells"
MASTER_SHEET = "master_sheet"
STORED_OBSERVATIONS = "stored_observations"
STORED_STATIONS = "stored_stations"
HEADER_ALIASES = "header_aliases"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


#: Rows that one task sorts or groups at a time.
ROWS_PER_TASK = 250_000


def partitions_for(rows: DataFrame) -> int:
    """How many partitions ``rows`` need so that a task's memory does not grow with the table.

    The rows are counted, so they should be those of a stored table.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // ROWS_PER_TASK))
