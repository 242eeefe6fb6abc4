"""Writers for the job outputs.

Every writer takes the folder to write as an argument and writes with
Spark's partitioned writers, so each partition value becomes a folder and
many tasks write in parallel; nothing is gathered on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_results(results: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Reduced sample results, one folder per instrument."""
    results.write.mode("overwrite").partitionBy("instrument").format(fmt).save(path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Ingested injection lines, one folder per instrument."""
    lines.write.mode("overwrite").partitionBy("instrument").parquet(path)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Rejected export files with their reason."""
    rejected.write.mode("overwrite").parquet(path)


def write_run_reports(runs: DataFrame, path: str) -> None:
    """One CSV report per report name: sample label, first time and mean concentration."""
    (runs.select("report_name", "source_file", "analyte", "run_no",
                 "sample_label", "first_time", "mean_conc")
     .repartition("report_name")
     .sortWithinPartitions("report_name", "source_file", "run_no")
     .write.mode("overwrite").partitionBy("report_name").option("header", True).csv(path))


def write_master_sheet(merged: DataFrame, path: str) -> None:
    """The backfilled master sheet as CSV with a header row."""
    merged.write.mode("overwrite").option("header", True).csv(path)


def write_lab_records(records: DataFrame, path: str) -> None:
    """Stacked lab workbook records, one folder per instrument."""
    records.write.mode("overwrite").partitionBy("instrument").parquet(path)
