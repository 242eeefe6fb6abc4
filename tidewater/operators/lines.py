"""Injection lines: de-duplication, the keep filter and calibration groups.

Every step here works within one run file.  ``by_file`` hash-partitions the
lines on ``source_file`` once; the aggregates, joins and windows that follow
are keyed on ``source_file`` plus more columns, so Spark reuses that single
shuffle for all of them instead of re-partitioning per step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import columns as C

# Bare check names that are never reported as samples.
CHECK_NAMES = ["QC", "Q", "L", "H"]


def by_file(inj: DataFrame, partitions: int | None = None) -> DataFrame:
    """Co-locate each run file's lines in one partition, of as many as given or else as Spark chooses.

    The steps that follow hold a partition's lines in memory several times, so
    large tables need a number that grows with them (``partitions_for``).
    """
    return inj.repartition(partitions, "source_file") if partitions else inj.repartition("source_file")


# Columns each family of jobs reads from the injection lines.
CALIBRATION_COLUMNS = ["source_file", "line_no", "instrument", "sample_name", "sample_id", "origin",
                       "cal_curve", "date_time", "inj_analyte", "area", "conc", "excluded"]
RUN_COLUMNS = ["source_file", "line_no", "type", "analyte", "spl_no", "sample_name", "sample_id",
               "date_time", "area", "conc", "excluded"]


def distinct_lines(inj: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per (source_file, line_no); repeated copies of a line count once.

    Lines equal in (source_file, line_no) are whole-row copies, so after
    projecting the ``columns`` a job needs (always with the key) a plain
    ``distinct`` keeps one row per line.  It runs as a hash aggregate, and
    the projection keeps the scan to those columns.
    """
    if columns is not None:
        keep = ["source_file", "line_no"] + [c for c in columns if c not in ("source_file", "line_no")]
        inj = inj.select(*keep)
    return inj.distinct()


def not_rinse(c: str) -> F.Column:
    return ~F.coalesce(F.col(c).contains("Rinse"), F.lit(False))


def kept_lines(lines: DataFrame) -> DataFrame:
    """Lines that enter the reduction: not excluded (a null flag is dropped)
    and neither name nor id containing "Rinse"."""
    return lines.filter((F.col("excluded") == 0) & not_rinse("sample_name") & not_rinse("sample_id"))


def assign_curves(kept: DataFrame) -> DataFrame:
    """Add the calibration group and role of every kept line.

    ``curve_id`` is the line's calibration curve, else its origin.  A line is
    a standard of its group when its origin is the curve and an unknown when
    its ``cal_curve`` is; ``group_analyte`` is the injection analyte of the
    group's first line.
    """
    grp = Window.partitionBy("source_file", "curve_id")
    return (kept
            .withColumn("curve_id", F.coalesce("cal_curve", "origin"))
            .filter(F.col("curve_id").isNotNull())
            .withColumn("role", F.when(F.col("cal_curve").isNotNull(), "unknown").otherwise("standard"))
            .withColumn("is_standard", F.coalesce(F.col("origin") == F.col("curve_id"), F.lit(False)))
            .withColumn("is_unknown", F.coalesce(F.col("cal_curve") == F.col("curve_id"), F.lit(False)))
            .withColumn("group_analyte", F.min_by("inj_analyte", "line_no").over(grp)))


def prepared_lines(inj: DataFrame, partitions: int | None = None) -> DataFrame:
    """Distinct, kept and grouped lines, partitioned by file."""
    return assign_curves(kept_lines(distinct_lines(by_file(inj.select(*CALIBRATION_COLUMNS), partitions))))


def with_time(df: DataFrame, source: str = "date_time", name: str = "ts") -> DataFrame:
    return df.withColumn(name, C.instrument_time(source))


def sample_lines(lines: DataFrame) -> DataFrame:
    """Unknown lines that report a sample: a name that is not a bare check name."""
    return lines.filter(F.col("is_unknown") & F.col("sample_name").isNotNull()
                        & ~F.col("sample_name").isin(CHECK_NAMES))
