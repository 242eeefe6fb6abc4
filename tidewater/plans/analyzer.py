"""Jobs over analyzer injection lines: calibration, checks and sample reduction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import columns as C
from tidewater.operators import calibration as cal
from tidewater.operators import lines as L
from tidewater.sources.tables import INJECTIONS, partitions_for, read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    inj = read_table(spark, tables_dir, INJECTIONS)
    return L.prepared_lines(inj, partitions_for(inj))


def curve_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept line with its calibration group, role and group analyte."""
    return _lines(spark, tables_dir).select("source_file", "line_no", "curve_id", "role", "group_analyte")


CURVE_COLUMNS = ["source_file", "curve_id", "instrument", "analyte", "n_standards", "slope",
                 "intercept", "r_squared", "poor_curve", "top_standard"]


def calibration_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's calibration curves, fitted on their standards and flagged when poor."""
    return cal.fit_curves(_lines(spark, tables_dir)).select(*CURVE_COLUMNS)


def _high_checks(lines: DataFrame) -> DataFrame:
    return cal.with_elapsed_hours(cal.high_check_lines(cal.annotate_curves(lines)))


def high_check_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High-standard and spike checks per curve, with hours since the curve's first check."""
    return _high_checks(_lines(spark, tables_dir)).select(
        "source_file", "curve_id", "line_no", "sample_name", "sample_id", "conc", "ts",
        "elapsed_hours", "deviation_pct")


def check_drift_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instrument drift per curve: the trend of high checks over run hours (diagnostic only)."""
    return cal.drift_fits(_high_checks(_lines(spark, tables_dir))).select(
        "source_file", "curve_id", "n_checks", "drift_per_hour", "intercept", "max_deviation_pct")


def curve_fitted_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted area and residual of every standard on its curve, for calibration plots."""
    lines = _lines(spark, tables_dir)
    return cal.fitted_points(lines, cal.fit_curves(lines))


def instrument_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instrument time text of every line parsed into one timestamp, failures flagged."""
    lines = L.distinct_lines(read_table(spark, tables_dir, INJECTIONS), ["date_time"])
    return (lines.select("source_file", "line_no", "date_time")
            .withColumn("ts", C.instrument_time("date_time"))
            .withColumn("unparsed", F.col("date_time").isNotNull() & F.col("ts").isNull()))


def reduce_analyzer_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sample mean concentrations with the calibration quality and high-check
    deviation of the curve they were measured on."""
    return cal.reduce_samples(_lines(spark, tables_dir))


def run_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run file: line counts by role, exclusions, rinses, curves and time range."""
    inj = read_table(spark, tables_dir, INJECTIONS).filter(F.col("source_file").isNotNull())
    summary_columns = ["instrument", "type", "excluded", "sample_name", "sample_id", "cal_curve",
                       "date_time", "modified_at"]
    # one row per distinct line, with the number of its copies
    lines = (L.by_file(inj, partitions_for(inj)).groupBy("source_file", "line_no", *summary_columns)
             .agg(F.count("*").alias("n_copies"))
             .withColumn("ts", C.instrument_time("date_time")))
    rinse = (F.coalesce(F.col("sample_name").contains("Rinse"), F.lit(False))
             | F.coalesce(F.col("sample_id").contains("Rinse"), F.lit(False)))
    summary = lines.groupBy("source_file").agg(
        F.min("instrument").alias("instrument"),
        F.count("*").alias("n_lines"),
        (F.sum("n_copies") - F.count("*")).alias("n_repeated_lines"),
        F.count_if(F.col("type") == "Standard").alias("n_standard"),
        F.count_if(F.col("type") == "Unknown").alias("n_unknown"),
        F.count_if(F.col("excluded") == 1).alias("n_excluded"),
        F.count_if(F.col("excluded").isNull()).alias("n_null_excluded"),
        F.count_if(rinse).alias("n_rinse"),
        F.count_distinct("cal_curve").alias("n_curves"),
        F.min("ts").alias("first_time"), F.max("ts").alias("last_time"),
        F.count_if(F.col("date_time").isNotNull() & F.col("ts").isNull()).alias("n_unparsed_times"),
        F.max("modified_at").alias("modified_at"))
    return summary.select("source_file", "instrument", "n_lines", "n_repeated_lines", "n_standard", "n_unknown",
                          "n_excluded", "n_null_excluded", "n_rinse", "n_curves", "first_time", "last_time",
                          "n_unparsed_times", "modified_at")


def calibration_quality_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of poor curves and median R² per instrument, analyte and month of the run."""
    lines = _lines(spark, tables_dir)
    curves = cal.fit_curves(lines)
    dated = (lines.withColumn("ts", C.instrument_time("date_time"))
             .groupBy("source_file", "curve_id").agg(F.min("ts").alias("first_ts"))
             .filter(F.col("first_ts").isNotNull()))
    return (curves.join(dated, ["source_file", "curve_id"])
            .withColumn("month", F.trunc(F.col("first_ts").cast("date"), "month"))
            .groupBy("instrument", "analyte", "month")
            .agg(F.count("*").alias("n_curves"),
                 F.count_if(F.col("poor_curve")).alias("n_poor"),
                 F.count_if(F.col("r_squared").isNull()).alias("n_unfitted"),
                 F.median("r_squared").alias("median_r_squared")))


def suggest_standard_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each poor calibration curve, the one standard injection to leave out for the best fit."""
    return cal.best_exclusions(_lines(spark, tables_dir)).select(
        "source_file", "curve_id", "r_squared", "n_points", "r_squared_without",
        "without.line_no", "without.conc", "without.area", "still_poor")


def recalibrate_poor_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples of poor curves, recomputed from their areas with and without the curve's worst standard.

    Curves that no single exclusion can mend are those of
    ``suggest_standard_exclusions`` without a line_no, or still poor.
    """
    lines = _lines(spark, tables_dir)
    return cal.recalibrated_samples(lines, cal.best_exclusions(lines).filter(F.col("without").isNotNull()))


def sample_remeasurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples reduced in more than one run file, and how far their results disagree.

    Results are brought to one row per file first, where the lines lie by file already.
    """
    per_file = (reduce_analyzer_runs(spark, tables_dir).groupBy("source_file", "sample_name", "analyte")
                .agg(F.min("conc").alias("min_conc"), F.max("conc").alias("max_conc")))
    partitions = partitions_for(read_table(spark, tables_dir, INJECTIONS))
    return (per_file.repartition(partitions, "sample_name", "analyte").groupBy("sample_name", "analyte")
            .agg(F.count("source_file").alias("n_files"),
                 F.min("min_conc").alias("min_conc"), F.max("max_conc").alias("max_conc"))
            .filter(F.col("n_files") >= 2)
            .withColumn("spread_pct",
                        F.try_divide((F.col("max_conc") - F.col("min_conc")) * 100.0, F.col("max_conc"))))


def approx_distinct_samples(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct samples per instrument and month (HyperLogLog++), exact line counts."""
    lines = L.sample_lines(_lines(spark, tables_dir).filter(F.col("role") == "unknown"))
    return (lines.withColumn("ts", C.instrument_time("date_time"))
            .filter(F.col("ts").isNotNull())
            .withColumn("month", F.trunc(F.col("ts").cast("date"), "month"))
            .groupBy("instrument", "month")
            .agg(F.approx_count_distinct("sample_name", rsd).alias("approx_samples"),
                 F.count("*").alias("n_lines")))


# The same results in DuckDB SQL, as an independent check of the curve fits and the per-sample reduction, over
# the injections table registered as a view.
_KEPT_LINES_SQL = """
lines AS (SELECT DISTINCT ON (source_file, line_no) * FROM injections),
kept AS (
  SELECT *, coalesce(cal_curve, origin) AS curve_id,
         coalesce(origin = coalesce(cal_curve, origin), false) AS is_standard,
         coalesce(cal_curve = coalesce(cal_curve, origin), false) AS is_unknown
  FROM lines
  WHERE excluded = 0
    AND NOT coalesce(contains(sample_name, 'Rinse'), false)
    AND NOT coalesce(contains(sample_id, 'Rinse'), false)
),
fits AS (
  SELECT source_file, curve_id, min(instrument) AS instrument, arg_min(inj_analyte, line_no) AS analyte,
         count(*) FILTER (WHERE is_standard) AS n_standards,
         count(DISTINCT conc) FILTER (WHERE is_standard AND area IS NOT NULL AND conc IS NOT NULL) AS n_x,
         regr_slope(area, conc) FILTER (WHERE is_standard) AS slope,
         regr_intercept(area, conc) FILTER (WHERE is_standard) AS intercept,
         regr_r2(area, conc) FILTER (WHERE is_standard) AS r2,
         max(conc) FILTER (WHERE is_standard) AS top_standard
  FROM kept GROUP BY source_file, curve_id
),
curves AS (
  SELECT source_file, curve_id, instrument, analyte, n_standards,
         CASE WHEN n_x >= 2 THEN slope END AS slope,
         CASE WHEN n_x >= 2 THEN intercept END AS intercept,
         CASE WHEN n_x >= 2 THEN r2 END AS r_squared,
         top_standard
  FROM fits
)"""

CALIBRATION_CURVES_SQL = "WITH " + _KEPT_LINES_SQL + """
SELECT source_file, curve_id, instrument, analyte, n_standards, slope, intercept, r_squared,
       r_squared < 0.999 AS poor_curve, top_standard
FROM curves
"""

REDUCE_ANALYZER_RUNS_SQL = "WITH " + _KEPT_LINES_SQL + """,
checks AS (
  SELECT k.source_file, k.curve_id,
         100 * max(abs(c.top_standard - k.conc)) / max(c.top_standard) AS max_check_deviation_pct
  FROM kept k JOIN curves c USING (source_file, curve_id)
  WHERE k.is_unknown AND c.top_standard IS NOT NULL AND k.conc > 1.5
    AND (k.sample_id IN ('Spike', 'H', CAST(CAST(trunc(c.top_standard) AS BIGINT) AS VARCHAR))
         OR k.sample_name IN ('Spike', 'H', CAST(CAST(trunc(c.top_standard) AS BIGINT) AS VARCHAR)))
  GROUP BY k.source_file, k.curve_id
),
samples AS (
  SELECT source_file, curve_id, sample_name, avg(conc) AS conc
  FROM kept
  WHERE is_unknown AND sample_name IS NOT NULL AND sample_name NOT IN ('QC', 'Q', 'L', 'H')
  GROUP BY source_file, curve_id, sample_name
)
SELECT s.source_file, s.curve_id, c.instrument, c.analyte, s.sample_name, s.conc, c.r_squared,
       c.r_squared < 0.999 AS poor_curve, h.max_check_deviation_pct
FROM samples s JOIN curves c USING (source_file, curve_id)
LEFT JOIN checks h USING (source_file, curve_id)
"""
