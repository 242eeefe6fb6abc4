"""Calibration curves, high checks, drift and per-sample reduction.

Fits are least-squares lines computed with Spark's ``regr_*`` aggregates, so
every group is reduced with partial (map-side) aggregation.  A fit needs at
least two distinct x values; with fewer, slope, intercept and R² are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import columns as C
from tidewater.operators.lines import sample_lines

POOR_FIT_THRESHOLD = 0.999
# Concentration floor for high checks: lower readings are empty vials.
HIGH_CHECK_FLOOR = 1.5
# Check identifiers that always count as high checks (besides the top standard).
HIGH_CHECK_IDS = ["Spike", "H"]


def line_fit(y: str, x: str, where: Column | None = None, window: Window | None = None) -> list[Column]:
    """slope, intercept and r_squared of the least-squares line of ``y`` on ``x``.

    Only pairs with both values present take part; ``where`` narrows the rows.
    "At least two distinct x values" is tested as min(x) < max(x), which needs
    no distinct aggregation.  With ``window`` the aggregates are window
    aggregates, giving every row its group's fit.
    """
    cond = F.col(y).isNotNull() & F.col(x).isNotNull()
    if where is not None:
        cond = cond & where
    yy, xx = F.when(cond, F.col(y)), F.when(cond, F.col(x))

    def agg(c: Column) -> Column:
        return c.over(window) if window is not None else c

    ok = agg(F.min(xx)) < agg(F.max(xx))
    return [F.when(ok, agg(F.regr_slope(yy, xx))).alias("slope"),
            F.when(ok, agg(F.regr_intercept(yy, xx))).alias("intercept"),
            F.when(ok, agg(F.regr_r2(yy, xx))).alias("r_squared")]


def fit_curves(lines: DataFrame, threshold: float = POOR_FIT_THRESHOLD) -> DataFrame:
    """One row per (source_file, curve_id): the area-on-concentration line of
    its standards, whether it is poor, and its top standard."""
    std = F.col("is_standard")
    # instrument (one per run file) and the group analyte (one per group) are
    # grouping keys, so only fixed-width numeric buffers are aggregated
    return (lines.groupBy("source_file", "curve_id", "instrument", F.col("group_analyte").alias("analyte"))
            .agg(F.count_if(std).alias("n_standards"),
                 *line_fit("area", "conc", std),
                 F.max(F.when(std, F.col("conc"))).alias("top_standard"))
            .withColumn("poor_curve", F.col("r_squared") < F.lit(threshold)))


def annotate_curves(lines: DataFrame, threshold: float = POOR_FIT_THRESHOLD) -> DataFrame:
    """Every line with its curve's fit, quality and top standard, as window
    aggregates over (source_file, curve_id).

    The lines stay in one pass: checks and sample means are read from the
    annotated lines instead of joining curve results back, so the table is
    scanned and shuffled once.
    """
    grp = Window.partitionBy("source_file", "curve_id")
    std = F.col("is_standard")
    fit = line_fit("area", "conc", std, grp)
    return (lines
            .withColumn("r_squared", fit[2])
            .withColumn("top_standard", F.max(F.when(std, F.col("conc"))).over(grp))
            .withColumn("poor_curve", F.col("r_squared") < F.lit(threshold)))


def top_as_text(top: Column) -> Column:
    """Whole-number part of the top standard, as text."""
    return top.try_cast("bigint").cast("string")


def is_high_check(floor: float = HIGH_CHECK_FLOOR) -> Column:
    """An unknown line of a curve with standards whose id or name is Spike, H or
    the top standard's whole number, reading above ``floor``."""
    marks = F.array(*[F.lit(v) for v in HIGH_CHECK_IDS], top_as_text(F.col("top_standard")))
    named = (F.coalesce(F.array_contains(marks, F.col("sample_id")), F.lit(False))
             | F.coalesce(F.array_contains(marks, F.col("sample_name")), F.lit(False)))
    return (F.col("is_unknown") & F.col("top_standard").isNotNull() & named
            & F.coalesce(F.col("conc") > F.lit(floor), F.lit(False)))


def high_check_lines(annotated: DataFrame, floor: float = HIGH_CHECK_FLOOR) -> DataFrame:
    """High-check lines of annotated lines, with their time and deviation."""
    return (annotated.filter(is_high_check(floor))
            .withColumn("ts", C.instrument_time("date_time"))
            .withColumn("deviation_pct",
                        F.try_divide(F.abs(F.col("top_standard") - F.col("conc")) * 100.0, F.col("top_standard"))))


def with_elapsed_hours(checks: DataFrame) -> DataFrame:
    """Hours since the group's first check (in line order) that has a time."""
    grp = Window.partitionBy("source_file", "curve_id")
    first = F.min_by(F.col("ts"), F.when(F.col("ts").isNotNull(), F.col("line_no"))).over(grp)
    return (checks.withColumn("_first_ts", first)
            .withColumn("elapsed_hours",
                        F.timestamp_diff("SECOND", F.col("_first_ts"), F.col("ts")) / 3600.0)
            .drop("_first_ts"))


def check_deviation(checks: DataFrame) -> DataFrame:
    """Largest relative deviation of the high checks from the top standard, in percent."""
    return (checks.groupBy("source_file", "curve_id")
            .agg(F.try_divide(F.max(F.abs(F.col("top_standard") - F.col("conc"))) * 100.0,
                              F.max("top_standard")).alias("max_check_deviation_pct")))


def drift_fits(checks: DataFrame) -> DataFrame:
    """Straight-line trend of check concentration over elapsed hours, per curve."""
    pts = checks.filter(F.col("elapsed_hours").isNotNull())
    fit = line_fit("conc", "elapsed_hours")
    return (pts.groupBy("source_file", "curve_id")
            .agg(F.count("*").alias("n_checks"),
                 fit[0].alias("drift_per_hour"), fit[1].alias("intercept"),
                 F.max("deviation_pct").alias("max_deviation_pct")))


def fitted_points(lines: DataFrame, curves: DataFrame) -> DataFrame:
    """Each standard's fitted area and residual on its curve."""
    fits = curves.filter(F.col("slope").isNotNull()).select("source_file", "curve_id", "slope", "intercept")
    return (lines.filter(F.col("is_standard"))
            .join(fits, ["source_file", "curve_id"])
            .withColumn("fitted_area", F.col("intercept") + F.col("slope") * F.col("conc"))
            .withColumn("residual", F.col("area") - F.col("fitted_area"))
            .select("source_file", "curve_id", "line_no", "conc", "area", "fitted_area", "residual"))


def sample_means(lines: DataFrame) -> DataFrame:
    """Mean concentration per curve and sample name, adjacent or not."""
    return (sample_lines(lines).groupBy("source_file", "curve_id", "sample_name")
            .agg(F.avg("conc").alias("conc")))


def reduce_samples(lines: DataFrame, threshold: float = POOR_FIT_THRESHOLD) -> DataFrame:
    """Per-sample concentrations with their curve's quality and check deviation.

    One scan and one shuffle: curve statistics and the check deviation are
    window aggregates over the curve group, then samples are averaged.
    """
    grp = Window.partitionBy("source_file", "curve_id")
    ann = annotate_curves(lines, threshold)
    dev = F.max(F.when(is_high_check(), F.abs(F.col("top_standard") - F.col("conc")))).over(grp)
    ann = ann.withColumn("max_check_deviation_pct", F.try_divide(dev * 100.0, F.col("top_standard")))
    # everything but conc is constant within a curve group, so it is carried as a key
    keys = ["source_file", "curve_id", "sample_name", "instrument", F.col("group_analyte").alias("analyte"),
            "r_squared", "poor_curve", "max_check_deviation_pct"]
    return (sample_lines(ann).groupBy(*keys).agg(F.avg("conc").alias("conc"))
            .select("source_file", "curve_id", "instrument", "analyte", "sample_name", "conc",
                    "r_squared", "poor_curve", "max_check_deviation_pct"))


def fits_without_each(points: DataFrame) -> DataFrame:
    """For each point of a curve, the least-squares line of area on concentration through all others.

    Adds ``n_levels_left`` (distinct concentrations of the others), ``slope``,
    ``intercept`` and ``r_squared_without`` (1 if the others' areas are all
    equal); the fit is null with fewer than two concentrations left.  Nothing is
    refitted: the sums over the others are added up from both sides of the
    point, around the curve's medians, so that leaving out a far outlier costs
    no precision.
    """
    curve = Window.partitionBy("source_file", "curve_id")
    sides = [curve.orderBy(order).rowsBetween(Window.unboundedPreceding, -1) for order in (F.asc("line_no"), F.desc("line_no"))]

    def others(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(sides[0]), F.lit(0.0)) + F.coalesce(F.sum(value).over(sides[1]), F.lit(0.0))

    alone = F.count("*").over(Window.partitionBy("source_file", "curve_id", "conc")) == 1
    x, y, n = F.col("_x"), F.col("_y"), F.col("_n")
    centred = (points
               .withColumn("_x0", F.median("conc").over(curve)).withColumn("_y0", F.median("area").over(curve))
               .withColumn("_x", F.col("conc") - F.col("_x0")).withColumn("_y", F.col("area") - F.col("_y0"))
               .withColumn("n_levels_left", F.size(F.collect_set("conc").over(curve)) - alone.cast("int")))
    sums = centred.select(
        "*", (F.count("*").over(curve) - 1).alias("_n"), others(x).alias("_sx"), others(y).alias("_sy"),
        others(x * x).alias("_sxx"), others(x * y).alias("_sxy"), others(y * y).alias("_syy"),
        (F.least(*[F.min("area").over(s) for s in sides]) == F.greatest(*[F.max("area").over(s) for s in sides])).alias("_flat"))
    xx, xy, yy = F.col("_sxx") - F.col("_sx") ** 2 / n, F.col("_sxy") - F.col("_sx") * F.col("_sy") / n, F.col("_syy") - F.col("_sy") ** 2 / n
    fits = F.col("n_levels_left") >= 2
    slope = F.when(fits, F.when(F.col("_flat"), 0.0).otherwise(F.try_divide(xy, xx)))
    return (sums.withColumn("slope", slope)
            .withColumn("intercept", F.col("_y0") + F.col("_sy") / n - F.col("slope") * (F.col("_x0") + F.col("_sx") / n))
            .withColumn("r_squared_without", F.when(fits, F.when(F.col("_flat"), 1.0).otherwise(F.try_divide(xy * xy, xx * yy))))
            .select(*points.columns, "n_levels_left", "slope", "intercept", "r_squared_without"))


def best_exclusions(lines: DataFrame, threshold: float = POOR_FIT_THRESHOLD, levels: int = 3, tie: float = 1e-9) -> DataFrame:
    """For each poor curve the standard whose removal improves the fit most.

    A removal counts if ``levels`` distinct concentrations remain; those within
    ``tie`` of the highest R² are equal, and the first line of them is named.
    ``without`` holds the line_no, conc and area of the point left out and the
    slope and intercept of the remaining curve; it is null if no removal counts.
    """
    standards = F.col("is_standard") & F.col("area").isNotNull() & F.col("conc").isNotNull()
    points = annotate_curves(lines, threshold).filter(F.col("poor_curve") & standards)
    fit = F.when(F.col("n_levels_left") >= levels, F.col("r_squared_without"))
    curve = Window.partitionBy("source_file", "curve_id")
    tried = (fits_without_each(points.select("source_file", "curve_id", "line_no", "conc", "area", "r_squared"))
             .withColumn("r_squared_without", fit)
             .withColumn("_best", F.max("r_squared_without").over(curve)))
    point = F.struct("line_no", "conc", "area", "slope", "intercept")
    return (tried.groupBy("source_file", "curve_id", "r_squared")
            .agg(F.count("*").alias("n_points"), F.max("r_squared_without").alias("r_squared_without"),
                 F.min(F.when(F.col("r_squared_without") >= F.col("_best") - tie, point)).alias("without"))
            .withColumn("still_poor", F.col("r_squared_without") < threshold))


def recalibrated_samples(lines: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Every sample of the curves in ``exclusions``, recomputed before and after leaving out the named standard.

    An injection's concentration is (area - intercept) / slope; a sample's is the
    mean over its injections with an area, null where the slope is 0.
    """
    curve = Window.partitionBy("source_file", "curve_id")
    slope, intercept, _ = line_fit("area", "conc", F.col("is_standard"), curve)
    mended = exclusions.select("source_file", "curve_id", F.col("r_squared").alias("r_squared_before"),
                               F.col("r_squared_without").alias("r_squared_after"), "still_poor", "without")
    fitted = lines.withColumn("_slope", slope).withColumn("_intercept", intercept)
    samples = sample_lines(fitted).join(mended, ["source_file", "curve_id"])

    def recomputed(a: Column, b: Column) -> Column:
        return F.avg(F.try_divide(F.col("area") - b, a))

    return (samples.groupBy("source_file", "curve_id", "sample_name", F.col("without.line_no").alias("excluded_line_no"),
                            "r_squared_before", "r_squared_after", "still_poor")
            .agg(F.avg("conc").alias("reported_conc"),
                 recomputed(F.col("_slope"), F.col("_intercept")).alias("conc_before"),
                 recomputed(F.col("without.slope"), F.col("without.intercept")).alias("conc_after"))
            .select("source_file", "curve_id", "sample_name", "excluded_line_no", "reported_conc", "conc_before",
                    "conc_after", "r_squared_before", "r_squared_after", "still_poor"))
