"""Seasonal Mann-Kendall trend test and seasonal Sen slope (Hirsch, Slack and
Smith 1982; Sen 1968) over monthly means.

For each key and month the yearly means form a short series.  Instead of
joining the series with itself, every year sees the array of earlier years'
means through a running window, and counts how many are smaller or larger
(its share of S) and the slopes to each of them (its share of the Sen slope).
An array holds at most one entry per earlier calendar year, so its size is
bounded by the span of years, never by the number of rows.

Per month with n means and tie groups of size t:
    S_m = sum over year pairs of sign(later - earlier)
    V_m = (n(n-1)(2n+5) - sum t(t-1)(2t+5)) / 18
S and V are summed over months; z = (S - sign(S)) / sqrt(V) and
p = erfc(|z| / sqrt(2)).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import columns as C

ALPHA = 0.05
MEAN_DIGITS = 6


def array_median(arr: Column) -> Column:
    """Median of a numeric array (mean of the two middle values when even)."""
    s = F.array_sort(arr)
    n = F.size(s)
    mid = F.element_at(s, ((n + 1) / 2).cast("int"))
    lo = F.element_at(s, (n / 2).cast("int"))
    hi = F.element_at(s, (n / 2 + 1).cast("int"))
    return F.when(n <= 0, F.lit(None)).when(n % 2 == 1, mid).otherwise((lo + hi) / 2)


def seasonal_trend(monthly: DataFrame, keys: list[str], alpha: float = ALPHA) -> DataFrame:
    """``monthly`` has ``keys``, ``year``, ``month`` and ``mean`` (one row per
    key, year and month with a mean).  One row per key with V > 0."""
    season = Window.partitionBy(*keys, "month")
    earlier = season.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.collect_list(F.struct(F.col("year").alias("y"), F.col("mean").alias("v"))).over(earlier)
    cur, yr = F.col("mean"), F.col("year")
    t = F.count("*").over(Window.partitionBy(*keys, "month", "mean"))
    rows = (monthly
            .withColumn("_prev", prev)
            .withColumn("_s", F.size(F.filter("_prev", lambda p: p["v"] < cur))
                        - F.size(F.filter("_prev", lambda p: p["v"] > cur)))
            .withColumn("_slopes", F.transform("_prev", lambda p: (cur - p["v"]) / (yr - p["y"])))
            .withColumn("_tie", (t - 1) * (2 * t + 5)))
    months = (rows.groupBy(*keys, "month")
              .agg(F.sum("_s").alias("s_m"), F.count("*").alias("n"), F.sum("_tie").alias("tie"),
                   F.flatten(F.collect_list("_slopes")).alias("slopes"))
              .withColumn("v_m", (F.col("n") * (F.col("n") - 1) * (2 * F.col("n") + 5) - F.col("tie")) / 18.0))
    total = (months.groupBy(*keys)
             .agg(F.sum("s_m").cast("bigint").alias("s"), F.sum("v_m").alias("var_s"),
                  F.flatten(F.collect_list("slopes")).alias("_all"))
             .filter(F.col("var_s") > 0))
    s, v = F.col("s"), F.col("var_s")
    z = F.when(s > 0, (s - 1) / F.sqrt(v)).when(s < 0, (s + 1) / F.sqrt(v)).otherwise(F.lit(0.0))
    p = C.erfc(F.abs(F.col("z")) / math.sqrt(2.0))
    trend = (F.when((F.col("p") < alpha) & (F.col("z") > 0), "increasing")
             .when((F.col("p") < alpha) & (F.col("z") < 0), "decreasing")
             .otherwise("no trend"))
    return (total.withColumn("z", z).withColumn("p", p).withColumn("trend", trend)
            .withColumn("slope", array_median(F.col("_all")))
            .select(*keys, "s", "var_s", "z", "p", "trend", "slope"))
