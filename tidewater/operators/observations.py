"""Stored observations: sentinel decoding, the long (variable, value) view and
per-station statistics.

Measurements are stored wide, one column per variable.  Statistics are taken
from counts of each value, taken over the long view produced by ``unpivot``;
Spark plans the unpivot as an ``Expand`` that sits below the partial aggregate,
so repeated values are counted before they cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import columns as C
from tidewater.operators import upsert as U

# The measurement columns of the observation table, in table order.
MEASUREMENTS = [
    "Temp_C", "DO_mg_L", "DO_percent", "Conductivity_SPC_uS_cm", "Salinity_PSU", "pH", "DIC_ppm",
    "NPOC_ppm", "NO3_NO2_uM", "NO3_uM", "NO2_uM", "NH4_uM", "PO4_uM", "DSi_uM", "Nitrogen_ug_L",
    "Carbon_ug_L", "TN_ppm", "PP_uM", "TDP_uM", "Chla_ug_L", "TSS_mg_L",
]

STATISTICS = ["mean", "median", "min", "max", "std", "count"]


def decode_sentinels(df: DataFrame) -> DataFrame:
    """Turn the stored missing-value sentinel back into null, in every column:
    -999999 in numbers, "-999999" in text; ``datetime`` text becomes a timestamp."""
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.StringType):
            c = F.when(c != C.SENTINEL_TEXT, c)
            if field.name == "datetime":
                c = C.stored_datetime(c)
        elif isinstance(field.dataType, T.NumericType):
            c = F.when(c != F.lit(C.SENTINEL), c)
        out.append(c.alias(field.name))
    return df.select(*out)


def encode_sentinels(df: DataFrame) -> DataFrame:
    """The stored form of a table: null numbers become -999999 and null text "-999999".

    Timestamps are written as ``yyyy-MM-dd HH:mm:ss`` text, the sentinel when missing.
    """
    out = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.coalesce(F.date_format(c, "yyyy-MM-dd HH:mm:ss"), F.lit(C.SENTINEL_TEXT))
        elif isinstance(field.dataType, T.StringType):
            c = F.coalesce(c, F.lit(C.SENTINEL_TEXT))
        elif isinstance(field.dataType, T.NumericType):
            c = F.coalesce(c, F.lit(C.SENTINEL).cast(field.dataType))
        out.append(c.alias(field.name))
    return df.select(*out)


def long_values(obs: DataFrame, ids: list[str], variables: list[str] | None = None) -> DataFrame:
    """One row per observation row and variable, value null where missing."""
    variables = variables or [v for v in MEASUREMENTS if v in obs.columns]
    return obs.select(*ids, *[F.col(v).cast("double").alias(v) for v in variables]) \
        .unpivot(ids, variables, "variable", "value")


def value_counts(obs: DataFrame, keys: list[str]) -> DataFrame:
    """How often each value of each variable occurs per key; missing values are counted as well.

    Counts of several parts add up to those of the whole, so they can be kept
    part by part, and every statistic follows from them.
    """
    return long_values(obs, keys).groupBy(*keys, "variable", "value").agg(F.count("*").alias("n"))


#: Parts of equally many distinct values in which the middle of a group is searched for.
PARTS = 100


def in_parts(counts: DataFrame, keys: list[str], parts: int) -> tuple[DataFrame, DataFrame]:
    """Each key's count, extremes and cuts, and its values with their part and distance from a middle value.

    Cuts are approximate percentiles of the distinct values, so that the parts
    hold nearly equally many of them however far the extremes lie apart.
    """
    v, n = F.col("value"), F.col("n")
    cuts = F.percentile_approx(v, [i / parts for i in range(1, parts)], 10 * parts)
    groups = counts.groupBy(*keys).agg(F.coalesce(F.sum(F.when(v.isNotNull(), n)), F.lit(0)).alias("_n"),
                                       F.min(v).alias("min"), F.max(v).alias("max"), cuts.alias("_cuts"))
    placed = (counts.filter(v.isNotNull()).join(groups.select(*keys, "_n", "_cuts"), keys)
              .withColumn("_part", F.size(F.filter("_cuts", lambda c: c < v)))
              .withColumn("_from", v - F.get("_cuts", F.lit(parts // 2 - 1))).drop("_cuts"))
    return groups, placed


def summaries(counts: DataFrame, keys: list[str], parts: int = PARTS) -> DataFrame:
    """mean, median, min, max, std and count per key, from ``counts`` (keys, value, n).

    The median is exact (the mean of the two middle values when even) without
    gathering a group in one place: its values are cut into parts, whose counts
    tell which one or two hold the middle, and only those are ranked.  Sums are
    taken around a middle value, which keeps the standard deviation precise.
    """
    v, n = F.col("value"), F.col("n")
    groups, placed = in_parts(counts, keys, parts)
    group = Window.partitionBy(*keys)
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    told = (placed.groupBy(*keys, "_n", "_part").agg(F.sum("n").alias("_held"), F.sum(n * F.col("_from")).alias("_s1"),
                                                     F.sum(n * F.col("_from") ** 2).alias("_s2"))
            .withColumn("_before", F.coalesce(F.sum("_held").over(before), F.lit(0)))
            .withColumn("_s1", F.sum("_s1").over(group)).withColumn("_s2", F.sum("_s2").over(group)))
    middle = [F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1]

    def within(k: Column, low: Column, size: Column) -> Column:
        return (low < k) & (k <= low + size)

    target = told.filter(within(middle[0], F.col("_before"), F.col("_held")) | within(middle[1], F.col("_before"), F.col("_held")))
    order = Window.partitionBy(*keys, "_part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = (placed.select(*keys, "_part", "value", "n", "_from").join(target.drop("_held"), [*keys, "_part"])
              .withColumn("_low", F.col("_before") + F.coalesce(F.sum("n").over(order), F.lit(0))))
    lower, upper = (F.max(F.when(within(k, F.col("_low"), n), v)) for k in middle)
    mean = F.col("_s1") / F.col("_n")
    spread = F.greatest(F.col("_s2") - F.col("_s1") * mean, F.lit(0.0))
    found = (ranked.groupBy(*keys, "_n", "_s1", "_s2").agg(((lower + upper) / 2).alias("median"), F.max(v - F.col("_from")).alias("_centre"))
             .select(*keys, (F.col("_centre") + mean).alias("mean"), "median",
                     F.when(F.col("_n") > 1, F.sqrt(spread / (F.col("_n") - 1))).alias("std")))
    return (groups.join(found, keys, "left")
            .select(*keys, "mean", "median", "min", "max", "std", F.col("_n").cast("double").alias("count")))


def statistics_of(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Every statistic of every variable per key, in long form, from ``value_counts``."""
    return summaries(counts, [*keys, "variable"]).unpivot([*keys, "variable"], STATISTICS, "statistic", "value")


def station_statistics(obs: DataFrame, keys: tuple[str, ...] = ("station_id",)) -> DataFrame:
    """Every statistic of every variable per station (or per ``keys``), in long form.

    The observations are read once, to count their values; the counts are
    written and all statistics come from them.  Rows with a null key are left out.
    """
    known = obs.dropna(subset=list(keys))
    return statistics_of(U.reread(obs.sparkSession, value_counts(known, list(keys)), "value-counts"), list(keys))


def across_stations(stats: DataFrame) -> DataFrame:
    """Median, minimum and maximum of the per-station values of each variable and statistic."""
    v = F.col("value")
    return (stats.groupBy("variable", "statistic")
            .agg(F.count(v).alias("n_stations"), F.median(v).alias("median_value"),
                 F.min(v).alias("min_value"), F.max(v).alias("max_value")))


def furthest_from_median(stats: DataFrame, summary: DataFrame, k: int = 5,
                         keys: tuple[str, ...] = ("variable", "statistic")) -> DataFrame:
    """The ``k`` stations whose value lies furthest from the median, ties by station id."""
    w = Window.partitionBy(*keys).orderBy(F.desc("abs_deviation"), F.asc("station_id"))
    return (stats.filter(F.col("value").isNotNull())
            .join(summary.select(*keys, "median_value"), list(keys))
            .withColumn("abs_deviation", F.abs(F.col("value") - F.col("median_value")))
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k))


def value_ends(obs: DataFrame) -> DataFrame:
    """The two lowest and two highest values of every variable per station, and how many there are.

    ``lowest`` and ``highest`` are arrays from the outside in.  Each task passes
    on two values of a group and end at most, however many rows a station holds.
    """
    long = long_values(obs.filter(F.col("station_id").isNotNull()), ["station_id"]).filter(F.col("value").isNotNull())
    both = long.select("station_id", "variable", F.explode(F.array(F.lit(1.0), F.lit(-1.0))).alias("_side"), "value")
    w = Window.partitionBy("station_id", "variable", "_side").orderBy(F.col("_side") * F.col("value"))
    outer = both.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= 2)

    def end(side: float) -> Column:
        return F.transform(F.array_sort(F.collect_list(F.when(F.col("_side") == side, F.struct("_rank", "value")))), lambda v: v["value"])

    ends = outer.groupBy("station_id", "variable").agg(end(1.0).alias("lowest"), end(-1.0).alias("highest"))
    return ends.join(long.groupBy("station_id", "variable").agg(F.count("*").alias("n_values")), ["station_id", "variable"])


def outside_history(records: DataFrame, stored: DataFrame, keys: list[str], ids: list[str]) -> DataFrame:
    """Values of ``records`` beyond all that ``stored`` holds for their station and variable.

    A record is not judged by the stored row of its own key (one at most): that
    row's value is taken out of the history.
    """
    variables = [v for v in MEASUREMENTS if v in records.columns]
    own = stored.select(*[F.col(k).alias(f"_k_{k}") for k in keys], F.struct(*[F.col(v).cast("double").alias(v) for v in variables]).alias("_own"))
    joined = records.join(own, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys], "left")
    pairs = [F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value"), F.col("_own")[v].alias("own")) for v in variables]
    long = joined.select(*ids, *keys, F.inline(F.array(*pairs))).filter(F.col("value").isNotNull())
    judged = long.join(value_ends(stored), ["station_id", "variable"])

    def history(end: str) -> Column:
        # If the own value is the outermost, the next one in is that of the others.
        return F.get(end, F.when(F.get(end, F.lit(0)) == F.col("own"), 1).otherwise(0))

    side = F.when(F.col("value") < F.col("history_min"), "below").when(F.col("value") > F.col("history_max"), "above")
    return (judged.withColumn("history_min", history("lowest")).withColumn("history_max", history("highest"))
            .withColumn("n_history", F.col("n_values") - F.col("own").isNotNull().cast("int"))
            .withColumn("side", side).filter(F.col("side").isNotNull())
            .select(*ids, *keys, "variable", "value", "side", "history_min", "history_max", "n_history"))


def projected(stations: DataFrame) -> DataFrame:
    """Stations with web-map coordinates (null when a coordinate is missing)."""
    return (stations.withColumn("x", C.web_mercator_x("longitude"))
            .withColumn("y", C.web_mercator_y("latitude")))


def padded_extent(points: DataFrame, pad: float = 0.03) -> DataFrame:
    """Bounding box of the projected points, each side moved out by ``pad`` of its range."""
    pts = points.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    box = pts.agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"), F.max("y").alias("y1"))
    dx, dy = F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")
    return box.select((F.col("x0") - pad * dx).alias("xmin"), (F.col("x1") + pad * dx).alias("xmax"),
                      (F.col("y0") - pad * dy).alias("ymin"), (F.col("y1") + pad * dy).alias("ymax"))


def with_calendar(df: DataFrame, ts: str = "datetime") -> DataFrame:
    return (df.withColumn("year", F.year(ts)).withColumn("month", F.month(ts))
            .withColumn("dayofyear", F.dayofyear(ts)))


def monthly_means(long: DataFrame, keys: list[str], digits: int | None = None) -> DataFrame:
    """Mean of non-null values per key, year and month (layers pooled)."""
    m = (long.filter(F.col("datetime").isNotNull() & F.col("value").isNotNull())
         .withColumn("year", F.year("datetime")).withColumn("month", F.month("datetime"))
         .groupBy(*keys, "year", "month").agg(F.avg("value").alias("mean")))
    if digits is not None:
        m = m.withColumn("mean", F.round("mean", digits))
    return m


def month_matrix(long: DataFrame, keys: list[str]) -> DataFrame:
    """Year-by-month matrix of means: one row per key and year, columns m01..m12."""
    rows = long.filter(F.col("datetime").isNotNull()).withColumn("year", F.year("datetime")) \
        .withColumn("month", F.month("datetime"))
    cells = [F.avg(F.when(F.col("month") == m, F.col("value"))).alias(f"m{m:02d}") for m in range(1, 13)]
    return (rows.groupBy(*keys, "year").agg(F.count("value").alias("_n"), *cells)
            .filter(F.col("_n") > 0).drop("_n"))
