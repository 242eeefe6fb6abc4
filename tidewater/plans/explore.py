"""Jobs over the stored observation and station tables: statistics, extremes,
maps, series, coverage and seasonal trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import columns as C
from tidewater.operators import observations as O
from tidewater.operators import upsert as U
from tidewater.operators.positions import station_distances
from tidewater.operators.workbooks import DEFAULT_LAYER
from tidewater.operators.trend import MEAN_DIGITS, seasonal_trend
from tidewater.sources.tables import STORED_OBSERVATIONS, STORED_STATIONS, read_table

KEY = ["station_id", "datetime", "layer"]


def decoded_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.decode_sentinels(read_table(spark, tables_dir, STORED_OBSERVATIONS))


def decoded_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.decode_sentinels(read_table(spark, tables_dir, STORED_STATIONS))


def decode_stored_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored observation table with sentinels read as null and the time key typed."""
    return decoded_observations(spark, tables_dir)


def station_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median, min, max, std and count of every variable per station."""
    return O.station_statistics(decoded_observations(spark, tables_dir))


def station_statistics_by_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, median, min, max, std and count of every variable per station and sampling layer.

    A missing layer counts as the surface, as in the warehouse load.
    """
    obs = decoded_observations(spark, tables_dir).withColumn("layer", F.coalesce("layer", F.lit(DEFAULT_LAYER)))
    return O.station_statistics(obs, ("station_id", "layer"))


def station_stats_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, minimum and maximum across stations of every variable and statistic."""
    return O.across_stations(station_statistics(spark, tables_dir))


def extreme_stations(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k stations furthest from the median of every variable and statistic."""
    stats = U.reread(spark, station_statistics(spark, tables_dir), "station-statistics")
    top = O.furthest_from_median(stats, O.across_stations(stats), k)
    stations = decoded_stations(spark, tables_dir).select("station_id", "station_type", "latitude", "longitude")
    return (top.join(stations, "station_id", "left")
            .select("variable", "statistic", "rank", "station_id", "value", "abs_deviation",
                    "station_type", "latitude", "longitude"))


def project_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every station's position in web-map coordinates."""
    return O.projected(decoded_stations(spark, tables_dir)).select("station_id", "longitude", "latitude", "x", "y")


def station_map_extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Padded bounding box of all projected stations."""
    return O.padded_extent(project_stations(spark, tables_dir))


def check_sampling_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far from its listed station each observation was taken, and whether another station is closer."""
    return station_distances(decoded_observations(spark, tables_dir), decoded_stations(spark, tables_dir), KEY)


def explore_station_variable(spark: SparkSession, tables_dir: str, variable: str = "NPOC_ppm",
                             statistic: str = "median", k: int = 5) -> DataFrame:
    """One variable and statistic per station, projected, with the k stations
    furthest from the median marked."""
    check_variable(variable)
    if statistic not in O.STATISTICS:
        raise ValueError(f"unknown statistic {statistic!r}; choose one of {', '.join(O.STATISTICS)}")
    stats = (O.station_statistics(decoded_observations(spark, tables_dir).select("station_id", variable))
             .filter(F.col("statistic") == statistic))
    stats = U.reread(spark, stats, "station-statistics")
    top = O.furthest_from_median(stats, O.across_stations(stats), k).select("station_id", F.lit(True).alias("_x"))
    name = f"{variable}_{statistic}"
    stations = O.projected(decoded_stations(spark, tables_dir))
    return (stations.join(stats.select("station_id", F.col("value").alias(name)), "station_id", "left")
            .join(top, "station_id", "left")
            .withColumn("is_extreme", F.coalesce(F.col("_x"), F.lit(False)))
            .select("station_id", "station_type", "latitude", "longitude", "x", "y", name, "is_extreme"))


def check_variable(variable: str) -> None:
    """Fail on an unknown variable, naming the closest known ones."""
    if variable in O.MEASUREMENTS:
        return
    close = sorted(O.MEASUREMENTS, key=lambda v: (_distance(variable.lower(), v.lower()), v))[:3]
    raise ValueError(f"unknown variable {variable!r}; did you mean {', '.join(close)}?")


def _distance(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def station_series(spark: SparkSession, tables_dir: str, station: str | None = "KB1",
                   variable: str = "NPOC_ppm") -> DataFrame:
    """One station's (or, with ``station=None``, every station's) time series of
    one variable, with calendar parts; errors on an unknown variable or station."""
    check_variable(variable)
    raw = read_table(spark, tables_dir, STORED_OBSERVATIONS)
    if station is not None:
        # the station filter goes on the stored text, so it reaches the scan;
        # a real station id is never the sentinel, so this equals filtering after decoding
        raw = raw.filter(F.col("station_id") == station)
    obs = O.decode_sentinels(raw.select(*KEY, variable))
    if station is not None and obs.isEmpty():
        raise ValueError(f"station {station!r} has no observations")
    rows = obs.filter(F.col("datetime").isNotNull()).select(*KEY, F.col(variable).alias("value"))
    return O.with_calendar(rows).select("station_id", "datetime", "layer", "value", "year", "month", "dayofyear")


def annual_overlay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null observation of every variable on a day-of-year axis by year."""
    long = O.long_values(decoded_observations(spark, tables_dir).filter(F.col("datetime").isNotNull()), KEY)
    return (O.with_calendar(long.filter(F.col("value").isNotNull()))
            .select("station_id", "variable", "datetime", "layer", "year", "month", "dayofyear", "value"))


def overlay_years(overlay: DataFrame) -> DataFrame:
    """Distinct sorted years per station and variable, for the overlay legend."""
    return overlay.groupBy("station_id", "variable").agg(F.sort_array(F.collect_set("year")).alias("years"))


def annual_overlay_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The years shown in each station's and variable's day-of-year overlay."""
    return overlay_years(annual_overlay(spark, tables_dir))


def station_variable_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value counts, first and last sampling time and years covered per station and variable."""
    obs = decoded_observations(spark, tables_dir).filter(F.col("station_id").isNotNull())
    long = O.long_values(obs, ["station_id", "datetime"])
    has = F.col("value").isNotNull()
    return (long.groupBy("station_id", "variable")
            .agg(F.count("*").alias("n_rows"), F.count("value").alias("n_values"),
                 F.min(F.when(has, F.col("datetime"))).alias("first_time"),
                 F.max(F.when(has, F.col("datetime"))).alias("last_time"),
                 F.count_distinct(F.when(has, F.year("datetime"))).alias("n_years")))


def variable_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and unit of each measurement column of the stored table, for axis and map labels."""
    stored = read_table(spark, tables_dir, STORED_OBSERVATIONS).columns
    names = spark.createDataFrame([(v,) for v in O.MEASUREMENTS if v in stored], "variable string")
    quantity, unit = C.split_variable("variable")
    return names.select("variable", quantity.alias("quantity"), unit.alias("unit"))


def monthly_mean_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-by-month mean matrix of every station and variable."""
    long = O.long_values(decoded_observations(spark, tables_dir), ["station_id", "datetime"])
    return O.month_matrix(long, ["station_id", "variable"])


def seasonal_trend_all_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal Mann-Kendall trend and Sen slope of every station and variable."""
    long = O.long_values(decoded_observations(spark, tables_dir), ["station_id", "datetime"])
    monthly = O.monthly_means(long, ["station_id", "variable"], MEAN_DIGITS)
    return seasonal_trend(monthly, ["station_id", "variable"])


def pooled_seasonal_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal trend of every variable with all stations pooled into one series."""
    long = O.long_values(decoded_observations(spark, tables_dir), ["datetime"])
    monthly = O.monthly_means(long, ["variable"], MEAN_DIGITS)
    return seasonal_trend(monthly, ["variable"])


def approx_station_medians(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median of every variable per station (rank error about n/accuracy)."""
    long = O.long_values(decoded_observations(spark, tables_dir), ["station_id"]).filter(F.col("value").isNotNull())
    return (long.groupBy("station_id", "variable")
            .agg(F.count("*").alias("n_values"),
                 F.percentile_approx("value", 0.5, accuracy).alias("approx_median")))


# The same results in DuckDB SQL, as an independent check of the per-station statistics over the stored
# observation table registered as a view.
STATION_STATISTICS_SQL = """
WITH obs AS (
  SELECT nullif(station_id, '-999999') AS station_id,
""" + ",\n".join(f"         nullif({v}, -999999) AS {v}" for v in O.MEASUREMENTS) + """
  FROM stored_observations
),
long AS (
  SELECT * FROM (SELECT * FROM obs WHERE station_id IS NOT NULL)
  UNPIVOT INCLUDE NULLS (value FOR variable IN (""" + ", ".join(O.MEASUREMENTS) + """))
),
stats AS (
  SELECT station_id, variable, avg(value) AS mean, median(value) AS median, min(value) AS min,
         max(value) AS max, stddev_samp(value) AS std, CAST(count(value) AS DOUBLE) AS count
  FROM long GROUP BY station_id, variable
)
SELECT station_id, variable, statistic, value
FROM stats UNPIVOT INCLUDE NULLS (value FOR statistic IN (mean, median, min, max, std, count))
"""

# The same results in DuckDB SQL, as an independent check of the across-station summary.
STATION_STATS_SUMMARY_SQL = "WITH per_station AS (" + STATION_STATISTICS_SQL + """)
SELECT variable, statistic, count(value) AS n_stations, median(value) AS median_value,
       min(value) AS min_value, max(value) AS max_value
FROM per_station GROUP BY variable, statistic
"""

# The same results in DuckDB SQL, as an independent check of the station projection.
PROJECT_STATIONS_SQL = """
WITH s AS (SELECT station_id, nullif(longitude, -999999) AS longitude, nullif(latitude, -999999) AS latitude
           FROM stored_stations)
SELECT station_id, longitude, latitude, 6378137 * radians(longitude) AS x,
       6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) AS y
FROM s
"""

_LONG_OBSERVATIONS_SQL = """
WITH obs AS (
  SELECT nullif(station_id, '-999999') AS station_id,
         try_strptime(nullif(datetime, '-999999'), '%Y-%m-%d %H:%M:%S') AS dt,
""" + ",\n".join(f"         nullif({v}, -999999) AS {v}" for v in O.MEASUREMENTS) + """
  FROM stored_observations
),
long AS (
  SELECT station_id, dt, variable, value FROM obs
  UNPIVOT INCLUDE NULLS (value FOR variable IN (""" + ", ".join(O.MEASUREMENTS) + """))
)"""

# The same results in DuckDB SQL, as an independent check of the year-by-month matrix.
MONTHLY_MEAN_MATRIX_SQL = _LONG_OBSERVATIONS_SQL + """
SELECT station_id, variable, CAST(year(dt) AS INTEGER) AS year,
""" + ",\n".join(f"       avg(value) FILTER (WHERE month(dt) = {m}) AS m{m:02d}" for m in range(1, 13)) + """
FROM long WHERE dt IS NOT NULL
GROUP BY station_id, variable, year(dt)
HAVING count(value) > 0
"""

# The same results in DuckDB SQL, as an independent check of the sampling coverage.
STATION_VARIABLE_COVERAGE_SQL = _LONG_OBSERVATIONS_SQL + """
SELECT station_id, variable, count(*) AS n_rows, count(value) AS n_values,
       min(dt) FILTER (WHERE value IS NOT NULL) AS first_time,
       max(dt) FILTER (WHERE value IS NOT NULL) AS last_time,
       count(DISTINCT year(dt)) FILTER (WHERE value IS NOT NULL) AS n_years
FROM long WHERE station_id IS NOT NULL
GROUP BY station_id, variable
"""

_TEXT_COLUMNS = ["unique_id", "cruise_id", "date", "time_local", "time_utc", "station_id", "station_type",
                 "node_schism", "layer", "CTD_number", "Notes", "source_file"]
_NUMBER_COLUMNS = ["year", "latitude", "longitude", "latitude_intended", "longitude_intended",
                   "measurement_depth_m", "secchi_depth_m", "sonar_depth_m", "ave_depth_model_m", *O.MEASUREMENTS]

# The same results in DuckDB SQL, as an independent check of the sentinel decoding.
DECODE_STORED_OBSERVATIONS_SQL = "SELECT " + ", ".join(
    [f"nullif({c}, '-999999') AS {c}" for c in _TEXT_COLUMNS]
    + [f"nullif({c}, -999999) AS {c}" for c in _NUMBER_COLUMNS]
    + ["try_strptime(nullif(datetime, '-999999'), '%Y-%m-%d %H:%M:%S') AS datetime"]) + " FROM stored_observations"

# The same results in DuckDB SQL, as an independent check of the day-of-year overlay.
ANNUAL_OVERLAY_SQL = """
WITH obs AS (
  SELECT nullif(station_id, '-999999') AS station_id, nullif(layer, '-999999') AS layer,
         try_strptime(nullif(datetime, '-999999'), '%Y-%m-%d %H:%M:%S') AS datetime,
""" + ",\n".join(f"         nullif({v}, -999999) AS {v}" for v in O.MEASUREMENTS) + """
  FROM stored_observations
)
SELECT station_id, variable, datetime, layer, CAST(year(datetime) AS INTEGER) AS year,
       CAST(month(datetime) AS INTEGER) AS month, CAST(dayofyear(datetime) AS INTEGER) AS dayofyear, value
FROM (SELECT * FROM obs WHERE datetime IS NOT NULL)
UNPIVOT (value FOR variable IN (""" + ", ".join(O.MEASUREMENTS) + """))
"""

# The same results in DuckDB SQL, as an independent check of the KB1 NPOC series.
STATION_SERIES_SQL = """
SELECT station_id, datetime, layer, value, CAST(year(datetime) AS INTEGER) AS year,
       CAST(month(datetime) AS INTEGER) AS month, CAST(dayofyear(datetime) AS INTEGER) AS dayofyear
FROM (SELECT nullif(station_id, '-999999') AS station_id, nullif(layer, '-999999') AS layer,
             try_strptime(nullif(datetime, '-999999'), '%Y-%m-%d %H:%M:%S') AS datetime,
             nullif(NPOC_ppm, -999999) AS value
      FROM stored_observations WHERE station_id = 'KB1')
WHERE datetime IS NOT NULL
"""
