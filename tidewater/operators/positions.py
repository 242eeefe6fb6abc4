"""How far observations were taken from the stations on the list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import columns as C

#: Stations that an observation is compared with at once; each takes about 100 bytes.
STATIONS_HELD = 10_000
#: Distances that differ by no more than this count as equal, km.
SAME_KM = 0.001


def on_the_globe(rows: DataFrame) -> DataFrame:
    """The rows with a possible latitude and longitude."""
    return rows.filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))


def _nearest(distances: Column) -> Column:
    """Those of ``distances`` (km, station_id) that tie for the smallest."""
    return F.filter(distances, lambda d: d.km <= F.array_min(distances).km + SAME_KM)


def station_distances(observations: DataFrame, stations: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` of every observation with its distance to its own and to the nearest station.

    ``keys`` include ``station_id``.  Observations without a possible position
    are left out, and so are such stations.  Of a station listed at several
    positions the closest counts.  Up to STATIONS_HELD stations go to every
    task and observations are not shuffled; of more stations each observation
    meets one block at a time, and the nearest of all blocks is kept.
    """
    stations = on_the_globe(stations).select("station_id", "latitude", "longitude").distinct()
    blocks = max(1, -(-stations.count() // STATIONS_HELD))
    held = (stations.groupBy(F.pmod(F.xxhash64(*stations.columns), F.lit(blocks)).cast("int").alias("_block"))
            .agg(F.collect_list(F.struct(*stations.columns)).alias("_stations")))
    rows = on_the_globe(observations).select(
        *keys, "latitude", "longitude", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_block"))

    distance = lambda s: F.struct(C.distance_km("latitude", "longitude", s.latitude, s.longitude).alias("km"), s.station_id.alias("station_id"))
    own = F.filter("_distances", lambda d: d.station_id == F.col("station_id"))
    met = (rows.join(F.broadcast(held) if blocks == 1 else held, "_block", "left")
           .withColumn("_distances", F.transform("_stations", distance))
           .select(*keys, "latitude", "longitude", F.array_min(own).km.alias("listed_km"), _nearest(F.col("_distances")).alias("_near")))
    if blocks > 1:
        # Every observation is here once per block; equal observations stay as many as they were.
        met = (met.groupBy(*keys, "latitude", "longitude")
               .agg(F.min("listed_km").alias("listed_km"), F.flatten(F.collect_list("_near")).alias("_all"), F.count("*").alias("_n"))
               .withColumn("_near", _nearest(F.col("_all")))
               .withColumn("_copy", F.explode(F.sequence(F.lit(1), (F.col("_n") / blocks).cast("int")))))
    named = met.withColumns({"nearest_station_id": F.array_min(F.transform("_near", lambda d: d.station_id))})
    nearest = F.array_min(F.filter("_near", lambda d: d.station_id.eqNullSafe(F.col("nearest_station_id")))).km
    return (named.withColumn("nearest_km", nearest)
            .select(*keys, "listed_km", "nearest_station_id", "nearest_km", (F.col("listed_km") > F.col("nearest_km") + SAME_KM).alias("closer_to_other")))
