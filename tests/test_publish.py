"""Lab results in the warehouse, and where observations were taken."""

import datetime as dt
import math

import pytest

from tidewater.operators import positions
from tidewater.plans import explore

MASTER = "sample_id string, tn string, doc string, station string, collected string, depth string, notes string"


def haversine(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    return 2 * 6371 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2))


@pytest.mark.parametrize("held", [positions.STATIONS_HELD, 7])
def test_distances_match_all_pairs(spark, small, monkeypatch, held):
    monkeypatch.setattr(positions, "STATIONS_HELD", held)
    got = explore.check_sampling_positions(spark, small).collect()
    stations = [s for s in explore.decoded_stations(spark, small).collect() if s.latitude is not None and s.longitude is not None]
    rows = {(o.station_id, o.datetime, o.layer): o for o in explore.decoded_observations(spark, small).collect() if o.latitude is not None and o.longitude is not None}
    assert len(got) == len(rows) > 0
    for r in got:
        o = rows[r.station_id, r.datetime, r.layer]
        all_km = {s.station_id: haversine(o.latitude, o.longitude, s.latitude, s.longitude) for s in stations}
        nearest = min(i for i, km in all_km.items() if km <= min(all_km.values()) + 0.001)
        assert r.nearest_station_id == nearest and r.nearest_km == pytest.approx(all_km[nearest], abs=1e-6)
        listed = all_km.get(r.station_id)
        assert r.listed_km == (None if listed is None else pytest.approx(listed, abs=1e-6))
        assert r.closer_to_other == (None if listed is None else listed > all_km[nearest] + 0.001)


def test_odd_positions(spark):
    observations = spark.createDataFrame([("a", 0.0, 0.0), ("a", 0.0, 0.0), (None, 0.0, 1.0), ("b", 91.0, 0.0), ("c", None, 0.0)], "station_id string, latitude double, longitude double")
    stations = spark.createDataFrame([("b", 0.0, 0.5), ("a", 0.0, 0.5), ("a", 0.0, 2.0), ("c", 0.0, 200.0)], "station_id string, latitude double, longitude double")
    got = positions.station_distances(observations, stations, ["station_id"]).collect()
    assert sorted((r[0] or "", r[2], r[4]) for r in got) == [("", "a", None), ("a", "a", False), ("a", "a", False)]
    assert [tuple(r)[1:] for r in positions.station_distances(observations, stations.limit(0), ["station_id"]).collect()] == [(None,) * 4] * 3
