"""The seasonal trend jobs against a direct Python computation on the stored observations."""

import math
import os

import duckdb
import pytest

from tests.test_explore import brute_force_trend
from tidewater.operators.observations import MEASUREMENTS
from tidewater.plans import explore


def monthly_means(data_root, by_station):
    path = os.path.join(data_root, "sf0.01", "stored_observations.parquet")
    keys = "station_id, " if by_station else ""
    cols = ", ".join(f"nullif({v}, -999999) AS {v}" for v in MEASUREMENTS)
    sql = f"""
      WITH obs AS (SELECT nullif(station_id, '-999999') AS station_id,
                          try_strptime(nullif(datetime, '-999999'), '%Y-%m-%d %H:%M:%S') AS dt, {cols}
                   FROM read_parquet('{path}')),
      long AS (SELECT * FROM obs UNPIVOT (value FOR variable IN ({", ".join(MEASUREMENTS)})))
      SELECT {keys} variable, year(dt) AS y, month(dt) AS m, round(avg(value), 6) AS v
      FROM long WHERE dt IS NOT NULL GROUP BY ALL"""
    return duckdb.connect().execute(sql).fetchall()


@pytest.mark.parametrize("by_station", [True, False])
def test_trend_jobs_match_python(spark, data_root, by_station):
    rows = monthly_means(data_root, by_station)
    series = {}
    for row in rows:
        key, (y, m, v) = tuple(row[:-3]), row[-3:]
        series.setdefault(key, {}).setdefault(m, []).append((y, v))
    expected = {}
    for key, by_month in series.items():
        s, var, z, med = brute_force_trend(by_month)
        if var > 0:
            expected[key] = (s, var, z, math.erfc(abs(z) / math.sqrt(2)), med)
    job = explore.seasonal_trend_all_stations if by_station else explore.pooled_seasonal_trend
    got = {tuple(r[:-6]): (r.s, r.var_s, r.z, r.p, r.slope) for r in job(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert set(got) == set(expected)
    for key, (s, var, z, p, slope) in expected.items():
        g = got[key]
        assert g[0] == s and g[1] == pytest.approx(var) and g[2] == pytest.approx(z)
        assert g[3] == pytest.approx(p, abs=2e-7) and g[4] == pytest.approx(slope)
