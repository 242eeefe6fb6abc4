"""Station statistics, extremes, projection and the seasonal trend test."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tidewater.functions import columns as C
from tidewater.operators import observations as O
from tidewater.operators.trend import seasonal_trend


def test_extremes_rank_by_distance_from_median(spark):
    values = dict(zip("ABCDEFG", [1.0, 9.0, 10.0, 11.0, 13.0, 16.0, 30.0]))
    stats = spark.createDataFrame([(s, "v", "mean", x) for s, x in values.items()],
                                  "station_id string, variable string, statistic string, value double")
    summary = O.across_stations(stats)
    assert summary.first().median_value == 11.0
    top = O.furthest_from_median(stats, summary).orderBy("rank").collect()
    assert [r.station_id for r in top] == ["G", "A", "F", "B", "E"]


def test_web_mercator(spark):
    (r,) = spark.createDataFrame([(-88.0, 30.0)], "lon double, lat double").select(
        C.web_mercator_x("lon").alias("x"), C.web_mercator_y("lat").alias("y")).collect()
    assert r.x == pytest.approx(-9796115.19, abs=0.01)
    assert r.y == pytest.approx(3503549.84, abs=0.01)


def monthly(spark, series):
    rows = [("s", year, month, value) for (year, month), value in series.items() if value is not None]
    return spark.createDataFrame(rows, "key string, year int, month int, mean double")


def test_seasonal_trend_example(spark):
    series = {(2020, 1): 1.0, (2021, 1): 2.0, (2022, 1): 3.0, (2023, 1): 4.0,
              (2020, 2): 2.0, (2021, 2): 2.0, (2022, 2): 5.0, (2023, 2): None}
    (r,) = seasonal_trend(monthly(spark, series), ["key"]).collect()
    assert r.s == 8
    assert r.var_s == pytest.approx(11.333333, abs=1e-6)
    assert r.z == pytest.approx(2.079310, abs=1e-6)
    assert r.p == pytest.approx(0.0376, abs=1e-4)
    assert r.slope == pytest.approx(1.0)
    assert r.trend == "increasing"


def test_reversing_time_negates_score(spark):
    series = {(2000 + y, m): float((y * 7 + m * 3) % 11) for y in range(8) for m in (1, 4, 9)}
    fwd = seasonal_trend(monthly(spark, series), ["key"]).first()
    rev = seasonal_trend(monthly(spark, {(2100 - y, m): v for (y, m), v in series.items()}), ["key"]).first()
    assert rev.s == -fwd.s
    assert rev.z == pytest.approx(-fwd.z)


def brute_force_trend(values_by_month):
    s, v, slopes = 0, 0.0, []
    for pts in values_by_month.values():
        pts = sorted(pts)
        n = len(pts)
        for i in range(n):
            for j in range(i + 1, n):
                s += (pts[j][1] > pts[i][1]) - (pts[j][1] < pts[i][1])
                slopes.append((pts[j][1] - pts[i][1]) / (pts[j][0] - pts[i][0]))
        ties = {}
        for _, x in pts:
            ties[x] = ties.get(x, 0) + 1
        v += (n * (n - 1) * (2 * n + 5) - sum(t * (t - 1) * (2 * t + 5) for t in ties.values())) / 18
    slopes.sort()
    k = len(slopes)
    if k == 0:
        med = None
    else:
        med = slopes[k // 2] if k % 2 else (slopes[k // 2 - 1] + slopes[k // 2]) / 2
    z = 0.0 if s == 0 else (s - math.copysign(1, s)) / math.sqrt(v)
    return s, v, z, med


def test_trend_matches_brute_force_with_ties_and_gaps(spark):
    series = {}
    for y in range(2001, 2016):
        if y == 2007:
            continue  # a gap year
        for m in (2, 5, 11):
            series[(y, m)] = float(round(((y * 13 + m * 5) % 9) / 2.0, 1))
    by_month = {}
    for (y, m), v in series.items():
        by_month.setdefault(m, []).append((y, v))
    s, v, z, med = brute_force_trend(by_month)
    r = seasonal_trend(monthly(spark, series), ["key"]).first()
    assert (r.s, r.var_s) == (s, pytest.approx(v))
    assert r.z == pytest.approx(z)
    assert r.p == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), abs=2e-7)
    assert r.slope == pytest.approx(med)


def test_station_statistics_and_sentinels(spark):
    rows = [("A", "2020-01-01 10:00:00", 1.0), ("A", "2020-02-01 10:00:00", 3.0),
            ("A", "-999999", -999999.0), ("B", "2020-01-01 10:00:00", -999999.0)]
    obs = O.decode_sentinels(spark.createDataFrame(rows, "station_id string, datetime string, Temp_C double"))
    assert obs.filter(F.col("Temp_C") == -999999).count() == 0
    assert obs.filter(F.col("datetime").isNull()).count() == 1
    got = {(r.station_id, r.statistic): r.value for r in O.station_statistics(obs).collect()}
    assert got[("A", "median")] == 2.0 and got[("A", "std")] == pytest.approx(math.sqrt(2))
    assert got[("B", "count")] == 0.0 and got[("B", "mean")] is None


def test_month_matrix(spark):
    long = spark.createDataFrame([("A", "v", dt.datetime(2020, 1, 5), 1.0), ("A", "v", dt.datetime(2020, 1, 9), 3.0),
                                  ("A", "v", dt.datetime(2021, 3, 1), None)],
                                 "station_id string, variable string, datetime timestamp_ntz, value double")
    rows = O.month_matrix(long, ["station_id", "variable"]).collect()
    assert len(rows) == 1 and rows[0].m01 == 2.0 and rows[0].m02 is None


def test_summaries_match_numpy_with_hot_group_and_ties(spark):
    import random

    import numpy as np
    rng = random.Random(7)
    rows = [("hot", float(rng.randint(0, 400)) / 4) for _ in range(5000)]  # many ties
    rows += [("wide", rng.uniform(-1e6, 1e6)) for _ in range(301)]
    rows += [("one", 3.5), ("two", 1.0), ("two", 2.0), ("same", 5.0), ("same", 5.0), ("same", 5.0)]
    rows += [("tail", 0.0)] * 50 + [("tail", 1e9)]  # one far value
    rows += [("nulls", None), ("nulls", 4.0)]
    rows += [("none", None), ("far", 1e15), *(("far", x / 7) for x in range(900))]
    counts = spark.createDataFrame(rows, "k string, value double").groupBy("k", "value").agg(F.count("*").alias("n"))
    got = {r.k: r for r in O.summaries(counts, ["k"], parts=16).collect()}
    for key in {k for k, _ in rows}:
        vals, r = [v for k, v in rows if k == key and v is not None], got[key]
        assert r["count"] == len(vals)
        if not vals:
            assert (r.median, r.mean, r.std, r.min) == (None,) * 4
            continue
        assert r.median == pytest.approx(float(np.median(vals)), rel=1e-12), key
        assert (r.mean, r.min, r.max) == (pytest.approx(np.mean(vals), rel=1e-12), min(vals), max(vals))
        assert r.std == (pytest.approx(np.std(vals, ddof=1), rel=1e-9, abs=1e-12) if len(vals) > 1 else None)
    # A far value leaves the parts even.
    _, placed = O.in_parts(counts.filter("k = 'far'"), ["k"], 16)
    assert max(r["count"] for r in placed.groupBy("_part").count().collect()) < 100


def test_layers_add_up_to_the_station(spark, small):
    from tidewater.plans import explore
    whole = {(r.station_id, r.variable): r.value for r in explore.station_statistics(spark, small).filter("statistic = 'count'").collect()}
    parts = {}
    rows = explore.station_statistics_by_layer(spark, small).collect()
    for r in rows:
        if r.statistic == "count":
            parts[r.station_id, r.variable] = parts.get((r.station_id, r.variable), 0) + r.value
    assert parts == whole and {r.layer for r in rows} >= {"S", "B"}
    values = {}
    for r in explore.decoded_observations(spark, small).select("station_id", "layer", "Temp_C").collect():
        values.setdefault((r.station_id, r.layer or "S"), []).append(r.Temp_C)
    medians = {(r.station_id, r.layer): r.value for r in rows if r.variable == "Temp_C" and r.statistic == "median"}
    assert set(medians) == {k for k in values if k[0] is not None}
    for key, found in medians.items():
        known = sorted(v for v in values[key] if v is not None)
        assert found == (pytest.approx((known[(len(known) - 1) // 2] + known[len(known) // 2]) / 2) if known else None)


def test_maps_and_overlays_state_what_the_statistics_hold(spark, small):
    from tidewater.plans import explore
    stations = {r.station_id: r for r in explore.decoded_stations(spark, small).collect()}
    radius = 6378137.0
    points = [(radius * math.radians(r.longitude), radius * math.log(math.tan(math.pi / 4 + math.radians(r.latitude) / 2)))
              for r in stations.values() if r.longitude is not None and r.latitude is not None]
    (xs, ys), box = zip(*points), explore.station_map_extent(spark, small).first()
    dx, dy = 0.03 * (max(xs) - min(xs)), 0.03 * (max(ys) - min(ys))
    assert tuple(box) == pytest.approx((min(xs) - dx, max(xs) + dx, min(ys) - dy, max(ys) + dy))

    medians = {r.station_id: r.value for r in explore.station_statistics(spark, small).filter("variable = 'NPOC_ppm' and statistic = 'median'").collect()}
    known = sorted(v for v in medians.values() if v is not None)
    middle = (known[(len(known) - 1) // 2] + known[len(known) // 2]) / 2
    far = sorted((i for i, v in medians.items() if v is not None), key=lambda i: (-abs(medians[i] - middle), i))[:5]
    got = {r.station_id: r for r in explore.explore_station_variable(spark, small).collect()}
    assert set(got) == set(stations)
    assert {i: r.NPOC_ppm_median for i, r in got.items()} == {i: medians.get(i) for i in stations}
    assert {i for i, r in got.items() if r.is_extreme} == set(far) & set(stations)

    years = {}
    for r in explore.annual_overlay(spark, small).collect():
        years.setdefault((r.station_id, r.variable), set()).add(r.datetime.year)
    assert years and {(r.station_id, r.variable): r.years for r in explore.annual_overlay_years(spark, small).collect()} == {k: sorted(v) for k, v in years.items()}
    with pytest.raises(ValueError, match="unknown variable"):
        explore.station_series(spark, small, variable="Temp")
    with pytest.raises(ValueError, match="no observations"):
        explore.station_series(spark, small, station="nowhere")
