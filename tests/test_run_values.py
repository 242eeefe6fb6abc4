"""Values of the run-file and calibration reports, recomputed row by row in Python."""

import re
import statistics
from collections import defaultdict

import numpy as np
import pytest

from tests.helpers import same_rows
from tidewater.plans import analyzer, explore
from tidewater.sources.tables import read_table


def grouped(rows, *keys):
    groups = defaultdict(list)
    for r in rows:
        groups[tuple(r[k] for k in keys)].append(r)
    return groups


def mean(values):
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def line(x, y):
    """Slope, intercept and R² of y on x, None with fewer than two values of x."""
    x, y = np.array(x, dtype=float), np.array(y, dtype=float)
    if len(set(x.tolist())) < 2:
        return None, None, None
    slope, intercept = np.polyfit(x, y, 1)
    total = ((y - y.mean()) ** 2).sum()
    return slope, intercept, 1 - ((y - slope * x - intercept) ** 2).sum() / total if total else None


@pytest.fixture(scope="module")
def injections(spark, small):
    return [r.asDict() for r in read_table(spark, small, "injections").collect()]


@pytest.fixture(scope="module")
def times(spark, small):
    return {(r.source_file, r.line_no): r.ts for r in analyzer.instrument_timestamps(spark, small).collect()}


def test_run_file_summary(spark, small, injections, times):
    expected = []
    for (file,), copies in grouped(injections, "source_file").items():
        lines = list({r["line_no"]: r for r in copies}.values())
        ts = [times[file, r["line_no"]] for r in lines]
        count = lambda test: sum(bool(test(r)) for r in lines)
        expected.append((
            file, lines[0]["instrument"], len(lines), len(copies) - len(lines), count(lambda r: r["type"] == "Standard"), count(lambda r: r["type"] == "Unknown"),
            count(lambda r: r["excluded"] == 1), count(lambda r: r["excluded"] is None),
            count(lambda r: "Rinse" in (r["sample_name"] or "") or "Rinse" in (r["sample_id"] or "")), len({r["cal_curve"] for r in lines} - {None}),
            min((t for t in ts if t), default=None), max((t for t in ts if t), default=None),
            sum(r["date_time"] is not None and t is None for r, t in zip(lines, ts)), max(r["modified_at"] for r in lines)))
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in analyzer.run_file_summary(spark, small).collect())


def test_calibration_quality_by_month(spark, small, times):
    first = {}
    for r in analyzer.curve_assignment(spark, small).collect():
        ts, key = times[r.source_file, r.line_no], (r.source_file, r.curve_id)
        if ts:
            first[key] = min(ts, first.get(key, ts))
    months = defaultdict(list)
    for c in analyzer.calibration_curves(spark, small).collect():
        if ts := first.get((c.source_file, c.curve_id)):
            months[c.instrument, c.analyte, ts.date().replace(day=1)].append(c)
    expected = [(*k, len(g), sum(bool(c.poor_curve) for c in g), sum(c.r_squared is None for c in g),
                 statistics.median(r2) if (r2 := [c.r_squared for c in g if c.r_squared is not None]) else None) for k, g in months.items()]
    assert expected and same_rows(analyzer.calibration_quality_by_month(spark, small).collect(), expected)


def test_sample_remeasurements(spark, small):
    expected = []
    for key, group in grouped(analyzer.reduce_analyzer_runs(spark, small).collect(), "sample_name", "analyte").items():
        conc = [r.conc for r in group if r.conc is not None]
        if len({r.source_file for r in group}) > 1:
            low, high = min(conc, default=None), max(conc, default=None)
            expected.append((*key, len({r.source_file for r in group}), low, high, 100 * (high - low) / high if high else None))
    assert expected and same_rows(analyzer.sample_remeasurements(spark, small).collect(), expected)


def test_distinct_samples_are_near_the_exact_number(spark, small, injections, times):
    names = {(r["source_file"], r["line_no"]): r["sample_name"] for r in injections}
    instruments = {r["source_file"]: r["instrument"] for r in injections}
    months = defaultdict(list)
    for r in analyzer.curve_assignment(spark, small).filter("role = 'unknown'").collect():
        name, ts = names[r.source_file, r.line_no], times[r.source_file, r.line_no]
        if ts and name not in (None, "QC", "Q", "L", "H"):
            months[instruments[r.source_file], ts.date().replace(day=1)].append(name)
    got = {(r.instrument, r.month): r for r in analyzer.approx_distinct_samples(spark, small).collect()}
    assert got.keys() == months.keys()
    for key, found in months.items():
        assert got[key].n_lines == len(found) and got[key].approx_samples == pytest.approx(len(set(found)), rel=0.05)


def test_approximate_medians_are_near_in_rank(spark, small):
    values = defaultdict(list)
    for r in explore.decoded_observations(spark, small).collect():
        for v in explore.O.MEASUREMENTS:
            if r[v] is not None:
                values[r.station_id, v].append(r[v])
    got = {(r.station_id, r.variable): r for r in explore.approx_station_medians(spark, small).collect()}
    assert got.keys() == values.keys()
    for key, known in values.items():
        n, median = len(known), got[key].approx_median
        below, up_to = sum(x < median for x in known), sum(x <= median for x in known)
        assert got[key].n_values == n and median in known and below - 0.01 * n - 1 <= n / 2 <= up_to + 0.01 * n + 1
