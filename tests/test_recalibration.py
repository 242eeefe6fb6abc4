"""Curves without one of their standards, against refitting them point by point."""

import math
import random

import numpy as np
import pytest

from tests.helpers import INJECTION_SCHEMA, injection
from tidewater.operators import calibration as cal
from tidewater.operators import lines as L
from tidewater.plans import analyzer


def refit(points):
    """slope, intercept, R² of (conc, area) points."""
    x, y = (np.array(v, dtype=float) for v in zip(*points))
    if len(set(x)) < 2:
        return None
    if len(set(y)) == 1:
        return 0.0, y[0], 1.0
    x0, y0 = x - x.mean(), y - y.mean()
    slope = (x0 * y0).sum() / (x0 * x0).sum()
    return slope, y.mean() - slope * x.mean(), (x0 * y0).sum() ** 2 / ((x0 * x0).sum() * (y0 * y0).sum())


def curves():
    """Made-up curves: noisy, with a far outlier, flat but for one point, few levels, repeated points."""
    rng = random.Random(4)
    out = {"noisy": [(c, 100 * c + rng.gauss(0, 60)) for c in (0, 0, 5, 5, 10, 10, 20, 20)],
           "outlier": [(c, 10.0 * c + 3) for c in (1, 2, 3, 4, 5, 6)] + [(7.0, 1e9)],
           "flat": [(1, 5.0), (2, 5.0), (3, 5.0), (4, 9.0)],
           "levels": [(1, 1.0), (1, 3.0), (2, 1.0), (3, 9.0)],
           "pair": [(1, 1.0), (2, 4.0), (2, 1.0)],
           "same": [(1, 1.0), (1, 1.0), (2, 9.0), (2, 9.0), (3, 1.0), (3, 1.0)]}
    return {k: [(float(c), float(a)) for c, a in v] for k, v in out.items()}


@pytest.fixture(scope="module")
def lines(spark):
    rows = []
    for name, points in curves().items():
        rows += [injection(name, i, "Standard", "Std", None, "c", None, 1, None, a, c) for i, (c, a) in enumerate(points, 1)]
        rows.append(injection(name, 50, "Standard", "Std", None, "c", None, 1, None, None, 4.0))
        rows += [injection(name, 60 + i, "Unknown", "S1", None, "m", "c", 1, None, a, 1.5) for i, a in enumerate([30.0, 50.0, None])]
        rows.append(injection(name, 70, "Unknown", "QC", None, "m", "c", 1, None, 10.0, 1.5))
    return L.prepared_lines(spark.createDataFrame(rows, INJECTION_SCHEMA))


def best(points):
    """(R², line) of the best removal, or None; three levels must remain."""
    tried = []
    for i in range(len(points)):
        rest = points[:i] + points[i + 1:]
        if len({c for c, _ in rest}) >= 3:
            tried.append((refit(rest)[2], i + 1))
    if not tried:
        return None
    top = max(r for r, _ in tried)
    return top, min(i for r, i in tried if r >= top - 1e-9)


def test_best_exclusion_equals_refitting(lines):
    got = {r.source_file: r for r in cal.best_exclusions(lines).collect()}
    assert set(got) == {k for k, p in curves().items() if refit(p)[2] < 0.999}
    for name, r in got.items():
        points = curves()[name]
        assert r.n_points == len(points) and r.r_squared == pytest.approx(refit(points)[2])
        expected = best(points)
        if expected is None:
            assert r.without is None and r.r_squared_without is None and r.still_poor is None
            continue
        assert (r.r_squared_without, r.without.line_no) == (pytest.approx(expected[0], abs=1e-10), expected[1])
        slope, intercept, _ = refit([p for i, p in enumerate(points, 1) if i != expected[1]])
        assert (r.without.slope, r.without.intercept) == (pytest.approx(slope, abs=1e-7), pytest.approx(intercept, abs=1e-7))
        assert r.still_poor == (expected[0] < 0.999)
    assert got["outlier"].without.line_no == 7 and got["outlier"].r_squared_without == pytest.approx(1, abs=1e-12)
    assert got["flat"].r_squared_without == 1 and got["pair"].without is None


def test_samples_are_recomputed_on_both_curves(lines):
    mended = cal.best_exclusions(lines).filter("without is not null")
    got = {r.source_file: r for r in cal.recalibrated_samples(lines, mended).collect()}
    points = curves()["outlier"]
    before = refit(points)
    r = got["outlier"]
    assert (r.sample_name, r.excluded_line_no, r.reported_conc, r.still_poor) == ("S1", 7, 1.5, False)
    assert r.conc_after == pytest.approx((2.7 + 4.7) / 2)
    assert r.conc_before == pytest.approx((40 - before[1]) / before[0])
    assert got["flat"].conc_after is None  # the remaining curve has no slope


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_suggestions_on_tables(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    points = {}
    for r in analyzer._lines(spark, path).filter("is_standard and conc is not null and area is not null").select("source_file", "curve_id", "line_no", "conc", "area").collect():
        points.setdefault((r.source_file, r.curve_id), []).append((r.line_no, r.conc, r.area))
    poor = {}
    for key, found in points.items():
        fit = refit([p[1:] for p in sorted(found)])
        if fit and fit[2] < 0.999:
            poor[key] = sorted(found)
    got = {(r.source_file, r.curve_id): r for r in analyzer.suggest_standard_exclusions(spark, path).collect()}
    assert set(got) == set(poor)
    for key, found in poor.items():
        expected = best([p[1:] for p in found])
        if expected is None:
            assert got[key].line_no is None
        else:
            assert math.isclose(got[key].r_squared_without, expected[0], abs_tol=1e-9)
            assert got[key].line_no == found[expected[1] - 1][0]
