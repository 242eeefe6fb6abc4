"""Calibration, checks, drift and per-sample reduction on a hand-built NPOC run."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import INJECTION_SCHEMA, injection
from tidewater.operators import calibration as cal
from tidewater.operators import lines as L

F1 = "TNDOCinput/010124 run.txt"


def npoc_run():
    """One NPOC run on one day: a rinse, three standards, samples and checks (made up for the test)."""
    rows = [
        (1, "Unknown", "Rinse", None, "m.met", "c.cal", 1, "08:00:00", 1, 0.1, 0),
        (2, "Standard", "Std", None, "c.cal", None, 1, "08:10:00", 0, 0, 0),
        (3, "Standard", "Std", None, "c.cal", None, 2, "08:20:00", 110, 10, 0),
        (4, "Standard", "Std", None, "c.cal", None, 3, "08:30:00", 200, 20, 0),
        (5, "Unknown", "QC", "20", "m.met", "c.cal", 1, "09:00:00", 190, 19.0, 0),
        (6, "Unknown", "101", None, "m.met", "c.cal", 1, "09:10:00", 40, 4.0, 0),
        (7, "Unknown", "101", None, "m.met", "c.cal", 1, "09:15:00", 42, 4.2, 0),
        (8, "Unknown", "101", None, "m.met", "c.cal", 1, "09:20:00", 99, 9.9, 1),
        (9, "Unknown", "102", None, "m.met", "c.cal", 1, "09:30:00", 60, 6.0, 0),
        (10, "Unknown", "101", None, "m.met", "c.cal", 1, "09:40:00", 50, 5.0, 0),
        (11, "Unknown", "QC", "Spike", "m.met", "c.cal", 1, "10:00:00", 10, 1.0, 0),
        (12, "Unknown", "QC", "20", "m.met", "c.cal", 1, "11:00:00", 204, 20.4, 0),
    ]
    return [injection(F1, n, t, name, sid, o, cc, spl, f"2024/01/01 {tm}", float(a), float(c), ex)
            for n, t, name, sid, o, cc, spl, tm, a, c, ex in rows]


@pytest.fixture(scope="module")
def lines(spark):
    inj = spark.createDataFrame(npoc_run() + npoc_run()[:3], INJECTION_SCHEMA)  # repeated lines count once
    return L.prepared_lines(inj)


def test_sample_means_skip_excluded_and_rinse(lines):
    got = {r.sample_name: round(r.conc, 6) for r in cal.sample_means(lines).collect()}
    assert got == {"101": 4.4, "102": 6.0}


def test_curve_fit(lines):
    (c,) = cal.fit_curves(lines).collect()
    assert c.n_standards == 3
    assert c.slope == pytest.approx(10.0)
    assert c.intercept == pytest.approx(3.333333, abs=1e-6)
    assert c.r_squared == pytest.approx(0.996678, abs=1e-6)
    assert c.poor_curve is True
    assert c.top_standard == 20.0


def test_high_checks_deviation_and_drift(lines):
    checks = cal.with_elapsed_hours(cal.high_check_lines(cal.annotate_curves(lines)))
    got = sorted((r.line_no, r.elapsed_hours) for r in checks.collect())
    assert got == [(5, 0.0), (12, 2.0)]
    (d,) = cal.check_deviation(checks).collect()
    assert d.max_check_deviation_pct == pytest.approx(5.0)
    (fit,) = cal.drift_fits(checks).collect()
    assert fit.drift_per_hour == pytest.approx(0.7)
    assert fit.n_checks == 2


def test_reduce_joins_curve_quality(lines):
    rows = {r.sample_name: r for r in cal.reduce_samples(lines).collect()}
    assert set(rows) == {"101", "102"}
    assert rows["101"].poor_curve is True
    assert rows["101"].max_check_deviation_pct == pytest.approx(5.0)
    assert rows["101"].analyte == "NPOC"


def test_fitted_residuals_sum_to_zero(lines):
    pts = cal.fitted_points(lines, cal.fit_curves(lines))
    assert abs(pts.agg(F.sum("residual")).first()[0]) < 1e-9


def test_no_standards_gives_null_fit(spark):
    rows = [injection("f", 1, "Unknown", "101", None, "m.met", "c.cal", 1, None, 1.0, 1.0)]
    lines = L.prepared_lines(spark.createDataFrame(rows, INJECTION_SCHEMA))
    (c,) = cal.fit_curves(lines).collect()
    assert c.n_standards == 0 and c.r_squared is None and c.top_standard is None and c.poor_curve is None
