"""Small helpers for building test tables and comparing results."""

from __future__ import annotations

import math
from collections import Counter

INJECTION_SCHEMA = ("source_file string, line_no int, instrument string, type string, analyte string, "
                    "sample_name string, sample_id string, origin string, cal_curve string, dilution double, "
                    "notes string, date_time string, spl_no int, inj_no int, inj_analyte string, area double, "
                    "conc double, result string, excluded int, inj_vol double, modified_at timestamp")


def injection(source_file, line_no, type_, name, sample_id, origin, cal_curve, spl_no, time, area, conc,
              excluded=0, analyte="NPOC", instrument="TNDOC"):
    return (source_file, line_no, instrument, type_, analyte, name, sample_id, origin, cal_curve, 1.0, None,
            time, spl_no, 1, analyte, area, conc, None, excluded, 50.0, None)


def norm(value, digits=6):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    return value


def bag(rows, digits=6):
    return Counter(tuple(norm(v, digits) for v in r) for r in rows)


def _close(x, y, rel, abs_tol):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol) or (math.isnan(x) and math.isnan(y))
    return x == y


def same_rows(got, expected, rel=1e-7, abs_tol=1e-9):
    """True when both lists hold the same rows, floats compared with a tolerance.

    Rows are grouped by their non-float fields and matched one to one within
    a group, so near-equal floats cannot pair rows up in the wrong order.
    """
    if len(got) != len(expected):
        return False

    def key(row):
        return tuple(None if isinstance(v, float) else v for v in row)

    groups = {}
    for row in got:
        groups.setdefault(key(row), []).append(row)
    for row in expected:
        candidates = groups.get(key(row), [])
        for i, cand in enumerate(candidates):
            if all(_close(x, y, rel, abs_tol) for x, y in zip(cand, row)):
                del candidates[i]
                break
        else:
            return False
    return True
