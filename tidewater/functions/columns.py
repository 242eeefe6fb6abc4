"""Column expressions shared by the jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value sentinel of the stored warehouse tables.
SENTINEL = -999999
SENTINEL_TEXT = "-999999"

# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Earth radius of the spherical web-map projection (EPSG:3857), metres.
EARTH_RADIUS_M = 6378137.0
# Mean earth radius for distances, kilometres.
MEAN_EARTH_RADIUS_KM = 6371.0

# Abramowitz and Stegun 7.1.26 coefficients for erfc (absolute error below 1.5e-7).
ERFC_P = 0.3275911
ERFC_A = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.regexp_replace(col(c), r"(?U)^\s+|\s+$", "")


def is_decimal_text(c: str | Column) -> Column:
    """True when the text, stripped, is a decimal number; null for null input."""
    return strip(c).rlike(DECIMAL_PATTERN)


def decimal_value(c: str | Column) -> Column:
    """The stripped text as a double when it is a decimal number, else null."""
    s = strip(c)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def blank_to_null(c: str | Column) -> Column:
    """Null for empty or all-space text and for the text sentinel."""
    c = col(c)
    s = strip(c)
    return F.when((s != "") & (s != SENTINEL_TEXT), c)


def _ntz(y, mo, d, h, mi, s) -> Column:
    made = F.try_make_timestamp_ntz(y.try_cast("int"), mo.try_cast("int"), d.try_cast("int"),
                                    h.try_cast("int"), mi.try_cast("int"), s.try_cast("int"))
    return F.when(s.try_cast("int") < 60, made)  # second 60 would become the next minute


def _parts(c: Column, separators: str) -> tuple[Column, ...]:
    """The fields of a text split on ``separators`` (a regex class), 1-based."""
    arr = F.split(c, separators)
    return tuple(F.try_element_at(arr, F.lit(i)) for i in range(1, 8))


# Instrument clock texts: "M/D/YYYY h:mm:ss AM" (older) and "YYYY/MM/DD HH:MM:SS" (newer).
US_TIME = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} (AM|PM)$"
ISO_SLASH_TIME = r"^\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{2}:\d{2}$"


def instrument_time(c: str | Column) -> Column:
    """Parse instrument time text into a zone-less timestamp, row by row.

    The 12-hour US form is tried first, then the year-first 24-hour form;
    anything else (or an impossible date) is null.  Each form is checked with
    one pattern match and then split once into its fields.
    """
    c = col(c)
    p = _parts(c, "[/ :]")
    hour12 = p[3].try_cast("int")
    hour24 = hour12 % 12 + F.when(p[6] == "PM", 12).otherwise(0)
    us = F.when(c.rlike(US_TIME) & hour12.between(1, 12), _ntz(p[2], p[0], p[1], hour24, p[4], p[5]))
    iso = F.when(c.rlike(ISO_SLASH_TIME), _ntz(p[0], p[1], p[2], p[3], p[4], p[5]))
    return F.coalesce(us, iso)


STORED_TIME = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def stored_datetime(c: str | Column) -> Column:
    """Parse the warehouse key text ``yyyy-MM-dd HH:mm:ss``; null otherwise."""
    c = col(c)
    p = _parts(c, "[- :]")
    return F.when(c.rlike(STORED_TIME), _ntz(*p[:6]))


# Survey dates: "YYYY-MM-DD" with an optional time part, or "M/D/YYYY".
ISO_DATE = r"^\d{4}-\d{1,2}-\d{1,2}([ T].*)?$"
US_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
CLOCK = r"^\d{1,2}:\d{2}$"


def combine_datetime(date: str | Column, time_local: str | Column) -> Column:
    """The calendar day of ``date`` plus the ``HH:MM`` of the first five
    characters of ``time_local``; seconds are dropped, bad input is null."""
    d = strip(date)
    t = F.substring(col(time_local), 1, 5)
    dp = _parts(d, "[-/ T]")
    tp = _parts(t, ":")
    iso, us = d.rlike(ISO_DATE), d.rlike(US_DATE)
    year = F.when(iso, dp[0]).when(us, dp[2])
    month = F.when(iso, dp[1]).when(us, dp[0])
    day = F.when(iso, dp[2]).when(us, dp[1])
    return F.when(t.rlike(CLOCK), _ntz(year, month, day, tp[0], tp[1], F.lit(0)))


def sample_label(name: str | Column, sample_id: str | Column) -> Column:
    """The sample name (null as empty), plus ``-<id>`` when the id is not empty."""
    name, sample_id = col(name), col(sample_id)
    suffix = F.when(sample_id.isNotNull() & (sample_id != ""), F.concat(F.lit("-"), sample_id))
    return F.concat(F.coalesce(name, F.lit("")), F.coalesce(suffix, F.lit("")))


def is_qc_label(label: str | Column) -> Column:
    """Quality-control run: the label contains "QC" and not "Rinse" (case-sensitive)."""
    label = col(label)
    return label.contains("QC") & ~label.contains("Rinse")


def base_name(path: str | Column) -> Column:
    """Text after the last ``/``."""
    return F.substring_index(col(path), "/", -1)


def file_stem(path: str | Column) -> Column:
    """Base name before its first dot."""
    return F.substring_index(base_name(path), ".", 1)


def report_name(path: str | Column, analyte: str | Column) -> Column:
    """Analyte, a space, then every digit of the file stem in order."""
    return F.concat(col(analyte), F.lit(" "), F.regexp_replace(file_stem(path), r"[^0-9]", ""))


def legacy_report_name(path: str | Column, analyte: str | Column) -> Column:
    """Older convention: the stem without characters 3-5 for TN, 1-2 for NPOC."""
    stem, analyte = file_stem(path), col(analyte)
    return (F.when(analyte == "TN", F.concat(F.substring(stem, 1, 2), F.substr(stem, F.lit(6))))
            .when(analyte == "NPOC", F.substr(stem, F.lit(3)))
            .otherwise(stem))


def web_mercator_x(lon: str | Column) -> Column:
    return F.lit(EARTH_RADIUS_M) * F.radians(col(lon))


def web_mercator_y(lat: str | Column) -> Column:
    return F.lit(EARTH_RADIUS_M) * F.log(F.tan(F.lit(math.pi / 4) + F.radians(col(lat)) / 2))


def distance_km(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """Great-circle distance of two points given in degrees (haversine formula)."""
    lat1, lon1, lat2, lon2 = (F.radians(col(c)) for c in (lat1, lon1, lat2, lon2))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * MEAN_EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def sanitize_name(c: str | Column) -> Column:
    """Replace characters outside ``[A-Za-z0-9_]`` by ``_``, collapse runs, strip the ends."""
    s = F.regexp_replace(col(c), r"[^A-Za-z0-9_]", "_")
    s = F.regexp_replace(s, r"_+", "_")
    return F.regexp_replace(s, r"^_+|_+$", "")


def erfc(x: str | Column) -> Column:
    """Complementary error function for x >= 0 (Abramowitz and Stegun 7.1.26)."""
    x = col(x)
    t = F.lit(1.0) / (F.lit(1.0) + F.lit(ERFC_P) * x)
    a1, a2, a3, a4, a5 = (F.lit(a) for a in ERFC_A)
    poly = t * (a1 + t * (a2 + t * (a3 + t * (a4 + t * a5))))
    return poly * F.exp(-(x * x))


def split_variable(name: str | Column) -> tuple[Column, Column]:
    """Quantity (before the first ``_``) and unit (after it; empty when none)."""
    name = col(name)
    has = F.instr(name, "_") > 0
    quantity = F.when(has, F.substring_index(name, "_", 1)).otherwise(name)
    unit = F.when(has, F.substr(name, F.instr(name, "_") + 1)).otherwise(F.lit(""))
    return quantity, unit
