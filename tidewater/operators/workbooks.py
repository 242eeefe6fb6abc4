"""Workbook cells: sheet selection, header harmonization and typed records.

Workbooks arrive as long ``cells(source_file, sheet, row_no, col_no, value)``
rows, one per non-empty cell, so headers are data and every sheet may have
its own columns.  Records are pivoted by (source_file, sheet, row_no), so a
very large sheet is spread over many tasks; header lookups join on
(source_file, sheet, col_no) against the header cells, a side Spark
broadcasts by its measured size.  ``by_sheet`` co-locates whole sheets for
callers whose sheets are known to be small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.functions import columns as C

FIELD_FOLDER = "data/"
DATA_SHEET_MARK = "master"
STATION_SHEET_MARK = "station"

# The fixed warehouse schemas: observation rows keyed by (station_id, datetime, layer)
# and stations keyed by station_id.
OBSERVATION_COLUMNS = [
    ("unique_id", "string"), ("cruise_id", "string"), ("year", "int"), ("date", "string"),
    ("time_local", "string"), ("time_utc", "string"), ("datetime", "timestamp_ntz"),
    ("station_id", "string"), ("station_type", "string"), ("latitude", "double"), ("longitude", "double"),
    ("latitude_intended", "double"), ("longitude_intended", "double"), ("node_schism", "string"),
    ("layer", "string"), ("measurement_depth_m", "double"), ("secchi_depth_m", "double"),
    ("sonar_depth_m", "double"), ("ave_depth_model_m", "double"), ("CTD_number", "string"),
    ("Temp_C", "double"), ("DO_mg_L", "double"), ("DO_percent", "double"),
    ("Conductivity_SPC_uS_cm", "double"), ("Salinity_PSU", "double"), ("pH", "double"),
    ("DIC_ppm", "double"), ("NPOC_ppm", "double"), ("NO3_NO2_uM", "double"), ("NO3_uM", "double"),
    ("NO2_uM", "double"), ("NH4_uM", "double"), ("PO4_uM", "double"), ("DSi_uM", "double"),
    ("Nitrogen_ug_L", "double"), ("Carbon_ug_L", "double"), ("TN_ppm", "double"), ("PP_uM", "double"),
    ("TDP_uM", "double"), ("Chla_ug_L", "double"), ("TSS_mg_L", "double"), ("Notes", "string"),
    ("source_file", "string"),
]
OBSERVATION_KEY = ["station_id", "datetime", "layer"]

STATION_COLUMNS = [
    ("station_id", "string"), ("station_type", "string"), ("latitude", "double"), ("longitude", "double"),
    ("node_schism", "string"), ("ave_depth_model_m", "double"), ("source_file", "string"),
]
STATION_KEY = ["station_id"]

DEFAULT_LAYER = "S"


def by_sheet(cells: DataFrame) -> DataFrame:
    return cells.repartition("source_file", "sheet")


def field_cells(cells: DataFrame) -> DataFrame:
    """Cells of the field workbooks (under ``data/``)."""
    return cells.filter(F.col("source_file").startswith(FIELD_FOLDER))


def sheet_kind(sheet: str | Column) -> tuple[Column, Column]:
    """(is_data, is_station) of a sheet name; case and outer spaces never matter."""
    name = F.lower(C.strip(sheet))
    return name.contains(DATA_SHEET_MARK), name.contains(STATION_SHEET_MARK)


def classify_sheets(cells: DataFrame) -> DataFrame:
    is_data, is_station = sheet_kind("sheet")
    return (cells.groupBy("source_file", "sheet").agg(F.count("*").alias("n_cells"))
            .withColumn("is_data", is_data).withColumn("is_station", is_station)
            .select("source_file", "sheet", "is_data", "is_station", "n_cells"))


def header_cells(cells: DataFrame, data_sheet: Callable[[Column], Column] | None = None,
                 station_sheet: Callable[[Column], Column] | None = None) -> DataFrame:
    """Row-1 cells of the data and station sheets, one row per target they feed.

    ``data_sheet`` and ``station_sheet`` replace the default sheet-name tests
    with a predicate on the sheet name column.
    """
    is_data, is_station = sheet_kind("sheet")
    if data_sheet is not None:
        is_data = data_sheet(F.col("sheet"))
    if station_sheet is not None:
        is_station = station_sheet(F.col("sheet"))
    hdr = cells.filter(F.col("row_no") == 1).withColumn("_d", is_data).withColumn("_s", is_station)
    data = hdr.filter("_d").withColumn("target", F.lit("data"))
    stations = hdr.filter("_s").withColumn("target", F.lit("stations"))
    return (data.unionByName(stations)
            .select("target", "source_file", "sheet", "col_no", F.col("value").alias("raw_header"),
                    F.lower(C.strip("value")).alias("header")))


def distinct_aliases(aliases: DataFrame) -> DataFrame:
    return aliases.dropDuplicates(["raw_header", "target"]).select("target", "raw_header", "canonical")


def harmonize(headers: DataFrame, aliases: DataFrame) -> DataFrame:
    """The column name every header cell loads under: alias first, then sanitized."""
    a = distinct_aliases(aliases).withColumnRenamed("raw_header", "header")
    return (headers.join(a, ["target", "header"], "left")
            .withColumn("mapped", F.col("canonical").isNotNull())
            .withColumn("column_name", C.sanitize_name(F.coalesce("canonical", "header"))))


def unmapped_headers(headers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Headers the alias table does not know, with the sheets where they occur."""
    a = distinct_aliases(aliases).withColumnRenamed("raw_header", "header")
    loc = F.concat(C.base_name("source_file"), F.lit("::"), F.col("sheet"))
    return (headers.join(a, ["target", "header"], "left_anti")
            .groupBy("target", "header").agg(F.sort_array(F.collect_set(loc)).alias("locations"))
            .withColumn("n_locations", F.size("locations").cast("bigint")))


def record_cells(cells: DataFrame, names: DataFrame, target: str,
                 chosen: Callable[[Column], Column] | None = None) -> DataFrame:
    """Cells below the header of the sheets of ``target``, with their column name.

    The value is null in cells that hold nothing: blank text or the sentinel.

    ``chosen`` is the sheet-name test that ``header_cells`` was given, if any.
    """
    cols = names.filter(F.col("target") == target).select("source_file", "sheet", "col_no", "column_name")
    is_data, is_station = sheet_kind("sheet")
    sel = chosen(F.col("sheet")) if chosen else is_data if target == "data" else is_station
    body = cells.filter((F.col("row_no") > 1) & sel).withColumn("value", C.blank_to_null("value"))
    return body.join(cols, ["source_file", "sheet", "col_no"], "left")


def first_by_column(columns: list[str]) -> list[Column]:
    """For each wanted column, the leftmost cell of the row that is mapped to it and holds something."""
    held = F.when(F.col("value").isNotNull(), F.col("col_no"))
    return [F.min_by("value", F.when(F.col("column_name") == name, held)).alias(name) for name in columns]


def other_cells(columns: list[str]) -> Column:
    """The row's (name, value) pairs of columns not in ``columns``, sorted by name.

    Of same-named columns the leftmost cell that holds something counts; cells
    without a header are left out.
    """
    other = ~F.col("column_name").isin(columns) & F.col("value").isNotNull()
    cells = F.array_sort(F.collect_list(F.when(other, F.struct("column_name", "col_no", "value"))))
    names = F.transform(cells, lambda c: c["column_name"])
    firsts = F.filter(cells, lambda c, i: F.coalesce(F.get(names, i - 1) != c["column_name"], F.lit(True)))
    return F.transform(firsts, lambda c: F.struct(c["column_name"].alias("name"), c["value"].alias("value")))


def typed(text: Column, name: str, kind: str) -> Column:
    """A cell text (null where the cell holds nothing) in the warehouse type of its column."""
    if name == "station_id":
        return C.strip(text).alias(name)
    if name == "layer":
        return F.coalesce(text, F.lit(DEFAULT_LAYER)).alias(name)
    if name == "time_local":
        return F.substring(text, 1, 5).alias(name)
    if kind == "double":
        return C.decimal_value(text).alias(name)
    if kind == "int":
        return C.decimal_value(text).try_cast("int").alias(name)
    return text.alias(name)


def records(cells: DataFrame, names: DataFrame, target: str, schema: list[tuple[str, str]],
            chosen: Callable[[Column], Column] | None = None, others: str | None = None) -> DataFrame:
    """One typed record per sheet row below the header, in the warehouse layout.

    Same-named columns take the leftmost cell that holds something.  Columns
    that ``schema`` lacks are left out, or kept as (name, value) pairs in the
    column ``others``.  ``chosen`` is the sheet-name test that ``header_cells``
    was given, if any.
    """
    wanted = [n for n, _ in schema if n not in ("datetime", "source_file")]
    picked = first_by_column(wanted) if others is None else [*first_by_column(wanted), other_cells([n for n, _ in schema]).alias(others)]
    wide = record_cells(cells, names, target, chosen).groupBy("source_file", "sheet", "row_no").agg(*picked)
    out = [F.col("source_file").alias("workbook"), "sheet", "row_no"]
    for name, kind in schema:
        if name == "datetime":
            out.append(C.combine_datetime(F.col("date"), F.col("time_local")).alias("datetime"))
        elif name == "source_file":
            out.append(C.base_name("source_file").alias("source_file"))
        else:
            out.append(typed(F.col(name), name, kind))
    return wide.select(*out, *([others] if others else []))


def first_per_key(recs: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The record first by ``order`` for every key (nulls equal), as one
    partial-aggregated ``min`` over structs, so a hot key never gathers its
    rows in one place."""
    rest = [c for c in recs.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_r")
    return recs.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_r.{c}").alias(c) for c in order + rest]) \
        .select(*recs.columns)
