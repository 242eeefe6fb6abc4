"""Header harmonization, typed records, keyed upsert and the rerun law."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import bag
from tidewater.operators import upsert as U
from tidewater.operators import workbooks as WB
from tidewater.plans import warehouse as W

CELLS = "source_file string, sheet string, row_no int, col_no int, value string"


def survey_cells():
    """A made-up field workbook: one master sheet with an unknown header and a repeated record."""
    header = [" DOC (ppm) ", "Station", "Date", "Time (local)", "Layer", "Wind (m/s)", "npoc (ppm)"]
    rows = [["bdl", " KB1 ", "2024-03-05", "09:30:45", None, "3", "4.2"],
            ["1.5", "KB1", "2024-03-05", "09:30:10", "S", None, None],
            ["-999999", "KB2", "3/6/2024", "10:00", "B", None, None]]
    cells = [("data/Survey_1.xlsx", " WQ Master ", 1, i + 1, h) for i, h in enumerate(header)]
    for r, row in enumerate(rows, 2):
        cells += [("data/Survey_1.xlsx", " WQ Master ", r, i + 1, v) for i, v in enumerate(row) if v is not None]
    return cells


def aliases(spark):
    rows = [("doc (ppm)", "data", "NPOC_ppm"), ("npoc (ppm)", "data", "NPOC_ppm"), ("station", "data", "station_id"),
            ("date", "data", "date"), ("time (local)", "data", "time_local"), ("layer", "data", "layer")]
    return spark.createDataFrame(rows, "raw_header string, target string, canonical string")


def test_harmonize_and_records(spark):
    cells = spark.createDataFrame(survey_cells(), CELLS)
    names = WB.harmonize(WB.header_cells(cells), aliases(spark))
    got = {r.raw_header: (r.column_name, r.mapped) for r in names.collect()}
    assert got[" DOC (ppm) "] == ("NPOC_ppm", True)
    assert got["Wind (m/s)"] == ("wind_m_s", False)
    recs_df = WB.records(cells, names, "data", WB.OBSERVATION_COLUMNS)
    recs = recs_df.orderBy("row_no").collect()
    first = recs[0]
    assert first.station_id == "KB1" and first.layer == "S"
    assert first.NPOC_ppm is None  # "bdl" in the leftmost NPOC column wins and is not a number
    assert first.datetime == dt.datetime(2024, 3, 5, 9, 30)
    assert first.source_file == "Survey_1.xlsx" and first.workbook == "data/Survey_1.xlsx"
    assert recs[1].NPOC_ppm == 1.5
    assert recs[2].NPOC_ppm is None and recs[2].datetime == dt.datetime(2024, 3, 6, 10, 0)
    kept = WB.first_per_key(recs_df, WB.OBSERVATION_KEY, W.OBS_ORDER)
    assert kept.count() == 2
    assert kept.filter(F.col("station_id") == "KB1").first().row_no == 2


def test_unmapped_headers(spark):
    cells = spark.createDataFrame(survey_cells(), CELLS)
    rows = WB.unmapped_headers(WB.header_cells(cells), aliases(spark)).collect()
    assert [(r.header, r.locations) for r in rows] == [("wind (m/s)", ["Survey_1.xlsx:: WQ Master "])]


def test_upsert_overwrites_and_keeps(spark):
    stored = spark.createDataFrame([("A", 1.0), ("B", 2.0), ("C", 3.0)], "k string, v double")
    incoming = spark.createDataFrame([("A", 1.0), ("B", None), ("D", 4.0)], "k string, v double")
    changes = U.detect_changes(incoming, stored, ["k"])
    assert {r.k: r.status for r in changes.collect()} == {"A": "unchanged", "B": "changed", "D": "new"}
    assert U.count_upserted(changes) == 2
    final = sorted(tuple(r) for r in U.merged(incoming, stored, ["k"]).collect())
    assert final == [("A", 1.0), ("B", None), ("C", 3.0), ("D", 4.0)]


def test_upsert_is_idempotent_and_skips_unchanged_writes(spark):
    stored = spark.createDataFrame([("A", 1.0), (None, 5.0)], "k string, v double")
    incoming = spark.createDataFrame([("A", 2.0), (None, 6.0)], "k string, v double")
    n, path = U.upsert(spark, incoming, stored, ["k"], "t")
    assert n == 2 and path
    again, path2 = U.upsert(spark, incoming, spark.read.parquet(path), ["k"], "t")
    assert again == 0 and path2 is None


def test_rerun_changes_nothing(spark, small):
    rows = {(r.table, r.run): r.upserted for r in W.rerun_warehouse_load(spark, small).collect()}
    assert rows[("stations", 2)] == 0 and rows[("data", 2)] == 0
    assert rows[("data", 1)] == W.detect_changed_records(spark, small).filter("status != 'unchanged'").count() > 0


def test_replay_final_state_matches_last_writer(spark, small):
    steps = W.warehouse_replay(spark, small).orderBy("step").collect()
    assert [s.step for s in steps] == list(range(1, len(steps) + 1))
    final = W.replayed_table(spark, small)
    assert final.count() == steps[-1].table_rows


def test_duplicate_keys_null_safe(spark):
    recs = spark.createDataFrame([("A", None, "S", 1), ("A", None, "S", 2), ("B", None, "S", 3)],
                                 "station_id string, datetime timestamp_ntz, layer string, row_no int")
    got = W.duplicate_keys(recs, WB.OBSERVATION_KEY).collect()
    assert sorted((r.row_no, r.n_key) for r in got) == [(1, 2), (2, 2)]


def test_reports_state_what_the_sheets_hold(spark, small):
    """Dropped columns, conflicting stations and suggested names against plain versions over the same headers and records."""
    headers = [r for r in W.harmonize_headers(spark, small).collect()]
    stored = set(spark.read.parquet(f"{small}/stored_observations.parquet").columns)
    n_cells = {(r.source_file, r.sheet, r.col_no): r.n for r in spark.read.parquet(f"{small}/sheet_cells.parquet").filter("row_no > 1")
               .groupBy("source_file", "sheet", "col_no").agg(F.count("*").alias("n")).collect()}
    dropped = {}
    for h in headers:
        if h.target == "data" and h.column_name not in stored:
            sheets, n = dropped.setdefault(h.column_name, (set(), []))
            sheets.add((h.source_file, h.sheet))
            n.append(n_cells.get((h.source_file, h.sheet, h.col_no), 0))
    assert dropped and {tuple(r) for r in W.schema_drift_report(spark, small).collect()} == {(c, len(s), sum(n)) for c, (s, n) in dropped.items()}

    listings = {}
    for r in W.station_records(spark, small).collect():
        listings.setdefault(r.station_id, []).append(((r.source_file, r.sheet, r.row_no, r.workbook), tuple(r[a] for a in W.STATION_ATTRS)))
    conflicts = {(i, len(v), len({a for _, a in v}), min(v, key=lambda x: x[0])[0][0]) for i, v in listings.items() if len({a for _, a in v}) > 1}
    assert {tuple(r) for r in W.station_registry_conflicts(spark, small).collect()} == conflicts

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, left = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(left[j] + 1, row[-1] + 1, left[j - 1] + (x != y)))
        return row[-1]

    names = {(r.target, r.canonical) for r in spark.read.parquet(f"{small}/header_aliases.parquet").collect()}
    expected = set()
    for r in W.unmapped_header_audit(spark, small).collect():
        close = sorted((distance(r.header, n.lower()), n) for t, n in names if t == r.target)[:5]
        expected |= {(r.target, r.header, rank, n, d) for rank, (d, n) in enumerate(close, 1)}
    assert expected and {tuple(r) for r in W.suggest_column_names(spark, small).collect()} == expected


def test_sentinel_round_trip(spark):
    from tidewater.operators import observations as O
    df = spark.createDataFrame([("A", None, None, dt.datetime(2020, 1, 2, 3, 4)), (None, 1.5, 7, None)],
                               "station_id string, Temp_C double, year int, datetime timestamp_ntz")
    stored = O.encode_sentinels(df)
    assert stored.filter("Temp_C = -999999 and station_id = 'A' and datetime = '2020-01-02 03:04:00'").count() == 1
    back = O.decode_sentinels(stored)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_custom_sheet_predicate(spark):
    cells = spark.createDataFrame(survey_cells(), CELLS)
    hdr = WB.header_cells(cells, data_sheet=lambda s: s.contains("WQ"), station_sheet=lambda s: s.contains("none"))
    assert hdr.filter("target = 'data'").count() == 7 and hdr.filter("target = 'stations'").count() == 0


def test_load_warehouse_reports_and_writes_only_changes(spark, small):
    first = W.load_warehouse(spark, small)
    assert set(first) == {"stations", "data"}
    for name, result in first.items():
        assert (result.table_path is not None) == (result.upserted > 0)
        assert result.unmapped.filter(F.col("target") != name).count() == 0
    assert bag(first["data"].dropped_columns.collect()) == bag(W.schema_drift_report(spark, small).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_loaded_tables_have_unique_keys_and_no_sentinels(spark, data_root, folder):
    import os
    d = os.path.join(data_root, folder)
    data = W.load_observation_warehouse(spark, d)
    assert data.count() == data.select(*WB.OBSERVATION_KEY).distinct().count()
    stations = W.load_station_warehouse(spark, d)
    assert stations.count() == stations.select("station_id").distinct().count()
    for df in (data, stations):
        checks = []
        for field in df.schema.fields:
            kind = field.dataType.simpleString()
            c = F.col(f"`{field.name}`")
            if kind == "string":
                checks.append(F.count_if(c == "-999999").alias(field.name))
            elif kind in ("double", "int"):
                checks.append(F.count_if(c == -999999).alias(field.name))
        counts = df.agg(*checks).first().asDict()
        assert all(v == 0 for v in counts.values()), counts
