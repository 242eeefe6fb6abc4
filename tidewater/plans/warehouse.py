"""Field workbooks into the station/observation warehouse, by keyed upsert.

Load order: select sheets, map headers through the alias table, type the
records, keep the first record per key in workbook order, compare with the
stored rows, and write the new table to a new folder only when a key changed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import columns as C
from tidewater.operators import observations as O
from tidewater.operators import upsert as U
from tidewater.operators import workbooks as WB
from tidewater.session import new_folder
from tidewater.sources.tables import (HEADER_ALIASES, SHEET_CELLS, STORED_OBSERVATIONS, STORED_STATIONS,
                                      read_table, table_path)
from tidewater.sources.versions import TableSet

OBS_ORDER = ["source_file", "sheet", "row_no", "workbook"]
STATION_ATTRS = ["station_type", "latitude", "longitude", "node_schism", "ave_depth_model_m"]


def _cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Field-workbook cells are not pre-partitioned by sheet: records are
    # grouped by (workbook, sheet, row), which spreads one very large sheet
    # over many tasks, and the header lookup is a small broadcast side.
    return WB.field_cells(read_table(spark, tables_dir, SHEET_CELLS))


def _aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, HEADER_ALIASES)


def _names(spark: SparkSession, tables_dir: str, cells: DataFrame) -> DataFrame:
    return WB.harmonize(WB.header_cells(cells), _aliases(spark, tables_dir))


def select_workbook_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field-workbook sheet classified as data sheet, station sheet, both or neither."""
    return WB.classify_sheets(_cells(spark, tables_dir))


def harmonize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The column name every header cell of a data or station sheet loads under."""
    return _names(spark, tables_dir, _cells(spark, tables_dir)).select(
        "target", "source_file", "sheet", "col_no", "raw_header", "column_name", "mapped")


def unmapped_header_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headers missing from the alias table, with every sheet where they occur."""
    return WB.unmapped_headers(WB.header_cells(_cells(spark, tables_dir)), _aliases(spark, tables_dir))


def suggest_column_names(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k canonical names closest by edit distance to each unknown header.

    Candidates are joined on their target, so each header meets only the
    canonical names of its own target (a fixed, small set).
    """
    unknown = unmapped_header_audit(spark, tables_dir).select("target", "header")
    cands = _aliases(spark, tables_dir).select("target", F.col("canonical").alias("suggestion")).distinct()
    w = Window.partitionBy("target", "header").orderBy("distance", "suggestion")
    return (unknown.join(cands, "target")
            .withColumn("distance", F.levenshtein("header", F.lower("suggestion")))
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("target", "header", "rank", "suggestion", "distance"))


def survey_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    cells = _cells(spark, tables_dir)
    return WB.records(cells, _names(spark, tables_dir, cells), "data", WB.OBSERVATION_COLUMNS)


def normalized_survey_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every data-sheet row of every field workbook as a typed warehouse record."""
    return survey_records(spark, tables_dir)


def duplicate_keys(recs: DataFrame, keys: list[str]) -> DataFrame:
    """Records whose key (nulls equal) occurs more than once, with the key's count.

    Counts are aggregated per key (partially, before the shuffle) and joined
    back, so a hot key is never gathered into a single window partition.
    """
    counts = (recs.groupBy(*keys).agg(F.count("*").alias("n_key")).filter(F.col("n_key") > 1)
              .select(*[F.col(k).alias(f"_k_{k}") for k in keys], "n_key"))
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    return recs.join(counts, cond).select(*recs.columns, "n_key")


def duplicate_key_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming records whose station, time and layer key is repeated."""
    recs = survey_records(spark, tables_dir).select("workbook", "sheet", "row_no", *WB.OBSERVATION_KEY)
    dup = duplicate_keys(U.reread(spark, recs, "record-keys"), WB.OBSERVATION_KEY)
    return dup.select("workbook", "sheet", "row_no", *WB.OBSERVATION_KEY, "n_key")


def kept_records(recs: DataFrame) -> DataFrame:
    return WB.first_per_key(recs, WB.OBSERVATION_KEY, OBS_ORDER)


def first_record_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first record per station, time and layer in workbook order."""
    return kept_records(survey_records(spark, tables_dir))


def stored_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored table decoded, one row per key.

    Stored rows equal in the key are whole-row copies, so ``distinct`` keeps
    one of each as a hash aggregate.
    """
    return O.decode_sentinels(read_table(spark, tables_dir, STORED_OBSERVATIONS)).distinct()


def detect_changed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept incoming record marked new, changed or unchanged against the stored row."""
    stored = stored_observations(spark, tables_dir)
    incoming = first_record_per_key(spark, tables_dir).select(*stored.columns)
    return U.detect_changes(incoming, stored, WB.OBSERVATION_KEY)


def screen_incoming_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook measurements outside everything that the warehouse holds for their station and variable."""
    kept = U.reread(spark, first_record_per_key(spark, tables_dir), "incoming-data")
    columns = [*WB.OBSERVATION_KEY, *O.MEASUREMENTS]
    stored = O.decode_sentinels(read_table(spark, tables_dir, STORED_OBSERVATIONS).select(*columns)).distinct()
    return O.outside_history(kept, U.reread(spark, stored, "stored-values"), WB.OBSERVATION_KEY, ["workbook", "sheet", "row_no"])


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incoming data-sheet columns that the fixed warehouse schema drops, and how often they hold values."""
    cells = _cells(spark, tables_dir)
    names = _names(spark, tables_dir, cells).filter(F.col("target") == "data")
    stored_cols = read_table(spark, tables_dir, STORED_OBSERVATIONS).columns
    extra = names.filter(~F.col("column_name").isin(stored_cols))
    body = (cells.filter(F.col("row_no") > 1).groupBy("source_file", "sheet", "col_no")
            .agg(F.count("*").alias("_n")))
    return (extra.join(body, ["source_file", "sheet", "col_no"], "left")
            .groupBy("column_name")
            .agg(F.count_distinct("source_file", "sheet").alias("n_sheets"),
                 F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_values")))


class Incoming(NamedTuple):
    """All records of the field workbooks, for both tables."""

    stations: DataFrame
    data: DataFrame


def incoming_records(spark: SparkSession, tables_dir: str) -> Incoming:
    """The workbooks' records, written once, so that a load and its reports read the sheets only here."""
    return Incoming(U.reread(spark, station_records(spark, tables_dir), "station-records"),
                    U.reread(spark, survey_records(spark, tables_dir), "survey-records"))


def load(spark: SparkSession, recs: DataFrame, stored: DataFrame, keys: list[str], label: str) -> tuple[DataFrame, DataFrame]:
    """(final table, per-key changes) of upserting the first record of each key into ``stored``."""
    kept = U.reread(spark, WB.first_per_key(recs, keys, OBS_ORDER).select(*stored.columns), label)
    return U.merged(kept, stored, keys), U.detect_changes(kept, stored, keys)


def load_observations(spark: SparkSession, tables_dir: str, stored: DataFrame | None = None,
                      recs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(final table, per-key changes) of the observation upsert."""
    stored = stored if stored is not None else stored_observations(spark, tables_dir)
    recs = recs if recs is not None else survey_records(spark, tables_dir)
    return load(spark, recs, stored, WB.OBSERVATION_KEY, "incoming-data")


def load_observation_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation table after upserting every field workbook's master sheets."""
    return load_observations(spark, tables_dir)[0]


def find_abandoned_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored observations that their workbook no longer lists under that key, with the key it may have now.

    A load never deletes, so a corrected station, time or layer leaves the old
    row behind.  The record with the same unique id in the same workbook is
    probably the corrected one.  Rows of workbooks that are gone are not judged.
    """
    keys, place = WB.OBSERVATION_KEY, ["workbook", "sheet", "row_no"]
    recs = U.reread(spark, survey_records(spark, tables_dir).select(*place, "unique_id", "source_file", *keys), "record-keys")
    is_data, _ = WB.sheet_kind("sheet")
    books = _cells(spark, tables_dir).filter(is_data).select(C.base_name("source_file").alias("source_file")).distinct()
    stored = O.decode_sentinels(read_table(spark, tables_dir, STORED_OBSERVATIONS).select(*keys, "unique_id", "source_file")).distinct()
    listed = recs.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    left = stored.join(books, "source_file", "left_semi").join(listed, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys], "left_anti")
    now = (recs.filter(F.col("unique_id").isNotNull()).groupBy("unique_id", "source_file")
           .agg(F.min(F.struct(*place, *keys)).alias("_now")))
    return (left.join(now, ["unique_id", "source_file"], "left")
            .select(*keys, "unique_id", "source_file", *[F.col(f"_now.{k}").alias(f"new_{k}") for k in keys]))


# ---- stations -----------------------------------------------------------------------------------

def station_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed station-sheet rows with a station id (before keeping the first per id)."""
    cells = _cells(spark, tables_dir)
    recs = WB.records(cells, _names(spark, tables_dir, cells), "stations", WB.STATION_COLUMNS)
    return recs.filter(F.col("station_id").isNotNull())


def stored_station_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.decode_sentinels(read_table(spark, tables_dir, STORED_STATIONS)).dropDuplicates(WB.STATION_KEY)


def load_stations(spark: SparkSession, tables_dir: str, stored: DataFrame | None = None,
                  recs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(final table, per-key changes) of the station upsert."""
    stored = stored if stored is not None else stored_station_table(spark, tables_dir)
    recs = recs if recs is not None else station_records(spark, tables_dir)
    return load(spark, recs, stored, WB.STATION_KEY, "incoming-stations")


def load_station_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station table after upserting the station sheets of all field workbooks."""
    return load_stations(spark, tables_dir)[0]


def station_registry_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations listed with differing attributes across station sheets."""
    recs = station_records(spark, tables_dir)
    kept = WB.first_per_key(recs, WB.STATION_KEY, OBS_ORDER).select("station_id", F.col("source_file").alias("kept_source"))
    return (recs.groupBy("station_id")
            .agg(F.count("*").alias("n_listings"),
                 F.count_distinct(F.struct(*STATION_ATTRS)).alias("n_variants"))
            .filter(F.col("n_variants") > 1)
            .join(kept, "station_id")
            .select("station_id", "n_listings", "n_variants", "kept_source"))


# ---- whole loads ------------------------------------------------------------------------------------

def run_loads(spark: SparkSession, incoming: Incoming, stations: DataFrame, observations: DataFrame,
              out_parent: str | None = None) -> tuple[dict, dict]:
    """Run both upserts against the given stored tables.

    Returns (upserted counts, new table folders); a table without changes is
    not written and has no folder.
    """
    counts, paths = {}, {}
    for name, (final, changes) in (
            ("stations", load(spark, incoming.stations, stations, WB.STATION_KEY, "incoming-stations")),
            ("data", load(spark, incoming.data, observations, WB.OBSERVATION_KEY, "incoming-data"))):
        counts[name] = U.count_upserted(changes)
        if counts[name] > 0:
            paths[name] = U.write_table(spark, final, name, out_parent)
    return counts, paths


def rerun_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run both loads, then rerun them on the first run's output: the rerun must change nothing."""
    stations = stored_station_table(spark, tables_dir)
    observations = stored_observations(spark, tables_dir)
    incoming = incoming_records(spark, tables_dir)
    c1, p1 = run_loads(spark, incoming, stations, observations)
    st2 = O.decode_sentinels(spark.read.parquet(p1["stations"])) if "stations" in p1 else stations
    ob2 = O.decode_sentinels(spark.read.parquet(p1["data"])) if "data" in p1 else observations
    c2, _ = run_loads(spark, incoming, st2, ob2)
    rows = [(t, r, c[t]) for r, c in ((1, c1), (2, c2)) for t in ("stations", "data")]
    return spark.createDataFrame(rows, "table string, run int, upserted bigint")


class UnitLoad(NamedTuple):
    """What a load of both tables as one unit did."""

    #: Incoming observation records whose key is repeated.
    repeated: DataFrame
    n_repeated: int
    #: Whether the load was given up because of them.
    stopped: bool
    #: New or changed keys of each table.
    upserted: dict[str, int]


def load_as_unit(spark: SparkSession, incoming: Incoming, tables: TableSet, on_duplicate: str = "first") -> UnitLoad:
    """Upsert stations and observations into ``tables`` together: both change or neither.

    ``on_duplicate`` says what repeated observation keys do: "first" keeps the
    first record of each, "stop" gives up the whole load.  Repeated records are
    reported in either case.  A station's first listing always counts.
    """
    if on_duplicate not in ("first", "stop"):
        raise ValueError(f"on_duplicate is 'first' or 'stop', not {on_duplicate!r}")
    repeated = U.reread(spark, duplicate_keys(incoming.data, WB.OBSERVATION_KEY), "repeated-records")
    n_repeated = repeated.count()
    if n_repeated and on_duplicate == "stop":
        return UnitLoad(repeated, n_repeated, True, {"stations": 0, "data": 0})
    counts, new = {}, {}
    for name, recs, keys in (("stations", incoming.stations, WB.STATION_KEY), ("data", incoming.data, WB.OBSERVATION_KEY)):
        final, changes = load(spark, recs, loaded_table(tables, name), keys, f"incoming-{name}")
        counts[name] = U.count_upserted(changes)
        if counts[name]:
            new[name] = final
    if new:
        tables.write(new)
    return UnitLoad(repeated, n_repeated, False, counts)


def loaded_table(tables: TableSet, name: str) -> DataFrame:
    """A warehouse table as typed rows, one for each key, sentinels read as null."""
    rows = O.decode_sentinels(tables.read(name))
    return rows.dropDuplicates(WB.STATION_KEY) if name == "stations" else rows.distinct()


def guarded_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load both tables as one unit, once keeping the first of repeated keys and once stopping at them."""
    incoming, rows = incoming_records(spark, tables_dir), []
    for choice in ("first", "stop"):
        tables = TableSet(spark, new_folder(spark, "warehouse"))
        tables.name({"stations": table_path(tables_dir, STORED_STATIONS), "data": table_path(tables_dir, STORED_OBSERVATIONS)})
        done = load_as_unit(spark, incoming, tables, choice)
        for name in ("stations", "data"):
            rows.append((choice, name, done.stopped, done.n_repeated if name == "data" else 0, done.upserted[name], loaded_table(tables, name).count()))
    return spark.createDataFrame(rows, "on_duplicate string, table string, stopped boolean, n_repeated bigint, upserted bigint, table_rows bigint")


def create_warehouse(spark: SparkSession, tables_dir: str, tables: TableSet) -> DataFrame:
    """Create both warehouse tables from the field workbooks alone; returns the unknown headers.

    Workbook columns without a column of their own in the observation table are
    kept in its map ``other_columns``, by name, with their text as written.
    """
    cells = U.reread(spark, _cells(spark, tables_dir), "field-cells")
    names = U.reread(spark, _names(spark, tables_dir, cells), "column-names")
    recs = WB.records(cells, names, "data", WB.OBSERVATION_COLUMNS, others="other_columns")
    stations = WB.records(cells, names, "stations", WB.STATION_COLUMNS).filter(F.col("station_id").isNotNull())
    data = kept_records(recs).withColumn("other_columns", F.map_from_entries("other_columns"))
    where_from = ["workbook", "sheet", "row_no"]
    tables.write({"stations": WB.first_per_key(stations, WB.STATION_KEY, OBS_ORDER).drop(*where_from),
                  "data": data.drop(*where_from)})
    return WB.unmapped_headers(WB.header_cells(cells), _aliases(spark, tables_dir))


def create_observation_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation table of a new warehouse, with every column of the field workbooks."""
    tables = TableSet(spark, new_folder(spark, "warehouse"))
    create_warehouse(spark, tables_dir, tables)
    return tables.read("data")


def replay_versions(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Per-workbook kept records with their step, the stored table, and the steps.

    Workbooks with a data sheet are applied in ascending source_file order;
    within one workbook the first record per key wins.
    """
    cells = _cells(spark, tables_dir)
    is_data, _ = WB.sheet_kind("sheet")
    books = cells.filter(is_data).select(F.col("source_file").alias("workbook")).distinct()
    steps = books.withColumn("step", F.row_number().over(Window.orderBy("workbook")))
    recs = survey_records(spark, tables_dir)
    per_book = WB.first_per_key(recs, ["workbook", *WB.OBSERVATION_KEY], ["source_file", "sheet", "row_no"])
    stored = stored_observations(spark, tables_dir)
    versions = U.reread(spark, per_book.join(steps, "workbook"), "workbook-versions")
    return versions, stored, steps


def warehouse_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserted keys and table size after applying each field workbook in turn.

    The table after the last step is written to a new folder.

    Rather than running one upsert per workbook, every key's versions are
    ordered by step: a version is upserted when it differs from the key's
    previous version (or the stored row before the first), and the table
    grows by the keys that first appear at a step and were not stored.
    """
    versions, stored, steps = replay_versions(spark, tables_dir)
    U.write_table(spark, after_replay(versions, stored), "replayed")
    keys = WB.OBSERVATION_KEY
    cols = [c for c in stored.columns if c not in keys]
    numeric = {f.name for f in stored.schema.fields if isinstance(f.dataType, T.NumericType)}
    w = Window.partitionBy(*keys).orderBy("step")
    v = versions.select(*keys, "step", *[F.col(c).cast(stored.schema[c].dataType).alias(c) for c in cols])
    for c in cols:
        v = v.withColumn(f"_p_{c}", F.lag(c).over(w))
    v = v.withColumn("_first", F.row_number().over(w) == 1)
    s = stored.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in cols]).withColumn("_stored", F.lit(True))
    j = v.alias("v").join(s.alias("s"), [F.col(f"v.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys], "left")
    prev = {c: F.when(F.col("_first"), F.col(f"_s_{c}")).otherwise(F.col(f"_p_{c}")) for c in cols}

    def same(c):
        a, b = F.col(f"v.{c}"), prev[c]
        if c in numeric:
            a, b = a.cast("double"), b.cast("double")
        return a.eqNullSafe(b)

    unchanged = F.lit(True)
    for c in cols:
        unchanged = unchanged & same(c)
    is_new = F.col("_first") & F.col("_stored").isNull()
    per_version = j.select("step", (is_new | ~unchanged).alias("_up"), is_new.alias("_grow"))
    per_step = per_version.groupBy("step").agg(F.count_if("_up").alias("upserted"),
                                                F.count_if("_grow").alias("_grown"))
    n_stored = stored.count()
    running = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return (steps.join(per_step, "step", "left")
            .withColumn("upserted", F.coalesce("upserted", F.lit(0)).cast("bigint"))
            .withColumn("table_rows", (F.lit(n_stored) + F.sum(F.coalesce("_grown", F.lit(0))).over(running)).cast("bigint"))
            .select("step", F.col("workbook").alias("source_file"), "upserted", "table_rows"))


def after_replay(versions: DataFrame, stored: DataFrame) -> DataFrame:
    """The table after the last replay step: the last workbook's version of each key wins."""
    last = WB.first_per_key(versions.withColumn("_neg", -F.col("step")), WB.OBSERVATION_KEY, ["_neg"])
    return U.merged(last.select(*stored.columns), stored, WB.OBSERVATION_KEY)


def replayed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation table after applying all field workbooks one by one."""
    versions, stored, _ = replay_versions(spark, tables_dir)
    return after_replay(versions, stored)


# The same results in DuckDB SQL, as an independent check of the sheet classification.
SELECT_WORKBOOK_SHEETS_SQL = """
SELECT source_file, sheet, contains(lower(trim(sheet)), 'master') AS is_data,
       contains(lower(trim(sheet)), 'station') AS is_station, count(*) AS n_cells
FROM sheet_cells WHERE starts_with(source_file, 'data/')
GROUP BY source_file, sheet
"""


class LoadResult:
    """What one warehouse load did: its reports, the upsert count and the new table folder."""

    def __init__(self, unmapped: DataFrame, duplicates: DataFrame, dropped_columns: DataFrame,
                 upserted: int, table_path: str | None):
        self.unmapped = unmapped
        self.duplicates = duplicates
        self.dropped_columns = dropped_columns
        self.upserted = upserted
        self.table_path = table_path


def load_warehouse(spark: SparkSession, tables_dir: str, out_parent: str | None = None) -> dict[str, LoadResult]:
    """Run the station and observation loads with every report.

    For each table: headers missing from the alias table, records with
    repeated keys, incoming columns the fixed schema drops (observations),
    the number of new or changed keys, and the folder of the new table,
    written only when some key changed.
    """
    audit = unmapped_header_audit(spark, tables_dir)
    incoming = incoming_records(spark, tables_dir)
    stations_final, stations_changes = load_stations(spark, tables_dir, recs=incoming.stations)
    data_final, data_changes = load_observations(spark, tables_dir, recs=incoming.data)
    out = {}
    for name, final, changes, dups, dropped in (
            ("stations", stations_final, stations_changes,
             duplicate_keys(incoming.stations, WB.STATION_KEY), None),
            ("data", data_final, data_changes, duplicate_keys(incoming.data, WB.OBSERVATION_KEY),
             schema_drift_report(spark, tables_dir))):
        n = U.count_upserted(changes)
        path = U.write_table(spark, final, name, out_parent) if n > 0 else None
        empty = spark.createDataFrame([], "column_name string, n_sheets bigint, n_values bigint")
        out[name] = LoadResult(audit.filter(F.col("target") == name), dups,
                               dropped if dropped is not None else empty, n, path)
    return out
