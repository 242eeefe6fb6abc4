"""Column functions: time parsing, numbers, names."""

import datetime as dt

from tidewater.functions import columns as C


def one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr("v").alias("r")).first().r


def test_instrument_time_both_generations(spark):
    assert one(spark, C.instrument_time, "1/2/2015 8:25:08 PM") == dt.datetime(2015, 1, 2, 20, 25, 8)
    assert one(spark, C.instrument_time, "12/31/2015 12:05:00 AM") == dt.datetime(2015, 12, 31, 0, 5)
    assert one(spark, C.instrument_time, "2024/05/05 07:11:06") == dt.datetime(2024, 5, 5, 7, 11, 6)
    assert one(spark, C.instrument_time, "2/30/2015 8:25:08 AM") is None
    assert one(spark, C.instrument_time, "garbage") is None
    assert one(spark, C.instrument_time, None) is None


def test_combine_datetime_drops_seconds(spark):
    df = spark.createDataFrame([("2024-03-05", "09:30:45"), ("3/5/2024", "09:30"), ("TBD", "09:30"),
                                ("2024-03-05 00:00:00", None)], "d string, t string")
    got = [r.x for r in df.select(C.combine_datetime("d", "t").alias("x")).collect()]
    assert got == [dt.datetime(2024, 3, 5, 9, 30), dt.datetime(2024, 3, 5, 9, 30), None, None]


def test_decimal_text(spark):
    df = spark.createDataFrame([(v,) for v in [" 1.5 ", "bdl", "-2", "1e3", "12-3", "", None, "<0.01"]], "v string")
    got = [r.x for r in df.select(C.decimal_value("v").alias("x")).collect()]
    assert got == [1.5, None, -2.0, 1000.0, None, None, None, None]


def test_sanitize_and_labels(spark):
    assert one(spark, C.sanitize_name, "wind (m/s)") == "wind_m_s"
    assert one(spark, C.sanitize_name, "__a  b__") == "a_b"
    df = spark.createDataFrame([("101", None), ("101", ""), ("QC", "Spike"), (None, "x")], "n string, i string")
    assert [r.x for r in df.select(C.sample_label("n", "i").alias("x")).collect()] == ["101", "101", "QC-Spike", "-x"]


def test_report_names(spark):
    df = spark.createDataFrame([("TNDOC/122216 run 0000003.txt", "TN"), ("TNDOC/122216 run 0000003.txt", "NPOC"),
                                ("x/ab", "TN")], "f string, a string")
    got = [(r.n, r.o) for r in df.select(C.report_name("f", "a").alias("n"),
                                         C.legacy_report_name("f", "a").alias("o")).collect()]
    assert got == [("TN 1222160000003", "126 run 0000003"), ("NPOC 1222160000003", "2216 run 0000003"),
                   ("TN ", "ab")]


def test_split_variable(spark):
    df = spark.createDataFrame([("NO3_NO2_uM",), ("pH",)], "v string")
    q, u = C.split_variable("v")
    assert [(r.q, r.u) for r in df.select(q.alias("q"), u.alias("u")).collect()] == [("NO3", "NO2_uM"), ("pH", "")]
