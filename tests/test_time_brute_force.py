"""Instrument clock parsing against Python's strptime on every stored time text."""

import datetime as dt
import os
import re

import pytest

from tidewater.functions import columns as C

US = re.compile(r"\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2} (AM|PM)")
ISO = re.compile(r"\d{4}/\d{1,2}/\d{1,2} \d{1,2}:\d{2}:\d{2}")


def parse(text):
    if text is None:
        return None
    for pattern, fmt in ((US, "%m/%d/%Y %I:%M:%S %p"), (ISO, "%Y/%m/%d %H:%M:%S")):
        if pattern.fullmatch(text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                pass
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_instrument_time_matches_strptime(spark, data_root, folder):
    texts = spark.read.parquet(os.path.join(data_root, folder, "injections.parquet")).select("date_time").distinct()
    extra = spark.createDataFrame([(t,) for t in ["12/31/2020 12:00:00 AM", "1/1/2020 12:30:00 PM", "13/1/2020 1:00:00 AM",
                                                  "1/1/2020 0:10:00 AM", "2020/2/29 23:59:59", "2021/2/29 10:00:00",
                                                  "1/1/2020 1:00:00 pm", " 2020/01/01 10:00:00"]], "date_time string")
    rows = texts.unionByName(extra).select("date_time", C.instrument_time("date_time").alias("ts")).collect()
    assert len(rows) > 8
    for r in rows:
        assert r.ts == parse(r.date_time), r.date_time
