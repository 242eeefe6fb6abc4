"""Results without a value, headers with further fields, and times that don't exist."""
from tidewater.functions import columns as C


def test_second_sixty_is_no_time(spark):
    texts = spark.createDataFrame([("1/2/2020 8:25:60 PM",), ("1/2/2020 8:25:59 PM",)], "t string")
    assert [r[0] is None for r in texts.select(C.instrument_time("t")).collect()] == [True, False]
