"""Results do not depend on how the input is partitioned."""

import pytest

from tests.helpers import same_rows
from tidewater.plans import analyzer, explore, warehouse


@pytest.mark.parametrize("job", [analyzer.reduce_analyzer_runs,
                                 explore.seasonal_trend_all_stations, warehouse.first_record_per_key])
def test_same_result_with_other_partitioning(spark, small, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = [tuple(r) for r in job(spark, small).collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = [tuple(r) for r in job(spark, small).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert same_rows(one, seven)
