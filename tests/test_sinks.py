"""Round trips through the writers."""

import tempfile

from tests.helpers import bag
from tidewater.plans import analyzer
from tidewater.sources import sinks


def test_results_round_trip(spark, small):
    results = analyzer.reduce_analyzer_runs(spark, small)
    path = tempfile.mkdtemp(prefix="results-") + "/out"
    sinks.write_results(results, path)
    back = spark.read.parquet(path).select(*results.columns)
    assert bag(back.collect()) == bag(results.collect())
