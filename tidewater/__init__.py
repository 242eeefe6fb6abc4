"""tidewater: water-quality lab and warehouse processing on Apache Spark.

The package turns analyzer run exports, lab and field workbooks, a hand-kept
master sheet and a station/observation warehouse into reduced, checked and
summarized tables.  Every job is a plain ``DataFrame -> DataFrame`` function:

* ``functions``  column expressions (time parsing, number parsing, names, projections)
* ``operators``  reusable relational steps (line filters, fits, trimming, upserts)
* ``sources``    readers and writers (tables, raw exports, sinks)
* ``plans``      the named jobs, each a function of ``(spark, tables_dir)``
* ``streaming``  the incremental (Structured Streaming) versions of the loads
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
