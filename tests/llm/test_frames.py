"""Shared steps of the corpus operators."""

from pathlib import Path

import pyarrow as pa

from tidewater.llm.frames import in_batches


def test_workers_give_back_the_memory_of_their_batches(spark):
    def held() -> int:
        return int(Path("/proc/self/statm").read_text().split()[1]) * 4096 >> 20

    def batches(source):
        for batch in source:
            before = held()
            taken = [pa.array(range(20_000)) for _ in range(1000)]  # 160 MB
            assert held() > before + 100
            del taken
            yield pa.RecordBatch.from_arrays([pa.array([before] * len(batch))], ["mb"])

    most = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(most)
    spark.conf.set(most, "1")
    try:
        first, *later = (r.mb for r in in_batches(spark.range(0, 4, 1, 1), batches, "mb bigint").collect())
    finally:
        spark.conf.set(most, old)
    assert len(later) == 3 and max(later) < first + 60
