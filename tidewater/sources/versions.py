"""Tables that change together.

Each version of a table has a folder of its own, and a small file names the
versions in force.  A writer first writes all new versions and then puts the
next such file in place, in one step.  A stop before that step leaves every
table as it was, and readers never see one table new and another old.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import new_folder


class TableSet:
    """The tables under ``root``, which may be any folder that all executors reach."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._fs = spark._jvm.org.apache.hadoop.fs

    def _path(self, *parts: str):
        return self._fs.Path("/".join([self.root, "commits", *parts]))

    def _commits(self) -> list[str]:
        files = self._path().getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(self._path()):
            return []
        return sorted(f.getPath().getName() for f in files.listStatus(self._path()) if f.getPath().getName().endswith(".json"))

    def paths(self) -> dict[str, str]:
        """The folder of each table's version in force."""
        commits = self._commits()
        if not commits:
            return {}
        return json.loads(self.spark.read.text(self._path(commits[-1]).toString(), wholetext=True).first().value)

    def read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.paths()[table])

    def write(self, tables: dict[str, DataFrame]) -> None:
        """New versions of the given tables, all in force at once; other tables stay."""
        paths = {}
        for name, rows in tables.items():
            paths[name] = new_folder(self.spark, name, self.root)
            rows.write.parquet(paths[name])
        self.name(paths)

    def name(self, paths: dict[str, str]) -> None:
        """Put written folders in force.  Fails if another writer was faster, and changes nothing then."""
        commits = self._commits()
        before = self.paths()
        number = int(commits[-1].removesuffix(".json")) + 1 if commits else 1
        new = self._path(new_folder(self.spark, "new", "").strip("/"))
        context = self._fs.FileContext.getFileContext(new.toUri(), self.spark._jsc.hadoopConfiguration())
        out = new.getFileSystem(self.spark._jsc.hadoopConfiguration()).create(new)
        out.write(bytearray(json.dumps(before | paths).encode()))
        out.close()
        without_overwriting = self.spark.sparkContext._gateway.new_array(getattr(self._fs, "Options$Rename"), 0)
        context.rename(new, self._path(f"{number:012d}.json"), without_overwriting)
