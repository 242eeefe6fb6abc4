"""Drop lines that many documents share, such as menus, footers and notices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import documents, packed, unpacked, written

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all else as it is."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _digests(line: Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes, together the identity of a line."""
    return F.xxhash64(line), F.xxhash64(F.lit("line"), line)


def drop_shared_lines(docs: DataFrame, text: str = "text", key: str = "doc_id",
                      min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` without the lines that at least ``min_docs`` documents hold.

    Lines are compared without white space at their ends and with A-Z
    lower-cased; those shorter than ``min_chars`` always stay.  A shared line
    stays in the document with the largest ``key`` that holds it.  ``text``
    becomes the lines left, joined by line feeds; ``n_lines`` (before) and
    ``n_dropped`` are added and replace columns of those names.

    A null or empty text is one empty line.  Rows that repeat a key are one
    document when documents are counted, yet each keeps its own text.  Rows
    without a key count for nothing and lose every shared line.
    """
    frame = packed(docs)
    body = F.coalesce(F.col("row")[text], F.lit(""))
    h1, h2 = _digests(F.col("line"))
    lines = (
        frame.select(F.col("row")[key].alias("key"), F.xxhash64(body).alias("version"),
                     F.posexplode(F.split(folded(body), "\n")).alias("position", "line"))
        .withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
        .where(F.char_length("line") >= min_chars)
        .select("key", "version", "position", h1.alias("h1"), h2.alias("h2")))
    # Written, so that the join knows the size: broadcast while small, otherwise shuffled with frequent lines split.
    shared = written(lines.groupBy("h1", "h2").agg(F.count_distinct("key").alias("docs"), F.max("key").alias("keeper"))
                     .where(F.col("docs") >= min_docs).select("h1", "h2", "keeper"), "shared-lines")
    dropped = (lines.join(shared, ["h1", "h2"]).where(~F.col("key").eqNullSafe(F.col("keeper")))
               .groupBy("key", "version").agg(F.array_sort(F.collect_set("position")).alias("dropped")))
    frame = frame.withColumns({"key": F.col("row")[key], "version": F.xxhash64(body)}).alias("a")
    joined = frame.join(dropped.alias("b"), F.col("a.key").eqNullSafe(F.col("b.key")) & (F.col("a.version") == F.col("b.version")), "left")
    joined = joined.select("row", "dropped", F.split(body, "\n").alias("lines"))
    n = F.size("lines")
    # The runs of lines between the dropped positions, one after another.
    runs = F.transform(
        F.arrays_zip(F.concat(F.array(F.lit(-1)), "dropped").alias("after"), F.concat("dropped", F.array(n)).alias("before")),
        lambda gap: F.slice("lines", gap["after"] + 2, gap["before"] - gap["after"] - 1))
    return unpacked(
        joined, **{text: F.when(F.col("dropped").isNull(), body).otherwise(F.array_join(F.flatten(runs), "\n"))},
        n_lines=n.cast("long"), n_dropped=F.coalesce(F.size(F.col("dropped")), F.lit(0)).cast("long"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and the digest of the text left, for every document."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
