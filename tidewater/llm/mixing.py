"""Mix sources to target weights, with shares that change during training.

Each source has a weight, which sets how many words the mix takes of it, and a
schedule, which says when.  The integral of the schedule is the source's demand
up to each moment of training.  Its documents stand in a fixed random order,
repeated while the demand lasts, and each copy is placed at the moment when the
demand reaches it.  Sorted by these positions, all sources make up the mix.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm import words as w
from tidewater.llm.frames import documents, small_side, written

#: Sources that a mix may have; their sizes and schedules are held by the driver.
MOST_SOURCES = 100_000
#: Parts of a source's random order; documents are placed within each part on its own.
PARTS = 4096
#: (time from 0 to 1, weight) of a schedule that never changes.
EVEN = ((0.0, 1.0), (1.0, 1.0))

Schedule = tuple[tuple[float, float], ...]


def word_counts(texts: pa.Array) -> np.ndarray:
    """Runs without white space in each text; null texts have none."""
    data, offsets = w.raw(texts)
    first = w.SPACED_WORDS[data]
    inside = first.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    first[edges] = inside[edges]
    return np.diff(np.concatenate([[0], np.cumsum(first)])[offsets])


def sized(docs: DataFrame) -> DataFrame:
    """``docs`` (key, source, draw, text) with the number of words instead of the text."""
    schema = docs.drop("text").withColumn("size", F.lit(0).cast("long")).schema

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for a, b in w.slices(batch.column(3)):
                yield pa.RecordBatch.from_arrays([*(c.slice(a, b - a) for c in batch.columns[:3]), pa.array(word_counts(batch.column(3).slice(a, b - a)))], schema.names)

    return docs.mapInArrow(batches, schema)


def shares(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], percent: int, repeats: int) -> dict[str | None, Fraction]:
    """Words to take of each source: ``percent`` of all, by weight, at most ``repeats`` times a source's own.

    What a source can't give goes to the others by their weights.
    """
    left, open_sources, out = Fraction(percent * sum(sizes.values()), 100), {s: Fraction(weights.get(s, 1)) for s in sizes}, {}
    # In this order each full source only raises what the later ones get.
    for s in sorted(sizes, key=lambda s: Fraction(sizes[s]) / open_sources[s] if open_sources[s] else 0):
        weight = sum(open_sources.values())
        own = open_sources.pop(s)
        out[s] = min(left * own / weight if weight else Fraction(0), Fraction(repeats * sizes[s]))
        left -= out[s]
    return out


def segments(schedule: Schedule) -> list[tuple[float, float, float, float]]:
    """(demand before, start, weight, slope) of each straight piece, for a total demand of 1."""
    total = sum((b - a) * (x + y) / 2 for (a, x), (b, y) in zip(schedule, schedule[1:]))
    out, before = [], 0.0
    for (a, x), (b, y) in zip(schedule, schedule[1:]):
        if b > a and x + y > 0:
            out.append((before, a, x / total, (y - x) / (b - a) / total))
            before += (b - a) * (x + y) / 2 / total
    return out


def moment(demand: Column, pieces: Column) -> Column:
    """When a demand (a part of 1) is reached: the inverse of the integral over ``pieces``."""
    piece = F.try_element_at(F.filter(pieces, lambda p: p["before"] <= demand), F.lit(-1))
    more = demand - piece["before"]
    root = F.sqrt(F.greatest(piece["weight"] * piece["weight"] + 2 * piece["slope"] * more, F.lit(0.0)))
    return F.least(piece["start"] + F.coalesce(F.try_divide(2 * more, piece["weight"] + root), F.lit(0.0)), F.lit(1.0))


def mix(docs: DataFrame, weights: Mapping[str | None, float], schedules: Mapping[str | None, Schedule] | None = None,
        percent: int = 100, repeats: int = 3, text: str = "text", key: str = "doc_id", source: str = "source") -> DataFrame:
    """``key``, ``source``, ``size``, ``source_size``, ``target``, ``taken`` and ``copies`` of every row of ``docs``.

    Sizes are words, runs without white space.  The mix takes ``percent`` of all
    words in 100, divided by ``weights`` (1 where none is given), but no source
    more than ``repeats`` times; ``target`` is what it takes of the row's source
    and ``taken`` of the row itself.  ``copies`` holds the ``position`` in
    training, from 0 to 1, and ``n_words`` of each copy.  The last copy of a
    source ends where its target is met, so sources meet theirs to the word.

    A null or empty text has size 0 and no copies.  A null source is a source
    of its own.  Rows without a key and repeated rows each count.  The order
    within a source follows from key and text alone, so reruns agree.  Other
    columns are left out.
    """
    spark = docs.sparkSession
    rows = written(sized(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), F.xxhash64(key, text).alias("draw"), F.col(text).alias("text"))), "sizes")
    found = rows.groupBy("source").agg(F.sum("size").alias("size")).limit(MOST_SOURCES + 1).collect()
    if len(found) > MOST_SOURCES:
        raise ValueError(f"a mix may have {MOST_SOURCES:,} sources; group small ones first")
    sizes = {r.source: r["size"] for r in found}
    targets = shares(sizes, weights, percent, repeats)
    told = [(s, i, sizes[s], float(t), int(t), segments((schedules or {}).get(s, EVEN))) for i, (s, t) in enumerate(targets.items())]
    told = spark.createDataFrame(told, "of string, number int, source_size long, target double, demand long, pieces array<struct<before: double, start: double, weight: double, slope: double>>")
    rows = rows.join(F.broadcast(told), rows.source.eqNullSafe(told.of)).withColumn("part", F.shiftrightunsigned("draw", 52))
    # Words before each part of a source's order, then before each document of the part.
    so_far = lambda *order: Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("number", "part").agg(F.sum("size").alias("words"))
    parts = parts.select("number", "part", F.coalesce(F.sum("words").over(so_far("part").partitionBy("number")), F.lit(0)).alias("before"))
    start = F.col("before") + F.coalesce(F.sum("size").over(so_far("draw", "key", "size").partitionBy("number", "part")), F.lit(0))
    placed = rows.join(small_side(parts), ["number", "part"]).withColumn("start", start)

    def copy(turn: Column) -> Column:
        first = F.col("start") + turn * F.col("source_size")
        n = F.greatest(F.least("size", F.col("demand") - first), F.lit(0))
        return F.struct(moment(F.try_divide(first.cast("double"), F.col("target")), F.col("pieces")).alias("position"), n.alias("n_words"))

    copies = F.filter(F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), copy), lambda c: c["n_words"] > 0)
    taken = F.aggregate("copies", F.lit(0).cast("long"), lambda n, c: n + c["n_words"])
    return placed.withColumn("copies", copies).select(
        F.col("key").alias(key), F.col("source").alias(source), "size", "source_size", "target", taken.alias("taken"), "copies")


def training_order(mixed: DataFrame) -> DataFrame:
    """One row for each copy of ``mixed`` with its position and words, sorted by position."""
    rows = mixed.select(*[c for c in mixed.columns if c != "copies"], F.inline("copies"))
    return rows.orderBy("position")


def weights_in_turn(docs: DataFrame, turn: tuple[int, ...] = (1, 2, 3), source: str = "source") -> dict[str | None, int]:
    """``turn``, repeated, for the sources by name; a null source comes last."""
    names = [r[0] for r in docs.select(source).distinct().limit(MOST_SOURCES + 1).collect()]
    names.sort(key=lambda s: (s is None, s or ""))
    return {s: turn[i % len(turn)] for i, s in enumerate(names)}


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix takes of every document, sorted by where each comes first.

    Sources that weigh much gain during training, and those that weigh little fade.
    """
    docs = documents(spark, tables_dir)
    weights = weights_in_turn(docs)
    schedules = {s: {1: ((0.0, 1.5), (1.0, 0.5)), 3: ((0.0, 0.5), (1.0, 1.5))}.get(n, EVEN) for s, n in weights.items()}
    mixed = mix(docs, weights, schedules).withColumn("position", F.get("copies.position", F.lit(0)))
    return mixed.orderBy(F.asc_nulls_last("position"), "doc_id").select("doc_id", "size", "source_size", "target", "taken", "position")
