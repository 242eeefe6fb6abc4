"""Draw documents that resemble a target collection, by the words they use.

Features are runs of words, counted in buckets by the CRC-32 of their UTF-8
bytes.  A bucket gains by being more frequent in the target than in the corpus,
and a document weighs the mean gain of its features; adding a fixed random
number to each weight and taking the highest makes the choice a random draw
without replacement.

The CRC of frequent words and runs is looked up: their states are sent to every
worker.  All others, the long tail, are computed from their bytes, a run of
words by going on from the state of its beginning.  Either way a feature gets
its true bucket, so the choice of frequent ones changes nothing but the cost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidewater.llm import words as w
from tidewater.llm.frames import Latest, documents
from tidewater.sources.tables import read_table

#: Frequent words and runs whose states are sent to workers, 12 bytes each.
FREQUENT = 200_000
#: Features gathered before the repeated ones among them are told, and how often those occur.
GATHERED, REPEATED = 1_000_000, 8


class Features:
    """Runs of up to ``longest`` words of some texts, with A-Z as a-z."""

    def __init__(self, texts: pa.Array, longest: int):
        self.data = w.raw(texts)[0]
        self.words = w.words(texts, w.PLAIN_WORDS, w.FOLDED_BYTES)
        self.sizes = np.diff(self.words.bounds)
        #: For each length, the word at which each run starts and a hash of the run.
        self.runs = []
        left = np.repeat(self.words.bounds[1:], self.sizes) - np.arange(len(self.words.hashes))
        for n in range(1, longest + 1):
            hashes = self.words.hashes if n == 1 else w.grams(self.words.hashes, n)
            starts = np.flatnonzero(left >= n)
            self.runs.append((starts, hashes[starts]))

    def word(self, i: int) -> bytes:
        return self.data[self.words.starts[i]:self.words.ends[i]].tobytes().lower()

    def frequent(self, least: int) -> Iterator[tuple[int, int, int]]:
        """(hash, CRC, count) of the features that occur at least ``least`` times."""
        for n, (starts, hashes) in enumerate(self.runs, 1):
            found, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            for i in np.flatnonzero(counts >= least):
                run = b" ".join(map(self.word, range(starts[first[i]], starts[first[i]] + n)))
                yield int(found[i].view(np.int64)), crc32(run), int(counts[i])

    def states(self, known: np.ndarray, known_states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The CRC of every feature, text by text, and how many each text has."""
        before = np.zeros(len(self.words.hashes), dtype=np.uint32)
        every, owners = [], []
        for n, (starts, hashes) in enumerate(self.runs, 1):
            at = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            seen = known[at] == hashes if len(known) else np.zeros(len(hashes), dtype=bool)
            out = np.zeros(len(hashes), dtype=np.uint32)
            out[seen] = known_states[at[seen]]
            tail, first, which = np.unique(hashes[~seen], return_index=True, return_inverse=True)
            ends = starts[~seen][first].tolist()
            direct = [crc32(self.word(i)) if n == 1 else crc32(b" " + self.word(i + n - 1), int(before[i])) for i in ends]
            out[~seen] = np.array(direct, dtype=np.uint32)[which]
            before[starts] = out
            every.append(out)
            owners.append(np.searchsorted(self.words.bounds, starts, side="right"))
        sizes = sum(np.maximum(self.sizes - n, 0) for n in range(len(self.runs)))
        if len(every) == 1:
            return every[0], sizes
        return np.concatenate(every)[np.argsort(np.concatenate(owners), kind="stable")], sizes


def frequent_states(docs: DataFrame, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the most frequent features of ``docs`` (text), and their CRCs."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for a, b in w.slices(batch.column(0), GATHERED * 6):
                rows = [*Features(batch.column(0).slice(a, b - a), longest).frequent(REPEATED)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["feature", "crc", "n"])

    told = docs.mapInArrow(batches, "feature bigint, crc bigint, n bigint").groupBy("feature", "crc").agg(F.sum("n").alias("n"))
    top = told.orderBy(F.desc("n"), "feature").limit(FREQUENT).select("feature", "crc").toArrow()
    known = top["feature"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    return known[order], top["crc"].to_numpy().astype(np.uint32)[order]


def in_buckets(docs: DataFrame, known: tuple[np.ndarray, np.ndarray], longest: int, buckets: int) -> DataFrame:
    """(key, n_words, n_features, found) for ``docs`` (key, text); ``found`` packs the bucket of every feature."""
    kind = docs.schema["key"].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(known)
    names = ["key", "n_words", "n_features", "found"]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for a, b in w.slices(batch.column(1)):
                own = Features(batch.column(1).slice(a, b - a), longest)
                states, sizes = own.states(*sent.value)
                found = (states % buckets).astype(np.uint32 if buckets > 1 << 16 else np.uint16)
                ends = np.cumsum(sizes)
                packed = [found[e - n:e].tobytes() for e, n in zip(ends.tolist(), sizes.tolist())]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(own.sizes), pa.array(sizes), pa.array(packed, pa.binary())], names)

    return docs.mapInArrow(batches, f"key {kind}, n_words bigint, n_features bigint, found binary")


def unpacked_buckets(found: pa.Array, buckets: int) -> np.ndarray:
    """The buckets of all features in ``found``, one text after another."""
    return np.frombuffer(w.raw(found)[0].tobytes(), dtype=np.uint32 if buckets > 1 << 16 else np.uint16)


def totals(placed: DataFrame, buckets: int) -> np.ndarray:
    """How many features each bucket holds."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, dtype=np.int64)
        for batch in source:
            sums += np.bincount(unpacked_buckets(batch.column(0), buckets), minlength=buckets)
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(sums[held])], ["bucket", "n"])

    out = np.zeros(buckets, dtype=np.int64)
    for r in placed.select("found").mapInArrow(batches, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """For each bucket 1000 times the logarithm of its share in the target over that in the corpus, rounded down."""
    wide, narrow = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * wide / ((s + 1.0) * narrow))) for s, t in zip(corpus.tolist(), target.tolist())])


def weighted(placed: DataFrame, gain: np.ndarray) -> DataFrame:
    """(key, n_words, n_features, weight): the mean gain of each document's features, rounded down; 0 without any."""
    kind = placed.schema["key"].dataType.simpleString()

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            sizes = batch.column(2).to_numpy()
            sums = np.concatenate([[0], np.cumsum(gain[unpacked_buckets(batch.column(3), len(gain))])])
            ends = np.cumsum(sizes)
            weight = (sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(weight)], ["key", "n_words", "n_features", "weight"])

    return placed.mapInArrow(batches, f"key {kind}, n_words bigint, n_features bigint, weight bigint")


def draw_like(docs: DataFrame, target: DataFrame, percent: int, seed: int, longest: int = 2, buckets: int = 10_000,
              least_words: int = 20, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    Features are runs of up to ``longest`` words of letters and digits, A-Z as
    a-z.  Of the rows with at least ``least_words`` words, ``percent`` in 100
    are drawn, those with the highest scores; ``rank`` counts them from 1 and is
    null for all others.  Equal scores go by the smaller key.  ``seed`` and the
    key alone decide the random part of a score.

    A null or empty text has no features and weighs 0.  Rows without a key have
    no score and are not drawn; repeated rows are drawn one by one.  Other
    columns are left out, and of ``target`` only ``text`` is read.
    """
    spark, step = docs.sparkSession, Latest("importance")
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    known = frequent_states(texts.select("text"), longest)
    wanted = totals(in_buckets(target.select(F.lit(0).alias("key"), F.col(text).alias("text")), known, longest, buckets), buckets)
    placed = step.written(in_buckets(texts, known, longest, buckets))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256), 1, 8), 16, 10).cast("double")
    chance = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = step.written(weighted(placed, gains(wanted, totals(placed, buckets))).withColumn("score", F.col("weight") + chance))

    fit = (F.col("n_words") >= least_words) & F.col("score").isNotNull()
    # Scores are whole numbers within some tens of thousands, however many documents there are.
    sizes = sorted(((r.score, r["count"]) for r in scored.where(fit).groupBy("score").count().collect()), reverse=True)
    wanted, above, tops = sum(n for _, n in sizes) * percent // 100, 0, []
    for score, n in sizes:
        if above < wanted:
            tops.append((score, above))
            above += n
    lowest = tops[-1][0] if tops else None
    high = fit & (F.col("score") >= lowest) if tops else F.lit(False)
    place = F.row_number().over(Window.partitionBy("score").orderBy("key", "n_features", "weight")) + F.col("above")
    drawn = scored.where(high).join(F.broadcast(spark.createDataFrame(tops, "score bigint, above bigint")), "score")
    drawn = drawn.withColumn("rank", place.cast("long")).withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    rest = scored.where(~F.coalesce(high, F.lit(False))).withColumn("rank", F.lit(None).cast("long"))
    names = [F.col("key").alias(key), "n_features", "weight", "score", "rank"]
    return drawn.select(*names).union(rest.select(*names))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its likeness to the benchmark's texts; a tenth is drawn by it."""
    return draw_like(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"), percent=10, seed=2024, longest=1)
