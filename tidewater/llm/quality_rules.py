"""Reject documents of low quality by rules whose cutoffs are proven on labelled documents.

Each rule measures one fault, and a document's score is its worst fault.  The
cutoff of the score is chosen for each stratum (such as a language) among those
for which an exact binomial test shows that few good documents lie beyond it.
One score needs far fewer labels for that than a cutoff for each rule.  All
tests of a run together err with a small stated probability only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as w
from tidewater.llm.frames import documents, in_batches, packed, small_side, unpacked, widened, written
from tidewater.sources.tables import read_table

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: The measures, each with a value that ordinary prose seldom reaches.  They are
#: set beforehand: fitted to the labelled documents, these could prove nothing.
RULES = {"symbols": 0.1, "repeats": 0.3, "dup_lines": 0.3, "capitals": 0.3, "exclamations": 0.1}
MEASURES = "struct<" + ",".join([f"{c}:bigint" for c in COUNTS] + [f"{r}:double" for r in RULES]) + ">"
SYMBOLS = b"#*$%&|<>"
#: Possible cutoffs of the score, the strictest first: each a fifth above the one before.
CUTOFFS = [0.2 * 1.2 ** i for i in range(26)]


class Risk(NamedTuple):
    """How many good documents may be lost, and how sure that is."""

    #: Share of a stratum's good documents that may be rejected.
    false_rejections: float = 0.02
    #: Probability that any cutoff of the run breaks its share.
    error: float = 0.05
    #: Bad documents caught must outweigh good ones lost by this factor, both as shares.
    price: float = 5.0


def _count(data: np.ndarray, offsets: np.ndarray, values: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(values)] = True
    sums = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(table[data], out=sums[1:])
    return np.diff(sums[offsets])


def _repeated(found: w.Words, size: int = 3) -> np.ndarray:
    """Words of each text in a window of ``size`` words that the text holds twice or more."""
    n, texts = len(found.hashes), len(found.bounds) - 1
    if n < size:
        return np.zeros(texts, dtype=np.int64)
    text = np.repeat(np.arange(texts), np.diff(found.bounds))
    at = np.arange(n - size + 1)
    at = at[at + size <= found.bounds[text[at] + 1]]
    windows = w.mix(w.grams(found.hashes, size)[at] + w.numbers(texts, 5)[text[at]])
    _, inverse, count = np.unique(windows, return_inverse=True, return_counts=True)
    again = at[count[inverse] > 1]
    edges = np.zeros(n + 1, dtype=np.int64)
    edges[again] += 1
    edges[again + size] -= 1
    return np.bincount(text[np.cumsum(edges)[:-1] > 0], minlength=texts)


def _repeated_lines(text: str | None) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and lines with a word."""
    seen: set[str] = set()
    n = 0
    for line in (text or "").split("\n"):
        if line.strip(w.WHITE_SPACE.decode()):
            n += 1
            seen.add(line)
    return n - len(seen), n


def measures(texts: pa.Array) -> pa.StructArray:
    """Counts and rule measures of every text; null texts have no words."""
    data, offsets = w.raw(texts)
    found = w.words(texts, w.SPACED_WORDS, w.RAW_BYTES)
    n_words = np.diff(found.bounds)
    lines = np.array([_repeated_lines(t.as_py()) for t in texts], dtype=np.int64).reshape(-1, 2)
    inner = bytes(range(0x80, 0xC0))  # bytes inside a character
    chars = np.diff(offsets) - _count(data, offsets, inner + w.WHITE_SPACE)
    symbols, repeats = _count(data, offsets, SYMBOLS), _repeated(found)
    per = lambda x, of: x / np.maximum(of, 1)
    capitals = _count(data, offsets, bytes(range(65, 91)))
    columns = [n_words, chars, symbols, lines[:, 0], repeats,
               per(symbols, n_words), per(repeats, n_words), per(lines[:, 0], lines[:, 1]), per(capitals, chars), per(_count(data, offsets, b"!"), n_words)]
    kinds = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(RULES)
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*COUNTS, *RULES])


def measured(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` packed in ``row``, with their measures in ``m``."""
    frame, names = packed(docs), docs.columns

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            texts = batch.column(0).field(names.index(text))
            for a, b in w.slices(texts):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), measures(texts.slice(a, b - a))], ["row", "m"])

    return in_batches(frame, batches, widened(frame, m=MEASURES))


def at_most(k: int, n: int, p: float) -> float:
    """P(X <= k) of a binomial variable with n trials, for k below its mean; otherwise 1."""
    if k >= n * p:
        return 1.0
    term = total = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * math.log(p) + (n - k) * math.log1p(-p))
    for i in range(k, 0, -1):
        term *= i * (1 - p) / ((n - i + 1) * p)
        total += term
        if term < total * 1e-17:
            break
    return total


def best_cutoff(beyond_good: list[int], beyond_bad: list[int], n_good: int, n_bad: int, share: float, error: float, price: float) -> float | None:
    """The most useful proven cutoff, or None.

    Cutoffs are tested from the loosest to the strictest until one fails, so
    the sequence as a whole errs no more often than a single test.
    """
    best, chosen = 0.0, None
    for cutoff, good, bad in reversed(list(zip(CUTOFFS, beyond_good, beyond_bad))):
        if at_most(good, n_good, share) > error:
            break
        use = bad / max(n_bad, 1) - price * good / max(n_good, 1)
        if use > best:
            best, chosen = use, cutoff
    return chosen


def score() -> Column:
    """The largest of the measures ``m``, each as a multiple of its value in RULES."""
    return F.greatest(*[F.col("m")[rule] / usual for rule, usual in RULES.items()])


def cutoffs(labelled: DataFrame, risk: Risk) -> DataFrame:
    """(stratum, cutoff) from ``labelled``: stratum, good (boolean) and measures ``m``."""
    level = F.aggregate(F.array(*map(F.lit, CUTOFFS)), F.lit(0), lambda n, c: n + (F.col("score") > c).cast("int"))
    scores = labelled.select("stratum", "good", score().alias("score"))
    counts = written(scores.groupBy("stratum", level.alias("level"), "good").count(), "score-levels")
    tests = max(1, counts.select("stratum").distinct().count())

    def choose(levels: pd.DataFrame) -> pd.DataFrame:
        n = np.zeros((2, len(CUTOFFS) + 1), dtype=np.int64)
        np.add.at(n, (levels["good"].astype(int), levels["level"]), levels["count"])
        beyond = n[:, ::-1].cumsum(axis=1)[:, ::-1]
        cutoff = best_cutoff(beyond[1, 1:].tolist(), beyond[0, 1:].tolist(), int(beyond[1, 0]), int(beyond[0, 0]),
                             risk.false_rejections, risk.error / tests, risk.price)
        return levels[["stratum"]].head(1).assign(cutoff=cutoff).dropna(subset=["cutoff"])

    kind = labelled.schema["stratum"].dataType.simpleString()
    return counts.groupBy("stratum").applyInPandas(choose, f"stratum {kind}, cutoff double")


def judged(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", stratum: str = "lang", risk: Risk = Risk()) -> DataFrame:
    """``docs`` packed in ``row`` with measures ``m``, ``base_failed`` and ``kept``.

    ``labels`` has ``key`` and ``quality`` (1 good, 0 bad); all of them serve
    as the holdout.  A document fails at once with fewer than 50 words or
    with over half of them in repeated windows, and is rejected when it is
    beyond the proven cutoff of its stratum.  Too few labels prove nothing:
    then only the first test counts.  Null texts have no words, documents
    without a stratum form one, repeated labels count each.
    """
    known = small_side(labels.where(F.col(key).isNotNull() & F.col("quality").isNotNull()).select(F.col(key).alias("k"), (F.col("quality") == 1).alias("good")))
    sample = docs.select(F.col(key).alias("k"), F.col(stratum).alias("stratum"), F.col(text).alias("text")).join(known, "k").select("stratum", "good", "text")
    proven = cutoffs(measured(sample, "text").select("row.stratum", "row.good", "m"), risk)
    limits = written(proven, "score-cutoffs")
    frame = measured(docs, text).withColumn("s", F.col("row")[stratum])
    frame = frame.join(limits, F.col("s").eqNullSafe(F.col("stratum")), "left")
    failed = (F.col("m.n_words") < 50) | (100 * F.col("m.n_repeat_words") > 50 * F.col("m.n_words"))
    beyond = F.coalesce(score() > F.col("cutoff"), F.lit(False))
    return frame.select("row", "m", failed.alias("base_failed"), (~failed & ~beyond).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that no rule rejects."""
    return unpacked(judged(docs, labels, **options).where("kept"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    found = judged(documents(spark, tables_dir).select("doc_id", "text", "lang"), read_table(spark, tables_dir, "labels"))
    return found.select("row.doc_id", *[f"m.{c}" for c in COUNTS], "base_failed", "kept")
