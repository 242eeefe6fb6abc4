"""Score documents by how much better a target language model predicts them than a background one.

Both are bigram models over the same vocabulary with the same smoothing and
pruning; only the texts they count differ.  The frequent words and pairs are
sent to every worker, the others stay in tables that the texts are joined to,
so the models grow with the corpus.

The target is counted in two halves, and a text is scored by the half that it
is not part of.  So a text gains nothing from having been a target text itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as w
from tidewater.llm.frames import documents, packed, small_side, unpacked, widened, written
from tidewater.sources.tables import read_table

#: Times that a word or pair must occur in the corpus to be told from others.
MIN_COUNT = 8
#: Words, and pairs, that are sent to every worker at most.
MOST_ENTRIES = 2_000_000
#: Weight of the pair against the single word.
PAIR_WEIGHT = 0.6
#: Words that the background adds to what the target has counted.
PRIOR_WORDS = 1000
#: Keys, with what goes with them, that a task gathers before it sums them up.
GATHERED = 4_000_000
#: Counts in the background and in both halves of the target, and what is derived from them.
COUNTS = ("n", "n_even", "n_odd")
VALUES = ("background", "even", "odd")
#: What a pair's probability needs of its words: counts of the first, probabilities of the second.
OF_WORDS = (*[f"first_{c}" for c in COUNTS], *[f"second_{c}" for c in VALUES])


class Entries(NamedTuple):
    """Keys, sorted as signed numbers, with three values each: for the background and the halves of the target."""

    keys: np.ndarray
    values: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``keys`` are here, and the values of these."""
        if not len(self.keys):
            return np.zeros(len(keys), dtype=bool), self.values
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        known = self.keys[at] == keys
        return known, self.values[:, at[known]]


class Vocabulary(NamedTuple):
    """Counts of the frequent words, of all unknown words together, and of all words; ``size`` is the number of known words."""

    held: Entries
    unknown: np.ndarray
    total: np.ndarray
    size: int

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Places of the words in ``held`` from 1, and 0 for other words."""
        keys, hashes = self.held.keys, hashes.view(np.int64)
        if not len(keys):
            return np.zeros(len(hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return np.where(keys[at] == hashes, at + 1, 0)

    def held_counts(self, numbers: np.ndarray) -> np.ndarray:
        n = np.where(numbers > 0, 0, self.unknown)
        n[:, numbers > 0] = self.held.values[:, numbers[numbers > 0] - 1]
        return n

    def probabilities(self, n: np.ndarray) -> np.ndarray:
        """Of words with counts ``n``."""
        background = (n[0] + 1) / (self.total[0] + self.size + 1)
        return np.stack([background, *((n[i] + PRIOR_WORDS * background) / (self.total[i] + PRIOR_WORDS) for i in (1, 2))])

    def pair_keys(self, found: w.Words, own: Entries) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of neighbouring words of the same text, the place of the second, and the counts of all words.

        ``own`` has the known words that are not held.  The key of held and
        unknown words tells their numbers, other keys are negative hashes.
        """
        numbers = self.numbers(found.hashes)
        n = self.held_counts(numbers)
        second = np.ones(len(numbers), dtype=bool)
        second[found.bounds[:-1][found.bounds[:-1] < len(numbers)]] = False
        at = np.flatnonzero(second)
        keys = numbers[at - 1] * (len(self.held.keys) + 1) + numbers[at]
        if len(own.keys):
            rare, n[:, rare] = own.find(found.hashes.view(np.int64))
            ids = np.where(rare, found.hashes, numbers.view(np.uint64))
            a, b = w.numbers(2, 31)
            hashed = w.mix(w.mix(ids[at - 1] * a) + ids[at] * b) | np.uint64(1 << 63)
            keys = np.where(rare[at - 1] | rare[at], hashed.view(np.int64), keys)
        return keys, at, n


class Model(NamedTuple):
    """The vocabulary, and what each known pair adds to the log-probability of its second word.

    ``rare_words`` (key and COUNTS) and ``rare_pairs`` (key and VALUES) are the
    tables of what is not held, None if everything is.
    """

    vocabulary: Vocabulary
    pairs: Entries
    rare_words: DataFrame | None
    rare_pairs: DataFrame | None


def own_entries(own: pa.Array) -> Entries:
    """The rare known words of some texts."""
    found = own.flatten()
    keys, at = np.unique(found.field("key").to_numpy(zero_copy_only=False).astype(np.int64), return_index=True)
    return Entries(keys, np.stack([found.field(c).to_numpy(zero_copy_only=False)[at] for c in COUNTS]).astype(float))


def odd(text: str) -> Column:
    """Whether a text belongs to the odd half; equal texts are in the same half."""
    return F.coalesce(F.xxhash64(text) % 2 != 0, F.lit(False))


def counts(docs: DataFrame, entries: Callable[[w.Words, pa.Array], tuple[np.ndarray, np.ndarray, list[np.ndarray]]], also: tuple[str, ...] = ()) -> DataFrame:
    """``key`` and COUNTS over all of ``docs`` (text, half, own); tasks sum up what they read first.

    ``half`` is 1 for texts of the even half of the target, 2 for the odd half and 0 for others.
    ``entries`` gives keys, the places of their words and the columns ``also``, which equal keys share.
    """

    def summed(gathered: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        keys, halves, *further = map(np.concatenate, zip(*gathered))
        found, first, at = np.unique(keys, return_index=True, return_inverse=True)
        n = [np.bincount(places, minlength=len(found)) for places in (at, at[halves == 1], at[halves == 2])]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (found, *n, *[f[first] for f in further])], ["key", *COUNTS, *also])

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size = [], 0
        for batch in source:
            half = batch.column(1).to_numpy()
            for a, b in w.slices(batch.column(0)):
                found = w.words(batch.column(0).slice(a, b - a), w.PLAIN_WORDS)
                keys, at, further = entries(found, batch.column(2).slice(a, b - a))
                gathered.append((keys, np.repeat(half[a:b], np.diff(found.bounds))[at], *further))
                size += len(keys) * (1 + len(further))
                if size >= GATHERED:
                    yield summed(gathered)
                    gathered, size = [], 0
        if size:
            yield summed(gathered)

    parts = docs.mapInArrow(batches, ", ".join(["key bigint", *[f"{c} bigint" for c in COUNTS], *[f"{c} double" for c in also]]))
    return parts.groupBy("key").agg(*[F.sum(c).alias(c) for c in COUNTS], *[F.max(c).alias(c) for c in also])


def split(known: DataFrame, total: float, values: tuple[str, ...]) -> tuple[Entries, DataFrame | None]:
    """The frequent entries of ``known`` (key, n and ``values``), and the table of the others if there are any.

    At most MOST_ENTRIES entries can each have a MOST_ENTRIES-th of ``total``.
    """
    rare = None
    if known.count() > MOST_ENTRIES:
        least = -(-int(total) // MOST_ENTRIES)
        known, rare = known.where(F.col("n") >= least), known.where(F.col("n") < least)
    table = known.select("key", *values).toArrow()
    keys = table["key"].to_numpy()
    order = np.argsort(keys)
    return Entries(keys[order], np.stack([table[c].to_numpy() for c in values])[:, order].astype(float)), rare


def with_own_words(frame: DataFrame, held: Entries, rare: DataFrame | None) -> DataFrame:
    """``frame`` with ``own``: the words of ``text`` that ``rare`` knows, with their counts."""
    none = F.array().cast("array<struct<key:bigint,n:bigint,n_even:bigint,n_odd:bigint>>")
    if rare is None:
        return frame.withColumn("own", none)
    sent = frame.sparkSession.sparkContext.broadcast(held.keys)

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for a, b in w.slices(batch.column(1)):
                found = w.words(batch.column(1).slice(a, b - a), w.PLAIN_WORDS)
                hashes = found.hashes.view(np.int64)
                other = ~Entries(sent.value, np.zeros((len(COUNTS), len(sent.value)))).find(hashes)[0]
                text = np.repeat(np.arange(a, b), np.diff(found.bounds))[other]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), pa.array(hashes[other])], ["version", "key"])

    asked = frame.select(F.xxhash64("text").alias("version"), "text").mapInArrow(batches, "version bigint, key bigint").distinct()
    own = asked.join(rare, "key").groupBy("version").agg(F.collect_list(F.struct("key", *COUNTS)).alias("own"))
    joined = frame.join(own, F.xxhash64("text") == F.col("version"), "left")
    return joined.select(*frame.columns, F.coalesce("own", none).alias("own"))


def train(docs: DataFrame) -> Model:
    """Both models from ``docs``: text and target (boolean); the background counts every text."""
    docs = docs.select("text", F.when(F.col("target"), F.when(odd("text"), 2).otherwise(1)).otherwise(0).cast("tinyint").alias("half"))
    every = lambda found, _: (found.hashes.view(np.int64), np.arange(len(found.hashes)), [])
    singles = written(counts(with_own_words(docs, None, None), every), "word-counts")
    often = F.col("n") >= MIN_COUNT
    *sums, size = singles.agg(*map(F.sum, COUNTS), *[F.sum(F.when(often, F.col(c))) for c in COUNTS], F.count_if(often)).first()
    total, known = np.array([x or 0 for x in sums], dtype=float).reshape(2, len(COUNTS), 1)
    held, rare_words = split(singles.where(often).select("key", *COUNTS), total[0, 0], COUNTS)
    vocabulary = Vocabulary(held, total - known, total, size)
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    # Held words are known from the key, so only rare ones need the further columns.
    also = OF_WORDS if rare_words is not None else ()

    def pairs(found: w.Words, own: pa.Array) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        keys, at, n = sent.value.pair_keys(found, own_entries(own))
        return keys, at, [*n[:, at - 1], *sent.value.probabilities(n[:, at])] if also else []

    def added(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            keys, n, n_even, n_odd, *of_words = (c.to_numpy() for c in batch.columns)
            if not also:
                first, second = np.divmod(keys, len(sent.value.held.keys) + 1)
                of_words = [*sent.value.held_counts(first), *sent.value.probabilities(sent.value.held_counts(second))]
            more = np.log1p(PAIR_WEIGHT / (1 - PAIR_WEIGHT) * np.stack([n, n_even, n_odd]) / np.maximum(of_words[:3], 1) / of_words[3:])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, more)], ["key", "n", *VALUES])

    counted = counts(with_own_words(docs, held, rare_words), pairs, also).where(often)
    both = written(counted.mapInArrow(added, ", ".join(["key bigint, n bigint", *[f"{c} double" for c in VALUES]])), "word-pairs")
    held_pairs, rare_pairs = split(both, total[0, 0], VALUES)
    return Model(vocabulary, held_pairs, rare_words, rare_pairs)


def losses(texts: pa.Array, of_odd: np.ndarray, own: pa.Array, vocabulary: Vocabulary, pairs: Entries) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words of each text, its loss under background and target, and the keys of its pairs that are not in ``pairs``.

    ``of_odd`` tells the texts of the odd half: their target is the even half, that of others the odd one.
    """
    found = w.words(texts, w.PLAIN_WORDS)
    n = np.diff(found.bounds)
    keys, at, counted = vocabulary.pair_keys(found, own_entries(own))
    text = np.repeat(np.arange(len(n)), n)
    unseen = lambda values, places: np.stack([values[0], np.where(of_odd[text[places]], values[1], values[2])])
    logs = np.log(unseen(vocabulary.probabilities(counted), slice(None)))
    logs[:, at] += np.log(1 - PAIR_WEIGHT)
    known, added = pairs.find(keys)
    logs[:, at[known]] += unseen(added, at[known])
    ends = np.searchsorted(text[at[~known]], np.arange(len(n) + 1))
    return n, -np.stack([np.bincount(text, weights=x, minlength=len(n)) for x in logs]), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[~known]))


def scored(frame: DataFrame, model: Model) -> DataFrame:
    """``row`` of ``frame`` (row, text) with n_words, background and target (losses per word)."""
    sent = frame.sparkSession.sparkContext.broadcast((model.vocabulary, model.pairs))
    everything = model.rare_pairs is None

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for a, b in w.slices(batch.column(1)):
                of_odd = batch.column(2).slice(a, b - a)
                n, (background, target), others = losses(batch.column(1).slice(a, b - a), of_odd.to_numpy(zero_copy_only=False), batch.column(3).slice(a, b - a), *sent.value)
                others = pa.nulls(b - a, others.type) if everything else others
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(n, pa.int64()), pa.array(background), pa.array(target), of_odd, others],
                                                 ["row", "n_words", "background", "target", "odd", "others"])

    schema = widened(frame.select("row"), n_words="bigint", background="double", target="double", odd="boolean", others="array<bigint>")
    found = with_own_words(frame.select("row", "text", odd("text").alias("odd")), model.vocabulary.held, model.rare_words).mapInArrow(batches, schema)
    if not everything:
        found = written(found.withColumn("id", F.monotonically_increasing_id()), "text-losses")
        # A pair that is not held is rare in the corpus, so no key has many rows.
        rare = model.rare_pairs.select("key", F.col("background").alias("b"), F.struct("even", "odd").alias("halves"))
        target = F.when(F.col("odd"), F.col("halves.even")).otherwise(F.col("halves.odd"))
        added = (found.select("id", "odd", F.explode("others").alias("key")).join(rare, "key")
                 .groupBy("id").agg(F.sum("b").alias("b"), F.sum(target).alias("t")))
        found = found.join(added, "id", "left").withColumns({
            "background": F.col("background") - F.coalesce("b", F.lit(0.0)), "target": F.col("target") - F.coalesce("t", F.lit(0.0))})
    per_word = lambda loss: F.when(F.col("n_words") > 0, F.col(loss) / F.col("n_words"))
    return found.select("row", "n_words", per_word("background").alias("background"), per_word("target").alias("target"))


def _with_losses(frame: DataFrame) -> DataFrame:
    return unpacked(frame, n_words=F.col("n_words"), background_loss=F.col("background"), target_loss=F.col("target"),
                    difference=F.col("target") - F.col("background"))


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``background_loss``, ``target_loss`` and ``difference`` (target less background).

    The lower the difference, the closer a text is to the target.  Losses are
    in nats per word; texts that are null or without words have null losses.
    Repeated rows stay, columns of these names are replaced.
    """
    return _with_losses(scored(packed(docs).withColumn("text", F.col("row")[text]), model))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's losses; documents labelled good and not toxic are the target."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    good = read_table(spark, tables_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id", F.lit(True).alias("good")).distinct()
    marked = docs.join(small_side(good), "doc_id", "left").select("text", F.coalesce("good", F.lit(False)).alias("target"))
    return _with_losses(scored(docs.select(F.struct("doc_id").alias("row"), "text"), train(marked)))
