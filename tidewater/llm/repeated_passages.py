"""Remove passages that an earlier document already holds.

Texts are cut into units at the ends of sentences and lines; short ones go
with the next.  Between these ends the words themselves decide on further
cuts, so a copied passage has the same inner units whatever surrounds it.
Units with the same words get the same digest wherever they
stand, and the earliest one stays.  A passage is a run of neighbouring units
that all stand somewhere earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tidewater.llm import words as w
from tidewater.llm.frames import documents, packed, unpacked, widened, written

#: Words that a sentence or line needs to end a unit.
LONG = 5
#: A unit also ends after a word whose hash is the least among so many words on either side.
AROUND = 4
UNITS = "key {key}, version bigint, position int, start int, stop int, n_words int, d1 bigint, d2 bigint"
SPANS = "array<struct<start:int,stop:int,n_words:int,first_key:{key}>>"


def least_around(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each word's hash is the least among its neighbours in the same text; the first of equal ones is."""
    least = np.ones(len(hashes), dtype=bool)
    for d in range(1, AROUND + 1):
        other = text[d:] != text[:-d]
        least[d:] &= other | (hashes[d:] < hashes[:-d])
        least[:-d] &= other | (hashes[:-d] <= hashes[d:])
    return least


def units(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Text, position, first and last character, words and two digests of every unit with a word."""
    data, offsets = w.raw(texts)
    found = w.words(texts, w.PLAIN_WORDS)
    blank = np.isin(data, list(w.WHITE_SPACE))
    ends = np.isin(data, list(b".!?"))
    breaks = np.flatnonzero((data == 10) | (blank & np.concatenate([[False], ends[:-1]])))
    text = np.repeat(np.arange(len(texts)), np.diff(found.bounds))
    unit = np.searchsorted(breaks, found.starts)
    firsts = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(unit, prepend=-1) != 0))
    if not len(firsts):
        return (np.zeros(0, dtype=np.int64),) * 7
    long = np.diff(firsts, append=len(text)) >= LONG
    firsts = firsts[(np.diff(text[firsts], prepend=-1) != 0) | np.append(True, long[:-1])]
    inner = np.flatnonzero(least_around(found.hashes, text)) + 1
    after = np.searchsorted(firsts, inner, side="right")
    inner = inner[(inner - firsts[after - 1] > AROUND) & (np.append(firsts, len(text))[after] - inner > AROUND)]
    firsts = np.union1d(firsts, inner)
    lasts = np.append(firsts[1:], len(text)) - 1
    own = text[firsts]
    stops = np.where(np.isin(lasts + 1, inner), found.ends[lasts], np.append(breaks, len(data))[unit[lasts]])
    stops = np.minimum(stops, offsets[own + 1])
    chars = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
    base = chars[offsets[own]]
    position = np.arange(len(firsts)) - np.searchsorted(own, own)
    return (own, position, chars[found.starts[firsts]] - base, chars[stops] - base, lasts - firsts + 1,
            w.sequences(found.hashes, firsts, 21).view(np.int64), w.sequences(found.hashes, firsts, 22).view(np.int64))


def all_units(docs: DataFrame, text: str, key: str) -> DataFrame:
    """One row for each unit of each text."""
    frame = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for a, b in w.slices(batch.column(2)):
                own, *rest = units(batch.column(2).slice(a, b - a))
                ints = [pa.array(x, pa.int32()) for x in rest[:4]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(own + a)), batch.column(1).take(pa.array(own + a)), *ints, *map(pa.array, rest[4:])],
                    ["key", "version", "position", "start", "stop", "n_words", "d1", "d2"])

    return frame.mapInArrow(batches, UNITS.format(key=frame.schema["key"].dataType.simpleString()))


def passages(repeated: list[dict], min_words: int) -> list[dict]:
    """Runs of neighbouring repeated units with ``min_words`` words at least."""
    runs: list[dict] = []
    before = -2
    for u in sorted(repeated, key=lambda u: u["position"]):
        if u["position"] == before + 1:
            runs[-1]["stop"] = u["stop"]
            runs[-1]["n_words"] += u["n_words"]
        else:
            runs.append({k: u[k] for k in ("start", "stop", "n_words", "first_key")})
        before = u["position"]
    return [r for r in runs if r["n_words"] >= min_words]


def repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", min_words: int = 20) -> DataFrame:
    """The rows of ``docs`` with a repeated passage, the passages removed from ``text``.

    Adds ``removed``: start and stop in characters of the original text,
    words, and the ``key`` of the document that keeps the first unit.  The
    earliest occurrence is the one with the smallest key, then the first in
    its text; rows without a key come last.  Rows that repeat key and text
    are one document.  Null texts have no passages, a column ``removed`` is
    replaced.
    """
    found = all_units(docs, text, key)
    place = F.struct(F.isnull("key").alias("none"), "key", "version", "position")
    # Written, so that the join knows the size: broadcast while small, otherwise shuffled with frequent units split.
    firsts = written(found.groupBy("d1", "d2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                     .where(F.col("first") != F.col("last")).select("d1", "d2", "first"), "repeated-units")
    again = (found.join(firsts, ["d1", "d2"]).where(place != F.col("first"))
             .groupBy("key", "version")
             .agg(F.collect_set(F.struct("position", "start", "stop", "n_words", F.col("first.key").alias("first_key"))).alias("repeated"))
             .where(F.aggregate("repeated", F.lit(0), lambda n, u: n + u["n_words"]) >= min_words))
    frame = packed(docs)
    frame = frame.withColumns({"k": F.col("row")[key], "v": F.xxhash64(F.col("row")[text])})
    frame = frame.join(again, F.col("k").eqNullSafe(F.col("key")) & (F.col("v") == F.col("version"))).select("row", "repeated")
    names = docs.columns

    def cut(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            rows, texts, spans = [], [], []
            for i, (value, repeated) in enumerate(zip(batch.column(0).field(names.index(text)), batch.column(1))):
                removed = passages(repeated.as_py(), min_words)
                if removed:
                    old = value.as_py()
                    edges = [0, *[e for r in removed for e in (r["start"], r["stop"])], len(old)]
                    rows.append(i)
                    texts.append("".join(old[a:b] for a, b in zip(edges[::2], edges[1::2])))
                    spans.append(removed)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(texts, pa.string()), pa.array(spans, span_type)], ["row", "kept", "removed"])

    key_type = docs.schema[key].dataType.simpleString()
    schema = widened(packed(docs), kept="string", removed=SPANS.format(key=key_type))
    span_type = to_arrow_type(schema["removed"].dataType)
    return unpacked(frame.mapInArrow(cut, schema), **{text: F.col("kept"), "removed": F.col("removed")})


def documents_with_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that repeat passages of earlier ones: the passages and the text without them."""
    return repeated_passages(documents(spark, tables_dir).select("doc_id", "text"))
