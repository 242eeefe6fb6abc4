"""Find documents that hold test passages, also with their parts in another order.

Greedy string tiling: runs of words that a document shares with a test item
are marked from the longest to the shortest, each word once, and the share of
the item's words so covered decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as w
from tidewater.llm.frames import documents, in_batches, packed, unpacked
from tidewater.sources.tables import read_table

MATCHES = "array<struct<item_id:bigint,coverage:double,first_word:int,last_word:int,n_tiles:int>>"
#: UTF-8 bytes of test items compared in one pass over the documents.
BLOCK_BYTES = 32 << 20


class Seeds(NamedTuple):
    """Runs of ``min_match`` words of the items, sorted by hash."""

    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray
    #: One flag for each value of a hash's low bits, to pass over most runs at once.
    flags: np.ndarray


class Items(NamedTuple):
    ids: list
    words: list[np.ndarray]
    #: Words of each item.
    lengths: np.ndarray
    #: Words that a common run needs.
    min_match: int
    seeds: Seeds


def prepared(ids: list, texts: list[str | None], min_match: int) -> list[Items]:
    """Test items ready to be compared; those with fewer words than ``min_match`` only as a whole."""
    found = w.words(pa.array(texts, pa.string()), w.PLAIN_WORDS)
    needed = np.minimum(np.diff(found.bounds), min_match)
    out = []
    for n in np.unique(needed[needed > 0]).tolist():
        chosen = np.flatnonzero(needed == n)
        own = [found.hashes[found.bounds[i]:found.bounds[i + 1]] for i in chosen]
        out.append(Items([ids[i] for i in chosen], own, np.array([len(x) for x in own]), n, _seeds(own, n)))
    return out


def _seeds(own: list[np.ndarray], n: int) -> Seeds:
    runs = [w.grams(x, n) for x in own]
    hashes = np.concatenate(runs)
    items = np.repeat(np.arange(len(runs)), [len(r) for r in runs])
    places = np.concatenate([np.arange(len(r)) for r in runs])
    order = np.argsort(hashes, kind="stable")
    flags = np.zeros(1 << 22, dtype=bool)
    flags[hashes & np.uint64(len(flags) - 1)] = True
    return Seeds(hashes[order], items[order], places[order], flags)


def _common(a: np.ndarray, b: np.ndarray, free_a: np.ndarray, free_b: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Where unmarked runs of ``n`` words of ``a`` and ``b`` are equal (Karp-Rabin: hashes first)."""
    if n > len(a) or n > len(b):
        return []
    whole = [np.flatnonzero(np.convolve(free, np.ones(n, dtype=int), "valid") == n) for free in (free_a, free_b)]
    known: dict[int, int] = {}
    for i, h in zip(whole[0].tolist(), w.grams(a, n)[whole[0]].tolist()):
        known.setdefault(h, i)
    return [(known[h], j) for j, h in zip(whole[1].tolist(), w.grams(b, n)[whole[1]].tolist())
            if h in known and np.array_equal(a[known[h]:known[h] + n], b[j:j + n])]


def tiles(item: np.ndarray, text: np.ndarray, min_match: int) -> list[tuple[int, int, int]]:
    """(place in item, place in text, words) of the marked runs, the longest first."""
    free_item, free_text = np.ones(len(item), dtype=bool), np.ones(len(text), dtype=bool)
    out, most = [], min(len(item), len(text))
    while most >= min_match and (matches := _common(item, text, free_item, free_text, min_match)):
        low, high = min_match, most
        while low < high:  # the longest common run: its parts are common too
            middle = (low + high + 1) // 2
            if longer := _common(item, text, free_item, free_text, middle):
                low, matches = middle, longer
            else:
                high = middle - 1
        for i, j in matches:
            if free_item[i:i + low].all() and free_text[j:j + low].all():
                free_item[i:i + low] = free_text[j:j + low] = False
                out.append((i, j, low))
        most = low
    return out


def matches(texts: pa.Array, items: Items, threshold: float) -> list[list[dict]]:
    """For each text the items that it covers to ``threshold`` at least."""
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    seeds, min_match = items.seeds, items.min_match
    for first, to in w.slices(texts):
        found = w.words(texts.slice(first, to - first), w.PLAIN_WORDS)
        if len(found.hashes) < min_match:
            continue
        runs = w.grams(found.hashes, min_match)
        at = np.flatnonzero(seeds.flags[runs & np.uint64(len(seeds.flags) - 1)])
        text = np.searchsorted(found.bounds, at, side="right") - 1
        at, text = at[inside := at + min_match <= found.bounds[text + 1]], text[inside]
        left, right = (np.searchsorted(seeds.hashes, runs[at], side=s) for s in ("left", "right"))
        count = right - left
        if not count.any():
            continue
        # One row for each pair of equal runs: the text, its word, the item, its word.
        text, at = np.repeat(text, count), np.repeat(at, count)
        pair = np.repeat(left - np.cumsum(count) + count, count) + np.arange(len(at))
        item, place = seeds.items[pair], seeds.places[pair]
        order = np.lexsort((place, item, text))
        text, at, item, place = text[order], at[order], item[order], place[order]
        edges = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0))
        ends = np.append(edges[1:], len(text))
        # Words of the item in any equal run: many items may share a phrase with a text, few of them enough words.
        touched = np.minimum(np.diff(place, append=0), min_match)
        touched[ends - 1] = min_match
        enough = np.add.reduceat(touched, edges) >= threshold * items.lengths[item[edges]]
        for a, b in zip(edges[enough], ends[enough]):
            own = items.words[item[a]]
            # The text's words that can match, with a gap where others stood between.
            near = np.unique((at[a:b, None] + np.arange(min_match)).ravel())
            gaps = np.flatnonzero(np.diff(near) > 1) + 1
            part = np.insert(found.hashes[near], gaps, np.uint64(0))
            where = np.insert(near, gaps, -1) - found.bounds[text[a]]
            marked = tiles(own, part, min_match)
            covered = sum(n for _, _, n in marked) / len(own)
            if covered >= threshold:
                out[first + text[a]].append({
                    "item_id": items.ids[item[a]], "coverage": covered, "first_word": int(min(where[j] for _, j, _ in marked)),
                    "last_word": int(max(where[j + n - 1] for _, j, n in marked)), "n_tiles": len(marked)})
    return out


def with_matches(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text",
                 min_match: int = 4, threshold: float = 0.6) -> DataFrame:
    """``docs`` with ``matches``: the test items of which a text covers ``threshold`` of the words.

    Words are letters and digits, A-Z as a-z, so punctuation and line breaks
    don't matter.  Only runs of ``min_match`` words count, each word once;
    items with fewer words must stand in the text as a whole.
    ``benchmark`` is compared in blocks of bounded size, each in one pass over
    the documents without a shuffle.  Null and empty texts match nothing, a
    column ``matches`` of ``docs`` is replaced, repeated rows stay.
    """
    items = benchmark.select(F.col(item_key).cast("long").alias("id"), F.col(item_text).alias("text")).where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    frame = packed(docs, matches=F.array().cast(MATCHES))
    names, schema = docs.columns, frame.schema
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        sent = docs.sparkSession.sparkContext.broadcast(prepared([r["id"] for r in rows], [r["text"] for r in rows], min_match))

        def batches(source: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in source:
                texts = batch.column(0).field(names.index(text))
                found = [matches(texts, of_length, threshold) for of_length in sent.value]
                if any(any(f) for f in found):
                    both = [sum(further, before) for before, *further in zip(batch.column(1).to_pylist(), *found)]
                    batch = pa.RecordBatch.from_arrays([batch.column(0), pa.array(both, batch.column(1).type)], ["row", "matches"])
                yield batch

        frame = in_batches(frame, batches, schema)
    return unpacked(frame, matches=F.col("matches"))


def without_test_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose texts match no test item."""
    # Numbered names can't clash with the column of matches.
    numbered = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    found = with_matches(numbered, benchmark, text=f"c{docs.columns.index(text)}", **options)
    return found.where(F.size("matches") == 0).drop("matches").toDF(*docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each document and test item that it covers."""
    found = with_matches(documents(spark, tables_dir).select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.inline("matches"))
