"""Token counts that follow edits without encoding whole texts again.

Each document keeps a segment tree over runs of its pre-tokens: every node
holds the characters and tokens below it.  An edit is located by descending
the tree, only the touched runs and a few characters of context before them
are encoded again, and the sums on the way to the root are renewed.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.frames import packed, unpacked, widened

#: How byte-level BPE vocabularies of this family split texts before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pre-tokens below one leaf of a new tree.
LEAF = 64
#: Characters after a boundary that can decide whether it is one.
CONTEXT = 3
#: Pre-tokens that a worker remembers before it starts afresh.
REMEMBERED = 400_000

TREE = "struct<chars:binary,tokens:binary>"


class Tree(NamedTuple):
    """Sums of characters and tokens; node 1 is the root, the last half are the leaves."""

    chars: np.ndarray
    tokens: np.ndarray


class Counter:
    """Counts the tokens of pre-tokens with the vocabulary in ``path``, a file of ranks."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(PATTERN)
        self.known: dict[str, int] = {}

    def count(self, pre_token: str) -> int:
        n = self.known.get(pre_token)
        if n is None:
            n = len(self.encoding.encode_ordinary(pre_token))
            if len(pre_token) <= 64:
                if len(self.known) >= REMEMBERED:
                    self.known = {}
                self.known[pre_token] = n
        return n

    def runs(self, text: str) -> tuple[list[int], list[int]]:
        """Characters and tokens of each run of ``LEAF`` pre-tokens."""
        parts = self.split.findall(text)
        known, count = self.known.get, self.count
        tokens = [known(p) or count(p) for p in parts]
        starts = range(0, len(parts), LEAF)
        return ([sum(map(len, parts[i:i + LEAF])) for i in starts], [sum(tokens[i:i + LEAF]) for i in starts])


def sums(leaves: list[int]) -> np.ndarray:
    size = 1 << max(0, len(leaves) - 1).bit_length()
    tree = np.zeros(2 * size, dtype=np.int64)
    tree[size:size + len(leaves)] = leaves
    while size > 1:
        size //= 2
        tree[size:2 * size] = tree[2 * size:4 * size].reshape(-1, 2).sum(1)
    return tree


def plant(text: str, counter: Counter) -> Tree:
    return Tree(*map(sums, counter.runs(text)))


def leaf_at(chars: np.ndarray, position: int) -> tuple[int, int]:
    """The leaf that holds ``position`` (the last with characters for the text's end), and its start."""
    node, start = 1, 0
    while node < len(chars) // 2:
        node *= 2
        if position - start >= chars[node] and chars[node + 1]:
            start += int(chars[node])
            node += 1
    return node, start


def put(tree: Tree, leaf: int, chars: int, tokens: int) -> None:
    for values, new in zip(tree, (chars, tokens)):
        change, node = new - values[leaf], leaf
        while node:
            values[node] += change
            node //= 2


def edited(text: str, tree: Tree, start: int, end: int, new: str, counter: Counter) -> tuple[str, Tree, int]:
    """Replace ``text[start:end]`` with ``new``: the text, its tree, and the characters encoded again.

    Encoding starts at a leaf whose first characters the edit leaves alone
    and stops where it meets the start of a later leaf behind the edit: from
    there on the texts, and so their pre-tokens, are the same.  A region far
    longer than a leaf has the whole text encoded once more for a new tree.
    """
    start = min(max(start, 0), len(text))
    end = min(max(end, start), len(text))
    after = text[:start] + new + text[end:]
    shift, half = len(new) - (end - start), len(tree.chars) // 2
    leaf, at = leaf_at(tree.chars, start)
    while at and (start < at + CONTEXT or not tree.chars[leaf]):
        leaf -= 1
        at -= int(tree.chars[leaf])
    last, stop = leaf, at + int(tree.chars[leaf])
    tokens, place = 0, at
    for match in counter.split.finditer(after, at):
        while stop + shift < match.start() and last + 1 < 2 * half or stop < end and last + 1 < 2 * half:
            last += 1
            stop += int(tree.chars[last])
        if match.start() == stop + shift and stop >= end and match.start() >= start + len(new):
            break
        tokens += counter.count(match.group())
        place = match.end()
    if place == len(after):
        last = 2 * half - 1
    for i in range(leaf + 1, last + 1):
        if tree.chars[i]:
            put(tree, i, 0, 0)
    put(tree, leaf, place - at, tokens)
    if place - at > 64 * LEAF * CONTEXT and place - at > 4 * len(after) // half:
        return after, plant(after, counter), place - at + len(after)
    return after, tree, place - at


_COUNTERS: dict[str, Counter] = {}


def counter_for(path: str) -> Counter:
    if path not in _COUNTERS:
        _COUNTERS[path] = Counter(path)
    return _COUNTERS[path]


def _stored(trees: list[Tree]) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array([t[i].astype("<i8").tobytes() for t in trees], pa.binary()) for i in (0, 1)], ["chars", "tokens"])


def count_tokens(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` and ``tree``, the segment tree that later edits need.

    Null and empty texts have no tokens.  Repeated rows stay; columns named
    ``n_tokens`` or ``tree`` are replaced.
    """
    frame, names = packed(docs), docs.columns

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_for(ranks)
        for batch in source:
            trees = [plant(t.as_py() or "", counter) for t in batch.column(0).field(names.index(text))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([int(t.tokens[1]) for t in trees], pa.int64()), _stored(trees)], ["row", "n_tokens", "tree"])

    counted = frame.mapInArrow(batches, widened(frame, n_tokens="long", tree=TREE))
    return unpacked(counted, n_tokens=F.col("n_tokens"), tree=F.col("tree"))


def apply_edits(counted: DataFrame, ranks: str, text: str = "text", edits: str = "edits") -> DataFrame:
    """Apply each row's ``edits`` to its text and renew ``n_tokens`` and ``tree``.

    ``edits`` is an array of (start, end, text) in characters, applied one
    after another to the text that the earlier ones left.  Positions beyond
    the text are moved to its end, null edits and texts count as empty.
    Adds ``n_encoded``, the characters that were encoded again.
    """
    frame, names = packed(counted), counted.columns

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_for(ranks)
        for batch in source:
            row = batch.column(0)
            texts, trees, encoded = [], [], []
            stored = row.field(names.index("tree"))
            for value, chars, tokens, changes in zip(row.field(names.index(text)), stored.field("chars"), stored.field("tokens"), row.field(names.index(edits))):
                new, done = value.as_py() or "", 0
                tree = Tree(*(np.frombuffer(x.as_py(), dtype="<i8").copy() for x in (chars, tokens)))
                for change in changes.as_py() or []:
                    if change:
                        new, tree, n = edited(new, tree, change["start"] or 0, change["end"] or 0, change["text"] or "", counter)
                        done += n
                texts.append(new)
                trees.append(tree)
                encoded.append(done)
            yield pa.RecordBatch.from_arrays([row, pa.array(texts, pa.string()), pa.array([int(t.tokens[1]) for t in trees], pa.int64()), _stored(trees), pa.array(encoded, pa.int64())], ["row", "new_text", "new_tokens", "new_tree", "n_encoded"])

    schema = widened(frame, new_text="string", new_tokens="long", new_tree=TREE, n_encoded="long")
    return unpacked(frame.mapInArrow(batches, schema), **{
        text: F.col("new_text"), "n_tokens": F.col("new_tokens"), "tree": F.col("new_tree"), "n_encoded": F.col("n_encoded")})
