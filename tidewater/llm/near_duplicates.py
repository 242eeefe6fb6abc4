"""Group documents whose sets of word shingles are nearly equal.

Parity sketches find the pairs to compare.  A document's shingles are hashed
into words of a sketch and each word is the XOR of its shingles, so two
sketches differ in at most as many words as the documents differ in shingles.
Similar documents differ in few, so among one more non-empty words than that
at least one is equal.  Documents meet on equal words, within bands of similar
size, and every pair found is compared shingle by shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm import words as w
from tidewater.llm.components import components
from tidewater.llm.frames import documents, in_batches, packed, small_side, unpacked, written

SHINGLE = 5
#: Two documents are linked when they share 75 of 100 shingles of their union.
SHARED, OF = 75, 100
#: Documents that hold a shingle before sketches leave it out as too common.
COMMON = 50
#: Common shingles that are left out at most; the bar rises with the corpus.
MOST_COMMON = 1_000_000
#: Shingles or sketch words that a task gathers before it passes them on.
GATHERED = 500_000
#: Bits that keep the words of common documents apart from those of others.
DENSE = np.uint64(0x5851F42D4C957F2D)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingles of each text, one after another, and where each text's begin."""
    found = w.words(texts)
    every = w.grams(found.hashes, SHINGLE) if len(found.hashes) >= SHINGLE else found.hashes[:0]
    sets = []
    for a, b in zip(found.bounds.tolist(), found.bounds[1:].tolist()):
        own = np.sort(every[a:b - SHINGLE + 1]) if b - a >= SHINGLE else w.grams(found.hashes[a:b], SHINGLE)
        sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) > 1 else own)
    return np.concatenate([found.hashes[:0], *sets]), np.cumsum([0, *map(len, sets)])


def node(own: np.ndarray) -> int:
    """A number for a set of shingles; equal sets share it."""
    return int.from_bytes(blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)


def parity_bits(own: np.ndarray) -> bytes:
    """A bit sketch: each shingle flips one bit of at least twice as many as there are shingles.

    Two sketches differ in at most as many bits as the sets differ in
    shingles.  A longer sketch folds onto a shorter one by XOR of its halves.
    """
    size = max(64, 1 << (2 * len(own) - 1).bit_length()) if len(own) else 64
    return np.packbits(np.bincount((own & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1).tobytes()


def may_be_similar(x: bytes, y: bytes, n: int) -> bool:
    """Whether two sketches allow sets with ``n`` shingles in sum to be linked."""
    a, b = (np.frombuffer(v, dtype=np.uint64) for v in (x, y))
    while len(a) != len(b):
        long = a if len(a) > len(b) else b
        folded = long[:len(long) // 2] ^ long[len(long) // 2:]
        a, b = (folded, b) if long is a else (a, folded)
    return int(np.bitwise_count(a ^ b).sum()) <= n * (OF - SHARED) // (OF + SHARED)


def profiles(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (key, version, text) its set's size, node and bit sketch; and counts of repeated shingles.

    Rows with ``shingle`` count the documents of different sets that hold it
    in one part of the input; only repeated ones are told.
    """
    kind = docs.schema["key"].dataType.simpleString()
    names = ["key", "version", "n_shingles", "node", "bits", "shingle", "n_docs"]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size, seen = [], 0, set()

        def repeated() -> pa.RecordBatch:
            shingles, n = np.unique(np.concatenate(gathered), return_counts=True)
            often = n > 1
            rows = pa.nulls(int(often.sum()), pa.int64())
            return pa.RecordBatch.from_arrays(
                [pa.nulls(len(rows), batch.column(0).type), rows, rows, rows, pa.nulls(len(rows), pa.binary()), pa.array(shingles[often].view(np.int64)), pa.array(n[often])],
                names)

        for batch in source:
            for first, to in w.slices(batch.column(2)):
                every, bounds = shingle_sets(batch.column(2).slice(first, to - first))
                nodes, bits = [], []
                for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
                    nodes.append(node(every[a:b]))
                    bits.append(parity_bits(every[a:b]))
                    if nodes[-1] not in seen:
                        seen.add(nodes[-1])
                        gathered.append(every[a:b])
                        size += b - a
                nothing = pa.nulls(to - first, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(first, to - first) for i in (0, 1)), pa.array(np.diff(bounds)), pa.array(nodes, pa.int64()), pa.array(bits, pa.binary()), nothing, nothing],
                    names)
                if size >= GATHERED:
                    yield repeated()
                    gathered, size, seen = [], 0, set()
        if size:
            yield repeated()

    return in_batches(docs, batches, f"key {kind}, version bigint, n_shingles bigint, node bigint, bits binary, shingle bigint, n_docs bigint")


def bands(n: int) -> list[tuple[int, int]]:
    """(band, words needed) for a set of ``n`` shingles.

    A pair meets in the band of its smaller set.  If both sets together have
    s shingles, similar ones differ in s/7 at most, and the larger has at most
    4/3 of the smaller's.
    """
    band = n.bit_length() - 1
    out = [(band, (n + n * OF // SHARED) * (OF - SHARED) // (OF + SHARED) + 1)]
    if -(-n * SHARED // OF) < 1 << band:
        out.append((band - 1, (n + (1 << band) - 1) * (OF - SHARED) // (OF + SHARED) + 1))
    return out


def sketch(own: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sketch words on which a set meets others, and the room after each.

    ``own`` is sorted; ``ranks`` is 0 for its rare shingles and numbers common
    ones, which are left out, from the least frequent.  Of each band's sketch
    the first non-empty words are taken, as many as assure an equal one.  A
    set that has too few, because most of its shingles are common, also meets
    others of that kind on single shingles, the rarest first: a quarter of
    them and one more, since linked sets hold three quarters of each other.
    The room is how many shingles the set has from the word's place on, in the
    order common to all sets: two sets that meet there first share no more.
    """
    n, rare = len(own), own[ranks == 0]
    out, dense = [], False
    for band, needed in bands(n):
        width = np.uint64(max(256, 1 << band))
        place = (rare >> np.uint64(32)) * width >> np.uint64(32)
        firsts = np.flatnonzero(np.diff(place, prepend=np.uint64(1 << 40)))
        if len(firsts):
            # The next word's start ends the last word that is taken.
            end = firsts[needed] if len(firsts) > needed else len(rare)
            firsts = firsts[:needed]
            parity = np.bitwise_xor.reduceat(w.mix(rare[:end]), firsts)
            out.append(w.mix(parity + place[firsts] * np.uint64(64) + np.uint64(band)))
        dense |= len(firsts) < needed
    room = np.full(sum(map(len, out)), n)
    if dense:
        out.append(w.mix(own[np.argsort(ranks, kind="stable")[:n * (OF - SHARED) // OF + 1]] ^ DENSE))
        room = np.concatenate([room, n - np.arange(len(out[-1]))])
    return np.concatenate(out), room


def _packs(keys: np.ndarray, nodes: np.ndarray, sizes: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Sketch words, nodes and their sizes packed by bucket.

    Words that repeat here are known to be shared: their rows are spread over
    the buckets and only one goes to the word's own, so that no bucket gathers
    all documents of a frequent word.
    """
    order = np.argsort(keys, kind="stable")
    keys, nodes, sizes = keys[order], nodes[order], sizes[order]
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    again = ~new | np.append(~new[1:], False)
    home = (keys[new] >> np.uint64(20)) % np.uint64(buckets)
    away = (nodes[again].view(np.uint64) >> np.uint64(20)) % np.uint64(buckets)
    rows = []
    for known, bucket, which in ((False, home, new), (True, away, again)):
        order = np.argsort(bucket, kind="stable")
        bucket, k, v, n = bucket[order], keys[which][order], nodes[which][order], sizes[which][order]
        edges = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(bucket)]
        rows += [(int(bucket[a]), known, k[a:b].tobytes(), v[a:b].tobytes(), n[a:b].tobytes()) for a, b in zip(edges, edges[1:]) if b > a]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.bool_(), pa.binary(), pa.binary(), pa.binary()))], ["bucket", "known", "keys", "nodes", "sizes"])


def meetings(docs: DataFrame, common: np.ndarray, buckets: int) -> DataFrame:
    """(word, node, n, room) of every sketch word that several different sets share.

    ``n`` is the node's number of shingles and ``room`` how many it has from the
    word on.  ``common`` starts with the least frequent shingle.
    """
    order = np.argsort(common)
    sent = docs.sparkSession.sparkContext.broadcast((common[order], order + 1))

    def sketched(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (known, known_ranks), keys, nodes, sizes, size, seen = sent.value, [], [], [], 0, set()
        for batch in source:
            for first, to in w.slices(batch.column(0)):
                every, bounds = shingle_sets(batch.column(0).slice(first, to - first))
                ranks = np.zeros(len(every), dtype=np.int64)
                if len(known):
                    place = np.minimum(np.searchsorted(known, every), len(known) - 1)
                    ranks = np.where(known[place] == every, known_ranks[place], 0)
                for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
                    if a < b and (own := node(every[a:b])) not in seen:
                        seen.add(own)
                        found, room = sketch(every[a:b], ranks[a:b])
                        keys.append(found)
                        nodes.append(np.full(len(found), own))
                        sizes.append((room << 32) + (b - a))
                        size += len(keys[-1])
                if size >= GATHERED:
                    yield _packs(np.concatenate(keys), np.concatenate(nodes), np.concatenate(sizes), buckets)
                    keys, nodes, sizes, size, seen = [], [], [], 0, set()
        if size:
            yield _packs(np.concatenate(keys), np.concatenate(nodes), np.concatenate(sizes), buckets)

    def shared(packs: pa.Table) -> pa.Table:
        out = []
        for known in (True, False):
            part = packs.filter(pa.compute.equal(packs["known"], known))
            keys, nodes, sizes = (np.frombuffer(b"".join(part[c].to_pylist()), dtype=np.int64) for c in ("keys", "nodes", "sizes"))
            if not known:
                order = np.argsort(keys)
                keys, nodes, sizes = keys[order], nodes[order], sizes[order]
                same = keys[1:] == keys[:-1]
                again = np.append(same, False) | np.insert(same, 0, False) if len(keys) else np.zeros(0, dtype=bool)
                keys, nodes, sizes = keys[again], nodes[again], sizes[again]
            out.append(pa.table({"word": keys, "node": nodes, "n": sizes & 0xFFFFFFFF, "room": sizes >> 32}))
        return pa.concat_tables(out)

    packs = in_batches(docs.select("text"), sketched, "bucket int, known boolean, keys binary, nodes binary, sizes binary")
    return packs.groupBy("bucket").applyInArrow(shared, "word bigint, node bigint, n bigint, room bigint").distinct()


def sets_of(docs: DataFrame, versions: DataFrame) -> DataFrame:
    """(node, shingles) of the texts in ``versions``."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            for first, to in w.slices(batch.column(0)):
                every, bounds = shingle_sets(batch.column(0).slice(first, to - first))
                sets = {node(every[a:b]): every[a:b].tobytes() for a, b in zip(bounds.tolist(), bounds[1:].tolist())}
                yield pa.RecordBatch.from_arrays([pa.array([*sets], pa.int64()), pa.array([*sets.values()], pa.binary())], ["node", "shingles"])

    return in_batches(docs.join(small_side(versions), "version", "left_semi").select("text"), batches, "node bigint, shingles binary")


def candidates(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose bit sketches (node, n, bits) differ little enough."""

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            keep = [may_be_similar(x.as_py(), y.as_py(), n.as_py()) for x, y, n in zip(*(batch.column(i) for i in (2, 3, 4)))]
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(keep, pa.bool_())) for i in (0, 1)], ["a", "b"])

    both = (pairs.join(sketches.select(F.col("node").alias("a"), F.col("bits").alias("x"), F.col("n").alias("m")), "a")
            .join(sketches.select(F.col("node").alias("b"), F.col("bits").alias("y"), "n"), "b"))
    least = F.least("m", "n") * OF >= F.greatest("m", "n") * SHARED
    return in_batches(both.where(least).select("a", "b", "x", "y", (F.col("m") + F.col("n")).alias("n")), batches, "a bigint, b bigint")


def links(pairs: DataFrame, texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose sets are similar enough, compared in full."""
    pairs = written(candidates(pairs, sketches), "candidates")
    nodes = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    found = sets_of(texts, sketches.join(nodes, "node", "left_semi").select("version"))
    sets = written(found.groupBy("node").agg(F.first("shingles").alias("shingles")), "shingle-sets")

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                both = int(np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x))
                keep.append(OF * both >= SHARED * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column(i).filter(pa.array(keep, pa.bool_())) for i in (0, 1)], ["a", "b"])

    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b"))
    return written(in_batches(both.select("a", "b", "x", "y"), batches, "a bigint, b bigint"), "links")


def different_meetings(met: DataFrame) -> DataFrame:
    """``met`` with one word for each group of nodes: the first of those on which the same nodes meet.

    All sets have their shingles in the same order, so that the word with most
    room for one node has most for all.
    """
    groups = met.groupBy("word").agg(F.sum("room").alias("room"), *[F.sum(F.xxhash64(F.lit(seed), "node").cast("decimal(38,0)")).alias(f"sum{seed}") for seed in (1, 2)])
    return met.join(groups.groupBy("sum1", "sum2").agg(F.max(F.struct("room", "word"))["word"].alias("word")).select("word"), "word")


def open_words(met: DataFrame, groups: DataFrame | None) -> DataFrame:
    """(word, node, n, room, component) of the words on which several components meet."""
    placed = met.withColumn("component", F.col("node"))
    if groups is not None:
        placed = met.join(groups, "node", "left").select("word", "node", "n", "room", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("word").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("word")
    return written(placed.join(mixed, "word"), "open-words")


def pairs_left(left: DataFrame) -> int:
    """How many pairs of different components meet, counted for each word."""
    sizes = left.groupBy("word", "component").count().groupBy("word").agg(F.sum("count").alias("n"), F.sum(F.col("count") ** 2).alias("own"))
    return int(sizes.agg(F.sum(F.col("n") ** 2 - F.col("own"))).first()[0] or 0) // 2


def best_partners(left: DataFrame, turn: int) -> DataFrame:
    """For each node one of another component that it often meets, among one hub for each word.

    The first hubs are the nodes that meet on most words: in a group of edited
    copies, those with the fewest edits.  Later ones are drawn anew each turn.
    """
    if turn:
        ranked = left.withColumn("place", F.lit(0))
    else:
        ranked = left.join(left.groupBy("node").agg((-F.count("word")).alias("place")), "node")
    draw = F.xxhash64(F.lit(turn), "node")
    hubs = ranked.groupBy("word").agg(F.min(F.struct("place", draw.alias("draw"), "node", "component")).alias("hub"))
    found = left.join(hubs, "word").where("component != hub.component").groupBy(F.col("node").alias("a"), F.col("hub.node").alias("b")).count()
    return found.groupBy("a").agg(F.max(F.struct("count", F.xxhash64("a", "b").alias("draw"), "b"))["b"].alias("b"))


def open_pairs(left: DataFrame) -> DataFrame:
    """All pairs of different components that meet on a word and may be similar.

    Similar sets with s shingles together share 3 s / 7, so the first that they
    share leaves room for as many in both.  Copies of one text meet on many
    words.  Each word therefore has a cover, the largest group that one of its
    nodes is in, and leaves the pairs that are in the cover as well, with no less
    room, to that one.
    """
    sized = left.join(left.groupBy("word").agg(F.count("node").alias("met"), F.min(F.struct(F.xxhash64("node").alias("draw"), "node"))["node"].alias("hub")), "word")
    homes = sized.groupBy(F.col("node").alias("hub")).agg(F.max(F.struct("met", "word"))["word"].alias("cover"))
    covers = sized.where("node = hub").select("word", "hub").join(homes, "hub").where("cover != word").select("word", "cover")
    covered = (left.join(covers, "word").select("word", "node", "cover", "room")
               .join(left.select(F.col("word").alias("cover"), "node", F.col("room").alias("more")), ["cover", "node"])
               .where("more >= room").select("word", "node"))
    new = written(left.join(covered, ["word", "node"], "left_anti"), "new-meetings")
    right = left.select("word", F.col("node").alias("b"), F.col("component").alias("other"), F.col("n").alias("m"), F.col("room").alias("space"))
    enough = F.least("room", "space") * (OF + SHARED) >= (F.col("n") + F.col("m")) * SHARED
    return (new.join(right, "word").where((F.col("component") != F.col("other")) & enough)
            .select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct())


def all_links(met: DataFrame, texts: DataFrame, sketches: DataFrame) -> DataFrame:
    """Links that connect whatever the links between all nodes that meet connect.

    Large groups of copies are joined over hubs first, as long as that helps;
    then every pair that still lies in two components is compared.
    """
    found, left = None, open_words(met, None)
    before = pairs_left(left)
    for turn in range(16):
        new = links(best_partners(left, turn), texts, sketches)
        groups = components(new if found is None else found.union(new))
        found = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        left = open_words(met, groups)
        now = pairs_left(left)
        if now <= 20 * left.count() or turn and now > 0.5 * before:
            break
        before = now
    return found.union(links(open_pairs(left), texts, sketches))


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Words are runs without white space, A-Z as a-z.  A text's set holds its
    runs of five words; a shorter text is one run, and a null text or one
    without words is linked with nothing.  ``component_id`` is the smallest
    key that can be reached over links, the own key included.  Rows without a
    key link others, and have a null ``component_id`` where no key is reached.
    Rows that repeat a key each get their row; other columns are left out.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    told = written(profiles(texts), "shingle-profiles")
    rows = told.where("shingle is null").drop("shingle", "n_docs")
    total = rows.agg(F.sum("n_shingles")).first()[0] or 0
    often = (told.where("shingle is not null").groupBy("shingle").agg(F.sum("n_docs").alias("n"))
             .where(F.col("n") >= max(COMMON, -(-total // MOST_COMMON))).toArrow().sort_by([("n", "ascending"), ("shingle", "ascending")]))
    common = often["shingle"].to_numpy().view(np.uint64)
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // GATHERED + 1)
    met = written(different_meetings(written(meetings(texts, common, buckets), "shared-words")), "different-words")
    sketches = rows.join(met.select("node").distinct(), "node", "left_semi")
    sketches = written(sketches.groupBy("node").agg(F.min_by(F.struct("version", "bits", F.col("n_shingles").alias("n")), "version").alias("s")).select("node", "s.*"), "bit-sketches")
    groups = components(all_links(met, texts, sketches))
    placed = rows.join(groups, "node", "left").select("key", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component", "node")).alias("group"))
    smallest = placed.where("group is not null").groupBy("group").agg(F.min("key").alias("component_id"))
    return placed.join(smallest, "group", "left").select(
        F.col("key").alias(key), "n_shingles", F.when(F.col("group").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` without the rows that are near duplicates of a row with a smaller key.

    Rows without a key stay only where no key is in their group, and then all do.
    """
    dropped = near_duplicates(docs, text, key).where(F.col("component_id") != F.col(key)).select(F.col(key).alias("dropped")).distinct()
    return unpacked(packed(docs, key=F.col("row")[key]).join(small_side(dropped), F.col("key") == F.col("dropped"), "left_anti"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near duplicates."""
    return near_duplicates(documents(spark, tables_dir))
