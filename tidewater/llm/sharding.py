"""Place documents on storage shards through a weighted tree of regions, racks and shards.

At every level each child draws a weighted hash for the document and the best
draw wins.  A document only leaves its place when a changed weight wins or
loses a draw on its path, so movement stays within the subtrees whose weights
changed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.frames import documents

#: Documents numbered together; bounds the rows that one task sorts.
BLOCK_ROWS = 200_000


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(regions: int = 5, racks: int = 2, shards: int = 4) -> list[Shard]:
    """Shards of equal weight, numbered from 0, with ``shards`` in each of ``racks`` in each region."""
    return [Shard(i // (racks * shards), i // shards % racks, i) for i in range(regions * racks * shards)]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """``tree`` and one more shard in a region of its own: documents move into that shard only."""
    return [*tree, Shard(max(s.region for s in tree) + 1, 0, max(s.shard for s in tree) + 1, weight)]


def _draw(key: Column, path: Column, weight: Column) -> Column:
    """An exponential waiting time whose rate is ``weight``; the shortest wins."""
    uniform = (F.shiftrightunsigned(F.xxhash64(path, key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / weight


def _children(tree: list[Shard]) -> dict[str, dict[str, float]]:
    """For each inner node, named by its path, its children's names and weights."""
    nodes: dict[str, dict[str, float]] = {}
    for s in tree:
        if s.weight < 0:
            raise ValueError("a shard's weight is negative")
        if s.weight:
            for parent, child in (("", f"/{s.region}"), (f"/{s.region}", f"/{s.region}/{s.rack}"), (f"/{s.region}/{s.rack}", f"/{s.region}/{s.rack}/{s.shard}")):
                nodes.setdefault(parent, {}).setdefault(child, 0.0)
                nodes[parent][child] += s.weight
    if not nodes:
        raise ValueError("no shard has a weight")
    return nodes


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The shard number for ``key``: descend region, rack and shard by the best weighted draw.

    Equal keys share a shard, null keys too.
    """
    nodes = _children(tree)
    literal = F.create_map(*[x for path, children in nodes.items() for x in (
        F.lit(path), F.array(*[F.struct(F.lit(c).alias("path"), F.lit(w).alias("weight")) for c, w in children.items()]))])
    path: Column = F.lit("")
    for _ in ("region", "rack", "shard"):
        path = F.array_min(F.transform(literal[path], lambda c: F.struct(_draw(key, c["path"], c["weight"]).alias("draw"), c["path"].alias("path"))))["path"]
    return F.element_at(F.split(path, "/"), -1).cast("int")


def numbered(placed: DataFrame, key: str, ties: list[str], n_rows: int, n_shards: int) -> DataFrame:
    """``placed`` with ``slot``, gapless from 0 within each ``shard``.

    Every shard is numbered in hashed blocks of about ``BLOCK_ROWS`` rows,
    each starting where the blocks before it end.
    """
    blocks = max(1, -(-n_rows // (BLOCK_ROWS * n_shards)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64(F.lit("block"), key), F.lit(blocks)))
    counts = placed.groupBy("shard", "block").count()
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "block").orderBy(key, *ties))
    return (placed.withColumn("within", within).join(starts, ["shard", "block"])
            .withColumn("slot", F.col("first") + F.col("within") - 1).drop("block", "first", "within"))


def place(docs: DataFrame, tree: list[Shard], grown: list[Shard] | None = None, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``size``, ``text_crc32``, ``shard``, ``grown_shard`` and ``slot`` of every row.

    ``size`` is the text's UTF-8 bytes plus 16 for the record's header and
    ``text_crc32`` its checksum, both of an empty text where it is null.
    ``grown_shard`` is the place in the tree ``grown``, null without one.
    Rows that share a key, or have none, share a shard and get slots of
    their own.  Other columns are left out.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(
        F.col(key), (F.octet_length(body) + 16).cast("long").alias("size"), F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        shard_of(F.col(key), tree).alias("shard"),
        (shard_of(F.col(key), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"))
    return numbered(placed, key, ["text_crc32", "size"], docs.count(), len(tree))


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents on 40 shards, with the place each would have after one shard is added."""
    tree = even_tree()
    placed = place(documents(spark, tables_dir), tree, with_new_region(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
