"""Exact k-means over integer vectors, with a search that skips most centroids.

Each vector remembers its nearest and second-nearest centroid, how far the
nearest is at most and how far all others are at least.  When centroids move,
these bounds move with them, and a vector whose bounds still part the two is
settled without looking at its components.  The others start from the closer of
both remembered centroids and scan that one's neighbours from near to far.  By
the triangle inequality only neighbours within a ball can matter, and the ball
shrinks with every closer centroid found.  What lies inside is compared by
exact integer distances, so the result is that of the plain method.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.frames import Latest
from tidewater.sources.tables import read_table

#: Largest component after scaling; squared distances of up to 64 of them fit in 64 bits.
LARGEST = 1 << 27
#: Relative room for rounding where bounds are compared as floating-point numbers.
ROOM = 1e-9


class Centroids:
    """Centroids (one row each), and for each all others from near to far with their distances."""

    def __init__(self, places: np.ndarray):
        self.places = places
        gaps = np.array([np.sqrt(squared(places, place)) for place in places])
        np.fill_diagonal(gaps, -1)
        self.order = np.argsort(gaps, axis=1, kind="stable")
        self.gaps = np.take_along_axis(gaps, self.order, axis=1)
        #: Half the way to the nearest other centroid.
        self.half = self.gaps[:, 1] / 2 if len(places) > 1 else np.full(1, np.inf)


def squared(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return ((x - y) ** 2).sum(axis=-1)


def nearest_two(x: np.ndarray, near: np.ndarray, other: np.ndarray, c: Centroids) -> tuple[np.ndarray, ...]:
    """Nearest and second-nearest centroid of each row of ``x``, and both squared distances.

    ``near`` and ``other`` are the two that were remembered, in any order.  Of
    equally near centroids the smaller number is the nearest.
    """
    a, b = squared(x, c.places[near]), squared(x, c.places[other])
    turned = (b < a) | (b == a) & (other < near)
    near, other = np.where(turned, other, near), np.where(turned, near, other)
    first, second = np.where(turned, b, a), np.where(turned, a, b)
    start, radius, left = near.copy(), np.sqrt(first), np.arange(len(x))
    for step in range(1, len(c.places)):
        inside = c.gaps[start[left], step] <= (radius[left] + np.sqrt(second[left])) * (1 + ROOM)
        left = left[inside]
        if not len(left):
            break
        found = c.order[start[left], step]
        d = squared(x[left], c.places[found])
        closest = (d < first[left]) | (d == first[left]) & (found < near[left])
        at = left[closest]
        other[at], second[at] = near[at], first[at]
        near[at], first[at] = found[closest], d[closest]
        between = ~closest & (d < second[left])
        at = left[between]
        other[at], second[at] = found[between], d[between]
    return near, other, first, second


def assigned(vectors: DataFrame, places: np.ndarray, before: np.ndarray | None) -> DataFrame:
    """``vectors`` (key, vector, and what each remembers) with the clusters of the centroids ``places``.

    ``before`` holds the centroids of the last time; without it nothing is
    remembered yet.  ``most`` and ``least`` bound the distances to the nearest
    and to all other centroids.
    """
    kind = vectors.schema["key"].dataType.simpleString()
    names = ["key", "vector", "cluster", "other", "most", "least"]

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = Centroids(places)
        moves = np.zeros(len(places)) if before is None else np.sqrt(squared(places, before))
        # The largest move of all centroids but one's own.
        others = np.array([np.delete(moves, i).max(initial=0) for i in range(len(moves))])
        for batch in source:
            x = batch.column(1).flatten().to_numpy().reshape(len(batch), places.shape[1]).astype(np.int64)
            if before is None:
                near, other = np.zeros(len(x), dtype=np.int64), np.full(len(x), min(1, len(places) - 1))
                most, least, loose = np.empty(len(x)), np.empty(len(x)), np.arange(len(x))
            else:
                near, other, most, least = (batch.column(i).to_numpy().copy() for i in range(2, 6))
                most += moves[near]
                least -= others[near]
                loose = np.flatnonzero(most * (1 + ROOM) >= np.maximum(least, c.half[near]) * (1 - ROOM))
            if len(loose) and len(places) > 1:
                near[loose], other[loose], first, second = nearest_two(x[loose], near[loose], other[loose], c)
                most[loose], least[loose] = np.sqrt(first), np.sqrt(second)
            elif len(loose):
                most[loose], least[loose] = 0, np.inf
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, (near, other, most, least))], names)

    return vectors.mapInArrow(batches, f"key {kind}, vector array<int>, cluster bigint, other bigint, most double, least double")


def whole_numbers(vectors: DataFrame, vector: str, key: str, size: int, scale: int) -> DataFrame:
    """(key, vector) with components floor(scale * x), without unfit vectors."""
    number = lambda x: F.floor(x.cast("double") * scale).cast("int")
    fits = lambda x: x.isNotNull() & (F.abs(x.cast("double")) <= LARGEST / scale)
    kept = vectors.where((F.size(vector) == size) & F.forall(vector, fits))
    return kept.select(F.col(key).alias("key"), F.transform(vector, number).alias("vector"))


def k_means(vectors: DataFrame, k: int, rounds: int, size: int, scale: int, seed: int,
            vector: str = "embedding", key: str = "vec_id") -> tuple[DataFrame, np.ndarray]:
    """``key``, ``cluster`` and ``distance`` (squared) of every fit vector, and the final centroids.

    A vector fits if it has ``size`` components, all of them finite and at most
    2**27 / ``scale`` in size (longer distances don't fit in a long); others,
    null vectors among them, are left out.  Components count as floor(scale *
    x).  The first centroids are the ``k`` vectors with the smallest SHA-256 of
    ``seed:key``; with fewer vectors there are fewer.  A centroid becomes the
    rounded-down mean of its vectors, and stays where it is without any.
    Vectors without a key are clustered but never start a cluster, and repeated
    rows each count.  Other columns are left out.
    """
    table, step = whole_numbers(vectors, vector, key, size, scale), Latest("vectors")
    table = step.written(table)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("key").cast("string")), 256)
    starts = table.where("key is not null").orderBy(draw, "vector").limit(k).select("vector").collect()
    places, before = np.array([r.vector for r in starts], dtype=np.int64).reshape(len(starts), size), None
    for _ in range(rounds if len(starts) else 0):
        table = step.written(assigned(table, places, before))
        parts = table.select("cluster", F.posexplode("vector").alias("at", "x"))
        before, places = places, places.copy()
        for r in parts.groupBy("cluster", "at").agg(F.count("*").alias("n"), F.sum("x").alias("sum")).collect():
            places[r.cluster, r.at] = r["sum"] // r.n
        if np.array_equal(before, places):
            break
    if not len(starts):
        return table.select(F.col("key").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).where("false"), places
    table = step.written(with_distance(assigned(table, places, before), places))
    return table.select(F.col("key").alias(key), F.col("cluster").cast("int").alias("cluster"), "distance"), places


def with_distance(table: DataFrame, places: np.ndarray) -> DataFrame:
    """(key, cluster, distance) with the squared distance of each vector to its centroid."""
    kind = table.schema["key"].dataType.simpleString()

    def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            x = batch.column(1).flatten().to_numpy().reshape(len(batch), places.shape[1]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(squared(x, places[batch.column(2).to_numpy()]))], ["key", "cluster", "distance"])

    return table.select("key", "vector", "cluster").mapInArrow(batches, f"key {kind}, cluster bigint, distance bigint")


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding with its cluster, its distance to the centroid and how tight the clusters are.

    Sums of distances beyond a long are null.
    """
    rows, places = k_means(read_table(spark, tables_dir, "embeddings"), k=8, rounds=10, size=64, scale=1024, seed=3)
    # One row for each centroid.
    sums = {r.cluster: int(r.total) for r in rows.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    long = lambda n: n if n < 1 << 63 else None
    told = [(i, long(sums.get(i, 0)), long(sum(sums.values())), sha256(",".join(map(str, place)).encode()).hexdigest())
            for i, place in enumerate(places.tolist())]
    told = spark.createDataFrame(told, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(told), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
