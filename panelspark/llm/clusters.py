"""Exact k-means over integer vectors, rescanning only vectors whose bounds have expired.

A vector stays with its centroid as long as the gap between its nearest and second nearest centroid is
wider than what all centroids have moved since.  So each block of vectors keeps one heap per cluster,
ordered by that gap plus the drift which its cluster had when the gap was measured.  A round pops the
entries that the drift has reached, compares only those vectors with all centroids, and pushes them
back.  Everything else costs nothing but a look at the top of its heap.

The vectors are written once, bucketed by block, and the heaps of every round in the same buckets, so
rounds join them without a shuffle.  Only sums by cluster reach the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from panelspark.llm.shared import shared_folder, stored

BLOCK = 4096  # vectors that share a set of heaps
LARGEST = 1 << 62  # components beyond it count as it
LONGEST = (1 << 63) - 1  # distances beyond it count as it
HALF = 1 << 31
STATE = "block long, sizes binary, gaps binary, places binary, changes array<long>"


def squared_distances(vectors: np.ndarray, centroids: list[list[int]]) -> np.ndarray:
    """Exact squared distance of every vector (whole numbers as floats) to every centroid."""
    largest = max(np.abs(vectors).max(initial=0), max((abs(x) for c in centroids for x in c), default=0))
    if 4.0 * largest * largest * vectors.shape[1] < 1 << 53:  # every partial sum is a whole number that floats hold
        v, c = vectors.astype(float), np.array(centroids, float)
        return (v * v).sum(1)[:, None] - 2 * v @ c.T + (c * c).sum(1)
    whole = np.frompyfunc(int, 1, 1)(vectors)
    return np.stack([((whole - np.array(c, object)) ** 2).sum(1) for c in centroids], 1)


def _blocks(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """Usable vectors as rows of up to BLOCK: their ids and their components, multiplied and floored."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                flat = part.column(1).flatten().to_numpy()
                exact = np.clip(np.floor(flat.astype(float) * scale), -LARGEST, LARGEST).astype(flat.dtype)
                ids = part.column(0).to_numpy().astype("<i8")
                yield pa.RecordBatch.from_arrays([pa.array([ids.tobytes()]), pa.array([exact.tobytes()], pa.binary())], ["ids", "vectors"])

    x = F.col("vector")
    usable = (F.size(x) == width) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(usable & F.col("vec_id").isNotNull()).select("vec_id", "vector").mapInArrow(
        pack, "ids binary, vectors binary").withColumn("block", F.monotonically_increasing_id())


def _keep_gaps(centroids: list[list[int]], drift: np.ndarray, dtype: str):
    """The function that brings the heaps of each block up to date with new centroids."""
    k, width = len(centroids), len(centroids[0])

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            vectors = np.frombuffer(row["vectors"], dtype).reshape(-1, width)
            if row["sizes"] is None:  # first round: nothing is known of any vector
                heaps, popped, before = [[] for _ in range(k)], np.arange(len(vectors)), None
            else:
                ends = np.cumsum(np.frombuffer(row["sizes"], "<i4"))[:-1]
                gaps, places = (np.split(np.frombuffer(row[c], t), ends) for c, t in (("gaps", "<f8"), ("places", "<i4")))
                heaps, expired, before = [], [], []
                for c in range(k):
                    heap = list(zip(gaps[c].tolist(), places[c].tolist()))
                    while heap and heap[0][0] <= drift[c]:
                        expired.append(heappop(heap)[1])
                        before.append(c)
                    heaps.append(heap)
                popped = np.array(expired, np.int64)
            changes = np.zeros((2, k, width + 1), np.int64)
            if len(popped):
                found = squared_distances(vectors[popped], centroids)
                now = found.argmin(1)  # the least number among equally near centroids
                near = np.sqrt(found.astype(float))
                nearest = near[np.arange(len(now)), now]
                near[np.arange(len(now)), now] = np.inf
                gap = near.min(1) - nearest if k > 1 else np.full(len(now), np.inf)
                gap -= 1e-9 * (nearest + np.where(gap < np.inf, gap, 0))  # more than rounding can err
                for entry in zip((gap + drift[now]).tolist(), popped.tolist(), now.tolist()):
                    heappush(heaps[entry[2]], entry[:2])
                own = np.hstack([vectors[popped].astype(float), np.ones((len(popped), 1))])
                high = np.floor(own / HALF)
                moves = np.zeros((k, len(popped)))
                moves[now, np.arange(len(now))] += 1
                if before is not None:
                    moves[before, np.arange(len(now))] -= 1
                changes = np.stack([moves @ high, moves @ (own - high * HALF)]).astype(np.int64)
            entries = [entry for heap in heaps for entry in heap]
            yield pa.RecordBatch.from_arrays([
                pa.array([row["block"]]), pa.array([np.array([len(h) for h in heaps], "<i4").tobytes()]),
                pa.array([np.array([e[0] for e in entries], "<f8").tobytes()]),
                pa.array([np.array([e[1] for e in entries], "<i4").tobytes()]), pa.array([changes.ravel()]),
            ], ["block", "sizes", "gaps", "places", "changes"])

    return update


def _assigned(centroids: list[list[int]], dtype: str):
    """The function that lists the vectors of each block with their cluster and exact distance."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            vectors = np.frombuffer(row["vectors"], dtype).reshape(-1, len(centroids[0]))
            cluster = np.zeros(len(vectors), np.int32)
            cluster[np.frombuffer(row["places"], "<i4")] = np.repeat(np.arange(len(centroids)), np.frombuffer(row["sizes"], "<i4"))
            distance = np.zeros(len(vectors), np.int64)
            for c in np.unique(cluster):
                own = cluster == c
                distance[own] = np.minimum(squared_distances(vectors[own], [centroids[c]])[:, 0], LONGEST)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.frombuffer(row["ids"], "<i8")), pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return rows


def clustered(vectors: DataFrame, start: Column, k: int, rounds: int, width: int, scale: int = 1) -> tuple[DataFrame, DataFrame]:
    """Lloyd's k-means with exact whole-number arithmetic.

    ``vectors``: ``vec_id`` long and ``vector``, an array of float or double.  Components count as
    ``floor(scale * x)``.  Vectors without an id, of another length than ``width``, or with a null or
    non-finite component take no part; repeated rows count as often as they occur.  The ``k`` vectors
    that come first by ``start`` are the first centroids (fewer, if there are fewer vectors).  Each
    round assigns every vector to its nearest centroid (ties: the lesser number) and moves each centroid
    to the floor of its vectors' mean; one without vectors stays.  A last assignment follows.

    Returns the assignments (``vec_id``, ``cluster``, ``distance`` squared) and the clusters
    (``cluster``, ``centroid``, ``inertia``: the distances summed up).
    """
    spark = vectors.sparkSession
    blocks = _blocks(vectors, width, scale)
    dtype = "<f8" if vectors.schema["vector"].dataType.elementType.simpleString() == "double" else "<f4"
    buckets, tables = int(spark.conf.get("spark.sql.shuffle.partitions")), []

    def bucketed(df: DataFrame) -> DataFrame:
        tables.append(f"clusters_{uuid.uuid4().hex}")
        writer = df.write.bucketBy(buckets, "block").option("path", f"{shared_folder(spark)}/{tables[-1]}")
        writer.saveAsTable(tables[-1])
        return spark.table(tables[-1])

    x = F.col("vector")
    usable = (F.size(x) == width) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    first = vectors.where(usable & F.col("vec_id").isNotNull()).orderBy(start, "vec_id", "vector").limit(k).select("vector").collect()
    centroids = [[int(min(max(np.floor(v * float(scale)), -LARGEST), LARGEST)) for v in row[0]] for row in first]
    if not centroids:
        empty = spark.createDataFrame([], "vec_id long, cluster int, distance long")
        return empty, spark.createDataFrame([], "cluster int, centroid array<long>, inertia long")
    k = len(centroids)
    try:
        data = bucketed(blocks.repartition(buckets, "block"))
        gone = [F.lit(None).cast(kind).alias(name) for name, kind in (("sizes", "binary"), ("gaps", "binary"), ("places", "binary"))]
        known, drift, sums = data.select("*", *gone), np.zeros(k), np.zeros((k, width + 1), object)
        for done in range(rounds + 1):
            state = bucketed(known.drop("ids").mapInArrow(_keep_gaps(centroids, drift, dtype), STATE))
            known = data.join(state.drop("changes").hint("shuffle_hash"), "block")
            if done == rounds:
                break
            changed = state.select(F.posexplode("changes").alias("at", "by")).where("by <> 0").groupBy("at").agg(F.sum("by")).collect()
            for at, by in changed:  # at most two numbers for each component of each centroid
                part, place = divmod(at, k * (width + 1))
                sums[divmod(place, width + 1)] += by * (HALF if part == 0 else 1)
            moved = [[int(s // row[-1]) for s in row[:-1]] if row[-1] else old for row, old in zip(sums, centroids)]
            step = np.array([float(sum((a - b) ** 2 for a, b in zip(*pair))) ** 0.5 for pair in zip(centroids, moved)]) * (1 + 1e-9)
            others = [max(np.delete(step, c), default=0.0) for c in range(k)]
            drift, centroids = drift + step + others, moved
        found = stored(known.mapInArrow(_assigned(centroids, dtype), "vec_id long, cluster int, distance long"), "assigned")
    finally:
        for table in tables:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
    total = F.least(F.sum(F.col("distance").cast("decimal(38,0)")), F.lit(LONGEST).cast("decimal(38,0)")).cast("long")
    inertia = dict(found.groupBy("cluster").agg(total).collect())
    rows = [(c, centroid, inertia.get(c, 0)) for c, centroid in enumerate(centroids)]
    return found, spark.createDataFrame(rows, "cluster int, centroid array<long>, inertia long")
