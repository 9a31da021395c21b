"""Exact nearest vectors by inner product, selected with score histograms.

All candidates are scored against a block of queries in every pass.  The first pass narrows each
query's k-th best score down to one bin of a global histogram, the next ones refine that bin until
it holds a single score.  A last pass keeps the scores above it and breaks ties by id.  Only
histograms and final hits leave the tasks, never scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from panelspark.llm.shared import stored

BINS = 1 << 10
LARGEST = 1 << 61  # so that the span between two scores is a long as well


def fixed_point(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component as long; null if the vector or a component is null or not
    finite.  Results beyond ``LARGEST`` in size count as it."""
    most = F.lit(float(LARGEST))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, most), -most))))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows; missing components count as 0 and those beyond ``width`` as well."""
    out = np.zeros((len(column), width), np.int64)
    flat, ends = column.flatten().to_numpy(), np.cumsum(column.value_lengths().to_numpy())
    row = np.repeat(np.arange(len(column)), np.diff(ends, prepend=0))
    place = np.arange(len(flat)) - np.repeat(ends - np.diff(ends, prepend=0), np.diff(ends, prepend=0))
    fits = place < width
    out[row[fits], place[fits]] = flat[fits]
    return out


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of all queries with all vectors; those beyond ``LARGEST`` in size count as it."""
    size = lambda m: np.abs(m).max(1, initial=0).astype(object)
    largest = size(vectors) * int(size(queries).max(initial=0)) * max(1, queries.shape[1])
    out = np.empty((len(queries), len(vectors)), np.int64)
    plain = largest < 1 << 53  # every partial sum is exact in floating point, which is much faster
    out[:, plain] = queries.astype(float) @ vectors[plain].T.astype(float)
    if not plain.all():
        exact = queries.astype(object) @ vectors[~plain].T.astype(object)
        out[:, ~plain] = np.clip(exact, -LARGEST, LARGEST).astype(np.int64)
    return out


def _search(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    n, width = queries.shape
    low = np.full(n, np.iinfo(np.int64).min)  # the k-th best score lies in [low, low + span)
    span, wanted = np.ones(n, np.int64), np.full(n, k)

    def scored(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                own = part.column(0).to_numpy()
                yield own, _scores(queries, _matrix(part.column(1), width)), ids[:, None] != own[None, :]

    def limits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least, most, count = np.full(n, np.iinfo(np.int64).max), np.full(n, np.iinfo(np.int64).min), np.zeros(n, int)
        for _, scores, other in scored(batches):
            least = np.minimum(least, np.where(other, scores, np.iinfo(np.int64).max).min(1))
            most = np.maximum(most, np.where(other, scores, np.iinfo(np.int64).min).max(1))
            count += other.sum(1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n)), pa.array(least), pa.array(most), pa.array(count)], ["q", "least", "most", "n"])

    found = vectors.mapInArrow(limits, "q long, least long, most long, n long").groupBy("q").agg(
        F.min("least").alias("least"), F.max("most").alias("most"), F.sum("n").alias("n")).collect()
    few = np.ones(n, bool)  # queries with at most k candidates keep them all
    for r in found:
        few[r["q"]] = r["n"] <= k
        if r["n"] > k:
            low[r["q"]], span[r["q"]] = r["least"], r["most"] - r["least"] + 1
    open_ = ~few
    while open_.any():
        live = np.flatnonzero(open_)
        start, end, need, step = low[live, None], (low + span)[live, None], wanted[live, None], -(-span[live, None] // BINS)

        def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(live), BINS), np.int64)
            for _, scores, other in scored(batches):
                bins = (scores[live] - start) // step
                inside = other[live] & (scores[live] >= start) & (scores[live] < end)
                row = np.broadcast_to(np.arange(len(live))[:, None], bins.shape)
                total += np.bincount(row[inside] * BINS + bins[inside], minlength=total.size).reshape(total.shape)
            above = total[:, ::-1].cumsum(1)[:, ::-1] - total  # lower bins can't hold the k-th best of all
            row, place = np.nonzero((total > 0) & (above < need))
            yield pa.RecordBatch.from_arrays([pa.array(live[row]), pa.array(place), pa.array(total[row, place])], ["q", "bin", "n"])

        counts = vectors.mapInArrow(histogram, "q long, bin long, n long").groupBy("q", "bin").agg(F.sum("n").alias("n"))
        width_of, done = dict(zip(live.tolist(), step[:, 0].tolist())), set()
        for r in sorted(counts.collect(), key=lambda r: (r["q"], -r["bin"])):
            q = r["q"]
            if q in done:
                continue
            if r["n"] < wanted[q]:
                wanted[q] -= r["n"]
                continue
            done.add(q)
            low[q] += r["bin"] * width_of[q]
            open_[q], span[q] = width_of[q] > 1, width_of[q]

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 3  # of this task: query, id, score
        for own, scores, other in scored(batches):
            q, v = np.nonzero(other & (scores >= low[:, None]))
            q, v, s = (np.concatenate(x) for x in zip(best, (q, own[v], scores[q, v])))
            order = np.lexsort((v, -s, q))
            q, v, s = q[order], v[order], s[order]
            keep = np.arange(len(q)) - np.searchsorted(q, q) < k
            best = [q[keep], v[keep], s[keep]]
        yield pa.RecordBatch.from_arrays([pa.array(best[0]), pa.array(ids[best[0]]), pa.array(best[1]), pa.array(best[2])], ["q", "query_id", "vec_id", "score"])

    kept = vectors.mapInArrow(hits, "q long, query_id long, vec_id long, score long")
    top = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id"))), 1, k)
    kept = kept.groupBy("q", "query_id").agg(top.alias("top"))  # at most k hits from each task
    return kept.select("query_id", F.posexplode("top").alias("rank", "hit")).select(
        "query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.s")).alias("score"))


def top_k(vectors: DataFrame, queries: Column, k: int = 5, block: int = 2048) -> DataFrame:
    """The ``k`` best inner products of each query with all other vectors.

    ``vectors``: ``vec_id`` long and ``vector`` array of long; ``queries`` is the condition that
    selects the query rows.  Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``; ties go
    to the lesser id, and a query with fewer candidates gets them all.  Null vectors take no part.
    A vector shorter than a query counts as filled up with zeros, a longer one as cut.  Rows that
    repeat a query's id are never its candidates.  Queries are taken in blocks of about ``block``
    rows, the only data that is sent to every task.
    """
    vectors = stored(vectors.where("vector is not null and vec_id is not null").select("vec_id", "vector"), "vectors")
    chosen = vectors.where(queries)
    blocks = chosen.count() // block + 1
    results = []
    for i in range(blocks):
        rows = sorted(map(tuple, chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).collect()))
        if rows:
            width = max(len(v) for _, v in rows)
            matrix = np.array([list(v) + [0] * (width - len(v)) for _, v in rows], np.int64).reshape(len(rows), width)
            found = _search(vectors, np.array([r[0] for r in rows]), matrix, k)
            results.append(found if blocks == 1 else stored(found, "hits"))
    empty = vectors.where("false").selectExpr("vec_id query_id", "1 rank", "vec_id", "vec_id score")
    return reduce(DataFrame.unionAll, results) if results else empty
