"""Training sequences of related documents, packed by lexical retrieval.

Documents are encoded once and written down.  A shuffle then brings documents of similar wording
into the same shard: a tree, grown from a sample, halves the corpus again and again where weighted
terms differ most.  Each task builds BM25 inverted indexes over its shards.  A neighbour in another
shard isn't found; the tree makes that rarer but doesn't rule it out.  A seed document opens a window, its best unused neighbours fill
it, and the last one is cut where the window ends; its rest is the next seed.  So windows are full,
and only the last one of a task can be short.  That one is cut into sequences whose lengths are
powers of two, which need no padding.  Term weights use the document frequencies of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from panelspark.llm.shared import stored
from panelspark.llm.tokens import load_tokenizer, word_cache

K1, B = 1.2, 0.75
AXES = 64  # of the space in which documents are compared before they are dealt to shards
ENCODED_BYTES = 16 << 20  # of texts that are encoded together
SAMPLE = (20_000, 200_000)  # least and most documents that the tree is grown from


def encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids``: each text's token ids and ``end_id``, as little-endian uint32.

    The first row of each batch also carries ``frequencies``: how many of the batch's documents
    hold each token id, so that nobody has to read the ids again to count them.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, end = word_cache(tokenizer), np.array([end_id], "<u4").tobytes()
        size = max(end_id + 1, load_tokenizer(tokenizer).get_vocab_size())
        for batch in batches:
            step = 1 + batch.num_rows * ENCODED_BYTES // max(batch.nbytes, 1)
            for some in (batch.slice(at, step) for at in range(0, batch.num_rows, step)):
                ids = pc.binary_join_element_wise(cache.encode_all(some.column(1)), end, b"")
                seen = np.zeros(size, "<i4")
                for one in ids:
                    seen[np.frombuffer(one.as_buffer(), "<u4")] += 1  # once for each distinct id
                counts = pa.array([seen.tobytes()] + [None] * (len(ids) - 1), pa.binary())
                yield pa.RecordBatch.from_arrays([some.column(0), ids, counts], ["doc_id", "ids", "frequencies"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary, frequencies binary")


def term_weights(rows: DataFrame) -> np.ndarray:
    """BM25's inverse document frequency by token id, over all rows of :func:`encoded`.

    The driver receives one number per token of the vocabulary.
    """

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(x.as_py(), "<i4").astype(np.int64) for batch in batches for x in batch.column(0))
        if not np.isscalar(total):
            terms = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(total[terms])], ["term", "n"])

    counts = rows.where("frequencies is not null").select("frequencies").mapInArrow(added, "term long, n long")
    counts = counts.groupBy("term").agg(F.sum("n").alias("n")).collect()
    documents = rows.count()
    weights = np.zeros(max((r["term"] for r in counts), default=0) + 1, np.float32)
    for r in counts:
        weights[r["term"]] = np.log(1 + (documents - r["n"] + 0.5) / (r["n"] + 0.5))
    return weights


@lru_cache(1)
def _axes(vocabulary: int) -> tuple[np.ndarray, np.ndarray]:
    """A random axis and sign for each token id; sums along them keep the angles between documents."""
    draw = np.random.default_rng(0)
    return draw.integers(0, AXES, vocabulary), draw.choice(np.array([-1, 1], np.float32), vocabulary)


def wording(ids: pa.Array, doc_ids: pa.Array, idf: np.ndarray) -> np.ndarray:
    """A row for each document: its weighted terms as a unit vector, and a fraction drawn by its id.

    The fraction parts documents of equal wording, so that many copies don't fill one shard.
    """
    (axes, signs), rows = _axes(len(idf)), np.zeros((len(ids), AXES + 1), np.float32)
    signed = idf * signs
    for row, one in zip(rows, ids):
        terms = np.frombuffer(one.as_py(), "<u4")
        row[:AXES] = np.bincount(axes[terms], signed[terms], AXES)
    rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)
    mixed = doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    rows[:, AXES] = (mixed >> np.uint64(40)) / np.float32(1 << 24)
    return rows


def _side(rows: np.ndarray, axis: np.ndarray) -> np.ndarray:
    return rows[:, :AXES] @ axis + np.float32(1e-3) * rows[:, AXES]


def grown_tree(rows: np.ndarray, tokens: np.ndarray, leaves: int):
    """Nested (axis, limit, leaves below, lower part, upper part) over rows of :func:`wording`; None is a leaf.

    Leaves hold about equally many ``tokens``, which are given by row.
    """
    if leaves < 2 or len(rows) < 2:
        return None
    low = leaves // 2
    centred = rows[:, :AXES] - rows[:, :AXES].mean(0)
    axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
    at = _side(rows, axis)
    order = np.argsort(at)
    reached = np.cumsum(tokens[order])
    limit = at[order[np.searchsorted(reached, reached[-1] * low / leaves)]]
    below = at <= limit
    return axis, limit, low, grown_tree(rows[below], tokens[below], low), grown_tree(rows[~below], tokens[~below], leaves - low)


def leaf_numbers(rows: np.ndarray, tree) -> np.ndarray:
    """The leaf of each row; leaves with near numbers hold similar documents."""
    found, todo = np.zeros(len(rows), np.int64), [(tree, np.arange(len(rows)), 0)]
    while todo:
        node, own, first = todo.pop()
        if node is None or not len(own):
            found[own] = first
            continue
        axis, limit, low, lower, upper = node
        below = _side(rows[own], axis) <= limit
        todo += [(lower, own[below], first), (upper, own[~below], first + low)]
    return found


def related_together(rows: DataFrame, idf: np.ndarray, shard_tokens: int) -> DataFrame:
    """``doc_id`` and ``ids`` of :func:`encoded`, with similar documents in the same partition.

    A partition holds about ``shard_tokens`` tokens.  Where the sample is too small to tell so
    many groups apart, each group is dealt to several partitions by id.
    """
    spark, documents = rows.sparkSession, rows.count()
    wanted = min(max(documents // 200, SAMPLE[0]), SAMPLE[1])

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row.tobytes() for row in wording(batch.column(1), batch.column(0), idf)]
            sizes = [len(x.as_py()) // 4 for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), pa.array(sizes, pa.int64())], ["row", "tokens"])

    some = rows.select("doc_id", "ids")
    some = some if documents <= wanted else some.sample(wanted / documents, 7)
    some = some.mapInArrow(sampled, "row binary, tokens long").collect()
    if not some:
        return rows.select("doc_id", "ids")
    sizes = np.array([r["tokens"] for r in some])
    wanted = max(1, round(sizes.mean() * documents / shard_tokens))
    leaves = max(1, min(wanted, len(some) // 8))
    parts = -(-wanted // leaves)
    tree = grown_tree(np.frombuffer(b"".join(r["row"] for r in some), np.float32).reshape(len(some), -1), sizes, leaves)
    # Numbers that Spark's hash deals to one partition each.
    dealt = spark.range(32 * leaves).groupBy(F.pmod(F.hash("id"), F.lit(leaves)).alias("to")).agg(F.min("id").alias("id")).collect()
    keys = np.arange(leaves)
    for r in dealt:
        keys[r["to"]] = r["id"]

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            where = wording(batch.column(1), batch.column(0), idf)
            part = (where[:, AXES] * parts).astype(np.int64)
            place = keys[leaf_numbers(where, tree)] + (part << 40)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], ["doc_id", "ids", "place"])

    found = rows.select("doc_id", "ids").mapInArrow(placed, "doc_id long, ids binary, place long")
    return found.repartition(leaves * parts, "place").sortWithinPartitions("place", "doc_id").select("doc_id", "ids")


class Index:
    """A BM25 inverted index over the token ids of a few thousand documents.

    Terms that a quarter of the documents hold have a full row of weights, the others a posting list.
    """

    def __init__(self, texts: list[np.ndarray], idf: np.ndarray):
        self.n, vocabulary = len(texts), len(idf)
        lengths = np.array([len(t) for t in texts])
        whole = np.uint32 if self.n * vocabulary < 1 << 32 else np.uint64  # the narrower kind sorts faster
        keys = np.concatenate(texts).astype(whole) + np.repeat(np.arange(self.n, dtype=whole) * whole(vocabulary), lengths)
        keys, often = np.unique(keys, return_counts=True)
        doc, term = (x.astype(np.int64) for x in np.divmod(keys, whole(vocabulary)))
        norm = K1 * (1 - B + B * lengths / lengths.mean())
        weight = (idf[term] * often * (K1 + 1) / (often + norm[doc])).astype(np.float32)
        self.queries = np.split(term, np.searchsorted(doc, np.arange(1, self.n)))

        common = np.flatnonzero(np.bincount(term, minlength=vocabulary) * 4 >= self.n)
        self.row = np.full(vocabulary, -1)
        self.row[common] = np.arange(len(common))
        self.full = np.zeros((len(common), self.n), np.float32)
        held = self.row[term] >= 0
        self.full[self.row[term[held]], doc[held]] = weight[held]

        doc, term, weight = doc[~held], term[~held], weight[~held]
        order = np.argsort(term.astype(np.uint16) if vocabulary <= 1 << 16 else term, kind="stable")
        self.doc, self.weight = doc[order], weight[order].astype(np.float64)
        self.starts = np.searchsorted(term[order], np.arange(vocabulary + 1))

    def scores(self, seed: int) -> np.ndarray:
        """BM25 of every document for all distinct terms of ``seed``."""
        terms = self.queries[seed]
        rows = self.row[terms]
        asked = np.zeros(len(self.full), np.float32)
        asked[rows[rows >= 0]] = 1
        lists = terms[rows < 0]
        spans = [slice(0, 0), *map(slice, self.starts[lists].tolist(), self.starts[lists + 1].tolist())]
        doc, weight = (np.concatenate([held[span] for span in spans]) for held in (self.doc, self.weight))
        return asked @ self.full + np.bincount(doc, weight, self.n)

    def neighbours(self, seed: int) -> np.ndarray:
        """All documents, those most like ``seed`` first, ties in order of position."""
        return np.argsort(-self.scores(seed), kind="stable")


def fill_windows(lengths: list[int], window: int, neighbours) -> list[list[tuple[int, int, int]]]:
    """Windows of pieces (document, start, length) that hold every token once.

    All windows but the last are full.  ``neighbours(seed)`` ranks the documents for a seed.
    """
    at, windows = [0] * len(lengths), []
    for d, n in enumerate(lengths):
        while n - at[d] >= window:
            windows.append([(d, at[d], window)])
            at[d] += window
    left = {d for d, n in enumerate(lengths) if at[d] < n}
    following = iter(range(len(lengths)))
    seed = None
    while left:
        seed = seed if seed in left else next(d for d in following if d in left)
        pieces, room = [], window
        ranked = iter([seed]) if len(left) == 1 else (d for d in (seed, *neighbours(seed).tolist()) if d in left)
        for d in ranked:
            take = min(room, lengths[d] - at[d])
            pieces.append((d, at[d], take))
            at[d], room = at[d] + take, room - take
            if at[d] == lengths[d]:
                left.discard(d)
            seed = d
            if not room:
                break
        windows.append(pieces)
    return windows


def powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Cut a short window into windows whose lengths are falling powers of two."""
    total, cut = sum(n for _, _, n in pieces), []
    todo = pieces[::-1]
    for bit in reversed(range(total.bit_length())):
        if total >> bit & 1:
            room, own = 1 << bit, []
            while room:
                d, start, n = todo.pop()
                take = min(room, n)
                own.append((d, start, take))
                room -= take
                if take < n:
                    todo.append((d, start + take, n - take))
            cut.append(own)
    return cut


def packed(docs: DataFrame, tokenizer: str, window: int = 4096, end_id: int = 2, shard_tokens: int = 4_000_000) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens, one row per piece.

    Columns: ``doc_id``, ``start`` (tokens of the document before the piece), ``ids`` (binary,
    little-endian uint32), ``doc_tokens``, ``sequence_id``, ``offset`` (of the piece in its
    sequence).  Every text is followed by ``end_id``; null and empty texts consist of it alone.
    Every token lies in exactly one piece.  ``tokenizer`` is the path of a tokenizer file that drops
    white space.  ``shard_tokens`` bounds an index, and with it the documents among which a seed
    finds neighbours.  Repeated documents are packed as often as they occur.
    """
    rows = stored(encoded(docs, tokenizer, end_id), "tokens")
    idf = term_weights(rows)
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def sequences(shard: list[tuple], last: bool) -> tuple[list, list]:
        texts = [np.frombuffer(ids, "<u4") for _, ids, _, _ in shard]
        index: list[Index] = []

        def neighbours(seed: int) -> np.ndarray:
            if not index:
                index.append(Index([t[-window:] for t in texts], idf))
            return index[0].neighbours(seed)

        windows = fill_windows([len(t) for t in texts], window, neighbours)
        short = windows.pop() if windows and sum(n for _, _, n in windows[-1]) < window else []
        rest = [(shard[d][0], shard[d][1][4 * start:4 * (start + n)], shard[d][2] + start, shard[d][3]) for d, start, n in short]
        if last:
            windows, rest = windows + powers_of_two(short), []
        return [[(shard[d][0], shard[d][2] + start, shard[d][1][4 * start:4 * (start + n)], shard[d][3]) for d, start, n in w]
                for w in windows], rest

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 36
        shard, tokens = [], 0  # document, its ids from a start on, that start, all its tokens

        def written(last: bool) -> pa.RecordBatch:
            nonlocal number, shard, tokens
            done, shard = sequences(shard, last)
            tokens, out = sum(len(ids) // 4 for _, ids, _, _ in shard), []
            for pieces in done:
                offset = 0
                for doc_id, start, ids, total in pieces:
                    out.append((doc_id, start, ids, total, number, offset))
                    offset += len(ids) // 4
                number += 1
            kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out)) or [[]] * 6, kinds)], names)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = ids.as_py()
                shard.append((doc_id, ids, 0, len(ids) // 4))
                tokens += len(ids) // 4
                if tokens >= shard_tokens:
                    yield written(False)
        if shard:
            yield written(True)

    return related_together(rows, idf, shard_tokens).mapInArrow(
        pack, "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long")
