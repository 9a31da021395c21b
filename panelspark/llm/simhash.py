"""Near-duplicate documents by 64-bit SimHash fingerprints and a binary-trie self-join.

Fingerprints are the leaves of a binary trie.  The join walks pairs of trie nodes from the root
down, adds up the bits in which they differ and drops a pair once it exceeds the allowed distance.
To spread the trie over tasks, every fingerprint is rotated so that each of ``max_bits + 1`` blocks
of bits comes first once.  Two fingerprints within the distance agree in at least one block, so
they meet under one of these first blocks, and the walk starts there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from panelspark.llm.shared import component_labels, stored

CHUNK = 1 << 16
MOST_PAIRS = 1 << 20


def _fingerprint(text: str | None, shingle_words: int) -> int:
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    total, votes = len(words) - size + 1, np.zeros(64, np.int64)
    for at in range(0, total, CHUNK):
        n = min(CHUNK, total - at)
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s, _ in zip(shingles, range(n))), "<u8", n)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """SimHash of the text's word shingles as a signed long; 0 for null and wordless texts.

    Words are split at ASCII white space and A-Z lower-cased.  A bit is set if more than half of
    the shingles' XXH64 values (seed 42) have it; repeated shingles vote each time.
    """

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([_fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return hashed(text)


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """Least index reachable from each of ``n`` nodes over the links ``a``-``b``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new


def trie_links(values: np.ndarray, first_bits: int, max_bits: int) -> np.ndarray:
    """Link values that agree in their first ``first_bits`` bits and differ in at most ``max_bits``.

    ``values``: sorted distinct uint64.  Returns for each value the index of the least value it is
    linked to, over any number of links.  Pairs of nodes are walked in bounded portions, and found
    pairs are merged at once, so memory does not grow with the number of pairs.
    """
    label = np.arange(len(values))
    if len(values) < 2:
        return label
    starts = np.flatnonzero(np.r_[True, np.diff(values >> np.uint64(64 - first_bits)) != 0])
    ends = np.r_[starts[1:], len(values)]
    todo = [(first_bits, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    ones: dict[int, np.ndarray] = {}
    while todo:
        depth, pairs = todo.pop()
        a0, a2, b0, b2, apart = pairs
        same = a0 == b0
        pairs = pairs[:, ~same | (a2 - a0 > 1)]
        leaf = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        x, y = pairs[0, leaf], pairs[2, leaf]
        near = np.bitwise_count(values[x] ^ values[y]) <= max_bits
        if near.any():
            label = label[_forest(np.r_[label[x[near]], np.arange(len(label))], np.r_[label[y[near]], label], len(label))]
        pairs = pairs[:, ~leaf]
        if not pairs.size:
            continue
        if pairs.shape[1] > MOST_PAIRS:
            todo += [(depth, part) for part in np.array_split(pairs, 2, axis=1)]
            continue
        if depth not in ones:
            bit = (values >> np.uint64(63 - depth)) & np.uint64(1)
            ones[depth] = np.r_[0, np.cumsum(bit.astype(np.int64))]
        a0, a2, b0, b2, apart = pairs
        count, same = ones[depth], a0 == b0
        a1, b1 = a2 - count[a2] + count[a0], b2 - count[b2] + count[b0]
        children = np.concatenate([
            np.stack([a0, a1, b0, b1, apart]), np.stack([a1, a2, b1, b2, apart]),
            np.stack([a0, a1, b1, b2, apart + 1]), np.stack([a1, a2, b0, b1, apart + 1])[:, ~same],
        ], axis=1)
        keep = (children[0] < children[1]) & (children[2] < children[3]) & (children[4] <= max_bits)
        todo.append((depth + 1, children[:, keep]))
    return label


def near_links(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that join all values of column ``fingerprint`` within ``max_bits`` bits.

    The links of one task form a forest, so there are fewer of them than values, however many pairs
    lie within the distance; their connected components are those of all such pairs.
    """
    blocks = max_bits + 1
    edges = [64 * i // blocks for i in range(blocks)]
    least = min(64 * (i + 1) // blocks - 64 * i // blocks for i in range(blocks))
    value = F.col("fingerprint")
    turned = [value if not e else F.shiftleft(value, e).bitwiseOR(F.shiftrightunsigned(value, 64 - e)) for e in edges]
    spread = fingerprints.select("fingerprint").distinct().select(F.posexplode(F.array(*turned)).alias("turn", "value"))
    spread = spread.repartition("turn", F.shiftrightunsigned("value", 64 - least))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy().view(np.uint64)) for b in batches]
        if not parts:
            return
        turns, values = (np.concatenate(x) for x in zip(*parts))
        for turn, e in enumerate(edges):
            own = np.sort(values[turns == turn])
            label = trie_links(own, least, max_bits)
            a = np.flatnonzero(label != np.arange(len(own)))
            back = (own << np.uint64(64 - e)) | (own >> np.uint64(e)) if e else own
            yield pa.RecordBatch.from_arrays([pa.array(back[a].view(np.int64)), pa.array(back[label[a]].view(np.int64))], ["a", "b"])

    return spread.mapInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Near-duplicate groups: ``doc_id``, ``fingerprint`` (signed long), ``component_id``.

    One row per input row.  Documents are linked if their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the least ``doc_id`` reachable over links.  Texts without
    words have fingerprint 0 and link to each other.  A group in which every id is null has a null
    component.  Other columns of ``docs`` are ignored.
    """
    marked = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    labels = component_labels(near_links(marked, max_bits)).withColumnRenamed("node", "fingerprint")
    groups = first.join(labels, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    groups = stored(groups, "groups")
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = groups.join(least, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the least ``doc_id``.

    All columns stay.  Repeated rows are copies of each other.  Rows that share an id or have none
    are told apart by their text.
    """
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    near = near_duplicates(docs.select(row.alias("doc_id"), "text"), shingle_words, max_bits)
    kept = near.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(
        F.to_json("doc_id").alias("__row")).distinct()
    marked = docs.withColumn("__row", F.to_json(row))
    return marked.join(kept, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
