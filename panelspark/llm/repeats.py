"""Repeated passages removed with merged Burrows-Wheeler transforms (BWTs).

A passage of ``width`` bytes is kept in the document with the least id and removed elsewhere.  Three
steps find it:

1. Texts are cut into overlapping pieces so that equal windows of ``width`` bytes get the same key,
   the least hash inside the window.  Keys deal the pieces to buckets of bounded size.  Of equal
   pieces that a task meets, only the one with the least document is sent on; the others are
   repeated from end to end.  So a passage in very many documents reaches its bucket once a task.
2. In a bucket, equal pieces become one.  The pieces of keys that several documents share, with enough
   bytes beside the hashed ones to fill half a window, go into shards, each with its own BWT.  The BWTs are merged by refining their interleaving: each
   round orders it by a few more of the suffixes' first bytes, and the borders between blocks tell the
   common prefixes.  At ``width`` bytes a block is one repeated interval.
3. Each document gets its repeated windows back and loses the bytes they cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F

from panelspark.llm.shared import stored

GRAM = 16  # bytes that a hash covers
MIX = np.uint64(0x9E3779B97F4A7C15)
PORTION = 2_000_000  # bytes of text that are hashed at once
REMEMBERED = 100_000  # repeated pieces that a task remembers from one portion to the next
SHARD = 125_000  # bytes of a shard's BWT
MERGED = 500_000  # bytes merged at once, unless one key has more; small enough for processor caches


def window_keys(text: np.ndarray, width: int) -> np.ndarray:
    """For every window of ``width`` bytes its key: the least hash of the grams inside."""
    words = np.ndarray(len(text) - 7, "<u8", np.ascontiguousarray(text), strides=(1,)) * MIX
    least = (words[:-8] ^ (words[8:] >> np.uint64(29))) * MIX
    least ^= least >> np.uint64(32)
    span, wanted = 1, width - GRAM + 1
    while 2 * span <= wanted:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    return np.minimum(least[:len(least) - wanted + span], least[wanted - span:]) if wanted > span else least


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _shard(text: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``text`` in the order of their first ``width`` bytes, and their BWT.

    The BWT holds the eight bytes before each suffix as one number, the nearest byte lowest.
    """
    padded = np.r_[text, np.zeros(width + 8, np.uint8)]
    rank = np.unique(np.ndarray(len(text) + width, ">u8", padded, strides=(1,)).astype("<u8"), return_inverse=True)[1]
    known = 8
    while known < width:
        step = min(known, width - known)
        rank = rank * (rank.max() + 1) + np.r_[rank[step:], np.zeros(step, np.int64)]
        known += step
        if known < width:
            rank = np.unique(rank, return_inverse=True)[1]
    order = np.argsort(rank[:len(text)])
    before = np.ndarray(len(text), ">u8", np.r_[np.resize(text[::-1], 8)[::-1], text], strides=(1,))
    return order, before[order].astype("<u8")


def merged_blocks(bwts: list[np.ndarray], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge BWTs of :func:`_shard` by refining their interleaving, eight bytes a round.

    Returns for each place in the merged order the shard it comes from and the number of its block;
    suffixes share a block if their first ``width`` bytes are equal.
    """
    kind = np.uint8 if len(bwts) <= 256 else np.uint16
    shard = np.repeat(np.arange(len(bwts), dtype=kind), [len(b) for b in bwts])
    bwt, block, place = np.concatenate(bwts), np.zeros(len(shard), np.int32), np.arange(len(shard), dtype=np.uint64)
    letters = np.unique(bwt, return_inverse=True)[1].astype(np.uint64) << np.uint64(32)
    for done in range(0, width, 8):
        if width - done < 8:
            letters = bwt & np.uint64(256 ** (width - done) - 1)
            letters = (letters if width - done <= 4 else np.unique(letters, return_inverse=True)[1].astype(np.uint64)) << np.uint64(32)
        before = np.empty_like(letters)  # the bytes before each suffix, in the merged order
        before[np.argsort(shard, kind="stable")] = letters
        before = np.sort(before | place)
        order = (before & np.uint64(0xFFFFFFFF)).astype(np.int64)
        before, block, shard = before >> np.uint64(32), block[order], shard[order]
        block = np.cumsum(np.r_[False, (before[1:] != before[:-1]) | (block[1:] != block[:-1])], dtype=np.int32)
    return shard, block


def first_owner(text: np.ndarray, owner: np.ndarray, width: int, shard_bytes: int = SHARD) -> np.ndarray:
    """For every position the least owner of any equal window of ``width`` bytes.

    ``text``: pieces (no byte 0), each followed by a 0.  ``owner``: the owner by position.
    """
    cuts, ends = [0], np.flatnonzero(text == 0) + 1
    while cuts[-1] < len(text):
        cuts.append(int(ends[max(np.searchsorted(ends, cuts[-1] + shard_bytes, "right") - 1, np.searchsorted(ends, cuts[-1], "right"))]))
    parts = [_shard(text[a:b], width) for a, b in zip(cuts, cuts[1:])]
    shard, block = merged_blocks([bwt for _, bwt in parts], width)
    places = np.empty(len(text), np.int64)
    places[np.argsort(shard, kind="stable")] = np.concatenate([order + a for (order, _), a in zip(parts, cuts)])
    least = np.minimum.reduceat(owner[places], np.flatnonzero(np.r_[True, np.diff(block) != 0]))
    result = np.empty_like(owner)
    result[places] = least[block]
    return result


def _pieces(docs: DataFrame, width: int, buckets: int) -> DataFrame:
    """Packed pieces by bucket: for each piece its key, document, start and bytes.

    Rows with 0 ``docs`` hold runs that are already known to be repeated: document, row, start, end.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=5)
        least: dict[bytes, int] = {}  # repeated pieces with the least document seen in this task

        def packed(texts: list[bytes], ids: list[int], rows: list[int]) -> pa.RecordBatch:
            text = np.frombuffer(b"".join(texts), np.uint8)
            sizes = np.array([len(t) for t in texts])
            begins = np.cumsum(sizes) - sizes
            key = window_keys(text, width)
            doc = np.repeat(np.arange(len(texts), dtype=np.int32), sizes)
            inside = doc[:len(key)] == doc[width - 1:]
            new = np.r_[True, (key[1:] != key[:-1]) | (doc[1:len(key)] != doc[:len(key) - 1])] & inside
            start = np.flatnonzero(new)
            stop = np.flatnonzero(np.r_[new[1:] | ~inside[1:], True] & inside) + width
            mixed = (key[start] * MIX) >> np.uint64(20)
            id_ = np.array(ids, "<i8")[doc[start]]
            order = np.argsort(mixed)
            same = mixed[order[1:]] == mixed[order[:-1]]
            often = np.sort(order[np.r_[same, False] | np.r_[False, same]])
            whole, own = text.tobytes(), id_[often].tolist()
            equal = [whole[a:b] for a, b in zip(start[often].tolist(), stop[often].tolist())]
            if len(least) > REMEMBERED:
                least.clear()
            for piece, i in zip(equal, own):
                if least.setdefault(piece, i) > i:
                    least[piece] = i
            known = np.zeros(len(start), bool)
            known[often] = [least[piece] < i for piece, i in zip(equal, own)]
            out = []
            if known.any():
                a, b = start[known], stop[known]
                new = np.r_[True, (doc[a[1:]] != doc[a[:-1]]) | (a[1:] > b[:-1])]
                a, b, of = a[new], b[np.r_[new[1:], True]], doc[a[new]]
                fields = [np.array(ids, "<i8")[of], np.array(rows, "<i8")[of], a - begins[of], b - begins[of]]
                out.append((rows[0] % buckets, 0, len(a), packer.compress(np.stack(fields).tobytes())))
                start, stop, mixed = start[~known], stop[~known], mixed[~known]
            bucket = (mixed % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            for b in np.flatnonzero(np.diff(edges)):
                own = order[edges[b]:edges[b + 1]]
                of, length = doc[start[own]], stop[own] - start[own]
                docs_, of = np.unique(of, return_inverse=True)
                fields = [np.array(ids, "<i8")[docs_], np.array(rows, "<i8")[docs_], of.astype("<u4"), (mixed[own] // np.uint64(buckets)).astype("<u4"),
                          (start[own] - begins[doc[start[own]]]).astype("<i8"), length.astype("<u4"), text[_ranges(start[own], length)]]
                out.append((int(b), len(docs_), len(own), packer.compress(b"".join(f.tobytes() for f in fields))))
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                              ["bucket", "docs", "pieces", "data"])

        texts, ids, rows, size = [], [], [], 0
        for batch in batches:
            for i, row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                text = text.as_py()
                if len(text) >= width:
                    texts.append(text)
                    ids.append(i)
                    rows.append(row)
                    size += len(text)
                if size > PORTION:
                    yield packed(texts, ids, rows)
                    texts, ids, rows, size = [], [], [], 0
        if texts:
            yield packed(texts, ids, rows)

    return docs.mapInArrow(cut, "bucket long, docs long, pieces long, data binary")


def _unpacked(docs: int, pieces: int, data: bytes) -> list[np.ndarray]:
    raw, at, out = zstandard.ZstdDecompressor().decompress(data), 0, []
    for kind, n in (("<i8", docs), ("<i8", docs), ("<u4", pieces), ("<u4", pieces), ("<i8", pieces), ("<u4", pieces)):
        out.append(np.frombuffer(raw, kind, n, at))
        at += out[-1].nbytes
    ids, rows, of, key, start, size = out
    return [ids[of], rows[of], key, start, size.astype(np.int64), np.frombuffer(raw, np.uint8, offset=at)]


def _shared(group: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The places of all groups that several owners share, one group after another in ascending order."""
    order = np.argsort(group)
    new = np.flatnonzero(np.r_[True, group[order[1:]] != group[order[:-1]]][:len(order)])
    if not len(new):
        return order
    several = np.minimum.reduceat(owner[order], new) < np.maximum.reduceat(owner[order], new)
    return order[np.repeat(several, np.diff(np.r_[new, len(order)]))]


def may_share_windows(text: np.ndarray, size: np.ndarray, owner: np.ndarray, width: int) -> np.ndarray:
    """Which pieces may share a window of ``width`` bytes with a piece of another owner.

    ``text``: pieces of one key each, with a byte after each that counts in ``size``.  All windows of a
    piece hold its least gram, and to the left or right of it at least half of their other bytes.  So
    pieces that share a window also share the gram with that many bytes on one side.
    """
    at, half = np.cumsum(size) - size, (width - GRAM) // 2
    gram = np.r_[window_keys(text, GRAM), np.zeros(GRAM - 1, np.uint64)]
    gram[_ranges(at + size - GRAM, np.full(len(at), GRAM))] = np.iinfo(np.uint64).max  # these reach past their piece
    spot = np.flatnonzero(gram == np.repeat(np.minimum.reduceat(gram, at), size))
    piece = np.searchsorted(at, spot, "right") - 1
    left, right = spot - half >= at[piece], spot + GRAM + half < (at + size)[piece]
    begin, piece = np.r_[spot[left] - half, spot[right]], np.r_[piece[left], piece[right]]
    words, side = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)), np.zeros(len(begin), np.uint64)
    for i in (*range(0, half + GRAM - 8, 8), half + GRAM - 8):
        side = (side ^ (side >> np.uint64(29)) ^ words[begin + i]) * MIX
    found = np.zeros(len(at), bool)
    found[piece[_shared(side, owner[piece])]] = True
    return found


def _repeated(parts: list[list[np.ndarray]], width: int) -> tuple[np.ndarray, ...]:
    """Runs of repeated windows in a bucket: document, row, first byte, end."""
    ids, rows, key, start, size, text = (np.concatenate(p) for p in zip(*parts))
    begin = np.cumsum(size) - size
    live = _shared(key, ids)
    ids, rows, start, size, begin = ids[live], rows[live], start[live], size[live], begin[live]
    whole = text.tobytes()
    number: dict[bytes, int] = {}  # equal pieces count once, with their least document
    kind = np.fromiter((number.setdefault(whole[a:a + n], len(number)) for a, n in zip(begin.tolist(), size.tolist())), np.int64, len(live))
    if not number:
        return ids, rows, start, start
    least = np.full(len(number), np.iinfo(np.int64).max)
    np.minimum.at(least, kind, ids)
    length = np.array([len(p) for p in number])
    distinct, kind_key = list(number), key[live][np.unique(kind, return_index=True)[1]].astype(np.int64)

    def portions(chosen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """A few keys' pieces at a time, as they are numbered in the order of their keys: numbers, sizes, text."""
        new = np.flatnonzero(np.diff(kind_key[chosen], prepend=-1) != 0)
        part = (np.cumsum(length[chosen] + 1) - length[chosen] - 1)[new] // MERGED
        for some in np.split(chosen, new[np.diff(part, prepend=0) != 0]):
            yield some, length[some] + 1, np.frombuffer(b"\xff".join([*(distinct[i] for i in some.tolist()), b""]), np.uint8)

    chosen = [some[may_share_windows(joined, size_, least[some], width)] for some, size_, joined in portions(np.arange(len(number)))]
    chosen, found = np.concatenate(chosen), [(np.zeros(0, np.int64),) * 3]
    for some, size_, joined in portions(chosen) if len(chosen) else ():
        at, owner = np.cumsum(size_) - size_, np.repeat(least[some], size_)
        earlier = first_owner(joined + np.uint8(1), owner, width) < owner  # UTF-8 has no byte 255
        earlier[_ranges(at + size_ - width, np.full(len(some), width))] = False  # no whole window starts here
        edge = np.flatnonzero(np.diff(earlier, prepend=False, append=False)).reshape(-1, 2)
        piece = np.searchsorted(at, edge[:, 0], "right") - 1
        found.append((some[piece], edge[:, 0] - at[piece], edge[:, 1] - at[piece] + width - 1))
    # the least document of a piece loses the windows found above, every other document the whole piece
    of, begin, end = (np.concatenate(f) for f in zip(*found))
    runs = np.bincount(of, minlength=len(number))
    other, own = np.flatnonzero(ids > least[kind]), np.flatnonzero(ids == least[kind])
    run, own = _ranges((np.cumsum(runs) - runs)[kind[own]], runs[kind[own]]), np.repeat(own, runs[kind[own]])
    who = np.r_[other, own]
    return (ids[who], rows[who], np.r_[start[other], start[own] + begin[run]], np.r_[start[other] + size[other], start[own] + end[run]])


def without_repeats(docs: DataFrame, width: int = 50, bucket_bytes: int = 12_000_000) -> DataFrame:
    """Remove every byte covered by ``width`` (even, 24 or more) bytes that also start in a document with a lesser id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (removed runs:
    ``start``, ``end`` in bytes) and ``kept`` (the remaining bytes).  Null texts count as empty.
    Matches never cross documents and are judged on the input.  Rows that repeat an id don't remove
    each other's passages; rows without an id come after all others.  ``bucket_bytes`` is the text
    that one bucket stands for.
    """
    id_, text = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)), F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select("doc_id", id_.alias("id"), F.xxhash64("text").alias("row"), text.alias("text"))
    buckets = (rows.agg(F.sum(F.length("text"))).first()[0] or 0) // bucket_bytes + 1
    pieces = _pieces(rows.select("id", "row", "text"), width, buckets).repartition(4 * buckets, "bucket").sortWithinPartitions("bucket")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(parts: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c) for c in _repeated(parts, width)], ["id", "row", "start", "end"])

        now, parts = None, []
        for batch in batches:
            for bucket, n, m, data in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3)):
                data = data.as_py()
                if bucket != now and parts:
                    yield found(parts)
                    parts = []
                now = bucket
                if n:
                    parts.append(_unpacked(n, m, data))
                else:
                    known = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "<i8").reshape(4, m)
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in known], ["id", "row", "start", "end"])
        if parts:
            yield found(parts)

    runs = stored(pieces.mapInArrow(find, "id long, row long, start long, end long"), "repeats")
    runs = runs.groupBy("id", "row").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("runs"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]
        for batch in batches:
            out = []
            for text, found in zip(batch.column(1), batch.column(2)):
                text, spans = text.as_py(), []
                for run in found.as_py() or ():
                    if spans and run["start"] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], run["end"])
                    else:
                        spans.append(dict(run))
                edges = [0, *(x for s in spans for x in (s["start"], s["end"])), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                out.append((len(text), len(text) - len(kept), spans, kept))
            columns = [pa.array(c, k) for c, k in zip(list(zip(*out)) or [[]] * 4, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), *columns], ["doc_id", "n_bytes", "n_removed", "spans", "kept"])

    joined = rows.join(runs, ["id", "row"], "left").select("doc_id", "text", "runs")
    return joined.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, kept binary")
