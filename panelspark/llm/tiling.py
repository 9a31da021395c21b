"""Benchmark passages in documents, found by greedy string tiling.

Every run of ``min_words`` words that a document shares with a benchmark item is a seed.  For each
document and item that seeds join, the longest common runs are marked one after another, never
overlapping, with running Karp-Rabin hashes.  The marked share of the item's words decides, so a
passage whose sentences were moved around is caught as well.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

# Thai, Lao, Burmese, Khmer, Japanese and Chinese write words without spaces, so each of their letters counts as one.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
WORD = re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
BASE, PRIME = 1_000_003, (1 << 61) - 1


def _windows(words: tuple, free: list[bool], size: int):
    """Start and running hash of every window of ``size`` unmarked words."""
    top, value, run = pow(BASE, size - 1, PRIME), 0, 0
    for i, w in enumerate(words):
        if not free[i] or w < 0:
            value = run = 0
            continue
        if run == size:
            value, run = value - words[i - size] * top, run - 1
        value, run = (value * BASE + w) % PRIME, run + 1
        if run == size:
            yield i - size + 1, value


def tile(item: tuple, text: tuple, min_words: int) -> list[tuple[int, int, int]]:
    """Non-overlapping common runs (start in ``item``, start in ``text``, length), longest first.

    Negative words match nothing.  Runs shorter than ``min_words`` are left out.
    """
    free, open_ = [True] * len(item), [True] * len(text)
    tiles, size = [], max(min_words, len(item) // 2)
    while True:
        places = defaultdict(list)
        for at, value in _windows(text, open_, size):
            places[value].append(at)
        found = []
        for i, value in _windows(item, free, size):
            for j in places.get(value, ()):
                if i and j and free[i - 1] and open_[j - 1] and item[i - 1] == text[j - 1] >= 0:
                    continue  # part of a longer run that starts earlier
                n = 0
                while i + n < len(item) and j + n < len(text) and free[i + n] and open_[j + n] and item[i + n] == text[j + n] >= 0:
                    n += 1
                if n >= size:
                    found.append((n, i, j))
        for n, i, j in sorted(found, key=lambda f: (-f[0], f[1], f[2])):
            if all(free[i:i + n]) and all(open_[j:j + n]):
                tiles.append((i, j, n))
                free[i:i + n] = open_[j:j + n] = [False] * n
        if found:
            continue  # a run that lost part of its words to a longer one may still have enough left
        if size == min_words:
            return tiles
        size = max(min_words, size // 2)


class Benchmark:
    """Seeds of a block of benchmark items, ready to be sent to the executors.

    Takes items of ``min_words`` words or more, up to ``max_words`` if given.
    """

    def __init__(self, items: list[tuple[int, str]], min_words: int, max_words: float = float("inf")):
        self.min_words, self.ids, self.words, self.number = min_words, [], [], {}
        for item_id, text in items:
            words = WORD.findall((text or "").lower())
            if min_words <= len(words) <= max_words:
                self.ids.append(item_id)
                self.words.append(tuple(self.number.setdefault(w, len(self.number)) for w in words))
        flat = np.array([w for words in self.words for w in (*words, -1)], np.int64)
        owner = np.repeat(np.arange(len(self.words)), [len(w) + 1 for w in self.words])
        places, hashes = self.seeds(flat)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.owner = hashes[order], owner[places[order]]

    def seeds(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and hash of every run of ``min_words`` known words."""
        n = len(words) - self.min_words + 1
        if n <= 0:
            return np.array([], int), np.array([], np.uint64)
        value, known = np.zeros(n, np.uint64), np.ones(n, bool)
        for k in range(self.min_words):
            part = words[k:k + n]
            value = value * np.uint64(0x9E3779B97F4A7C15) + part.astype(np.uint64) + np.uint64(1)
            known &= part >= 0
        places = np.flatnonzero(known)
        return places, value[places]

    def find(self, text: str | None, min_coverage: float, tiled) -> list[dict]:
        """Items of which ``text`` holds at least ``min_coverage``, with the marked share."""
        spoken = WORD.findall((text or "").lower())
        words = np.fromiter(map(self.number.get, spoken, iter(lambda: -1, None)), np.int64, len(spoken))
        places, hashes = self.seeds(words)
        if not len(self.hashes) or not len(places):
            return []
        low, high = np.searchsorted(self.hashes, hashes, "left"), np.searchsorted(self.hashes, hashes, "right")
        hit = high > low
        by_item = defaultdict(list)
        for place, a, b in zip(places[hit].tolist(), low[hit].tolist(), high[hit].tolist()):
            for item in set(self.owner[a:b].tolist()):
                by_item[item].append(place)
        found = []
        for item, starts in sorted(by_item.items()):
            covered = np.unique(np.add.outer(starts, np.arange(self.min_words)))
            if len(covered) < min_coverage * len(self.words[item]):
                continue
            gaps = np.flatnonzero(np.diff(covered) > 1) + 1
            near = np.insert(words[covered], gaps, -1)
            origin = np.insert(covered, gaps, -1)
            tiles = tiled(self.words[item], tuple(near.tolist()), self.min_words)
            coverage = sum(n for _, _, n in tiles) / len(self.words[item])
            if coverage >= min_coverage:
                found.append({"item_id": self.ids[item], "coverage": coverage, "tiles": [
                    {"item_word": i, "text_word": int(origin[j]), "words": n} for i, j, n in tiles]})
        return found


def benchmark_blocks(benchmark: DataFrame, min_words: int = 5, block_characters: int = 20_000_000) -> list[Benchmark]:
    """The benchmark in blocks of about ``block_characters`` each, which bounds what is broadcast.

    Items shorter than a seed get blocks of their own by length, where the whole item is the seed.
    """
    rows = benchmark.select("item_id", "text").where("text is not null").distinct()
    total = rows.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    n = total // block_characters + 1
    part = F.pmod(F.xxhash64("text"), F.lit(n))
    blocks = []
    for i in range(n):
        items = sorted(map(tuple, rows.where(part == i).collect()), key=str)
        short = [Benchmark(items, size, size) for size in range(1, min_words)]
        blocks += [Benchmark(items, min_words), *(b for b in short if b.ids)]
    return blocks


def leaks(text: Column, blocks: list[Benchmark], min_coverage: float = 0.8) -> Column:
    """Array of the benchmark items a text holds: ``item_id``, ``coverage`` and the marked ``tiles``.

    Null and empty texts hold none.  Items with fewer words than a seed count if they occur whole.
    """

    def column(block: Benchmark) -> Column:
        @F.pandas_udf("array<struct<item_id:long,coverage:double,tiles:array<struct<item_word:int,text_word:int,words:int>>>>")
        def found(texts: pd.Series) -> pd.Series:
            tiled = lru_cache(4096)(tile)
            return pd.Series([block.find(t, min_coverage, tiled) for t in texts], dtype=object)

        return found(text)

    return F.concat(*map(column, blocks))


def leaked_items(docs: DataFrame, benchmark: DataFrame, min_words: int = 5, min_coverage: float = 0.8) -> DataFrame:
    """One row per document and benchmark item it holds: ``doc_id``, ``item_id``, ``coverage``, ``tiles``.

    ``coverage`` is the share of the item's words inside common runs of ``min_words`` words or more.
    Documents that hold no item have no row; repeated documents repeat their rows.
    """
    found = leaks(F.col("text"), benchmark_blocks(benchmark, min_words), min_coverage)
    return docs.select("doc_id", F.explode(found).alias("leak")).select("doc_id", "leak.*")
