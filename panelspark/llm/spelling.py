"""Spelling variants: words that differ by one letter, found in tries of letter counts.

One inserted, deleted or replaced letter changes the counts of a word's letters by at most one more and
one less.  So words are arranged in a trie by how often each group of letters occurs in them, level by
level.  A depth-first search for a word follows all branches that stay within one surplus and one
deficit, and compares the words at the leaves it reaches letter by letter.

Two such words also share their first or their last letters.  That splits the vocabulary into blocks,
each searched in a task of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from panelspark.llm.shared import stored

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
WORD = re.compile("[a-zÀ-ÿ]+")
SHORT = 32  # longer words are compared one by one
LEAF = 24  # a node of so few words isn't divided further
MOST_PAIRS = 200_000  # compared at once
GUESTS = 20_000  # words from other parts that are searched at once
MOST_WORDS = 400_000  # counted in a task before it passes them on
# Frequent letters of European languages stand alone; all letters not listed share one more group.
LETTER_GROUPS = ("e", "n", "a", "i", "o", "t", "r", "h", "s", "u", "l", "c", "d", "fg", "bp", "mw", "óéè", "yzx")


def word_counts(docs: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """Words of all texts (``word``, ``n``) with A-Z in lower case; null texts have none."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])
            seen.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                words = WORD.findall((text.as_py() or "").encode().translate(LOWER).decode())
                seen.update(w for w in words if len(w) >= min_letters)
                if len(seen) > MOST_WORDS:
                    yield counted()
        yield counted()

    counts = docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count)


def one_edit_apart(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced code point turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = 0
    while at < len(a) and a[at] == b[at]:
        at += 1
    return a[at + (len(a) == len(b)):] == b[at + 1:]


class CountTrie:
    """Words by their letter counts, one level for each group of letters.

    The words are sorted by their counts, so a node of the trie is a range of rows that begin with the
    same counts.
    """

    def __init__(self, words: list[str], groups: tuple[str, ...] = LETTER_GROUPS):
        self.groups = groups
        rows = self.counts(words)
        order = np.lexsort(rows.T[::-1])
        self.rows, self.words = rows[order], [words[i] for i in order]
        self.letters = self.first_letters(self.words)

    def counts(self, words: list[str]) -> np.ndarray:
        columns = [sum(np.fromiter((w.count(letter) for w in words), np.int32, len(words)) for letter in g) for g in self.groups]
        counts = np.stack([*columns, np.fromiter(map(len, words), np.int32, len(words)) - sum(columns)], 1)
        return np.minimum(counts, 100).astype(np.int8)  # greater counts only let more words through to the comparison

    @staticmethod
    def first_letters(words: list[str]) -> np.ndarray:
        return np.array(words, f"U{SHORT}").view(np.uint32).reshape(len(words), SHORT)

    def near(self, words: list[str] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of places in ``words`` (default: the trie's own) and in ``self.words`` that are one edit apart."""
        if words is None:
            words, counts, letters = self.words, self.rows, self.letters
        else:
            counts, letters = self.counts(words), self.first_letters(words)
        every = np.ones(len(words), bool)
        # A range of rows, their level, and the words searched below it: may they have one more, one less?
        todo = [(0, len(self.words), 0, np.arange(len(words)), every, every)]
        while todo:
            low, high, level, live, more, less = todo.pop()
            if not len(live):
                continue
            if high - low <= LEAF or level == counts.shape[1]:
                step = max(1, MOST_PAIRS // len(live))
                for at in range(low, high, step):
                    by = self.rows[None, at:min(at + step, high), level:] - counts[live, None, level:]
                    fits = (np.maximum(by, 0).sum(2) <= more[:, None]) & (np.maximum(-by, 0).sum(2) <= less[:, None])
                    i, j = np.nonzero(fits)
                    if len(i):
                        yield self._verified(words, letters, live[i], j + at)
                continue
            values = self.rows[low:high, level]
            starts = np.flatnonzero(np.diff(values, prepend=-1))
            own = counts[live, level]
            for start, end in zip(starts.tolist(), [*starts[1:].tolist(), high - low]):
                by = values[start] - own
                kept = np.flatnonzero((by == 0) | ((by == 1) & more) | ((by == -1) & less))
                by = by[kept]
                todo.append((low + start, low + end, level + 1, live[kept], more[kept] & (by != 1), less[kept] & (by != -1)))

    def _verified(self, words: list[str], letters: np.ndarray, i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b = letters[i], self.letters[j]
        longer = ((a != 0).sum(1) > (b != 0).sum(1))[:, None]
        a, b = np.where(longer, b, a), np.where(longer, a, b)
        differ = a != b
        first = differ.argmax(1)[:, None]
        later = np.arange(SHORT - 1) >= first
        moved = ~((a[:, :-1] != b[:, 1:]) & later).any(1) & (a[:, -1] == 0)
        near = np.where((a != 0).sum(1) == (b != 0).sum(1), differ.sum(1) == 1, moved)
        for at in np.flatnonzero((a[:, -1] != 0) | (b[:, -1] != 0)):  # too long for this comparison
            near[at] = one_edit_apart(words[i[at]], self.words[j[at]])
        return i[near], j[near]


def near_words(words: DataFrame, min_letters: int, block: int = 100_000) -> DataFrame:
    """For each word with near ones: ``word``, ``n_near`` and ``best``, the near word of greatest ``n``.

    ``words``: distinct ``word`` of at least ``min_letters`` letters, and ``n``.  Two near words share
    their first or last ``(min_letters - 1) // 2`` letters, so each word goes to two blocks.  A block
    of more than ``block`` words is split; its words are then searched in all its parts.
    """
    letters = (min_letters - 1) // 2
    ends = F.array(F.concat(F.lit("<"), F.left("word", F.lit(letters))), F.concat(F.lit(">"), F.right("word", F.lit(letters))))
    placed = words.select("word", "n", F.explode(ends).alias("ends"))
    large = placed.groupBy("ends").count().where(F.col("count") > block).select("ends", F.expr(f"int(count div {block} + 1)").alias("parts"))
    home = F.pmod(F.xxhash64("word"), F.col("parts"))
    placed = placed.join(large, "ends", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).select(
        "ends", "word", "n", home.alias("home"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    placed = placed.select("ends", "part", (F.col("home") != F.col("part")).alias("guest"), "word", "n")

    def best_matches(ends: str, trie: CountTrie, n: np.ndarray, rank: np.ndarray, words: list[str] | None = None) -> pa.RecordBatch:
        """For each word with matches: how many, and the most frequent one."""
        i, j = (np.concatenate(x) for x in zip((np.zeros(0, int),) * 2, *trie.near(words)))
        words = trie.words if words is None else words
        if ends[0] == ">":  # those that share their first letters too are found there
            once = np.array([words[a][:letters] != trie.words[b][:letters] for a, b in zip(i, j)], bool)
            i, j = i[once], j[once]
        order = np.lexsort((rank[j], -n[j], i))
        i, j = i[order], j[order]
        own, first, count = np.unique(i, return_index=True, return_counts=True)
        best = j[first]
        return pa.RecordBatch.from_arrays([
            pa.array([words[a] for a in own], pa.string()), pa.array(count), pa.array(n[best]),
            pa.array([trie.words[b] for b in best], pa.string())], ["word", "n_near", "n", "near"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (ends, _), members in groupby(rows, itemgetter(0, 1)):
            trie = None
            for guest, group in groupby(members, itemgetter(2)):  # words at home come first
                if not guest:
                    count = {word: n for _, _, _, word, n in group}
                    trie = CountTrie(list(count))
                    n = np.array([count[word] for word in trie.words])
                    rank = np.argsort(np.argsort(np.array(trie.words, object)))
                    yield best_matches(ends, trie, n, rank)
                elif trie:
                    while part := [row[3] for row in islice(group, GUESTS)]:
                        yield best_matches(ends, trie, n, rank, part)

    found = placed.repartition("ends", "part").sortWithinPartitions("ends", "part", "guest").mapInArrow(
        search, "word string, n_near long, n long, near string")
    best = F.min(F.struct((-F.col("n")).alias("least"), F.col("near").alias("word"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.struct(F.col("best.word").alias("word"), (-F.col("best.least")).alias("n")).alias("best"))


def spelling_variants(docs: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Every frequent enough word of ``docs.text`` with the usual form that it is a variant of.

    Columns: ``word``, ``n`` (how often it occurs), ``n_near`` (words one edit away), ``form`` and
    ``form_n`` (its most frequent near word, ties in code-point order, if that occurs at least
    ``ratio`` times as often; else null) and ``root`` (the last of the forms that lead on from it; the
    word itself if it has none).  Null and empty texts have no words; repeated rows count each time.
    """
    words = stored(word_counts(docs, min_letters, min_count), "words")
    usual = F.when(F.col("best.n") >= ratio * F.col("n"), F.col("best"))
    found = stored(words.join(near_words(words, min_letters), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), usual["word"].alias("form"), usual["n"].alias("form_n")), "forms")
    links = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps that a link takes; n grows at every step, so there are few
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(links.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("grew")), "roots")
        links = longer.select("word", "root")
        if longer.where("grew").isEmpty():
            break
    return found.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
