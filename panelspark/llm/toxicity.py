"""Toxicity scores learned from document labels by multiple-instance learning.

A label says that a document is toxic, not which sentence is.  The model gives every sentence a
probability and joins them by noisy-or: a document is clean only if each of its sentences is.  The
sentence weights are fitted on the document labels alone, and afterwards point out the offending
sentences.

A sentence's features are its lower-case words and their stems: the first three to six letters,
written with a ``*``.  Stems catch inflected and compound forms that occur once each.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
HEAD = re.compile(r"(?<!\w)\w{1,3}")
STEMS = (3, 4, 5, 6)


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: log-odds by word or stem; ``bias``: log-odds of a sentence that holds any of
    them; ``leak``: probability that a document is toxic for a reason no word explains."""

    weights: dict[str, float]
    bias: float
    leak: float


def _features(text: Column) -> Column:
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"(?U)\W+"))
    stems = [F.transform(F.filter(words, lambda w: F.length(w) > k), lambda w: F.concat(F.left(w, F.lit(k)), F.lit("*")))
             for k in STEMS]
    return F.array_distinct(F.concat(words, *stems))


def _evidence(text: str, known: frozenset, heads: frozenset) -> list[tuple[int, int, set]]:
    """Start, end and known features of each sentence that has any.  ``heads``: their first letters."""
    low = text.lower()
    if len(low) != len(text):  # a few capitals grow when lower-cased, which would shift the offsets
        low = "".join(c.lower()[0] for c in text)
    found = []
    for m in SENTENCE.finditer(low):
        if not heads.isdisjoint(HEAD.findall(m.group())):
            words = set(WORD.findall(m.group()))
            hit = known & (words | {w[:k] + "*" for w in words for k in STEMS if len(w) > k})
            if hit:
                found.append((m.start(), m.end(), hit))
    return found


def _heads(known: frozenset) -> frozenset:
    return frozenset(w.rstrip("*")[:3] for w in known)


def fit_toxicity(labelled: DataFrame, max_documents: int = 8000, min_evidence: float = 15.0, max_words: int = 500,
                 steps: int = 600) -> ToxicityModel:
    """Fit on ``labelled`` (``text`` string, ``toxic`` 0/1).

    Learns from at most ``max_documents`` rows, those with the least text hash.  Words and stems
    count if their frequency differs between the two labels by a log-likelihood ratio of
    ``min_evidence`` or more; the ``max_words`` strongest stay.  Rows with a null label are ignored, null texts are
    empty.  Without toxic or without clean rows the model scores every text by the share of toxic
    rows (0 if there are no rows).
    """
    rows = labelled.where("toxic is not null").select(F.coalesce("text", F.lit("")).alias("text"), "toxic")
    rows = rows.withColumn("at", F.xxhash64("text")).orderBy("at", "toxic").limit(max_documents)
    rows = rows.repartition("at").persist()  # a limit leaves them in one partition
    totals = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel({}, 0.0, toxic / max(1, clean + toxic))
    counts = rows.select(F.explode(_features(F.col("text"))).alias("word"), "toxic").where("word <> ''")
    counts = counts.groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    part = lambda n, share: F.when(n > 0, n * F.log(n / ((F.col("t") + F.col("c")) * share))).otherwise(0.0)
    share = toxic / (clean + toxic)
    ratio = 2 * (part(F.col("t"), share) + part(F.col("c"), 1 - share))
    best = counts.withColumn("ratio", ratio).where(F.col("ratio") >= min_evidence).orderBy(F.desc("ratio"), "word")
    words = [r["word"] for r in best.limit(max_words).collect()]
    place, known = {w: i for i, w in enumerate(words)}, frozenset(words)
    heads = _heads(known)

    @F.pandas_udf("array<array<int>>")
    def seen(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [sorted(place[w] for w in hit) for _, _, hit in _evidence(t, known, heads)])

    data = rows.select("toxic", seen("text").alias("seen")).collect()
    rows.unpersist()
    return _fit(words, [r["seen"] for r in data], np.array([r["toxic"] for r in data], float), steps)


def _fit(words: list[str], seen: list[list[list[int]]], toxic: np.ndarray, steps: int) -> ToxicityModel:
    """Maximum likelihood with a Gaussian prior on the word weights, by Adam on all rows at once."""
    doc = np.array([d for d, sentences in enumerate(seen) for _ in sentences], int)
    flat = [hit for sentences in seen for hit in sentences]
    owner = np.array([s for s, hit in enumerate(flat) for _ in hit], int)
    column = np.array([w for hit in flat for w in hit], int)
    theta = np.zeros(len(words) + 2)  # word weights, bias, log-odds of the leak
    theta[-1] = -3.0
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[-2] + np.bincount(owner, theta[column], len(flat))
        # -log(1 - p) of a document is the sum of softplus(z) over its sentences and the leak
        harm = np.bincount(doc, np.logaddexp(0, z), len(toxic)) + np.logaddexp(0, theta[-1])
        slope = np.where(toxic == 1, -1 / np.expm1(np.clip(harm, 1e-9, 500)), 1.0)
        by_sentence = slope[doc] / (1 + np.exp(-z))
        gradient = np.concatenate([
            np.bincount(column, by_sentence[owner], len(words)) + 0.1 * theta[:-2],
            [by_sentence.sum() + 0.1 * theta[-2], slope.sum() / (1 + np.exp(-theta[-1]))],
        ])
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        theta -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    weights = {w: float(x) for w, x in zip(words, theta)}
    return ToxicityModel(weights, float(theta[-2]), float(1 / (1 + np.exp(-theta[-1]))))


def toxicity(text: Column, model: ToxicityModel, sentence_threshold: float = 0.5) -> Column:
    """Struct of ``score`` (0 to 1) and ``sentences`` (start, end, score), the offending ones.

    Offsets count characters of the text.  A null or empty text gets the score of a text without
    evidence and no sentences.
    """
    known = frozenset(model.weights)
    heads = _heads(known)

    @F.pandas_udf("score double, sentences array<struct<start:int,end:int,score:double>>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        scores, places = [], []
        for t in texts:
            clean, marked = 1 - model.leak, []
            for start, end, hit in _evidence(t or "", known, heads):
                p = 1 / (1 + np.exp(-model.bias - sum(model.weights[w] for w in sorted(hit))))
                clean *= 1 - p
                if p >= sentence_threshold:
                    marked.append({"start": start, "end": end, "score": float(p)})
            scores.append(1 - clean)
            places.append(marked)
        return pd.DataFrame({"score": np.array(scores, float), "sentences": pd.Series(places, dtype=object)})

    return scored(text)
