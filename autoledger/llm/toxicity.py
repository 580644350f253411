"""Toxic documents by multiple-instance learning.

Labels exist for whole documents only. Each sentence gets a score from its words, and a document is
toxic if any sentence is: its score is the noisy-or of its sentences' scores, 1 - prod(1 - s). Training
fits the word weights to the document labels through that formula, so the weight lands on the sentences
that explain the label, and the fitted sentence scores locate them in any text. Sentences with a low score
are background and do not add up, so a clean text stays clean at any length.

A word's features are the word and its first letters, which also cover inflected forms.

The model is fitted on a bounded sample of the labelled documents (``per_class`` of each label, with a
keyed order); every document is scored over its whole text. Empty and null texts get the score of a text
without any known word. A label row without id or label is ignored; of several labels the highest holds.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.llm.common import written

TOKEN = re.compile(r"[^\W\d_]+|[.!?\n]")
ENDS = frozenset(".!?\n")
PREFIXES = (4, 5, 6)
#: Labelled documents of each class in the training sample.
PER_CLASS = 3000
#: A feature needs this many documents of the sample, and the model keeps this many features.
LEAST_DOCUMENTS = 5
MOST_FEATURES = 4096
#: Words whose weights a worker remembers.
REMEMBERED = 100_000
#: A sentence without known words is toxic with the odds exp(BIAS).
BIAS = -6.0
#: Below this chance a sentence is background: only the likeliest of them counts, however many a text has.
EVIDENCE = 0.2


def features(word: str) -> list[str]:
    return [word + "$", *[word[:n] for n in PREFIXES if len(word) >= n]]


@dataclass(frozen=True)
class Model:
    weights: dict[str, float]
    bias: float
    leak: float  # what every document has, so that empty texts have a score

    def word_weight(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in features(word))


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> DataFrame:
    """(toxic, text) of at most ``per_class`` documents of each label."""
    given = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.xxhash64(F.lit(5), "doc_id")
    picked = given.where("toxic = 1").orderBy(order).limit(per_class).unionByName(
        given.where("toxic = 0").orderBy(order).limit(per_class)
    )  # at most 2 * per_class rows of two numbers are broadcast
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id").select("toxic", "text")


def _feature_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many toxic and other documents of a batch have each feature."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for y, text in zip(batch.toxic, batch.text):
            words = set(TOKEN.findall(text.lower())) - ENDS
            counts[int(y)].update({f for w in words for f in features(w)})
        names = sorted(counts[0].keys() | counts[1].keys())
        yield pd.DataFrame({"feature": names, "toxic": [counts[1][f] for f in names], "other": [counts[0][f] for f in names]})


def _known_features(known: frozenset[str]):
    index = {f: i for i, f in enumerate(sorted(known))}

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for y, text in zip(batch.toxic, batch.text):
                sentence, at, seen = 0, [], []
                for w in TOKEN.findall(text.lower()):
                    if w in ENDS:
                        sentence += 1
                    else:
                        hits = [index[f] for f in features(w) if f in index]
                        seen += hits
                        at += [sentence] * len(hits)
                out.append((y, at, seen))
            yield pd.DataFrame(out, columns=["toxic", "sentence", "feature"])

    return rows


def train(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS, steps: int = 300) -> Model:
    """Fit the noisy-or model. ``docs`` must hold only documents whose labels may be learned."""
    sample = written(training_sample(docs, labels, per_class), "toxicity-sample")
    sizes = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not sizes.get(1) or not sizes.get(0):
        return Model({}, BIAS, float(bool(sizes.get(1))))
    # Features are kept by how much more often toxic documents have them.
    counts = sample.mapInPandas(_feature_counts, "feature string, toxic long, other long").groupBy("feature")
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).select(
        "feature", (F.col("toxic") / sizes[1]).alias("p"), (F.col("other") / sizes[0]).alias("n"), F.expr("toxic + other").alias("docs")
    ).where(f"docs >= {LEAST_DOCUMENTS} and p > 2 * n")
    kept = counts.orderBy(F.desc((F.col("p") - F.col("n")) / F.sqrt(F.col("p") + F.col("n"))), "feature").limit(MOST_FEATURES)
    names = sorted(r.feature for r in kept.collect())
    rows = sample.mapInPandas(_known_features(frozenset(names)), "toxic int, sentence array<int>, feature array<int>").collect()
    weights, bias, leak = _fit(rows, len(names), steps)
    return Model({f: float(w) for f, w in zip(names, weights) if w}, bias, leak)


def _fit(rows: list, n_features: int, steps: int) -> tuple[np.ndarray, float, float]:
    """Maximum likelihood of the labels under noisy-or, with shrinkage, by Adam."""
    y = np.array([r.toxic for r in rows], np.float64)
    # Sentences without a known feature have the bias alone; with its fixed low value they don't matter.
    feature = np.array([f for r in rows for f in r.feature], np.int64)
    doc = np.repeat(np.arange(len(rows)), [len(r.feature) for r in rows])
    inner = np.array([s for r in rows for s in r.sentence], np.int64)
    _, sentence = np.unique(doc * (inner.max(initial=0) + 1) + inner, return_inverse=True)
    n = int(sentence.max(initial=-1)) + 1
    owner = np.zeros(n, np.int64)
    owner[sentence] = doc
    bias, w, leak = BIAS, np.zeros(n_features), -2.0
    m, v = np.zeros(n_features + 1), np.zeros(n_features + 1)
    for step in range(1, steps + 1):
        s = bias + np.bincount(sentence, w[feature], n)
        total = np.logaddexp(0, s)
        a = np.bincount(owner, total, len(rows)) + np.logaddexp(0, leak)  # -log of "no sentence is toxic"
        da = 1 - y / np.maximum(-np.expm1(-a), 1e-9)
        ds = da[owner] / (1 + np.exp(-s))
        grad = np.append(np.bincount(feature, ds[sentence], n_features) + 0.05 * w, (da / (1 + np.exp(-leak))).sum())
        grad /= len(rows)
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        move = 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w = np.maximum(0, w - move[:-1])  # words speak for toxicity or not at all
        leak -= move[-1]
    return w, bias, float(1 / (1 + np.exp(-leak)))


def toxicity(model: Model, threshold: float = 0.3):
    """A column function: text -> (score, offending).

    ``offending`` lists the sentences that score at least half of what the text does, as (start, end,
    score) in characters; it is empty for texts below the threshold.
    """

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weigh = _Weights(model).__getitem__
        for batch in batches:
            out = []
            for text in batch:
                text = text or ""
                values = np.array([*map(weigh, TOKEN.findall(text.lower())), np.nan])
                ends = np.flatnonzero(np.isnan(values))
                sums = np.diff(np.concatenate([[0.0], np.cumsum(np.nan_to_num(values))[ends]]))
                score = document_score(model, sums)
                out.append((score, list(_offending(text, weigh, model.bias, score)) if score >= threshold else []))
            yield pd.DataFrame(out, columns=["score", "offending"])

    return F.pandas_udf(scores, "score double, offending array<struct<start:int,end:int,score:double>>")


def document_score(model: Model, sums: np.ndarray) -> float:
    """Noisy-or of the sentences with the given sums of word weights."""
    hot = np.sort(sums[sums > 1e-9]) + model.bias
    hot = hot[min(np.searchsorted(hot, np.log(EVIDENCE / (1 - EVIDENCE))), max(0, len(hot) - 1)) :]
    return 1 - (1 - model.leak) * float(np.exp(-np.logaddexp(0, hot).sum()))


class _Weights(dict):
    """Word weights, worked out once per word; sentence ends are marked by NaN."""

    def __init__(self, model: Model) -> None:
        super().__init__(dict.fromkeys(ENDS, np.nan))
        self.model = model

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED:
            self.clear()
            self.update(dict.fromkeys(ENDS, np.nan))
        self[word] = weight = self.model.word_weight(word)
        return weight


def _offending(text: str, weigh, bias: float, score: float) -> Iterator[dict]:
    start = 0
    for end in [*(m.end() for m in re.finditer(r"[.!?\n]", text)), len(text)]:
        words = [w for w in TOKEN.findall(text[start:end].lower()) if w not in ENDS]
        own = 1 / (1 + np.exp(-(bias + sum(map(weigh, words)))))
        if words and own >= score / 2:
            yield {"start": start, "end": end, "score": float(own)}
        start = end
