"""Toxicity scores of whole documents by a recurrent network over word windows.

Overlapping windows cover every text, and a document scores as its worst window.
The network is trained on a bounded sample of labelled documents: first on any of their
windows, then on those that score highest, since a toxic document may be
harmless in most places and a clean one must be so in all.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm import recurrent
from churnscope.llm.words import word_list

WINDOW, STRIDE = 64, 48
#: Labelled documents of each class that training takes at most.
SAMPLE = 2000
#: A training document gives this many of its windows, drawn at random.
_WINDOWS = 12
#: Windows per training step, and steps that training takes at least.
_BATCH, _STEPS = 64, 300
#: Words whose gate inputs a task keeps, and windows that it scores together.
_CACHED, _TOGETHER = 200_000, 512


def held_out(doc_id: Column) -> Column:
    """A third of the ids, never used for training."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) == 1, F.lit(False))


def windows(count: int) -> np.ndarray:
    """Starts of the windows over ``count`` words; the last one reaches the end."""
    return np.arange(0, max(1, count - WINDOW + STRIDE), STRIDE)


def _cut(ids: np.ndarray) -> np.ndarray:
    """Word numbers as one row per window, -1 after the end."""
    starts = windows(len(ids))
    padded = np.full(starts[-1] + WINDOW, -1, np.int64)
    padded[:len(ids)] = ids
    return padded[starts[:, None] + np.arange(WINDOW)]


class Scorer:
    """Scores word windows; keeps the gate inputs of words that it has seen."""

    def __init__(self, weights: dict[str, np.ndarray], vocabulary: dict[bytes, int]) -> None:
        self.weights, self.vocabulary = weights, vocabulary
        self.numbers: dict[bytes, int] = {}
        self.inputs = np.zeros((2, _CACHED, weights["bias"].shape[2]), np.float32)

    def number(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        new = list(set().union(*texts).difference(self.numbers))
        if len(self.numbers) + len(new) > self.inputs.shape[1]:
            self.numbers, new = {}, list(set().union(*texts))
            if len(new) > self.inputs.shape[1]:
                self.inputs = np.zeros((2, len(new), self.inputs.shape[2]), np.float32)
        if new:
            start = len(self.numbers)
            vectors = recurrent.word_vectors(self.weights, recurrent.word_features(new, self.vocabulary))
            self.inputs[:, start:start + len(new)] = recurrent.gate_inputs(self.weights, vectors)
            self.numbers.update(zip(new, range(start, start + len(new))))
        return [np.fromiter(map(self.numbers.__getitem__, x), np.int64, len(x)) for x in texts]

    def logits(self, ids: np.ndarray) -> np.ndarray:
        return np.concatenate([recurrent.forward(self.weights, self.inputs, ids[k:k + _TOGETHER].T)
                               for k in range(0, len(ids), _TOGETHER)])

    def scores(self, texts: list[list[bytes]]) -> np.ndarray:
        """0 to 1 for each text; a text without words scores 0."""
        result = np.zeros(len(texts))
        full = [k for k, words in enumerate(texts) if words]
        if full:
            cut = [_cut(ids) for ids in self.number([texts[k] for k in full])]
            starts = np.cumsum([0] + [len(x) for x in cut[:-1]])
            worst = np.maximum.reduceat(self.logits(np.concatenate(cut)), starts)
            result[full] = 1 / (1 + np.exp(-worst.astype(float)))
        return result


def train(texts: list[list[bytes]], labels: list[int], seed: int = 7, turns: int = 8,
          rate: float = 0.01) -> Scorer:
    """A scorer fitted to documents given as word lists.

    Its vocabulary are the words and openings of most documents, of three at least: rarer ones would
    only serve to learn the sample by heart.
    """
    rng = np.random.default_rng(seed)
    weights = recurrent.initial_weights(seed)
    pairs = [(words, y) for words, y in zip(texts, labels) if words]
    spread = Counter(w for words, _ in pairs
                     for w in {*words, *map(recurrent.opening, words)})
    common = sorted((-n, w) for w, n in spread.items() if n > 2)[:recurrent.WORD_ROWS - 1]
    vocabulary = {w: k for k, (_, w) in enumerate(common, 1)}
    scorer = Scorer(weights, vocabulary)
    if len({y for _, y in pairs}) < 2:
        return scorer
    numbers = {w: k for k, w in enumerate(dict.fromkeys(w for words, _ in pairs for w in words))}
    features = recurrent.word_features(list(numbers), vocabulary)
    cut = [_cut(np.array([numbers[w] for w in words])) for words, _ in pairs]
    cut = [x[rng.permutation(len(x))[:_WINDOWS]] for x in cut]
    first = np.cumsum([0] + [len(x) for x in cut[:-1]])
    every, truth = np.concatenate(cut), np.array([y for _, y in pairs], np.float32)
    owner = np.repeat(np.arange(len(cut)), [len(x) for x in cut])
    adam = recurrent.Adam(weights, rate)
    turns = max(turns, -(-_STEPS * _BATCH // len(cut)))
    for turn in range(turns):
        chosen = first + (rng.random(len(cut)) * [len(x) for x in cut]).astype(int)
        if turn > turns // 4:  # the worst window of each document, and another one of the clean
            scorer.inputs = recurrent.gate_inputs(weights, recurrent.word_vectors(weights, features))
            logits = scorer.logits(every)
            order = np.lexsort((logits, owner))
            worst = order[np.r_[first[1:], len(order)] - 1]
            chosen = np.concatenate([worst, chosen[truth == 0]])
        toxic = chosen[truth[owner[chosen]] > 0]
        again = (len(chosen) - len(toxic)) // (3 * len(toxic))  # a quarter or more are toxic
        chosen = np.concatenate([chosen] + [toxic] * again)
        chosen = rng.permutation(chosen)
        for k in range(0, len(chosen), _BATCH):
            ids, y = every[chosen[k:k + _BATCH]], truth[owner[chosen[k:k + _BATCH]]]
            used, local = np.unique(ids[ids >= 0], return_inverse=True)
            own = np.full(ids.shape, -1)
            own[ids >= 0] = local
            adam.step(recurrent.gradients(weights, features.take(used), own, y)[1])
        adam.rate *= 0.1 ** (1 / turns)
    return Scorer(weights, vocabulary)


def training_sample(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``text`` and ``toxic`` of at most ``sample`` labelled documents per class, none held out."""
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").where(~held_out(F.col("doc_id")))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = [known.where(F.col("toxic") == y).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(*order).limit(sample) for y in (0, 1)]
    picked = F.broadcast(chosen[0].unionByName(chosen[1]))  # two samples at most
    return docs.select("doc_id", "text").join(picked, "doc_id").repartition(1).sortWithinPartitions(
        *order, "toxic", "text").select("text", "toxic")


def _trained(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = pd.concat([pd.DataFrame(columns=["text", "toxic"]), *batches])
    scorer = train([word_list(t) for t in rows["text"]], rows["toxic"].tolist())
    yield pd.DataFrame({"model": [pickle.dumps((scorer.weights, scorer.vocabulary))]})


def _scored(shared):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(*shared.value)
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.iloc[start:start + 200]
                yield part[["doc_id"]].assign(score=scorer.scores([word_list(t) for t in part["text"]]))
    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7,
                   sample: int = SAMPLE) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``.

    ``labels`` (``doc_id``, ``toxic``) train the network, except for the ids that are held out.  Only
    the text enters a score.  Null, empty and blank texts score 0.  Repeated rows score alike, rows
    without ``doc_id`` are scored too, and other columns are ignored.
    """
    # One task trains on the sample; only the weights, of fixed size, pass through the driver.
    model = training_sample(docs, labels, sample).mapInPandas(_trained, "model binary").collect()
    shared = pickle.loads(model[0].model)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    scored = texts.mapInPandas(_scored(docs.sparkSession.sparkContext.broadcast(shared)),
                               "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
