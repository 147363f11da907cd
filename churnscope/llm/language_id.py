"""The language of whole texts, from averaged vectors of hashed pieces of words.

A text is the mean of the vectors of all its pieces: two to four bytes of a word and its
ends.  A linear layer turns the mean into a score per language.  Both are
trained by stochastic gradient descent on a bounded sample of labelled documents.  Part of the
sample is kept back to calibrate the scores and to find the score below which a prediction
should not be relied on.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.toxicity import held_out
from churnscope.llm.words import text_parts

UNKNOWN = "und"
#: Labelled documents of each language that training takes at most.
SAMPLE = 600
#: Share of the relied-on predictions that should be right.
PRECISION = 0.99
_BUCKET_BITS, _DIMENSIONS = 15, 12
#: Words of the short extract that a training document gives beside its whole text.
_EXTRACT = 12
_CACHED = 300_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def word_pieces(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed pieces of some words, and how many each word has."""
    data = np.frombuffer(b" " + b" ".join(words) + b"    ", np.uint8).astype(np.uint64)
    sizes = np.array([len(w) for w in words])
    ends = np.cumsum(sizes + 1)  # each word's closing space
    count = ends[-1]
    left = np.repeat(ends, sizes + 1) - np.arange(count)  # bytes after this one, the space included
    code, keys, owners = data[:count], [], []
    owner = np.repeat(np.arange(len(words)), sizes + 1)
    for size in (2, 3, 4):
        code = (code << np.uint64(8)) | data[size - 1:count + size - 1]
        within = left >= size - 1
        keys.append(((code[within] + np.uint64(size << 40)) * _ODD) >> np.uint64(64 - _BUCKET_BITS))
        owners.append(owner[within])
    order = np.argsort(np.concatenate(owners), kind="stable")
    return (np.concatenate(keys)[order].astype(np.int64),
            np.bincount(np.concatenate(owners), minlength=len(words)))


def piece_shares(parts: Iterator[list[bytes]]) -> np.ndarray:
    """The share of each bucket in a text's pieces; all zero without words."""
    total = np.zeros(1 << _BUCKET_BITS)
    for words in parts:
        for start in range(0, len(words), 100_000):
            total += np.bincount(word_pieces(words[start:start + 100_000])[0], minlength=len(total))
    return total / max(total.sum(), 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    chances = np.exp(logits - logits.max(axis=1, keepdims=True))
    return chances / chances.sum(axis=1, keepdims=True)


def fit_layers(shares: list[tuple[np.ndarray, np.ndarray]], truth: np.ndarray, languages: int, seed: int = 5,
               turns: int = 30, batch: int = 16, rate: float = 0.5) -> tuple[np.ndarray, np.ndarray]:
    """Score of each bucket for each language, and what is added to a text's mean score."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 1, (1 << _BUCKET_BITS, _DIMENSIONS)) / _DIMENSIONS
    layer, added = np.zeros((_DIMENSIONS, languages)), np.zeros(languages)
    for turn in range(turns):
        step = rate * (1 - turn / turns)
        order = rng.permutation(len(shares))
        for start in range(0, len(order), batch):
            few = order[start:start + batch]
            means = np.stack([weights @ vectors[buckets] for buckets, weights in (shares[k] for k in few)])
            wrong = _softmax(means @ layer + added)
            wrong[np.arange(len(few)), truth[few]] -= 1
            back = wrong @ layer.T
            layer -= step * means.T @ wrong
            added -= step * wrong.mean(axis=0)
            for k, change in zip(few, back):  # shares are small, so vectors take larger steps
                buckets, weights = shares[k]
                vectors[buckets] -= 20 * step * weights[:, None] * change
    return vectors @ layer, added


def calibrate(logits: np.ndarray, truth: np.ndarray, precision: float) -> tuple[float, float]:
    """A factor for scores that makes them fit how often they are right, and the least score to rely on."""
    factors = np.geomspace(0.05, 20, 80)
    loss = [-np.log(_softmax(logits * f)[np.arange(len(truth)), truth] + 1e-12).mean() for f in factors]
    factor = float(factors[int(np.argmin(loss))])
    chances = _softmax(logits * factor)
    best = np.sort(chances.max(axis=1))[::-1]
    right = (chances.argmax(axis=1) == truth)[np.argsort(-chances.max(axis=1), kind="stable")]
    enough = np.flatnonzero(np.cumsum(right) >= precision * np.arange(1, len(right) + 1))
    return factor, float(best[enough[-1]]) if len(enough) else 1.0


def _bags(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Piece shares of each training text and of a short extract from it, however long the text is."""
    for batch in batches:
        rows = []
        for text, lang, place, kept_back in zip(batch["text"], batch["lang"], batch["place"], batch["kept_back"]):
            words = next(text_parts(text), [])
            start = place % max(1, len(words) - _EXTRACT)
            for parts in (text_parts(text), iter([words[start:start + _EXTRACT]])):
                shares = piece_shares(parts)
                buckets = np.flatnonzero(shares)
                if len(buckets):
                    rows.append((lang, kept_back, buckets, shares[buckets]))
        yield pd.DataFrame(rows, columns=["lang", "kept_back", "buckets", "shares"])


def _trained(precision: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame(columns=["lang", "kept_back", "buckets", "shares"]), *batches])
        languages = sorted(set(rows["lang"]))
        if not languages:
            return
        truth = rows["lang"].map({x: k for k, x in enumerate(languages)}).to_numpy(np.int64)
        bags = list(zip(rows["buckets"], rows["shares"]))
        kept_back = rows["kept_back"].to_numpy(bool)
        train = np.flatnonzero(~kept_back) if not kept_back.all() else np.arange(len(rows))
        table, added = fit_layers([bags[k] for k in train], truth[train], len(languages))
        factor, least = 1.0, 0.0
        if kept_back.any():
            logits = np.stack([w @ table[b] + added for b, w in (bags[k] for k in np.flatnonzero(kept_back))])
            factor, least = calibrate(logits, truth[kept_back], precision)
        model = (languages, (factor * table).astype(np.float32), factor * added, least)
        yield pd.DataFrame({"model": [pickle.dumps(model)]})
    return run


def train_languages(docs: DataFrame, sample: int = SAMPLE, precision: float = PRECISION) -> tuple | None:
    """Languages, scores per bucket, what is added, and the least score to rely on; None if no row has a language.

    Of each language, the ``sample`` rows with the smallest hashes train it, none of them held out.  The
    network is trained in one task, and only its weights reach the driver.
    """
    order = Window.partitionBy("lang").orderBy("place", "doc_id")
    known = docs.select("doc_id", "lang", F.xxhash64("doc_id").alias("place")).where(
        "doc_id IS NOT NULL AND lang IS NOT NULL").where(~held_out(F.col("doc_id")))
    chosen = known.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= sample)
    chosen = chosen.select("doc_id", "place", (F.col("rank") % 5 == 0).alias("kept_back")).dropDuplicates(["doc_id"])
    texts = docs.select("doc_id", "text", "lang").where("text IS NOT NULL AND lang IS NOT NULL").join(
        F.broadcast(chosen), "doc_id")  # a sample of each language
    bags = texts.mapInPandas(_bags, "lang string, kept_back boolean, buckets array<int>, shares array<double>")
    rows = bags.repartition(1).sortWithinPartitions("lang", "kept_back", "buckets", "shares").mapInPandas(
        _trained(precision), "model binary").collect()  # one row of weights
    return pickle.loads(rows[0].model) if rows else None


class Classifier:
    """Scores texts; keeps the summed scores of words that it has seen."""

    def __init__(self, model: tuple) -> None:
        self.languages, self.table, self.added, self.least = model
        self.forget()

    def forget(self, room: int = _CACHED) -> None:
        self.known: dict[bytes, int] = {}
        self.sums = np.zeros((room, len(self.languages) + 1))

    def _learn(self, words: set[bytes]) -> None:
        new = list(words.difference(self.known))
        if len(self.known) + len(new) > len(self.sums):
            self.forget(max(_CACHED, len(words)))
            new = list(words)
        if new:
            keys, counts = word_pieces(new)
            rows = np.add.reduceat(self.table[keys], np.cumsum(counts) - counts, dtype=float)
            start = len(self.known)
            self.sums[start:start + len(new)] = np.column_stack([rows, counts])
            self.known.update(zip(new, range(start, start + len(new))))

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score and whether to rely on it."""
        if not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        total = np.zeros(len(self.languages) + 1)
        for words in text_parts(text):
            if not words:
                continue
            self._learn(set(words))
            at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
            total += self.sums[at].sum(axis=0)
        chances = _softmax((total[:-1] / max(total[-1], 1) + self.added)[None])[0]
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] >= self.least)


def _predicted(shared):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classifier = Classifier(shared.value) if shared.value else None
        for batch in batches:
            found = [classifier.predict(t) if classifier else (UNKNOWN, 0.0, False) for t in batch["text"]]
            lang, score, relied_on = zip(*found) if found else ((), (), ())
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "lang_pred": lang, "score": score,
                                "reliable": relied_on})
    return run


def identify_languages(docs: DataFrame, sample: int = SAMPLE, precision: float = PRECISION) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``held_out``, ``lang_pred``, ``score`` (0 to 1) and ``reliable``.

    ``lang`` of the rows that are not held out trains the classifier; only the text enters a prediction.
    Predictions are ``reliable`` from the score on at which ``precision`` of them were right on documents
    kept back from training.  A null text, one without letters, and any text if no row has a
    language, is ``und`` with score 0.  Repeated rows are predicted alike; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_languages(docs, sample, precision))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        _predicted(model), "doc_id long, lang_pred string, score double, reliable boolean")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "reliable")
