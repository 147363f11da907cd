"""Search for benchmark items in training texts.

The items form a BM25 index, and every passage of every document is a query.
An item's score is the share of its own best possible score that a passage reaches, so
one threshold serves all items.  Postings are kept in blocks of items with the largest
impact of each word per block.  A block is skipped where these bounds cannot add up to the
threshold, which leaves few items to score.  What scores high enough must also repeat the
item's question and its answer word for word in large part.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.words import word_list

#: Items per index; more items are searched for in further passes.
INDEX_ITEMS = 1000
_BLOCK = 8
_K1, _B = 1.2, 0.75
_CHUNK = 100_000
_RESULT = ("doc_id long, item_id long, score double, question_overlap double, "
           "answer_overlap double, passage long")


def question_and_answer(words: list[bytes], lines: list[int]) -> tuple[list[bytes], list[bytes]]:
    """The last line is the answer; of one line the last sentence, of one sentence its second half.

    ``lines`` holds the number of words in each line.
    """
    lines = [n for n in lines if n]
    if len(lines) > 1:
        cut = len(words) - lines[-1]
    else:
        ends = [k + 1 for k, w in enumerate(words[:-1]) if w.endswith((b".", b"?", b"!"))]
        cut = ends[-1] if ends else len(words) // 2
    return words[:cut], words[cut:]


def _runs(words: list[bytes]) -> set[tuple[bytes, ...]]:
    width = min(3, len(words))
    return {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} if words else set()


def _text(words: list[bytes]) -> str:
    return b" ".join(words).decode("utf-8", "replace")


def overlap(part: list[bytes], passage: list[bytes]) -> float:
    """Share of the three-word runs of ``part`` that occur in ``passage``.

    A part of one run is looked for as text, whatever punctuation it has or touches at its ends.
    """
    runs = _runs(part)
    if not runs:
        return 1.0
    if len(part) <= 3:
        text = _text(part)
        core = re.sub(r"^[\W_]+|[\W_]+$", "", text)
        if not core:
            return float(text in _text(passage))
        return float(re.search(rf"(?<![^\W_]){re.escape(core)}(?![^\W_])", _text(passage)) is not None)
    there = {tuple(passage[k:k + 3]) for k in range(len(passage) - 2)}
    return len(runs & there) / len(runs)


def overlaps(question: list[bytes], answer: list[bytes], passage: list[bytes]) -> tuple[float, float]:
    """Overlap of the question and of the answer; both are whole where the item stands word for word.

    Then it does not matter whether the text before or after runs into it.
    """
    if _text(question + answer) in _text(passage):
        return 1.0, 1.0
    return overlap(question, passage), overlap(answer, passage)


class ItemIndex:
    """Inverted index of items: impacts by word and item, and their maxima by block."""

    def __init__(self, items: list[tuple[int, str]], document_count: int, mean_words: float,
                 frequency: dict[bytes, int]) -> None:
        self.ids = [item_id for item_id, _ in items]
        self.words = [word_list(text) for _, text in items]
        self.parts = [question_and_answer(words, [len(word_list(x)) for x in text.split("\n")])
                      for words, (_, text) in zip(self.words, items)]
        self.longest = max(map(len, self.words), default=1)
        self.terms = {w: k for k, w in enumerate(dict.fromkeys(w for x in self.words for w in x))}
        blocks = -(-len(items) // _BLOCK)
        self.bounds = np.zeros((len(self.terms), blocks), np.float32)
        self.postings: list[dict[int, dict[int, float]]] = [{} for _ in self.terms]
        for item, words in enumerate(self.words):
            impacts = {}
            for word in set(words):
                count, seen = words.count(word), frequency[word]
                idf = math.log(1 + (document_count - seen + 0.5) / (seen + 0.5))
                size = 1 - _B + _B * len(words) / mean_words
                impacts[self.terms[word]] = idf * count * (_K1 + 1) / (count + _K1 * size)
            whole = sum(impacts.values())
            for term, impact in impacts.items():
                block = item // _BLOCK
                self.postings[term].setdefault(block, {})[item] = impact / whole
                self.bounds[term, block] = max(self.bounds[term, block], impact / whole)

    def search(self, terms: np.ndarray, passages: np.ndarray, threshold: float
               ) -> Iterator[tuple[int, int, float]]:
        """(passage, item, score) for each score of ``threshold`` or more.

        ``terms`` are the distinct known words of the passages, sorted by passage.
        """
        if not len(terms):
            return
        starts = np.flatnonzero(np.r_[True, passages[1:] != passages[:-1]])
        ends = np.r_[starts[1:], len(terms)]
        best = np.add.reduceat(self.bounds[terms].max(axis=1), starts)
        for k in np.flatnonzero(best >= threshold - 1e-4):
            own = terms[starts[k]:ends[k]]
            bounds = self.bounds[own].sum(axis=0)
            for block in np.flatnonzero(bounds >= threshold - 1e-4).tolist():
                scores: dict[int, float] = {}
                for term in own.tolist():
                    for item, impact in self.postings[term].get(block, {}).items():
                        scores[item] = scores.get(item, 0.0) + impact
                for item, score in scores.items():
                    if score >= threshold:
                        yield int(passages[starts[k]]), item, score


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[list[tuple[int, list[bytes]]]]:
    """Documents as word lists, some 100,000 words at a time."""
    held, size = [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            words = word_list(text)
            held.append((doc_id, words))
            size += len(words)
            if size >= _CHUNK:
                yield held
                held, size = [], 0
    if held:
        yield held


def _searched(shared, threshold: float, least_overlap: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index: ItemIndex = shared.value
        step, lookup = index.longest, index.terms.get
        for docs in _chunks(batches):
            terms, passages, places, first = [], [], [], 0
            for number, (_, words) in enumerate(docs):
                known = np.array([lookup(w, -1) for w in words], dtype=np.int64)
                at = np.flatnonzero(known >= 0)
                known, half = known[at], at // step
                count = max(1, -(-len(words) // step))
                # Passages of two steps' length start at every step, so each item fits into one.
                terms += [known, known]
                passages += [first + half, first + np.maximum(half - 1, 0)]
                places += [(number, k) for k in range(count)]
                first += count
            keys = np.unique(np.concatenate(passages) * len(index.terms) + np.concatenate(terms))
            found: dict[tuple[int, int], tuple] = {}
            for passage, item, score in index.search(keys % max(1, len(index.terms)),
                                                     keys // max(1, len(index.terms)), threshold):
                number, k = places[passage]
                text = docs[number][1][k * step:(k + 2) * step]
                parts = overlaps(*index.parts[item], text)
                if min(parts) >= least_overlap:
                    new = (score, *parts, k * step)
                    if new > found.get((number, item), (0,)):
                        found[number, item] = new
            if found:
                yield pd.DataFrame([(docs[n][0], index.ids[i], *x) for (n, i), x in found.items()],
                                   columns=[c.split()[0] for c in _RESULT.split(", ")])
    return run


def benchmark_matches(docs: DataFrame, items: DataFrame, threshold: float = 0.6,
                      least_overlap: float = 0.5, index_items: int = INDEX_ITEMS) -> DataFrame:
    """Documents that hold a benchmark item: one row per document and item.

    Columns ``doc_id``, ``item_id``, ``score`` (BM25 share, 0 to 1), ``question_overlap``,
    ``answer_overlap`` and ``passage`` (the word at which the best passage starts).

    Different texts of one ``item_id`` are all searched for, and the best match is reported.
    Items and documents that are null, empty or without id match nothing.  Repeated documents are
    reported once.  Other columns are ignored.
    """
    spark = docs.sparkSession
    items = (items.where("item_id IS NOT NULL AND text IS NOT NULL")
             .select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
             .where(F.col("text").rlike(r"[^\x20\x09-\x0D]")))
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    split = F.array_remove(F.split(F.translate(
        "text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), r"[\x20\x09-\x0D]+"), "")
    words = items.select("item_id", "text", F.explode(F.array_distinct(split)).alias("word"))
    frequency = words.groupBy("word").agg(F.count("*").alias("seen"))
    total, mean = items.agg(F.count("*"), F.avg(F.size(split))).first()
    result = spark.createDataFrame([], _RESULT)
    parts = -(-total // index_items)
    for part in range(parts):
        own = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part  # about index_items of them
        seen = words.where(own).select("word").distinct().join(frequency, "word").collect()
        index = ItemIndex([tuple(r) for r in items.where(own).sort("item_id", "text").collect()], total, mean,
                          {r.word.encode("utf-8", "replace"): r.seen for r in seen})
        result = result.unionByName(texts.mapInPandas(
            _searched(spark.sparkContext.broadcast(index), threshold, least_overlap), _RESULT))
    return result.groupBy("doc_id", "item_id").agg(F.max(F.struct(
        "score", "question_overlap", "answer_overlap", "passage")).alias("best")).select(
        "doc_id", "item_id", "best.*")
