"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Anchors meet all rows in blocks.  Scores are exact inner products of whole numbers, several at
a time: the components of a few rows are shifted to be positive and packed into separate bit
fields of one number, so that one multiplication per component serves them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnscope.llm.storage import stored

#: Rows per block, and anchors or positives that a task compares with a block at once.
BLOCK, _TOGETHER = 8192, 256
#: Bits of a whole number that a double holds exactly.
_EXACT = 53
#: Scores of larger components would not fit 64 bits.
_LARGEST = 2.0 ** 26

_BLOCKS = "block int, ids array<long>, labels array<long>, anchors array<int>, width int, vectors binary"


def packed_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of each anchor with each row (both of whole numbers), as one table."""
    if not anchors.size or not rows.size:
        return np.zeros((len(anchors), len(rows)), np.int64)
    low_a, low_r = int(anchors.min()), int(rows.min())
    a, r, width = anchors - low_a, rows - low_r, rows.shape[1]
    bits = (width * int(a.max()) * int(r.max())).bit_length() or 1
    fields = _EXACT // bits
    if fields:
        r = np.concatenate([r, np.zeros((-len(r) % fields, width), r.dtype)])
        words = sum(r[k::fields].astype(float) * 2.0 ** (k * bits) for k in range(fields))
        products = (a.astype(float) @ words.T).astype(np.int64)
        mask = (1 << bits) - 1
        shifted = np.stack([products >> (k * bits) & mask for k in range(fields)], axis=2)
        shifted = shifted.reshape(len(a), -1)[:, :len(rows)]
    else:  # whole numbers of any size, one field each
        shifted = (a.astype(object) @ r.astype(object).T).astype(np.int64)
    return (shifted + low_r * a.sum(axis=1)[:, None] + low_a * r[:len(rows)].sum(axis=1)
            + width * low_a * low_r)


def highest(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` highest finite scores per row, earlier columns first.  Alters ``scores``."""
    every = np.arange(len(scores))
    found = []
    for _ in range(min(count, scores.shape[1])):
        at = scores.argmax(axis=1)
        kept = scores[every, at] > -np.inf
        found.append((every[kept], at[kept]))
        scores[every, at] = -np.inf
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (every[:0], every[:0])


def _packed(scale: int):
    """One block per partition: rows that take part, by ``vec_id``, with whole-number components."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [b[b["vec_id"].notna() & b["label"].notna() & b["vector"].notna()] for b in batches]
        rows = pd.concat(parts).sort_values("vec_id", kind="stable") if parts else pd.DataFrame()
        if rows.empty:
            return
        sizes = rows["vector"].map(len).to_numpy()
        table = np.zeros((len(rows), max(1, sizes.max())))
        table[np.arange(table.shape[1]) < sizes[:, None]] = np.concatenate(rows["vector"].array)
        with np.errstate(over="ignore", invalid="ignore"):
            table = np.floor(table * scale)
            fit = (np.abs(table) <= _LARGEST).all(axis=1)
        rows, table = rows[fit], table[fit].astype(np.int32)
        if len(rows):
            yield pd.DataFrame({"block": [TaskContext.get().partitionId()], "ids": [rows["vec_id"].to_numpy(np.int64)],
                                "labels": [rows["label"].to_numpy(np.int64)],
                                "anchors": [np.flatnonzero(rows["anchor"].fillna(False).to_numpy(bool)).astype(np.int32)],
                                "width": [table.shape[1]], "vectors": [table.tobytes()]})
    return run


def _matrix(data: bytes, width: int, wanted: int) -> np.ndarray:
    table = np.frombuffer(data, np.int32).reshape(-1, width).astype(np.int64)
    return np.pad(table, ((0, 0), (0, wanted - width)))


def _anchors_of(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each block's anchors as a small block of their own."""
    for batch in batches:
        for r in batch.itertuples():
            if len(r.anchors):
                table = _matrix(r.vectors, r.width, r.width)[r.anchors].astype(np.int32)
                yield pd.DataFrame({"a_block": [r.block], "a_at": [r.anchors], "a_ids": [r.ids[r.anchors]],
                                    "a_labels": [r.labels[r.anchors]], "a_width": [r.width],
                                    "a_vectors": [table.tobytes()]})


def _compared(search: Callable[..., pd.DataFrame]):
    """Run ``search`` on each anchor block and block of rows, given their scores."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for pair in batch.itertuples():
                width = max(pair.width, pair.a_width)
                anchors = _matrix(pair.a_vectors, pair.a_width, width)
                rows = _matrix(pair.vectors, pair.width, width)
                for start in range(0, len(anchors), _TOGETHER):
                    part = slice(start, start + _TOGETHER)
                    same = pair.a_labels[part, None] == pair.labels
                    yield search(pair, part, packed_scores(anchors[part], rows).astype(float), same)
    return run


def _positives(count: int):
    def search(pair, part: slice, scores: np.ndarray, same: np.ndarray) -> pd.DataFrame:
        scores[~same] = -np.inf
        if pair.a_block == pair.block:  # an anchor is not its own positive
            own = pair.a_at[part]
            scores[np.arange(len(own)), own] = -np.inf
        kept = scores.copy()
        anchor, row = highest(scores, count)
        return pd.DataFrame({"a_block": pair.a_block, "at": anchor + part.start, "positive_id": pair.ids[row],
                             "positive_score": kept[anchor, row].astype(np.int64)})
    return search


def _negatives(count: int, low: int, high: int):
    def search(pair, part: slice, scores: np.ndarray, same: np.ndarray) -> pd.DataFrame:
        scores[same] = -np.inf
        known = pd.DataFrame([tuple(x.values()) if isinstance(x, dict) else tuple(x) for x in pair.positives],
                             columns=["at", "place", "positive_id", "positive_score"])
        known = known[(known["at"] >= part.start) & (known["at"] < part.stop)]
        found = []
        for start in range(0, len(known), _TOGETHER):
            few = known.iloc[start:start + _TOGETHER]
            kept = scores[few["at"].to_numpy() - part.start]
            limit = few["positive_score"].to_numpy()
            kept[kept > (high * limit // 100)[:, None]] = -np.inf
            chosen, row = highest(kept.copy(), count)
            rows = few.iloc[chosen].assign(
                a_block=pair.a_block, anchor_id=pair.a_ids[few["at"].to_numpy()[chosen]],
                negative_id=pair.ids[row], negative_score=kept[chosen, row].astype(np.int64))
            found.append(rows[100 * rows["negative_score"] >= low * rows["positive_score"]])
        return pd.concat(found) if found else pd.DataFrame(columns=[c.split()[0] for c in _FOUND.split(", ")])
    return search


_FOUND = ("a_block int, at int, place int, anchor_id long, positive_id long, positive_score long, "
          "negative_id long, negative_score long")


def _first(rows: DataFrame, keys: list[str], score: str, other: str, count: int, name: str) -> DataFrame:
    """The ``count`` rows of each key with the highest score, smaller ids first, numbered from 1."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), other)
    return rows.withColumn(name, F.row_number().over(order)).where(F.col(name) <= count)


def mine_hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95, scale: int = 256, block: int = BLOCK) -> DataFrame:
    """For each anchor and each of its best positives, the highest-scoring rows of other labels.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; rows for which ``anchor`` holds are compared with
    all rows.  A score is the inner product of the components, each times ``scale`` and rounded down.
    An anchor's positives are the ``positives`` other rows of its label that score highest.  A negative scores
    ``low`` to ``high`` percent of the positive's score; the first ``negatives`` are returned as
    ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.  Equal scores go by ``vec_id``.

    Rows with a null id, label, vector or component, or one that is not finite or beyond 2^26 after
    scaling, take no part.  A shorter vector counts as if zeros followed.  Repeated rows count each.
    """
    parts = max(1, -(-vectors.count() // block))
    rows = vectors.select("vec_id", "label", anchor.alias("anchor"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    blocks = stored(rows.repartition(parts).mapInPandas(_packed(scale), _BLOCKS), "vector-blocks")
    anchors = stored(blocks.mapInPandas(
        _anchors_of, "a_block int, a_at array<int>, a_ids array<long>, a_labels array<long>, a_width int, "
                     "a_vectors binary"), "anchor-blocks")
    spread = blocks.drop("anchors").repartition(2 * parts, "block")

    def meet(some: DataFrame) -> DataFrame:
        """Every block of rows beside every block of anchors."""
        everywhere = some.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        return everywhere.repartition(2 * parts, "block").join(spread, "block")

    near = meet(anchors).mapInPandas(_compared(_positives(positives)),
                                     "a_block int, at int, positive_id long, positive_score long")
    near = _first(near, ["a_block", "at"], "positive_score", "positive_id", positives, "place")
    near = near.groupBy("a_block").agg(F.collect_list(  # a few rows for each anchor of the block
        F.struct("at", "place", "positive_id", "positive_score")).alias("positives"))
    known = stored(anchors.join(near, "a_block"), "anchor-positives")
    found = meet(known).mapInPandas(_compared(_negatives(negatives, low, high)), _FOUND)
    return _first(found, ["a_block", "at", "place"], "negative_score", "negative_id", negatives, "rank").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
