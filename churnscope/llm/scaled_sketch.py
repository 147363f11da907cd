"""Document fingerprints that keep a fixed fraction of all shingle hashes.

Every run of ``WIDTH`` characters is hashed, and the hashes below a fixed limit
form the fingerprint.  Its size follows the text's length, so the fingerprint of a
paragraph can be found inside that of a book, and the fingerprint of several
texts together is the union of theirs.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.words import mix

WIDTH = 12
#: One hash in so many is kept.
SCALE = 16
_BASE = 0x9E3779B97F4A7C15
_RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
           "edited_fingerprint string, near_edited double, near_next double")


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(_BASE, exponent, 2**64))


def _shingle_hashes(chars: np.ndarray, width: int) -> np.ndarray:
    """Polynomial hash of each run of ``width`` characters, from runs of half the length."""
    if width == 1:
        return chars.astype(np.uint64) + np.uint64(1)
    half = width // 2
    short = _shingle_hashes(chars, half)
    total = short[:len(short) - half] * _power(half) + short[half:]
    if width % 2:
        total = total[:-1] * _power(1) + chars[width - 1:] + np.uint64(1)
    return total


def fingerprint(text: str | None, scale: int = SCALE, width: int = WIDTH) -> np.ndarray:
    """Sorted distinct kept hashes, as 32-bit numbers.

    A text shorter than ``width`` is one shingle.  If no hash is below the limit the
    smallest one is kept, so that only the empty text has an empty fingerprint.
    """
    chars = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    if not len(chars):
        return np.empty(0, np.uint32)
    hashes = mix(_shingle_hashes(chars, min(width, len(chars))))
    kept = hashes[hashes < np.uint64(2**64 // scale)]
    kept = kept if len(kept) else hashes.min(keepdims=True)
    return np.unique(kept.astype(np.uint32))


def merged(*fingerprints: np.ndarray) -> np.ndarray:
    return np.unique(np.concatenate(fingerprints))


def containment(one: np.ndarray, other: np.ndarray) -> float:
    """Estimated share of the smaller text's shingles that the other text has."""
    if not len(one) or not len(other):
        return float(len(one) == len(other))
    return len(np.intersect1d(one, other, True)) / min(len(one), len(other))


def as_text(hashes: np.ndarray) -> str:
    return base64.b64encode(hashes.astype("<u4").tobytes()).decode()


def _compared(scale: int, width: int):
    """Compares each row with the next; a partition's last row belongs to the next partition."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = []
            for doc_id, text, ahead in zip(batch["doc_id"], batch["text"], batch["ahead"]):
                text = text or ""
                own = fingerprint(text, scale, width)
                if held is not None:
                    last_id, last, last_own = held
                    half = len(last) // 2
                    edited = last[:len(last) - half] + text[:half]
                    new = fingerprint(edited, scale, width)
                    digest = hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest()
                    rows.append((last_id, len(last), digest, as_text(last_own), as_text(new),
                                 containment(last_own, new), containment(last_own, own)))
                held = None if ahead else (doc_id, text, own)
                if ahead:
                    break
            if rows:
                frame = pd.DataFrame(rows, columns=[c.split()[0] for c in _RESULT.split(", ")])
                yield frame.astype({"doc_id": "Int64"})
    return run


def _cuts_up_to(value: Column, cuts: list[int]) -> Column:
    """How many of the ascending ``cuts`` are at or below ``value``, by halving the search each time."""
    table = F.lit(cuts).cast("array<long>")
    steps = F.lit([1 << k for k in reversed(range(len(cuts).bit_length()))] or [0])
    return F.aggregate(steps.cast("array<int>"), F.lit(0), lambda at, step: F.when(
        F.get(table, at + step - 1) <= value, at + step).otherwise(at))


def _with_next(docs: DataFrame, parts: int) -> DataFrame:
    """Rows in ``doc_id`` order, cut into partitions that end with the next one's first row.

    The cuts come from ids alone; the driver sees one id per partition.
    """
    cuts = docs.approxQuantile("order", [i / parts for i in range(1, parts)], 0.2 / parts)
    placed = docs.withColumn("part", _cuts_up_to(F.col("order"), sorted({int(c) for c in cuts})))
    firsts = [tuple(r) for r in placed.groupBy("part").agg(F.min("order")).sort("part").collect()]
    count = firsts[-1][0] + 1 if firsts else 1
    starts, befores = [None] * count, [None] * count  # by part: its first row, and the part before it
    for (part, first), (before, _) in zip(firsts, firsts[-1:] + firsts[:-1]):
        starts[part], befores[part] = first, before
    of_part = lambda values, kind: F.get(F.lit(values).cast(f"array<{kind}>"), F.col("part"))
    none = F.array().cast("array<struct<part:int,ahead:boolean>>")
    ahead = F.when(F.col("order") == of_part(starts, "long"), F.array(
        F.struct(of_part(befores, "int").alias("part"), F.lit(True).alias("ahead")))).otherwise(none)
    own = F.array(F.struct(F.col("part"), F.lit(False).alias("ahead")))
    return (placed.withColumn("place", F.explode(F.concat(own, ahead)))
            .select("doc_id", "text", "order", "place.*")
            .repartitionById(count, F.col("part"))
            .sortWithinPartitions("ahead", "order", "text"))


def compare_with_edits(docs: DataFrame, scale: int = SCALE, width: int = WIDTH,
                       parts: int | None = None) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    In the edited copy the last ``n_chars // 2`` characters give way to the first as many of the
    next document by ``doc_id``; the first document follows the last.  ``near_edited``
    and ``near_next`` are containment estimates between 0 and 1.

    A null text counts as empty; two empty texts are alike.  Rows that repeat
    an id follow each other by text, and rows without id come first.  Other columns are
    ignored.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn(
        "order", F.coalesce("doc_id", F.lit(-2**63)))
    return _with_next(ordered, parts).select("doc_id", "text", "ahead").mapInPandas(
        _compared(scale, width), _RESULT)
