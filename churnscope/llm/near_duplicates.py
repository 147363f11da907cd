"""Near-duplicate documents: similarity sketches, banding and exact confirmation.

Texts are compared as sets of word shingles.  Equal sets collapse first, so a
text with any number of copies is handled once.  Each distinct set gets a
sketch by rounds of hashed placement: in every round each shingle falls into
one hashed bin with a hashed value, the smallest value of the earliest round
stays, and rounds go on until every bin is filled.  Long texts fill all bins in
one or two rounds, so a sketch costs about one pass over the shingles, and bins
agree between two texts with the probability of their Jaccard similarity.

Runs of bins form band keys.  At a similarity of 0.75, 32 bands of four bins
miss a pair with probability 5e-6.  Texts that share a key are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.components import connected_components
from churnscope.llm.storage import groups, stored
from churnscope.llm.words import mix, shingle_set

BANDS, ROWS = 32, 4
#: Texts of one shared key that are compared in one task; larger groups are
#: cut into parts, and every two parts meet in a task of their own.
PART = 2000
_EMPTY = np.uint64(2**64 - 1)


def sketch(shingles: np.ndarray, size: int) -> np.ndarray:
    """One value per bin.  ``size`` is a power of two, at most 128.

    The first ``size`` rounds place each shingle in a hashed bin; another
    ``size`` rounds, hardly ever reached, fill one given bin each.
    """
    bins = np.full(size, _EMPTY)
    for turn in range(2 * size):
        hashed = mix(shingles + np.uint64(turn * 0x632BE59BD9B4E019 % 2**64))
        value = np.uint64(turn << 56) | (hashed >> np.uint64(8))
        if turn < size:
            np.minimum.at(bins, (hashed & np.uint64(size - 1)).astype(np.int64), value)
        else:
            bins[turn - size] = min(bins[turn - size], value.min())
        if not (bins == _EMPTY).any():
            break
    return bins


def band_keys(bins: np.ndarray, rows: int) -> np.ndarray:
    """One key per run of ``rows`` bins, for an array of sketches."""
    runs = bins.reshape(len(bins), -1, rows)
    keys = np.arange(runs.shape[1], dtype=np.uint64)[None, :] + np.zeros((len(bins), 1), np.uint64)
    for k in range(rows):
        keys = mix(keys ^ runs[:, :, k])
    return keys.view(np.int64)


def _sketched(width: int, bands: int, rows: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes, sets, bins = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text, width)
                sizes.append(len(shingles))
                sets.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                if len(shingles):
                    bins.append(sketch(shingles, bands * rows))
            keys = iter(band_keys(np.array(bins), rows)) if bins else iter(())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_shingles": sizes, "set_key": sets,
                                "bands": [next(keys) if n else None for n in sizes]})
    return run


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Group number of each set; sets are linked by a Jaccard of ``percent`` or more.

    Searches breadth first.  A set that has joined a group is not compared
    again with later ones, so a dense group costs little more than its size.
    """
    label = np.full(len(sets), -1)
    left = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    queue: list[int] = []
    group = -1
    while len(left):
        if not queue:
            group += 1
            queue.append(int(left[0]))
            label[left[0]] = group
        one = sets[queue.pop()]
        if label[left[0]] >= 0:  # it has just opened the group
            stay = label[left] < 0
            flat = flat[np.repeat(stay, sizes[left])]
            left = left[stay]
            if not len(left):
                break
        found = one[np.minimum(np.searchsorted(one, flat), len(one) - 1)] == flat
        starts = np.cumsum(sizes[left]) - sizes[left]
        common = np.add.reduceat(found.astype(np.int64), starts)
        near = 100 * common >= percent * (sizes[left] + len(one) - common)
        joined = left[near]
        label[joined] = group
        queue.extend(joined.tolist())
        flat = flat[np.repeat(~near, sizes[left])]
        left = left[~near]
    return label


def _links(width: int, percent: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in groups(batches, "task"):
            ids = group["doc_id"].to_numpy()
            label = linked([shingle_set(t, width) for t in group["text"]], percent)
            least = np.full(label.max() + 1, np.iinfo(np.int64).max)
            np.minimum.at(least, label, ids)
            other = ids != least[label]
            if other.any():
                yield pd.DataFrame({"src": ids[other], "dst": least[label][other]})
    return run


def _tasks(members: DataFrame, part: int) -> DataFrame:
    """Comparison tasks of texts that share a band key: columns ``doc_id``, ``task``."""
    keys = (members.groupBy("key")
            .agg(F.count("*").alias("n"), F.min("doc_id").alias("low"),
                 F.bit_xor(F.xxhash64("doc_id")).alias("ids")).where("n > 1")
            # keys with the same members need one comparison
            .groupBy("n", "low", "ids").agg(F.min("key").alias("key")))
    parts = F.ceil(F.col("n") / part)
    other = F.explode(F.expr("sequence(0, parts - 1)"))
    rows = (members.join(keys.select("key", parts.cast("int").alias("parts")), "key")
            .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")))
    return (rows.select("doc_id", "key", "part", "parts", other.alias("other"))
            .where("parts = 1 OR part != other")
            .select("doc_id", F.xxhash64("key", F.least("part", "other"),
                                         F.greatest("part", "other")).alias("task")))


def near_duplicates(docs: DataFrame, percent: int = 75, width: int = 5, bands: int = BANDS,
                    rows: int = ROWS, part: int = PART) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id``, ``kept``.

    Documents are linked when ``100 * intersection >= percent * union`` of their
    shingle sets; ``component_id`` is the smallest id that links reach.  A text
    that is null or has no words has no shingles, is linked with nothing and
    is kept.  Rows that repeat a ``doc_id`` count as one document and are
    all returned; a row without ``doc_id`` is kept and has no component.
    Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = stored(texts.mapInPandas(
        _sketched(width, bands, rows),
        "doc_id long, n_shingles long, set_key binary, bands array<long>"), "sketches")
    known = sketches.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    classes = known.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    firsts = (known.join(classes, "set_key").where("doc_id = first_id")
              .select("doc_id", F.explode("bands").alias("key")).distinct())
    compared = (texts.join(_tasks(firsts, part), "doc_id")
                .repartition("task").sortWithinPartitions("task")
                .mapInPandas(_links(width, percent), "src long, dst long"))
    copies = known.join(classes, "set_key").select(F.col("doc_id").alias("src"),
                                                   F.col("first_id").alias("dst"))
    found = connected_components(compared.unionByName(copies))
    component = F.coalesce("component", "doc_id")
    return (sketches.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")))
