"""Removal of byte strings that occur more than once in a corpus.

No machine can hold one suffix array of the whole corpus.  It is cut into shards so that
the two places of every repeated string meet in one of them: of each window of the
text the piece with the smallest hash is an anchor, and equal strings have equal
anchors.  An anchor whose surroundings are all alike repeats with them.  Where they differ, each kind
goes to the anchor's shard once.  There a suffix array, sorted as far as strings are long, shows which repeat.

An anchor with very many different surroundings would outgrow a shard.  There each string around
the anchor is hashed and Spark counts the hashes, which any number of tasks can share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.storage import stored
from churnscope.llm.suffix_array import prefix_order, ranked
from churnscope.llm.words import mix

PIECE = 128
#: Bytes per suffix array (more only for a single anchor), and different surroundings of one anchor that
#: share a shard at most.
_SHARD, _ALIKE = 1 << 19, 2000
#: Strings that a task returns at once.
_STRINGS = 100_000
_ODD = 0x9E3779B97F4A7C15
_LETTERS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    held = _POWERS.get(base)
    if held is None or len(held) < count:
        steps = np.full(max(count, 1 << 16), np.uint64(base))
        steps[0] = 1
        held = _POWERS[base] = np.cumprod(steps)
    return held[:count]


def _sliding(values: np.ndarray, width: int, least: np.ufunc, fill: int) -> np.ndarray:
    """``least`` over every run of ``width`` values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.uint64(fill))
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = least.accumulate(rows, axis=1).ravel()
    back = least.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return least(back[:count], ahead[width - 1:width - 1 + count])


def anchors(text: bytes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and starts of the anchors.  Every string of ``size`` bytes holds one at least."""
    if len(text) < size:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    count = len(text)
    sums = np.zeros(count + 1, np.uint64)
    np.cumsum(_LETTERS[np.frombuffer(text, np.uint8)] * _powers(_ODD, count), out=sums[1:])
    inverse = _powers(pow(_ODD, -1, 2**64), count - PIECE + 1)
    hashes = mix((sums[PIECE:] - sums[:-PIECE]) * inverse)
    width = size - PIECE + 1
    least = _sliding(hashes, width, np.minimum, 2**64 - 1)
    edge = np.zeros(width - 1, np.uint64)
    best = _sliding(np.r_[edge, least, edge], width, np.maximum, 0)
    places = np.flatnonzero(hashes == best)
    return hashes[places], places


def _anchored(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hashes, around, ids, starts, ends = [], [], [], [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = (text or "").encode("utf-8", "replace")
                found, places = anchors(text, size)
                hashes.append(found.view(np.int64))
                starts.append(places)
                ids.append(np.full(len(places), doc_id))
                ends.append(np.minimum(len(text) - places, size))
                around += [xxhash.xxh3_64_intdigest(text[max(0, p - size + PIECE):p + size],
                                                    min(p, size - PIECE)) for p in places.tolist()]
            if around:
                yield pd.DataFrame({"anchor": np.concatenate(hashes), "doc_id": np.concatenate(ids),
                                    "around": np.array(around, np.uint64).view(np.int64),
                                    "place": np.concatenate(starts), "after": np.concatenate(ends)})
    return run


def _surroundings(size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, wanted in zip(batch["text"], batch["wanted"]):
                text = (text or "").encode("utf-8", "replace")
                for anchor, around, place, copies in (one.values() for one in wanted):
                    start = max(0, place - size + PIECE)
                    rows.append((anchor, around, copies, place - start, text[start:place + size]))
            if rows:
                yield pd.DataFrame(rows, columns=["anchor", "around", "copies", "before", "near"])
    return run


def _strings(size: int):
    """Hash and start, counted from the anchor, of each string of ``size`` bytes that holds the anchor."""
    columns = ["anchor", "around", "copies", "start", "string"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for batch in batches:
            for text, wanted in zip(batch["text"], batch["wanted"]):
                text = (text or "").encode("utf-8", "replace")
                for anchor, around, place, copies in (one.values() for one in wanted):
                    rows += [(anchor, around, copies, k - place,
                              xxhash.xxh3_64_intdigest(text[k:k + size]) - 2**63)
                             for k in range(max(0, place - size + PIECE), min(place, len(text) - size) + 1)]
                    if len(rows) >= _STRINGS:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
        if rows:
            yield pd.DataFrame(rows, columns=columns)
    return run


def _counted(near: DataFrame, size: int) -> DataFrame:
    """Ranges around anchors with any number of surroundings."""
    key = ["anchor", "start", "string"]
    strings = stored(near.mapInPandas(
        _strings(size), "anchor long, around long, copies long, start int, string long"), "strings")
    again = stored(strings.groupBy(*key).agg(F.sum("copies").alias("all")).where("all > 1").select(*key),
                   "repeated-strings")
    return strings.join(again, key).groupBy("anchor", "around").agg(
        F.min("start").alias("low"), (F.max("start") + size).alias("high"))


def repeated_ranges(near: list[bytes], group: np.ndarray, before: np.ndarray, copies: np.ndarray,
                    size: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text the first and last start of a string of ``size`` bytes that repeats, or -1.

    Strings are compared between texts of one ``group``, at equal distance from the anchor that
    follows ``before`` bytes.  A text with several ``copies`` repeats as a whole.
    """
    count, sizes = len(near), np.array([len(x) for x in near])
    starts = np.cumsum(sizes) - sizes
    string = prefix_order(np.frombuffer(b"".join(near), np.uint8), size)[1]
    first = np.maximum(sizes - size + 1, 0)  # starts in each text after which a whole string follows
    which = np.repeat(np.arange(count), first)
    at = np.arange(len(which)) - np.repeat(np.cumsum(first) - first, first)
    spot = group[which] * (2 * size) + at - before[which] + size
    bits = (int(group.max() + 1) * 2 * size).bit_length()
    same = ranked((string[starts[which] + at] << np.uint64(bits)) | spot.astype(np.uint64),
                  bits + len(string).bit_length())[1].astype(np.int64)
    again = (np.bincount(same)[same] > 1) | (copies[which] > 1)
    low, high = np.full(count, 2 * size), np.full(count, -1)
    np.minimum.at(low, which[again], at[again])
    np.maximum.at(high, which[again], at[again])
    return np.where(high < 0, -1, low), high


def _compared(size: int):
    def shard(rows: pd.DataFrame) -> pd.DataFrame:
        anchor, before = rows["anchor"].to_numpy(), rows["before"].to_numpy()
        group = np.cumsum(np.r_[0, anchor[1:] != anchor[:-1]])
        low, high = repeated_ranges(rows["near"].tolist(), group, before, rows["copies"].to_numpy(), size)
        found = high >= 0
        return rows.loc[found, ["anchor", "around"]].assign(
            low=(low - before)[found], high=(high - before + size)[found])

    def shards(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        """Whole groups of one anchor each, as many as fill a suffix array."""
        rows = rows.drop_duplicates(["anchor", "around"])
        anchor = rows["anchor"].to_numpy()
        heads = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        ends = np.cumsum(rows["near"].str.len().to_numpy())
        begin = 0
        for head, end in zip(heads.tolist(), [*heads[1:].tolist(), len(rows)]):
            if head > begin and ends[end - 1] - (ends[begin - 1] if begin else 0) > _SHARD:
                yield shard(rows.iloc[begin:head])
                begin = head
        yield shard(rows.iloc[begin:])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for batch in batches:
            if batch.empty:
                continue
            last = int((batch["anchor"] == batch["anchor"].iloc[-1]).to_numpy().argmax())
            if last or held and held[-1]["anchor"].iloc[-1] != batch["anchor"].iloc[0]:
                yield from shards(pd.concat([*held, batch.iloc[:last]]))
                held = []
            held.append(batch.iloc[last:])
        if held:
            yield from shards(pd.concat(held))
    return run


def _cleaned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
            text = (text or "").encode("utf-8", "replace")
            kept, done, removed, runs = hashlib.sha256(), 0, 0, 0
            end = -1
            for low, high in sorted((x["low"], x["high"]) for x in spans) if spans is not None else ():
                if low > end:
                    runs += 1
                    kept.update(text[done:low])
                    removed += high - low
                elif high > end:
                    removed += high - end
                end = done = max(end, high)
            kept.update(text[done:])
            rows.append((doc_id, len(text), removed, runs, kept.hexdigest()))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
                           ).astype({"doc_id": "Int64"})


def repeated_spans(docs: DataFrame, size: int = 400) -> DataFrame:
    """Byte ranges of documents that repeat: ``doc_id``, ``low`` and ``high`` (end excluded).

    Ranges may overlap.  Together they cover each string of ``size`` UTF-8 bytes that also starts
    elsewhere, in the same document or another.
    """
    texts = docs.select("doc_id", "text")
    found = stored(texts.where("doc_id IS NOT NULL").mapInPandas(
        _anchored(size), "anchor long, doc_id long, around long, place int, after int"), "anchors")
    alike = found.groupBy("anchor", "around").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "place", "after")).alias("at"))
    repeated = stored(alike.groupBy("anchor").agg(
        F.sum("copies").alias("all"), F.count("*").alias("kinds"), F.min("around").alias("around"),
        F.min(-F.least("at.place", F.lit(size - PIECE))).alias("low"), F.min("at.after").alias("high")
    ).where("all > 1"), "repeated-anchors")

    def near(anchors: DataFrame) -> DataFrame:
        wanted = alike.join(anchors, "anchor").select("at.doc_id", F.struct(
            "anchor", "around", "at.place", "copies").alias("one"))
        return texts.join(wanted.groupBy("doc_id").agg(F.collect_list("one").alias("wanted")), "doc_id"
                          ).select("text", "wanted")

    one = repeated.where((F.col("kinds") == 1) & (F.col("high") - F.col("low") >= size)).select(
        "anchor", "around", "low", "high")
    few = repeated.where(F.col("kinds").between(2, _ALIKE)).select("anchor")
    many = repeated.where(F.col("kinds") > _ALIKE).select("anchor")
    ranges = stored(near(few).mapInPandas(
        _surroundings(size), "anchor long, around long, copies long, before int, near binary")
        .repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        _compared(size), "anchor long, around long, low int, high int"), "ranges").unionByName(one)
    if not many.isEmpty():
        ranges = ranges.unionByName(_counted(near(many), size))
    ranges = ranges.groupBy("anchor", "around").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    return found.join(ranges, ["anchor", "around"]).select(
        "doc_id", (F.col("place") + F.col("low")).alias("low"), (F.col("place") + F.col("high")).alias("high"))


def remove_repeated_spans(docs: DataFrame, size: int = 400) -> DataFrame:
    """What is left of each document without its repeated strings.

    Columns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept_sha256`` (of the
    remaining bytes).  A null text is empty.  Rows that repeat a ``doc_id`` with its text repeat each other.
    A row without ``doc_id`` is returned whole and matches nothing.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spans = repeated_spans(docs, size).groupBy("doc_id").agg(
        F.collect_set(F.struct("low", "high")).alias("spans"))
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInPandas(
        _cleaned, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
