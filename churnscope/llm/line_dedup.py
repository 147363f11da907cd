"""Removal of lines that repeat an earlier line, word for word or nearly.

Lines are compared as sets of words.  An exact similarity join finds the pairs without
comparing all lines: words are ordered by rarity, and two sets with a Jaccard
similarity of ``t`` must share one of the first ``n - ceil(t * n) + 1`` words of their
``n``.  Lines that share such a word are compared further only where their
lengths, the word's positions and a small bit map of their words allow the similarity,
and the word sets themselves decide.  Only the lines still in question leave their documents
for that, so whole texts are never shuffled.

Lines with equal sets collapse before the join.  The lines of a rare word lie side by side in
order of size, in as many partitions as they need.  Each meets its neighbours until an earlier
line may match; only lines of large groups that stay without a confirmed match meet the rest.

Spark deals out, joins and groups the lines; hashing and comparing them runs on Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnscope.llm.storage import stored
from churnscope.llm.words import line_word_hashes, mix

#: Word hashes fall into so many classes, whose counts give the rarity order.
CLASSES = 1 << 16
#: Neighbours on either side that a line meets in a word's group at first; the rest follow if none matches.
NEIGHBOURS = 256
#: Rows that a task compares at once; groups at the edge of such a block meet their rest later.
BLOCK = 100_000
#: Words whose lines a task indexes at once, up to the end of a text.
WORDS = 200_000

Batches = Iterator[pa.RecordBatch]
_INDEX = "doc_id long, line_no int, n int, key long, key2 long, bits long, bits2 long, rare array<long>"
_POSTING = ["word", "doc_id", "line_no", "n", "spot", "bits", "bits2"]
#: Most bits of the filter that picks the lines in question out of the texts (8 MB).
FILTER_BITS = 1 << 26


def _count_classes(batches: Batches) -> Batches:
    """Words of a task by class."""
    counts = np.zeros(CLASSES, np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            classes = (line_word_hashes(text)[0] % np.uint64(CLASSES)).astype(np.int64)
            if len(classes) > CLASSES // 8:
                counts += np.bincount(classes, minlength=CLASSES)
            else:
                np.add.at(counts, classes, 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["class", "words"])


def _class_ranks(docs: DataFrame) -> np.ndarray:
    """Each word class's place by count, rarest first: one number per class."""
    counts = np.zeros(CLASSES, np.int64)
    for row in (docs.where("text IS NOT NULL").select("text")
                .mapInArrow(_count_classes, "class long, words long")
                .groupBy("class").agg(F.sum("words").alias("words")).collect()):
        counts[row["class"]] = row["words"]
    ranks = np.empty(CLASSES, np.uint16)
    ranks[np.argsort(counts, kind="stable")] = np.arange(CLASSES)
    return ranks


def _index(ranks: np.ndarray, percent: int) -> Callable[[Batches], Batches]:
    """Per line with words: size, keys of its word set, a bit map of it, and its rarest words in order."""
    fields = ["doc_id", "line_no", "n", "key", "key2", "bits", "bits2", "rare"]
    classes, low, high = np.uint64(CLASSES - 1), np.uint64(16), np.uint64(48)

    def lines_of(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids, words, numbers = zip(*parts)
        words, text = np.concatenate(words), np.repeat(np.arange(len(parts)), [len(x) for x in words])
        numbers = np.concatenate(numbers)
        line = np.cumsum((np.diff(text, prepend=-1) != 0) | (np.diff(numbers, prepend=-1) != 0)) - 1
        # rarity first, then the rest of the hash: no two hashes share a code
        codes = (ranks[words & classes].astype(np.uint64) << high) | (words >> low)
        codes = codes[np.lexsort((codes, line))]
        new = np.diff(line, prepend=-1) != 0
        first = np.flatnonzero(new)
        text, numbers = text[first], numbers[first]
        new[1:] |= codes[1:] != codes[:-1]
        codes, line = codes[new], line[new]
        starts = np.flatnonzero(np.diff(line, prepend=-1))
        n = np.diff(starts, append=len(codes))
        # each word flips one of 128 bits, so two maps differ in no more bits than sets in words
        flips, half = np.uint64(1) << (codes & np.uint64(63)), codes & np.uint64(64) != 0
        bits, bits2 = (np.bitwise_xor.reduceat(np.where(own, flips, np.uint64(0)), starts)
                       for own in (half, ~half))
        key, key2 = (np.add.reduceat(mix(mix(codes + np.uint64(k))), starts) for k in (1, 1 << 63))
        # too small a set is similar to no other set, not even to one with a single word more
        rare = np.where(n * (100 - percent) >= percent, n + (-n * percent // 100) + 1, 0)
        kept = np.arange(len(codes)) - np.repeat(starts, n) < np.repeat(rare, n)
        return pa.RecordBatch.from_arrays([
            pa.array(np.array(ids, np.int64)[text]), pa.array(numbers.astype(np.int32)),
            pa.array(n.astype(np.int32)), *(pa.array(x.view(np.int64)) for x in (key, key2, bits, bits2)),
            pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(rare)).astype(np.int32)),
                                     pa.array(codes[kept].view(np.int64)))], fields)

    def run(batches: Batches) -> Batches:
        parts, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words, numbers = line_word_hashes(text)
                if len(words):
                    parts.append((doc_id, words, numbers))
                    size += len(words)
                if size >= WORDS:
                    yield lines_of(parts)
                    parts, size = [], 0
        if parts:
            yield lines_of(parts)

    return run


def _blocks(batches: Batches) -> Iterator[np.ndarray]:
    """The columns of the batches as integers, in blocks of some size."""
    parts, size = [], 0
    for batch in batches:
        parts.append(np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns]))
        size += batch.num_rows
        if size >= BLOCK:
            yield np.concatenate(parts, axis=1)
            parts, size = [], 0
    if size:
        yield np.concatenate(parts, axis=1)


def _compare(percent: int) -> Callable[[Batches], Batches]:
    """Postings in order of word and size, each with the nearest earlier line that it may match.

    A row is ``open`` if it has not met every line of its group that its size allows.
    Returned are open rows and the lines that they may still have to meet.
    """
    names = [*_POSTING, "open", "match_doc_id", "match_line_no"]

    def run(batches: Batches) -> Batches:
        for rows in _blocks(batches):
            word, doc, line, n, spot, *maps = rows
            at = np.arange(len(word))
            group = np.cumsum(np.concatenate(([0], word[1:] != word[:-1])))
            match = np.full_like(at, -1)
            is_open = (group == 0) | (group == group[-1])  # may go on outside the block
            for way in (-1, 1):
                a = at[match < 0]
                for lag in range(way, way * (NEIGHBOURS + 1), way):
                    a = a[(a + lag >= 0) & (a + lag < len(at))]
                    b = a + lag
                    near = ((group[a] == group[b])
                            & (100 * np.minimum(n[a], n[b]) >= percent * np.maximum(n[a], n[b])))
                    a, b = a[near], b[near]
                    if not len(a):
                        break
                    both = n[a] + n[b]
                    differ = sum(np.bitwise_count((m[a] ^ m[b]).view(np.uint64)).astype(np.int64) for m in maps)
                    fits = (((100 + percent) * differ <= (100 - percent) * both)
                            & ((100 + percent) * np.minimum(n[a] - spot[a], n[b] - spot[b]) >= percent * both)
                            & ((doc[b] < doc[a]) | ((doc[b] == doc[a]) & (line[b] < line[a]))))
                    match[a[fits]] = b[fits]
                    a = a[~fits]
                is_open[a] = True
            is_open |= match >= 0
            # sizes ascend in a group, so the lines that an open one has to meet are a range
            scale = n.max() * 100 // percent + 2
            first = np.searchsorted(group * scale + n, (group * scale - (-n * percent // 100))[is_open])
            after = np.searchsorted(group * scale + n, (group * scale + n * 100 // percent)[is_open], "right")
            size = len(at) + 1
            needed = np.cumsum(np.bincount(first, minlength=size) - np.bincount(after, minlength=size))[:-1] > 0
            kept = np.flatnonzero(needed | (group == 0) | (group == group[-1]))
            none = match[kept] < 0
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, rows[:, kept]), pa.array(is_open[kept]),
                 *(pa.array(rows[k, match[kept]], mask=none) for k in (1, 2))], names)

    return run


def _filter_bits(docs: np.ndarray, lines: np.ndarray, size: int) -> np.ndarray:
    """The filter bit of each line."""
    return mix(mix(docs.astype(np.uint64)) + lines.astype(np.uint64)) & np.uint64(size - 1)


def _line_filter(lines: DataFrame) -> np.ndarray:
    """A bit map with the bits of ``lines`` set: at most ``FILTER_BITS``, however many lines there are.

    Where it fills up, more lines than needed pass, and the join after it sorts them out.
    """
    size = 1 << 16
    while size < min(FILTER_BITS, 16 * lines.count()):
        size *= 2

    def run(batches: Batches) -> Batches:
        for batch in batches:
            bits = _filter_bits(*(c.to_numpy(zero_copy_only=False) for c in batch.columns), size)
            yield pa.RecordBatch.from_arrays(
                [pa.array((bits >> np.uint64(6)).astype(np.int64)),
                 pa.array((np.uint64(1) << (bits & np.uint64(63))).view(np.int64))], ["place", "bits"])

    found = (lines.mapInArrow(run, "place long, bits long").groupBy("place")
             .agg(F.bit_or("bits").alias("bits")).toArrow())
    filled = np.zeros(size // 64, np.uint64)
    filled[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return filled


def _word_sets(shared: Broadcast) -> Callable[[Batches], Batches]:
    """The distinct word hashes of the lines that pass the filter."""

    def run(batches: Batches) -> Batches:
        filled = shared.value
        for batch in batches:
            docs, numbers, sets = [], [], []
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                count = text.count("\n") + 1
                bits = _filter_bits(np.full(count, doc_id), np.arange(count), 64 * len(filled))
                wanted = np.flatnonzero(filled[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1))
                lines = text.split("\n") if len(wanted) else []
                for k in wanted.tolist():
                    docs.append(doc_id)
                    numbers.append(k)
                    sets.append(np.unique(line_word_hashes(lines[k])[0]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs, pa.int64()), pa.array(numbers, pa.int64()),
                 pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "line_no", "words"])

    return run


def _may_match(one: str, other: str, percent: int) -> Column:
    """Whether sizes, the shared word's positions and bit maps allow the similarity."""
    a, b = (lambda c: F.col(f"{one}.{c}")), (lambda c: F.col(f"{other}.{c}"))
    both = a("n") + b("n")
    left = F.least(a("n") - a("spot"), b("n") - b("spot"))
    differ = sum(F.bit_count(a(m).bitwiseXOR(b(m))) for m in ("bits", "bits2"))
    return ((100 * F.least(a("n"), b("n")) >= percent * F.greatest(a("n"), b("n")))
            & ((100 + percent) * left >= percent * both)
            & ((100 + percent) * differ <= (100 - percent) * both))


def _confirmed(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs whose word sets are similar: the later line, its earliest match and the similarity."""
    pairs = stored(pairs.distinct(), "line-pairs")
    wanted = pairs.select("doc_id", "line_no").union(pairs.select("match_doc_id", "match_line_no")).distinct()
    shared = docs.sparkSession.sparkContext.broadcast(_line_filter(wanted))
    words = stored(docs.mapInArrow(_word_sets(shared), "doc_id long, line_no long, words array<long>")
                   .join(wanted, ["doc_id", "line_no"], "left_semi")
                   .dropDuplicates(["doc_id", "line_no"]), "line-words")
    one = words.select("doc_id", "line_no", F.col("words").alias("own"))
    other = words.select(F.col("doc_id").alias("match_doc_id"), F.col("line_no").alias("match_line_no"),
                         F.col("words").alias("theirs"))
    common = F.size(F.array_intersect("own", "theirs"))
    total = F.size("own") + F.size("theirs") - common
    return stored(pairs.join(one, ["doc_id", "line_no"])
                  .join(other, ["match_doc_id", "match_line_no"])
                  .where(100 * common >= percent * total)
                  .groupBy("doc_id", "line_no")
                  .agg(F.min(F.struct("match_doc_id", "match_line_no", (common / total).alias("similarity")))
                       .alias("match")).select("doc_id", "line_no", "match.*"), "line-matches")


def _similar(docs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Matches among lines with distinct word sets."""
    order = ["word", "n", "doc_id", "line_no"]
    postings = (lines.select("*", F.posexplode("rare").alias("spot", "word")).select(*_POSTING)
                .repartitionByRange(*order).sortWithinPartitions(*order))
    met = stored(postings.mapInArrow(_compare(percent), "word long, doc_id long, line_no long, n long, "
                                     "spot long, bits long, bits2 long, open boolean, match_doc_id long, "
                                     "match_line_no long"), "line-candidates")
    found = _confirmed(docs, met.where("match_doc_id IS NOT NULL").select(
        "doc_id", "line_no", "match_doc_id", "match_line_no"), percent)
    alone = met.where("open").join(found, ["doc_id", "line_no"], "left_anti")
    rest = alone.alias("a").join(met.alias("b"), "word").where(
        (F.struct("b.doc_id", "b.line_no") < F.struct("a.doc_id", "a.line_no"))
        & _may_match("a", "b", percent))
    return found.unionByName(_confirmed(docs, rest.select(
        "a.doc_id", "a.line_no", F.col("b.doc_id").alias("match_doc_id"),
        F.col("b.line_no").alias("match_line_no")), percent))


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Lines that have an earlier match, by ``doc_id`` and line number.

    Columns ``doc_id``, ``line_no`` (from 0), ``match_doc_id``, ``match_line_no`` and ``similarity``.
    Two lines match when their sets of lower-case words have a Jaccard similarity of ``percent``
    or more, however short they are.  Lines without words never match.

    Texts that are null have no lines, and rows without ``doc_id`` are left out.  Repeated rows count
    as one document.  Other columns of ``docs`` are ignored.
    """
    docs = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    index = stored(docs.mapInArrow(_index(_class_ranks(docs), percent), _INDEX), "line-index")
    # lines with one key have one word set, so the first of them brings all that the join needs
    first = stored(index.groupBy("key", "key2").agg(
        F.min(F.struct("doc_id", "line_no", "n", "bits", "bits2", "rare")).alias("first"),
        F.count("*").alias("lines")), "first-lines")
    earliest = first.where("lines > 1").select("key", "key2", F.col("first.doc_id").alias("match_doc_id"),
                                               F.col("first.line_no").alias("match_line_no"))
    copies = (index.select("doc_id", "line_no", "key", "key2").join(earliest, ["key", "key2"])
              .where("doc_id != match_doc_id OR line_no != match_line_no")
              .select("doc_id", F.col("line_no").cast("long"), "match_doc_id",
                      F.col("match_line_no").cast("long"), F.lit(1.0).alias("similarity")).distinct())
    lines = first.select("first.*").where(F.size("rare") > 0)
    return copies.unionByName(_similar(docs, lines, percent)).withColumns(
        {name: F.col(name).cast("int") for name in ("line_no", "match_line_no")})


def drop_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``docs`` without the given lines (``doc_id``, ``line_no``); ``n_chars`` follows the text.

    Documents stay, also those that lose every line.
    """
    gone = lines.groupBy(F.col("doc_id").alias("_doc")).agg(F.collect_set("line_no").alias("_gone"))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, k: ~F.array_contains("_gone", k)), "\n")
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(kept)
    joined = docs.join(gone, F.col("doc_id") == F.col("_doc"), "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("_gone").isNull(), F.col("n_chars")).otherwise(
            F.length("text").cast("long")))
    return joined.select(*docs.columns)
