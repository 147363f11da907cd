"""Which tokens of two tokenizers stand for the same text, and how often they do so.

A byte-level vocabulary (A) and one of word pieces with byte fallback (B) cut a text at
different places.  Where both end a token, the text is cut into groups, and the tokens of
a group are linked with each other.  The decoded bytes of the tokens say where they end, also
within a character.

No token of either side reaches over the start of a run of spaces and line feeds, so stretches
between such places are aligned once and then looked up.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from churnscope.llm.storage import stored

#: Spaces or line feeds and what follows up to the next ones.  Other white space that the
#: byte-level vocabulary may join with them stays with them.
_TAIL = r"[^ \n]*(?:(?<=\s)(?=[ \n](?!\S))[ \n]+[^ \n]*)*"
_STRETCH = re.compile(r"[ \n]+" + _TAIL)
#: About a million characters, up to the end of a stretch.
_PART = re.compile(r"[\s\S]{1,1000000}" + _TAIL)
#: Characters and links of stretches that a task remembers.
_REMEMBERED = 12_000_000
#: Pair frequencies that every task holds at most; rarer pairs are joined instead.
COMMON_PAIRS = 1 << 20

ALIGNED = ("row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
           "groups_sha256 string, pairs array<long>, times array<long>")


def _plain_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others follow from character 256 on.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class Vocabulary:
    """The bytes of each token id."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens])


class Linked(NamedTuple):
    """Stretches of text with their groups, as text, and their links."""

    groups: list[str]
    numbers: np.ndarray  # per stretch: tokens of A, of B, groups, links
    starts: np.ndarray  # of each stretch's pairs
    pairs: np.ndarray
    times: np.ndarray


_NOTHING = Linked([""], np.zeros((1, 4), np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64),
                  np.zeros(0, np.int64))


class Column:
    """Rows of whole numbers that grow at the end."""

    def __init__(self, width: int = 0) -> None:
        self.size, self.rows = 0, np.zeros((1024, width) if width else 1024, np.int64)

    def add(self, rows: np.ndarray) -> None:
        end = self.size + len(rows)
        if end > len(self.rows):
            grown = np.zeros((2 * end, *self.rows.shape[1:]), np.int64)
            grown[:self.size] = self.rows[:self.size]
            self.rows = grown
        self.rows[self.size:end] = rows
        self.size = end


def _spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its count says."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


class Aligner:
    """Aligns texts; remembers stretches that it has seen."""

    def __init__(self, tokenizer: bytes, pieces: bytes) -> None:
        self.a = Tokenizer.from_str(tokenizer.decode())
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=pieces)
        plain = _plain_bytes()
        names = [self.a.id_to_token(k) or "" for k in range(self.a.get_vocab_size())]
        self.a_words = Vocabulary([bytes(plain.get(c, 63) for c in name) for name in names])
        names = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_words = Vocabulary([bytes([int(n[3:5], 16)]) if self.b.is_byte(k) else
                                   n.replace("▁", " ").encode() for k, n in enumerate(names)])
        if any("\n" in n or "▁" in n.lstrip("▁") for n in names):
            raise ValueError("a piece of the second vocabulary reaches over a space or line feed")
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.numbers = Column(4)
        self.starts, self.pairs, self.times = Column(), Column(), Column()
        self.starts.add(np.zeros(1, np.int64))
        self.held = 0

    def _encoded(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per side: token ids, and the tokens of each text."""
        a = [x.ids for x in self.a.encode_batch_fast(texts, add_special_tokens=False)]
        # B adds a space itself: the one that a stretch starts with, or one to leave out again.  It
        # adds none to an empty text, so a line feed, which joins no other piece, follows the stretch.
        second = self.b.encode_as_ids([(t[1:] if t[0] == " " else t) + "\n" for t in texts])
        b = [ids[:-1] if t[0] == " " else ids[1:-1] for t, ids in zip(texts, second)]
        sides = []
        for side in (a, b):
            counts = np.fromiter(map(len, side), np.int64, len(side))
            sides.append((np.fromiter(chain.from_iterable(side), np.int64, counts.sum()), counts))
        return sides

    def link(self, texts: list[str]) -> Linked | None:
        """The links of stretches; None if tokens do not add up to one of them."""
        encoded = [t.encode() for t in texts]
        text_ends = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(texts)))
        data = b"".join(encoded)
        (a, a_counts), (b, b_counts) = self._encoded(texts)
        ends = []
        for words, ids, counts in ((self.a_words, a, a_counts), (self.b_words, b, b_counts)):
            if b"".join(map(words.tokens.__getitem__, ids.tolist())) != data:
                return None
            ends.append(np.cumsum(words.sizes[ids]))
            if not counts.all() or (ends[-1][np.cumsum(counts) - 1] != text_ends).any():
                return None
        a_ends, b_ends = ends
        cuts = a_ends[b_ends[np.searchsorted(b_ends, a_ends)] == a_ends]
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        owner = np.searchsorted(text_ends, cuts)
        n_groups = np.bincount(owner, minlength=len(texts))
        a_size, b_size = np.bincount(a_group, minlength=len(cuts)), np.bincount(b_group, minlength=len(cuts))
        n_links = np.bincount(owner, a_size * b_size, len(texts)).astype(np.int64)

        # Equal tokens of a group are counted before they are paired.
        width = max(len(self.a_words.tokens), len(self.b_words.tokens))
        a_keys, a_times = np.unique(a_group * width + a, return_counts=True)
        b_keys, b_times = np.unique(b_group * width + b, return_counts=True)
        per_group = np.bincount(b_keys // width, minlength=len(cuts))
        partners = per_group[a_keys // width]
        left = np.repeat(np.arange(len(a_keys)), partners)
        right = _spans((np.cumsum(per_group) - per_group)[a_keys // width], partners)
        pairs = a_keys[left] % width * len(self.b_words.tokens) + b_keys[right] % width
        held = np.bincount(owner[a_keys[left] // width], minlength=len(texts))
        return Linked(self._written(a, b, a_group, b_group, a_size, b_size, n_groups),
                      np.stack([a_counts, b_counts, n_groups, n_links], axis=1),
                      np.cumsum(held), pairs, a_times[left] * b_times[right])

    @staticmethod
    def _written(a, b, a_group, b_group, a_size, b_size, n_groups) -> list[str]:
        """``a1,a2|b1;a3|b2`` for the groups of each stretch."""
        a_before, b_before = np.cumsum(a_size), np.cumsum(b_size)
        tokens = np.empty(len(a) + len(b), np.int64)
        marks = np.full(len(tokens), ",", object)
        a_at = np.arange(len(a)) + (b_before - b_size)[a_group]
        b_at = np.arange(len(b)) + a_before[b_group]
        tokens[a_at], tokens[b_at] = a, b
        marks[a_at[a_before - 1]], marks[b_at[b_before - 1]] = "|", ";"
        words = [f"{t}{m}" for t, m in zip(tokens.tolist(), marks.tolist())]
        ends = (a_before + b_before)[np.cumsum(n_groups) - 1].tolist()
        return ["".join(words[x:y])[:-1] for x, y in zip([0, *ends[:-1]], ends)]

    def learn(self, stretches: set[str]) -> None:
        """Make all ``stretches`` known; one whose tokens do not add up to it gets no groups."""
        if self.held > _REMEMBERED:
            self.forget()
        new = list(stretches.difference(self.known))
        for start in range(0, len(new), 20_000):
            part = new[start:start + 20_000]
            linked = [(part, self.link(part))]
            if linked[0][1] is None:
                linked = [([t], self.link([t]) or _NOTHING) for t in part]
            for texts, found in linked:
                self.known.update(zip(texts, range(len(self.groups), len(self.groups) + len(texts))))
                self.groups += found.groups
                self.numbers.add(found.numbers)
                self.starts.add(found.starts + self.pairs.size)
                self.pairs.add(found.pairs)
                self.times.add(found.times)
                self.held += sum(map(len, texts)) + len(found.pairs)

    def _parts(self, text: str) -> Iterator[list[str]]:
        for part in _PART.finditer(" " + text):
            stretches = _STRETCH.findall(part[0])
            self.learn(set(stretches))
            yield stretches

    def _total(self, parts: Iterable[list[str]]) -> tuple:
        """Numbers of tokens, groups and links, the groups' digest, and each pair with its links."""
        digest, total, found, mark = hashlib.sha256(), np.zeros(4, np.int64), [], b""
        for stretches in parts:
            at = np.fromiter(map(self.known.__getitem__, stretches), np.int64, len(stretches))
            numbers = self.numbers.rows[at]
            if not numbers[:, 2].all():
                found = []
                break
            total += numbers.sum(axis=0)
            digest.update(mark + ";".join(map(self.groups.__getitem__, at.tolist())).encode())
            mark = b";"
            used, often = np.unique(at, return_counts=True)
            starts = self.starts.rows[used]
            sizes = self.starts.rows[used + 1] - starts
            rows = _spans(starts, sizes)
            found.append((self.pairs.rows[rows], self.times.rows[rows] * np.repeat(often, sizes)))
        if not found:
            return 0, 0, 0, 0, "", [], []
        return (*total.tolist(), digest.hexdigest(), *summed(*map(np.concatenate, zip(*found))))

    def aligned(self, texts: Iterable[str | None]) -> Iterator[tuple]:
        """What ``_total`` gives, for each text in turn."""
        for few in _together(texts):
            if len(few) == 1:
                yield self._total(self._parts(few[0]) if few[0] else [])
                continue
            cut = [_STRETCH.findall(" " + t) if t else [] for t in few]
            self.learn(set().union(*cut))
            for stretches in cut:
                yield self._total([stretches] if stretches else [])


def _together(texts: Iterable[str | None], most: int = 1_000_000) -> Iterator[list[str | None]]:
    """Texts in turn, up to ``most`` characters together, or a longer one alone."""
    few, held = [], 0
    for text in texts:
        size = len(text or "")
        if few and held + size > most:
            yield few
            few, held = [], 0
        few.append(text)
        held += size
    if few:
        yield few


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[starts], np.add.reduceat(values, starts) if len(starts) else values


_LOADED: dict[str, Aligner] = {}


def _alignments(shared):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        if not _LOADED:
            _LOADED["aligner"] = Aligner(*shared.value)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.iloc[start:start + 500]
                found = pd.DataFrame(list(_LOADED["aligner"].aligned(part["text"])), columns=[
                    "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "times"])
                found.insert(0, "row", np.arange(row, row + len(part)))
                found.insert(1, "doc_id", part["doc_id"].array)
                row += len(part)
                yield found
    return run


def pair_counts(aligned: DataFrame, b_size: int) -> DataFrame:
    """``pair``, ``n_docs`` that hold it linked, and whether no pair of the same A id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    counts = stored(counts.withColumn("a", F.floor(F.col("pair") / b_size)), "pair-counts")
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))  # one row per A id of the vocabulary
    return counts.join(F.broadcast(most), "a").select(
        "pair", "n_docs", (F.col("n_docs") == F.col("most")).alias("best"))


def common_from(counts: DataFrame, pairs: int) -> int:
    """The least power of two such that at most ``pairs`` pairs are in as many documents."""
    sizes = counts.groupBy(F.length(F.bin("n_docs")).alias("digits")).agg(F.count("*").alias("n")).collect()
    left, digits = pairs, 64
    for row in sorted(sizes, reverse=True):  # one row per number of binary digits
        left -= row.n
        if left < 0:
            break
        digits = row.digits - 1
    return 1 << min(digits, 62)


def _looked_up(shared, rare: bool):
    """Sums over each document's common pairs, or its pairs that are not common."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, n_docs, best = shared.value
        for batch in batches:
            sizes = batch["pairs"].map(len).to_numpy()
            if not sizes.sum():
                continue
            rows = np.repeat(batch["row"].to_numpy(), sizes)
            pairs, times = np.concatenate(batch["pairs"].array), np.concatenate(batch["times"].array)
            at = np.minimum(np.searchsorted(known, pairs), len(known) - 1)
            common = known[at] == pairs
            if rare:
                yield pd.DataFrame({"row": rows, "pair": pairs, "times": times})[~common]
            else:
                at, times = at[common], times[common]
                yield pd.DataFrame({"row": rows[common], "n_best": times * best[at],
                                    "count_sum": times * n_docs[at]}).groupby("row", as_index=False).sum()
    return run


def align_tokenizers(docs: DataFrame, tokenizer_path: str, pieces_path: str,
                     common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """How two tokenizers cut each document, and how usual its token links are.

    ``tokenizer_path`` (A, a byte-level ``tokenizers`` file) and ``pieces_path`` (B, a ``sentencepiece``
    model with byte fallback) are files that the driver can read.  Columns: ``doc_id``, ``n_a`` and ``n_b``
    tokens, ``n_groups``, ``n_links``, ``n_best`` (links whose pair is in as many documents as any of its A id),
    ``count_sum`` (documents with the pair, summed over links) and ``groups_sha256``.

    A null or empty text, and one that B changes (by a character that stands for the space), has no
    tokens: zeros and an empty digest.  Repeated rows count each; other columns are ignored.
    """
    contents = []
    for path in (tokenizer_path, pieces_path):
        with open(path, "rb") as file:
            contents.append(file.read())
    context = docs.sparkSession.sparkContext
    b_size = SentencePieceProcessor(model_proto=contents[1]).get_piece_size()
    aligned = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        _alignments(context.broadcast(contents)), ALIGNED), "aligned")  # vocabularies: fixed size
    counts = stored(pair_counts(aligned, b_size), "pair-frequencies")
    least = common_from(counts, common_pairs)
    common = counts.where(F.col("n_docs") >= least).orderBy("pair").toPandas()  # common_pairs at most
    shared = context.broadcast(tuple(np.append(nothing, common[name]).astype(np.int64) for name, nothing in (
        ("pair", -1), ("n_docs", 0), ("best", 0))))
    links = aligned.select("row", "pairs", "times")
    sums = links.mapInPandas(_looked_up(shared, False), "row long, n_best long, count_sum long")
    rare = links.mapInPandas(_looked_up(shared, True), "row long, pair long, times long").join(
        counts.where(F.col("n_docs") < least), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
    sums = sums.unionByName(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"),
                                                     F.sum("count_sum").alias("count_sum"))
    none = F.lit(0).cast("long")
    return aligned.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
