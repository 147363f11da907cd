"""Token counts of document sections, from one encoding of each whole document.

Encoding sections one by one gives other tokens than the document has, because
tokens may reach over a boundary.  Here a document is encoded once, each token
keeps its span in the text, and spans are matched with the sections' spans.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits text into pieces before byte pairs merge, as the byte-level vocabularies expect.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
_SPACE = r" \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_GAP = re.compile(f"(?<![{_SPACE}])[{_SPACE}]{{100000,}}")
RULES = ("first", "middle", "split")
_LOADED: dict[str, tuple[tiktoken.Encoding, np.ndarray]] = {}


def load_encoding(ranks: bytes, pattern: str = PATTERN) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding of a rank file's content, and each token's length in bytes."""
    parts = (line.split() for line in ranks.splitlines() if line)
    merges = {base64.b64decode(token): int(rank) for token, rank in parts}
    lengths = np.zeros(max(merges.values()) + 1, np.int64)
    for token, rank in merges.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=merges,
                             special_tokens={}), lengths


def shares(bounds: np.ndarray, cuts: np.ndarray, rule: str) -> np.ndarray:
    """Tokens per section.  Token i spans ``bounds[i:i + 2]``, section j ``cuts[j:j + 2]``.

    A token that crosses a boundary counts for the section of its first byte
    (``first``) or of its middle (``middle``), or in proportion to its bytes in each
    (``split``).
    """
    if len(bounds) < 2:
        return np.zeros(len(cuts) - 1)
    if rule == "split":
        before = np.interp(cuts, bounds, np.arange(len(bounds)))
    else:
        points = 2 * bounds[:-1] if rule == "first" else bounds[:-1] + bounds[1:]
        before = np.searchsorted(points, 2 * cuts)
    return np.diff(before).astype(float)


def encode(encoding: tiktoken.Encoding, gaps: tiktoken.Encoding, text: str) -> list[int]:
    """The tokens of a text.

    The pattern cannot look back over very long white space.  Such a stretch, but for its last character if text
    follows, is one piece to the pattern anyway, so ``gaps``, which has no pattern to speak of, encodes it.
    """
    tokens, start = [], 0
    for gap in _LONG_GAP.finditer(text):
        tokens += encoding.encode_ordinary(text[start:gap.start()])
        start = gap.end() if gap.end() == len(text) else gap.end() - 1
        tokens += gaps.encode_ordinary(text[gap.start():start])
    return tokens + encoding.encode_ordinary(text[start:])


def _counted(ranks, rule: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if not _LOADED:
            _LOADED["encoding"] = load_encoding(ranks.value)
            _LOADED["gaps"] = load_encoding(ranks.value, r"\s+")
        (encoding, lengths), (gaps, _) = _LOADED["encoding"], _LOADED["gaps"]
        for batch in batches:
            ids, rows = [], []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                text = text or ""
                lines = _lines(text)
                tokens = np.array(encode(encoding, gaps, text), dtype=np.int64)
                bounds = np.concatenate([[0], np.cumsum(lengths[tokens])])
                sizes = [len(x.encode("utf-8", "replace")) for x in lines]
                chars = np.cumsum([0] + [len(x) for x in lines])
                counts = shares(bounds, np.cumsum([0] + sizes), rule)
                ids += [doc_id] * len(lines)
                rows.append(np.stack([np.arange(len(lines)), chars[:-1], chars[1:], counts]))
            if rows:
                section, start, end, n = np.concatenate(rows, axis=1)
                yield pd.DataFrame({"doc_id": pd.array(ids, "Int64"), "section": section.astype(int),
                                    "start": start.astype(int), "end": end.astype(int),
                                    "n_tokens": n})
    return run


def _lines(text: str) -> list[str]:
    """The text's lines, each with the line feed that ends it."""
    lines = text.split("\n")
    return [x + "\n" for x in lines[:-1]] + lines[-1:]


def section_token_counts(docs: DataFrame, ranks_path: str, rule: str = "middle") -> DataFrame:
    """Tokens of each line of every document.

    Columns ``doc_id``, ``section`` (line number from 0), ``start`` and ``end`` (characters,
    the ending line feed included) and ``n_tokens``; the counts of a document add up to the
    tokens of its whole text.  ``ranks_path`` names a byte-pair rank file that the driver
    can read; ``rule`` is described at ``shares``.  A null or empty text is one empty section.
    Repeated rows are counted each; other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary: fixed size
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        _counted(ranks, rule),
        "doc_id long, section long, start long, end long, n_tokens double")
