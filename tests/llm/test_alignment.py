"""Token alignment against encoding and linking whole texts in plain Python."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope.llm import alignment

DOCS = "doc_id long, text string"
#: Made-up bits of text that tokenizers treat in special ways.
BITS = [" ", " ", "  ", "\n", "\t", "\xa0", "　", "\x1c", "\x85", "\r\n", "a", "b", "The", "é", "中", "𒀀",
        "'s", "12", ".", "!!", "<|endoftext|>", "<s>", "<0x41>", "ß", "ﬁ", "=", "===="]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def aligner(paths):
    return alignment.Aligner(*(open(path, "rb").read() for path in paths))


def plain_groups(aligner, text):
    """Groups of A and B ids of the whole text, from decoded bytes alone."""
    a = aligner.a.encode(" " + text, add_special_tokens=False).ids if text else []
    b = aligner.b.encode(text) if text else []
    sides = [[(i, words.tokens[i]) for i in ids] for ids, words in ((a, aligner.a_words), (b, aligner.b_words))]
    if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
        return []
    groups, taken, sizes = [([], [])], [0, 0], [0, 0]
    while taken[0] < len(a):
        k = 0 if sizes[0] <= sizes[1] and taken[0] < len(a) else 1
        token, data = sides[k][taken[k]]
        groups[-1][k].append(token)
        taken[k] += 1
        sizes[k] += len(data)
        while sizes[1] < sizes[0]:
            token, data = sides[1][taken[1]]
            groups[-1][1].append(token)
            taken[1] += 1
            sizes[1] += len(data)
        if sizes[0] == sizes[1]:
            groups.append(([], []))
    return groups[:-1]


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)


def test_links_and_their_counts(spark, paths, aligner):
    rng = random.Random(8)
    texts = ["".join(rng.choices(BITS, k=rng.randrange(1, 60))) for _ in range(300)]
    texts += texts[:20] + [None, "", " ", "   ", "a▁b", "x" + " " * 50, "\n\n  x"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "The a")], DOCS).withColumn("row", F.lit("x"))
    groups = [plain_groups(aligner, t) for t in [*texts, "The a"]]
    links = [Counter((a, b) for g in one for a in g[0] for b in g[1]) for one in groups]
    docs_with = Counter(pair for one in links for pair in one)
    most = Counter()
    for (a, _), n in docs_with.items():
        most[a] = max(most[a], n)
    want = sorted((i if i < len(texts) else -1, sum(len(g[0]) for g in groups[i]), sum(len(g[1]) for g in groups[i]),
                   len(groups[i]), sum(one.values()),
                   sum(n for (a, b), n in one.items() if docs_with[a, b] == most[a]),
                   sum(n * docs_with[pair] for pair, n in one.items()),
                   hashlib.sha256(written(groups[i]).encode()).hexdigest() if groups[i] else "")
                  for i, one in enumerate(links))
    for common_pairs in (alignment.COMMON_PAIRS, 40, 0):  # with many, few and no pairs at hand in every task
        found = alignment.align_tokenizers(docs, *paths, common_pairs=common_pairs).collect()
        assert sorted((-1 if r.doc_id is None else r.doc_id, *r[1:]) for r in found) == want
    assert alignment.align_tokenizers(docs.limit(0), *paths).count() == 0


def test_long_texts_without_spaces(aligner):
    texts = [" " * 1_200_000 + "x", "é中" * 600_000, "\n" * 1_100_000 + "y"]
    for text, found in zip(texts, aligner.aligned(texts)):
        groups = plain_groups(aligner, text)
        assert found[2] == len(groups) and found[4] == hashlib.sha256(written(groups).encode()).hexdigest()


def test_forgetting_changes_nothing(aligner, monkeypatch):
    rng = random.Random(9)
    texts = ["".join(rng.choices(BITS, k=40)) for _ in range(60)]
    before = [x[:5] for x in aligner.aligned(texts)]
    monkeypatch.setattr(alignment, "_REMEMBERED", 10)
    assert [x[:5] for t in texts for x in aligner.aligned([t])] == before


def test_tokens_must_add_up_to_each_text(aligner, monkeypatch):
    texts = [" ab", " c"]
    sides = []
    for words in (aligner.a_words, aligner.b_words):  # made-up tokens: right for both texts together only
        ids = [words.tokens.index(t) for t in (b" a", b"b", b" c")]
        sides.append((np.array(ids), np.array([2, 1])))
    monkeypatch.setattr(aligner, "_encoded", lambda *_: sides)
    assert len(aligner.link(texts).groups) == 2
    sides[1] = (sides[1][0], np.array([1, 2]))
    assert aligner.link(texts) is None
